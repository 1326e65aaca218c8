"""Aggregate staged offers into daily competitor stock per branch and platform key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.expressions import all_not_null
from pricetide.functions.numbers import divide_toward_zero, rounded_mean
from pricetide.operators.catalog import join_catalog, sellers
from pricetide.schemas import SELLER_KEY, STOCK_KEY
from pricetide.sources.tables import Tables

# The platform whose keys are used in staged offers and stored stocks.
STOCK_PLATFORM = "iacsv"

_STOCK_COLUMN_RENAMES = {
    "dateprice": "datestock",
    "product_id": "af_prodid",
    "producer_id": "af_mfid",
}


def stock_totals(
    offers: DataFrame, tables: Tables, run_key: Sequence[str] = ()
) -> DataFrame:
    """Compute the sum (`units`) and count (`reports`) of quantities per run and stock key.

    Unlike prices, stocks join the catalog on an exact match, once per catalog row. Level, code and
    price are ignored, but offers with a null quantity or key column are dropped.
    """
    branches = sellers(tables.feed_formats, tables.price_lists)
    return (
        join_catalog(
            offers, branches.select(*SELLER_KEY, "idrival", "idrivalfilial"), SELLER_KEY
        )
        .withColumnsRenamed(_STOCK_COLUMN_RENAMES)
        .where(all_not_null(*STOCK_KEY, "qnt"))
        .groupBy(*run_key, *STOCK_KEY)
        .agg(F.sum("qnt").alias("units"), F.count("*").alias("reports"))
    )


def blend_runs(stored: DataFrame, totals: DataFrame) -> DataFrame:
    """Merge the totals of multiple runs in one pass, as if applied sequentially in `run_at` order.

    A new key is set to the run's mean; an existing key's stock is averaged with it. Each key
    collects one mean per run that reported on its date, regardless of the number of offers, and
    `runs` counts those means.
    """
    means = totals.groupBy(*STOCK_KEY).agg(_collect_ordered_means("run_at"))
    return _compute_blended_stock(
        _opening_balances(stored).join(means, STOCK_KEY, "full")
    )


def upsert_ledger_totals(
    ledger: DataFrame, totals: DataFrame, stored: DataFrame, as_one_run: bool
) -> DataFrame:
    """Upsert totals into the ledger by run and stock key.

    Blending is neither idempotent nor reversible, so the ledger keeps the inputs to recompute it:
    each run's totals and the `opening` stock in `stored` when the key was first reported. With
    `as_one_run`, a key's new runs are blended as a single run at their latest timestamp.
    """
    key_window = Window.partitionBy(*STOCK_KEY)
    updates = totals.withColumnsRenamed(
        {"units": "new_units", "reports": "new_reports"}
    )
    stored_balances = _opening_balances(stored).withColumnRenamed("opening", "held")
    new_blended_at = F.when(F.isnull("blended_at"), F.col("run_at"))
    if as_one_run:
        new_blended_at = F.max(new_blended_at).over(key_window)
    merged_columns = {
        "opening": F.coalesce(F.max("opening").over(key_window), "held", F.array()),
        "blended_at": F.ifnull("blended_at", new_blended_at),
        "units": F.ifnull("new_units", "units"),
        "reports": F.ifnull("new_reports", "reports"),
        "submitted": F.count("new_reports").over(key_window) > 0,
    }
    entries = ledger.join(updates, [*STOCK_KEY, "run_at"], "full")
    return entries.join(stored_balances, STOCK_KEY, "left").withColumns(merged_columns)


def recompute_stocks_from_ledger(stored: DataFrame, ledger: DataFrame) -> DataFrame:
    """Recompute stock from all ledger entries for the keys `submitted` in the latest upsert."""
    blended = _compute_blended_stock(
        ledger.where("submitted")
        .repartition(*STOCK_KEY)
        .groupBy(*STOCK_KEY, "opening", "blended_at")
        .agg(F.sum("units").alias("units"), F.sum("reports").alias("reports"))
        .groupBy(*STOCK_KEY, "opening")
        .agg(_collect_ordered_means("blended_at"))
    )
    unchanged = stored.join(ledger.where("submitted"), STOCK_KEY, "left_anti")
    return unchanged.unionByName(blended, allowMissingColumns=True)


def _opening_balances(stored: DataFrame) -> DataFrame:
    """Wrap each stored stock in an array to distinguish a null stock from a missing row."""
    return stored.select(*STOCK_KEY, F.array("stock").alias("opening"))


def _collect_ordered_means(timestamp_col: str) -> Column:
    mean = rounded_mean(F.col("units"), F.col("reports")).alias("mean")
    return F.sort_array(F.collect_list(F.struct(timestamp_col, mean)))["mean"].alias(
        "means"
    )


def _compute_blended_stock(df: DataFrame) -> DataFrame:
    values = F.flatten(F.array_compact(F.array("opening", "means")))
    stock = F.aggregate(
        F.slice("values", 2, F.size("values")), F.get("values", 0), _integer_average
    )
    return df.withColumn("values", values).select(
        *STOCK_KEY,
        stock.alias("stock"),
        F.coalesce(F.array_size("means"), F.lit(0)).cast("bigint").alias("runs"),
        F.isnotnull("means").alias("written"),
    )


def _integer_average(stock: Column, mean: Column) -> Column:
    return divide_toward_zero(stock.cast("bigint") + mean, F.lit(2)).cast("int")
