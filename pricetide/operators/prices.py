"""Aggregating staged offers to the lowest plausible price per day, price list and product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.corridor import INSIDE, TIERS, Tier, classify_price
from pricetide.operators.catalog import (
    get_goods_with_costs,
    with_goods,
    with_price_lists,
)
from pricetide.schemas import PRICE_KEY
from pricetide.sources.tables import Tables

PRIMARY_LEVEL = 1

# Offers with identical raw values in these columns are price levels of the same quote.
QUOTE_KEY = ["code", "id1", "id2", "dateprice"]


def prefer_primary_level(offers: DataFrame, run_key: Sequence[str] = ()) -> DataFrame:
    """Return all primary offers, plus the fallbacks from `get_lowest_fallbacks`."""
    fallbacks = get_lowest_fallbacks(offers, run_key)
    return (
        offers.where(F.col("lvl") == PRIMARY_LEVEL)
        .select(*fallbacks.columns)
        .union(fallbacks)
    )


def get_lowest_fallbacks(offers: DataFrame, run_key: Sequence[str] = ()) -> DataFrame:
    """Return the lowest fallback price per mask for each quote that has no primary offer.

    `run_key` lists the columns that identify a run. A primary offer suppresses only fallbacks from
    the same run, and does so even if its price is later rejected as outside the price corridor.
    """
    key_cols = [*run_key, *QUOTE_KEY]
    primary_quotes = (
        offers.where(F.col("lvl") == PRIMARY_LEVEL).select(*key_cols).distinct()
    )
    return (
        offers.where(F.col("lvl") > PRIMARY_LEVEL)
        .groupBy(*key_cols, "mask")
        .agg(F.min("price").alias("price"))
        # An outer join can build its hash table on the few fallbacks and stream the many primary
        # quotes without sorting. An anti-join would have to hash or sort the primary quotes.
        .hint("shuffle_hash")
        .join(primary_quotes.withColumn("hidden", F.lit(True)), key_cols, "left")
        .where("hidden is null")
        .drop("hidden")
    )


def with_corridor_side(
    offers: DataFrame, tables: Tables, tiers: Sequence[Tier] = TIERS
) -> DataFrame:
    """Add the price corridor `side` to offers with a positive price, once per price list and good.

    `product_id` becomes the good's id, and `svss` is its cost. Supports streaming DataFrames.
    """
    positive = offers.where(F.col("price") > 0).drop(
        "extcode", "product_id", "producer_id", "qnt"
    )
    goods = get_goods_with_costs(tables.products, tables.product_costs, tiers)
    matched_offers = with_price_lists(positive, tables.feed_formats).drop(
        "mask", "id1", "id2"
    )
    return (
        with_goods(matched_offers, goods)
        .withColumn("side", classify_price(F.col("price")))
        .withColumnRenamed("id", "product_id")
    )


def filter_plausible_prices(
    offers: DataFrame,
    tables: Tables,
    extra_cols: Sequence[str] = (),
    tiers: Sequence[Tier] = TIERS,
) -> DataFrame:
    """Return the prices inside the corridor, with the price store's key and `extra_cols`."""
    classified = with_corridor_side(offers, tables, tiers)
    return classified.where(F.col("side") == INSIDE).select(
        *PRICE_KEY, "price", *extra_cols
    )


def accepted_prices(
    offers: DataFrame,
    tables: Tables,
    run_key: Sequence[str] = (),
    tiers: Sequence[Tier] = TIERS,
) -> DataFrame:
    """Return the prices eligible for the store: at the preferred level, matched and plausible."""
    return filter_plausible_prices(
        prefer_primary_level(offers, run_key), tables, run_key, tiers
    )


def merge_lowest(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """Keep the lowest price per key. Merges are idempotent and order-independent."""
    incoming = accepted.select(*PRICE_KEY, "price", F.lit(True).alias("written"))
    return (
        stored.unionByName(incoming, allowMissingColumns=True)
        .groupBy(*PRICE_KEY)
        .agg(F.min("price").alias("price"), F.bool_or("written").alias("written"))
    )


def merge_lowest_by_run(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """Like `merge_lowest`, but also record in `set_at` the earliest run with the lowest price."""
    incoming = accepted.withColumnRenamed("run_at", "set_at").withColumn(
        "written", F.lit(True)
    )
    candidate = F.when(F.isnotnull("price"), F.struct("price", "set_at"))
    return (
        stored.withColumn("written", F.lit(False))
        .unionByName(incoming)
        .groupBy(*PRICE_KEY)
        .agg(F.min(candidate).alias("lowest"), F.bool_or("written").alias("written"))
        .select(*PRICE_KEY, "lowest.price", "lowest.set_at", "written")
    )
