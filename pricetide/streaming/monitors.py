"""Streaming jobs that monitor incoming offers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.corridor import ABOVE, BELOW, INSIDE, NO_COST
from pricetide.operators.as_of import as_of_join
from pricetide.operators.joins import lookup
from pricetide.operators.prices import (
    PRIMARY_LEVEL,
    with_corridor_side,
    filter_plausible_prices,
)
from pricetide.schemas import MONEY, PRICE_KEY, TABLE_SCHEMAS
from pricetide.sources.tables import Source
from pricetide.stores.folder import scratch_folder
from pricetide.stores.tables import StateTable, WriteId, collect_distinct_days
from pricetide.streaming.runner import StreamJob

_CORRIDOR_POSITIONS = (BELOW, INSIDE, ABOVE, NO_COST)
_LIST_DAY_SCHEMA = {"dateprice": "date", "kodpost": "bigint"}
_CORRIDOR_COUNTS_SCHEMA = _LIST_DAY_SCHEMA | dict.fromkeys(
    _CORRIDOR_POSITIONS, "bigint"
)
_PRICE_DROP_SCHEMA = TABLE_SCHEMAS["stored_prices"] | {
    "previous_date": "date",
    "previous_price": MONEY,
}


def stream_corridor_monitor(
    spark: SparkSession, source: Source, **options
) -> DataFrame:
    """Count incoming prices below, inside and above the corridor, per day and price list.

    The running counts take little space, so they are kept in Spark's state store.
    """
    job = StreamJob.open("corridor_monitor", "offers", spark, source, **options)
    table = StateTable(job.run.folder / "corridor_counts", _CORRIDOR_COUNTS_SCHEMA)
    position = F.when(F.col("svss") > 0, F.col("side")).otherwise(NO_COST)
    counts = (
        with_corridor_side(job.rows, job.run.tables)
        .groupBy(*_LIST_DAY_SCHEMA)
        .agg(
            *(F.count_if(position == name).alias(name) for name in _CORRIDOR_POSITIONS)
        )
    )
    # Do not skip a replayed batch: the state store only advances when the batch is consumed.
    job.drain(
        counts, lambda _, updated: table.upsert(updated, _merge_latest_counts), "update"
    )
    return table.read()


def stream_price_drops(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Report primary offers priced below their list's latest stored price from an earlier day."""
    job = StreamJob.open("price_drops", "offers", spark, source, **options)
    table = StateTable(
        job.run.folder / "price_drops", _PRICE_DROP_SCHEMA, day="dateprice"
    )
    history = job.run.tables.stored_prices.where(F.col("price") > 0)

    def process_batch(write_id: WriteId, accepted: DataFrame) -> None:
        with scratch_folder(spark) as scratch:
            min_prices = accepted.groupBy(*PRICE_KEY).agg(F.min("price").alias("price"))
            min_prices = scratch.save(min_prices, "lowest")
            if days := collect_distinct_days(min_prices, "dateprice"):
                prior_prices = history.where(F.col("dateprice") < days[-1])
                table.merge(
                    write_id,
                    _find_price_drops(min_prices, prior_prices),
                    _merge_largest_drops,
                    days,
                )

    primary_offers = job.rows.where(F.col("lvl") == PRIMARY_LEVEL)
    job.drain(filter_plausible_prices(primary_offers, job.run.tables), process_batch)
    return table.read()


def _find_price_drops(min_prices: DataFrame, history: DataFrame) -> DataFrame:
    """Return prices below the previous price. Only history with matching keys is shuffled."""
    join_keys = ["kodpost", "product_id"]
    matched_history = lookup(
        history, min_prices.select(*join_keys), join_keys, "left_semi"
    )
    return (
        as_of_join(min_prices, matched_history, join_keys, "dateprice", same_day=False)
        .where("price < state.price")
        .selectExpr(
            "*", "state.dateprice as previous_date", "state.price as previous_price"
        )
        .drop("state")
    )


def _merge_latest_counts(stored: DataFrame, updated: DataFrame) -> DataFrame:
    """Keep the latest counts per day and price list. Counts only increase, so take the maximum."""
    combined = stored.unionByName(updated)
    return combined.groupBy(*_LIST_DAY_SCHEMA).agg(
        *(F.max(name).alias(name) for name in _CORRIDOR_POSITIONS)
    )


def _merge_largest_drops(stored: DataFrame, drops: DataFrame) -> DataFrame:
    combined = stored.unionByName(drops)
    return combined.groupBy(*PRICE_KEY, "previous_date", "previous_price").agg(
        F.min("price").alias("price")
    )
