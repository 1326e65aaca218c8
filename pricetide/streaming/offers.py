"""Streaming jobs that publish staged offers. A run (one `run_at`) may span many micro-batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetide.functions.dates import utc_clock
from pricetide.operators.catalog import with_price_lists
from pricetide.operators.freshness import COMPLETE_ABOVE, advance_lists
from pricetide.operators.links import extract_competitor_links, merge_last_seen
from pricetide.operators.prices import (
    PRIMARY_LEVEL,
    QUOTE_KEY,
    get_lowest_fallbacks,
    merge_lowest,
    filter_plausible_prices,
)
from pricetide.operators.stocks import blend_runs, stock_totals
from pricetide.schemas import STOCK_KEY, TABLE_SCHEMAS
from pricetide.session import run_concurrently
from pricetide.sources.tables import Source
from pricetide.stores.tables import StateTable, WriteId, collect_distinct_days
from pricetide.streaming.runner import StreamJob

_QUOTE_SCHEMA = {
    name: TABLE_SCHEMAS["offers"][name]
    for name in ("run_at", *QUOTE_KEY, "mask", "lvl", "price")
}

_STOCK_TOTAL_SCHEMA = {
    "run_at": "timestamp",
    **{name: TABLE_SCHEMAS["stored_stocks"][name] for name in STOCK_KEY},
    "units": "bigint",
    "reports": "bigint",
}

_DELIVERY_SCHEMA = {"run_day": "date", "run_at": "timestamp", "kodpost": "bigint"}
_DELIVERED_CODE_SCHEMA = _DELIVERY_SCHEMA | {"code": "string", "dateprice": "date"}
_DELIVERY_STATE_SCHEMA = _DELIVERED_CODE_SCHEMA | {"completed_in": "bigint"}


def stream_min_prices(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Incrementally update the price store and return it.

    Primary prices are final and merge directly into a running minimum. A fallback price can be
    superseded by a late primary offer from the same run, so the stream tracks each quote's lowest
    fallback and whether it has a primary offer. Affected days are recomputed from both tables.
    """
    job = StreamJob.open("min_prices", "offers", spark, source, **options)
    folder, tables = job.run.folder, job.run.tables
    primary_prices = StateTable(
        folder / "primary_prices", TABLE_SCHEMAS["stored_prices"], day="dateprice"
    )
    quotes = StateTable(folder / "quotes", _QUOTE_SCHEMA, day="dateprice")
    prices = job.run.store.parquet_state("stored_prices")

    def process_batch(write_id: WriteId, offers: DataFrame) -> None:
        days = collect_distinct_days(offers, "dateprice")
        primary_offers = filter_plausible_prices(
            offers.where(F.col("lvl") == PRIMARY_LEVEL), tables
        )
        run_concurrently(
            spark,
            lambda: primary_prices.merge(write_id, primary_offers, merge_lowest, days),
            lambda: quotes.merge(write_id, offers, _merge_quotes, days),
        )
        fallbacks = filter_plausible_prices(
            get_lowest_fallbacks(quotes.read(days), ["run_at"]), tables
        )
        prices.rebuild(
            write_id,
            days,
            primary_prices.read(days).unionByName(fallbacks),
            merge_lowest,
        )

    job.drain(
        job.rows.where(F.col("lvl") >= PRIMARY_LEVEL).select(*_QUOTE_SCHEMA),
        process_batch,
    )
    return prices.read()


def stream_stock_blend(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Incrementally update the stock store and return it.

    A late offer changes its run's mean and every subsequent blended value. The stream therefore
    stores per-run totals and recomputes the affected days from their initial stock.
    """
    job = StreamJob.open("stock_blend", "offers", spark, source, **options)
    totals = StateTable(
        job.run.folder / "stock_totals", _STOCK_TOTAL_SCHEMA, day="datestock"
    )
    stocks = job.run.store.parquet_state("stored_stocks")

    def process_batch(write_id: WriteId, offers: DataFrame) -> None:
        totals.merge(
            write_id,
            stock_totals(offers, job.run.tables, run_key=["run_at"]),
            _merge_stock_totals,
        )
        days = totals.last_touched_days()
        stocks.rebuild(write_id, days, totals.read(days), blend_runs)

    job.drain(
        job.rows.where(F.isnotnull("qnt")).drop("code", "price", "extcode", "lvl"),
        process_batch,
    )
    return stocks.read()


def stream_freshness(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Advance each list's `lastupd` as soon as a run is complete for it, and count those runs.

    Each batch reads only the state partitions for its own run dates. A delivery records the ID
    of the batch that completed it, so it is counted once even if more rows arrive later.
    """
    job = StreamJob.open("freshness", "offers", spark, source, **options)
    tables = job.run.tables
    deliveries = StateTable(
        job.run.folder / "delivered_codes", _DELIVERY_STATE_SCHEMA, day="run_day"
    )
    price_lists = job.run.store.parquet_state("price_lists", complete_runs="bigint")

    def process_batch(write_id: WriteId, delivered: DataFrame) -> None:
        deliveries.merge(
            write_id, delivered, partial(_merge_deliveries, batch=write_id.batch)
        )
        progress = (
            deliveries.read(deliveries.last_touched_days())
            .where(F.isnotnull("completed_in"))
            .groupBy("kodpost")
            .agg(
                F.max("dateprice").alias("delivered"),
                F.count_if(F.col("completed_in") == write_id.batch).alias(
                    "complete_runs"
                ),
            )
        )
        price_lists.merge(
            write_id, progress, partial(_merge_progress, price_lists=tables.price_lists)
        )

    dated_offers = job.rows.withColumn("run_day", utc_clock("run_at").cast("date"))
    job.drain(
        with_price_lists(dated_offers, tables.feed_formats).select(
            *_DELIVERED_CODE_SCHEMA
        ),
        process_batch,
    )
    return (
        price_lists.read()
        .select("kodpost", "lastupd", "complete_runs")
        .fillna({"complete_runs": 0})
    )


def stream_competitor_links(
    spark: SparkSession, source: Source, **options
) -> DataFrame:
    """Upsert competitor code links, dated by the run they were last seen in; return all links."""
    job = StreamJob.open("competitor_links", "offers", spark, source, **options)
    links = job.run.store.state("competitor_links")

    def process_batch(_: WriteId, offers: DataFrame) -> None:
        links.upsert(
            extract_competitor_links(offers, job.run.tables, "run_at"), merge_last_seen
        )

    job.drain(
        job.rows.select("run_at", "code", "extcode", "mask", "id1", "id2"),
        process_batch,
    )
    return links.read()


def _merge_quotes(stored: DataFrame, offers: DataFrame) -> DataFrame:
    """Reduce a quote's primary offers to one marker row, and its fallbacks to the min per mask."""
    is_fallback = F.col("lvl") > PRIMARY_LEVEL
    normalized_cols = {
        name: F.when(is_fallback, F.col(name)) for name in ("mask", "price")
    }
    normalized_cols["lvl"] = PRIMARY_LEVEL + is_fallback.cast("int")
    return (
        stored.unionByName(offers.withColumns(normalized_cols))
        .groupBy("run_at", *QUOTE_KEY, "mask", "lvl")
        .agg(F.min("price").alias("price"))
    )


def _merge_stock_totals(stored: DataFrame, totals: DataFrame) -> DataFrame:
    return (
        stored.unionByName(totals)
        .groupBy("run_at", *STOCK_KEY)
        .agg(F.sum("units").alias("units"), F.sum("reports").alias("reports"))
    )


def _merge_deliveries(stored: DataFrame, delivered: DataFrame, batch: int) -> DataFrame:
    """Track a delivery's codes until it is complete, then keep one row with its latest date.

    An exact completeness check needs `COMPLETE_ABOVE + 2` codes: one extra to exceed the threshold,
    and another because a null code is not counted.
    """
    delivery_window = Window.partitionBy(*_DELIVERY_SCHEMA)
    rank_window = delivery_window.orderBy(
        F.desc("completed_in"), F.desc("dateprice"), "code"
    )
    completion_batch = F.when(
        F.count("code").over(delivery_window) > COMPLETE_ABOVE, batch
    )
    return (
        stored.unionByName(delivered, allowMissingColumns=True)
        .groupBy(*_DELIVERY_SCHEMA, "code")
        .agg(
            F.max("dateprice").alias("dateprice"),
            F.max("completed_in").alias("completed_in"),
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= COMPLETE_ABOVE + 2)
        .withColumn(
            "completed_in",
            F.coalesce(F.max("completed_in").over(delivery_window), completion_batch),
        )
        .withColumn("code", F.when(F.isnull("completed_in"), F.col("code")))
        .groupBy(*_DELIVERY_SCHEMA, "code", "completed_in")
        .agg(F.max("dateprice").alias("dateprice"))
    )


def _merge_progress(
    stored: DataFrame, progress: DataFrame, price_lists: DataFrame
) -> DataFrame:
    totals = (
        stored.select("kodpost", "complete_runs")
        .unionByName(progress, allowMissingColumns=True)
        .groupBy("kodpost")
        .agg(
            F.max("delivered").alias("delivered"),
            F.sum("complete_runs").alias("complete_runs"),
        )
    )
    return advance_lists(stored, totals, price_lists)
