"""Jobs that load a whole inbox of mixed-layout files into staging."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.layouts import ALL_LAYOUTS, WORKBOOK_LAYOUTS, CodeMapping
from pricetide.layouts.base import Layout
from pricetide.layouts.inbox import Inbox
from pricetide.operators.joins import lookup_unbounded
from pricetide.plans.loading import stage_offers
from pricetide.plans.run import Run
from pricetide.schemas import (
    FILE_COUNT_SCHEMA,
    OFFER_SCHEMA,
    TABLE_SCHEMAS,
    empty_dataframe,
)
from pricetide.sources.tables import Source
from pricetide.stores.folder import scratch_folder


def ingest_mixed_feeds(
    spark: SparkSession,
    source: Source,
    layouts: Sequence[type[Layout]] = ALL_LAYOUTS,
    **options
) -> DataFrame:
    """Load each file according to its layout, using links extracted from the whole inbox.

    Writes the quarantine, both link tables and staging, and returns the staged offers.
    """
    run = Run.open(spark, source, **options)
    offers = stage_offers(
        run, Inbox(run.tables, layouts, run.settings), open_workbooks=True
    )
    return offers.select("file_id", *OFFER_SCHEMA)


def ingest_raw_workbooks(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Load workbooks delivered as raw XLS or XLSX bytes, ignoring `sheet_cells`."""
    run = Run.open(spark, source, **options)
    tables = run.tables.replace(
        inbox_files=run.tables.inbox_files.where(F.isnotnull("content")),
        sheet_cells=empty_dataframe(spark, TABLE_SCHEMAS["sheet_cells"]),
    )
    inbox = Inbox(tables, [CodeMapping, *WORKBOOK_LAYOUTS], run.settings)
    offers = stage_offers(run, inbox, open_workbooks=True)
    return offers.select(
        "file_id", "layout", "code", "price", "id1", "id2", "mask", "dateprice"
    )


def file_load_counts(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Load the inbox and count the staged offers per file, including files with none."""
    run = Run.open(spark, source, **options)
    inbox = Inbox(run.tables, settings=run.settings)
    return count_offers_per_file(
        inbox.routed, stage_offers(run, inbox, open_workbooks=True)
    )


def report_load_errors(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Write and return the inbox's error log: each rejected file and row, with the reason.

    `raw_text` holds the full rejected record or sheet row, so that it can be shown to the sender.
    Row 0 with no sheet denotes a whole file, whose `error` explains why it could not be read.
    """
    run = Run.open(spark, source, **options)
    error_log = run.store.load_errors
    with scratch_folder(spark) as scratch:
        inbox = Inbox(run.tables, settings=run.settings)
        listings = inbox.save_listings(scratch, open_workbooks=True)
        error_log.add(
            run.id, listings.error_log(scratch.save(listings.rejects(), "rejects"))
        )
    return error_log.read(run.id)


def count_offers_per_file(routed_files: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the `status`, `layout` and number of `offers` for each routed file."""
    counts = offers.groupBy("file_id").agg(F.count("*").alias("offers"))
    files_with_counts = lookup_unbounded(routed_files, counts, ["file_id"], "left")
    return files_with_counts.fillna({"offers": 0}).select(*FILE_COUNT_SCHEMA)
