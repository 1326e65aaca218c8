"""Jobs that expose file routing, decoded records and unreadable rows."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.layouts import (
    DBF_LAYOUTS,
    POSITIONAL_LAYOUTS,
    RECORD_LAYOUTS,
    WORKBOOK_LAYOUTS,
    Iacsv,
    SklitClient,
)
from pricetide.layouts.base import Layout
from pricetide.layouts.inbox import Inbox, route
from pricetide.operators.joins import lookup
from pricetide.operators.resolution import PLATFORM_KEY, select_smallest_min_order
from pricetide.plans.run import Run
from pricetide.settings import SiteSettings
from pricetide.sources import xls, xlsx
from pricetide.sources.tables import Source, Tables
from pricetide.sources.workbooks import decode_workbooks, has_signature

logger = logging.getLogger(__name__)


def route_inbox(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each inbox file as a code mapping, a feed with a given layout, or skipped."""
    routed = route(Tables.open(spark, source))
    return routed.select("file_id", "status", "idrival", "mask", "layout")


def scan_header_csv(spark: SparkSession, source: Source) -> DataFrame:
    """Parse quoted CSV files into a common set of string columns, regardless of their headers."""
    records = _read_valid_records(spark, source, [Iacsv])
    return records.selectExpr("file_id", "row_no as record_no", *Iacsv.csv.columns)


def scan_positional_text(spark: SparkSession, source: Source) -> DataFrame:
    """Parse unquoted text files into numbered lines, each with an array of fields."""
    lines = _read_valid_records(spark, source, POSITIONAL_LAYOUTS)
    return lines.selectExpr("file_id", "row_no as line_no", "layout", "fields")


def decode_dbf_records(spark: SparkSession, source: Source) -> DataFrame:
    """Decode DBF files into typed records."""
    columns = dict.fromkeys(
        name for layout in DBF_LAYOUTS for name in layout.dbf.columns
    )
    records = _read_valid_records(spark, source, DBF_LAYOUTS)
    return records.selectExpr("file_id", "row_no as record_no", "layout", *columns)


def decode_xls_cells(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Decode XLS workbooks, detected by signature, into typed cells; report corrupt files."""
    return _decode_cells(Run.open(spark, source, **options), "xls", xls.SIGNATURE)


def decode_xlsx_cells(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Decode XLSX workbooks, detected by signature, into typed cells; report other archives."""
    return _decode_cells(Run.open(spark, source, **options), "xlsx", xlsx.SIGNATURE)


def quarantine_text_rows(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Quarantine unreadable text and DBF records. Record 0 denotes the whole file."""
    rejects = _quarantine(Run.open(spark, source, **options), RECORD_LAYOUTS)
    return rejects.selectExpr("file_id", "row_no as record_no", "layout", "reason")


def quarantine_sheet_rows(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Quarantine sheet rows with an offer rejected for an unreadable price, date, banner or key."""
    rejects = _quarantine(Run.open(spark, source, **options), WORKBOOK_LAYOUTS)
    return rejects.select("file_id", "sheet", "row_no", "layout", "reason")


def best_listing(
    spark: SparkSession, source: Source, settings: SiteSettings = SiteSettings()
) -> DataFrame:
    """Select the regular lot with the lowest minimum order per marketplace file, known seller and item."""
    tables = Tables.open(spark, source)
    listings = Inbox(tables, [SklitClient], settings).listings().all()
    known_listings = SklitClient(settings).known_listings(listings, tables.feed_formats)
    return select_smallest_min_order(
        known_listings, ["file_id", "id1", *PLATFORM_KEY, "extcode"]
    ).selectExpr(
        "file_id",
        "int(id1) as id_p",
        "int(product_id) as id_name",
        "int(producer_id) as id_mak",
        "extcode as kod",
        "min_order as zakaz_min",
        "price",
    )


def _read_valid_records(
    spark: SparkSession, source: Source, layouts: Sequence[type[Layout]]
) -> DataFrame:
    return (
        Inbox(Tables.open(spark, source), layouts).records().where(~F.col("unreadable"))
    )


def _decode_cells(run: Run, file_format: str, signature: bytes) -> DataFrame:
    decoded = decode_workbooks(
        run.tables.inbox_files.where(has_signature(signature)), run.folder
    )
    report = run.store.unreadable_workbooks
    write_id = run.id.of_step(file_format)
    if failure_count := report.add(write_id, decoded.failures):
        logger.warning(
            "%d %s files are unreadable; see %s",
            failure_count,
            file_format,
            report.folder.path,
        )
    return lookup(
        decoded.cells, report.read(write_id).select("file_id"), ["file_id"], "left_anti"
    )


def _quarantine(run: Run, layouts: Sequence[type[Layout]]) -> DataFrame:
    inbox = Inbox(run.tables, layouts, run.settings)
    run.store.quarantine.add(run.id, inbox.listings().rejects())
    return run.store.quarantine.read(run.id)
