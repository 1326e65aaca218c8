"""Data quality reports for delivery problems that do not cause load errors."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetide.layouts import FEED_LAYOUTS, WORKBOOK_LAYOUTS
from pricetide.layouts.inbox import Inbox
from pricetide.operators.joins import lookup
from pricetide.operators.outside_keys import get_resolvable_keys
from pricetide.operators.routing import FEED
from pricetide.schemas import OFFER_SALT_COLUMNS, ORIGIN_SCHEMA
from pricetide.settings import SiteSettings
from pricetide.sources.tables import Source, Tables
from pricetide.stores.folder import Folder, checkpoint_result, scratch_folder


def find_unresolved_listings(
    spark: SparkSession, source: Source, settings: SiteSettings = SiteSettings()
) -> DataFrame:
    """List the external keys that no stored link resolves, with counts of the dropped listings.

    This is the backlog for code mappings. A key's `kind` is a competitor code, a platform key, a
    barcode, or a seller with no competitor in the catalog. A marketplace listing has two keys; it
    is dropped only if neither resolves, and is then counted under both.
    """
    tables = Tables.open(spark, source)
    layouts = [layout for layout in FEED_LAYOUTS if layout.outside_keys]
    with scratch_folder(spark) as scratch:
        listings = Inbox(tables, layouts, settings).save_listings(
            scratch, open_workbooks=True
        )
        listing_keys = (
            layout.outside_keys(listings.readable(layout).where("wanted"), tables)
            for layout in listings.layouts
        )
        listing_keys = reduce(
            DataFrame.union,
            (df.select(*ORIGIN_SCHEMA, "dateprice", "key") for df in listing_keys),
        )
        resolvable_keys = get_resolvable_keys(tables).withColumn(
            "resolves", F.lit(True)
        )
        return checkpoint_result(
            lookup(
                listing_keys.distinct(),
                resolvable_keys,
                ["key"],
                "left",
                spread_by=OFFER_SALT_COLUMNS,
            )
            .withColumn(
                "ways", F.count("resolves").over(Window.partitionBy(*ORIGIN_SCHEMA))
            )
            .where("ways = 0")
            .groupBy("key")
            .agg(
                F.count("*").alias("listings"),
                F.count_distinct("file_id").alias("files"),
                F.max("dateprice").alias("last_date"),
            )
            .select("key.*", "listings", "files", "last_date")
        )


def find_duplicate_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """List feeds that duplicate an earlier file with the same site and mask, under any name.

    A duplicate is counted twice in stock averages, and makes stale prices look current if its
    layout dates them by arrival. Readable workbooks are compared by their cells, whether they
    arrived already decoded, as XLS or as XLSX. Other files are compared by their bytes.
    """
    with scratch_folder(spark) as scratch:
        files = checkpoint_result(
            _fingerprint_feeds(Tables.open(spark, source), scratch)
        )
    first_arrivals = files.groupBy("same").agg(
        F.min(F.struct("arrived_at", "file_id")).alias("first")
    )
    return (
        lookup(files, first_arrivals, ["same"], spread_by=["file_id"])
        .where("file_id != first.file_id")
        .selectExpr(
            "file_id",
            "site",
            "mask",
            "arrived_at",
            "first.file_id as first_file_id",
            "first.arrived_at as first_arrived_at",
        )
    )


def _fingerprint_feeds(tables: Tables, scratch: Folder) -> DataFrame:
    """Return the non-empty feeds with a deduplication key in the `same` column."""
    inbox = Inbox(tables, WORKBOOK_LAYOUTS)
    deliveries = inbox.opened(scratch)
    cells = deliveries.tables.sheet_cells
    checksum = F.bit_xor(F.xxhash64(*cells.drop("file_id").columns))
    cell_hashes = cells.groupBy("file_id").agg(
        F.concat_ws(":", F.count("*"), checksum).alias("cells")
    )
    content_hash = F.when(F.length("content") > 0, F.sha2("content", 256)).alias(
        "bytes"
    )
    # In a folder delivery the file name identifies the branch; two branches may have identical data.
    branch = F.when(F.isnotnull("folder"), F.col("file_name")).alias("branch")
    fingerprint = F.coalesce("cells", "bytes")
    return (
        inbox.routed.where(F.col("status") == FEED)
        .select("file_id", "site", "mask", "arrived_at", branch, content_hash)
        .join(
            cell_hashes.join(deliveries.workbooks, "file_id", "left_semi"),
            "file_id",
            "left",
        )
        .where(fingerprint.isNotNull())
        .withColumn(
            "same", F.struct("site", "mask", "branch", fingerprint.alias("fingerprint"))
        )
        .drop("branch", "bytes", "cells")
    )
