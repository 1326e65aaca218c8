"""Archive processed files. The inbox is never modified."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.dates import utc_clock
from pricetide.plans.loading import (
    get_processed_file_ids,
    get_pending_files,
    is_from_source,
)
from pricetide.plans.run import Run
from pricetide.sources.tables import Source
from pricetide.stores.folder import scratch_folder


def archive_processed_files(
    spark: SparkSession, source: Source, **options
) -> DataFrame:
    """Copy mappings and feeds to the archive table by day, skipping files already archived.

    Returns the `archived` flag and `archive_path` for every inbox file.
    """
    run = Run.open(spark, source, **options)
    archive_files(run)
    archived = run.store.archive.read().where(is_from_source(run))
    return run.tables.inbox_files.join(archived, "file_id", "left").select(
        "file_id", F.isnotnull("archive_path").alias("archived"), "archive_path"
    )


def archive_files(run: Run) -> int:
    """Archive pending mappings and feeds, and return the number of files archived."""
    archive = run.store.archive
    metadata_columns = {
        "source": F.lit(run.source),
        "run_at": F.lit(run.at),
        "archive_path": archive_path(),
        "day": utc_clock("arrived_at").cast("date"),
    }
    with scratch_folder(run.spark) as scratch:
        pending_files = get_pending_files(
            run.tables, get_processed_file_ids(run, archive), scratch
        )
        return archive.append(pending_files.withColumns(metadata_columns))


def archive_path() -> Column:
    """Build `<site>/parsed/<day>/<name>`, adding the arrival time to the file or folder name."""
    arrived_at = utc_clock("arrived_at")
    day = F.format_string(
        "%04d%02d%02d", F.year(arrived_at), F.month(arrived_at), F.day(arrived_at)
    )
    time = F.format_string(
        "%02d%02d%02d", F.hour(arrived_at), F.minute(arrived_at), F.second(arrived_at)
    )
    timestamp_suffix = F.concat(F.lit("_"), day, F.lit("_"), time)
    extension = F.regexp_extract("file_name", r"\.[^.]*+\z", 0)
    stem = F.left("file_name", F.length("file_name") - F.length(extension))
    name = F.when(
        F.isnull("folder"), F.concat(stem, timestamp_suffix, extension)
    ).otherwise(F.concat("folder", timestamp_suffix, F.lit("/"), "file_name"))
    return F.concat_ws("/", "site", F.lit("parsed"), day, name)
