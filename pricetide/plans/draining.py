"""Incremental inbox processing: load, publish and archive in one job."""

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetide.operators.joins import lookup_unbounded
from pricetide.plans.archive import archive_files
from pricetide.plans.run import Run
from pricetide.plans.sites import RunReport, require_persistent_journal, run_site
from pricetide.session import run_isolating_failures, raise_failures
from pricetide.settings import SiteSettings
from pricetide.sources.tables import Source

LATER = "later"

_FILE_KEY = ["source", "file_id"]


def run_and_archive(run: Run) -> RunReport:
    """Load, publish and archive new files, reporting the archive step in `written["archive"]`.

    A publisher failure does not block archiving. Files left unarchived by a failure are archived
    by the next run without being reloaded.
    """
    report = run_site(run)
    written, failures = run_isolating_failures(
        run.spark, {"archive": partial(archive_files, run)}
    )
    return replace(
        report,
        written={**report.written, **written},
        failures={**report.failures, **failures},
    )


def drain_inbox(
    spark: SparkSession,
    source: Source,
    settings: SiteSettings = SiteSettings(collect_stocks=True),
    **options,
) -> DataFrame:
    """Process `inbox_files` in one run and `later_files` in the next, and report on every file.

    The runs share state only through stored tables, so the second uses the links that the first
    saved. Each file's row has its number of staged `offers` and, unless it was skipped, the
    `run_no` and `archive_path` under which it was archived. Failures are raised after both runs.
    """
    require_persistent_journal(settings, options.get("output_dir"))
    first_run = Run.open(spark, source, settings=settings, **options)
    tables = first_run.inputs
    later_tables = tables.replace(
        inbox_files=tables.later_files, sheet_cells=tables.later_cells
    )
    # Runs are identified by timestamp, so the second run needs a distinct one.
    second_run = replace(
        first_run,
        inputs=later_tables,
        source=LATER,
        at=first_run.at + timedelta(microseconds=1),
    )
    failures = {
        f"{step} of {run.source}": error
        for run in (first_run, second_run)
        for step, error in run_and_archive(run).failures.items()
    }
    raise_failures(failures)

    first_files, later_files = (
        run.tables.inbox_files.select(F.lit(run.source).alias("source"), "file_id")
        for run in (first_run, second_run)
    )
    archive = first_run.store.archive.read()
    run_no = F.row_number().over(Window.orderBy("run_at"))
    runs = archive.select("run_at").distinct().withColumn("run_no", run_no)
    archived = archive.join(F.broadcast(runs), "run_at")
    files = lookup_unbounded(
        first_files.union(later_files), archived, _FILE_KEY, "left"
    )
    files = lookup_unbounded(
        files, first_run.store.processed_files.read(), _FILE_KEY, "left"
    )
    offer_count = F.zeroifnull("offers").alias("offers")
    return files.select(*_FILE_KEY, "run_no", offer_count, "archive_path")
