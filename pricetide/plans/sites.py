"""The main job: ingest a site's inbox and update its link, price, stock and freshness tables."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pricetide.layouts import ALL_LAYOUTS
from pricetide.layouts.base import Layout
from pricetide.layouts.inbox import (
    Inbox,
    Listings,
    stage_files,
    get_site_files,
    parse_workbooks_by_site,
)
from pricetide.plans.ingest import count_offers_per_file
from pricetide.plans.loading import (
    get_processed_file_ids,
    get_pending_files,
    stage_offers,
)
from pricetide.plans.publishing import PUBLISHERS, Publisher, publish
from pricetide.plans.run import Run
from pricetide.session import run_isolating_failures, raise_failures
from pricetide.settings import DEFAULT_SITES, SettingsError, Sites, SiteSettings
from pricetide.sources.tables import Source, Tables
from pricetide.stores.folder import Folder, scratch_folder

logger = logging.getLogger(__name__)

_WRITTEN_COLUMNS = {
    "competitor_links": "links_written",
    "stored_prices": "prices_written",
    "stored_stocks": "stocks_written",
    "price_lists": "lists_advanced",
}
_COUNT_COLUMNS = ["files", "offers", *_WRITTEN_COLUMNS.values()]
_SITE_REPORT_SCHEMA = pa.schema(
    {"site": pa.string()} | dict.fromkeys(_COUNT_COLUMNS, pa.int64())
)


@dataclass(frozen=True)
class RunReport:
    """Summary of a run: loaded file and offer counts, and each publisher's row count or error."""

    files: int | None = None
    offers: int | None = None
    written: Mapping[str, int] = field(default_factory=dict)
    failures: Mapping[str, Exception] = field(default_factory=dict)


def run_site(
    run: Run,
    layouts: Sequence[type[Layout]] = ALL_LAYOUTS,
    publishers: Mapping[str, Publisher] = PUBLISHERS,
    gathered: DataFrame | None = None,
    listed: Listings | None = None,
) -> RunReport:
    """Load unprocessed files and publish their offers.

    Recording the files as processed is the commit point. If a run stops before it, the files are
    reloaded. If it stops afterwards, or a publisher fails, the next run first resumes it from
    staging. Stock updates are order-dependent, so a publisher that fails again is skipped for
    later runs.

    Callers that prepare several sites at once can pass the staged files as `gathered` and the
    parsed workbook listings as `listed`. Otherwise, both are computed here.
    """
    store = run.store
    if store.processed_files.log.latest().rows_written(run.id) is None:
        _load_new_files(run, layouts, gathered, listed)
    if not run.settings.collect_stocks:
        publishers = {
            name: publisher
            for name, publisher in publishers.items()
            if name != "stored_stocks"
        }
    failures: dict[str, Exception] = {}
    finished_runs = store.finished_runs.latest().writers
    for loaded_at in store.processed_files.log.latest().writers:
        if loaded_at == run.id.writer:
            break
        if loaded_at not in finished_runs:
            unfinished_run = replace(run, at=datetime.fromisoformat(loaded_at))
            failures = dict(
                _publish_staged(unfinished_run, publishers, failures).failures
            )
    return _publish_staged(run, publishers, failures)


def run_site_batch(
    spark: SparkSession,
    source: Source,
    settings: SiteSettings = SiteSettings(collect_stocks=True),
    **options,
) -> DataFrame:
    """Process the whole inbox as a single site and return the updated price store.

    Per-file row counts are stored in `processed_files`; per-publisher row counts are logged and
    stored with each table's commit. Publisher errors are raised together once all have finished.
    """
    require_persistent_journal(settings, options.get("output_dir"))
    run = Run.open(spark, source, settings=settings, **options)
    raise_failures(run_site(run).failures)
    return run.store.state("stored_prices").read()


def run_all_sites(
    spark: SparkSession,
    source: Source,
    sites: Sites = DEFAULT_SITES,
    output_dir: str | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Run each site with its own files, settings and tables, and return per-site counts.

    Inbox routing, file reads and workbook parsing are shared across sites, except those with their
    own database catalog. Failures are logged and leave the affected counts null; other sites
    continue.
    """
    shared_run = Run.open(spark, source, output_dir=output_dir, run_at=run_at)
    site_names = [
        site
        for (site,) in shared_run.tables.inbox_files.select("site").distinct().collect()
    ]

    def prepare_run(site: str) -> tuple[Run, list[DataFrame]]:
        settings = sites.settings(site)
        require_persistent_journal(settings, output_dir)
        folder = site_folder(shared_run.folder, site)
        run = Run(of_site(shared_run.tables, site), folder, settings, shared_run.at)
        return run, get_processed_file_ids(run, run.store.processed_files)

    prepared, _ = run_isolating_failures(
        spark, {site: partial(prepare_run, site) for site in site_names}
    )
    processed_ids = [
        ids for _, site_file_ids in prepared.values() for ids in site_file_ids
    ]
    with scratch_folder(spark) as scratch:
        files = stage_files(
            get_pending_files(shared_run.tables, processed_ids, scratch),
            ALL_LAYOUTS,
            scratch,
        )
        shared_catalog_sites = sorted(
            site for site, (run, _) in prepared.items() if not run.database
        )
        listings_by_site = _extract_shared_listings(
            shared_run, files, shared_catalog_sites, scratch
        )

        def process_site(site: str, run: Run) -> RunReport:
            site_files = (
                get_site_files(files, site) if site in shared_catalog_sites else None
            )
            return run_site(run, gathered=site_files, listed=listings_by_site.get(site))

        steps = {
            site: partial(process_site, site, run)
            for site, (run, _) in prepared.items()
        }
        reports, _ = run_isolating_failures(spark, steps)
    rows = [{"site": site} for site in site_names if site not in reports]
    for site, report in reports.items():
        row_counts = {
            _WRITTEN_COLUMNS[table]: count for table, count in report.written.items()
        }
        rows.append(
            {"site": site, "files": report.files, "offers": report.offers} | row_counts
        )
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, _SITE_REPORT_SCHEMA).sort_by("site")
    )


def get_failed_sites(report: DataFrame, sites: Sites) -> list[str]:
    """Return the sites that are missing an expected count in the `run_all_sites` report."""

    def has_failed(row: Row) -> bool:
        missing = {name for name, count in row.asDict().items() if count is None}
        if missing == {"stocks_written"}:
            return sites.settings(row.site).collect_stocks
        return bool(missing)

    return [row.site for row in report.toLocalIterator() if has_failed(row)]


def of_site(tables: Tables, site: str) -> Tables:
    """Return the tables with the inbox filtered to one site."""
    return tables.replace(inbox_files=tables.inbox_files.where(F.col("site") == site))


def site_folder(root: Folder, site: str) -> Folder:
    """Return a site's folder for `run_all_sites`, escaping the name to prevent path traversal."""
    return root / f"site-{quote(site, safe='')}"


def require_persistent_journal(settings: SiteSettings, output_dir: str | None) -> None:
    """Raise if a database is configured without an output folder to track processed files in."""
    if settings.database_url and not output_dir:
        raise SettingsError(
            "a site with a database needs an output folder to record its files in"
        )


def _extract_shared_listings(
    shared_run: Run, files: DataFrame, sites: Sequence[str], scratch: Folder
) -> Mapping[str, Listings]:
    """Parse the sites' workbooks together, returning an empty mapping on failure.

    Each site then falls back to parsing its own workbooks, so only the faulty site fails.
    """
    try:
        return parse_workbooks_by_site(shared_run.tables, files, sites, scratch)
    except Exception:
        logger.exception("listing the workbooks of all sites together failed")
        return {}


def _load_new_files(
    run: Run,
    layouts: Sequence[type[Layout]],
    files: DataFrame | None,
    listed: Listings | None,
) -> None:
    processed = run.store.processed_files
    with scratch_folder(run.spark) as scratch:
        if files is None:
            pending = get_pending_files(
                run.tables, get_processed_file_ids(run, processed), scratch, layouts
            )
            files = stage_files(pending, layouts, scratch)
        inbox = Inbox(run.tables, layouts, run.settings, files, listed)
        counts = count_offers_per_file(
            files, stage_offers(run, inbox, open_workbooks=True)
        )
        processed.add(run.id, counts.withColumn("source", F.lit(run.source)))


def _publish_staged(
    run: Run,
    publishers: Mapping[str, Publisher],
    prior_failures: Mapping[str, Exception],
) -> RunReport:
    store = run.store
    file_count = store.processed_files.log.latest().rows_written(run.id)
    offer_count = store.staging.log.latest().rows_written(run.id)
    active_publishers = {
        name: publisher
        for name, publisher in publishers.items()
        if name not in prior_failures
    }
    rows_written = dict.fromkeys(active_publishers, 0)
    failures = {}
    if offer_count:
        rows_written, failures = publish(
            run, store.staging.read(run.id), active_publishers
        )
    report = RunReport(
        file_count, offer_count, rows_written, {**prior_failures, **failures}
    )
    finished_runs = store.finished_runs.latest()
    if not report.failures and finished_runs.rows_written(run.id) is None:
        store.finished_runs.append(finished_runs, run.id, offer_count, {})
    logger.info("run %s in %s: %s", run.id.writer, run.folder.path, report)
    return report
