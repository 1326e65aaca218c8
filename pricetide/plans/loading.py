"""Shared steps for load jobs: selecting new files and writing their rejects, links and offers."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.layouts.base import Layout
from pricetide.layouts.inbox import Inbox, Listings, route
from pricetide.operators.joins import lookup_unbounded
from pricetide.operators.links import merge_links
from pricetide.operators.routing import PROCESSED_STATUSES
from pricetide.plans.run import INBOX, Run
from pricetide.session import map_concurrently, run_concurrently
from pricetide.sources.tables import Tables
from pricetide.stores.folder import Folder, scratch_folder
from pricetide.stores.tables import Journal

COMPETITOR_LINKS = "competitor_links"
PLATFORM_LINKS = "platform_links"


def is_from_source(run: Run) -> Column:
    """Return a predicate matching journal rows for files from the run's source."""
    return F.ifnull("source", F.lit(INBOX)) == run.source


def get_processed_file_ids(run: Run, journal: Journal) -> list[DataFrame]:
    """Return the journal's file IDs for the run's source in a list, or `[]` for an empty journal."""
    if not journal.log.latest().number:
        return []
    return [journal.read().where(is_from_source(run)).select("file_id")]


def get_pending_files(
    tables: Tables,
    processed_id_dfs: Sequence[DataFrame],
    scratch: Folder,
    layouts: Iterable[type[Layout]] = (),
) -> DataFrame:
    """Return the routed mappings and feeds, excluding the IDs from `get_processed_file_ids`.

    New files are identified without reading content. Content is then read only from their earliest
    arrival time onward, so a run does not slow down as the inbox's history grows.
    """
    eligible_files = route(tables, layouts).where(
        F.col("status").isin(*PROCESSED_STATUSES)
    )
    if not processed_id_dfs:
        return eligible_files
    processed_ids = reduce(DataFrame.union, processed_id_dfs)
    arrivals = eligible_files.select("file_id", "arrived_at")
    new_files = scratch.save(
        lookup_unbounded(arrivals, processed_ids, ["file_id"], "left_anti"), "new"
    )
    (earliest_micros,) = new_files.select(F.min(F.unix_micros("arrived_at"))).first()
    recent_files = eligible_files.where(
        F.col("arrived_at") >= F.timestamp_micros(F.lit(earliest_micros).cast("bigint"))
    )
    return lookup_unbounded(
        recent_files, new_files.select("file_id"), ["file_id"], "left_semi"
    )


def learn_links(run: Run, listings: Listings, link_table: str) -> None:
    """Upsert the links extracted from the listings into one of the site's link tables."""
    links = listings.lessons(link_table)
    if links is not None:
        run.store.state(link_table).upsert(links, partial(merge_links, now=run.at))


def stage_offers(run: Run, inbox: Inbox, open_workbooks: bool = False) -> DataFrame:
    """Load the inbox into the site's quarantine, link and staging tables; return the offers.

    By default, links from all files are upserted before any listing is resolved, so each file can
    use links extracted from the others.
    """
    store = run.store
    with scratch_folder(run.spark) as scratch:
        listings = inbox.save_listings(scratch, open_workbooks)

        def quarantine_rejects() -> None:
            store.quarantine.add(run.id, listings.rejects())

        def upsert_links() -> None:
            step = partial(learn_links, run, listings)
            map_concurrently(run.spark, step, [COMPETITOR_LINKS, PLATFORM_LINKS])

        def write_offers() -> None:
            store.staging.add(run.id, listings.offers(store.current_tables(), scratch))

        def write_links_and_offers() -> None:
            for step in (
                (upsert_links, write_offers)
                if run.settings.use_new_links
                else (write_offers, upsert_links)
            ):
                step()

        run_concurrently(run.spark, quarantine_rejects, write_links_and_offers)
    return store.staging.read(run.id)
