"""Streaming ingestion of inbox files."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.layouts import FEED_LAYOUTS
from pricetide.layouts.inbox import Inbox
from pricetide.operators.prices import accepted_prices, merge_lowest
from pricetide.session import run_concurrently
from pricetide.sources.tables import Source
from pricetide.stores.folder import scratch_folder
from pricetide.stores.tables import WriteId
from pricetide.streaming.runner import StreamJob


def stream_inbox_ingest(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Decode each inbox file once, upsert its prices into the price store, and return the store.

    Each file is treated as a separate run and resolved against the stored links only, so the
    result does not depend on arrival order or micro-batch boundaries.
    """
    job = StreamJob.open("inbox_ingest", "inbox_files", spark, source, **options)
    tables, store = job.run.tables, job.run.store
    prices = store.state("stored_prices")

    def process_batch(write_id: WriteId, files: DataFrame) -> None:
        with scratch_folder(spark) as scratch:
            inbox = Inbox(
                tables.replace(inbox_files=files), FEED_LAYOUTS, job.run.settings
            )
            listings = inbox.save_listings(scratch, open_workbooks=True)
            run_concurrently(
                spark,
                lambda: store.quarantine.add(write_id, listings.rejects()),
                lambda: store.staging.add(write_id, listings.offers(tables)),
            )
        accepted = accepted_prices(
            store.staging.read(write_id), tables, run_key=["file_id"]
        )
        prices.upsert(accepted, merge_lowest)

    job.drain(job.rows, process_batch)
    return prices.read()
