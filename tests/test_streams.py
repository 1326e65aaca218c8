"""Tests that streaming output is consistent across batch boundaries, restarts and failures."""

import shutil
from datetime import timedelta
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from pricetide.schemas import OFFER_SCHEMA
from pricetide.statements import load_statement
from pricetide.stores.folder import Folder
from pricetide.stores.tables import CommitLog
from pricetide.streaming.inbox import stream_inbox_ingest
from pricetide.streaming.monitors import stream_corridor_monitor, stream_price_drops
from pricetide.streaming.offers import (
    stream_competitor_links,
    stream_freshness,
    stream_min_prices,
    stream_stock_blend,
)
from tests.support import reading
from tests.support.loading import LoadResult, InputDataset
from tests.support.tables import (
    DAY,
    EVENING,
    MORNING,
    add_rows,
    arrow_table,
    assert_same_rows,
    good,
    make_offer,
    read_rows,
    rows,
    run_sql,
)

CATALOG = {
    "feed_formats": [("feed", "iacsv", "7", "1", 70)],
    "price_lists": [(70, 5, 50, None)],
    "products": [good(1)],
}


def copy_data_without_table(data_dir: str, target_dir, table_name: str) -> str:
    return str(
        shutil.copytree(
            data_dir, target_dir, ignore=shutil.ignore_patterns(f"{table_name}.*")
        )
    )


def inject_crash_after_next_commit(patch: pytest.MonkeyPatch) -> None:
    original_append = CommitLog.append

    def append_and_crash(*args) -> None:
        original_append(*args)
        raise OSError("the power failed")

    patch.setattr(CommitLog, "append", append_and_crash)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (stream_min_prices, "streamed_prices"),
        (stream_stock_blend, "streamed_stocks"),
        (stream_freshness, "streamed_freshness"),
        (stream_competitor_links, "streamed_links"),
        (stream_corridor_monitor, "corridor_counts"),
        (stream_price_drops, "price_drops"),
    ],
)
def test_micro_batches_match_sql_after_crash(
    spark, messy_dir, tmp_path, output_dir, job, expected
):
    offers = read_rows(messy_dir, "offers")
    Random(0).shuffle(offers)
    data_dir = copy_data_without_table(messy_dir, tmp_path / "input", "offers")
    for batch in (offers[:1500], offers[1500:-5], offers[-5:]):
        add_rows(data_dir, "offers", batch)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_crash_after_next_commit(patch)
        job(spark, data_dir, output_dir=output_dir, files_per_batch=1)
    result_df = job(spark, data_dir, output_dir=output_dir, files_per_batch=1)

    assert_same_rows(result_df, rows(run_sql(messy_dir, load_statement(expected))))


def test_late_primary_offer_retracts_fallback_price(spark, given, output_dir):
    data_dir = given(offers=[make_offer(price=90, lvl=2)], **CATALOG)

    def ingest_and_get_prices(*offers):
        add_rows(data_dir, "offers", offers)
        return rows(stream_min_prices(spark, data_dir, output_dir=output_dir), "price")

    assert ingest_and_get_prices(make_offer(price=None, run_at=EVENING)) == [(90,)]
    assert ingest_and_get_prices(make_offer(price=None)) == []


def test_min_price_stream_stores_only_aggregated_state(spark, given, output_dir):
    offers = [
        make_offer(price=price, lvl=lvl)
        for price in range(100, 200)
        for lvl in (1, 2, 3)
    ]
    prices_df = stream_min_prices(
        spark, given(offers=offers, **CATALOG), output_dir=output_dir
    )
    assert rows(prices_df, "price") == [(100,)]
    for table_name, expected_count in {"primary_prices": 1, "quotes": 2}.items():
        assert (
            spark.read.parquet(f"{output_dir}/{table_name}/data").count()
            == expected_count
        )


def test_codes_accumulate_across_batches_but_not_across_runs(spark, given, output_dir):
    data_dir = given(
        offers=[make_offer(code=None, dateprice=DAY + timedelta(1))], **CATALOG
    )

    def ingest_and_get_freshness(codes, **overrides):
        add_rows(
            data_dir,
            "offers",
            [make_offer(code=str(code), **overrides) for code in codes],
        )
        return rows(stream_freshness(spark, data_dir, output_dir=output_dir))

    assert ingest_and_get_freshness(range(200)) == [(70, None, 0)]
    assert ingest_and_get_freshness(range(200, 400), run_at=EVENING) == [(70, None, 0)]
    assert ingest_and_get_freshness(range(150, 201)) == [(70, DAY + timedelta(1), 1)]
    assert ingest_and_get_freshness(range(900, 999), dateprice=DAY + timedelta(2)) == [
        (70, DAY + timedelta(2), 1)
    ]


def test_complete_run_is_compacted_counted_once_and_not_reread(
    spark, given, output_dir
):
    data_dir = given(
        offers=[make_offer(code=str(code)) for code in range(300)], **CATALOG
    )
    state_folder = Folder(spark, output_dir) / "delivered_codes"

    def ingest_and_get_freshness(codes, **overrides):
        add_rows(
            data_dir,
            "offers",
            [make_offer(code=str(code), **overrides) for code in codes],
        )
        return rows(stream_freshness(spark, data_dir, output_dir=output_dir))

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_crash_after_next_commit(patch)
        stream_freshness(spark, data_dir, output_dir=output_dir)
    assert spark.read.parquet((state_folder / "data").path).count() == 1
    assert ingest_and_get_freshness(range(300, 600), dateprice=DAY + timedelta(1)) == [
        (70, DAY + timedelta(1), 1)
    ]

    # Corrupt the first day's state files so that any attempt to read them fails.
    for file in Path(state_folder.path).rglob("*.parquet"):
        file.write_bytes(b"unreadable")
    next_day = {"run_at": MORNING + timedelta(1), "dateprice": DAY + timedelta(2)}
    assert ingest_and_get_freshness(range(201), **next_day) == [
        (70, DAY + timedelta(2), 2)
    ]


def test_inbox_files_are_ingested_incrementally_exactly_once(
    spark, messy_dir, tmp_path, output_dir
):
    dataset = InputDataset(messy_dir)
    offers_with_run_per_file = [
        {"run_at": MORNING + timedelta(seconds=offer["file_id"])}
        | {column: offer[column] for column in OFFER_SCHEMA}
        for offer in LoadResult(
            dataset, reading.LAYOUTS, dataset.all_cells(), learn=False
        ).offers
    ]
    offers = arrow_table("offers", offers_with_run_per_file)
    files = read_rows(messy_dir, "inbox_files")
    data_dir = copy_data_without_table(messy_dir, tmp_path / "input", "inbox_files")

    for file_batch in (files[1::2], files[::2]):
        add_rows(data_dir, "inbox_files", file_batch)
        prices_df = stream_inbox_ingest(spark, data_dir, output_dir=output_dir)

    assert_same_rows(
        prices_df,
        rows(run_sql(messy_dir, load_statement("streamed_prices"), offers=offers)),
    )
    assert spark.read.parquet(f"{output_dir}/staging/data").count() == offers.num_rows
