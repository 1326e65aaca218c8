"""Test ingestion when the file list is small but the workbook data is too large to broadcast."""

import pytest

from pricetide.operators.joins import prefilter_by_key
from pricetide.plans import draining, ingest, sites
from pricetide.stores.folder import Folder
from tests.support import files
from tests.support.tables import make_inbox_file, good, rows, write_tables

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
WORKBOOKS, PRICES = 1000, 30


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    # Synthetic data: single-product price lists, each ending in a row with no valid price.
    cells = []
    for file_id in range(WORKBOOKS):
        prices = [*(file_id * PRICES + row + 1.0 for row in range(PRICES)), "none"]
        grid = {
            (row, col): value
            for row, price in enumerate(prices, 1)
            for col, value in {0: "000001", 2: price, 3: "7"}.items()
        }
        cells += files.expected_sheet_cells(file_id, {"A": grid})
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        inbox_files=[make_inbox_file(file_id, "book") for file_id in range(WORKBOOKS)],
        sheet_cells=cells,
        feed_formats=[("book", "katrenvrn", "7", None, 70)],
        price_lists=[(70, 5, 50, None)],
        products=[good(1)],
    )


@pytest.fixture
def load(spark, crowded_dir, spark_conf, monkeypatch, capsys):
    """Return a runner that collects a job's rows and asserts it has salted joins, none broadcast."""
    original_save = Folder.save

    def explain_and_save(folder, df, *args, **kwargs):
        df.explain()
        return original_save(folder, df, *args, **kwargs)

    def run_and_check_joins(job, *columns: str) -> list[tuple]:
        with spark_conf(BROADCAST_THRESHOLD_KEY, "200k"):
            result = rows(job(spark, crowded_dir), *columns)
        plan_lines = capsys.readouterr().out.splitlines()
        salted_joins = [
            line for line in plan_lines if "Join" in line and "salt#" in line
        ]
        assert salted_joins and not [
            join for join in salted_joins if "Broadcast" in join
        ]
        return result

    monkeypatch.setattr(Folder, "save", explain_and_save)
    return run_and_check_joins


@pytest.mark.parametrize(("limit", "most"), [("64k", 200), (64, 10_000), (-1, 10_000)])
def test_prefilter_keeps_each_match_once_at_any_broadcast_threshold(
    spark, spark_conf, limit, most
):
    facts = spark.range(-5000, 5000)
    dimension = spark.range(-5000, 5000, 100)
    with spark_conf(BROADCAST_THRESHOLD_KEY, limit):
        filtered_rows = rows(prefilter_by_key(facts, dimension, "id"))
    assert set(rows(dimension)) <= set(filtered_rows)
    assert len(set(filtered_rows)) == len(filtered_rows) <= most


def test_staging(load):
    prices = load(ingest.ingest_mixed_feeds, "price")
    assert prices == [(price + 1,) for price in range(WORKBOOKS * PRICES)]


def test_load_error_report(load):
    errors = load(ingest.report_load_errors, "file_id", "reason", "raw_text")
    assert errors == [
        (file_id, "price", "0=000001\t2=none\t3=7") for file_id in range(WORKBOOKS)
    ]


def test_site_batch(load):
    assert load(sites.run_site_batch, "kodpost", "product_id", "price") == [(70, 1, 1)]


def test_drain_inbox(load):
    assert load(draining.drain_inbox, "run_no", "offers") == [(1, PRICES)] * WORKBOOKS


def test_counts_per_file(load):
    counts = load(ingest.file_load_counts, "file_id", "offers")
    assert counts == [(file_id, PRICES) for file_id in range(WORKBOOKS)]
