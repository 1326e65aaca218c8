"""Tests for query plans, data skew, and empty input."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricetide.cli import find_jobs
from pricetide.layouts import ALL_LAYOUTS, Farmnet, Iacsv, Katrenvrn
from pricetide.layouts.inbox import Inbox, stage_files, get_site_files, route
from pricetide.operators.joins import lookup, materialize_for_size_estimate
from pricetide.operators.prices import accepted_prices
from pricetide.operators.resolution import prune_competitor_links
from pricetide.plans import decoding
from pricetide.plans.loading import get_pending_files
from pricetide.sources.tables import Tables
from pricetide.stores.folder import scratch_folder
from tests.support.files import expected_sheet_cells
from tests.support.tables import make_inbox_file, rows

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def test_accepted_prices_prunes_columns_and_pushes_down_filters(
    spark, sample_dir, plan
):
    tables = Tables.open(spark, sample_dir)
    plan_text = plan(accepted_prices(tables.offers, tables))
    assert "EqualTo(lvl,1)" in plan_text and "EqualTo(prod_class,14745601)" in plan_text
    assert "extcode" not in plan_text and "qnt" not in plan_text


def test_routing_neither_reads_content_nor_shuffles(spark, sample_dir, plan):
    plan_text = plan(decoding.route_inbox(spark, sample_dir))
    assert "content" not in plan_text and "Exchange" not in plan_text


@pytest.mark.parametrize(
    ("layout", "filters"),
    [
        (
            Farmnet,
            ["GreaterThanOrEqual(row_no,1)", "EqualTo(kind,number)", "(col_no,4)"],
        ),
        (Katrenvrn, ["GreaterThanOrEqual(row_no,1)"]),
    ],
)
def test_cells_are_scanned_once_and_pruned(
    spark, sample_dir, spark_conf, plan, layout, filters
):
    with spark_conf(BROADCAST_THRESHOLD_KEY, -1):
        plan_text = plan(
            Inbox(Tables.open(spark, sample_dir), [layout]).listings().all()
        )
    (scan,) = [
        node for node in plan_text.split("\n\n") if "sheet_cells.parquet" in node
    ]
    assert all(
        predicate in scan for predicate in [*filters, "GreaterThanOrEqual(file_id,"]
    )
    assert "content" not in plan_text


def test_selecting_pending_files_does_not_read_content(
    spark, sample_dir, spark_conf, plan
):
    tables = Tables.open(spark, sample_dir)
    processed_files = spark.range(9).toDF("file_id")
    with spark_conf(BROADCAST_THRESHOLD_KEY, -1), scratch_folder(spark) as scratch:
        pending_files = get_pending_files(tables, [processed_files], scratch)
        assert "content" not in plan(pending_files.select("file_id", "status"))


def test_staged_file_partitions_are_pruned_by_site_and_format(spark, sample_dir, plan):
    tables = Tables.open(spark, sample_dir)
    with scratch_folder(spark) as scratch:
        files = get_site_files(
            stage_files(route(tables), ALL_LAYOUTS, scratch), "north"
        )
        plan_text = plan(Inbox(tables, [Iacsv], gathered=files).records())
    (partition_filters,) = [
        line for line in plan_text.splitlines() if line.startswith("PartitionFilters")
    ]
    assert (
        "site_key" in partition_filters
        and "= csv" in partition_filters
        and "inbox_files" not in plan_text
    )


def test_competitor_links_are_pruned_by_layout(spark, given, spark_conf, plan):
    data_dir = given(
        feed_formats=[
            ("short", "EPRICA", None, None, 70),
            ("short", None, None, None, 80),
            ("book", "yugfarm", None, None, 90),
        ],
        price_lists=[(70, 5), (80, 6), (90, 7)],
        competitor_links=[(1, "A7", competitor_id) for competitor_id in (5, 6, 7)],
    )
    tables = Tables.open(spark, data_dir)
    with spark_conf(BROADCAST_THRESHOLD_KEY, -1):
        links = prune_competitor_links(tables, "eprica").competitor_links
        assert rows(prune_competitor_links(tables, "unico").competitor_links) == []
    assert rows(links, "idrival") == [(5,), (6,)]
    assert "In(idrival" in plan(links)


def test_header_is_replicated_to_every_non_empty_bucket(spark, given):
    last_row_by_file = {1: 1, 2: 255, 3: 256, 4: 4095, 5: 5000}
    cells = [
        cell
        for file_id, row in last_row_by_file.items()
        for cell in expected_sheet_cells(
            file_id, {"A": {(0, 4): "Acme", (row, 0): 55.0, (row, 4): 9.5}}
        )
    ]
    data_dir = given(
        inbox_files=[
            make_inbox_file(file_id, "matrix") for file_id in last_row_by_file
        ],
        sheet_cells=cells,
        feed_formats=[("matrix", "farmnet")],
    )
    with scratch_folder(spark) as scratch:
        inbox = Inbox(Tables.open(spark, data_dir), [Farmnet])
        listings = inbox.save_listings(scratch, open_workbooks=True)
        assert (
            dict(rows(listings.deliveries.workbooks, "file_id", "last_row"))
            == last_row_by_file
        )
        assert rows(listings.all(), "row_no", "id1") == [
            (row, "Acme") for row in last_row_by_file.values()
        ]


def get_partition_sizes(df) -> list[int]:
    return list(Counter(rows(df.select(F.spark_partition_id()))).values())


def test_skewed_key_is_salted_unless_dimension_is_broadcast(spark, spark_conf, plan):
    ids = spark.range(300_000, numPartitions=64)
    facts = ids.selectExpr("id as line", "if(id % 2 = 0, 0, id % 1000) as id")
    dimension = spark.range(1000)
    assert "BroadcastHashJoin" in plan(
        lookup(facts, dimension, ["id"], spread_by=["line"])
    )

    with spark_conf(BROADCAST_THRESHOLD_KEY, 1000), spark_conf(
        "spark.sql.adaptive.enabled", False
    ):
        joined = lookup(facts, dimension, ["id"], spread_by=["line"])
        assert "Broadcast" not in plan(joined)
        partition_sizes = get_partition_sizes(joined)

    assert sum(partition_sizes) == 300_000
    assert max(partition_sizes) < 300_000 / 4


def test_aqe_splits_skewed_partition_of_duplicate_rows(spark, spark_conf):
    ids = spark.range(300_000, numPartitions=64)
    facts = ids.selectExpr(
        "'the same in every row' as line", "if(id % 9 > 0, 0, id % 3) as id"
    )
    with (
        spark_conf(BROADCAST_THRESHOLD_KEY, -1),
        spark_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"),
        spark_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k"),
    ):
        partition_sizes = get_partition_sizes(
            lookup(facts, spark.range(3), ["id"], spread_by=["line"])
        )

    assert sum(partition_sizes) == 300_000
    assert max(partition_sizes) < 300_000 / 4


def test_salted_join_prunes_columns_and_pushes_down_filters(
    spark, sample_dir, spark_conf, plan
):
    inbox = Tables.open(spark, sample_dir).inbox_files
    with spark_conf(BROADCAST_THRESHOLD_KEY, -1):
        joined = lookup(
            inbox, inbox.select("site").distinct(), ["site"], spread_by=["file_id"]
        )
        plan_text = plan(joined.where("file_name = 'a.csv'").select("file_id"))
    assert (
        "salt" in plan_text
        and "content" not in plan_text
        and "EqualTo(file_name,a.csv)" in plan_text
    )


def test_small_materialized_subset_of_large_table_is_broadcast(spark, spark_conf, plan):
    large_table = spark.range(1_000_000)
    with spark_conf(BROADCAST_THRESHOLD_KEY, "10k"), scratch_folder(spark) as scratch:
        subset = materialize_for_size_estimate(large_table.where("id < 3"), scratch)
        assert "BroadcastHashJoin" in plan(lookup(large_table, subset, ["id"]))


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, job in find_jobs().items()
        if job.__module__.endswith(
            ("models", "sketches", "link_audits", "delivery_audits", "drift", "archive")
        )
    ],
)
def test_empty_tables_produce_empty_report(spark, given, name):
    expected = [(None, None, 0)] if name == "approx_feed_coverage" else []
    assert find_jobs()[name](spark, given()).collect() == expected
