"""Property-based tests for the merge invariants that retries and streaming rely on."""

from functools import partial, reduce

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pricetide.operators.links import merge_last_seen, merge_links
from pricetide.operators.prices import merge_lowest
from pricetide.operators.stocks import blend_runs
from tests.support.tables import DAY, EVENING, MORNING, arrow_table, rows

few_examples = settings(deadline=None, database=None, derandomize=True, max_examples=6)

ids = st.integers(1, 4)
prices = st.dictionaries(ids, st.none() | st.integers(-2, 9), min_size=1)
links = st.dictionaries(ids, st.sampled_from([None, MORNING, EVENING]), min_size=1)
days = st.dictionaries(ids, st.none() | st.dates(DAY), min_size=1)
stocks = st.dictionaries(ids, st.integers(-(2**31), 2**31 - 1), min_size=1)


def merged(merge_fn, stored, *batches) -> list[tuple]:
    return rows(
        reduce(lambda acc, batch: merge_fn(acc, batch).drop("written"), batches, stored)
    )


def assert_merge_commutative_and_idempotent(merge_fn, stored, first, second) -> None:
    assert merged(merge_fn, stored, first, second) == merged(
        merge_fn, stored, second, first, second
    )


@few_examples
@given(tables=st.tuples(prices, prices, prices))
def test_lowest_price_merge_is_commutative_and_idempotent(spark, tables):
    dfs = [
        spark.createDataFrame(
            arrow_table("stored_prices", [(DAY, 1, *row) for row in table.items()])
        )
        for table in tables
    ]
    assert_merge_commutative_and_idempotent(merge_lowest, *dfs)


@few_examples
@given(tables=st.tuples(links, links, links))
def test_link_merges_are_commutative_and_idempotent(spark, tables):
    link_tables = (
        [(product, "A", 1, last_seen) for product, last_seen in table.items()]
        for table in tables
    )
    stored, first, second = (
        spark.createDataFrame(arrow_table("competitor_links", records))
        for records in link_tables
    )
    assert_merge_commutative_and_idempotent(merge_last_seen, stored, first, second)
    assert_merge_commutative_and_idempotent(
        partial(merge_links, now=EVENING),
        stored,
        first.drop("lastupd").withColumn("refresh", F.lit(True)),
        second.drop("lastupd").withColumn("refresh", F.lit(False)),
    )


@few_examples
@given(tables=st.lists(stocks, min_size=2, max_size=4))
def test_batch_stock_merge_matches_incremental_merge(spark, tables):
    stock_tables = (
        [(DAY, 1, 1, str(key), "m", stock) for key, stock in table.items()]
        for table in tables
    )
    stored, *updates = (
        spark.createDataFrame(arrow_table("stored_stocks", records))
        for records in stock_tables
    )
    runs = [
        df.selectExpr(
            "*", f"timestamp({n}) as run_at", "stock * 2L as units", "3L as reports"
        )
        for n, df in enumerate(updates)
    ]
    batch_result = blend_runs(stored, reduce(lambda acc, df: df.union(acc), runs))
    incremental_result = reduce(blend_runs, runs, stored)
    assert rows(batch_result, *stored.columns) == rows(
        incremental_result, *stored.columns
    )
