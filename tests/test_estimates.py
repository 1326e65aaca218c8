"""Tests comparing sketches with exact results, and models with brute force or held-out costs."""

import math
from collections import defaultdict
from decimal import Decimal
from itertools import combinations, product
from random import Random
from statistics import median

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricetide.operators.statistics import k_means, compute_exact_medians
from pricetide.plans import models, sketches
from pricetide.sources.tables import Tables
from pricetide.statements import load_statement
from tests.support import values
from tests.support.tables import (
    assert_same_rows,
    good,
    make_offer,
    rows,
    run_sql,
    write_tables,
)


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory) -> str:
    """Write price lists with too many distinct products for the sketches to be exact."""
    assortments = [
        range(40_000),
        range(10_000, 50_000),
        range(0, 50_000, 3),
        range(45_000, 45_005),
    ]
    rng = Random(0)
    return write_tables(
        tmp_path_factory.mktemp("wide"),
        offers=[
            make_offer(id1=str(i), code=str(code), price=rng.randrange(1, 900))
            for i, codes in enumerate(assortments)
            for code in codes
        ],
        feed_formats=[
            ("feed", "iacsv", str(i), "1", i) for i in range(len(assortments))
        ],
        products=map(good, range(50_000)),
        product_costs=[
            (product_id, 40 + product_id % 20) for product_id in range(50_000)
        ],
    )


@pytest.fixture(params=["messy_dir", "sample_dir", "wide_dir"])
def offers_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_positive_prices(data_dir: str) -> pd.DataFrame:
    query = """select kodpost, product_id, price, svss, ln(price::double) as y
        from stored_prices left join product_costs on id = product_id where price > 0"""
    return run_sql(data_dir, query).to_pandas()


def test_approx_distinct_code_counts_within_tolerance(spark, offers_dir):
    query = f"""select kodpost, dateprice, count(distinct code) from ({load_statement("listed_offers")})
        where code is not null group by cube (kodpost, dateprice)"""
    expected = rows(run_sql(offers_dir, query))
    actual = rows(sketches.approx_feed_coverage(spark, offers_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], rel=0.03
    )


def test_approx_assortment_overlap_within_tolerance(spark, offers_dir):
    query = f"""select distinct kodpost, id from ({load_statement("listed_offers")}) o
        join ({load_statement("goods")}) g on g.code = o.padded_code"""
    assortments = defaultdict(set)
    for price_list_id, product_id in rows(run_sql(offers_dir, query)):
        assortments[price_list_id].add(product_id)
    expected = {
        (a, b): len(assortments[a] & assortments[b])
        / len(assortments[a] | assortments[b])
        for a, b in combinations(assortments, 2)
    }
    actual = rows(sketches.approx_assortment_overlap(spark, offers_dir))
    assert len(actual) == len(expected)
    assert {(a, b): overlap for a, b, overlap in actual} == pytest.approx(
        expected, abs=0.03
    )


@pytest.mark.parametrize(
    "job", [sketches.approx_feed_coverage, sketches.approx_assortment_overlap]
)
def test_estimates_ignore_duplicates_and_row_order(spark, wide_dir, job):
    tables = Tables.open(spark, wide_dir)
    with_duplicates = tables.replace(
        offers=tables.offers.union(tables.offers).repartition(7)
    )
    assert rows(job(spark, with_duplicates)) == rows(job(spark, tables))


def test_approx_markup_quantiles_within_rank_tolerance(spark, offers_dir):
    query = f"""select tier, price::double / c.svss::double * 100 - 100 as markup
        from ({load_statement("keyed_offers")}) o
        join ({load_statement("goods")}) g on g.code = o.padded_code
        join ({load_statement("corridors")}) c using (id)
        where lvl = 1 and price > 0 and c.svss > 0"""
    markups = dict(
        list(run_sql(offers_dir, query).to_pandas().groupby("tier")["markup"])
    )

    actual = rows(sketches.approx_markup_quantiles(spark, offers_dir))

    assert [row[:2] for row in actual] == [
        (t, p) for t in markups for p in sketches.PERCENTILES
    ]
    for tier, pct, offer_count, markup in actual:
        assert offer_count == len(markups[tier])
        assert (markups[tier] < markup - 1e-6).sum() <= (
            pct + 0.5
        ) / 100 * offer_count + 1
        assert (markups[tier] <= markup + 1e-6).sum() >= (
            pct - 0.5
        ) / 100 * offer_count - 1


def test_medians_are_exact_within_and_across_buckets(spark):
    rng = Random(0)
    groups = {
        key: [Decimal(rng.randint(*cents_range)).scaleb(-2) for _ in range(size)]
        for key, (size, cents_range) in enumerate(
            product([1, 2, 3, 4, 50, 501], [(0, 2), (10_000, 10_150), (0, 10**17)])
        )
    }
    amounts = [(key, amount) for key, group in groups.items() for amount in group]
    df = spark.createDataFrame(amounts, "key int, amount decimal(18,2)")
    actual = rows(compute_exact_medians(df, "key", F.col("amount"), "median"))
    assert actual == [(key, median(group)) for key, group in groups.items()]


def test_price_levels_match_pandas_reference(spark, data_dir):
    prices = read_positive_prices(data_dir)
    list_effect = pd.Series(0.0, prices.index)
    for _ in range(10):
        product_effect = (
            (prices.y - list_effect).groupby(prices.product_id).transform("mean")
        )
        list_effect = (
            (prices.y - product_effect).groupby(prices.kodpost).transform("mean")
        )
    levels = (
        np.exp(list_effect - list_effect.mean())
        .groupby(prices.kodpost)
        .agg(["size", "first"])
    )
    assert_same_rows(
        models.estimate_list_price_levels(spark, data_dir), levels.itertuples(name=None)
    )


def test_cost_estimates_outperform_median_price_baseline(spark, sample_dir):
    prices = read_positive_prices(sample_dir)
    medians = prices.price.astype(float).groupby(prices.product_id).median()
    labeled = [
        row for row in rows(models.estimate_missing_costs(spark, sample_dir)) if row[1]
    ]
    error = np.median(
        [abs(math.log(estimate / float(cost))) for _, cost, estimate in labeled]
    )
    baseline_error = np.median(
        [
            abs(math.log(medians[product_id] / float(cost)))
            for product_id, cost, _ in labeled
        ]
    )
    assert error < baseline_error / 5


def test_known_cost_does_not_leak_into_its_own_estimate(spark, messy_dir):
    tables = Tables.open(spark, messy_dir)
    modified_tables = tables.replace(
        product_costs=tables.product_costs.withColumn(
            "svss", F.expr("if(id = 3, 70, svss)")
        ),
        stored_prices=tables.stored_prices.repartition(5),
    )
    before, after = (
        dict(rows(models.estimate_missing_costs(spark, source), "id", "estimated_cost"))
        for source in (tables, modified_tables)
    )
    priced_ids_query = f"""select id from ({load_statement("goods")})
        semi join stored_prices on product_id = id and price > 0"""
    assert [(product_id,) for product_id in before] == rows(
        run_sql(messy_dir, priced_ids_query)
    )
    assert all(0 < estimate < math.inf for estimate in before.values())
    assert before[3] == after[3]
    assert before != after


def test_clusters_price_lists_by_markup(spark, sample_dir):
    prices = read_positive_prices(sample_dir).dropna()
    prices = prices[
        [
            c > 0 and values.is_within_corridor(p, c)
            for p, c in zip(prices.price, prices.svss)
        ]
    ]
    markups = (prices.price / prices.svss * 100 - 100).astype(float)
    means = (
        markups.groupby([prices.kodpost, prices.svss > 250]).mean().unstack().dropna()
    )

    result_df = models.cluster_price_lists(spark, sample_dir)

    assert_same_rows(result_df.drop("style"), means.itertuples(name=None))
    points = means.to_numpy()
    labels = np.array([label for _, label in rows(result_df, "kodpost", "style")])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.array_equal(distances.argmin(axis=1), labels)
    assert (distances.min(axis=1) ** 2).sum() < (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2


def test_k_means_handles_fewer_distinct_points_than_clusters(spark):
    df = spark.createDataFrame(
        [(1.0, -2e-9), (1.0, -2e-9), (-3.0, 4.0)], "x double, y double"
    )
    assert rows(k_means(df, ["x", "y"], 4, "style"), "style", "x") == [
        (0, -3),
        (1, 1),
        (1, 1),
    ]
