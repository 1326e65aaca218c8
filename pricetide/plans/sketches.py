"""Approximate aggregates over staged offers, using per-task sketches that are cheap to merge."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.corridor import get_cost_tier, markup
from pricetide.operators.catalog import (
    get_goods_with_costs,
    goods,
    with_goods,
    with_price_lists,
)
from pricetide.operators.prices import PRIMARY_LEVEL
from pricetide.sources.tables import Source, Tables
from pricetide.stores.folder import checkpoint_result

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# Sketches are sized for standard errors of at most 0.8% on counts and 0.008 on overlaps, and a
# rank error of at most 0.1%.
_COUNT_SKETCH_BITS = 14
_OVERLAP_SKETCH_BITS = 12
_RANK_ACCURACY = 1000

# Target number of price lists per comparison block. A block's sketches take up to 2 MB.
_LISTS_PER_BLOCK = 64


def approx_feed_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct code counts per list and day. Rows with a null grouping key are totals."""
    tables = Tables.open(spark, source)
    # Hash the code first because the HLL sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("code"), _COUNT_SKETCH_BITS)
    # Union the sketch with itself to make the estimate independent of input order.
    normalized_sketch = F.hll_union("sketch", "sketch")
    estimates = (
        with_price_lists(tables.offers.where(F.isnotnull("code")), tables.feed_formats)
        .groupBy("kodpost", "dateprice")
        .agg(sketch.alias("sketch"))
        .cube("kodpost", "dateprice")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .select(
            "kodpost",
            "dateprice",
            F.hll_sketch_estimate(normalized_sketch).alias("codes"),
        )
    )
    # A cube over empty input has no grand total row, but the report must always include one.
    zero_total = spark.range(1).select(F.lit(0).alias("codes"))
    with_total = estimates.unionByName(zero_total, allowMissingColumns=True)
    return with_total.groupBy("kodpost", "dateprice").agg(F.max("codes").alias("codes"))


def approx_markup_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate markup percentiles per cost tier, for validating the price corridor bounds."""
    tables = Tables.open(spark, source)
    price, cost = F.col("price"), F.col("svss")
    offers = tables.offers.where((F.col("lvl") == PRIMARY_LEVEL) & (price > 0))
    goods_with_costs = get_goods_with_costs(
        tables.products, tables.product_costs
    ).where(cost > 0)
    goods_with_tiers = goods_with_costs.select(
        "code", cost, get_cost_tier(cost).alias("tier")
    )
    fractions = [percent / 100 for percent in PERCENTILES]
    return (
        with_goods(offers.select("code", price), goods_with_tiers)
        .groupBy("tier")
        .agg(
            F.count("*").alias("offers"),
            F.percentile_approx(markup(price, cost), fractions, _RANK_ACCURACY).alias(
                "markup"
            ),
            F.lit(list(PERCENTILES)).alias("pct"),
        )
        .select("tier", "offers", F.inline(F.arrays_zip("pct", "markup")))
        .select("tier", "pct", "offers", "markup")
    )


def approx_assortment_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the Jaccard similarity of the assortments of each pair of price lists.

    Offers are aggregated into one theta sketch per list, so the cost per pair does not grow with
    offer volume. Each sketch is trimmed to its nominal size to make it independent of input order.
    Lists are joined in blocks to avoid shuffling a sketch once per pair.
    """
    tables = Tables.open(spark, source)
    list_codes = (
        with_price_lists(tables.offers, tables.feed_formats)
        .select("kodpost", "code")
        .distinct()
    )
    sketches = (
        with_goods(list_codes, goods(tables.products).select("code", "id"))
        .groupBy("kodpost")
        .agg(F.theta_sketch_agg("id", _OVERLAP_SKETCH_BITS).alias("sketch"))
        .withColumn("sketch", F.theta_union("sketch", "sketch", _OVERLAP_SKETCH_BITS))
    )
    sketches = checkpoint_result(sketches)
    num_blocks = max(math.ceil(sketches.count() / _LISTS_PER_BLOCK), 1)
    blocks = sketches.groupBy(
        F.pmod(F.hash("kodpost"), F.lit(num_blocks)).alias("block")
    ).agg(F.collect_list(F.struct("kodpost", "sketch")).alias("lists"))
    pairs = (
        blocks.withColumn(
            "partner", F.explode(F.sequence("block", F.lit(num_blocks - 1)))
        )
        .join(blocks.toDF("partner", "partners").hint("shuffle_merge"), "partner")
        .selectExpr("block = partner as is_own", "partners", "explode(lists) as a")
        .selectExpr("is_own", "a", "explode(partners) as b")
        .where("a.kodpost < b.kodpost or not is_own")
    )
    # Size the union to hold both sketches so that it samples at the same rate as the intersection.
    union_size = F.theta_sketch_estimate(
        F.theta_union("a.sketch", "b.sketch", _OVERLAP_SKETCH_BITS + 2)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("a.sketch", "b.sketch")
    )
    return pairs.select(
        F.least("a.kodpost", "b.kodpost").alias("kodpost_a"),
        F.greatest("a.kodpost", "b.kodpost").alias("kodpost_b"),
        (intersection_size / union_size).alias("overlap"),
    )
