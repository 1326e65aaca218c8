"""Audit reports on which staged offers are published and which are dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.codes import CODE_LENGTH, pad_code
from pricetide.functions.corridor import INSIDE, classify_price
from pricetide.functions.expressions import case_when
from pricetide.operators.catalog import (
    get_goods_with_costs,
    goods,
    join_catalog,
    with_goods,
    with_price_list_flag,
    with_price_lists,
)
from pricetide.operators.freshness import COMPLETE_ABOVE
from pricetide.operators.prices import PRIMARY_LEVEL, QUOTE_KEY
from pricetide.schemas import SELLER_KEY
from pricetide.sources.tables import Source, Tables


def count_offer_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Count, per mask, the offers accepted into the price store and those rejected by each rule.

    Each offer is counted once, under the first matching rule.
    """
    tables = Tables.open(spark, source)
    weighted_offers = (
        with_price_list_flag(_count_level_outcomes(tables.offers), tables.feed_formats)
        .withColumn(
            "outcome", F.coalesce("outcome", F.when(~F.col("listed"), "no_list"))
        )
        .withColumns(
            {
                name: F.when(F.isnull("outcome"), F.col(name))
                for name in ("code", "price")
            }
        )
    )
    # A code can match several goods, so aggregate identical offers before the join fans them out.
    group_cols = ["mask", "outcome", "code", "price"]
    counts = weighted_offers.groupBy(*group_cols).agg(F.sum("offers").alias("offers"))
    price = F.col("price")
    classified = (
        with_goods(
            counts, get_goods_with_costs(tables.products, tables.product_costs), "left"
        )
        .groupBy(*group_cols, "offers")
        .agg(
            F.count("id").alias("goods"),
            F.bool_or(classify_price(price) == INSIDE).alias("fits"),
        )
    )
    rules = [
        (F.isnotnull("outcome"), F.col("outcome")),
        (F.col("goods") == 0, "no_product"),
        (price.isNull() | (price <= 0), "no_price"),
        (~F.col("fits"), "implausible"),
    ]
    return (
        classified.groupBy("mask", case_when(rules, "accepted").alias("outcome"))
        .agg(F.sum("offers").alias("offers"))
        .where(F.col("offers") > 0)
    )


def feed_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report delivery size, date range and completeness per run and price list."""
    tables = Tables.open(spark, source)
    delivery_key = ["run_at", "kodpost"]
    # Raw codes that pad to the same value differ only in length, so a bitmask of their lengths
    # gives the distinct count.
    length_bit = F.expr(f"shiftleft(1, least(length(code), {CODE_LENGTH}))")
    code_stats = (
        with_price_lists(tables.offers, tables.feed_formats)
        .groupBy(*delivery_key, pad_code("code").alias("code"))
        .agg(
            F.count("*").alias("offers"),
            F.bit_count(F.bit_or(length_bit)).alias("spellings"),
            F.min("dateprice").alias("first_date"),
            F.max("dateprice").alias("last_date"),
        )
    )
    goods_per_code = (
        goods(tables.products).groupBy("code").agg(F.count("*").alias("goods"))
    )
    return (
        with_goods(code_stats, goods_per_code, "left")
        .groupBy(*delivery_key)
        .agg(
            F.sum("offers").alias("offers"),
            F.sum(F.nvl2("code", "spellings", F.lit(0))).alias("codes"),
            F.sum(F.zeroifnull("goods")).alias("goods"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        .withColumn("complete", F.col("codes") > COMPLETE_ABOVE)
    )


def find_unconfigured_sellers(spark: SparkSession, source: Source) -> DataFrame:
    """Find sellers with no matching price list, or whose stock fails the stricter exact match."""
    tables = Tables.open(spark, source)
    configured_sellers = tables.feed_formats.where(F.isnotnull("kodpost")).select(
        *SELLER_KEY
    )
    offers = tables.offers.select(*SELLER_KEY, "code", "qnt", "run_at")
    unmatched_sellers = (
        join_catalog(offers, configured_sellers, SELLER_KEY, "left_anti")
        .groupBy(*SELLER_KEY)
        .agg(
            F.count("*").alias("offers"),
            F.count_distinct("code").alias("codes"),
            F.max("run_at").alias("last_run"),
            F.count("qnt").alias("quantities"),
        )
    )
    problem = F.when(~F.col("listed"), "no_list").when(
        F.col("quantities") > 0, "no_stock_match"
    )
    return (
        with_price_list_flag(unmatched_sellers, tables.feed_formats)
        .select(*SELLER_KEY, problem.alias("problem"), "offers", "codes", "last_run")
        .where(F.isnotnull("problem"))
    )


def _count_level_outcomes(offers: DataFrame) -> DataFrame:
    """Return offer counts with their level-based `outcome`, or null if no level rule applies."""
    level = F.col("lvl")
    key_cols = [*SELLER_KEY, "code"]
    non_fallbacks = offers.where(level <= PRIMARY_LEVEL).select(
        *key_cols,
        F.when(level < PRIMARY_LEVEL, "low_level").alias("outcome"),
        "price",
        F.lit(1).alias("offers"),
    )
    primary_quotes = offers.where(level == PRIMARY_LEVEL).select(*QUOTE_KEY).distinct()
    fallbacks = (
        offers.where(level > PRIMARY_LEVEL)
        .groupBy(*QUOTE_KEY, "mask", "price")
        .count()
        .groupBy(*QUOTE_KEY, "mask")
        .agg(
            F.min("price").alias("lowest"),
            F.zeroifnull(F.min_by("count", "price")).alias("at_lowest"),
            F.sum(F.nvl2("price", F.lit(0), "count")).alias("unpriced"),
            F.sum("count").alias("total"),
        )
        .join(
            primary_quotes.withColumn("hidden", F.lit("hidden")).hint("shuffle_merge"),
            QUOTE_KEY,
            "left",
        )
    )
    unpivot_expr = """stack(3,
        hidden, lowest, at_lowest,
        hidden, null, unpriced,
        coalesce(hidden, 'outbid'), null, total - at_lowest - unpriced
    ) as (outcome, price, offers)"""
    return non_fallbacks.unionByName(
        fallbacks.selectExpr(*key_cols, unpivot_expr).where(F.col("offers") > 0)
    )
