"""Reports that compare competitors' prices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetide.functions.dates import week_start
from pricetide.operators.catalog import (
    CATALOG_BROADCAST_BYTES,
    join_catalog,
    with_list_competitor,
)
from pricetide.operators.freshness import advance_lists, complete_deliveries
from pricetide.operators.prices import accepted_prices, merge_lowest
from pricetide.operators.statistics import compare_members_pairwise
from pricetide.plans.run import TRIAL_RUN_AT
from pricetide.sizes import is_small
from pricetide.sources.tables import Source, Tables

_MARKET_KEY = ["dateprice", "product_id"]


def competitor_prices(prices: DataFrame, price_lists: DataFrame) -> DataFrame:
    """Return each competitor's minimum positive price per day and product, across its price lists.

    Each day and product has at most one row per competitor, so grouping by that key avoids skew.
    """
    positive_prices = with_list_competitor(
        prices.where(F.col("price") > 0), price_lists
    )
    return positive_prices.groupBy(*_MARKET_KEY, "idrival").agg(
        F.min("price").alias("price")
    )


def market_price_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's daily price range and cheapest competitor, including staged offers."""
    tables = Tables.open(spark, source)
    sorted_quotes = F.sort_array(F.collect_list(F.struct("price", "idrival")))
    return (
        competitor_prices(_preview_published_prices(tables), tables.price_lists)
        .groupBy(*_MARKET_KEY)
        .agg(sorted_quotes.alias("quotes"), F.count("*").alias("competitors"))
        .selectExpr(
            *_MARKET_KEY,
            "competitors",
            "quotes[0].price as min_price",
            "double(quotes[(competitors - 1) div 2].price + quotes[competitors div 2].price) / 2"
            " as median_price",
            "quotes[competitors - 1].price as max_price",
            "quotes[0].idrival as cheapest_idrival",
        )
    )


def latest_price_snapshot(
    spark: SparkSession, source: Source, as_of: date = TRIAL_RUN_AT.date()
) -> DataFrame:
    """Return the latest price, its age and the previous price for each price list and product.

    Staged offers are included.
    """
    tables = Tables.open(spark, source)
    deliveries = complete_deliveries(tables.offers, tables.feed_formats)
    updated_lists = advance_lists(tables.price_lists, deliveries, tables.price_lists)
    recency_window = Window.partitionBy("kodpost", "product_id").orderBy(
        F.desc("dateprice")
    )
    latest_prices = (
        _preview_published_prices(tables)
        .where(F.isnotnull("price") & (F.col("dateprice") <= as_of))
        .select(
            "kodpost",
            "product_id",
            "dateprice",
            "price",
            F.datediff(F.lit(as_of), "dateprice").alias("age_days"),
            F.lead("price").over(recency_window).alias("previous_price"),
            F.row_number().over(recency_window).alias("recency"),
        )
        .where(F.col("recency") == 1)
        .drop("recency")
    )
    freshness = updated_lists.selectExpr("kodpost", "lastupd as list_lastupd")
    # `freshness` has one row per price list regardless of offer volume, so the size of
    # `price_lists` determines whether it can be broadcast.
    if is_small(tables.price_lists, CATALOG_BROADCAST_BYTES):
        return latest_prices.join(F.broadcast(freshness), "kodpost", "left")
    return join_catalog(latest_prices, freshness, ["kodpost"], "left")


def competitor_price_index(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each competitor's weekly price index relative to the lowest market price.

    The index is the geometric mean of the price ratios, over products with at least two sellers.
    """
    tables = Tables.open(spark, source)
    window = Window.partitionBy(*_MARKET_KEY)
    return (
        competitor_prices(tables.stored_prices, tables.price_lists)
        .withColumns(
            {
                "lowest": F.min("price").over(window),
                "sellers": F.count("*").over(window),
            }
        )
        .where(F.col("sellers") > 1)
        .groupBy("idrival", week_start("dateprice").alias("week_start"))
        .agg(
            F.count("*").alias("quotes"),
            F.expr("count_if(price = lowest) as wins"),
            F.expr("exp(avg(ln(double(price) / double(lowest)))) as price_index"),
        )
    )


def competitor_undercut_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Compare competitors pairwise on the products that both priced on the same day."""
    tables = Tables.open(spark, source)
    prices = competitor_prices(tables.stored_prices, tables.price_lists)
    prices_in_cents = prices.withColumn("cents", (F.col("price") * 100).cast("bigint"))
    return compare_members_pairwise(
        prices_in_cents, _MARKET_KEY, "idrival", "cents"
    ).selectExpr(
        "a as idrival_a",
        "b as idrival_b",
        "shared",
        "a_lower as a_cheaper",
        "b_lower as b_cheaper",
        "shared - a_lower - b_lower as same_price",
        "exp(log_ratio / shared) as price_ratio",
    )


def _preview_published_prices(tables: Tables) -> DataFrame:
    """Return the stored prices merged with the accepted staged offers, without writing them."""
    accepted = accepted_prices(tables.offers, tables)
    return merge_lowest(tables.stored_prices, accepted).drop("written")
