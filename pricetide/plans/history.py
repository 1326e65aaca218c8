"""Reports on how prices, assortments and stock levels change over time.

Each window partition holds a single daily time series, so its size is bounded by the day count.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetide.operators.as_of import as_of_join
from pricetide.operators.joins import lookup
from pricetide.operators.resolution import select_platform_links
from pricetide.operators.stocks import STOCK_PLATFORM
from pricetide.plans.market import competitor_prices
from pricetide.sources.tables import Source, Tables

_PRICE_SERIES_KEY = ["kodpost", "product_id"]
_STOCK_SERIES_KEY = ["idrival", "idrivalfilial", "af_prodid", "af_mfid"]


def price_change_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Collapse daily prices into constant-price periods per price list and product."""
    series_window = Window.partitionBy(*_PRICE_SERIES_KEY)
    day_window = series_window.orderBy("dateprice")
    period_window = series_window.orderBy("valid_from")
    price = F.col("price")
    return (
        Tables.open(spark, source)
        .stored_prices.where(price.isNotNull())
        .withColumn("changed", ~price.eqNullSafe(F.lag(price).over(day_window)))
        .withColumn(
            "valid_from",
            F.max(F.when(F.col("changed"), F.col("dateprice"))).over(day_window),
        )
        .groupBy(*_PRICE_SERIES_KEY, "valid_from", price)
        .agg(F.max("dateprice").alias("last_seen"), F.count("*").alias("days_seen"))
        .select(
            *_PRICE_SERIES_KEY,
            "valid_from",
            "last_seen",
            F.lead("valid_from").over(period_window).alias("valid_to"),
            "days_seen",
            price,
            (price - F.lag(price).over(period_window)).alias("price_change"),
        )
    )


def assortment_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Count the products added, dropped, kept and repriced in each delivery of a price list.

    A product counts as kept if its previous listing date is the date of the list's previous
    delivery. The added and dropped counts are derived from the two deliveries' product totals.
    """
    day_window = Window.partitionBy(*_PRICE_SERIES_KEY).orderBy("dateprice")
    delivery_window = Window.partitionBy("kodpost").orderBy("dateprice")
    price = F.col("price")
    deliveries = (
        Tables.open(spark, source)
        .stored_prices.where(price.isNotNull())
        .withColumns(
            {
                "last_listed": F.lag("dateprice").over(day_window),
                "differs": price != F.lag(price).over(day_window),
            }
        )
        .groupBy("kodpost", "dateprice", "last_listed")
        .agg(F.count("*").alias("products"), F.count_if("differs").alias("repriced"))
        .repartition("kodpost")
        .groupBy("kodpost", "dateprice")
        .agg(
            F.sum("products").alias("size"),
            F.max(F.struct("last_listed", "products", "repriced")).alias("newest"),
        )
        .withColumn("previous_date", F.lag("dateprice").over(delivery_window))
    )
    retained_stats = F.when(
        F.expr("newest.last_listed = previous_date"), F.col("newest")
    )
    retained_count = F.zeroifnull(retained_stats["products"])
    return deliveries.select(
        "kodpost",
        "dateprice",
        "previous_date",
        (F.col("size") - retained_count).alias("added"),
        (F.lag("size", default=0).over(delivery_window) - retained_count).alias(
            "dropped"
        ),
        retained_count.alias("kept"),
        F.zeroifnull(retained_stats["repriced"]).alias("repriced"),
    )


def stock_movements(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate sales and restocking per branch and item from changes in stock level."""
    day_window = Window.partitionBy(*_STOCK_SERIES_KEY).orderBy("datestock")
    stock = F.col("stock")
    change = F.col("change")
    zero = F.lit(0)
    return (
        Tables.open(spark, source)
        .stored_stocks.where(stock.isNotNull())
        .withColumn("change", stock.cast("bigint") - F.lag(stock).over(day_window))
        .groupBy(*_STOCK_SERIES_KEY)
        .agg(
            F.count("*").alias("days_seen"),
            F.count_if(stock == 0).alias("zero_days"),
            F.sum(F.greatest(-change, zero)).alias("units_out"),
            F.sum(F.greatest(change, zero)).alias("units_in"),
            F.count_if(change > 0).alias("restocks"),
            F.max_by(stock, "datestock").alias("last_stock"),
        )
    )


def stock_valuation(spark: SparkSession, source: Source) -> DataFrame:
    """Value each branch's daily stock at the competitor's own last known prices.

    A position uses the latest day with a price as of its stock date. Its price is that day's
    minimum across the competitor's price lists and all products linked to its platform key.
    """
    tables = Tables.open(spark, source)
    item_key = ["idrival", "af_prodid", "af_mfid"]
    positions = tables.stored_stocks.where(F.isnotnull("stock"))
    links = select_platform_links(tables.platform_links, STOCK_PLATFORM).toDF(
        "product_id", *item_key[1:]
    )
    stocked_products = lookup(
        positions.select(*item_key).distinct(),
        links,
        item_key[1:],
        spread_by=["idrival"],
    )
    prices = (
        competitor_prices(tables.stored_prices, tables.price_lists)
        .join(stocked_products, ["idrival", "product_id"])
        .groupBy(*item_key, F.col("dateprice").alias("datestock"))
        .agg(F.min("price").alias("price"))
    )
    return (
        as_of_join(positions, prices, item_key, "datestock")
        .groupBy("datestock", "idrival", "idrivalfilial")
        .agg(
            F.count("*").alias("positions"),
            F.sum("stock").alias("units"),
            F.count("state").alias("priced"),
            F.expr(
                "cast(zeroifnull(sum(stock * state.price)) as decimal(38,2)) as stock_value"
            ),
        )
    )
