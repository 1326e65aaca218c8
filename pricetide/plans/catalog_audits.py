"""Audit the catalog and stored tables for data issues that drop, duplicate or distort prices."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.codes import normalize_code
from pricetide.functions.corridor import INSIDE, classify_price, get_cost_tier, markup
from pricetide.functions.expressions import switch
from pricetide.functions.text import loose_key
from pricetide.layouts import FEED_LAYOUTS, MATRIX_LAYOUTS
from pricetide.layouts.inbox import Inbox
from pricetide.operators.catalog import (
    select_barcodes,
    get_goods_with_costs,
    goods,
    has_layout,
)
from pricetide.operators.joins import lookup, materialize_for_size_estimate
from pricetide.operators.statistics import compute_exact_medians
from pricetide.schemas import PRICE_KEY, SELLER_KEY
from pricetide.sources.tables import Source, Tables
from pricetide.stores.folder import checkpoint_result, scratch_folder

# A price is an outlier if it is more than this many median absolute deviations from the median.
OUTLIER_DEVIATIONS = 10


def validate_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Run ten integrity checks and return the `checked` and `faulty` row counts for each."""
    tables = Tables.open(spark, source)
    catalog = tables.feed_formats
    products = tables.products
    product_ids = products.select("id")
    checks = {
        "unknown_layout": _check_condition(
            catalog, has_layout(*(layout.name for layout in FEED_LAYOUTS))
        ),
        "missing_list": _check_referential_integrity(
            catalog.select("kodpost"), tables.price_lists.select("kodpost")
        ),
        "repeated_key": _check_uniqueness(
            catalog, F.struct(*map(loose_key, SELLER_KEY))
        ),
        "missing_competitor": _check_referential_integrity(
            tables.price_lists.select("idrival"), tables.competitors.select("idrival")
        ),
        "repeated_code": _check_uniqueness(goods(products), F.col("code")),
        "missing_parent": _check_referential_integrity(
            select_barcodes(products).select("pid"), product_ids
        ),
        "unusable_cost": _check_condition(tables.product_costs, F.col("svss") > 0),
        "orphan_competitor_link": _check_referential_integrity(
            tables.competitor_links.select("id"), product_ids
        ),
        "orphan_platform_link": _check_referential_integrity(
            tables.platform_links.select("id"), product_ids
        ),
        "orphan_price": _check_referential_integrity(
            tables.stored_prices.select("product_id"), product_ids
        ),
    }
    totals = (
        results.select(
            F.lit(name).alias("check_name"),
            F.expr("zeroifnull(sum(count)) as checked"),
            F.expr("zeroifnull(sum(if(sound, 0, count))) as faulty"),
        )
        for name, results in checks.items()
    )
    return reduce(DataFrame.unionByName, totals)


def normalize_product_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Report each raw code in matrix sheets, its normalized form and whether it matches a product."""
    tables = Tables.open(spark, source)
    layouts = [layout for layout in MATRIX_LAYOUTS if layout.code_separator is None]
    workbooks = Inbox(tables, layouts).deliveries.workbooks.select(
        "file_id",
        switch("layout", {layout.name: layout.code_column for layout in layouts}).alias(
            "col_no"
        ),
        switch("layout", {layout.name: layout.first_row for layout in layouts}).alias(
            "first_row"
        ),
    )
    cells = tables.sheet_cells.select("file_id", "row_no", "col_no", "cell_text").where(
        F.col("col_no").isin([layout.code_column for layout in layouts])
    )
    known_codes = (
        goods(tables.products).select("code", F.lit(True).alias("known")).distinct()
    )
    with scratch_folder(spark) as scratch:
        raw_code_counts = (
            lookup(
                cells,
                materialize_for_size_estimate(workbooks, scratch),
                ["file_id", "col_no"],
                spread_by=["row_no"],
            )
            .where("row_no >= first_row")
            .groupBy(F.col("cell_text").alias("raw_code"))
            .agg(F.count("*").alias("cells"))
            .withColumn("code", normalize_code("raw_code"))
        )
        matched = lookup(
            raw_code_counts, known_codes, ["code"], "left", spread_by=["raw_code"]
        )
        return checkpoint_result(
            matched.select("raw_code", "code", "cells", "known").fillna(False)
        )


def recheck_stored_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return stored prices that fall outside the price corridor at current costs."""
    tables = Tables.open(spark, source)
    price, cost = F.col("price"), F.col("svss")
    return (
        _stored_prices_of_goods(tables, cost > 0)
        .select(
            *PRICE_KEY,
            price,
            cost,
            get_cost_tier(cost).alias("tier"),
            classify_price(price).alias("side"),
            markup(price, cost).alias("markup"),
        )
        .where(F.col("side") != INSIDE)
    )


def find_price_outliers_without_cost(
    spark: SparkSession, source: Source, deviations: int = OUTLIER_DEVIATIONS
) -> DataFrame:
    """For products without a cost, return stored prices that are far from the product's median.

    Distance is measured in median absolute deviations, which are robust to outliers.
    """
    tables = Tables.open(spark, source)
    prices = _stored_prices_of_goods(tables, F.zeroifnull("svss") == 0).select(
        *PRICE_KEY, "price"
    )
    price = F.col("price")
    deviation = F.col("deviation")
    distance = F.abs(price - F.col("median_price"))
    with scratch_folder(spark) as scratch:
        prices = scratch.save(prices, "prices")
        for name, value in {"median_price": price, "deviation": distance}.items():
            medians = scratch.save(
                compute_exact_medians(prices, "product_id", value, name), name
            )
            prices = lookup(prices, medians, ["product_id"], spread_by=PRICE_KEY)
        return checkpoint_result(
            prices.where(
                (deviation > 0) & (distance > deviation * deviations)
            ).selectExpr(
                *PRICE_KEY, "price", "double(median_price)", "double(deviation)"
            )
        )


def _stored_prices_of_goods(tables: Tables, cost_condition: Column) -> DataFrame:
    filtered_goods = get_goods_with_costs(tables.products, tables.product_costs).where(
        cost_condition
    )
    costs = filtered_goods.drop("code").withColumnRenamed("id", "product_id")
    positive_prices = tables.stored_prices.where(F.col("price") > 0)
    return lookup(positive_prices, costs, ["product_id"], spread_by=PRICE_KEY)


# Each check returns rows with a `count` of input rows and a `sound` flag, true if they passed.


def _check_condition(df: DataFrame, is_valid: Column) -> DataFrame:
    return df.select(F.lit(1).alias("count"), is_valid.alias("sound"))


def _check_uniqueness(df: DataFrame, key: Column) -> DataFrame:
    counts = df.groupBy(key.alias("key")).count()
    return counts.selectExpr("count", "count = 1 or key is null as sound")


def _check_referential_integrity(
    foreign_keys: DataFrame, referenced_keys: DataFrame
) -> DataFrame:
    valid_keys = referenced_keys.toDF("target").withColumn("sound", F.lit(True))
    return lookup(
        foreign_keys.toDF("target").groupBy("target").count(),
        valid_keys,
        ["target"],
        "left",
    )
