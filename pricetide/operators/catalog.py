"""Matching offers to the catalog: price lists, competitors and in-house products."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions.codes import pad_code
from pricetide.functions.corridor import TIERS, Tier, compute_price_bounds
from pricetide.functions.text import loose_key
from pricetide.operators.joins import lookup_unbounded, lookup
from pricetide.schemas import OFFER_SALT_COLUMNS, SELLER_KEY

# The class and type of the two kinds of entries in `products`.
GOODS_KIND = (14745601, 14745601)
BARCODE_KIND = (14745603, 14745604)

# Masks and price lists are maintained manually and do not grow with deliveries. Their keys have low
# cardinality, so avoid shuffling on them even if the session disables automatic broadcasts.
CATALOG_BROADCAST_BYTES = 16 << 20

_NORMALIZED_JOIN_KEY = [f"loose_{name}" for name in SELLER_KEY]


def goods(products: DataFrame) -> DataFrame:
    """Return the products that are sold."""
    return _filter_by_kind(products, *GOODS_KIND)


def select_barcodes(products: DataFrame) -> DataFrame:
    """Return the entries whose `code` is a barcode of the product `pid`."""
    return _filter_by_kind(products, *BARCODE_KIND)


def get_goods_with_costs(
    products: DataFrame, product_costs: DataFrame, tiers: Sequence[Tier] = TIERS
) -> DataFrame:
    """Return each good's `id`, `code`, cost (`svss`, null if unknown) and price bounds."""
    with_costs = lookup_unbounded(
        goods(products).select("id", "code"), product_costs, ["id"], "left"
    )
    return with_costs.withColumns(compute_price_bounds(F.col("svss"), tiers))


def has_layout(*names: str) -> Column:
    """Check whether a catalog row's `layout` is one of `names`, ignoring case."""
    return F.col("layout").rlike(rf"(?i)\A(?:{'|'.join(map(re.escape, names))})\z")


def sellers(feed_formats: DataFrame, price_lists: DataFrame) -> DataFrame:
    """Inner-join catalog rows to their price list's competitor and branch, keeping duplicates."""
    return feed_formats.join(
        price_lists.select("kodpost", "idrival", "idrivalfilial"), "kodpost"
    )


def join_catalog(
    df: DataFrame, catalog: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` on exact key values to a table with a few rows per mask or price list."""
    threshold = CATALOG_BROADCAST_BYTES
    return lookup(
        df, catalog, on, how, spread_by=OFFER_SALT_COLUMNS, broadcast_up_to=threshold
    )


def with_price_lists(offers: DataFrame, feed_formats: DataFrame) -> DataFrame:
    """Return one row per offer and matching price list (`kodpost`), dropping unmatched offers.

    The mask and ids are trimmed for comparison, and nulls are treated as empty strings.
    """
    return _join_on_normalized_key(offers, feed_formats, "kodpost")


def with_price_list_flag(offers: DataFrame, feed_formats: DataFrame) -> DataFrame:
    """Add `listed`: whether `with_price_lists` would match the offer to a price list."""
    listed = feed_formats.where(F.isnotnull("kodpost")).withColumn(
        "listed", F.lit(True)
    )
    return _join_on_normalized_key(offers, listed, "listed", "left").fillna(
        {"listed": False}
    )


def with_competitors(
    offers: DataFrame, feed_formats: DataFrame, price_lists: DataFrame
) -> DataFrame:
    """Return one row per offer and distinct competitor (`idrival`) of its price lists."""
    return _join_on_normalized_key(
        offers, sellers(feed_formats, price_lists), "idrival"
    )


def with_list_competitor(df: DataFrame, price_lists: DataFrame) -> DataFrame:
    """Look up `idrival` by `kodpost`, dropping rows whose price list has no competitor."""
    competitor_lists = price_lists.where(F.isnotnull("idrival")).select(
        "kodpost", "idrival"
    )
    return join_catalog(df, competitor_lists, ["kodpost"])


def with_goods(
    offers: DataFrame, candidates: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join offers to the goods in `candidates` by code, padding short offer codes first."""
    padded = offers.withColumn("good_code", pad_code("code"))
    by_code = candidates.withColumnRenamed("code", "good_code")
    matched = lookup_unbounded(
        padded, by_code, ["good_code"], how, spread_by=OFFER_SALT_COLUMNS
    )
    return matched.drop("good_code")


def with_products(df: DataFrame, products: DataFrame) -> DataFrame:
    """Replace `code` with the `id` of each product that has exactly that code.

    The input is deduplicated and far smaller than its source listings, so the join is not salted.
    Products are shuffled once rather than once per salt, and Spark splits any skewed partition.
    """
    return lookup_unbounded(df, products.select("id", "code"), ["code"]).drop("code")


def _filter_by_kind(products: DataFrame, prod_class: int, prod_type: int) -> DataFrame:
    return products.where(
        (F.col("prod_class") == prod_class) & (F.col("prod_type") == prod_type)
    )


def _join_on_normalized_key(
    offers: DataFrame, catalog: DataFrame, value_col: str, how: str = "inner"
) -> DataFrame:
    keys = dict(zip(_NORMALIZED_JOIN_KEY, map(loose_key, SELLER_KEY)))
    values = (
        catalog.where(F.isnotnull(value_col))
        .withColumns(keys)
        .select(*_NORMALIZED_JOIN_KEY, value_col)
    )
    joined = join_catalog(
        offers.withColumns(keys), values.distinct(), _NORMALIZED_JOIN_KEY, how
    )
    return joined.drop(*_NORMALIZED_JOIN_KEY)
