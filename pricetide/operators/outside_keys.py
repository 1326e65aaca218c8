"""A common schema for all external keys that identify our products.

A key is a struct whose unused fields are null. Struct fields are compared null-safely, so
competitor codes and platform keys can be joined, grouped and linked to each other uniformly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.operators.catalog import select_barcodes, join_catalog
from pricetide.operators.joins import lookup
from pricetide.operators.stocks import STOCK_PLATFORM
from pricetide.sources.tables import Tables

COMPETITOR = "competitor"
PLATFORM = "platform"
BARCODE = "barcode"
SELLER = "seller"

KEY_FIELDS = {
    "kind": "string",
    "idrival": "bigint",
    "platform": "string",
    "ext_key": "string",
    "ext_mfid": "string",
}


def competitor_key() -> Column:
    """Build a competitor key from `idrival` and `extcode`."""
    return _key(kind=f"'{COMPETITOR}'", idrival="idrival", ext_key="extcode")


def with_competitor_key(
    listings: DataFrame, catalog: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Add the competitor `key`, returning one row per listing and competitor that matches `on`.

    A listing with no competitor gets a key of kind "seller", built from its mask and `id1`.
    """
    competitors = (
        catalog.where(F.isnotnull("idrival")).select(*on, "idrival").distinct()
    )
    seller_key = _key(kind=f"'{SELLER}'", ext_key="mask", ext_mfid="id1")
    joined = join_catalog(listings.drop("idrival"), competitors, on, "left")
    return joined.withColumn("key", F.nvl2("idrival", competitor_key(), seller_key))


def platform_key(
    platform: str | None = STOCK_PLATFORM, with_maker: bool = True
) -> Column:
    """Build a key from `product_id` and `producer_id`; `platform=None` means any platform."""
    return _key(
        kind=f"'{PLATFORM}'",
        platform=f"'{platform}'" if platform else "null",
        ext_key="product_id",
        ext_mfid="producer_id" if with_maker else "null",
    )


def barcode_key(barcode_col: str = "code") -> Column:
    """Build a key from a barcode column."""
    return _key(kind=f"'{BARCODE}'", ext_key=barcode_col)


def union_link_tables(tables: Tables) -> DataFrame:
    """Union the competitor and platform link tables into `key` and `id` columns."""
    platform_link_key = _key(
        kind=f"'{PLATFORM}'",
        platform="platform",
        ext_key="ext_prodid",
        ext_mfid="ext_mfid",
    )
    return tables.competitor_links.select(competitor_key(), "id").unionByName(
        tables.platform_links.select(platform_link_key, "id")
    )


def get_resolvable_keys(tables: Tables) -> DataFrame:
    """Return each `key` that maps to a product, plus variants with null platform or manufacturer."""
    barcode_links = select_barcodes(tables.products).select(
        barcode_key(), F.col("pid").alias("id")
    )
    links = union_link_tables(tables).unionByName(barcode_links)
    key = F.col("key")
    links = lookup(
        links, tables.products.select("id"), ["id"], "left_semi", spread_by=["key"]
    )
    wildcard_keys = (
        key.withField(name, F.lit(None).cast("string"))
        for name in ("platform", "ext_mfid")
    )
    return links.select(F.explode(F.array(key, *wildcard_keys)).alias("key")).distinct()


def _key(**field_exprs: str) -> Column:
    fields = (
        f"cast({field_exprs.get(name, 'null')} as {sql_type}) as {name}"
        for name, sql_type in KEY_FIELDS.items()
    )
    return F.expr(f"struct({', '.join(fields)})").alias("key")
