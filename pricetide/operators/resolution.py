"""Resolve external product keys in listings to internal product codes.

Links are many-to-many, so each resolver returns one row per match and, unless stated otherwise,
drops unmatched listings. `code` is set to the code of the matched product.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.expressions import case_when, switch
from pricetide.operators.catalog import (
    select_barcodes,
    has_layout,
    join_catalog,
    sellers,
)
from pricetide.operators.joins import lookup_unbounded
from pricetide.schemas import OFFER_SALT_COLUMNS
from pricetide.session import run_concurrently
from pricetide.sizes import is_small
from pricetide.sources.tables import Tables
from pricetide.stores.folder import Folder

PLATFORM_KEY = ["product_id", "producer_id"]

# Link scopes a layout can use: its own competitors (see `prune_competitor_links`), the platform
# with the same name as the layout, or all platforms.
OWN_COMPETITORS = "own competitors"
OWN_PLATFORM = "own platform"
ANY_PLATFORM = "any platform"

# Marker column added when links are joined to product codes. Null if the product is unknown.
_HAS_PRODUCT = "has_product"

_OTHER_PLATFORMS = -1


def partition_links_by_layout(
    tables: Tables, scopes_by_layout: Mapping[str, Collection[str]], scratch: Folder
) -> dict[str, Tables]:
    """Return per-layout tables with links filtered to the layout's scopes.

    A link table used by several layouts is joined to product codes once and saved partitioned by
    layout or platform. A link table used by only one layout is left unchanged.
    """
    competitor_layouts, own_platform_layouts, any_platform_layouts = (
        [layout for layout, scopes in scopes_by_layout.items() if scope in scopes]
        for scope in (OWN_COMPETITORS, OWN_PLATFORM, ANY_PLATFORM)
    )
    competitor_links, platform_links = run_concurrently(
        scratch.spark,
        lambda: _partition_competitor_links(tables, competitor_layouts, scratch),
        lambda: _partition_platform_links(
            tables, own_platform_layouts, any_platform_layouts, scratch
        ),
    )
    links_by_table = {
        "competitor_links": competitor_links,
        "platform_links": platform_links,
    }
    return {
        layout: tables.replace(
            **{
                name: links[layout]
                for name, links in links_by_table.items()
                if layout in links
            }
        )
        for layout in scopes_by_layout
    }


def prune_competitor_links(tables: Tables, layout: str) -> Tables:
    """Filter a large link table to competitors with a price list under one of the layout's masks.

    The layout's listings cannot match other competitors, so this avoids shuffling their links for
    every layout. The catalog has few competitors, so their IDs are pushed down as a scan filter.
    Links partitioned by `partition_links_by_layout` are already pruned.
    """
    if _HAS_PRODUCT in tables.competitor_links.columns or is_small(
        tables.competitor_links
    ):
        return tables
    (competitor_ids,) = _get_competitors_by_layout(tables, [layout])
    links = tables.competitor_links.where(F.col("idrival").isin(competitor_ids))
    return tables.replace(competitor_links=links)


def resolve_by_competitor_code(
    listings: DataFrame, competitors: DataFrame, on: Sequence[str], tables: Tables
) -> DataFrame:
    """Join listings to `competitors` using `on`, then resolve each (`idrival`, `extcode`) pair."""
    with_competitor = join_catalog(listings.drop("code", "idrival"), competitors, on)
    resolved = _join_links(
        with_competitor, _competitor_codes(tables), ["idrival", "extcode"]
    )
    return resolved.drop("idrival")


def resolve_by_platform_key(
    listings: DataFrame,
    tables: Tables,
    platform: str | None,
    on: Sequence[str] = PLATFORM_KEY,
) -> DataFrame:
    """Resolve `product_id` and `producer_id` using one platform's links, or all links if None."""
    links = _with_codes(tables.platform_links, tables.products)
    codes = select_platform_links(links, platform, keep=["code"]).select(*on, "code")
    return _join_links(listings.drop("code", "idrival"), codes, on)


def resolve_by_barcode(listings: DataFrame, products: DataFrame) -> DataFrame:
    """Resolve `barcode` to the parent product of each matching catalog entry."""
    barcodes = select_barcodes(products).selectExpr("code as barcode", "pid as id")
    parents = lookup_unbounded(
        barcodes, products.select("id", "code"), ["id"], spread_by=["barcode"]
    )
    return _join_links(listings.drop("code"), parents.drop("id"), ["barcode"])


def fill_missing_codes(listings: DataFrame, tables: Tables) -> DataFrame:
    """Resolve `extcode` only where `code` is empty. Unmatched listings are kept with a null code."""
    catalog = tables.feed_formats.join(tables.price_lists, "kodpost", "left")
    competitors = catalog.select("mask", "id1", "idrival")
    with_competitor = join_catalog(
        listings.drop("idrival"), competitors, ["mask", "id1"], "left"
    )
    is_missing = F.col("code").eqNullSafe("")
    missing = with_competitor.where(is_missing).drop("code")
    resolved = _join_links(
        missing, _competitor_codes(tables, "left"), ["idrival", "extcode"], "left"
    )
    return with_competitor.where(~is_missing).unionByName(resolved).drop("idrival")


def select_smallest_min_order(listings: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the `min_order` and `price` of the listing with the smallest minimum order per key.

    Ties are broken by lowest price, with nulls last in both columns. Uses an aggregate instead of
    a ranking window to get partial aggregation before the shuffle.
    """
    sort_key = F.struct(F.isnull("min_order"), "min_order", F.isnull("price"), "price")
    best = listings.groupBy(*key).agg(F.min(sort_key).alias("best"))
    return best.select(*key, "best.min_order", "best.price")


def select_platform_links(
    platform_links: DataFrame, platform: str | None, keep: Sequence[str] = ()
) -> DataFrame:
    """Select one platform's links, or all if None, with key columns renamed to match offers."""
    if platform:
        platform_links = platform_links.where(F.col("platform") == platform)
    key_exprs = ["ext_prodid as product_id", "ext_mfid as producer_id"]
    return platform_links.selectExpr("id", *key_exprs, *keep)


def _join_links(
    listings: DataFrame, links: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    return lookup_unbounded(listings, links, on, how, spread_by=OFFER_SALT_COLUMNS)


def _competitor_codes(tables: Tables, how: str = "inner") -> DataFrame:
    links = _with_codes(tables.competitor_links, tables.products, how)
    return links.select("idrival", "extcode", "code")


def _with_codes(links: DataFrame, products: DataFrame, how: str = "inner") -> DataFrame:
    """Add each link's product `code` unless already joined. `how` must be inner or left."""
    if _HAS_PRODUCT in links.columns:
        return links.where(_HAS_PRODUCT) if how == "inner" else links
    codes = products.select("id", "code", F.lit(True).alias(_HAS_PRODUCT))
    return lookup_unbounded(links, codes, ["id"], how)


def _get_competitors_by_layout(
    tables: Tables, layouts: Sequence[str]
) -> list[list[int]]:
    """Return, per layout, the IDs of competitors with a price list under one of its masks."""
    layout_index = case_when((has_layout(name), i) for i, name in enumerate(layouts))
    masks = tables.feed_formats.where(has_layout(*layouts)).select(
        "mask", layout_index.alias("number")
    )
    price_lists = sellers(
        tables.feed_formats.join(masks.distinct(), "mask"), tables.price_lists
    )
    pairs = price_lists.select("number", "idrival").dropna().distinct().collect()
    return [
        sorted(competitor_id for index, competitor_id in pairs if index == i)
        for i in range(len(layouts))
    ]


def _partition_competitor_links(
    tables: Tables, layouts: Sequence[str], scratch: Folder
) -> dict[str, DataFrame]:
    if len(layouts) < 2:
        return {}
    ids_by_layout = _get_competitors_by_layout(tables, layouts)
    competitor_id = F.col("idrival")
    links = tables.competitor_links.where(
        competitor_id.isin(sorted(set().union(*ids_by_layout)))
    )
    partition_ids = F.array(
        *(F.when(competitor_id.isin(ids), i) for i, ids in enumerate(ids_by_layout))
    )
    links_with_codes = _with_codes(links, tables.products, "left").select(
        competitor_id,
        "extcode",
        "code",
        _HAS_PRODUCT,
        F.explode(F.array_compact(partition_ids)).alias("part"),
    )
    partitions = scratch.save_parts(links_with_codes, "links", by=["part"])
    return {layout: partitions.read(index) for index, layout in enumerate(layouts)}


def _partition_platform_links(
    tables: Tables,
    own_platform_layouts: Sequence[str],
    any_platform_layouts: Sequence[str],
    scratch: Folder,
) -> dict[str, DataFrame]:
    if len({*own_platform_layouts, *any_platform_layouts}) < 2:
        return {}
    partition_ids = {
        platform: index for index, platform in enumerate(own_platform_layouts)
    }
    links = tables.platform_links.drop("lastupd")
    if not any_platform_layouts:
        links = links.where(F.col("platform").isin(*own_platform_layouts))
    partition_id = switch("platform", partition_ids, _OTHER_PLATFORMS)
    links_with_codes = _with_codes(links, tables.products).withColumn(
        "part", partition_id
    )
    partitions = scratch.save_parts(links_with_codes, "links", by=["part"])
    links_by_layout = {
        layout: partitions.read(index) for layout, index in partition_ids.items()
    }
    return links_by_layout | {
        layout: partitions.read(_OTHER_PLATFORMS, *partition_ids.values())
        for layout in any_platform_layouts
    }
