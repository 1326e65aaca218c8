"""Inferring links between external keys and our products, and upserting them into link tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.text import is_not_blank
from pricetide.operators.catalog import with_competitors, with_products
from pricetide.operators.joins import lookup_unbounded
from pricetide.operators.resolution import PLATFORM_KEY
from pricetide.sources.tables import Tables

_ANCHOR_JOIN_KEY = ["file_id", "met_product", "met_producer", "met_barcode"]


def extract_competitor_links(
    offers: DataFrame, tables: Tables, timestamp_col: str | None = None
) -> DataFrame:
    """Extract competitor links from offers that have both our code and the competitor's.

    If `timestamp_col` is given, its latest value becomes `lastupd`. The result may have duplicates.
    """
    with_extcode = offers.where(is_not_blank("extcode"))
    competitor_offers = with_competitors(
        with_extcode, tables.feed_formats, tables.price_lists
    )
    key_cols = ["code", "extcode", "idrival"]
    if timestamp_col:
        pairs = competitor_offers.groupBy(*key_cols).agg(
            F.max(timestamp_col).alias("lastupd")
        )
    else:
        pairs = competitor_offers.select(*key_cols).distinct()
    return with_products(pairs, tables.products)


def extract_platform_links(
    listings: DataFrame, products: DataFrame, platform: str
) -> DataFrame:
    """Extract platform links from listings with both our `code` and a complete platform key."""
    keyed = listings.select("code", *PLATFORM_KEY).dropna().distinct()
    return with_products(keyed, products).select(
        "id",
        F.lit(platform).alias("platform"),
        F.col("product_id").alias("ext_prodid"),
        F.col("producer_id").alias("ext_mfid"),
    )


def filter_anchors_with_peers(anchors: DataFrame, peers: DataFrame) -> DataFrame:
    """Return the `code` and platform key of anchors that share a key or barcode with any peer.

    An anchor is our own listing in a marketplace file, so its `code` is known. Peers are the
    listings of configured sellers; they only match anchors from the same file.
    """
    anchor_keys = _group_by_join_key(anchors, "code", *PLATFORM_KEY)
    # Avoid a broadcast: both sides grow with deliveries and far exceed their on-disk size.
    peer_keys = _group_by_join_key(peers).hint("merge")
    return anchor_keys.join(peer_keys, _ANCHOR_JOIN_KEY, "left_semi").drop(
        *_ANCHOR_JOIN_KEY
    )


def infer_links_from_anchors(
    anchors: DataFrame, peers: DataFrame, products: DataFrame
) -> DataFrame:
    """Link each peer's `idrival` and `extcode` to the products of its matching anchors.

    Both sides are deduplicated first, so the join yields links rather than pairs of listings.
    """
    anchor_products = with_products(_group_by_join_key(anchors, "code"), products)
    peer_keys = _group_by_join_key(peers, "extcode", "idrival")
    matched = lookup_unbounded(
        peer_keys, anchor_products, _ANCHOR_JOIN_KEY, spread_by=["extcode"]
    )
    return matched.select("id", "extcode", "idrival")


def merge_links(stored: DataFrame, learned: DataFrame, now: datetime) -> DataFrame:
    """Upsert learned links, setting `lastupd` to `now` for new ones and those flagged `refresh`."""
    key_cols = _link_key(stored)
    combined = stored.withColumn("known", F.lit(True)).unionByName(
        learned, allowMissingColumns=True
    )
    is_upserted = F.isnull(F.bool_or("known")) | (F.count_if("refresh") > 0)
    return combined.groupBy(*key_cols).agg(
        F.when(is_upserted, F.lit(now)).otherwise(F.max("lastupd")).alias("lastupd"),
        is_upserted.alias("written"),
    )


def merge_last_seen(stored: DataFrame, seen: DataFrame) -> DataFrame:
    """Upsert timestamped links, keeping the latest `lastupd` so merge order does not matter."""
    combined = stored.unionByName(
        seen.withColumn("written", F.lit(True)), allowMissingColumns=True
    )
    return combined.groupBy(*_link_key(stored)).agg(
        F.max("lastupd").alias("lastupd"), F.bool_or("written").alias("written")
    )


def _link_key(links: DataFrame) -> Sequence[str]:
    return [name for name in links.columns if name != "lastupd"]


def _group_by_join_key(listings: DataFrame, *columns: str) -> DataFrame:
    """Return distinct rows keyed once by platform key and once by barcode, skipping blank keys.

    This turns "same key or same barcode" into a single equi-join.
    """
    join_keys = F.expr("stack(2, product_id, producer_id, '', '', '', barcode)")
    stacked = listings.select(
        "file_id", *columns, join_keys.alias(*_ANCHOR_JOIN_KEY[1:])
    )
    return stacked.where(
        is_not_blank("met_product") | is_not_blank("met_barcode")
    ).distinct()
