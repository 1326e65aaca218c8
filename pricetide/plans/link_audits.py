"""Data quality reports for incorrect and missing product links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.text import is_not_blank, strip
from pricetide.layouts import Fefivemin
from pricetide.layouts.inbox import Inbox
from pricetide.operators.catalog import (
    select_barcodes,
    goods,
    join_catalog,
    with_competitors,
    with_goods,
    with_price_lists,
)
from pricetide.operators.graphs import connected_components, find_nearest_seeds
from pricetide.operators.joins import lookup, materialize_for_size_estimate
from pricetide.operators.outside_keys import (
    COMPETITOR,
    KEY_FIELDS,
    PLATFORM,
    barcode_key,
    competitor_key,
    union_link_tables,
    platform_key,
)
from pricetide.operators.resolution import PLATFORM_KEY, select_platform_links
from pricetide.operators.sheets import cell, extract_row_listings
from pricetide.operators.similarity import find_similar_names
from pricetide.operators.stocks import STOCK_PLATFORM
from pricetide.schemas import OFFER_SALT_COLUMNS, to_ddl
from pricetide.sources.tables import Source, Tables
from pricetide.stores.folder import Folder, checkpoint_result, scratch_folder

NAME_SIMILARITY_THRESHOLD = 0.7


def find_ambiguous_links(spark: SparkSession, source: Source) -> DataFrame:
    """List external keys and barcodes that map to multiple products, causing offers to fan out."""
    tables = Tables.open(spark, source)
    barcodes = select_barcodes(tables.products).where(F.isnotnull("code"))
    barcode_links = barcodes.select(barcode_key(), F.col("pid").alias("id")).distinct()
    return (
        _filter_to_existing_products(
            union_link_tables(tables).unionByName(barcode_links), tables.products
        )
        .groupBy("key")
        .agg(
            F.count("*").alias("products"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
        .where(F.col("products") > 1)
        .select("key.*", "products", "min_id", "max_id")
    )


def find_match_path_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find the listings whose competitor code and platform key are linked to different products.

    Product IDs are collected only for keys that appear in an offer with another linked key.
    """
    tables = Tables.open(spark, source)
    code_key = ["idrival", "extcode"]
    match_paths = {
        "code_ids": (tables.competitor_links, code_key),
        "platform_ids": (
            select_platform_links(tables.platform_links, STOCK_PLATFORM),
            PLATFORM_KEY,
        ),
    }
    listings = (
        with_competitors(tables.offers, tables.feed_formats, tables.price_lists)
        .groupBy(*code_key, *PLATFORM_KEY)
        .agg(F.count("*").alias("offers"))
    )
    columns = listings.columns
    salt_columns = ["extcode", "product_id"]
    for links, join_key in match_paths.values():
        linked_keys = links.select(*join_key).distinct()
        listings = lookup(
            listings, linked_keys, join_key, "left_semi", spread_by=salt_columns
        )
    with scratch_folder(spark) as scratch:
        listings_with_ids = listings = scratch.save(listings, "listings")
        for ids_column, (links, join_key) in match_paths.items():
            listing_keys = listings.select(*join_key).distinct()
            matched_links = lookup(
                links, listing_keys, join_key, "left_semi", spread_by=["id"]
            )
            product_ids = matched_links.groupBy(*join_key).agg(
                F.sort_array(F.collect_list("id")).alias(ids_column)
            )
            listings_with_ids = lookup(listings_with_ids, product_ids, join_key)
        return checkpoint_result(
            listings_with_ids.where("code_ids != platform_ids")
            .select(*columns, *match_paths)
            .withColumn("disjoint", ~F.arrays_overlap(*match_paths))
        )


def rematch_unresolved_offers(spark: SparkSession, source: Source) -> DataFrame:
    """Use the stored links to resolve offers whose own code matches no sellable product.

    Returns the lowest price per day, price list and product, and which link types matched.
    """
    tables = Tables.open(spark, source)
    sellable_products = goods(tables.products)
    priced_offers = tables.offers.where(F.col("price") > 0).drop("run_at", "lvl", "qnt")
    unmatched = with_price_lists(
        with_goods(priced_offers, sellable_products.select("code"), "left_anti"),
        tables.feed_formats,
    )
    external_key = F.explode(F.array(competitor_key(), platform_key()))
    prices_by_key = (
        join_catalog(
            unmatched,
            tables.price_lists.select("kodpost", "idrival"),
            ["kodpost"],
            "left",
        )
        .withColumn("key", external_key)
        .groupBy("dateprice", "kodpost", "key")
        .agg(F.min("price").alias("price"))
    )
    links = _filter_to_existing_products(union_link_tables(tables), sellable_products)
    return (
        lookup(prices_by_key, links, ["key"], spread_by=OFFER_SALT_COLUMNS)
        .groupBy("dateprice", "kodpost", "id")
        .agg(
            F.min("price").alias("price"),
            F.bool_or(F.col("key.kind") == COMPETITOR).alias("by_code"),
            F.bool_or(F.col("key.kind") == PLATFORM).alias("by_platform"),
        )
    )


def link_graph_components(spark: SparkSession, source: Source) -> DataFrame:
    """Group products into connected components based on shared external keys.

    Large groups indicate duplicate products or incorrect links. `group_id` is the lowest member ID.
    """
    tables = Tables.open(spark, source)
    links = _filter_to_existing_products(union_link_tables(tables), tables.products)
    # Connect each key's products to the lowest ID: a star graph keeps the edge count linear.
    hubs = links.groupBy("key").agg(
        F.min("id").alias("hub"), F.count("*").alias("products")
    )
    links_with_hub = lookup(
        links, hubs.where(F.col("products") > 1), ["key"], spread_by=["id"]
    )
    edges = (
        links_with_hub.where("id != hub").selectExpr("id as a", "hub as b").distinct()
    )
    with scratch_folder(spark) as scratch:
        components = connected_components(edges, scratch).withColumnRenamed(
            "node", "id"
        )
        groups = components.groupBy("component").agg(
            F.min("id").alias("group_id"), F.count("*").alias("group_size")
        )
        return checkpoint_result(
            links.select("id")
            .distinct()
            .join(
                lookup(components, groups, ["component"], spread_by=["id"]),
                "id",
                "left",
            )
            .selectExpr(
                "id",
                "coalesce(group_id, id) as group_id",
                "coalesce(group_size, 1) as group_size",
            )
        )


def propagate_links(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest products for unlinked keys from the nearest linked key in the co-occurrence graph.

    An offer with both a competitor code and a platform key forms an edge between them. `hops` is
    the distance to the linked key, and indicates how reliable the suggested `id` is.
    """
    tables = Tables.open(spark, source)
    offers_with_both_keys = tables.offers.where(
        is_not_blank("extcode")
        & is_not_blank("product_id")
        & is_not_blank("producer_id")
    )
    edges = (
        with_competitors(offers_with_both_keys, tables.feed_formats, tables.price_lists)
        .select("idrival", "extcode", *PLATFORM_KEY)
        .distinct()
        .select(
            F.to_json(competitor_key()).alias("a"), F.to_json(platform_key()).alias("b")
        )
    )
    links = union_link_tables(tables).where(
        f"key.platform is null or key.platform = '{STOCK_PLATFORM}'"
    )
    labeled_keys = links.groupBy("key").agg(F.min("id").alias("label"))
    seeds = labeled_keys.select(F.to_json("key").alias("node"), "label")
    with scratch_folder(spark) as scratch:
        nearest_seeds = find_nearest_seeds(edges, scratch.save(seeds, "seeds"), scratch)
        return checkpoint_result(
            nearest_seeds.withColumn(
                "key", F.from_json("node", to_ddl(KEY_FIELDS))
            ).selectExpr(
                "key.kind",
                "key.idrival",
                "key.ext_key",
                "key.ext_mfid",
                "hops",
                "label as id",
            )
        )


def suggest_name_links(
    spark: SparkSession, source: Source, threshold: float = NAME_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Suggest products for unlinked market review names by fuzzy matching within a manufacturer."""
    tables = Tables.open(spark, source)
    links = tables.platform_links.selectExpr(
        "ext_mfid as block", "ext_prodid as name", "id"
    )
    linked_names = links.withColumnRenamed("name", "right_name").distinct()
    with scratch_folder(spark) as scratch:
        unlinked_names = _read_market_review_names(tables, scratch).join(
            links, ["block", "name"], "left_anti"
        )
        pairs = find_similar_names(unlinked_names, links.drop("id"), threshold, scratch)
        return checkpoint_result(
            lookup(
                pairs, linked_names, ["block", "right_name"], spread_by=["left_name"]
            ).selectExpr(
                "left_name as review_name",
                "block as maker",
                "right_name as linked_name",
                "id",
                "similarity",
            )
        )


def _read_market_review_names(tables: Tables, scratch: Folder) -> DataFrame:
    """Return each distinct review `name` that has a manufacturer, its blocking key (`block`)."""
    reviews = Inbox(tables, [Fefivemin]).deliveries.workbooks.select("file_id")
    cells = tables.sheet_cells.where(
        (F.col("row_no") >= Fefivemin.first_row)
        & F.col("col_no").isin(Fefivemin.name_column, Fefivemin.maker_column)
    )
    cells = lookup(
        cells,
        materialize_for_size_estimate(reviews, scratch),
        ["file_id"],
        spread_by=["row_no"],
    )
    names = extract_row_listings(
        cells, is_price=F.lit(False), is_needed=F.lit(True)
    ).select(
        strip(cell(Fefivemin.maker_column).text).alias("block"),
        strip(cell(Fefivemin.name_column).text).alias("name"),
    )
    return names.distinct().where("block != ''")


def _filter_to_existing_products(links: DataFrame, products: DataFrame) -> DataFrame:
    return lookup(links, products.select("id"), ["id"], "left_semi", spread_by=["key"])
