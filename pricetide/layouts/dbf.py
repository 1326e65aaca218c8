"""Layouts for dBase (DBF) files."""

from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions.charsets import CP866
from pricetide.layouts.base import FILE_COLUMNS, RoutedFiles, Layout, is_layout_in
from pricetide.operators.catalog import has_layout, join_catalog, sellers
from pricetide.operators.links import extract_platform_links
from pricetide.operators.outside_keys import platform_key, with_competitor_key
from pricetide.operators.resolution import (
    OWN_COMPETITORS,
    OWN_PLATFORM,
    resolve_by_competitor_code,
    resolve_by_platform_key,
    select_smallest_min_order,
    fill_missing_codes,
    prune_competitor_links,
)
from pricetide.settings import SettingsError
from pricetide.sources.dbf import (
    DATE,
    INTEGER,
    PRICE,
    TEXT,
    DbfFormat,
    Field,
    record_text,
    scan_dbf,
)
from pricetide.sources.tables import Tables

# Note prefixes that flag lots not on regular sale: marked down, near expiry, returned.
DISTRESSED_LOT_NOTES = ("уценка", "срок", "возврат")


class DbfLayout(Layout):
    """Base class for DBF layouts. The `dbf` attribute defines the fields to read."""

    file_format = "dbf"
    dbf: ClassVar[DbfFormat]

    @staticmethod
    def scan(layouts: Sequence["DbfLayout"], routed_files: RoutedFiles) -> DataFrame:
        formats = {layout.name: layout.dbf for layout in layouts}
        return scan_dbf(routed_files.files_of(layouts), formats)

    @staticmethod
    def record_text(layouts: Sequence["DbfLayout"]) -> Column:
        return record_text({layout.name: layout.dbf for layout in layouts})


class SklitClient(DbfLayout):
    """A marketplace feed with listings from all sellers, including our own.

    Our listings map the marketplace's keys to internal codes. Competitor listings are resolved by
    those keys and by the seller's code. For each seller and product, the lot with the smallest
    minimum order quantity is staged.
    """

    name = "sklit_client"
    refreshes_links = True
    resolves_by = (OWN_COMPETITORS, OWN_PLATFORM)
    dbf = DbfFormat(
        {
            "price": Field("PRICE0", PRICE),
            "id_name": Field("ID_NAME", INTEGER),
            "id_mak": Field("ID_MAK", INTEGER),
            "id_p": Field("ID_P", INTEGER),
            "kod": Field("KOD", TEXT),
            "zakaz_min": Field("ZAKAZ_MIN", INTEGER),
            "cnote": Field("CNOTE", TEXT),
        }
    )

    def check_settings(self, files: DataFrame) -> None:
        if (
            self.settings.own_seller_id is None
            and not files.where(is_layout_in([self])).isEmpty()
        ):
            raise SettingsError(
                f"{self.name} files need own_seller_id, to tell our listings from competitors'"
            )

    def fields(self) -> dict[str, Column]:
        return {
            "id1": F.col("id_p").cast("string"),
            "product_id": F.col("id_name").cast("string"),
            "producer_id": F.col("id_mak").cast("string"),
            "extcode": F.col("kod"),
            "min_order": F.col("zakaz_min"),
            "wanted": ~F.col("cnote").rlike(
                rf"(?iu)\A(?:{'|'.join(DISTRESSED_LOT_NOTES)})"
            ),
        }

    def known_listings(self, listings: DataFrame, feed_formats: DataFrame) -> DataFrame:
        """Return regular-sale lots from our seller id and sellers configured for this layout."""
        configured_sellers = feed_formats.where(has_layout(self.name)).select(
            F.trim("id1").alias("id1")
        )
        known_sellers = configured_sellers.union(
            listings.sparkSession.range(1).select(self._own_seller())
        )
        return join_catalog(
            listings.where("wanted"), known_sellers, ["id1"], "left_semi"
        )

    def platform_links(self, listings: DataFrame, tables: Tables) -> DataFrame:
        own_listings = listings.where(
            F.col("wanted") & (F.col("id1") == self._own_seller())
        )
        listings_with_code = own_listings.withColumn("code", F.col("extcode"))
        return extract_platform_links(listings_with_code, tables.products, self.name)

    def resolve(self, listings: DataFrame, tables: Tables) -> DataFrame:
        competitor_lots = self._competitors_lots(listings, tables)
        catalog = sellers(tables.feed_formats, tables.price_lists).select(
            "mask", "id1", "idrival"
        )
        tables = prune_competitor_links(tables, self.name)
        offers = resolve_by_platform_key(
            competitor_lots, tables, self.name
        ).unionByName(
            resolve_by_competitor_code(
                competitor_lots, catalog, ["mask", "id1"], tables
            )
        )
        return select_smallest_min_order(
            offers, [*FILE_COLUMNS, "id1", "code", "extcode"]
        )

    def outside_keys(self, listings: DataFrame, tables: Tables) -> DataFrame:
        catalog = sellers(tables.feed_formats, tables.price_lists)
        competitor_lots = self._competitors_lots(listings, tables)
        keyed_lots = with_competitor_key(competitor_lots, catalog, ["mask", "id1"])
        return keyed_lots.withColumn(
            "key", F.explode(F.array("key", platform_key(self.name)))
        )

    def _competitors_lots(self, listings: DataFrame, tables: Tables) -> DataFrame:
        competitor_lots = listings.where(
            (F.col("price") > 0) & (F.col("id1") != self._own_seller())
        )
        return self.known_listings(competitor_lots, tables.feed_formats)

    def _own_seller(self) -> Column:
        return F.lit(self.settings.own_seller_id).cast("string")


class Unico(DbfLayout):
    """Dated prices from multiple sellers. Missing internal codes are looked up by seller code."""

    name = "unico"
    faults = ("date",)
    resolves_by = (OWN_COMPETITORS,)
    dbf = DbfFormat(
        {
            "price": Field("PRICERUB", PRICE),
            "seller": Field("NAME", TEXT),
            "code_own": Field("CODE_OWN", TEXT),
            "codepost": Field("CODEPOST", TEXT),
            "pricedata": Field("PRICEDATA", DATE),
        },
        charset=CP866,
    )

    def fields(self) -> dict[str, Column]:
        return {
            "id1": F.col("seller"),
            "code": F.col("code_own"),
            "extcode": F.col("codepost"),
            "dateprice": F.col("pricedata"),
        }

    def resolve(self, listings: DataFrame, tables: Tables) -> DataFrame:
        tables = prune_competitor_links(tables, self.name)
        return fill_missing_codes(listings, tables)

    def outside_keys(self, listings: DataFrame, tables: Tables) -> DataFrame:
        catalog = sellers(tables.feed_formats, tables.price_lists)
        return with_competitor_key(
            listings.where("code = ''"), catalog, ["mask", "id1"]
        )
