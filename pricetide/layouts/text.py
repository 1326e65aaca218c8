"""Layouts for semicolon-delimited text files."""

from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions.charsets import UTF_8, decode
from pricetide.functions.dates import DAY_FIRST, YEAR_FIRST, parse_date
from pricetide.functions.expressions import all_not_null
from pricetide.functions.numbers import (
    normalize_decimal_separator,
    parse_int,
    parse_number,
    parse_price,
)
from pricetide.layouts.base import RoutedFiles, Layout, select_by_layout
from pricetide.operators.catalog import sellers
from pricetide.operators.links import extract_platform_links
from pricetide.operators.outside_keys import with_competitor_key
from pricetide.operators.resolution import (
    OWN_COMPETITORS,
    resolve_by_competitor_code,
    prune_competitor_links,
)
from pricetide.sources.tables import Tables
from pricetide.sources.text import (
    HeaderCsvFormat,
    PlainTextFormat,
    scan_header_csv,
    scan_lines,
)

_DATE_LENGTH = 10


class Iacsv(Layout):
    """Multi-seller CSV export from a trading platform, the only feed with levels and stock.

    Rows with a low value (price * stock) are dropped. The rest link platform keys to our products.
    """

    name, file_format = "iacsv", "csv"
    faults = ("short", "date", "level")
    refreshes_links = True
    csv = HeaderCsvFormat(
        {
            "code": ("GCCODE", "AXCODE"),
            "extcode": ("SELLER_CODE", "SUPCODE"),
            "price_text": ("PRICE",),
            "stock_text": ("STOCK",),
            "id1": ("SUP_ID",),
            "id2": ("PRICE_ID",),
            "date_text": ("DATE",),
            "level_text": ("LEVEL",),
            "product_id": ("PRODUCT_ID",),
            "producer_id": ("PRODUCER_ID",),
        }
    )

    @staticmethod
    def scan(layouts: Sequence["Iacsv"], routed_files: RoutedFiles) -> DataFrame:
        defaults = {
            "date_text": F.col("arrived_on").cast("string"),
            "level_text": F.lit("1"),
        }
        records = scan_header_csv(routed_files.files_of(layouts), Iacsv.csv, defaults)
        return records.withColumns(
            {
                "price": parse_price(normalize_decimal_separator("price_text")),
                "unrounded_price": parse_number(
                    normalize_decimal_separator("price_text")
                ),
                "stock": parse_number("stock_text"),
            }
        ).withColumn("qnt", F.round("stock").try_cast("int"))

    @staticmethod
    def record_text(layouts: Sequence["Iacsv"]) -> Column:
        return decode(F.col("record"), Iacsv.csv.charset)

    def fields(self) -> dict[str, Column]:
        exceeds_threshold = (
            F.expr("unrounded_price * stock") > self.settings.line_value_threshold
        )
        return {
            "dateprice": parse_date(
                F.substring("date_text", 1, _DATE_LENGTH), YEAR_FIRST
            ),
            "lvl": parse_int("level_text"),
            "is_short": ~all_not_null("price_text", "stock_text"),
            "wanted": exceeds_threshold
            & all_not_null("code", "id1", "id2", "price", "qnt"),
        }

    def platform_links(self, listings: DataFrame, tables: Tables) -> DataFrame:
        keyed_listings = listings.where(F.col("wanted") & (F.col("product_id") != ""))
        return extract_platform_links(keyed_listings, tables.products, self.name)


class TextLayout(Layout):
    """Base layout for unquoted delimited text. The price in `price_field` may use a decimal comma."""

    file_format = "text"
    text: ClassVar[PlainTextFormat] = PlainTextFormat()
    price_field: ClassVar[int]
    least_fields: ClassVar[int]
    faults = ("short", "price")

    @staticmethod
    def scan(layouts: Sequence["TextLayout"], routed_files: RoutedFiles) -> DataFrame:
        files = routed_files.files_of(layouts)
        price_field = select_by_layout(layouts, lambda layout: layout.price_field)
        min_fields = select_by_layout(layouts, lambda layout: layout.least_fields)
        return (
            scan_lines(files, {layout.name: layout.text for layout in layouts})
            .withColumn(
                "price", parse_price(normalize_decimal_separator(field(price_field)))
            )
            .withColumn("is_short", F.size("fields") < min_fields)
        )

    @staticmethod
    def record_text(layouts: Sequence["TextLayout"]) -> Column:
        return F.array_join("fields", ";")


def field(index: int | Column) -> Column:
    """Return the line's field at the given 0-based index."""
    return F.get("fields", index)


class Eprica(TextLayout):
    """Two columns: competitor code and price. The file mask alone identifies the competitor."""

    name = "eprica"
    price_field, least_fields = 1, 2
    resolves_by = (OWN_COMPETITORS,)

    def fields(self) -> dict[str, Column]:
        return {"extcode": field(0)}

    def resolve(self, listings: DataFrame, tables: Tables) -> DataFrame:
        catalog = sellers(tables.feed_formats, tables.price_lists).select(
            "mask", "idrival"
        )
        tables = prune_competitor_links(tables, self.name)
        return resolve_by_competitor_code(listings, catalog, ["mask"], tables).drop(
            "extcode"
        )

    def outside_keys(self, listings: DataFrame, tables: Tables) -> DataFrame:
        catalog = sellers(tables.feed_formats, tables.price_lists)
        return with_competitor_key(listings, catalog, ["mask"])


class Mapteka(TextLayout):
    """A folder with one file of competitor codes per branch. The file name identifies the price list."""

    name = "mapteka"
    in_folder = True
    text = PlainTextFormat(banner_lines=2)
    price_field, least_fields = 5, 6
    resolves_by = (OWN_COMPETITORS,)

    def fields(self) -> dict[str, Column]:
        return {"extcode": field(0), "id1": F.col("file_name")}

    def resolve(self, listings: DataFrame, tables: Tables) -> DataFrame:
        catalog = sellers(tables.feed_formats, tables.price_lists).select(
            "mask", "id1", "idrival"
        )
        tables = prune_competitor_links(tables, self.name)
        return resolve_by_competitor_code(
            listings, catalog, ["mask", "id1"], tables
        ).drop("extcode")

    def outside_keys(self, listings: DataFrame, tables: Tables) -> DataFrame:
        catalog = sellers(tables.feed_formats, tables.price_lists)
        return with_competitor_key(listings, catalog, ["mask", "id1"])


class AprilKrdCsv(TextLayout):
    """UTF-8 text where each line contains an internal product code, a seller and a date."""

    name = "april_krdcsv"
    text = PlainTextFormat(UTF_8, banner_lines=2)
    price_field, least_fields = 2, 8
    faults = ("short", "price", "date")

    def fields(self) -> dict[str, Column]:
        return {
            "code": field(1),
            "id1": field(7),
            "dateprice": parse_date(F.substring(field(6), 1, _DATE_LENGTH), DAY_FIRST),
        }
