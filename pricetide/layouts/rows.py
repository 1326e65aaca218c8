"""Workbook layouts with one listing per row. Every sheet is read."""

from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions.codes import without_lot_suffixes
from pricetide.functions.numbers import integer_key
from pricetide.functions.text import strip
from pricetide.layouts.base import (
    FILE_COLUMNS,
    RoutedFiles,
    Layout,
    select_by_layout,
    is_layout_in,
)
from pricetide.operators.catalog import (
    goods,
    has_layout,
    join_catalog,
    sellers,
    with_products,
)
from pricetide.operators.links import (
    filter_anchors_with_peers,
    extract_platform_links,
    infer_links_from_anchors,
)
from pricetide.operators.outside_keys import (
    barcode_key,
    platform_key,
    with_competitor_key,
)
from pricetide.operators.resolution import (
    OWN_COMPETITORS,
    OWN_PLATFORM,
    resolve_by_barcode,
    resolve_by_competitor_code,
    resolve_by_platform_key,
    prune_competitor_links,
)
from pricetide.operators.sheets import (
    Cell,
    cell,
    null_values_outside_columns,
    extract_row_listings,
)
from pricetide.sources.tables import Tables

MISSING_COLUMN = -1


class WorkbookLayout(Layout):
    """Base layout for sheets whose data starts at `first_row`. `fields` may read cells in `columns`."""

    file_format = "workbook"
    first_row: ClassVar[int]
    columns: ClassVar[tuple[int, ...]] = ()

    def outline(self) -> dict[str, Column]:
        """Return cell aggregations to add as workbook columns when a run opens the workbook."""
        return {}

    def needed_columns(self) -> list[int]:
        """Return the indices of the columns whose cells are retained with each listing."""
        return list(self.columns)

    def cell(self, col_no: int) -> Cell:
        """Return the cell at `col_no` in the listing's row. The layout must declare the column."""
        if col_no not in self.needed_columns():
            raise ValueError(
                f"layout {self.name} reads column {col_no} but does not declare it"
            )
        return cell(col_no)


class RowLayout(WorkbookLayout):
    """One listing per row, with the price read from `price_column` regardless of cell type."""

    price_column: ClassVar[int]
    faults = ("price",)

    @staticmethod
    def scan(layouts: Sequence["RowLayout"], routed_files: RoutedFiles) -> DataFrame:
        workbooks = routed_files.workbooks.where(is_layout_in(layouts)).withColumns(
            {
                "first_row": select_by_layout(layouts, lambda layout: layout.first_row),
                "price_col": select_by_layout(
                    layouts, lambda layout: layout.price_column
                ),
                "needed": select_by_layout(
                    layouts, lambda layout: F.lit(layout.needed_columns())
                ),
            }
        )
        cells = routed_files.cells_for(
            {layout: F.col("row_no") >= layout.first_row for layout in layouts}
        )
        # Null out unused cells instead of dropping them, so rows without a price are still detected.
        required_columns = {
            col
            for layout in layouts
            for col in (layout.price_column, *layout.needed_columns())
        }
        cells = routed_files.join_workbooks(
            null_values_outside_columns(cells, sorted(required_columns)), workbooks
        )
        cells = cells.where("row_no >= first_row")
        is_price = F.expr("col_no = price_col")
        is_needed = F.expr("array_contains(needed, col_no)")
        return extract_row_listings(
            cells, is_price, is_needed, keep=routed_files.kept_columns
        )


class Iaprotek(RowLayout):
    """Internal product codes and prices, with one regional price list per sheet."""

    name = "iaprotek"
    first_row, price_column, columns = 6, 7, (0,)

    def fields(self) -> dict[str, Column]:
        return {"code": self.cell(0).text, "id1": F.col("sheet")}


class Katrenvrn(RowLayout):
    """Each row contains an internal product code, a price and a seller."""

    name = "katrenvrn"
    first_row, price_column, columns = 1, 2, (0, 3)

    def fields(self) -> dict[str, Column]:
        return {"code": self.cell(0).text, "id1": self.cell(3).text}


class AprilKrd(RowLayout):
    """Each row contains an internal product code, a price, a seller and an Excel serial date."""

    name = "april_krd"
    first_row, price_column, columns = 1, 2, (1, 6, 7)
    faults = ("price", "date")

    def fields(self) -> dict[str, Column]:
        return {
            "code": self.cell(1).text,
            "dateprice": self.cell(6).serial_date,
            "id1": self.cell(7).text,
        }


class April(RowLayout):
    """Each row contains a barcode, a price and a seller."""

    name = "april"
    first_row, price_column, columns = 1, 2, (4, 5)

    def fields(self) -> dict[str, Column]:
        return {"id1": strip(self.cell(4).text), "barcode": strip(self.cell(5).text)}

    def resolve(self, listings: DataFrame, tables: Tables) -> DataFrame:
        return resolve_by_barcode(listings, tables.products)

    def outside_keys(self, listings: DataFrame, tables: Tables) -> DataFrame:
        return listings.withColumn("key", barcode_key("barcode"))


class Yugfarm(RowLayout):
    """Product codes and prices of a single competitor, identified by the file mask alone."""

    name = "yugfarm"
    first_row, price_column, columns = 4, 3, (6,)
    resolves_by = (OWN_COMPETITORS,)

    def fields(self) -> dict[str, Column]:
        return {"extcode": self.cell(6).text}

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


class Manuscript(RowLayout):
    """Competitor codes with lot suffixes. Each price applies to every price list for the mask."""

    name = "manuscript"
    first_row, price_column, columns = 0, 3, (0,)
    resolves_by = (OWN_COMPETITORS,)

    def fields(self) -> dict[str, Column]:
        return {"extcode": without_lot_suffixes(self.cell(0).text)}

    def resolve(self, listings: DataFrame, tables: Tables) -> DataFrame:
        catalog = sellers(
            tables.feed_formats.where(has_layout(self.name)), tables.price_lists
        )
        price_lists = catalog.select("mask", "id1", "idrival")
        tables = prune_competitor_links(tables, self.name)
        return resolve_by_competitor_code(
            listings.drop("id1"), price_lists, ["mask"], tables
        ).drop("extcode")

    def outside_keys(self, listings: DataFrame, tables: Tables) -> DataFrame:
        catalog = sellers(
            tables.feed_formats.where(has_layout(self.name)), tables.price_lists
        )
        return with_competitor_key(listings, catalog, ["mask"])


class Medlineklg(RowLayout):
    """Marketplace listings from all sellers, with platform keys and barcodes.

    Our own listings contain internal codes and serve as anchors. Matching them to other sellers'
    rows by key or barcode populates both link tables; configured sellers then resolve against both.
    """

    name = "medlineklg"
    first_row, price_column, columns = 1, 1, (4, 18, 28, 37, 38)
    faults = ("price", "key")
    resolves_by = (OWN_COMPETITORS, OWN_PLATFORM)

    def fields(self) -> dict[str, Column]:
        return {
            "id1": self.cell(4).text,
            "barcode": self.cell(18).text,
            "extcode": self.cell(28).text,
            "product_id": integer_key(self.cell(37).text),
            "producer_id": integer_key(self.cell(38).text),
        }

    def platform_links(self, listings: DataFrame, tables: Tables) -> DataFrame:
        configured_sellers = self._admitted(tables.feed_formats).select("mask", "id1")
        peers = join_catalog(listings, configured_sellers, ["mask", "id1"], "left_semi")
        matched_anchors = filter_anchors_with_peers(self._anchors(listings), peers)
        return extract_platform_links(matched_anchors, tables.products, self.name)

    def competitor_links(self, listings: DataFrame, tables: Tables) -> DataFrame:
        peers = join_catalog(
            listings.drop("idrival"), self._competitors(tables), ["mask", "id1"]
        )
        return infer_links_from_anchors(
            self._anchors(listings),
            peers.where(F.isnotnull("idrival")),
            tables.products,
        )

    def resolve(self, listings: DataFrame, tables: Tables) -> DataFrame:
        catalog = self._competitors(tables)
        catalog_listings = join_catalog(listings, catalog, ["mask", "id1"], "left_semi")
        tables = prune_competitor_links(tables, self.name)
        resolved = resolve_by_platform_key(
            catalog_listings, tables, self.name
        ).unionByName(
            resolve_by_competitor_code(listings, catalog, ["mask", "id1"], tables)
        )
        return resolved.select(*FILE_COLUMNS, "code", "price", "id1").distinct()

    def outside_keys(self, listings: DataFrame, tables: Tables) -> DataFrame:
        catalog = self._competitors(tables)
        catalog_listings = join_catalog(listings, catalog, ["mask", "id1"], "left_semi")
        keyed_listings = with_competitor_key(catalog_listings, catalog, ["mask", "id1"])
        return keyed_listings.withColumn(
            "key", F.explode(F.array("key", platform_key(self.name)))
        )

    def _anchors(self, listings: DataFrame) -> DataFrame:
        own_listings = listings.where(F.col("id1") == self.settings.own_seller_name)
        return own_listings.withColumn("code", F.col("extcode"))

    def _competitors(self, tables: Tables) -> DataFrame:
        catalog = sellers(self._admitted(tables.feed_formats), tables.price_lists)
        return catalog.select("mask", "id1", "idrival")

    def _admitted(self, feed_formats: DataFrame) -> DataFrame:
        """Return catalog rows whose trimmed seller name is ours or configured for this layout and mask."""
        configured_sellers = feed_formats.where(has_layout(self.name)).selectExpr(
            "mask", "id1 as seller"
        )
        catalog = feed_formats.withColumn("seller", strip("id1"))
        is_own_seller = F.col("seller") == self.settings.own_seller_name
        competitor_rows = catalog.where(~is_own_seller).join(
            configured_sellers, ["mask", "seller"], "left_semi"
        )
        return catalog.where(is_own_seller).unionByName(competitor_rows).drop("seller")


class CodeMapping(RowLayout):
    """Explicit mappings between internal and competitor codes. Produces links but no offers."""

    name = "code_mapping"
    sheet = "втяжка"
    first_row, price_column, columns = 1, MISSING_COLUMN, (0, 1)
    faults = ()
    hand_typed_codes = True
    refreshes_links = True

    def fields(self) -> dict[str, Column]:
        return {
            "code": self.cell(0).text,
            "extcode": F.substring_index(self.cell(1).text, ".", 1),
            "wanted": F.lit(False),
        }

    def competitor_links(self, listings: DataFrame, tables: Tables) -> DataFrame:
        code_pairs = listings.where(F.col("sheet") == self.sheet).select(
            "code", "extcode", "idrival"
        )
        return with_products(code_pairs.distinct(), goods(tables.products))

    def outline(self) -> dict[str, Column]:
        return {self._has_sheet: F.bool_or(F.col("sheet") == self.sheet)}

    def faulty_files(self, routed_files: RoutedFiles) -> DataFrame:
        """Return workbooks missing the mapping sheet, reusing the flag set if the run opened them."""
        workbooks = routed_files.workbooks.where(is_layout_in([self]))
        if self._has_sheet in workbooks.columns:
            invalid_workbooks = workbooks.where(
                ~F.col(self._has_sheet).eqNullSafe(True)
            )
        else:
            sheet_cells = routed_files.cells_for({self: F.col("sheet") == self.sheet})
            invalid_workbooks = workbooks.join(
                sheet_cells.select("file_id").distinct(), "file_id", "left_anti"
            )
        error = f"the mapping has no cells on a sheet named {self.sheet}"
        return invalid_workbooks.withColumns(
            {"reason": F.lit("sheet"), "error": F.lit(error)}
        )

    @property
    def _has_sheet(self) -> str:
        return f"has_{self.name}_sheet"
