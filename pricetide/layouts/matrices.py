"""Workbook layouts with a price matrix: one product per row and one seller per column."""

from collections.abc import Callable, Sequence
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions.codes import fit_code
from pricetide.functions.dates import DAY_FIRST, DAY_FIRST_WITH_TIME, parse_date
from pricetide.functions.numbers import integer_key, parse_number, parse_price
from pricetide.functions.text import split_part, strip, substring_after
from pricetide.layouts.base import RoutedFiles, select_by_layout, is_layout_in
from pricetide.layouts.rows import WorkbookLayout
from pricetide.operators.catalog import join_catalog
from pricetide.operators.links import extract_platform_links
from pricetide.operators.outside_keys import platform_key
from pricetide.operators.resolution import (
    ANY_PLATFORM,
    OWN_PLATFORM,
    PLATFORM_KEY,
    resolve_by_platform_key,
)
from pricetide.operators.sheets import (
    HEADER_ROWS,
    cell,
    get_column_ranges,
    heading,
    extract_matrix_listings,
)
from pricetide.sources.tables import Tables


class MatrixLayout(WorkbookLayout):
    """Unpivots each numeric cell in the price columns into a listing. Text is never read as a price.

    Price columns start at `first_column`. If `numbered_by` names a catalog ID field that holds
    column numbers, they instead span that field's minimum to maximum for the file's mask.
    With `has_labels`, each listing gets the text to the right of its price as `text_beside`.
    `heading` can only access `heading_rows`, which defaults to the rows above the data.
    """

    code_column: ClassVar[int]
    first_column: ClassVar[int] = 0
    numbered_by: ClassVar[str | None] = None
    has_labels: ClassVar[bool] = False
    heading_rows: ClassVar[Sequence[int]] = range(HEADER_ROWS)
    faults = ("date",)
    hand_typed_codes = True

    def needed_columns(self) -> list[int]:
        return [self.code_column, *self.columns]

    def is_price_column(self) -> Column:
        """Return whether column `col_no` can hold prices."""
        if self.numbered_by:
            return F.expr("col_no between first_col and last_col")
        return F.col("col_no") >= self.first_column

    def may_need(self) -> Column:
        """Build a prefilter that keeps every cell the layout reads, using only cell-level columns."""
        row_no, col_no = F.col("row_no"), F.col("col_no")
        is_price_candidate = (F.col("kind") == "number") & (col_no >= self.first_column)
        is_required = (
            is_price_candidate
            | col_no.isin(self.needed_columns())
            | F.lit(self.has_labels)
        )
        return row_no.isin(*self.heading_rows) | (
            (row_no >= self.first_row) & is_required
        )

    def is_listing(self) -> Column:
        """Return whether a numeric cell in a price column is a listing, given its row and header."""
        return F.lit(True)

    @staticmethod
    def scan(layouts: Sequence["MatrixLayout"], routed_files: RoutedFiles) -> DataFrame:
        def get_layout_value(getter: Callable[["MatrixLayout"], object]) -> Column:
            return select_by_layout(layouts, getter)

        workbooks = routed_files.workbooks.where(is_layout_in(layouts)).withColumns(
            {
                "first_row": get_layout_value(lambda layout: layout.first_row),
                "needed": get_layout_value(
                    lambda layout: F.lit(layout.needed_columns())
                ),
                "has_labels": get_layout_value(lambda layout: layout.has_labels),
            }
        )
        id_column_by_layout = {
            layout.name: layout.numbered_by for layout in layouts if layout.numbered_by
        }
        if id_column_by_layout:
            column_ranges = get_column_ranges(
                routed_files.tables.feed_formats, id_column_by_layout
            )
            workbooks = join_catalog(
                workbooks, column_ranges, ["mask", "layout"], "left"
            )
        cells = routed_files.cells_for(
            {layout: layout.may_need() for layout in layouts}
        )
        # The scan also returns other layouts' header rows, which would displace the sheet's own.
        is_header_row = get_layout_value(
            lambda layout: F.col("row_no").isin(*layout.heading_rows)
        )
        is_data_row = F.expr("row_no >= first_row")
        listings = extract_matrix_listings(
            routed_files.join_workbooks(cells, workbooks).where(
                is_header_row | is_data_row
            ),
            is_price=get_layout_value(lambda layout: layout.is_price_column()),
            is_needed=F.expr("array_contains(needed, col_no)"),
            is_label=F.col("has_labels"),
            heading_depth=max(len(layout.heading_rows) for layout in layouts),
            keep=routed_files.kept_columns,
        )
        code = cell(get_layout_value(lambda layout: layout.code_column)).text
        is_listing = get_layout_value(lambda layout: layout.is_listing())
        return listings.where(is_listing).withColumn("code", code)


def column_number() -> Column:
    """Return the price's 1-based column number as a string, matching the catalog format."""
    return (F.col("col_no") + 1).cast("string")


class Iafivemin(MatrixLayout):
    """Lowest regional prices: one sheet per region, one price list per column, date in the header."""

    name = "iafivemin"
    first_row, code_column, numbered_by = 7, 0, "id2"
    heading_rows = (0,)

    def fields(self) -> dict[str, Column]:
        created_text = substring_after(heading(0, 0).text, "создан", skip=1)
        return {
            "id1": F.col("sheet"),
            "id2": column_number(),
            "dateprice": parse_date(created_text, DAY_FIRST_WITH_TIME),
        }


class Iametr(MatrixLayout):
    """Alternating price and quantity columns, each pair headed by its seller and observation time."""

    name = "iametr"
    first_row, code_column, first_column = 3, 0, 11
    heading_rows = (0, 1)

    def is_price_column(self) -> Column:
        return super().is_price_column() & (
            F.col("col_no") % 2 == self.first_column % 2
        )

    def is_listing(self) -> Column:
        return self.cell(self.code_column).kind == "text"

    def fields(self) -> dict[str, Column]:
        return {
            "id1": heading(0).text,
            "id2": F.col("sheet"),
            "dateprice": parse_date(heading(1).text, DAY_FIRST_WITH_TIME),
        }


class Pharmmarket(MatrixLayout):
    """Price matrix with a seller and a date in each column header."""

    name = "pharmmarket"
    first_row, code_column, first_column = 6, 2, 6
    heading_rows = (3, 4)

    def is_listing(self) -> Column:
        return self.cell(self.code_column).exists

    def fields(self) -> dict[str, Column]:
        return {
            "id1": heading(3).text,
            "dateprice": parse_date(heading(4).text, DAY_FIRST),
        }


class Top1000(MatrixLayout):
    """Best-selling products, where one row may contain multiple internal product codes."""

    name = "top1000"
    first_row, code_column, numbered_by = 7, 14, "id1"
    heading_rows = (3,)
    code_separator = ";"

    def is_listing(self) -> Column:
        return self.cell(self.code_column).exists

    def fields(self) -> dict[str, Column]:
        return {"id1": column_number(), "dateprice": heading(3, 2).serial_date}


class Farmnet(MatrixLayout):
    """Price matrix keyed by platform product ID. The internal code is only used to extract links."""

    name = "farmnet"
    first_row, code_column, first_column, columns = 1, 1, 4, (0,)
    heading_rows = (0,)
    faults = ("key",)
    resolves_by = (OWN_PLATFORM,)

    def fields(self) -> dict[str, Column]:
        return {
            "product_id": integer_key(self.cell(0).text),
            "producer_id": F.lit(""),
            "id1": heading(0).text,
            "wanted": parse_number("price_text") > 0,
        }

    def platform_links(self, listings: DataFrame, tables: Tables) -> DataFrame:
        return extract_platform_links(listings, tables.products, self.name)

    def resolve(self, listings: DataFrame, tables: Tables) -> DataFrame:
        return resolve_by_platform_key(
            listings, tables, self.name, ["product_id"]
        ).drop(*PLATFORM_KEY)

    def outside_keys(self, listings: DataFrame, tables: Tables) -> DataFrame:
        return listings.withColumn("key", platform_key(self.name, with_maker=False))


class Fefivemin(MatrixLayout):
    """Regional market report of (lowest price, seller) pairs, keyed by name and manufacturer.

    Internal codes are only used to extract links. Names resolve against links from any platform.
    """

    name = "fefivemin"
    first_row, name_column, code_column, maker_column = 5, 0, 1, 2
    columns = (name_column, maker_column)
    heading_rows = (0, 3, 4)
    faults = ("date", "banner")
    code_separator = ","
    hand_typed_codes = False
    has_labels = True
    resolves_by = (ANY_PLATFORM,)

    def is_listing(self) -> Column:
        return heading(4).text.contains("Мин цена")

    def fields(self) -> dict[str, Column]:
        code_cell = self.cell(self.code_column)
        is_number = (code_cell.kind == "number") & F.isnotnull(
            parse_price(code_cell.text)
        )
        return {
            "product_id": strip(self.cell(self.name_column).text),
            "code": F.when(is_number, fit_code(integer_key(code_cell.text))).otherwise(
                code_cell.text
            ),
            "producer_id": strip(self.cell(self.maker_column).text),
            "id1": strip(split_part(heading(3, 0).text, ":", 2)),
            "id2": strip(F.coalesce("text_beside", F.lit(""))),
            "dateprice": parse_date(split_part(heading(0, 0).text, " ", 3), DAY_FIRST),
        }

    def platform_links(self, listings: DataFrame, tables: Tables) -> DataFrame:
        listings_with_code = listings.withColumn("code", strip("code")).where(
            F.col("code") != ""
        )
        return extract_platform_links(listings_with_code, tables.products, self.name)

    def resolve(self, listings: DataFrame, tables: Tables) -> DataFrame:
        return resolve_by_platform_key(listings, tables, platform=None).drop(
            *PLATFORM_KEY
        )

    def outside_keys(self, listings: DataFrame, tables: Tables) -> DataFrame:
        return listings.withColumn("key", platform_key(platform=None))
