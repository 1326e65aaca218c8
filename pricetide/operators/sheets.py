"""Reshape the long-format cell table into listings, one per sheet row or one per price cell.

Cells are grouped by row (at most 16,384 cells each); only header cells are grouped by sheet.
A listing holds only the few cells that describe it, which layouts read with `cell` and `heading`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.dates import serial_date
from pricetide.functions.expressions import case_when
from pricetide.functions.numbers import parse_price
from pricetide.operators.catalog import has_layout

# Bands of matrix rows are assigned round-robin to buckets (lanes), with the header replicated to
# each. A sheet is bounded by its file, so even a bucket of the largest sheet fits in one task.
ROWS_PER_BAND = 256
LANES = 16

# Maximum number of header rows. The leading header columns (the banner) hold sheet-level metadata.
HEADER_ROWS = 16
BANNER_COLUMNS = 3

_VALUE_COLUMNS = ["kind", "cell_text", "cell_number", "datemode"]
_SHEET_KEY = ["file_id", "sheet"]

# Attaches the banner, the column header and the text to the right to each price in a row.
# Doing this before exploding the row avoids copying a wide header once per price. The slice may
# include cells from other columns, which is harmless because cells are looked up by `place`.
_PRICES_WITH_HEADERS_SQL = """transform(filter(prices, p -> p.price is not null), p -> struct(
    p.col_no as col_no,
    p.price as price,
    p.cell_text as price_text,
    head.banner
        || slice(head.tops, int(greatest(array_position(head.cols, p.col_no), 1)), {depth})
        as heading,
    get(texts, int(array_position(text_cols, try_add(p.col_no, 1))) - 1).cell_text as text_beside
))"""


@dataclass(frozen=True)
class Cell:
    """Accessor for a nullable cell struct in a listing."""

    value: Column

    @property
    def exists(self) -> Column:
        return F.isnotnull(self.value)

    @property
    def text(self) -> Column:
        """The value as text; empty if the cell is missing."""
        return F.coalesce(self.value["cell_text"], F.lit(""))

    @property
    def kind(self) -> Column:
        return self.value["kind"]

    @property
    def serial_date(self) -> Column:
        """The value of a number or date cell, interpreted as an Excel serial date."""
        date = serial_date(self.value["cell_number"], self.value["datemode"])
        return F.when(self.kind.isin("number", "date"), date)


def cell(col_no: int | Column) -> Cell:
    """Return a cell from the listing's row. The column must be selected by `is_needed`."""
    return _find_cell("cells", "col_no", col_no)


def heading(row_no: int, col_no: int | None = None) -> Cell:
    """Return a matrix header cell from the listing's price column or the given banner column."""
    if row_no >= HEADER_ROWS or (col_no or 0) >= BANNER_COLUMNS:
        raise ValueError(
            f"listings do not carry the cell in row {row_no}, column {col_no}"
        )
    return _find_cell(
        "heading",
        "place",
        _header_cell_index(row_no, "col_no" if col_no is None else col_no),
    )


def null_values_outside_columns(cells: DataFrame, col_nos: Sequence[int]) -> DataFrame:
    """Set the values of cells outside `col_nos` to null, keeping all rows."""
    is_selected = F.col("col_no").isin(*col_nos)
    return cells.withColumns(
        {name: F.when(is_selected, F.col(name)) for name in _VALUE_COLUMNS}
    )


def build_raw_row_text(cells: DataFrame) -> DataFrame:
    """Serialize each sheet row to `raw_text` as ordered, tab-separated "column=text" pairs."""
    formatted_cell = F.concat_ws("=", "col_no", "cell_text").alias("text")
    sorted_cells = F.sort_array(F.collect_list(F.struct("col_no", formatted_cell)))[
        "text"
    ]
    return cells.groupBy(*_SHEET_KEY, "row_no").agg(
        F.array_join(sorted_cells, "\t").alias("raw_text")
    )


def extract_row_listings(
    cells: DataFrame, is_price: Column, is_needed: Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one listing per sheet row with `price` (null if missing or invalid) and needed `cells`.

    `keep` lists additional passthrough columns, which must be constant within a file.
    """
    row_key = list(dict.fromkeys([*_SHEET_KEY, "row_no", *keep]))
    projected = cells.select(
        *row_key,
        F.when(is_price, F.col("cell_text")).alias("price_text"),
        F.when(is_needed, F.struct("col_no", *_VALUE_COLUMNS)).alias("cell"),
    )
    return projected.groupBy(*row_key).agg(
        F.max(parse_price("price_text")).alias("price"),
        F.collect_list("cell").alias("cells"),
    )


def extract_matrix_listings(
    cells: DataFrame,
    is_price: Column,
    is_needed: Column,
    is_label: Column,
    heading_depth: int = HEADER_ROWS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one listing per numeric `is_price` cell, with its header and its row's needed `cells`.

    The `first_row` column marks the end of the header, which has at most `heading_depth` cells per
    column. Each listing has its cell's `col_no`, `price` and unrounded `price_text`, plus
    `text_beside` if the next cell matches `is_label`. The input is scanned and shuffled once.
    If it includes the file's `last_row`, the header is replicated only to buckets that have rows.
    """
    row_key = list(dict.fromkeys([*_SHEET_KEY, "lane", "row_no", *keep]))
    is_data = F.expr("row_no >= first_row")
    role_filters = {
        "prices": is_data & is_price & (F.col("kind") == "number"),
        "cells": is_data & is_needed,
        "texts": is_data & is_label,
        "tops": ~is_data & F.col("row_no").between(0, HEADER_ROWS - 1),
    }
    role_structs = {
        "prices": F.struct(
            "col_no", "cell_text", parse_price("cell_text").alias("price")
        ),
        "cells": F.struct("col_no", *_VALUE_COLUMNS),
        "texts": F.struct("col_no", "cell_text"),
        "tops": F.struct("place", "col_no", *_VALUE_COLUMNS),
    }
    row_bucket = f"int(row_no div {ROWS_PER_BAND}) % {LANES}"
    last_bucket = f"{LANES - 1}"
    if "last_row" in cells.columns:
        last_bucket = f"least(int(last_row div {ROWS_PER_BAND}), {last_bucket})"
    # Replicate the whole header as row -1 of every bucket so the window can copy it to data rows.
    bucketing_columns = {
        "place": _header_cell_index("row_no", "col_no"),
        "row_no": F.expr("if(tops, -1, row_no)"),
        "lane": F.explode(
            F.expr(f"if(tops, sequence(0, {last_bucket}), array({row_bucket}))")
        ),
    }
    banner = F.filter(
        "tops", lambda header_cell: header_cell["col_no"] < BANNER_COLUMNS
    ).alias("banner")
    header = F.struct("tops", F.col("tops.col_no").alias("cols"), banner)
    bucket_window = Window.partitionBy(*_SHEET_KEY, "lane").orderBy("row_no")
    return (
        cells.withColumns(role_filters)
        .where(" or ".join(role_filters))
        .withColumns(bucketing_columns)
        .select(*row_key, "place", "col_no", *_VALUE_COLUMNS, *role_filters)
        .repartition(*_SHEET_KEY, "lane")
        .groupBy(*row_key)
        .agg(
            *(
                F.collect_list(F.when(F.col(role), role_structs[role])).alias(role)
                for role in role_filters
            )
        )
        .withColumns({"tops": F.sort_array("tops"), "text_cols": F.col("texts.col_no")})
        .withColumn("head", F.first(header).over(bucket_window))
        .select(
            *row_key,
            "cells",
            F.inline(F.expr(_PRICES_WITH_HEADERS_SQL.format(depth=heading_depth))),
        )
    )


def get_column_ranges(
    feed_formats: DataFrame, id_column_by_layout: Mapping[str, str]
) -> DataFrame:
    """Return the zero-based `first_col` and `last_col` in the catalog for each mask and layout.

    `id_column_by_layout` maps each layout to the ID column holding its one-based column number.
    """
    cases = [
        (has_layout(layout), layout, name)
        for layout, name in id_column_by_layout.items()
    ]
    layout = case_when((condition, layout) for condition, layout, _ in cases)
    digits = case_when((condition, F.trim(name)) for condition, _, name in cases)
    col_no = digits.cast("int") - 1
    return (
        feed_formats.where(digits.rlike(r"\A[0-9]{1,9}\z"))
        .groupBy("mask", layout.alias("layout"))
        .agg(F.min(col_no).alias("first_col"), F.max(col_no).alias("last_col"))
    )


def _header_cell_index(row_no: int | str, col_no: int | str) -> Column:
    return F.expr(f"bigint({col_no}) * {HEADER_ROWS} + {row_no}")


def _find_cell(array_col: str, field: str, value: int | Column) -> Cell:
    return Cell(
        F.get(
            array_col, F.array_position(f"{array_col}.{field}", value).cast("int") - 1
        )
    )
