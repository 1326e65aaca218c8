"""Measuring how well the cells of delivered files match the fields expected for their mask.

A field's `places` are its expected cells in a file: its column from its first row onwards, or one
cell per sheet for a banner field. A cell matches if its text has the field's content type
(`holds`). All other columns are tested too, so a shifted field is detected at any offset.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions.codes import pad_code
from pricetide.functions.expressions import evaluate_once, switch
from pricetide.functions.numbers import (
    normalize_decimal_separator,
    integer_key,
    parse_number,
)
from pricetide.functions.text import strip
from pricetide.operators.catalog import join_catalog
from pricetide.operators.joins import lookup
from pricetide.schemas import OFFER_SALT_COLUMNS
from pricetide.sources.tables import Tables

# Field content types: values are validated by format, and keys against a reference table.
VALUE_TYPES = ("number", "date", "text")
KEY_TYPES = ("product", "extcode", "platform_key", "seller")
CONTENT_TYPES = (*VALUE_TYPES, *KEY_TYPES)

_DATE_PATTERN = r"[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}"


def count_field_matches(cells: DataFrame, tables: Tables) -> DataFrame:
    """Count expected cells (`places`) and matches by rightward shift (`hits`) per file and field.

    `cells` contains `sheet_cells` rows with their file's `mask`.
    """
    fields = tables.layout_fields.where(
        F.col("holds").isin(*CONTENT_TYPES)
    ).withColumnsRenamed({"row_no": "first_row", "col_no": "own_col"})
    sheet_rows = cells.select("file_id", "mask", "sheet", "row_no").distinct()
    expected_counts = (
        join_catalog(sheet_rows, fields, ["mask"])
        .groupBy("file_id", "field_id", "field", "banner", "sheet")
        .agg(F.expr("if(banner, 1, count_if(row_no >= first_row)) as places"))
        .groupBy("file_id", "field_id", "field", "banner")
        .agg(F.sum("places").alias("places"))
        .where("places > 0")
    )
    match_counts = (
        _find_matching_cells(cells, fields, tables)
        .groupBy("file_id", "field_id", "shift")
        .count()
        .groupBy("file_id", "field_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("shift", "count"))).alias("hits")
        )
    )
    return expected_counts.join(match_counts, ["file_id", "field_id"], "left")


def _find_matching_cells(
    cells: DataFrame, fields: DataFrame, tables: Tables
) -> DataFrame:
    """Return one row per matching cell and field, with its `shift` from the expected column.

    Value types are checked with a filter. They have no join key, so a join would skew to one task.
    """
    non_blank = cells.withColumn("text", evaluate_once(strip("cell_text"))).where(
        "text != ''"
    )

    def get_candidates(content_types: Sequence[str]) -> DataFrame:
        pairs = join_catalog(
            non_blank, fields.where(F.col("holds").isin(*content_types)), ["mask"]
        )
        return pairs.where("if(banner, row_no = first_row, row_no >= first_row)")

    value_matches = get_candidates(VALUE_TYPES).where(_matches_value_type())
    keyed = (
        get_candidates(KEY_TYPES)
        .withColumn("key", evaluate_once(_key()))
        .where(F.isnotnull("key"))
    )
    keys = _known_keys(tables)
    key_matches = lookup(
        keyed, keys, ["holds", "key"], "left_semi", spread_by=OFFER_SALT_COLUMNS
    )
    output_exprs = ["file_id", "field_id", "bigint(col_no) - own_col as shift"]
    return value_matches.selectExpr(*output_exprs).union(
        key_matches.selectExpr(*output_exprs)
    )


def _matches_value_type() -> Column:
    text = F.col("text")
    is_number = F.isnotnull(parse_number(normalize_decimal_separator(text)))
    return switch(
        "holds",
        {
            "number": is_number,
            "date": (F.col("kind") == "date") | text.rlike(_DATE_PATTERN),
            "text": ~is_number & text.contains(F.ifnull("marker", F.lit(""))),
        },
    )


def _key() -> Column:
    text = F.col("text")
    return switch(
        "holds",
        {
            "product": pad_code(F.regexp_replace(text, r"\.0\z", "")),
            "extcode": F.regexp_extract(text, "[^.:]*", 0),
            "platform_key": integer_key(text),
            "seller": text,
        },
    )


def _known_keys(tables: Tables) -> DataFrame:
    keys = {
        "product": tables.products.select("code"),
        "extcode": tables.competitor_links.select("extcode"),
        "platform_key": tables.platform_links.select("ext_prodid"),
        "seller": tables.feed_formats.select(F.trim("id1")),
    }
    key_dfs = (
        df.toDF("key").withColumn("holds", F.lit(key_type))
        for key_type, df in keys.items()
    )
    return reduce(DataFrame.union, key_dfs).distinct()
