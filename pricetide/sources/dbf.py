"""Parse dBase III tables with Spark expressions.

A file is a 32-byte header, one 32-byte descriptor per field, and then fixed-width records that
each start with a deletion flag. Field order and widths are read from each file's own descriptors.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions.charsets import (
    ASCII,
    CP866,
    WINDOWS_1251,
    decode,
    is_decodable,
    raw_text,
)
from pricetide.functions.dates import EIGHT_DIGITS, parse_date
from pricetide.functions.expressions import evaluate_once, let, switch
from pricetide.functions.numbers import integer_key, parse_price
from pricetide.sources.records import NO_CONTENT, split_records

# Charset for each code page mark in the header. Any other mark falls back to ASCII.
CODE_PAGES = {0x26: CP866, 0x65: CP866, 0xC9: WINDOWS_1251}

TEXT = "text"
INTEGER = "integer"
PRICE = "price"
DATE = "date"

_HEADER_SIZE = 32
_DESCRIPTOR = r"(?s)\G[^\r].{31}"
_DELETED_FLAG = "*"
_PADDING = " \0"

_FIELD_PARSERS: Mapping[str, Callable[[Column], Column]] = {
    TEXT: lambda text: text,
    INTEGER: lambda text: integer_key(text).try_cast("int"),
    PRICE: parse_price,
    DATE: lambda text: parse_date(text, EIGHT_DIGITS),
}

# 1-based start and width of each required field; the first field follows the deletion flag.
_FIELD_SPANS_SQL = """transform(
    transform(wanted, name -> int(array_position(names, name)) - 1),
    before -> if(before >= 0, struct(
        aggregate(slice(widths, 1, before), 2, (start, width) -> start + width) as start,
        get(widths, before) as width
    ), null)
)"""

_BODY_SQL = "substring(raw, header_size + 1, record_count * record_size)"

_IS_COMPLETE_SQL = "length(content) >= header_size + record_count * record_size"

_MISSING_FIELDS_SQL = """filter(wanted, (name, i) ->
    name is not null and not ifnull(spans[i].start + spans[i].width - 1 <= record_size, false)
)"""

# Error reason, reported only if the file turns out to be unreadable.
_ERROR_REASON_SQL = f"""case
    when content is null or length(content) = 0 then '{NO_CONTENT}'
    when not {_IS_COMPLETE_SQL} then 'the file is shorter than its header says'
    when size(missing) > 0 then concat('fields are missing: ', array_join(missing, ', '))
    else 'a text field is not valid in the code page of the file'
end"""


class Field(NamedTuple):
    """A field's name in the file and the type to parse it as: TEXT, INTEGER, PRICE or DATE."""

    name: str
    kind: str


@dataclass(frozen=True)
class DbfFormat:
    """A layout's required fields, keyed by output column. `charset` overrides the code page."""

    columns: Mapping[str, Field]
    charset: str | None = None


def scan_dbf(files: DataFrame, formats: Mapping[str, DbfFormat]) -> DataFrame:
    """Return one row per non-deleted record, with its `row_no`; `layout` selects the format.

    The result has the columns of all formats (null where not applicable) and passes other input
    columns through. A file that is truncated, lacks a field or has undecodable text produces one
    row flagged `unreadable`, with the reason in `problem`.
    """
    kinds = {
        name: field.kind
        for dbf in formats.values()
        for name, field in dbf.columns.items()
    }
    charset_overrides = {
        layout: dbf.charset for layout, dbf in formats.items() if dbf.charset
    }
    with_charset = partial(_apply_with_charset, formats)

    def has_undecodable_text(record: Column) -> Column:
        spans = (
            F.get("spans", index)
            for index, kind in enumerate(kinds.values())
            if kind == TEXT
        )
        text = F.concat_ws("", *(_extract_field(record, span) for span in spans))
        return ~(record.startswith(_DELETED_FLAG) | with_charset(is_decodable, text))

    record_pattern = F.format_string("(?s)(.{%d})", "record_size")
    # Validate individual records only in the rare case that the body contains an invalid byte.
    decodable = with_charset(is_decodable, "body") | ~F.exists(
        F.regexp_extract_all("body", record_pattern, 1), has_undecodable_text
    )
    bodies = (
        _read_headers(files, formats, list(kinds))
        .withColumn(
            "charset",
            switch("layout", charset_overrides, switch("mark", CODE_PAGES, ASCII)),
        )
        .withColumn("body", F.when(decodable, F.col("body")))
    )
    record = F.col("record")
    values = F.transform(
        "spans", lambda span: with_charset(decode, _extract_field(record, span))
    )
    columns = {
        name: _FIELD_PARSERS[kind](F.get("values", index))
        for index, (name, kind) in enumerate(kinds.items())
    }
    return (
        split_records(bodies, record_pattern)
        .where(~record.startswith(_DELETED_FLAG) | F.col("unreadable"))
        .withColumn("values", evaluate_once(values))
        .withColumns(columns)
        .drop("record_size", "mark", "spans", "values")
    )


def record_text(formats: Mapping[str, DbfFormat]) -> Column:
    """Return the decoded text of a scanned record, without its deletion flag."""
    return _apply_with_charset(formats, decode, F.substr("record", F.lit(2)))


def _apply_with_charset(
    formats: Mapping[str, DbfFormat],
    function: Callable[[Column, str], Column],
    raw: Column | str,
) -> Column:
    """Apply `function(raw, charset)` using each row's `charset` value."""
    charset_overrides = (dbf.charset for dbf in formats.values() if dbf.charset)
    charsets = sorted({ASCII, *CODE_PAGES.values(), *charset_overrides})
    return let(
        raw,
        lambda raw: switch("charset", {name: function(raw, name) for name in charsets}),
    )


def _read_headers(
    files: DataFrame, formats: Mapping[str, DbfFormat], columns: list[str]
) -> DataFrame:
    """Parse `content` into `record_size`, code page `mark`, field `spans` and the `body`."""
    field_names = {
        layout: F.lit(
            [
                dbf.columns[name].name if name in dbf.columns else None
                for name in columns
            ]
        )
        for layout, dbf in formats.items()
    }
    descriptors = F.expr(
        f"substring(raw, {_HEADER_SIZE + 1}, header_size - {_HEADER_SIZE})"
    )
    headers = (
        files.withColumn("raw", raw_text("content"))
        .selectExpr(
            "*",
            f"{_unsigned_int_sql(4, size=4)} as record_count",
            f"{_unsigned_int_sql(8, size=2)} as header_size",
            f"{_unsigned_int_sql(10, size=2)} as record_size",
            f"{_unsigned_int_sql(29, size=1)} as mark",
        )
        .withColumns(
            {
                "descriptors": F.regexp_extract_all(descriptors, F.lit(_DESCRIPTOR), 0),
                "wanted": switch("layout", field_names),
            }
        )
        .selectExpr(
            "*",
            "transform(descriptors, d -> substring_index(left(d, 11), chr(0), 1)) as names",
            "transform(descriptors, d -> ascii(substring(d, 17, 1))) as widths",
        )
        .withColumn("spans", F.expr(_FIELD_SPANS_SQL))
        .withColumn("missing", F.expr(_MISSING_FIELDS_SQL))
    )
    return headers.selectExpr(
        *(name for name in files.columns if name != "content"),
        "record_size",
        "mark",
        "spans",
        f"if({_IS_COMPLETE_SQL} and size(missing) = 0, {_BODY_SQL}, null) as body",
        f"{_ERROR_REASON_SQL} as problem",
    )


def _unsigned_int_sql(offset: int, size: int) -> str:
    """Build SQL that reads a little-endian unsigned integer of `size` bytes at a file offset."""
    byte_exprs = (f"ascii(substring(raw, {offset + i + 1}, 1))" for i in range(size))
    return " + ".join(
        f"{byte_expr} * {256**i}L" for i, byte_expr in enumerate(byte_exprs)
    )


def _extract_field(record: Column, span: Column) -> Column:
    """Extract a field and strip its padding. Trimming plain spaces first is many times faster."""
    return F.rtrim(
        F.rtrim(F.substring(record, span["start"], span["width"])), F.lit(_PADDING)
    )
