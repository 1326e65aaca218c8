"""Parse semicolon-delimited text: plain lines, and quoted CSV with headers that vary by file.

Both scans take files with `file_id` and `content` and pass other columns through. Every row has a
`row_no` and its raw `record`. A file that cannot be decoded produces a single row flagged
`unreadable`, with the reason in `problem`.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions.charsets import WINDOWS_1251, decode, is_decodable, raw_text
from pricetide.functions.expressions import evaluate_once, let, switch
from pricetide.sources.records import NO_CONTENT, split_records

_LINE_PATTERN = r"(?!\z)([^\r\n]*+)(?:\r\n|\n|\r|\z)"

# Quoting applies only at the start of a field, and an unclosed quote runs to the end of the file.
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_INSIDE_QUOTES_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_INSIDE_QUOTES_PATTERN}"?)?+[^;\r\n]*+'
_CSV_RECORD_PATTERN = (
    rf'[\r\n]*+((?:[^"\r\n]++|(?<![^;\r\n])"{_INSIDE_QUOTES_PATTERN}"?|")++)'
)
_SIMPLE_RECORD_PATTERN = r'\A(?:(?:"[^";]*+"|[^";]*+)(?:;|\z))*+\z'
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({_INSIDE_QUOTES_PATTERN})"?(.*)'


@dataclass(frozen=True)
class PlainTextFormat:
    """Unquoted lines with positional fields. The first `banner_lines` lines are skipped."""

    charset: str = WINDOWS_1251
    banner_lines: int = 0


@dataclass(frozen=True)
class HeaderCsvFormat:
    """Quoted CSV with a header. `columns` maps each column to its aliases in priority order."""

    columns: Mapping[str, Sequence[str]]
    charset: str = WINDOWS_1251


def scan_lines(files: DataFrame, formats: Mapping[str, PlainTextFormat]) -> DataFrame:
    """Return a row of `fields` per non-empty line after the banner; `layout` selects the format."""

    def switch_on_layout(getter: Callable[[PlainTextFormat], object]) -> Column:
        return switch(
            "layout", {layout: getter(fmt) for layout, fmt in formats.items()}
        )

    raw, line = F.col("raw"), F.col("record")
    bodies = (
        files.withColumn("raw", raw_text("content"))
        .withColumn(
            "body",
            F.when(switch_on_layout(lambda fmt: is_decodable(raw, fmt.charset)), raw),
        )
        .withColumn(
            "problem", switch_on_layout(lambda fmt: _decode_error_reason(fmt.charset))
        )
        .drop("content", "raw")
    )
    decoded = switch_on_layout(lambda fmt: decode(line, fmt.charset))
    is_data = (F.col("row_no") > switch_on_layout(lambda fmt: fmt.banner_lines)) & (
        line != ""
    )
    return (
        split_records(bodies, F.lit(_LINE_PATTERN))
        .where(is_data | F.col("unreadable"))
        .withColumn("fields", evaluate_once(F.split(decoded, ";")))
    )


def scan_header_csv(
    files: DataFrame, fmt: HeaderCsvFormat, defaults: Mapping[str, Column]
) -> DataFrame:
    """Return one row per record after the header, with the declared columns as unparsed strings.

    If a file's header has none of a column's aliases, the column takes its default, or null.
    Fields missing from a short record are null, while empty fields stay empty.
    """
    raw = F.col("raw")
    header = decode(F.regexp_extract(raw, rf"\A{_CSV_RECORD_PATTERN}", 1), fmt.charset)
    column_aliases = F.lit([list(aliases) for aliases in fmt.columns.values()])
    bodies = (
        files.withColumn("raw", raw_text("content"))
        .withColumn(
            "positions",
            let(
                _split_csv_fields(header),
                partial(_find_header_positions, column_aliases),
            ),
        )
        .withColumn("body", F.when(is_decodable(raw, fmt.charset), raw))
        .withColumn("problem", _decode_error_reason(fmt.charset))
        .drop("content", "raw")
    )

    def extract_values(fields: Column) -> Column:
        return F.transform(
            "positions", lambda pos: decode(F.get(fields, pos), fmt.charset)
        )

    columns = {name: F.get("values", index) for index, name in enumerate(fmt.columns)}
    for index, name in enumerate(fmt.columns):
        if name in defaults:
            columns[name] = F.nvl2(
                F.get("positions", index), columns[name], defaults[name]
            )
    return (
        split_records(bodies, F.lit(_CSV_RECORD_PATTERN))
        .where("row_no != 1")
        .withColumn("row_no", F.expr("greatest(row_no - 1, 0)"))
        .withColumn(
            "values",
            evaluate_once(let(_split_csv_fields(F.col("record")), extract_values)),
        )
        .withColumns(columns)
        .drop("values", "positions")
    )


def _decode_error_reason(charset: str) -> Column:
    return F.when(F.isnull("content"), NO_CONTENT).otherwise(
        f"the content is not valid {charset}"
    )


def _split_csv_fields(record: Column) -> Column:
    """Split a record into fields, with a fast path for the common case that none needs quoting."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(";"), record), F.lit(rf"\G;({_FIELD_PATTERN})"), 1
    )
    simple_fields = F.split(F.replace(record, F.lit('"')), ";")
    is_simple = ~record.contains('"') | record.rlike(_SIMPLE_RECORD_PATTERN)
    return F.when(is_simple, simple_fields).otherwise(F.transform(raw_fields, _unquote))


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 2)
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)


def _find_header_positions(wanted: Column, header: Column) -> Column:
    """Return the 0-based header index of the first matching alias in each list of `wanted`.

    If the header contains that name more than once, its last occurrence is used.
    """

    def find_position(aliases: Column) -> Column:
        name = F.get(F.array_intersect(aliases, header), 0)
        return (F.size(header) - F.array_position(F.reverse(header), name)).cast("int")

    return F.transform(wanted, find_position)
