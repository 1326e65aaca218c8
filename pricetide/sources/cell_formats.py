"""Cell typing and date format detection shared by the XLS and XLSX readers."""

import re
from collections.abc import Iterable, Mapping

# Sheet, row, column, kind, text, number and date mode: a `sheet_cells` row without `file_id`.
Cell = tuple[str, int, int, str, str, float | None, int]

# IDs of the built-in date and time formats, including those of Asian locales.
BUILT_IN_DATE_FORMATS = frozenset(
    [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59), *range(71, 82)]
)

# Quoted text, escaped and padding characters, and brackets other than elapsed time such as [h].
_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]', re.IGNORECASE)
_DATE_LETTER = re.compile("[dmyhs]", re.IGNORECASE)


def find_date_styles(
    format_ids: Iterable[int], custom_formats: Mapping[int, str]
) -> frozenset[int]:
    """Return the indices of the cell styles that use a date or time number format."""

    def is_date_format(format_id: int) -> bool:
        if format_id in custom_formats:
            return bool(
                _DATE_LETTER.search(_LITERALS.sub("", custom_formats[format_id]))
            )
        return format_id in BUILT_IN_DATE_FORMATS

    return frozenset(
        style for style, format_id in enumerate(format_ids) if is_date_format(format_id)
    )


def to_typed_cells(
    values: Iterable[tuple[int, int, int, str | float]],
    sheet: str,
    date_styles: frozenset[int],
    datemode: int,
) -> Iterable[Cell]:
    """Convert a sheet's (row, column, style, value) tuples to typed cells, skipping empty text."""
    for row, column, style, value in values:
        if not isinstance(value, str):
            kind = "date" if style in date_styles else "number"
            yield sheet, row, column, kind, repr(value), value, datemode
        elif value:
            yield sheet, row, column, "text", value, None, datemode
