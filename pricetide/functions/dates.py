"""Date parsing and conversion, independent of the session time zone."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricetide.functions.expressions import let


class DatePattern(NamedTuple):
    """A full-match regex that captures a date, and the Spark format used to parse it."""

    regex: str
    spark_format: str


_YEAR = r"(?!0000)\d{4}"
_TIME = r"(?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d"

YEAR_FIRST = DatePattern(rf"({_YEAR}-\d\d?-\d\d?)", "yyyy-M-d")
DAY_FIRST = DatePattern(rf"(\d\d?\.\d\d?\.{_YEAR})", "d.M.yyyy")
DAY_FIRST_WITH_TIME = DatePattern(f"{DAY_FIRST.regex} {_TIME}", "d.M.yyyy")
EIGHT_DIGITS = DatePattern(rf"({_YEAR}\d{{4}})", "yyyyMMdd")

_EXCEL_FAKE_LEAP_DAY = 60
_SERIAL_DATE_UPPER_BOUND = 3_000_000


def parse_date(text: Column | str, pattern: DatePattern) -> Column:
    """Parse a date, returning null unless the text fully matches and is a valid calendar date."""
    captured = F.regexp_extract(text, rf"\A{pattern.regex}\z", 1)
    return let(
        captured,
        lambda day: F.when(day != "", F.try_to_date(day, pattern.spark_format)),
    )


def serial_date(serial: Column, datemode: Column) -> Column:
    """Convert an Excel serial number to a date; `datemode` 1 selects the 1904 date system.

    The 1900 system includes the nonexistent 29 February 1900, so its epoch shifts at that serial.
    """
    epoch = (
        F.when(datemode == 1, "1904-01-01")
        .when(serial < _EXCEL_FAKE_LEAP_DAY, "1899-12-31")
        .otherwise("1899-12-30")
    )
    days = F.when(serial.between(0, _SERIAL_DATE_UPPER_BOUND), serial.cast("int"))
    day = F.date_add(epoch.cast("date"), days)
    return let(day, lambda day: F.when(F.year(day) <= date.max.year, day))


def utc_clock(instant: Column | str) -> Column:
    """Convert a timestamp to its UTC wall-clock time as a `timestamp_ntz`."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before the given date."""
    return F.date_sub(day, F.weekday(day))
