"""Numeric parsing and exact integer arithmetic."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricetide.functions.expressions import let
from pricetide.schemas import MONEY

# Spark's casts also accept "NaN", "inf" and "12d", so validate against these patterns first.
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_INTEGER_PATTERN = r"[+-]?[0-9]++"


def normalize_decimal_separator(text: Column | str) -> Column:
    """Replace decimal commas with decimal points."""
    return F.replace(text, F.lit(","), F.lit("."))


def parse_number(text: Column | str) -> Column:
    """Parse a numeric string as a double."""
    return _read(text, _NUMBER_PATTERN, lambda number: number.try_cast("double"))


def parse_int(text: Column | str) -> Column:
    """Parse digits with an optional sign as an int."""
    return _read(text, _INTEGER_PATTERN, lambda number: number.try_cast("int"))


def parse_price(text: Column | str) -> Column:
    """Parse a price directly as a decimal, rounding to cents with ties away from zero."""
    return _read(
        text,
        _NUMBER_PATTERN,
        lambda number: _flush_tiny_to_zero(number).try_cast(MONEY),
    )


def integer_key(text: Column | str) -> Column:
    """Truncate toward zero to an integer string ("55.5" -> "55"), or null on 64-bit overflow."""

    def truncate(number: Column) -> Column:
        has_exponent = number.contains("e") | number.contains("E")
        scientific_value = (
            _flush_tiny_to_zero(number).try_cast("decimal(38,19)").try_cast("bigint")
        )
        integer_part = F.substring_index(number, ".", 1)
        plain_value = F.when(integer_part.isin("", "+", "-"), 0).otherwise(
            integer_part.try_cast("bigint")
        )
        return (
            F.when(has_exponent, scientific_value).otherwise(plain_value).cast("string")
        )

    return _read(text, _NUMBER_PATTERN, truncate)


def rounded_mean(total: Column, count: Column) -> Column:
    """Round `total / count` to an int, with ties away from zero, using only integer arithmetic."""
    half_count = divide_toward_zero(count, F.lit(2))
    adjusted_total = F.when(total < 0, total - half_count).otherwise(total + half_count)
    return divide_toward_zero(adjusted_total, count).cast("int")


def divide_toward_zero(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return F.call_function("div", dividend, divisor)


def _read(
    text: Column | str, pattern: str, convert: Callable[[Column], Column]
) -> Column:
    stripped = F.regexp_extract(text, rf"(?U)\A\s*+({pattern})\s*+\z", 1)
    return let(stripped, lambda number: F.when(number != "", convert(number)))


def _flush_tiny_to_zero(number: Column) -> Column:
    """Replace tiny values with zero, since rounding "1e-99999999" as a decimal stalls the task."""
    return F.when(F.abs(number.try_cast("double")) < 1e-20, "0").otherwise(number)
