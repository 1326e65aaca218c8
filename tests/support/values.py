"""Pure-Python reference implementations of scalar parsing and validation."""

import math
import re
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

YEAR_FIRST = r"(?P<year>\d{4})-(?P<month>\d\d?)-(?P<day>\d\d?)"
DAY_FIRST = r"(?P<day>\d\d?)\.(?P<month>\d\d?)\.(?P<year>\d{4})"
DAY_FIRST_WITH_TIME = (
    DAY_FIRST + r" (?P<hour>\d\d?):(?P<minute>\d\d?):(?P<second>\d\d?)"
)
EIGHT_DIGITS = r"(?P<year>\d{4})(?P<month>\d\d)(?P<day>\d\d)"


def number(text: str | None, comma: bool = False) -> Decimal | None:
    text = (text or "").strip().replace(",", "." if comma else ",")
    is_number = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
    return Decimal(text) if is_number else None


def price(text: str | None, comma: bool = False) -> Decimal | None:
    value = number(text, comma)
    if value is None or value.copy_abs() >= Decimal("9999999999999999.995"):
        return None
    return value.quantize(Decimal("0.01"), ROUND_HALF_UP)


def integer_key(text: str | None) -> str | None:
    value = number(text)
    return (
        str(int(value)) if value is not None and -(2**63) - 1 < value < 2**63 else None
    )


def to_int32(value: int | Decimal | str | None) -> int | None:
    return (
        int(value) if value is not None and -(2**31) <= Decimal(value) < 2**31 else None
    )


def level(text: str | None) -> int | None:
    text = (text or "").strip()
    return to_int32(text) if re.fullmatch(r"[+-]?[0-9]+", text) else None


def day(text: str | None, pattern: str) -> date | None:
    match = re.fullmatch(pattern, text or "", re.ASCII)
    try:
        return (
            match
            and datetime(
                **{part: int(n) for part, n in match.groupdict().items()}
            ).date()
        )
    except ValueError:
        return None


def serial_day(serial: float | None, datemode: int) -> date | None:
    if serial is None or not math.isfinite(serial) or serial < 0:
        return None
    epoch = (
        date(1904, 1, 1) if datemode == 1 else date(1899, 12, 31 if serial < 60 else 30)
    )
    return (
        epoch + timedelta(int(serial))
        if int(serial) <= (date.max - epoch).days
        else None
    )


def normal_code(text: str) -> str | None:
    text = text.strip()
    if not text or " " in text:
        return None
    stem = re.match(r"[^_.]*", text).group()
    prefix = re.match("999|92", stem) if len(stem) > 6 else None
    return (
        stem.replace(prefix[0], {"999": "", "92": "2-"}[prefix[0]])
        if prefix
        else stem.rjust(6, "0")
    )


def is_within_corridor(amount: Decimal, cost: Decimal | None) -> bool:
    if not cost:
        return True
    tiers = [(50, 83, 600), (250, 83, 200), (1000, 87, 190), (math.inf, 91, 180)]
    min_pct, max_pct = next(
        (low, high) for max_cost, low, high in tiers if cost <= max_cost
    )
    return cost * min_pct <= amount * 100 <= cost * max_pct


def remove_substrings(text: str, *substrings: str) -> str:
    for substring in substrings:
        text = "".join(text.split(substring))
    return text
