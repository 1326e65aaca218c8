"""Tests for scalar column expressions, using hand-picked edge cases and random strings."""

from datetime import UTC, date, datetime
from decimal import Decimal
from fnmatch import fnmatchcase
from random import Random

import pytest
from pyspark.sql import functions as F

from pricetide.functions import charsets, codes, corridor, dates, numbers, text
from pricetide.functions.globs import glob_to_regex
from tests.support import values

EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        ".",
        "-",
        "e5",
        "1e",
        "NaN",
        "inf",
        "12d",
        "0x1F",
        "1 250",
        "1,5",
        "1_0",
        "٣",
    ),
    *(
        "1.005",
        "-1.005",
        "2.675",
        "+.5",
        "5.",
        "\t12.5\xa0",
        "12.5\n",
        "1E2",
        "5e-3",
        "0e50",
    ),
    *("1e-99999999", "1e99999999", "9999999999999999.994", "9999999999999999.995"),
    *(
        "9223372036854775807.9",
        "9223372036854775808",
        "-9223372036854775808",
        "0." + "9" * 50,
    ),
]


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column expression on each input value, in order."""

    def evaluate(function, inputs, sql_type="string"):
        df = spark.createDataFrame(
            list(enumerate(inputs)), f"position int, value {sql_type}"
        )
        result_df = df.orderBy("position").select(function(F.col("value")))
        return [value for (value,) in result_df.collect()]

    return evaluate


def random_texts(alphabet: str, max_length: int, count: int = 3000) -> list[str]:
    rng = Random(alphabet)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (numbers.parse_price, values.price),
        (numbers.integer_key, values.integer_key),
        (numbers.parse_int, values.level),
        (
            numbers.parse_number,
            lambda t: None if (n := values.number(t)) is None else float(n),
        ),
    ],
)
def test_number_parsers_match_reference(apply, function, expected):
    texts = EDGE_CASE_NUMBERS + random_texts("0123559..e-+ ,", 7)
    assert dict(zip(texts, apply(function, texts))) == {
        raw: expected(raw) for raw in texts
    }


def test_parse_price_uses_exact_decimal_rounding(apply):
    actual = apply(
        lambda value: numbers.parse_price(numbers.normalize_decimal_separator(value)),
        ["1,005", "-2.675"],
    )
    assert actual == [Decimal("1.01"), Decimal("-2.68")]


def test_mean_rounds_half_away_from_zero(apply):
    pairs = [(5, 2), (-5, 2), (4, 3), (-5, 3), (0, 7), (2 * (2**31 - 1), 2)]
    actual = apply(
        lambda pair: numbers.rounded_mean(pair[0], pair[1]), pairs, "array<bigint>"
    )
    assert actual == [3, -3, 1, -2, 0, 2**31 - 1]


def test_strip_trims_unicode_whitespace(apply):
    separators = "\x1c\x1d\x1e\x1f"
    spaces = "".join(
        c for c in map(chr, range(0x3001)) if c.isspace() and c not in separators
    )
    assert apply(text.strip, [f"{spaces}a\tb{spaces}", spaces, None]) == [
        "a\tb",
        "",
        None,
    ]


def test_split_part_and_substring_after(apply):
    assert apply(lambda t: text.split_part(t, ":", 2), ["a: b:c", "a:", "a"]) == [
        " b",
        "",
        None,
    ]
    assert apply(
        lambda t: text.substring_after(t, "at", 1), ["made at 1 at 2", "no"]
    ) == ["1 at 2", ""]


def test_normalizes_manually_entered_codes(apply):
    expected = {
        "": None,
        "12 3": None,
        " 123\t": "000123",
        "123.0": "000123",
        "123_4.5": "000123",
        "_5": "000000",
        "999123": "999123",
        "1234567": "1234567",
        "999123999": "123",
        "9219234": "2-12-34",
    }
    expected |= {
        raw: values.normal_code(raw) for raw in random_texts("9999999222115 _.", 11)
    }
    assert dict(zip(expected, apply(codes.normalize_code, expected))) == expected


def test_code_padding_truncation_and_suffix_removal(apply):
    inputs = ["", "12", "1234567", None]
    assert apply(codes.pad_code, inputs) == ["000000", "000012", "1234567", None]
    assert apply(codes.fit_code, inputs) == ["000000", "000012", "234567", None]
    assert apply(codes.without_lot_suffixes, ["10.05:1", "7:.01"]) == ["105", "7"]


@pytest.mark.parametrize(
    "name", ["YEAR_FIRST", "DAY_FIRST", "DAY_FIRST_WITH_TIME", "EIGHT_DIGITS"]
)
def test_parse_date_matches_reference(apply, name):
    parts = [
        ("2024", "02", "29"),
        ("2023", "02", "29"),
        ("2024", "3", "5"),
        ("0000", "01", "01"),
    ]
    parts += [
        ("0001", "01", "01"),
        ("9999", "12", "31"),
        ("24", "03", "05"),
        ("2024", "13", "01"),
    ]
    date_strings = [
        s for y, m, d in parts for s in (f"{y}-{m}-{d}", f"{d}.{m}.{y}", y + m + d)
    ]
    suffixes = [
        "",
        "\n",
        " ",
        " 9:5:7",
        " 23:59:59",
        " 24:00:00",
        " 10:60:00",
        " 10:00",
    ]
    texts = [
        None,
        "",
        *(date_str + suffix for date_str in date_strings for suffix in suffixes),
    ]
    actual = apply(lambda value: dates.parse_date(value, getattr(dates, name)), texts)
    assert actual == [values.day(raw, getattr(values, name)) for raw in texts]


@pytest.mark.parametrize("datemode", [0, 1])
def test_converts_excel_serial_dates(apply, datemode):
    serials = [
        None,
        -0.5,
        0.0,
        59.9,
        60.0,
        61.0,
        45000.99,
        2957003.0,
        2958465.0,
        2958466.0,
        1e300,
    ]
    serials += [float("nan"), float("inf")]
    actual = apply(
        lambda serial: dates.serial_date(serial, F.lit(datemode)), serials, "double"
    )
    assert actual == [values.serial_day(serial, datemode) for serial in serials]
    assert actual[6] == (date(2027, 3, 16) if datemode else date(2023, 3, 15))


def test_utc_clock_ignores_session_time_zone(apply):
    timestamp = datetime(2024, 3, 15, 23, 30, tzinfo=UTC)
    assert apply(dates.utc_clock, [timestamp], "timestamp") == [
        timestamp.replace(tzinfo=None)
    ]


def test_computes_price_bounds_from_cost(apply):
    bounds = {
        "50": ("41.50", "300"),
        "50.01": ("41.51", "100.02"),
        "250": ("207.50", "500"),
        "251": ("218.37", "476.90"),
        "1000": ("870", "1900"),
        "1000.01": ("910.01", "1800.01"),
        "0": (None, None),
        "9999999999999999.99": ("9100000000000000", None),
    }
    actual = apply(
        lambda cost: F.array(*corridor.compute_price_bounds(cost).values()),
        map(Decimal, bounds),
        "decimal(18,2)",
    )
    assert actual == [
        [bound and Decimal(bound) for bound in pair] for pair in bounds.values()
    ]


@pytest.mark.parametrize("charset", ["windows-1251", "cp866", "ascii", "utf-8"])
def test_decoding_matches_python(apply, charset):
    def try_decode(content):
        raw = charsets.raw_text(content)
        return F.when(
            charsets.is_decodable(raw, charset), charsets.decode(raw, charset)
        )

    inputs = [bytes([byte]) for byte in range(256)] + [
        "Цена 😀".encode(),
        b"\xed\xa0\x80",
        b"",
    ]
    decoded = [content.decode(charset, "replace") for content in inputs]
    expected = [
        None if "\N{REPLACEMENT CHARACTER}" in value else value for value in decoded
    ]
    assert apply(try_decode, inputs, "binary") == expected


def test_glob_to_regex_matches_fnmatch(apply):
    patterns = random_texts("aя**?[[]]!-.^&\\", 6, 400) + [
        "[a-c]",
        "[!a-c]",
        "[]a]",
        "(a)+",
        "[c-a]",
    ]
    pairs = [
        (pattern, name)
        for pattern in patterns
        for name in random_texts("abЯ[]!-.^\n", 3, 60)
    ]
    pairs += [("(a)+", "(A)+")]
    inputs = [[rf"\A{glob_to_regex(pattern)}", name] for pattern, name in pairs]

    actual = apply(
        lambda pair: F.regexp_like(pair[1], pair[0]), inputs, "array<string>"
    )

    matched_pairs = {pair for pair, is_match in zip(pairs, actual) if is_match}
    assert matched_pairs == {
        (pattern, name) for pattern, name in pairs if fnmatchcase(name.lower(), pattern)
    }
