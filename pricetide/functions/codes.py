"""Normalization of internal and competitor product codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricetide.functions.expressions import let
from pricetide.functions.text import strip

CODE_LENGTH = 6

# Prefix replacements for overlong, manually entered codes. If a code starts with a prefix, every
# occurrence of that prefix in the code is replaced.
TYPED_PREFIXES = {"999": "", "92": "2-"}

# Numeric and lot suffixes that one competitor adds to its codes, in the order they are removed.
LOT_SUFFIXES = (".0", ":1", ":0")


def pad_code(code: Column | str) -> Column:
    """Left-pad a code with zeros to `CODE_LENGTH`, leaving longer codes unchanged."""
    return F.lpad(code, F.greatest(F.length(code), F.lit(CODE_LENGTH)), "0")


def fit_code(code: Column) -> Column:
    """Zero-pad a short code, or truncate a long one to its last `CODE_LENGTH` characters."""
    return F.right(pad_code(code), F.lit(CODE_LENGTH))


def normalize_code(typed: Column | str) -> Column:
    """Normalize a manually entered internal code; return null if blank or it has inner spaces.

    Strips suffixes after "_" or ".", pads short codes, and applies `TYPED_PREFIXES` to long ones.
    """

    def normalize_stem(stem: Column) -> Column:
        code = F.when(F.length(stem) <= CODE_LENGTH, pad_code(stem))
        for prefix, replacement in TYPED_PREFIXES.items():
            replaced = F.replace(stem, F.lit(prefix), F.lit(replacement))
            code = code.when(stem.startswith(prefix), replaced)
        return code.otherwise(stem)

    def extract_stem(text: Column) -> Column:
        stem = F.substring_index(F.substring_index(text, "_", 1), ".", 1)
        return F.when((text != "") & ~text.contains(" "), stem)

    return let(let(strip(typed), extract_stem), normalize_stem)


def without_lot_suffixes(extcode: Column) -> Column:
    """Remove lot-specific suffixes from a competitor code."""
    for suffix in LOT_SUFFIXES:
        extcode = F.replace(extcode, F.lit(suffix))
    return extcode
