"""String cleaning and splitting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def loose_key(text: Column | str) -> Column:
    """Normalize a manually entered key for comparison: trim spaces and treat null as empty."""
    return F.coalesce(F.trim(text), F.lit(""))


def is_not_blank(text: Column | str) -> Column:
    """Check whether the text contains a non-space character. Never returns null."""
    return loose_key(text) != ""


def split_part(text: Column, separator: str, position: int) -> Column:
    """Split the text and return the part at the 1-based `position`, or null if out of range."""
    return F.get(F.split(text, rf"\Q{separator}\E"), position - 1)


def substring_after(text: Column, marker: str, skip: int = 0) -> Column:
    """Return the text after the first `marker` and `skip` more characters; empty if not found."""
    return F.regexp_extract(text, rf"(?s)\Q{marker}\E.{{{skip}}}(.*)", 1)
