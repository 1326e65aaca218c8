"""Charset decoding of input bytes inside the JVM.

Spark only decodes Cyrillic code pages when a legacy session flag is set. Content is therefore
first read as *raw text*, one character per byte, which preserves delimiters and byte offsets. It
is split in that form, and only the extracted fields are decoded.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

UTF_8 = "utf-8"
WINDOWS_1251 = "windows-1251"
CP866 = "cp866"
ASCII = "ascii"

_BYTE_PRESERVING_CHARSET = "ISO-8859-1"


def raw_text(content: Column | str) -> Column:
    """Convert bytes to a string whose code points equal the byte values."""
    return F.decode(content, _BYTE_PRESERVING_CHARSET)


def decode(raw: Column, charset: str) -> Column:
    """Decode raw text from UTF-8 or from any single-byte extension of ASCII."""
    if charset == UTF_8:
        return F.encode(raw, _BYTE_PRESERVING_CHARSET).cast("string")
    char_map = {
        byte: char for byte, char in _build_high_byte_map(charset).items() if char
    }
    if not char_map:
        return raw
    translated = F.translate(raw, "".join(char_map), "".join(char_map.values()))
    return F.when(F.octet_length(raw) == F.length(raw), raw).otherwise(translated)


def is_decodable(raw: Column, charset: str) -> Column:
    """Check whether every byte of the raw text is valid in the charset."""
    if charset == UTF_8:
        return F.is_valid_utf8(decode(raw, charset))
    unmapped_bytes = "".join(
        byte for byte, char in _build_high_byte_map(charset).items() if not char
    )
    if not unmapped_bytes:
        return raw.isNotNull()
    return ~(
        raw.rlike(f"[{unmapped_bytes}]")
        if unmapped_bytes[1:]
        else raw.contains(unmapped_bytes)
    )


def _build_high_byte_map(charset: str) -> dict[str, str]:
    return {
        chr(byte): bytes([byte]).decode(charset, "ignore") for byte in range(128, 256)
    }
