"""Glob patterns for file names, supporting `*`, `?`, `[set]` and `[!set]`."""

import re

_WILDCARD = re.compile(r"(\*+|\?|\[!?+\]?+[^\]]*\])")
_SET_MEMBER = re.compile(r"(.)(?:-(.))?", re.DOTALL)


def glob_to_regex(pattern: str) -> str:
    """Convert a glob to a case-insensitive Java regex, anchored at the end only."""
    parts = _WILDCARD.split(pattern)
    parts[0::2] = map(_escape_regex, parts[0::2])
    parts[1::2] = map(_wildcard_to_regex, parts[1::2])
    return rf"(?ius:{''.join(parts)})\z"


def _wildcard_to_regex(wildcard: str) -> str:
    if wildcard.startswith("*"):
        return ".*"
    if wildcard == "?":
        return "."
    negated = wildcard.startswith("[!")
    members = _SET_MEMBER.findall(wildcard[1 + negated : -1])
    bounds = [(first, last or first) for first, last in members]
    ranges = "".join(
        f"{_escape_regex(low)}-{_escape_regex(high)}"
        for low, high in bounds
        if low <= high
    )
    if not ranges:
        return "." if negated else "(?!)"
    return f"[^{ranges}]" if negated else f"[{ranges}]"


def _escape_regex(text: str) -> str:
    return "".join(char if char.isalnum() else rf"\x{{{ord(char):x}}}" for char in text)
