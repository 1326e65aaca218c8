"""Synthetic text generators and edge-case texts for tests."""

import re
from random import Random

_SYLLABLES = "ba ke li mo nu ra se ti vo wu an er in on ul".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two\xa0joined  WORDS\x0bÉ é 😀\x00\r\n\r\nend \n",
    "x" * 70_000,
    "la " * 20_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: Random, word_count: int, max_syllables: int = 4) -> list[str]:
    lengths = (rng.randint(1, max_syllables) for _ in range(word_count))
    return ["".join(rng.choices(_SYLLABLES, k=length)) for length in lengths]


def random_prose(rng: Random, word_count: int, max_syllables: int = 4) -> str:
    """Generate random text with one sentence of up to ten words per line."""
    words = random_words(rng, word_count, max_syllables)
    return "\n".join(
        f"{' '.join(words[i : i + 10]).capitalize()}." for i in range(0, word_count, 10)
    )


def add_words(rng: Random, text: str, extra_words: list[str]) -> str:
    words = text.split(" ")
    for word in extra_words:
        words.insert(rng.randrange(1, len(words)), word)
    return " ".join(words)
