"""Test that hashing shingles preserves set sizes and intersection sizes."""

from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetide.llm.shingle_sets import shingle_sets

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "É",
    "é",
    "\0",
    "\x1f",
    "\xa0",
    "x" * 7,
    "x" * 8,
    *" \t\n\v\f\r",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join), max_size=6
)


def assert_same_overlaps(texts: list[str], width: int) -> None:
    def build_reference_shingles(text: str) -> set:
        words = text.encode().lower().split()
        window_count = max(len(words) - width + 1, 1) if words else 0
        return {tuple(words[i : i + width]) for i in range(window_count)}

    hashed_sets = shingle_sets(pa.array(texts, pa.string()), width)
    pairs = list(zip(hashed_sets, map(build_reference_shingles, texts), strict=True))
    for (actual, expected), (other_actual, other_expected) in product(pairs, repeat=2):
        assert len(actual) == len(expected)
        assert len(np.intersect1d(actual, other_actual)) == len(
            expected & other_expected
        )


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS, st.integers(1, 5))
def test_preserves_overlaps_for_arbitrary_texts(texts, width):
    assert_same_overlaps(texts, width)


def test_hash_depends_on_every_byte_of_a_word():
    words = [
        "x" * prefix_len + "y" + "x" * suffix_len
        for prefix_len in range(20)
        for suffix_len in range(20)
    ]
    assert_same_overlaps([" ".join(words), " ".join(words[::2]).upper()], 1)


def test_handles_batch_of_long_short_and_empty_texts():
    long_text = " ".join(f"w{n}" for n in range(50_000))
    assert_same_overlaps(
        ["", "w1 w2 w3", long_text, " ", long_text[7:], "w49997 w49998 w49999", ""], 3
    )
