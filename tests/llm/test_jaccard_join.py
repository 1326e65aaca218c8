"""Test the Jaccard join against a brute-force all-pairs comparison."""

from collections import Counter
from fractions import Fraction
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetide.llm.jaccard_join import jaccard_join
from pricetide.llm.partenum import PartEnum
from tests.llm.prose import EDGE_CASE_TEXTS, random_words, add_words, split_words
from tests.support.tables import assert_same_rows, rows


def brute_force_jaccard_join(
    texts: dict[int, str | None], percent: int, width: int
) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets[doc_id] = {tuple(words[i : i + width]) for i in starts}
    neighbors = {
        doc_id: {
            n
            for n, b in shingle_sets.items()
            if a and 100 * len(a & b) >= percent * len(a | b)
        }
        - {doc_id}
        for doc_id, a in shingle_sets.items()
    }
    expected = []
    for node, shingles in shingle_sets.items():
        component, frontier = set(), {node}
        while frontier:
            component |= frontier
            frontier = (
                set().union(*(neighbors[member] for member in frontier)) - component
            )
        min_duplicate_id = min(
            member for member in component if shingle_sets[member] == shingles
        )
        expected.append(
            (
                node,
                len(shingles),
                min(component),
                min_duplicate_id,
                len(neighbors[node]),
            )
        )
    return expected


@settings(deadline=None, database=None, max_examples=300)
@given(
    percent=st.integers(30, 100),
    common=st.integers(1, 400),
    split=st.floats(0, 1),
    seed=st.integers(0, 2**32),
)
def test_sets_at_threshold_share_a_signature_after_pruning(
    percent, common, split, seed
):
    difference_size = common * (100 - percent) // percent
    elements = np.random.default_rng(seed).integers(
        0, 2**64, common + difference_size, np.uint64
    )
    left_only_count = int(difference_size * split)
    scheme = PartEnum(Fraction(percent, 100))
    sets = (elements[: left_only_count + common], elements[left_only_count:])
    bands_per_set = [list(scheme.signatures(np.sort(values))) for values in sets]
    frequencies = Counter(
        sig
        for bands in bands_per_set
        for _, signatures, _ in bands
        for sig in signatures.tolist()
    )
    left_signatures, right_signatures = (
        {
            sig
            for _, signatures, prune_count in bands
            for sig in sorted(
                signatures.tolist(), key=lambda sig: (-frequencies[sig], sig)
            )[prune_count:]
        }
        for bands in bands_per_set
    )
    assert left_signatures & right_signatures


@pytest.mark.parametrize(
    ("percent", "width", "sets_per_block"), [(90, 3, 1000), (80, 5, 12)]
)
def test_matches_brute_force_join(table, percent, width, sets_per_block):
    rng = Random(percent)
    base_text, shared_prefix = (
        " ".join(random_words(rng, count)) for count in (120, 60)
    )
    window_words = random_words(rng, 160)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("ONE", "É", "é", "two words", "two  words\n", "words two"),
        *[base_text, base_text.upper()] * 10,
        *(add_words(rng, base_text, random_words(rng, n % 6)) for n in range(40)),
        *(f"{shared_prefix} {' '.join(random_words(rng, n))}" for n in range(0, 90, 3)),
        *(" ".join(window_words[i : i + 100]) for i in range(0, 60, 4)),
        *(
            " ".join(map(str, range(count + width - 1)))
            for count in (percent - 1, percent, 100)
        ),
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))

    result_df = jaccard_join(
        table(texts.items()), percent / 100, width, sets_per_block=sets_per_block
    )

    assert_same_rows(result_df, brute_force_jaccard_join(texts, percent, width))


def test_handles_null_and_duplicate_ids(table):
    docs_df = table(
        [(None, "a"), (1, "a"), (1, "a"), (2, None), (2, "A"), (3, "a"), (3, "b")]
    )
    assert rows(jaccard_join(docs_df), "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]


def test_empty_input_returns_no_rows(table):
    assert rows(jaccard_join(table([]))) == []
