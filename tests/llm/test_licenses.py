"""Test license scanning on injected notices and against brute-force shingle containment."""

import re
from random import Random

import pytest

from pricetide.llm.license_notices import STANDARD_NOTICES, LicenseTemplate
from pricetide.llm.licenses import ROWS_PER_BAND, compute_band_count, scan_licenses
from tests.llm.prose import EDGE_CASE_TEXTS, random_prose, random_words
from tests.support.tables import rows


def shingles(text: str) -> set[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


def test_detects_every_notice_and_its_span_at_any_offset(table):
    rng, cases = Random(0), []
    for i, template in enumerate(STANDARD_NOTICES * 3):
        notice = template.text.upper().replace(" ", " \n") if i % 2 else template.text
        cases.append((template, f"İ😀 {random_prose(rng, i * 7)} ", notice))
    docs_df = table(
        (n, f"{prefix}{notice} And more.")
        for n, (_, prefix, notice) in enumerate(cases)
    )

    actual = sorted(scan_licenses(docs_df).collect())

    for row, (template, prefix, notice) in zip(actual, cases, strict=True):
        assert (row.licenses, row.terms) == ([template.license], template.terms)
        (match,) = row.matches
        assert (match.start, match.end) == (
            len(prefix),
            len(prefix + notice.rstrip(".")),
        )


def test_modified_notices_match_only_at_or_above_containment_threshold(table):
    rng = Random(1)
    words = [f"term{i}" for i in range(42)]
    template = LicenseTemplate("own", "copyleft", " ".join(words))
    texts = []
    for i in range(150):
        replaced_words = set(rng.sample(words, i % 5))
        notice = [word if word not in replaced_words else "other" for word in words]
        texts.append(" ".join(random_words(rng, i) + notice + random_words(rng, 70)))
    containment_scores = [
        len(shingles(text) & shingles(template.text)) / 40 for text in texts
    ]

    result_df = scan_licenses(table(enumerate(texts)), [template])

    assert 0.8 in containment_scores and min(containment_scores) < 0.8
    expected = [
        (n, (score,) * (score >= 0.8)) for n, score in enumerate(containment_scores)
    ]
    assert rows(result_df, "doc_id", "matches.containment") == expected


def test_handles_edge_case_rows_and_multiple_licenses(table):
    multi_license_text = (
        "Released under the MIT License. " + "All rights reserved. " * 300
    )
    docs_df = table(
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, multi_license_text),
            (99, multi_license_text),
            (99, multi_license_text),
        ]
    )
    assert rows(
        scan_licenses(docs_df).select("doc_id", "licenses", "terms", "matches.start")
    ) == [
        *((doc_id, (), None, ()) for doc_id in range(len(EDGE_CASE_TEXTS))),
        (99, ("LicenseRef-Proprietary", "MIT"), "reserved", (0, 32)),
    ]
    assert rows(scan_licenses(table([]))) == []


@pytest.mark.parametrize("similarity", [0.1, 0.3, 0.9])
def test_band_count_is_minimal_for_target_recall(similarity):
    miss_probability = 1 - similarity**ROWS_PER_BAND
    band_count = compute_band_count(similarity, 0.999)
    assert miss_probability**band_count <= 0.001 < miss_probability ** (band_count - 1)
