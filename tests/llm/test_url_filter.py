"""Test URL rules on worked examples, and the language models against a pure Python reference."""

import math
from collections import Counter, defaultdict
from hashlib import md5
from random import Random
from zlib import crc32

import pyarrow as pa
import pytest

from pricetide.llm.queries import URL_RULES
from pricetide.llm.url_filter import ALLOW, BLOCK, filter_urls, build_rule_table
from tests.llm.prose import random_words
from tests.support.tables import assert_same_rows, rows

PAGE_SCHEMA = {"page_id": pa.int64(), "url": pa.string()}


def make_log_likelihood_scorer(training_urls: list[str], order: int):
    def extract_ngrams(url: str) -> list[tuple[list[str], str]]:
        padded_url = "\x02" * order + url + "\x03"
        positions = range(order, len(padded_url))
        return [
            ([padded_url[i - n : i] for n in range(order + 1)], padded_url[i])
            for i in positions
        ]

    counts_by_context = defaultdict(Counter)
    for contexts, character in (
        ngram for url in training_urls for ngram in extract_ngrams(url)
    ):
        for context in contexts:
            counts_by_context[context][character] += 1

    def compute_mean_log_likelihood(url: str) -> float:
        log_likelihood = 0.0
        for contexts, character in extract_ngrams(url):
            probability = 1 / 256
            for counts in filter(None, map(counts_by_context.get, contexts)):
                probability = (counts[character] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
            log_likelihood += math.log(probability)
        return log_likelihood / (len(url) + 1)

    return compute_mean_log_likelihood


def test_longest_matching_rule_takes_precedence(spark, table):
    expected = {
        "http://A.Example.ORG/es/x?q=/1#f": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
        ),
        "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/"),
        "x://com/de/://org/": ("com", "/de/://org/", "com/de/"),
        "http://É😀.com/fr/\n": ("É😀.com", "/fr/\n", "com/fr/"),
        "http://example.org?/es/": ("example.org", "", None),
        "http://example.org:80/": ("example.org:80", "/", None),
        "http://" + "a." * 9000 + "org/": ("a." * 9000 + "org", "/", "org/"),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages_df = table(
        [(page_id, url) for url in expected for page_id in (1, None)], PAGE_SCHEMA
    )

    result_df = filter_urls(pages_df, build_rule_table(spark, URL_RULES))

    expected_rows = [(url, *parts) for url, parts in expected.items()]
    assert_same_rows(result_df.select("url", "host", "path", "rule"), expected_rows * 2)
    assert set(rows(result_df, "verdict", "rule")) <= {
        *URL_RULES,
        (ALLOW, None),
        (BLOCK, None),
    }


def test_models_generalise_rules_to_unmatched_hosts(spark, table):
    # Synthetic URLs for article sites and gambling sites.
    rng = Random(0)

    def generate_urls(pattern: str, rule_tld: str) -> list[str]:
        names = enumerate(random_words(rng, 400))
        return [
            pattern.format(name, "net" if n % 4 else rule_tld, n) for n, name in names
        ]

    article_urls = generate_urls("http://{}.{}/article/{}", "org")
    gambling_urls = generate_urls("http://{}-bets.{}/win-cash/{}", "com")
    rules_df = build_rule_table(spark, [(ALLOW, "org/"), (BLOCK, "com/")])
    allow_scorer, block_scorer = (
        make_log_likelihood_scorer(
            [url for url in urls[::4] if crc32(md5(url.encode()).digest()) % 5], 3
        )
        for urls in (article_urls, gambling_urls)
    )

    actual = filter_urls(
        table(enumerate(article_urls + gambling_urls), PAGE_SCHEMA), rules_df, order=3
    ).collect()

    assert len(actual) == 800
    for row in actual:
        assert row.log_ratio == pytest.approx(
            allow_scorer(row.url) - block_scorer(row.url), abs=1e-6
        )
        assert row.verdict == (BLOCK if row.url in gambling_urls else ALLOW)


def test_models_default_to_allow_without_examples_of_both_classes(spark, table):
    rules_df = build_rule_table(spark, [(BLOCK, "a.com/"), (ALLOW, "a.com/")])
    pages_df = table([(1, "http://a.com/"), (2, "http://aa.com/")], PAGE_SCHEMA)
    assert rows(filter_urls(pages_df, rules_df), "page_id", "verdict") == [
        (1, BLOCK),
        (2, ALLOW),
    ]
    assert rows(filter_urls(table([], PAGE_SCHEMA), build_rule_table(spark, []))) == []
