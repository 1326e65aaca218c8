"""Test encoding against the reference tokenizers, and that caching avoids recomputation."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pricetide.llm.encoding import Encoder, TokenizerFile
from pricetide.llm.reuse import MemoizedFunction
from pricetide.llm.token_counts import count_tokens
from tests.llm.prose import EDGE_CASE_TEXTS
from tests.support.tables import assert_same_rows, rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000\x00aZ7.,'~!éÀΣİ😀\u0301",
    *(
        "  ",
        " word",
        " ~",
        "'s",
        "'ll",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join), min_size=1
)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_splitting_at_word_boundaries_preserves_token_ids(tokenizer_dir, name):
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_dir / name))
    encoder = Encoder(".json", (tokenizer_dir / name).read_bytes())
    assert encoder.cuts_words

    @settings(deadline=None, database=None, max_examples=400)
    @given(edge_case_texts)
    def assert_matches_reference(texts):
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == expected

    assert_matches_reference()


def test_other_tokenizers_encode_without_splitting(tokenizer_dir):
    config = json.loads((tokenizer_dir / "byte_bpe_50k.json").read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    assert not Encoder(".json", json.dumps(config).encode()).cuts_words

    path = tokenizer_dir / "piece_bpe_32k.model"
    texts = ["", "Two  words.\n😀"]
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert (
        Encoder(".model", path.read_bytes()).encode(pa.array(texts)).to_pylist()
        == expected
    )


def test_memoized_function_computes_only_cache_misses():
    cache_misses = []

    def to_upper(strings: pa.Array) -> pa.Array:
        cache_misses.extend(strings.to_pylist())
        return pa.array([text.upper() for text in strings.to_pylist()], pa.string())

    memoized_upper = MemoizedFunction(to_upper, most_bytes=100)
    for strings in (["a", "b"], ["c" * 99, "a"], ["a"]):
        assert memoized_upper(pa.array(strings)).to_pylist() == [
            text.upper() for text in strings
        ]
    assert cache_misses == ["a", "b", "c" * 99, "a"]


def test_encodes_only_distinct_uncached_texts(spark, table, tokenizer_dir, output_dir):
    def assert_counts_and_cache_size(
        name: str, docs: list[tuple], cached: list, entries: int
    ) -> None:
        reference_tokenizer = Tokenizer.from_file(str(tokenizer_dir / name))
        expected = [
            (
                doc_id,
                len((text or "").encode()),
                len(reference_tokenizer.encode(text or "")),
                text in cached,
            )
            for doc_id, text in docs
        ]
        result_df = count_tokens(
            table(docs), TokenizerFile.open(spark, name), output_dir
        )
        assert_same_rows(result_df, expected)
        assert spark.read.parquet(f"{output_dir}/data").count() == entries

    docs = [*enumerate(EDGE_CASE_TEXTS), (None, "one"), *[(3, "one")] * 50]
    assert_counts_and_cache_size("byte_bpe_50k.json", docs, cached=[], entries=6)
    assert_counts_and_cache_size(
        "byte_bpe_50k.json",
        [*docs, (9, "new <|endoftext|>")],
        cached=EDGE_CASE_TEXTS,
        entries=7,
    )
    assert_counts_and_cache_size(
        "word_bpe_49k.json", [(3, "one")], cached=[], entries=8
    )


def test_handles_custom_normalisation_and_empty_input(spark, table):
    tokenizer = TokenizerFile.open(spark, "byte_bpe_50k.json")
    trimmed_df = count_tokens(table([(1, "one   ")]), tokenizer, normalise=F.trim)
    assert rows(trimmed_df) == [(1, 3, 1, False)]
    assert rows(count_tokens(table([]), tokenizer)) == []
