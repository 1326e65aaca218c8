"""Test the pipeline stages on a corpus with injected defects. The insults are synthetic."""

from collections import Counter
from random import Random

import pyarrow as pa
import pytest

import corpus_pipeline
from pricetide.llm.queries import read_table
from tests.llm.prose import EDGE_CASE_TEXTS, random_prose, add_words, split_words
from tests.support.tables import rows

LABEL_SCHEMA = {"doc_id": pa.int64(), "toxic": pa.int32()}
CLEAN = range(100)
TOXIC = range(100, 140)
COPIES = range(140, 150)


@pytest.fixture(scope="module")
def corpus_dir(table, tmp_path_factory) -> str:
    rng = Random(0)
    directory = tmp_path_factory.mktemp("corpus")
    texts = [random_prose(rng, 150 + n) for n in CLEAN]
    texts += [
        add_words(rng, random_prose(rng, 150), ["nitwit", "buffoon"]) for _ in TOXIC
    ]
    texts += [add_words(rng, texts[n % 3], ["also"] * (n % 2)) for n in COPIES]
    texts += [*EDGE_CASE_TEXTS, random_prose(rng, 150).replace(" ", "### ")]
    docs = [(n, text, None, [None, "web"][n % 2]) for n, text in enumerate(texts)]
    table([*docs, docs[5], (None, texts[6])]).write.parquet(
        f"{directory}/documents.parquet"
    )
    labels = [(n, int(n in TOXIC)) for n in range(0, TOXIC.stop, 2)]
    table(labels, LABEL_SCHEMA).write.parquet(f"{directory}/labels.parquet")
    return str(directory)


def test_each_stage_produces_expected_output(spark, corpus_dir, tmp_path):
    docs_df = read_table(spark, corpus_dir, "documents")
    stage_outputs = {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, corpus_dir).write.parquet(str(tmp_path / name))
        stage_outputs[name] = docs_df = spark.read.parquet(str(tmp_path / name))

    def get_doc_ids(stage_name: str) -> list[int]:
        return [doc_id for (doc_id,) in rows(stage_outputs[stage_name], "doc_id")]

    assert get_doc_ids("quality_rules") == [*CLEAN, *TOXIC, *COPIES]
    assert get_doc_ids("toxicity") == [*CLEAN, *COPIES]
    assert get_doc_ids("near_duplicates") == [*CLEAN]
    full_texts = dict(rows(stage_outputs["near_duplicates"], "doc_id", "text"))
    mixed_rows = rows(stage_outputs["mixing"], "doc_id", "text")
    assert all(full_texts[doc_id].startswith(text) for doc_id, text in mixed_rows)
    assert sum(len(split_words(text)) for _, text in mixed_rows) == 1.5 * sum(
        150 + n for n in CLEAN
    )
    assert max(Counter(get_doc_ids("mixing")).values()) == 2
    assert get_doc_ids("packing") == get_doc_ids("mixing")


def test_empty_input_returns_no_rows(spark, table, tmp_path):
    table([]).write.parquet(str(tmp_path / "documents.parquet"))
    table([], LABEL_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
