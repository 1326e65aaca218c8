"""Score documents for toxicity with a string-kernel SVM that is robust to obfuscated insults.

The model is trained on one executor using a bounded sample of labelled texts. Scoring processes
every word of every text and requires no shuffle.
"""

import json
import sys
from collections.abc import Iterator
from dataclasses import astuple
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.arrays import slice_text_batches
from pricetide.llm.frames import repartition_if_small, select_texts
from pricetide.llm.reuse import WorkerSingleton
from pricetide.llm.sentence_svm import Scorer, SentenceSvm
from pricetide.llm.sentences import SLICE_BYTES
from pricetide.llm.string_kernel import SubsequenceKernel
from pricetide.session import pickle_modules_by_value

pickle_modules_by_value(sys.modules[__name__])


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_label: int = 4000,
    max_example_chars: int = 12_000,
    *,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    landmarks: int = 320,
    cost: float = 10.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> SentenceSvm:
    """Train the SVM on sentences or whole documents labelled 0 or 1.

    Other labels and null ids are ignored. An id with both labels is treated as toxic, and duplicate
    ids keep the greatest text. Sampling depends only on the ids, so it is deterministic.

    Args:
        examples_per_label: Maximum number of training texts sampled per label.
        max_example_chars: Longer texts are excluded. Together with `examples_per_label`, this
            bounds the sample size.
        landmarks: Number of Nyström landmarks.
        cost: The SVM's C parameter, which trades off training errors against margin width.
    """
    doc_labels = labels.select(id_col, F.col(label_col).cast("int")).toDF(
        "doc_id", "label"
    )
    doc_labels = (
        doc_labels.where("label in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    non_toxic, toxic = (
        doc_labels.where(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(examples_per_label)
        for label in (0, 1)
    )
    sample = (
        select_texts(docs, id_col, text_col)
        .join(F.broadcast(non_toxic.union(toxic)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .where(F.length("text") <= max_example_chars)
    )

    def fit(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by("doc_id")
        texts = examples["text"].combine_chunks()
        is_toxic = examples["label"].to_numpy() == 1
        model = SentenceSvm.fit(texts, is_toxic, kernel, landmarks, cost)
        return pa.table({"model": [json.dumps(astuple(model)[1:])]})

    model_rows = sample.groupBy().applyInArrow(fit, "model string").collect()
    return (
        SentenceSvm(kernel, *json.loads(model_rows[0].model))
        if model_rows
        else SentenceSvm(kernel)
    )


def score_toxicity(
    docs: DataFrame,
    model: SentenceSvm,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score each text from 0 to 1 based on its most toxic sentences, regardless of their position.

    Each input row produces one output row, even with a null or duplicate id. A null or empty text
    gets the same score as any text with no sign of toxicity.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.

    Returns:
        `doc_id`, `score`, `predicted` (1 if score >= 0.5) and the number of `toxic_sentences`.
    """
    scorer = WorkerSingleton(docs.sparkSession, partial(Scorer, model))
    scored = repartition_if_small(select_texts(docs, id_col, text_col)).mapInArrow(
        partial(_score_batches, scorer=scorer),
        "doc_id long, score double, toxic_sentences long",
    )
    return scored.selectExpr(
        "doc_id", "score", "int(score >= 0.5) as predicted", "toxic_sentences"
    )


def _score_batches(
    batches: Iterator[pa.RecordBatch], scorer: WorkerSingleton[Scorer]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, SLICE_BYTES):
        columns = [batch["doc_id"], *scorer.get().score(batch["text"])]
        yield pa.record_batch(columns, ["doc_id", "score", "toxic_sentences"])
