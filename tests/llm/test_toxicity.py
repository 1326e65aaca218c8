"""Test the string kernel against its definition, and the model on held-out and obfuscated text."""

import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from pricetide.llm.queries import read_table, toxicity_scores
from pricetide.llm.string_kernel import Landmarks, SubsequenceKernel
from pricetide.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.prose import EDGE_CASE_TEXTS, random_prose, add_words
from tests.support.tables import rows

LABEL_SCHEMA = {"doc_id": pa.int64(), "toxic": pa.int32()}

# The insulting texts below are synthetic test data.
INSULTS = ["nitwit", "buffoon", "dimwitted", "scoundrel"]


@pytest.fixture(scope="module")
def model(table):
    rng = Random(0)
    insults_per_doc = [
        rng.choices(INSULTS, k=2) if n % 4 == 0 else [] for n in range(400)
    ]
    docs = [
        (n, add_words(rng, random_prose(rng, 50), insults))
        for n, insults in enumerate(insults_per_doc)
    ]
    labels = [(n, int(bool(insults))) for n, insults in enumerate(insults_per_doc)] + [
        (1, None),
        (None, 1),
    ]
    return train_toxicity(
        table([*docs, docs[0], (3, None)]), table(labels, LABEL_SCHEMA), landmarks=64
    )


@pytest.mark.parametrize(
    "kernel", [SubsequenceKernel(), SubsequenceKernel(2, 9, 0.5, 1)]
)
def test_kernel_and_nystroem_map_match_reference(kernel):
    def build_feature_vector(word: str) -> dict:
        padded_word, weights = f"^{word}$", Counter()
        for indices in combinations(range(len(padded_word)), kernel.length):
            gaps = indices[-1] - indices[0] + 1 - kernel.length
            if gaps <= kernel.most_gaps:
                weights[tuple(padded_word[i] for i in indices)] += kernel.decay**gaps
        return {
            key: weight / math.hypot(*weights.values())
            for key, weight in weights.items()
        }

    words = ["nitwit", "nitxwit", "nit", "a", "banana", "größe"]
    vectors = list(map(build_feature_vector, words))
    cosines = [
        [sum(a[key] * b.get(key, 0) for key in a) for b in vectors] for a in vectors
    ]
    landmarks = Landmarks(kernel, words)

    (kernel_matrix,) = landmarks.similarities(words)

    assert kernel_matrix == pytest.approx(np.array(cosines) ** kernel.degree, abs=1e-6)
    features = kernel_matrix @ landmarks.whitening()
    assert features @ features.T == pytest.approx(kernel_matrix, abs=1e-5)


def test_detects_obfuscated_insults_at_any_position(table, model):
    rng = Random(1)
    insult_variants = [
        ["nitwit", "buffoon"],
        ["NITWIT!!", "Buffoon,"],
        ["n.i.t.w.i.t", "buf-fo_on"],
        ["n i t w i t", "b u f f o o n"],
        ["dimwxitted", "scounndrel"],
    ]
    toxic_texts = [
        add_words(rng, random_prose(rng, 60), words) for words in insult_variants
    ]
    toxic_texts.append(random_prose(rng, 30_000) + " You nitwit. You buffoon.")
    clean_texts = [random_prose(rng, count) for count in (*range(10, 300, 10), 30_000)]

    actual = rows(
        score_toxicity(table(enumerate(toxic_texts + clean_texts)), model),
        "doc_id",
        "predicted",
    )

    assert [predicted for _, predicted in actual] == [1] * len(toxic_texts) + [0] * len(
        clean_texts
    )


def test_scores_edge_case_rows_as_non_toxic(table, model):
    docs = [*enumerate(EDGE_CASE_TEXTS), (0, None), (None, "plain")]
    actual = score_toxicity(table(docs), model).collect()
    assert len(actual) == len(docs) and all(0 <= row.score < 0.5 for row in actual)
    assert rows(score_toxicity(table([]), model)) == []


def test_predicts_non_toxic_without_training_labels(table):
    untrained_model = train_toxicity(table([]), table([], LABEL_SCHEMA))
    assert rows(
        score_toxicity(table([(1, "nitwit")]), untrained_model), "predicted"
    ) == [(0,)]


def test_meets_auc_and_accuracy_targets_on_held_out_documents(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "labels")
    predictions = (
        toxicity_scores(spark, sample_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    correctly_ranked = [
        a.score > b.score for a in predictions for b in predictions if a.toxic > b.toxic
    ]
    assert np.mean(correctly_ranked) >= 0.95
    assert np.mean([row.predicted == row.toxic for row in predictions]) >= 0.95
