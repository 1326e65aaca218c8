"""A sentence-level support vector machine with a subsequence kernel and Nystroem approximation.

The kernel between two sentences is the sum of the subsequence kernel over all their word pairs. It
is approximated using a few landmark words (Williams and Seeger, "Using the Nystroem method to
speed up kernel machines", 2001), so a sentence's margin is a sum over its words, and each word is
compared with the landmarks only once, however often it occurs.

Labels apply to whole texts. Every sentence of a clean text is clean, while a toxic text contains at
least one toxic sentence. Training alternates between inferring sentence labels and fitting the SVM
(Andrews et al., "Support vector machines for multiple-instance learning", 2002).
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from pricetide.llm.arrays import chunks, concat_ranges, find_run_starts, mix_hash64
from pricetide.llm.reuse import MemoizedFunction
from pricetide.llm.sentences import Sentences
from pricetide.llm.string_kernel import Landmarks, SubsequenceKernel
from pricetide.session import pickle_modules_by_value

pickle_modules_by_value(sys.modules[__name__])

_TRAINING_PASSES = 3
_CLEAN_SENTENCES_PER_PASS = 5000
_MAX_TOXIC_SENTENCES = 6000
_NEWTON_STEPS = 25
_WORDS_PER_STEP = 30_000

# Sample weight of a toxic sentence's obfuscated copy, relative to the original.
_OBFUSCATION_WEIGHT = 0.1

# The search for support vectors scores only the 1/N of words most similar to the toxic landmarks.
_SCREENING = 5

# Number of highest-margin sentences used to score a text.
_TOP_K_SENTENCES = 2


@dataclass(frozen=True)
class SentenceSvm:
    """A fitted SVM: a weight per landmark, a bias, and text-level logistic `calibration`.

    The defaults represent an untrained model that classifies every text as clean.
    """

    kernel: SubsequenceKernel
    landmarks: Sequence[str] = ()
    weights: Sequence[float] = ()
    bias: float = -1.0
    calibration: Sequence[float] = (*[0.0] * _TOP_K_SENTENCES, -2.0)

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        is_toxic: np.ndarray,
        kernel: SubsequenceKernel,
        landmark_count: int,
        cost: float,
    ) -> "SentenceSvm":
        """Fit to labelled texts. Return an untrained model if either class has no words."""
        sentences = Sentences.of_many(texts)
        unique_indices = _drop_near_duplicates(sentences)
        sentences = sentences.of_texts(unique_indices)
        is_toxic = is_toxic[unique_indices]
        if is_toxic.all() or not is_toxic.any():
            return cls(kernel)
        association, clean_counts = _compute_word_statistics(sentences, is_toxic)
        landmarks, screened_ids = _select_landmarks(
            sentences, association, clean_counts, kernel, landmark_count
        )
        # Initialise each sentence's margin to its highest word association, adjusted for chance.
        adjusted_association = association - np.log(len(association))
        margins = np.maximum.reduceat(
            adjusted_association[sentences.words], sentences.starts
        )
        weights, bias = _fit_alternating(
            sentences, is_toxic, landmarks, screened_ids, margins, cost
        )
        margins = sentences.sums(landmarks.weigh(sentences.vocabulary, weights)) + bias
        calibration = _fit_logistic(
            _build_text_features(sentences, margins, len(is_toxic)), is_toxic
        )
        return cls(
            kernel, landmarks.words, weights.tolist(), bias, calibration.tolist()
        )


class Scorer:
    """Scores batches of texts with a fitted model, caching per-word scores."""

    def __init__(self, model: SentenceSvm):
        landmarks = Landmarks(model.kernel, model.landmarks)
        weights = np.float32(model.weights)
        self._model = model
        self._weigh = MemoizedFunction(
            lambda words: pa.array(landmarks.weigh(words, weights))
        )

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's toxicity probability and its number of toxic sentences."""
        sentences = Sentences.of(texts)
        margins = (
            sentences.sums(self._weigh(sentences.vocabulary).to_numpy())
            + self._model.bias
        )
        scores = _sigmoid(
            _build_text_features(sentences, margins, len(texts))
            @ self._model.calibration
        )
        return scores, np.bincount(sentences.texts[margins > 0], minlength=len(texts))


def _drop_near_duplicates(sentences: Sentences) -> np.ndarray:
    """Return the indices of the texts that contain words, deduplicated with MinHash LSH.

    Near-duplicates would inflate the association scores of all their words.
    """
    text_starts = find_run_starts(sentences.texts)
    word_ids = sentences.words.astype(np.uint64)
    prev_word_ids = np.roll(word_ids, 1)
    prev_word_ids[sentences.starts] = 0
    hashes = prev_word_ids << 32 | word_ids
    unique_indices = np.arange(len(text_starts))
    for _ in range(3):
        band = np.zeros(len(text_starts), np.uint64)
        for _ in range(3):
            hashes = mix_hash64(hashes)
            band += np.minimum.reduceat(hashes, sentences.starts[text_starts])
        unique_indices = np.sort(
            unique_indices[np.unique(band[unique_indices], return_index=True)[1]]
        )
    return sentences.texts[text_starts[unique_indices]]


def _compute_word_statistics(
    sentences: Sentences, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's association with toxic texts and its document frequency in clean texts.

    The association is a log-likelihood ratio weighted by lift.
    """
    vocab_size = len(sentences.vocabulary)
    pairs = np.sort(
        np.repeat(sentences.texts, sentences.lengths) * vocab_size + sentences.words
    )
    text_ids, word_ids = np.divmod(pairs[find_run_starts(pairs)], vocab_size)
    toxic_counts, total_counts = np.bincount(
        word_ids, is_toxic[text_ids], vocab_size
    ), np.bincount(word_ids, minlength=vocab_size)
    base_rate = toxic_counts.sum() / total_counts.sum()
    clean_counts = total_counts - toxic_counts
    total_counts = np.maximum(total_counts, 1)
    log_likelihood_ratio = sum(
        observed * np.log(np.maximum(observed, 1) / (total_counts * expected_rate))
        for observed, expected_rate in (
            (toxic_counts, base_rate),
            (clean_counts, 1 - base_rate),
        )
    )
    lift = (toxic_counts / total_counts - base_rate) / (1 - base_rate)
    return log_likelihood_ratio * lift, clean_counts


def _select_landmarks(
    sentences: Sentences,
    association: np.ndarray,
    clean_counts: np.ndarray,
    kernel: SubsequenceKernel,
    landmark_count: int,
) -> tuple[Landmarks, np.ndarray]:
    """Select the words most associated with toxic texts and the clean words confusable with them.

    Also returns the ids of all words similar enough to a toxic landmark to pass screening.
    """
    vocabulary = sentences.vocabulary.to_pylist()
    toxic_ids = np.argsort(-association, kind="stable")[: max(landmark_count // 2, 1)]
    toxic_landmarks = Landmarks(kernel, [vocabulary[word_id] for word_id in toxic_ids])
    similarity = np.concatenate(
        [(rows**2).sum(axis=1) for rows in toxic_landmarks.similarities(vocabulary)]
    )
    confusability = similarity * np.log1p(clean_counts)
    confusability[toxic_ids] = -1
    confusable_ids = np.argsort(-confusability, kind="stable")[
        : landmark_count - len(toxic_ids)
    ]
    landmark_ids = np.union1d(toxic_ids, confusable_ids)
    screened_ids = np.union1d(
        landmark_ids, np.argsort(-similarity)[: len(similarity) // _SCREENING]
    )
    return (
        Landmarks(kernel, [vocabulary[word_id] for word_id in landmark_ids]),
        screened_ids,
    )


def _fit_alternating(
    sentences: Sentences,
    is_toxic: np.ndarray,
    landmarks: Landmarks,
    screened_ids: np.ndarray,
    margins: np.ndarray,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Alternate between labelling sentences by margin and refitting the SVM to those labels.

    Each pass adds hard negatives (the highest-margin clean sentences), since only those become
    support vectors.
    """
    whitening = landmarks.whitening()
    rng = np.random.default_rng(0)
    in_toxic_text = is_toxic[sentences.texts]
    is_unused_clean = ~is_toxic[sentences.texts]
    clean_features = np.empty((0, len(landmarks.words)), np.float32)
    for _ in range(_TRAINING_PASSES):
        positives = np.flatnonzero(
            in_toxic_text & ((sentences.ranks(margins) == 0) | (margins > 0))
        )
        positives = rng.permutation(positives)[:_MAX_TOXIC_SENTENCES]
        hard_negatives = np.flatnonzero(is_unused_clean)[
            np.argsort(-margins[is_unused_clean])[:_CLEAN_SENTENCES_PER_PASS]
        ]
        is_unused_clean[hard_negatives] = False
        clean_features = np.vstack(
            [
                clean_features,
                _compute_similarities(sentences, hard_negatives, landmarks),
            ]
        )
        toxic_features = _compute_similarities(sentences, positives, landmarks)
        obfuscated_features = _compute_similarities(
            sentences, positives, landmarks, rng
        )
        sizes = [len(clean_features), len(toxic_features), len(obfuscated_features)]
        solution = _fit_svm(
            np.vstack([clean_features, toxic_features, obfuscated_features])
            @ whitening.astype(np.float32),
            signs=np.repeat([-1, 1, 1], sizes),
            costs=np.repeat([cost, cost, cost * _OBFUSCATION_WEIGHT], sizes),
        )
        weights = (whitening @ solution[:-1]).astype(np.float32)
        bias = float(solution[-1])
        word_scores = np.zeros(len(sentences.vocabulary))
        word_scores[screened_ids] = landmarks.weigh(
            sentences.vocabulary.take(screened_ids), weights
        )
        margins = sentences.sums(word_scores) + bias
    return weights, bias


def _compute_similarities(
    sentences: Sentences,
    sentence_indices: np.ndarray,
    landmarks: Landmarks,
    obfuscation_rng: np.random.Generator | None = None,
) -> np.ndarray:
    """Return the similarity of each selected sentence to each landmark.

    If `obfuscation_rng` is given, a `*` is first inserted at a random position in every word.
    """
    starts = sentences.starts[sentence_indices]
    lengths = sentences.lengths[sentence_indices]
    chunk_results = [np.empty((0, len(landmarks.words)), np.float32)]
    for chunk_start, chunk_end in chunks(lengths, _WORDS_PER_STEP):
        sizes = lengths[chunk_start:chunk_end]
        word_ids = sentences.words[concat_ranges(starts[chunk_start:chunk_end], sizes)]
        unique_ids, inverse = np.unique(word_ids, return_inverse=True)
        words = sentences.vocabulary.take(unique_ids).to_pylist()
        if obfuscation_rng:
            insert_positions = obfuscation_rng.integers(
                1, [max(len(word), 2) for word in words]
            )
            words = [
                f"{word[:i]}*{word[i:]}" for word, i in zip(words, insert_positions)
            ]
        word_similarities = np.vstack([*landmarks.similarities(words)])
        sums = np.zeros((len(sizes), word_similarities.shape[1]), np.float32)
        offsets = np.cumsum(sizes) - sizes
        for position in range(sizes.max()):
            has_word = sizes > position
            sums[has_word] += word_similarities[inverse[offsets[has_word] + position]]
        chunk_results.append(sums)
    return np.vstack(chunk_results)


def _fit_svm(features: np.ndarray, signs: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Fit weights and bias with squared hinge loss, by Newton's method on the support vectors."""
    scales = np.sqrt(costs).astype(np.float32)
    features = np.column_stack([features, np.ones(len(features), np.float32)])
    features *= (signs * scales)[:, None]

    def slack(solution: np.ndarray) -> np.ndarray:
        return np.maximum(scales - features @ solution.astype(np.float32), 0)

    def loss(solution: np.ndarray) -> float:
        return solution @ solution + np.square(slack(solution)).sum()

    solution = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        is_support = slack(solution) > 0
        support_vectors = features[is_support]
        newton_solution = np.linalg.solve(
            support_vectors.T @ support_vectors + np.eye(len(solution)),
            support_vectors.T @ scales[is_support],
        )
        candidate = min(
            (solution + (newton_solution - solution) / 2**n for n in range(6)), key=loss
        )
        if loss(candidate) > 0.999 * loss(solution):
            break
        solution = candidate
    return solution


def _build_text_features(
    sentences: Sentences, margins: np.ndarray, num_texts: int
) -> np.ndarray:
    """Build the calibration features for each text.

    These are the log-scaled amounts by which its top-k sentence margins exceed the clean margin of
    -1, followed by a constant 1 for the intercept.
    """
    features = np.zeros((num_texts, _TOP_K_SENTENCES + 1))
    features[:, -1] = 1
    candidates = np.flatnonzero(margins > -1)
    ranks = replace(sentences, texts=sentences.texts[candidates]).ranks(
        margins[candidates]
    )
    top_k = candidates[ranks < _TOP_K_SENTENCES]
    features[sentences.texts[top_k], ranks[ranks < _TOP_K_SENTENCES]] = np.log1p(
        margins[top_k] + 1
    )
    return features


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    solution = np.zeros(features.shape[1])
    ridge = np.diag([*[1.0] * _TOP_K_SENTENCES, 0.01])
    for _ in range(_NEWTON_STEPS):
        probabilities = _sigmoid(features @ solution)
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + ridge
        solution -= np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + ridge @ solution
        )
    return solution


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
