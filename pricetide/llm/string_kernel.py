"""The gap-weighted subsequence kernel (Lodhi et al., "Text classification using string kernels").

Word similarity is based on shared character subsequences, which need not be contiguous. Each
skipped character lowers an occurrence's weight, so a word with inserted characters remains similar
to the original.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa

from pricetide.llm.arrays import chunks, concat_ranges, find_run_starts
from pricetide.session import pickle_modules_by_value

pickle_modules_by_value(sys.modules[__name__])

# Subsequences are hashed to this many bits using multiplicative hashing with an odd constant.
_SLOT_BITS = 20
_MULTIPLIER = np.uint32(0x9E3779B1)

_GAP_BITS = 4
_CHARACTERS_PER_STEP = 4096


@dataclass(frozen=True)
class SubsequenceKernel:
    """Cosine similarity of two words' weighted subsequence vectors, raised to a power.

    Attributes:
        length: Subsequence length in characters. Word boundary markers count as characters.
        most_gaps: Maximum skipped characters per occurrence. Beyond this, the weight is negligible.
        decay: Weight multiplier applied for each skipped character.
        degree: Exponent that keeps weak similarities between unrelated words from accumulating.
    """

    length: int = 3
    most_gaps: int = 2
    decay: float = 0.7
    degree: int = 3

    def features(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalised feature vectors as sparse (word index, hash slot, weight) arrays."""
        delimited = "".join(f"^{word}$" for word in words)
        code_points = np.frombuffer(delimited.encode("utf-32-le"), np.uint32)
        word_ids = np.repeat(np.arange(len(words)), [len(word) + 2 for word in words])
        keys = []
        for gaps in range(self.most_gaps + 1):
            span = self.length - 1 + gaps
            starts = np.flatnonzero(word_ids[span:] == word_ids[:-span])
            base_keys = word_ids[starts] << _SLOT_BITS + _GAP_BITS | gaps
            for inner_offsets in combinations(range(1, span), self.length - 2):
                hashes = code_points[starts] * _MULTIPLIER
                for offset in (*inner_offsets, span):
                    hashes = (hashes ^ code_points[offset:][starts]) * _MULTIPLIER
                keys.append(base_keys | hashes >> 32 - _SLOT_BITS << _GAP_BITS)
        keys = np.sort(np.concatenate(keys))
        entries = keys >> _GAP_BITS
        gaps = keys & (1 << _GAP_BITS) - 1
        run_starts = find_run_starts(entries)
        weights = np.add.reduceat(
            (self.decay ** np.arange(self.most_gaps + 1))[gaps], run_starts
        )
        word_ids = entries[run_starts] >> _SLOT_BITS
        slots = entries[run_starts] & (1 << _SLOT_BITS) - 1
        return (
            word_ids,
            slots,
            weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
        )


class Landmarks:
    """Inverted subsequence index over a small set of landmark words, for bulk similarity queries."""

    def __init__(self, kernel: SubsequenceKernel, words: Sequence[str]):
        self.kernel, self.words = kernel, list(words)
        word_ids, slots, weights = kernel.features(words)
        order = np.argsort(slots)
        self._owners = word_ids[order]
        self._weights = weights[order]
        self._counts = np.bincount(slots, minlength=1 << _SLOT_BITS).astype(np.int32)
        self._starts = np.cumsum(self._counts, dtype=np.int32) - self._counts

    def similarities(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the kernel matrix between `words` and the landmarks in batches of rows."""
        n_landmarks = len(self.words)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
        for start, end in chunks(sizes, _CHARACTERS_PER_STEP):
            word_ids, slots, weights = self.kernel.features(words[start:end])
            counts = self._counts[slots]
            match_idx = concat_ranges(self._starts[slots], counts)
            flat_idx = (
                np.repeat(word_ids * n_landmarks, counts) + self._owners[match_idx]
            )
            products = np.repeat(weights, counts) * self._weights[match_idx]
            cosines = np.bincount(
                flat_idx, products, (end - start) * n_landmarks
            ).astype(np.float32)
            kernel_values = cosines.copy()
            for _ in range(self.kernel.degree - 1):
                kernel_values *= cosines
            yield kernel_values.reshape(end - start, n_landmarks)

    def weigh(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each word's similarities to the landmarks."""
        sums = (batch @ weights for batch in self.similarities(words.to_pylist()))
        return np.concatenate([[], *sums])

    def whitening(self) -> np.ndarray:
        """Return the Nyström map from similarities to features whose dot products give the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.vstack([*self.similarities(self.words)]).astype(float)
        )
        above_threshold = eigenvalues > 1e-4
        return eigenvectors[:, above_threshold] / np.sqrt(eigenvalues[above_threshold])
