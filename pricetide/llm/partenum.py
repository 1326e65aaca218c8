"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins", 2006).

Similar sets have similar sizes, and within a size band their Hamming distance is small. The shingle
hash space is split into partitions, and each partition into three parts. A set has one signature
for every pair of parts in a partition: the hash of its elements in those parts.

Two sets share all three signatures of a partition in which they agree, and one if they differ by a
single element. So with `p` partitions, sets that differ in `d` elements share at least `2p - d`
signatures. Each band has enough partitions to keep that number well above one.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np

from pricetide.llm.arrays import mix_hash64
from pricetide.session import pickle_modules_by_value

pickle_modules_by_value(sys.modules[__name__])

_PARTS = 3
_SUBSETS = np.array(list(combinations(range(_PARTS), _PARTS - 1)))

_FIRST_BAND = 8
_BAND_GROWTH = Fraction(3, 2)

# Multiplier on the minimum partition count, so a set can prune its least selective signatures.
_SURPLUS = 1.25


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme in which sets with Jaccard similarity >= `threshold` share a signature."""

    threshold: Fraction

    def signatures(self, elements: np.ndarray) -> Iterator[tuple[int, np.ndarray, int]]:
        """Yield `(band, signatures, num_prunable)` for each size band of a sorted set.

        If all sets use the same signature order and drop their last `num_prunable`, similar sets
        still share one. Empty signatures rank last and are pruned here, up to that limit.
        """
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(elements)])
        for band in self._bands(len(elements)):
            num_partitions = math.ceil(
                _SURPLUS * (self._most_differences(band) + 1) / 2
            )
            num_parts = num_partitions * _PARTS
            lower_bounds = np.arange(num_parts, dtype=np.uint64) * np.uint64(
                2**64 // num_parts
            )
            offsets = np.append(np.searchsorted(elements, lower_bounds), len(elements))
            subset_sums = (
                np.diff(prefix_sums[offsets])
                .reshape(-1, _PARTS)[:, _SUBSETS]
                .sum(axis=2)
                .ravel()
            )
            num_prunable = (
                2 * num_partitions
                - self._most_differences(min(len(elements), band))
                - 1
            )
            pruned = np.flatnonzero(subset_sums == 0)[:num_prunable]
            salts = np.arange(len(subset_sums), dtype=np.uint64) + np.uint64(band << 32)
            yield band, np.delete(
                mix_hash64(subset_sums + salts), pruned
            ), num_prunable - len(pruned)

    def _bands(self, size: int) -> Iterator[int]:
        """Yield the upper size bound of each band covering this set or a smaller similar one."""
        numerator, denominator = self.threshold.as_integer_ratio()
        growth_numerator, growth_denominator = _BAND_GROWTH.as_integer_ratio()
        band = _FIRST_BAND
        while band < size:
            if band * denominator >= size * numerator:
                yield band
            band = band * growth_numerator // growth_denominator
        yield band

    def _most_differences(self, smaller_size: int) -> int:
        numerator, denominator = self.threshold.as_integer_ratio()
        return smaller_size * (denominator - numerator) // numerator
