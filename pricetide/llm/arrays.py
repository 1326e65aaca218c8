"""NumPy and Arrow steps that the operators' tasks share."""

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pricetide.session import pickle_modules_by_value

pickle_modules_by_value(sys.modules[__name__])

# The multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], most_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices with about `most_bytes` of `text`, or one longer text."""
    for batch in batches:
        for start, end in chunks(
            pc.binary_length(batch["text"]).to_numpy(), most_bytes
        ):
            yield batch.slice(start, end - start)


def chunks(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """The bounds of runs of items whose sizes, without the last one's, add up to under `most`."""
    chunk = (np.cumsum(sizes) - sizes) // most
    return pairwise([*find_run_starts(chunk).tolist(), len(sizes)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    changes = np.ones(len(values), bool)
    changes[1:] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    shifts = starts - (np.cumsum(lengths) - lengths)
    return np.repeat(shifts, lengths) + np.arange(lengths.sum())


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit numbers."""
    values = (values + np.uint64(1)) * np.uint64(_GOLDEN)
    values = (values ^ (values >> 30)) * np.uint64(_MIX_1)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_2)
    return values ^ (values >> 31)


def hash_shingles(words: Sequence[bytes], width: int) -> np.ndarray:
    """The 64-bit hash of each run of `width` words, in order. Fewer words make a single run."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return rolling_hashes(hashes, width)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of `width` hashes, in order. Fewer make a single run."""
    width = min(width, len(hashes))
    count = len(hashes) - width + 1
    shingles = hashes[:count]
    for shift in range(1, width):
        shingles = shingles * np.uint64(_GOLDEN) + hashes[shift : shift + count]
    return shingles
