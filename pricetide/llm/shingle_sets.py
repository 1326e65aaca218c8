"""Vectorised word shingle hashing that avoids allocating a Python object per word."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pricetide.llm.arrays import chunks, rolling_hashes, find_run_starts, mix_hash64
from pricetide.session import pickle_modules_by_value

pickle_modules_by_value(sys.modules[__name__])

# Bytes of text hashed per chunk, small enough to keep the arrays in the CPU cache.
_CHUNK_BYTES = 64 << 10

# Words are read as 8-byte integers (limbs). `_MASKS[n]` keeps the first n bytes of a limb.
_LIMB_BYTES = 8
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(_LIMB_BYTES + 1)], np.uint64)


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles.

    Splits on ASCII whitespace and lowercases A-Z. A text under `width` words yields one shingle.
    """
    texts = texts.cast(pa.large_binary())
    hash_sets = []
    for start, end in chunks(pc.binary_length(texts).to_numpy(), _CHUNK_BYTES):
        for word_hashes in _hash_words(texts[start:end].to_pylist()):
            shingles = np.sort(rolling_hashes(word_hashes, width))
            hash_sets.append(shingles[find_run_starts(shingles)])
    return hash_sets


def _hash_words(texts: list[bytes]) -> list[np.ndarray]:
    """Return each text's word hashes. The rare words over two limbs are hashed individually."""
    joined = b" ".join([b"", *texts, b" " * _LIMB_BYTES]).lower()
    data = np.frombuffer(joined, np.uint8)
    is_space = (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r"))
    starts, ends = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
    lengths = ends - starts
    limb_view = np.ndarray(len(data) - _LIMB_BYTES + 1, "<u8", joined, strides=(1,))

    def read_limbs(offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return limb_view[offsets] & _MASKS[np.minimum(sizes, _LIMB_BYTES)]

    hashes = mix_hash64(read_limbs(starts, lengths)) + lengths.astype(np.uint64)
    multi_limb_idx = np.flatnonzero(lengths > _LIMB_BYTES)
    second_limbs = read_limbs(
        starts[multi_limb_idx] + _LIMB_BYTES, lengths[multi_limb_idx] - _LIMB_BYTES
    )
    hashes[multi_limb_idx] = mix_hash64(hashes[multi_limb_idx]) ^ second_limbs
    long_word_idx = np.flatnonzero(lengths > 2 * _LIMB_BYTES)
    spans = zip(starts[long_word_idx].tolist(), ends[long_word_idx].tolist())
    hashes[long_word_idx] = [
        xxhash.xxh3_64_intdigest(joined[start:end]) for start, end in spans
    ]
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return np.split(mix_hash64(hashes), np.searchsorted(starts, text_ends[:-1]))
