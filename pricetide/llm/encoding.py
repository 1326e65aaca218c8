"""Tokenize text on the executors using a `tokenizers` or `sentencepiece` file.

Token ids match the library's output with no added special tokens, truncation or padding. Most words
in a corpus are repeats, so when a tokenizer is known never to cross word boundaries, texts are split
at those boundaries and each distinct segment is encoded only once.
"""

import hashlib
import json
import os
import re
import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from pricetide.llm.arrays import chunks
from pricetide.llm.reuse import MemoizedFunction, WorkerSingleton
from pricetide.session import pickle_modules_by_value

pickle_modules_by_value(sys.modules[__name__])

# Target number of text bytes per `Encoder.encode` call.
SLICE_BYTES = 4 << 20

_TOKENIZER_LIBRARIES = {".json": tokenizers, ".model": sentencepiece}
_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
_BYTES_PER_CALL = 4 << 10

# Tokenizer steps whose output is unaffected by splitting the text at word boundaries.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

# A segment these steps keep as one word: an optional space, then basic Latin or Cyrillic letters.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-įА-я]+$"

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer that is read on the driver and shipped to the executors.

    Attributes:
        version: A hash of the file contents and the tokenizer library version.
    """

    version: str
    encoder: "PerWorker[Encoder]"

    @classmethod
    def open(
        cls, spark: SparkSession, name: str, folder: str | None = None
    ) -> "TokenizerFile":
        """Load a `.json` or `.model` file from `folder`, which defaults to `$TOKENIZER_DIR`."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        if path.suffix not in _TOKENIZER_LIBRARIES:
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        content = path.read_bytes()
        version = hashlib.sha256(
            _TOKENIZER_LIBRARIES[path.suffix].__version__.encode() + content
        ).hexdigest()
        return cls(
            version, WorkerSingleton(spark, partial(Encoder, path.suffix, content))
        )


class Encoder:
    """Encodes Arrow string arrays, keeping a bounded cache of encoded segments."""

    def __init__(self, kind: str, content: bytes):
        if kind == ".model":
            model = sentencepiece.SentencePieceProcessor(model_proto=content)
            self._call = lambda texts: model.encode(texts, num_threads=1)
            self.cuts_words = False
            return
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._call = self._call_tokenizer
        self._recall = MemoizedFunction(self._encode_pieces)
        self.cuts_words = _supports_word_splitting(json.loads(content))

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids for each text. The input must not contain nulls."""
        texts = texts.cast(pa.large_string())
        if not self.cuts_words:
            return _encode_in_batches(self._call, texts)
        segments, segment_offsets = _split_at_word_boundaries(texts)
        segments = segments.dictionary_encode()
        token_ids = self._recall(segments.dictionary).take(segments.indices)
        return pa.LargeListArray.from_arrays(
            token_ids.offsets.take(segment_offsets), token_ids.values
        )

    def _encode_pieces(self, segments: pa.Array) -> pa.LargeListArray:
        is_plain = pc.match_substring_regex(segments, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain_ids = _encode_in_batches(self._call_model, segments.filter(is_plain))
        other_ids = _encode_in_batches(self._call_tokenizer, segments.filter(~is_plain))
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([plain_ids, other_ids]).take(indices)

    def _call_tokenizer(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _call_model(self, words: list[str]) -> list[list[int]]:
        """Encode plain words. They need no splitting, so preprocess them as one digit-delimited string."""
        tokenizer, text = self._tokenizer, "0".join(words)
        if tokenizer.normalizer is not None:
            text = tokenizer.normalizer.normalize_str(text)
        if not tokenizer.pre_tokenizer.pre_tokenize_str(" "):
            text = text.replace(" ", "")
        byte_level = tokenizers.pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        ((text, _),), tokenize = (
            byte_level.pre_tokenize_str(text),
            tokenizer.model.tokenize,
        )
        return [[token.id for token in tokenize(word)] for word in text.split("0")]


def _encode_in_batches(
    encode_fn: Callable[[list[str]], list[list[int]]], texts: pa.Array
) -> pa.LargeListArray:
    bounds = chunks(pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL)
    batches = (
        pa.array(encode_fn(texts[start:end].to_pylist()), _TOKEN_IDS_TYPE)
        for start, end in bounds
    )
    return pa.concat_arrays([pa.array([], _TOKEN_IDS_TYPE), *batches])


def _supports_word_splitting(config: dict) -> bool:
    """Return whether `_split_at_word_boundaries` is safe for every step of the tokenizer."""

    def get_steps(stage: dict | None, steps_key: str) -> list[dict]:
        return stage.get(steps_key, [stage]) if stage else []

    def classify_step(step: dict) -> str | None:
        if step["type"] == "ByteLevel" and not step["add_prefix_space"]:
            return "words as bytes" if step.get("use_regex", True) else "bytes"
        return "words" if step == _WORD_SPLIT else None

    def is_boundary_sensitive(token: dict) -> bool:
        flags = (token[flag] for flag in ("lstrip", "rstrip", "single_word"))
        return any(flags) or bool(re.search(r"[\s.,]", token["content"]))

    step_types = list(
        map(classify_step, get_steps(config["pre_tokenizer"], "pretokenizers"))
    )
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps(config["normalizer"], "normalizers")
        )
        and step_types in (["words as bytes"], ["words", "bytes"])
        and not any(map(is_boundary_sensitive, config["added_tokens"]))
    )


def _split_at_word_boundaries(
    texts: pa.LargeStringArray,
) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Return all segments, and the index of each text's first segment followed by the total count.

    Splits occur before a space or line feed not preceded by whitespace, and between an ASCII
    letter and a period or comma. The segments are a zero-copy view of the input buffer.
    """
    _, offsets_buffer, content = texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset :][
        : len(texts) + 1
    ]
    data = np.frombuffer(content, np.uint8)[text_offsets[0] : text_offsets[-1]]
    text_offsets = text_offsets - text_offsets[0]
    is_non_space = data > ord(" ")
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    is_non_space[non_ascii_indices] = ~np.isin(
        data[non_ascii_indices - 1], _WIDE_SPACE_BYTES
    )
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_separator = (data == ord(" ")) | (data == ord("\n"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_non_space[:-1] & is_separator[1:]) | (
        is_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return segments, np.searchsorted(boundaries, text_offsets)
