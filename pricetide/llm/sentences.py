"""Tokenise batches of texts into sentences of normalised words, reversing common obfuscations."""

import string
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricetide.llm.arrays import chunks, find_run_starts
from pricetide.session import pickle_modules_by_value

pickle_modules_by_value(sys.modules[__name__])

# Maximum words per sentence. Longer sentences are split.
MAX_WORDS = 32

# Target input size for a single `Sentences.of` call.
SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class Sentences:
    """Columnar representation of the sentences in a batch of texts.

    Attributes:
        vocabulary: The distinct words.
        words: Vocabulary indices of each sentence's distinct words, concatenated in sentence order.
        starts: Start offset of each sentence in `words`.
        texts: Index of each sentence's source text.
    """

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Tokenise texts into lowercase, letter-only words, rejoining spaced-out letters."""
        token_lists = pc.utf8_split_whitespace(texts)
        tokens = token_lists.flatten().dictionary_encode()
        raw_tokens = tokens.dictionary
        token_ids = tokens.indices.to_numpy()
        text_ids = np.repeat(
            np.arange(len(texts)), token_lists.value_lengths().to_numpy()
        )
        normalized = _normalize_words(raw_tokens)
        lengths = pc.utf8_length(normalized).to_numpy()[token_ids]
        has_terminator = pc.not_equal(raw_tokens, pc.ascii_rtrim(raw_tokens, ".!?"))
        is_sentence_end = has_terminator.to_numpy(zero_copy_only=False)[token_ids]
        sentence_ids = np.cumsum(is_sentence_end) - is_sentence_end + text_ids

        valid_idx = np.flatnonzero(lengths)
        is_single_letter = lengths[valid_idx] == 1
        continues_word = np.zeros(len(valid_idx), bool)
        continues_word[1:] = (
            is_single_letter[1:]
            & is_single_letter[:-1]
            & (np.diff(text_ids[valid_idx]) == 0)
        )
        word_starts = np.flatnonzero(~continues_word)
        word_parts = pa.ListArray.from_arrays(
            np.append(word_starts, len(valid_idx)),
            normalized.take(token_ids[valid_idx]),
        )
        words = pc.binary_join(
            word_parts, pa.scalar("", normalized.type)
        ).dictionary_encode()

        starts = find_run_starts(sentence_ids[valid_idx[word_starts]])
        positions = np.arange(len(word_starts)) - np.repeat(
            starts, np.diff(starts, append=len(word_starts))
        )
        is_sentence_start = positions % MAX_WORDS == 0
        packed_keys = np.sort(
            np.cumsum(is_sentence_start) << 32 | words.indices.to_numpy()
        )
        packed_keys = packed_keys[find_run_starts(packed_keys)]
        sentence_text_ids = text_ids[valid_idx[word_starts[is_sentence_start]]]
        return cls(
            words.dictionary,
            packed_keys.astype(np.int32),
            find_run_starts(packed_keys >> 32),
            sentence_text_ids,
        )

    @classmethod
    def of_many(cls, texts: pa.Array) -> "Sentences":
        """Tokenise texts like `of`, but in slices to reduce peak memory."""
        bounds = [*chunks(pc.binary_length(texts).to_numpy(), SLICE_BYTES)] or [(0, 0)]
        parts = [cls.of(texts[start:end]) for start, end in bounds]
        merged_vocab = pa.concat_arrays(
            [part.vocabulary for part in parts]
        ).dictionary_encode()
        vocab_ids = merged_vocab.indices.to_numpy()
        word_offset = 0
        columns = []
        for part, (start, _) in zip(parts, bounds):
            columns.append(
                (vocab_ids[part.words], part.starts + word_offset, part.texts + start)
            )
            vocab_ids = vocab_ids[len(part.vocabulary) :]
            word_offset = word_offset + len(part.words)
        return cls(merged_vocab.dictionary, *map(np.concatenate, zip(*columns)))

    def of_texts(self, text_ids: np.ndarray) -> "Sentences":
        """Select the sentences of `text_ids` (must be ascending) and reindex the texts from 0."""
        mask = np.isin(self.texts, text_ids)
        lengths = self.lengths[mask]
        words = self.words[np.repeat(mask, self.lengths)]
        new_text_ids = np.searchsorted(text_ids, self.texts[mask])
        return Sentences(
            self.vocabulary, words, np.cumsum(lengths) - lengths, new_text_ids
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of distinct words in each sentence."""
        return np.diff(self.starts, append=len(self.words))

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values`, which has one value per vocabulary entry, over each sentence."""
        return np.add.reduceat(word_values[self.words], self.starts)

    def ranks(self, values: np.ndarray) -> np.ndarray:
        """Return each sentence's zero-based rank within its text, by descending value."""
        order = np.lexsort((-values, self.texts))
        ranks = np.empty(len(order), np.int64)
        ranks[order] = np.arange(len(order)) - np.searchsorted(self.texts, self.texts)
        return ranks


def _normalize_words(tokens: pa.Array) -> pa.Array:
    """Lowercase tokens and strip non-letters. Trimming handles most, much faster than the regex."""
    trimmed = pc.utf8_lower(pc.ascii_trim(tokens, string.punctuation))
    has_non_letters = pc.invert(pc.utf8_is_alpha(trimmed))
    cleaned = pc.replace_substring_regex(trimmed.filter(has_non_letters), r"\PL+", "")
    return pc.replace_with_mask(trimmed, has_non_letters, cleaned)
