"""Test best-fit packing on a worked example and the round trip from sequences to token IDs."""

from collections import Counter
from random import Random

import numpy as np
from tokenizers import Tokenizer

from pricetide.llm.encoding import TokenizerFile
from pricetide.llm.packing import (
    ID_TYPE,
    BestFitPacker,
    Piece,
    pack_documents,
    build_padded_sequences,
)
from tests.llm.prose import EDGE_CASE_TEXTS, random_prose
from tests.support.loading import index
from tests.support.tables import rows

TOKENIZER = "word_bpe_49k.json"
END = 2
PAD = 70_000


def test_emits_fullest_sequence_when_piece_fits_no_open_sequence():
    def get_piece_lengths(sequences) -> list[list[int]]:
        return [[piece.length for piece in pieces] for pieces in sequences]

    packer = BestFitPacker(capacity=10, most_open=2)
    pieces = [Piece(1, 0, length, length, b"") for length in (5, 7, 2, 10, 6, 4, 8)]
    assert get_piece_lengths(packer.place(pieces)) == [[10], [7, 2], [6, 4]]
    assert get_piece_lengths(packer.leftovers()) == [[8], [5]]


def test_packs_every_token_once_with_low_padding_overhead(spark, table, tokenizer_dir):
    rng, capacity = Random(0), 500
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_prose(rng, rng.randrange(90)) for _ in range(1500)),
    ]
    docs = [*enumerate(texts), (3, "one"), (None, "nobody's")]
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_dir / TOKENIZER))
    expected = Counter(
        (doc_id, start, len(ids), tuple(ids[start : start + capacity]))
        for doc_id, text in docs
        for ids in [
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, END]
        ]
        for start in range(0, len(ids), capacity)
    )

    pieces_df = pack_documents(
        table(docs), TokenizerFile.open(spark, TOKENIZER), END, capacity, 16
    )

    actual = Counter()
    pieces_by_sequence = index(pieces_df.collect(), lambda piece: piece.sequence_id)
    sequences = build_padded_sequences(pieces_df, PAD, capacity).collect()
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.ids, ID_TYPE).tolist(), 0
        for piece in sorted(
            pieces_by_sequence[sequence.sequence_id], key=lambda piece: piece.offset
        ):
            assert piece.offset == offset
            offset += piece.length
            piece_tokens = tuple(ids[piece.offset : offset])
            actual[piece.doc_id, piece.start, piece.doc_tokens, piece_tokens] += 1
        assert offset == sequence.n_tokens <= capacity
        assert ids[offset:] == [PAD] * (
            0 if offset.bit_count() == 1 else capacity - offset
        )
    assert actual == expected
    assert sum(sequence.n_tokens for sequence in sequences) >= 0.98 * capacity * len(
        sequences
    )


def test_power_of_two_length_is_not_padded_and_empty_input_returns_no_rows(
    spark, table
):
    tokenizer = TokenizerFile.open(spark, TOKENIZER)
    (sequence,) = build_padded_sequences(
        pack_documents(table([(1, "a")]), tokenizer, END), PAD
    ).collect()
    assert len(sequence.ids) == 2 * ID_TYPE.itemsize
    assert rows(pack_documents(table([]), tokenizer, END)) == []
