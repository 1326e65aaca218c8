"""Pack documents into training sequences using bounded-space online bin packing.

Each partition tokenises its documents locally and keeps a bounded number of sequences open. A piece
is added to the best-fitting open sequence. If it fits none, the fullest is emitted to make room for
a new one (Csirik and Johnson, "Bounded space on-line bin packing", 2001). Only the sequences still
open at the end are shuffled, to be merged with those of other partitions.
"""

import sys
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import count, repeat
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.arrays import slice_text_batches
from pricetide.llm.encoding import SLICE_BYTES, TokenizerFile
from pricetide.llm.frames import repartition_if_small, select_texts
from pricetide.session import pickle_modules_by_value
from pricetide.stores.folder import Folder

pickle_modules_by_value(sys.modules[__name__])

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_PARTITIONS_PER_MERGE = 16
_SEQUENCE_BITS = 32
_NUMERIC_COLUMNS = ("sequence_id", "offset", "doc_id", "start", "length", "doc_tokens")
_PIECE_SCHEMA = ", ".join(f"{name} long" for name in _NUMERIC_COLUMNS) + ", ids binary"


class Piece(NamedTuple):
    """A slice of `length` token `ids` at offset `start` in a document of `doc_tokens` tokens."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


@dataclass
class _Window:
    room: int
    pieces: list[Piece] = field(default_factory=list)


class BestFitPacker:
    """Best-fit packer with up to `most_open` open sequences of `capacity` tokens, fullest first."""

    def __init__(self, capacity: int, most_open: int):
        self._capacity = capacity
        self._most_open = most_open
        self._open: list[_Window] = []

    def place(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack the pieces in order, yielding each sequence as it is closed."""
        by_free_space = attrgetter("room")
        for piece in pieces:
            best_index = bisect_left(self._open, piece.length, key=by_free_space)
            window = (
                self._open.pop(best_index)
                if best_index < len(self._open)
                else _Window(self._capacity)
            )
            window.pieces.append(piece)
            window.room -= piece.length
            if not window.room:
                yield window.pieces
                continue
            if len(self._open) == self._most_open:
                yield self._open.pop(0).pieces
            insort(self._open, window, key=by_free_space)

    def leftovers(self) -> list[list[Piece]]:
        """Return the sequences that are still open."""
        return [window.pieces for window in self._open]


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    end_id: int,
    capacity: int = 4096,
    max_open_sequences: int = 64,
    output_dir: str | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack each document's token ids, plus `end_id`, into sequences of up to `capacity` tokens.

    Only documents longer than a sequence are split. Every row is packed, including duplicates and
    rows with a null id. A null or empty text produces only `end_id`. Ties between equally full
    sequences go to the one that reached that fill level first.
    Texts of any length are read in full, other columns are ignored, and empty input returns no rows.

    The pieces are written under `output_dir`, by default a new folder in `spark.checkpoint.dir`, so
    that recomputation after an executor failure cannot change their assignment.

    Returns:
        One row per piece, with its `sequence_id`, its `offset` in that sequence and the fields of
        `Piece`. Sequence ids are unique but not consecutive.
    """
    if min(capacity, max_open_sequences) < 1:
        raise ValueError(
            "a sequence needs room for a token, and a partition an open sequence"
        )
    spark = docs.sparkSession
    folder = (
        Folder(spark, str(output_dir)) if output_dir else Folder.fresh(spark, "packed")
    )
    pack = partial(
        _pack_partition,
        tokenizer=tokenizer,
        end_id=end_id,
        capacity=capacity,
        most_open=max_open_sequences,
    )

    def merge(leftovers: pa.Table) -> pa.Table:
        return _merge(leftovers, capacity)

    packed = repartition_if_small(select_texts(docs, id_col, text_col)).mapInArrow(
        pack, _PIECE_SCHEMA
    )
    packed = folder.save(packed, "placed")
    merged = (
        packed.where("sequence_id < 0")
        .groupBy("sequence_id")
        .applyInArrow(merge, _PIECE_SCHEMA)
    )
    return packed.where("sequence_id >= 0").union(folder.save(merged, "merged"))


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return each sequence's `n_tokens`, piece `offsets` and token `ids` padded to `capacity`.

    A sequence whose length is a power of two can be batched as is, so it is not padded.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list("offset")).alias("offsets"),
        F.expr("listagg(ids) within group (order by offset) as ids"),
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    padded = F.rpad("ids", capacity * ID_TYPE.itemsize, padding)
    is_power_of_two = F.bit_count("n_tokens") == 1
    return sequences.withColumn(
        "ids", F.when(is_power_of_two, F.col("ids")).otherwise(padded)
    )


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    tokenizer: TokenizerFile,
    end_id: int,
    capacity: int,
    most_open: int,
) -> Iterator[pa.RecordBatch]:
    """Pack one partition. Sequences left open get a negative `sequence_id` as their merge key."""
    partition_id = TaskContext.get().partitionId()
    packer = BestFitPacker(capacity, most_open)
    sequence_ids = count(2 * partition_id << _SEQUENCE_BITS)
    for batch in slice_text_batches(batches, SLICE_BYTES):
        encoded = tokenizer.encoder.get().encode(batch["text"])
        pieces = _split_documents(
            batch["doc_id"].to_pylist(), encoded, end_id, capacity
        )
        yield _rows(packer.place(pieces), sequence_ids)
    yield _rows(packer.leftovers(), repeat(~(partition_id // _PARTITIONS_PER_MERGE)))


def _merge(leftovers: pa.Table, capacity: int) -> pa.Table:
    """Repack one merge group with best-fit decreasing, using an odd-numbered sequence id range."""
    group_id = ~leftovers["sequence_id"][0].as_py()
    sort_keys = [
        ("length", "descending"),
        *((name, "ascending") for name in Piece._fields),
    ]
    pieces = [
        Piece(**row)
        for row in leftovers.sort_by(sort_keys).select(Piece._fields).to_pylist()
    ]
    packer = BestFitPacker(capacity, most_open=len(pieces))
    sequences = [*packer.place(pieces), *packer.leftovers()]
    return pa.Table.from_batches(
        [_rows(sequences, count(2 * group_id + 1 << _SEQUENCE_BITS))]
    )


def _split_documents(
    doc_ids: list[int | None], encoded: pa.LargeListArray, end_id: int, capacity: int
) -> Iterator[Piece]:
    values = encoded.values.to_numpy().astype(ID_TYPE)
    offsets = encoded.offsets.to_pylist()
    end_token = np.array([end_id], ID_TYPE)
    for doc_id, doc_start, doc_end in zip(doc_ids, offsets, offsets[1:]):
        token_ids = np.concatenate([values[doc_start:doc_end], end_token])
        for start in range(0, len(token_ids), capacity):
            chunk = token_ids[start : start + capacity]
            yield Piece(doc_id, start, len(chunk), len(token_ids), chunk.tobytes())


def _rows(
    sequences: Iterable[list[Piece]], sequence_ids: Iterator[int]
) -> pa.RecordBatch:
    rows = []
    for pieces, sequence_id in zip(sequences, sequence_ids):
        offset = 0
        for piece in pieces:
            rows.append(
                {"sequence_id": sequence_id, "offset": offset} | piece._asdict()
            )
            offset += piece.length
    schema = pa.schema(
        dict.fromkeys(_NUMERIC_COLUMNS, pa.int64()) | {"ids": pa.binary()}
    )
    return pa.RecordBatch.from_pylist(rows, schema)
