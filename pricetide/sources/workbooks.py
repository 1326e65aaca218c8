"""Decode XLS and XLSX deliveries into one table of typed cells.

Spark cannot read these formats, so this is the only source that runs Python on the executors,
using Arrow batches. It only extracts cells; all layout-specific processing is left to Spark.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricetide.schemas import TABLE_SCHEMAS, to_ddl
from pricetide.session import pickle_modules_by_value
from pricetide.sizes import cpu_bound_task_count
from pricetide.sources import cell_formats, xls, xlsx
from pricetide.stores.folder import Folder

# A workbook is decoded in parallel, with one split per this many bytes. The count is capped at
# MAX_SPLITS because every split has to read the workbook's shared string table.
BYTES_PER_SPLIT = 1 << 20
MAX_SPLITS = 32

_CELLS_PER_BATCH = 20_000
_CELL_SCHEMA = TABLE_SCHEMAS["sheet_cells"]
_READERS = {xls.SIGNATURE: xls.read_cells, xlsx.SIGNATURE: xlsx.read_cells}

pickle_modules_by_value(cell_formats, xls, xlsx, sys.modules[__name__])


@dataclass(frozen=True)
class DecodedWorkbooks:
    """The decoded `cells`, and `failures` with a `file_id` and `problem` per failed file.

    A file can fail after some of its cells were read, so callers must exclude failed files' cells.
    """

    cells: DataFrame
    failures: DataFrame


def has_signature(signature: bytes) -> Column:
    """Check whether `content` starts with a format's magic bytes, regardless of the file name."""
    return F.substring("content", 1, len(signature)) == F.lit(signature)


def decode_workbooks(
    files: DataFrame, folder: Folder, bytes_per_split: int = BYTES_PER_SPLIT
) -> DecodedWorkbooks:
    """Decode each file's `content` and materialize the result in `folder` to avoid recomputing."""
    schema = StructType.fromDDL(to_ddl(_CELL_SCHEMA | {"problem": "string"}))
    arrow_schema = to_arrow_schema(schema)
    target_splits = F.ceil(F.length("content") / bytes_per_split)
    num_splits = F.least(F.greatest(target_splits, F.lit(1)), F.lit(MAX_SPLITS)).cast(
        "int"
    )
    decoded = (
        files.select("file_id", "content", num_splits.alias("shares"))
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
        .repartition(cpu_bound_task_count(files), "file_id", "share")
        .mapInArrow(lambda batches: _decode_batches(batches, arrow_schema), schema)
    )
    materialized = folder.save(decoded, "cells")
    error_rows = materialized.where(F.isnotnull("problem"))
    return DecodedWorkbooks(
        cells=materialized.where(F.isnull("problem")).drop("problem"),
        failures=error_rows.groupBy("file_id").agg(F.min("problem").alias("problem")),
    )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for file in batch.to_pylist()
        for row in _decode_file(**file)
    )
    while chunk := list(islice(rows, _CELLS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)


def _decode_file(
    file_id: int, content: bytes | None, shares: int, share: int
) -> Iterator[tuple]:
    try:
        readers = [
            read
            for magic, read in _READERS.items()
            if (content or b"").startswith(magic)
        ]
        if not readers:
            raise ValueError("the content is not a workbook")
        for cell in readers[0](content, share, shares):
            yield file_id, *cell, None
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt input can raise any exception, and one bad file must not fail the whole job.
        yield file_id, *[None] * (len(_CELL_SCHEMA) - 1), ascii(error)
