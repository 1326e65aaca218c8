import os
from pathlib import Path

import pyarrow as pa
import pytest

# Column names the operators use internally, added to every input to catch name collisions.
CONFLICTING_COLUMN_NAMES = (
    *(
        "size",
        "score",
        "count",
        "salt",
        "digest",
        "words",
        "bucket",
        "block",
        "key",
        "rank",
    ),
    *(
        "kept",
        "host",
        "path",
        "start",
        "length",
        "position",
        "place",
        "faults",
        "origin",
        "doc",
    ),
)
DOCUMENT_SCHEMA = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from tuples, padding short ones with nulls."""

    def create_df(rows, columns=DOCUMENT_SCHEMA):
        arrow_table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
        return spark.createDataFrame(arrow_table).selectExpr(
            "*", *(f"'x' as {name}" for name in CONFLICTING_COLUMN_NAMES)
        )

    return create_df


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])
