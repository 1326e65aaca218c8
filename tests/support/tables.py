"""Helpers for writing small input tables and comparing results."""

import math
from collections import Counter
from collections.abc import Callable, Iterable
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from pricetide.operators.catalog import BARCODE_KIND, GOODS_KIND
from pricetide.schemas import MONEY, TABLE_SCHEMAS

DAY = date(2024, 3, 15)
MORNING = datetime(2024, 3, 15, 7, tzinfo=UTC)
EVENING = datetime(2024, 3, 15, 16, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    MONEY: pa.decimal128(18, 2),
}

_RESULT_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)


def arrow_table(name: str, records: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table in the named schema from tuples or dicts; omitted columns are null."""
    columns = TABLE_SCHEMAS[name]
    dicts = [
        dict(row) if isinstance(row, dict) else dict(zip(columns, row))
        for row in records
    ]
    for row in dicts:
        for column in row:
            if columns[column] == MONEY and row[column] is not None:
                row[column] = Decimal(str(row[column]))
    schema = pa.schema(
        {column: _ARROW_TYPES[sql_type] for column, sql_type in columns.items()}
    )
    return pa.Table.from_pylist(dicts, schema)


def add_rows(folder: Path | str, name: str, records: Iterable[tuple | dict]) -> None:
    """Append records to a table as a new Parquet part file."""
    table_path = Path(folder) / f"{name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    part_no = len(list(table_path.iterdir()))
    pq.write_table(
        arrow_table(name, records), table_path / f"part-{part_no:04d}.parquet"
    )


def write_tables(folder: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write all input tables; unspecified tables are written empty."""
    assert tables.keys() <= TABLE_SCHEMAS.keys()
    for name in TABLE_SCHEMAS:
        add_rows(folder, name, tables.get(name, ()))
    return str(folder)


def read_rows(folder: Path | str, name: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def run_sql(folder: Path | str, query: str, **overrides: pa.Table) -> pa.Table:
    """Run a DuckDB query against the tables in a folder."""
    with duckdb.connect() as connection:
        connection.execute("set timezone = 'UTC'")
        for name in TABLE_SCHEMAS:
            stored_table = pq.read_table(Path(folder) / f"{name}.parquet")
            connection.register(name, overrides.get(name, stored_table))
        return connection.sql(query).to_arrow_table()


def good(product_id: int, code: str | None = None) -> tuple:
    return (product_id, code or f"{product_id:06d}", *GOODS_KIND, None)


def barcode(product_id: int, code: str | None, parent_id: int | None) -> tuple:
    return (product_id, code, *BARCODE_KIND, parent_id)


def make_offer(**overrides) -> dict:
    """Build an offer row, by default a primary offer for product 1 by seller ("feed", "7", "1")."""
    defaults = {
        "run_at": MORNING,
        "code": "000001",
        "price": 100,
        "dateprice": DAY,
        "lvl": 1,
    }
    return defaults | {"mask": "feed", "id1": "7", "id2": "1"} | overrides


def make_inbox_file(
    file_id: int, name: str, content: bytes | None = None, **overrides
) -> dict:
    defaults = {
        "file_id": file_id,
        "site": "north",
        "file_name": name,
        "arrived_at": MORNING,
    }
    return defaults | {"content": content} | overrides


def run_job(job: Callable[..., DataFrame], *arguments, **options) -> DataFrame:
    """Run a job and return its result, asserting it has the exact schema that users rely on."""
    result_df = job(*arguments, **options)
    assert ", ".join(map(" ".join, result_df.dtypes)) == _RESULT_COLUMNS[job.__name__]
    return result_df


def rows(df: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with timestamps in UTC."""
    if columns:
        df = df.select(list(columns))
    table = df if isinstance(df, pa.Table) else df.toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(df: DataFrame, expected: Iterable[tuple | dict]) -> None:
    """Assert that the rows are equal as multisets, with a tolerance for floats only."""
    columns = df.columns
    expected_rows = _sort_rows(
        tuple(row[name] for name in columns) if isinstance(row, dict) else row
        for row in expected
    )
    actual_rows = rows(df)
    if len(actual_rows) == len(expected_rows) and all(
        map(_is_close, actual_rows, expected_rows)
    ):
        return
    missing = Counter(expected_rows) - Counter(actual_rows)
    extra = Counter(actual_rows) - Counter(expected_rows)
    raise AssertionError(
        f"{len(actual_rows)} rows of {columns} instead of {len(expected_rows)}\n"
        f"missing: {list(missing)[:4]}\nextra: {list(extra)[:4]}"
    )


def _sort_rows(records: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return tuple((value is not None, value) for value in floats_last)

    hashable_rows = (
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in records
    )
    return sorted(hashable_rows, key=sort_key)


def _is_close(found: tuple, wanted: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(found, wanted, strict=True)
    )
