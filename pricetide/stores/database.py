"""JDBC access to a site's relational database, which holds its catalog and state tables.

Executors read and write rows over JDBC in parallel, and the merge logic runs in Spark. The database
only upserts the result from a staging table, with one standard MERGE (PostgreSQL 15 or later,
Derby) in the same transaction that logs the run. A run is thus applied to a table at most once.
"""

import logging
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.schemas import TABLE_KEYS, TABLE_SCHEMAS, conform_to_schema
from pricetide.stores.folder import checkpoint_result, scratch_folder
from pricetide.stores.tables import Days, MergeRule, WriteId, collect_distinct_days

logger = logging.getLogger(__name__)

CATALOG_TABLES = (
    "products",
    "product_costs",
    "competitors",
    "feed_formats",
    "price_lists",
)

_RUN_LOG_TABLE = "published_runs"
_ROWS_PER_CONNECTION = 50_000
_JDBC_BATCH_SIZE = 10_000
_STRING_KEY_TYPE = "varchar(2000)"


@dataclass(frozen=True)
class Database:
    """A database whose table names and columns match `pricetide.schemas.TABLE_SCHEMAS`.

    Attributes:
        url: The JDBC URL. It may contain a password, so it is never logged.
        connections: The maximum number of connections per read or write.
    """

    spark: SparkSession
    url: str = field(repr=False)
    connections: int = 8

    def read(self, name: str) -> DataFrame:
        """Read a table, range-partitioned on its first key column. Filters are pushed down."""
        reader = self.spark.read.format("jdbc").options(
            url=self.url, dbtable=name, fetchsize=_JDBC_BATCH_SIZE
        )
        if name in TABLE_KEYS:
            partition_col = TABLE_KEYS[name][0]
            with self.transaction() as txn:
                lower, upper = (
                    txn.value(f"select {agg}({partition_col}) from {name}")
                    for agg in ("min", "max")
                )
            if lower != upper:
                reader = reader.options(
                    partitionColumn=partition_col, lowerBound=lower, upperBound=upper
                )
                reader = reader.option("numPartitions", self.connections)
        return conform_to_schema(
            reader.load().select(*TABLE_SCHEMAS[name]), TABLE_SCHEMAS[name]
        )

    def snapshot(self, name: str) -> DataFrame:
        """Checkpoint a table to shared storage as an immutable copy that is cheap to reread."""
        return checkpoint_result(self.read(name))

    def create(self, name: str, df: DataFrame) -> None:
        """Create and populate a table and index its key, to set up a new site."""
        keys = TABLE_KEYS.get(name, [])
        # Derby treats "A" and "A " as equal, so a unique index could not hold both keys.
        is_derby = self.url.startswith("jdbc:derby:")
        text_type, index_type = (
            ("clob", "index") if is_derby else ("text", "unique index")
        )
        column_defs = [
            f"{column} {sql_type.replace('string', _STRING_KEY_TYPE if column in keys else text_type)}"
            + " not null" * (column in keys)
            for column, sql_type in TABLE_SCHEMAS[name].items()
        ]
        with self.transaction() as txn:
            txn.execute(f"create table {name} ({', '.join(column_defs)})")
        self._insert(name, conform_to_schema(df, TABLE_SCHEMAS[name]), self.connections)
        with self.transaction() as txn:
            if int(txn.value(f"select count(*) from {name}")) != df.count():
                raise RuntimeError(
                    f"a retried task repeated rows of {name}; drop it and try again"
                )
            if keys:
                txn.execute(
                    f"create {index_type} {name}_key on {name} ({', '.join(keys)})"
                )

    def create_run_log(self) -> None:
        """Create the run log, the only additional table that a site's database needs."""
        with self.transaction() as txn:
            txn.execute(
                f"create table {_RUN_LOG_TABLE} (target varchar(100), writer varchar(200), batch bigint,"
                " row_count bigint, primary key (target, writer, batch))"
            )

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Yield a transaction that commits on exit, or rolls back if the block raises."""
        connection = self.spark._jvm.java.sql.DriverManager.getConnection(self.url)
        try:
            connection.setAutoCommit(False)
            yield Transaction(connection)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    @contextmanager
    def staged(self, target: str, df: DataFrame, row_count: int) -> Iterator[str]:
        """Load `row_count` distinct rows into a staging table, yield its name, then drop it."""
        with ExitStack() as stack:
            staging_table = stack.enter_context(self._empty_copy(target))
            self._insert(
                staging_table,
                df,
                min(self.connections, math.ceil(row_count / _ROWS_PER_CONNECTION)),
            )
            with self.transaction() as txn:
                staged_count = int(txn.value(f"select count(*) from {staging_table}"))
            if staged_count > row_count:
                # Deduplicate: a task lost after its commit is retried and inserts its rows twice.
                raw_table, staging_table = staging_table, stack.enter_context(
                    self._empty_copy(target)
                )
                with self.transaction() as txn:
                    txn.execute(
                        f"insert into {staging_table} {_select_distinct_sql(target, raw_table)}"
                    )
            yield staging_table

    @contextmanager
    def _empty_copy(self, target: str) -> Iterator[str]:
        name = f"staging_{uuid4().hex}"
        columns = ", ".join(TABLE_SCHEMAS[target])
        with self.transaction() as txn:
            txn.execute(
                f"create table {name} as select {columns} from {target} with no data"
            )
        try:
            yield name
        finally:
            with self.transaction() as txn:
                txn.execute(f"drop table {name}")

    def _insert(self, table: str, df: DataFrame, connections: int) -> None:
        writer = df.write.options(
            batchsize=_JDBC_BATCH_SIZE, numPartitions=max(1, connections)
        )
        writer.jdbc(self.url, table, mode="append")


class Transaction:
    """Runs statements on one open JDBC connection."""

    def __init__(self, connection):
        self._connection = connection

    def execute(self, sql: str, *parameters: object) -> None:
        self._prepare(sql, parameters).executeUpdate()

    def value(self, sql: str, *parameters: object) -> str | None:
        """Return the first column of the first row as a string, or None if there are no rows."""
        result = self._prepare(sql, parameters).executeQuery()
        return result.getString(1) if result.next() else None

    def _prepare(self, sql: str, parameters: Sequence[object]):
        statement = self._connection.prepareStatement(sql)
        for position, parameter in enumerate(parameters, 1):
            statement.setObject(position, parameter)
        return statement


@dataclass(frozen=True)
class DatabaseTable:
    """A database-backed state table with the same read and merge interface as `StateTable`."""

    database: Database
    name: str
    day: str | None = None

    def read(self, days: Days = None) -> DataFrame:
        """Return the current rows, optionally filtered to the given days."""
        return checkpoint_result(self._rows(days))

    def merge(
        self,
        write_id: WriteId,
        changes: DataFrame,
        merge_fn: MergeRule,
        days: Days = None,
    ) -> int:
        """Merge the changes unless `write_id` is already committed. Return its row count."""
        with self.database.transaction() as txn:
            row_count = txn.value(
                f"select row_count from {_RUN_LOG_TABLE} where target = ? and writer = ? and batch = ?",
                self.name,
                *write_id,
            )
        return (
            self._merge(changes, merge_fn, write_id, days)
            if row_count is None
            else int(row_count)
        )

    def upsert(self, changes: DataFrame, merge_fn: MergeRule, days: Days = None) -> int:
        """Merge the changes unconditionally. `merge_fn` must be idempotent."""
        return self._merge(changes, merge_fn, None, days)

    def _rows(self, days: Days) -> DataFrame:
        df = self.database.read(self.name)
        if days is None:
            return df
        return df.where(F.col(self.day).isin(*map(date.fromisoformat, days)))

    def _merge(
        self,
        changes: DataFrame,
        merge_fn: MergeRule,
        write_id: WriteId | None,
        days: Days,
    ) -> int:
        database = self.database
        with scratch_folder(database.spark) as scratch:
            if self.day and days is None:
                changes = scratch.save(changes, "changes")
                days = collect_distinct_days(changes, self.day)
            upserts = conform_to_schema(
                merge_fn(self._rows(days), changes).where("written"),
                TABLE_SCHEMAS[self.name],
            )
            upserts = scratch.save(upserts, "written")
            row_count = upserts.count()
            with (
                database.staged(self.name, upserts, row_count) as staging_table,
                database.transaction() as txn,
            ):
                if write_id:
                    txn.execute(
                        f"insert into {_RUN_LOG_TABLE} values (?, ?, ?, ?)",
                        self.name,
                        *write_id,
                        row_count,
                    )
                txn.execute(self._merge_statement(staging_table))
        logger.info("database table %s: wrote %d rows", self.name, row_count)
        return row_count

    def _merge_statement(self, staging_table: str) -> str:
        columns = list(TABLE_SCHEMAS[self.name])
        keys = TABLE_KEYS[self.name]
        key_exprs = (_exact_comparison_exprs(self.name, keys, alias) for alias in "ts")
        merge_condition = " and ".join(
            f"{target} = {source}" for target, source in zip(*key_exprs)
        )
        updates = ", ".join(
            f"{column} = s.{column}" for column in columns if column not in keys
        )
        values = ", ".join(f"s.{column}" for column in columns)
        return (
            f"merge into {self.name} t using {staging_table} s on {merge_condition}"
            f" when matched then update set {updates}"
            f" when not matched then insert ({', '.join(columns)}) values ({values})"
        )


def _select_distinct_sql(target: str, staging_table: str) -> str:
    columns = TABLE_SCHEMAS[target]
    exprs = ", ".join(_exact_comparison_exprs(target, columns, staging_table))
    return f"select {', '.join(columns)} from (select distinct {exprs} from {staging_table}) d"


def _exact_comparison_exprs(
    table: str, columns: Iterable[str], alias: str
) -> Iterator[str]:
    """Yield SQL expressions that compare exactly even if the database ignores trailing spaces."""
    for column in columns:
        yield f"{alias}.{column}"
        if TABLE_SCHEMAS[table][column] == "string":
            yield f"length({alias}.{column})"
