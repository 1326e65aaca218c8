"""Read the input tables with their declared schemas."""

from collections.abc import Callable
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from pricetide.schemas import TABLE_SCHEMAS, to_ddl

# Cap the micro-batch size so that a crash during a large backlog reprocesses only one batch.
BYTES_PER_BATCH = 256 << 30


class Tables:
    """Input tables as lazily loaded attributes, so a job requires only the tables it uses."""

    inbox_files: DataFrame
    sheet_cells: DataFrame
    offers: DataFrame
    products: DataFrame
    product_costs: DataFrame
    competitors: DataFrame
    feed_formats: DataFrame
    price_lists: DataFrame
    competitor_links: DataFrame
    platform_links: DataFrame
    stored_prices: DataFrame
    stored_stocks: DataFrame
    layout_fields: DataFrame
    later_files: DataFrame
    later_cells: DataFrame

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = open_table

    @classmethod
    def open(cls, spark: SparkSession, source: "Source") -> "Tables":
        """Open tables at `<source>/<name>.parquet` (file or folder), or return a `Tables` as is."""
        if isinstance(source, Tables):
            return source
        return cls(
            lambda name: spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
                _table_path(source, name)
            )
        )

    def replace(self, **frames: DataFrame) -> "Tables":
        """Return a copy with the named tables replaced by the given DataFrames."""
        return Tables(
            lambda name: frames[name] if name in frames else getattr(self, name)
        )

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        df = self._open_table(name)
        setattr(self, name, df)
        return df


# A job's input: a folder of Parquet tables, or a `Tables` instance backed by any other source.
Source = str | PathLike | Tables


def stream_table(
    spark: SparkSession, source: Source, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream of the Parquet files that are added to it.

    If `source` is a `Tables` instance, the table must already be a stream, from any source.
    """
    if isinstance(source, Tables):
        if not getattr(source, name).isStreaming:
            raise ValueError(f"the given table {name} is not a stream")
        return getattr(source, name)
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    # A file stream requires a directory unless its path is a glob, which can match a single file.
    return reader.parquet(_table_path(source, f"{{{name}}}"))


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
