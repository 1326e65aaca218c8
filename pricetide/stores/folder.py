"""Folders on the cluster's shared storage, for results and intermediate tables."""

import tempfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from pricetide.schemas import to_ddl, empty_dataframe


@dataclass(frozen=True)
class Folder:
    """A path on any file system that Spark can write to. It need not exist yet."""

    spark: SparkSession
    path: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Folder":
        """A folder of a new name inside the cluster's `spark.checkpoint.dir`."""
        return (
            cls(spark, _get_checkpoint_dir(spark)) / f"pricetide-{label}-{uuid4().hex}"
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def save(
        self, df: DataFrame, label: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Materialize `df` as a new Parquet table in this folder and read it back.

        The result is computed once, has a known size, and survives executor loss.
        """
        path = (self / f"{label}-{uuid4().hex}").path
        df.write.parquet(path, partitionBy=list(partition_by) or None)
        return self.spark.read.schema(df.schema).parquet(path)

    def save_parts(self, df: DataFrame, label: str, by: Sequence[str]) -> "Parts":
        """Like `save`, but partition on the integer columns `by` for per-partition reads."""
        parent = self / uuid4().hex
        parent.save(df, label, partition_by=by)
        (table_name,) = parent.names()
        return Parts(parent / table_name, dict(df.drop(*by).dtypes), by)

    def qualified_path(self) -> str:
        """Return the absolute path with its scheme, as Spark reports it for the files under it."""
        fs, path = _get_fs_and_path(self)
        return fs.makeQualified(path).toString()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        fs, path = _get_fs_and_path(self)
        entries = fs.listStatus(path) if fs.exists(path) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def file_count(self) -> int:
        """Count the files in the folder recursively."""
        fs, path = _get_fs_and_path(self)
        return fs.getContentSummary(path).getFileCount()

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with the given name."""
        fs, path = _get_fs_and_path(self / name)
        return fs.exists(path)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        fs, path = _get_fs_and_path(self / name)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small file without overwriting an existing one.

        This requires an atomic rename that fails if the target exists, as on HDFS. On other file
        systems, especially object stores, two concurrent writers can both succeed.
        """
        fs, target_path = _get_fs_and_path(self / name)
        _, temp_path = _get_fs_and_path(self / f"_draft-{uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(target_path) or not fs.rename(temp_path, target_path):
            raise FileExistsError(f"{target_path} was created by another writer")


@dataclass(frozen=True)
class Parts:
    """A saved table whose partitions are read separately, so joins are planned on their size."""

    folder: Folder
    columns: Mapping[str, str]
    by: Sequence[str]

    def within(self, partition_id: int) -> "Parts":
        """Return the sub-partitions where the first `by` column equals `partition_id`."""
        return Parts(
            self.folder / f"{self.by[0]}={partition_id}", self.columns, self.by[1:]
        )

    def has(self, partition_id: int) -> bool:
        """Return whether the partition has any rows."""
        return self.folder.has(f"{self.by[0]}={partition_id}")

    def read(self, *partition_ids: int) -> DataFrame:
        """Read the given partitions in a single scan, skipping empty ones."""
        paths = [
            self.within(part_id).folder.path
            for part_id in partition_ids
            if self.has(part_id)
        ]
        if not paths:
            return empty_dataframe(self.folder.spark, self.columns)
        return self.folder.spark.read.schema(to_ddl(self.columns)).parquet(*paths)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Folder]:
    """Yield a temporary folder for intermediate tables and delete it on exit."""
    scratch = Folder.fresh(spark, "scratch")
    try:
        yield scratch
    finally:
        fs, path = _get_fs_and_path(scratch)
        fs.delete(path, True)


def checkpoint_result(df: DataFrame) -> DataFrame:
    """Return a reliable checkpoint of `df`, so its lineage no longer depends on scratch tables.

    With `spark.cleaner.referenceTracking.cleanCheckpoints`, Spark removes it once it is unused.
    """
    sc = df.sparkSession.sparkContext
    checkpoint_dir = _get_checkpoint_dir(df.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


def _get_fs_and_path(folder: Folder):
    """Return the Hadoop `FileSystem` and `Path` for a folder."""
    path = folder.spark._jvm.org.apache.hadoop.fs.Path(folder.path)
    return path.getFileSystem(folder.spark._jsc.hadoopConfiguration()), path


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pricetide-"))
    return sc.getCheckpointDir()
