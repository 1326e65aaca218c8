"""Parquet tables that can be updated safely without a table format.

Data is only ever written to new folders. A small numbered commit file, created last, lists the
table's folders and the runs they include. As a result, readers never see a partial write, a
failed write leaves the table unchanged, and a resubmitted run is detected.
"""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pricetide.schemas import conform_to_schema, to_ddl, empty_dataframe
from pricetide.stores.folder import Folder, scratch_folder

logger = logging.getLogger(__name__)

# Takes the stored rows and the changes and returns the merged rows. An optional boolean column
# `written` flags the rows that count as written; without it, all rows count.
MergeRule = Callable[[DataFrame, DataFrame], DataFrame]

# Dates as YYYY-MM-DD strings, or None if unknown or unrestricted.
Days = Sequence[str] | None


class WriteId(NamedTuple):
    """The idempotency key of a write: a run, or a stream and its micro-batch ID."""

    writer: str
    batch: int = 0

    def of_step(self, step: str) -> "WriteId":
        """Return a per-step ID, for runs that write to the same table in several steps."""
        return WriteId(f"{self.writer} {step}", self.batch)


@dataclass(frozen=True)
class Commit:
    """One version of a table.

    Attributes:
        number: The version number, starting at 1.
        parts: The data folder of each partition (a day or a run).
        writers: Each writer's last batch ID and row count.
        changed: The partitions that differ from the previous version.
    """

    number: int = 0
    parts: dict[str, str] = field(default_factory=dict)
    writers: dict[str, dict[str, int]] = field(default_factory=dict)
    changed: list[str] = field(default_factory=list)

    def rows_written(self, write_id: WriteId) -> int | None:
        """Return the writer's latest row count, or None if `write_id` is not yet committed."""
        last_write = self.writers.get(write_id.writer)
        return (
            last_write["rows"]
            if last_write and last_write["batch"] >= write_id.batch
            else None
        )


class CommitLog:
    """The commit files of one table, numbered from 1 without gaps."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def latest(self) -> Commit:
        """Return the latest commit, using exponential search to avoid listing a long log."""
        version, step = 0, 1
        while self._folder.has(self._name(version + step)):
            version, step = version + step, step * 2
        while step := step // 2:
            if self._folder.has(self._name(version + step)):
                version += step
        if not version:
            return Commit()
        return Commit(**json.loads(self._folder.read_text(self._name(version))))

    def append(
        self,
        base: Commit,
        write_id: WriteId,
        row_count: int,
        partitions: Mapping[str, str],
    ) -> None:
        """Commit on top of `base`. Raise FileExistsError if another writer committed first."""
        writers = base.writers | {
            write_id.writer: {"batch": write_id.batch, "rows": row_count}
        }
        changed = sorted(
            {partition for partition, _ in base.parts.items() ^ partitions.items()}
        )
        commit = Commit(base.number + 1, dict(partitions), writers, changed)
        self._folder.create_text(
            self._name(commit.number), json.dumps(asdict(commit), indent=1)
        )

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"


class _CommittedTable:
    """Data folders, optionally partitioned by the `day` column, and their commit log."""

    def __init__(
        self, folder: Folder, columns: Mapping[str, str], day: str | None = None
    ):
        self.folder = folder
        self.columns = columns
        self.day = day
        self.log = CommitLog(folder / "commits")
        self._data = folder / "data"

    def unused_folders(self) -> list[str]:
        """Return the data folders that the latest commit does not reference.

        They are safe to delete only when no job is writing or still reading an older version.
        """
        used = set(self.log.latest().parts.values())
        used_write_dirs = {path.partition("/")[0] for path in used}
        unused = set(self._data.names()) - used_write_dirs
        for write_dir in used_write_dirs - used:
            unused |= set(self._days_of(write_dir).values()) - used
        return [(self._data / path).path for path in sorted(unused)]

    def _days_of(self, write_dir: str) -> dict[str, str]:
        """Map each day in `write_dir` to its partition path."""
        prefix = f"{self.day}="
        entries = (
            name for name in (self._data / write_dir).names() if name.startswith(prefix)
        )
        return {entry.removeprefix(prefix): f"{write_dir}/{entry}" for entry in entries}

    def _read(self, paths: Sequence[str]) -> DataFrame:
        spark = self.folder.spark
        if not paths:
            return empty_dataframe(spark, self.columns)
        reader = spark.read.schema(to_ddl(self.columns)).option(
            "basePath", self._data.path
        )
        return reader.parquet(*((self._data / path).path for path in paths)).select(
            *self.columns
        )

    def _write(self, df: DataFrame) -> tuple[str, int]:
        """Write to a new folder. Return its name and the number of rows that count as written."""
        write_dir = f"write={uuid4().hex}"
        count_expr = F.count_if("written") if "written" in df.columns else F.count("*")
        if self.day:
            df = df.hint("rebalance", self.day)
        observation = Observation()
        writer = (
            df.observe(observation, count_expr.alias("rows"))
            .select(*self.columns)
            .write
        )
        writer.parquet((self._data / write_dir).path, partitionBy=self.day)
        return write_dir, observation.get["rows"]

    def _commit(
        self,
        base: Commit,
        write_id: WriteId,
        row_count: int,
        partitions: Mapping[str, str],
    ) -> int:
        self.log.append(base, write_id, row_count, partitions)
        logger.info(
            "%s: %s wrote %d rows", self.folder.path, write_id.writer, row_count
        )
        return row_count


class Journal(_CommittedTable):
    """A table to which every run appends its own rows, such as staging or quarantine."""

    def add(self, write_id: WriteId, df: DataFrame) -> int:
        """Add a run's rows, replacing any from an earlier attempt. Return the row count."""
        base = self.log.latest()
        write_dir, row_count = self._write(df)
        return self._commit(
            base, write_id, row_count, base.parts | {self._part(write_id): write_dir}
        )

    def append(self, df: DataFrame) -> int:
        """Append rows that are not tied to a run. Skip the commit if there are none."""
        base = self.log.latest()
        write_dir, row_count = self._write(df)
        if row_count:
            self._commit(
                base, WriteId("append"), row_count, base.parts | {write_dir: write_dir}
            )
        return row_count

    def read(self, write_id: WriteId | None = None) -> DataFrame:
        """Return all rows, or only those written under `write_id`."""
        partitions = self.log.latest().parts
        return self._read(
            [partitions[self._part(write_id)]]
            if write_id
            else list(partitions.values())
        )

    @staticmethod
    def _part(write_id: WriteId) -> str:
        return f"{write_id.writer}/{write_id.batch}"


class StateTable(_CommittedTable):
    """A keyed table into which every run is merged exactly once, such as the price store.

    Its initial state is `opening`, which the first commit copies. With a `day` column it is
    partitioned by day, and later commits rewrite only the affected partitions.
    """

    def __init__(
        self,
        folder: Folder,
        columns: Mapping[str, str],
        opening: DataFrame | None = None,
        day: str | None = None,
    ):
        super().__init__(folder, columns, day)
        self._opening = (
            self._read([]) if opening is None else conform_to_schema(opening, columns)
        )

    def read(self, days: Days = None) -> DataFrame:
        """Return the current rows, optionally filtered to the given days."""
        return self._rows(self.log.latest(), days)

    def merge(
        self,
        write_id: WriteId,
        changes: DataFrame,
        merge_fn: MergeRule,
        days: Days = None,
    ) -> int:
        """Merge the changes unless `write_id` is already committed. Return its row count.

        Pass the affected `days`, if known, to avoid an extra scan of the changes.
        """
        base = self.log.latest()
        if (row_count := base.rows_written(write_id)) is not None:
            logger.info("%s: %s is already merged", self.folder.path, write_id.writer)
            return row_count
        return self._merge(base, write_id, changes, merge_fn, days)

    def upsert(self, changes: DataFrame, merge_fn: MergeRule, days: Days = None) -> int:
        """Merge the changes unconditionally. `merge_fn` must be idempotent."""
        return self._merge(
            self.log.latest(), WriteId("upsert"), changes, merge_fn, days
        )

    def rebuild(
        self,
        write_id: WriteId,
        days: Sequence[str],
        changes: DataFrame,
        merge_fn: MergeRule,
    ) -> None:
        """Recompute the given days from their initial state and full change history."""
        base = self.log.latest()
        if base.rows_written(write_id) is None:
            day_filter = days if base.number else None
            self._replace(
                base,
                write_id,
                merge_fn(self._rows(Commit(), day_filter), changes),
                day_filter,
            )

    def last_touched_days(self) -> list[str]:
        """Return the days that the latest commit rewrote."""
        return self.log.latest().changed

    def _merge(
        self,
        base: Commit,
        write_id: WriteId,
        changes: DataFrame,
        merge_fn: MergeRule,
        days: Days,
    ) -> int:
        if not (self.day and base.number):
            return self._replace(
                base, write_id, merge_fn(self._rows(base, None), changes), None
            )
        with scratch_folder(self.folder.spark) as scratch:
            if days is None:
                changes = scratch.save(changes, "changes")
                days = collect_distinct_days(changes, self.day)
            return self._replace(
                base, write_id, merge_fn(self._rows(base, days), changes), days
            )

    def _rows(self, commit: Commit, days: Days) -> DataFrame:
        if not commit.number:
            initial_state = self._opening
            return (
                initial_state
                if days is None
                else initial_state.where(F.col(self.day).isin(*days))
            )
        partition_keys = commit.parts if days is None else days
        return self._read(
            [commit.parts[key] for key in partition_keys if key in commit.parts]
        )

    def _replace(
        self, base: Commit, write_id: WriteId, df: DataFrame, days: Days
    ) -> int:
        write_dir, row_count = self._write(df)
        if not self.day:
            return self._commit(base, write_id, row_count, {"all": write_dir})
        unchanged_days = set() if days is None else base.parts.keys() - set(days)
        partitions = {day: base.parts[day] for day in unchanged_days} | self._days_of(
            write_dir
        )
        return self._commit(base, write_id, row_count, dict(sorted(partitions.items())))


def collect_distinct_days(df: DataFrame, day: str) -> list[str]:
    """Collect a column's distinct dates as YYYY-MM-DD. Low cardinality keeps the result small."""
    days = df.select(day).distinct().select(F.col(day).cast("string"))
    return sorted(date_str for (date_str,) in days.collect())
