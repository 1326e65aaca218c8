"""Tests for commit logs, state tables, journals and shared storage folders."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pricetide.stores.folder import Folder, checkpoint_result, scratch_folder
from pricetide.stores.tables import CommitLog, Journal, StateTable, WriteId
from tests.support.tables import rows

COLUMNS = {"id": "bigint"}


@pytest.fixture
def folder(spark, output_dir) -> Folder:
    return Folder(spark, output_dir)


def test_commit_log_returns_latest_commit(folder):
    log = CommitLog(folder)
    for batch_id in range(20):
        assert log.latest().number == batch_id
        log.append(log.latest(), WriteId("stream", batch_id), 5, {})
    latest_commit = log.latest()
    assert [latest_commit.rows_written(WriteId("stream", n)) for n in (19, 20)] == [
        5,
        None,
    ]


def test_commit_log_rejects_conflicting_commit(folder):
    log = CommitLog(folder)
    base_commit = log.latest()
    log.append(base_commit, WriteId("first"), 1, {})
    with pytest.raises(FileExistsError):
        log.append(base_commit, WriteId("second"), 1, {})
    assert list(log.latest().writers) == ["first"]


def test_failed_merge_leaves_table_unchanged(spark, folder):
    table = StateTable(folder, COLUMNS, spark.range(2))
    table.merge(
        WriteId("first"), spark.range(2, 3), lambda target, source: target.union(source)
    )
    failing_df = spark.range(8).where(F.assert_true(F.col("id") < 7).isNull())

    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.merge(
            WriteId("second"), failing_df, lambda target, source: target.union(source)
        )

    assert rows(table.read()) == [(0,), (1,), (2,)]
    assert table.log.latest().rows_written(WriteId("second")) is None


def test_journal_retry_overwrites_rows_with_same_write_id(spark, folder):
    journal = Journal(folder, COLUMNS)
    assert rows(journal.read()) == []
    journal.add(WriteId("first"), spark.range(1))
    journal.add(WriteId("second"), spark.range(5, 9))
    journal.add(WriteId("second"), spark.range(5, 6))
    assert rows(journal.read()) == [(0,), (5,)]
    assert rows(journal.read(WriteId("second"))) == [(5,)]


def test_scratch_folder_uses_checkpoint_dir_and_cleanup_preserves_siblings(spark):
    sibling_df = Folder.fresh(spark, "kept").save(spark.range(1), "ids")
    with scratch_folder(spark) as scratch:
        scratch.save(spark.range(1), "ids")
        assert scratch.names()
    assert not scratch.names()
    assert rows(sibling_df) == [(0,)]
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(scratch.path).parent == Path(checkpoint_dir)


def test_checkpointed_result_is_readable_after_scratch_cleanup(spark):
    with scratch_folder(spark) as scratch:
        result_df = checkpoint_result(scratch.save(spark.range(2), "ids"))
    assert rows(result_df) == [(0,), (1,)]
