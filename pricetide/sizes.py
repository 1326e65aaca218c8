"""Estimate DataFrame sizes from plan statistics to guide broadcasts and parallelism."""

import re

from pyspark.sql import DataFrame, SparkSession

_BYTES_PER_CPU_BOUND_TASK = 4 << 20
_BYTE_UNITS = ("", "k", "m", "g", "t", "p")


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's total input size. Streams and inputs of unknown size count as huge.

    PySpark has no public API for plan statistics, so this uses the underlying JVM DataFrame.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def is_small(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Return whether the DataFrame's inputs fit in `max_bytes` (default: the broadcast threshold).

    Spark estimates a join's size as the product of its inputs, so it would shuffle a large table
    rather than broadcast the join of two tiny ones. Without row fan-out, the sum is a better bound.
    """
    return estimate_input_bytes(df) <= (
        get_broadcast_threshold(df.sparkSession) if max_bytes is None else max_bytes
    )


def cpu_bound_task_count(df: DataFrame) -> int:
    """Return the number of tasks to use for CPU-bound work such as parsing."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = min(
        estimate_input_bytes(df) // _BYTES_PER_CPU_BOUND_TASK, shuffle_partitions
    )
    return max(num_tasks, spark.sparkContext.defaultParallelism)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if auto-broadcast is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) << 10 * _BYTE_UNITS.index(unit)
