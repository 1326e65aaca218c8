"""Statistics that Spark lacks or can only compute by holding an entire group in memory."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from pricetide.session import pickle_modules_by_value

pickle_modules_by_value(sys.modules[__name__])

# Approximate relative width of a log-scale histogram bucket.
_BUCKET_WIDTH = 0.01

# Offset applied to each centroid when a cluster is split, as a fraction of the cluster's width.
_SPLIT_OFFSET = 1e-4

_PAIR_STATS_SCHEMA = {
    "shared": "bigint",
    "a_lower": "bigint",
    "b_lower": "bigint",
    "log_ratio": "double",
}


def compute_exact_medians(
    df: DataFrame, key: str, value: Column, output_col: str
) -> DataFrame:
    """Compute the exact median of a non-negative decimal value per key, for groups of any size.

    A fine-grained histogram first identifies the buckets that contain the middle ranks, so only
    the distinct values in those buckets need to be sorted.
    """
    bucket = F.floor(F.log1p("value") / _BUCKET_WIDTH)
    values = df.select(key, value.alias("value")).withColumn("bucket", bucket)
    count = F.col("count")
    key_window = Window.partitionBy(key)
    contains_median = F.expr("total between 2 * below and 2 * (below + count)")
    median_buckets = (
        values.groupBy(key, "bucket")
        .count()
        .withColumn("total", F.sum(count).over(key_window))
        .withColumn("below", F.sum(count).over(key_window.orderBy("bucket")) - count)
        .where(contains_median)
        .drop("count")
    )
    bucket_window = Window.partitionBy(key, "bucket").orderBy("value")
    return (
        values.groupBy(key, "bucket", "value")
        .count()
        .join(median_buckets, [key, "bucket"])
        .withColumn("below", F.col("below") + F.sum(count).over(bucket_window) - count)
        .where(contains_median)
        .groupBy(key)
        .agg(((F.min("value") + F.max("value")) / 2).alias(output_col))
    )


def compare_members_pairwise(
    df: DataFrame, group_cols: Sequence[str], member_col: str, value_col: str
) -> DataFrame:
    """Compare the positive integer values of each member pair `a` < `b` across their shared groups.

    Returns the number of `shared` groups, how often each member is lower (`a_lower`, `b_lower`),
    and `log_ratio`, the sum of ln(a's value / b's value). Assumes one row per member and group, and
    far fewer members than groups. Pairs are never exploded per group: each Arrow batch of groups
    is aggregated as a matrix, and only those partial aggregates are shuffled.
    """
    entry = F.struct(F.col(member_col).alias("member"), F.col(value_col).alias("value"))
    groups = df.groupBy(*group_cols).agg(F.collect_list(entry).alias("entries"))
    schema = ", ".join(
        ["a bigint", "b bigint", *map(" ".join, _PAIR_STATS_SCHEMA.items())]
    )
    partial_stats = (
        groups.where(F.size("entries") > 1)
        .select("entries")
        .mapInArrow(_compute_pair_stats, schema)
    )
    return partial_stats.groupBy("a", "b").agg(
        *(F.sum(name).alias(name) for name in _PAIR_STATS_SCHEMA)
    )


def k_means(
    points: DataFrame, feature_cols: Sequence[str], k: int, output_col: str
) -> DataFrame:
    """Assign each point a cluster ID, using at most `k` clusters or one per distinct point if fewer.

    Starting from one cluster, repeatedly splits the one with the largest sum of squared deviations
    along an axis, and runs Lloyd's algorithm to convergence. Unlike MLlib's k-means, the result has
    no empty clusters and is independent of partitioning. `points` is scanned once per iteration,
    so it should be materialized.
    """
    centroids = [(0.0,) * len(feature_cols)]
    visited = []
    while centroids and centroids not in visited:
        visited.append(centroids)
        assigned = points.withColumn(
            output_col, _nearest_centroid(centroids, feature_cols)
        )
        clusters = (
            assigned.groupBy(output_col)
            .agg(*map(_axis_stats, feature_cols))
            .drop(output_col)
            .collect()
        )
        centroids = _update_centroids(sorted(clusters), split=len(clusters) < k)
    return assigned


def _nearest_centroid(
    centroids: Sequence[tuple[float, ...]], feature_cols: Sequence[str]
) -> Column:
    candidates = []
    for cluster_id, centroid in enumerate(centroids):
        distance = " + ".join(
            f"pow({axis} - ({coord!r}D), 2)"
            for axis, coord in zip(feature_cols, centroid)
        )
        candidates.append(f"struct({distance} as distance, {cluster_id} as number)")
    return F.expr(f"array_min(array({', '.join(candidates)})).number")


def _axis_stats(axis: str) -> Column:
    """Aggregate cluster statistics for one axis. Decimal sums make them independent of row order."""
    mean, mean_square = (
        f"double(avg(cast({x} as decimal(30,12))))" for x in (axis, f"{axis} * {axis}")
    )
    scatter = f"count(*) * ({mean_square} - pow({mean}, 2))"
    width = f"max({axis}) - min({axis})"
    return F.expr(
        f"struct({mean} as mean, {scatter} as scatter, {width} as width)"
    ).alias(axis)


def _update_centroids(clusters: Sequence[Row], split: bool) -> list[tuple[float, ...]]:
    centroids = [[axis.mean for axis in cluster] for cluster in clusters]
    split_candidates = [
        (axis.scatter, cluster_index, axis_index, axis.width * _SPLIT_OFFSET)
        for cluster_index, cluster in enumerate(clusters)
        for axis_index, axis in enumerate(cluster)
        if axis.width
    ]
    if split and split_candidates:
        _, cluster_index, axis_index, offset = max(split_candidates)
        centroids.append(list(centroids[cluster_index]))
        centroids[cluster_index][axis_index] -= offset
        centroids[-1][axis_index] += offset
    return sorted(map(tuple, centroids))


def _compute_pair_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = batch["entries"]
        entry_members, entry_values = (
            column.to_numpy() for column in entries.flatten().flatten()
        )
        members, column_indices = np.unique(entry_members, return_inverse=True)
        matrix = np.zeros((len(entries), len(members)), np.int64)
        matrix[entries.value_parent_indices().to_numpy(), column_indices] = entry_values
        for index, a in enumerate(members[:-1]):
            rows = matrix[matrix[:, index] > 0]
            a_values = rows[:, [index]]
            b_values = rows[:, index + 1 :]
            is_shared = b_values > 0
            log_ratio = np.log(a_values / np.where(is_shared, b_values, a_values))
            stats = (
                is_shared,
                a_values < b_values,
                is_shared & (b_values < a_values),
                log_ratio,
            )
            columns = [np.full(b_values.shape[1], a), members[index + 1 :]]
            columns += [values.sum(axis=0) for values in stats]
            yield pa.record_batch(columns, ["a", "b", *_PAIR_STATS_SCHEMA]).filter(
                is_shared.any(axis=0)
            )
