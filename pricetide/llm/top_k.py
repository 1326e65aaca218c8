"""Exact top-k inner product search using a pivot table (Micó, Oncina and Vidal, "LAESA", 1994).

Each vector's distances to the pivots are precomputed. By the triangle inequality, the largest
difference between a query's and a candidate's pivot distances is a lower bound on the distance
between them, which gives an upper bound on their inner product. Candidates are scored in descending
order of that bound, stopping once no remaining candidate can enter the top k.
"""

import math
import sys
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.llm.frames import deduplicate_by_id
from pricetide.session import pickle_modules_by_value
from pricetide.stores.folder import checkpoint_result

pickle_modules_by_value(sys.modules[__name__])

_SCORE_LIMITS = np.iinfo(np.int64)

# Relative tolerance for the floating-point bounds, well above their rounding error.
_BOUND_TOLERANCE = 1e-10

_MAX_BLOCK_BYTES = 64 << 20

_INDEX_SCHEMA = "vec_id long, vector array<long>, distances array<double>"
_HIT_COLUMNS = ("query_id", "vec_id", "score")


def quantise(vector: Column | str, scale: int) -> Column:
    """Quantise each component to floor(scale * x). Return null if any is null or non-finite."""
    values = F.transform(vector, lambda x: x.cast("double"))
    is_finite = F.forall(values, lambda x: F.abs(x) < float("inf"))
    return F.when(is_finite, F.transform(values, lambda x: F.floor(x * scale)))


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    *,
    pivots: int = 32,
    pivot_sample_size: int = 4096,
    block_rows: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "vector",
) -> DataFrame:
    """Return the top `k` vectors by inner product for each query, or all if there are fewer.

    Vectors are integer arrays (see `quantise`), and shorter ones are zero-padded. Ties are broken
    by lowest id. Rows with a null id, vector or component are dropped. Duplicate ids keep the
    greatest vector. Scores that overflow are clamped to the int64 range.
    Other columns are ignored, and the result is empty if either input is empty.

    Args:
        skip_own_id: Whether to exclude the vector with the same id as the query.
        pivots: Number of pivots, chosen by farthest-first traversal of `pivot_sample_size`
            vectors. Pivot selection affects only performance.
        block_rows: Approximate minimum number of queries, and of vectors, that a task compares.
            See `compute_block_size` for larger searches.

    Returns:
        `query_id`, one-based `rank`, `vec_id` and `score`.
    """
    if min(k, pivots, pivot_sample_size, block_rows) < 1:
        raise ValueError("k, the pivots, their sample and the blocks must not be empty")
    vectors, queries = (
        _select_valid_vectors(df, id_col, vector_col) for df in (vectors, queries)
    )
    spark = vectors.sparkSession
    n_vectors = vectors.count()
    id_hash = F.xxhash64("vec_id")
    sample = vectors.where(id_hash % max(n_vectors // pivot_sample_size, 1) == 0)
    sample = _to_padded_matrix(
        sample.orderBy(id_hash).limit(pivot_sample_size).toArrow()["vector"]
    )
    add_distances = partial(
        _add_pivot_distances, pivots=_select_farthest_pivots(sample, pivots)
    )
    vectors, queries = (
        checkpoint_result(df.mapInArrow(add_distances, _INDEX_SCHEMA))
        for df in (vectors, queries)
    )
    n_queries, n_partitions = queries.count(), int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    block_size = max(
        compute_block_size(
            n_vectors * n_queries, n_partitions, sample.shape[1] + pivots
        ),
        block_rows,
    )
    n_vector_blocks, n_query_blocks = (
        max(math.ceil(count / block_size), 1) for count in (n_vectors, n_queries)
    )
    # Tiles are compute-heavy relative to their size, so Spark must not coalesce their partitions.
    n_partitions = min(n_vector_blocks * n_query_blocks, n_partitions)

    def group_by_tile(
        df: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
    ):
        bucketed = df.withColumn(block_col, F.pmod(F.hash("vec_id"), F.lit(n_blocks)))
        replicated = bucketed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        return replicated.repartition(n_partitions, "x", "y").groupBy("x", "y")

    def search(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        return _search_tile(query_block, vector_block, k, skip_own_id)

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        group_by_tile(queries, "y", n_query_blocks, "x", n_vector_blocks)
        .cogroup(group_by_tile(vectors, "x", n_vector_blocks, "y", n_query_blocks))
        .applyInArrow(search, ", ".join(f"{name} long" for name in _HIT_COLUMNS))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )


def compute_block_size(n_pairs: int, n_tasks: int, values_per_row: int) -> int:
    """Return the maximum rows per block that fit in task memory and still give every task a tile.

    Every vector is replicated once per query block, so larger blocks mean a smaller shuffle.
    """
    return min(math.isqrt(n_pairs // n_tasks), _MAX_BLOCK_BYTES // (8 * values_per_row))


class PivotTable:
    """Search index over a block of vectors and their precomputed `distances` to the pivots."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self._distances = np.ascontiguousarray(distances.T)
        self._squares = _squared_norms(vectors)

    def search(
        self,
        query: np.ndarray,
        distances: np.ndarray,
        k: int,
        excluded_id: int | None = None,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and scores of the top `k` vectors, and the number of vectors scored."""
        distance_diffs = (
            np.abs(column - query_distance)
            for column, query_distance in zip(self._distances, distances)
        )
        min_distances = reduce(np.maximum, distance_diffs)
        query_sq_norm = _squared_norms(query[None])[0]
        sq_norm_sums = self._squares + query_sq_norm
        tolerance = _BOUND_TOLERANCE * (sq_norm_sums + distances.max() ** 2)
        upper_bounds = np.maximum(
            (sq_norm_sums - min_distances**2) / 2 + tolerance, _SCORE_LIMITS.min
        )
        # Overflow check: no inner product exceeds half the sum of the squared norms.
        score_fn = (
            np.matmul if sq_norm_sums.max() < _SCORE_LIMITS.max else _saturated_products
        )
        order = np.argsort(-upper_bounds)
        order = order[self._ids[order] != excluded_id]
        ids = scores = np.empty(0, np.int64)
        n_scored = 0
        while n_scored < len(order) and (
            len(scores) < k or upper_bounds[order[n_scored]] >= scores[-1]
        ):
            batch_idx = order[n_scored : 2 * n_scored + k]
            ids = np.concatenate([ids, self._ids[batch_idx]])
            scores = np.concatenate([scores, score_fn(self._vectors[batch_idx], query)])
            candidate_idx = np.flatnonzero(scores >= np.sort(scores)[-k:][0])
            top_idx = candidate_idx[
                np.lexsort((ids[candidate_idx], ~scores[candidate_idx]))[:k]
            ]
            ids = ids[top_idx]
            scores = scores[top_idx]
            n_scored = n_scored + len(batch_idx)
        return ids, scores, n_scored


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return all vector-to-pivot distances. Subtracting first keeps small distances precise."""
    n_dims = max(vectors.shape[1], pivots.shape[1])
    vectors, pivots = (
        np.pad(matrix.astype(float), [(0, 0), (0, n_dims - matrix.shape[1])])
        for matrix in (vectors, pivots)
    )
    return np.sqrt(
        np.column_stack([_squared_norms(vectors - pivot) for pivot in pivots])
    )


def _saturated_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute inner products with arbitrary-precision integers and clamp them to int64."""
    exact_products = vectors.astype(object) @ query.astype(object)
    return exact_products.clip(_SCORE_LIMITS.min, _SCORE_LIMITS.max).astype(np.int64)


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = df.select(
        F.col(id_col).cast("bigint").alias("vec_id"),
        F.col(vector_col).cast("array<bigint>").alias("vector"),
    )
    return deduplicate_by_id(
        df.where(F.forall("vector", lambda x: x.isNotNull())), "vec_id"
    )


def _select_farthest_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots from the sample by farthest-first traversal, with the origin as the first."""
    pivots = [np.zeros(sample.shape[1], np.int64)]
    min_distances = np.full(len(sample), np.inf)
    for _ in range(min(n_pivots - 1, len(sample))):
        min_distances = np.minimum(
            min_distances, pivot_distances(sample, pivots[-1][None])[:, 0]
        )
        pivots.append(sample[min_distances.argmax()])
    return np.array(pivots)


def _add_pivot_distances(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distances = pivot_distances(_to_padded_matrix(batch["vector"]), pivots)
        yield batch.append_column(
            "distances", pa.array(list(distances), pa.list_(pa.float64()))
        )


def _search_tile(
    queries: pa.Table, vectors: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    hits = [np.empty((len(_HIT_COLUMNS), 0), np.int64)]
    if queries.num_rows and vectors.num_rows:
        combined = _to_padded_matrix(
            pa.chunked_array(queries["vector"].chunks + vectors["vector"].chunks)
        )
        query_matrix, vector_matrix = np.split(combined, [queries.num_rows])
        pivot_table = PivotTable(
            vectors["vec_id"].to_numpy(),
            vector_matrix,
            _to_padded_matrix(vectors["distances"]),
        )
        query_ids = queries["vec_id"].to_numpy()
        distances = _to_padded_matrix(queries["distances"])
        for query_id, query, query_distances in zip(query_ids, query_matrix, distances):
            ids, scores, _ = pivot_table.search(
                query, query_distances, k, query_id if skip_own_id else None
            )
            hits.append(np.stack([np.full(len(ids), query_id), ids, scores]))
    return pa.table(dict(zip(_HIT_COLUMNS, np.concatenate(hits, axis=1))))


def _to_padded_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a list array to a zero-padded matrix with one row per list."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors, dtype=float)
