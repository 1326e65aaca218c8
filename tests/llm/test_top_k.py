"""Test top-k search against brute-force scoring of all pairs."""

import math
from operator import mul
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from pricetide.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from pricetide.llm.top_k import (
    PivotTable,
    compute_block_size,
    exact_top_k,
    pivot_distances,
    quantise,
)
from tests.support.tables import assert_same_rows, rows

VECTOR_SCHEMA = {"vec_id": pa.int64(), "vector": pa.list_(pa.int64())}


@pytest.mark.parametrize("tasks", [2, 16])
def test_handles_ties_duplicates_and_mixed_dimensions_across_blocks(
    table, spark_conf, tasks
):
    rng = Random(0)
    vectors = [
        [rng.randint(-3, 3) for _ in range(rng.randint(2, 4))] for _ in range(200)
    ]
    vectors += [[1, 2, 3]] * 100 + [[2**30], [], [0, 0], [2**29 + 1, 1], [2**29 + 1, 2]]
    vectors = dict(zip(rng.sample(range(-400, 400), len(vectors)), vectors))
    queries = dict([*vectors.items()][::6] + [*vectors.items()][-4:])
    invalid_rows = [(None, [9]), (500, None), (501, [9, None])]
    expected = []
    for query_id, query in queries.items():
        scores = {
            n: sum(map(mul, query, vector))
            for n, vector in vectors.items()
            if n != query_id
        }
        top_ids = sorted(scores, key=lambda n: (-scores[n], n))[:5]
        expected += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)
        ]

    input_dfs = (
        table([*vectors_by_id.items()] * 2 + invalid_rows, VECTOR_SCHEMA)
        for vectors_by_id in (vectors, queries)
    )

    with spark_conf("spark.sql.shuffle.partitions", tasks):
        assert_same_rows(
            exact_top_k(*input_dfs, k=5, pivots=6, block_rows=40), expected
        )


def test_supports_large_components_and_clamps_scores_to_int64(table):
    rng = Random(1)
    int64_min = -(2**63)
    int64_max = 2**63 - 1
    values = [0, 1, -1, 7, 2**31, -(2**40), 2**53 + 1, 2**53 + 2, int64_min, int64_max]
    vectors = dict(enumerate([rng.choices(values, k=3) for _ in range(60)]))

    def compute_score(query_id: int, candidate_id: int) -> int:
        return min(
            max(sum(map(mul, vectors[query_id], vectors[candidate_id])), int64_min),
            int64_max,
        )

    vectors_df = table(vectors.items(), VECTOR_SCHEMA)
    for k in (3, 55):
        expected = []
        for query_id in vectors:
            top_matches = sorted(
                (-compute_score(query_id, n), n) for n in vectors if n != query_id
            )[:k]
            expected += [
                (query_id, rank, n, -neg_score)
                for rank, (neg_score, n) in enumerate(top_matches, 1)
            ]
        assert (
            sorted(map(tuple, exact_top_k(vectors_df, vectors_df, k).collect()))
            == expected
        )


def test_block_size_scales_with_search_size_up_to_memory_limit():
    sizes = [
        compute_block_size(n * n // 100, 400, 128) for n in (10**6, 10**7, 10**8, 10**9)
    ]
    assert sizes == [5000, 50_000, 65_536, 65_536]


def test_handles_fewer_than_k_vectors_and_empty_input(table):
    pair_df = table([(1, [2]), (2, [3])], VECTOR_SCHEMA)
    empty_df = table([], VECTOR_SCHEMA)
    result_df = exact_top_k(pair_df, pair_df.limit(1), skip_own_id=False)
    assert rows(result_df) == [(1, 1, 2, 6), (1, 2, 1, 4)]
    assert (
        rows(exact_top_k(empty_df, pair_df))
        == rows(exact_top_k(pair_df, empty_df))
        == []
    )


def test_pivots_prune_most_candidates_for_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = np.tile(rng.integers(-900, 900, (20, 16)), (100, 1))
    vectors += rng.integers(-20, 20, vectors.shape)
    distances = pivot_distances(vectors, vectors[:20])

    ids, _, scored_count = PivotTable(np.arange(2000), vectors, distances).search(
        vectors[777], distances[777], k=10
    )

    assert (
        ids.tolist()
        == np.argsort(-(vectors @ vectors[777]), kind="stable")[:10].tolist()
    )
    assert scored_count <= 200


def test_quantise_scales_valid_vectors_and_nulls_invalid_ones(table):
    embeddings = [[0.5, -0.0001], [], None, [None], [math.nan], [1.0, -math.inf]]
    embeddings_df = table(
        enumerate(embeddings), VECTOR_SCHEMA | {"vector": pa.list_(pa.float32())}
    )
    actual = rows(embeddings_df.select("vec_id", quantise("vector", 1024)))
    assert [vector for _, vector in actual] == [(512, -1), (), None, None, None, None]


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(NEAREST_VECTORS_SQL).to_arrow_table()
    result_df = nearest_vectors(spark, sample_dir)
    assert result_df.columns == expected.column_names and expected.num_rows
    assert_same_rows(result_df, rows(expected))
