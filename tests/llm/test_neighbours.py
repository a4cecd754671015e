"""Tests for multi-index hashing against brute-force nearest-neighbour search."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import add_conflicting_columns
from tests.support.compare import assert_same_rows
from tillroll.llm import queries
from tillroll.llm.neighbours import (
    CODE_BITS,
    MultiIndex,
    SearchConfig,
    compute_binary_codes,
    learn_rotation,
    find_nearest_neighbours,
)


def table(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def compute_recall(neighbours_df, vectors, step, k) -> float:
    """Validate scores and ranks, then return recall@k with every ``step``-th vector as a query."""
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    true_neighbours = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    rows = sorted(
        neighbours_df.collect(), key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    query_ids = range(0, len(vectors), step)
    assert [row[:2] for row in rows] == [
        (q, rank + 1) for q in query_ids for rank in range(k)
    ]
    exact_scores = [scores[row.query_id, row.vec_id] for row in rows]
    np.testing.assert_allclose([row.score for row in rows], exact_scores, rtol=1e-12)
    return np.mean([row.vec_id in true_neighbours[row.query_id] for row in rows])


def test_probing_retrieves_exactly_the_codes_within_each_hamming_radius():
    vectors = np.random.default_rng(0).normal(size=(3000, 5))
    vectors[1] = -vectors[0]
    rotation = learn_rotation(vectors)
    index = MultiIndex(np.arange(3000), vectors, rotation)
    codes = compute_binary_codes(vectors, rotation)
    for code in codes[:5]:
        distances = np.bitwise_count(codes ^ code).sum(axis=1)
        retrieved = []
        for radius, row_indices in index.rings(code):
            retrieved += row_indices.tolist()
            assert sorted(retrieved) == np.flatnonzero(distances <= radius).tolist()
        assert radius == CODE_BITS


def test_learned_rotation_reduces_quantization_error():
    rng = np.random.default_rng(1)
    sample = rng.normal(size=(12, 48)).repeat(50, axis=0) + 0.3 * rng.normal(
        size=(600, 48)
    )
    untrained = learn_rotation(sample, iterations=0)
    trained = learn_rotation(sample)
    np.testing.assert_allclose(
        trained[:, :48].T @ trained[:, :48], np.eye(48), atol=1e-9
    )
    assert np.abs(sample @ trained).mean() > 1.1 * np.abs(sample @ untrained).mean()


@pytest.mark.parametrize("kind", ["clustered", "uneven lengths", "off centre", "wide"])
def test_recall_across_shards_and_blocks(spark, kind):
    rng = np.random.default_rng(2)
    noise = rng.normal(size=(3000, 32))
    vectors = {
        "clustered": 0.5 * noise + rng.normal(size=(30, 32)).repeat(100, axis=0),
        "uneven lengths": noise * rng.lognormal(size=(3000, 1)),
        "off centre": noise + 2,
        "wide": rng.normal(size=(1500, 200)),
    }[kind]
    embeddings_df = table(spark, list(enumerate(vectors.tolist())))
    config = SearchConfig(shard_size=1500, block_size=40)
    neighbours_df = find_nearest_neighbours(
        embeddings_df.filter("vec_id % 30 = 0"), embeddings_df, 10, config
    )
    assert compute_recall(neighbours_df, vectors, 30, 10) > 0.95


def test_recall_on_sample_data(spark, large_root):
    embeddings = pq.read_table(f"{large_root}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(embeddings["embedding"].to_pylist())
    assert (
        compute_recall(queries.embedding_neighbours(spark, large_root), vectors, 20, 20)
        > 0.95
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0] * 3,
    ]
    embeddings = [
        (1, [1.0, 0.0]),
        (2, [-2.0, 0.0]),
        (3, [0.0, 3.0]),
        (3, [0.0, 3.0]),
        (3, [9.0, 9.0]),
    ]
    embeddings = table(
        spark, [*embeddings, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    )
    assert_same_rows(
        find_nearest_neighbours(embeddings, embeddings, 5),
        [
            (1, 1, 3, 0),
            (1, 2, 2, -2),
            (2, 1, 3, 0),
            (2, 2, 1, -2),
            (3, 1, 1, 0),
            (3, 2, 2, 0),
        ],
    )


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark):
    embeddings_df = table(
        spark, [(vec_id, [0.1 * dim for dim in range(37)]) for vec_id in range(900)]
    )
    neighbours_df = find_nearest_neighbours(
        embeddings_df.filter("vec_id = 2"),
        embeddings_df,
        4,
        SearchConfig(shard_size=200),
    )
    assert [row.vec_id for row in sorted(neighbours_df.collect())] == [0, 1, 3, 4]


def test_empty_queries_or_candidates_return_no_rows(spark):
    embeddings_df = table(spark, [(1, [1.0]), (2, [2.0])])
    empty_df = table(spark, [])
    assert find_nearest_neighbours(embeddings_df, empty_df, 3).isEmpty()
    assert find_nearest_neighbours(empty_df, embeddings_df, 3).isEmpty()
