"""Tests comparing collision search and segment search with brute-force search."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.made_up import brute_force_top_k, create_embeddings_df
from tillwatch.llm import queries
from tillwatch.llm.collision_search import (
    CollisionIndex,
    approximate_neighbours,
    collision_threshold,
)
from tillwatch.llm.segment_search import (
    SegmentIndex,
    exact_top_k,
    quantize,
    segment_statistics,
)


def generate_clustered_vectors(count: int, dimensions: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(40, dimensions))[np.arange(count) % 40] + 0.2 * rng.normal(
        size=(count, dimensions)
    )


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_collision_search_recall_with_varying_vector_norms(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 24)) * rng.lognormal(0, 0.5, (1500, 1))
    embeddings = create_embeddings_df(spark, vectors)
    actual = collect_sorted_rows(
        approximate_neighbours(
            embeddings.filter("vec_id % 20 = 0"), embeddings, 10, block_size=600
        )
    )
    assert (
        len(actual) == 750
        and recall(actual, brute_force_top_k(vectors, range(0, 1500, 20), 10)) >= 0.95
    )
    assert [row[3] for row in actual] == pytest.approx(
        [vectors[query_id] @ vectors[vec_id] for query_id, _, vec_id, _ in actual]
    )


def test_recall_on_sample_embeddings(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "embeddings").orderBy("vec_id").collect()
    )
    expected = brute_force_top_k(
        np.array([row.embedding for row in rows]), range(0, len(rows), 20), 20
    )
    assert (
        recall(
            collect_sorted_rows(queries.nearest_embeddings(spark, sample_dir)), expected
        )
        >= 0.95
    )


def test_collision_search_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    embeddings = create_embeddings_df(
        spark,
        [
            [1.0, 0.0],
            [2.0, 0.0],
            [2.0, 0.0],
            [-1.0, 0.0],
            [9.0, 9.0, 9.0],
            *invalid_vectors,
        ],
    )
    embeddings = (
        embeddings.union(embeddings)
        .union(spark.sql("SELECT NULL, array(5D, 0D)"))
        .withColumn("score", lit("mine"))
    )
    actual = approximate_neighbours(
        embeddings.filter("vec_id = 0 OR vec_id > 3"), embeddings, 20
    )
    assert_rows_equal(actual, [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)])
    assert approximate_neighbours(embeddings, embeddings.limit(0), 5).count() == 0


@pytest.mark.parametrize("dimensions", [1, 7, 64])
def test_segment_search_is_exact_with_ties_and_duplicates(spark, dimensions):
    vectors = np.random.default_rng(dimensions).integers(-2, 3, (600, dimensions))
    vectors[::3] = vectors[0]
    embeddings = create_embeddings_df(spark, vectors, "BIGINT")
    assert_rows_equal(
        exact_top_k(embeddings, embeddings, 5, block_size=100),
        brute_force_top_k(vectors, range(600), 5),
    )


def test_segment_search_handles_edge_case_rows(spark):
    invalid_vectors = [None, [None, 1.0], [math.nan, 1.0]]
    embeddings = create_embeddings_df(
        spark,
        [[1.0, -0.001], [0.0, 0.0], [0.5, 0.5], [1e30, 0.0], [], *invalid_vectors],
    )
    quantized = quantize(embeddings.union(embeddings).withColumn("rank", lit(0)), 256)
    actual = exact_top_k(quantized.filter("vec_id = 0 OR vec_id > 3"), quantized, 5)
    assert_rows_equal(
        actual, [(0, 1, 3, 2**63 - 1), (0, 2, 2, 256 * 128 - 128), (0, 3, 1, 0)]
    )
    assert exact_top_k(quantized.limit(0), quantized.limit(0), 5).count() == 0


def test_finer_segments_give_tighter_bounds():
    vectors = generate_clustered_vectors(100, 64)
    coarse, fine = (
        statistics @ statistics.T
        for statistics in (segment_statistics(vectors, size) for size in (16, 4))
    )
    assert (coarse >= fine - 1e-9).all() and (fine >= vectors @ vectors.T - 1e-9).all()


class CountingMatrix(np.ndarray):
    """Array that counts the rows a search fetches for scoring."""

    fetched = 0

    def take(self, indices, axis):
        self.fetched += len(indices)
        return np.asarray(self)[indices]


@pytest.mark.parametrize(
    "index_of",
    [
        lambda vectors: CollisionIndex(
            vectors, 96, collision_threshold(96, 0.03), seed=0
        ),
        lambda vectors: SegmentIndex(np.floor(256 * vectors).astype(int)),
    ],
)
def test_index_prunes_most_clustered_vectors_before_exact_scoring(index_of):
    vectors = generate_clustered_vectors(4000, 64)
    index = index_of(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    query, index.vectors = index.vectors[0], index.vectors.view(CountingMatrix)
    row_indices, _ = index.search(query, 5)
    assert (
        len(row_indices) >= 5
        and (row_indices % 40 == 0).all()
        and index.vectors.fetched < 400
    )
