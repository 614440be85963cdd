"""Tests for the learned nearest-neighbour index against brute-force search."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.builders import rows
from tests.llm.corpus import table
from tillmart.llm import queries
from tillmart.llm.neighbours import LearnedIndex
from tillmart.llm.router import balanced_partition

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(num_vectors: int, num_clusters: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((num_clusters, 16))
    return centroids[np.arange(num_vectors) % num_clusters] + 0.3 * rng.standard_normal(
        (num_vectors, 16)
    )


def cosine_similarity_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))


def compute_recall(results, vectors: np.ndarray) -> float:
    """Validate every score and rank, then return recall@5."""
    results = results.toPandas().sort_values(["query_id", "rank"])
    exact_scores = cosine_similarity_matrix(vectors)
    np.testing.assert_allclose(
        results.score,
        exact_scores[results.query_id, results.vec_id],
        rtol=0,
        atol=1e-12,
    )
    assert results["rank"].tolist() == [1, 2, 3, 4, 5] * results.query_id.nunique()
    assert results.groupby("query_id").score.is_monotonic_decreasing.all()
    return (
        exact_scores[results.query_id, results.vec_id]
        >= np.sort(exact_scores)[results.query_id, -5]
    ).mean()


def test_partitions_are_balanced_with_small_edge_cut():
    neighbours = np.argsort(-cosine_similarity_matrix(make_clustered_vectors(803, 8)))[
        :, :10
    ]
    partition_ids = balanced_partition(neighbours, 3)
    assert set(np.bincount(partition_ids)) == {100, 101}
    assert (partition_ids[neighbours] == partition_ids[:, None]).mean() > 0.9


def test_clustered_data_needs_few_probes_even_with_small_blocks(spark):
    vectors = make_clustered_vectors(3000, 60)
    vectors_df = table(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    index = LearnedIndex(vectors_df, sample_size=1500, trial_queries=200, block_rows=64)
    assert index.sizes.sum() == 3000 and index.sizes.max() < 2 * index.sizes.mean()
    assert index.probes <= len(index.sizes) / 4
    assert (
        compute_recall(index.search(vectors_df.where("vec_id % 3 = 0")), vectors) >= 0.9
    )


def test_recall_on_unclustered_embeddings(spark, data_dir):
    embeddings = pq.read_table(data_dir / "sf0.1" / "embeddings.parquet").sort_by(
        "vec_id"
    )
    result_df = queries.nearest_neighbours(spark, str(data_dir / "sf0.1"))
    assert rows(result_df.select("query_id").distinct()) == [
        (n,) for n in range(0, len(embeddings), 50)
    ]
    assert (
        compute_recall(result_df, np.array(embeddings["embedding"].to_pylist())) >= 0.9
    )


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark):
    vectors = make_clustered_vectors(600, 10)
    vectors[::3] = vectors[0]
    vectors_df = table(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    result_df = LearnedIndex(vectors_df, block_rows=50).search(
        vectors_df.where("vec_id = 6")
    )
    assert rows(result_df, "rank", "vec_id") == [
        (1, 0),
        (2, 3),
        (3, 9),
        (4, 12),
        (5, 15),
    ]


def test_duplicate_vectors_in_one_block_return_lowest_ids_excluding_self(spark):
    vectors_df = table(
        spark, VECTORS_SCHEMA, [(n, [1.0, 2.0]) for n in reversed(range(40))]
    )
    assert rows(
        LearnedIndex(vectors_df).search(vectors_df), "query_id", "rank", "vec_id"
    ) == [
        (query_id, rank, neighbour_id)
        for query_id in range(40)
        for rank, neighbour_id in enumerate(
            [n for n in range(6) if n != query_id][:5], 1
        )
    ]


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1, 0]),
        (2, [1e300, 1e300]),
        (2, [1e300, 1e300]),
        (3, [-1e-300, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, np.nan],
        [-np.inf, 1],
        [1, 2, 3],
    ]
    input_rows = [*valid_rows, (None, [1, 1]), *enumerate(invalid_vectors, 10)]
    vectors_df = table(spark, VECTORS_SCHEMA, input_rows, "part", "score", "rank")
    cos_45 = pytest.approx(0.5**0.5)
    assert rows(
        LearnedIndex(vectors_df)
        .search(vectors_df)
        .selectExpr("query_id", "rank", "vec_id", "abs(score)")
    ) == [
        (1, 1, 2, cos_45),
        (1, 2, 3, 1),
        (2, 1, 1, cos_45),
        (2, 2, 3, cos_45),
        (3, 1, 2, cos_45),
        (3, 2, 1, 1),
    ]


@pytest.mark.parametrize("vectors", [[], [(1, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, vectors):
    vectors_df = table(spark, VECTORS_SCHEMA, vectors)
    assert LearnedIndex(vectors_df).search(vectors_df).isEmpty()
