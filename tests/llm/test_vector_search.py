"""Test approximate nearest-neighbour search over learned partitions against brute force."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from gammatlas.llm import routing
from gammatlas.llm.queries import nearest_embeddings
from gammatlas.llm.vector_search import PartitionIndex

SCHEMA = "vec_id bigint, embedding array<float>"


def validate_and_compute_recall(result, vectors: np.ndarray, k: int) -> float:
    """Validate the ranks and scores, then return the mean recall@k."""
    vectors, recalls = vectors.astype(np.float64), []
    for query_id, hits in result.sort_values("rank").groupby("query_id"):
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        assert (
            list(hits["rank"]) == list(range(1, k + 1))
            and hits.score.is_monotonic_decreasing
        )
        np.testing.assert_allclose(hits.score, scores[hits.vec_id], rtol=1e-12)
        recalls.append(np.isin(hits.vec_id, np.argsort(-scores)[:k]).mean())
    return np.mean(recalls)


def generate_clustered_vectors(n_rows: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 16))[rng.integers(40, size=n_rows)]
    norms = rng.uniform(0.8, 1.2, (n_rows, 1))
    points = routing.l2_normalize(centres + 0.3 * rng.normal(size=centres.shape))
    return (points * norms).astype(np.float32)


def test_partitions_are_balanced_with_low_edge_cut():
    points = routing.l2_normalize(generate_clustered_vectors(1500))
    neighbours = np.argsort(-points @ points.T, axis=1)[:, 1:9]
    partition_ids = routing.balanced_partition(points, neighbours, 10)
    assert np.bincount(partition_ids).max() <= 166
    assert np.mean(partition_ids[neighbours] != partition_ids[:, None]) < 0.1


def test_clustered_vectors_reach_high_recall_with_few_probes_and_small_tiles(spark):
    vectors = generate_clustered_vectors(4000)
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    index = PartitionIndex(vectors_df, n_parts=32, sample_rows=1500)
    hits_df = index.search(
        vectors_df.where("vec_id % 8 = 0"), 10, trial_queries=100, tile_values=640
    )
    result = hits_df.toPandas()
    assert len(result) == 5000 and result.n_probes.max() <= 6
    assert validate_and_compute_recall(result, vectors, 10) >= 0.9


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    vectors_df = spark.createDataFrame(
        [(k, [0.1, 0.7, 0.3]) for k in range(300, 0, -1)], SCHEMA
    )
    hits_df = PartitionIndex(vectors_df).search(
        vectors_df.where("vec_id IN (2, 99)"), k=3, tile_values=90
    )
    assert [row.vec_id for row in sorted(hits_df.collect())] == [1, 3, 4, 1, 2, 3]


def test_excludes_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [-np.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [0.0, 2.0]),
        (2, [0.0, 2.0]),
        (3, [-3.0, 1.0]),
        (3, [-4.0, 0.0]),
    ]
    vectors_df = spark.createDataFrame(
        [*enumerate(invalid_vectors, 10), *valid_rows, (None, [9.0, 9.0])], SCHEMA
    )
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(["part", "score", "rank", "query_id"], lit("x"))
    )
    actual = sorted(
        row[:4] for row in PartitionIndex(vectors_df).search(vectors_df).collect()
    )
    expected = {1: [(2, 0), (3, -3)], 2: [(3, 2), (1, 0)], 3: [(2, 2), (1, -3)]}
    assert actual == [
        (q, k, *hit) for q, hits in expected.items() for k, hit in enumerate(hits, 1)
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "single"])
def test_empty_or_single_vector_index_returns_no_neighbours(spark, rows):
    vectors_df = spark.createDataFrame(rows, SCHEMA)
    assert PartitionIndex(vectors_df).search(vectors_df).isEmpty()


def test_recall_on_corpus(spark, corpus):
    table = pq.read_table(f"{corpus}/embeddings.parquet").sort_by("vec_id")
    result = nearest_embeddings(spark, corpus).toPandas()
    assert set(result.query_id) == set(range(0, len(table), 20))
    assert (
        validate_and_compute_recall(
            result, np.array(table["embedding"].to_pylist()), 20
        )
        >= 0.9
    )
