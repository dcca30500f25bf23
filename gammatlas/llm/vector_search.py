"""Approximate maximum inner product search (MIPS) using learned partitions."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from gammatlas.functions.numeric import double_array, is_finite
from gammatlas.llm import routing
from gammatlas.llm.batches import cache_per_worker
from gammatlas.operators.groups import (
    Arrays,
    concatenate,
    map_batches,
    map_groups,
    repartition_by_keys,
    to_arrays,
)
from gammatlas.sources.workspace import materialize, materialize_with_metrics, release

# Approximate number of vector components on each side (queries and indexed rows) of a tile.
TILE_VALUES = 1 << 20

_GRAPH_DEGREE = 12
_BLOCK_SCORES = 1 << 20
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"


class PartitionIndex:
    """Vector index that assigns each row to one of `n_parts` partitions with a learned router.

    `vectors` must have a bigint `vec_id` and an array `embedding`; other columns are ignored. The
    router is trained on a hash-based sample of at most `sample_rows` rows. Indexed rows and queries
    are dropped if the id is null, or if the vector is null, is zero, differs from the most common
    dimension, or has a null or non-finite component. Rows are deduplicated by id, keeping the
    lexicographically greatest vector.
    """

    def __init__(
        self,
        vectors: DataFrame,
        n_parts: int = 64,
        sample_rows: int = 16_384,
        seed: int = 0,
    ):
        self._spark = vectors.sparkSession
        self._seed = seed
        length_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(size("embedding").alias("length"))
            .count()
        )
        most_common = length_counts.orderBy(desc("count"), "length").first()
        self._dimension = most_common["length"] if most_common else 0
        if not self._dimension:
            return

        rows, sample = self._stored_and_sampled(vectors, sample_rows)
        points = routing.l2_normalize(sample["embedding"])
        self._n_parts = min(n_parts, math.ceil(len(points) / _GRAPH_DEGREE))
        neighbours = self._neighbour_graph(points)
        parts = routing.balanced_partition(points, neighbours, self._n_parts)
        self._weights = routing.train_router(
            points, parts[neighbours], self._n_parts, seed
        )
        get_weights = cache_per_worker(self._spark, list, self._weights)

        def assign_partitions(batch: Arrays) -> Arrays:
            return {
                **batch,
                "part": routing.score_partitions(
                    get_weights(), batch["embedding"]
                ).argmax(1),
            }

        self._rows = materialize(
            map_batches(rows, assign_partitions, f"{rows.schema.toDDL()}, part int")
        )
        self._sizes = self._per_part(self._rows)
        release(rows)

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        recall: float = 0.96,
        trial_queries: int = 256,
        tile_values: int = TILE_VALUES,
    ) -> DataFrame:
        """Return each query's approximate top `k`: `query_id`, 1-based `rank`, `vec_id`, `score`.

        The score is the double-precision inner product, with ties broken by the smaller id. A query
        never matches its own id, and returns `k` rows whenever the index has that many other rows.

        Up to `trial_queries` queries are first answered by brute force to calibrate `n_probes`, the
        number of highest-scoring partitions that each query probes. The smallest value that reaches
        `recall` is used, and the achieved recall is returned as `trial_recall`. Skewed partitions
        are split into tiles.
        """
        columns = ["query_id", "rank", "vec_id", "score"]
        queries, trial = self._stored_and_sampled(queries, trial_queries)
        if not len(trial["vec_id"]):
            hits = self._spark.createDataFrame([], _HITS_SCHEMA)
            n_probes = 0
            trial_recall = 1.0
        else:
            n_probes, trial_recall = self._calibrate(trial, k, recall)
            hits = self._visit(self._routed(queries, n_probes, k), k, tile_values)
        top_k = _rank_top_k(hits, k).select(*columns)
        return top_k.withColumns(
            {"n_probes": lit(n_probes), "trial_recall": lit(trial_recall)}
        )

    def _stored_and_sampled(
        self, vectors: DataFrame, limit: int
    ) -> tuple[DataFrame, Arrays]:
        """Materialize the valid, deduplicated rows and sample up to `limit` of them by id hash."""
        valid = _filter_valid_vectors(vectors).filter(
            size("embedding") == self._dimension
        )
        deduplicated = valid.groupBy("vec_id").agg(
            F.max("embedding").alias("embedding")
        )
        rows, n_rows = materialize_with_metrics(deduplicated, count("*"))
        sample_key = pmod(xxhash64(lit(self._seed), "vec_id"), lit(max(n_rows, 1)))
        candidates = rows.filter(sample_key < 2 * limit + 64)
        return rows, to_arrays(
            candidates.orderBy(sample_key, "vec_id").limit(limit).toArrow()
        )

    def _neighbour_graph(self, points: np.ndarray) -> np.ndarray:
        """Build the k-NN graph: the indices of the nearest neighbours of each point."""
        get_points = cache_per_worker(self._spark, np.asarray, points)
        degree = min(_GRAPH_DEGREE, len(points))

        def find_neighbours(batch: Arrays) -> Arrays:
            blocks = _split_into_blocks(batch["id"], len(get_points()))
            neighbours = [
                _top_n_indices(get_points()[block] @ get_points().T, degree)
                for block in blocks
            ]
            return {"id": batch["id"], "nearest": np.concatenate(neighbours)}

        point_ids = self._spark.range(len(points))
        graph = to_arrays(
            map_batches(
                point_ids, find_neighbours, "id bigint, nearest array<int>"
            ).toArrow()
        )
        return graph["nearest"][np.argsort(graph["id"])]

    def _calibrate(self, trial: Arrays, k: int, recall: float) -> tuple[int, float]:
        """Return the minimum probe count that reaches `recall` on `trial`, and its recall."""
        get_trial = cache_per_worker(self._spark, dict, trial)

        def search_batch(batch: Arrays) -> Arrays:
            return _search_top_k(get_trial(), batch, k)

        ground_truth = _rank_top_k(
            map_batches(self._rows, search_batch, f"{_HITS_SCHEMA}, part int"), k
        )
        ground_truth = to_arrays(ground_truth.select("query_id", "part").toArrow())
        if not len(ground_truth["part"]):
            return 1, 1.0
        id_order = np.argsort(trial["vec_id"])
        query_idx = id_order[
            np.searchsorted(trial["vec_id"][id_order], ground_truth["query_id"])
        ]
        probe_order = _partition_probe_order(self._weights, trial["embedding"])
        probe_ranks = np.argsort(probe_order, axis=1)[query_idx, ground_truth["part"]]
        recall_curve = np.cumsum(np.bincount(probe_ranks)) / len(probe_ranks)
        last_probe = min(np.searchsorted(recall_curve, recall), len(recall_curve) - 1)
        return int(last_probe) + 1, float(recall_curve[last_probe])

    def _routed(self, queries: DataFrame, n_probes: int, k: int) -> DataFrame:
        """Return one row per query and probed `part`, adding probes to cover `k` other rows."""
        get_weights = cache_per_worker(self._spark, list, self._weights)
        sizes = self._sizes

        def route(batch: Arrays) -> Arrays:
            parts = _partition_probe_order(get_weights(), batch["embedding"])
            rows_before = np.cumsum(sizes[parts], axis=1) - sizes[parts]
            is_probed = (np.arange(len(sizes)) < n_probes) | (rows_before <= k)
            return {
                **batch,
                "parts": np.where(is_probed & (sizes[parts] > 0), parts, -1),
            }

        schema = f"{queries.schema.toDDL()}, parts array<int>"
        routed = map_batches(repartition_by_keys(queries, "vec_id"), route, schema)
        routed = materialize(routed.withColumn("parts", array_remove("parts", -1)))
        return routed.select("vec_id", "embedding", explode("parts").alias("part"))

    def _visit(self, probes: DataFrame, k: int, tile_values: int) -> DataFrame:
        """Return each query's top `k` candidates from every tile of the partitions it probes."""

        def slice_count(sizes: np.ndarray) -> Column:
            counts = np.ceil(sizes * self._dimension / tile_values)
            return double_array(counts)[col("part")].cast("int")

        def salt_and_replicate(
            df: DataFrame, salt_col: str, replica_col: str
        ) -> DataFrame:
            matched = df.filter(slice_counts[replica_col] > 0)
            salted = matched.withColumn(
                salt_col, pmod(F.hash("vec_id"), slice_counts[salt_col])
            )
            return salted.withColumn(
                replica_col, explode(sequence(lit(0), slice_counts[replica_col] - 1))
            )

        def search_tile(_: dict, tile: Arrays) -> Arrays:
            is_query = tile.pop("is_query")
            queries, rows = (
                {c: tile[c][mask] for c in tile} for mask in (is_query, ~is_query)
            )
            return _search_top_k(queries, rows, k)

        query_counts = self._per_part(probes)
        slice_counts = {
            "row_slice": slice_count(self._sizes),
            "query_slice": slice_count(query_counts),
        }
        rows = salt_and_replicate(self._rows, "row_slice", "query_slice").withColumn(
            "is_query", lit(False)
        )
        queries = salt_and_replicate(probes, "query_slice", "row_slice").withColumn(
            "is_query", lit(True)
        )
        hits = map_groups(
            rows.unionByName(queries),
            [*slice_counts, "part"],
            search_tile,
            _HITS_SCHEMA,
        )
        return hits.drop(*slice_counts, "part")

    def _per_part(self, df: DataFrame) -> np.ndarray:
        counts = dict(df.groupBy("part").count().collect())
        return np.array([counts.get(part, 0) for part in range(self._n_parts)])


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    all_finite = forall("embedding", lambda value: is_finite(value))
    is_nonzero = exists("embedding", lambda value: value != 0)
    rows = vectors.select(col("vec_id").cast("long"), "embedding")
    return rows.filter(col("vec_id").isNotNull() & all_finite & is_nonzero)


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return hits.withColumn("rank", row_number().over(window)).filter(col("rank") <= k)


def _partition_probe_order(weights: routing.Weights, vectors: np.ndarray) -> np.ndarray:
    return np.argsort(
        -routing.score_partitions(weights, vectors), axis=1, kind="stable"
    )


def _search_top_k(queries: Arrays, rows: Arrays, k: int) -> Arrays:
    """Return at least the top `k` of `rows` per query, with all their columns but `embedding`."""
    if not len(queries["vec_id"]) or not len(rows["vec_id"]):
        return {}
    id_order = np.argsort(rows["vec_id"])
    rows = {name: values[id_order] for name, values in rows.items()}
    vectors = rows.pop("embedding").astype(np.float64)
    # Matmul rounding depends on row position, so deduplicate to make identical vectors tie exactly.
    vector_bytes = vectors.view(f"V{vectors[0].nbytes}").ravel()
    _, unique_idx, inverse_idx = np.unique(
        vector_bytes, return_index=True, return_inverse=True
    )
    unique_vectors, hits = vectors[unique_idx].T, []
    for block in _split_into_blocks(
        np.arange(len(queries["vec_id"])), max(len(vectors), k * len(unique_vectors))
    ):
        query_vectors = queries["embedding"][block].astype(np.float64)
        query_ids = queries["vec_id"][block]
        top_idx = _top_n_indices(
            (query_vectors @ unique_vectors)[:, inverse_idx], min(k + 1, len(vectors))
        )
        query_idx, hit_idx = np.nonzero(rows["vec_id"][top_idx] != query_ids[:, None])
        row_idx = top_idx[query_idx, hit_idx]
        scored = {
            "query_id": query_ids[query_idx],
            "score": (query_vectors[query_idx] * vectors[row_idx]).sum(axis=1),
        }
        hits.append(scored | {name: values[row_idx] for name, values in rows.items()})
    return concatenate(hits)


def _top_n_indices(scores: np.ndarray, n: int) -> np.ndarray:
    """Return the column indices of each row's top `n` scores, breaking ties by lowest index."""
    scores = np.nan_to_num(scores, copy=False, nan=-np.inf)
    cutoff = np.partition(scores, -n, axis=1)[:, [-n]]
    is_above = scores > cutoff
    is_tied = scores == cutoff
    selected_ties = is_tied & (
        is_tied.cumsum(axis=1) <= n - is_above.sum(axis=1, keepdims=True)
    )
    return np.nonzero(is_above | selected_ties)[1].reshape(-1, n)


def _split_into_blocks(indices: np.ndarray, values_per_row: int) -> list[np.ndarray]:
    block_size = max(1, _BLOCK_SCORES // values_per_row)
    return np.split(indices, range(block_size, len(indices), block_size))
