"""Tests that use small inputs to force the code paths for skewed or very large data."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, least, lit, rand, spark_partition_id, when

from gammatlas.cli import JOBS
from gammatlas.operators import lookup
from gammatlas.operators.alarms import filter_above_rolling_baseline
from gammatlas.operators.components import (
    connected_components,
    label_grid_components,
    min_component_labels,
)
from gammatlas.operators.filters import filter_readings
from gammatlas.operators.rectangles import count_points
from gammatlas.plain_sql import load_statements
from gammatlas.presets import ALL_TIME
from gammatlas.session import defaults
from gammatlas.sources.tables import read_table
from tests.support import NOON_EPOCH_S, Reading, assert_matches_sql, assert_same_rows

SQL = load_statements()


def find_connected_components(vertices, edges) -> dict:
    components = {vertex: {vertex} for vertex in vertices}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {vertex: min(members) for vertex, members in components.items()}


@settings(database=None, deadline=None)
@given(
    st.permutations(range(12)),
    st.lists(st.tuples(*[st.integers(0, 11)] * 2), max_size=15),
)
def test_min_component_labels_match_brute_force(vertex_ids, edges):
    labels = min_component_labels(
        np.array(vertex_ids), *np.array(edges, int).reshape(-1, 2).T
    )
    assert dict(zip(vertex_ids, labels)) == find_connected_components(
        vertex_ids, [(vertex_ids[a], vertex_ids[b]) for a, b in edges]
    )


def test_connected_components_contracts_graph_too_large_for_one_task(spark):
    rng = random.Random(3)
    edges = [(k, k + 1) for k in range(150)] + [(999, k) for k in range(200, 300)]
    edges += [tuple(rng.sample(range(-200, 0), 2)) for _ in range(120)]
    result = connected_components(
        spark.createDataFrame(edges, "a long, b long"), task_edges=40
    )
    assert dict(result.collect()) == find_connected_components(
        {vertex for edge in edges for vertex in edge}, edges
    )


def test_serpentine_grid_component_is_merged_across_blocks(spark):
    row_nodes = [(i, j) for i in range(-10, 11, 2) for j in range(-10, 11)]
    connector_nodes = [(i, 11 if i % 4 == 1 else -11) for i in range(-9, 10, 2)]
    nodes_df = spark.createDataFrame(
        [*row_nodes, *connector_nodes, (12, 12)], "node_i long, node_j long"
    )
    labelled_df = label_grid_components(nodes_df, np.ones((3, 3), bool), block_nodes=4)
    sizes = labelled_df.groupBy("component").count().collect()
    assert sorted(size for _, size in sizes) == [
        1,
        len(row_nodes) + len(connector_nodes),
    ]


def test_count_points_splits_skewed_bands(spark, tables):
    rng = random.Random(5)
    collinear_points = [(3.0, rng.uniform(0, 9)) for _ in range(200)]
    scattered_points = [
        (rng.randrange(40) / 4, rng.randrange(40) / 4) for _ in range(300)
    ]
    rectangles = [[rng.randrange(-2, 22) / 2 for _ in range(4)] for _ in range(300)]
    folder = tables(
        map_points=collinear_points + scattered_points, map_boxes=rectangles
    )
    inputs = (read_table(spark, folder, name) for name in ("map_points", "map_boxes"))
    assert_matches_sql(
        count_points(*inputs, task_rows=40), folder, SQL["points_in_rectangles"]
    )


def test_outing_with_duplicate_timestamps_is_merged_across_arrow_batches(spark, tables):
    rng = random.Random(9)
    timestamps = [NOON_EPOCH_S] * 400 + [NOON_EPOCH_S + 300, NOON_EPOCH_S + 601]
    track = [
        Reading(lat=rng.uniform(40.11, 40.116), epoch_s=epoch_s)
        for epoch_s in timestamps
    ]
    folder = tables(readings=track)
    small_batch_session = spark.newSession()
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    result = JOBS["detector_outings"](small_batch_session, folder)
    assert_matches_sql(result, folder, SQL["detector_outings"])


def test_sparse_alarms_are_confirmed_across_voxel_boundaries(spark, tables):
    rng = random.Random(11)

    def make_alarm() -> Reading:
        position = rng.uniform(40.111, 40.1125), rng.uniform(-88.228, -88.226)
        return Reading(
            rng.choice("AAB"), *position, 300, 0, NOON_EPOCH_S + 10 * rng.randrange(200)
        )

    folder = tables(readings=[Reading()] * 3000 + [make_alarm() for _ in range(400)])
    result = JOBS["corroborated_alarms"](spark, folder)
    assert_matches_sql(result, folder, SQL["corroborated_alarms"])


def test_dense_alarm_clusters_near_corroboration_threshold(spark, tables):
    rng = random.Random(12)

    def make_alarm(detector: str, lat: float, lon: float, start_s: int) -> Reading:
        position = rng.gauss(lat, 6e-6), rng.gauss(lon, 6e-6)
        return Reading(detector, *position, 300, 0, start_s + rng.randrange(50))

    clusters = [
        ("A", 40.112, -88.227, NOON_EPOCH_S),
        ("B", 40.1122, -88.22673, NOON_EPOCH_S + 70),
    ] * 1500
    folder = tables(
        readings=[Reading()] * 9000 + [make_alarm(*cluster) for cluster in clusters]
    )
    result = JOBS["corroborated_alarms"](spark, folder)
    assert_matches_sql(result, folder, SQL["corroborated_alarms"])
    assert 300 < result.where("confirmed").count() < 2700


@pytest.fixture
def nothing_is_small(monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("n_partitions", [1, 32])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_spreads_skewed_keys_across_partitions(spark, how, n_partitions):
    row_id = col("id")
    key = when(row_id % 3 == 0, 8).when(row_id % 3 == 1, row_id).cast("int")
    skewed_df = spark.range(30_000, numPartitions=n_partitions).select(key.alias("key"))
    lookup_df = spark.range(0, 30_000, 2).select(
        row_id.alias("key"), (-row_id).alias("value")
    )
    with defaults(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup.LookupTable(lookup_df, ["key"]).join(skewed_df, how)
        partition_sizes = (
            joined_df.groupBy(spark_partition_id()).count().toPandas()["count"]
        )
    assert partition_sizes.max() < partition_sizes.sum() / 3
    assert_same_rows(
        joined_df.collect(), skewed_df.join(lookup_df, "key", how).collect()
    )


def test_partition_row_number_is_independent_of_input_order(spark):
    df = spark.range(100, numPartitions=1).select(col("id") % 7)
    first_df, second_df = (
        lookup.with_partition_row_number(df.sortWithinPartitions(rand(seed)), "n")
        for seed in (1, 2)
    )
    assert_same_rows(first_df.collect(), second_df.collect())


def generate_readings_with_spikes(spark, n_readings: int, n_partitions: int, offset_s):
    """Generate one detector's readings at `offset_s` (an expression over `id`), with a spike every 20th row."""
    gamma = when(col("id") % 20 == 19, 500).otherwise(40)
    return spark.range(n_readings, numPartitions=n_partitions).select(
        lit("A").alias("detector_id"),
        (offset_s + NOON_EPOCH_S).alias("epoch_s"),
        gamma.alias("gamma_cps"),
    )


def count_rows_per_partition(df):
    return df.groupBy(spark_partition_id()).count().toPandas()["count"]


@pytest.mark.parametrize("n_readings", [40_000, 200_000])
def test_rolling_baseline_partition_size_stays_bounded_as_input_grows(
    spark, n_readings
):
    readings_df = generate_readings_with_spikes(spark, n_readings, 1, col("id"))
    partition_sizes = count_rows_per_partition(
        filter_above_rolling_baseline(readings_df, 2, 2, task_rows=5000)
    )
    assert (
        partition_sizes.sum() == n_readings / 20
        and partition_sizes.max() < 2 * 5000 / 20
    )


def test_rolling_baseline_spreads_duplicate_timestamps_across_partitions(spark):
    readings_df = generate_readings_with_spikes(spark, 40_000, 8, least("id", lit(15)))
    partition_sizes = count_rows_per_partition(
        filter_above_rolling_baseline(readings_df, 60, 10, task_rows=5000)
    )
    assert (
        partition_sizes.sum() == 40_000 / 20 and partition_sizes.max() < 2 * 5000 / 20
    )


@pytest.mark.parametrize("broadcast_bytes", [0, lookup.BROADCAST_BYTES])
@pytest.mark.parametrize("task_rows", [1, 4000, 100_000], ids=["all", "some", "none"])
def test_rolling_baseline_spans_skewed_time_bucket_boundaries(
    spark, tables, monkeypatch, task_rows, broadcast_bytes
):
    rng = random.Random(14)
    boundaries = [NOON_EPOCH_S // 6000 * 6000 + 6000 * k for k in range(4)]

    def make_reading(detector: str | None, epoch_s: int) -> Reading:
        return Reading(
            detector, gamma_cps=rng.choice([35, 40, 45, 50, 90]), epoch_s=epoch_s
        )

    normal_times = [
        boundary + rng.randrange(-70, 70) for boundary in boundaries for _ in range(200)
    ]
    skewed_times = [boundaries[0], boundaries[2] - 61] * 1200
    rows = [
        make_reading(detector, epoch_s)
        for detector in ("A", "a", None)
        for epoch_s in normal_times
    ]
    folder = tables(
        readings=rows + [make_reading("A", epoch_s) for epoch_s in skewed_times]
    )
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    readings_df = filter_readings(
        read_table(spark, folder, "readings"), period=ALL_TIME
    ).drop("neutron_cps")
    result = filter_above_rolling_baseline(readings_df, 60, 10, task_rows)
    assert_matches_sql(result, folder, SQL["rolling_baseline_alarms"])
