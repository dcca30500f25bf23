"""Spatial clustering of elevated readings into hotspots."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, nullif, when

from gammatlas.functions.counts import exceeds_poisson_threshold
from gammatlas.geometry import CELL_KEYS, NODE_KEYS, Grid, Mesh
from gammatlas.operators.blocks import Block, BlockLayout, map_blocks
from gammatlas.operators.components import (
    BLOCK_NODES,
    label_grid_components,
    decode_node_id,
)
from gammatlas.operators.groups import Arrays
from gammatlas.operators.summaries import gamma_totals, pooled_mean
from gammatlas.sources.workspace import materialize, materialize_with_metrics

_NO_CLUSTER = 2**63 - 1


def find_hot_regions(readings: DataFrame, grid: Grid) -> DataFrame:
    """Return one row per connected region of cells whose mean count exceeds the alarm threshold.

    Each region is identified by its smallest cell key.
    """
    by_cell = readings.withColumns(dict(zip(NODE_KEYS, grid.cell().values()))).groupBy(
        *NODE_KEYS
    )
    cells = by_cell.agg(*gamma_totals(), F.max("gamma_cps").alias("peak_gamma"))
    cells, global_mean = materialize_with_metrics(cells, pooled_mean())
    is_hot = exceeds_poisson_threshold(
        col("gamma_sum") / col("n_readings"), lit(global_mean)
    )
    region_keys = (
        key.cast("int").alias(name)
        for key, name in zip(decode_node_id("component"), CELL_KEYS)
    )
    return (
        label_grid_components(cells.filter(is_hot), np.ones((3, 3), bool))
        .groupBy(*region_keys)
        .agg(
            count("*").alias("n_cells"),
            F.sum("n_readings").alias("n_readings"),
            pooled_mean().alias("avg_gamma"),
            F.max("peak_gamma").alias("peak_gamma"),
        )
    )


def find_density_clusters(
    alarms: DataFrame, mesh: Mesh, radius_m: float, min_alarms: int
) -> DataFrame:
    """Run DBSCAN (Ester et al., 1996) on alarms snapped to the nodes of `mesh`.

    A point's `kind` is 'core' if at least `min_alarms` lie within `radius_m`, 'border' if a core
    point does, and 'noise' otherwise. Connected core points form a cluster, identified by the
    position of the one with the smallest node id. A border point is assigned to the neighbouring
    cluster with the smallest id.
    """
    footprint = mesh.metres(*mesh.steps(radius_m)) <= radius_m
    layout = BlockLayout(BLOCK_NODES, mesh.reach(radius_m))
    point_schema = "node_i bigint, node_j bigint, n_alarms bigint, is_core boolean"

    def get_owned_points(block: Block) -> Arrays:
        return {name: values[block.owned] for name, values in block.nodes.items()}

    def flag_core_points(block: Block) -> Arrays:
        chunks = block.surroundings(block.nodes["n_alarms"])
        nearby_counts = np.concatenate(
            [windows @ footprint.ravel() for _, windows in chunks]
        )
        return {**get_owned_points(block), "is_core": nearby_counts >= min_alarms}

    def assign_clusters(block: Block) -> Arrays:
        chunks = block.surroundings(block.nodes["is_core"], block.nodes["component"])
        min_cluster_ids = [
            cluster_ids.min(
                axis=1, where=is_core & footprint.ravel(), initial=_NO_CLUSTER
            )
            for _, is_core, cluster_ids in chunks
        ]
        return {**get_owned_points(block), "component": np.concatenate(min_cluster_ids)}

    alarm_counts = (
        alarms.withColumns(mesh.node())
        .groupBy(*NODE_KEYS)
        .agg(count("*").alias("n_alarms"))
    )
    points = materialize(
        map_blocks(alarm_counts, layout, flag_core_points, point_schema)
    )
    cores = label_grid_components(points.filter("is_core"), footprint)
    non_cores = points.filter(~col("is_core")).withColumn("component", lit(_NO_CLUSTER))
    clustered = map_blocks(
        cores.union(non_cores),
        layout,
        assign_clusters,
        f"{point_schema}, component bigint",
    )
    kind = (
        when(col("is_core"), "core")
        .when(isnull("cluster"), "noise")
        .otherwise("border")
    )
    cluster_i, cluster_j = decode_node_id("cluster")
    return clustered.withColumn(
        "cluster", nullif("component", lit(_NO_CLUSTER))
    ).select(
        mesh.degrees("node_i").alias("lat"),
        mesh.degrees("node_j").alias("lon"),
        "n_alarms",
        kind.alias("kind"),
        mesh.degrees(cluster_i).alias("cluster_lat"),
        mesh.degrees(cluster_j).alias("cluster_lon"),
    )
