"""Inverse distance weighting (Shepard, 1968)."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    sqrt,
    try_divide,
    when,
)

from gammatlas.functions.counts import weighted_mean
from gammatlas.geometry import Lattice, Mesh, Plane
from gammatlas.operators.blocks import Block, BlockLayout, map_blocks
from gammatlas.operators.groups import Arrays
from gammatlas.operators.neighbours import (
    find_k_nearest,
    aggregate_by_position,
    explode_to_nearby_sites,
)
from gammatlas.operators.ranking import top_n
from gammatlas.operators.surroundings import Stencil, apply_stencil

_BLOCK_NODES = 128


def idw_on_lattice(
    readings: DataFrame,
    lattice: Lattice,
    plane: Plane,
    radius_m: float,
    power: float = 2,
    coincident_m: float = 0.001,
) -> DataFrame:
    """Interpolate each lattice site from all readings within `radius_m`.

    Returns one row per site `i`, `j` with `n_readings` and `prediction`.
    """
    positions = aggregate_by_position(readings).toDF(
        "lat", "lon", "n_readings", "avg_gamma"
    )
    estimates = (
        explode_to_nearby_sites(positions, lattice, plane, radius_m)
        .groupBy("i", "j")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            _idw_prediction(col("n_readings"), power, coincident_m),
        )
    )
    sites = lattice.sites(readings.sparkSession).select("i", "j")
    return sites.join(estimates, ["i", "j"], "left").fillna({"n_readings": 0})


def idw_from_nearest(
    readings: DataFrame,
    sites: DataFrame,
    plane: Plane,
    k: int,
    radius_m: float,
    power: float = 2,
) -> DataFrame:
    """Interpolate each site from its `k` nearest measured positions within `radius_m`.

    Returns one row per `site_id` with `n_samples` and `prediction`.
    """
    estimates = (
        find_k_nearest(sites, aggregate_by_position(readings), plane, k, radius_m)
        .groupBy("site_id")
        .agg(count("*").alias("n_samples"), _idw_prediction(lit(1), power, 0.0))
    )
    return (
        sites.select("site_id")
        .join(estimates, "site_id", "left")
        .fillna({"n_samples": 0})
    )


def idw_from_mesh(
    targets: DataFrame,
    samples: DataFrame,
    mesh: Mesh,
    radius_m: float,
    power: float = 2,
) -> DataFrame:
    """Add a `prediction` from all mesh samples within `radius_m`. Targets must be distinct."""

    def estimate(_: Arrays, values: np.ndarray, distance_m: np.ndarray) -> Arrays:
        is_neighbour = ~np.isnan(values) & (distance_m <= radius_m)
        is_coincident = is_neighbour & (distance_m == 0)
        distance_weights = (
            np.where(is_neighbour & ~is_coincident, distance_m, np.inf) ** -power
        )
        weights = np.where(
            is_coincident.any(axis=1, keepdims=True), is_coincident, distance_weights
        )
        total_weight = np.where(is_neighbour.any(axis=1), weights.sum(axis=1), np.nan)
        return {"prediction": np.nansum(weights * values, axis=1) / total_weight}

    stencil = Stencil(mesh, radius_m)
    return apply_stencil(targets, samples, stencil, estimate, "prediction double")


def compare_exponents(
    samples: DataFrame, mesh: Mesh, radius_m: float, exponents: Sequence[int]
) -> DataFrame:
    """Compute the leave-one-out cross-validation RMSE and MAE for each `exponent`.

    Each node's `value` is predicted from the other nodes within `radius_m`.
    """
    distance = mesh.metres(*mesh.steps(radius_m)).reshape(-1, 1)
    masked_distance = np.where(
        (distance > 0) & (distance <= radius_m), distance, np.inf
    )
    weights = masked_distance ** -np.array(exponents, float)

    def score_block(block: Block) -> Arrays:
        observed, errors = block.nodes["value"], []
        for owned_indices, occupancy, neighbour_values in block.surroundings(
            np.ones(len(observed)), observed
        ):
            total_weight = occupancy @ weights
            weighted_sum = neighbour_values @ weights
            is_scored = total_weight[:, 0] > 0
            errors.append(
                weighted_sum[is_scored] / total_weight[is_scored]
                - observed[owned_indices[is_scored], None]
            )
        abs_errors = np.abs(np.vstack(errors))
        return {
            "exponent": np.array(exponents),
            "n_scored": np.full(len(exponents), len(abs_errors)),
            "squared": np.sum(abs_errors**2, axis=0),
            "absolute": np.sum(abs_errors, axis=0),
        }

    schema = "exponent int, n_scored bigint, squared double, absolute double"
    block_scores = map_blocks(
        samples, BlockLayout(_BLOCK_NODES, mesh.reach(radius_m)), score_block, schema
    )
    default_scores = samples.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(exponents))), lit(0), lit(0.0), lit(0.0)
    )
    metrics = (
        block_scores.union(default_scores)
        .groupBy("exponent")
        .agg(
            F.sum("n_scored").alias("n_scored"),
            sqrt(try_divide(F.sum("squared"), F.sum("n_scored"))).alias("rmse"),
            try_divide(F.sum("absolute"), F.sum("n_scored")).alias("mae"),
        )
    )
    # Round the RMSE so floating-point noise cannot affect the ranking. Ties go to the lower exponent.
    ranked = top_n(metrics, [F.round("rmse", 10), "exponent"], len(exponents))
    is_best = (col("place") == 1) & col("rmse").isNotNull()
    return ranked.withColumn("is_best", is_best).drop("place")


def _idw_prediction(multiplicity: Column, power: float, coincident_m: float) -> Column:
    """Return an aggregate for the mean of any coincident samples, or else the IDW mean."""
    distance = col("distance_m")
    coincident_mean = weighted_mean(
        "avg_gamma", when(distance <= coincident_m, multiplicity)
    )
    idw_mean = weighted_mean(
        "avg_gamma", try_divide(multiplicity, F.pow(distance, power))
    )
    return coalesce(coincident_mean, idw_mean).alias("prediction")
