"""Local kriging from a moving neighbourhood or from the samples in each target's group."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from gammatlas.geometry import NODE_KEYS, Mesh
from gammatlas.operators.groups import Arrays, apply_cogrouped, map_groups
from gammatlas.operators.kriging.model import Spherical, rescale_to_sill
from gammatlas.operators.kriging.solver import solve_nodes
from gammatlas.operators.least_squares import has_full_rank
from gammatlas.operators.surroundings import Stencil, apply_stencil
from gammatlas.operators.trend import polynomial_terms
from gammatlas.operators.variogram import (
    MODEL_COLUMNS,
    single_value_moments,
    fit_variogram_models,
)
from gammatlas.sources.workspace import materialize

_ESTIMATE_SCHEMA = "n_samples bigint, prediction double, variance double"

# A group's targets are solved in chunks of about this many weights (targets x samples).
_MAX_WEIGHTS_PER_CHUNK = 1 << 22


def krige_nearby(
    targets: DataFrame,
    samples: DataFrame,
    mesh: Mesh,
    model: Spherical,
    radius_m: float,
    degree: int = 2,
    by: Sequence[str] = (),
    leave_out_own: bool = False,
) -> DataFrame:
    """Add `n_samples`, `prediction` and `variance` from all samples within `radius_m`.

    `degree` is the polynomial degree of the drift; 0 gives ordinary kriging. Estimates are null
    where the drift is underdetermined. `leave_out_own` excludes any sample located at the target,
    for leave-one-out cross-validation.

    The kriging matrix depends only on the occupancy pattern of the nodes around a target, not on
    their absolute position. Densely sampled areas have few distinct patterns, and each is solved
    once for all targets that share it.
    """
    stencil = Stencil(mesh, radius_m)
    rows, columns = stencil.rows, stencil.columns
    scale = max(rows.max(), columns.max(), 1)
    drift = _drift_matrix(rows / scale, columns / scale, degree)

    def estimate(
        target_batch: Arrays, values: np.ndarray, distance_m: np.ndarray
    ) -> Arrays:
        is_neighbour = ~np.isnan(values) & (distance_m <= radius_m)
        if leave_out_own:
            is_neighbour &= distance_m > 0
        north = target_batch["target_lat"] * mesh.per_degree - target_batch["node_i"]
        east = target_batch["target_lon"] * mesh.per_degree - target_batch["node_j"]
        target_drift = _drift_matrix(north / scale, east / scale, degree)
        results = np.empty((2, len(is_neighbour)))
        for target_idx in _group_identical_rows(is_neighbour):
            offset_idx = np.flatnonzero(is_neighbour[target_idx[0]])
            results[:, target_idx] = _solve_system(
                mesh,
                model,
                (rows[offset_idx], columns[offset_idx]),
                drift[offset_idx],
                distance_m[target_idx][:, offset_idx],
                target_drift[target_idx],
                values[target_idx][:, offset_idx],
            )
        return {
            "n_samples": is_neighbour.sum(axis=1),
            "prediction": results[0],
            "variance": results[1],
        }

    return apply_stencil(targets, samples, stencil, estimate, _ESTIMATE_SCHEMA, by)


def krige_groups(
    targets: DataFrame,
    samples: DataFrame,
    by: Sequence[str],
    mesh: Mesh,
    degree: int = 2,
) -> DataFrame:
    """Add `n_samples`, `prediction` and `variance` from all samples in each target's group.

    Each group must be a small area, such as a tile, with a bounded number of targets. The group's
    model is read from the target columns `nugget`, `psill` and `range_m`; a null model gives null
    estimates.
    """

    def estimate(group_targets: Arrays, group_samples: Arrays) -> Arrays:
        i = group_samples["node_i"]
        j = group_samples["node_j"]
        n_targets = len(group_targets["lat"])
        results = np.full((2, n_targets), np.nan)
        if len(i) and not np.isnan(group_targets["nugget"][0]):
            model = Spherical(*(group_targets[name][0] for name in MODEL_COLUMNS))
            scale = _extent(group_samples)
            chunk_size = max(1, _MAX_WEIGHTS_PER_CHUNK // len(i))
            for chunk in (
                slice(start, start + chunk_size)
                for start in range(0, n_targets, chunk_size)
            ):
                north = (
                    group_targets["lat"][chunk, None] - i / mesh.per_degree
                ) * mesh.per_degree
                east = (
                    group_targets["lon"][chunk, None] - j / mesh.per_degree
                ) * mesh.per_degree
                results[:, chunk] = _solve_system(
                    mesh,
                    model,
                    (i, j),
                    _drift_matrix((i - i[0]) / scale, (j - j[0]) / scale, degree),
                    mesh.metres(north, east),
                    _drift_matrix(north[:, 0] / scale, east[:, 0] / scale, degree),
                    np.broadcast_to(group_samples["value"], north.shape),
                )
        n_samples = np.full(n_targets, len(i))
        return {
            "n_samples": n_samples,
            "prediction": results[0],
            "variance": results[1],
        }

    return apply_cogrouped(
        targets,
        samples.select(*by, *NODE_KEYS, "value"),
        by,
        estimate,
        _ESTIMATE_SCHEMA,
    )


def fit_group_models(
    samples: DataFrame,
    by: Sequence[str],
    mesh: Mesh,
    max_lag_m: float,
    ranges_m: Sequence[float],
    degree: int = 2,
) -> DataFrame:
    """Fit a spherical model to each group's drift residuals, skipping underdetermined groups."""

    def detrend(_: dict, group_samples: Arrays) -> Arrays:
        i = group_samples["node_i"]
        j = group_samples["node_j"]
        scale = _extent(group_samples)
        drift = _drift_matrix((i - i[0]) / scale, (j - j[0]) / scale, degree)
        if not has_full_rank(drift):
            return {}
        fitted = drift @ np.linalg.lstsq(drift, group_samples["value"])[0]
        return {**group_samples, "residual": group_samples["value"] - fitted}

    schema = "node_i bigint, node_j bigint, residual double"
    residuals = materialize(
        map_groups(samples.select(*by, *NODE_KEYS, "value"), by, detrend, schema)
    )
    variances = residuals.groupBy(*by).agg(avg(F.pow("residual", 2)).alias("variance"))
    moments = single_value_moments(residuals, "residual")
    unscaled_models = fit_variogram_models(moments, mesh, max_lag_m, ranges_m, by=by)
    return rescale_to_sill(
        unscaled_models.join(variances, list(by)), "variance"
    ).select(*by, *MODEL_COLUMNS)


def _drift_matrix(north: np.ndarray, east: np.ndarray, degree: int) -> np.ndarray:
    return np.column_stack(polynomial_terms(east, north, degree))


def _extent(samples: Arrays) -> int:
    return max(np.ptp(samples["node_i"]), np.ptp(samples["node_j"]), 1)


def _group_identical_rows(mask: np.ndarray) -> list[np.ndarray]:
    """Return one array of row indices for each distinct row of a boolean matrix."""
    packed = np.packbits(mask, axis=1)
    order = np.lexsort(packed.T)
    is_group_boundary = np.any(packed[order[1:]] != packed[order[:-1]], axis=1)
    return np.split(order, np.flatnonzero(is_group_boundary) + 1)


def _solve_system(
    mesh: Mesh,
    model: Spherical,
    nodes: tuple[np.ndarray, np.ndarray],
    sample_drift: np.ndarray,
    distance_m: np.ndarray,
    target_drift: np.ndarray,
    values: np.ndarray,
) -> np.ndarray:
    """Solve the kriging system for targets that share the same layout of sample `nodes`.

    `distance_m` and `values` have shape (n_targets, n_samples). Returns predictions and variances
    as a (2, n_targets) array, which is all NaN if the drift is underdetermined.
    """
    if not has_full_rank(sample_drift):
        return np.full((2, len(target_drift)), np.nan)
    # Orthonormalise the drift to keep the system well conditioned for nearly collinear samples.
    drift, r_factor = np.linalg.qr(sample_drift)
    drift_rhs = np.linalg.solve(r_factor.T, target_drift.T)
    correlations = model.covariance(distance_m).T / model.sill
    solution = model.sill * solve_nodes(
        *nodes, np.hstack([drift, correlations]), mesh, model
    )
    drift_solution, simple_weights = np.hsplit(solution, [drift.shape[1]])
    multipliers = np.linalg.solve(
        drift.T @ drift_solution, drift.T @ simple_weights - drift_rhs
    )
    weights = simple_weights - drift_solution @ multipliers

    prediction = np.sum(weights * values.T, axis=0)
    explained_fraction = np.sum(weights * correlations, axis=0) + np.sum(
        multipliers * drift_rhs, axis=0
    )
    variance = model.sill * np.maximum(1 - explained_fraction, 0)
    target_idx, sample_idx = np.nonzero(distance_m == 0)
    prediction[target_idx], variance[target_idx] = values[target_idx, sample_idx], 0
    return np.array([prediction, variance])
