"""Estimate relative detector gains from grid cells visited by multiple detectors."""

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct

from gammatlas.functions.counts import weighted_mean
from gammatlas.geometry import CELL_KEYS, Grid
from gammatlas.operators.components import min_component_labels
from gammatlas.operators.groups import Arrays, map_batches, reduce_batches
from gammatlas.operators.summaries import gamma_totals, pooled_mean, with_aggregates
from gammatlas.sources.workspace import materialize

# The Hessian is aggregated over patches of cells, with at most this many patches per grid side.
_PATCHES_PER_SIDE = 16
_MAX_STEPS = 100
_CONVERGENCE_TOLERANCE = 1e-3

# Accept a Newton step once the squared preconditioned residual norm shrinks by this factor.
_STEP_TOLERANCE = 1e-6


def calibrate_gains(readings: DataFrame, grid: Grid) -> DataFrame:
    """Fit count = gain * cell level and return `n_readings`, `n_cells` and `gain` per detector.

    Gains are normalized to a reading-weighted mean of 1 within each connected component of
    detectors linked by shared cells. Given the levels, the gains have a closed form, so only the
    levels are fitted, using Newton's method. This takes a few passes over one row per detector,
    even when a single reading links two large clusters and alternately rescaling gains and levels
    would need thousands.
    """
    detectors = materialize(_collect_cells_by_detector(readings, grid))
    cell_components = _label_connected_cells(detectors, math.prod(grid.shape))
    levels = _fit_levels(detectors, _assign_patches(grid))

    def compute_raw_gains(batch: Arrays) -> Arrays:
        offsets = np.cumsum(batch["n_cells"]) - batch["n_cells"]
        exposure = np.add.reduceat(batch["visits"] * levels[batch["cells"]], offsets)
        component = cell_components[batch["cells"][offsets]]
        return {**batch, "gain": batch["gamma_sum"] / exposure, "group": component}

    detector_cols = ["detector_id", "n_readings", "n_cells"]
    schema = (
        f"{detectors.select(*detector_cols).schema.toDDL()}, gain double, group bigint"
    )
    gains = map_batches(detectors, compute_raw_gains, schema, ragged=True)
    with_scale = with_aggregates(
        gains, {"scale": weighted_mean("gain", "n_readings")}, by=["group"]
    )
    return with_scale.select(*detector_cols, (col("gain") / col("scale")).alias("gain"))


def compute_calibrated_means(
    readings: DataFrame, gains: DataFrame, grid: Grid
) -> DataFrame:
    """Compute each cell's reading and detector counts, raw mean, and mean corrected to gain 1."""
    visits = (
        readings.withColumns(grid.cell())
        .groupBy(*CELL_KEYS, "detector_id")
        .agg(*gamma_totals())
    )
    exposure = F.sum(col("n_readings") * col("gain"))
    return (
        visits.join(gains.select("detector_id", "gain"), "detector_id")
        .groupBy(*CELL_KEYS)
        .agg(
            F.sum("n_readings").alias("n_readings"),
            count("*").alias("n_detectors"),
            pooled_mean().alias("avg_gamma"),
            (F.sum("gamma_sum") / exposure).alias("calibrated_gamma"),
        )
    )


def _collect_cells_by_detector(readings: DataFrame, grid: Grid) -> DataFrame:
    """Return one row per detector with parallel arrays `cells`, `visits` and `counts`."""
    cell_keys = grid.cell()
    cell_id = (
        cell_keys["lat_key"].cast("long") * grid.shape[1] + cell_keys["lon_key"]
    ).alias("cell")
    array_fields = {"cells": "cell", "visits": "n_readings", "counts": "gamma_sum"}
    return (
        readings.filter(grid.box.covers())
        .groupBy("detector_id", cell_id)
        .agg(*gamma_totals())
        .groupBy("detector_id")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            F.sum("gamma_sum").alias("gamma_sum"),
            count("*").alias("n_cells"),
            collect_list(struct(*array_fields.values())).alias("entries"),
        )
        .withColumns(
            {name: col("entries")[field] for name, field in array_fields.items()}
        )
        .drop("entries")
    )


def _label_connected_cells(detectors: DataFrame, n_cells: int) -> np.ndarray:
    """Label each cell with the smallest cell id in its component, linking cells by detector."""
    cells = np.arange(n_cells)

    def label_batch(batch: Arrays) -> np.ndarray:
        last_cells = batch["cells"][np.cumsum(batch["n_cells"]) - 1]
        return min_component_labels(
            cells, batch["cells"], np.repeat(last_cells, batch["n_cells"])
        ).astype(float)

    def merge_labels(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        labels = np.append(left, right).astype(int)
        return min_component_labels(cells, np.tile(cells, 2), labels).astype(float)

    return reduce_batches(
        detectors, label_batch, merge_labels, cells.astype(float), ragged=True
    ).astype(int)


def _assign_patches(grid: Grid) -> np.ndarray:
    """Return the patch index of each cell. On a small grid, each cell is its own patch."""
    row, column = (np.arange(n) * min(n, _PATCHES_PER_SIDE) // n for n in grid.shape)
    return np.add.outer(row * (column[-1] + 1), column).ravel()


def _fit_levels(detectors: DataFrame, patches: np.ndarray) -> np.ndarray:
    levels = np.ones(len(patches))
    for _ in range(_MAX_STEPS):
        step = _newton_step(detectors, levels, patches)
        step_size = np.ptp(step)
        levels = levels * np.exp(
            step if step_size <= 1 else step * np.log1p(step_size) / step_size
        )
        if step_size < _CONVERGENCE_TOLERANCE:
            return levels
    raise ArithmeticError(f"gains did not converge in {_MAX_STEPS} steps")


def _newton_step(
    detectors: DataFrame, levels: np.ndarray, patches: np.ndarray
) -> np.ndarray:
    """Compute the Newton update to the log levels that matches expected to observed cell counts.

    The patch-level system is solved directly. When patches contain multiple cells, that solve
    preconditions conjugate gradients, where each iteration is one more pass over the detectors.
    """
    n_cells, n_patches = len(patches), patches[-1] + 1

    def sum_over_detectors(term_fn: Callable[..., np.ndarray], size: int) -> np.ndarray:
        def evaluate_batch(batch: Arrays) -> np.ndarray:
            detector_idx = np.repeat(np.arange(len(batch["n_cells"])), batch["n_cells"])
            exposure = batch["visits"] * levels[batch["cells"]]
            shares = exposure / np.bincount(detector_idx, exposure)[detector_idx]
            return term_fn(
                batch, detector_idx, shares, shares * batch["gamma_sum"][detector_idx]
            )

        return reduce_batches(
            detectors, evaluate_batch, np.add, np.zeros(size), ragged=True
        )

    def compute_derivatives(batch, detector_idx, shares, expected) -> np.ndarray:
        patch_shares = np.zeros((detector_idx[-1] + 1, n_patches))
        np.add.at(patch_shares, (detector_idx, patches[batch["cells"]]), shares)
        cell_totals = (
            np.bincount(batch["cells"], x, n_cells) for x in (batch["counts"], expected)
        )
        return np.concatenate(
            [
                *cell_totals,
                ((patch_shares.T * batch["gamma_sum"]) @ patch_shares).ravel(),
            ]
        )

    sums = sum_over_detectors(compute_derivatives, 2 * n_cells + n_patches**2)
    observed_counts, expected_counts, coupling = np.split(sums, [n_cells, 2 * n_cells])
    coupling = coupling.reshape(n_patches, n_patches) * (1 - np.eye(n_patches))
    # Only level ratios matter within a connected component, so the Hessian is singular.
    hessian_pinv = np.linalg.pinv(
        np.diag(coupling.sum(axis=1)) - coupling, rtol=1e-13, hermitian=True
    )

    def solve_coarse(residual: np.ndarray) -> np.ndarray:
        return (hessian_pinv @ np.bincount(patches, residual))[patches]

    residual, step, direction, norm_sq = (
        observed_counts - expected_counts,
        np.zeros(n_cells),
        0.0,
        1.0,
    )
    if n_patches == n_cells:
        return solve_coarse(residual)

    def hessian_vector_product(batch, detector_idx, shares, expected) -> np.ndarray:
        deltas = direction[batch["cells"]]
        centred = deltas - np.bincount(detector_idx, shares * deltas)[detector_idx]
        return np.bincount(batch["cells"], expected * centred, n_cells)

    tolerance = None
    for _ in range(_MAX_STEPS):
        preconditioned = solve_coarse(residual) + residual / np.maximum(
            expected_counts, 1
        )
        prev_norm_sq = norm_sq
        norm_sq = residual @ preconditioned
        tolerance = tolerance or max(
            _STEP_TOLERANCE * norm_sq, 1e-24 * observed_counts.sum()
        )
        if norm_sq <= tolerance:
            break
        direction = preconditioned + norm_sq / prev_norm_sq * direction
        hessian_product = sum_over_detectors(hessian_vector_product, n_cells)
        step_length = norm_sq / (direction @ hessian_product)
        step, residual = (
            step + step_length * direction,
            residual - step_length * hessian_product,
        )
    return step
