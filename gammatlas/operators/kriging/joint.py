"""Global universal kriging over all samples, which avoids discontinuities at tile boundaries."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from gammatlas.geometry import NODE_KEYS, Mesh
from gammatlas.operators.filters import filter_valid_positions
from gammatlas.operators.groups import Arrays, map_batches
from gammatlas.operators.kriging.model import Spherical, rescale_to_sill
from gammatlas.operators.kriging.solver import solve_covariance
from gammatlas.operators.surroundings import Stencil, apply_stencil
from gammatlas.operators.trend import TERMS, Trend, fit_trend, polynomial_terms
from gammatlas.operators.variogram import (
    MODEL_COLUMNS,
    single_value_moments,
    fit_variogram_models,
)
from gammatlas.sources.workspace import materialize, materialize_with_metrics, release

# Batch size for variance targets. Each target adds one right-hand side to the solve.
VARIANCES_PER_SOLVE = 64

# Column order of the right-hand sides: drift terms, trend residuals, then one per variance target.
_DRIFT = slice(len(TERMS))
_RESIDUAL = len(TERMS)
_TARGETS = slice(len(TERMS) + 1, None)


class JointKriging:
    """Fits a least-squares quadratic trend to mesh samples and kriges them as a single system."""

    def __init__(self, samples: DataFrame, mesh: Mesh):
        bound_exprs = (
            coalesce(agg_func(axis), lit(0))
            for axis in NODE_KEYS
            for agg_func in (F.min, F.max)
        )
        self._samples, *bounds = materialize_with_metrics(
            samples.select(*NODE_KEYS, "value"), *bound_exprs
        )
        self._mesh = mesh
        self._frame = _SampleBounds(*bounds)
        self._xy = self._frame.xy(*map(col, NODE_KEYS))
        self.trend = fit_trend(self._samples, *self._xy, "value")

    def fit_model(
        self, max_lag_m: float, ranges_m: Sequence[float]
    ) -> Spherical | None:
        """Fit a spherical model to the residuals. Return None if the trend is underdetermined."""
        if not self.trend.is_determined:
            return None
        residuals = self._samples.withColumn(
            "value", col("value") - self.trend.at(*self._xy)
        )
        moments = single_value_moments(residuals, "value")
        unscaled_model = fit_variogram_models(moments, self._mesh, max_lag_m, ranges_m)
        model = rescale_to_sill(unscaled_model, lit(self.trend.residual_variance))
        return Spherical(*model.select(*MODEL_COLUMNS).first())

    def predict(
        self, targets: DataFrame, model: Spherical | None, with_variance: bool = False
    ) -> DataFrame:
        """Add `n_samples`, `prediction` and optionally `variance`. Targets must be distinct.

        Estimates are null if the drift is underdetermined. One solve yields predictions for any
        number of targets, but each batch of variances requires its own solve.
        """
        with_counts = targets.withColumn(
            "n_samples", lit(self.trend.n_rows).cast("long")
        )
        estimate_columns = (
            ["prediction", "variance"] if with_variance else ["prediction"]
        )
        if model is None or not self.trend.is_determined:
            return with_counts.withColumns(
                {name: lit(None).cast("double") for name in estimate_columns}
            )

        positions = _iter_target_positions(targets) if with_variance else iter(())
        batches = iter(lambda: list(islice(positions, VARIANCES_PER_SOLVE)), [])
        system = _System(self._mesh, model, self._frame, self.trend, next(batches, []))
        solution_df, products = self._solve(system)
        # Generalised least squares correction to the trend, accounting for spatial correlation.
        correction = np.linalg.solve(
            products[_DRIFT, _DRIFT], products[_DRIFT, _RESIDUAL]
        )

        def compute_dual_weights(batch: Arrays) -> Arrays:
            solution = batch["solution"]
            return {
                **batch,
                "value": solution[:, _RESIDUAL] - solution[:, _DRIFT] @ correction,
            }

        def estimate(
            target_batch: Arrays, weights: np.ndarray, distance_m: np.ndarray
        ) -> Arrays:
            target_idx, offset_idx = np.nonzero(~np.isnan(weights))
            contributions = weights[target_idx, offset_idx] * model.covariance(
                distance_m[target_idx, offset_idx]
            )
            trend, drift = system.trend_and_drift(
                target_batch["lat"], target_batch["lon"]
            )
            residual = drift @ correction + np.bincount(
                target_idx, contributions, len(weights)
            )
            return {"prediction": trend + residual * system.deviation}

        weights_df = map_batches(
            solution_df,
            compute_dual_weights,
            "node_i bigint, node_j bigint, value double",
        )
        stencil = Stencil(self._mesh, model.range_m)
        predictions = apply_stencil(
            with_counts, weights_df, stencil, estimate, "prediction double"
        )
        if not with_variance:
            return predictions

        variance_dfs = [self._variances(system, products)]
        for batch in batches:
            batch_system = replace(system, places=batch)
            batch_solution_df, products = self._solve(batch_system)
            variance_dfs.append(materialize(self._variances(batch_system, products)))
            release(batch_solution_df)
        joined = predictions.join(
            reduce(lambda acc, df: acc.union(df), variance_dfs), ["lat", "lon"], "left"
        )
        return joined.select(*predictions.columns, "variance")

    def _solve(self, system: "_System") -> tuple[DataFrame, np.ndarray]:
        return solve_covariance(
            self._samples, system.right_hand_sides, self._mesh, system.model
        )

    def _variances(self, system: "_System", products: np.ndarray) -> DataFrame:
        lat, lon = np.reshape(system.places, (-1, 2)).T
        table = pa.table(
            {"lat": lat, "lon": lon, "variance": system.variances(products)}
        )
        return self._samples.sparkSession.createDataFrame(table)


@dataclass(frozen=True)
class _SampleBounds:
    """Bounding box of the samples, in mesh row and column indices."""

    south: int
    north: int
    west: int
    east: int

    def xy(self, i, j):
        """Normalise node indices (Spark columns or arrays) so the longer axis spans [-1, 1]."""
        size = max(self.north - self.south, self.east - self.west, 1)
        return (2 * j - self.west - self.east) / size, (
            2 * i - self.south - self.north
        ) / size


@dataclass(frozen=True)
class _System:
    """Kriging system parameters sent to executors. `places` holds the variance target positions."""

    mesh: Mesh
    model: Spherical
    frame: _SampleBounds
    trend: Trend
    places: Sequence[tuple[float, float]]

    @property
    def deviation(self) -> float:
        """Standard deviation used to normalise the residuals, or 1 if their variance is zero."""
        return math.sqrt(self.trend.residual_variance) or 1.0

    def trend_and_drift(
        self, lat: np.ndarray, lon: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Evaluate the fitted trend and the drift terms, which are orthonormal over the samples.

        The orthonormal basis keeps the system well conditioned even for nearly collinear samples.
        """
        xy = self.frame.xy(lat * self.mesh.per_degree, lon * self.mesh.per_degree)
        terms = np.column_stack(polynomial_terms(*xy))
        basis = np.linalg.inv(self.trend.factor) * math.sqrt(self.trend.n_rows)
        return terms @ self.trend.coefficients, terms @ basis

    def right_hand_sides(self, samples: Arrays) -> np.ndarray:
        """Build one row per sample: drift terms, residual and correlation with each target."""
        lat, lon = (samples[axis] / self.mesh.per_degree for axis in NODE_KEYS)
        trend, drift = self.trend_and_drift(lat, lon)
        offsets = np.column_stack([lat, lon])[:, None] - np.reshape(
            self.places, (-1, 2)
        )
        distance_m = self.mesh.metres(
            *np.moveaxis(offsets * self.mesh.per_degree, 2, 0)
        )
        correlations = self.model.covariance(distance_m) / self.model.sill
        return np.column_stack(
            [drift, (samples["value"] - trend) / self.deviation, correlations]
        )

    def variances(self, products: np.ndarray) -> np.ndarray:
        """Return the simple kriging variance plus the drift estimation variance for each target."""
        sill = self.model.sill
        _, drift = self.trend_and_drift(*np.reshape(self.places, (-1, 2)).T)
        drift_residual = drift.T - sill * products[_DRIFT, _TARGETS]
        drift_variance = np.sum(
            drift_residual * np.linalg.solve(products[_DRIFT, _DRIFT], drift_residual),
            axis=0,
        )
        return np.maximum(
            sill - sill**2 * products.diagonal()[_TARGETS] + drift_variance, 0
        )


def _iter_target_positions(targets: DataFrame) -> Iterator[tuple[float, float]]:
    """Stream the distinct valid target positions to the driver, one partition at a time."""
    return map(
        tuple,
        filter_valid_positions(targets)
        .select("lat", "lon")
        .distinct()
        .toLocalIterator(),
    )
