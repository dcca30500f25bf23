"""Spherical semivariogram model and helpers for preparing kriging samples."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit, try_divide, when

from gammatlas.functions.numeric import ColumnOrName, as_column
from gammatlas.geometry import NODE_KEYS, Mesh
from gammatlas.operators.variogram import MODEL_COLUMNS

# A residual variance below this is treated as rounding error from an exact fit.
_MIN_VARIANCE = 1e-20


@dataclass(frozen=True)
class Spherical:
    """A spherical semivariogram: 0 at distance 0, then rising from `nugget` to `nugget + psill`."""

    nugget: float
    psill: float
    range_m: float

    def __post_init__(self):
        if min(self.nugget, self.psill) < 0 or min(self.sill, self.range_m) <= 0:
            raise ValueError(
                f"{self} needs a positive sill and range, and no negative part"
            )

    @property
    def sill(self) -> float:
        """The semivariance beyond the range, equal to the variance of a single value."""
        return self.nugget + self.psill

    def covariance(self, distance_m: np.ndarray) -> np.ndarray:
        """Return the sill minus the semivariance, which is exactly 0 beyond the range."""
        t = np.minimum(distance_m / self.range_m, 1)
        return self.psill * (1 - t * (1.5 - 0.5 * t * t)) + self.nugget * (
            distance_m == 0
        )


def aggregate_mesh_samples(
    readings: DataFrame, mesh: Mesh, by: Sequence[str] = ()
) -> DataFrame:
    """Average `gamma_cps` per group and mesh node into `value`.

    Duplicate positions would make the covariance matrix singular.
    """
    grouped = readings.withColumns(mesh.node()).groupBy(*by, *NODE_KEYS)
    return grouped.agg(avg("gamma_cps").alias("value"))


def with_position(samples: DataFrame, mesh: Mesh) -> DataFrame:
    """Add the `lat` and `lon` of each sample's node."""
    return samples.withColumns(
        {"lat": mesh.degrees("node_i"), "lon": mesh.degrees("node_j")}
    )


def with_model(df: DataFrame, model: Spherical | None) -> DataFrame:
    """Add the model's `nugget`, `psill` and `range_m` as columns, or nulls if `model` is None."""
    return df.withColumns(
        {name: lit(getattr(model, name, None)).cast("double") for name in MODEL_COLUMNS}
    )


def rescale_to_sill(models: DataFrame, variance: ColumnOrName) -> DataFrame:
    """Rescale fitted models so the sill equals `variance`, a more reliable estimate than the fit.

    A missing fit falls back to a pure nugget model. The sill defaults to 1 if the variance is zero.
    """
    sill = when(as_column(variance) > _MIN_VARIANCE, as_column(variance)).otherwise(1.0)
    nugget_ratio = coalesce(
        try_divide("nugget", col("nugget") + col("psill")), lit(1.0)
    )
    return models.withColumns(
        {
            "nugget": sill * nugget_ratio,
            "psill": sill * (1 - nugget_ratio),
            "range_m": coalesce("range_m", lit(1.0)),
        }
    )
