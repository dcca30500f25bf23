"""The large-scale quadratic trend of a value over an area."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, sqrt

from gammatlas.functions.numeric import ColumnOrName, as_column
from gammatlas.operators.least_squares import (
    RANK_TOLERANCE,
    has_full_rank,
    triangular_factor,
)

TERMS = ("1", "x", "y", "xx", "xy", "yy")


def polynomial_terms(x, y, degree: int = 2) -> list:
    """The `TERMS` up to `degree`, of two columns or two arrays."""
    return [x * 0 + 1, x, y, x * x, x * y, y * y][: (degree + 1) * (degree + 2) // 2]


@dataclass(frozen=True)
class Trend:
    """A fitted surface, with the triangular `factor` of its terms over the rows that it fits."""

    coefficients: Sequence[float]
    factor: np.ndarray
    n_rows: int
    residual_variance: float

    @property
    def is_determined(self) -> bool:
        """Whether the positions tell the terms apart, as those of a straight path do not.

        If not, the coefficients are one choice of many, but the fitted values are still unique.
        """
        return has_full_rank(self.factor)

    def at(self, x: Column, y: Column) -> Column:
        """The fitted value."""
        return sum(
            term * c for c, term in zip(self.coefficients, polynomial_terms(x, y))
        )


def fit_trend(
    rows: DataFrame,
    x: Column,
    y: Column,
    value: ColumnOrName,
    weight: ColumnOrName | None = None,
) -> Trend:
    """Fit a quadratic surface by least squares in one pass. `x` and `y` should be of order 1."""
    scale = lit(1.0) if weight is None else sqrt(weight)
    columns = [scale * column for column in (*polynomial_terms(x, y), as_column(value))]
    factor, n_rows = triangular_factor(rows, columns)
    design, observed = factor[:, :-1], factor[:, -1]
    coefficients = np.linalg.lstsq(design, observed, rcond=RANK_TOLERANCE)[0]
    squared_error = np.sum((design @ coefficients - observed) ** 2)
    variance = squared_error / factor[0, 0] ** 2 if n_rows else math.nan
    return Trend(coefficients.tolist(), design[:-1], n_rows, float(variance))
