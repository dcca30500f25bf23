"""Closed-form curve fitting, which fits any number of groups in a single query."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    greatest,
    least,
    lit,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from gammatlas.functions.numeric import ColumnOrName, as_column, double_array

# The sum of the weights, and the weighted sums of x, y and their products.
REGRESSION_SUMS = ("w", "x", "y", "xx", "xy", "yy")


def nonnegative_line(sums: Column) -> Column:
    """Fit a line to non-negative data by weighted non-negative least squares.

    `sums` is a struct with the `REGRESSION_SUMS` fields. Returns `struct<error, intercept, slope>`,
    which sorts by the sum of squared errors. The optimum is the unconstrained fit if that is
    feasible and otherwise has one zero coefficient, so three candidates cover every case.
    """
    w, x, y, xx, xy, yy = (sums[name] for name in REGRESSION_SUMS)
    zero = lit(0.0)

    def score_candidate(intercept: Column, slope: Column) -> Column:
        a = greatest(intercept, zero)
        b = greatest(slope, zero)
        error = yy + a * (a * w - 2 * y) + b * (b * xx + 2 * (a * x - xy))
        return struct(error.alias("error"), a.alias("intercept"), b.alias("slope"))

    unconstrained_slope = try_divide(w * xy - x * y, w * xx - x * x)
    return least(
        score_candidate(
            try_divide(y - unconstrained_slope * x, w), unconstrained_slope
        ),
        score_candidate(try_divide(y, w), zero),
        score_candidate(zero, try_divide(xy, xx)),
    )


def spherical_curve(distance: Column, range_m: Column) -> Column:
    """Evaluate the unit spherical model: 0 at distance 0, rising to 1 at and beyond the range."""
    t = least(distance / range_m, lit(1.0))
    return t * (1.5 - 0.5 * t * t)


def spherical_semivariance(distance: ColumnOrName) -> Column:
    """Evaluate each row's model (`nugget`, `psill`, `range_m`) at `distance`; 0 at distance 0."""
    distance = as_column(distance)
    semivariance = col("nugget") + col("psill") * spherical_curve(
        distance, col("range_m")
    )
    return when(distance == 0, 0.0).otherwise(semivariance)


def fit_spherical(bins: ColumnOrName, ranges_m: Sequence[float]) -> Column:
    """Fit a spherical variogram model to an array of `struct<n_pairs, lag_m, semivariance>`.

    For a fixed range the model is linear in `spherical_curve`, so each candidate range is solved
    exactly, weighting bins by pair count, and the best fit is selected. Returns a struct with
    `nugget`, `psill` and `range_m`, or null if there are no bins.
    """
    bins = as_column(bins)

    def fit_for_range(range_m: Column) -> Column:
        def accumulate(sums: Column, lag_bin: Column) -> Column:
            w = lag_bin["n_pairs"].cast("double")
            y = lag_bin["semivariance"]
            x = spherical_curve(lag_bin["lag_m"], range_m)
            terms = zip(
                REGRESSION_SUMS, (w, w * x, w * y, w * x * x, w * x * y, w * y * y)
            )
            return struct(*((sums[name] + term).alias(name) for name, term in terms))

        initial_sums = struct(*(lit(0.0).alias(name) for name in REGRESSION_SUMS))
        line = aggregate(bins, initial_sums, accumulate, nonnegative_line)
        return struct(line.alias("line"), range_m.alias("range_m"))

    def to_model_params(fit: Column) -> Column:
        return struct(
            fit["line"]["error"].alias("error"),
            fit["range_m"].alias("range_m"),
            fit["line"]["intercept"].alias("nugget"),
            fit["line"]["slope"].alias("psill"),
        )

    fits = transform(double_array(ranges_m), fit_for_range)
    return when(size(bins) > 0, array_min(transform(fits, to_model_params)))
