"""Counting statistics for alarm detection."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, try_divide, when

from gammatlas.functions.numeric import ColumnOrName, as_column

DEFAULT_SIGMAS = 3


def poisson_threshold(
    mean: ColumnOrName, sigmas: Column | float = DEFAULT_SIGMAS
) -> Column:
    """Return the alarm threshold: `mean` plus `sigmas` Poisson standard deviations, sqrt(mean)."""
    return as_column(mean) + sqrt(mean) * sigmas


def exceeds_poisson_threshold(
    count: ColumnOrName, mean: ColumnOrName, sigmas: Column | float = DEFAULT_SIGMAS
) -> Column:
    """Return true if `count` is strictly above the alarm threshold for `mean`."""
    return as_column(count) > poisson_threshold(mean, sigmas)


def background_count(cap: int) -> Column:
    """Return the gamma count if below `cap`, otherwise null, so aggregates skip high counts."""
    return when(col("gamma_cps") < cap, col("gamma_cps"))


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Aggregate non-null values into a weighted mean, or null if their total weight is zero."""
    value = as_column(value).cast("double")
    weight = as_column(weight)
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))
