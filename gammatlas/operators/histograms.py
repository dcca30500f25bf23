"""Exact robust statistics of gamma counts, computed from their histogram.

Counts are small integers, so partial aggregation reduces a group of any size to a few hundred
distinct values before the shuffle. Quantiles and iterative sigma clipping then need no further
scan of the readings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from gammatlas.functions.counts import DEFAULT_SIGMAS, poisson_threshold, weighted_mean
from gammatlas.functions.numeric import ColumnOrName, as_column
from gammatlas.operators.lookup import LookupTable

TUKEY_FENCE = 1.5


def histogram(readings: DataFrame, by: Sequence[str], *aggregates: Column) -> DataFrame:
    """Return the reading count `n` and any extra aggregates per group and `gamma_cps` value."""
    return readings.groupBy(*by, "gamma_cps").agg(count("*").alias("n"), *aggregates)


def group_mean(value: ColumnOrName, by: Sequence[str]) -> Column:
    """Return a window expression for the group mean of non-null `value`, weighted by `n`."""
    value = as_column(value)
    group_window = Window.partitionBy(*by)
    non_null_count = when(value.isNotNull(), col("n"))
    return F.sum(value * non_null_count).over(group_window) / F.sum(
        non_null_count
    ).over(group_window)


def count_where(condition: Column) -> Column:
    """Return an aggregate that counts the readings in histogram rows matching `condition`."""
    return coalesce(F.sum(when(condition, col("n"))), lit(0))


def upper_fence(iqr_multiplier: float = TUKEY_FENCE) -> Column:
    """Return the upper Tukey fence (outlier threshold) from the `q1` and `q3` columns."""
    return col("q3") + iqr_multiplier * (col("q3") - col("q1"))


def nearest_rank_quartiles(readings: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `n_readings` and the nearest-rank quartiles `q1`, `q2` and `q3` per group."""
    quartiles = (
        F.min(when(4 * col("n_so_far") >= k * col("n_all"), col("gamma_cps"))).alias(
            f"q{k}"
        )
        for k in (1, 2, 3)
    )
    return (
        _cumulative_histogram(readings, by)
        .groupBy(*by)
        .agg(F.sum("n").alias("n_readings"), *quartiles)
    )


def iqr_caps(
    readings: DataFrame, by: Sequence[str], iqr_multiplier: float = TUKEY_FENCE
) -> DataFrame:
    """Compute interpolated quartiles and the upper fence `cap` per group.

    `n_background` and `avg_background` are the count and mean of the readings below the cap.
    """
    group_window = Window.partitionBy(*by)

    def value_at_rank(rank: Column) -> Column:
        return F.min(when(col("n_so_far") > rank, col("gamma_cps"))).over(group_window)

    def quantile(probability: float) -> Column:
        rank = probability * (col("n_all") - 1)
        low = value_at_rank(floor(rank))
        high = value_at_rank(ceil(rank))
        return low + (rank - floor(rank)) * (high.cast("double") - low)

    is_background = col("gamma_cps") < col("cap")
    return (
        _cumulative_histogram(readings, by)
        .withColumns({"q1": quantile(0.25), "q3": quantile(0.75)})
        .withColumn("cap", upper_fence(iqr_multiplier))
        .groupBy(*by, col("n_all").alias("n_readings"), "q1", "q3", "cap")
        .agg(
            count_where(is_background).alias("n_background"),
            weighted_mean(when(is_background, col("gamma_cps")), "n").alias(
                "avg_background"
            ),
        )
    )


def filter_below_caps(
    readings: DataFrame, caps: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Keep readings strictly below their group's `cap`, or the global cap if `by` is empty."""
    if not by:
        return readings.filter(col("gamma_cps") < caps.select("cap").scalar())
    with_caps = LookupTable(caps.select(*by, "cap"), by).join(readings)
    return with_caps.filter(col("gamma_cps") < col("cap")).select(*readings.columns)


def sigma_clip(
    readings: DataFrame, by: Sequence[str], sigmas: float = DEFAULT_SIGMAS
) -> DataFrame:
    """Sigma-clip each group to convergence and summarise the remaining readings.

    The remaining readings are always a prefix of the sorted histogram, and the alarm threshold
    never rises as that prefix shrinks. Clipping therefore converges at the highest value that does
    not exceed the threshold of its own prefix. The number of iterations can be derived from the
    few distinct thresholds above that value.
    """
    cumulative_window = Window.partitionBy(*by).orderBy("gamma_cps")
    running_mean = F.sum("gamma_sum").over(cumulative_window) / col("n_so_far")
    is_within_threshold = col("gamma_cps") <= col("level")
    max_retained_cps = F.max(when(is_within_threshold, col("gamma_cps"))).over(
        Window.partitionBy(*by)
    )
    thresholds = (
        _cumulative_histogram(readings, by)
        .withColumn("gamma_sum", col("gamma_cps") * col("n"))
        .withColumn("level", floor(poisson_threshold(running_mean, sigmas)))
        .withColumn("level", when(col("gamma_cps") > max_retained_cps, col("level")))
        .groupBy(*by, "level")
        .agg(
            F.sum("n").alias("n"),
            F.sum("gamma_sum").alias("gamma_sum"),
            F.min("gamma_cps").alias("lowest"),
        )
    )

    def apply_clip_step(acc: Column, step: Column) -> Column:
        next_state = struct(
            step["level"].alias("level"), (acc["passes"] + 1).alias("passes")
        )
        return when(step["lowest"] <= acc["level"], next_state).otherwise(acc)

    is_retained = isnull("level")
    steps = sort_array(
        collect_list(when(~is_retained, struct("level", "lowest"))), asc=False
    )
    initial_state = struct(lit(2**63 - 1).alias("level"), lit(0).alias("passes"))
    return thresholds.groupBy(*by).agg(
        F.sum("n").alias("n_readings"),
        count_where(is_retained).alias("n_remaining"),
        F.max(when(is_retained, col("gamma_sum") / col("n"))).alias("background"),
        aggregate(steps, initial_state, apply_clip_step)["passes"].alias("n_rounds"),
    )


def _cumulative_histogram(readings: DataFrame, by: Sequence[str]) -> DataFrame:
    group_window = Window.partitionBy(*by)
    return histogram(readings, by).withColumns(
        {
            "n_so_far": F.sum("n").over(group_window.orderBy("gamma_cps")),
            "n_all": F.sum("n").over(group_window),
        }
    )
