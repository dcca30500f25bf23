"""Alarm rules, each comparing readings against a different background estimate."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from gammatlas.functions import clock
from gammatlas.functions.counts import (
    DEFAULT_SIGMAS,
    background_count,
    exceeds_poisson_threshold,
    poisson_threshold,
    weighted_mean,
)
from gammatlas.functions.numeric import integer_divide
from gammatlas.geometry import CELL_KEYS, Grid
from gammatlas.operators.filters import filter_has_detector_id
from gammatlas.operators.histograms import count_where, group_mean, histogram
from gammatlas.operators.lookup import LookupTable
from gammatlas.operators.summaries import gamma_totals, with_aggregates
from gammatlas.session import get_shuffle_partitions
from gammatlas.sources.workspace import materialize_with_metrics

_TASK_ROWS = 2_000_000

# Rows are counted per hash bucket so that memory stays bounded for any number of time ranges.
# A bucket is a hot key if it alone would fill more than `_HOT_KEY_SHARE` of a task.
_TIME_RANGE_BUCKETS = 1 << 20
_HOT_KEY_SHARE = 0.25


def filter_above_poisson_threshold(
    readings: DataFrame, sigmas: float = DEFAULT_SIGMAS, by: Sequence[str] = ()
) -> DataFrame:
    """Return readings more than `sigmas` Poisson deviations above the global or group mean."""
    threshold_agg = {"trigger": poisson_threshold(avg("gamma_cps"), sigmas)}
    with_threshold = with_aggregates(readings, threshold_agg, by)
    return with_threshold.filter(col("gamma_cps") > col("trigger")).drop("trigger")


def filter_above_stddev_threshold(
    readings: DataFrame, sigmas: float = DEFAULT_SIGMAS
) -> DataFrame:
    """Return readings more than `sigmas` empirical standard deviations above the mean.

    Integer counts can fall exactly on the threshold, so it is computed with exact arithmetic.
    """
    n = col("n").cast("decimal(18,0)")
    count = col("gamma_cps")
    moments = histogram(readings, []).agg(
        F.sum(n), F.sum(n * count), F.sum(n * count * count)
    )
    n_readings, total, sum_squares = (int(moment or 0) for moment in moments.first())
    margin = math.isqrt(
        math.floor(Fraction(sigmas) ** 2 * (n_readings * sum_squares - total**2))
    )
    return readings.filter(count > (total + margin) // max(n_readings, 1))


def compute_alarm_rates(
    readings: DataFrame, by: Sequence[str], sigmas: float = DEFAULT_SIGMAS
) -> DataFrame:
    """Compute each group's mean count, the alarm threshold for that mean, and the alarm rate."""
    return (
        histogram(readings, by)
        .withColumn("mean_gamma", group_mean("gamma_cps", by))
        .groupBy(*by)
        .agg(
            F.sum("n").alias("n_readings"),
            F.max("mean_gamma").alias("mean_gamma"),
            poisson_threshold(F.max("mean_gamma"), sigmas).alias("threshold"),
            count_where(
                exceeds_poisson_threshold("gamma_cps", "mean_gamma", sigmas)
            ).alias("n_alarms"),
        )
        .withColumn("alarm_rate", col("n_alarms") / col("n_readings"))
    )


def find_cell_anomalies(
    readings: DataFrame, grid: Grid, cap: int, sigmas: float = DEFAULT_SIGMAS
) -> DataFrame:
    """Return cells with alarms relative to their own background, the mean of counts below `cap`.

    Cells with no counts below `cap` fall back to the global background.
    """
    time_bounds = F.min("epoch_s").alias("first_s"), F.max("epoch_s").alias("last_s")
    counts, global_background = materialize_with_metrics(
        histogram(readings.withColumns(grid.cell()), CELL_KEYS, *time_bounds),
        weighted_mean(background_count(cap), "n"),
    )
    cell_stats = {
        "background": group_mean(background_count(cap), CELL_KEYS),
        "n_readings": F.sum("n").over(Window.partitionBy(*CELL_KEYS)),
    }
    return (
        counts.withColumns(cell_stats)
        .withColumn("background", coalesce("background", lit(global_background)))
        .filter(exceeds_poisson_threshold("gamma_cps", "background", sigmas))
        .groupBy(*CELL_KEYS, *cell_stats)
        .agg(
            F.sum("n").alias("n_alarms"),
            F.max("gamma_cps").alias("peak_gamma"),
            F.min("first_s").alias("first_s"),
            F.max("last_s").alias("last_s"),
        )
    )


def find_transient_days(
    readings: DataFrame, grid: Grid, min_readings: int
) -> DataFrame:
    """Return days when a cell's mean count exceeds the alarm threshold of its other days' mean."""
    cell_window = Window.partitionBy(*CELL_KEYS)
    daily_totals = (
        readings.withColumns({**grid.cell(), "utc_day": clock.utc_day()})
        .groupBy(*CELL_KEYS, "utc_day")
        .agg(*gamma_totals())
    )
    n_other = F.sum("n_readings").over(cell_window) - col("n_readings")
    other_sum = F.sum("gamma_sum").over(cell_window) - col("gamma_sum")
    daily_means = daily_totals.select(
        *CELL_KEYS,
        "utc_day",
        col("n_readings").alias("n_day"),
        (col("gamma_sum") / col("n_readings")).alias("day_gamma"),
        n_other.alias("n_other"),
        try_divide(other_sum, n_other).alias("other_gamma"),
    )
    has_min_readings = least("n_day", "n_other") >= min_readings
    return daily_means.filter(
        has_min_readings & exceeds_poisson_threshold("day_gamma", "other_gamma")
    )


def filter_above_rolling_baseline(
    readings: DataFrame, lookback_s: int, min_baseline: int, task_rows: int = _TASK_ROWS
) -> DataFrame:
    """Return readings above the alarm threshold of their detector's previous `lookback_s` seconds.

    Adds `n_baseline` and `baseline_gamma`. Each detector's timeline is split into time ranges
    (`stretch`) that overlap the previous range by the lookback. These are repartitioned so that
    each task sorts at most about `task_rows` readings. Skewed ranges, such as those caused by a
    stuck clock, are pre-aggregated to one row per second, and the seconds containing an alarm are
    joined back to the readings. Other ranges skip pre-aggregation: their timestamps are nearly
    unique, so it would only fill a hash table.
    """
    range_s = 100 * lookback_s
    second_keys = ["detector_id", "epoch_s"]
    timestamp = col("epoch_s")
    baseline_cols = ["n_baseline", "baseline_gamma"]
    primary_range = integer_divide(timestamp, range_s)
    is_primary = col("stretch") == primary_range
    window = Window.partitionBy("stretch_bucket", "detector_id", "stretch").orderBy(
        timestamp
    )

    def rolling_total(aggregate: Column) -> Column:
        # Subtract two cumulative frames: they cost O(1) per row, while a sliding frame is re-summed.
        def cumulative_total(offset_s: int) -> Column:
            return aggregate.over(
                window.rangeBetween(Window.unboundedPreceding, offset_s)
            )

        return cumulative_total(-1) - coalesce(
            cumulative_total(-lookback_s - 1), lit(0)
        )

    def with_baseline(
        df: DataFrame, n_readings: Column, gamma_sum: Column
    ) -> DataFrame:
        n = rolling_total(n_readings)
        total = rolling_total(gamma_sum)
        with_totals = df.withColumns({"n_baseline": n, "baseline_sum": total})
        eligible = with_totals.filter(is_primary & (col("n_baseline") >= min_baseline))
        return eligible.withColumn(
            "baseline_gamma", try_divide("baseline_sum", "n_baseline")
        )

    range_ids = sequence(primary_range, integer_divide(timestamp + lookback_s, range_s))
    bucket = pmod(xxhash64("detector_id", "stretch"), lit(_TIME_RANGE_BUCKETS))
    bucketed = (
        filter_has_detector_id(readings)
        .withColumn("stretch", explode(range_ids))
        .withColumn("stretch_bucket", bucket)
    )
    n_regular, hot_buckets = _find_hot_keys(
        bucketed, "stretch_bucket", task_rows * _HOT_KEY_SHARE
    )
    is_hot = col("stretch_bucket").isin(hot_buckets)

    n_tasks = max(
        get_shuffle_partitions(readings.sparkSession), math.ceil(n_regular / task_rows)
    )
    regular_rows = bucketed.filter(~is_hot).repartition(n_tasks, "stretch_bucket")
    columns = [*second_keys, *readings.drop(*second_keys).columns, *baseline_cols]
    candidates = with_baseline(regular_rows, F.count("*"), F.sum("gamma_cps")).select(
        *columns
    )
    if hot_buckets:
        hot_rows = bucketed.filter(is_hot)
        second_totals = hot_rows.groupBy(*second_keys, "stretch", "stretch_bucket").agg(
            *gamma_totals(), F.max("gamma_cps").alias("peak")
        )
        alarm_seconds = (
            with_baseline(second_totals, F.sum("n_readings"), F.sum("gamma_sum"))
            .filter(exceeds_poisson_threshold("peak", "baseline_gamma"))
            .select(*second_keys, *baseline_cols)
        )
        hot_candidates = LookupTable(alarm_seconds, second_keys).join(
            hot_rows.filter(is_primary)
        )
        candidates = candidates.union(hot_candidates.select(*columns))
    return candidates.filter(exceeds_poisson_threshold("gamma_cps", "baseline_gamma"))


def find_coincident_minutes(readings: DataFrame, min_neutrons: int) -> DataFrame:
    """Return minutes when a detector's gamma and neutron sums both exceed its alarm thresholds."""
    minute_totals = readings.groupBy(
        "detector_id",
        clock.floor_to_interval("epoch_s", clock.MINUTE).alias("minute_s"),
    ).agg(*gamma_totals(), F.sum("neutron_cps").alias("neutron_sum"))
    channels = ("gamma", "neutron")
    detector_means = minute_totals.groupBy("detector_id").agg(
        *(
            (F.sum(f"{channel}_sum") / F.sum("n_readings")).alias(f"{channel}_mean")
            for channel in channels
        )
    )
    expected_counts = (
        (col("n_readings") * col(f"{channel}_mean")).alias(f"{channel}_expected")
        for channel in channels
    )
    return (
        minute_totals.filter(col("neutron_sum") >= min_neutrons)
        .join(detector_means, "detector_id")
        .select(*minute_totals.columns, *expected_counts)
        .filter(
            exceeds_poisson_threshold("gamma_sum", "gamma_expected")
            & exceeds_poisson_threshold("neutron_sum", "neutron_expected")
        )
    )


def _find_hot_keys(df: DataFrame, key: str, max_rows: float) -> tuple[int, list[int]]:
    """Return the number of non-hot rows and the hot keys (those with over `max_rows` rows)."""
    n = col("count")
    is_hot = col("count") > max_rows
    aggregates = F.sum(when(~is_hot, n)), collect_list(when(is_hot, col(key)))
    n_regular, hot_keys = df.groupBy(key).count().agg(*aggregates).first()
    return n_regular or 0, hot_keys
