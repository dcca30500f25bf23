"""Summary statistics for readings, overall and by detector or day."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    size,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
    weekday,
    when,
)

from gammatlas.functions import clock
from gammatlas.functions.counts import DEFAULT_SIGMAS, poisson_threshold
from gammatlas.operators.filters import filter_by_detector, filter_has_detector_id
from gammatlas.operators.lookup import LookupTable
from gammatlas.operators.ranking import top_n


def scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over `df` as a scalar subquery, usable in any query without a join."""
    return df.agg(aggregate).scalar()


def with_aggregates(
    df: DataFrame, aggregates: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add per-group or global aggregates to each row without moving a group to one partition."""
    if not by:
        return df.withColumns(
            {name: scalar_aggregate(df, agg) for name, agg in aggregates.items()}
        )
    # Wrapping the join key in a struct makes the join null-safe.
    keyed = df.withColumn("group_key", struct(*by))
    per_group = keyed.groupBy("group_key").agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return LookupTable(per_group, ["group_key"]).join(keyed).drop("group_key")


def gamma_totals() -> list[Column]:
    """Return the additive aggregates `n_readings` and `gamma_sum`, which can be rolled up later."""
    return [count("*").alias("n_readings"), F.sum("gamma_cps").alias("gamma_sum")]


def pooled_mean() -> Column:
    """Return an aggregate that rolls up `gamma_totals` rows into the mean count per reading."""
    return F.sum("gamma_sum") / F.sum("n_readings")


def background_stats(
    readings: DataFrame, by: Sequence[str] = (), sigmas: float = DEFAULT_SIGMAS
) -> DataFrame:
    """Compute the mean count, population standard deviation and an alarm threshold from each."""
    stats = readings.groupBy(*by).agg(
        count("*").alias("n_readings"),
        avg("gamma_cps").alias("mean_gamma"),
        stddev_pop("gamma_cps").alias("stddev_gamma"),
    )
    thresholds = {
        "poisson_trigger": poisson_threshold("mean_gamma", sigmas),
        "stddev_trigger": col("mean_gamma") + sigmas * col("stddev_gamma"),
    }
    return stats.withColumns(thresholds)


def day_counts(readings: DataFrame) -> DataFrame:
    """Count readings per `utc_day`. Expects readings with plausible timestamps."""
    return readings.groupBy(clock.utc_day().alias("utc_day")).agg(
        count("*").alias("n_readings")
    )


def top_days(days: DataFrame, n: int, quietest: bool = False) -> DataFrame:
    """Return the `n` busiest or quietest days from `day_counts`, breaking ties by earliest day."""
    return top_n(
        days, [asc("n_readings") if quietest else desc("n_readings"), "utc_day"], n
    )


def detector_counts(readings: DataFrame) -> DataFrame:
    """Count readings per detector, excluding readings without a detector ID."""
    return (
        filter_has_detector_id(readings)
        .groupBy("detector_id")
        .agg(count("*").alias("n_readings"))
    )


def rank_detectors(readings: DataFrame, n: int) -> DataFrame:
    """Return the `n` detectors with the most readings, breaking ties by smallest ID."""
    return top_n(detector_counts(readings), [desc("n_readings"), "detector_id"], n)


def filter_busiest_detector(readings: DataFrame) -> DataFrame:
    """Filter to the detector with the most readings."""
    return filter_by_detector(
        readings, rank_detectors(readings, 1).select("detector_id").scalar()
    )


def profile_measures(
    df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min and max per group and `measure`."""

    def describe(measure: str) -> Column:
        value = col(measure).cast("double")
        is_constant = (count(value) > 1) & (F.min(value) == F.max(value))
        return struct(
            lit(measure).alias("measure"),
            count(value).alias("n_values"),
            avg(value).alias("mean_value"),
            when(is_constant, 0.0).otherwise(stddev_samp(value)).alias("stddev_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    stats = df.groupBy(*by).agg(array(*map(describe, measures)).alias("measures"))
    return stats.select(*by, inline("measures"))


def compare_estimates(
    estimates: Mapping[str, DataFrame], key: Sequence[str]
) -> DataFrame:
    """Compute the bias, MAE and RMSE of `prediction` against `value` for each `method`.

    Only keys with a prediction from every method are scored.
    """
    error = (col("prediction") - col("value")).alias("error")
    errors_per_method = (
        df.dropna().select(
            *key, struct(lit(method).alias("method"), error).alias("miss")
        )
        for method, df in estimates.items()
    )
    return (
        reduce(lambda acc, df: acc.union(df), errors_per_method)
        .groupBy(*key)
        .agg(collect_list("miss").alias("misses"))
        .filter(size("misses") == len(estimates))
        .select(inline("misses"))
        .groupBy("method")
        .agg(
            count("*").alias("n_scored"),
            avg("error").alias("bias"),
            avg(F.abs("error")).alias("mae"),
            sqrt(avg(F.pow("error", 2))).alias("rmse"),
        )
    )


def weekly_cycle(readings: DataFrame, time_zone: str) -> DataFrame:
    """Count readings and days, and average `gamma_cps`, per local weekday (Monday = 1) and hour."""
    # UTC offsets are multiples of 15 minutes, so pre-aggregate into 15-minute buckets and convert
    # each bucket to local time.
    bucket = clock.floor_to_interval("epoch_s", 15 * clock.MINUTE).alias("quarter_s")
    local_s = clock.to_local_epoch("quarter_s", time_zone)
    bucket_totals = readings.groupBy(bucket).agg(*gamma_totals())
    return (
        bucket_totals.withColumn("local_day", clock.utc_day(local_s))
        .groupBy(
            (weekday("local_day") + 1).alias("local_weekday"),
            clock.hour_of_day(local_s).alias("local_hour"),
        )
        .agg(
            F.sum("n_readings").alias("n_readings"),
            count_distinct("local_day").alias("n_days"),
            pooled_mean().alias("avg_gamma"),
        )
    )
