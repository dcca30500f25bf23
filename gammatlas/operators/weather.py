"""Manually recorded daily weather and its effect on background radiation.

Rain affects the background by washing radon daughters out of the air.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    lower,
    nullif,
    sqrt,
    trim,
)

from gammatlas.functions import clock
from gammatlas.operators.summaries import gamma_totals, pooled_mean
from gammatlas.sources.workspace import materialize_with_metrics

UNKNOWN_WEATHER = "unknown"


def daily_labels(observations: DataFrame) -> DataFrame:
    """Return one lowercase `weather` label per `utc_day`, using the first in sort order on conflict."""
    min_day, max_day = (
        clock.utc_day(lit(epoch_s))
        for epoch_s in (clock.MIN_EPOCH_S, clock.MAX_EPOCH_S)
    )
    label = nullif(lower(trim("weather")), lit(""))
    return (
        observations.filter(col("obs_date").between(min_day, max_day))
        .groupBy(col("obs_date").alias("utc_day"))
        .agg(F.min(label).alias("weather"))
    )


def with_weather(
    df: DataFrame, observations: DataFrame, default: str | None = None
) -> DataFrame:
    """Left join `weather` on `utc_day`, filling nulls with `default`. Preserves the row count."""
    # The plausible time range spans fewer than 12,000 days, which bounds the broadcast size.
    labelled = df.join(broadcast(daily_labels(observations)), "utc_day", "left")
    return labelled.withColumn("weather", coalesce("weather", lit(default)))


def compare_weather(readings: DataFrame, observations: DataFrame) -> DataFrame:
    """Summarize readings by weather label.

    Returns day and reading counts, mean, standard deviation and the ratio to the overall mean.
    """
    sum_of_squares = F.sum(F.pow("gamma_cps", 2)).alias("squares")
    by_day = readings.groupBy(clock.utc_day().alias("utc_day"))
    daily_totals, overall_mean = materialize_with_metrics(
        by_day.agg(*gamma_totals(), sum_of_squares), pooled_mean()
    )
    variance = F.sum("squares") / F.sum("n_readings") - F.pow(pooled_mean(), 2)
    return (
        with_weather(daily_totals, observations, UNKNOWN_WEATHER)
        .groupBy("weather")
        .agg(
            count("*").alias("n_days"),
            F.sum("n_readings").alias("n_readings"),
            pooled_mean().alias("avg_gamma"),
            sqrt(greatest(variance, lit(0.0))).alias("stddev_gamma"),
        )
        .withColumn("ratio_to_all", col("avg_gamma") / overall_mean)
    )
