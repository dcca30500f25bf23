"""Jobs that report fleet activity by detector, time and location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit

from gammatlas.functions import clock
from gammatlas.geometry import Box, Period
from gammatlas.operators import summaries
from gammatlas.operators.cleaning import with_derived_columns
from gammatlas.operators.filters import (
    filter_readings,
    filter_has_detector_id,
    filter_valid_positions,
)
from gammatlas.operators.ranking import with_global_row_number, top_n
from gammatlas.operators.sessions import sessionize_readings
from gammatlas.operators.sketches import approx_distinct_nodes, find_heavy_hitters
from gammatlas.operators.weather import with_weather
from gammatlas.presets import ALL_TIME, CAMPUS, CAMPUS_PLANE, METRE_MESH, WEST_CAMPUS
from gammatlas.sources.schemas import EXPORT_COLUMNS
from gammatlas.sources.tables import Source, read_archive, read_weather


def busiest_and_quietest_days(
    spark: SparkSession, source: Source, *, area: Box = WEST_CAMPUS, n: int = 10
) -> DataFrame:
    """Rank the days with the most and fewest readings, joined with daily weather."""
    daily_counts = summaries.day_counts(
        filter_readings(read_archive(spark, source), area, ALL_TIME)
    )
    busiest = summaries.top_days(daily_counts, n).withColumn("ranking", lit("busiest"))
    quietest = summaries.top_days(daily_counts, n, quietest=True).withColumn(
        "ranking", lit("quietest")
    )
    day_label = clock.format_day_label("utc_day").alias("day_label")
    ranked = with_weather(busiest.union(quietest), read_weather(spark, source))
    return ranked.select(
        "ranking", "place", "utc_day", day_label, "n_readings", "weather"
    )


def day_counts(
    spark: SparkSession, source: Source, *, area: Box = WEST_CAMPUS
) -> DataFrame:
    """Count readings per day, joined with daily weather."""
    daily_counts = summaries.day_counts(
        filter_readings(read_archive(spark, source), area, ALL_TIME)
    )
    return with_weather(daily_counts, read_weather(spark, source))


def detector_counts(
    spark: SparkSession, source: Source, *, area: Box = CAMPUS
) -> DataFrame:
    """Count valid readings per detector."""
    return summaries.detector_counts(filter_readings(read_archive(spark, source), area))


def top_detectors(
    spark: SparkSession, source: Source, *, area: Box = CAMPUS, n: int = 10
) -> DataFrame:
    """Return the top `n` detectors by number of valid readings."""
    return summaries.rank_detectors(
        filter_readings(read_archive(spark, source), area), n
    )


def detector_profiles(
    spark: SparkSession, source: Source, *, area: Box = CAMPUS
) -> DataFrame:
    """Compute per-detector summary statistics for position, gamma count and timestamp."""
    readings = filter_has_detector_id(
        filter_readings(read_archive(spark, source), area)
    )
    return summaries.profile_measures(
        readings, ["lat", "lon", "gamma_cps", "epoch_s"], by=["detector_id"]
    )


def detector_describe(
    spark: SparkSession, source: Source, *, area: Box = CAMPUS
) -> DataFrame:
    """Return `describe()` statistics for the busiest detector, including derived columns."""
    readings = summaries.filter_busiest_detector(
        filter_readings(read_archive(spark, source), area)
    )
    enriched = with_derived_columns(readings.select(*EXPORT_COLUMNS))
    return enriched.withColumn("utc_day", col("utc_day").cast("string")).describe()


def busiest_detector_track(
    spark: SparkSession, source: Source, *, area: Box = CAMPUS
) -> DataFrame:
    """Assign row numbers to the busiest detector's readings in chronological order."""
    readings = summaries.filter_busiest_detector(
        filter_readings(read_archive(spark, source), area)
    )
    sort_columns = ["epoch_s", "lat", "lon", "gamma_cps"]
    return with_global_row_number(
        readings.select("detector_id", *sort_columns), sort_columns
    )


def preview_readings(spark: SparkSession, source: Source, *, n: int = 10) -> DataFrame:
    """Return the earliest `n` raw records, deterministically regardless of file layout."""
    sort_columns = ("epoch_s", "detector_id", "lat", "lon", "gamma_cps", "neutron_cps")
    return top_n(
        read_archive(spark, source), [asc_nulls_last(name) for name in sort_columns], n
    )


def detector_outings(
    spark: SparkSession, source: Source, *, area: Box = CAMPUS, gap_s: int = 300
) -> DataFrame:
    """Sessionize each detector's readings and report session length and count statistics."""
    readings = filter_has_detector_id(
        filter_readings(read_archive(spark, source), area, ALL_TIME)
    )
    return sessionize_readings(readings, CAMPUS_PLANE, gap_s)


def approx_daily_coverage(
    spark: SparkSession, source: Source, *, period: Period = ALL_TIME
) -> DataFrame:
    """Estimate the daily and cumulative distinct counts of one-metre mesh nodes visited."""
    return approx_distinct_nodes(
        filter_valid_positions(filter_readings(read_archive(spark, source, period))),
        METRE_MESH,
    )


def frequent_positions(
    spark: SparkSession, source: Source, *, one_in: int = 1000
) -> DataFrame:
    """Find heavy-hitter coordinates, which indicate stuck or default GPS fixes."""
    positions = find_heavy_hitters(
        filter_valid_positions(read_archive(spark, source)), ["lat", "lon"], one_in
    )
    return positions.withColumnRenamed("n_rows", "n_estimate")
