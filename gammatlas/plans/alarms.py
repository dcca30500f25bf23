"""Jobs that detect alarms using campus-wide thresholds or local spatial and temporal baselines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gammatlas.functions.counts import DEFAULT_SIGMAS, exceeds_poisson_threshold
from gammatlas.geometry import Box, Period
from gammatlas.operators import alarms
from gammatlas.operators.cleaning import with_rounded_position, with_utc_day
from gammatlas.operators.corroboration import corroborate
from gammatlas.operators.filters import filter_readings, filter_has_detector_id
from gammatlas.operators.kriging.local import krige_nearby
from gammatlas.operators.kriging.model import aggregate_mesh_samples
from gammatlas.operators.lookup import LookupTable
from gammatlas.presets import (
    ALL_TIME,
    BACKGROUND_CAP,
    CAMPUS,
    CAMPUS_PLANE,
    COARSE_GRID,
    FINE_GRID,
    MAPPED_AREA,
    MARCH_11,
    NEIGHBOURHOOD_M,
    STANDARD_MODEL,
    TEN_METRE_MESH,
)
from gammatlas.sources.sinks import write_text
from gammatlas.sources.tables import Source, read_archive
from gammatlas.sources.workspace import materialize, resolve_output_folder

_READING_COLUMNS = ("detector_id", "epoch_s", "lat", "lon", "gamma_cps")


def poisson_alarms(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    area: Box = CAMPUS,
    sigmas: float = DEFAULT_SIGMAS,
) -> DataFrame:
    """Find and save readings more than `sigmas` Poisson standard deviations above the mean."""
    alarm_readings = alarms.filter_above_poisson_threshold(
        filter_readings(read_archive(spark, source), area), sigmas
    )
    return _save_alarms(
        alarm_readings, resolve_output_folder(spark, output, "poisson_alarms")
    )


def stddev_alarms(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    area: Box = CAMPUS,
    sigmas: float = DEFAULT_SIGMAS,
) -> DataFrame:
    """Find and save readings more than `sigmas` empirical standard deviations above the mean."""
    alarm_readings = alarms.filter_above_stddev_threshold(
        filter_readings(read_archive(spark, source), area), sigmas
    )
    return _save_alarms(
        alarm_readings, resolve_output_folder(spark, output, "stddev_alarms")
    )


def local_background_anomalies(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_TIME,
    sigmas: float = DEFAULT_SIGMAS,
) -> DataFrame:
    """Report ten-metre cells with readings above the cell's own alarm threshold."""
    readings = filter_readings(read_archive(spark, source, period), CAMPUS)
    return alarms.find_cell_anomalies(readings, FINE_GRID, BACKGROUND_CAP, sigmas)


def kriged_background_alarms(
    spark: SparkSession,
    source: Source,
    *,
    area: Box = MAPPED_AREA,
    period: Period = MARCH_11,
) -> DataFrame:
    """Detect alarms in `period` against a background kriged from all earlier readings.

    No alarm is raised where the predicted background is null or below one count per second.
    """
    archive = read_archive(spark, source)
    history = filter_readings(
        archive, area, Period(ALL_TIME.after_s, period.after_s + 1), BACKGROUND_CAP
    )
    readings = materialize(
        filter_readings(read_archive(spark, source, period), area).select(
            *_READING_COLUMNS
        )
    )
    positions = readings.groupBy("lat", "lon").agg(F.max("gamma_cps").alias("peak"))
    samples = aggregate_mesh_samples(history, TEN_METRE_MESH)
    alarm_positions = (
        krige_nearby(
            positions, samples, TEN_METRE_MESH, STANDARD_MODEL, NEIGHBOURHOOD_M
        )
        .filter(
            (col("prediction") >= 1) & exceeds_poisson_threshold("peak", "prediction")
        )
        .select("lat", "lon", col("prediction").alias("background"))
    )
    candidate_readings = LookupTable(alarm_positions, ["lat", "lon"]).join(readings)
    alarm_readings = candidate_readings.filter(
        exceeds_poisson_threshold("gamma_cps", "background")
    )
    return alarm_readings.select(*_READING_COLUMNS, "background")


def detector_day_alarm_rates(
    spark: SparkSession,
    source: Source,
    *,
    area: Box = CAMPUS,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Compute three-sigma alarm rates per detector and day, to control for gain and weather."""
    readings = filter_has_detector_id(
        filter_readings(read_archive(spark, source, period), area)
    )
    return alarms.compute_alarm_rates(
        with_utc_day(readings), ["detector_id", "utc_day"]
    )


def rolling_baseline_alarms(
    spark: SparkSession, source: Source, *, lookback_s: int = 60, min_baseline: int = 10
) -> DataFrame:
    """Flag spikes above each detector's rolling baseline, including readings with no position."""
    readings = filter_has_detector_id(
        filter_readings(read_archive(spark, source), period=ALL_TIME)
    )
    alarm_readings = alarms.filter_above_rolling_baseline(
        readings, lookback_s, min_baseline
    )
    return alarm_readings.select(*_READING_COLUMNS, "n_baseline", "baseline_gamma")


def corroborated_alarms(
    spark: SparkSession, source: Source, *, radius_m: float = 30, within_s: int = 60
) -> DataFrame:
    """Check each alarm for a concurrent one from another nearby detector, to rule out glitches."""
    readings = filter_has_detector_id(
        filter_readings(read_archive(spark, source), CAMPUS, ALL_TIME)
    )
    return corroborate(
        alarms.filter_above_poisson_threshold(readings),
        CAMPUS_PLANE,
        radius_m,
        within_s,
    )


def transient_cell_days(
    spark: SparkSession, source: Source, *, min_readings: int = 5
) -> DataFrame:
    """Find cells elevated on only one day, suggesting a mobile source rather than stonework."""
    readings = filter_readings(read_archive(spark, source), CAMPUS, ALL_TIME)
    return alarms.find_transient_days(readings, COARSE_GRID, min_readings)


def neutron_gamma_coincidences(
    spark: SparkSession, source: Source, *, min_neutrons: int = 3
) -> DataFrame:
    """Find minutes in which a detector recorded both neutrons and above-baseline gamma counts."""
    readings = filter_has_detector_id(
        filter_readings(read_archive(spark, source), period=ALL_TIME)
    )
    return alarms.find_coincident_minutes(
        readings.filter(col("neutron_cps") >= 0), min_neutrons
    )


def _save_alarms(alarm_readings: DataFrame, path: str) -> DataFrame:
    output_df = materialize(
        with_rounded_position(alarm_readings.select("lat", "lon", "gamma_cps"))
    )
    write_text(output_df, path)
    return output_df
