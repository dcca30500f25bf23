"""Jobs that characterise natural background radiation, the baseline for source detection."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, when

from gammatlas.functions import clock
from gammatlas.geometry import CELL_KEYS, Box
from gammatlas.operators import histograms, summaries
from gammatlas.operators.calibration import calibrate_gains
from gammatlas.operators.cleaning import with_utc_day
from gammatlas.operators.filters import filter_readings, filter_has_detector_id
from gammatlas.operators.learning import AdditiveModel, Effect
from gammatlas.operators.trend import TERMS, fit_trend
from gammatlas.operators.weather import UNKNOWN_WEATHER, compare_weather, with_weather
from gammatlas.presets import (
    ALL_TIME,
    BACKGROUND_CAP,
    CAMPUS,
    CAMPUS_PLANE,
    CAMPUS_TIME_ZONE,
    COARSE_GRID,
    FINE_GRID,
    MAP_ORIGIN,
    MAPPED_AREA,
)
from gammatlas.sources.sinks import write_parquet
from gammatlas.sources.tables import Source, read_archive, read_weather
from gammatlas.sources.workspace import materialize, resolve_output_folder

# Detector and location are correlated, so refit the detector effect after the fine-grid effect.
_BACKGROUND_EFFECTS = (
    Effect(CELL_KEYS, 2),
    Effect(("detector_id",), 20),
    Effect(("weather", "part_of_day"), 300),
    Effect(("fine_lat_key", "fine_lon_key"), 4),
    Effect(("detector_id",), 20),
)


def background_summary(
    spark: SparkSession, source: Source, *, area: Box = CAMPUS
) -> DataFrame:
    """Report the mean count, its standard deviation and both alarm thresholds."""
    return summaries.background_stats(
        filter_readings(read_archive(spark, source), area)
    )


def background_by_weather(
    spark: SparkSession, source: Source, *, area: Box = CAMPUS
) -> DataFrame:
    """Compare background level and reading volume across weather conditions."""
    readings = filter_readings(
        read_archive(spark, source), area, ALL_TIME, BACKGROUND_CAP
    )
    return compare_weather(readings, read_weather(spark, source))


def hourly_background_cycle(
    spark: SparkSession,
    source: Source,
    *,
    area: Box = CAMPUS,
    zone: str = CAMPUS_TIME_ZONE,
) -> DataFrame:
    """Report background level and reading volume by local weekday and hour."""
    readings = filter_readings(
        read_archive(spark, source), area, ALL_TIME, BACKGROUND_CAP
    )
    return summaries.weekly_cycle(readings, zone)


def iqr_background_caps(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    area: Box = CAMPUS,
) -> DataFrame:
    """Compute each detector's IQR-based background cap, and save the readings below it."""
    readings = filter_has_detector_id(
        filter_readings(read_archive(spark, source), area)
    )
    caps = materialize(histograms.iqr_caps(readings, ["detector_id"]))
    background = histograms.filter_below_caps(readings, caps, ["detector_id"])
    write_parquet(
        background, resolve_output_folder(spark, output, "iqr_background_caps")
    )
    return caps


def filter_iqr(
    spark: SparkSession,
    source: Source,
    *,
    area: Box = CAMPUS,
    spread: float = histograms.TUKEY_FENCE,
) -> DataFrame:
    """Filter out high outliers using a single fleet-wide IQR-based cap."""
    readings = filter_readings(read_archive(spark, source), area)
    return histograms.filter_below_caps(
        readings, histograms.iqr_caps(readings, [], spread), []
    )


def approx_cell_quartiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute quartiles and an outlier-robust background cap per ten-metre cell."""
    readings = filter_readings(read_archive(spark, source), CAMPUS).withColumns(
        FINE_GRID.cell()
    )
    quartiles = histograms.nearest_rank_quartiles(readings, CELL_KEYS)
    return quartiles.withColumn("cap", histograms.upper_fence())


def sigma_clipped_background(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each cell's background by sigma clipping to convergence, without a fixed cap."""
    readings = filter_readings(read_archive(spark, source), CAMPUS).withColumns(
        COARSE_GRID.cell()
    )
    return histograms.sigma_clip(readings, CELL_KEYS)


def detector_gain_calibration(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each detector's relative gain, so that counts are comparable across detectors."""
    readings = filter_has_detector_id(
        filter_readings(read_archive(spark, source), CAMPUS, cap=BACKGROUND_CAP)
    )
    return calibrate_gains(readings, COARSE_GRID)


def quadratic_trend_fit(
    spark: SparkSession, source: Source, *, area: Box = MAPPED_AREA
) -> DataFrame:
    """Fit a quadratic surface to the background, with x and y in kilometres east and north."""
    readings = filter_readings(read_archive(spark, source), area, cap=BACKGROUND_CAP)
    x, y = (metres / 1000 for metres in CAMPUS_PLANE.east_north(*MAP_ORIGIN))
    trend = fit_trend(readings, x, y, "gamma_cps")
    is_determined = lit(trend.is_determined)
    term_index = col("id").cast("int")
    return spark.range(len(TERMS), numPartitions=1).select(
        lit(list(TERMS))[term_index].alias("term"),
        when(is_determined, lit(trend.coefficients)[term_index]).alias("coefficient"),
        lit(trend.n_rows).cast("long").alias("n_readings"),
        when(is_determined, math.sqrt(trend.residual_variance)).alias("rmse"),
    )


def background_regression(
    spark: SparkSession, source: Source, *, held_out_every: int = 5
) -> DataFrame:
    """Fit a background model on location, detector, hour and weather, and predict held-out days."""
    readings = filter_readings(
        read_archive(spark, source), CAMPUS, ALL_TIME, BACKGROUND_CAP
    )
    feature_columns = {
        **COARSE_GRID.cell(),
        **{f"fine_{name}": key for name, key in FINE_GRID.cell().items()},
        "part_of_day": floor(clock.hour_of_day() / 4),
    }
    features = with_weather(
        with_utc_day(readings), read_weather(spark, source), UNKNOWN_WEATHER
    )
    features = features.withColumns(feature_columns)
    is_held_out = clock.epoch_day() % held_out_every == 0
    model = AdditiveModel.fit(features.filter(~is_held_out), _BACKGROUND_EFFECTS)
    predictions = model.predict(features.filter(is_held_out))
    return predictions.select(
        "detector_id", "epoch_s", "lat", "lon", "gamma_cps", "prediction"
    )
