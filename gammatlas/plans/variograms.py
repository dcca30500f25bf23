"""Variogram jobs that measure the spatial correlation of background radiation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, inline, lit

from gammatlas.geometry import NODE_KEYS, TILE_KEYS, Box, Period
from gammatlas.operators import variogram
from gammatlas.operators.cleaning import with_utc_day
from gammatlas.operators.filters import filter_readings
from gammatlas.operators.kriging.model import aggregate_mesh_samples, with_position
from gammatlas.operators.neighbours import find_close_pairs
from gammatlas.operators.sampling import nested_samples
from gammatlas.operators.tiles import with_tile
from gammatlas.operators.trend import fit_trend
from gammatlas.operators.variogram import MODEL_COLUMNS, node_moments
from gammatlas.presets import (
    ALL_TIME,
    BACKGROUND_CAP,
    CAMPUS,
    CAMPUS_PLANE,
    MAPPED_AREA,
    MARCH_11,
    MARCH_20,
    METRE_MESH,
    NINE_TILES,
    SAMPLING_SEED,
    SOUTH_WEST_TILE,
    TEN_METRE_MESH,
    WEST_CAMPUS,
)
from gammatlas.sources.tables import Source, read_archive
from gammatlas.sources.workspace import materialize, materialize_with_metrics

# Maximum lag for the one-metre distance bins. A fitted model's range can be up to twice this.
MAX_LAG_M = 30

_SAMPLE_PERCENTAGES = (1, 10, 100)
_CURVE_STEP_M = 5


def tile_day_variogram(
    spark: SparkSession,
    source: Source,
    *,
    area: Box = SOUTH_WEST_TILE,
    period: Period = MARCH_20,
    max_lag_m: int = MAX_LAG_M,
) -> DataFrame:
    """Compute the semivariogram of one tile on one day, with its fitted spherical model."""
    readings = filter_readings(
        read_archive(spark, source, period), area, cap=BACKGROUND_CAP
    )
    return _fit_models(readings, max_lag_m).select(inline("bins"), *MODEL_COLUMNS)


def variogram_sample_sweep(
    spark: SparkSession,
    source: Source,
    *,
    area: Box = WEST_CAMPUS,
    period: Period = MARCH_11,
    seed: int = SAMPLING_SEED,
) -> DataFrame:
    """Fit the model to 1%, 10% and 100% of one day's readings to measure sampling error."""
    readings = filter_readings(read_archive(spark, source, period), area)
    samples = nested_samples(readings, _SAMPLE_PERCENTAGES, seed)
    rates = spark.range(1).select(
        explode(lit(list(_SAMPLE_PERCENTAGES))).alias("sample_pct")
    )
    models = _fit_models(samples, MAX_LAG_M, ["sample_pct"])
    models, population_size = materialize_with_metrics(models, F.max("n_readings"))
    return rates.join(models, "sample_pct", "left").select(
        "sample_pct",
        lit(population_size or 0).cast("long").alias("population"),
        coalesce("n_readings", lit(0)).alias("sample_size"),
        coalesce("n_pairs", lit(0)).alias("n_pairs"),
        *MODEL_COLUMNS,
    )


def full_day_variogram(
    spark: SparkSession,
    source: Source,
    *,
    area: Box = MAPPED_AREA,
    period: Period = MARCH_11,
    max_lag_m: int = MAX_LAG_M,
) -> DataFrame:
    """Compute the semivariogram of a full day and area from all pairs, without sampling."""
    return variogram.empirical_variogram(
        _load_node_moments(spark, source, area, period), METRE_MESH, max_lag_m
    )


def directional_variogram(
    spark: SparkSession,
    source: Source,
    *,
    area: Box = MAPPED_AREA,
    period: Period = MARCH_11,
) -> DataFrame:
    """Compute semivariograms in four directions to check for anisotropy."""
    nodes = _load_node_moments(spark, source, area, period)
    return variogram.variogram_by_direction(nodes, METRE_MESH, MAX_LAG_M)


def detrended_variogram(
    spark: SparkSession,
    source: Source,
    *,
    area: Box = MAPPED_AREA,
    period: Period = MARCH_11,
) -> DataFrame:
    """Compute the residual semivariogram after removing the quadratic trend, as kriging assumes."""
    nodes = with_position(
        materialize(_load_node_moments(spark, source, area, period)), METRE_MESH
    )
    x, y = (metres / 1000 for metres in CAMPUS_PLANE.east_north(area.south, area.west))
    trend = fit_trend(nodes, x, y, col("total") / col("n"), weight="n")
    residuals = variogram.detrend_moments(nodes, trend.at(x, y))
    return variogram.empirical_variogram(residuals, METRE_MESH, MAX_LAG_M)


def daily_variogram_models(
    spark: SparkSession,
    source: Source,
    *,
    area: Box = MAPPED_AREA,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Fit a spherical model per day to assess how stable the spatial structure is."""
    readings = with_utc_day(
        filter_readings(read_archive(spark, source, period), area, cap=BACKGROUND_CAP)
    )
    return _fit_models(readings, MAX_LAG_M, ["utc_day"]).drop("bins")


def tile_variogram_curves(
    spark: SparkSession, source: Source, *, period: Period = MARCH_11
) -> DataFrame:
    """Fit a spherical model to each of the nine tiles on one day, and tabulate its curve."""
    readings = filter_readings(
        read_archive(spark, source, period), MAPPED_AREA, cap=BACKGROUND_CAP
    )
    models = _fit_models(with_tile(readings, NINE_TILES), MAX_LAG_M, TILE_KEYS).filter(
        col("n_pairs") > 0
    )
    curves = variogram.model_curves(models, range(0, 2 * MAX_LAG_M + 1, _CURVE_STEP_M))
    return curves.select(*TILE_KEYS, "h_m", "n_pairs", *MODEL_COLUMNS, "semivariance")


def variogram_cloud(
    spark: SparkSession, source: Source, *, period: Period = ALL_TIME
) -> DataFrame:
    """Return each day's nearby pairs of ten-metre samples, with their distance and semivariance."""
    archive = read_archive(spark, source, period)
    readings = with_utc_day(filter_readings(archive, CAMPUS, cap=BACKGROUND_CAP))
    samples = materialize(aggregate_mesh_samples(readings, TEN_METRE_MESH, ["utc_day"]))
    coord_cols = (
        TEN_METRE_MESH.degrees(f"{node_key}_{suffix}").alias(f"{axis}_{suffix}")
        for suffix in "ab"
        for axis, node_key in zip(("lat", "lon"), NODE_KEYS)
    )
    half_sq_diff = (F.pow(col("value_a") - col("value_b"), 2) / 2).alias("half_sq_diff")
    pairs = find_close_pairs(samples, TEN_METRE_MESH, MAX_LAG_M, ["utc_day"])
    return pairs.select("utc_day", *coord_cols, "distance_m", half_sq_diff)


def approx_archive_variogram(
    spark: SparkSession,
    source: Source,
    *,
    area: Box = CAMPUS,
    bin_m: float = 10,
    n_bins: int = 30,
) -> DataFrame:
    """Estimate the long-range semivariogram of the full archive, up to 300 metres by default."""
    readings = filter_readings(read_archive(spark, source), area, cap=BACKGROUND_CAP)
    return variogram.long_range_variogram(readings, METRE_MESH, bin_m, n_bins)


def _load_node_moments(
    spark: SparkSession, source: Source, area: Box, period: Period
) -> DataFrame:
    readings = filter_readings(
        read_archive(spark, source, period), area, cap=BACKGROUND_CAP
    )
    return node_moments(readings, METRE_MESH)


def _fit_models(
    readings: DataFrame, max_lag_m: int, by: Sequence[str] = ()
) -> DataFrame:
    nodes = node_moments(readings, METRE_MESH, by)
    ranges_m = range(1, 2 * max_lag_m + 1)
    return variogram.fit_variogram_models(nodes, METRE_MESH, max_lag_m, ranges_m, by=by)
