"""Jobs that clean the readings archive and derive datasets from it."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if, lit

from gammatlas.functions.features import drift_terms, make_feature, make_point
from gammatlas.geometry import TILE_KEYS, Box, Period
from gammatlas.operators import cleaning, sampling
from gammatlas.operators.filters import filter_readings
from gammatlas.operators.tiles import all_tiles, assign_tiles
from gammatlas.presets import (
    BACKGROUND_CAP,
    CAMPUS,
    CAMPUS_PLANE,
    EXERCISE_AREA,
    JANUARY_TO_APRIL,
    MAP_ORIGIN,
    MAPPED_AREA,
    MARCH_11,
    NINE_TILES,
    SAMPLING_SEED,
    TILE_HALO,
    WEST_CAMPUS,
)
from gammatlas.sources.schemas import EXPORT_COLUMNS
from gammatlas.sources.sinks import write_parquet, write_text
from gammatlas.sources.tables import Source, read_archive
from gammatlas.sources.versioned import VersionedTable
from gammatlas.sources.workspace import resolve_output_folder

_log = logging.getLogger(__name__)


def clean_labelled_readings(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    area: Box = CAMPUS,
    view: str = "clean_readings",
) -> DataFrame:
    """Write cleaned readings partitioned by day and register them as a temp view.

    The output includes derived labels and rounded coordinates.
    """
    readings = filter_readings(read_archive(spark, source), area).select(
        *EXPORT_COLUMNS
    )
    table = VersionedTable(
        spark, resolve_output_folder(spark, output, "clean_readings"), "utc_day"
    )
    table.replace(cleaning.with_derived_columns(readings))
    clean_readings = table.read()
    clean_readings.createOrReplaceTempView(view)
    return clean_readings


def normalize_time_units(spark: SparkSession, source: Source) -> DataFrame:
    """Convert milli-, micro- and nanosecond timestamps to seconds so those rows are not dropped."""
    return cleaning.normalize_times(read_archive(spark, source))


def deduplicate_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate resent and conflicting records to one reading per detector and second."""
    return cleaning.deduplicate(read_archive(spark, source))


def fill_missing_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Impute missing counts and drop readings without valid coordinates."""
    return cleaning.fill_missing(read_archive(spark, source))


def reading_quality_report(
    spark: SparkSession, source: Source, *, area: Box = CAMPUS
) -> DataFrame:
    """Count duplicates and the readings rejected by each cleaning rule, per detector."""
    return cleaning.build_quality_report(
        read_archive(spark, source), area, BACKGROUND_CAP
    )


def area_period_extract(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    area: Box = EXERCISE_AREA,
    period: Period = JANUARY_TO_APRIL,
) -> DataFrame:
    """Export the readings for one area and period as text, for a source-search exercise."""
    readings = filter_readings(read_archive(spark, source, period), area).select(
        *EXPORT_COLUMNS
    )
    write_text(readings, resolve_output_folder(spark, output, "area_period_extract"))
    return readings


def day_sample(
    spark: SparkSession,
    source: Source,
    *,
    area: Box = WEST_CAMPUS,
    period: Period = MARCH_11,
    fraction: float = 0.1,
    seed: int = SAMPLING_SEED,
) -> DataFrame:
    """Sample one day's readings deterministically and report the population and sample sizes."""
    readings = filter_readings(read_archive(spark, source, period), area)
    counts = sampling.sample_report(readings, fraction, seed).first().asDict()
    _log.info("sampled %(sample_size)d of %(population)d readings", counts)
    sampled = sampling.sample(readings, fraction, seed).select(*EXPORT_COLUMNS)
    labelled = cleaning.with_derived_columns(sampled).drop("utc_day")
    return labelled.withColumns(
        {name: lit(n).cast("long") for name, n in counts.items()}
    )


def train_test_split(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    area: Box = WEST_CAMPUS,
    test_fraction: float = 0.1,
    seed: int = SAMPLING_SEED,
) -> DataFrame:
    """Write a deterministic train/test split of the cleaned readings, partitioned by subset."""
    readings = filter_readings(read_archive(spark, source), area).select(
        *EXPORT_COLUMNS
    )
    path = resolve_output_folder(spark, output, "train_test_split")
    return write_parquet(
        sampling.split(readings, test_fraction, seed), path, ["subset"]
    )


def point_features(
    spark: SparkSession, source: Source, *, area: Box = MAPPED_AREA
) -> DataFrame:
    """Convert background readings to point features in local metres, with their drift terms."""
    x, y = CAMPUS_PLANE.east_north(*MAP_ORIGIN)
    return filter_readings(
        read_archive(spark, source), area, cap=BACKGROUND_CAP
    ).select(
        "detector_id",
        "epoch_s",
        "lat",
        "lon",
        make_feature(make_point(x, y), "gamma_cps").alias("feature"),
        drift_terms(x, y).alias("drift"),
    )


def tiles_with_halo(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    halo: float = TILE_HALO,
) -> DataFrame:
    """Write background readings partitioned by map tile, and return per-tile statistics.

    Each tile includes a halo of nearby readings so it can be processed independently.
    """
    readings = filter_readings(read_archive(spark, source), cap=BACKGROUND_CAP)
    path = resolve_output_folder(spark, output, "tiles_with_halo")
    tiled_readings = write_parquet(
        assign_tiles(readings, NINE_TILES, halo), path, TILE_KEYS
    )
    tile_stats = tiled_readings.groupBy(*TILE_KEYS).agg(
        count_if("is_owned").alias("n_owned"),
        count_if(~col("is_owned")).alias("n_halo"),
        avg("gamma_cps").alias("avg_gamma"),
    )
    tiles = all_tiles(spark, NINE_TILES).join(tile_stats, list(TILE_KEYS), "left")
    return tiles.fillna({"n_owned": 0, "n_halo": 0})
