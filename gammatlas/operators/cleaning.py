"""Enrichment, cleaning and data quality reporting for raw readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, isnull, lit, struct, when

from gammatlas.functions import clock
from gammatlas.functions.numeric import round_coordinate
from gammatlas.geometry import GLOBE, Box
from gammatlas.operators.filters import filter_valid_positions, filter_valid_counts
from gammatlas.operators.summaries import scalar_aggregate
from gammatlas.sources.schemas import READING_COLUMNS


def with_rounded_position(readings: DataFrame, places: int = 5) -> DataFrame:
    """Add `rounded_lat` and `rounded_lon`. Expects readings with valid coordinates."""
    rounded_cols = {
        f"rounded_{axis}": round_coordinate(axis, places) for axis in ("lat", "lon")
    }
    return readings.withColumns(rounded_cols)


def with_utc_day(readings: DataFrame) -> DataFrame:
    """Add `utc_day`, which is null where the timestamp is implausible."""
    return readings.withColumn(
        "utc_day", when(clock.is_plausible_timestamp(), clock.utc_day())
    )


def with_derived_columns(readings: DataFrame) -> DataFrame:
    """Add `utc_day`, `day_label`, `time_of_day` and the rounded position."""
    label_cols = {
        "day_label": clock.format_day_label("utc_day"),
        "time_of_day": when(clock.is_plausible_timestamp(), clock.time_of_day()),
    }
    return with_rounded_position(with_utc_day(readings).withColumns(label_cols))


def normalize_times(readings: DataFrame) -> DataFrame:
    """Convert `epoch_s` to seconds, keeping the original in `raw_time` and its unit in `time_unit`."""
    with_raw_time = readings.withColumn("raw_time", col("epoch_s"))
    return with_raw_time.withColumns(
        {
            "epoch_s": clock.to_epoch_seconds("raw_time"),
            "time_unit": clock.infer_time_unit("raw_time"),
        }
    )


def count_duplicates(readings: DataFrame) -> DataFrame:
    """Return the distinct readings with their occurrence count in `n_copies`."""
    return readings.groupBy(*READING_COLUMNS).agg(count("*").alias("n_copies"))


def deduplicate(readings: DataFrame) -> DataFrame:
    """Keep one reading per detector and second, adding `n_copies` and distinct `n_versions`.

    The version with the highest gamma count is kept so that no alarm is lost. Ties are broken by
    position, then neutron count.
    """
    dedup_keys = ["detector_id", "epoch_s"]
    deduplicated = (
        count_duplicates(readings.dropna(subset=dedup_keys))
        .groupBy(*dedup_keys)
        .agg(
            F.max(struct("gamma_cps", "lat", "lon", "neutron_cps")).alias("best"),
            F.sum("n_copies").alias("n_copies"),
            count("*").alias("n_versions"),
        )
    )
    return deduplicated.select("*", "best.*").select(
        *READING_COLUMNS, "n_copies", "n_versions"
    )


def fill_missing(readings: DataFrame) -> DataFrame:
    """Keep readings with valid positions and impute null counts, flagging them with `was_missing`.

    `gamma` defaults to the mean of the valid counts, and `neutron_cps` to its typical value, 0.
    """
    valid_readings = filter_valid_positions(readings)
    mean_gamma = scalar_aggregate(filter_valid_counts(valid_readings), avg("gamma_cps"))
    return valid_readings.select(
        "detector_id",
        "lat",
        "lon",
        "epoch_s",
        coalesce(col("gamma_cps").cast("double"), mean_gamma).alias("gamma"),
        coalesce("neutron_cps", lit(0)).alias("neutron_cps"),
        (isnull("gamma_cps") | isnull("neutron_cps")).alias("was_missing"),
    )


def build_quality_report(readings: DataFrame, campus: Box, cap: int) -> DataFrame:
    """Return per-detector counts of total rows, rows by first failed cleaning rule, and duplicates."""
    rules = {
        "n_no_position": GLOBE.covers() & ((col("lat") != 0) | (col("lon") != 0)),
        "n_off_campus": campus.contains(),
        "n_bad_count": col("gamma_cps") > 0,
        "n_bad_time": clock.is_plausible_timestamp(),
        "n_high": col("gamma_cps") < cap,
    }
    failures = (
        when(~rule.eqNullSafe(True), index) for index, rule in enumerate(rules.values())
    )
    classified = count_duplicates(readings).withColumn(
        "fate", coalesce(*failures, lit(len(rules)))
    )
    outcome_counts = (
        F.sum(when(col("fate") == index, col("n_copies")).otherwise(0)).alias(name)
        for index, name in enumerate([*rules, "n_background"])
    )
    return classified.groupBy("detector_id").agg(
        F.sum("n_copies").alias("n_rows"),
        *outcome_counts,
        F.sum(col("n_copies") - 1).alias("n_repeats"),
    )
