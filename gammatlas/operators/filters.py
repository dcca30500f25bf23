"""Row filters on raw columns, eligible for predicate pushdown. Nulls fail every filter."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_from_unix_date, lit

from gammatlas.functions.clock import DAY
from gammatlas.geometry import GLOBE, Box, Period


def filter_valid_counts(readings: DataFrame) -> DataFrame:
    """Keep readings with a positive gamma count, since a working detector never reports zero."""
    return readings.filter(col("gamma_cps") > 0)


def filter_below_cap(readings: DataFrame, cap: float) -> DataFrame:
    """Keep readings whose gamma count is strictly below `cap`."""
    return readings.filter(col("gamma_cps") < cap)


def within(
    readings: DataFrame, box: Box, lat: str = "lat", lon: str = "lon"
) -> DataFrame:
    """Keep readings strictly inside `box`."""
    return readings.filter(box.contains(lat, lon))


def filter_valid_positions(readings: DataFrame) -> DataFrame:
    """Keep readings with a valid latitude and longitude."""
    return readings.filter(GLOBE.covers())


def filter_by_period(readings: DataFrame, period: Period) -> DataFrame:
    """Keep readings strictly inside `period`, with partition pruning on `utc_day` if present."""
    if "utc_day" in readings.columns:
        day_bounds = period.after_s // DAY, period.before_s // DAY
        date_bounds = (date_from_unix_date(lit(day)) for day in day_bounds)
        readings = readings.filter(
            col("utc_day").between(*date_bounds) | col("utc_day").isNull()
        )
    return readings.filter(period.contains())


def filter_has_detector_id(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null `detector_id`."""
    return readings.filter(col("detector_id").isNotNull())


def filter_by_detector(readings: DataFrame, detector_id: str | Column) -> DataFrame:
    """Keep readings from one detector. The id match is case- and whitespace-sensitive."""
    return readings.filter(col("detector_id") == detector_id)


def filter_readings(
    readings: DataFrame,
    box: Box | None = None,
    period: Period | None = None,
    cap: float | None = None,
) -> DataFrame:
    """Keep readings with valid counts, optionally filtered by `box`, `period` and `cap`."""
    readings = filter_valid_counts(readings)
    if box is not None:
        readings = within(readings, box)
    if period is not None:
        readings = filter_by_period(readings, period)
    return readings if cap is None else filter_below_cap(readings, cap)
