"""Date, time-of-day and unit conversions for Unix timestamps."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    dayofmonth,
    from_utc_timestamp,
    lit,
    lpad,
    month,
    pmod,
    timestamp_seconds,
    unix_seconds,
    when,
    year,
)

from gammatlas.functions.numeric import ColumnOrName, as_column, integer_divide

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Plausible timestamps range from September 2001 (inclusive) to May 2033 (exclusive).
MIN_EPOCH_S = 10**9
MAX_EPOCH_S = 2 * 10**9

TICKS_PER_SECOND = {"s": 1, "ms": 10**3, "us": 10**6, "ns": 10**9}


def is_plausible_timestamp(
    timestamp: ColumnOrName = "epoch_s", unit: str = "s"
) -> Column:
    """Return true if the timestamp, interpreted in `unit`, is within the plausible range."""
    timestamp = as_column(timestamp)
    ticks = TICKS_PER_SECOND[unit]
    return (timestamp >= MIN_EPOCH_S * ticks) & (timestamp < MAX_EPOCH_S * ticks)


def infer_time_unit(timestamp: ColumnOrName) -> Column:
    """Infer a timestamp's unit from its magnitude: 's', 'ms', 'us', 'ns' or 'unknown'."""
    candidates = (
        when(is_plausible_timestamp(timestamp, unit), unit) for unit in TICKS_PER_SECOND
    )
    return coalesce(*candidates, lit("unknown"))


def to_epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to epoch seconds, rounding down. Return null if its unit is unknown."""
    return coalesce(
        *(
            when(
                is_plausible_timestamp(timestamp, unit),
                integer_divide(timestamp, ticks),
            )
            for unit, ticks in TICKS_PER_SECOND.items()
        )
    )


def floor_to_interval(epoch_s: ColumnOrName, interval_s: int) -> Column:
    """Round a timestamp down to a multiple of `interval_s`."""
    return as_column(epoch_s) - pmod(epoch_s, lit(interval_s))


def epoch_day(epoch_s: ColumnOrName = "epoch_s") -> Column:
    """Convert a plausible timestamp to days since the Unix epoch."""
    return integer_divide(epoch_s, DAY).try_cast("int")


def utc_day(epoch_s: ColumnOrName = "epoch_s") -> Column:
    """Return the UTC date of a plausible timestamp."""
    return date_from_unix_date(epoch_day(epoch_s))


def hour_of_day(epoch_s: ColumnOrName = "epoch_s") -> Column:
    """Return the hour of the day, from 0 to 23."""
    return integer_divide(pmod(epoch_s, lit(DAY)), HOUR).cast("int")


def to_local_epoch(epoch_s: ColumnOrName, time_zone: str) -> Column:
    """Shift a timestamp so that its UTC date and hour match wall-clock time in `time_zone`."""
    return unix_seconds(from_utc_timestamp(timestamp_seconds(epoch_s), time_zone))


def format_day_label(day: ColumnOrName) -> Column:
    """Format a date as dd-MM-yyyy with a trailing space, as used in exported reports."""
    parts = (
        _pad_two_digits(dayofmonth(day)),
        _pad_two_digits(month(day)),
        year(day).cast("string"),
    )
    return concat(concat_ws("-", *parts), when(as_column(day).isNotNull(), " "))


def time_of_day(epoch_s: ColumnOrName = "epoch_s", time_zone: str = "UTC") -> Column:
    """Format a plausible timestamp as HH:mm:ss in `time_zone`."""
    seconds = (
        as_column(epoch_s) if time_zone == "UTC" else to_local_epoch(epoch_s, time_zone)
    )
    return concat(
        _pad_two_digits(hour_of_day(seconds)),
        lit(":"),
        _pad_two_digits(integer_divide(seconds % HOUR, MINUTE)),
        lit(":"),
        _pad_two_digits(seconds % MINUTE),
    )


def _pad_two_digits(number: Column) -> Column:
    return lpad(number.cast("string"), 2, "0")
