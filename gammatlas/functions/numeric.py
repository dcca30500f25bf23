"""Numeric column helpers: finiteness checks, clamping, integer division and decimal rounding."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    expr,
    floor,
    greatest,
    least,
    lit,
    raise_error,
    signum,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. Columns are returned unchanged."""
    return col(value) if isinstance(value, str) else value


def double_array(values: Iterable[float]) -> Column:
    """Build an array literal of finite doubles in a single JVM call, regardless of length."""
    return expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions, lit(False))


def is_finite(*values: ColumnOrName) -> Column:
    """Return true if no value is NaN or infinite. Nulls propagate, so filters drop those rows."""
    return all_of(F.abs(value) < float("inf") for value in values)


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp a non-null `value` to the closed interval [`low`, `high`]."""
    return least(greatest(value, lit(low)), lit(high))


def integer_divide(value: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero. Exact for all 64-bit values."""
    return call_function("div", as_column(value), lit(divisor))


def to_double(text: ColumnOrName, strict: bool = True) -> Column:
    """Cast a string to double. Non-numeric input fails the job if `strict`, else becomes null."""
    text = as_column(text)
    parsed = text.try_cast("double")
    if not strict:
        return parsed
    parse_error = raise_error(concat(lit("not a number: "), text))
    return when(text.isNotNull() & parsed.isNull(), parse_error).otherwise(parsed)


def to_fixed_point(value: ColumnOrName, places: int) -> Column:
    """Convert a coordinate to integer units of 10^-places, rounding half away from zero.

    Rounding applies to the printed decimal value. This matches Spark's `round` without building a
    decimal per row: a double prints as at least the midpoint between two units if and only if it
    is at least the double nearest to that midpoint.
    """
    value, scale = as_column(value), float(10**places)
    truncated = floor(F.abs(value) * scale)
    rounded = truncated + (F.abs(value) >= (truncated + 0.5) / scale).cast("long")
    return signum(value).cast("long") * rounded


def round_coordinate(value: ColumnOrName, places: int = 5) -> Column:
    """Round a coordinate's printed value half away from zero. Five places is about one metre."""
    return to_fixed_point(value, places) / float(10**places)
