"""Points, point features and drift terms as native nested columns."""

from pyspark.sql import Column
from pyspark.sql.functions import array, struct

from gammatlas.functions.numeric import ColumnOrName, as_column


def make_point(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Build a `struct<x, y>` of doubles, where x increases eastwards and y northwards."""
    return struct(
        as_column(x).cast("double").alias("x"), as_column(y).cast("double").alias("y")
    )


def make_feature(location: ColumnOrName, value: ColumnOrName) -> Column:
    """Build a `struct<point, value>` from a location and its measured value."""
    return struct(
        as_column(location).alias("point"),
        as_column(value).cast("double").alias("value"),
    )


def drift_terms(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the non-constant terms of a quadratic surface: x, y, x^2, xy, y^2."""
    x, y = as_column(x), as_column(y)
    return array(x, y, x * x, x * y, y * y)
