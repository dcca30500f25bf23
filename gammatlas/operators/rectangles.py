"""Orthogonal range counting, with a cost independent of the number of points in each rectangle."""

import math

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from gammatlas.functions.numeric import is_finite
from gammatlas.operators.groups import Arrays, apply_cogrouped, salt_skewed_groups
from gammatlas.operators.lookup import LookupTable
from gammatlas.operators.rasters import summed_area_table
from gammatlas.sources.workspace import materialize

RECTANGLE_COLUMNS = ("x_min", "y_min", "x_max", "y_max")

# Approximate row limit per task, applied separately to points and rectangles.
_ROWS_PER_TASK = 1_000_000


def normalize_corners(boxes: DataFrame) -> DataFrame:
    """Convert opposite corners `x1`, `y1`, `x2`, `y2` to `RECTANGLE_COLUMNS`, dropping non-finite boxes."""
    min_corner = least("x1", "x2"), least("y1", "y2")
    max_corner = greatest("x1", "x2"), greatest("y1", "y2")
    valid_boxes = boxes.filter(is_finite("x1", "y1", "x2", "y2"))
    return valid_boxes.select(*min_corner, *max_corner).toDF(*RECTANGLE_COLUMNS)


def count_points(
    points: DataFrame, boxes: DataFrame, task_rows: int = _ROWS_PER_TASK
) -> DataFrame:
    """Return each distinct rectangle with its `n_copies` and the `n_points` strictly inside it.

    The plane is split at quantiles into column and row bands with similar point counts. Each count
    is the sum of three parts: the rectangle's points in its two edge columns, its points in its two
    edge rows between those columns, and the fully covered interior cells, which are looked up in a
    summed-area table. This avoids joining individual points to rectangles.
    """
    valid_points = points.filter(is_finite("x", "y"))
    weighted_points = materialize(
        valid_points.groupBy("x", "y").agg(count("*").alias("weight"))
    )
    cuts = _quantile_cuts(weighted_points, task_rows // 2)
    weighted_points = _with_bands(weighted_points, cuts, {"x": "column", "y": "row"})
    deduplicated = (
        normalize_corners(boxes)
        .groupBy(*RECTANGLE_COLUMNS)
        .agg(count("*").alias("n_copies"))
    )
    band_columns = dict(
        zip(RECTANGLE_COLUMNS, ("first_column", "first_row", "last_column", "last_row"))
    )
    rectangles = materialize(_with_bands(deduplicated, cuts, band_columns))

    interior_counts = _count_in_interior(
        weighted_points, rectangles, len(cuts["x"]), len(cuts["y"])
    )
    edge_counts = _count_in_edge_bands(weighted_points, rectangles, task_rows).select(
        *interior_counts.columns
    )
    partial_counts = interior_counts.union(edge_counts)
    return partial_counts.groupBy(*deduplicated.columns).agg(
        F.sum("n_points").alias("n_points")
    )


def _quantile_cuts(points: DataFrame, points_per_band: int) -> dict[str, list[float]]:
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    n_bands = max(math.ceil(points.count() / points_per_band), parallelism)
    probabilities = [band / n_bands for band in range(1, n_bands + 1)]
    quantiles = points.approxQuantile(["x", "y"], probabilities, 0.1 / n_bands)
    return {axis: sorted(set(values)) or [0.0] for axis, values in zip("xy", quantiles)}


def _with_bands(
    df: DataFrame, cuts: dict[str, list[float]], band_columns: dict[str, str]
) -> DataFrame:
    """Bucketize coordinates into band indices.

    `band_columns` maps input to output columns. The first letter of an input name selects its axis.
    """
    splits = [
        [-math.inf, *cuts[coordinate[0]], math.inf] for coordinate in band_columns
    ]
    bucketizer = Bucketizer(
        splitsArray=splits,
        inputCols=list(band_columns),
        outputCols=list(band_columns.values()),
    )
    int_bands = {band: col(band).cast("int") for band in band_columns.values()}
    return bucketizer.transform(df).withColumns(int_bands)


def _count_in_edge_bands(
    points: DataFrame, rectangles: DataFrame, task_rows: int
) -> DataFrame:
    """Count each rectangle's points in each of its edge bands. Row bands have negative ids."""
    band_points = points.select(
        explode(array("column", -1 - col("row"))).alias("band"),
        "x",
        "y",
        "column",
        "weight",
    )
    edge_columns = array("first_column", "last_column")
    edge_rows = array(-1 - col("first_row"), -1 - col("last_row"))
    has_interior_columns = col("last_column") - col("first_column") > 1
    edge_bands = when(has_interior_columns, concat(edge_columns, edge_rows)).otherwise(
        edge_columns
    )
    queries = rectangles.withColumn("band", explode(array_distinct(edge_bands)))

    def count_in_band(query_batch: Arrays, point_batch: Arrays) -> Arrays:
        if query_batch["band"][0] >= 0:
            x_args = point_batch["x"], query_batch["x_min"], query_batch["x_max"]
        else:
            x_args = (
                point_batch["column"],
                query_batch["first_column"],
                query_batch["last_column"],
            )
        y_args = point_batch["y"], query_batch["y_min"], query_batch["y_max"]
        return {
            "n_points": _sum_weights_in_ranges(
                point_batch["weight"], _ranks(*x_args), _ranks(*y_args)
            )
        }

    # Salt both sides: quantiles cannot split points that share a coordinate or rectangles that share a band.
    band_points, queries = salt_skewed_groups(
        band_points, queries, ["band"], task_rows, "point_slice"
    )
    keys = ["band", "point_slice"]
    queries, band_points = salt_skewed_groups(
        queries, band_points, keys, task_rows, "rectangle_slice"
    )
    return apply_cogrouped(
        queries,
        band_points,
        [*keys, "rectangle_slice"],
        count_in_band,
        "n_points bigint",
    )


def _count_in_interior(
    points: DataFrame, rectangles: DataFrame, n_columns: int, n_rows: int
) -> DataFrame:
    """Return signed summed-area table lookups that add up to each rectangle's interior count.

    Every rectangle also gets a zero row, so those without interior cells are retained.
    """
    cells = points.groupBy("column", "row").agg(F.sum("weight").alias("weight"))
    prefix_sums = summed_area_table(
        cells, "weight", {"column": n_columns, "row": n_rows}
    )
    corners = (
        struct(
            column.alias("column"), row.alias("row"), lit(x_sign * y_sign).alias("sign")
        )
        for column, x_sign in ((col("last_column") - 1, 1), (col("first_column"), -1))
        for row, y_sign in ((col("last_row") - 1, 1), (col("first_row"), -1))
    )
    spans = col("last_column") - col("first_column"), col("last_row") - col("first_row")
    queries = rectangles.filter(least(*spans) > 1).select("*", inline(array(*corners)))
    corner_sums = LookupTable(prefix_sums, ["column", "row"]).join(queries)
    signed_sums = corner_sums.select(
        *rectangles.columns, (col("sign") * col("weight")).alias("n_points")
    )
    return signed_sums.union(rectangles.withColumn("n_points", lit(0)))


def _ranks(
    values: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Rank the values and convert each open interval (`low`, `high`) to a half-open range of ranks."""
    order = np.argsort(values)
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    start = np.searchsorted(values[order], low, side="right")
    return (
        rank,
        start,
        np.maximum(np.searchsorted(values[order], high, side="left"), start),
    )


def _sum_weights_in_ranges(
    weights: np.ndarray, x_ranks: tuple, y_ranks: tuple
) -> np.ndarray:
    """Sum the weights in each 2D rank range using a bottom-up merge-sort tree."""
    (x_rank, left, right), (y_rank, bottom, top) = x_ranks, y_ranks
    size = len(weights)
    totals = np.zeros(len(left), np.int64)
    while np.any(left < right):
        keys = x_rank * size + y_rank
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        x_rank = x_rank[order]
        y_rank = y_rank[order]
        weights = weights[order]
        prefix_sums = np.concatenate([[0], np.cumsum(weights)])
        for boundary, node in ((left, left), (right, right - 1)):
            unpaired = np.flatnonzero((left < right) & (boundary % 2 == 1))
            base = node[unpaired] * size
            totals[unpaired] += prefix_sums[np.searchsorted(keys, base + top[unpaired])]
            totals[unpaired] -= prefix_sums[
                np.searchsorted(keys, base + bottom[unpaired])
            ]
        x_rank = x_rank // 2
        left = (left + 1) // 2
        right = right // 2
    return totals
