"""Raster operations on images stored as sparse pixel DataFrames.

The first aggregation reduces input rows to pixels, so all downstream work is bounded by the canvas
size.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    isnotnull,
    lead,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from gammatlas.functions.colours import (
    HEAT_RAMP,
    Colour,
    interpolate_colour,
    rgba,
    composite_source_over,
)
from gammatlas.functions.numeric import double_array, integer_divide
from gammatlas.geometry import PIXEL_KEYS, Canvas
from gammatlas.operators.groups import repartition_by_keys
from gammatlas.operators.summaries import gamma_totals
from gammatlas.sources.workspace import materialize_with_metrics

WHITE = (255, 255, 255, 255)
GREEN_CHANNEL = 1


def rasterize_points(
    points: DataFrame,
    canvas: Canvas,
    *aggregates: Column,
    lon: str = "x",
    lat: str = "y"
) -> DataFrame:
    """Group points by pixel and apply `aggregates`, defaulting to the count `n_points`."""
    return (
        points.filter(canvas.box.covers(lat, lon))
        .groupBy(canvas.px(lon).alias("px"), canvas.py(lat).alias("py"))
        .agg(*(aggregates or [count("*").alias("n_points")]))
    )


def rasterize_readings(readings: DataFrame, canvas: Canvas) -> DataFrame:
    """Aggregate readings into `n_readings` and `gamma_sum` per pixel."""
    return rasterize_points(readings, canvas, *gamma_totals(), lon="lon", lat="lat")


def rasterize_rectangles(rectangles: DataFrame, canvas: Canvas) -> DataFrame:
    """Return each covered pixel with `n_covering`, the number of rectangles that cover it.

    Corners must be normalized. Each rectangle emits only four corner deltas regardless of its area,
    and a 2D prefix sum fills in the interior.
    """
    box = canvas.box
    overlaps_x = (col("x_max") >= box.west) & (col("x_min") <= box.east)
    is_visible = overlaps_x & (col("y_max") >= box.south) & (col("y_min") <= box.north)
    corners = (
        struct(px.alias("px"), py.alias("py"), lit(x_sign * y_sign).alias("change"))
        for px, x_sign in ((canvas.px("x_min"), 1), (canvas.px("x_max") + 1, -1))
        for py, y_sign in ((canvas.py("y_max"), 1), (canvas.py("y_min") + 1, -1))
    )
    deltas = (
        rectangles.filter(is_visible)
        .select(inline(array(*corners)))
        .groupBy(*PIXEL_KEYS)
        .agg(F.sum("change").alias("n_covering"))
    )
    return summed_area_table(
        deltas, "n_covering", {"py": canvas.height, "px": canvas.width}
    )


def summed_area_table(
    cells: DataFrame, value_col: str, sizes: Mapping[str, int]
) -> DataFrame:
    """Compute the summed-area table (2D prefix sum) of `value_col` over a sparse grid.

    `sizes` maps the two axes to their lengths. Cells with a zero total are omitted. The result is
    partitioned by the first axis, so downstream operations keyed on it need no extra shuffle.
    """
    first_axis, second_axis = sizes
    for axis, partition_key in ((first_axis, second_axis), (second_axis, first_axis)):
        window = Window.partitionBy(partition_key).orderBy(axis)
        runs = repartition_by_keys(
            cells.filter(col(axis) < sizes[axis]), partition_key
        ).select(
            partition_key,
            axis,
            (lead(axis, default=sizes[axis]).over(window) - 1).alias("run_end"),
            F.sum(value_col).over(window).alias(value_col),
        )
        run_indices = explode(sequence(axis, "run_end")).alias(axis)
        cells = runs.filter(col(value_col) != 0).select(
            partition_key, run_indices, value_col
        )
    return cells


def gaussian_blur(
    pixels: DataFrame,
    canvas: Canvas,
    radius: int,
    layers: Mapping[str, str],
    keep: Sequence[str] = (),
    normalize: bool = True,
) -> DataFrame:
    """Apply a Gaussian blur with a standard deviation of `radius / 3`.

    `layers` maps input columns to output columns. The kernel sums to 1, or peaks at 1 if `normalize`
    is false. The numeric columns in `keep` pass through and are 0 on pixels added by the blur. The
    convolution is separable: the horizontal and vertical passes each run within the partition that
    holds the row or column, so the exploded pixels are never shuffled.
    """
    weights = [
        math.exp(-4.5 * (offset / radius) ** 2) for offset in range(-radius, radius + 1)
    ]
    kernel = double_array(
        weight / (sum(weights) if normalize else 1) for weight in weights
    )
    pixels = pixels.select(
        *PIXEL_KEYS, *keep, *(col(src).alias(dst) for src, dst in layers.items())
    )
    is_centre = (col("tap") == radius).cast("int")
    for axis, partition_key, size in (
        ("px", "py", canvas.width),
        ("py", "px", canvas.height),
    ):
        pixels = (
            repartition_by_keys(pixels, partition_key)
            .select("*", posexplode(kernel).alias("tap", "tap_weight"))
            .withColumn(axis, col(axis) + col("tap") - radius)
            .filter(col(axis).between(0, size - 1))
            .groupBy(*PIXEL_KEYS)
            .agg(
                *(F.sum(col(name) * is_centre).alias(name) for name in keep),
                *(
                    F.sum(col(name) * col("tap_weight")).alias(name)
                    for name in layers.values()
                ),
            )
        )
    return pixels


def with_heat(pixels: DataFrame, value_col: str) -> DataFrame:
    """Add `heat`, which is `value_col` normalized by its maximum."""
    pixels, max_value = materialize_with_metrics(pixels, F.max(value_col))
    return pixels.withColumn("heat", col(value_col) / max_value)


def paint_heat(pixels: DataFrame, ramp: Sequence[Colour] = HEAT_RAMP) -> DataFrame:
    """Add `rgba` by mapping each pixel's `heat` onto the colour ramp."""
    return pixels.withColumn("rgba", interpolate_colour("heat", ramp))


def paint_points(
    pixels: DataFrame,
    colour: Colour = WHITE,
    fading_channel: int | None = GREEN_CHANNEL,
) -> DataFrame:
    """Add `rgba` from `colour`, scaling `fading_channel` (if set) down to 0 at the maximum `n_points`."""
    if fading_channel is None:
        return pixels.withColumn("rgba", rgba(*colour))
    pixels, max_points = materialize_with_metrics(pixels, F.max("n_points"))
    return pixels.withColumn("rgba", _point_colour(colour, fading_channel, max_points))


def overlay_points(
    background: DataFrame, value_col: str, points: DataFrame
) -> DataFrame:
    """Composite a point layer over a heatmap of `value_col` in `background`.

    Returns the pixels of both layers with `heat`, `n_points` and `rgba`. A pixel missing from one
    layer has 0 in that layer's column.
    """
    unioned = background.select(*PIXEL_KEYS, value_col).unionByName(
        points, allowMissingColumns=True
    )
    merged = unioned.groupBy(*PIXEL_KEYS).agg(
        *(F.max(name).alias(name) for name in (value_col, "n_points"))
    )
    pixels, max_value, max_points = materialize_with_metrics(
        merged, F.max(value_col), F.max("n_points")
    )
    layers = pixels.select(
        *PIXEL_KEYS, (col(value_col) / max_value).alias("heat"), "n_points"
    ).withColumns(
        {
            "back": when(isnotnull("heat"), interpolate_colour("heat", HEAT_RAMP)),
            "front": when(
                isnotnull("n_points"), _point_colour(WHITE, GREEN_CHANNEL, max_points)
            ),
        }
    )
    blended = layers.withColumn("rgba", composite_source_over("front", "back")).drop(
        "front", "back"
    )
    return blended.fillna({"heat": 0.0, "n_points": 0})


def _point_colour(
    colour: Colour, fading_channel: int, max_points: int | None
) -> Column:
    channels = list(colour)
    channels[fading_channel] -= integer_divide(
        colour[fading_channel] * col("n_points"), max_points
    )
    return rgba(*channels)
