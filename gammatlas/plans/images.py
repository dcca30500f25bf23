"""Jobs that render maps. Images are saved as PNG tiles, both in a table and as files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit, when

from gammatlas.functions.colours import CHANNELS, rgba
from gammatlas.functions.numeric import integer_divide
from gammatlas.geometry import PIXEL_KEYS, Box, Canvas
from gammatlas.operators import rasters
from gammatlas.operators.filters import filter_readings
from gammatlas.operators.rectangles import normalize_corners
from gammatlas.presets import CAMPUS, MAINLAND
from gammatlas.sources.images import encode_png_tiles, write_tiles
from gammatlas.sources.tables import Source, read_archive, read_table
from gammatlas.sources.workspace import resolve_output_folder

BLUR_RADIUS = 5


def scatter_map(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    area: Box = MAINLAND,
    width: int = 1000,
    height: int = 600,
) -> DataFrame:
    """Render and save a scatter plot of map points, coloured white to magenta by density."""
    canvas = Canvas(area, width, height)
    pixels = rasters.paint_points(_scatter_layer(spark, source, canvas))
    write_tiles(
        encode_png_tiles(pixels, canvas),
        resolve_output_folder(spark, output, "scatter_map"),
    )
    channels = (col("rgba")[i].alias(name) for i, name in enumerate(CHANNELS))
    return pixels.select(*PIXEL_KEYS, "n_points", *channels)


def rectangle_heat_map(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    area: Box = MAINLAND,
    width: int = 800,
    height: int = 500,
) -> DataFrame:
    """Render and save a Gaussian-blurred heat map of rectangle density."""
    canvas = Canvas(area, width, height)
    pixels = rasters.paint_heat(
        rasters.with_heat(_heat_layer(spark, source, canvas), "intensity")
    )
    write_tiles(
        encode_png_tiles(pixels, canvas),
        resolve_output_folder(spark, output, "rectangle_heat_map"),
    )
    return pixels.drop("rgba")


def heat_scatter_overlay(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    area: Box = MAINLAND,
    width: int = 800,
    height: int = 500,
) -> DataFrame:
    """Overlay the scatter plot on the rectangle heat map, and save the composite image."""
    canvas = Canvas(area, width, height)
    heat = _heat_layer(spark, source, canvas)
    scatter = _scatter_layer(spark, source, canvas)
    top_layer = (
        when(col("n_points") > 0, "scatter").otherwise("heat").alias("top_layer")
    )
    composite = rasters.overlay_points(heat, "intensity", scatter)
    pixels = composite.select(*PIXEL_KEYS, "heat", "n_points", top_layer, "rgba")
    write_tiles(
        encode_png_tiles(pixels, canvas),
        resolve_output_folder(spark, output, "heat_scatter_overlay"),
    )
    return pixels


def smoothed_radiation_raster(
    spark: SparkSession,
    source: Source,
    *,
    area: Box = CAMPUS,
    width: int = 800,
    height: int = 500,
) -> DataFrame:
    """Compute a Gaussian-weighted mean count rate per pixel, to avoid sampling density bias."""
    canvas = Canvas(area, width, height)
    pixels = rasters.rasterize_readings(
        filter_readings(read_archive(spark, source), area), canvas
    )
    layers = {"n_readings": "weight", "gamma_sum": "gamma_sum"}
    blurred = rasters.gaussian_blur(
        pixels, canvas, BLUR_RADIUS, layers, normalize=False
    )
    mean_gamma = (col("gamma_sum") / col("weight")).alias("gamma")
    return rasters.with_heat(blurred.select(*PIXEL_KEYS, "weight", mean_gamma), "gamma")


def radiation_png_tiles(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    area: Box = CAMPUS,
    width: int = 2048,
    height: int = 2048,
) -> DataFrame:
    """Render mean counts on a blue-to-red colour scale, and save the image as map tiles."""
    canvas = Canvas(area, width, height)
    shade = col("shade")
    pixels = (
        rasters.rasterize_readings(
            filter_readings(read_archive(spark, source), area), canvas
        )
        .withColumn(
            "shade", least(integer_divide("gamma_sum", col("n_readings")), lit(255))
        )
        .withColumn("rgba", rgba(shade, 0, 255 - shade))
    )
    tiles = encode_png_tiles(pixels, canvas, totals=["shade"])
    return write_tiles(
        tiles, resolve_output_folder(spark, output, "radiation_png_tiles")
    )


def _scatter_layer(spark: SparkSession, source: Source, canvas: Canvas) -> DataFrame:
    return rasters.rasterize_points(read_table(spark, source, "map_points"), canvas)


def _heat_layer(spark: SparkSession, source: Source, canvas: Canvas) -> DataFrame:
    rectangles = normalize_corners(read_table(spark, source, "map_boxes"))
    coverage = rasters.rasterize_rectangles(rectangles, canvas)
    layers = {"n_covering": "intensity"}
    return rasters.gaussian_blur(
        coverage, canvas, BLUR_RADIUS, layers, keep=["n_covering"]
    )
