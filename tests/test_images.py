"""Tests that decode saved images and compare them with the pixel DataFrames."""

import struct
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from gammatlas.geometry import Canvas
from gammatlas.operators.rasters import gaussian_blur
from gammatlas.plain_sql import load_statements
from gammatlas.plans import images
from gammatlas.presets import CAMPUS
from tests import brute_force as brute
from tests.support import assert_matches_sql, assert_same_rows


def decode(png: bytes) -> np.ndarray:
    """Validate the structure of an unfiltered 8-bit RGBA PNG and return its pixels."""
    assert png[:8] == b"\x89PNG\r\n\x1a\n"
    chunks, remaining = {}, png[8:]
    while remaining:
        end = 8 + int.from_bytes(remaining[:4])
        assert int.from_bytes(remaining[end : end + 4]) == zlib.crc32(remaining[4:end])
        chunks[remaining[4:8]], remaining = remaining[8:end], remaining[end + 4 :]
    assert list(chunks) == [b"IHDR", b"IDAT", b"IEND"]
    width, height, *format_fields = struct.unpack(">IIBBBBB", chunks[b"IHDR"])
    scanlines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, -1
    )
    assert format_fields == [8, 6, 0, 0, 0] and not scanlines[:, 0].any()
    return scanlines[:, 1:].reshape(height, width, 4)


def read_saved_image(folder: Path, width: int, height: int) -> np.ndarray:
    image = np.zeros((height, width, 4), int)
    for tile_path in (folder / "png").iterdir():
        left, top = (256 * int(index) for index in tile_path.stem.split("_"))
        image[top : top + 256, left : left + 256] = decode(tile_path.read_bytes())
    return image


def assert_pixel_colours(image: np.ndarray, pixels, colours) -> None:
    expected = np.zeros_like(image)
    expected[pixels.py, pixels.px] = colours
    np.testing.assert_array_equal(image, expected)


def test_scatter_image_matches_result_and_is_transparent_elsewhere(
    spark, awkward, tmp_path
):
    pixels = images.scatter_map(spark, awkward, str(tmp_path / "a map")).toPandas()
    colours = pixels[["red", "green", "blue", "alpha"]]
    assert_pixel_colours(
        read_saved_image(tmp_path / "a map", 1000, 600), pixels, colours
    )


def test_heat_map_renders_maximum_as_red(spark, awkward, tmp_path):
    pixels = images.rectangle_heat_map(spark, awkward, str(tmp_path)).toPandas()
    image = read_saved_image(tmp_path, 800, 500)
    max_heat_pixel = pixels.nlargest(1, "heat")
    assert np.count_nonzero(image[:, :, 3]) == len(pixels)
    assert image[max_heat_pixel.py, max_heat_pixel.px].tolist() == [[255, 0, 0, 255]]


def test_overlay_renders_scatter_layer_above_heat_layer(spark, awkward, tmp_path):
    result = images.heat_scatter_overlay(spark, awkward, str(tmp_path))
    heat_sql = f"SELECT px, py, heat FROM ({load_statements()['rectangle_heat_map']})"
    assert_matches_sql(
        result.where("heat > 0").select("px", "py", "heat"), awkward, heat_sql
    )
    expected_scatter = images.scatter_map(
        spark, awkward, width=800, height=500
    ).collect()
    scatter_rows = result.where("top_layer = 'scatter'").collect()
    assert_same_rows(
        [(row.px, row.py, row.n_points, *row.rgba) for row in scatter_rows],
        expected_scatter,
    )

    pixels = result.toPandas()
    assert_pixel_colours(
        read_saved_image(tmp_path, 800, 500), pixels, np.stack(pixels.rgba)
    )
    heat_pixels = pixels[pixels.top_layer == "heat"]
    assert (heat_pixels.n_points == 0).all() and (heat_pixels.heat > 0).all()
    assert (heat_pixels.rgba.map(tuple).groupby(heat_pixels.heat).nunique() == 1).all()


def test_radiation_tiles_decode_to_mean_counts(spark, small_data, tmp_path):
    readings = brute.load_readings(small_data, "gamma_cps > 0", brute.CAMPUS_FILTER)
    readings["px"] = (
        (readings.lon - CAMPUS.west) / (CAMPUS.east - CAMPUS.west) * 2048
    ).astype(int)
    readings["py"] = (
        (CAMPUS.north - readings.lat) / (CAMPUS.north - CAMPUS.south) * 2048
    ).astype(int)
    pixels = readings.groupby(["px", "py"], as_index=False).gamma_cps.mean()
    intensity = pixels.gamma_cps.clip(upper=255).astype(int)

    tiles = images.radiation_png_tiles(spark, small_data, str(tmp_path)).collect()
    colours = np.column_stack(
        [intensity, 0 * intensity, 255 - intensity, 0 * intensity + 255]
    )
    assert_pixel_colours(read_saved_image(tmp_path, 2048, 2048), pixels, colours)
    totals = (
        intensity.groupby([pixels.px // 256, pixels.py // 256])
        .agg(["size", "sum"])
        .reset_index()
    )
    assert_same_rows([tile[:4] for tile in tiles], totals.itertuples(index=False))
    for tile in tiles:
        assert (
            tile.png
            == (tmp_path / "png" / f"{tile.tile_x}_{tile.tile_y}.png").read_bytes()
        )


def test_gaussian_blur_preserves_sum_of_interior_pixels(spark):
    pixels_df = spark.createDataFrame([(5, 5, 3), (8, 14, 4)], "px int, py int, n int")
    blurred_df = gaussian_blur(pixels_df, Canvas(CAMPUS, 20, 20), 5, {"n": "soft"})
    assert blurred_df.agg(F.sum("soft")).first()[0] == pytest.approx(7)


@pytest.mark.parametrize(
    "job", [images.heat_scatter_overlay, images.radiation_png_tiles]
)
def test_empty_input_returns_empty_result(spark, empty, job):
    assert job(spark, empty).isEmpty()
