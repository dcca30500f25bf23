"""Encode and write PNG tiles on the executors."""

import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from gammatlas.functions.numeric import integer_divide
from gammatlas.geometry import PIXEL_KEYS, Canvas
from gammatlas.operators.groups import Arrays, map_groups
from gammatlas.sources import files
from gammatlas.sources.sinks import write_parquet

TILE_PIXELS = 256

_PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_BITS_PER_CHANNEL = 8
_COLOUR_TYPE_RGBA = 6


def encode_png_tiles(
    pixels: DataFrame,
    canvas: Canvas,
    totals: Sequence[str] = (),
    tile_size: int = TILE_PIXELS,
) -> DataFrame:
    """Encode `px`, `py`, `rgba` rows as one PNG per non-empty tile; unset pixels are transparent.

    Returns `tile_x`, `tile_y`, `n_pixels`, a `<name>_sum` for each integer column in `totals`,
    and `png`. Tiles on the right and bottom edges are clipped to the canvas.
    """

    def encode_tile(key: dict, group: Arrays) -> Arrays:
        left = key["tile_x"] * tile_size
        top = key["tile_y"] * tile_size
        shape = (
            min(tile_size, canvas.height - top),
            min(tile_size, canvas.width - left),
            4,
        )
        image = np.zeros(shape, np.uint8)
        image[group["py"] - top, group["px"] - left] = group["rgba"]
        sums = {f"{name}_sum": [group[name].sum()] for name in totals}
        return {"n_pixels": [len(group["px"])], **sums, "png": [_encode_png(image)]}

    tiled_pixels = pixels.select(
        integer_divide("px", tile_size).cast("int").alias("tile_x"),
        integer_divide("py", tile_size).cast("int").alias("tile_y"),
        *PIXEL_KEYS,
        "rgba",
        *totals,
    )
    schema = ", ".join(
        ["n_pixels bigint", *(f"{n}_sum bigint" for n in totals), "png binary"]
    )
    return map_groups(tiled_pixels, ["tile_x", "tile_y"], encode_tile, schema)


def write_tiles(tiles: DataFrame, path: str) -> DataFrame:
    """Write tiles to the Parquet table `<path>/tiles` and the files `<path>/png/<x>_<y>.png`.

    Returns the written table. PNG writes are idempotent: a retried task moves the same bytes to
    the same path.
    """
    png_uri = files.qualify_path(tiles.sparkSession, files.join(path, "png"))

    def write_pngs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Hadoop and Arrow use different URI schemes for S3.
        fs, png_dir = FileSystem.from_uri(png_uri.replace("s3a://", "s3://", 1))
        fs.create_dir(png_dir)
        for batch in batches:
            for tile in batch.to_pylist():
                temp_path = f"{png_dir}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(tile["png"])
                fs.move(temp_path, f"{png_dir}/{tile['tile_x']}_{tile['tile_y']}.png")
            yield batch

    return write_parquet(
        tiles.mapInArrow(write_pngs, tiles.schema), files.join(path, "tiles")
    )


def _encode_png(image: np.ndarray) -> bytes:
    def pack_chunk(chunk_type: bytes, data: bytes) -> bytes:
        checksum = struct.pack(">I", zlib.crc32(chunk_type + data))
        return struct.pack(">I", len(data)) + chunk_type + data + checksum

    height, width, _ = image.shape
    header = struct.pack(
        ">IIBBBBB", width, height, _BITS_PER_CHANNEL, _COLOUR_TYPE_RGBA, 0, 0, 0
    )
    scanlines = np.pad(image.reshape(height, -1), ((0, 0), (1, 0)))
    compressed = zlib.compress(scanlines.tobytes())
    return (
        _PNG_SIGNATURE
        + pack_chunk(b"IHDR", header)
        + pack_chunk(b"IDAT", compressed)
        + pack_chunk(b"IEND", b"")
    )
