"""Spatial partitioning of rows into map tiles."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, posexplode, sequence, when

from gammatlas.geometry import NANODEGREES, TILE_KEYS, Lattice, Tiling, add_degrees


def with_tile(df: DataFrame, tiling: Tiling) -> DataFrame:
    """Add `tile_row` and `tile_col`, clamping out-of-bounds points to the edge tiles."""

    def bucketize(col_name: str, breaks: tuple[float, ...]) -> Column:
        return sum(
            ((col(col_name) >= boundary).cast("int") for boundary in breaks[1:-1]),
            lit(0),
        )

    return df.withColumns(
        {
            "tile_row": bucketize("lat", tiling.lat_breaks),
            "tile_col": bucketize("lon", tiling.lon_breaks),
        }
    )


def assign_tiles(df: DataFrame, tiling: Tiling, halo: float = 0.0) -> DataFrame:
    """Replicate each row to every tile that contains it when expanded by `halo` degrees.

    `is_owned` marks the tile that contains the row without the halo. Tiles are half-open and
    include only their south and west edges, so each row has at most one owner.
    """

    def explode_bands(col_name: str, breaks: tuple[float, ...]) -> Column:
        def in_range(low: float, high: float) -> Column:
            return (col(col_name) >= low) & (col(col_name) < high)

        # Each flag is null outside the expanded band; otherwise it is true if the band owns the row.
        ownership_flags = (
            when(
                in_range(add_degrees(low, -halo), add_degrees(high, halo)),
                in_range(low, high),
            )
            for low, high in pairwise(breaks)
        )
        return posexplode(array(*ownership_flags))

    return (
        df.select(
            "*", explode_bands("lat", tiling.lat_breaks).alias("tile_row", "row_owns")
        )
        .filter(col("row_owns").isNotNull())
        .select(
            "*",
            explode_bands("lon", tiling.lon_breaks).alias("tile_col", "column_owns"),
        )
        .filter(col("column_owns").isNotNull())
        .select(
            *df.columns,
            *TILE_KEYS,
            (col("row_owns") & col("column_owns")).alias("is_owned")
        )
    )


def tile_lattices(spark: SparkSession, tiling: Tiling, step: float) -> DataFrame:
    """Generate lattice points (`i`, `j`, `lat`, `lon`) from each tile's south-west corner."""
    lattices = (Lattice.over(box, step) for box in tiling.boxes().values())
    layouts = [
        [
            round(lattice.south * NANODEGREES),
            round(lattice.west * NANODEGREES),
            lattice.rows,
            lattice.columns,
        ]
        for lattice in lattices
    ]
    tile_index = col("tile_row") * (len(tiling.lon_breaks) - 1) + col("tile_col")
    south, west, n_rows, n_columns = (
        lit(list(values))[tile_index] for values in zip(*layouts)
    )

    def to_degrees(origin: Column, index_col: str) -> Column:
        return (
            origin + col(index_col).cast("long") * round(step * NANODEGREES)
        ) / float(NANODEGREES)

    return (
        all_tiles(spark, tiling)
        .withColumn("i", explode(sequence(lit(0), n_rows - 1)))
        .withColumn("j", explode(sequence(lit(0), n_columns - 1)))
        .withColumns({"lat": to_degrees(south, "i"), "lon": to_degrees(west, "j")})
    )


def all_tiles(spark: SparkSession, tiling: Tiling) -> DataFrame:
    """Return one row per tile."""
    tile_cols = sequence(lit(0), lit(len(tiling.lon_breaks) - 2))
    tile_rows = spark.range(len(tiling.lat_breaks) - 1)
    return tile_rows.select(col("id").cast("int"), explode(tile_cols)).toDF(*TILE_KEYS)
