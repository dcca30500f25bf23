"""Immutable value objects for a job's spatial extent, time range and resolution."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, floor, lit, sequence, sqrt

from gammatlas.functions.numeric import (
    ColumnOrName,
    as_column,
    clamp,
    to_fixed_point,
    integer_divide,
)

EARTH_RADIUS_M = 6_371_008.8

# Angles are summed as integer nanodegrees, so that results match the expected decimal values.
NANODEGREES = 10**9


def add_degrees(*angles: float) -> float:
    """Sum angles with up to nine decimal places without accumulating floating-point error."""
    return sum(round(angle * NANODEGREES) for angle in angles) / NANODEGREES


@dataclass(frozen=True)
class Box:
    """A bounding box in degrees."""

    south: float
    north: float
    west: float
    east: float

    def contains(self, lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
        """Return true if the point is inside the box, excluding the boundary."""
        lat, lon = as_column(lat), as_column(lon)
        return (
            (lat > self.south)
            & (lat < self.north)
            & (lon > self.west)
            & (lon < self.east)
        )

    def covers(self, lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
        """Return true if the point is inside the box, including the boundary."""
        lat, lon = as_column(lat), as_column(lon)
        return lat.between(self.south, self.north) & lon.between(self.west, self.east)

    def encloses(self, other: "Box") -> bool:
        """Return whether `other` lies entirely within this box, including the boundary."""
        within_lat_range = self.south <= other.south and other.north <= self.north
        return within_lat_range and self.west <= other.west and other.east <= self.east

    def widened(self, degrees: float) -> "Box":
        """Return the box expanded by `degrees` on every side."""
        return Box(
            add_degrees(self.south, -degrees),
            add_degrees(self.north, degrees),
            add_degrees(self.west, -degrees),
            add_degrees(self.east, degrees),
        )


GLOBE = Box(-90.0, 90.0, -180.0, 180.0)


@dataclass(frozen=True)
class Period:
    """A time range in epoch seconds, with both bounds exclusive."""

    after_s: int
    before_s: int

    def contains(self, epoch_s: ColumnOrName = "epoch_s") -> Column:
        """Return true if the timestamp is strictly between the bounds."""
        epoch_s = as_column(epoch_s)
        return (epoch_s > self.after_s) & (epoch_s < self.before_s)


@dataclass(frozen=True)
class Plane:
    """A local planar projection, defined by metres per degree of latitude and longitude."""

    lat_m: float
    lon_m: float

    @classmethod
    def at(cls, lat: float) -> "Plane":
        """Create the tangent plane to a spherical earth at the given latitude."""
        metres_per_degree = math.radians(EARTH_RADIUS_M)
        return cls(metres_per_degree, metres_per_degree * math.cos(math.radians(lat)))

    def length(self, dlat: Column, dlon: Column) -> Column:
        """Return the Euclidean distance in metres for latitude and longitude deltas."""
        north_m = dlat * self.lat_m
        east_m = dlon * self.lon_m
        return sqrt(north_m * north_m + east_m * east_m)

    def east_north(self, origin_lat: float, origin_lon: float) -> tuple[Column, Column]:
        """Project the `lon` and `lat` columns to metres east and north of an origin."""
        return (col("lon") - origin_lon) * self.lon_m, (
            col("lat") - origin_lat
        ) * self.lat_m

    def degrees_spanning(self, distance_m: float) -> float:
        """Return an angle in degrees that spans at least `distance_m` on both axes."""
        return distance_m / min(self.lat_m, self.lon_m)


@dataclass(frozen=True)
class Grid:
    """A grid of square cells of `step` degrees, indexed from the south-west corner of a box."""

    box: Box
    step: float

    @property
    def shape(self) -> tuple[int, int]:
        """The number of cell rows and columns that intersect the box."""
        height = self.box.north - self.box.south
        width = self.box.east - self.box.west
        return math.floor(height / self.step) + 1, math.floor(width / self.step) + 1

    def position(
        self, lat: ColumnOrName = "lat", lon: ColumnOrName = "lon"
    ) -> dict[str, Column]:
        """Return the fractional grid coordinates `lat_key` and `lon_key`."""
        return {
            "lat_key": (as_column(lat) - self.box.south) / self.step,
            "lon_key": (as_column(lon) - self.box.west) / self.step,
        }

    def cell(
        self, lat: ColumnOrName = "lat", lon: ColumnOrName = "lon"
    ) -> dict[str, Column]:
        """Return the integer `lat_key` and `lon_key`, negative south and west of the box."""
        position = self.position(lat, lon)
        return {name: floor(key).try_cast("int") for name, key in position.items()}


CELL_KEYS = ("lat_key", "lon_key")


@dataclass(frozen=True)
class Mesh:
    """A mesh of nodes that coordinates snap to when rounded to `places` decimal places.

    The number of nodes in an area is fixed, regardless of the number of readings. Variograms,
    kriging and clustering rely on this to bound their task sizes.
    """

    places: int
    plane: Plane

    @property
    def per_degree(self) -> float:
        """The number of nodes per degree."""
        return float(10**self.places)

    @property
    def spacing_m(self) -> tuple[float, float]:
        """The row spacing and column spacing in metres."""
        return self.plane.lat_m / self.per_degree, self.plane.lon_m / self.per_degree

    def node(
        self, lat: ColumnOrName = "lat", lon: ColumnOrName = "lon"
    ) -> dict[str, Column]:
        """Return the row and column indices of the nearest node as `node_i` and `node_j`."""
        return {
            "node_i": to_fixed_point(lat, self.places),
            "node_j": to_fixed_point(lon, self.places),
        }

    def degrees(self, index: ColumnOrName) -> Column:
        """Convert a row index to latitude, or a column index to longitude."""
        return as_column(index) / self.per_degree

    def reach(self, distance_m: float) -> tuple[int, int]:
        """Return the maximum row and column offsets within `distance_m`."""
        row_m, column_m = self.spacing_m
        return math.floor(distance_m / row_m), math.floor(distance_m / column_m)

    def metres(self, row_offsets: np.ndarray, column_offsets: np.ndarray) -> np.ndarray:
        """Convert row and column offsets to Euclidean distances in metres."""
        row_m, column_m = self.spacing_m
        return np.sqrt((row_offsets * row_m) ** 2 + (column_offsets * column_m) ** 2)

    def steps(self, radius_m: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column offsets of a centred rectangular window covering `radius_m`."""
        rows, columns = self.reach(radius_m)
        return tuple(np.mgrid[-rows : rows + 1, -columns : columns + 1])


NODE_KEYS = ("node_i", "node_j")


@dataclass(frozen=True)
class Lattice:
    """Prediction sites `step` degrees apart, indexed by row `i` (from the south) and column `j`."""

    south: float
    west: float
    step: float
    rows: int
    columns: int

    @classmethod
    def over(cls, box: Box, step: float) -> "Lattice":
        """Create a lattice from a box's south-west corner to its north and east edges, inclusive."""
        stride = round(step * NANODEGREES)
        n_rows = round((box.north - box.south) * NANODEGREES) // stride + 1
        n_columns = round((box.east - box.west) * NANODEGREES) // stride + 1
        return cls(box.south, box.west, step, n_rows, n_columns)

    @property
    def box(self) -> Box:
        """The minimum bounding box of the sites."""
        north = add_degrees(self.south, self.step * (self.rows - 1))
        east = add_degrees(self.west, self.step * (self.columns - 1))
        return Box(self.south, north, self.west, east)

    def lat(self, i: ColumnOrName = "i") -> Column:
        """Return the latitude of row `i`."""
        return self._along(self.south, i)

    def lon(self, j: ColumnOrName = "j") -> Column:
        """Return the longitude of column `j`."""
        return self._along(self.west, j)

    def sites(self, spark: SparkSession) -> DataFrame:
        """Return one row per site, with columns `i`, `j`, `lat` and `lon`."""
        indices_df = spark.range(self.rows * self.columns).select(
            integer_divide("id", self.columns).cast("int").alias("i"),
            (col("id") % self.columns).cast("int").alias("j"),
        )
        return indices_df.withColumns({"lat": self.lat(), "lon": self.lon()})

    def sites_for_each(self, df: DataFrame) -> DataFrame:
        """Explode each row of `df` into one row per site."""
        for index_col, count in (("i", self.rows), ("j", self.columns)):
            df = df.withColumn(index_col, explode(sequence(lit(0), lit(count - 1))))
        return df.withColumns({"lat": self.lat(), "lon": self.lon()})

    def diagonal(self, spark: SparkSession) -> DataFrame:
        """Return the sites on the diagonal transect (i == j), with columns `i`, `lat` and `lon`."""
        range_df = spark.range(min(self.rows, self.columns))
        indices_df = range_df.select(col("id").cast("int").alias("i"))
        return indices_df.withColumns({"lat": self.lat("i"), "lon": self.lon("i")})

    def _along(self, origin: float, index: ColumnOrName) -> Column:
        offset = as_column(index).cast("long") * round(self.step * NANODEGREES)
        return (offset + round(origin * NANODEGREES)) / float(NANODEGREES)


@dataclass(frozen=True)
class Tiling:
    """Map tiles defined by ascending break points, indexed from the south-west."""

    lat_breaks: tuple[float, ...]
    lon_breaks: tuple[float, ...]

    def boxes(self) -> dict[tuple[int, int], Box]:
        """Return the bounding box of each tile, keyed by (row, column)."""
        return {
            (row, column): Box(south, north, west, east)
            for row, (south, north) in enumerate(pairwise(self.lat_breaks))
            for column, (west, east) in enumerate(pairwise(self.lon_breaks))
        }


TILE_KEYS = ("tile_row", "tile_col")


@dataclass(frozen=True)
class Canvas:
    """A raster over a bounding box, with pixel (0, 0) in the north-west corner."""

    box: Box
    width: int
    height: int

    def px(self, lon: ColumnOrName) -> Column:
        """Convert a longitude to a pixel column, clamped to the canvas."""
        fraction = (as_column(lon) - self.box.west) / (self.box.east - self.box.west)
        return floor(clamp(fraction * self.width, 0, self.width - 1)).cast("int")

    def py(self, lat: ColumnOrName) -> Column:
        """Convert a latitude to a pixel row, clamped to the canvas."""
        fraction = (self.box.north - as_column(lat)) / (self.box.north - self.box.south)
        return floor(clamp(fraction * self.height, 0, self.height - 1)).cast("int")


PIXEL_KEYS = ("px", "py")
