"""Point-in-polygon joins between readings and zones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    count,
    exists,
    floor,
    forall,
    greatest,
    least,
    lit,
    octet_length,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from gammatlas.functions.numeric import is_finite
from gammatlas.geometry import GLOBE
from gammatlas.operators.boxes import Axis, BoxIndex, with_scale
from gammatlas.sources.workspace import materialize_with_metrics

_LAT_AXIS = Axis("lat", "south", "north", 0.0001, (GLOBE.south, GLOBE.north))
_LON_AXIS = Axis("lon", "west", "east", 0.0001, (GLOBE.west, GLOBE.east))
_CELLS_PER_SIDE = 48

_ENTRY_BYTES = 96
_EDGE_BYTES = 80


def join_zones(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Join points with valid coordinates to their containing zones, prepending `zone_id`, `zone_name`.

    Containment follows the even-odd rule, and a point on an edge is outside. Zones whose `ring`
    has fewer than three vertices, or a null or non-finite vertex, match no points.
    """
    cells = _build_cell_index(_build_polygons(zones))
    name_bytes = coalesce(octet_length("zone_name"), lit(0))
    row_bytes = _ENTRY_BYTES + name_bytes + size("edges").cast("long") * _EDGE_BYTES
    matched = BoxIndex(cells, (_LAT_AXIS, _LON_AXIS), _cell_contains, row_bytes).join(
        points
    )
    return matched.select("zone_id", "zone_name", *points.columns)


def choropleth(readings: DataFrame, zones: DataFrame, n_classes: int) -> DataFrame:
    """Return every zone with its `n_readings`, `avg_gamma` and equal-interval `colour_class`."""
    aggregates = count("*").alias("n_readings"), avg("gamma_cps").alias("avg_gamma")
    zone_stats = join_zones(readings, zones).groupBy("zone_id").agg(*aggregates)
    zone_stats, low, high = materialize_with_metrics(
        zone_stats, F.min("avg_gamma"), F.max("avg_gamma")
    )
    bin_index = floor(try_divide(n_classes * (col("avg_gamma") - low), lit(high) - low))
    colour_class = least(1 + coalesce(bin_index, lit(0)), lit(n_classes)).cast("int")
    return (
        zones.select("zone_id", "zone_name")
        .join(zone_stats.withColumn("colour_class", colour_class), "zone_id", "left")
        .fillna({"n_readings": 0})
    )


def _build_polygons(zones: DataFrame) -> DataFrame:
    """Return valid zones with their bounding box and `edges`, where `a` is the southern endpoint."""
    ring = col("ring")

    def build_edge(vertex: Column, index: Column) -> Column:
        endpoints = vertex, ring[(index + 1) % size(ring)]
        a, b = (
            struct(point["lat"].alias("lat"), point["lon"].alias("lon"))
            for point in endpoints
        )
        return struct(least(a, b).alias("a"), greatest(a, b).alias("b"))

    has_finite_vertices = forall(
        ring, lambda vertex: is_finite(vertex["lat"], vertex["lon"])
    )
    return zones.filter((size(ring) >= 3) & has_finite_vertices).select(
        "zone_id",
        "zone_name",
        transform(ring, build_edge).alias("edges"),
        *(
            array_min(ring[axis.name]).alias(axis.low)
            for axis in (_LAT_AXIS, _LON_AXIS)
        ),
        *(
            array_max(ring[axis.name]).alias(axis.high)
            for axis in (_LAT_AXIS, _LON_AXIS)
        ),
    )


def _build_cell_index(polygons: DataFrame) -> DataFrame:
    """Index each zone by grid cell.

    Interior cells need no edges. Boundary cells keep the edges that an eastward ray can intersect.
    """

    def starts_by_cell(axis: Axis, edge: Column) -> Column:
        low = least(edge["a"][axis.name], edge["b"][axis.name])
        return axis.cell(low, col("scale")) <= col(axis.key)

    def extends_to_cell(axis: Axis, edge: Column) -> Column:
        high = greatest(edge["a"][axis.name], edge["b"][axis.name])
        return axis.cell(high, col("scale")) >= col(axis.key)

    grid_rows = _LAT_AXIS.touched_cells(
        with_scale(polygons, (_LAT_AXIS, _LON_AXIS), _CELLS_PER_SIDE)
    )
    row_edges = F.filter(
        "edges", lambda e: starts_by_cell(_LAT_AXIS, e) & extends_to_cell(_LAT_AXIS, e)
    )
    cells = (
        _LON_AXIS.touched_cells(grid_rows.withColumn("edges", row_edges))
        .withColumn(
            "edges", F.filter("edges", lambda edge: extends_to_cell(_LON_AXIS, edge))
        )
        .withColumn(
            "is_crossed", exists("edges", lambda edge: starts_by_cell(_LON_AXIS, edge))
        )
        .filter(
            col("is_crossed")
            | _point_in_polygon(col("edges"), _LAT_AXIS.centre(), _LON_AXIS.centre())
        )
    )
    return cells.select(
        "zone_id",
        "zone_name",
        "scale",
        _LAT_AXIS.key,
        _LON_AXIS.key,
        (~col("is_crossed")).alias("is_interior"),
        F.filter("edges", lambda _: col("is_crossed")).alias("edges"),
    )


def _cell_contains(lat: Column, lon: Column) -> Column:
    return col("is_interior") | _point_in_polygon(col("edges"), lat, lon)


def _point_in_polygon(edges: Column, lat: Column, lon: Column) -> Column:
    """Test containment by eastward ray casting (even-odd rule). Points on an edge are outside."""

    def update_parity(is_odd: Column, edge: Column) -> Column:
        a, b = edge["a"], edge["b"]
        cross_product = (b["lon"] - a["lon"]) * (lat - a["lat"]) - (lon - a["lon"]) * (
            b["lat"] - a["lat"]
        )
        in_lon_range = lon.between(
            least(a["lon"], b["lon"]), greatest(a["lon"], b["lon"])
        )
        return (
            when(~lat.between(a["lat"], b["lat"]), is_odd)
            .when(in_lon_range & (cross_product == 0), lit(None))
            .otherwise(is_odd != ((lat < b["lat"]) & (cross_product > 0)))
        )

    return coalesce(aggregate(edges, lit(False), update_parity), lit(False))
