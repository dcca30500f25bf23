"""Spatial proximity operators: radius search on a lattice, close node pairs and k-nearest neighbours."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_contains,
    arrays_zip,
    avg,
    bool_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    sqrt,
    struct,
    when,
    xxhash64,
)

from gammatlas.functions.numeric import integer_divide
from gammatlas.geometry import GLOBE, NODE_KEYS, Lattice, Mesh, Plane
from gammatlas.operators.lookup import LookupTable
from gammatlas.sources.workspace import materialize, materialize_with_metrics, release

# Scale search radii by this factor so that rounding errors cannot exclude points on the boundary.
_DISTANCE_TOLERANCE_FACTOR = 1.000001

# Pad cell bounds by this many degrees for the same reason.
_MARGIN = 1e-12

# Side length, in lattice sites, of the square tiles used to count detectors.
_TILE_SITES = 4

# Cells at each quadtree level are a quarter as wide as those of the parent level.
_LEVEL_BITS = 2
_TOP_LEVELS = (0, 1, 2)
_MAX_LEVEL = 12
_MAX_LEAF_SAMPLES = 128
_CELL_KEYS = ["level", "cell_row", "cell_col"]
_QUADRANT_COUNT_COLUMNS = [
    "n_south_west",
    "n_south_east",
    "n_north_west",
    "n_north_east",
]
_POSITION_COLUMNS = ["lat", "lon"]


def explode_to_adjacent_cells(df: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Replicate each row to its own cell and every adjacent cell along the given axes."""
    for axis in axes:
        df = df.withColumn(axis, explode(sequence(col(axis) - 1, col(axis) + 1)))
    return df


def explode_to_nearby_sites(
    points: DataFrame, lattice: Lattice, plane: Plane, radius_m: float
) -> DataFrame:
    """Return one row per point and lattice site (`i`, `j`) within `radius_m`, with `distance_m`.

    Site indices are computed from the point's coordinates, so no join or shuffle is needed.
    """

    def explode_indices(offset: Column, radius: Column | float, size: int) -> Column:
        first = greatest(ceil((offset - radius) / lattice.step), lit(0)).cast("int")
        last = least(floor((offset + radius) / lattice.step), lit(size - 1)).cast("int")
        return explode(when(first <= last, sequence(first, last)))

    lat = col("lat")
    lon = col("lon")
    padded_radius_m = radius_m * _DISTANCE_TOLERANCE_FACTOR
    north_m = col("dlat") * plane.lat_m
    half_chord = (
        sqrt(greatest(padded_radius_m**2 - north_m * north_m, lit(0.0))) / plane.lon_m
    )
    return (
        points.filter(
            lattice.box.widened(2 * plane.degrees_spanning(radius_m)).covers()
        )
        .withColumn(
            "i",
            explode_indices(
                lat - lattice.south, padded_radius_m / plane.lat_m, lattice.rows
            ),
        )
        .withColumn("dlat", lat - lattice.lat())
        .withColumn(
            "j", explode_indices(lon - lattice.west, half_chord, lattice.columns)
        )
        .withColumn("distance_m", plane.length(col("dlat"), lon - lattice.lon()))
        .filter(col("distance_m") <= radius_m)
        .drop("dlat")
    )


def explode_to_nearby_diagonal_sites(
    points: DataFrame, lattice: Lattice, plane: Plane, radius_m: float
) -> DataFrame:
    """Return one row per point and site `i` on the lattice diagonal within `radius_m`."""
    lat, lon = col("lat"), col("lon")
    row = (lat - lattice.south) / lattice.step
    radius_steps = radius_m * _DISTANCE_TOLERANCE_FACTOR / plane.lat_m / lattice.step
    first = greatest(ceil(row - radius_steps), lit(0)).cast("int")
    last = least(
        floor(row + radius_steps), lit(min(lattice.rows, lattice.columns) - 1)
    ).cast("int")
    candidates = points.withColumn(
        "i", explode(when(first <= last, sequence(first, last)))
    )
    return candidates.filter(
        plane.length(lat - lattice.lat("i"), lon - lattice.lon("i")) <= radius_m
    )


def compute_coverage(
    readings: DataFrame, lattice: Lattice, plane: Plane, radius_m: float
) -> DataFrame:
    """Return every lattice site with `n_readings`, `n_detectors` and `nearest_m` within `radius_m`.

    Map-side aggregation keeps the shuffle small as long as each partition holds contiguous segments
    of each detector's track. Otherwise, the tracks are repartitioned by detector and area first.
    """

    def detector_tile_hash(tile_size: int) -> Column:
        tile_indices = (
            floor(col(axis) / (tile_size * lattice.step)) for axis in _POSITION_COLUMNS
        )
        return F.hash("detector_id", *tile_indices)

    positions = readings.select("detector_id", *_POSITION_COLUMNS)
    observation = Observation()
    partition_tile_hash = xxhash64(
        spark_partition_id(), detector_tile_hash(_TILE_SITES)
    )
    observed = positions.withColumn("visit", partition_tile_hash).observe(
        observation,
        count("*").alias("n_readings"),
        approx_count_distinct("visit").alias("n_visits"),
    )
    site_stats, n_covered_sites = materialize_with_metrics(
        explode_to_nearby_sites(observed, lattice, plane, radius_m)
        .groupBy("i", "j")
        .agg(count("*").alias("n_readings"), F.min("distance_m").alias("nearest_m")),
        count("*"),
    )

    # Each (partition, detector, tile) group produces one shuffle row per tile within the radius.
    tile_fanout = (
        1 + 2 * plane.degrees_spanning(radius_m) / (_TILE_SITES * lattice.step)
    ) ** 2
    positions = positions.filter(col("detector_id").isNotNull())
    if (
        n_covered_sites
        and observation.get["n_visits"] * tile_fanout > observation.get["n_readings"]
    ):
        positions = (
            positions.distinct()
            .withColumn("patch", detector_tile_hash(16))
            .hint("rebalance", "patch")
        )
    detector_counts = _count_detectors(
        explode_to_nearby_sites(positions, lattice, plane, radius_m)
    )
    return (
        lattice.sites(readings.sparkSession)
        .join(site_stats, ["i", "j"], "left")
        .join(detector_counts, ["i", "j"], "left")
        .select("i", "j", *_POSITION_COLUMNS, "n_readings", "n_detectors", "nearest_m")
        .fillna({"n_readings": 0, "n_detectors": 0})
    )


def _count_detectors(detector_sites: DataFrame) -> DataFrame:
    """Count distinct detectors per site, shuffling one row per detector and tile rather than per site."""
    tiled = detector_sites.select(
        "detector_id",
        *(
            (integer_divide(axis, _TILE_SITES) * _TILE_SITES).alias(axis)
            for axis in ("i", "j")
        ),
        _local_cell_index(col("i"), col("j"), _TILE_SITES).alias("seat"),
    )
    coverage_mask = array(
        *(bool_or(col("seat") == index) for index in range(_TILE_SITES**2))
    )
    return (
        tiled.groupBy("detector_id", "i", "j")
        .agg(coverage_mask.alias("reached"))
        .select("i", "j", posexplode("reached").alias("seat", "reached"))
        .groupBy(
            (col("i") + integer_divide("seat", _TILE_SITES)).cast("int").alias("i"),
            (col("j") + col("seat") % _TILE_SITES).cast("int").alias("j"),
        )
        .agg(count_if("reached").alias("n_detectors"))
    )


def find_close_pairs(
    samples: DataFrame, mesh: Mesh, max_distance_m: float, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return each unordered pair of nodes in a group that are less than `max_distance_m` apart.

    The result has `distance_m` plus the keys and `value` of both nodes, suffixed `_a` for the
    southern node (western on a tie) and `_b` for the other. Nodes are equi-joined on a fixed set of
    key offsets, which bounds the join fan-out.
    """
    row_offsets, col_offsets = mesh.steps(max_distance_m)
    distance = mesh.metres(row_offsets, col_offsets)
    mask = (distance < max_distance_m) & (
        (row_offsets > 0) | ((row_offsets == 0) & (col_offsets > 0))
    )
    offsets = {
        "row_step": row_offsets,
        "column_step": col_offsets,
        "distance_m": distance,
    }
    offset_structs = arrays_zip(
        *(lit(values[mask]).alias(name) for name, values in offsets.items())
    )

    def suffixed_columns(suffix: str) -> list[Column]:
        return [col(name).alias(name + suffix) for name in (*NODE_KEYS, "value")]

    candidates = samples.select(
        *group_by, *suffixed_columns("_a"), inline(offset_structs)
    ).withColumns(
        {
            "node_i_b": col("node_i_a") + col("row_step"),
            "node_j_b": col("node_j_a") + col("column_step"),
        }
    )
    pairs = candidates.join(
        samples.select(*group_by, *suffixed_columns("_b")),
        [*group_by, "node_i_b", "node_j_b"],
    )
    return pairs.drop("row_step", "column_step")


def aggregate_by_position(readings: DataFrame) -> DataFrame:
    """Return `n_readings` and `avg_gamma` for each distinct position (`sample_lat`, `sample_lon`)."""
    grouped = readings.groupBy(
        col("lat").alias("sample_lat"), col("lon").alias("sample_lon")
    )
    return grouped.agg(
        count("*").alias("n_readings"), avg("gamma_cps").alias("avg_gamma")
    )


def find_k_nearest(
    sites: DataFrame, samples: DataFrame, plane: Plane, k: int, radius_m: float
) -> DataFrame:
    """Return the `k` nearest samples within `radius_m` per `site_id`, with rank `place` and `distance_m`.

    `samples` is the output of `aggregate_by_position`. The search is exact and breaks ties by
    latitude, then longitude, ascending. It runs once per distinct site position.
    """
    valid_sites = sites.filter(GLOBE.widened(1.0).covers()).select(
        "site_id", *_POSITION_COLUMNS
    )
    positions = valid_sites.groupBy(*_POSITION_COLUMNS).agg(
        F.min("site_id").alias("position_id"), (count("*") > 1).alias("is_shared")
    )
    neighbours, n_shared = materialize_with_metrics(
        _search_quadtree(positions, samples, plane, k, radius_m), count_if("is_shared")
    )
    # For a single-site position, `position_id` is the site id, so only shared positions need a join.
    output_columns = ["site_id", "place", "distance_m", *samples.columns]
    unshared = neighbours.filter(~col("is_shared")).withColumnRenamed(
        "position_id", "site_id"
    )
    if not n_shared:
        return unshared.select(*output_columns)
    shared = LookupTable(
        neighbours.filter("is_shared").drop("position_id", "is_shared"),
        _POSITION_COLUMNS,
    )
    return unshared.select(*output_columns).union(
        shared.join(valid_sites).select(*output_columns)
    )


def distance_bounds(plane: Plane) -> tuple[Column, Column]:
    """Return the minimum and maximum distance from a row's position to its bounding box.

    The box is read from the `south`, `north`, `west` and `east` columns.
    """
    lat_offsets = col("south") - col("lat"), col("lat") - col("north")
    lon_offsets = col("west") - col("lon"), col("lon") - col("east")
    min_distance = plane.length(
        greatest(*lat_offsets, lit(0.0)), greatest(*lon_offsets, lit(0.0))
    )
    return min_distance, plane.length(least(*lat_offsets), least(*lon_offsets))


@dataclass(frozen=True)
class _Levels:
    """Hierarchical grid of square cells on a plane. Level 0 cells are `top_m` wide."""

    plane: Plane
    top_m: float

    @classmethod
    def reaching(cls, plane: Plane, radius_m: float) -> "_Levels":
        """Build a grid whose adjacent level 0 cells cover `radius_m`, clamped so indices fit in 64 bits."""
        return cls(
            plane,
            min(max(radius_m, 0.001), 360 * plane.lat_m) * _DISTANCE_TOLERANCE_FACTOR,
        )

    def in_cells(
        self, df: DataFrame, lat: str, lon: str, levels: Sequence[int]
    ) -> DataFrame:
        """Replicate each row per `level`, adding `cell_row`, `cell_col` and its quadrant (`quarter`)."""

        def half_cell_index(metres: Column) -> Column:
            return call_function(
                "shiftright", floor(2 * metres / self._finest_m), self._bits
            )

        row = half_cell_index(col(lat) * self.plane.lat_m)
        column = half_cell_index(col(lon) * self.plane.lon_m)
        return df.withColumn("level", explode(lit(list(levels)))).withColumns(
            {
                "cell_row": shiftright(row, 1),
                "cell_col": shiftright(column, 1),
                "quarter": _local_cell_index(row, column, 2),
            }
        )

    def with_sides(self, cells: DataFrame) -> DataFrame:
        """Add the `south`, `north`, `west` and `east` bounds of each row's cell."""

        def to_metres(index: Column) -> Column:
            return call_function("shiftleft", index, self._bits) * self._finest_m

        row, column = col("cell_row"), col("cell_col")
        return cells.withColumns(
            {
                "south": to_metres(row) / self.plane.lat_m - _MARGIN,
                "north": to_metres(row + 1) / self.plane.lat_m + _MARGIN,
                "west": to_metres(column) / self.plane.lon_m - _MARGIN,
                "east": to_metres(column + 1) / self.plane.lon_m + _MARGIN,
            }
        )

    @property
    def _finest_m(self) -> float:
        return self.top_m / 2 ** (_LEVEL_BITS * _MAX_LEVEL)

    @property
    def _bits(self) -> Column:
        return _LEVEL_BITS * (_MAX_LEVEL - col("level"))


def _search_quadtree(
    positions: DataFrame, samples: DataFrame, plane: Plane, k: int, radius_m: float
) -> DataFrame:
    """Find the `k` nearest samples for each distinct position by branch-and-bound search.

    Each position descends a quadtree of per-cell sample counts. At each level it tightens an upper
    bound on its search distance and prunes the cells beyond it, so it visits only a few cells per
    level regardless of sample density or nearby clusters. Only dense cells are split, so every
    sample belongs to exactly one leaf. A position is finished once all its candidate cells are
    leaves. Windows partition by `position_id`, which sorts faster than the coordinates.
    """
    samples = materialize(samples)
    grid = _Levels.reaching(plane, radius_m)
    layers, depth = _build_quadtree(samples, grid)
    cells = _union_all(layers)
    levels = range(depth + 1)

    bounded = _with_initial_bound(positions, cells, grid, levels, k, radius_m)
    frontier = explode_to_adjacent_cells(
        grid.in_cells(bounded, "lat", "lon", [0]), _CELL_KEYS[1:]
    )

    min_distance_m, max_distance_m = distance_bounds(plane)
    position_window = Window.partitionBy("position_id")
    max_distance_window = position_window.orderBy("far_m")
    knn_bound_m = F.min(when(col("n_within") >= k, col("far_m")))
    full_window = max_distance_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    in_bound = min_distance_m <= col("bound_m")
    state_columns = [*bounded.columns, *_CELL_KEYS, "n"]
    pending_leaves, finished = [], []
    for level in levels:
        level_cells = cells.filter(col("level") == level).select(*_CELL_KEYS, "n")
        children = LookupTable(_key_by_parent(level_cells), _CELL_KEYS)
        expanded = children.join(frontier.withColumn("level", lit(level)))
        expanded = expanded.select(*bounded.columns, "level", "child.*", "n")
        candidates = _union_all(
            [
                grid.with_sides(expanded).filter(in_bound).select(*state_columns),
                *pending_leaves,
            ]
        )
        # Cell bounds and distances derive from the cell key, so recompute them instead of shuffling them.
        retained, n_active = materialize_with_metrics(
            grid.with_sides(candidates.repartition("position_id"))
            .withColumns({"near_m": min_distance_m, "far_m": max_distance_m})
            .withColumn("n_within", F.sum("n").over(max_distance_window))
            .withColumn("bound_m", least("bound_m", knn_bound_m.over(full_window)))
            .filter(col("near_m") <= col("bound_m"))
            .select(
                *state_columns,
                F.max(_should_split()).over(full_window).alias("goes_on"),
            ),
            count_if("goes_on"),
        )
        finished.append(retained.filter(~col("goes_on")))
        pending_leaves = [
            retained.filter(col("goes_on") & ~_should_split()).select(*state_columns)
        ]
        frontier = retained.filter(_should_split()).drop("n")
        if not n_active:
            break
    release(*layers)

    distance = plane.length(
        col("lat") - col("sample_lat"), col("lon") - col("sample_lon")
    )
    rank_window = position_window.orderBy("distance_m", "sample_lat", "sample_lon")
    position_leaves = _union_all(finished).select(*bounded.columns, *_CELL_KEYS)
    return (
        _join_leaf_samples(
            position_leaves, grid.in_cells(samples, "sample_lat", "sample_lon", levels)
        )
        .withColumn("distance_m", distance)
        .filter(col("distance_m") <= col("bound_m"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= k)
        .select(*positions.columns, "place", "distance_m", *samples.columns)
    )


def _build_quadtree(samples: DataFrame, grid: _Levels) -> tuple[list[DataFrame], int]:
    """Return tables of per-cell (`n`) and per-quadrant counts, and the first level with no cell to split.

    Below the top levels only dense cells are split, since splitting sparse ones would produce about
    one cell per sample.
    """
    quadrant_counts = [
        count_if(col("quarter") == quadrant).alias(name)
        for quadrant, name in enumerate(_QUADRANT_COUNT_COLUMNS)
    ]

    def count_by_cell(df: DataFrame, levels: Sequence[int]) -> tuple[DataFrame, int]:
        indexed_samples = grid.in_cells(df, "sample_lat", "sample_lon", levels)
        cells = indexed_samples.groupBy(*_CELL_KEYS).agg(*quadrant_counts)
        cells = cells.withColumn("n", sum(map(col, _QUADRANT_COUNT_COLUMNS)))
        depth = F.max(when(_should_split(), col("level") + 1))
        return materialize_with_metrics(cells, coalesce(depth, lit(levels[0])))

    cells, depth = count_by_cell(samples, _TOP_LEVELS)
    layers, level = [cells], _TOP_LEVELS[-1]
    while level < depth:
        dense_cells = cells.filter((col("level") == level) & _should_split()).select(
            *_CELL_KEYS
        )
        indexed_samples = grid.in_cells(samples, "sample_lat", "sample_lon", [level])
        level += 1
        cells, depth = count_by_cell(
            LookupTable(dense_cells, _CELL_KEYS).join(indexed_samples, "semi"), [level]
        )
        layers.append(cells)
    return layers, depth


def _with_initial_bound(
    positions: DataFrame,
    cells: DataFrame,
    grid: _Levels,
    levels: Sequence[int],
    k: int,
    radius_m: float,
) -> DataFrame:
    """Add `bound_m`, an initial upper bound on each position's search distance.

    The bound is the distance to the farthest corner of the smallest enclosing cell or quadrant with
    at least `k` samples, capped at `radius_m`.
    """

    def max_quadrant_offset(axis: str, low: str, high: str) -> Column:
        to_edge = least(col(axis) - col(low), col(high) - col(axis))
        to_midpoint = F.abs(col(axis) - (col(low) + col(high)) / 2) + _MARGIN
        return greatest(to_edge, to_midpoint)

    _, cell_bound_m = distance_bounds(grid.plane)
    quadrant_bound_m = grid.plane.length(
        max_quadrant_offset("lat", "south", "north"),
        max_quadrant_offset("lon", "west", "east"),
    )
    eligible_cells = LookupTable(cells.filter(col("n") >= k).drop("n"), _CELL_KEYS)
    n_in_quadrant = array(*_QUADRANT_COUNT_COLUMNS)[col("quarter")]
    knn_bound_m = when(n_in_quadrant >= k, quadrant_bound_m).when(
        n_in_quadrant.isNotNull(), cell_bound_m
    )
    return (
        grid.with_sides(
            eligible_cells.join(grid.in_cells(positions, "lat", "lon", levels), "left")
        )
        .groupBy(*positions.columns)
        .agg(least(F.min(knn_bound_m), lit(float(radius_m))).alias("bound_m"))
    )


def _join_leaf_samples(
    position_leaves: DataFrame, indexed_samples: DataFrame
) -> DataFrame:
    """Join positions to the samples in their candidate leaves and some sibling leaves, without duplicates.

    Sibling leaves share the join key `family`, a hash of their parent cell. Most of a position's
    samples therefore land in one task, which emits only the nearest. Hash collisions only add
    candidate pairs.
    """
    child_index = _local_cell_index(
        col("child.cell_row"), col("child.cell_col"), 2**_LEVEL_BITS
    )

    def with_join_key(df: DataFrame) -> DataFrame:
        return df.withColumn("family", F.hash(*_CELL_KEYS)).drop(
            *_CELL_KEYS, "quarter", "child", "seats"
        )

    leaves = _key_by_parent(position_leaves)
    parents = LookupTable(
        leaves.groupBy(*_CELL_KEYS).agg(collect_set(child_index).alias("seats")),
        _CELL_KEYS,
    )
    samples = parents.join(_key_by_parent(indexed_samples)).filter(
        array_contains("seats", child_index)
    )
    return LookupTable(with_join_key(samples), ["family"]).join(
        materialize(with_join_key(leaves).distinct())
    )


def _key_by_parent(cells: DataFrame) -> DataFrame:
    """Move each cell's indices to `child` and key it by its own level and its parent's indices.

    A level 0 cell is its own parent.
    """
    bits = when(col("level") > 0, _LEVEL_BITS).otherwise(0)
    parent = {
        axis: call_function("shiftright", col(axis), bits) for axis in _CELL_KEYS[1:]
    }
    return cells.withColumns({"child": struct(*parent), **parent})


def _local_cell_index(row: Column, column: Column, tile_size: int) -> Column:
    """Return the zero-based, row-major index of a grid cell within its square tile."""
    return (pmod(row, tile_size) * tile_size + pmod(column, tile_size)).cast("int")


def _should_split() -> Column:
    """Return whether a cell exceeds the leaf capacity and has not reached the maximum level."""
    return (col("n") > _MAX_LEAF_SAMPLES) & (col("level") < _MAX_LEVEL)


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.union(df), dfs)
