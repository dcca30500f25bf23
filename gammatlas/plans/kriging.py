"""Jobs that use kriging to estimate the background and its uncertainty at unsampled locations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from gammatlas.geometry import TILE_KEYS, Box, Canvas, Lattice, Mesh, Period
from gammatlas.operators.cleaning import with_utc_day
from gammatlas.operators.filters import filter_readings, within
from gammatlas.operators.kriging.joint import JointKriging
from gammatlas.operators.kriging.local import (
    fit_group_models,
    krige_groups,
    krige_nearby,
)
from gammatlas.operators.kriging.model import (
    Spherical,
    aggregate_mesh_samples,
    with_model,
    with_position,
)
from gammatlas.operators.neighbours import explode_to_nearby_diagonal_sites
from gammatlas.operators.rasters import paint_heat, with_heat
from gammatlas.operators.tiles import assign_tiles, tile_lattices
from gammatlas.operators.variogram import MODEL_COLUMNS
from gammatlas.presets import (
    ALL_TIME,
    BACKGROUND_CAP,
    CAMPUS,
    CENTRAL_SITES,
    MAP_STEP,
    MAPPED_AREA,
    MARCH_11,
    METRE_MESH,
    NEIGHBOURHOOD_M,
    NINE_TILES,
    SOUTH_WEST_SITES,
    STANDARD_MODEL,
    TEN_METRE_MESH,
    TILE_HALO,
    lattice_for,
    plane_for,
)
from gammatlas.sources.images import encode_png_tiles, write_tiles
from gammatlas.sources.tables import Source, read_archive, read_table, sites_from_pairs
from gammatlas.sources.workspace import materialize, resolve_output_folder

# Maximum lag and candidate ranges for variogram fitting, in metres.
_FIT_LAG_M = 100
_FIT_RANGES_M = range(10, 101, 2)

_ESTIMATE_COLUMNS = ("prediction", "variance")


def kriging_day_lattice(
    spark: SparkSession,
    source: Source,
    *,
    area: Box = MAPPED_AREA,
    period: Period = MARCH_11,
    step: float = 0.001,
    cap: int = BACKGROUND_CAP,
    model: Spherical | None = None,
) -> DataFrame:
    """Krige a small lattice from all of a day's samples, fitting a variogram if `model` is None."""
    mesh = _mesh(area)
    kriging = JointKriging(_samples(spark, source, area, period, mesh, cap), mesh)
    model = model or kriging.fit_model(_FIT_LAG_M, _FIT_RANGES_M)
    sites = lattice_for(area, step, SOUTH_WEST_SITES).sites(spark)
    estimates = with_model(kriging.predict(sites, model, with_variance=True), model)
    return estimates.select(
        *sites.columns, "n_samples", *MODEL_COLUMNS, *_ESTIMATE_COLUMNS
    )


def kriging_full_resolution(
    spark: SparkSession,
    source: Source,
    *,
    area: Box = MAPPED_AREA,
    period: Period = MARCH_11,
    step: float = MAP_STEP,
    cap: int = BACKGROUND_CAP,
    model: Spherical = STANDARD_MODEL,
) -> DataFrame:
    """Krige a day's one-metre samples as a single global system, avoiding tile edge artefacts."""
    mesh = _mesh(area, METRE_MESH)
    kriging = JointKriging(_samples(spark, source, area, period, mesh, cap), mesh)
    return kriging.predict(lattice_for(area, step).sites(spark), model).drop(
        "lat", "lon"
    )


def kriging_transect(
    spark: SparkSession,
    source: Source,
    *,
    area: Box = CENTRAL_SITES,
    step: float = 0.0005,
    radius_m: float = NEIGHBOURHOOD_M,
) -> DataFrame:
    """Krige the unfiltered archive along a diagonal transect, fitting a variogram per site."""
    lattice = Lattice.over(area, step)
    mesh = _mesh(area)
    # Readings outside this box cannot round to a sample within `radius_m` of any site.
    search_box = lattice.box.widened(mesh.plane.degrees_spanning(radius_m) + 0.0001)
    readings = within(read_archive(spark, source), search_box).dropna(
        subset=["gamma_cps"]
    )
    samples = with_position(aggregate_mesh_samples(readings, mesh), mesh)
    nearby_samples = materialize(
        explode_to_nearby_diagonal_sites(samples, lattice, mesh.plane, radius_m)
    )
    models = fit_group_models(
        nearby_samples, ["i"], mesh, min(radius_m, _FIT_LAG_M), _FIT_RANGES_M
    )
    sites = lattice.diagonal(spark)
    estimates = krige_groups(
        sites.join(models, "i", "left"), nearby_samples, ["i"], mesh
    )
    return estimates.select(
        *sites.columns, "n_samples", *MODEL_COLUMNS, *_ESTIMATE_COLUMNS
    )


def tiled_kriging_surface(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = MARCH_11,
    step: float = MAP_STEP,
    model: Spherical = STANDARD_MODEL,
) -> DataFrame:
    """Krige a day onto a fine lattice by tile, using the samples in each tile and its halo."""
    samples = with_position(
        _samples(spark, source, MAPPED_AREA, period), TEN_METRE_MESH
    )
    sites = with_model(tile_lattices(spark, NINE_TILES, step), model)
    tiled_samples = assign_tiles(samples, NINE_TILES, TILE_HALO)
    return krige_groups(sites, tiled_samples, TILE_KEYS, TEN_METRE_MESH).drop(
        *MODEL_COLUMNS
    )


def kriging_at_sites(
    spark: SparkSession,
    source: Source,
    *,
    sites: Sequence[tuple[float, float]] | None = None,
    area: Box = CAMPUS,
    model: Spherical = STANDARD_MODEL,
) -> DataFrame:
    """Estimate the long-term background at the given (lat, lon) pairs, or at the target sites."""
    if sites is None:
        targets = read_table(spark, source, "target_sites")
    else:
        targets = sites_from_pairs(spark, sites)
    return _krige(targets, _samples(spark, source, area), area, model).drop(
        "lat", "lon"
    )


def kriging_at_observed_positions(
    spark: SparkSession,
    source: Source,
    *,
    area: Box = MAPPED_AREA,
    period: Period = MARCH_11,
    model: Spherical = STANDARD_MODEL,
) -> DataFrame:
    """Return the kriged prediction and observed mean at each position measured in `period`."""
    readings = filter_readings(
        read_archive(spark, source, period), area, cap=BACKGROUND_CAP
    )
    readings = materialize(readings.select("lat", "lon", "gamma_cps"))
    positions = readings.groupBy("lat", "lon").agg(avg("gamma_cps").alias("observed"))
    return _krige(
        positions, aggregate_mesh_samples(readings, TEN_METRE_MESH), area, model
    )


def kriging_cross_validation(
    spark: SparkSession,
    source: Source,
    *,
    area: Box = CAMPUS,
    model: Spherical = STANDARD_MODEL,
) -> DataFrame:
    """Run leave-one-out cross-validation, predicting each sample from its neighbours."""
    samples = materialize(_samples(spark, source, area))
    observed = col("value").alias("observed")
    targets = with_position(samples, TEN_METRE_MESH).select("lat", "lon", observed)
    return _krige(targets, samples, area, model, leave_out_own=True)


def daily_kriged_maps(
    spark: SparkSession,
    source: Source,
    *,
    area: Box = MAPPED_AREA,
    period: Period = ALL_TIME,
    step: float = 0.0005,
    model: Spherical = STANDARD_MODEL,
) -> DataFrame:
    """Build daily maps of the central campus with ordinary kriging, which tolerates sparse data."""
    readings = filter_readings(
        read_archive(spark, source, period), area, cap=BACKGROUND_CAP
    )
    samples = materialize(
        aggregate_mesh_samples(with_utc_day(readings), TEN_METRE_MESH, ["utc_day"])
    )
    days = samples.select("utc_day").distinct()
    sites = lattice_for(area, step, CENTRAL_SITES).sites_for_each(days)
    return _krige(sites, samples, area, model, degree=0, by=["utc_day"]).drop(
        "lat", "lon"
    )


def kriged_map_image(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    area: Box = CAMPUS,
    step: float = 0.00005,
    model: Spherical = STANDARD_MODEL,
) -> DataFrame:
    """Render and save the long-term background at a resolution of `step` degrees per pixel.

    Ordinary kriging avoids unstable extrapolation at the edge of the sampled area. Pixels with no
    sample within the search radius are transparent.
    """
    lattice = Lattice.over(area, step)
    samples = _samples(spark, source, area)
    surface = _krige(lattice.sites(spark), samples, area, model, degree=0).dropna()
    pixel_coords = col("j").alias("px"), (lattice.rows - 1 - col("i")).alias("py")
    pixels = with_heat(
        surface.select(*pixel_coords, "lat", "lon", *_ESTIMATE_COLUMNS), "prediction"
    )
    tiles = encode_png_tiles(
        paint_heat(pixels), Canvas(lattice.box, lattice.columns, lattice.rows)
    )
    write_tiles(tiles, resolve_output_folder(spark, output, "kriged_map_image"))
    return pixels


def _mesh(area: Box, base_mesh: Mesh = TEN_METRE_MESH) -> Mesh:
    return Mesh(base_mesh.places, plane_for(area))


def _samples(
    spark: SparkSession,
    source: Source,
    area: Box,
    period: Period | None = None,
    mesh: Mesh = TEN_METRE_MESH,
    cap: int = BACKGROUND_CAP,
) -> DataFrame:
    return aggregate_mesh_samples(
        filter_readings(read_archive(spark, source, period), area, cap=cap), mesh
    )


def _krige(
    targets: DataFrame, samples: DataFrame, area: Box, model: Spherical, **options
) -> DataFrame:
    return krige_nearby(
        targets, samples, _mesh(area), model, NEIGHBOURHOOD_M, **options
    )
