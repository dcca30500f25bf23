"""Jobs for inverse distance weighting (IDW) of the background, with coverage and error checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from gammatlas.geometry import NODE_KEYS, Box, Period
from gammatlas.operators import idw, neighbours
from gammatlas.operators.filters import filter_readings
from gammatlas.operators.kriging.local import krige_nearby
from gammatlas.operators.kriging.model import aggregate_mesh_samples, with_position
from gammatlas.operators.sampling import split
from gammatlas.operators.summaries import compare_estimates, scalar_aggregate
from gammatlas.presets import (
    BACKGROUND_CAP,
    CAMPUS,
    MAP_STEP,
    MAPPED_AREA,
    MARCH_11,
    METRE_MESH,
    NEIGHBOURHOOD_M,
    SAMPLING_SEED,
    STANDARD_MODEL,
    TEN_METRE_MESH,
    lattice_for,
    plane_for,
)
from gammatlas.sources.tables import Source, read_archive, read_table
from gammatlas.sources.workspace import materialize

_EXPONENTS = (1, 2, 3, 4)


def lattice_coverage(
    spark: SparkSession,
    source: Source,
    *,
    area: Box = MAPPED_AREA,
    step: float = MAP_STEP,
    radius_m: float = 30,
) -> DataFrame:
    """Compute reading coverage around each prediction lattice site, to identify gaps."""
    readings = _load_background_readings(spark, source, area)
    return neighbours.compute_coverage(
        readings, lattice_for(area, step), plane_for(area), radius_m
    )


def nearest_samples(
    spark: SparkSession,
    source: Source,
    *,
    area: Box = CAMPUS,
    k: int = 8,
    radius_m: float = 50,
) -> DataFrame:
    """Find the `k` nearest background samples within `radius_m` of each target site."""
    samples = neighbours.aggregate_by_position(
        _load_background_readings(spark, source, area)
    )
    sites = read_table(spark, source, "target_sites")
    return neighbours.find_k_nearest(
        sites, samples, plane_for(area), k, radius_m
    ).select(
        "site_id",
        "place",
        "sample_lat",
        "sample_lon",
        "distance_m",
        "n_readings",
        "avg_gamma",
    )


def idw_surface(
    spark: SparkSession,
    source: Source,
    *,
    area: Box = MAPPED_AREA,
    step: float = MAP_STEP,
    radius_m: float = 30,
    power: float = 2,
) -> DataFrame:
    """Interpolate the long-term background at each lattice site from readings within `radius_m`."""
    readings = _load_background_readings(spark, source, area)
    return idw.idw_on_lattice(
        readings, lattice_for(area, step), plane_for(area), radius_m, power
    )


def idw_at_sites(
    spark: SparkSession,
    source: Source,
    *,
    area: Box = CAMPUS,
    k: int = 12,
    radius_m: float = 50,
    power: float = 2,
) -> DataFrame:
    """Interpolate the background at each target site from its `k` nearest samples."""
    readings = _load_background_readings(spark, source, area)
    sites = read_table(spark, source, "target_sites")
    return idw.idw_from_nearest(readings, sites, plane_for(area), k, radius_m, power)


def idw_power_selection(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = MARCH_11,
    radius_m: float = 30,
) -> DataFrame:
    """Compare IDW exponents by leave-one-out cross-validation error over `period`."""
    samples = aggregate_mesh_samples(
        _load_background_readings(spark, source, MAPPED_AREA, period), METRE_MESH
    )
    return idw.compare_exponents(samples, METRE_MESH, radius_m, _EXPONENTS)


def interpolation_holdout_errors(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = MARCH_11,
    test_fraction: float = 0.1,
    seed: int = SAMPLING_SEED,
) -> DataFrame:
    """Compare kriging, IDW and a global mean baseline on a holdout set from `period`.

    Errors are computed only at locations where every method has a prediction.
    """
    mesh = TEN_METRE_MESH
    samples = aggregate_mesh_samples(
        _load_background_readings(spark, source, MAPPED_AREA, period), mesh
    )
    samples = materialize(split(samples, test_fraction, seed, key=NODE_KEYS))
    train_samples = samples.filter(col("subset") == "train")
    targets = with_position(samples.filter(col("subset") == "test"), mesh).drop(
        *NODE_KEYS, "subset"
    )
    estimates = {
        "mean": targets.withColumn(
            "prediction", scalar_aggregate(train_samples, avg("value"))
        ),
        "idw": idw.idw_from_mesh(targets, train_samples, mesh, NEIGHBOURHOOD_M),
        **{
            method: krige_nearby(
                targets, train_samples, mesh, STANDARD_MODEL, NEIGHBOURHOOD_M, degree
            )
            for method, degree in (("ordinary_kriging", 0), ("universal_kriging", 2))
        },
    }
    return compare_estimates(estimates, key=["lat", "lon"])


def _load_background_readings(
    spark: SparkSession, source: Source, area: Box, period: Period | None = None
) -> DataFrame:
    return filter_readings(
        read_archive(spark, source, period), area, cap=BACKGROUND_CAP
    )
