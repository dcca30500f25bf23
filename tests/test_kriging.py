"""Tests that compare kriging jobs with a dense reference implementation."""

import numpy as np
import pandas as pd
import pytest

from gammatlas.geometry import Box, Mesh, Plane
from gammatlas.operators import surroundings
from gammatlas.operators.kriging import solver
from gammatlas.operators.kriging.joint import JointKriging
from gammatlas.operators.kriging.local import krige_nearby
from gammatlas.operators.kriging.model import Spherical
from gammatlas.operators.sampling import split
from gammatlas.plans import kriging
from gammatlas.plans.alarms import kriged_background_alarms
from gammatlas.plans.interpolation import interpolation_holdout_errors
from gammatlas.sources import files
from tests import brute_force as brute
from tests.brute_force import (
    BACKGROUND_FILTER,
    CAMPUS_FILTER,
    MAP_EXTENT_FILTER,
    MARCH_11_FILTER,
    VALID_EPOCH_FILTER,
)
from tests.support import Reading, assert_same_rows, query

ESTIMATE_COLUMNS = ["n_samples", "prediction", "variance"]
MODEL_COLUMNS = ["nugget", "psill", "range_m"]


def assert_estimates(
    result: pd.DataFrame, expected: np.ndarray, tolerance: float = 1e-6
) -> None:
    actual = result.filter(ESTIMATE_COLUMNS).to_numpy(float)
    np.testing.assert_allclose(
        actual, expected[:, : actual.shape[1]], rtol=tolerance, atol=1e-8
    )


def assert_sill_matches(model, samples: pd.DataFrame) -> None:
    assert min(model.nugget, model.psill) >= 0 and model.range_m >= 1
    assert model.nugget + model.psill == pytest.approx(
        brute.compute_trend_residuals(samples).var()
    )


def load_day_samples(folder: str, places: int = 4) -> pd.DataFrame:
    return brute.average_by_position(
        brute.load_readings(
            folder, BACKGROUND_FILTER, MAP_EXTENT_FILTER, MARCH_11_FILTER
        ),
        places,
    )


@pytest.mark.parametrize("method", ["nearby", "joint"])
def test_nine_samples_match_known_estimates(spark, method):
    values = [40.0, 42.0, 45.0, 41.0, 60.0, 47.0, 39.0, 44.0, 50.0]
    nodes = [(k % 3 * 10, k // 3 * 10, value) for k, value in enumerate(values)]
    samples_df = spark.createDataFrame(nodes, ["node_i", "node_j", "value"])
    targets_df = spark.createDataFrame(
        [(5.0, 5.0), (10.0, 10.0), (2.0, 15.0)], ["lat", "lon"]
    )
    mesh = Mesh(0, Plane(1.0, 1.0))
    model = Spherical(1, 4, 30)
    if method == "nearby":
        result = krige_nearby(targets_df, samples_df, mesh, model, radius_m=24)
    else:
        result = JointKriging(samples_df, mesh).predict(
            targets_df, model, with_variance=True
        )
    expected = [[9, 48.140900, 2.602101], [9, 60, 0], [9, 44.776453, 2.482908]]
    assert_estimates(result.orderBy("lon").toPandas(), np.array(expected))


def test_day_lattice(spark, data):
    samples = load_day_samples(data)
    result = kriging.kriging_day_lattice(spark, data).toPandas()
    assert sorted(zip(result.i, result.j)) == [
        (i, j) for i in range(3) for j in range(3)
    ]
    np.testing.assert_allclose(result.lat, 40.109028 + 0.001 * result.i, rtol=1e-14)
    np.testing.assert_allclose(result.lon, -88.23033 + 0.001 * result.j, rtol=1e-14)
    (model,) = set(result[MODEL_COLUMNS].itertuples(index=False))
    assert_sill_matches(model, samples)
    assert_estimates(result, brute.krige(samples, result, model), tolerance=1e-4)


def test_full_resolution_matches_dense_solution(spark, data):
    result = kriging.kriging_full_resolution(spark, data).toPandas()
    assert sorted(zip(result.i, result.j)) == [
        (i, j) for i in range(75) for j in range(66)
    ]
    sites = result.assign(
        lat=40.109028 + 0.0001 * result.i, lon=-88.23033 + 0.0001 * result.j
    )
    assert_estimates(
        result, brute.krige(load_day_samples(data, 5), sites), tolerance=1e-4
    )


def test_joint_system_converges_with_zero_nugget_across_many_blocks(spark):
    rng = np.random.default_rng(1)
    i, j = np.nonzero(rng.random((70, 70)) < 0.6)
    samples = pd.DataFrame(
        {"node_i": i, "node_j": j, "value": rng.normal(40, 6, len(i))}
    )
    sites = pd.DataFrame(rng.random((5, 2)) * 0.007, columns=["lat", "lon"])
    joint = JointKriging(
        spark.createDataFrame(samples), Mesh(4, Plane(111195.0, 85044.0))
    )
    result = joint.predict(
        spark.createDataFrame(sites), Spherical(0, 9, 55), True
    ).toPandas()
    expected = brute.krige(samples.assign(lat=i / 1e4, lon=j / 1e4), result, (0, 9, 55))
    assert_estimates(result, expected, tolerance=1e-4)


def test_day_lattice_computes_100_variances_with_custom_model_and_area(spark, tables):
    rng = np.random.default_rng(2)
    positions = rng.uniform((40.11, 7.0), (40.1118, 7.0018), (400, 2))
    folder = tables(
        readings=[
            Reading("A", *position, rng.integers(20, 150)) for position in positions
        ]
    )
    options = {"area": Box(40.11, 40.1118, 7.0, 7.0018), "step": 0.0002, "cap": 120}
    result = kriging.kriging_day_lattice(
        spark, folder, model=Spherical(2, 9, 40), **options
    )
    result = result.toPandas()
    samples = brute.average_by_position(brute.load_readings(folder, "gamma_cps < 120"))
    assert len(result) == 100 and (result.lat.max(), result.lon.max()) == (
        40.1118,
        7.0018,
    )
    expected = brute.krige(samples, result, (2, 9, 40))
    np.testing.assert_allclose(result[ESTIMATE_COLUMNS], expected, rtol=1e-4, atol=1e-5)


def test_solver_partitions_samples_and_deletes_old_checkpoints(
    spark, fleet, monkeypatch
):
    checkpoint_files = []
    max_block_fractions = []
    map_blocks = solver.map_blocks

    def map_blocks_spy(state_df, blocking, *args):
        block_sizes = (
            blocking.copies(state_df)
            .groupBy("block_i", "block_j")
            .count()
            .toPandas()["count"]
        )
        max_block_fractions.append(block_sizes.max() / state_df.count())
        checkpoint_files.append(state_df.inputFiles()[0])
        return map_blocks(state_df, blocking, *args)

    monkeypatch.setattr(solver, "map_blocks", map_blocks_spy)
    kriging.kriging_day_lattice(spark, fleet, model=Spherical(8.8, 67, 80))
    assert max(max_block_fractions) < 0.9
    assert [files.exists(spark, path) for path in checkpoint_files[-3:]] == [
        False,
        False,
        True,
    ]


def test_matrix_free_solver_matches_dense_solver(monkeypatch):
    rng = np.random.default_rng(3)
    i, j = np.nonzero(rng.random((50, 50)) < 0.6)
    mesh = Mesh(4, Plane(111195.0, 85044.0))
    system = i, j, rng.normal(size=(len(i), 2)), mesh, Spherical(0, 5, 90)
    dense_solution = solver.solve_nodes(*system)
    monkeypatch.setattr(solver, "DENSE_SAMPLES", 0)
    np.testing.assert_allclose(solver.solve_nodes(*system), dense_solution, atol=1e-8)


def test_local_kriging_handles_neighbourhood_with_thousands_of_nodes(spark):
    rng = np.random.default_rng(4)
    i, j = np.nonzero(rng.random((50, 50)) < 0.1)
    samples = pd.DataFrame(
        {"node_i": i, "node_j": j, "value": rng.normal(40, 6, len(i))}
    )
    site = pd.DataFrame({"lat": [0.00253], "lon": [0.00248]})
    inputs = (spark.createDataFrame(pdf) for pdf in (site, samples))
    result = krige_nearby(
        *inputs, Mesh(4, Plane(111195.0, 85044.0)), Spherical(1, 4, 30), 400
    )
    assert_estimates(
        result.toPandas(), brute.krige(samples.assign(lat=i / 1e4, lon=j / 1e4), site)
    )


def test_transect(spark, data):
    valid_filter = (
        "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND gamma_cps IS NOT NULL"
    )
    samples = brute.average_by_position(brute.load_readings(data, valid_filter))
    result = kriging.kriging_transect(spark, data).orderBy("i").toPandas()
    np.testing.assert_allclose(
        result.lat, 40.10988 + 0.0005 * np.arange(10), rtol=1e-14
    )
    np.testing.assert_allclose(
        result.lon, -88.22875 + 0.0005 * np.arange(10), rtol=1e-14
    )
    for _, site in result.groupby("i"):
        neighbours = samples[brute.pairwise_distances(site, samples)[0] <= 50]
        model = site[MODEL_COLUMNS].iloc[0]
        if model.isna().all():
            assert_estimates(site, brute.krige(neighbours, site))
        else:
            assert_sill_matches(model, neighbours)
            assert_estimates(site, brute.krige(neighbours, site, tuple(model)))


def test_tiled_surface(spark, data):
    lats = 40.109028, 40.111495, 40.113962, 40.116430
    lons = -88.230330, -88.228137, -88.225944, -88.223751
    samples = load_day_samples(data)
    tiles = (
        kriging.tiled_kriging_surface(spark, data)
        .toPandas()
        .groupby(["tile_row", "tile_col"])
    )
    assert len(tiles) == 9
    for (row, column), sites in tiles:
        assert sorted(zip(sites.i, sites.j)) == [
            (i, j) for i in range(25) for j in range(22)
        ]
        np.testing.assert_allclose(sites.lat, lats[row] + 0.0001 * sites.i, rtol=1e-14)
        np.testing.assert_allclose(
            sites.lon, lons[column] + 0.0001 * sites.j, rtol=1e-14
        )
        lat_mask = samples.lat.between(lats[row] - 0.0005, lats[row + 1] + 0.0005)
        lon_mask = samples.lon.between(lons[column] - 0.0005, lons[column + 1] + 0.0005)
        assert_estimates(sites, brute.krige(samples[lat_mask & lon_mask], sites))


def test_target_sites(spark, data):
    samples = brute.average_by_position(
        brute.load_readings(data, BACKGROUND_FILTER, CAMPUS_FILTER)
    )
    sites = query(data, "SELECT * FROM target_sites ORDER BY site_id")
    result = kriging.kriging_at_sites(spark, data).toPandas().sort_values("site_id")
    assert list(result.site_id) == list(sites.site_id)
    assert_estimates(result, brute.krige_within_50_m(samples, sites))


def test_site_at_sample_position_returns_exact_sample_value(spark, awkward):
    samples = brute.average_by_position(
        brute.load_readings(awkward, BACKGROUND_FILTER, CAMPUS_FILTER)
    ).set_index(["lat", "lon"])
    result = kriging.kriging_at_sites(
        spark, awkward, sites=[(40.1119, -88.2271), (None, 1)]
    )
    sampled_site, invalid_site = sorted(result.collect())
    assert sampled_site[2:] == (samples.value[40.1119, -88.2271], 0)
    assert tuple(invalid_site) == (1, 0, None, None)


def test_observed_positions_match_reference_when_skewed_blocks_are_split(
    spark, small_data, monkeypatch
):
    monkeypatch.setattr(surroundings, "_SLICE_TARGETS", 7)
    readings = brute.load_readings(
        small_data, BACKGROUND_FILTER, MAP_EXTENT_FILTER, MARCH_11_FILTER
    )
    observed = readings.groupby(["lat", "lon"], as_index=False).gamma_cps.mean()
    result = kriging.kriging_at_observed_positions(spark, small_data).toPandas()
    result = result.sort_values(["lat", "lon"])
    np.testing.assert_allclose(result[["lat", "lon", "observed"]], observed, rtol=1e-14)
    assert_estimates(
        result, brute.krige_within_50_m(brute.average_by_position(readings), result)
    )


def test_cross_validation(spark, small_data):
    samples = brute.average_by_position(
        brute.load_readings(small_data, BACKGROUND_FILTER, CAMPUS_FILTER)
    )
    result = kriging.kriging_cross_validation(spark, small_data).toPandas()
    result = result.sort_values(["lat", "lon"])
    np.testing.assert_allclose(result[["lat", "lon", "observed"]], samples, rtol=1e-14)
    assert_estimates(
        result, brute.krige_within_50_m(samples, samples, leave_out_own=True)
    )


def test_daily_maps(spark, small_data):
    readings = brute.load_readings(
        small_data, BACKGROUND_FILTER, MAP_EXTENT_FILTER, VALID_EPOCH_FILTER
    )
    readings_by_day = readings.groupby(readings.epoch_s.astype("datetime64[s]").dt.date)
    maps = kriging.daily_kriged_maps(spark, small_data).toPandas()
    maps = maps.assign(lat=40.10988 + 0.0005 * maps.i, lon=-88.22875 + 0.0005 * maps.j)
    assert (
        len(maps)
        == len(maps.drop_duplicates(["utc_day", "i", "j"]))
        == 100 * len(readings_by_day)
    )
    for day, sites in maps.groupby("utc_day"):
        samples = brute.average_by_position(readings_by_day.get_group(day))
        assert_estimates(sites, brute.krige_within_50_m(samples, sites, terms=1))


def test_kriged_background_alarms(spark, small_data):
    history_filter = "epoch_s BETWEEN 1000000000 AND 1457676000"
    history = brute.average_by_position(
        brute.load_readings(
            small_data, BACKGROUND_FILTER, MAP_EXTENT_FILTER, history_filter
        )
    )
    readings = brute.load_readings(
        small_data, "gamma_cps > 0", MAP_EXTENT_FILTER, MARCH_11_FILTER
    )
    readings = readings.assign(
        background=brute.krige_within_50_m(history, readings)[:, 1]
    )
    alarms = readings.query(
        "background >= 1 and gamma_cps > background + 3 * background ** 0.5"
    )
    result = kriged_background_alarms(spark, small_data)
    assert len(alarms)
    assert_same_rows(result.collect(), alarms[result.columns].itertuples(index=False))


def test_map_image_is_oriented_north_up(spark, awkward, tmp_path):
    samples = brute.average_by_position(
        brute.load_readings(awkward, BACKGROUND_FILTER, CAMPUS_FILTER)
    )
    pixels = kriging.kriged_map_image(
        spark, awkward, str(tmp_path), step=0.0002
    ).toPandas()
    np.testing.assert_allclose(pixels.lat, 40.116428 - 0.0002 * pixels.py, rtol=1e-14)
    expected = brute.krige_within_50_m(samples, pixels, terms=1)[:, 1:]
    np.testing.assert_allclose(pixels[["prediction", "variance"]], expected, rtol=1e-6)
    assert pixels.heat.max() == 1 and (tmp_path / "png" / "0_0.png").exists()


def test_holdout_errors(spark, fleet):
    samples = load_day_samples(fleet)
    nodes = (samples[["lat", "lon"]] * 1e4).round().astype(int)
    is_holdout = (
        split(spark.createDataFrame(nodes), 0.1, 1234).toPandas().subset == "test"
    )
    training = samples[~is_holdout]
    holdout = samples[is_holdout]
    distances = brute.pairwise_distances(holdout, training)
    weights = np.ma.masked_greater(distances, 50) ** -2
    predictions = {
        "mean": training.value.mean(),
        "idw": ((weights * training.value.to_numpy()).sum(1) / weights.sum(1)).filled(
            np.nan
        ),
        "ordinary_kriging": brute.krige_within_50_m(training, holdout, terms=1)[:, 1],
        "universal_kriging": brute.krige_within_50_m(training, holdout)[:, 1],
    }
    errors = (
        pd.DataFrame(predictions, holdout.index).sub(holdout.value, axis=0).dropna()
    )
    expected = [
        (method, len(error), error.mean(), error.abs().mean(), (error**2).mean() ** 0.5)
        for method, error in errors.items()
    ]
    assert_same_rows(interpolation_holdout_errors(spark, fleet).collect(), expected)
    assert errors.abs().mean().idxmax() == "mean"


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [
        (kriging.kriging_day_lattice, 9),
        (kriging.kriging_full_resolution, 4950),
        (kriging.kriging_transect, 10),
        (kriging.tiled_kriging_surface, 4950),
    ],
)
@pytest.mark.parametrize("n_paths", [0, 2])
def test_returns_null_estimates_when_drift_is_underdetermined(
    spark, tables, job, n_rows, n_paths
):
    steps = [(k, path) for k in range(30) for path in range(n_paths)]
    readings = [
        Reading("A", 40.11 + k / 1e4, -88.2288 + (k + 2 * p) / 1e4, 30 + k)
        for k, p in steps
    ]
    result = job(spark, tables(readings=readings)).toPandas()
    assert len(result) == n_rows
    assert (
        result.filter([*MODEL_COLUMNS, "prediction", "variance"]).isna().all(axis=None)
    )


def test_fits_pure_nugget_model_when_no_sample_pairs_are_within_range(spark, tables):
    nodes = [(i, j) for i in range(3) for j in range(3)]
    readings = [
        Reading("A", 40.11 + i / 400, -88.23 + j / 400, 30 + i**j) for i, j in nodes
    ]
    folder = tables(readings=readings)
    result = kriging.kriging_day_lattice(spark, folder).toPandas()
    (model,) = set(result[MODEL_COLUMNS].itertuples(index=False))
    assert model.psill == 0
    assert_sill_matches(model, load_day_samples(folder))
    assert_estimates(result, brute.krige(load_day_samples(folder), result, model))


def test_reproduces_quadratic_surface(spark, tables):
    def surface(i, j):
        return 20 + i * j + j * j - 2 * i

    nodes = [(i, j) for i in range(6) for j in range(6)]
    readings = [
        Reading("A", 40.11 + i / 1e3, -88.23 + j / 1e3, surface(i, j)) for i, j in nodes
    ]
    result = kriging.kriging_day_lattice(spark, tables(readings=readings)).toPandas()
    expected = surface((result.lat - 40.11) * 1e3, (result.lon + 88.23) * 1e3)
    np.testing.assert_allclose(result.prediction, expected, rtol=1e-8)
    assert (result.nugget + result.psill > 0).all()


@pytest.mark.parametrize("parameters", [(0, 0, 30), (-1, 4, 30), (1, 4, 0)])
def test_rejects_invalid_model_parameters(parameters):
    with pytest.raises(ValueError, match="positive"):
        Spherical(*parameters)
