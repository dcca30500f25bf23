"""Tests for semivariograms and their fitted models against a brute-force all-pairs reference."""

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_list, lit, struct

from gammatlas.functions.fitting import fit_spherical
from gammatlas.geometry import Mesh, Plane
from gammatlas.operators.variogram import (
    empirical_variogram,
    model_curves,
    single_value_moments,
)
from gammatlas.plans import variograms
from tests import brute_force as brute
from tests.brute_force import (
    BACKGROUND_FILTER,
    CAMPUS_FILTER,
    MAP_EXTENT_FILTER,
    MARCH_11_FILTER,
    VALID_EPOCH_FILTER,
    WEST_CAMPUS_FILTER,
)
from tests.support import NOON_EPOCH_S, Reading, assert_same_rows

UNIT_MESH = Mesh(0, Plane(1.0, 1.0))


def test_variogram_of_four_collinear_points(spark):
    points = [(0, 0, 1.0), (0, 1, 3.0), (0, 2, 2.0), (0, 3, 6.0)]
    nodes_df = single_value_moments(
        spark.createDataFrame(points, ["node_i", "node_j", "z"]), "z"
    )
    bins = empirical_variogram(nodes_df, UNIT_MESH, 10).collect()
    assert_same_rows(bins, [(1, 3, 1.0, 3.5), (2, 2, 2.0, 2.5), (3, 1, 3.0, 12.5)])


def test_pair_counts_are_exact_for_a_billion_readings_on_one_node(spark):
    n = 10**9 + 7
    rows = [(255, -1, n, 40.0 * n, 1600.0 * n), (256, -1, 3, 150.0, 7500.0)]
    nodes_df = spark.createDataFrame(
        rows, ["node_i", "node_j", "n", "total", "squares"]
    )
    bins = empirical_variogram(nodes_df, UNIT_MESH, 5).collect()
    assert_same_rows(bins, [(0, n * (n - 1) // 2 + 3, 0.0, 0.0), (1, 3 * n, 1.0, 50.0)])


def test_known_spherical_model_is_evaluated_and_recovered(spark):
    model_df = spark.createDataFrame([(1.0, 4.0, 30.0)], ["nugget", "psill", "range_m"])
    curve = model_curves(model_df, [0, 10, 15, 30, 45]).toPandas().semivariance
    np.testing.assert_allclose(curve, [0, 2.925926, 3.75, 5, 5], atol=1e-6)

    bin_struct = struct(
        lit(1).alias("n_pairs"), col("h_m").alias("lag_m"), "semivariance"
    )
    bins_df = model_curves(model_df, range(5, 51, 5)).agg(
        collect_list(bin_struct).alias("bins")
    )
    fit = bins_df.select(fit_spherical("bins", range(10, 61, 10))).first()[0]
    assert (fit.nugget, fit.psill, fit.range_m) == pytest.approx((1, 4, 30))


def test_tile_day_variogram(spark, data):
    tile_filter = (
        "lat > 40.10902 AND lat < 40.111495 AND lon > -88.23033 AND lon < -88.228137"
    )
    day_filter = "epoch_s > 1458432000 AND epoch_s < 1458518399"
    bins = brute.compute_variogram(
        brute.round_positions(
            brute.load_readings(data, BACKGROUND_FILTER, tile_filter, day_filter), 5
        )
    )
    rows = variograms.tile_day_variogram(spark, data).collect()
    assert_same_rows([row[:4] for row in rows], bins.itertuples(index=False))
    (model,) = {row[4:] for row in rows}
    brute.assert_best_fit(bins, *model)


def test_sample_sweep(spark, data):
    def compute_hash_bucket(epoch_s: int) -> int:
        modulus = 2147483647
        u = (epoch_s * 69621 + 1234 + 7654321) % modulus
        return (((u * u + 17) % modulus) ** 2 + 19) % modulus * 100 // modulus

    readings = brute.round_positions(
        brute.load_readings(data, "gamma_cps > 0", WEST_CAMPUS_FILTER, MARCH_11_FILTER),
        5,
    )
    rows = variograms.variogram_sample_sweep(spark, data).collect()
    assert sorted(row.sample_pct for row in rows) == [1, 10, 100]
    for row in rows:
        sample = readings[readings.epoch_s.map(compute_hash_bucket) < row.sample_pct]
        assert (row.population, row.sample_size) == (len(readings), len(sample))
        _assert_model_fits_points(sample, row)


def test_daily_models(spark, small_data):
    readings = brute.round_positions(
        brute.load_readings(
            small_data, BACKGROUND_FILTER, MAP_EXTENT_FILTER, VALID_EPOCH_FILTER
        ),
        5,
    )
    by_day = dict(
        list(readings.groupby(readings.epoch_s.astype("datetime64[s]").dt.date))
    )
    rows = variograms.daily_variogram_models(spark, small_data).collect()
    assert sorted(row.utc_day for row in rows) == sorted(by_day)
    for row in rows:
        assert row.n_readings == len(by_day[row.utc_day])
        _assert_model_fits_points(by_day[row.utc_day], row)


def test_tile_curves(spark, data):
    readings = brute.load_readings(
        data, BACKGROUND_FILTER, MAP_EXTENT_FILTER, MARCH_11_FILTER
    )
    tile_row = np.digitize(readings.lat, [40.111495, 40.113962])
    tile_col = np.digitize(readings.lon, [-88.228137, -88.225944])
    points_by_tile = brute.round_positions(readings, 5).groupby([tile_row, tile_col])
    curves = variograms.tile_variogram_curves(spark, data).toPandas().sort_values("h_m")
    curves_by_tile = curves.groupby(["tile_row", "tile_col"])
    assert set(curves_by_tile.groups) == {
        tile for tile, points in points_by_tile if len(brute.compute_variogram(points))
    }
    for tile, curve in curves_by_tile:
        model = curve.iloc[0]
        _assert_model_fits_points(points_by_tile.get_group(tile), model)
        assert list(curve.h_m) == list(range(0, 61, 5))
        expected = brute.spherical_semivariance(
            curve.h_m, model.nugget, model.psill, model.range_m
        )
        np.testing.assert_allclose(curve.semivariance, expected * (curve.h_m > 0))


def test_detrended_variogram(spark, data):
    _assert_detrended_variogram(spark, data)


def test_detrending_collinear_readings_uses_unique_fitted_values(spark, tables):
    path = [
        Reading("A", 40.112 + k * 2e-5, -88.227 + k * 4e-5, 30 + k**3 % 17)
        for k in range(40)
    ]
    _assert_detrended_variogram(spark, tables(readings=path + path[:5]))


def test_approx_variogram_is_within_tolerance_and_deterministic(spark, small_data):
    readings = brute.load_readings(small_data, BACKGROUND_FILTER, CAMPUS_FILTER)
    exact = brute.compute_variogram(
        readings.assign(value=readings.gamma_cps.astype(float)), 300, 10
    )
    result = variograms.approx_archive_variogram(spark, small_data).orderBy("lag_bin")
    estimate = result.toPandas()
    assert list(estimate.lag_bin) == list(range(30))
    dense_bins = exact[exact.n_pairs >= 10000].set_index("lag_bin")
    for column in ("n_pairs", "semivariance"):
        np.testing.assert_allclose(
            estimate[column][dense_bins.index], dense_bins[column], rtol=0.1
        )
    rerun_result = variograms.approx_archive_variogram(spark, small_data).orderBy(
        "lag_bin"
    )
    assert rerun_result.collect() == result.collect()


def test_clusters_near_bin_edge_are_binned_by_exact_distance(spark, tables):
    # The two clusters are 99.52 m apart, but their nearest mesh nodes are 100.08 m apart.
    readings = [
        Reading(lat=40.112004, gamma_cps=40),
        Reading(lat=40.112899, gamma_cps=50),
    ] * 200
    rows = variograms.approx_archive_variogram(
        spark, tables(readings=readings)
    ).collect()
    assert_same_rows(
        [r for r in rows if r.n_pairs], [(0, 39800.0, 0.0), (9, 40000.0, 50.0)]
    )
    assert all(row.semivariance is None for row in rows if not row.n_pairs)


def test_single_reading_has_no_pairs_and_no_model(spark, tables):
    folder = tables(readings=[Reading(epoch_s=NOON_EPOCH_S)])
    assert variograms.daily_variogram_models(spark, folder).first()[1:] == (
        1,
        0,
        None,
        None,
        None,
    )
    assert variograms.tile_variogram_curves(spark, folder).isEmpty()
    assert variograms.detrended_variogram(spark, folder).isEmpty()


def test_variogram_jobs_handle_empty_input(spark, empty):
    assert variograms.tile_day_variogram(spark, empty).isEmpty()
    assert variograms.detrended_variogram(spark, empty).isEmpty()
    sweep = variograms.variogram_sample_sweep(spark, empty).collect()
    assert_same_rows(sweep, [(pct, 0, 0, 0, None, None, None) for pct in (1, 10, 100)])
    estimate = variograms.approx_archive_variogram(spark, empty).collect()
    assert_same_rows(estimate, [(lag_bin, 0.0, None) for lag_bin in range(30)])


def _assert_model_fits_points(points, row) -> None:
    bins = brute.compute_variogram(points)
    assert row.n_pairs == bins.n_pairs.sum()
    if row.n_pairs:
        brute.assert_best_fit(bins, row.nugget, row.psill, row.range_m)
    else:
        assert (row.nugget, row.psill, row.range_m) == (None, None, None)


def _assert_detrended_variogram(spark, folder: str) -> None:
    readings = brute.round_positions(
        brute.load_readings(
            folder, BACKGROUND_FILTER, MAP_EXTENT_FILTER, MARCH_11_FILTER
        ),
        5,
    )
    bins = brute.compute_variogram(
        readings.assign(value=brute.compute_trend_residuals(readings))
    )
    rows = variograms.detrended_variogram(spark, folder).collect()
    assert_same_rows(rows, bins.itertuples(index=False))
