"""Tests for fitted and ML models, checked against their defining equations or held-out days."""

import numpy as np
import pandas as pd
import pytest

from gammatlas.geometry import Box
from gammatlas.operators.calibration import calibrate_gains
from gammatlas.plans import background
from gammatlas.plans.heatmaps import calibrated_heatmap, gap_filled_daily_heatmaps
from gammatlas.plans.spectra import spectrum_anomaly_scores
from gammatlas.presets import FINE_GRID
from tests import brute_force as brute
from tests.awkward import build_edge_case_tables
from tests.brute_force import (
    BACKGROUND_FILTER,
    CAMPUS_FILTER,
    MAP_EXTENT_FILTER,
    VALID_EPOCH_FILTER,
)
from tests.support import Reading, assert_matches_sql, assert_same_rows, query

TRIAL_BOUNDS_CONDITION = """lat > south AND lat < north AND lon > west AND lon < east
    AND epoch_s > start_s AND epoch_s < end_s AND NOT isnan(north) AND NOT isnan(east)"""
READING_COLUMNS = "detector_id, epoch_s, lat, lon, gamma_cps"


def add_cell_column(rows: pd.DataFrame) -> pd.DataFrame:
    row = np.floor((rows.lat - 40.109028) / 0.0005)
    column = np.floor((rows.lon + 88.230338) / 0.0005)
    return rows.assign(cell=(row * 16 + column).astype(int))


def compute_roc_auc(score: pd.Series, is_positive: pd.Series) -> float:
    n_positives = is_positive.sum()
    return (score.rank()[is_positive].mean() - (n_positives + 1) / 2) / (
        len(score) - n_positives
    )


def test_trend_matches_dense_least_squares(spark, data):
    readings = brute.load_readings(data, BACKGROUND_FILTER, MAP_EXTENT_FILTER)
    x = 85.044 * (readings.lon + 88.23033)
    y = 111.195 * (readings.lat - 40.109028)
    design = np.column_stack([x * 0 + 1, x, y, x * x, x * y, y * y])
    coefficients, (squared_error,), *_ = np.linalg.lstsq(
        design, readings.gamma_cps.to_numpy(float)
    )
    fit_stats = len(readings), np.sqrt(squared_error / len(readings))
    expected = [
        (*term, *fit_stats)
        for term in zip(["1", "x", "y", "xx", "xy", "yy"], coefficients)
    ]
    assert_same_rows(background.quadratic_trend_fit(spark, data).collect(), expected)


@pytest.mark.parametrize("n_readings", [0, 5, 300])
def test_trend_is_null_for_collinear_readings(spark, tables, n_readings):
    path = [
        Reading("A", 40.11 + k * 7e-6, -88.229 + k * 3e-6, 30 + k % 9)
        for k in range(300)
    ]
    rows = background.quadratic_trend_fit(
        spark, tables(readings=path[:n_readings])
    ).collect()
    assert [row[1:] for row in rows] == [(None, n_readings, None)] * 6


def test_gains_reproduce_observed_totals_per_detector(spark, data):
    readings = add_cell_column(
        brute.load_readings(
            data, BACKGROUND_FILTER, CAMPUS_FILTER, "detector_id IS NOT NULL"
        )
    )
    result = (
        background.detector_gain_calibration(spark, data)
        .toPandas()
        .set_index("detector_id")
    )
    readings = readings.join(result.gain, on="detector_id")
    by_cell = readings.groupby("cell")
    expected = (
        readings.gain
        * by_cell.gamma_cps.transform("sum")
        / by_cell.gain.transform("sum")
    )
    by_detector = readings.assign(expected=expected).groupby("detector_id")
    np.testing.assert_allclose(
        by_detector.expected.sum(), by_detector.gamma_cps.sum(), rtol=1e-6
    )
    assert readings.gain.mean() == pytest.approx(1)
    assert result.n_readings.to_dict() == by_detector.size().to_dict()
    assert result.n_cells.to_dict() == by_detector.cell.nunique().to_dict()


def test_gains_use_single_overlap_and_normalize_per_connected_component(spark, tables):
    readings = (
        [Reading("low", 40.110, gamma_cps=30)] * 2000
        + [Reading("high", 40.113, gamma_cps=30)] * 1999
        + [Reading("high", 40.110, gamma_cps=90), Reading("alone", 40.116, gamma_cps=2)]
    )
    rows = background.detector_gain_calibration(
        spark, tables(readings=readings)
    ).collect()
    gains = {row.detector_id: row.gain for row in rows}
    assert gains == pytest.approx({"low": 0.5, "high": 1.5, "alone": 1})


def test_gains_are_recovered_on_large_grid(spark):
    rng = np.random.default_rng(4)
    gains = rng.integers(1, 4, 12)
    levels = rng.integers(10, 30, FINE_GRID.shape)
    detector, i, j = (rng.integers(n, size=3000) for n in (12, 70, 70))
    position = {"lat": 40.109078 + i / 1e4, "lon": -88.230288 + j / 1e4}
    columns = {
        "detector_id": detector.astype(str),
        "gamma_cps": gains[detector] * levels[i, j],
    }
    readings_df = spark.createDataFrame(pd.DataFrame(columns | position))
    result = calibrate_gains(readings_df, FINE_GRID).toPandas()
    expected = gains[result.detector_id.astype(int)] / gains[detector].mean()
    np.testing.assert_allclose(result.gain, expected, rtol=1e-5)


def test_calibration_removes_detector_bias_from_heatmap(spark, tables):
    low = [Reading("low", lat, gamma_cps=30) for lat in (40.110, 40.112)]
    high = [Reading("high", lat, gamma_cps=50) for lat in (40.112, 40.114)]
    cells = (
        calibrated_heatmap(spark, tables(readings=low + high))
        .orderBy("lat_key")
        .toPandas()
    )
    assert list(cells.avg_gamma) == [30, 40, 50] and list(cells.n_detectors) == [
        1,
        2,
        1,
    ]
    np.testing.assert_allclose(cells.calibrated_gamma, 40)


def test_filled_cells_are_the_mean_of_their_neighbours(spark, small_data):
    readings = add_cell_column(
        brute.load_readings(
            small_data, BACKGROUND_FILTER, CAMPUS_FILTER, VALID_EPOCH_FILTER
        )
    )
    by_day = readings.groupby(readings.epoch_s.astype("datetime64[s]").dt.date)
    heatmaps = gap_filled_daily_heatmaps(spark, small_data).toPandas()
    assert len(heatmaps) == 240 * len(by_day)
    for day, cells in heatmaps.sort_values(["lat_key", "lon_key"]).groupby("utc_day"):
        measured = by_day.get_group(day).groupby("cell").gamma_cps.agg(["size", "mean"])
        measured = measured.reindex(range(240))
        padded = np.pad(
            cells.gamma.to_numpy().reshape(15, 16), 1, constant_values=np.nan
        )
        neighbours = (
            padded[:-2, 1:-1],
            padded[2:, 1:-1],
            padded[1:-1, :-2],
            padded[1:-1, 2:],
        )
        expected = measured["mean"].fillna(
            pd.Series(np.nanmean(neighbours, axis=0).ravel())
        )
        np.testing.assert_allclose(cells.gamma, expected, rtol=1e-10)
        np.testing.assert_array_equal(cells.n_readings, measured["size"].fillna(0))


def test_gap_fill_interpolates_linearly_between_edges_of_large_grid(spark, tables):
    edges = (0.1, 1), (75.1, 76)
    readings = [Reading("A", lat, *edge) for lat in (0.1, 0.35, 0.6) for edge in edges]
    settings = {"area": Box(0, 0.7, 0, 75.2), "step": 0.25}
    cells = gap_filled_daily_heatmaps(
        spark, tables(readings=readings), **settings
    ).toPandas()
    assert len(cells) == 3 * 301
    np.testing.assert_allclose(cells.gamma, 1 + cells.lon_key / 4, rtol=1e-8)


def test_spectrum_scores_match_dense_pca(spark, data):
    valid_filter = (
        "len(spectrum) = 4097 AND len([n FOR n IN spectrum IF n >= 0]) = 4097"
    )
    positive_filter = "gamma_cps > 0 AND list_sum(spectrum) > 0"
    readings = query(
        data, f"FROM spectral_readings WHERE {valid_filter} AND {positive_filter}"
    )
    bands = np.add.reduceat(
        np.stack(readings.spectrum).astype(float), range(0, 4096, 256), axis=1
    )
    normalized = bands / bands.sum(axis=1, keepdims=True)
    training = normalized[readings.gamma_cps < 91]
    centred = normalized - training.mean(axis=0)
    components = np.linalg.eigh(np.cov(training.T))[1][:, -3:]
    readings["score"] = np.sum(
        (centred - centred @ components @ components.T) ** 2, axis=1
    )
    result = spectrum_anomaly_scores(spark, data)
    assert_same_rows(result.collect(), readings[result.columns].itertuples(index=False))


def test_score_is_null_with_too_few_background_spectra(spark, tables):
    records = [(*Reading(), [1] * 4097)] * 19
    rows = spectrum_anomaly_scores(spark, tables(spectral_readings=records)).collect()
    assert [row.score for row in rows] == [None] * 19


def test_regression_beats_cell_means_on_held_out_days(spark, fleet):
    readings = add_cell_column(
        brute.load_readings(fleet, BACKGROUND_FILTER, CAMPUS_FILTER, VALID_EPOCH_FILTER)
    )
    training = readings[readings.epoch_s // 86400 % 5 != 0]
    result = add_cell_column(background.background_regression(spark, fleet).toPandas())
    cell_mean = result.cell.map(training.groupby("cell").gamma_cps.mean())
    baseline = cell_mean.fillna(training.gamma_cps.mean())
    assert len(result) == len(readings) - len(training)
    errors = [
        np.mean((predicted - result.gamma_cps) ** 2)
        for predicted in (result.prediction, baseline)
    ]
    assert errors[0] < 0.9 * errors[1]


def test_regression_predicts_edge_case_rows_without_label_leakage(
    spark, awkward, tables
):
    def mask_held_out_count(reading: Reading) -> Reading:
        is_held_out = (reading.epoch_s or 0) // 86400 % 5 == 0 and 0 < (
            reading.gamma_cps or 0
        ) < 91
        return reading._replace(gamma_cps=1) if is_held_out else reading

    result = background.background_regression(spark, awkward)
    held_out_filter = f"{BACKGROUND_FILTER} AND {CAMPUS_FILTER} AND {VALID_EPOCH_FILTER} AND epoch_s // 86400 % 5 = 0"
    expected_sql = f"SELECT {READING_COLUMNS} FROM readings WHERE {held_out_filter}"
    assert_matches_sql(result.drop("prediction"), awkward, expected_sql)
    assert np.isfinite(result.toPandas().prediction).all()

    rows_by_table = build_edge_case_tables()
    masked_folder = tables(
        **{
            **rows_by_table,
            "readings": map(mask_held_out_count, rows_by_table["readings"]),
        }
    )
    masked_result = background.background_regression(spark, masked_folder)
    assert_same_rows(
        masked_result.drop("gamma_cps").collect(), result.drop("gamma_cps").collect()
    )
