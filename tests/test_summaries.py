"""Tests for summaries with no exact SQL equivalent and for non-default options."""

from gammatlas.geometry import Box
from gammatlas.operators.alarms import filter_above_poisson_threshold
from gammatlas.plans import activity
from gammatlas.plans.heatmaps import busiest_detector_heatmap
from gammatlas.plans.views import sql_views
from tests import brute_force as brute
from tests.support import NOON_EPOCH_S, Reading


def test_coverage_estimates_are_within_five_percent(spark, data):
    position_filter = "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"
    readings = brute.round_positions(
        brute.load_readings(
            data, "gamma_cps > 0", position_filter, brute.VALID_EPOCH_FILTER
        ),
        5,
    )
    by_day = readings.groupby(readings.epoch_s.astype("datetime64[s]").dt.date)
    rows = sorted(activity.approx_daily_coverage(spark, data).collect())
    seen_positions = set()
    for row, (day, day_readings) in zip(rows, by_day, strict=True):
        positions = set(zip(day_readings.lat, day_readings.lon))
        seen_positions |= positions
        assert (row.utc_day, row.n_readings) == (day, len(day_readings))
        for estimate, exact in (
            (row.spots_today, len(positions)),
            (row.spots_to_date, len(seen_positions)),
        ):
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_detector_describe_summarizes_busiest_detector(spark, tables):
    busiest_readings = [
        Reading(gamma_cps=count, epoch_s=NOON_EPOCH_S + count) for count in (10, 20, 30)
    ]
    rows = activity.detector_describe(
        spark, tables(readings=[*busiest_readings, Reading("B")])
    ).collect()
    assert [(row.summary, row.gamma_cps, row.time_of_day) for row in rows] == [
        ("count", "3", "3"),
        ("mean", "20.0", None),
        ("stddev", "10.0", None),
        ("min", "10", "12:00:10"),
        ("max", "30", "12:00:30"),
    ]
    assert [row.utc_day for row in rows] == [
        "3",
        None,
        None,
        "2016-03-11",
        "2016-03-11",
    ]


def test_heatmap_detector_id_overrides_busiest_detector(spark, tables):
    folder = tables(readings=[Reading(), Reading(), Reading("B", gamma_cps=50)])
    assert busiest_detector_heatmap(spark, folder, detector_id="B").collect() == [
        (1, 1, 50.0)
    ]


def test_heatmap_respects_custom_area_cap_and_region(spark, tables):
    off_campus = [
        Reading(detector_id, 1.5, 2.5, count)
        for detector_id, count in zip("BBC", (40, 120, 70))
    ]
    folder = tables(
        readings=[*off_campus, *[Reading()] * 9, *[Reading("C", 5.0, 5.0)] * 3]
    )
    grid_settings = {"area": Box(1, 2, 2, 3), "step": 1.0}
    for settings, expected_mean in (
        ({}, 40),
        ({"cap": 200}, 80),
        ({"region": Box(0, 9, 0, 9)}, 70),
    ):
        cells_df = busiest_detector_heatmap(spark, folder, **grid_settings, **settings)
        assert cells_df.collect() == [(0, 0, expected_mean)]


def test_grouped_poisson_threshold_handles_null_keys(spark):
    rows = [(None, count) for count in (10, 10, 10, 34)] + [("A", 200)] * 4
    readings_df = spark.createDataFrame(rows, "detector_id string, gamma_cps int")
    assert filter_above_poisson_threshold(
        readings_df, by=["detector_id"]
    ).collect() == [(None, 34)]


def test_sql_can_join_reference_tables(spark, awkward):
    statement = """
        SELECT DISTINCT day_label
        FROM campus_readings JOIN daily_weather ON utc_day = obs_date
        WHERE weather = 'Snow'"""
    assert sql_views(spark, awkward, statement=statement).collect() == [
        ("20-03-2016 ",)
    ]
