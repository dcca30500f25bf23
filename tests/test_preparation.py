"""Tests for sampling, train/test splits and the output files of the relational jobs."""

from collections import Counter
from math import sqrt

import pytest

from gammatlas.plans import alarms, background, heatmaps, preparation
from gammatlas.sources.tables import read_archive
from tests import brute_force as brute
from tests.support import (
    Reading,
    assert_matches_sql,
    assert_same_rows,
    read_output_lines,
)

CLEAN_WEST_CAMPUS_SQL = f"""
    SELECT detector_id, lat, lon, gamma_cps, epoch_s
    FROM readings
    WHERE gamma_cps > 0 AND {brute.WEST_CAMPUS_FILTER}"""


def test_day_sample_returns_ten_percent_of_labelled_readings(spark, data):
    population = brute.load_readings(
        data, "gamma_cps > 0", brute.WEST_CAMPUS_FILTER, brute.MARCH_11_FILTER
    )
    result = preparation.day_sample(spark, data)
    rows = result.collect()
    assert {row[-2:] for row in rows} == {(len(population), len(rows))}
    error_scale = sqrt((population.value_counts(dropna=False) ** 2).sum())
    assert abs(len(rows) - len(population) / 10) <= 1.5 * error_scale + 2
    clean_df = preparation.clean_labelled_readings(spark, data).where(
        brute.MARCH_11_FILTER
    )
    labelled_rows = (
        clean_df.where(brute.WEST_CAMPUS_FILTER).select(*result.columns[:-2]).collect()
    )
    assert Counter(row[:-2] for row in rows) <= Counter(map(tuple, labelled_rows))


def test_day_sample_is_independent_of_row_order_and_file_layout(
    spark, small_fleet, tmp_path
):
    read_archive(spark, small_fleet).repartition(5).write.parquet(
        str(tmp_path / "shuffled")
    )
    shuffled_sample = preparation.day_sample(
        spark, str(tmp_path / "shuffled")
    ).collect()
    assert_same_rows(
        shuffled_sample, preparation.day_sample(spark, small_fleet).collect()
    )
    assert set(shuffled_sample) != set(
        preparation.day_sample(spark, small_fleet, seed=1).collect()
    )


def test_split_holds_out_ten_percent_per_detector_and_keeps_duplicates_together(
    spark, data, tmp_path
):
    result = preparation.train_test_split(spark, data, str(tmp_path / "sets"))
    assert_matches_sql(result.drop("subset"), data, CLEAN_WEST_CAMPUS_SQL)
    distinct = result.distinct().toPandas()
    assert len(distinct) == result.drop("subset").distinct().count()
    for _, rows in [
        (None, distinct),
        *distinct.groupby(distinct.detector_id.map(repr)),
    ]:
        assert (
            abs((rows.subset == "test").sum() - len(rows) / 10)
            <= 1.5 * sqrt(len(rows)) + 2
        )
    held_out_df = spark.read.parquet(str(tmp_path / "sets" / "subset=test"))
    assert held_out_df.count() == result.where("subset = 'test'").count()


@pytest.mark.parametrize(
    "job",
    [
        alarms.poisson_alarms,
        alarms.stddev_alarms,
        heatmaps.busiest_detector_heatmap,
        heatmaps.busiest_detector_position_means,
        preparation.area_period_extract,
    ],
)
def test_text_output_matches_returned_rows(spark, awkward, tmp_path, job):
    rows = job(spark, awkward, str(tmp_path / "out")).collect()
    lines = (
        ",".join("null" if value is None else str(value) for value in row)
        for row in rows
    )
    assert rows and read_output_lines(tmp_path / "out") == sorted(
        f"[{line}]" for line in lines
    )


def test_rerun_replaces_clean_readings_in_sql_catalog(spark, awkward, tables, tmp_path):
    preparation.clean_labelled_readings(spark, awkward, str(tmp_path))
    preparation.clean_labelled_readings(
        spark, tables(readings=[Reading()] * 2), str(tmp_path)
    )
    day_counts_df = spark.sql(
        "SELECT day_label, count(*) FROM Clean_Readings GROUP BY DAY_LABEL"
    )
    assert day_counts_df.collect() == [("11-03-2016 ", 2)]


def test_tile_and_zoom_partitions_can_be_read_individually(
    spark, small_fleet, tmp_path
):
    tiles_df = preparation.tiles_with_halo(spark, small_fleet, str(tmp_path / "tiles"))
    summary = tiles_df.where("tile_row = 1 AND tile_col = 2").first()
    tile_df = spark.read.parquet(str(tmp_path / "tiles" / "tile_row=1" / "tile_col=2"))
    counts_by_ownership = dict(tile_df.groupBy("is_owned").count().collect())
    assert counts_by_ownership == {True: summary.n_owned, False: summary.n_halo}

    pyramid_df = heatmaps.heatmap_pyramid(spark, small_fleet, str(tmp_path / "pyramid"))
    zoom_df = spark.read.parquet(str(tmp_path / "pyramid" / "zoom=-4"))
    assert_same_rows(
        zoom_df.collect(), pyramid_df.where("zoom = -4").drop("zoom").collect()
    )


def test_readings_below_detector_cap_are_saved(spark, awkward, tmp_path):
    caps_df = background.iqr_background_caps(spark, awkward, str(tmp_path / "out"))
    saved_counts_df = (
        spark.read.parquet(str(tmp_path / "out")).groupBy("detector_id").count()
    )
    assert_same_rows(
        saved_counts_df.collect(),
        caps_df.select("detector_id", "n_background").collect(),
    )


@pytest.mark.parametrize(
    ("job", "counts", "n_alarms"),
    [
        (alarms.poisson_alarms, [10, 10, 10, 34], 1),
        (alarms.poisson_alarms, [12, 12, 12, 28], 0),
        (alarms.stddev_alarms, [10, 10, 10, 34], 0),
        (alarms.stddev_alarms, [7] * 30, 0),
        (alarms.stddev_alarms, [10] * 9 + [11], 0),
        (alarms.stddev_alarms, [10] * 10 + [2**31 - 1], 1),
    ],
)
def test_alarm_threshold_is_exclusive(spark, tables, job, counts, n_alarms):
    folder = tables(readings=[Reading(gamma_cps=count) for count in counts])
    assert job(spark, folder).count() == n_alarms
