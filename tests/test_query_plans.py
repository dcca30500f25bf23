"""Tests for physical plans: pushdown, pruning, shuffle counts and absence of Python UDFs."""

import re

import pytest

from gammatlas.cli import JOBS


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_fleet, plan_of):
    plan = plan_of(JOBS["full_day_variogram"](spark, small_fleet))
    (pushed_filters,) = re.findall("PushedFilters: (.*)", plan)
    for column in ("lat", "lon", "gamma_cps", "epoch_s"):
        assert (
            f"GreaterThan({column}," in pushed_filters
            and f"LessThan({column}," in pushed_filters
        )
    assert (
        "ReadSchema: struct<lat:double,lon:double,gamma_cps:int,epoch_s:bigint>" in plan
    )


@pytest.mark.parametrize("table", ["versioned", "plain"])
def test_single_day_job_prunes_partitions(spark, awkward, tmp_path, plan_of, table):
    clean_df = JOBS["clean_labelled_readings"](
        spark, awkward, str(tmp_path / "versioned")
    )
    clean_df.write.partitionBy("utc_day").parquet(str(tmp_path / "plain"))
    plan = plan_of(JOBS["full_day_variogram"](spark, str(tmp_path / table)))
    (partition_filters,) = re.findall("PartitionFilters: (.*)", plan)
    assert ">= 2016-03-11" in partition_filters and "<= 2016-03-12" in partition_filters


@pytest.mark.parametrize(
    ("job", "n_shuffles"),
    [
        ("normalize_time_units", 0),
        ("point_features", 0),
        ("preview_readings", 0),
        ("zone_assignment", 0),
        ("approx_cell_quartiles", 2),
        ("detector_day_alarm_rates", 2),
        ("detector_profiles", 1),
        ("rolling_baseline_alarms", 1),
        ("sigma_clipped_background", 2),
        ("top_detectors", 1),
    ],
)
def test_relational_jobs_have_expected_shuffles_and_no_python_udfs(
    spark, small_fleet, plan_of, job, n_shuffles
):
    plan = plan_of(JOBS[job](spark, small_fleet))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == n_shuffles
    assert not re.search("EvalPython|InArrow|InPandas|NestedLoop|Cartesian", plan)
