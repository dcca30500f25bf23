"""Tests for the command-line interface."""

import pytest

from gammatlas.cli import JOBS, main
from tests.support import NOON_EPOCH_S, read_output_lines

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_all_jobs_and_each_has_docstring(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text and job.__doc__ for name, job in JOBS.items())


def test_extract_filters_csv_by_area_and_period(tmp_path):
    csv_path = tmp_path / "records.csv"
    csv_path.write_text(
        f"A,1.5,2.5,40,0,{NOON_EPOCH_S}\nA,1.5,3.0,40,0,{NOON_EPOCH_S}\nA,1.5,2.5,40,0,{NOON_EPOCH_S + 9}\n"
    )
    options = f"--area 1 2 -3 3 --period 0 {NOON_EPOCH_S + 9}".split()
    main(["area_period_extract", str(csv_path), str(tmp_path / "out"), *options])
    assert read_output_lines(tmp_path / "out") == [f"[A,1.5,2.5,40,{NOON_EPOCH_S}]"]


def test_scatter_map_reads_csv_at_column_offset_and_saves_result(tmp_path):
    (tmp_path / "points.csv").write_text("a,b,-88.227,40.112\n")
    paths = [str(tmp_path / name) for name in ("points.csv", "image")]
    result_options = ["--result", str(tmp_path / "rows"), "--result-format", "csv"]
    main(["scatter_map", *paths, "--offset", "map_points", "2", *result_options])
    assert read_output_lines(tmp_path / "rows") == ["620,236,1,255,0,255,255"]
    assert (tmp_path / "image" / "png" / "2_0.png").exists()


def test_kriging_prints_predictions_for_site_options(awkward, capsys):
    options = "--site 40.1119 -88.2271 --site 0 0 --model 2 9 40".split()
    main(["kriging_at_sites", awkward, *options])
    stdout = capsys.readouterr().out
    assert "prediction" in stdout and stdout.count("NULL") == 2


def test_region_and_cap_options_are_passed_to_job(tmp_path):
    csv_path = tmp_path / "records.csv"
    csv_path.write_text("A,1.5,2.5,120\n" + "A,5,5,40\nB,1.5,2.5,9\n" * 2)
    options = "--area 1 2 2 3 --step 1 --region 0 9 0 9 --cap 200".split()
    main(["busiest_detector_heatmap", str(csv_path), str(tmp_path / "out"), *options])
    assert read_output_lines(tmp_path / "out") == ["[0,0,120.0]"]
