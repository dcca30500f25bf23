"""Tests for CSV parsing, table discovery, exports and the shared checkpoint folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from gammatlas.plans.alarms import poisson_alarms
from gammatlas.sources import csv, files, sinks, workspace
from gammatlas.sources.tables import (
    Inputs,
    MissingTable,
    read_archive,
    read_table,
    read_weather,
    reads_spectra,
)
from tests.support import NOON_EPOCH_S, assert_same_rows, read_output_lines, write_table

CSV_RECORD = f"A,40.112,-88.227,43,,{NOON_EPOCH_S}"
PARSED_READING = ("A", 40.112, -88.227, 43, None, NOON_EPOCH_S)
SPECTRUM = [channel % 7 for channel in range(4097)]


@pytest.fixture
def csv_file(tmp_path):
    def write(*lines: str, name: str = "input.csv") -> str:
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
        return str(tmp_path / name)

    return write


def test_short_full_and_malformed_records_are_parsed_by_position(spark, csv_file):
    # The last two lines are intentionally malformed.
    path = csv_file(
        CSV_RECORD,
        ",".join([CSV_RECORD, *map(str, SPECTRUM)]),
        "B,n/a,-88,4.5",
        "GPS lost",
    )
    malformed = [("B", None, -88.0, None, None, None), ("GPS lost", *[None] * 5)]
    assert_same_rows(
        read_archive(spark, path).collect(),
        [PARSED_READING, PARSED_READING, *malformed],
    )
    with_spectra = [
        (*PARSED_READING, SPECTRUM),
        *((*row, None) for row in [PARSED_READING, *malformed]),
    ]
    assert_same_rows(
        read_table(spark, path, "spectral_readings").collect(), with_spectra
    )


def test_timestamps_are_converted_from_specified_unit(spark, csv_file):
    assert csv.read_readings(
        spark, csv_file(f"{CSV_RECORD}999999999"), "ns"
    ).collect() == [PARSED_READING]


def test_inferred_columns_can_be_renamed_and_cast(spark, csv_file):
    inferred_df = csv.read_csv(spark, csv_file(CSV_RECORD))
    labelled_df = csv.label_columns(inferred_df, {1: "lat", 3: "gamma_cps"})
    assert labelled_df.dtypes == [("lat", "double"), ("gamma_cps", "int")]
    assert csv.conform_to_schema(labelled_df, "gamma_cps double").dtypes == [
        ("gamma_cps", "double")
    ]


def test_map_data_is_read_from_column_offset(spark, csv_file):
    inputs = Inputs(
        csv_file("x,1,2,3,4,5", "x,1,?"), offsets={"map_points": 2, "map_boxes": 1}
    )
    assert read_table(spark, inputs, "map_points").collect() == [(2, 3), (None, None)]
    assert read_table(spark, inputs, "map_boxes").collect() == [
        (1, 2, 3, 4),
        (1, None, None, None),
    ]


def test_line_numbers_are_continuous_across_file_splits(spark, csv_file, tmp_path):
    lines = ["" if k % 9 == 0 else f"line {k}" for k in range(1, 400)]
    csv_file(*lines, name="long.csv")
    csv_file("only", name="short.csv")
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    lines_df = read_table(small_split_session, str(tmp_path), "upload_lines")
    expected = [("long.csv", *line) for line in enumerate(lines, 1)] + [
        ("short.csv", 1, "only")
    ]
    assert_same_rows(lines_df.drop("received_at").collect(), expected)
    assert dict(lines_df.dtypes)["received_at"] == "timestamp_ntz"


def test_job_returns_same_rows_from_csv_and_parquet(spark, small_fleet, tmp_path):
    archive_df = read_archive(spark, small_fleet)
    sinks.write_csv(archive_df, str(tmp_path / "tables" / "readings.csv"))
    sinks.write_parquet(archive_df, str(tmp_path / "bare"), ["neutron_cps"])
    expected = poisson_alarms(spark, small_fleet).collect()
    for source in (
        "tables",
        "tables/readings.csv",
        "tables/readings.csv/*.csv",
        "bare",
    ):
        assert_same_rows(
            poisson_alarms(spark, str(tmp_path / source)).collect(), expected
        )


def test_missing_table_raises_but_weather_is_optional(spark, csv_file, tmp_path):
    csv_file(CSV_RECORD, name="readings.csv")
    with pytest.raises(MissingTable, match="map_points"):
        read_table(spark, str(tmp_path), "map_points")
    assert read_weather(spark, str(tmp_path)).isEmpty()
    inputs_with_weather = Inputs(
        str(tmp_path), {"daily_weather": csv_file("2016-03-11,Clear")}
    )
    assert read_weather(spark, inputs_with_weather).first().weather == "Clear"


def test_text_export_has_brackets_and_never_overwrites(spark, tmp_path):
    schema = "a double, b int, c int, d string, e string"
    df = spark.createDataFrame([(40.11, 43, None, "x", "")], schema)
    sinks.write_text(df, str(tmp_path / "out"))
    with pytest.raises(AnalysisException, match="already exists"):
        sinks.write_text(df, str(tmp_path / "out"))
    assert read_output_lines(tmp_path / "out") == ["[40.11,43,null,x,]"]


def test_intermediate_tables_are_written_to_checkpoint_folder(spark):
    materialized_df = workspace.materialize(spark.range(3))
    folder = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert materialized_df.count() == 3 and all(
        file.startswith(folder) for file in materialized_df.inputFiles()
    )


def test_cleanup_removes_only_temporary_tables(spark, tmp_path):
    materialized_df = workspace.materialize(spark.range(3))
    file = materialized_df.inputFiles()[0]
    workspace.release(materialized_df)
    files.remove_temporary_folder(spark, str(tmp_path))
    assert not files.exists(spark, file) and tmp_path.exists()


def test_input_folders_are_read_recursively(spark, tmp_path):
    for name in ("one", "phone/two", "phone/old/three"):
        write_table(
            tmp_path / "typed" / f"{name}.parquet", "readings", [PARSED_READING]
        )
        (tmp_path / "raw" / name).parent.mkdir(exist_ok=True)
        (tmp_path / "raw" / f"{name}.csv").write_text(CSV_RECORD)
    for folder in ("typed", "raw"):
        assert (
            read_archive(spark, str(tmp_path / folder)).collect()
            == [PARSED_READING] * 3
        )


def test_cluster_without_shared_checkpoint_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {"spark.sql.warehouse.dir": "file:/warehouse"}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_folder(
            SimpleNamespace(sparkContext=context, conf=conf)
        )


def test_split_size_override_is_restored_after_job(spark):
    def get_split_size(session):
        return session.conf.get("spark.sql.files.maxPartitionBytes")

    original_size = get_split_size(spark)
    assert reads_spectra(get_split_size)(spark) == "32m"
    assert get_split_size(spark) == original_size
