"""Tests for the data stored by ingestion jobs, including reruns after partial ingestion."""

import os

import pytest

from gammatlas.plain_sql import load_statements
from gammatlas.plans import ingestion
from gammatlas.plans.background import background_summary
from gammatlas.sources.tables import Inputs, MissingTable
from gammatlas.sources.versioned import VersionedTable
from gammatlas.streaming.readings import stream_day_counts
from tests.awkward import build_edge_case_tables
from tests.support import NOON_EPOCH_S, Reading, assert_matches_sql, assert_same_rows

SQL = load_statements()


@pytest.mark.parametrize(
    "job", [ingestion.merge_uploads_into_archive, ingestion.incremental_heatmap_update]
)
def test_handles_late_arriving_uploads(spark, awkward, tables, tmp_path, job):
    rows_by_table = build_edge_case_tables()
    latest_lines = [
        line for line in rows_by_table["upload_lines"] if line[0] == "a.csv"
    ]
    older_lines = [
        line for line in rows_by_table["upload_lines"] if line not in latest_lines
    ]
    job(
        spark,
        tables(readings=rows_by_table["readings"], upload_lines=latest_lines),
        str(tmp_path),
    )
    result = job(spark, tables(upload_lines=older_lines), str(tmp_path))
    assert_matches_sql(result, awkward, SQL[job.__name__])


def test_upload_only_input_updates_archive_but_cannot_initialize_it(
    spark, tables, tmp_path
):
    upload_path = tmp_path / "one.csv"
    archive_path = str(tmp_path / "archive")
    upload_path.write_text(f"A,40.1,-88.2,43,0,{NOON_EPOCH_S}")
    with pytest.raises(MissingTable):
        ingestion.merge_uploads_into_archive(spark, str(upload_path), archive_path)
    ingestion.merge_uploads_into_archive(
        spark, tables(readings=[Reading()] * 2), archive_path
    )
    merged_df = ingestion.merge_uploads_into_archive(
        spark, str(upload_path), archive_path
    )
    assert merged_df.collect() == [("A", 40.1, -88.2, 43, 0, NOON_EPOCH_S, "updated")]


def test_csv_ingestion_partitions_by_day_and_quarantines_invalid_rows(spark, tmp_path):
    upload_dir = tmp_path / "uploads"
    output_dir = tmp_path / "out"
    upload_dir.mkdir()
    spectrum = [0] * 4096 + [7]
    spectrum_line = ",".join(
        map(str, ["B", 40, -88, 7, 0, NOON_EPOCH_S + 86400, *spectrum])
    )
    # The second line is corrupted on purpose for this test.
    lines = [
        f"A,40.1,-88.2,43,0,{NOON_EPOCH_S}",
        f"A,40.1°,-88.2,43,0,{NOON_EPOCH_S}",
        spectrum_line,
    ]
    (upload_dir / "one.csv").write_text("\n".join(lines), encoding="utf-8")

    result = ingestion.ingest_with_quarantine(spark, str(upload_dir), str(output_dir))
    assert [row.verdict for row in sorted(result.collect())] == ["ok", "position", "ok"]
    partitions = sorted(
        folder.name for folder in output_dir.glob("readings/data/*/utc_day=*")
    )
    assert partitions == ["utc_day=2016-03-11", "utc_day=2016-03-12"]
    quarantine_df = VersionedTable(spark, str(output_dir / "quarantine")).read()
    (rejected_row,) = quarantine_df.drop("file_path", "line_id").collect()
    assert rejected_row == ("one.csv", 2, lines[1], "position")

    ingestion.read_spectrum_records(spark, str(upload_dir), str(output_dir / "spectra"))
    (record,) = spark.read.parquet(str(output_dir / "spectra")).collect()
    assert (record.line_no, record.spectrum) == (3, spectrum)


@pytest.fixture
def phones(tmp_path):
    """Create three uploads with the same file name and mtime: two in subfolders, one at the root."""
    folder = tmp_path / "uploads"
    for subdir, detector, gamma_cps in (
        ("p1", "A", 40),
        ("p2", "B", 80),
        (".", "C", 30),
    ):
        (folder / subdir).mkdir(parents=True, exist_ok=True)
        (folder / subdir / "log.csv").write_text(
            f"{detector},40.112,-88.227,{gamma_cps},0,{NOON_EPOCH_S}\n"
        )
        os.utime(folder / subdir / "log.csv", (NOON_EPOCH_S, NOON_EPOCH_S))
    return folder


def test_files_with_same_name_are_each_ingested_exactly_once(spark, phones, tmp_path):
    def ingest(subdir: str) -> list[str]:
        result = ingestion.ingest_with_quarantine(
            spark, str(phones / subdir), str(tmp_path / "out")
        )
        return sorted(row.detector_id for row in result.collect())

    assert [ingest(subdir) for subdir in ("p1", "p2", ".")] == [
        ["A"],
        ["B"],
        ["A", "B", "C"],
    ]
    (phones / "p1" / "log.csv").write_text(f"D,40.112,-88.227,40,0,{NOON_EPOCH_S}\n")
    assert ingest(".") == ["B", "C", "D"]
    stored_rows = (
        VersionedTable(spark, str(tmp_path / "out" / "readings")).read().collect()
    )
    assert sorted(row.detector_id for row in stored_rows) == ["A", "B", "C", "D"]


def test_heatmap_update_is_idempotent_for_files_with_same_name_and_mtime(
    spark, phones, empty, tmp_path
):
    inputs = Inputs(empty, {"upload_lines": str(phones)})
    for _ in range(2):
        cells_df = ingestion.incremental_heatmap_update(
            spark, inputs, str(tmp_path / "out")
        )
        assert [cell[2:] for cell in cells_df.collect()] == [(3, 3, 50)]
        assert VersionedTable(spark, str(tmp_path / "out" / "cells")).version == 2


def test_jobs_read_only_current_snapshot_of_merged_archive(
    spark, awkward, phones, tables, tmp_path
):
    archive_path = str(tmp_path / "archive")
    for source in (awkward, str(phones)):
        current_rows = ingestion.merge_uploads_into_archive(
            spark, source, archive_path
        ).collect()
    expected = background_summary(spark, tables(readings=current_rows)).collect()
    assert_same_rows(background_summary(spark, archive_path).collect(), expected)
    with pytest.raises(ValueError, match="cannot be read as a stream"):
        stream_day_counts(spark, archive_path)
