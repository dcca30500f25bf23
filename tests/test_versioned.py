"""Tests for versioned tables with atomic commits."""

from pathlib import Path

import pytest

from gammatlas.sources.versioned import VersionedTable
from tests.support import SimulatedCrash, assert_same_rows, crashing

INITIAL_ROWS = [("a", 1, 10), ("b", 2, 20), (None, None, 30)]


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        values, "key string, part int, value int"
    )


@pytest.fixture(params=["part", None])
def table(request, spark, tmp_path, rows):
    versioned_table = VersionedTable(spark, str(tmp_path / "a table"), request.param)
    versioned_table.replace(rows(*INITIAL_ROWS))
    return versioned_table


def test_replace_overwrites_all_rows_even_with_empty_input(table, rows):
    table.replace(rows(("c", 1, 0)))
    assert table.read().collect() == [("c", 1, 0)]
    table.replace(rows())
    assert table.read().collect() == [] and table.read().dtypes == rows().dtypes


def test_append_new_skips_existing_keys(table, rows):
    table.append_new(rows(("a", 1, 11), (None, None, 31), ("c", 1, 40)), ["key"])
    assert_same_rows(table.read().collect(), [*INITIAL_ROWS, ("c", 1, 40)])


def test_upsert_replaces_rows_with_matching_keys(table, rows):
    table.upsert(rows((None, None, 31), ("c", 1, 40)), ["key"])
    assert_same_rows(
        table.read().collect(), [*INITIAL_ROWS[:2], (None, None, 31), ("c", 1, 40)]
    )


def test_uncommitted_write_is_not_visible(table, rows):
    with crashing(), pytest.raises(SimulatedCrash):
        table.replace(rows(("c", 1, 0)))
    assert_same_rows(table.read().collect(), INITIAL_ROWS)
    assert len(table.unused_folders()) == 1


def test_version_cannot_be_committed_twice(table, rows):
    with pytest.raises(FileExistsError):
        table.append(rows(("c", 1, 0)), version=0)


def test_upsert_reuses_untouched_partitions_and_deletes_no_files(spark, tmp_path, rows):
    table = VersionedTable(spark, str(tmp_path), "part")
    table.replace(rows(*INITIAL_ROWS))
    untouched_files = table.read([2, None]).inputFiles()
    table.upsert(rows(("a", 1, 11)), ["key"])
    assert len(untouched_files) == 2 and set(untouched_files) < set(
        table.read().inputFiles()
    )
    (replaced_folder,) = table.unused_folders()
    assert replaced_folder.endswith("part=1") and Path(replaced_folder).exists()


def test_small_appends_are_compacted_with_bounded_write_amplification(
    spark, tmp_path, rows
):
    table = VersionedTable(spark, str(tmp_path), "part")
    max_folders = 0
    for value in range(20):
        table.append(rows(("a", 1, value)).coalesce(1))
        max_folders = max(max_folders, len(table.read().inputFiles()))
    assert sorted(row.value for row in table.read().collect()) == list(range(20))
    assert max_folders == 6
    assert spark.read.parquet(str(tmp_path / "data")).count() <= 3 * 20
