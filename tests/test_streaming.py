"""Check that streaming output is independent of batch boundaries, late data and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from gammatlas.plain_sql import load_statements
from gammatlas.sources.tables import Inputs
from gammatlas.sources.versioned import VersionedTable
from gammatlas.streaming import readings, uploads
from gammatlas.streaming.runner import Schedule
from tests.support import NOON_EPOCH_S, Reading, crashing, write_table

SQL = load_statements()

JOBS_WITH_TABLE_VERSIONS = [
    (readings.stream_day_counts, "readings"),
    (readings.stream_heatmap, "readings"),
    (readings.stream_sliding_detector_rates, "readings"),
    (readings.stream_alarm_episodes, "readings"),
    (uploads.stream_ingest_uploads, "upload_lines"),
]


class FileStreamHarness:
    """Write one table's files to a source folder and run a streaming job that reads them."""

    def __init__(self, spark, job, table, other_tables, folder):
        self._spark = spark
        self._job = job
        self._table = table
        self._folder = folder
        self._inputs = Inputs(other_tables, {table: str(folder / "arrivals")})
        self._numbers = count()

    def deliver(self, rows) -> None:
        write_table(
            self._folder / "arrivals" / f"{next(self._numbers)}.parquet",
            self._table,
            rows,
        )

    def run(self):
        output = str(self._folder / "out")
        schedule = Schedule(files_per_batch=1)
        return self._job(self._spark, self._inputs, output, schedule=schedule)


def test_raw_lines_are_ingested_or_quarantined_exactly_once_after_crash(
    spark, tables, tmp_path
):
    input_dir = tmp_path / "arrivals"
    output_dir = tmp_path / "out"
    (input_dir / "phone").mkdir(parents=True)
    # The last line of each file is intentionally malformed.
    (input_dir / "log.csv").write_text(
        f"A,40.112,-88.227,43,0,{NOON_EPOCH_S}\nGPS lost\n"
    )
    (input_dir / "phone" / "log.csv").write_text(
        f"\r\nB,40.112,-88.227,900,0,{NOON_EPOCH_S}\r\nB,40"
    )
    with crashing(after=3, late=True), pytest.raises(StreamingQueryException):
        uploads.stream_ingest_uploads(spark, str(input_dir), str(output_dir))
    ingested_df = uploads.stream_ingest_uploads(spark, str(input_dir), str(output_dir))
    assert sorted(row.gamma_cps for row in ingested_df.collect()) == [43, 900]
    quarantined = VersionedTable(spark, str(output_dir / "quarantine")).read().collect()
    malformed_lines = enumerate(["", "GPS lost", "B,40"], 1)
    assert sorted(quarantined) == [
        ("log.csv", *line, "field_count") for line in malformed_lines
    ]

    inputs = Inputs(tables(readings=[Reading()]), {"upload_lines": str(input_dir)})
    (alarm,) = uploads.stream_background_alarms(
        spark, inputs, str(tmp_path / "alarms")
    ).collect()
    assert alarm[:3] == ("log.csv", 2, "B")


def test_sliding_rates_batch_does_not_rewrite_entire_day(spark, empty, tmp_path):
    harness = FileStreamHarness(
        spark, readings.stream_sliding_detector_rates, "readings", empty, tmp_path
    )
    for batch_id in range(9):
        harness.deliver(
            [Reading(f"D{batch_id}"), Reading("A", gamma_cps=10 + batch_id)]
        )
    windows = harness.run().filter("detector_id = 'A'").collect()
    assert [row[2:] for row in windows] == [(9, 14, 18, 0)] * 5
    assert (
        spark.read.parquet(str(tmp_path / "out" / "windows" / "data")).count()
        < 2 * 9 * 10
    )


@pytest.mark.parametrize("late_s", [-1, 0])
def test_late_reading_merges_episodes_across_week_boundary(
    spark, empty, tmp_path, late_s
):
    midpoint_s = 2410 * 7 * 86400 + late_s
    harness = FileStreamHarness(
        spark, readings.stream_alarm_episodes, "readings", empty, tmp_path
    )
    harness.deliver(
        [
            Reading(gamma_cps=100, epoch_s=midpoint_s + offset_s)
            for offset_s in (-30, 30, 61)
        ]
    )
    assert harness.run().count() == 3
    harness.deliver([Reading(gamma_cps=200, epoch_s=midpoint_s)])
    merged = ("A", midpoint_s - 30, midpoint_s + 30, 3, 200)
    separate = ("A", midpoint_s + 61, midpoint_s + 61, 1, 100)
    assert sorted(harness.run().collect()) == [merged, separate]


def test_running_stream_picks_up_new_csv_files(spark, tmp_path):
    input_dir = tmp_path / "arrivals"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    table = VersionedTable(spark, str(output_dir / "days"))
    with ThreadPoolExecutor(1) as pool:
        paths = (str(input_dir), str(output_dir))
        schedule = Schedule(every_s=1)
        future = pool.submit(
            readings.stream_day_counts, spark, *paths, schedule=schedule
        )
        for version in (1, 2):
            (tmp_path / "draft").write_text(
                f"A,40.112,-88.227,43,0,{NOON_EPOCH_S + version}\n"
            )
            (tmp_path / "draft").rename(input_dir / f"{version}.csv")
            deadline = time.monotonic() + 120
            while not (
                table.has(version) or future.done() or time.monotonic() > deadline
            ):
                time.sleep(0.2)
        for stream in spark.streams.active:
            stream.processAllAvailable()
            stream.stop()
    assert future.result().first()[1:] == (2, NOON_EPOCH_S + 1, NOON_EPOCH_S + 2)
