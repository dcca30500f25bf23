"""Helpers for building input tables and comparing results."""

import math
import re
from collections import namedtuple
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from gammatlas.sources import files

_READING_FIELDS = {
    "detector_id": pa.string(),
    "lat": pa.float64(),
    "lon": pa.float64(),
    "gamma_cps": pa.int32(),
    "neutron_cps": pa.int32(),
    "epoch_s": pa.int64(),
}
_POSITION_FIELDS = {"lat": pa.float64(), "lon": pa.float64()}

TABLE_SCHEMAS = {
    "readings": _READING_FIELDS,
    "spectral_readings": {**_READING_FIELDS, "spectrum": pa.list_(pa.int32())},
    "upload_lines": {
        "file_name": pa.string(),
        "line_no": pa.int64(),
        "received_at": pa.timestamp("us"),
        "raw_text": pa.string(),
    },
    "map_points": dict.fromkeys(["x", "y"], pa.float64()),
    "map_boxes": dict.fromkeys(["x1", "y1", "x2", "y2"], pa.float64()),
    "target_sites": {"site_id": pa.int64(), **_POSITION_FIELDS},
    "survey_zones": {
        "zone_id": pa.int64(),
        "zone_name": pa.string(),
        "ring": pa.list_(pa.struct(_POSITION_FIELDS)),
    },
    "daily_weather": {"obs_date": pa.date32(), "weather": pa.string()},
    "source_trials": {
        "trial_id": pa.int64(),
        **dict.fromkeys(["south", "north", "west", "east"], pa.float64()),
        **dict.fromkeys(["start_s", "end_s"], pa.int64()),
    },
}

# Noon UTC on 11 March 2016.
NOON_EPOCH_S = 1457697600

Reading = namedtuple(
    "Reading", _READING_FIELDS, defaults=["A", 40.112, -88.227, 40, 0, NOON_EPOCH_S]
)


def write_table(path: Path, name: str, rows) -> None:
    """Write tuples to a single Parquet file using the named table's schema."""
    schema = pa.schema(TABLE_SCHEMAS[name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(folder: Path, **rows_by_table) -> str:
    """Write every input table to `folder`, leaving unspecified tables empty."""
    for name in TABLE_SCHEMAS:
        write_table(folder / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(folder)


def read_output_lines(folder: Path) -> list[str]:
    """Return the sorted lines of all part files in `folder`."""
    return sorted(
        line for part in folder.glob("part-*") for line in part.read_text().splitlines()
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def crashing(after: int = 0, late: bool = False):
    """Allow `after` table commits, then crash just before the next one (just after it if `late`)."""
    publish, attempts = files.publish_text, count()

    def failing_publish(*args) -> None:
        should_crash = next(attempts) >= after
        if late or not should_crash:
            publish(*args)
        if should_crash:
            raise SimulatedCrash

    with mock.patch.object(files, "publish_text", failing_publish):
        yield


def connect_duckdb(folder: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection and load the tables in `folder` that `sql` references.

    Tables are loaded through Arrow because DuckDB infers from Parquet statistics that there are no NaNs.
    """
    connection = duckdb.connect()
    for name in {*TABLE_SCHEMAS, "documents"}.intersection(re.findall(r"\w+", sql)):
        connection.from_arrow(pq.read_table(Path(folder) / f"{name}.parquet")).create(
            name
        )
    return connection


def query(folder: str, sql: str) -> pd.DataFrame:
    """Run a DuckDB query against the tables in `folder` and return a pandas DataFrame."""
    with connect_duckdb(folder, sql) as connection:
        return connection.sql(sql).df()


def assert_matches_sql(result, folder: str, sql: str) -> None:
    """Assert that a Spark DataFrame has the same columns, types and rows as a DuckDB query."""
    with connect_duckdb(folder, sql) as connection:
        expected = connection.sql(sql)
        actual = connection.from_arrow(result.toArrow())
        assert (actual.columns, actual.types) == (expected.columns, expected.types)
        # EXCEPT ALL drops rows that match to 11 significant digits, leaving few to compare in Python.
        columns = ", ".join(
            f"printf('%.10e', \"{name}\")::DOUBLE" if dtype == "DOUBLE" else f'"{name}"'
            for name, dtype in zip(actual.columns, actual.types)
        )
        actual.select(columns).create("actual")
        expected.select(columns).create("expected")
        extra_rows = connection.sql("FROM actual EXCEPT ALL FROM expected").fetchall()
        missing_rows = connection.sql("FROM expected EXCEPT ALL FROM actual").fetchall()
    assert_same_rows(extra_rows, missing_rows)


def assert_same_rows(actual, expected) -> None:
    """Assert that two collections have the same rows, ignoring order and floating-point error."""
    actual, expected = (
        sorted(map(_normalize_row, rows), key=_row_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, but {len(expected)} expected"
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"


def _normalize_row(row) -> tuple:
    values = (value.item() if isinstance(value, np.generic) else value for value in row)
    return tuple(None if value is pd.NA else value for value in values)


def _row_sort_key(row: tuple) -> tuple:
    """Build a sort key with exact columns first, so rounding differences cannot change the order."""
    exact_values = [repr(v) for v in row if not isinstance(v, (float, dict, list))]
    return exact_values, [f"{number + 0.0:.9e}" for number in _extract_floats(row)]


def _extract_floats(value) -> list[float]:
    if isinstance(value, (dict, list, tuple)):
        items = value.values() if isinstance(value, dict) else value
        return [number for item in items for number in _extract_floats(item)]
    return [value] if isinstance(value, float) else []


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-8, abs_tol=1e-9)
    if isinstance(one, dict) and isinstance(other, dict):
        return _values_match(list(one.items()), list(other.items()))
    if isinstance(one, (list, tuple)) and isinstance(other, (list, tuple)):
        return len(one) == len(other) and all(map(_values_match, one, other))
    return one == other
