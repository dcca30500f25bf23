"""Shared fixtures: the Spark session and the input datasets for jobs."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import build_edge_case_tables
from tests.support import write_tables

# Test queries are too short-lived to benefit from the optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        # Use a time zone far from UTC to catch results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        # Fail any test whose join degenerates into a Cartesian product.
        .config("spark.sql.crossJoin.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def fleet(data_root) -> str:
    """Fleet-wide dataset with 60,000 readings."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small_fleet(data_root) -> str:
    """Fleet-wide dataset with 6,000 readings."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Small edge-case dataset with nulls, NaNs, extreme values, duplicates and boundary values."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Dataset of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path_factory):
    """Factory that writes the given rows as tables in a new temporary folder."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture(params=["fleet", "awkward"])
def data(request) -> str:
    """Parametrize a test over the fleet and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["small_fleet", "awkward"])
def small_data(request) -> str:
    """Like `data`, but with the small fleet dataset, for tests with a high per-row cost."""
    return request.getfixturevalue(request.param)
