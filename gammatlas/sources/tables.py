"""Locate and read a job's input tables."""

import functools
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from gammatlas.geometry import Period
from gammatlas.operators.filters import filter_by_period
from gammatlas.session import defaults
from gammatlas.sources import csv, files
from gammatlas.sources.schemas import SCHEMAS
from gammatlas.sources.versioned import VersionedTable

_FORMATS = ("parquet", "csv")

# Auxiliary tables. They are never a job's main input, so a bare data path never resolves to them.
SIDE_TABLES = ("daily_weather", "target_sites", "survey_zones", "source_trials")

_SMALL_SPLIT_CONF = {
    "spark.sql.files.openCostInBytes": "64k",
    "spark.sql.files.maxPartitionBytes": "32m",
}


@dataclass(frozen=True)
class Inputs:
    """Locations of a job's input tables.

    `path` is either a directory containing `<table>.parquet` or `<table>.csv` entries, or the
    Parquet or CSV data of the job's main table. `tables` overrides the path of individual tables,
    and `offsets` gives the starting CSV column for `map_points` and `map_boxes`. Any path may
    point to a versioned table, in which case the current version is read.
    """

    path: str
    tables: Mapping[str, str] = field(default_factory=dict)
    offsets: Mapping[str, int] = field(default_factory=dict)


Source = str | Inputs


class MissingTable(FileNotFoundError):
    """Raised when a required table is not found in the inputs."""


def locate_table(spark: SparkSession, source: Source, table: str) -> tuple[str, str]:
    """Return the path of `table` and its format: 'parquet', 'csv' or 'versioned'."""
    inputs = _as_inputs(source)
    if table in inputs.tables:
        return inputs.tables[table], _detect_format(spark, inputs.tables[table])
    for file_format in _FORMATS:
        path = files.join(inputs.path, f"{table}.{file_format}")
        if files.exists(spark, path):
            return path, (
                "versioned" if VersionedTable(spark, path).has() else file_format
            )
    if table not in SIDE_TABLES and not _contains_tables(spark, inputs.path):
        return inputs.path, _detect_format(spark, inputs.path)
    raise MissingTable(f"no table {table} in {inputs.path}")


def read_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read an input table and conform it to its declared schema."""
    return csv.conform_to_schema(
        _read_with_storage_columns(spark, source, table), SCHEMAS[table]
    )


def read_archive(
    spark: SparkSession, source: Source, period: Period | None = None
) -> DataFrame:
    """Read the typed but uncleaned readings, optionally filtered to `period` (bounds exclusive).

    If the archive is partitioned by day, partitions outside the period are pruned.
    """
    df = _read_with_storage_columns(spark, source, "readings")
    return csv.conform_to_schema(
        df if period is None else filter_by_period(df, period), SCHEMAS["readings"]
    )


def read_uploads(spark: SparkSession, source: Source) -> DataFrame:
    """Read the upload lines with a `file_path` column to distinguish files with the same name."""
    df = _read_with_storage_columns(spark, source, "upload_lines")
    has_file_path = "file_path" in df.columns
    return df if has_file_path else df.withColumn("file_path", col("file_name"))


def has_non_partition_subfolders(spark: SparkSession, path: str) -> bool:
    """Return whether `path` has no Hive-style `column=value` partition directories."""
    return not any("=" in name for name in files.list_names(spark, path))


def read_archive_for_uploads(spark: SparkSession, source: Source) -> DataFrame:
    """Read the archive for an uploads job, failing if both tables resolve to the same path."""
    if locate_table(spark, source, "readings") == locate_table(
        spark, source, "upload_lines"
    ):
        raise MissingTable(
            "the table readings needs a path of its own beside the uploads"
        )
    return read_archive(spark, source)


def read_weather(spark: SparkSession, source: Source) -> DataFrame:
    """Read the optional daily weather table, or return an empty DataFrame if it is missing."""
    try:
        return read_table(spark, source, "daily_weather")
    except MissingTable:
        return spark.createDataFrame([], SCHEMAS["daily_weather"])


def sites_from_pairs(
    spark: SparkSession, pairs: Iterable[tuple[float, float]]
) -> DataFrame:
    """Create a DataFrame of target sites from (lat, lon) pairs, with IDs starting at 0."""
    rows = [
        (site_id, *(None if value is None else float(value) for value in pair))
        for site_id, pair in enumerate(pairs)
    ]
    return spark.createDataFrame(rows, SCHEMAS["target_sites"])


def reads_spectra(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to use small input splits, unless the session already configures them.

    Spectra compress about 100x, so a default-sized split is far too large for one task.
    """

    @functools.wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with defaults(spark, _SMALL_SPLIT_CONF):
            return job(spark, *args, **kwargs)

    return wrapper


def _read_with_storage_columns(
    spark: SparkSession, source: Source, table: str
) -> DataFrame:
    """Read a table's declared columns plus any storage columns, such as partition columns."""
    path, file_format = locate_table(spark, source, table)
    if file_format == "versioned":
        df = VersionedTable(spark, path).read()
        missing_fields = (
            f for f in StructType.fromDDL(SCHEMAS[table]) if f.name not in df.columns
        )
        return df.withColumns(
            {f.name: lit(None).cast(f.dataType) for f in missing_fields}
        )
    if file_format == "parquet":
        reader = spark.read.option(
            "recursiveFileLookup", has_non_partition_subfolders(spark, path)
        )
        return reader.schema(SCHEMAS[table]).parquet(path)
    offset = _as_inputs(source).offsets.get(table, 0)
    match table:
        case "readings":
            return csv.read_readings(spark, path)
        case "spectral_readings":
            return csv.read_spectral_readings(spark, path)
        case "upload_lines":
            return csv.read_upload_lines(spark, path)
        case "map_points":
            return csv.read_points(spark, path, offset)
        case "map_boxes":
            return csv.read_rectangles(spark, path, offset)
        case _:
            return csv.read_csv(spark, path, SCHEMAS[table])


def _as_inputs(source: Source) -> Inputs:
    return source if isinstance(source, Inputs) else Inputs(str(source))


def _contains_tables(spark: SparkSession, folder: str) -> bool:
    names = (f"{table}.{file_format}" for table in SCHEMAS for file_format in _FORMATS)
    return any(files.exists(spark, files.join(folder, name)) for name in names)


def _detect_format(spark: SparkSession, path: str) -> str:
    if VersionedTable(spark, path).has():
        return "versioned"
    names = path.rstrip("/"), files.first_data_file(spark, path)
    return "parquet" if any(name.endswith(".parquet") for name in names) else "csv"
