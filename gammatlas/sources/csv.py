"""Readers for headerless CSV files with positional columns. Directories are read recursively."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_csv,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    split,
    substring_index,
    timestamp_seconds,
)
from pyspark.sql.types import StructType

from gammatlas.functions.clock import TICKS_PER_SECOND
from gammatlas.functions.numeric import integer_divide, to_double
from gammatlas.sources.schemas import READING_COLUMNS, READINGS_SCHEMA
from gammatlas.sources.workspace import materialize


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read the leading columns declared in `schema`; fields that fail to parse become null.

    Without a schema, all columns are read as `_c0`, `_c1`, ..., and an extra pass infers types.
    """
    options = {
        "inferSchema": schema is None,
        "mode": "PERMISSIVE",
        "recursiveFileLookup": True,
    }
    return spark.read.csv(path, schema=schema, **options)


def label_columns(df: DataFrame, names: Mapping[int, str]) -> DataFrame:
    """Select columns by position and alias them to the given names."""
    return df.select(*(df[position].alias(name) for position, name in names.items()))


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns of `schema` in order and cast them to the declared types."""
    return df.select(
        *(col(f.name).cast(f.dataType) for f in StructType.fromDDL(schema))
    )


def read_readings(spark: SparkSession, path: str, time_unit: str = "s") -> DataFrame:
    """Read the first six fields of each record, ignoring any spectrum, with times in seconds."""
    readings = read_csv(spark, path, READINGS_SCHEMA)
    if time_unit == "s":
        return readings
    return readings.withColumn(
        "epoch_s", integer_divide("epoch_s", TICKS_PER_SECOND[time_unit])
    )


def read_spectral_readings(spark: SparkSession, path: str) -> DataFrame:
    """Read full records, parsing the channels into a `spectrum` array (null if there are none)."""
    n_fields = len(READING_COLUMNS)
    lines = spark.read.text(path, recursiveFileLookup=True).filter(col("value") != "")
    reading = from_csv(substring_index("value", ",", n_fields), READINGS_SCHEMA)
    channels = split(get(split("value", ",", n_fields + 1), n_fields), ",")
    records = lines.select(
        reading.alias("head"), channels.try_cast("array<int>").alias("spectrum")
    )
    return records.select("head.*", "spectrum")


def read_points(spark: SparkSession, path: str, offset: int = 0) -> DataFrame:
    """Read points `x`, `y` from the two columns starting at `offset`."""
    return _read_doubles(spark, path, ("x", "y"), offset)


def read_rectangles(spark: SparkSession, path: str, offset: int = 0) -> DataFrame:
    """Read opposite corners `x1`, `y1`, `x2`, `y2` from the four columns starting at `offset`."""
    return _read_doubles(spark, path, ("x1", "y1", "x2", "y2"), offset)


def read_upload_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines with their 1-based line number, file name, file path and arrival time.

    A large file is read in several splits. Lines are numbered within each split and offset by
    the line count of the preceding splits, so no task has to hold an entire file.
    """
    lines = materialize(
        spark.read.text(path, recursiveFileLookup=True).select(
            "_metadata.file_path",
            "_metadata.file_name",
            "_metadata.file_block_start",
            monotonically_increasing_id().alias("serial"),
            _received_at(),
            col("value").alias("raw_text"),
        )
    )
    split_keys = ["file_path", "file_block_start"]
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    split_offsets = (
        lines.groupBy(*split_keys)
        .agg(count("*").alias("n_lines"), F.max("serial").alias("last_serial"))
        .select(
            *split_keys,
            (F.sum("n_lines").over(file_window) - col("last_serial")).alias("shift"),
        )
    )
    line_no = (col("serial") + col("shift")).alias("line_no")
    lines_with_offsets = lines.join(split_offsets, split_keys)
    return lines_with_offsets.select(
        "file_name", line_no, "received_at", "raw_text", "file_path"
    )


def split_files_into_lines(whole_files: DataFrame) -> DataFrame:
    """Explode whole-file rows into the same per-line rows as `read_upload_lines`.

    Used for streaming, where each file must be read as a single row.
    """
    text = regexp_replace("value", r"\A\uFEFF|(\r\n|\r|\n)\z", "")
    lines = whole_files.filter(col("value") != "").select(
        "_metadata.file_name",
        posexplode(split(text, r"\r\n|\r|\n")).alias("line_no", "raw_text"),
        _received_at(),
        "_metadata.file_path",
    )
    return lines.withColumn("line_no", col("line_no").cast("long") + 1)


def _received_at() -> Column:
    since_epoch = col("_metadata.file_modification_time") - timestamp_seconds(lit(0))
    return (lit("1970-01-01").cast("timestamp_ntz") + since_epoch).alias("received_at")


def _read_doubles(
    spark: SparkSession, path: str, names: Sequence[str], offset: int
) -> DataFrame:
    schema = ", ".join(
        f"_c{position} string" for position in range(offset + len(names))
    )
    raw_df = label_columns(
        read_csv(spark, path, schema), dict(enumerate(names, offset))
    )
    return raw_df.select(*(to_double(name, strict=False).alias(name) for name in names))
