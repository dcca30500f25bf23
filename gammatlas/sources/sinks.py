"""Writers for one-off exports. Each fails if the output path exists, so nothing is overwritten."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit


def write_text(rows: DataFrame, path: str) -> None:
    """Write one `[v1,v2,...]` line per row, with no header or quoting and nulls as `null`."""
    values = (coalesce(col(name).cast("string"), lit("null")) for name in rows.columns)
    rows.select(concat(lit("["), concat_ws(",", *values), lit("]"))).write.text(path)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write headerless CSV, preserving leading and trailing whitespace in values."""
    rows.write.csv(path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table partitioned by `partition_by`, then read it back and return it."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )
