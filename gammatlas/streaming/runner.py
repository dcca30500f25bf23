"""Helpers to read tables as streams and write each micro-batch to tables exactly once."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gammatlas.sources import files
from gammatlas.sources.csv import conform_to_schema, split_files_into_lines
from gammatlas.sources.schemas import SCHEMAS
from gammatlas.sources.tables import Source, has_non_partition_subfolders, locate_table
from gammatlas.sources.versioned import VersionedTable

# Receives a micro-batch and the table version that it must commit.
BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Schedule:
    """Trigger settings: process the available files and stop, or run every `every_s` seconds."""

    files_per_batch: int = 1000
    every_s: int | None = None


def read_stream(
    spark: SparkSession, source: Source, table: str, schedule: Schedule
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    path, file_format = locate_table(spark, source, table)
    if file_format == "versioned":
        raise ValueError(
            f"{path} is rewritten as it changes, and so cannot be read as a stream"
        )
    reader = spark.readStream.option(
        "recursiveFileLookup", has_non_partition_subfolders(spark, path)
    )
    if files.is_file(spark, path):
        # The file source requires a folder or a glob, so express a single file as a glob.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    reader = reader.option("maxFilesPerTrigger", schedule.files_per_batch)
    # Process newly discovered files regardless of their age.
    reader = reader.option("maxFileAge", "36500d")
    if (file_format, table) == ("csv", "upload_lines"):
        return conform_to_schema(
            split_files_into_lines(reader.text(path, wholetext=True)), SCHEMAS[table]
        )
    return conform_to_schema(
        reader.load(path, file_format, SCHEMAS[table]), SCHEMAS[table]
    )


def run(writer: DataStreamWriter, output: str, schedule: Schedule) -> None:
    """Start or resume a streaming query from its checkpoint in `output` and await termination."""
    if schedule.every_s is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{schedule.every_s} seconds")
    query = writer.option(
        "checkpointLocation", files.join(output, "checkpoint")
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def stream_to_tables(
    stream: DataFrame,
    handlers: Mapping[VersionedTable, BatchHandler],
    output: str,
    schedule: Schedule,
) -> None:
    """Write a stream to tables, committing micro-batch n as version n + 1 of each.

    After a restart Spark replays the last batch, and tables that already committed it skip it.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            # Compute the batch even if every table skips it, so that the state store is updated.
            batch_df.persist().count()
            for table, handler in handlers.items():
                if not table.has(batch_id + 1):
                    handler(batch_df, batch_id + 1)
        finally:
            batch_df.unpersist()

    run(
        stream.writeStream.outputMode("update").foreachBatch(process_batch),
        output,
        schedule,
    )
