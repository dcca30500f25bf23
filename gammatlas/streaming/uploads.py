"""Streaming jobs over upload lines. Each job returns its table when the stream terminates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit

from gammatlas.functions.counts import exceeds_poisson_threshold
from gammatlas.geometry import CELL_KEYS
from gammatlas.operators.cleaning import with_utc_day
from gammatlas.operators.filters import filter_readings
from gammatlas.operators.summaries import gamma_totals, pooled_mean
from gammatlas.operators.uploads import (
    LINE_KEY,
    VERDICT_OK,
    validate_lines,
    rejected_lines,
    valid_lines,
)
from gammatlas.presets import BACKGROUND_CAP, CAMPUS, COARSE_GRID
from gammatlas.sources import files
from gammatlas.sources.schemas import READING_COLUMNS
from gammatlas.sources.tables import Source, read_archive_for_uploads, reads_spectra
from gammatlas.sources.versioned import VersionedTable
from gammatlas.sources.workspace import materialize_with_metrics, resolve_output_folder
from gammatlas.streaming.runner import Schedule, stream_to_tables, read_stream, run


@reads_spectra
def stream_ingest_uploads(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Ingest readings, deduplicating resends however late they are, and quarantine invalid lines."""
    output = resolve_output_folder(spark, output, "stream_ingest_uploads")
    lines = validate_lines(read_stream(spark, source, "upload_lines", schedule))
    readings_table = VersionedTable(spark, files.join(output, "readings"), "utc_day")
    quarantine_table = VersionedTable(spark, files.join(output, "quarantine"))

    def extract_valid_readings(batch_df: DataFrame) -> DataFrame:
        return with_utc_day(
            batch_df.filter(col("verdict") == VERDICT_OK).select(*READING_COLUMNS)
        )

    def append_new_readings(batch_df: DataFrame, version: int) -> None:
        readings_table.append_new(
            extract_valid_readings(batch_df).distinct(), READING_COLUMNS, version
        )

    def quarantine_lines(batch_df: DataFrame, version: int) -> None:
        quarantine_table.append(rejected_lines(batch_df), version)

    readings_table.create(extract_valid_readings(lines).schema)
    quarantine_table.create(rejected_lines(lines).schema)
    stream_to_tables(
        lines,
        {readings_table: append_new_readings, quarantine_table: quarantine_lines},
        output,
        schedule,
    )
    return readings_table.read().select(*READING_COLUMNS)


@reads_spectra
def stream_background_alarms(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Append an alarm for each uploaded reading significantly above its archived background."""
    output = resolve_output_folder(spark, output, "stream_background_alarms")
    archive = filter_readings(
        read_archive_for_uploads(spark, source), CAMPUS, cap=BACKGROUND_CAP
    )
    cells = (
        archive.withColumns(COARSE_GRID.cell()).groupBy(*CELL_KEYS).agg(*gamma_totals())
    )
    cells, global_mean = materialize_with_metrics(cells, pooled_mean())
    background = coalesce(col("gamma_sum") / col("n_readings"), lit(global_mean))
    uploads = filter_readings(
        valid_lines(read_stream(spark, source, "upload_lines", schedule)), CAMPUS
    )
    alarms = (
        uploads.withColumns(COARSE_GRID.cell())
        # Safe to broadcast: the grid has 240 cells regardless of the archive's size.
        .join(broadcast(cells), list(CELL_KEYS), "left")
        .withColumn("background", background)
        .filter(exceeds_poisson_threshold("gamma_cps", "background"))
        .select(
            *LINE_KEY, "detector_id", "epoch_s", "lat", "lon", "gamma_cps", "background"
        )
    )
    path = files.join(output, "alarms")
    run(alarms.writeStream.format("parquet").option("path", path), output, schedule)
    return spark.read.schema(alarms.schema).parquet(path)
