"""Jobs that ingest raw CSV files uploaded by phones."""

from pyspark.sql import DataFrame, SparkSession

from gammatlas.operators import archive, spectra, uploads
from gammatlas.presets import BACKGROUND_CAP, COARSE_GRID
from gammatlas.sources import files
from gammatlas.sources.schemas import READING_COLUMNS
from gammatlas.sources.sinks import write_parquet
from gammatlas.sources.tables import (
    Source,
    read_archive_for_uploads,
    read_table,
    read_uploads,
    reads_spectra,
)
from gammatlas.sources.versioned import VersionedTable
from gammatlas.sources.workspace import materialize, resolve_output_folder


@reads_spectra
def ingest_with_quarantine(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write valid upload lines partitioned by day, and quarantine invalid ones with a reason."""
    output = resolve_output_folder(spark, output, "ingest_with_quarantine")
    readings_table = VersionedTable(spark, files.join(output, "readings"), "utc_day")
    quarantine_table = VersionedTable(spark, files.join(output, "quarantine"))
    return archive.ingest(read_uploads(spark, source), readings_table, quarantine_table)


@reads_spectra
def read_spectrum_records(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write full-length records with a spectrum array column, and return their nonzero channels."""
    records = uploads.parse_spectrum_records(read_table(spark, source, "upload_lines"))
    stored_records = write_parquet(
        records, resolve_output_folder(spark, output, "spectrum_records")
    )
    return stored_records.select(
        *uploads.LINE_KEY,
        *READING_COLUMNS,
        spectra.nonzero_channels().alias("hit_channels"),
        spectra.nonzero_counts().alias("hit_counts"),
        spectra.total_counts().alias("spectrum_total"),
    )


@reads_spectra
def infer_column_types(spark: SparkSession, source: Source) -> DataFrame:
    """Infer each CSV column's type from all lines, and count values that force type widening."""
    return materialize(uploads.column_types(read_table(spark, source, "upload_lines")))


@reads_spectra
def merge_uploads_into_archive(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert late, resent and corrected uploads into the archive, keyed by detector and second."""
    table = VersionedTable(
        spark, resolve_output_folder(spark, output, "archive"), "utc_day"
    )
    if not table.has():
        archive.create_archive(table, read_archive_for_uploads(spark, source))
    archive.upsert_uploads(table, read_table(spark, source, "upload_lines"))
    return table.read().select(*READING_COLUMNS, "origin")


@reads_spectra
def incremental_heatmap_update(
    spark: SparkSession, source: Source, output: str | None = None, *, updates: int = 2
) -> DataFrame:
    """Incrementally update a stored heat map from new uploads, without rescanning the archive."""
    output = resolve_output_folder(spark, output, "incremental_heatmap")
    cells_table = VersionedTable(spark, files.join(output, "cells"))
    ledger_table = VersionedTable(spark, files.join(output, "ledger"), "update_no")
    heatmap = archive.IncrementalHeatmap(
        cells_table, ledger_table, COARSE_GRID, BACKGROUND_CAP
    )
    if not cells_table.has():
        heatmap.create(read_archive_for_uploads(spark, source))
    heatmap.add(read_uploads(spark, source), updates)
    return heatmap.read()
