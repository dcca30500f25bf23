"""Apply uploads to stored tables. Every step is idempotent and safe to retry after a failure."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnull,
    lit,
    md5,
    struct,
    unhex,
    when,
    xxhash64,
)

from gammatlas.functions.numeric import integer_divide
from gammatlas.geometry import CELL_KEYS, Grid
from gammatlas.operators.cleaning import with_utc_day
from gammatlas.operators.filters import filter_readings
from gammatlas.operators.lookup import LookupTable
from gammatlas.operators.ranking import with_global_row_number
from gammatlas.operators.summaries import gamma_totals, scalar_aggregate
from gammatlas.operators.uploads import (
    LINE_KEY,
    VERDICT_OK,
    validate_lines,
    rejected_lines,
    valid_lines,
)
from gammatlas.sources.schemas import READING_COLUMNS
from gammatlas.sources.versioned import VersionedTable
from gammatlas.sources.workspace import materialize, materialize_with_metrics

_READING_KEYS = ["detector_id", "epoch_s"]

# Phones reuse file names, so files are identified by path and content checksum.
_FILE_KEYS = ["file_path", "checksum"]

# When a reading is uploaded more than once, the upload that sorts last by these columns is kept.
_UPLOAD_ORDER = ("received_at", *LINE_KEY)
_UPLOAD_TYPE = "struct<received_at timestamp_ntz, file_name string, line_no bigint>"


def ingest(
    lines: DataFrame, accepted: VersionedTable, quarantine: VersionedTable
) -> DataFrame:
    """Append new lines to `accepted` or `quarantine`, then reconcile them against the input.

    Lines are deduplicated against stored data by file path, line number and raw text. Returns
    every input line as stored, with its `verdict` and typed fields.
    """
    line_id = unhex(md5(concat_ws("\n", "file_path", "line_no", "raw_text")))
    key_cols = [*LINE_KEY, "file_path", "line_id"]
    output_cols = [*LINE_KEY, "verdict", *READING_COLUMNS]
    metrics = count("*"), _checksum(*output_cols)
    validated = validate_lines(lines.withColumn("line_id", line_id), key_cols)
    parsed, *input_metrics = materialize_with_metrics(validated, *metrics)
    readings = with_utc_day(
        parsed.filter(col("verdict") == VERDICT_OK).select(*key_cols, *READING_COLUMNS)
    )
    accepted.append_new(readings, ["line_id"])
    quarantine.append_new(rejected_lines(parsed, key_cols), ["line_id"])

    stored = accepted.read(accepted.partitions_of(readings)).withColumn(
        "reason", lit(VERDICT_OK)
    )
    result, *stored_metrics = materialize_with_metrics(
        stored.unionByName(quarantine.read(), allowMissingColumns=True)
        .join(parsed, "line_id", "semi")
        .withColumnRenamed("reason", "verdict")
        .select(*output_cols),
        *metrics,
    )
    if stored_metrics != input_metrics:
        raise RuntimeError(
            f"the {stored_metrics[0]} stored lines differ from the {input_metrics[0]} that came in"
        )
    return result


def create_archive(archive: VersionedTable, readings: DataFrame) -> None:
    """Write `readings` as the initial version of an archive table."""
    provenance = {"origin": lit("archive"), "upload": lit(None).cast(_UPLOAD_TYPE)}
    archive.replace(with_utc_day(readings.withColumns(provenance)), version=0)


def upsert_uploads(archive: VersionedTable, lines: DataFrame) -> None:
    """Upsert the latest upload for each detector and second into the archive.

    Only the affected day partitions are rewritten. Each row records its source upload, so an older
    upload that is merged late cannot overwrite a correction.
    """
    upload = struct(struct(*_UPLOAD_ORDER).alias("upload"), *READING_COLUMNS)
    latest = (
        valid_lines(lines).groupBy(*_READING_KEYS).agg(F.max(upload).alias("latest"))
    )
    incoming = LookupTable(with_utc_day(latest.select("latest.*")), _READING_KEYS)
    affected_days = archive.partitions_of(incoming.table)
    stored = archive.read(affected_days)

    existing = (
        incoming.join(stored, "semi")
        .groupBy(*_READING_KEYS)
        .agg(F.max("upload").alias("held_upload"), F.max("origin").alias("held_origin"))
    )
    origin = when(col("held_origin") != "inserted", "updated").otherwise("inserted")
    is_newer = isnull("held_upload") | (col("upload") > col("held_upload"))
    upserts = (
        incoming.table.join(existing, _READING_KEYS, "left")
        .filter(is_newer)
        .withColumn("origin", origin)
    )
    changes = LookupTable(upserts.select(*stored.columns), _READING_KEYS)
    if not changes.table.isEmpty():
        archive.replace(
            changes.table.unionByName(changes.join(stored, "anti")), affected_days
        )


class IncrementalHeatmap:
    """Heat map of background counts, updated incrementally with each upload file exactly once.

    Each update first appends its per-file deltas to `ledger`, a write-ahead log partitioned by
    `update_no`, and then publishes the map with that version number. After a failure, pending
    ledger entries are replayed.
    """

    def __init__(
        self, cells: VersionedTable, ledger: VersionedTable, grid: Grid, cap: int
    ):
        self._cells = cells
        self._ledger = ledger
        self._grid = grid
        self._cap = cap

    def create(self, readings: DataFrame) -> None:
        """Build the initial version of the map from the archived `readings`."""
        cells = self._totals(readings).withColumn("n_uploaded", lit(0).cast("long"))
        self._cells.replace(cells, version=0)

    def add(self, lines: DataFrame, n_updates: int = 1) -> None:
        """Apply unprocessed files in arrival order, split evenly into `n_updates` batches."""
        self._catch_up()
        files = lines.groupBy("file_path").agg(
            _checksum("line_no", "raw_text").alias("checksum"),
            F.min("received_at").alias("arrival"),
        )
        if self._ledger.has():
            files = files.join(
                self._ledger.read().select(*_FILE_KEYS).distinct(), _FILE_KEYS, "anti"
            )
        files = materialize(with_global_row_number(files, ["arrival", *_FILE_KEYS]))
        batch_idx = integer_divide(
            (col("seq") - 1) * n_updates, scalar_aggregate(files, count("*"))
        )
        batched_files = files.select(
            *_FILE_KEYS, (self._cells.version + 1 + batch_idx).alias("update_no")
        )
        new_lines = LookupTable(files.select("file_path"), ["file_path"]).join(
            lines, "semi"
        )
        deltas = self._totals(valid_lines(new_lines), "file_path")
        self._ledger.append(batched_files.join(deltas, "file_path", "left"))
        self._catch_up()

    def read(self) -> DataFrame:
        """Return each non-empty cell with `n_readings`, `n_uploaded` and `avg_gamma`."""
        avg_gamma = (col("gamma_sum") / col("n_readings")).alias("avg_gamma")
        return self._cells.read().select(
            *CELL_KEYS, "n_readings", "n_uploaded", avg_gamma
        )

    def _totals(self, readings: DataFrame, *by: str) -> DataFrame:
        background = filter_readings(readings, self._grid.box, cap=self._cap)
        return (
            background.withColumns(self._grid.cell())
            .groupBy(*by, *CELL_KEYS)
            .agg(*gamma_totals())
        )

    def _catch_up(self) -> None:
        if not self._ledger.has():
            return
        pending = self._ledger.read().filter(col("update_no") > self._cells.version)
        for update_no in sorted(self._ledger.partitions_of(pending)):
            cells = self._cells.read()
            deltas = self._ledger.read([update_no]).withColumn(
                "n_uploaded", col("n_readings")
            )
            combined = cells.union(deltas.select(*cells.columns).dropna())
            sums = (F.sum(name).alias(name) for name in cells.drop(*CELL_KEYS).columns)
            self._cells.replace(
                combined.groupBy(*CELL_KEYS).agg(*sums), version=update_no
            )


def _checksum(*columns: str) -> Column:
    """Return an aggregate checksum of `columns` that is independent of row order."""
    return F.sum(xxhash64(*columns).cast("decimal(28)"))
