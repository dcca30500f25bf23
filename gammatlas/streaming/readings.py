"""Streaming aggregations of readings. Each job returns its table when the stream terminates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
)

from gammatlas.functions import clock
from gammatlas.functions.counts import background_count
from gammatlas.functions.numeric import integer_divide
from gammatlas.geometry import CELL_KEYS, Box
from gammatlas.operators.filters import (
    filter_by_period,
    filter_readings,
    filter_has_detector_id,
)
from gammatlas.operators.sessions import build_partial_episodes, merge_episodes
from gammatlas.operators.summaries import gamma_totals
from gammatlas.presets import ALL_TIME, BACKGROUND_CAP, CAMPUS, COARSE_GRID, WEST_CAMPUS
from gammatlas.sources import files
from gammatlas.sources.tables import Source
from gammatlas.sources.versioned import VersionedTable
from gammatlas.sources.workspace import resolve_output_folder
from gammatlas.streaming.runner import Schedule, stream_to_tables, read_stream


def stream_day_counts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    schedule: Schedule = Schedule(),
    area: Box = WEST_CAMPUS,
) -> DataFrame:
    """Maintain the reading count and the first and last timestamp for each UTC day."""
    output = resolve_output_folder(spark, output, "stream_day_counts")
    readings = filter_readings(
        read_stream(spark, source, "readings", schedule), area, ALL_TIME
    )
    daily_counts = readings.groupBy(clock.utc_day().alias("utc_day")).agg(
        count("*").alias("n_readings"),
        F.min("epoch_s").alias("first_s"),
        F.max("epoch_s").alias("last_s"),
    )
    table = VersionedTable(spark, files.join(output, "days"))
    return _upsert_updates(daily_counts, table, ["utc_day"], output, schedule)


def stream_heatmap(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Maintain an hourly heat map of the campus."""
    output = resolve_output_folder(spark, output, "stream_heatmap")
    readings = filter_readings(
        read_stream(spark, source, "readings", schedule), CAMPUS, ALL_TIME
    )
    cells = (
        readings.withColumns(COARSE_GRID.cell())
        .groupBy(
            clock.floor_to_interval("epoch_s", clock.HOUR).alias("hour_s"), *CELL_KEYS
        )
        .agg(
            count("*").alias("n_readings"),
            F.max("gamma_cps").alias("max_gamma"),
            avg(background_count(BACKGROUND_CAP)).alias("avg_background"),
        )
        .withColumn("week", _week_index(col("hour_s")))
    )
    table = VersionedTable(spark, files.join(output, "cells"), "week")
    return _upsert_updates(cells, table, ["hour_s", *CELL_KEYS], output, schedule).drop(
        "week"
    )


def stream_sliding_detector_rates(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    schedule: Schedule = Schedule(),
    window_minutes: int = 5,
) -> DataFrame:
    """Maintain each detector's count rate over `window_minutes` windows that slide every minute.

    Each micro-batch appends only partial aggregates for its windows. These are merged during
    compaction and again at read time.
    """
    output = resolve_output_folder(spark, output, "stream_sliding_detector_rates")
    stream = read_stream(spark, source, "readings", schedule)
    readings = filter_has_detector_id(filter_readings(stream, period=ALL_TIME))
    table = VersionedTable(spark, files.join(output, "windows"), "utc_day")

    def build_partial_aggregates(batch_df: DataFrame) -> DataFrame:
        minute = col("minute_s")
        window_starts = array(
            *(minute - offset * clock.MINUTE for offset in range(window_minutes))
        )
        return (
            batch_df.groupBy(
                "detector_id",
                clock.floor_to_interval("epoch_s", clock.MINUTE).alias("minute_s"),
            )
            .agg(
                *gamma_totals(),
                count_if(col("gamma_cps") >= BACKGROUND_CAP).alias("n_high"),
                F.max("gamma_cps").alias("max_gamma"),
            )
            .withColumn("window_s", explode(window_starts))
            .withColumn("utc_day", clock.utc_day("window_s"))
            .drop("minute_s")
        )

    def merge_aggregates(partials: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name) for name in ("n_readings", "gamma_sum", "n_high")
        )
        windows = partials.groupBy("detector_id", "window_s", "utc_day")
        return windows.agg(*sums, F.max("max_gamma").alias("max_gamma"))

    def append_batch(batch_df: DataFrame, version: int) -> None:
        table.append(
            merge_aggregates(build_partial_aggregates(batch_df)),
            version,
            condense=merge_aggregates,
        )

    table.create(build_partial_aggregates(readings).schema)
    stream_to_tables(
        _select_gamma_series(readings), {table: append_batch}, output, schedule
    )
    avg_gamma = (col("gamma_sum") / col("n_readings")).alias("avg_gamma")
    windows = merge_aggregates(table.read())
    return windows.select(
        "detector_id", "window_s", "n_readings", avg_gamma, "max_gamma", "n_high"
    )


def stream_alarm_episodes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    schedule: Schedule = Schedule(),
    gap_s: int = 30,
) -> DataFrame:
    """Sessionize each detector's high readings into episodes, merging in late-arriving readings."""
    output = resolve_output_folder(spark, output, "stream_alarm_episodes")
    readings = filter_has_detector_id(
        filter_by_period(read_stream(spark, source, "readings", schedule), ALL_TIME)
    )
    high_readings = readings.filter(col("gamma_cps") >= BACKGROUND_CAP)
    table = VersionedTable(spark, files.join(output, "episodes"), "week")

    def with_week_partition(episodes: DataFrame) -> DataFrame:
        return episodes.withColumn("week", _week_index(col("end_s")))

    def merge_batch(batch_df: DataFrame, version: int) -> None:
        weeks = table.partitions_of(
            batch_df.withColumn("week", _week_index(col("epoch_s")))
        )
        if weeks:
            # Episodes are partitioned by end week, but a new reading can fall in any week they span.
            spanned_weeks = sequence(
                _week_index(col("start_s") - gap_s), _week_index(col("end_s") + gap_s)
            )
            recent_episodes = table.read().filter(
                col("end_s") >= min(weeks) * clock.WEEK - gap_s
            )
            weeks += table.partitions_of(
                recent_episodes.filter(arrays_overlap(spanned_weeks, lit(weeks)))
            )
        episodes = build_partial_episodes(batch_df, gap_s).unionByName(
            table.read(weeks).drop("week")
        )
        table.replace(
            with_week_partition(merge_episodes(episodes, gap_s)), weeks, version
        )

    table.create(
        with_week_partition(build_partial_episodes(high_readings, gap_s)).schema
    )
    stream_to_tables(
        _select_gamma_series(high_readings), {table: merge_batch}, output, schedule
    )
    return table.read().drop("week")


def _upsert_updates(
    updates: DataFrame,
    table: VersionedTable,
    key: Sequence[str],
    output: str,
    schedule: Schedule,
) -> DataFrame:
    def upsert_batch(batch_df: DataFrame, version: int) -> None:
        table.upsert(batch_df, key, version)

    table.create(updates.schema)
    stream_to_tables(updates, {table: upsert_batch}, output, schedule)
    return table.read()


def _select_gamma_series(readings: DataFrame) -> DataFrame:
    return readings.select("detector_id", "epoch_s", "gamma_cps")


def _week_index(epoch_s: Column) -> Column:
    return integer_divide(epoch_s, clock.WEEK).cast("int")
