"""Gap-based sessionization of each detector's readings.

Readings are first pre-aggregated into segments that contain no session boundary. This step runs in
parallel even for a single detector, so the per-detector window only has to merge the segments.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lag, lit, when

from gammatlas.functions.numeric import integer_divide
from gammatlas.geometry import Plane
from gammatlas.operators.groups import Arrays, map_batches
from gammatlas.operators.summaries import gamma_totals, pooled_mean

_SEGMENT_SCHEMA = """detector_id string, start_s bigint, end_s bigint, n_readings bigint, gamma_sum bigint,
    max_gamma int, path_m double, entry array<double>, exit array<double>"""


def sessionize_readings(readings: DataFrame, plane: Plane, gap_s: int) -> DataFrame:
    """Return one row per detector session, with its path length `path_m`.

    A gap longer than `gap_s` seconds starts a new session.
    """

    def aggregate_segments(batch: Arrays) -> Arrays:
        detector = batch["detector_id"]
        time = batch["epoch_s"]
        position = np.column_stack([batch["lat"], batch["lon"]])
        same_session = (detector[1:] == detector[:-1]) & (np.diff(time) <= gap_s)
        step_m = np.hypot(*(np.diff(position, axis=0) * [plane.lat_m, plane.lon_m]).T)
        first = np.flatnonzero(np.r_[True, ~same_session])
        last = np.flatnonzero(np.r_[~same_session, True])
        return {
            "detector_id": detector[first],
            "start_s": time[first],
            "end_s": time[last],
            "n_readings": np.add.reduceat(batch["n_readings"], first),
            "gamma_sum": np.add.reduceat(batch["gamma_sum"], first),
            "max_gamma": np.maximum.reduceat(batch["max_gamma"], first),
            "path_m": np.add.reduceat(np.r_[0, step_m * same_session], first),
            "entry": position[first],
            "exit": position[last],
        }

    keys = ["detector_id", "epoch_s", "lat", "lon"]
    track_points = readings.groupBy(*keys).agg(
        *gamma_totals(), F.max("gamma_cps").alias("max_gamma")
    )
    # Sorting on all keys gives balanced range partitions, even if a stuck clock repeats one timestamp.
    segments = map_batches(
        track_points.orderBy(*keys), aggregate_segments, _SEGMENT_SCHEMA
    )
    detector_window = Window.partitionBy("detector_id").orderBy("start_s", "entry")
    entry = col("entry")
    previous_exit = lag("exit").over(detector_window)
    segment_gap_m = plane.length(
        entry[0] - previous_exit[0], entry[1] - previous_exit[1]
    )
    return (
        _with_session(segments, detector_window, gap_s)
        .withColumn("approach_m", when(col("opens"), 0.0).otherwise(segment_gap_m))
        .groupBy("detector_id", "session")
        .agg(
            *_time_bounds("start_s", "end_s"),
            F.sum("n_readings").alias("n_readings"),
            pooled_mean().alias("avg_gamma"),
            F.max("max_gamma").alias("max_gamma"),
            F.sum(col("path_m") + col("approach_m")).alias("path_m"),
        )
        .drop("session")
    )


def build_partial_episodes(readings: DataFrame, gap_s: int) -> DataFrame:
    """Pre-aggregate readings into partial episodes for `merge_episodes`.

    Each detector produces at most one row per `gap_s`-second bucket, regardless of its reading rate.
    """
    time_buckets = readings.groupBy(
        "detector_id", integer_divide("epoch_s", gap_s).alias("slot")
    )
    return time_buckets.agg(
        *_time_bounds("epoch_s", "epoch_s"),
        count("*").alias("n_readings"),
        F.max("gamma_cps").alias("peak_gamma"),
    ).drop("slot")


def merge_episodes(episodes: DataFrame, gap_s: int) -> DataFrame:
    """Merge each detector's episodes that overlap or are at most `gap_s` seconds apart."""
    detector_window = Window.partitionBy("detector_id").orderBy("start_s", "end_s")
    sessions = _with_session(episodes, detector_window, gap_s).groupBy(
        "detector_id", "session"
    )
    return sessions.agg(
        *_time_bounds("start_s", "end_s"),
        F.sum("n_readings").alias("n_readings"),
        F.max("peak_gamma").alias("peak_gamma"),
    ).drop("session")


def _with_session(intervals: DataFrame, window: WindowSpec, gap_s: int) -> DataFrame:
    """Add a per-detector `session` number and an `opens` flag marking each session's first interval."""
    latest_end = F.max("end_s").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_session_start = coalesce(col("start_s") - latest_end > gap_s, lit(True))
    flagged = intervals.withColumn("opens", is_session_start)
    return flagged.withColumn("session", count_if("opens").over(window))


def _time_bounds(start_col: str, end_col: str) -> tuple[Column, Column]:
    return F.min(start_col).alias("start_s"), F.max(end_col).alias("end_s")
