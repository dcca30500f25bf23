"""Check whether a second detector corroborates each alarm, without an all-pairs self-join."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    isnull,
    lit,
    sequence,
    struct,
)

from gammatlas.geometry import Plane
from gammatlas.operators.lookup import LookupTable
from gammatlas.operators.neighbours import distance_bounds
from gammatlas.sources.workspace import materialize, materialize_with_metrics

_ALARM_KEYS = ["detector_id", "epoch_s", "lat", "lon"]

# The lower and upper bounding box columns for each space and time axis.
_BOUND_COLUMNS = {
    "lat": ("south", "north"),
    "lon": ("west", "east"),
    "epoch_s": ("first_s", "last_s"),
}

# District (join bucket) width in multiples of the search range, so most visits replicate to few buckets.
_DISTRICT_REACHES = 3

# Visits with more alarms than this are split into 4x4 parts instead of being searched directly.
_MAX_LEAF_ALARMS = 256
_MAX_SPLIT_DEPTH = 12


def corroborate(
    alarms: DataFrame, plane: Plane, radius_m: float, within_s: int
) -> DataFrame:
    """Return distinct alarms with `peak_gamma`, marked `confirmed` if another detector alarmed in range.

    Space and time are binned into voxels small enough that any two alarms in one are in range, so a
    voxel with two detectors confirms all its alarms. The remaining alarms are joined to the bounding
    boxes of other detectors' visits, and only the visits in range are searched.
    """
    neighbourhood = _Neighbourhood(plane, radius_m, within_s)
    distinct_alarms = materialize(
        alarms.groupBy(*_ALARM_KEYS).agg(F.max("gamma_cps").alias("peak_gamma"))
    )
    binned = distinct_alarms.withColumn("voxel", struct(*neighbourhood.voxel()))
    is_shared = (F.min("detector_id") < F.max("detector_id")).alias("is_shared")
    shared_voxels = binned.groupBy("voxel").agg(is_shared).filter("is_shared")
    flagged = LookupTable(shared_voxels, ["voxel"]).join(binned, "left")

    matched = _find_corroborated_alarms(
        flagged.filter(isnull("is_shared")).select(*_ALARM_KEYS),
        distinct_alarms,
        neighbourhood,
    )
    confirmed = coalesce("is_shared", "is_witnessed", lit(False)).alias("confirmed")
    return flagged.join(matched, _ALARM_KEYS, "left").select(
        *_ALARM_KEYS, "peak_gamma", confirmed
    )


class _Neighbourhood:
    """The search range in space and time, and the binning keys derived from it."""

    def __init__(self, plane: Plane, radius_m: float, within_s: int):
        self.near_m, self.far_m = distance_bounds(plane)
        self.on = dict(
            zip(
                _BOUND_COLUMNS,
                (radius_m / plane.lat_m, radius_m / plane.lon_m, within_s),
            )
        )
        # A voxel spans at most `within_s`, so checking its first and last timestamps is sufficient.
        in_time_range = col("epoch_s").between(
            col("first_s") - within_s, col("last_s") + within_s
        )
        self.meets_bounds = (self.near_m <= radius_m) & in_time_range

    def voxel(self, depth: int = 0) -> list[Column]:
        """Return the key columns of an alarm's voxel after `depth` spatial subdivisions."""
        bins_per_range = {"lat": 1.5 * 4**depth, "lon": 1.5 * 4**depth, "epoch_s": 1}
        return [
            floor(col(axis) / self.on[axis] * bins_per_range[axis]).alias(axis)
            for axis in _BOUND_COLUMNS
        ]

    def visit(self, depth: int = 0) -> Column:
        """Return the grouping key for one detector's alarms in a voxel at the given `depth`."""
        return struct("detector_id", *self.voxel(depth))

    def district(self, axis: str, value: Column) -> Column:
        """Return the join bucket index of `value` along `axis`."""
        return floor(value / (_DISTRICT_REACHES * self.on[axis]))


def _find_corroborated_alarms(
    unconfirmed: DataFrame, alarms: DataFrame, neighbourhood: _Neighbourhood
) -> DataFrame:
    """Return the `unconfirmed` alarms that are in range of another detector's alarm in `alarms`.

    Large visits are subdivided until they are small, and candidates are pruned to the parts that may
    contain the nearest match. This keeps the join cheap for dense clusters just out of mutual range.
    """
    visits, max_size = materialize_with_metrics(
        _aggregate_bounds(alarms, visit=neighbourhood.visit()), F.max("n")
    )
    candidates = _find_candidate_visits(unconfirmed, visits, neighbourhood)
    depth = 0
    nearest_upper_bound_m = F.min(neighbourhood.far_m).over(
        Window.partitionBy(*_ALARM_KEYS)
    )
    while (max_size or 0) > _MAX_LEAF_ALARMS and depth < _MAX_SPLIT_DEPTH:
        depth += 1
        parts = _aggregate_bounds(
            alarms,
            visit=neighbourhood.visit(depth - 1),
            part=neighbourhood.visit(depth),
        )
        parts, max_size = materialize_with_metrics(parts, F.max("n"))
        candidates = (
            LookupTable(parts, ["visit"])
            .join(candidates)
            .filter(neighbourhood.meets_bounds)
            .withColumn("is_promising", neighbourhood.near_m <= nearest_upper_bound_m)
            .filter("is_promising")
            .select(*_ALARM_KEYS, col("part").alias("visit"))
        )
    positions = _aggregate_bounds(
        alarms, own_visit=neighbourhood.visit(depth), place=struct("lat", "lon")
    )
    matched = candidates.join(
        positions,
        (col("visit") == col("own_visit")) & neighbourhood.meets_bounds,
        "semi",
    )
    return matched.select(*_ALARM_KEYS, lit(True).alias("is_witnessed")).distinct()


def _find_candidate_visits(
    unconfirmed: DataFrame, visits: DataFrame, neighbourhood: _Neighbourhood
) -> DataFrame:
    """Pair each unconfirmed alarm with every `visit` of another detector whose bounding box is in range."""
    join_keys = [f"{axis}_district" for axis in _BOUND_COLUMNS]
    for key, (axis, (low, high)) in zip(join_keys, _BOUND_COLUMNS.items()):
        margin = 1.001 * neighbourhood.on[axis]
        bucket_range = (
            neighbourhood.district(axis, bound)
            for bound in (col(low) - margin, col(high) + margin)
        )
        visits = visits.withColumn(key, explode(sequence(*bucket_range)))
        unconfirmed = unconfirmed.withColumn(
            key, neighbourhood.district(axis, col(axis))
        )
    is_other_detector = col("visit.detector_id") != col("detector_id")
    candidates = LookupTable(visits, join_keys).join(unconfirmed)
    return candidates.filter(is_other_detector & neighbourhood.meets_bounds).select(
        *_ALARM_KEYS, "visit"
    )


def _aggregate_bounds(alarms: DataFrame, **keys: Column) -> DataFrame:
    """Group alarms by `keys` and return each group's row count `n` and bounding box."""
    return alarms.groupBy(*(key.alias(name) for name, key in keys.items())).agg(
        count("*").alias("n"),
        *(F.min(axis).alias(low) for axis, (low, _) in _BOUND_COLUMNS.items()),
        *(F.max(axis).alias(high) for axis, (_, high) in _BOUND_COLUMNS.items()),
    )
