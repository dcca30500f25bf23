"""Build a catalogue of transient radiation sources without prior knowledge of any exercise.

Each stage removes one kind of false positive: weather and detector sensitivity, then persistently
elevated locations, then single-detector faults. The remaining alarms are clustered into sources.
The records are scanned twice: once for aggregates per cell visit, and once for the alarms.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lead,
    least,
    lit,
    nullif,
    percentile_approx,
    shiftright,
    stddev_pop,
    struct,
    trim,
    try_divide,
    upper,
    when,
    xxhash64,
)

from gammatlas.functions import clock
from gammatlas.functions.counts import (
    background_count,
    exceeds_poisson_threshold,
    weighted_mean,
)
from gammatlas.functions.numeric import any_of, integer_divide
from gammatlas.geometry import CELL_KEYS, Grid, Plane
from gammatlas.operators.components import connected_components
from gammatlas.operators.filters import filter_valid_positions, filter_valid_counts
from gammatlas.operators.lookup import LookupTable
from gammatlas.operators.neighbours import explode_to_adjacent_cells
from gammatlas.operators.spectra import is_valid_spectrum, total_counts
from gammatlas.operators.summaries import gamma_totals, with_aggregates
from gammatlas.operators.weather import UNKNOWN_WEATHER, with_weather
from gammatlas.sources.schemas import EXPORT_COLUMNS
from gammatlas.sources.workspace import materialize, materialize_with_metrics

# Weight of the prior, in readings, that shrinks weather and sensitivity factors towards 1.
_PRIOR_READINGS = 50


@dataclass(frozen=True)
class DetectionCriteria:
    """Thresholds for source detection."""

    # Alarm threshold, in Poisson standard deviations above the local background level.
    sigmas: float = 5
    # A cell observed on at least `stonework_days` days and elevated on this fraction of them is
    # treated as stonework (permanent background), regardless of intensity.
    stonework_share: float = 0.75
    stonework_days: int = 4
    # Otherwise, a cell's background level is capped at this multiple of the global background.
    unproven_ratio: float = 3
    # An alarm requires another, from a different second or detector, in the same cell and time slot.
    slot_s: int = 120
    # A detector that visits at least `faulty_cells` cells in an hour and alarms in this fraction of
    # them is treated as faulty, since the cause moves with the detector.
    faulty_share: float = 0.8
    faulty_cells: int = 30
    # Alarms in adjacent cells and periods of this length form one episode. Episodes at the same
    # location belong to one source, unless it was visited without an alarm between them.
    period_s: int = 12 * clock.HOUR
    min_alarms: int = 4


def merge_valid_records(readings: DataFrame, spectral_readings: DataFrame) -> DataFrame:
    """Union the valid records of both tables, normalizing detector ids and converting times to seconds.

    Records whose spectrum is invalid, or does not sum to the gamma count, indicate a faulty
    detector and are dropped.
    """
    valid_spectral = spectral_readings.filter(
        is_valid_spectrum() & (total_counts() == col("gamma_cps"))
    )
    records = readings.select(*EXPORT_COLUMNS).union(
        valid_spectral.select(*EXPORT_COLUMNS)
    )
    normalized_cols = {
        "detector_id": nullif(upper(trim("detector_id")), lit("")),
        "epoch_s": clock.to_epoch_seconds("epoch_s"),
    }
    has_fix = (col("lat") != 0) | (col("lon") != 0)
    return (
        filter_valid_positions(filter_valid_counts(records))
        .filter(has_fix)
        .withColumns(normalized_cols)
        .dropna()
    )


def catalogue_sources(
    records: DataFrame,
    weather: DataFrame,
    grid: Grid,
    plane: Plane,
    cap: int,
    criteria: DetectionCriteria = DetectionCriteria(),
) -> DataFrame:
    """Return one row per detected source, with its location, active period and alarm statistics."""
    binned = records.withColumns(
        {**grid.cell(), "hour": integer_divide("epoch_s", clock.HOUR)}
    )
    visit_totals = binned.groupBy(*CELL_KEYS, "hour", "detector_id").agg(
        *gamma_totals(),
        F.max("gamma_cps").alias("max_gamma"),
        count(background_count(cap)).alias("n_background"),
        F.sum(background_count(cap)).alias("background_sum"),
    )
    mean_background = try_divide(F.sum("background_sum"), F.sum("n_background"))
    visits, global_background = materialize_with_metrics(visit_totals, mean_background)

    def join_weather(df: DataFrame) -> DataFrame:
        day = clock.utc_day(col("hour") * clock.HOUR)
        return with_weather(df.withColumn("utc_day", day), weather, UNKNOWN_WEATHER)

    def join_factors(df: DataFrame) -> DataFrame:
        return factors.join(join_weather(df), "left").fillna({"factor": 1.0})

    def flag_alarms(df: DataFrame, count_col: str) -> DataFrame:
        expected_count = greatest("level", lit(global_background)) * col("factor")
        with_expected = levels.join(join_factors(df), "left").withColumn(
            "usual", expected_count
        )
        return with_expected.withColumn(
            "is_alarm", exceeds_poisson_threshold(count_col, "usual", criteria.sigmas)
        )

    factors = _estimate_count_factors(join_weather(visits), global_background)
    levels = _estimate_background_levels(
        join_factors(visits), lit(global_background).cast("double"), criteria
    )
    flagged_visits = flag_alarms(visits, "max_gamma")
    alarms = _drop_faulty_alarms(
        flag_alarms(binned, "gamma_cps").filter("is_alarm"), flagged_visits, criteria
    )
    episode_alarms = materialize(_assign_source_ids(alarms, criteria))
    edges = _link_consecutive_stays(
        _summarize_sources(episode_alarms, plane).withColumns(grid.cell()),
        flagged_visits,
    )
    sources = _summarize_sources(
        _merge_linked_sources(episode_alarms, edges), plane
    ).drop("source")
    return sources.filter(col("n_alarms") >= criteria.min_alarms)


def _estimate_count_factors(
    visits: DataFrame, global_background: float | None
) -> LookupTable:
    """Estimate the `factor` by which each weather type and detector scale the global background."""
    factor_keys = ["weather", "detector_id"]
    sums = F.sum("n_background").alias("n_readings"), F.sum("background_sum").alias(
        "gamma_sum"
    )
    totals = materialize(
        visits.filter("n_background > 0").groupBy(*factor_keys).agg(*sums)
    )
    observed = F.sum(col("gamma_sum") / global_background) + _PRIOR_READINGS
    expected = F.sum(col("n_readings") * col("factor")) + _PRIOR_READINGS
    factors = totals.withColumn("factor", lit(1.0))
    for key in factor_keys:
        with_ratio = with_aggregates(factors, {"ratio": observed / expected}, by=[key])
        factors = with_ratio.withColumn("factor", col("factor") * col("ratio")).drop(
            "ratio"
        )
    return LookupTable(factors.select(*factor_keys, "factor"), factor_keys)


def _estimate_background_levels(
    visits: DataFrame, global_background: Column, criteria: DetectionCriteria
) -> LookupTable:
    """Estimate each cell's background `level` as the maximum over the cell and its neighbours.

    A cell's own level is the capped median of its daily means or, for stonework, the peak count
    that recurs on most days. Including neighbours tolerates position errors of a few metres. The
    level of a cell observed on only one day is not propagated to its neighbours.
    """
    persistent_peak = percentile_approx("peak", 1 - criteria.stonework_share)
    is_stonework = (count("*") >= criteria.stonework_days) & exceeds_poisson_threshold(
        persistent_peak, global_background, criteria.sigmas
    )
    capped_median = least(
        percentile_approx("mean", 0.5), global_background * criteria.unproven_ratio
    )
    levels = (
        visits.groupBy(*CELL_KEYS, "utc_day")
        .agg(
            (F.sum(col("gamma_sum") / col("factor")) / F.sum("n_readings")).alias(
                "mean"
            ),
            percentile_approx(col("max_gamma") / col("factor"), 0.5).alias("peak"),
        )
        .groupBy(*CELL_KEYS)
        .agg(
            greatest(capped_median, when(is_stonework, persistent_peak)).alias("level"),
            count("*").alias("n_days"),
        )
        .withColumn("home", struct(*CELL_KEYS))
    )
    is_applicable = (col("n_days") > 1) | (col("home") == struct(*CELL_KEYS))
    candidate_levels = explode_to_adjacent_cells(levels, CELL_KEYS).filter(
        is_applicable
    )
    return LookupTable(
        candidate_levels.groupBy(*CELL_KEYS).agg(F.max("level").alias("level")),
        CELL_KEYS,
    )


def _drop_faulty_alarms(
    alarms: DataFrame, visits: DataFrame, criteria: DetectionCriteria
) -> DataFrame:
    """Deduplicate alarms, then drop isolated spikes and alarms from faulty detectors."""
    detector_hour_keys = ["detector_id", "hour"]
    voxel_keys = [*CELL_KEYS, "slot"]
    slot = integer_divide("epoch_s", criteria.slot_s).alias("slot")
    alarms = materialize(
        alarms.select(*EXPORT_COLUMNS, *CELL_KEYS, slot, "hour", "usual").distinct()
    )
    has_high_alarm_rate = count_if("is_alarm") >= criteria.faulty_share * count("*")
    is_faulty = (count("*") >= criteria.faulty_cells) & has_high_alarm_rate
    faulty_hours = (
        visits.groupBy(*detector_hour_keys)
        .agg(is_faulty.alias("is_faulty"))
        .filter("is_faulty")
    )
    is_repeated = any_of(
        F.min(name) < F.max(name) for name in ("detector_id", "epoch_s")
    )
    repeated_voxels = (
        alarms.groupBy(*voxel_keys)
        .agg(is_repeated.alias("is_repeated"))
        .filter("is_repeated")
    )
    non_faulty_alarms = LookupTable(faulty_hours, detector_hour_keys).join(
        alarms, "anti"
    )
    return LookupTable(repeated_voxels, voxel_keys).join(non_faulty_alarms, "semi")


def _assign_source_ids(alarms: DataFrame, criteria: DetectionCriteria) -> DataFrame:
    """Add a `source` id shared by alarms that are connected through adjacent cells and periods."""
    voxel_cols = {
        **{f"double_{key}": shiftright(key, 1) for key in CELL_KEYS},
        "period": integer_divide("epoch_s", criteria.period_s),
    }
    voxel_id = xxhash64(*voxel_cols)
    binned = alarms.withColumns(voxel_cols).withColumn("source", voxel_id)
    occupied = binned.select(*voxel_cols, "source").distinct()
    adjacent = explode_to_adjacent_cells(occupied, list(voxel_cols)).join(
        occupied, list(voxel_cols), "semi"
    )
    return _merge_linked_sources(binned, adjacent.select("source", voxel_id))


def _link_consecutive_stays(episodes: DataFrame, visits: DataFrame) -> DataFrame:
    """Link each episode to the next one in the same or an adjacent cell.

    Episodes are not linked if the cell was visited during an alarm-free hour between them.
    """

    def to_events(df: DataFrame, hour: Column, kind: int) -> DataFrame:
        return df.select(
            *CELL_KEYS, hour.alias("hour"), lit(kind).alias("kind"), "source"
        )

    start_kind, no_alarm_kind, end_kind = range(3)
    cell_hours = visits.groupBy(*CELL_KEYS, "hour").agg(
        bool_or("is_alarm").alias("is_alarm")
    )
    no_alarm_hours = cell_hours.filter(~col("is_alarm")).join(
        episodes, list(CELL_KEYS), "semi"
    )
    events = (
        to_events(
            explode_to_adjacent_cells(episodes, CELL_KEYS),
            integer_divide("first_s", clock.HOUR),
            start_kind,
        )
        .union(
            to_events(
                no_alarm_hours.withColumn("source", lit(None)),
                col("hour"),
                no_alarm_kind,
            )
        )
        .union(to_events(episodes, integer_divide("last_s", clock.HOUR), end_kind))
    )
    # Window partitions stay small: a cell has only a few events per hour, regardless of reading volume.
    next_source = lead("source").over(
        Window.partitionBy(*CELL_KEYS).orderBy("hour", "kind", "source")
    )
    end_events = events.withColumn("next", next_source).filter(col("kind") == end_kind)
    return end_events.select("source", "next").dropna()


def _merge_linked_sources(alarms: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel alarms so that each connected component of `edges` has a single `source` id."""
    components = LookupTable(
        connected_components(edges).toDF("source", "merged"), ["source"]
    )
    joined = components.join(alarms, "left")
    return joined.withColumn("source", coalesce("merged", "source")).drop("merged")


def _summarize_sources(alarms: DataFrame, plane: Plane) -> DataFrame:
    # Counts follow the inverse-square law, so the highest ones best indicate the source position.
    weight = F.pow(col("gamma_cps") - col("usual"), 2)
    n_detectors = count_distinct("detector_id")
    return alarms.groupBy("source").agg(
        *(
            F.round(weighted_mean(axis, weight), 6).alias(axis)
            for axis in ("lat", "lon")
        ),
        F.round(plane.length(stddev_pop("lat"), stddev_pop("lon")), 1).alias(
            "spread_m"
        ),
        F.min("epoch_s").alias("first_s"),
        F.max("epoch_s").alias("last_s"),
        count("*").alias("n_alarms"),
        n_detectors.alias("n_detectors"),
        F.max("gamma_cps").alias("peak_gamma"),
        F.round(avg("usual"), 1).alias("usual_gamma"),
        (n_detectors > 1).alias("confirmed"),
    )
