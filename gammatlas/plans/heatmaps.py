"""Jobs that aggregate count rates into gridded heat map tables."""

from pyspark.sql import DataFrame, SparkSession

from gammatlas.geometry import Box, Grid, Period
from gammatlas.operators.calibration import calibrate_gains, compute_calibrated_means
from gammatlas.operators.cleaning import with_rounded_position, with_utc_day
from gammatlas.operators.filters import (
    filter_below_cap,
    filter_readings,
    filter_by_detector,
    filter_has_detector_id,
    filter_valid_positions,
    within,
)
from gammatlas.operators.heatmaps import (
    fill_heatmap_gaps,
    grid_mean,
    build_heatmap_pyramid,
)
from gammatlas.operators.summaries import filter_busiest_detector
from gammatlas.presets import (
    ALL_TIME,
    BACKGROUND_CAP,
    CAMPUS,
    CENTRAL_LAWN,
    COARSE_GRID,
    FINE_GRID,
)
from gammatlas.sources.sinks import write_parquet, write_text
from gammatlas.sources.tables import Source, read_archive
from gammatlas.sources.workspace import materialize, resolve_output_folder


def busiest_detector_heatmap(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    area: Box = CENTRAL_LAWN,
    step: float = COARSE_GRID.step,
    detector_id: str | None = None,
    region: Box | None = None,
    cap: int = BACKGROUND_CAP,
) -> DataFrame:
    """Compute and save a single detector's mean background per grid cell in `area`.

    Using one detector avoids gain differences. Positions are rounded to about a metre before
    filtering by area and binning. Unless `detector_id` is given, the busiest detector in `region`
    is used. `region` defaults to the campus if it contains `area`, and to `area` otherwise.
    """
    background = _load_detector_readings(
        spark, source, detector_id, region or _resolve_region(area), cap
    )
    # Prefilter on raw coordinates for predicate pushdown; the margin keeps rows that round into the area.
    prefiltered = within(background, area.widened(0.00001))
    rounded_columns = "rounded_lat", "rounded_lon"
    readings = within(with_rounded_position(prefiltered), area, *rounded_columns)
    cells = materialize(grid_mean(readings, Grid(area, step), *rounded_columns))
    write_text(cells, resolve_output_folder(spark, output, "busiest_detector_heatmap"))
    return cells


def busiest_detector_position_means(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    area: Box = CENTRAL_LAWN,
    step: float = COARSE_GRID.step,
    detector_id: str | None = None,
    region: Box | None = None,
    cap: int = BACKGROUND_CAP,
) -> DataFrame:
    """Save the mean background per position in `area` for one detector, by default the busiest."""
    background = _load_detector_readings(
        spark, source, detector_id, region or _resolve_region(area), cap
    )
    readings = within(background, area)
    position_means = materialize(grid_mean(readings, Grid(area, step), snap=False))
    write_text(
        position_means,
        resolve_output_folder(spark, output, "busiest_detector_position_means"),
    )
    return position_means


def fleet_heatmap(
    spark: SparkSession,
    source: Source,
    *,
    area: Box = CAMPUS,
    period: Period = ALL_TIME,
    step: float = COARSE_GRID.step,
    cap: int = BACKGROUND_CAP,
) -> DataFrame:
    """Compute the fleet-wide mean background per cell for the given area, period and cell size."""
    readings = filter_readings(read_archive(spark, source, period), area, cap=cap)
    return grid_mean(readings, Grid(area, step))


def calibrated_heatmap(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean background per ten-metre cell, corrected for detector gain."""
    readings = filter_has_detector_id(
        filter_readings(read_archive(spark, source), CAMPUS, cap=BACKGROUND_CAP)
    )
    return compute_calibrated_means(
        readings, calibrate_gains(readings, COARSE_GRID), FINE_GRID
    )


def heatmap_pyramid(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    min_zoom: int = -4,
    max_zoom: int = 4,
) -> DataFrame:
    """Write a multi-resolution, fleet-wide heat map to Parquet, partitioned by zoom level."""
    readings = filter_valid_positions(filter_readings(read_archive(spark, source)))
    cells = build_heatmap_pyramid(
        readings, COARSE_GRID, range(min_zoom, max_zoom + 1), BACKGROUND_CAP
    )
    return write_parquet(
        cells, resolve_output_folder(spark, output, "heatmap_pyramid"), ["zoom"]
    )


def gap_filled_daily_heatmaps(
    spark: SparkSession,
    source: Source,
    *,
    area: Box = CAMPUS,
    period: Period = ALL_TIME,
    step: float = COARSE_GRID.step,
) -> DataFrame:
    """Build daily heat maps, filling empty cells by smooth interpolation of the cell means."""
    readings = filter_readings(
        read_archive(spark, source, period), area, cap=BACKGROUND_CAP
    )
    return fill_heatmap_gaps(with_utc_day(readings), Grid(area, step), ["utc_day"])


def _resolve_region(area: Box) -> Box:
    return CAMPUS if CAMPUS.encloses(area) else area


def _load_detector_readings(
    spark: SparkSession, source: Source, detector_id: str | None, region: Box, cap: int
) -> DataFrame:
    """Load readings below `cap` in `region` for `detector_id`, or the busiest detector if None."""
    readings = filter_readings(read_archive(spark, source), region)
    if detector_id is None:
        return filter_below_cap(filter_busiest_detector(readings), cap)
    return filter_below_cap(filter_by_detector(readings, detector_id), cap)
