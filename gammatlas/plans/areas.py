"""Jobs that spatially join points to the zones and rectangles that contain them."""

from pyspark.sql import DataFrame, SparkSession

from gammatlas.operators.filters import filter_valid_positions, filter_valid_counts
from gammatlas.operators.rectangles import count_points
from gammatlas.operators.zones import choropleth, join_zones
from gammatlas.sources.schemas import EXPORT_COLUMNS
from gammatlas.sources.tables import Source, read_archive, read_table


def zone_assignment(spark: SparkSession, source: Source) -> DataFrame:
    """Join each reading to every named zone that contains it."""
    return join_zones(*_load_readings_and_zones(spark, source))


def zone_choropleth(
    spark: SparkSession, source: Source, *, classes: int = 5
) -> DataFrame:
    """Compute each zone's number of readings, mean count and colour class for a choropleth map."""
    return choropleth(*_load_readings_and_zones(spark, source), classes)


def points_in_rectangles(spark: SparkSession, source: Source) -> DataFrame:
    """Count the map points inside each rectangle. Both inputs may be large."""
    points, boxes = (
        read_table(spark, source, table) for table in ("map_points", "map_boxes")
    )
    return count_points(points, boxes)


def _load_readings_and_zones(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    readings = filter_valid_positions(
        filter_valid_counts(read_archive(spark, source))
    ).select(*EXPORT_COLUMNS)
    return readings, read_table(spark, source, "survey_zones")
