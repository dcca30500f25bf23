"""Ad hoc SQL queries over the input tables."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from gammatlas.geometry import Box
from gammatlas.operators.cleaning import with_derived_columns
from gammatlas.operators.filters import filter_readings
from gammatlas.presets import CAMPUS
from gammatlas.sources.schemas import EXPORT_COLUMNS
from gammatlas.sources.tables import (
    SIDE_TABLES,
    MissingTable,
    Source,
    read_archive,
    read_table,
)

DETECTOR_LOGBOOK_SQL = """
    SELECT detector_id, utc_day, count(*) AS n_readings, min(time_of_day) AS first_time,
        max(time_of_day) AS last_time, avg(gamma_cps) AS avg_gamma
    FROM campus_readings
    GROUP BY detector_id, utc_day"""


def sql_views(
    spark: SparkSession,
    source: Source,
    *,
    statement: str = DETECTOR_LOGBOOK_SQL,
    area: Box = CAMPUS
) -> DataFrame:
    """Register temp views and run a SQL statement; by default, a daily summary per detector.

    The views are `readings` (raw), `campus_readings` (cleaned and labelled), and any of the
    weather, site, zone and trial tables present in the inputs.
    """
    archive = read_archive(spark, source)
    archive.createOrReplaceTempView("readings")
    clean_readings = with_derived_columns(
        filter_readings(archive, area).select(*EXPORT_COLUMNS)
    )
    clean_readings.createOrReplaceTempView("campus_readings")
    for table in SIDE_TABLES:
        with suppress(MissingTable):
            read_table(spark, source, table).createOrReplaceTempView(table)
    return spark.sql(statement)
