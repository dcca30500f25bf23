"""Working storage in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import logging
import uuid
import weakref
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from gammatlas.session import defaults, is_local
from gammatlas.sources import files

_log = logging.getLogger(__name__)

# A table's upstream shuffle files are never read again once the table is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scratch_folders: weakref.WeakKeyDictionary[DataFrame, str] = (
    weakref.WeakKeyDictionary()
)
_step_scratch_folders: ContextVar[list[str]] = ContextVar("folders_of_step")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one in the warehouse if none is set."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse.startswith("file:") and not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(files.create_temporary_folder(spark, warehouse))
    return context.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return `output` if given, otherwise a unique path in the checkpoint folder."""
    folder = output or files.join(
        get_checkpoint_folder(spark), f"{job_name}-{uuid.uuid4().hex}"
    )
    _log.info("%s writes to %s", job_name, folder)
    return str(folder)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a temporary table in the checkpoint folder and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics. The table is kept until it is released or the application ends.
    """
    spark = df.sparkSession
    folder = files.create_temporary_folder(spark, get_checkpoint_folder(spark))
    with defaults(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(files.join(folder, "rows"))
    materialized_df = spark.read.schema(df.schema).parquet(files.join(folder, "rows"))
    _scratch_folders[materialized_df] = folder
    _step_scratch_folders.get([]).append(folder)
    return materialized_df


def materialize_result(step: Callable[..., DataFrame], *args) -> DataFrame:
    """Materialize `step(*args)`, then delete the intermediate tables that the step created."""
    token = _step_scratch_folders.set(folders := [])
    try:
        df = step(*args)
    finally:
        _step_scratch_folders.reset(token)
    materialized_df = materialize(df)
    for folder in folders:
        files.remove_temporary_folder(materialized_df.sparkSession, folder)
    return materialized_df


def release(*materialized_dfs: DataFrame) -> None:
    """Delete the tables backing materialized DataFrames, which must not be read afterwards."""
    for df in materialized_dfs:
        files.remove_temporary_folder(df.sparkSession, _scratch_folders.pop(df))


def materialize_with_metrics(df: DataFrame, *aggregates: Column) -> tuple:
    """Return the materialized DataFrame followed by the aggregates observed during the write."""
    observation = Observation()
    names = [f"measure_{i}" for i in range(len(aggregates))]
    metric_columns = (
        aggregate.alias(name) for aggregate, name in zip(aggregates, names)
    )
    materialized_df = materialize(df.observe(observation, *metric_columns))
    metrics = observation.get
    return materialized_df, *(metrics[name] for name in names)
