"""SparkSession creation and configuration helpers."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "gammatlas", local_cores: int | None = None
) -> SparkSession:
    """Get or create a session for `spark-submit`, or a local one if `local_cores` is given.

    The jobs do not depend on these settings. On a cluster they only require a directory shared
    by all executors: `spark.checkpoint.dir` if set, otherwise the warehouse directory.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
    )
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config("spark.driver.memory", f"{max(2, local_cores)}g")
        )
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, capped at the default parallelism in local mode."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(n_partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else n_partitions
    )


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply Spark config defaults, without overriding keys that are already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
