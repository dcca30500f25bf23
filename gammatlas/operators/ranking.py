"""Top-N selection and scalable global row numbering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from gammatlas.functions.numeric import ColumnOrName
from gammatlas.sources.workspace import materialize, release


def top_n(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the first `n` rows by `order_by`, with a 1-based rank `place` as the first column.

    The limit is applied first, so only those `n` rows are ranked.
    """
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank.alias("place"), "*")


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str = "seq"
) -> DataFrame:
    """Prepend a consecutive, 1-based row number ordered by `order_by`.

    Rows are range-partitioned, numbered within each partition, then offset by the row count of the
    preceding partitions. A materialized tie-breaker spreads heavily duplicated sort keys across
    partitions and keeps the partition assignment deterministic when a task is retried.
    """
    with_tie_breaker = materialize(
        df.withColumn("tie_breaker", monotonically_increasing_id())
    )
    sorted_df = materialize(
        with_tie_breaker.orderBy(*order_by, "tie_breaker").select(
            *df.columns,
            spark_partition_id().alias("range_no"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    release(with_tie_breaker)
    cumulative_count = F.sum("n_rows").over(Window.orderBy("range_no"))
    partition_offsets = (
        sorted_df.groupBy("range_no")
        .agg(count("*").alias("n_rows"), F.max("serial").alias("last_serial"))
        .select("range_no", (cumulative_count - col("last_serial")).alias("shift"))
    )
    row_number = (col("serial") + col("shift")).alias(name)
    return sorted_df.join(broadcast(partition_offsets), "range_no").select(
        row_number, *df.columns
    )
