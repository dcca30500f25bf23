"""Skew-resistant joins against a lookup table with few rows per join key.

Adaptive query execution (AQE) does not handle this skew reliably. It measures partitions by
compressed size, so it misses large numbers of duplicate rows, and it cannot split a skewed join
whose other side comes directly from an aggregation.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType

from gammatlas.functions.numeric import double_array
from gammatlas.sources.workspace import materialize_with_metrics

BROADCAST_BYTES = 32 << 20

_ROW_BYTES = 32
_FIELD_BYTES = 8
_BUCKETS_PER_TASK = 8


class LookupTable:
    """A materialized `table` with few rows per join key and an estimate of its size in bytes."""

    def __init__(self, table: DataFrame, join_keys: Sequence[str]):
        self.table, self._bytes = materialize_with_metrics(
            table, F.sum(_estimate_row_bytes(table))
        )
        self._keys = list(join_keys)

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join `df` to the table, using a broadcast join if it is small or else `salted_join`."""
        if (self._bytes or 0) <= BROADCAST_BYTES:
            return df.join(broadcast(self.table), self._keys, how)
        return salted_join(df, self.table, self._keys, how)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    min_part_rows: int = 64,
) -> DataFrame:
    """Run an 'inner', 'left', 'semi' or 'anti' join, salting hot keys in `df` to avoid stragglers.

    A first pass counts the rows in a fixed number of hash buckets. Any bucket larger than both
    twice the mean size and `min_part_rows` is split across several tasks. Only the `table` rows in
    those buckets are replicated.
    """
    n_buckets = _BUCKETS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    typed_keys = (col(key).cast(table.schema[key].dataType) for key in join_keys)
    bucket = pmod(F.hash(*typed_keys), lit(n_buckets))
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    rows_per_salt = max(2 * sum(bucket_counts.values()) / n_buckets, min_part_rows)
    salts_per_bucket = [
        math.ceil(bucket_counts.get(bucket_id, 1) / rows_per_salt)
        for bucket_id in range(n_buckets)
    ]
    if max(salts_per_bucket) == 1:
        return df.join(table.hint("merge"), list(join_keys), how)

    n_salts = double_array(salts_per_bucket)[bucket].cast("int")
    salted_df = with_partition_row_number(df, "salt").withColumn(
        "salt", (col("salt") % n_salts).cast("int")
    )
    extra_salts = explode(sequence(lit(1), n_salts - 1))
    replicas = table.filter(n_salts > 1).withColumn("salt", extra_salts)
    salted_table = table.withColumn("salt", lit(0)).union(replicas)
    return salted_df.join(salted_table.hint("merge"), [*join_keys, "salt"], how).drop(
        "salt"
    )


def with_partition_row_number(df: DataFrame, name: str) -> DataFrame:
    """Add a per-partition sequence number for distributing rows, even duplicates, round-robin.

    Each partition is first sorted by a hash of the row contents, so the numbering is deterministic
    across task retries regardless of input order.
    """
    row_struct = struct("*")
    hash_input = (
        row_struct.cast("string") if "map<" in df.schema.simpleString() else row_struct
    )
    row_number = monotonically_increasing_id() + spark_partition_id()
    sorted_df = df.select("*", xxhash64(hash_input).alias(name)).sortWithinPartitions(
        name
    )
    return sorted_df.withColumn(name, row_number)


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Return a conservative (high) estimate of each row's size in a hash table, in bytes."""
    non_numeric_columns = (
        field.name
        for field in table.schema
        if not isinstance(field.dataType, NumericType)
    )
    concatenated = concat_ws(
        "", *(col(name).cast("string") for name in non_numeric_columns)
    )
    return octet_length(concatenated) + _ROW_BYTES + _FIELD_BYTES * len(table.columns)
