"""Scalable operations on globally ordered rows: prefix sums and block-wise processing."""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    octet_length,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from gammatlas.functions.numeric import ColumnOrName, as_column, integer_divide
from gammatlas.llm.batches import (
    SLICE_BYTES,
    Columns,
    release_unused_memory,
    cache_per_worker,
    to_record_batch,
)
from gammatlas.llm.documents import sanitize_text
from gammatlas.operators.lookup import with_partition_row_number
from gammatlas.session import get_shuffle_partitions
from gammatlas.sources.workspace import materialize, materialize_with_metrics, release

BLOCK_BYTES = 8 << 20

# The first key of each block is broadcast. The block size grows to keep the broadcast under 32 MB.
_MAX_BLOCKS = 1 << 22
_ROW_OVERHEAD_BYTES = 64
_TASKS_PER_PARTITION = 4
_MAX_KEY = 2**63 - 1


def with_exclusive_prefix_sums(
    df: DataFrame, order: Sequence[ColumnOrName], **value_cols: ColumnOrName
) -> DataFrame:
    """Add a column for each entry of `value_cols` with its sum over all preceding rows in `order`.

    `order` must uniquely identify each row. Rows are range-partitioned and summed within each
    partition, so only one total per partition goes through the global window. `df` is scanned
    twice, so it should be narrow and materialized.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned = df.repartitionByRange(*order).withColumn(
        "range_no", spark_partition_id()
    )
    partitioned = materialize(
        partitioned.withColumns({k: as_column(v) for k, v in value_cols.items()})
    )

    def sum_preceding(name: str, window):
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(name).over(preceding_rows), lit(0))

    range_totals = partitioned.groupBy("range_no").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = struct(
        *(
            sum_preceding(name, Window.orderBy("range_no")).alias(name)
            for name in value_cols
        )
    )
    range_offsets = broadcast(range_totals.select("range_no", offsets.alias("carried")))
    range_window = Window.partitionBy("range_no").orderBy(*order)
    return (
        partitioned.repartitionById(n_partitions, "range_no")
        .withColumns({name: sum_preceding(name, range_window) for name in value_cols})
        .join(range_offsets, "range_no")
        .withColumns({name: col(name) + col("carried")[name] for name in value_cols})
        .drop("range_no", "carried")
    )


def map_ordered_blocks(
    docs: DataFrame,
    order: ColumnOrName,
    func: Callable[[int, pa.RecordBatch], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `func(block_id, block)` to each block of consecutive documents and return its rows.

    A block has the columns `key`, `doc_id` and `text`, is sorted by the integer `order` with nulls
    last, and holds about `block_bytes` of text. Block boundaries depend only on the data, not on
    its partitioning. Ties are broken by ID and text; rows of a skewed key that fills several blocks
    are distributed round-robin across them. Block IDs are increasing but may have gaps.
    """
    sort_key = coalesce(as_column(order).cast("long"), lit(_MAX_KEY))
    keyed_docs = docs.select(
        sort_key.alias("key"), col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    boundaries = _compute_block_boundaries(keyed_docs, block_bytes)
    get_boundaries = cache_per_worker(docs.sparkSession, np.asarray, boundaries)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    @arrow_udf("int")
    def assign_block(keys: pa.Array, salts: pa.Array) -> pa.Array:
        first, last = (
            get_boundaries().searchsorted(keys.to_numpy(), side)
            for side in ("left", "right")
        )
        return pa.array(
            last - salts.to_numpy() % np.maximum(last - first, 1), pa.int32()
        )

    def process_block(group_key, block):
        result = to_record_batch(
            func(group_key[0].as_py(), _sort_block(block)), arrow_schema
        )
        release_unused_memory()
        return _split_into_batches(result)

    has_skewed_key = len(np.unique(boundaries)) < len(boundaries)
    salted = (
        with_partition_row_number(keyed_docs, "n")
        if has_skewed_key
        else keyed_docs.withColumn("n", lit(0))
    )
    n_tasks = min(
        _TASKS_PER_PARTITION * get_shuffle_partitions(docs.sparkSession),
        len(boundaries) + 1,
    )
    blocks = salted.select(*keyed_docs.columns, assign_block("key", "n").alias("block"))
    return (
        blocks.repartitionById(n_tasks, "block")
        .groupBy("block")
        .applyInArrow(process_block, schema)
    )


def _sort_block(block: pa.Table) -> pa.RecordBatch:
    sorted_block = block.sort_by(
        [(name, "ascending") for name in ("key", "doc_id", "text")]
    )
    return sorted_block.combine_chunks().to_batches()[0]


def _split_into_batches(batch: pa.RecordBatch) -> pa.Table:
    """Split `batch` into smaller batches, because the JVM copies each one to off-heap memory."""
    batch_size = max(batch.num_rows * SLICE_BYTES // max(batch.nbytes, 1), 1)
    slices = (
        batch.slice(offset, batch_size)
        for offset in range(0, batch.num_rows, batch_size)
    )
    return pa.Table.from_batches(slices, batch.schema)


def _compute_block_boundaries(keyed_docs: DataFrame, block_bytes: int) -> np.ndarray:
    """Return the sorted start keys of all blocks except the first."""
    key_stats = keyed_docs.groupBy("key").agg(
        F.sum(octet_length("text").cast("long") + _ROW_OVERHEAD_BYTES).alias("n_bytes"),
        count("*").alias("n_rows"),
    )
    key_stats, total_bytes = materialize_with_metrics(key_stats, F.sum("n_bytes"))
    block_size = max(block_bytes, math.ceil((total_bytes or 0) / _MAX_BLOCKS))
    n_blocks = greatest(least(integer_divide("n_bytes", block_size), "n_rows"), lit(1))
    block_starts = (
        with_exclusive_prefix_sums(key_stats, ["key"], start="n_bytes")
        .where(
            integer_divide(col("start") + col("n_bytes"), block_size)
            > integer_divide("start", block_size)
        )
        .select("key", n_blocks.alias("n_blocks"))
        .toArrow()
    )
    release(key_stats)
    return np.sort(
        np.repeat(block_starts["key"].to_numpy(), block_starts["n_blocks"].to_numpy())
    )
