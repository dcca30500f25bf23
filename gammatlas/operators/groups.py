"""Apply NumPy kernels to groups of bounded size, and salt groups whose size is unbounded.

A kernel receives a group as a dict of arrays, with list columns as matrices, and returns the same
format. NaN values in its output become null.
"""

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from gammatlas.operators.lookup import LookupTable
from gammatlas.session import get_shuffle_partitions

Arrays = dict[str, np.ndarray]

# Per-partition summaries are merged down to at most this many before being collected to the driver.
_SUMMARY_FETCH_SIZE = 64

# Offsetting each row of groups by this fraction of the partitions best spreads out adjacent groups.
_GOLDEN_RATIO_FRACTION = 0.382


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` into the session's shuffle partition count, ahead of CPU-heavy work.

    Adaptive query execution sizes partitions by bytes and would coalesce such work into too few tasks.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[dict, Arrays], Arrays],
    schema: str,
) -> DataFrame:
    """Apply `kernel(key, group)` to each group, returning the `keys` and the `schema` columns.

    The caller must ensure that group sizes are bounded, for example by the number of nodes in a block.
    """
    key_schema = df.select(*keys).schema.toNullable()
    output_schema = StructType.fromDDL(schema)
    arrow_key_schema = to_arrow_schema(key_schema)
    arrow_output_schema = to_arrow_schema(output_schema)
    value_cols = [name for name in df.columns if name not in keys]

    def apply_kernel(key, group):
        key_dict = {name: value.as_py() for name, value in zip(keys, key)}
        output = to_table(
            kernel(key_dict, to_arrays(group.select(value_cols))), arrow_output_schema
        )
        for position, (field, value) in enumerate(zip(arrow_key_schema, key)):
            output = output.add_column(
                position, field, pa.repeat(value, output.num_rows)
            )
        return output

    result_schema = StructType(key_schema.fields + output_schema.fields)
    return _group_balanced(df, keys).applyInArrow(apply_kernel, result_schema)


def apply_cogrouped(
    targets: DataFrame,
    samples: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[Arrays, Arrays], Arrays],
    schema: str,
) -> DataFrame:
    """Cogroup by `keys` and append the `schema` columns from `kernel(targets, samples)` to the targets.

    Both sides of a group must be bounded in size; see `salt_skewed_groups`. A group may have no samples.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_output_schema = to_arrow_schema(output_schema)

    def apply_kernel(group):
        target_table, sample_table = (
            pa.Table.from_struct_array(group[side].combine_chunks().drop_null())
            for side in ("target", "sample")
        )
        arrays = (
            kernel(to_arrays(target_table), to_arrays(sample_table))
            if target_table.num_rows
            else {}
        )
        output = to_table(arrays, arrow_output_schema)
        return pa.table(
            target_table.columns + output.columns,
            target_table.column_names + output.column_names,
        )

    combined = targets.select(*keys, struct("*").alias("target")).unionByName(
        samples.select(*keys, struct("*").alias("sample")), allowMissingColumns=True
    )
    result_schema = StructType(
        targets.schema.toNullable().fields + output_schema.fields
    )
    return _group_balanced(combined, keys).applyInArrow(apply_kernel, result_schema)


def map_batches(
    df: DataFrame, kernel: Callable[[Arrays], Arrays], schema: str, ragged: bool = False
) -> DataFrame:
    """Apply `kernel` to each record batch without a shuffle, returning the `schema` columns."""
    arrow_output_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(batches):
        for batch in batches:
            yield from to_table(
                kernel(to_arrays(batch, ragged)), arrow_output_schema
            ).to_batches()

    return df.mapInArrow(apply_kernel, schema)


def salt_skewed_groups(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    rows_per_salt: int,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the distinct rows of each `skewed` group into buckets of about `rows_per_salt` rows.

    Both sides get the salt in column `salt_col`. Rows of `other` are replicated for every salt value
    of their group, or dropped if the group has no rows in `skewed`.
    Keys must not be null.
    """
    n_salts = ceil(count("*") / rows_per_salt).alias("n_slices")
    salt_counts = LookupTable(skewed.groupBy(*keys).agg(n_salts), keys)
    salted = salt_counts.join(skewed).withColumn(
        salt_col, pmod(xxhash64(*skewed.columns), "n_slices")
    )
    all_salts = explode(sequence(lit(0), col("n_slices") - 1))
    replicated = salt_counts.join(other).withColumn(salt_col, all_salts)
    return salted.drop("n_slices"), replicated.drop("n_slices")


def reduce_batches(
    df: DataFrame,
    kernel: Callable[[Arrays], np.ndarray],
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray],
    zero_value: np.ndarray,
    ragged: bool = False,
) -> np.ndarray:
    """Reduce all rows to one small array shaped like `zero_value` by merging per-batch summaries."""

    def reduce_partitions(df: DataFrame, get_summaries: Callable) -> DataFrame:
        def fold(batches):
            partials = (
                partial
                for batch in batches
                for partial in get_summaries(to_arrays(batch, ragged))
            )
            summary = reduce(merge, partials, zero_value)
            if summary is not zero_value:
                yield pa.record_batch({"summary": [summary.ravel()]})

        return df.mapInArrow(fold, "summary array<double>")

    def unpack_summaries(batch: Arrays) -> np.ndarray:
        return batch["summary"].reshape(-1, *zero_value.shape)

    partition_summaries = reduce_partitions(df, lambda batch: [kernel(batch)])
    shuffled = partition_summaries.repartition(
        spark_partition_id() % _SUMMARY_FETCH_SIZE
    )
    return reduce(
        merge,
        unpack_summaries(
            to_arrays(reduce_partitions(shuffled, unpack_summaries).toArrow())
        ),
        zero_value,
    )


def split(arrays: Arrays, indices: Sequence[int]) -> list[Arrays]:
    """Split the arrays row-wise into chunks, starting a new chunk at each of `indices`."""
    column_chunks = (np.split(values, indices) for values in arrays.values())
    return [dict(zip(arrays, chunk)) for chunk in zip(*column_chunks)]


def concatenate(chunks: Sequence[Arrays]) -> Arrays:
    """Concatenate chunks row-wise; the inverse of `split`."""
    return {
        name: np.concatenate([chunk[name] for chunk in chunks]) for name in chunks[0]
    }


def to_arrays(table: pa.Table | pa.RecordBatch, ragged: bool = False) -> Arrays:
    """Convert Arrow columns to NumPy arrays.

    List columns become matrices with one row per list, or are flattened to 1-D if `ragged` is set.
    """
    arrays = {}
    for name, column in zip(table.column_names, table.columns):
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if pa.types.is_list(column.type):
            flat_values = column.flatten().to_numpy(zero_copy_only=False)
            shape = len(column), len(flat_values) // max(len(column), 1)
            arrays[name] = flat_values if ragged else flat_values.reshape(shape)
        else:
            arrays[name] = column.to_numpy(zero_copy_only=False)
    return arrays


def to_table(arrays: Arrays, schema: pa.Schema) -> pa.Table:
    """Convert NumPy arrays to an Arrow table. An empty dict produces an empty table."""
    if not arrays:
        return schema.empty_table()
    return pa.table(
        [_to_arrow_array(arrays[field.name], field.type) for field in schema],
        schema=schema,
    )


def _group_balanced(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group rows so that groups with consecutive keys, such as blocks, go to different partitions.

    Hash partitioning a few dozen expensive groups causes skew, with some tasks several times overloaded.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    stride = max(1, round(_GOLDEN_RATIO_FRACTION * n_partitions))
    partition_id = lit(0).cast("long")
    for key in keys:
        int_key = (
            col(key)
            if isinstance(df.schema[key].dataType, IntegralType)
            else F.hash(key)
        )
        partition_id = pmod(
            partition_id * stride + coalesce(int_key % n_partitions, lit(0)),
            lit(n_partitions),
        )
    partitioned = df.withColumn("task", partition_id.cast("int")).repartitionById(
        n_partitions, "task"
    )
    return partitioned.groupBy(*keys, "task")


def _to_arrow_array(values: np.ndarray, data_type: pa.DataType) -> pa.Array:
    if not pa.types.is_list(data_type):
        return pa.array(values, data_type, from_pandas=True)
    n_rows, list_size = values.shape
    offsets = pa.array(np.arange(n_rows + 1) * list_size, pa.int32())
    return pa.ListArray.from_arrays(
        offsets, pa.array(values.ravel(), data_type.value_type), type=data_type
    )
