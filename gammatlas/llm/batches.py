"""Utilities for running NumPy and Arrow kernels on text in batches of a few megabytes.

Ragged arrays are stored as flat values plus `offsets`: row i is `values[offsets[i]:offsets[i + 1]]`.
"""

import ctypes
import platform
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from gammatlas.functions.numeric import ColumnOrName
from gammatlas.llm.documents import sanitize_text

SLICE_BYTES = 2 << 20

_ROW_OVERHEAD_BYTES = 64
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 7 << 20

Built = TypeVar("Built")
Columns = Mapping[str, np.ndarray | pa.Array]


class SplitTexts(NamedTuple):
    """Dictionary-encoded text splits: the `distinct` parts and each text's ragged `indices` into them."""

    distinct: pa.Array
    indices: np.ndarray
    offsets: np.ndarray


def map_texts(
    text: ColumnOrName,
    kernel: Callable[[pa.Array], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `kernel` to null-free arrays of texts and return a struct column with the given `schema`."""
    return_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(return_type)

    def apply_kernel(texts: pa.Array) -> pa.Array:
        results = [
            to_record_batch(kernel(texts[chunk]), arrow_type)
            for chunk in slice_by_bytes(texts, slice_bytes)
        ]
        release_unused_memory()
        return pa.concat_arrays(
            [pa.array([], arrow_type), *(batch.to_struct_array() for batch in results)]
        )

    _limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply_kernel, return_type)(sanitize_text(text))


def flat_map_texts(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Flat-map `kernel` over slices of `df`, after sanitizing `text` so that it has no nulls."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], slice_bytes):
                yield to_record_batch(kernel(batch[chunk]), arrow_schema)
        release_unused_memory()

    _limit_arrow_batch_size(df.sparkSession)
    return df.withColumn("text", sanitize_text()).mapInArrow(apply_kernel, schema)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Return a getter that tasks can call for `factory(*args)`, cached once per Python worker.

    `args` is broadcast, so it must be bounded in size and contain only built-in or NumPy values.
    """
    broadcast = spark.sparkContext.broadcast({"data": args})

    def get_or_create() -> Built:
        state = broadcast.value
        if "built" not in state:
            state["built"] = factory(*state["data"])
        return state["built"]

    return get_or_create


def release_unused_memory() -> None:
    """Return freed memory to the OS so that idle workers do not hold it on top of the JVM heap."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def to_record_batch(
    columns: Columns, schema: pa.Schema | pa.StructType
) -> pa.RecordBatch:
    """Build a record batch by selecting and casting `columns` to match `schema`."""
    arrays = [pa.array(columns[field.name]).cast(field.type) for field in schema]
    return pa.record_batch(arrays, pa.schema(list(schema)))


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes, along with their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Reinterpret each row of ragged `values` as one binary value, without copying."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert ragged `values` to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert per-row value counts to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array using a 64-bit accumulator."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[starts[i], starts[i] + counts[i])` into one array."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def slice_by_bytes(texts: pa.Array, slice_bytes: int) -> list[slice]:
    """Return slices of consecutive whole texts that start in the same block of `slice_bytes` bytes."""
    byte_offsets = counts_to_offsets(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES
    )[:-1]
    slice_starts = np.flatnonzero(
        np.diff(byte_offsets // slice_bytes, prepend=-1)
    ).tolist()
    return [slice(start, stop) for start, stop in pairwise([*slice_starts, len(texts)])]


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size unless the user has configured one.

    A task holds several off-heap copies of a batch, which at the default 64 MB uses most of the
    executor memory overhead. The setting is not restored, because results are evaluated lazily.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
