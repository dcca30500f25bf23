"""Read and write compact token id files that support random access during training.

A dataset directory contains `shard-<number>.dac` files and a Parquet `index`, which is written
last. A shard starts with `MAGIC`, the header length as an 8-byte little-endian integer, and a JSON
header. The header lists the chunk widths and the dtype and length of each 8-byte-aligned array that
follows: document ids, their null mask, document offsets, token ids by descending frequency, and
three arrays per level. The levels store each token's frequency rank as directly addressable codes.
"""

import json
import uuid
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from gammatlas.llm import addressable_codes as codes
from gammatlas.llm.batches import to_binary_array, cache_per_worker
from gammatlas.llm.ordering import (
    BLOCK_BYTES,
    map_ordered_blocks,
    with_exclusive_prefix_sums,
)
from gammatlas.llm.tokenizing import Encoder, read_tokenizer
from gammatlas.operators.lookup import LookupTable
from gammatlas.sources import files
from gammatlas.sources.workspace import materialize

MAGIC = b"TOKDAC01"

_TOKENS_PER_BATCH = 1 << 18


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = BLOCK_BYTES,
) -> None:
    """Tokenize `docs` into a new `output_dir`, writing one shard per `shard_bytes` of text.

    Each document's token ids are followed by `end_id`. Documents are ordered by `doc_id`, nulls
    last, with ties broken by text. Duplicate rows are kept, and null or empty text is written as
    just `end_id`. Empty input produces an index and no shards. Other columns are ignored. Shard
    writes are atomic and idempotent: a retried task writes the same bytes to the same file name.
    Executors access the directory through PyArrow file systems.
    """
    spark = docs.sparkSession
    if files.exists(spark, output_dir):
        raise FileExistsError(output_dir)
    uri = files.qualify_path(spark, output_dir)
    get_encoder = cache_per_worker(spark, Encoder, read_tokenizer(tokenizer_path))

    def write_shard(shard_index: int, block: pa.RecordBatch) -> dict:
        token_ids, offsets, _ = get_encoder().encode(block["text"], end_id)
        file_name = f"shard-{shard_index:08d}.dac"
        _publish(uri, file_name, serialize_shard(block["doc_id"], token_ids, offsets))
        return {
            "file": [file_name],
            "n_documents": [block.num_rows],
            "n_tokens": [len(token_ids)],
        }

    schema = "file string, n_documents bigint, n_tokens bigint"
    shards_df = materialize(
        map_ordered_blocks(docs, "doc_id", write_shard, schema, shard_bytes)
    )
    with_exclusive_prefix_sums(shards_df, ["file"], start="n_tokens").write.parquet(
        files.join(output_dir, "index")
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document: `doc_id`, global token offset `start`, `n_tokens` and `ids`.

    `ids` holds the token ids packed as little-endian unsigned 32-bit integers.
    """

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_offset, content in zip(
                batch["start"].to_pylist(), batch["content"]
            ):
                yield from ShardReader(content.as_buffer()).documents(shard_offset)

    index_df = spark.read.parquet(files.join(input_dir, "index")).select(
        "file", "start"
    )
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "shard-*.dac")
        .load(input_dir)
    )
    shards_df = files_df.select(
        substring_index("path", "/", -1).alias("file"), "content"
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return (
        LookupTable(index_df, ["file"])
        .join(shards_df)
        .mapInArrow(decode_shards, schema)
    )


def serialize_shard(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
) -> bytes:
    """Serialize documents to the shard format, given flat `token_ids` and document `offsets`."""
    counts = np.bincount(token_ids)
    ids_by_frequency = np.argsort(-counts, kind="stable")
    levels = codes.encode(
        np.argsort(ids_by_frequency).astype(np.uint32).take(token_ids)
    )
    arrays = [
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        np.asarray(doc_ids.is_null()),
        offsets.astype("<i8"),
        ids_by_frequency[: np.count_nonzero(counts)].astype("<u4"),
        *(array for level in levels for array in level[1:]),
    ]
    layout = [(array.dtype.str, len(array)) for array in arrays]
    header = json.dumps(
        {"widths": [level.width for level in levels], "arrays": layout}
    ).encode()
    parts = [
        MAGIC,
        len(header).to_bytes(8, "little"),
        header,
        *(a.tobytes() for a in arrays),
    ]
    return b"".join(part.ljust(_align_to_8_bytes(len(part)), b"\0") for part in parts)


class ShardReader:
    """A view over a shard's bytes, which may be memory-mapped. Tokens are decoded lazily."""

    def __init__(self, content):
        content = np.frombuffer(content, np.uint8)
        if content[:8].tobytes() != MAGIC:
            raise ValueError("not a shard of token ids")
        end = 16 + int.from_bytes(content[8:16], "little")
        header = json.loads(content[16:end].tobytes())
        arrays = []
        for dtype, length in header["arrays"]:
            arrays.append(np.frombuffer(content, dtype, length, _align_to_8_bytes(end)))
            end = _align_to_8_bytes(end) + arrays[-1].nbytes
        doc_ids, is_null, self.offsets, self._vocabulary, *level_arrays = arrays
        self.doc_ids = pa.array(doc_ids, mask=is_null)
        widths = enumerate(header["widths"])
        self._levels = [
            codes.Level(width, *level_arrays[3 * k : 3 * k + 3]) for k, width in widths
        ]

    def __len__(self) -> int:
        return int(self.offsets[-1])

    def tokens_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at `positions` in this shard, in constant time per lookup."""
        positions = np.asarray(positions, np.int64)
        if np.any((positions < 0) | (positions >= len(self))):
            raise IndexError(f"the shard holds {len(self)} tokens")
        return self._vocabulary[codes.decode_at(self._levels, positions)]

    def tokens_between(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids from `start` to `stop`, using Python slice semantics."""
        positions = range(len(self))[start:stop]
        return self._vocabulary.take(
            codes.decode_range(self._levels, positions.start, len(positions))
        )

    def documents(self, shard_offset: int) -> Iterator[pa.RecordBatch]:
        """Yield batches of `read_token_files` rows, given the shard's global token offset."""
        batch_starts = np.flatnonzero(
            np.diff(self.offsets[:-1] // _TOKENS_PER_BATCH, prepend=-1)
        )
        for start, stop in pairwise([*batch_starts, len(self.doc_ids)]):
            offsets = self.offsets[start : stop + 1]
            token_ids = to_binary_array(
                self.tokens_between(offsets[0], offsets[-1]), offsets - offsets[0]
            )
            yield pa.record_batch(
                {
                    "doc_id": self.doc_ids[start:stop],
                    "start": shard_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": token_ids.cast(pa.binary()),
                }
            )


def _align_to_8_bytes(n_bytes: int) -> int:
    return n_bytes + -n_bytes % 8


def _publish(dir_uri: str, file_name: str, content: bytes) -> None:
    filesystem, dir_path = fs.FileSystem.from_uri(dir_uri)
    filesystem.create_dir(dir_path)
    temp_path = files.join(dir_path, f".{file_name}.{uuid.uuid4().hex}.draft")
    with filesystem.open_output_stream(temp_path) as stream:
        stream.write(content)
    filesystem.move(temp_path, files.join(dir_path, file_name))
