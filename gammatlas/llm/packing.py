"""Pack documents into fixed-length training sequences, preserving document order."""

from collections import deque
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, shiftleft, shiftright

from gammatlas.llm.batches import to_binary_array, cache_per_worker, concat_ranges
from gammatlas.llm.ordering import (
    BLOCK_BYTES,
    map_ordered_blocks,
    with_exclusive_prefix_sums,
)
from gammatlas.llm.tokenizing import EncodedTexts, Encoder, read_tokenizer
from gammatlas.operators.lookup import LookupTable
from gammatlas.sources.workspace import materialize

_PIECES_SCHEMA = (
    "doc_id bigint, position bigint, start bigint, length bigint, ids binary,"
    " doc_tokens bigint, sequence_id bigint, offset bigint"
)
_BLOCK_SHIFT = 32
_FILE_SHIFT = 36


@dataclass(frozen=True)
class CutPenalties:
    """Penalties for splitting a document, in padding tokens. Cuts between documents have no penalty.

    A sentence may be longer than a sequence, so cuts are also allowed every `stride` tokens within it.
    """

    between_sentences: int = 24
    inside_sentence: int = 160
    stride: int = 32


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2048,
    order: str = "doc_id",
    penalties: CutPenalties = CutPenalties(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Pack documents into sequences of at most `window` tokens, returning one row per document piece.

    Each document is encoded as its token IDs followed by `end_id`, so a null or empty text yields
    one token. Documents are sorted by the integer column `order`, which is returned as `position`;
    nulls sort last, and ties are broken by ID and text. Duplicate rows are packed separately. Each
    block of `block_bytes` of text starts a new sequence and is split to minimize padding plus
    penalties.

    A piece contains `length` of its document's `doc_tokens` tokens, beginning at `start` and stored
    in `ids` as little-endian uint32 values. `offset` is its position within the sequence.
    `sequence_id` increases in training order but has gaps between blocks; see `renumber_sequences`.
    Other columns of `docs` are ignored.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, Encoder, read_tokenizer(tokenizer_path)
    )

    def pack_block(block_id: int, block: pa.RecordBatch) -> dict:
        encoded = get_encoder().encode(block["text"], end_id, find_sentences=True)
        cuts = find_optimal_cuts(
            *_find_candidate_cuts(encoded, window, penalties), window
        )
        piece_bounds = np.union1d(cuts, encoded.offsets)
        doc_indices = np.searchsorted(encoded.offsets, piece_bounds[:-1], "right") - 1
        sequence_indices = np.searchsorted(cuts, piece_bounds[:-1], "right") - 1
        return {
            "doc_id": block["doc_id"].take(doc_indices),
            "position": block["key"].take(doc_indices),
            "start": piece_bounds[:-1] - encoded.offsets[doc_indices],
            "length": np.diff(piece_bounds),
            "ids": to_binary_array(encoded.ids.astype("<u4", copy=False), piece_bounds),
            "doc_tokens": np.diff(encoded.offsets)[doc_indices],
            "sequence_id": (block_id << _BLOCK_SHIFT) + sequence_indices,
            "offset": piece_bounds[:-1] - cuts[sequence_indices],
        }

    return map_ordered_blocks(docs, order, pack_block, _PIECES_SCHEMA, block_bytes)


def renumber_sequences(pieces: DataFrame) -> DataFrame:
    """Renumber `sequence_id` consecutively from 0 in the output of `pack` or a projection of it."""
    materialized = materialize(pieces)
    index_in_block = col("sequence_id") % (1 << _BLOCK_SHIFT)
    block_pieces = materialized.withColumn(
        "block", shiftright("sequence_id", _BLOCK_SHIFT)
    )
    block_sizes = block_pieces.groupBy("block").agg(
        (F.max(index_in_block) + 1).alias("n_sequences")
    )
    block_offsets = LookupTable(
        with_exclusive_prefix_sums(block_sizes, ["block"], first="n_sequences"),
        ["block"],
    )
    renumbered = block_offsets.join(block_pieces).withColumn(
        "sequence_id", col("first") + index_in_block
    )
    return renumbered.select(*materialized.columns)


def with_storage_position(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and a `position` that preserves the order of a sorted Parquet table.

    Positions increase by file name, then by row index. If `docs` is not read directly from such
    files, it has no storage order and `position` falls back to `doc_id`.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
        df = docs.select("doc_id", "text", metadata["file_path"], metadata["row_index"])
    except AnalysisException:
        return docs.select("doc_id", "text", col("doc_id").alias("position"))
    df = df.toDF("doc_id", "text", "file", "row")
    # Part numbers can exceed their five-digit padding, so sort by name length first.
    file_order = [length("file"), col("file")]
    file_numbers = with_exclusive_prefix_sums(
        df.select("file").distinct(), file_order, file_no=lit(1)
    )
    position = shiftleft("file_no", _FILE_SHIFT) + col("row")
    return (
        LookupTable(file_numbers, ["file"])
        .join(df)
        .select("doc_id", "text", position.alias("position"))
    )


def find_optimal_cuts(
    positions: np.ndarray, penalties: np.ndarray, window: int
) -> np.ndarray:
    """Return the cut `positions` that minimize padding plus penalties, including both endpoints.

    A sequence from cut i to cut j needs `window - (positions[j] - positions[i])` padding tokens, so
    the best predecessor i is the one within `window` with the lowest cost plus position. A monotonic
    queue tracks this sliding-window minimum, so the search runs in linear time. Consecutive
    positions must be at most `window` apart.
    """
    queue = deque([(int(positions[0]), int(positions[0]), 0)])
    predecessors = [0]
    for index, (position, penalty) in enumerate(
        zip(positions[1:].tolist(), penalties[1:].tolist()), 1
    ):
        while queue[0][1] < position - window:
            queue.popleft()
        window_min, _, best_index = queue[0]
        predecessors.append(best_index)
        cost_plus_position = window_min + window + penalty
        while queue[-1][0] >= cost_plus_position:
            queue.pop()
        queue.append((cost_plus_position, position, index))
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return positions[cut_indices[::-1]]


def _find_candidate_cuts(
    encoded: EncodedTexts, window: int, penalties: CutPenalties
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted token positions where a sequence may end, and the penalty for each."""
    boundaries = np.union1d(encoded.offsets, encoded.sentence_ends)
    stride = min(penalties.stride, window)
    n_inner_cuts = (np.diff(boundaries) - 1) // stride
    inner_cuts = np.repeat(boundaries[:-1], n_inner_cuts) + stride * concat_ranges(
        np.ones_like(n_inner_cuts), n_inner_cuts
    )
    positions = np.sort(np.concatenate([boundaries, inner_cuts]))
    costs = np.full(len(positions), penalties.between_sentences)
    costs[np.searchsorted(positions, inner_cuts)] = penalties.inside_sentence
    costs[np.searchsorted(positions, encoded.offsets)] = 0
    return positions, costs
