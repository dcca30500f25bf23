"""Count byte-pair encoding (BPE) tokens without materializing token ids."""

import json
import re
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gammatlas.llm.batches import map_texts, cache_per_worker, row_sums
from gammatlas.llm.documents import with_struct_fields
from gammatlas.llm.tokenizing import PieceSplitter, PieceCache, read_tokenizer

_SLICE_BYTES = 8 << 20


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add an `n_tokens` column with each text's token count under a byte-level BPE tokenizer.

    Special tokens are not added, but one that appears literally in the text counts as one token.
    Null or empty text has 0 tokens. Rows are processed independently with no shuffle, so duplicate
    rows and other columns are preserved. An existing `n_tokens` column is overwritten.
    """
    get_counter = cache_per_worker(
        docs.sparkSession, TokenCounter, read_tokenizer(tokenizer_path)
    )

    def count_batch(texts: pa.Array) -> dict:
        return {"n_tokens": get_counter().count(texts)}

    return with_struct_fields(
        docs, map_texts("text", count_batch, "n_tokens bigint", _SLICE_BYTES)
    )


def count_merged_symbols(
    symbols: list[str], ranks: Mapping[tuple[str, str], int]
) -> int:
    """Return the number of symbols left after applying all BPE merges, in O(n log n) time.

    Symbols are kept in a doubly linked list, and a min-heap yields the lowest-ranked pair, leftmost
    first. Heap entries invalidated by an earlier merge are skipped when popped.
    """
    get_rank, length = ranks.get, len(symbols)
    pair_ranks = enumerate(map(get_rank, pairwise(symbols)))
    heap = [(rank, left) for left, rank in pair_ranks if rank is not None]
    heapify(heap)
    # One sentinel serves both ends of the list, since it is at index `length` and at index -1.
    symbols = [*symbols, None]
    prev_index = list(range(-1, length))
    next_index = list(range(1, length + 1))
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        successor = next_index[left] = next_index[right]
        prev_index[successor] = left
        length -= 1
        if (rank := get_rank((symbols[prev_index[left]], merged))) is not None:
            heappush(heap, (rank, prev_index[left]))
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return length


class TokenCounter(PieceSplitter):
    """Counts tokens by applying BPE merges itself; `tokenizers` only normalizes and pre-tokenizes."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        model = json.loads(tokenizer_json)["model"]
        if (
            model["type"] != "BPE"
            or model.get("byte_fallback")
            or model.get("ignore_merges")
        ):
            raise ValueError("tokens can be counted for byte-level BPE tokenizers only")
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._word_end = model.get("end_of_word_suffix") or ""
        longest_first = sorted(self.added_tokens, key=len, reverse=True)
        self._added = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._memo = PieceCache(self._count_pieces, pa.int32())

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        pieces = self.split(texts)
        counts = self._memo.results_of(pieces.distinct).to_numpy()
        return row_sums(counts[pieces.indices], pieces.offsets)

    def _count_pieces(self, pieces: list[str]) -> list[int]:
        normalizer = self.tokenizer.normalizer
        normalize = str if normalizer is None else normalizer.normalize_str
        pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str

        def count_piece(piece: str) -> int:
            fragments = self._added.split(piece)
            total = len(fragments) - 1
            for fragment in fragments:
                for word, _ in pre_tokenize(normalize(fragment)):
                    total += count_merged_symbols(
                        [*word[:-1], word[-1] + self._word_end], self._ranks
                    )
            return total

        return [count_piece(piece) for piece in pieces]
