"""Test that sequence packing preserves all tokens in order and chooses minimum-cost cuts."""

import zlib
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gammatlas.llm.packing import (
    find_optimal_cuts,
    renumber_sequences,
    with_storage_position,
    pack,
)
from gammatlas.llm.queries import packed_sequences
from tests.llm.support import (
    EDGE_CASE_DOCS,
    WORD_BPE,
    Doc,
    frame,
    sort_by_id,
    encode_with_reference_tokenizer,
    generate_text,
    read_docs,
)

DUPLICATE_DOCS = [Doc(11, generate_text(9, 1))] * 200


def validate_and_sort_pieces(pieces_df, window: int) -> list:
    """Return the sorted pieces, asserting that they form consecutive sequences without gaps."""
    rows = pieces_df.orderBy("sequence_id", "offset").collect()
    for expected_id, (sequence_id, group) in enumerate(
        groupby(rows, lambda row: row.sequence_id)
    ):
        offsets, lengths = zip(*((row.offset, row.length) for row in group))
        assert (
            sequence_id == expected_id and min(lengths) > 0 and sum(lengths) <= window
        )
        assert list(offsets) == list(np.cumsum(lengths) - lengths)
    return rows


@settings(database=None, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), min_size=1, max_size=30)
)
def test_optimal_cut_cost_matches_naive_dynamic_programming(steps):
    gaps, penalties = np.array([(0, 0), *steps]).T
    positions, min_costs = gaps.cumsum(), [0]
    for position, penalty in zip(positions[1:], penalties[1:]):
        paddings = 10 - (position - positions)
        min_costs.append(
            penalty
            + min(cost + pad for cost, pad in zip(min_costs, paddings) if pad >= 0)
        )
    cuts = find_optimal_cuts(positions, penalties, 10)
    assert (cuts[0], cuts[-1]) == (0, positions[-1]) and np.diff(cuts).max() <= 10
    assert (
        np.sum(10 - np.diff(cuts)) + penalties[np.searchsorted(positions, cuts)].sum()
        == min_costs[-1]
    )


def test_cuts_prefer_document_then_sentence_boundaries(spark):
    docs = [
        Doc(1, "a b c. d e f g. h i j\nk l m n o p"),
        Doc(2, "a b. c d"),
        Doc(3, "a b. c d e"),
    ]
    pieces_df = pack(frame(spark, docs), WORD_BPE, end_id=1, window=8)
    lengths = [
        (row.doc_id, row.length) for row in validate_and_sort_pieces(pieces_df, 8)
    ]
    assert lengths == [(1, 4), (1, 8), (1, 7), (2, 6), (3, 7)]


@pytest.mark.parametrize(
    "docs", [EDGE_CASE_DOCS + DUPLICATE_DOCS, []], ids=["odd", "empty"]
)
def test_preserves_all_tokens_regardless_of_partitioning(spark, docs):
    def pack_and_collect(docs_df) -> list:
        return validate_and_sort_pieces(
            renumber_sequences(pack(docs_df, WORD_BPE, 1, 100, block_bytes=2000)), 100
        )

    pieces = pack_and_collect(frame(spark, docs))
    expected = [
        token
        for ids in encode_with_reference_tokenizer(sort_by_id(docs), WORD_BPE)
        for token in [*ids, 1]
    ]
    assert (
        np.frombuffer(b"".join(row.ids for row in pieces), "<u4").tolist() == expected
    )
    repacked = [
        row
        for row in pack_and_collect(frame(spark, docs[::-1]))
        if (row.doc_id or 11) < 11
    ]
    assert repacked == pieces[: len(repacked)]


def test_packs_sorted_table_in_storage_order(spark, tmp_path):
    df = frame(spark, [Doc(doc_id, "a") for doc_id in range(50)])
    df.repartitionByRange(4, -df.doc_id).sortWithinPartitions(-df.doc_id).write.parquet(
        str(tmp_path / "sorted")
    )
    for input_df, step in ((spark.read.parquet(str(tmp_path / "sorted")), -1), (df, 1)):
        pieces_df = pack(with_storage_position(input_df), WORD_BPE, 1, order="position")
        assert [
            row.doc_id for row in validate_and_sort_pieces(pieces_df, 2048)
        ] == list(range(50))[::step]


def test_corpus_report_covers_all_tokens_with_low_padding(spark, corpus):
    docs = read_docs(corpus)
    encoded = zip(docs, encode_with_reference_tokenizer(docs, WORD_BPE))
    ids = {doc.doc_id: np.array([*tokens, 1], "<u4") for doc, tokens in encoded}
    pieces = validate_and_sort_pieces(packed_sequences(spark, corpus), 2048)
    n_packed = dict.fromkeys(ids, 0)
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            n_packed[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
        n_packed[piece.doc_id] += piece.length
    assert n_packed == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    assert sum(n_packed.values()) > 0.97 * 2048 * (pieces[-1].sequence_id + 1)
