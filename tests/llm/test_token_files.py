"""Test that token files round-trip losslessly with both sequential and random access."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gammatlas.llm import addressable_codes as codes
from gammatlas.llm.queries import token_file_digests
from gammatlas.llm.token_files import ShardReader, read_token_files, write_token_files
from tests.llm.support import (
    EDGE_CASE_DOCS,
    WORD_BPE,
    Doc,
    frame,
    sort_by_id,
    encode_with_reference_tokenizer,
    read_docs,
)
from tests.support import assert_same_rows


def expected_rows(docs) -> list[tuple]:
    docs = sort_by_id(docs)
    ids = [
        np.array([*tokens, 2], "<u4")
        for tokens in encode_with_reference_tokenizer(docs, WORD_BPE)
    ]
    starts = np.cumsum([0, *map(len, ids)])
    return [
        (doc.doc_id, start, len(tokens), tokens.tobytes())
        for doc, start, tokens in zip(docs, starts, ids)
    ]


@settings(database=None, deadline=None)
@given(
    st.sampled_from([0, 1, 7, 64, 511, 512, 513, 3000]),
    st.integers(0, 32),
    st.integers(0, 99),
)
def test_codes_support_random_access_and_range_decoding(size, n_bits, seed):
    rng = np.random.default_rng(seed)
    values = rng.integers(2 ** rng.integers(n_bits + 1, size=size)).astype(np.uint32)
    levels = codes.encode(values)
    indices = rng.permutation(size)
    np.testing.assert_array_equal(codes.decode_at(levels, indices), values[indices])
    start = size // 3
    np.testing.assert_array_equal(
        codes.decode_range(levels, start, size - start), values[start:]
    )


def test_small_values_use_narrow_chunk_width():
    assert codes.optimal_chunk_widths(np.array([3] * 1000 + [1023], np.uint32)) == [
        2,
        8,
    ]


@pytest.mark.parametrize("docs", [EDGE_CASE_DOCS, []], ids=["odd", "empty"])
def test_round_trips_edge_cases_and_rejects_overwrite(spark, tmp_path, docs):
    output_dir = str(tmp_path / "token files")
    write_token_files(
        frame(spark, docs[::-1]), output_dir, WORD_BPE, end_id=2, shard_bytes=2000
    )
    assert_same_rows(read_token_files(spark, output_dir).collect(), expected_rows(docs))
    with pytest.raises(FileExistsError):
        write_token_files(frame(spark, docs), output_dir, WORD_BPE, end_id=2)


def test_skewed_doc_id_is_split_across_shards(spark, tmp_path):
    docs = [Doc(1, "first"), *[Doc(2, "the same")] * 500, Doc(3, "last")]
    write_token_files(
        frame(spark, docs), str(tmp_path / "out"), WORD_BPE, 2, shard_bytes=3600
    )
    assert_same_rows(
        read_token_files(spark, str(tmp_path / "out")).collect(), expected_rows(docs)
    )
    assert (
        max(
            len(ShardReader(path.read_bytes()).doc_ids)
            for path in tmp_path.glob("out/*.dac")
        )
        < 60
    )


def test_corpus_report_digests_and_shard_random_access(spark, corpus, tmp_path):
    expected = expected_rows(read_docs(corpus))
    actual = token_file_digests(spark, corpus, output=str(tmp_path / "out")).collect()
    assert_same_rows(actual, [(*row[:3], zlib.crc32(row[3])) for row in expected])

    (shard_path,) = tmp_path.glob("out/*.dac")
    shard = ShardReader(np.memmap(shard_path, mode="r"))
    ids = np.frombuffer(b"".join(row[3] for row in expected), "<u4")
    indices = np.random.default_rng(0).integers(len(ids), size=1000)
    np.testing.assert_array_equal(shard.tokens_at(indices), ids[indices])
    assert shard_path.stat().st_size < 1.5 * len(ids)
    with pytest.raises(IndexError):
        shard.tokens_at([len(ids)])
