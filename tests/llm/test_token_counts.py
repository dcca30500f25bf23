"""Test piecewise token counts and IDs against the reference tokenizer's output for whole texts."""

import json
import tracemalloc
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from gammatlas.llm.queries import token_counts
from gammatlas.llm.token_counts import TokenCounter, count_tokens, count_merged_symbols
from gammatlas.llm.tokenizing import Encoder, PieceCache, read_tokenizer
from tests.llm.support import (
    BYTE_BPE,
    EDGE_CASE_DOCS,
    WORD_BPE,
    frame,
    encode_with_reference_tokenizer,
    generate_text,
    read_docs,
)
from tests.support import assert_same_rows

WHITESPACE_CHARS = " \t\n\r\x1c\x85\xa0\u180e\u2003\u3000"
MARKS = "\x01\u0301.,'<"
FRAGMENTS = st.sampled_from(
    [*WHITESPACE_CHARS, *MARKS, *"aZéΣİ1世😀", "  ", "'s", "the", "<|endoftext|>"]
)
TEXTS = st.lists(
    st.lists(FRAGMENTS | st.characters(codec="utf-8"), max_size=14).map("".join)
)


@cache
def tools(path: str) -> tuple[TokenCounter, Encoder]:
    return TokenCounter(read_tokenizer(path)), Encoder(read_tokenizer(path))


@pytest.mark.parametrize("path", [BYTE_BPE, WORD_BPE])
@settings(database=None, deadline=None, max_examples=300)
@given(TEXTS)
def test_ids_and_counts_match_reference_tokenizer(path, texts):
    counter, encoder = tools(path)
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    array = pa.array(texts, pa.string())
    assert list(counter.count(array)) == list(map(len, expected))
    assert list(encoder.encode(array, 7).ids) == [
        token for ids in expected for token in [*ids, 7]
    ]


def test_bpe_merges_lowest_rank_first_then_leftmost():
    assert (
        count_merged_symbols(
            list("abcd"), {("b", "c"): 0, ("a", "b"): 1, ("c", "d"): 2}
        )
        == 3
    )
    assert count_merged_symbols(list("aaab"), {("a", "a"): 0, ("a", "b"): 1}) == 2
    assert count_merged_symbols([], {}) == 0


@pytest.mark.parametrize(("capacity", "n_computed"), [(10**6, 3), (0, 4)])
def test_cache_recomputes_pieces_only_after_eviction(capacity, n_computed):
    computed = []
    piece_cache = PieceCache(
        lambda misses: computed.extend(misses) or list(map(len, misses)),
        pa.int8(),
        capacity,
    )
    for pieces in (["a", "bb"], ["ccc", "a"], ["bb", "ccc"]):
        assert piece_cache.results_of(pa.array(pieces)).to_pylist() == list(
            map(len, pieces)
        )
    assert len(computed) == n_computed


def test_cache_grows_without_copying_existing_entries():
    piece_cache = PieceCache(lambda misses: misses, pa.string())
    pool = pa.default_memory_pool()
    pieces = pa.array([f"{number:0100d}" for number in range(50_000)])
    piece_cache.results_of(pieces)
    keys = ["new", pieces[7].as_py()]
    bytes_before = pool.total_bytes_allocated()
    assert piece_cache.results_of(pa.array(keys)).to_pylist() == keys
    assert pool.total_bytes_allocated() - bytes_before < pieces.nbytes / 4
    assert piece_cache.results_of(pa.array([*keys, "newer"])).to_pylist() == [
        *keys,
        "newer",
    ]


def test_large_block_encodes_consistently_with_bounded_peak_memory():
    encoder = Encoder(read_tokenizer(WORD_BPE))
    texts = [
        "",
        generate_text(300, 1),
        "It is on the mat. So is he,\nand so am I" * 100,
    ]
    baseline = encoder.encode(pa.array(texts), 1, find_sentences=True)
    block = pa.array(texts * 1500)
    tracemalloc.start()
    try:
        encoded = encoder.encode(block, 1, find_sentences=True)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    repeat_starts = len(baseline.ids) * np.arange(1500)[:, None]
    assert np.array_equal(encoded.ids, np.tile(baseline.ids, 1500))
    assert np.array_equal(encoded.offsets, np.unique(repeat_starts + baseline.offsets))
    interior_ends = np.setdiff1d(baseline.sentence_ends, baseline.offsets)
    assert np.array_equal(
        np.setdiff1d(encoded.sentence_ends, encoded.offsets),
        (repeat_starts + interior_ends).flat,
    )
    assert peak_bytes < 2.5 * encoded.ids.nbytes


def test_rejects_tokenizer_incompatible_with_piecewise_encoding(tmp_path):
    config = json.loads(Path(BYTE_BPE).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="across the ends of words"):
        read_tokenizer(str(tmp_path / "prefixed.json"))


@pytest.mark.parametrize("docs", [EDGE_CASE_DOCS, []], ids=["odd", "empty"])
def test_edge_case_counts_match_reference_tokenizer(spark, docs):
    counts_df = count_tokens(frame(spark, docs), BYTE_BPE).select(
        "doc_id", "n_tokens", "row"
    )
    lengths = map(len, encode_with_reference_tokenizer(docs, BYTE_BPE))
    expected = [(doc.doc_id, length, "row") for doc, length in zip(docs, lengths)]
    assert_same_rows(counts_df.collect(), expected)


def test_invalid_utf8_counts_as_replacement_character(spark):
    texts = F.array(lit(b"a\xff").cast("string"), lit("a\ufffd"))
    docs_df = spark.range(1).select(explode(texts).alias("text"))
    invalid_row, replacement_row = (
        count_tokens(docs_df, BYTE_BPE).select("n_tokens").collect()
    )
    assert invalid_row == replacement_row


def test_corpus_report_matches_reference_tokenizer(spark, corpus):
    docs = read_docs(corpus)
    expected = [
        (doc.doc_id, len(doc.text.encode()), len(ids), len(ids) > 1024)
        for doc, ids in zip(docs, encode_with_reference_tokenizer(docs, BYTE_BPE))
    ]
    assert_same_rows(token_counts(spark, corpus).collect(), expected)
