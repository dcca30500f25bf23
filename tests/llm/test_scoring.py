"""Test language model scores against a reference trie built and traversed byte by byte."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from gammatlas.llm.ppm import BOUNDARY, train_ppm
from gammatlas.llm.queries import language_model_scores
from gammatlas.llm.scoring import score_documents
from gammatlas.llm.unigram import train_unigram
from tests.llm.support import (
    EDGE_CASE_DOCS,
    Doc,
    frame,
    generate_text,
    run_sql_statement,
    read_docs,
    words,
)
from tests.support import assert_same_rows


class ReferencePPMModel:
    """Textbook PPM with method D, update exclusion and symbol exclusion."""

    def __init__(self, texts, order: int):
        self.order = order
        self.counts = defaultdict(Counter)
        for text in texts:
            for contexts, symbol in self._steps(text):
                for context in contexts:
                    self.counts[context][symbol] += 1
                    if self.counts[context][symbol] > 1:
                        break

    def log10(self, text: str | None) -> float:
        return sum(math.log10(self._probability(*step)) for step in self._steps(text))

    def _steps(self, text):
        data = (
            bytes([BOUNDARY] * self.order) + (text or "").encode() + bytes([BOUNDARY])
        )
        for pos in range(self.order, len(data)):
            yield (data[start:pos] for start in range(pos - self.order, pos + 1)), data[
                pos
            ]

    def _probability(self, contexts, symbol) -> float:
        probability, excluded = 1.0, set()
        for context in contexts:
            seen = {
                s: n
                for s, n in self.counts.get(context, {}).items()
                if s not in excluded
            }
            if symbol in seen:
                return probability * (seen[symbol] - 0.5) / sum(seen.values())
            if seen:
                probability *= len(seen) / 2 / sum(seen.values())
                excluded |= seen.keys()
        return probability / (256 - len(excluded))


def test_scores_are_independent_of_model_broadcast_size(spark):
    train_docs = [
        *EDGE_CASE_DOCS[:5],
        *EDGE_CASE_DOCS[8:],
        Doc(20, generate_text(3000, 5)),
        Doc(21, " The END end"),
    ]
    train_df = frame(spark, train_docs)
    models = {
        "score": train_ppm(train_df, order=3, head_bytes=2000),
        "longest": train_ppm(train_df, order=6, normalize=True, head_bytes=0),
        "words": train_unigram(train_df, head_bytes=300),
    }
    scored_df = score_documents(
        frame(spark, EDGE_CASE_DOCS), models, keep=["doc_id", "row", "score"]
    )
    assert scored_df.columns == ["doc_id", "row", *models]

    raw_model = ReferencePPMModel((doc.text for doc in train_docs), 3)
    normalized_model = ReferencePPMModel(
        (" ".join(words(doc.text)) for doc in train_docs), 6
    )
    counts = Counter(word for doc in train_docs for word in [*words(doc.text), None])

    def compute_expected_row(doc: Doc) -> tuple:
        word_counts = np.array([counts[word] for word in [*words(doc.text), None]])
        unigram_score = np.log10(
            (word_counts + 1) / (counts.total() + len(counts) + 1)
        ).sum()
        ppm_scores = raw_model.log10(doc.text), normalized_model.log10(
            " ".join(words(doc.text))
        )
        return (
            doc.doc_id,
            *ppm_scores,
            len(word_counts),
            np.count_nonzero(word_counts),
            unigram_score,
        )

    actual = scored_df.select(
        "doc_id", "score.log10", "longest.log10", "words.*"
    ).collect()
    assert_same_rows(actual, map(compute_expected_row, EDGE_CASE_DOCS))


def test_next_byte_probabilities_sum_to_one(spark):
    model = train_ppm(frame(spark, [Doc(1, "abracadabra"), Doc(2, "cabra")]), order=2)
    contexts = [b"ab", b"ra", b"za", b"zz", b"\xff\xff"]
    items = [
        (int.from_bytes(b"\x01" + c) << 8 | byte,)
        for c in contexts
        for byte in range(256)
    ]
    result = model.probabilities(spark.createDataFrame(items, "item bigint")).toPandas()
    np.testing.assert_allclose(
        (10**result.log10).groupby(result["item"] // 256).sum(), [1] * 5
    )


def test_handles_untrained_models_and_empty_input(spark):
    empty_df = frame(spark, [])
    models = {"bytes": train_ppm(empty_df, order=0), "words": train_unigram(empty_df)}
    (row,) = score_documents(frame(spark, [Doc(1, "a b")]), models).collect()
    assert row.bytes == pytest.approx((4, 0, -4 * math.log10(256))) and row.words == (
        3,
        0,
        0,
    )
    assert score_documents(empty_df, models).isEmpty()


def test_corpus_report_matches_reference_scores(spark, small_corpus):
    rows = language_model_scores(spark, small_corpus).collect()
    assert_same_rows(
        [row[:6] for row in rows], run_sql_statement("unigram_scores", small_corpus)
    )
    texts = {doc.doc_id: " ".join(words(doc.text)) for doc in read_docs(small_corpus)}
    reference = ReferencePPMModel(
        (texts[row.doc_id] for row in rows if not row.held_out), 5
    )
    assert [row.score for row in rows] == pytest.approx(
        [reference.log10(texts[r.doc_id]) for r in rows]
    )
    assert np.median([row.bits_per_byte for row in rows if row.held_out]) < 3
