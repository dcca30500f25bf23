"""Test language identification on held-out, mixed-language and edge-case texts."""

from itertools import product

import numpy as np
import pytest

from gammatlas.llm.language import (
    viterbi_decode,
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from gammatlas.llm.queries import predicted_languages
from tests.llm.support import EDGE_CASE_DOCS, Doc, frame, generate_text, read_docs

# Alphabets of three synthetic test languages.
ALPHABETS_BY_LANG = {"aa": "aeiostnr", "bb": "aeuokmzr", "cc": "аеиостнр"}


@pytest.fixture(scope="module")
def model(spark):
    languages = ["aa", *ALPHABETS_BY_LANG] * 5
    docs = [
        Doc(k, generate_text(300, k, ALPHABETS_BY_LANG[lang]), lang)
        for k, lang in enumerate(languages)
    ]
    unusable_docs = [
        Doc(50, "αβγ δεζ", None),
        Doc(51, None, "bb"),
        Doc(52, "123", "cc"),
    ]
    return train_language_model(frame(spark, docs + unusable_docs))


@pytest.mark.parametrize("penalty", [0, 0.7, 2, 100])
def test_viterbi_finds_highest_scoring_path(penalty):
    offsets = np.cumsum([0, 3, 0, 6, 1, 6, 4, 0])
    scores = np.random.default_rng(1).normal(size=(offsets[-1], 3))
    decoded = np.split(viterbi_decode(scores, offsets, penalty), offsets[1:-1])
    for doc_scores, labels in zip(np.split(scores, offsets[1:-1]), decoded):
        paths = np.array([labels, *product(range(3), repeat=len(doc_scores))], int)
        n_switches = np.count_nonzero(np.diff(paths), axis=1)
        totals = (
            doc_scores[np.arange(len(doc_scores)), paths].sum(axis=1)
            - penalty * n_switches
        )
        assert totals[0] == pytest.approx(totals.max())


def test_labels_each_span_of_mixed_language_text(spark, model):
    spans = {
        "aa": f"{generate_text(30, 90, ALPHABETS_BY_LANG['aa'])} kumzuk {generate_text(30, 91, ALPHABETS_BY_LANG['aa'])} sit",
        "bb": f"Muk {generate_text(20, 92, ALPHABETS_BY_LANG['bb']).upper()} zum",
        "cc": "сон",
        "und": "γειά",
    }
    text = "😀 " + " - ".join(spans.values()) + "!"
    (row,) = identify_language(frame(spark, [Doc(1, text, "cc")]), model).collect()
    assert [(lang, text[start:end]) for lang, start, end in row.lang_spans] == list(
        spans.items()
    )
    expected_score = sum(map(str.isalpha, spans["aa"])) / sum(map(str.isalpha, text))
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(expected_score))


def test_labels_and_filters_edge_case_docs(spark, model):
    docs_df = frame(spark, [*EDGE_CASE_DOCS, Doc(20, "γειά σου"), Doc(21, "1\u0301")])
    predictions = identify_language(docs_df, model).collect()
    assert len(predictions) == len(EDGE_CASE_DOCS) + 2
    for row in predictions:
        assert (row.lang_pred != "und") == any(map(str.isalpha, row.text or ""))
        assert 0 <= row.score <= (row.lang_pred != "und")
    assert [(row.lang_pred, row.score) for row in predictions if row.doc_id == 20] == [
        ("aa", 0)
    ]
    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert [row.doc_id for row in filtered_df.collect()] == [
        r.doc_id for r in predictions if r.score >= 0.5
    ]


def test_handles_untrained_model_and_input_without_rows_or_letters(spark, model):
    untrained_model = train_language_model(frame(spark, []))
    for docs, lang_model in (
        (EDGE_CASE_DOCS, untrained_model),
        (EDGE_CASE_DOCS[:3], model),
    ):
        labelled_df = identify_language(frame(spark, docs), lang_model)
        assert labelled_df.select("lang_pred", "score").collect() == [("und", 0)] * len(
            docs
        )
    assert identify_language(frame(spark, []), model).isEmpty()
    assert (
        filter_by_language_score(
            frame(spark, EDGE_CASE_DOCS[:7]), untrained_model
        ).count()
        == 3
    )


def test_held_out_accuracy_on_corpus(spark, corpus):
    true_labels = {doc.doc_id: doc.lang for doc in read_docs(corpus)}
    held_out = predicted_languages(spark, corpus).filter("held_out").collect()
    assert len(held_out) > 150
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) > 0.97
    )
