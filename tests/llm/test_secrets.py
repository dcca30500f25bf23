"""Test secret scanning against Python's regular expressions. All credentials here are fake."""

import hashlib
import random
import re
from string import ascii_letters, ascii_uppercase, digits

import pytest
from pyspark.sql.functions import lit, size

from gammatlas.llm.markov import train_randomness_model
from gammatlas.llm.queries import read_documents, secret_findings
from gammatlas.llm.secrets import find_secrets, redact_secrets, train_on_corpus
from tests.llm.support import EDGE_CASE_DOCS, Doc, frame, plan_uses_python, read_docs
from tests.support import assert_same_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}

FRAGMENTS = [
    *(
        "token",
        "API_KEY",
        "apikey",
        "PassWd",
        "ſecret",
        ":",
        "=",
        " = ",
        "'",
        '"',
        "short",
    ),
    *(
        "AKIA",
        "ABCD2345",
        "0123456789ab",
        "f" * 23,
        "xQ7zR2mK9vB4nW8pL3",
        " ",
        "\n",
        "😀",
        "\ufeff",
    ),
]


def find_expected_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, small_corpus):
    return train_on_corpus(read_documents(spark, small_corpus))


def test_spans_and_redaction_match_reference_on_fuzzed_text(spark, model):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(1500)]
    texts += [
        "token:token:abcdef",
        "é token=abcdef " * 3000,
        "AKIA" + "A" * 15,
        "AKIA" + "A" * 16,
    ]
    docs = [
        *EDGE_CASE_DOCS,
        *(Doc(100 + k, text, n_chars=-1) for k, text in enumerate(texts)),
    ]
    scanned_rows = find_secrets(frame(spark, docs), model).collect()
    expected = []
    assert len(scanned_rows) == len(docs)
    for row in scanned_rows:
        assert [
            span for span in row.secrets if span.kind != "random"
        ] == find_expected_spans(row.text)
        secret_offsets = {
            i for span in row.secrets for i in range(span.start, span.end)
        }
        masked = "".join(
            "█" if i in secret_offsets else char
            for i, char in enumerate(row.text or "")
        )
        text = re.sub("█+", "[REDACTED]", masked)
        expected.append(
            (text, len(text)) if secret_offsets else (row.text, row.n_chars)
        )
    redacted_df = redact_secrets(frame(spark, docs), model, length="n_chars")
    assert redacted_df.dtypes == frame(spark, []).dtypes
    assert_same_rows(redacted_df.select("text", "n_chars").collect(), expected)


def test_flags_unseen_keys_but_not_ordinary_identifiers(spark, model):
    rng = random.Random(2)
    alphabets = [
        ascii_letters + digits,
        ascii_uppercase + "234567",
        "ABCDEF" + digits,
    ] * 100
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 40))) for alphabet in alphabets
    ]
    vocabulary = "get user account balance request handler factory window layout query maximum".split()
    styles = [
        "_".join,
        "-".join,
        "/".join,
        lambda parts: "".join(map(str.title, parts)),
    ] * 75
    identifiers = [style(rng.sample(vocabulary, 4)) for style in styles]
    docs = [
        Doc(k, f"see {token}.")
        for k, token in enumerate([*keys, *identifiers, "4000123412341234"])
    ]
    flagged = (
        find_secrets(frame(spark, docs), model).filter(size("secrets") > 0).collect()
    )
    assert all(row.secrets == [("random", 4, len(row.text) - 1)] for row in flagged)
    assert sum(row.doc_id < len(keys) for row in flagged) >= 0.95 * len(keys)
    assert sum(row.doc_id >= len(keys) for row in flagged) <= 0.02 * len(identifiers)


def test_randomness_model_follows_training_labels(spark):
    rows = [
        ("abab" * 9, True),
        ("aabb" * 9, False),
        (None, True),
        ("aaaa" * 99, None),
        ("", False),
    ]
    model = train_randomness_model(
        spark.createDataFrame(rows, "sample string, is_random boolean")
    )
    log_ratios = (model.log_ratio(lit(text)) for text in ("aaaaaaaa", "", "abababab"))
    ordinary_score, empty_score, random_score = (
        spark.range(1).select(*log_ratios).first()
    )
    assert ordinary_score < empty_score == 0 < random_score


def test_handles_empty_input(spark):
    empty_df = frame(spark, [])
    assert find_secrets(empty_df, train_on_corpus(empty_df)).isEmpty()


def test_corpus_report_matches_reference_spans(spark, corpus):
    report_df = secret_findings(spark, corpus)
    rows_by_id = {row.doc_id: row for row in report_df.collect()}
    assert not plan_uses_python(report_df)
    for doc in read_docs(corpus):
        spans = [":".join(map(str, span)) for span in find_expected_spans(doc.text)]
        counts = (sum(span.startswith(kind) for span in spans) for kind in RULES)
        row = rows_by_id[doc.doc_id]
        assert row[1:5] == (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert set(spans) <= set(row.spans.split(",")) and (
            "random" in row.spans
        ) == bool(spans)
