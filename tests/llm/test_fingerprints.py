"""Test Order MinHash against a reference k-mer selection, and its sensitivity to edits."""

import re
from collections import Counter

import pytest
import xxhash

from gammatlas.llm.fingerprints import SYMBOL_PATTERN, OrderMinHash, with_fingerprint
from tests.llm.support import (
    EDGE_CASE_DOCS,
    Doc,
    frame,
    generate_text,
    plan_uses_python,
)
from tests.support import assert_same_rows


def chained_hash(*parts: bytes) -> int:
    """Return Spark's xxhash64 of multiple values as an unsigned integer."""
    value = 42
    for part in parts:
        value = xxhash.xxh64_intdigest(part, value)
    return value


def reference_fingerprint(text: str | None, scheme: OrderMinHash) -> str:
    symbols = [
        symbol.encode() for symbol in re.findall(SYMBOL_PATTERN, text or "", re.ASCII)
    ]
    occurrences, hashes = Counter(), []
    for start in range(max(len(symbols) - scheme.k, 0) + 1):
        k_mer = (chained_hash(*symbols[start : start + scheme.k]) >> 32 << 32).to_bytes(
            8, "little"
        )
        salts = (
            number.to_bytes(4, "little") for number in (occurrences[k_mer], scheme.seed)
        )
        hashes.append(chained_hash(k_mer, *salts) >> 32 << 32)
        occurrences[k_mer] += 1

    def compute_component(origin: int) -> str:
        nearest = sorted(range(len(hashes)), key=lambda i: (hashes[i] - origin) % 2**64)
        selected = [
            hashes[i] >> 32
            for i in sorted((nearest * scheme.n_picks)[: scheme.n_picks])
        ]
        return f"{chained_hash(*(x.to_bytes(8, 'little') for x in [*selected, origin])) % 2**16:04x}"

    n = scheme.n_components
    return "".join(
        compute_component((j * 2**64 // n + 2**63) % 2**64) for j in range(n)
    )


@pytest.mark.parametrize(
    "scheme", [OrderMinHash(), OrderMinHash(3, 3, n_components=5, seed=9)]
)
def test_edge_case_fingerprints_match_reference(spark, scheme):
    docs = [*EDGE_CASE_DOCS, Doc(20, "a b " * 50), Doc(21, "a b"), Doc(22, "a b c")]
    fingerprints_df = with_fingerprint(frame(spark, docs), scheme).select(
        "doc_id", "fingerprint", "row"
    )
    expected = [
        (doc.doc_id, reference_fingerprint(doc.text, scheme), "row") for doc in docs
    ]
    assert_same_rows(fingerprints_df.collect(), expected)
    assert (
        not plan_uses_python(fingerprints_df)
        and with_fingerprint(frame(spark, []), scheme).isEmpty()
    )


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    text = generate_text(2000, 1).split()
    unrelated = generate_text(2000, 2).split()
    variants = [
        (1.0, text),
        (0.9 / 1.1, text[:1800] + unrelated[:200]),
        (0.5**0.5, text[1000:] + text[:1000]),
        (0.5, text * 2),
        (1 / 3, text[:1000] + unrelated[:1000]),
        (0.0, unrelated),
    ]
    rows = [
        (expected, " ".join(text), " ".join(edited)) for expected, edited in variants
    ]
    scheme = OrderMinHash(n_components=512)
    pairs_df = spark.createDataFrame(rows, ["share", "one", "other"])
    fingerprints_df = pairs_df.withColumns(
        {name: scheme.fingerprint(name) for name in ("one", "other")}
    )
    for expected, similarity in fingerprints_df.select(
        "share", scheme.likeness("one", "other")
    ).collect():
        assert similarity == pytest.approx(expected, abs=0.05)
