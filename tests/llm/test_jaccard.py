"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gammatlas.llm import jaccard
from gammatlas.llm.jaccard import JaccardJoin
from gammatlas.llm.queries import near_duplicate_components
from gammatlas.llm.segments import Segmentation
from gammatlas.operators import lookup
from tests.llm.support import (
    EDGE_CASE_DOCS,
    Doc,
    frame,
    sort_by_id,
    run_sql_statement,
    words,
)
from tests.support import assert_same_rows

FRAGMENTS = st.sampled_from([*"aAé \n\0", "b" * 7, "b" * 8])


def shingles(text: str | None, n_words: int) -> set:
    tokens = words(text)
    starts = range(max(len(tokens) - n_words, 0) + 1)
    return {tuple(tokens[start : start + n_words]) for start in starts if tokens}


def meets_jaccard_threshold(left: set, right: set, percent: int) -> bool:
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def brute_force_components(docs, n_words: int = 5, percent: int = 80) -> list[tuple]:
    docs = sort_by_id(docs)
    sets = [shingles(doc.text, n_words) for doc in docs]
    roots = np.arange(len(docs))
    for a, b in combinations(range(len(docs)), 2):
        if roots[a] != roots[b] and meets_jaccard_threshold(sets[a], sets[b], percent):
            roots[roots == max(roots[a], roots[b])] = min(roots[a], roots[b])
    return [
        (doc.doc_id, len(shingle_set), docs[k].doc_id)
        for doc, shingle_set, k in zip(docs, sets, roots)
    ]


def generate_near_threshold_docs(n_words: int, seed: int) -> list[Doc]:
    """Generate chains of edited copies, of varying lengths, with similarity near the threshold."""
    rng, texts = random.Random(seed), []

    def generate_words(count: int) -> list[str]:
        return [f"w{rng.randrange(10**6)}" for _ in range(count)]

    for size in [*range(1, 90), 140, 200, 700]:
        text = generate_words(size)
        for _ in range(4):
            texts.append(text)
            text = text[rng.randint(0, size // 12) :] + generate_words(
                rng.randint(0, size // 8 + 1)
            )
            for _ in range(rng.randint(0, size // (10 * n_words))):
                text[rng.randrange(len(text))] = generate_words(1)[0]
    shared_prefix = generate_words(60)
    texts += [shared_prefix + generate_words(rng.randint(6, 25)) for _ in range(80)]
    rng.shuffle(texts)
    return [Doc(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]


@settings(database=None, deadline=None)
@given(st.integers(1, 10**7), st.floats(0, 1), st.sampled_from([30, 50, 80, 95, 100]))
def test_size_compatible_sets_share_a_band_with_enough_units(size, fraction, percent):
    larger_size = size + int(fraction * (size * 100 // percent - size))
    segmentation = Segmentation(5, percent / 100)
    members = segmentation.members(np.array([size, larger_size]))
    same_band = members.band == members.band[0]
    assert list(members.row[same_band]) == [0, 1]
    assert np.all(
        members.needed[same_band] > segmentation.max_distance(size, larger_size)
    )


@settings(database=None, deadline=None)
@given(st.lists(st.lists(FRAGMENTS).map("".join), min_size=1))
def test_hashing_preserves_shingle_intersection_sizes(texts):
    hashes, offsets = Segmentation(2, 0.8).hashed_sets(pa.array(texts))
    hashed_sets = [set(doc_hashes) for doc_hashes in np.split(hashes, offsets[1:-1])]
    shingle_sets = [shingles(text, 2) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in shingle_sets for b in shingle_sets
    ]


def test_near_threshold_components_match_brute_force_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    docs = generate_near_threshold_docs(5, seed=1)
    actual = JaccardJoin(frame(spark, docs), slice_entries=4).components().collect()
    assert_same_rows(actual, brute_force_components(docs))


@pytest.mark.parametrize(("n_words", "percent"), [(1, 80), (2, 70)])
def test_allocation_finds_all_similar_pairs_without_leader_pairs(
    spark, monkeypatch, n_words, percent
):
    empty_pairs_df = spark.createDataFrame([], "a bigint, b bigint")
    monkeypatch.setattr(jaccard, "_leader_pairs", lambda *_: empty_pairs_df)
    docs = {
        doc.text: doc for doc in generate_near_threshold_docs(n_words, seed=percent)
    }.values()
    sets = {doc.doc_id: shingles(doc.text, n_words) for doc in docs}
    links_df = JaccardJoin(
        frame(spark, docs), n_words, percent / 100, slice_entries=3
    ).links()
    pairs = combinations(sorted(sets), 2)
    expected = [
        [a, b] for a, b in pairs if meets_jaccard_threshold(sets[a], sets[b], percent)
    ]
    assert len(expected) > 200 and sorted(map(sorted, links_df.collect())) == expected


def test_large_near_duplicate_cluster_avoids_quadratic_link_count(spark):
    text = [f"w{k}" for k in range(150)]
    docs = [
        Doc(k, " ".join([*text[: k % 150], f"x{k}", *text[k % 150 :]]))
        for k in range(1200)
    ]
    prefix_doc = Doc(4000, " ".join(text[:119]))
    join = JaccardJoin(
        frame(spark, [*docs, prefix_doc, *[Doc(5000, "the same words")] * 600])
    )
    sizes_df = join.components().groupBy("component_id").count()
    assert dict(sizes_df.collect()) == {0: 1200, 4000: 1, 5000: 600}
    assert join.links().count() < 2 * len(docs)


def test_deduplicates_edge_case_docs(spark):
    texts = [" ONE\n", "é", "É", EDGE_CASE_DOCS[7].text[99:]]
    docs = [
        *EDGE_CASE_DOCS,
        *(Doc(*id_and_text) for id_and_text in enumerate(texts, 30)),
    ]
    docs_df = frame(spark, docs)
    join = JaccardJoin(docs_df)
    assert_same_rows(join.components().collect(), brute_force_components(docs))
    deduplicated_df = join.survivors()
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = {doc for doc in docs if doc.doc_id not in (30, 33, 2**63 - 2)}
    assert_same_rows(deduplicated_df.select(*Doc._fields).collect(), expected)


def test_handles_empty_input(spark):
    join = JaccardJoin(frame(spark, []))
    assert join.components().isEmpty() and join.survivors().isEmpty()


def test_corpus_report_matches_reference_sql(spark, corpus):
    actual = near_duplicate_components(spark, corpus).collect()
    assert_same_rows(actual, run_sql_statement("shingle_components", corpus))
