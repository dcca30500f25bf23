"""Test curriculum targets against iterative reallocation, and positions against schedule integrals."""

import random
from collections import Counter

import numpy as np
import pytest

from gammatlas.llm.curriculum import (
    Curriculum,
    schedule_by_source,
    round_robin_schedule,
)
from gammatlas.llm.queries import source_mix
from tests.llm.support import (
    EDGE_CASE_DOCS,
    Doc,
    frame,
    plan_uses_python,
    read_docs,
    words,
)
from tests.support import assert_same_rows


def expected_rows(docs) -> list[tuple]:
    """Return each document's ID, size, source size and target for source weights of 5, 2 and 1."""
    sizes = Counter()
    for doc in docs:
        sizes[doc.source] += len(words(doc.text))
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[k % 3] for k, name in enumerate(names)}
    targets = {}
    while weights:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            name
            for name in weights
            if words_per_weight * weights[name] > 3 * sizes[name]
        ]
        for name in capped or list(weights):
            targets[name] = min(words_per_weight * weights.pop(name), 3.0 * sizes[name])
    return [
        (d.doc_id, len(words(d.text)), sizes[d.source], targets[d.source]) for d in docs
    ]


def test_cumulative_word_counts_follow_source_schedules(spark):
    schedules = {
        "rising": (0, 4),
        "dipping": (3, 0, 0, 3),
        "unused": (0,),
        "steady": (1,),
    }
    rng = random.Random(1)
    docs = [
        Doc(k, "w " * rng.randint(1, 9), "en", [*schedules][k % 4]) for k in range(2000)
    ]
    ordered_df = Curriculum(
        frame(spark, docs), schedule_by_source(schedules), share=0.9
    ).in_training_order()
    assert not plan_uses_python(ordered_df)
    rows = ordered_df.select("text", "source", "position").toPandas()
    sizes = rows.text.str.len() // 2
    assert list(rows.position) == list(sizes.cumsum() - sizes)

    times = np.linspace(0, 1, 5001)
    n_words = 0.9 * sum(len(doc.text) / 2 for doc in docs)
    integrals = {
        k: np.interp(times, np.linspace(0, 1, len(w)), w).cumsum()
        for k, w in schedules.items()
    }
    scale = n_words / sum(integrals.values())[-1]
    for name, integral in integrals.items():
        expected = np.interp(
            sizes.cumsum(), scale * sum(integrals.values()), scale * integral
        )
        np.testing.assert_allclose(
            (sizes * (rows.source == name)).cumsum(), expected, atol=12
        )


def test_edge_case_mix_is_independent_of_partitioning(spark):
    docs = [
        *EDGE_CASE_DOCS,
        *(Doc(50, "a b c", "en", name) for name in ("", "Z", "é", "😀", "\uffee")),
    ]
    schedule = round_robin_schedule([(5,), (4, 0), (0, 2, 0)])
    mix, reversed_mix = (
        Curriculum(frame(spark, rows), schedule) for rows in (docs, docs[::-1])
    )
    report = mix.report().collect()
    ordered_df = mix.in_training_order(position=None)
    assert_same_rows([row[:4] for row in report], expected_rows(docs))
    assert all(row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in report)
    assert ordered_df.dtypes == frame(spark, []).dtypes
    sampled_rows = ordered_df.collect()
    assert sampled_rows == reversed_mix.in_training_order(position=None).collect()
    assert (
        sum(len(words(row.text)) for row in sampled_rows)
        == sum(row.taken for row in report)
        > 0
    )


@pytest.mark.parametrize("docs", [[], EDGE_CASE_DOCS[:3]], ids=["empty", "wordless"])
def test_input_without_words_yields_empty_sample(spark, docs):
    mix = Curriculum(frame(spark, docs), round_robin_schedule([(1,)]))
    assert [row[1:] for row in mix.report().collect()] == [(0, 0, 0, 0, None)] * len(
        docs
    )
    assert mix.in_training_order().isEmpty()


def test_corpus_report_meets_source_targets(spark, corpus):
    docs = read_docs(corpus)
    report = source_mix(spark, corpus).toPandas()
    assert_same_rows(report.iloc[:, :4].itertuples(index=False), expected_rows(docs))
    assert (report.taken <= 3 * report["size"]).all()
    by_source = report.groupby(
        report.doc_id.map({doc.doc_id: doc.source for doc in docs})
    )
    np.testing.assert_allclose(
        by_source.taken.sum(), by_source.target.first(), rtol=0.02
    )


def get_sampled_word_counts(spark, doc_sizes: list[int], target: int) -> set[int]:
    """Return the distinct word totals sampled from 12 sources, each with the given document sizes."""
    docs = [
        Doc(k, "w " * doc_sizes[k // 12], "en", f"s{k % 12}")
        for k in range(12 * len(doc_sizes))
    ]
    mix = Curriculum(
        frame(spark, docs), round_robin_schedule([(1,)]), share=target / sum(doc_sizes)
    )
    sampled = mix.report().where("taken > 0").toPandas().sort_values("first_position")
    assert list(sampled.taken) == list(sampled["size"])
    assert list(sampled.first_position) == list(sampled.taken.cumsum() - sampled.taken)
    return set(sampled.taken.groupby(sampled.doc_id % 12).sum())


def test_samples_short_documents_when_long_ones_exceed_target(spark):
    assert get_sampled_word_counts(spark, [900] * 3 + [10] * 40, target=300) == {300}


def test_samples_single_document_when_closer_to_target_than_several(spark):
    assert get_sampled_word_counts(spark, [60, 60, 110], target=100) == {110, 120}
