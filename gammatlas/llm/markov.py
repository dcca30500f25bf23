"""Distinguish random strings from ordinary identifiers using two character-level Markov chains."""

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    explode,
    get,
    lit,
    position,
    regexp_extract_all,
    transform,
)

from gammatlas.functions.numeric import double_array
from gammatlas.llm.arrays import bind_once

# A character's state is its 1-based index here. State 0 is the start state or any other character.
ALPHABET = ascii_letters + digits + "+/_-"

_N_STATES = len(ALPHABET) + 1

# Interpolation weight of the unigram probability, to handle words from unseen languages.
_BACKOFF_WEIGHT = 0.25


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition log-likelihood ratios of random strings versus ordinary identifiers."""

    log_ratios: tuple[float, ...]

    def log_ratio(self, string: Column) -> Column:
        """Return the string's log-likelihood ratio (natural log); positive values suggest randomness."""
        ratios = double_array(self.log_ratios)
        return aggregate(
            _encode_transitions(string), lit(0.0), lambda acc, x: acc + ratios[x]
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains on the string column `sample` and the boolean label `is_random`.

    Rows with a null in either column are ignored. A label with no samples gets a uniform chain.
    """
    transitions = samples.select(
        "is_random", explode(_encode_transitions(col("sample"))).alias("step")
    )
    counts = transitions.groupBy("is_random", "step").count().collect()
    random_log_probs, ordinary_log_probs = (
        _log_probabilities(
            {transition: n for is_random, transition, n in counts if is_random is label}
        )
        for label in (True, False)
    )
    return RandomnessModel(
        tuple(
            log_p - log_q for log_p, log_q in zip(random_log_probs, ordinary_log_probs)
        )
    )


def _encode_transitions(string: Column) -> Column:
    """Encode each character's (previous state, current state) pair as a single integer."""
    characters = regexp_extract_all(string, lit("(?s)."), 0)
    states = transform(characters, lambda char: position(char, lit(ALPHABET)))

    def encode_states(states: Column) -> Column:
        def encode_transition(state: Column, index: Column) -> Column:
            return coalesce(get(states, index - 1), lit(0)) * _N_STATES + state

        return transform(states, encode_transition)

    return bind_once(states, encode_states)


def _log_probabilities(counts: Mapping[int, int]) -> list[float]:
    outgoing_counts = Counter()
    incoming_counts = Counter()
    for transition, count in counts.items():
        outgoing_counts[transition // _N_STATES] += count
        incoming_counts[transition % _N_STATES] += count
    total = incoming_counts.total()

    def smoothed_probability(transition: int) -> float:
        unigram_prob = (incoming_counts[transition % _N_STATES] + 1) / (
            total + _N_STATES
        )
        bigram_prob = (counts.get(transition, 0) + unigram_prob) / (
            outgoing_counts[transition // _N_STATES] + 1
        )
        return _BACKOFF_WEIGHT * unigram_prob + (1 - _BACKOFF_WEIGHT) * bigram_prob

    return [
        math.log(smoothed_probability(transition)) for transition in range(_N_STATES**2)
    ]
