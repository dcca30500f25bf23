"""Span-level language identification.

A word's script rules out the languages that do not use it, and its character n-grams score the
rest. Viterbi decoding then finds the best label for each word in a text, with a penalty for every
language switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gammatlas.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    flat_map_texts,
    release_unused_memory,
    map_texts,
    cache_per_worker,
    row_sums,
    offsets_to_row_indices,
)
from gammatlas.llm.documents import sanitize_text, with_struct_fields
from gammatlas.llm.scripts import N_SCRIPTS, WordTokenizer, TokenizedWords

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0

_MAX_NGRAM_LENGTH = 4
_NGRAM_HASH_MULTIPLIER = 0x9E3779B1

# The weights are broadcast, so cap them at 32 MB across all languages.
_MAX_BUCKETS = 1 << 17
_MAX_WEIGHTS = 1 << 23

# A language uses a script if more than this fraction of its letters belong to that script.
_MIN_SCRIPT_SHARE = 0.01
_POOLED_SHARE = 0.02

# A single word, such as a name, never outweighs the switch penalty unless it is in the wrong script.
_MAX_WORD_MARGIN = 8.0
_WRONG_SCRIPT_SCORE = -1e4

_SLICE_CELLS = 1 << 25
_PREDICTION_SCHEMA = "lang_pred string, score double, lang_spans array<struct<lang: string, start: int, end: int>>"


@dataclass(frozen=True)
class LanguageModel:
    """Two matrices with one column per entry of `languages`, ordered by descending frequency.

    `log_probabilities` has one row per n-gram hash bucket, and `is_written_in` one row per script.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    is_written_in: np.ndarray


def train_language_model(docs: DataFrame, label_col: str = "lang") -> LanguageModel:
    """Train a model from the n-gram and script counts of all texts with a non-null `label_col`."""
    labelled = docs.select("text", col(label_col).cast("string").alias("lang")).dropna(
        subset="lang"
    )
    language_counts = labelled.groupBy("lang").count().collect()
    languages = tuple(
        name for name, _ in sorted(language_counts, key=lambda row: (-row[1], row[0]))
    )
    n_buckets = min(_MAX_BUCKETS, _MAX_WEIGHTS // max(len(languages), 1))
    get_tokenizer = cache_per_worker(docs.sparkSession, WordTokenizer)

    def count_batch_features(batch: pa.RecordBatch) -> dict:
        lang_ids = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        unique_ids = np.unique(lang_ids)
        words_by_lang = (
            get_tokenizer().words(batch["text"].filter(lang_ids == lang_id))
            for lang_id in unique_ids
        )
        counts = np.array(
            [_count_features(words, n_buckets) for words in words_by_lang]
        )
        row_idx, feature_idx = np.nonzero(counts)
        return {
            "language": unique_ids[row_idx],
            "feature": feature_idx,
            "count": counts[row_idx, feature_idx],
        }

    schema = "language int, feature int, count double"
    partial_counts = flat_map_texts(labelled, count_batch_features, schema)
    total_counts = (
        partial_counts.groupBy("feature", "language").agg(F.sum("count")).toArrow()
    )
    feature_idx, lang_idx, totals = (
        column.to_numpy() for column in total_counts.columns
    )
    counts = np.zeros((n_buckets + N_SCRIPTS, len(languages)))
    counts[feature_idx, lang_idx] = totals

    ngram_counts = counts[:n_buckets]
    script_counts = counts[n_buckets:]
    lang_probs = ngram_counts / np.maximum(ngram_counts.sum(axis=0), 1)
    pooled_probs = (ngram_counts.sum(axis=1, keepdims=True) + 1) / (
        ngram_counts.sum() + n_buckets
    )
    log_probabilities = np.log(
        (1 - _POOLED_SHARE) * lang_probs + _POOLED_SHARE * pooled_probs
    )
    is_written_in = script_counts > _MIN_SCRIPT_SHARE * script_counts.sum(axis=0)
    return LanguageModel(languages, log_probabilities.astype(np.float32), is_written_in)


def identify_language(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add `lang_spans`, the dominant language `lang_pred`, and its `score` from 0 to 1.

    Each span has a `lang` and covers [`start`, `end`) in zero-based code points. Words in a script
    that no language uses form 'und' spans. The score is the fraction of the text's letters in the
    dominant language, each weighted by the probability of its span. Ties, and texts written
    entirely in unknown scripts, resolve to the most frequent training language.

    Texts that are null or have no letters get 'und' with score 0, as do all texts if the model has
    no languages. Only `text` is read, row by row. Existing columns with the output names are replaced.
    """
    return with_struct_fields(
        docs, _prediction_column(docs.sparkSession, model, switch_penalty)
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows, unchanged, whose `identify_language` score is positive and at least `min_score`.

    A model with no languages cannot score texts, so only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(sanitize_text().rlike(r"\p{L}"))
    score = _prediction_column(docs.sparkSession, model, SWITCH_PENALTY)["score"]
    return docs.filter((score > 0) & (score >= min_score))


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each word's label on the best path through its text's rows of `scores`.

    Texts are decoded together, one word per step, longest first so that active texts form a prefix.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    starts = offsets[order]
    n_active = np.searchsorted(
        -lengths[order], -np.arange(lengths.max(initial=0))
    ).tolist()

    trellis = np.empty_like(scores)
    path_scores = np.zeros((len(order), scores.shape[1]), scores.dtype)
    for step, n in enumerate(n_active):
        word_idx = starts[:n] + step
        path_scores = np.maximum(path_scores[:n], -penalty) + scores.take(
            word_idx, axis=0
        )
        path_scores -= path_scores.max(axis=1, keepdims=True)
        trellis[word_idx] = path_scores

    labels = trellis.argmax(axis=1)
    for step in reversed(range(1, len(n_active))):
        word_idx = starts[: n_active[step]] + (step - 1)
        next_labels = labels[word_idx + 1]
        no_switch = trellis[word_idx, next_labels] >= -penalty
        labels[word_idx[no_switch]] = next_labels[no_switch]
    return labels


def _prediction_column(
    spark: SparkSession, model: LanguageModel, penalty: float
) -> Column:
    get_tokenizer = cache_per_worker(spark, WordTokenizer)
    model_args = model.languages, model.log_probabilities, model.is_written_in
    get_model = cache_per_worker(spark, LanguageModel, *model_args)

    def predict(texts: pa.Array) -> dict:
        words = get_tokenizer().words(texts)
        release_unused_memory()
        predictions = _predict_languages(words, get_model(), penalty)
        release_unused_memory()
        return predictions

    slice_bytes = min(SLICE_BYTES, _SLICE_CELLS // (len(model.languages) + 1))
    return map_texts("text", predict, _PREDICTION_SCHEMA, slice_bytes)


def _predict_languages(
    words: TokenizedWords, model: LanguageModel, penalty: float
) -> dict:
    lang_names = pa.array([*model.languages, UNDETERMINED])
    unknown_label = len(model.languages)
    scores = _score_words(words, model).take(words.index, axis=0)
    lengths = np.diff(words.letter_offsets)[words.index]
    is_known_script = model.is_written_in.any(axis=1)[words.script][words.index]
    labels = np.where(
        is_known_script, viterbi_decode(scores, words.offsets, penalty), unknown_label
    )

    span_bounds = np.union1d(words.offsets, np.flatnonzero(np.diff(labels)) + 1)
    first_words = span_bounds[:-1]
    last_words = span_bounds[1:] - 1
    span_labels = labels[first_words]
    span_offsets = np.searchsorted(span_bounds, words.offsets)
    span_scores = np.add.reduceat(scores, first_words).astype(np.float64)
    odds = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
    confidence = (
        odds[np.arange(len(span_labels)), span_labels]
        / odds.sum(axis=1)
        * (span_labels < unknown_label)
    )

    votes = np.zeros((len(words.offsets) - 1, len(lang_names)))
    np.add.at(
        votes,
        (offsets_to_row_indices(span_offsets), span_labels),
        row_sums(lengths, span_bounds) * confidence,
    )
    n_letters = row_sums(lengths, words.offsets)
    spans = pa.StructArray.from_arrays(
        [
            lang_names.take(span_labels),
            words.start[first_words],
            words.start[last_words] + lengths[last_words],
        ],
        ["lang", "start", "end"],
    )
    return {
        "lang_pred": lang_names.take(
            np.where(n_letters > 0, votes.argmax(axis=1), unknown_label)
        ),
        "score": np.minimum(votes.max(axis=1) / np.maximum(n_letters, 1), 1),
        "lang_spans": to_list_array(spans, span_offsets),
    }


def _score_words(words: TokenizedWords, model: LanguageModel) -> np.ndarray:
    """Score each distinct word per language, relative to the best one. The last column is 'und'."""
    log_probs = model.log_probabilities
    word_starts = words.letter_offsets[:-1] + np.arange(len(words.script))
    letter_scores = sum(
        log_probs.take(buckets, axis=0)
        for buckets in _iter_ngram_buckets(words, len(log_probs))
    )
    scores = np.add.reduceat(letter_scores, word_starts) / _MAX_NGRAM_LENGTH
    is_candidate = model.is_written_in[words.script]
    scores -= scores.max(axis=1, keepdims=True, where=is_candidate, initial=-np.inf)
    scores = np.where(
        is_candidate, np.maximum(scores, -_MAX_WORD_MARGIN), _WRONG_SCRIPT_SCORE
    )
    scores[~is_candidate.any(axis=1)] = 0
    return np.pad(scores, ((0, 0), (0, 1)), constant_values=_WRONG_SCRIPT_SCORE)


def _count_features(words: TokenizedWords, n_buckets: int) -> np.ndarray:
    """Return the n-gram counts per bucket, followed by the letter counts per script."""
    word_counts = np.bincount(words.index, minlength=len(words.script)).astype(
        np.float64
    )
    lengths = np.diff(words.letter_offsets)
    weights = np.repeat(word_counts, lengths + 1)
    ngram_counts = sum(
        np.bincount(buckets, weights, n_buckets)
        for buckets in _iter_ngram_buckets(words, n_buckets)
    )
    return np.concatenate(
        [ngram_counts, np.bincount(words.script, word_counts * lengths, N_SCRIPTS)]
    )


def _iter_ngram_buckets(words: TokenizedWords, n_buckets: int) -> Iterator[np.ndarray]:
    """For each n, yield the hash buckets of the n-grams ending at each letter and at each word's end."""
    symbols = np.insert(words.letters, words.letter_offsets[1:], ord(" "))
    word_starts = words.letter_offsets[:-1] + np.arange(len(words.script))
    hashes = np.zeros(len(symbols), np.uint32)
    for n in range(_MAX_NGRAM_LENGTH):
        prev_hashes = np.roll(hashes, 1)
        prev_hashes[word_starts] = n
        hashes = (prev_hashes ^ (prev_hashes >> 15) ^ symbols) * _NGRAM_HASH_MULTIPLIER
        yield (hashes.astype(np.int64) * n_buckets) >> 32
