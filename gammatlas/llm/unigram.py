"""Unigram language model with add-one smoothing, used as a baseline for stronger models."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log10, octet_length

from gammatlas.llm.batches import (
    SplitTexts,
    flat_map_texts,
    map_texts,
    cache_per_worker,
)
from gammatlas.llm.scoring import (
    HEAD_BYTES,
    head_score_schema,
    aggregate_head_scores,
    select_most_frequent,
)
from gammatlas.operators.lookup import salted_join
from gammatlas.sources.workspace import materialize_with_metrics

# Words are lowercased, so this uppercase sentinel cannot collide with a real word.
_END_TOKEN = "END"
_ENTRY_BYTES = 16


@dataclass(frozen=True)
class UnigramModel:
    """Holds the `count` of each `item`, which is an ASCII-lowercased word or the end-of-text token.

    An item seen c times has probability (c + 1) / (n_tokens + n_distinct + 1).
    """

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    head_bytes: int = HEAD_BYTES

    def score_head(self, text_col: str) -> Column:
        """See `scoring.ScoringModel`."""
        head_df = select_most_frequent(
            self.counts, octet_length("item") + _ENTRY_BYTES, self.head_bytes
        )
        head_table = head_df.select("item", self._log10()).toArrow()
        get_head_table = cache_per_worker(
            self.counts.sparkSession, pa.Table.combine_chunks, head_table
        )

        def score_batch(texts: pa.Array) -> dict:
            words = _tokenize(texts)
            word_indices = pc.index_in(
                get_head_table()["item"], value_set=words.distinct
            )
            log10_probs = np.full(len(words.distinct), np.nan)
            log10_probs[word_indices.drop_null().to_numpy()] = get_head_table()[
                "log10"
            ].filter(word_indices.is_valid())
            items = pa.DictionaryArray.from_arrays(words.indices, words.distinct)
            return aggregate_head_scores(
                log10_probs[words.indices], words.offsets, items
            )

        return map_texts(text_col, score_batch, head_score_schema("string"))

    def score_rest(self, items: DataFrame) -> DataFrame:
        """See `scoring.ScoringModel`."""
        joined_df = salted_join(items, self.counts, ["item"], "left")
        is_known = col("count").isNotNull().alias("is_known")
        return joined_df.select(*items.columns, self._log10(), is_known)

    def _log10(self) -> Column:
        smoothed_count = coalesce("count", lit(0)) + 1
        return log10(smoothed_count / (self.n_tokens + self.n_distinct + 1)).alias(
            "log10"
        )


def train_unigram(docs: DataFrame, head_bytes: int = HEAD_BYTES) -> UnigramModel:
    """Train by counting words and end-of-text tokens. On an empty corpus, every probability is 1."""

    def count_batch(batch: pa.RecordBatch) -> dict:
        words = _tokenize(batch["text"])
        return {"item": words.distinct, "count": np.bincount(words.indices)}

    partial_counts_df = flat_map_texts(
        docs.select("text"), count_batch, "item string, count bigint"
    )
    total_counts_df = partial_counts_df.groupBy("item").agg(
        F.sum("count").alias("count")
    )
    counts_df, n_tokens, n_distinct = materialize_with_metrics(
        total_counts_df, F.sum("count"), count("*")
    )
    return UnigramModel(counts_df, n_tokens or 0, n_distinct, head_bytes)


def _tokenize(texts: pa.Array) -> SplitTexts:
    terminated_texts = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), _END_TOKEN, " "
    )
    word_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated_texts))
    encoded = word_lists.flatten().dictionary_encode()
    return SplitTexts(
        encoded.dictionary, encoded.indices.to_numpy(), word_lists.offsets.to_numpy()
    )
