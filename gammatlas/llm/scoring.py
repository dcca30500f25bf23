"""Score documents with language models that are too large to broadcast.

A model assigns a probability to each item of a text (a word, or a byte in its context). The most
frequent items (the head) are broadcast, so most of each text is scored during the scan. The
remaining items (the tail) are joined to the model's tables, so the broadcast size never affects
the scores.
"""

from collections.abc import Mapping, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    struct,
)

from gammatlas.llm.batches import Columns, to_list_array, row_sums
from gammatlas.llm.documents import quoted_column
from gammatlas.sources.workspace import materialize

HEAD_BYTES = 16 << 20

_BINS_PER_OCTAVE = 4


class ScoringModel(Protocol):
    """The interface a language model must implement for `score_documents`."""

    def score_head(self, text: str) -> Column:
        """Return a struct of `n_items`, the `log10` sum of head items, and the unscored `rest`."""

    def score_rest(self, items: DataFrame) -> DataFrame:
        """Add each `item`'s `log10` probability and an `is_known` flag for items seen in training."""


def score_documents(
    docs: DataFrame,
    models: Mapping[str, ScoringModel],
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Score each row, returning the `keep` columns and one struct column per key of `models`.

    Each struct holds the text's item count (`n_items`), the number of items seen in training
    (`n_known`), and its `log10` probability. The end-of-text marker counts as an item, so a null or
    empty text has one. Duplicate rows are scored separately. A model's column replaces any `keep`
    column with the same name.
    """
    head_cols = [
        model.score_head("text").alias(f"head_{i}")
        for i, model in enumerate(models.values())
    ]
    passthrough = struct(
        *(quoted_column(name) for name in keep if name not in models)
    ).alias("kept")
    head_scores = docs.select(passthrough, *head_cols).withColumn(
        "row", monotonically_increasing_id()
    )
    materialized = materialize(head_scores)

    scored, score_cols = materialized, []
    for i, (name, model) in enumerate(models.items()):
        head = col(f"head_{i}")
        tail = col(f"rest_{i}")
        tail_scores = model.score_rest(
            materialized.select("row", explode(head["rest"]).alias("item"))
        )
        tail_totals = struct(
            F.sum("log10").alias("log10"), count_if(~col("is_known")).alias("new")
        )
        scored = scored.join(
            tail_scores.groupBy("row").agg(tail_totals.alias(f"rest_{i}")),
            "row",
            "left",
        )
        score_col = struct(
            head["n_items"].alias("n_items"),
            (head["n_items"] - coalesce(tail["new"], lit(0))).alias("n_known"),
            (head["log10"] + coalesce(tail["log10"], lit(0.0))).alias("log10"),
        )
        score_cols.append(score_col.alias(name))
    return scored.select("kept.*", *score_cols)


def select_most_frequent(
    counts: DataFrame, row_bytes: Column, head_bytes: int
) -> DataFrame:
    """Select the highest-`count` rows that fit in `head_bytes`, using a small log-scale histogram."""
    count_bin = floor(log2("count") * _BINS_PER_OCTAVE)
    total_bytes, cutoff_bin = 0, -1
    for bin_id, n_bytes in sorted(
        counts.groupBy(count_bin).agg(F.sum(row_bytes)).collect()
    )[::-1]:
        total_bytes += n_bytes
        if total_bytes > head_bytes:
            cutoff_bin = bin_id
            break
    return counts.filter(count_bin > cutoff_bin)


def head_score_schema(item_type: str) -> str:
    """Return the DDL schema of the `ScoringModel.score_head` struct for the given SQL item type."""
    return f"n_items bigint, log10 double, rest array<{item_type}>"


def aggregate_head_scores(
    log10: np.ndarray, offsets: np.ndarray, items: pa.Array
) -> Columns:
    """Aggregate ragged `items` into the `head_score_schema` fields; `log10` is NaN for tail items."""
    tail_indices = np.flatnonzero(np.isnan(log10))
    log10[tail_indices] = 0
    tail_items = to_list_array(
        items.take(tail_indices), np.searchsorted(tail_indices, offsets)
    )
    return {
        "n_items": np.diff(offsets),
        "log10": row_sums(log10, offsets),
        "rest": tail_items,
    }
