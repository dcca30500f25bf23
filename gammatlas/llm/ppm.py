"""Byte-level prediction by partial matching (Cleary and Witten, 1984), trained on a full corpus.

Each byte is predicted from its longest context. If it was never seen in that context, the model
escapes to the next shorter one, excluding the bytes already ruled out. Escape probabilities use
method D: each distinct byte in a context contributes half a count to the escape. Shorter contexts
use continuation counts (a byte is counted once per distinct longer context it appears in), so the
trie is independent of input order and can be built by aggregation.

The trie is stored as two tables. Each node is encoded as a bigint: a leading 1 bit followed by its
bytes from oldest to newest.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    count,
    desc,
    explode,
    lag,
    lit,
    log2,
    nvl,
    sequence,
    shiftright,
    try_divide,
    when,
)

from gammatlas.llm.batches import (
    to_byte_buffer,
    flat_map_texts,
    map_texts,
    cache_per_worker,
    concat_ranges,
)
from gammatlas.llm.scoring import (
    HEAD_BYTES,
    head_score_schema,
    aggregate_head_scores,
    select_most_frequent,
)
from gammatlas.operators.lookup import LookupTable
from gammatlas.sources.workspace import materialize, release

MAX_ORDER = 6

# This byte never occurs in UTF-8. It terminates each text and pads the context of the first bytes.
BOUNDARY = 0xFF

_ALPHABET_SIZE = 256
_ESCAPE_COUNT = 0.5
_ENTRY_BYTES = 16

# Keep slices small, because each input byte expands to several 64-bit values.
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class PpmModel:
    """A trained PPM model. Its items are leaf nodes: a byte plus the `order` bytes preceding it.

    `nodes` holds the `count` of each node. For each context, `contexts` holds the `total` count of
    the bytes that follow it, the number of `distinct` such bytes, and their combined count in the
    next shorter context, which is `excluded` after an escape.
    """

    nodes: LookupTable
    contexts: LookupTable
    order: int
    normalize: bool
    head_bytes: int = HEAD_BYTES

    def score_head(self, text: str) -> Column:
        """See `scoring.ScoringModel`."""
        order, normalize = self.order, self.normalize
        leaves = self.nodes.table.where(col("node") >= 1 << 8 * (order + 1))
        head = select_most_frequent(leaves, lit(_ENTRY_BYTES), self.head_bytes)
        log10 = F.log10((col("count") - _ESCAPE_COUNT) / col("total"))
        head_table = (
            self.contexts.join(_with_context(head)).select("node", log10).toArrow()
        )
        get_head_index = cache_per_worker(
            leaves.sparkSession,
            _build_node_index,
            *(c.to_numpy() for c in head_table.columns),
        )

        def score_batch(texts: pa.Array) -> dict:
            index, log10 = get_head_index()
            items, offsets = extract_leaf_nodes(texts, order, normalize)
            return aggregate_head_scores(
                log10[index.get_indexer(items)], offsets, pa.array(items)
            )

        return map_texts(text, score_batch, head_score_schema("bigint"), _SLICE_BYTES)

    def score_rest(self, items: DataFrame) -> DataFrame:
        """See `scoring.ScoringModel`."""
        return LookupTable(
            self.probabilities(items.select("item").distinct()), ["item"]
        ).join(items)

    def probabilities(self, distinct_items: DataFrame) -> DataFrame:
        """Return the `log10` probability and `is_known` flag for each distinct `item`."""
        suffixes = _with_context(_explode_suffixes(distinct_items, self.order))
        suffixes = self.contexts.join(self.nodes.join(suffixes, "left"), "left").fillna(
            0
        )

        def from_longer_context(name: str) -> Column:
            return lag(name, 1, 0).over(
                Window.partitionBy("item").orderBy(desc("length"))
            )

        backoff_steps = suffixes.withColumns(
            {
                "was_predicted": from_longer_context("count") > 0,
                "open_total": col("total") - from_longer_context("excluded"),
                "open_distinct": col("distinct") - from_longer_context("distinct"),
            }
        ).where(~col("was_predicted"))
        symbol_prob = (col("count") - _ESCAPE_COUNT) / col("open_total")
        escape_prob = try_divide(_ESCAPE_COUNT * col("open_distinct"), "open_total")
        n_choices = when(
            col("length") == 1, _ALPHABET_SIZE - col("distinct")
        ).otherwise(1)
        step_prob = when(col("count") > 0, symbol_prob).otherwise(
            nvl(escape_prob, lit(1)) / n_choices
        )
        is_known = (col("length") > self.order) & (col("count") > 0)
        return backoff_steps.groupBy("item").agg(
            F.sum(F.log10(step_prob)).alias("log10"),
            bool_or(is_known).alias("is_known"),
        )


def train_ppm(
    docs: DataFrame,
    order: int = 5,
    normalize: bool = False,
    head_bytes: int = HEAD_BYTES,
) -> PpmModel:
    """Train an unpruned PPM model by counting every byte in contexts of up to `order` bytes.

    With `normalize`, ASCII letters are lowercased and words are joined by single spaces. Duplicate
    rows are counted separately. An empty corpus yields a uniform distribution over all 256 symbols.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must lie between 0 and {MAX_ORDER}")

    def count_leaves(batch: pa.RecordBatch) -> dict:
        items, counts = np.unique(
            extract_leaf_nodes(batch["text"], order, normalize)[0], return_counts=True
        )
        return {"item": items, "count": counts}

    schema = "item bigint, count bigint"
    partial_counts = flat_map_texts(
        docs.select("text"), count_leaves, schema, _SLICE_BYTES
    )
    leaves = materialize(
        partial_counts.groupBy("item").agg(F.sum("count").alias("count"))
    )
    extensions = (
        _explode_suffixes(leaves, order)
        .where(col("length") > 1)
        .select("node")
        .distinct()
    )
    internal_nodes = extensions.groupBy(_drop_oldest_byte("node").alias("node")).count()
    nodes = LookupTable(internal_nodes.union(leaves), ["node"])
    release(leaves)

    suffix_counts = nodes.table.toDF("shorter", "shorter_count")
    nodes_with_suffix = nodes.table.withColumn(
        "shorter", _drop_oldest_byte("node")
    ).join(suffix_counts, "shorter", "left")
    contexts = (
        _with_context(nodes_with_suffix)
        .groupBy("context")
        .agg(
            F.sum("count").alias("total"),
            count("*").alias("distinct"),
            F.sum("shorter_count").alias("excluded"),
        )
    )
    return PpmModel(
        nodes, LookupTable(contexts, ["context"]), order, normalize, head_bytes
    )


def extract_leaf_nodes(
    texts: pa.Array, order: int, normalize: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf node for each byte and end-of-text marker, and the offsets of each text."""
    if normalize:
        words = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        )
        texts = pc.binary_join(words, pa.scalar(" ", texts.type))
    data, offsets = to_byte_buffer(texts)
    padded = np.insert(data, np.repeat(offsets, 8), BOUNDARY)
    windows = np.ndarray(len(padded) - 7, ">i8", padded, strides=(1,))
    text_indices = np.arange(len(offsets))
    sentinel_bit = 1 << 8 * (order + 1)
    padding_indices = concat_ranges(
        offsets[1:] + 8 * text_indices[1:] - 6, np.full(len(texts), 7)
    )
    nodes = np.delete(windows & (sentinel_bit - 1), padding_indices)[1:]
    nodes |= sentinel_bit
    return nodes, offsets + text_indices


def _build_node_index(
    nodes: np.ndarray, log10: np.ndarray
) -> tuple[pd.Index, np.ndarray]:
    """Return a hash index of `nodes` and their values, with NaN appended for misses (index -1)."""
    return pd.Index(nodes), np.append(log10, np.nan)


def _explode_suffixes(items: DataFrame, order: int) -> DataFrame:
    """Explode each `item` into one suffix `node` per `length`, from 1 to `order + 1` bytes."""
    lengths = explode(sequence(lit(1), lit(order + 1))).alias("length")
    return items.select("item", lengths).withColumn(
        "node", _node_suffix("item", col("length"))
    )


def _node_suffix(node_col: str, length: Column) -> Column:
    sentinel_bit = call_function("shiftleft", lit(1).cast("long"), 8 * length)
    return col(node_col).bitwiseAND(sentinel_bit - 1) + sentinel_bit


def _drop_oldest_byte(node_col: str) -> Column:
    """Return the node with its oldest byte removed."""
    return _node_suffix(node_col, F.round(log2(node_col) / 8).cast("int") - 1)


def _with_context(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("context", shiftright("node", 8))
