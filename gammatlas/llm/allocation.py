"""Cost-based selection of the posting lists each set probes, and candidate pair generation.

Probing a segment's exact signature finds all sets that match on that segment, so any other set
differs by at least one shingle. Also probing its one-deletion neighbourhood raises that bound to
two. Each segment therefore contributes up to two units to a lower bound on the distance. Once the
bound exceeds the maximum allowed distance, no unseen set can be a match. Each set selects the
units with the shortest posting lists.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    explode,
    greatest,
    lit,
    max_by,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from gammatlas.llm.segments import PARITY_WORDS, Segmentation
from gammatlas.operators.groups import Arrays, map_groups
from gammatlas.operators.lookup import LookupTable, salted_join
from gammatlas.session import get_shuffle_partitions
from gammatlas.sources.workspace import materialize

SLICE_ENTRIES = 1024

_ENTRIES_PER_BUCKET = 200_000
_POSTING_LIST_KEYS = ["signature", "of_deletions"]
_SET_COLUMNS = ["set_id", "label", "n_shingles"]


def generate_candidate_pairs(
    entries_df: DataFrame,
    parities: LookupTable,
    segmentation: Segmentation,
    slice_entries: int,
) -> DataFrame:
    """Return candidate pairs (`a`, `b`) of sets with different labels, including all similar ones.

    `entries_df` only needs the entries whose signature occurs under multiple labels. Posting lists
    are split into slices of about `slice_entries` entries. A list's most frequent label gets
    dedicated slices, which sets with that label skip. This avoids self-joining a large cluster
    that is already connected.
    """
    grouped_by_label = entries_df.groupBy(
        "signature", col("is_deletion").alias("of_deletions"), "label"
    )
    list_stats_df = (
        grouped_by_label.count()
        .groupBy(*_POSTING_LIST_KEYS)
        .agg(
            max_by("label", shiftleft("count", 32) + F.hash("label")).alias(
                "main_label"
            ),
            F.max("count").alias("n_main"),
            (F.sum("count") - F.max("count")).alias("n_other"),
        )
    )
    enriched_df = materialize(salted_join(entries_df, list_stats_df, ["signature"]))
    is_main = col("label") == col("main_label")
    main_slices, other_slices = (
        ceil(col(n) / slice_entries) for n in ("n_main", "n_other")
    )
    probes_df = enriched_df.filter(
        ~(col("is_deletion") & col("of_deletions"))
    ).withColumns(
        {
            "unit": (col("is_deletion") | col("of_deletions")).cast("int"),
            "cost": col("n_other") + when(is_main, 0).otherwise(col("n_main")),
            "first_slice": when(is_main, 0).otherwise(-main_slices),
            "last_slice": other_slices - 1,
        }
    )
    n_buckets = max(
        get_shuffle_partitions(entries_df.sparkSession),
        entries_df.count() // _ENTRIES_PER_BUCKET,
    )
    selected_df = materialize(
        _select_cheapest_probes(
            probes_df.filter(col("cost") > 0), segmentation, n_buckets
        )
    )

    def build_join_side(df: DataFrame, slice_id: Column, alias: str) -> DataFrame:
        set_struct = struct(*_SET_COLUMNS, "parities").alias(alias)
        return parities.join(df).select(
            *_POSTING_LIST_KEYS, slice_id.alias("slice"), set_struct
        )

    is_indexed = (col("is_visitor") == 0) & (col("is_deletion") == col("of_deletions"))
    postings_df = LookupTable(
        selected_df.select(*_POSTING_LIST_KEYS).distinct(), _POSTING_LIST_KEYS
    ).join(enriched_df.filter(is_indexed), "semi")
    # Avoid modulo by zero: a pushed-down slice filter may run on rows with no list, so no slices.
    n_slices = greatest(when(is_main, main_slices).otherwise(other_slices), lit(1))
    slice_index = pmod(xxhash64("set_id"), n_slices)
    index_df = build_join_side(
        postings_df, when(is_main, -1 - slice_index).otherwise(slice_index), "b"
    )
    query_df = build_join_side(
        selected_df, explode(sequence("first_slice", "last_slice")), "a"
    )
    joined_df = salted_join(
        query_df, index_df, [*_POSTING_LIST_KEYS, "slice"], min_part_rows=slice_entries
    )
    pairs_df = joined_df.filter(_is_candidate_pair(col("a"), col("b"), segmentation))
    return pairs_df.select(
        col("a.set_id").alias("a"), col("b.set_id").alias("b")
    ).distinct()


def _select_cheapest_probes(
    probes_df: DataFrame, segmentation: Segmentation, n_buckets: int
) -> DataFrame:
    """Select the probes for each member's cheapest units. Segments without probes have no cost."""

    def select_probes(_: dict, rows: Arrays) -> Arrays:
        member = np.unique(
            2 * rows["set_id"] + rows["is_visitor"], return_inverse=True
        )[1]
        segment_keys = (member << 32) + rows["segment"]
        _, first_row, segment = np.unique(
            segment_keys, return_index=True, return_inverse=True
        )
        unit = 2 * segment + rows["unit"]
        exact_cost, deletion_cost = (
            np.bincount(unit, rows["cost"], 2 * len(first_row)).reshape(-1, 2).T
        )
        # The second unit requires the first, so if it is cheaper, both are assigned the mean cost.
        mean_cost = (exact_cost + deletion_cost) / 2
        unit_costs = np.column_stack(
            [np.minimum(exact_cost, mean_cost), np.maximum(deletion_cost, mean_cost)]
        ).ravel()

        unit_member = np.repeat(member[first_row], 2)
        cost_rank_desc = np.bincount(unit_member).cumsum()[unit_member] - np.argsort(
            np.lexsort([unit_costs, unit_member])
        )
        n_cheaper_units = 2 * rows["n_segments"] - cost_rank_desc[unit]
        # A set only probes for smaller matches; larger matches find it through their own probes.
        max_distance = segmentation.max_distance(rows["n_shingles"], rows["n_shingles"])
        is_selected = n_cheaper_units < np.minimum(rows["needed"], max_distance + 1)
        return {name: values[is_selected] for name, values in rows.items()}

    output_schema = probes_df.select(
        *_SET_COLUMNS, *_POSTING_LIST_KEYS, "first_slice", "last_slice"
    ).schema
    bucket = pmod(xxhash64("set_id"), lit(n_buckets)).alias("bucket")
    helper_cols = [
        "is_visitor",
        "needed",
        "n_segments",
        "segment",
        "unit",
        "cost",
        bucket,
    ]
    selected_df = map_groups(
        probes_df.select(*output_schema.names, *helper_cols),
        ["bucket"],
        select_probes,
        output_schema.toDDL(),
    )
    return selected_df.drop("bucket")


def _is_candidate_pair(
    query: Column, entry: Column, segmentation: Segmentation
) -> Column:
    """Return true if labels differ, `entry` is the smaller set, and size and parity filters pass."""
    query_size = query["n_shingles"]
    entry_size = entry["n_shingles"]
    passes_tiebreak = (entry_size == query_size) & (entry["set_id"] < query["set_id"])
    hamming_distance = sum(
        bit_count(query["parities"][word].bitwiseXOR(entry["parities"][word]))
        for word in range(PARITY_WORDS)
    )
    return (
        (query["label"] != entry["label"])
        & ((entry_size < query_size) | passes_tiebreak)
        & segmentation.is_close(
            greatest(hamming_distance, query_size - entry_size), query_size, entry_size
        )
    )
