"""Exact self-join of documents on the Jaccard similarity of their word shingles.

The steps rely on the pigeonhole principle described in `segments`:

1. Deduplicate identical texts into one shingle set.
2. Prune sets with enough unique segments to rule out any match. This removes most of a corpus.
3. Compare each remaining set with the leaders of its posting lists. This links a cluster of
   near-duplicates of any size with one or two comparisons per member.
4. Prune sets with enough segments unique to their cluster to rule out any match outside it.
5. Index the rest with their one-deletion neighbourhoods, and use `allocation` to generate every
   candidate pair across clusters.

All links are verified against the actual words.
"""

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    crc32,
    desc,
    first,
    floor,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    sha2,
    shiftleft,
    shiftright,
    struct,
    unhex,
)

from gammatlas.llm.allocation import SLICE_ENTRIES, generate_candidate_pairs
from gammatlas.llm.batches import (
    to_list_array,
    flat_map_texts,
    release_unused_memory,
    map_texts,
)
from gammatlas.llm.documents import (
    WORD_PATTERN,
    sanitize_text,
    pack_metadata_columns,
    unpack_metadata_columns,
    with_struct_fields,
)
from gammatlas.llm.segments import PARITY_WORDS, Segmentation
from gammatlas.operators.components import connected_components
from gammatlas.operators.lookup import LookupTable, salted_join
from gammatlas.sources.workspace import materialize, release

_ENTRY_TYPES = {
    "is_visitor": "tinyint",
    "needed": "int",
    "n_segments": "int",
    "segment": "int",
    "is_deletion": "boolean",
}
_SLICE_BYTES = 1 << 20

# Try a second leader only if it leads at least this fraction of the top leader's posting list count.
_MIN_VOTE_SHARE = 0.25


class JaccardJoin:
    """Clusters documents that are linked, directly or transitively, by text similarity.

    Each text is represented by its set of distinct `n_words`-word shingles, with ASCII letters
    lowercased. A shorter text is a single shingle. Null texts and texts without words are never
    linked, even to exact duplicates. Two sets link if their Jaccard similarity is at least `threshold`.

    No link between two clusters is missed. Redundant links within a cluster are not searched for,
    since n near-duplicates have O(n^2) of them. The join runs eagerly in the constructor.
    """

    def __init__(
        self,
        docs: DataFrame,
        n_words: int = 5,
        threshold: float = 0.8,
        slice_entries: int = SLICE_ENTRIES,
    ):
        self._docs = docs
        self._segmentation = Segmentation(n_words, threshold)
        self._sets = self._distinct_texts()
        candidates = materialize(self._suspects())
        columns = ["set_id", "rank", "is_visitor", "needed", "signature"]
        entries = materialize(self._entries(candidates, columns))
        leader_links = self._verified(_leader_pairs(entries), candidates)
        unresolved = _find_unresolved_sets(
            entries, connected_components(leader_links)
        ).join(candidates)
        release(entries)

        shared_entries = self._contested_neighbourhoods(unresolved)
        remaining = materialize(
            LookupTable(shared_entries.select("set_id").distinct(), ["set_id"]).join(
                candidates
            )
        )
        pairs = generate_candidate_pairs(
            shared_entries, self._parities(remaining), self._segmentation, slice_entries
        )
        self._links = leader_links.union(self._verified(pairs, remaining))
        release(shared_entries, candidates, remaining)

    def components(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id` (the minimum id in its cluster).

        Duplicate rows are preserved. `component_id` is null only if the cluster has no non-null id.
        """
        representatives = self._first_of_groups().select(
            "set_id", col("first.doc_id").alias("first_id")
        )
        min_id = coalesce("first_id", "others.doc_id").alias("least_id")
        labelled_sets = self._sets.join(representatives, "set_id", "left")
        doc_digests = materialize(self._docs.select("doc_id", _text_digest()))
        return (
            LookupTable(
                labelled_sets.select("digest", "n_shingles", min_id), ["digest"]
            )
            .join(doc_digests, "left")
            .select(
                "doc_id",
                coalesce("n_shingles", lit(0)).alias("n_shingles"),
                coalesce("least_id", "doc_id").alias("component_id"),
            )
        )

    def links(self) -> DataFrame:
        """Return verified (`doc_id`, `other_id`) pairs spanning each cluster, using each text's minimum id."""
        id_lookup = LookupTable(
            self._sets.select("set_id", "others.doc_id"), ["set_id"]
        )
        with_right_id = id_lookup.join(self._links.toDF("a", "set_id")).select(
            "a", "doc_id"
        )
        return id_lookup.join(with_right_id.toDF("set_id", "other_id")).select(
            "doc_id", "other_id"
        )

    def survivors(self) -> DataFrame:
        """Deduplicate the input, keeping one row per cluster (the minimum id) with all its columns."""
        duplicates = self._first_of_groups().filter(
            col("set_id") != col("first.set_id")
        )
        deduplicated = LookupTable(duplicates.select("set_id"), ["set_id"]).join(
            self._sets, "anti"
        )
        blank_docs = self._docs.filter(~sanitize_text().rlike(WORD_PATTERN))
        return deduplicated.select(
            *unpack_metadata_columns(self._docs, "others")
        ).union(blank_docs)

    def _distinct_texts(self) -> DataFrame:
        """Return the minimum-id row of each non-blank text, with a `set_id` and its `needed` unit counts."""
        segmentation = self._segmentation

        def compute_stats(texts: pa.Array) -> dict:
            sizes = np.diff(segmentation.hashed_sets(texts)[1])
            members = segmentation.members(sizes)
            offsets = np.searchsorted(members.row, np.arange(len(texts) + 1))
            return {
                "n_shingles": sizes,
                "needed": to_list_array(members.needed, offsets),
            }

        non_blank_docs = self._docs.filter(sanitize_text().rlike(WORD_PATTERN))
        hashed = non_blank_docs.select(
            _text_digest(), "text", pack_metadata_columns(self._docs).alias("others")
        )
        doc_id = col("others.doc_id")
        sort_key = struct(doc_id.isNull(), doc_id, col("others").cast("string"))
        aggregations = first("text").alias("text"), min_by("others", sort_key).alias(
            "others"
        )
        stats = map_texts("text", compute_stats, "n_shingles bigint, needed array<int>")
        sets = with_struct_fields(hashed.groupBy("digest").agg(*aggregations), stats)
        return materialize(sets.withColumn("set_id", monotonically_increasing_id()))

    def _suspects(self) -> DataFrame:
        """Return the sets that may have a match, with a lower `rank` for those with less unique content."""
        entries = self._entries(self._sets, ["set_id", "is_visitor", "signature"])
        member = F.min(2 * col("set_id") + col("is_visitor")).alias("member")
        singletons = (
            entries.groupBy("signature")
            .agg(member, count("*").alias("n"))
            .filter("n = 1")
        )
        band_counts = array(*(count_if(col("member") % 2 == role) for role in (0, 1)))
        unique_counts = singletons.groupBy(shiftright("member", 1).alias("set_id")).agg(
            band_counts.alias("own")
        )
        sets = self._sets.select("set_id", "digest", "needed").join(
            unique_counts, "set_id", "left"
        )
        n_unique = coalesce("own", array(lit(0), lit(0)))
        is_candidate = (n_unique[0] < get("needed", 0)) | (
            n_unique[1] < get("needed", 1)
        )
        rank = shiftleft(floor(n_unique[0] * 1024 / get("needed", 0)), 32) + crc32(
            "digest"
        )
        ranked = LookupTable(
            sets.filter(is_candidate).select("set_id", rank.alias("rank")), ["set_id"]
        )
        return ranked.join(
            self._sets.select("set_id", "n_shingles", sanitize_text().alias("text"))
        )

    def _contested_neighbourhoods(self, sets: DataFrame) -> DataFrame:
        """Return entries, including deletions, whose posting list spans clusters and has a non-deletion entry."""
        columns = ["set_id", "label", "n_shingles", "signature", *_ENTRY_TYPES]
        entries = materialize(self._entries(sets, columns, neighbourhoods=True))
        is_shared = (F.min("label") < F.max("label")) & ~bool_and("is_deletion")
        shared_entries = materialize(_filter_posting_lists(entries, is_shared))
        release(entries)
        return shared_entries

    def _parities(self, sets: DataFrame) -> LookupTable:
        segmentation = self._segmentation

        def compute_parities(texts: pa.Array) -> dict:
            parity_words = segmentation.parities(texts).ravel()
            return {
                "parities": to_list_array(
                    parity_words, PARITY_WORDS * np.arange(len(texts) + 1)
                )
            }

        with_parities = with_struct_fields(
            sets, map_texts("text", compute_parities, "parities array<bigint>")
        )
        return LookupTable(with_parities.select("set_id", "parities"), ["set_id"])

    def _entries(
        self, sets: DataFrame, columns: Sequence[str], neighbourhoods: bool = False
    ) -> DataFrame:
        """Build index entries for `sets` with the given `columns`, which may include its bigint columns."""
        segmentation = self._segmentation
        passthrough_cols = [
            name
            for name in columns
            if name in sets.columns and name not in _ENTRY_TYPES
        ]

        def build_entries(batch: pa.RecordBatch) -> dict:
            entries = segmentation.entries(batch["text"], neighbourhoods)
            return {
                **entries,
                **{name: batch[name].take(entries["row"]) for name in passthrough_cols},
            }

        schema = ", ".join(
            f"{name} {_ENTRY_TYPES.get(name, 'bigint')}" for name in columns
        )
        return flat_map_texts(
            sets.select("text", *passthrough_cols), build_entries, schema, _SLICE_BYTES
        )

    def _verified(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Keep the candidate pairs (`a`, `b`) whose texts meet the similarity threshold."""
        segmentation = self._segmentation

        @arrow_udf("boolean")
        def are_similar(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            get_shingles = lru_cache(maxsize=4)(segmentation.shingles)
            set_pairs = (
                (get_shingles(a.as_py()), get_shingles(b.as_py()))
                for a, b in zip(left_texts, right_texts)
            )
            pair_stats = (
                (len(a) + len(b) - 2 * len(a & b), len(a), len(b)) for a, b in set_pairs
            )
            matches = [segmentation.is_close(*stats) for stats in pair_stats]
            release_unused_memory()
            return pa.array(matches, pa.bool_())

        pairs = materialize(pairs)
        texts = sets.select("set_id", "text")
        for side in ("a", "b"):
            with_text = salted_join(
                pairs.withColumn("set_id", col(side)), texts, ["set_id"]
            )
            pairs = with_text.select(
                *pairs.columns, col("text").cast("binary").alias(f"of_{side}")
            )
        return materialize(pairs.filter(are_similar("of_a", "of_b")).select("a", "b"))

    def _first_of_groups(self) -> DataFrame:
        """Map each linked `set_id` to its cluster representative `first`, a struct with `doc_id` and `set_id`."""
        doc_id = col("others.doc_id")
        sort_key = struct(doc_id.isNull().alias("is_last"), doc_id, "digest", "set_id")
        clusters = connected_components(self._links).toDF("set_id", "group")
        representatives = (
            clusters.join(self._sets, "set_id")
            .groupBy("group")
            .agg(F.min(sort_key).alias("first"))
        )
        return LookupTable(representatives, ["group"]).join(clusters)


def _leader_pairs(entries: DataFrame) -> DataFrame:
    """Pair each set `a` with up to two sets `b` that most often have the lowest rank in its posting lists.

    Two are tried because the top leader may share only a long passage with all copies of `a`.
    """
    leader = min_by("set_id", "rank").alias("b")
    list_size = count("*").alias("n")
    leaders = (
        entries.groupBy("signature").agg(leader, list_size).filter("n > 1").drop("n")
    )
    postings = entries.select("signature", col("set_id").alias("a"))
    with_leader = salted_join(postings, leaders, ["signature"])
    votes = with_leader.filter("a != b").groupBy("a", "b").count()
    vote_window = Window.partitionBy("a").orderBy(desc("count"), "b")
    has_enough_votes = col("count") >= _MIN_VOTE_SHARE * first("count").over(
        vote_window
    )
    is_selected = (row_number().over(vote_window) <= 2) & has_enough_votes
    return votes.withColumn("is_tried", is_selected).filter("is_tried").select("a", "b")


def _find_unresolved_sets(entries: DataFrame, clusters: DataFrame) -> LookupTable:
    """Return the `set_id` and cluster `label` of sets that may have a match in another cluster."""
    with_cluster = LookupTable(clusters.toDF("set_id", "group"), ["set_id"]).join(
        entries, "left"
    )
    labelled = with_cluster.withColumn("label", coalesce("group", "set_id"))
    member_keys = ["set_id", "label", "is_visitor", "needed"]
    shared = _filter_posting_lists(
        labelled.select(*member_keys, "signature"), F.min("label") < F.max("label")
    )
    deltas = labelled.select(*member_keys, lit(1).alias("n")).union(
        shared.select(*member_keys, lit(-1))
    )
    unique_counts = deltas.groupBy(*member_keys).agg(F.sum("n").alias("n_own"))
    return LookupTable(
        unique_counts.filter("n_own < needed").select("set_id", "label").distinct(),
        ["set_id"],
    )


def _filter_posting_lists(entries: DataFrame, condition: Column) -> DataFrame:
    """Keep the entries whose signature's posting list satisfies the aggregate `condition`."""
    matching_lists = (
        entries.groupBy("signature").agg(condition.alias("holds")).filter("holds")
    )
    return salted_join(
        entries, matching_lists.select("signature"), ["signature"], "semi"
    )


def _text_digest() -> Column:
    return unhex(sha2(sanitize_text(), 256)).alias("digest")
