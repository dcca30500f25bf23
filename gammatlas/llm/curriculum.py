"""Mixing sources by weights that change over training, with built-in expressions only.

Training time runs from 0 to 1. A source's schedule is its weight at evenly spaced times, with
straight lines between them. The integral of the whole schedule decides how many words the source
supplies, and the integral up to a time is the part of them that is due by then. Inverting it gives
each copy of a document its time, and sorting by time gives the training order.
"""

import operator
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    element_at,
    first,
    floor,
    greatest,
    least,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sqrt,
    struct,
    substr,
    to_json,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from gammatlas.functions.numeric import double_array
from gammatlas.llm.arrays import lower_bound, bind_once, prefix_scan
from gammatlas.llm.documents import (
    pack_metadata_columns,
    unpack_metadata_columns,
    word_count,
)
from gammatlas.llm.ordering import with_exclusive_prefix_sums
from gammatlas.operators.lookup import LookupTable, salted_join
from gammatlas.sources.workspace import materialize, materialize_with_metrics

# Gives the array of a source's weights from its name and its number, from 0, in code point order.
Schedule = Callable[[Column, Column], Column]

# A source that one more document cannot bring within this share of its target tries several.
_TARGET_TOLERANCE = 0.02


def round_robin_schedule(schedules: Sequence[Sequence[float]]) -> Schedule:
    """Hand out `schedules` in turn to the sources, in code point order with null last."""

    def of_source(_: Column, number: Column) -> Column:
        return array(*map(_weights, schedules))[(number % len(schedules)).cast("int")]

    return of_source


def schedule_by_source(
    schedules: Mapping[str, Sequence[float]], default: Sequence[float] = (1,)
) -> Schedule:
    """The schedule listed under a source's name, or else `default`."""

    def of_source(name: Column, _: Column) -> Column:
        listed = (
            when(name == key, _weights(weights)) for key, weights in schedules.items()
        )
        return coalesce(*listed, _weights(default))

    return of_source


class Curriculum:
    """A mix of whole documents that holds `share` times the words of `docs`.

    Each `source` has a target in proportion to its mean weight. A target stops at `max_repeats`
    times the source's words, and the excess is shared among the others by weight. A source is read
    in an order that `seed` and the rows' content decide, as often as its target allows; the last
    reading stops at the target, and the document that best fills the gap completes it. If that
    misses the target by more than 2%, shorter documents fill the gap where they come nearer.

    Null is a source of its own. A text without words is never taken, nor is a source of weight 0.
    Repeated rows are documents of their own. Ties go by content, so reruns agree however the
    input is partitioned. Texts stay out of all shuffles but those of `in_training_order`.
    """

    def __init__(
        self,
        docs: DataFrame,
        schedule: Schedule,
        max_repeats: int = 3,
        share: float = 1.0,
        seed: int = 0,
    ):
        self._docs = docs
        # The prefix sorts null last, and lets it match itself in joins.
        source_key = coalesce(concat(lit("0"), col("source").cast("string")), lit("1"))
        narrow = docs.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            source_key.alias("source_key"),
            word_count().alias("size"),
            xxhash64(lit(seed), "doc_id", "text").alias("draw"),
            _content_hash(docs),
        )
        sized, n_words = materialize_with_metrics(narrow, F.sum("size"))
        self._sources = _compute_source_targets(
            sized, schedule, max_repeats, share * (n_words or 0)
        )
        self._sized = sized
        self._copies = _assign_copy_positions(sized, self._sources)

    def report(self) -> DataFrame:
        """For every row its `doc_id` and `size` in words, its source's `source_size` and `target`,
        the words `taken` from it, and the `first_position` at which training meets it, if any.
        """
        uses = self._copies.groupBy("row").agg(
            F.sum("size").alias("taken"), F.min("position").alias("first_position")
        )
        rows = (
            self._sources.join(self._sized)
            .join(uses, "row", "left")
            .fillna({"taken": 0})
        )
        return rows.select(
            "doc_id", "size", "source_size", "target", "taken", "first_position"
        )

    def in_training_order(self, position: str | None = "position") -> DataFrame:
        """One row of the input for each copy taken, sorted by range into training order.

        The number of words before a copy is added under the name `position`, unless that is None.
        """
        docs = self._docs
        rows = docs.select(
            _content_hash(docs), "text", pack_metadata_columns(docs).alias("others")
        )
        distinct = rows.groupBy("content").agg(
            *(first(c).alias(c) for c in ("text", "others"))
        )
        copies = salted_join(
            self._copies.select("content", "position"), distinct, ["content"]
        )
        columns = dict(zip(docs.columns, unpack_metadata_columns(docs, "others")))
        if position:
            columns[position] = col("position").alias(position)
        return copies.orderBy("position").select(*columns.values())


def _compute_source_targets(
    sized: DataFrame, schedule: Schedule, max_repeats: int, n_words: float
) -> LookupTable:
    """Per source: `source_size`, the `source_start` of its words, its `weights` and `target`."""
    sizes = materialize(
        sized.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    )
    key = col("source_key")
    name = when(key.startswith("0"), substr(key, lit(2)))
    scheduled = (
        with_exclusive_prefix_sums(
            sizes, ["source_key"], number=lit(1), source_start="source_size"
        )
        .withColumn("weights", schedule(name, col("number")))
        .withColumn("integrals", _cumulative_integrals(col("weights")))
        .withColumn("weight", element_at("integrals", -1))
        .withColumn("cap", col("source_size") * max_repeats)
    )
    sources = materialize(scheduled)

    # Sources reach their caps in the order of cap / weight. Supposing that all before one source
    # are full gives a number of words per weight that is never too high, and right for one of them.
    weighted = sources.filter(col("weight") > 0)
    all_weight = weighted.agg(F.sum("weight")).scalar()
    order = [col("cap") / col("weight"), key]
    filling = with_exclusive_prefix_sums(
        weighted, order, full_words="cap", full_weight="weight"
    )
    open_weight = greatest(all_weight - col("full_weight"), "weight")
    levels = filling.select(
        ((n_words - col("full_words")) / open_weight).alias("level")
    )
    level = levels.agg(F.max("level")).first()[0] or 0.0

    target = least(col("cap").cast("double"), level * col("weight")).alias("target")
    kept = ["source_key", "source_size", "source_start", "weights", "integrals", target]
    return LookupTable(sources.select(*kept), ["source_key"])


def _assign_copy_positions(sized: DataFrame, sources: LookupTable) -> DataFrame:
    """One row for each copy that is taken, with its `position` in words."""
    by_content = ["draw", "content", "row"]
    lined_up = with_exclusive_prefix_sums(
        sized.filter("size > 0"), ["source_key", *by_content], start="size"
    )
    lined_up = sources.join(materialize(lined_up))
    n_readings = floor(col("target") / col("source_size"))
    rows = lined_up.withColumn("start", col("start") - col("source_start")).withColumn(
        "room", col("target") - n_readings * col("source_size") - col("start")
    )
    fits = col("size") <= col("room")

    readings = array_repeat(lit(0), (n_readings + fits.cast("long")).cast("int"))
    in_turn = rows.select("*", posexplode(readings).alias("reading", "unused"))
    start = col("reading") * col("source_size") + col("start")
    kept = ["source_key", "size", *by_content]
    fillers = _select_gap_fillers(rows.filter(~fits), kept, by_content)
    copies = in_turn.select(*kept, start.alias("start")).union(fillers)

    due = (col("start") + col("size") / 2) / col("target")
    timed = sources.join(copies).select(
        "size", "start", *by_content, _inverse_cdf(due).alias("time")
    )
    order = ["time", "draw", "content", "start", "row"]
    placed = with_exclusive_prefix_sums(materialize(timed), order, position="size")
    return materialize(placed.select("row", "content", "size", "position"))


def _select_gap_fillers(
    left_out: DataFrame, columns: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Per source, the documents left out of the last reading that close the gap, if any.

    A long document can leave a gap that no single one matches. The reading then goes on in `order`
    through those that are no longer than the gap, and the choice that misses by less is kept.
    """
    source = ["source_key"]
    size = col("size")
    gap = col("gap")
    candidates = _with_word_gap(left_out)
    single = _select_best_filler(candidates, columns)
    least_miss = F.min(least(F.abs(size - gap), gap)).alias("miss")
    misses = candidates.groupBy(*source, "target").agg(least_miss)
    is_far = col("miss") > _TARGET_TOLERANCE * col("target")
    far = LookupTable(misses.filter(is_far).drop("target"), source)
    short, n_short = materialize_with_metrics(
        far.join(candidates).filter(size <= gap), count("*")
    )
    if not n_short:
        return single

    lined_up = materialize(
        with_exclusive_prefix_sums(short, [*source, *order], start="size")
    )
    firsts = LookupTable(
        lined_up.groupBy(*source).agg(F.min("start").alias("first")), source
    )
    rows = firsts.join(lined_up).withColumn("room", gap - (col("start") - col("first")))
    fits = size <= col("room")
    start = (col("target") - col("room")).alias("start")
    last = _select_best_filler(_with_word_gap(rows.filter(~fits).drop("gap")), columns)
    several = materialize(rows.filter(fits).select(*columns, start).union(last))

    filled = several.groupBy(*source).agg(F.sum(size).alias("filled"))
    compared = filled.join(short.select(*source, "gap", "miss").distinct(), source)
    is_nearer = F.abs(col("filled") - gap) < col("miss")
    nearer = LookupTable(compared.filter(is_nearer).select(*source), source)
    return nearer.join(single, "anti").union(nearer.join(several, "semi"))


def _with_word_gap(left_out: DataFrame) -> DataFrame:
    """Add the `gap`: the words that a source still lacks where its reading stopped."""
    gaps = left_out.groupBy("source_key").agg(F.max("room").alias("gap"))
    return LookupTable(gaps, ["source_key"]).join(left_out)


def _select_best_filler(candidates: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per source, the one document that best closes the `gap`, if any."""
    miss = F.abs(col("size") - col("gap"))
    filler = struct(*columns, (col("target") - col("gap")).alias("start"))
    best = min_by(filler, struct(miss, *columns)).alias("best")
    helpful = candidates.filter(miss < col("gap"))
    return helpful.groupBy("source_key").agg(best).select("best.*")


def _cumulative_integrals(weights: Column) -> Column:
    """The integral of a schedule from time 0 to each of its points."""
    n_steps = F.size(weights) - 1
    lefts = F.slice(weights, 1, n_steps)
    rights = F.slice(weights, 2, n_steps)
    areas = zip_with(lefts, rights, lambda left, right: (left + right) / 2 / n_steps)
    return prefix_scan(areas, lit(0.0), operator.add)


def _inverse_cdf(due: Column) -> Column:
    """The time by which the share `due` of a source's target is demanded."""
    weights = col("weights")
    integrals = col("integrals")
    n_steps = F.size(weights) - 1
    demand = least(due, lit(1.0)) * element_at(integrals, -1)

    def solve(step: Column) -> Column:
        rest = (demand - integrals[step]) * n_steps
        weight = weights[step]
        discriminant = weight * weight + 2 * (weights[step + 1] - weight) * rest
        return (
            step + 2 * rest / (weight + sqrt(greatest(discriminant, lit(0))))
        ) / n_steps

    return bind_once(lower_bound(integrals, demand) - 1, solve)


def _content_hash(docs: DataFrame) -> Column:
    """A digest that two rows share only if one can stand for the other."""
    content = struct(
        pack_metadata_columns(docs), xxhash64("text"), col("text").isNull()
    )
    return unhex(md5(to_json(content))).alias("content")


def _weights(weights: Sequence[float]) -> Column:
    if not weights or min(weights) < 0:
        raise ValueError("a schedule needs one weight or more, and none below 0")
    return double_array([*weights, *weights] if len(weights) == 1 else weights)
