"""Detect and redact credentials using only built-in Spark expressions, with no shuffle."""

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    elt,
    encode,
    exists,
    explode,
    greatest,
    initcap,
    isnotnull,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from gammatlas.llm.arrays import bind_once, prefix_scan
from gammatlas.llm.documents import sanitize_text, with_struct_fields
from gammatlas.llm.markov import RandomnessModel, train_randomness_model

KNOWN_KINDS = ("assign", "access", "hex")
KINDS = (*KNOWN_KINDS, "random")

# One pattern per kind: an assignment to a credential-like name, a cloud access key, a long
# hexadecimal string, and any token long enough to be scored for randomness.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
HEX_STRING_PATTERN = r"[0-9a-f]{24,}"
LONG_TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{16,}"

MIN_ASSIGNED_CHARS = 6
MIN_LOG_RATIO_PER_CHAR = 0.6
PLACEHOLDER = "[REDACTED]"

_WORDS_PER_IDENTIFIER = 3
_UTF32_BYTES = 4
_UTF32_BOM = b"\x00\x00\xfe\xff"


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_log_ratio: float = MIN_LOG_RATIO_PER_CHAR,
) -> DataFrame:
    """Add a `secrets` array of spans, each with a `kind`, a `start` and an exclusive `end`.

    Offsets are zero-based code points. In addition to the known formats, a long token containing a
    letter is reported as 'random' if `model` scores it at least `min_log_ratio` per character.
    Spans of different kinds may overlap; they are sorted by start, then by the order of `KINDS`.
    Null or empty text yields an empty array. Rows are processed independently, so duplicate rows
    and other columns are preserved. An existing `secrets` column is overwritten.
    """
    return docs.withColumn(
        "secrets",
        bind_once(
            sanitize_text(), lambda text: _find_secret_spans(text, model, min_log_ratio)
        ),
    )


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_log_ratio: float = MIN_LOG_RATIO_PER_CHAR,
    placeholder: str = PLACEHOLDER,
    length: str | None = None,
) -> DataFrame:
    """Replace the spans that `find_secrets` detects in `text` with `placeholder`.

    Overlapping or adjacent spans share one placeholder. No rows are dropped, and text without
    secrets, including null text, is unchanged. If `length` names a column, it is updated to the
    new character count for redacted rows.
    """

    def redact_text(text: Column) -> Column:
        def replace_spans(spans: Column) -> Column:
            return when(
                size(spans) > 0,
                array_join(_split_around_spans(text, spans), placeholder),
            )

        return bind_once(_find_secret_spans(text, model, min_log_ratio), replace_spans)

    def build_updated_fields(redacted_text: Column) -> Column:
        fields = [coalesce(redacted_text, "text").alias("text")]
        if length:
            fields.append(coalesce(F.length(redacted_text), length).alias(length))
        return struct(*fields)

    return with_struct_fields(
        docs, bind_once(bind_once(sanitize_text(), redact_text), build_updated_fields)
    )


def train_on_corpus(
    docs: DataFrame, sample_docs: int = 1000, random_samples: int = 20_000
) -> RandomnessModel:
    """Train a randomness model on an unlabelled corpus using synthetic examples.

    Negative examples are identifiers built from the words of about `sample_docs` documents, sampled
    by hash. Positive examples are `random_samples` hash digests in common key encodings.
    """
    n_docs = max(docs.count(), 1)
    sampled_df = docs.filter(
        pmod(xxhash64("doc_id", "text"), lit(n_docs)) < sample_docs
    )
    negative_df = _generate_identifier_samples(
        sampled_df.select("text").distinct()
    ).withColumn("is_random", lit(False))
    positive_df = _generate_random_samples(
        docs.sparkSession, random_samples
    ).withColumn("is_random", lit(True))
    return train_randomness_model(negative_df.union(positive_df))


def _find_secret_spans(
    text: Column, model: RandomnessModel, min_log_ratio: float
) -> Column:
    def has_min_value_length(match: Column) -> Column:
        return (
            F.length(regexp_extract(match, ASSIGNMENT_PATTERN, 2)) >= MIN_ASSIGNED_CHARS
        )

    def looks_random(match: Column) -> Column:
        return match.rlike("[A-Za-z]") & (
            model.log_ratio(match) >= min_log_ratio * F.length(match)
        )

    def resolve_kind_name(span: Column) -> Column:
        kind = lit(list(KINDS))[span["kind"]]
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    spans = concat(
        _find_match_spans(text, "assign", ASSIGNMENT_PATTERN, has_min_value_length),
        _find_match_spans(text, "access", ACCESS_KEY_PATTERN, isnotnull),
        _find_match_spans(text, "hex", HEX_STRING_PATTERN, isnotnull),
        _find_match_spans(text, "random", LONG_TOKEN_PATTERN, looks_random),
    )
    return transform(sort_array(spans), resolve_kind_name)


def _find_match_spans(
    text: Column, kind: str, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the spans of the leftmost non-overlapping matches that satisfy `predicate`.

    Spark does not return match offsets, so they are derived from the lengths of matches and gaps.
    """

    def build_span(match: Column, end: Column) -> Column:
        start = end - F.length(match)
        kind_index = lit(KINDS.index(kind))
        fields = struct(
            start.alias("start"), kind_index.alias("kind"), end.alias("end")
        )
        return when(predicate(match), fields)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        end_deltas = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = F.slice(prefix_scan(end_deltas, lit(0), operator.add), 2, size(matches))
        spans = F.filter(
            zip_with(matches, ends, build_span), lambda span: span.isNotNull()
        )
        return when(exists(matches, lambda match: predicate(match)), spans).otherwise(
            array()
        )

    return bind_once(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _split_around_spans(text: Column, spans: Column) -> Column:
    """Return the text before, between and after `spans`, merging overlapping or adjacent spans."""
    gap_starts = prefix_scan(spans["end"], lit(0), greatest)
    gap_ends = concat(spans["start"], array(F.length(text)))

    def extract_gaps(utf32_text: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            gap_bytes = substring(
                utf32_text, start * _UTF32_BYTES + 1, (end - start) * _UTF32_BYTES
            )
            is_gap = (
                (end > start)
                | (start == 0)
                | (end * _UTF32_BYTES == F.length(utf32_text))
            )
            return when(is_gap, decode(concat(lit(_UTF32_BOM), gap_bytes), "UTF-32"))

        return zip_with(gap_starts, gap_ends, extract_gap)

    # Use fixed-width UTF-32; in UTF-8, every substring call would scan from the start of the text.
    return bind_once(encode(text, "UTF-32"), extract_gaps)


def _generate_identifier_samples(docs: DataFrame) -> DataFrame:
    def chunk_words(words: Column) -> Column:
        starts = sequence(lit(1), size(words) + 1, lit(_WORDS_PER_IDENTIFIER))
        return transform(
            starts, lambda start: F.slice(words, start, _WORDS_PER_IDENTIFIER)
        )

    words = regexp_extract_all(
        lower(sanitize_text()), lit(r"(?<![a-z0-9])[a-z]{2,}(?![a-z0-9])"), 0
    )
    chunks_df = docs.select(
        explode(bind_once(words, chunk_words)).alias("words")
    ).filter(size("words") > 0)
    pascal_case = array_join(transform("words", lambda word: initcap(word)), "")
    number = pmod(F.hash("words"), lit(10_000)).cast("string")
    styles = [
        *(array_join("words", separator) for separator in ("", "_", "-", "/")),
        *(upper(array_join("words", separator)) for separator in ("", "_")),
        pascal_case,
        concat(pascal_case, number),
        concat_ws("-", "words", number),
        concat_ws("_", number, "words"),
    ]
    return chunks_df.select(
        _select_by_modulo(styles, xxhash64("words")).alias("sample")
    )


def _generate_random_samples(spark: SparkSession, count: int) -> DataFrame:
    hex_digest = sha2(col("id").cast("string"), 256)
    base64 = F.base64(substring(unhex(hex_digest), 1, 30))
    alphanumeric = translate(base64, "+/", "")
    encodings = [
        substring(hex_digest, 1, 32),
        upper(substring(hex_digest, 1, 32)),
        base64,
        translate(base64, "+/", "-_"),
        lower(alphanumeric),
        upper(alphanumeric),
    ]
    return spark.range(count).select(
        _select_by_modulo(encodings, col("id")).alias("sample")
    )


def _select_by_modulo(choices: list[Column], selector: Column) -> Column:
    return elt(pmod(selector, lit(len(choices))).cast("int") + 1, *choices)
