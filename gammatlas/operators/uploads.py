"""Parsing and validation of raw upload lines. Malformed lines never fail a job."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    get,
    lit,
    octet_length,
    posexplode,
    replace,
    size,
    split,
    trim,
    when,
)

from gammatlas.sources.schemas import READING_COLUMNS, READING_TYPES, SPECTRUM_CHANNELS

LINE_KEY = ("file_name", "line_no")
VERDICT_OK = "ok"

# Patterns that record fields must match after trimming.
_COORDINATE_PATTERN = "-?[0-9]{1,3}([.][0-9]+)?"
_COUNT_PATTERN = "-?[0-9]{1,9}"
_TIME_PATTERN = "1[0-9]{9}"

# Possessive quantifiers disable backtracking, so thousands of channels cannot overflow the stack.
_CHANNEL_PATTERN = " *+[0-9]{1,9}+ *+"
_CHANNEL_LIST_PATTERN = f"(?:{_CHANNEL_PATTERN},)*+{_CHANNEL_PATTERN}"

# Most channels are zero. Removing runs of zeros shrinks the regex input to about a tenth.
_ZERO_RUNS = (",0" * 32 + ",", ",0" * 4 + ",")

# Inferred column type for each value category, ordered from narrowest to widest.
_TYPE_BY_COUNT_COLUMN = {
    "n_empty": "string",
    "n_int": "int",
    "n_bigint": "bigint",
    "n_double": "double",
    "n_text": "string",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse `raw_text`, adding a `verdict`, the six typed fields and the unparsed `channels`.

    The verdict is 'ok' or the first failed check: 'field_count', 'detector', 'position', 'counts',
    'time' or 'spectrum'. The other added columns are null unless it is 'ok'. Supports streaming.
    """
    n_fields = len(READING_COLUMNS)
    fields = {name: trim(get("fields", k)) for k, name in enumerate(READING_COLUMNS)}
    channels = get("fields", n_fields)
    shortened = channels
    for zero_run in _ZERO_RUNS:
        shortened = replace(shortened, lit(zero_run), lit(","))
    n_removed = (octet_length(channels) - octet_length("shortened")) / 2
    n_commas = octet_length("shortened") - octet_length(replace("shortened", lit(",")))
    has_valid_channel_count = channels.isNull() | (
        n_removed + n_commas + 1 == SPECTRUM_CHANNELS
    )
    checks = {
        "field_count": (size("fields") >= n_fields) & has_valid_channel_count,
        "detector": fields["detector_id"] != "",
        "position": _full_match(fields["lat"], _COORDINATE_PATTERN)
        & _full_match(fields["lon"], _COORDINATE_PATTERN),
        "counts": _full_match(fields["gamma_cps"], _COUNT_PATTERN)
        & _full_match(fields["neutron_cps"], f"({_COUNT_PATTERN})?"),
        "time": _full_match(fields["epoch_s"], _TIME_PATTERN),
        "spectrum": channels.isNull()
        | _full_match(col("shortened"), _CHANNEL_LIST_PATTERN),
    }
    verdict = coalesce(
        *(when(~passed, name) for name, passed in checks.items()), lit(VERDICT_OK)
    )
    typed_fields = {
        name: fields[name].try_cast(dtype) for name, dtype in READING_TYPES.items()
    }
    is_valid = col("verdict") == VERDICT_OK
    return (
        lines.withColumn("fields", split("raw_text", ",", n_fields + 1))
        .withColumn("shortened", shortened)
        # The generator blocks predicate pushdown, so downstream filters do not repeat the checks.
        .withColumn("verdict", explode(array(verdict)))
        .withColumns(
            {name: when(is_valid, value) for name, value in typed_fields.items()}
        )
        .withColumn("channels", when(is_valid, channels))
        .drop("fields", "shortened")
    )


def validate_lines(lines: DataFrame, key: Sequence[str] = LINE_KEY) -> DataFrame:
    """Return each line's key, `verdict` and typed fields.

    `raw_text` is large, so it is kept only for rejected lines.
    """
    text_if_rejected = when(col("verdict") != VERDICT_OK, col("raw_text")).alias(
        "raw_text"
    )
    return parse_lines(lines).select(
        *key, "verdict", *READING_COLUMNS, text_if_rejected
    )


def rejected_lines(validated: DataFrame, key: Sequence[str] = LINE_KEY) -> DataFrame:
    """Select the rows to quarantine from `validate_lines`, with their key, text and `reason`."""
    rejected = validated.filter(col("verdict") != VERDICT_OK)
    return rejected.select(*key, "raw_text", col("verdict").alias("reason"))


def valid_lines(lines: DataFrame) -> DataFrame:
    """Return the parsed lines that pass every check."""
    return parse_lines(lines).filter(col("verdict") == VERDICT_OK)


def parse_spectrum_records(lines: DataFrame) -> DataFrame:
    """Return the valid lines that have channel data, parsed into a `spectrum` array."""
    may_have_spectrum = octet_length("raw_text") > 2 * SPECTRUM_CHANNELS
    spectrum_lines = valid_lines(lines.filter(may_have_spectrum)).filter(
        col("channels").isNotNull()
    )
    spectrum = split("channels", ",").cast("array<int>").alias("spectrum")
    return spectrum_lines.select(*LINE_KEY, *READING_COLUMNS, spectrum)


def column_types(lines: DataFrame) -> DataFrame:
    """Count values by type for each `field_no` and infer the narrowest type that fits them all."""
    text = trim("text")
    empty, int32, int64, double, other = range(len(_TYPE_BY_COUNT_COLUMN))
    integer_category = (
        when(text.try_cast("int").isNotNull(), int32)
        .when(text.try_cast("bigint").isNotNull(), int64)
        .otherwise(double)
    )
    # Fast path: nearly all fields are single-digit channel counts, which need no regex match.
    is_digit = (octet_length("text") == 1) & col("text").between("0", "9")
    category = (
        when(is_digit, int32)
        .when(text == "", empty)
        .when(_full_match(text, "-?[0-9]+"), integer_category)
        .when(_full_match(text, "-?[0-9]+[.][0-9]+"), double)
        .otherwise(other)
    )
    return (
        lines.select(posexplode(split("raw_text", ",")).alias("field_no", "text"))
        .withColumn("kind", category)
        .groupBy("field_no")
        .agg(
            *(
                count_if(col("kind") == k).alias(name)
                for k, name in enumerate(_TYPE_BY_COUNT_COLUMN)
            ),
            lit(list(_TYPE_BY_COUNT_COLUMN.values()))[F.max("kind")].alias(
                "inferred_type"
            ),
        )
    )


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
