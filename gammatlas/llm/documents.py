"""Column expressions and projections shared by all text operators."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    regexp_count,
)

from gammatlas.functions.numeric import ColumnOrName, as_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Coerce text to valid UTF-8 and replace null with an empty string."""
    return coalesce(make_valid_utf8(as_column(text).cast("string")), lit(""))


def word_count(text: ColumnOrName = "text") -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(sanitize_text(text), lit(WORD_PATTERN)).cast("long")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, is `fold` (false if null)."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def quoted_column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def pack_metadata_columns(docs: DataFrame) -> Column:
    """Pack all columns except `text` into a struct to avoid column name collisions."""
    return F.struct(*(quoted_column(name) for name in docs.columns if name != "text"))


def unpack_metadata_columns(docs: DataFrame, metadata_col: str) -> list[Column]:
    """Restore the columns of `docs` from `text` and the struct built by `pack_metadata_columns`."""
    return [
        col("text") if name == "text" else col(metadata_col).getField(name).alias(name)
        for name in docs.columns
    ]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as columns, evaluating it once per row."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    with_struct = df.withColumn(temp_col, struct)
    field_names = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {name: col(temp_col)[name] for name in field_names}
    ).drop(temp_col)
