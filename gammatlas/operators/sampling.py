"""Deterministic hash-based sampling, independent of row order, file layout and task retries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

_MODULUS = 2**31 - 1


def is_sampled(key: Sequence[str], fraction: float, seed: int) -> Column:
    """Return a predicate that is true with probability `fraction` and identical for equal `key` values."""
    return shiftrightunsigned(xxhash64(lit(seed), *key), 11) < round(fraction * 2**53)


def sample(
    df: DataFrame, fraction: float, seed: int, key: Sequence[str] = ()
) -> DataFrame:
    """Sample without replacement by hashing the `key` columns, or all columns by default."""
    return df.filter(is_sampled(key or df.columns, fraction, seed))


def sample_report(
    df: DataFrame, fraction: float, seed: int, key: Sequence[str] = ()
) -> DataFrame:
    """Return one row with the `population` and `sample_size` for `sample`, computed in a single pass."""
    in_sample = is_sampled(key or df.columns, fraction, seed)
    return df.agg(
        count("*").alias("population"), count_if(in_sample).alias("sample_size")
    )


def split(
    df: DataFrame, test_fraction: float, seed: int, key: Sequence[str] = ()
) -> DataFrame:
    """Add `subset` ('train' or 'test'). Duplicates get the same subset, which prevents data leakage."""
    is_test = is_sampled(key or df.columns, test_fraction, seed)
    return df.withColumn("subset", when(is_test, "test").otherwise("train"))


def nested_samples(
    readings: DataFrame, percentages: Sequence[int], seed: int
) -> DataFrame:
    """Return one row per reading and `sample_pct` that includes it.

    Smaller samples are subsets of larger ones. Sampling is keyed on `epoch_s` and uses only modular
    arithmetic, so any SQL engine can reproduce it.
    """
    initial_hash = pmod(
        col("epoch_s") % _MODULUS * 69621 + seed + 7654321, lit(_MODULUS)
    )
    hashed = readings.withColumn("draw", initial_hash)
    for increment in (17, 19):
        hashed = hashed.withColumn(
            "draw", (col("draw") * col("draw") + increment) % _MODULUS
        )
    return (
        hashed.withColumn("sample_pct", explode(lit(list(percentages))))
        .filter(col("draw") * 100 < col("sample_pct").cast("long") * _MODULUS)
        .drop("draw")
    )
