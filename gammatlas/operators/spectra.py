"""Validation, aggregation and shape anomaly scoring for energy spectra.

A one-second spectrum is sparse, with a few dozen counts across thousands of channels. Zeros are
therefore filtered out before more expensive per-element work and before any shuffle.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    flatten,
    forall,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from gammatlas.functions.numeric import ColumnOrName, double_array
from gammatlas.operators.least_squares import triangular_factor
from gammatlas.sources.schemas import SPECTRUM_CHANNELS
from gammatlas.sources.workspace import materialize, materialize_with_metrics


def nonzero_counts(spectrum: ColumnOrName = "spectrum") -> Column:
    """Return the non-zero counts in channel order."""
    return array_remove(spectrum, 0)


def nonzero_channels(spectrum: ColumnOrName = "spectrum") -> Column:
    """Return the indices of channels with a positive count, in ascending order."""
    indices = transform(spectrum, lambda n, channel: when(n > 0, channel).otherwise(-1))
    return array_remove(indices, -1)


def total_counts(spectrum: ColumnOrName = "spectrum") -> Column:
    """Sum the counts across all channels."""
    return aggregate(
        nonzero_counts(spectrum), lit(0).cast("long"), lambda acc, n: acc + n
    )


def is_valid_spectrum(spectrum: ColumnOrName = "spectrum") -> Column:
    """Check that every channel is present, non-null and non-negative. Never returns null."""
    has_valid_counts = forall(nonzero_counts(spectrum), lambda count: count > 0)
    return ((F.size(spectrum) == SPECTRUM_CHANNELS) & has_valid_counts).eqNullSafe(True)


def sum_spectra(records: DataFrame, by: str) -> DataFrame:
    """Sum each group's valid spectra into `summed` and count valid, invalid and mismatched records.

    A record is mismatched if its spectrum is valid but does not sum to its `gamma_cps`.
    """
    is_valid = col("is_sound")
    conditions = {
        "n_sound": is_valid,
        "n_unsound": ~is_valid,
        "n_mismatched": is_valid & ~total_counts().eqNullSafe(col("gamma_cps")),
    }
    flagged = records.withColumn("is_sound", is_valid_spectrum()).select(
        by,
        when(is_valid, col("spectrum")).otherwise(lit([0])).alias("spectrum"),
        *(flag.alias(name) for name, flag in conditions.items()),
    )
    channels = _channel_totals(
        flagged, by, *(count_if(name).alias(name) for name in conditions)
    )
    per_group = channels.groupBy(by).agg(
        *(
            F.max(when(col("channel") == 0, col(name))).alias(name)
            for name in conditions
        ),
        sort_array(collect_list(struct("channel", "counts"))).alias("hits"),
    )
    summed = when(col("n_sound") > 0, _to_dense_spectrum(col("hits")))
    return per_group.select(by, *conditions, summed.alias("summed"))


def net_spectrum(records: DataFrame, threshold: int) -> DataFrame:
    """Compute high and background totals per channel, and the background-subtracted count rate.

    Records with `gamma_cps` at or above `threshold` are high; the rest are background.
    """
    valid = records.filter(is_valid_spectrum()).withColumn(
        "is_high", col("gamma_cps") >= threshold
    )
    groups = {"high_counts": col("is_high"), "background_counts": ~col("is_high")}
    totals, *group_sizes = materialize_with_metrics(
        _channel_totals(valid, "is_high", F.count("*").alias("n_records")),
        *(F.max(when(in_group, col("n_records"))) for in_group in groups.values()),
    )
    pivoted = totals.groupBy("channel").agg(
        *(
            F.sum(when(in_group, col("counts"))).alias(name)
            for name, in_group in groups.items()
        )
    )
    high_cps, background_cps = (
        col(name) / size for name, size in zip(groups, group_sizes)
    )
    channels = records.sparkSession.range(SPECTRUM_CHANNELS)
    return (
        channels.select(col("id").cast("int").alias("channel"))
        .join(pivoted, "channel", "left")
        .fillna(0)
        .withColumn("net_cps", high_cps - background_cps)
    )


def score_shape_anomalies(
    records: DataFrame,
    threshold: int,
    n_bands: int = 16,
    n_components: int = 3,
    min_training_rows: int = 20,
) -> DataFrame:
    """Return records with a valid, non-empty spectrum, replacing it with an anomaly `score`.

    A spectrum's shape is the fraction of its counts in each of `n_bands` equal-width bands. PCA is
    fitted to the shapes of records with `gamma_cps` below `threshold`, and the score is the squared
    reconstruction error. It is null if there are fewer than `min_training_rows` such records.
    """
    output_cols = records.drop("spectrum").columns
    band_width = SPECTRUM_CHANNELS // n_bands
    lengths = [band_width] * (n_bands - 1) + [SPECTRUM_CHANNELS]
    band_counts = array(
        *(
            total_counts(F.slice("spectrum", 1 + k * band_width, n))
            for k, n in enumerate(lengths)
        )
    )
    binned = (
        materialize(
            records.filter(is_valid_spectrum()).select(
                *output_cols, band_counts.alias("bands")
            )
        )
        .withColumn("total", total_counts("bands"))
        .filter(col("total") > 0)
    )
    shape = [col("bands")[band] / col("total") for band in range(n_bands)]

    # In the triangular factor of [1, shape], the first row gives the mean and the remaining rows
    # are the factor of the centred shapes.
    factor, n_training = triangular_factor(
        binned.filter(col("gamma_cps") < threshold), [lit(1.0), *shape]
    )
    if n_training < min_training_rows:
        return binned.select(*output_cols, lit(None).cast("double").alias("score"))
    centred = array(*(s - mean for s, mean in zip(shape, factor[0, 1:] / factor[0, 0])))
    residual_basis = np.linalg.svd(factor[1:, 1:]).Vh[n_components:]

    def add_squared_projection(acc: Column, direction: Column) -> Column:
        projection = sum(
            direction[band] * col("centred")[band] for band in range(n_bands)
        )
        return acc + F.pow(projection, 2)

    directions = array(*map(double_array, residual_basis))
    score = aggregate(directions, lit(0.0), add_squared_projection)
    return binned.withColumn("centred", centred).select(
        *output_cols, score.alias("score")
    )


def _channel_totals(records: DataFrame, by: str, *aggregates: Column) -> DataFrame:
    """Sum `counts` per group and channel.

    Channel 0 is kept for every record, so record-level `aggregates` can be read from its row.
    """
    exploded = records.select("*", posexplode("spectrum").alias("channel", "count"))
    return (
        exploded.filter((col("count") != 0) | (col("channel") == 0))
        .groupBy(by, "channel")
        .agg(F.sum("count").alias("counts"), *aggregates)
    )


def _to_dense_spectrum(entries: Column) -> Column:
    """Build a dense spectrum from sorted `struct<channel, counts>` entries starting at channel 0."""

    def pad_with_zeros(entry: Column, index: Column) -> Column:
        end = coalesce(get(entries, index + 1)["channel"], lit(SPECTRUM_CHANNELS))
        zeros = array_repeat(lit(0).cast("long"), end - entry["channel"] - 1)
        return concat(array(entry["counts"]), zeros)

    return flatten(transform(entries, pad_with_zeros))
