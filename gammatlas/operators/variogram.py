"""Empirical semivariograms over all pairs of readings, computed without materializing the pairs.

Readings are aggregated to a count n, a sum S and a sum of squares Q per mesh node. Two nodes then
represent n * n' pairs whose squared differences sum to n'Q + nQ' - 2SS', and all node pairs with
the same offset have the same distance. Each mesh block accumulates these sums per offset.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    lit,
    rint,
    sort_array,
    struct,
    try_divide,
    when,
)

from gammatlas.functions.fitting import fit_spherical, spherical_semivariance
from gammatlas.geometry import NODE_KEYS, Mesh
from gammatlas.operators.blocks import Block, BlockLayout, fast_fft_length, map_blocks
from gammatlas.operators.groups import Arrays

BIN_COLUMNS = ("lag_bin", "n_pairs", "lag_m", "semivariance")
MODEL_COLUMNS = ("nugget", "psill", "range_m")

_BLOCK_NODES = 256
_MOMENT_COLUMNS = ("n", "total", "squares")


def node_moments(
    readings: DataFrame,
    mesh: Mesh,
    by: Sequence[str] = (),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute the count, sum and sum of squares of `gamma_cps` per group and mesh node."""
    value = col("gamma_cps").cast("double")
    moments = count("*"), F.sum(value), F.sum(value * value)
    aggregates = (moment.alias(name) for moment, name in zip(moments, _MOMENT_COLUMNS))
    return (
        readings.withColumns(mesh.node())
        .groupBy(*by, *NODE_KEYS)
        .agg(*aggregates, *extra)
    )


def single_value_moments(nodes: DataFrame, value_col: str) -> DataFrame:
    """Add moment columns to nodes that each have a single value."""
    return nodes.withColumns(
        dict(zip(_MOMENT_COLUMNS, (lit(1), col(value_col), F.pow(value_col, 2))))
    )


def detrend_moments(nodes: DataFrame, surface: Column) -> DataFrame:
    """Return the moments of the residuals after subtracting `surface` from each node's values."""
    n, total, squares = map(col, _MOMENT_COLUMNS)
    mean_residual = total / n - surface
    centred_squares = squares - total * total / n
    return nodes.withColumns(
        {
            "total": n * mean_residual,
            "squares": centred_squares + n * F.pow(mean_residual, 2),
        }
    )


def empirical_variogram(
    nodes: DataFrame,
    mesh: Mesh,
    max_lag_m: float,
    bin_m: float = 1.0,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `n_pairs`, mean `lag_m` and `semivariance` per group and non-empty `lag_bin`.

    Includes every unordered pair less than `max_lag_m` apart, even pairs within the same node.
    """
    bins = _lag_bins(nodes, mesh, max_lag_m, bin_m, by)
    return bins.filter(col("n_pairs") > 0).select(*by, *BIN_COLUMNS)


def variogram_by_direction(
    nodes: DataFrame,
    mesh: Mesh,
    max_lag_m: float,
    bin_m: float = 1.0,
    n_directions: int = 4,
) -> DataFrame:
    """Compute the empirical variogram per `azimuth`, in degrees clockwise from north in [0, 180)."""
    bins = _lag_bins(nodes, mesh, max_lag_m, bin_m, (), n_directions)
    return bins.filter(col("n_pairs") > 0).select("azimuth", *BIN_COLUMNS)


def fit_variogram_models(
    nodes: DataFrame,
    mesh: Mesh,
    max_lag_m: float,
    ranges_m: Sequence[float],
    bin_m: float = 1.0,
    by: Sequence[str] = (),
) -> DataFrame:
    """Fit a spherical model per group, returning `n_readings`, `n_pairs`, `bins` and `MODEL_COLUMNS`.

    The best range is selected from `ranges_m`. The model is null for groups without pairs.
    """
    groups = (
        _lag_bins(nodes, mesh, max_lag_m, bin_m, by)
        .groupBy(*by)
        .agg(
            F.sum("n_readings").alias("n_readings"),
            F.sum("n_pairs").alias("n_pairs"),
            collect_list(when(col("n_pairs") > 0, struct(*BIN_COLUMNS))).alias("bins"),
        )
    )
    model = explode(array(fit_spherical(sort_array("bins"), ranges_m))).alias("model")
    return groups.select("*", model).select(
        *groups.columns, *(f"model.{name}" for name in MODEL_COLUMNS)
    )


def model_curves(models: DataFrame, distances_m: Sequence[int]) -> DataFrame:
    """Evaluate each model's `semivariance`, returning one row per model and distance `h_m`."""
    exploded = models.withColumn("h_m", explode(lit(list(distances_m))))
    return exploded.withColumn("semivariance", spherical_semivariance("h_m"))


def long_range_variogram(
    readings: DataFrame, mesh: Mesh, bin_m: float, n_bins: int
) -> DataFrame:
    """Estimate `n_pairs` and `semivariance` for every `lag_bin`, using unrounded positions.

    Sums for all offsets are computed by FFT (Marcotte, 1996), so long lags are cheap. All pairs are
    included. The only approximation is that pairs with the same offset are binned by their mean
    true displacement, which keeps two dense clusters in the correct bin even near a bin edge.
    """
    layout = BlockLayout(
        _BLOCK_NODES, mesh.reach(bin_m * (n_bins + 0.5)), north_only=True
    )
    offsets = _northward_offsets(layout)
    shifts = {
        "north_mm": (col("lat") - mesh.degrees("node_i")) * mesh.plane.lat_m * 1000,
        "east_mm": (col("lon") - mesh.degrees("node_j")) * mesh.plane.lon_m * 1000,
    }

    def aggregate_block(block: Block) -> Arrays:
        shape = [fast_fft_length(length) for length in block.shape]
        owned_fft, full_fft = {}, {}
        for name in (*_MOMENT_COLUMNS, "north_mm", "east_mm"):
            values = block.nodes[name].astype(float)
            owned_fft[name] = np.fft.rfft2(
                block.layer(values, block.owned), shape
            ).conj()
            full_fft[name] = np.fft.rfft2(block.layer(values), shape)

        def cross_correlate(*terms: tuple[int, str, str]) -> np.ndarray:
            spectrum = sum(
                coef * owned_fft[left] * full_fft[right] for coef, left, right in terms
            )
            return np.rint(np.fft.irfft2(spectrum, shape)[offsets[0], offsets[1]])

        pair_counts = cross_correlate((1, "n", "n"))
        squared_diffs = cross_correlate(
            (1, "squares", "n"), (1, "n", "squares"), (-2, "total", "total")
        )
        north_m, east_m = (
            offset * spacing_m
            + cross_correlate((1, "n", shift_col), (-1, shift_col, "n"))
            / pair_counts.clip(1)
            / 1000
            for offset, spacing_m, shift_col in zip(
                offsets, mesh.spacing_m, ("north_mm", "east_mm")
            )
        )
        _deduplicate_pairs(pair_counts, squared_diffs, block)
        lag_bin = (np.hypot(north_m, east_m) // bin_m).astype(int)
        mask = (pair_counts > 0) & (lag_bin < n_bins)
        return {
            "lag_bin": np.arange(n_bins),
            "n_pairs": np.bincount(lag_bin[mask], pair_counts[mask], n_bins),
            "squares": np.bincount(lag_bin[mask], squared_diffs[mask].clip(0), n_bins),
        }

    extra = [F.sum(rint(shift)).alias(name) for name, shift in shifts.items()]
    schema = "lag_bin int, n_pairs double, squares double"
    partial_sums = map_blocks(
        node_moments(readings, mesh, extra=extra), layout, aggregate_block, schema
    )
    all_bins = readings.sparkSession.range(n_bins, numPartitions=1)
    return (
        partial_sums.union(all_bins.select(col("id").cast("int"), lit(0.0), lit(0.0)))
        .groupBy("lag_bin")
        .agg(F.sum("n_pairs").alias("n_pairs"), _semivariance())
    )


def _lag_bins(
    nodes: DataFrame,
    mesh: Mesh,
    max_lag_m: float,
    bin_m: float,
    by: Sequence[str],
    n_directions: int = 1,
) -> DataFrame:
    """Compute exact lag bins. The first bin holds `n_readings` and is emitted even without pairs."""
    layout = BlockLayout(_BLOCK_NODES, mesh.reach(max_lag_m), north_only=True)
    rows, columns = _northward_offsets(layout)
    distance = mesh.metres(rows, columns)
    bearing = np.arctan2(columns * mesh.spacing_m[1], rows * mesh.spacing_m[0])
    azimuth = (
        np.rint(bearing / np.pi * n_directions) % n_directions * (180 // n_directions)
    )
    mask = (distance < max_lag_m) & ((distance > 0) | (n_directions == 1))
    labels = np.column_stack([azimuth, distance // bin_m])[mask].astype(int)
    bins, bin_indices = np.unique(labels, axis=0, return_inverse=True)

    def sum_by_bin(per_offset: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(bins), per_offset.dtype)
        np.add.at(sums, bin_indices, per_offset[mask])
        return sums

    def aggregate_block(block: Block) -> Arrays:
        n, total, squares = (
            block.nodes[name].astype(float) for name in _MOMENT_COLUMNS
        )
        pair_counts, squared_diffs = np.zeros((2, len(distance)))
        for (
            owned,
            neighbour_n,
            neighbour_total,
            neighbour_squares,
        ) in block.surroundings(n, total, squares):
            pair_counts += n[owned] @ neighbour_n
            squared_diffs += squares[owned] @ neighbour_n + n[owned] @ neighbour_squares
            squared_diffs -= 2 * total[owned] @ neighbour_total
        pair_counts = pair_counts.astype(np.int64)
        _deduplicate_pairs(pair_counts, squared_diffs, block)
        is_first = np.arange(len(bins)) == 0
        sums = {
            "azimuth": bins[:, 0],
            "lag_bin": bins[:, 1],
            "n_readings": is_first * block.nodes["n"][block.owned].sum(),
            "n_pairs": sum_by_bin(pair_counts),
            "metres": sum_by_bin(pair_counts * distance),
            "squares": sum_by_bin(squared_diffs).clip(0),
        }
        return {
            name: values[is_first | (sums["n_pairs"] > 0)]
            for name, values in sums.items()
        }

    schema = "azimuth int, lag_bin int, n_readings bigint, n_pairs bigint, metres double, squares double"
    return (
        map_blocks(
            nodes.select(*by, *NODE_KEYS, *_MOMENT_COLUMNS),
            layout,
            aggregate_block,
            schema,
            by,
        )
        .groupBy(*by, "azimuth", "lag_bin")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            F.sum("n_pairs").alias("n_pairs"),
            try_divide(F.sum("metres"), F.sum("n_pairs")).alias("lag_m"),
            _semivariance(),
        )
    )


def _northward_offsets(layout: BlockLayout) -> np.ndarray:
    """Return the row and column offset of each entry in a node's flattened neighbourhood."""
    rows, columns = layout.halo
    return np.mgrid[: rows + 1, -columns : columns + 1].reshape(2, -1)


def _deduplicate_pairs(
    pair_counts: np.ndarray, squared_diffs: np.ndarray, block: Block
) -> None:
    """Zero the due-west offsets, which duplicate the due-east ones, and set the within-node sums."""
    n, total, squares = (block.nodes[name][block.owned] for name in _MOMENT_COLUMNS)
    origin = block.window[1] // 2
    pair_counts[:origin], squared_diffs[:origin] = 0, 0
    pair_counts[origin], squared_diffs[origin] = np.sum(n * (n - 1) // 2), np.sum(
        n * squares - total**2
    )


def _semivariance() -> Column:
    return (try_divide(F.sum("squares"), F.sum("n_pairs")) / 2).alias("semivariance")
