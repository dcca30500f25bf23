"""Heat maps represented as sparse tables of grid cells."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    inline,
    lit,
    shiftright,
    struct,
    try_divide,
)

from gammatlas.functions.counts import background_count
from gammatlas.geometry import CELL_KEYS, Grid
from gammatlas.operators.groups import Arrays, map_groups

# Convergence tolerance: a filled cell differs from the mean of its neighbours by at most this
# fraction of the largest value.
_FILL_TOLERANCE = 1e-13


def grid_mean(
    readings: DataFrame,
    grid: Grid,
    lat: str = "lat",
    lon: str = "lon",
    snap: bool = True,
) -> DataFrame:
    """Compute `avg_gamma` per cell, or per distinct position in cell units if `snap` is false."""
    keys = grid.cell(lat, lon) if snap else grid.position(lat, lon)
    return (
        readings.withColumns(keys)
        .groupBy(*CELL_KEYS)
        .agg(avg("gamma_cps").alias("avg_gamma"))
    )


def cell_aggregates(cap: int) -> list[Column]:
    """Return per-cell aggregate expressions that can be rolled up into coarser cells."""
    return [
        count("*").alias("n_readings"),
        F.max("gamma_cps").alias("max_gamma"),
        count(background_count(cap)).alias("n_background"),
        F.sum(background_count(cap)).alias("background_sum"),
    ]


def build_heatmap_pyramid(
    readings: DataFrame, grid: Grid, zooms: Sequence[int], cap: int
) -> DataFrame:
    """Build one heat map per `zoom` level. Zoom 0 uses `grid`, and each level halves the cell size.

    Readings are aggregated once at the finest level, then rolled up by bit-shifting the cell keys.
    """
    finest_grid = Grid(grid.box, grid.step / 2.0 ** max(zooms))
    cells = (
        readings.withColumns(finest_grid.cell())
        .groupBy(*CELL_KEYS)
        .agg(*cell_aggregates(cap))
    )
    ancestor_keys = (
        struct(
            lit(zoom).alias("zoom"),
            *(shiftright(key, max(zooms) - zoom).alias(key) for key in CELL_KEYS),
        )
        for zoom in zooms
    )
    return (
        cells.select(inline(array(*ancestor_keys)), *cells.drop(*CELL_KEYS).columns)
        .groupBy("zoom", *CELL_KEYS)
        .agg(
            F.sum("n_readings").alias("n_readings"),
            F.max("max_gamma").alias("max_gamma"),
            try_divide(F.sum("background_sum"), F.sum("n_background")).alias(
                "avg_background"
            ),
        )
    )


def fill_heatmap_gaps(readings: DataFrame, grid: Grid, by: Sequence[str]) -> DataFrame:
    """Return a dense heat map per group, with `n_readings` and `gamma` for every grid cell.

    Observed cells keep their mean count. Empty cells are filled by harmonic interpolation: each
    equals the mean of its neighbours, which gives the smoothest surface through the measurements.
    """
    shape = grid.shape

    def fill_group(_: dict, group: Arrays) -> Arrays:
        counts = np.zeros(shape, np.int64)
        means = np.zeros(shape)
        cell_indices = group["lat_key"], group["lon_key"]
        counts[cell_indices], means[cell_indices] = group["n_readings"], group["gamma"]
        layers = *np.indices(shape), counts, _harmonic_fill(means, counts > 0)
        return dict(zip([*CELL_KEYS, "n_readings", "gamma"], map(np.ravel, layers)))

    observed_cells = (
        readings.filter(grid.box.covers())
        .withColumns(grid.cell())
        .groupBy(*by, *CELL_KEYS)
        .agg(count("*").alias("n_readings"), avg("gamma_cps").alias("gamma"))
    )
    schema = "lat_key int, lon_key int, n_readings bigint, gamma double"
    return map_groups(observed_cells, by, fill_group, schema)


def _harmonic_fill(values: np.ndarray, is_known: np.ndarray) -> np.ndarray:
    """Solve Laplace's equation with the known cells fixed, using memory linear in the grid size.

    Uses preconditioned conjugate gradients. The preconditioner solves the problem without known
    cells directly, using an FFT of the symmetrically padded grid.
    """
    n_rows, n_cols = values.shape
    frequencies = np.ix_(np.fft.fftfreq(2 * n_rows), np.fft.rfftfreq(2 * n_cols))
    eigenvalues = (
        sum(4 * np.sin(np.pi * freq) ** 2 for freq in frequencies) + is_known.mean()
    )

    def apply_laplacian(surface: np.ndarray) -> np.ndarray:
        padded = np.pad(surface, 1, "edge")
        neighbour_sum = (
            padded[:-2, 1:-1] + padded[2:, 1:-1] + padded[1:-1, :-2] + padded[1:-1, 2:]
        )
        return (neighbour_sum - 4 * surface) * ~is_known

    def apply_preconditioner(residual: np.ndarray) -> np.ndarray:
        mirrored = np.pad(residual, ((0, n_rows), (0, n_cols)), "symmetric")
        return (
            np.fft.irfft2(np.fft.rfft2(mirrored) / eigenvalues)[:n_rows, :n_cols]
            * ~is_known
        )

    filled = np.where(is_known, values, values[is_known].mean())
    residual, direction, rho = apply_laplacian(filled), 0.0, 1.0
    while np.abs(residual).max() > _FILL_TOLERANCE * np.abs(values).max():
        preconditioned = apply_preconditioner(residual)
        rho_prev = rho
        rho = np.sum(residual * preconditioned)
        direction = preconditioned + rho / rho_prev * direction
        matvec = -apply_laplacian(direction)
        step_size = rho / np.sum(direction * matvec)
        filled, residual = filled + step_size * direction, residual - step_size * matvec
    return filled
