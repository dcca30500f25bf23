"""Distributed solver for the covariance system of all samples on a mesh.

The spherical covariance is zero beyond its range, and its inverse decays within a few ranges. Each
block can therefore update its own samples from a local solve that slightly overlaps its neighbours,
and a few such sweeps converge to the global solution (restricted additive Schwarz; Cai and Sarkis,
1999). The global matrix is never stored: on a mesh, the matrix-vector product is a convolution.
"""

import logging
import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gammatlas.geometry import NODE_KEYS, Mesh
from gammatlas.operators.blocks import Block, BlockLayout, fast_fft_length, map_blocks
from gammatlas.operators.groups import Arrays
from gammatlas.operators.kriging.model import Spherical
from gammatlas.sources.workspace import materialize_with_metrics, release

_log = logging.getLogger(__name__)

# Block side length and initial overlap, in multiples of the range, each with a minimum in nodes.
_BLOCK_RANGES, _MIN_BLOCK_NODES = 5, 32
_OVERLAP_RANGES, _MIN_OVERLAP_NODES = 2, 16

# Increase the overlap when the ratio of successive residuals exceeds this value.
_SLOW_CONVERGENCE_RATIO = 0.25
_MAX_SWEEPS = 12

# Blocks with at most this many samples use a direct solve.
_MAX_DIRECT_SOLVE_SAMPLES = 1200

# Approximate decay factor of the boundary error per range of overlap. The relative tolerance of a
# block solve is never tighter than that error or than single precision allows.
_FADING = 0.05
_SINGLE_PRECISION_TOLERANCE = 1e-5

# Residuals of inexact block solutions can grow by up to this factor at block boundaries.
_BOUNDARY_ERROR_GROWTH = 20

_MAX_COARSE_NODES = 700

# With many right-hand sides, building the dense matrix pays off up to this many samples (128 MB).
DENSE_SAMPLES = 4000

_SCHEMA = (
    "node_i bigint, node_j bigint, value double, solution array<double>, misfit double"
)

# Maps a batch of samples to an (n_samples, n_systems) matrix with entries of order 1.
RightHandSides = Callable[[Arrays], np.ndarray]


def solve_covariance(
    samples: DataFrame,
    rhs: RightHandSides,
    mesh: Mesh,
    model: Spherical,
    tolerance: float = 1e-7,
) -> tuple[DataFrame, np.ndarray]:
    """Solve `covariance @ solution = rhs` until the maximum residual is within `tolerance`.

    Returns the samples with a `solution` array column, and the matrix `rhs.T @ solution`, which is
    computed in the same pass as the final convergence check.
    """
    overlap = max(
        _OVERLAP_RANGES, _MIN_OVERLAP_NODES // max(*mesh.reach(model.range_m), 1)
    )
    state = samples.select(*NODE_KEYS, "value")
    previous_residual = None
    for _ in range(_MAX_SWEEPS):
        previous_state = state
        next_state = _run_sweep(state, rhs, mesh, model, overlap, tolerance)
        state, residual = materialize_with_metrics(next_state, F.max("misfit"))
        if previous_residual is not None:
            release(previous_state)
        # The residual predates this sweep, so extrapolate using the last sweep's convergence ratio.
        convergence_ratio = residual / previous_residual if previous_residual else 1
        if residual * convergence_ratio <= tolerance:
            true_residual, products = _evaluate_solution(state, rhs, mesh, model)
            _log.info("the kriging system is off by %.1e", true_residual)
            if true_residual <= tolerance:
                return state, products
        if previous_residual and convergence_ratio > _SLOW_CONVERGENCE_RATIO:
            overlap += 1
        previous_residual = residual
    raise ArithmeticError(
        f"the kriging system is still off by {residual} after {_MAX_SWEEPS} sweeps"
    )


def solve_nodes(
    i: np.ndarray,
    j: np.ndarray,
    rhs: np.ndarray,
    mesh: Mesh,
    model: Spherical,
    tolerance=1e-10,
) -> np.ndarray:
    """Solve the covariance system of any number of nodes in a single task, within `tolerance`."""
    if len(i) <= DENSE_SAMPLES:
        return np.linalg.solve(_covariance_matrix(i, j, mesh, model), rhs)
    matvec = _build_covariance_matvec(i, j, mesh, model, np.float64)
    solution = np.zeros_like(rhs)
    for _ in range(_MAX_SWEEPS):
        residual = rhs - np.apply_along_axis(matvec, 0, solution)
        max_residuals = np.abs(residual).max(axis=0)
        if max_residuals.max() <= tolerance:
            return solution
        tolerances = np.maximum(
            _SINGLE_PRECISION_TOLERANCE * max_residuals, tolerance / 2
        )
        solution += _solve_block(i, j, residual, tolerances, mesh, model)
    raise ArithmeticError(
        f"a kriging system of {len(i)} samples is still off by {max_residuals.max()}"
    )


def _run_sweep(
    state: DataFrame,
    rhs: RightHandSides,
    mesh: Mesh,
    model: Spherical,
    overlap: int,
    tolerance: float,
) -> DataFrame:
    """Update the solution in every block, recording the residual before the update as `misfit`."""
    rows, columns = mesh.reach(model.range_m)
    block_size = _block_nodes((rows, columns))
    # Residuals in the overlap depend on samples one range further out, so widen the halo to match.
    layout = BlockLayout(block_size, ((overlap + 1) * rows, (overlap + 1) * columns))
    rtol = max(_FADING**overlap, _SINGLE_PRECISION_TOLERANCE)
    atol = tolerance / _BOUNDARY_ERROR_GROWTH

    def update_block(block: Block) -> Arrays:
        residual = rhs(block.nodes)
        solution = np.zeros_like(residual) + block.nodes.get("solution", 0)
        if solution.any():
            matvec = _build_covariance_matvec(
                block.row, block.column, mesh, model, np.float64
            )
            residual -= np.apply_along_axis(matvec, 0, solution)
        subdomain = block.within(overlap * rows, overlap * columns)
        i = block.row[subdomain]
        j = block.column[subdomain]
        tolerances = np.maximum(rtol * np.abs(residual[subdomain]).max(axis=0), atol)
        solution[subdomain] += _solve_block(
            i, j, residual[subdomain], tolerances, mesh, model
        )
        result = {
            **block.nodes,
            "solution": solution,
            "misfit": np.abs(residual).max(axis=1),
        }
        return {name: values[block.owned] for name, values in result.items()}

    return map_blocks(state, layout, update_block, _SCHEMA)


def _evaluate_solution(
    state: DataFrame, rhs: RightHandSides, mesh: Mesh, model: Spherical
) -> tuple[float, np.ndarray]:
    """Return the maximum absolute residual, in double precision, and `rhs.T @ solution`."""
    halo = mesh.reach(model.range_m)

    def evaluate_block(block: Block) -> Arrays:
        matvec = _build_covariance_matvec(
            block.row, block.column, mesh, model, np.float64
        )
        owned_rhs = rhs(block.nodes)[block.owned]
        solution = block.nodes["solution"]
        max_residual = np.abs(
            owned_rhs - np.apply_along_axis(matvec, 0, solution)[block.owned]
        ).max()
        partials = (owned_rhs.T @ solution[block.owned]).ravel()
        return {
            "entry": np.arange(len(partials)),
            "part": partials,
            "misfit": np.full(len(partials), max_residual),
        }

    schema = "entry int, part double, misfit double"
    block_results = map_blocks(
        state, BlockLayout(_block_nodes(halo), halo), evaluate_block, schema
    )
    totals = (
        block_results.groupBy("entry").agg(F.sum("part"), F.max("misfit")).collect()
    )
    _, products, residuals = np.array(sorted(totals), float).T
    return residuals.max(), products.reshape(-1, math.isqrt(len(products)))


def _block_nodes(range_nodes: tuple[int, int]) -> int:
    return max(_MIN_BLOCK_NODES, _BLOCK_RANGES * max(range_nodes))


def _solve_block(
    i: np.ndarray,
    j: np.ndarray,
    rhs: np.ndarray,
    tolerances: np.ndarray,
    mesh: Mesh,
    model: Spherical,
) -> np.ndarray:
    """Solve a local system until each column's maximum residual is within its tolerance."""
    if np.all(np.abs(rhs) <= tolerances):
        return np.zeros_like(rhs)
    if len(i) <= _MAX_DIRECT_SOLVE_SAMPLES:
        return np.linalg.solve(_covariance_matrix(i, j, mesh, model), rhs)

    # float32 is enough for a correction because the next sweep recomputes the residual in float64.
    matvec = _build_covariance_matvec(i, j, mesh, model, np.float32)
    precondition = _build_preconditioner(i, j, mesh, model)

    def conjugate_gradients(residual: np.ndarray, tolerance: float) -> np.ndarray:
        solution = np.zeros(len(residual))
        direction = np.zeros(len(residual))
        rho = 1.0
        for _ in range(len(residual)):
            if np.abs(residual).max() <= tolerance:
                break
            preconditioned = precondition(residual)
            previous_rho, rho = rho, residual @ preconditioned
            direction = preconditioned + rho / previous_rho * direction
            cov_direction = matvec(direction)
            step_size = rho / (direction @ cov_direction)
            solution = solution + step_size * direction
            residual = residual - step_size * cov_direction
        return solution

    return np.column_stack(list(map(conjugate_gradients, rhs.T, tolerances)))


def _covariance_matrix(
    i: np.ndarray, j: np.ndarray, mesh: Mesh, model: Spherical
) -> np.ndarray:
    """Build the dense covariance matrix from a lookup table indexed by node offset.

    Offsets beyond the range all have zero covariance, so they are clamped to the table's edge.
    """
    rows, columns = (
        min(np.ptp(k), n + 1) for k, n in zip((i, j), mesh.reach(model.range_m))
    )
    table = model.covariance(mesh.metres(*np.ogrid[: rows + 1, : columns + 1]))
    return table[
        np.minimum(abs(i[:, None] - i), rows), np.minimum(abs(j[:, None] - j), columns)
    ]


def _build_preconditioner(
    i: np.ndarray, j: np.ndarray, mesh: Mesh, model: Spherical
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a cheap approximate inverse of the covariance matrix, cutting iterations by two thirds.

    The field is modelled as white noise plus a bilinear interpolation from a coarse grid with
    half-range spacing, and that covariance is inverted with the Woodbury identity. A short range
    needs no preconditioning, so the identity function is returned if the coarse grid is too large.
    """
    half_range = model.range_m / 2
    y, x = (
        (k - k.min()) * spacing_m / half_range
        for k, spacing_m in zip((i, j), mesh.spacing_m)
    )
    shape = int(y.max()) + 2, int(x.max()) + 2
    size = shape[0] * shape[1]
    if size > _MAX_COARSE_NODES:
        return lambda residual: residual
    row = y.astype(int) + [[0], [0], [1], [1]]
    column = x.astype(int) + [[0], [1], [0], [1]]
    corners = row * shape[1] + column
    weights = (1 - abs(y - row)) * (1 - abs(x - column))

    corner_pairs = corners[:, None] * size + corners
    weight_products = weights[:, None] * weights
    gram_matrix = np.bincount(
        corner_pairs.ravel(), weight_products.ravel(), size**2
    ).reshape(size, size)
    offsets = (
        np.subtract.outer(index, index) for index in np.indices(shape).reshape(2, -1)
    )
    coarse_cov = model.covariance(
        half_range * np.hypot(*offsets)
    ) - model.nugget * np.eye(size)
    noise_cov = (model.nugget + model.psill / 2) * np.eye(size)
    coarse_operator = np.linalg.solve(noise_cov + coarse_cov @ gram_matrix, coarse_cov)

    def precondition(residual: np.ndarray) -> np.ndarray:
        coarse_values = coarse_operator @ np.bincount(
            corners.ravel(), (weights * residual).ravel(), size
        )
        return residual - np.sum(weights * coarse_values[corners], axis=0)

    return precondition


def _build_covariance_matvec(
    i: np.ndarray, j: np.ndarray, mesh: Mesh, model: Spherical, dtype: type
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that multiplies a vector by the nodes' covariance matrix using FFTs."""
    rows, columns = mesh.steps(model.range_m)
    shape = [
        fast_fft_length(int(max(np.ptp(index), offsets.max()) + offsets.max()) + 1)
        for index, offsets in ((i, rows), (j, columns))
    ]
    flat_indices = np.ravel_multi_index((i - i.min(), j - j.min()), shape)
    grid = np.zeros(shape, dtype)
    grid[rows, columns] = model.covariance(mesh.metres(rows, columns))
    spectrum = np.fft.rfft2(grid)
    kernel_spectrum = spectrum.real.copy()

    def matvec(vector: np.ndarray) -> np.ndarray:
        grid.fill(0)
        grid.put(flat_indices, vector)
        np.fft.rfft(grid, norm="ortho", out=spectrum)
        np.fft.fft(spectrum, axis=0, norm="ortho", out=spectrum)
        np.multiply(spectrum, kernel_spectrum, out=spectrum)
        np.fft.ifft(spectrum, axis=0, norm="ortho", out=spectrum)
        return np.fft.irfft(spectrum, shape[1], norm="ortho", out=grid).take(
            flat_indices
        )

    return matvec
