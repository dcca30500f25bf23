"""Distributed least squares using tall-skinny QR factorisation (TSQR; Demmel et al., 2012).

Unlike the normal equations, QR does not square the condition number. It can therefore distinguish
nearly collinear positions from exactly collinear ones, and it yields the residual without
catastrophic cancellation.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame

from gammatlas.operators.groups import Arrays, reduce_batches

# Singular values below this fraction of the largest are treated as rounding error.
RANK_TOLERANCE = 1e-10


def triangular_factor(
    df: DataFrame, columns: Sequence[Column]
) -> tuple[np.ndarray, int]:
    """Return the square R factor and the row count of the matrix A formed by `columns`.

    R is upper triangular and satisfies `R.T @ R == A.T @ A`.
    """
    n_columns = len(columns)

    def factor_with_count(matrix: np.ndarray, n_rows: float) -> np.ndarray:
        r_factor = np.linalg.qr(np.pad(matrix, ((0, n_columns), (0, 0))), mode="r")
        return np.vstack([r_factor, np.full(n_columns, n_rows)])

    def factor_batch(batch: Arrays) -> np.ndarray:
        matrix = np.column_stack(list(batch.values()))
        return factor_with_count(matrix, len(matrix))

    def merge_factors(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return factor_with_count(
            np.vstack([left[:-1], right[:-1]]), left[-1, 0] + right[-1, 0]
        )

    matrix_df = df.select(
        *(c.cast("double").alias(f"column_{k}") for k, c in enumerate(columns))
    )
    summary = reduce_batches(
        matrix_df, factor_batch, merge_factors, np.zeros((n_columns + 1, n_columns))
    )
    return summary[:-1], int(summary[-1, 0])


def has_full_rank(matrix: np.ndarray) -> bool:
    """Return whether the matrix has full column rank, within `RANK_TOLERANCE`."""
    n_rows, n_columns = matrix.shape
    return (
        n_rows >= n_columns
        and int(np.linalg.matrix_rank(matrix, rtol=RANK_TOLERANCE)) == n_columns
    )
