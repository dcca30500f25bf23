"""Partition a mesh into square blocks, each padded with a halo of neighbouring nodes.

A block and its halo have a fixed size, so neighbourhood operations run in tasks of bounded size
without materializing node pairs as rows.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, sequence

from gammatlas.operators.groups import Arrays, map_groups

BLOCK_KEYS = ("block_i", "block_j")

# Neighbourhoods are gathered in chunks of about this many values so that they fit in the CPU cache.
_MAX_GATHER_VALUES = 1 << 16


@dataclass(frozen=True)
class BlockLayout:
    """Layout of `size` by `size` node blocks, padded by `halo` (rows, columns) on each side.

    Set `north_only` to omit the southern halo when each node pair is processed from its southern
    node.
    """

    size: int
    halo: tuple[int, int]
    north_only: bool = False

    @property
    def rows_below(self) -> int:
        """Number of halo rows south of a block."""
        return 0 if self.north_only else self.halo[0]

    @property
    def window(self) -> tuple[int, int]:
        """Shape of the neighbourhood window available to every node in a block."""
        return self.rows_below + 1 + self.halo[0], 2 * self.halo[1] + 1

    def owner(self) -> dict[str, Column]:
        """Return the `block_i` and `block_j` columns of the block that owns each node."""
        return {
            "block_i": floor(col("node_i") / self.size),
            "block_j": floor(col("node_j") / self.size),
        }

    def copies(self, nodes: DataFrame) -> DataFrame:
        """Replicate each node to its owning block and to every block whose halo contains it."""

        def explode_block_indices(
            index_col: str, halo_before: int, halo_after: int
        ) -> Column:
            first_block = floor((col(index_col) - halo_after) / self.size)
            return explode(
                sequence(first_block, floor((col(index_col) + halo_before) / self.size))
            )

        halo_rows, halo_cols = self.halo
        with_block_i = nodes.withColumn(
            "block_i", explode_block_indices("node_i", self.rows_below, halo_rows)
        )
        return with_block_i.withColumn(
            "block_j", explode_block_indices("node_j", halo_cols, halo_cols)
        )


class Block:
    """Task-local nodes of one block and its halo, indexed by `row`, `column` in a dense array."""

    def __init__(
        self, blocking: BlockLayout, block_i: int, block_j: int, nodes: Arrays
    ):
        size = blocking.size
        self.nodes = nodes
        self.window = blocking.window
        self.shape = size + self.window[0] - 1, size + self.window[1] - 1
        self._i = nodes["node_i"] - block_i * size
        self._j = nodes["node_j"] - block_j * size
        self.row, self.column = (
            self._i + blocking.rows_below,
            self._j + blocking.halo[1],
        )
        self._size = size
        self.owned = self.within(0, 0)

    def within(self, row_margin: int, column_margin: int) -> np.ndarray:
        """Return the indices of the nodes inside the block extended by the given margins."""
        inside_rows = (self._i >= -row_margin) & (self._i < self._size + row_margin)
        inside_columns = (self._j >= -column_margin) & (
            self._j < self._size + column_margin
        )
        return np.flatnonzero(inside_rows & inside_columns)

    def layer(
        self, values: np.ndarray, selection: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Scatter the values of the selected nodes into a dense, zero-filled array."""
        dense = np.zeros(self.shape, values.dtype)
        dense[self.row[selection], self.column[selection]] = values[selection]
        return dense

    def surroundings(self, *values: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield chunks of owned nodes: their indices, then flattened windows of each input array."""
        views = [
            sliding_window_view(self.layer(array), self.window) for array in values
        ]
        chunk_size = max(1, _MAX_GATHER_VALUES // (self.window[0] * self.window[1]))
        for start in range(0, len(self.owned), chunk_size):
            indices = self.owned[start : start + chunk_size]
            i, j = self._i[indices], self._j[indices]
            yield indices, *(view[i, j].reshape(len(indices), -1) for view in views)


def map_blocks(
    nodes: DataFrame,
    blocking: BlockLayout,
    kernel: Callable[[Block], Arrays],
    schema: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Run `kernel` on every block that owns a node. Expects one row per node and `by` group."""

    def apply_kernel(key: dict, group: Arrays) -> Arrays:
        block = Block(blocking, key["block_i"], key["block_j"], group)
        return kernel(block) if len(block.owned) else {}

    return map_groups(
        blocking.copies(nodes), [*by, *BLOCK_KEYS], apply_kernel, schema
    ).drop(*BLOCK_KEYS)


def fast_fft_length(min_length: int) -> int:
    """Return the smallest length of at least `min_length` with no prime factor above 5."""
    odd_factors = (3**exp3 * 5**exp5 for exp3 in range(4) for exp5 in range(3))
    return min(
        factor << (-(-min_length // factor) - 1).bit_length() for factor in odd_factors
    )
