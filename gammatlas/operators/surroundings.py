"""Stencil operations that match arbitrary target points with their neighbouring mesh samples."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from gammatlas.geometry import GLOBE, NODE_KEYS, Mesh
from gammatlas.operators.blocks import BLOCK_KEYS, BlockLayout
from gammatlas.operators.groups import (
    Arrays,
    apply_cogrouped,
    concatenate,
    salt_skewed_groups,
    split,
)

_SLICE_TARGETS = 10_000

# Targets are processed in chunks whose neighbourhood arrays have about this many entries.
_MAX_ENTRIES_PER_CHUNK = 1 << 20

# Sentinel coordinate for targets without a valid position. No sample is within range of it.
_MISSING_COORDINATE = 1000.0


class Stencil:
    """Offsets from a target's nearest node to all nodes that can be within `radius_m` of it."""

    def __init__(self, mesh: Mesh, radius_m: float):
        rows, columns = mesh.steps(radius_m + max(mesh.spacing_m))
        min_distance_m = mesh.metres(
            (abs(rows) - 0.501).clip(0), (abs(columns) - 0.501).clip(0)
        )
        self.mesh = mesh
        self.rows = rows[min_distance_m <= radius_m]
        self.columns = columns[min_distance_m <= radius_m]

    def gather(self, targets: Arrays, samples: Arrays) -> tuple[np.ndarray, np.ndarray]:
        """Return the sample value (NaN if missing) and distance for each target and offset."""
        i = targets["node_i"][:, None] + self.rows
        j = targets["node_j"][:, None] + self.columns
        south, west = i.min(), j.min()
        dense = np.full((i.max() - south + 1, j.max() - west + 1), np.nan)
        row = samples["node_i"] - south
        column = samples["node_j"] - west
        in_bounds = (
            (row >= 0)
            & (row < dense.shape[0])
            & (column >= 0)
            & (column < dense.shape[1])
        )
        dense[row[in_bounds], column[in_bounds]] = samples["value"][in_bounds]

        per_degree = self.mesh.per_degree
        plane = self.mesh.plane
        north_m = (i / per_degree - targets["target_lat"][:, None]) * plane.lat_m
        east_m = (j / per_degree - targets["target_lon"][:, None]) * plane.lon_m
        return dense[i - south, j - west], np.sqrt(north_m**2 + east_m**2)


def apply_stencil(
    targets: DataFrame,
    samples: DataFrame,
    stencil: Stencil,
    kernel: Callable[[Arrays, np.ndarray, np.ndarray], Arrays],
    schema: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the columns computed by `kernel(targets, values, distances)` over each target's stencil.

    Targets must be distinct. Samples are replicated into the halos of mesh blocks. Blocks with many
    targets are salted to reduce skew, and each slice gets its own copy of the block's samples.
    """
    halo = int(stencil.rows.max()), int(stencil.columns.max())
    layout = BlockLayout(3 * max(*halo, 1), halo)
    position = {
        f"target_{axis}": when(GLOBE.widened(1.0).covers(), col(axis)).otherwise(
            _MISSING_COORDINATE
        )
        for axis in ("lat", "lon")
    }
    keyed_targets = (
        targets.withColumns(position)
        .withColumns(stencil.mesh.node(*position))
        .withColumns(layout.owner())
    )
    keyed_samples = layout.copies(samples.select(*by, *NODE_KEYS, "value"))
    keys = [*by, *BLOCK_KEYS]
    keyed_targets, keyed_samples = salt_skewed_groups(
        keyed_targets, keyed_samples, keys, _SLICE_TARGETS, "slice"
    )

    def apply_in_chunks(group_targets: Arrays, group_samples: Arrays) -> Arrays:
        chunk_size = max(1, _MAX_ENTRIES_PER_CHUNK // len(stencil.rows))
        chunks = split(
            group_targets, range(chunk_size, len(group_targets["slice"]), chunk_size)
        )
        return concatenate(
            [kernel(chunk, *stencil.gather(chunk, group_samples)) for chunk in chunks]
        )

    result = apply_cogrouped(
        keyed_targets, keyed_samples, [*keys, "slice"], apply_in_chunks, schema
    )
    return result.select(
        *targets.columns, *result.columns[len(keyed_targets.columns) :]
    )
