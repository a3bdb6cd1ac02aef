"""Point-in-polygon tests between the points and the geometry of each row."""

import numpy as np
import pyarrow as pa

from parcelreach.kernels.arrays import (
    expand_ranges,
    lengths_to_offsets,
    offsets_to_parent_indices,
    records,
    run_start_mask,
)
from parcelreach.kernels.shapes import Shapes


def count_outside(geoms: pa.Array, point_lists: pa.Array, tolerance: float) -> pa.Array:
    """Count each row's distinct ``points`` and those ``outside`` its geometry by more than ``tolerance``."""
    shapes = Shapes(geoms)
    x, y = (coords.to_numpy() for coords in point_lists.flatten().flatten())
    row = offsets_to_parent_indices(
        lengths_to_offsets(point_lists.value_lengths().fill_null(0).to_numpy())
    )
    order = np.lexsort((x, y, row))
    order = order[run_start_mask(row[order], y[order], x[order])]
    row, x, y = row[order], x[order], y[order]

    # Pair each edge only with same-row points in its y range. Complex numbers act as a composite (row, y) sort key.
    edges = shapes.edges(shapes.x, shapes.y)
    sort_keys = row + 1j * y
    edge_row = shapes.ring_shape[edges.ring]
    edge_idx, point_idx = expand_ranges(
        np.searchsorted(sort_keys, edge_row + 1j * (edges.y0 - tolerance), "left"),
        np.searchsorted(sort_keys, edge_row + 1j * (edges.y1 + tolerance), "right"),
    )
    rel_x = x[point_idx] - edges.x0[edge_idx]
    rel_y = y[point_idx] - edges.y0[edge_idx]
    dx = (edges.x1 - edges.x0)[edge_idx]
    dy = (edges.y1 - edges.y0)[edge_idx]
    is_covered = np.zeros(len(row), bool)
    is_covered[point_idx[distance_to_segment(rel_x, rel_y, dx, dy) <= tolerance]] = True

    is_crossing = (
        (rel_y >= 0) & (y[point_idx] < edges.y1[edge_idx]) & (dx * rel_y > dy * rel_x)
    )
    stride = max(len(row), 1)
    pair_keys, crossings = np.unique(
        (shapes.ring_polygon[edges.ring[edge_idx]] * stride + point_idx)[is_crossing],
        return_counts=True,
    )
    is_covered[pair_keys[crossings % 2 == 1] % stride] = True
    return records(
        points=np.bincount(row, minlength=shapes.count),
        outside=np.bincount(row[~is_covered], minlength=shapes.count),
    )


def distance_to_segment(
    x: np.ndarray, y: np.ndarray, dx: np.ndarray, dy: np.ndarray
) -> np.ndarray:
    """Return the distance from each point (x, y) to the segment between the origin and (dx, dy)."""
    length_squared = dx * dx + dy * dy
    fraction = np.clip(
        (x * dx + y * dy) / np.where(length_squared > 0, length_squared, 1), 0, 1
    )
    return np.hypot(x - fraction * dx, y - fraction * dy)
