"""A batch of multipolygons as flat coordinate arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from parcelreach.kernels.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    records,
)

_GEOM_TYPE = pa.list_(
    pa.list_(pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())])))
)


def concat_geoms(*columns: pa.Array) -> pa.Array:
    """Concatenate geometry columns, even if their nested fields differ in nullability."""
    return pa.concat_arrays([column.cast(_GEOM_TYPE) for column in columns])


class Edges(NamedTuple):
    """Ring edges oriented so that y0 <= y1. ``ring`` holds each edge's ring index."""

    ring: np.ndarray
    x0: np.ndarray
    y0: np.ndarray
    x1: np.ndarray
    y1: np.ndarray

    def x_at(self, edge_idx: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Interpolate x at ``y`` along the given edges, which must not be horizontal."""
        fraction = (y - self.y0[edge_idx]) / (self.y1[edge_idx] - self.y0[edge_idx])
        return self.x0[edge_idx] + fraction * (self.x1[edge_idx] - self.x0[edge_idx])


class Shapes:
    """The flattened vertices of a geometry column, with their ring, polygon and shape indices.

    A null geometry is stored as an empty shape, so shape indices match row indices.
    """

    def __init__(self, geoms: pa.Array):
        is_malformed = self._flatten(geoms)
        if is_malformed.any():
            self._flatten(
                geoms.take(pa.array(np.arange(len(geoms)), mask=is_malformed))
            )
        self.count = len(geoms)
        self.vertex_offsets = self.ring_offsets[
            self.polygon_offsets[self.shape_offsets]
        ]
        self.missing = np.diff(self.vertex_offsets) == 0
        self.is_shell = (
            np.arange(len(self.ring_polygon)) == self.polygon_offsets[self.ring_polygon]
        )
        self.ring_start = self.ring_offsets[self.vertex_ring]
        # Index of the next vertex in the ring. Wrapping around implicitly closes open rings.
        next_idx = np.arange(1, len(self.x) + 1)
        self.next = np.where(
            next_idx == self.ring_offsets[self.vertex_ring + 1],
            self.ring_start,
            next_idx,
        )

    def _flatten(self, geoms: pa.Array) -> np.ndarray:
        """Populate the flat arrays and return a mask of shapes with a null or non-finite element."""
        polygons = geoms.flatten()
        rings = polygons.flatten()
        self.x, self.y = (
            coords.to_numpy(zero_copy_only=False)
            for coords in rings.flatten().flatten()
        )
        self.shape_offsets, self.polygon_offsets, self.ring_offsets = (
            lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
            for lists in (geoms, polygons, rings)
        )
        self.polygon_shape = offsets_to_parent_indices(self.shape_offsets)
        self.ring_polygon = offsets_to_parent_indices(self.polygon_offsets)
        self.vertex_ring = offsets_to_parent_indices(self.ring_offsets)
        self.ring_shape = self.polygon_shape[self.ring_polygon]
        self.vertex_shape = self.ring_shape[self.vertex_ring]

        is_malformed = np.zeros(len(geoms), bool)
        is_malformed[
            self.polygon_shape[polygons.is_null().to_numpy(zero_copy_only=False)]
        ] = True
        is_malformed[
            self.ring_shape[rings.is_null().to_numpy(zero_copy_only=False)]
        ] = True
        is_malformed[
            self.vertex_shape[~(np.isfinite(self.x) & np.isfinite(self.y))]
        ] = True
        return is_malformed

    def first(self, values: np.ndarray) -> np.ndarray:
        """Return the value at each shape's first vertex, or 0 for a missing shape."""
        result = np.zeros(self.count)
        result[~self.missing] = values[self.vertex_offsets[:-1][~self.missing]]
        return result

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate vertex values per shape with ``ufunc``, returning 0 for a missing shape."""
        result = np.zeros(self.count)
        result[~self.missing] = ufunc.reduceat(
            values, self.vertex_offsets[:-1][~self.missing]
        )
        return result

    def ring_sum(self, values: np.ndarray) -> np.ndarray:
        """Sum vertex values per ring."""
        return np.bincount(self.vertex_ring, values, len(self.ring_polygon)).astype(
            float
        )

    def edges(
        self, x: np.ndarray, y: np.ndarray, ring_mask: np.ndarray | None = None
    ) -> Edges:
        """Build edges from the coordinates ``x`` and ``y`` for the rings in ``ring_mask`` (all rings by default)."""
        start = np.arange(len(x))
        # Keep each ring's first edge even if it has zero length, so that a single-point ring still has a boundary.
        edge_mask = (
            (x != x[self.next]) | (y != y[self.next]) | (start == self.ring_start)
        )
        start = start[
            edge_mask if ring_mask is None else edge_mask & ring_mask[self.vertex_ring]
        ]
        end = self.next[start]
        is_upward = y[start] <= y[end]
        low = np.where(is_upward, start, end)
        high = np.where(is_upward, end, start)
        return Edges(self.vertex_ring[start], x[low], y[low], x[high], y[high])

    def star_shaped(self) -> np.ndarray:
        """Return a mask of rings that wind exactly once around their vertex mean without reversing direction.

        Such a ring cannot touch or cross itself. Nearly all parcels qualify and can take the fast path.
        """
        ring_size = np.diff(self.ring_offsets)[self.vertex_ring]
        x = self.x - self.x[self.ring_start]
        y = self.y - self.y[self.ring_start]
        x = x - self.ring_sum(x)[self.vertex_ring] / ring_size
        y = y - self.ring_sum(y)[self.vertex_ring] / ring_size
        det_left = x * y[self.next]
        det_right = y * x[self.next]
        orientation = np.where(
            np.abs(det_left - det_right) > 1e-9 * np.abs(det_left),
            np.sign(det_left - det_right),
            0,
        )
        edge_counts = self.ring_sum((x != x[self.next]) | (y != y[self.next]))
        winding_counts = self.ring_sum((y <= 0) & (y[self.next] > 0))
        return (np.abs(self.ring_sum(orientation)) == edge_counts) & (
            winding_counts == 1
        )

    def with_vertices(
        self, x: np.ndarray, y: np.ndarray, keep_mask: np.ndarray | None = None
    ) -> pa.Array:
        """Rebuild the geometry column with the given coordinates, optionally filtering vertices by ``keep_mask``."""
        ring_offsets = self.ring_offsets
        if keep_mask is not None:
            x = x[keep_mask]
            y = y[keep_mask]
            ring_offsets = lengths_to_offsets(keep_mask)[ring_offsets]
        rings = to_list_array(records(x=x, y=y), ring_offsets)
        return to_list_array(
            to_list_array(rings, self.polygon_offsets), self.shape_offsets, self.missing
        )
