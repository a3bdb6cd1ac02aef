"""Douglas-Peucker simplification, vectorized across all rings in a batch."""

import numpy as np
import pyarrow as pa

from parcelreach.kernels.arrays import argmax_per_group, expand_ranges
from parcelreach.kernels.containment import distance_to_segment
from parcelreach.kernels.shapes import Shapes

_MIN_RING_VERTICES = 4


def simplify(geoms: pa.Array, tolerance: float) -> pa.Array:
    """Drop vertices within ``tolerance`` of the segment between their retained neighbours."""
    shapes = Shapes(geoms)
    is_nonempty = np.diff(shapes.ring_offsets) > 0
    start = shapes.ring_offsets[:-1][is_nonempty]
    end = shapes.ring_offsets[1:][is_nonempty] - 1
    keep_mask = np.zeros(len(shapes.x), bool)
    keep_mask[start] = keep_mask[end] = True
    while True:
        segment, vertex = expand_ranges(start + 1, end)
        if not len(vertex):
            return shapes.with_vertices(shapes.x, shapes.y, keep_mask)
        distance = _distance_to_chord(shapes, vertex, start[segment], end[segment])
        farthest = argmax_per_group(segment, distance)
        start = start[segment[farthest]]
        end = end[segment[farthest]]
        vertex = vertex[farthest]
        distance = distance[farthest]

        ring = shapes.vertex_ring[vertex]
        needs_vertices = (shapes.ring_sum(keep_mask) < _MIN_RING_VERTICES)[ring]
        should_split = distance > tolerance
        farthest_in_ring = argmax_per_group(ring, distance)
        should_split[farthest_in_ring] |= needs_vertices[farthest_in_ring]
        keep_mask[vertex[should_split]] = True
        is_deferred = needs_vertices & ~should_split
        start = np.concatenate(
            [start[should_split], vertex[should_split], start[is_deferred]]
        )
        end = np.concatenate(
            [vertex[should_split], end[should_split], end[is_deferred]]
        )


def _distance_to_chord(
    shapes: Shapes, vertex: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    x = shapes.x[vertex] - shapes.x[start]
    y = shapes.y[vertex] - shapes.y[start]
    return distance_to_segment(
        x, y, shapes.x[end] - shapes.x[start], shapes.y[end] - shapes.y[start]
    )
