"""Assemble edges into rings, and classify a record's rings as shells or holes."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa

from parcelreach.kernels.arrays import to_list_array, lengths_to_offsets, records

# A ring is an array of (x, y) rows.
Polygon = list[np.ndarray]


def build_closed_rings(directed_edges: list[tuple]) -> list[np.ndarray]:
    """Build rings from closed chains of (start, end) edges, each ring with its interior on the left."""
    return [
        ring
        for ring in map(np.array, _trace_faces(directed_edges))
        if signed_area(ring) != 0
    ]


def assign_holes(rings: list[np.ndarray], shell_sign: int) -> list[Polygon]:
    """Group rings into polygons, preserving their order.

    A ring whose signed area matches ``shell_sign`` is a shell. Any other ring becomes a hole of the smallest shell
    that contains it, or a shell itself if there is none.
    """
    if len(rings) == 1:
        return [rings]
    areas = [shell_sign * signed_area(ring) for ring in rings]
    shells = sorted(
        (i for i, area in enumerate(areas) if area > 0), key=areas.__getitem__
    )
    polygons = {i: [rings[i]] for i in shells}
    for i, ring in enumerate(rings):
        if areas[i] <= 0:
            shell_idx = next(
                (
                    s
                    for s in shells
                    if areas[s] >= -areas[i] and _contains_ring(rings[s], ring)
                ),
                i,
            )
            polygons.setdefault(shell_idx, []).append(ring)
    return [polygons[i] for i in sorted(polygons)]


def to_geoms(shapes: list[list[Polygon] | None]) -> pa.Array:
    """Build a geometry column from lists of polygons."""
    polygons = [polygon for shape in shapes for polygon in shape or ()]
    rings = [ring for polygon in polygons for ring in polygon]
    x, y = np.concatenate([np.empty((0, 2)), *rings]).T.copy()
    nested = to_list_array(
        records(x=x, y=y), lengths_to_offsets([len(ring) for ring in rings])
    )
    nested = to_list_array(
        nested, lengths_to_offsets([len(polygon) for polygon in polygons])
    )
    null_mask = np.array([shape is None for shape in shapes], bool)
    return to_list_array(
        nested, lengths_to_offsets([len(shape or ()) for shape in shapes]), null_mask
    )


def signed_area(ring: np.ndarray) -> float:
    """Return the ring's signed area, which is positive for counter-clockwise rings."""
    x, y = (ring - ring[:1]).T
    return float((x[:-1] * y[1:] - y[:-1] * x[1:]).sum()) / 2


def _contains_ring(shell: np.ndarray, ring: np.ndarray) -> bool:
    """Test containment using the first ring vertex not on the shell's boundary, falling back to edge midpoints."""
    if (ring < shell.min(axis=0)).any() or (ring > shell.max(axis=0)).any():
        return False
    (x0, y0), (x1, y1) = shell.T, np.roll(shell, -1, axis=0).T
    for x, y in np.concatenate([ring, (ring[1:] + ring[:-1]) / 2]):
        orientation = np.sign((x1 - x0) * (y - y0) - (y1 - y0) * (x - x0))
        if not (
            (orientation == 0) & ((x - x0) * (x - x1) + (y - y0) * (y - y1) <= 0)
        ).any():
            return bool((((y1 > y).astype(int) - (y0 > y)) * orientation > 0).sum() % 2)
    return True


def _trace_faces(directed_edges: list[tuple]) -> list[list[tuple]]:
    """Trace each face by taking the leftmost turn at junctions, emitting a cycle whenever a vertex is revisited."""
    adjacency = defaultdict(list)
    for src, dst in directed_edges:
        adjacency[src].append(dst)
    cycles = []
    for start in sorted(adjacency):
        path, path_index = [start], {start: 0}
        while candidates := adjacency[path[-1]]:
            next_vertex = (
                candidates[0]
                if len(candidates) == 1 or len(path) == 1
                else _choose_leftmost_turn(*path[-2:], candidates)
            )
            candidates.remove(next_vertex)
            if next_vertex in path_index:
                cycles.append([*path[path_index[next_vertex] :], next_vertex])
                while path[-1] != next_vertex:
                    del path_index[path.pop()]
            else:
                path_index[next_vertex] = len(path)
                path.append(next_vertex)
    return cycles


def _choose_leftmost_turn(
    previous: tuple, current: tuple, candidates: list[tuple]
) -> tuple:
    def angle_to(target: tuple) -> float:
        return math.atan2(target[1] - current[1], target[0] - current[0])

    return min(
        candidates,
        key=lambda candidate: (angle_to(previous) - angle_to(candidate)) % math.tau,
    )
