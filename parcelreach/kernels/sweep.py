"""Compute polygon interiors with a horizontal sweep line and the even-odd rule.

Rings need not be valid: bow ties, spikes and overlapping parts are all handled correctly.
"""

from typing import NamedTuple

import numpy as np

from parcelreach.kernels.arrays import expand_ranges, run_start_mask
from parcelreach.kernels.shapes import Edges

# Gaps this small, relative to the edge coordinates, are treated as rounding error between coincident edges.
_EPSILON = 1e-14


class Trapezoids(NamedTuple):
    """The trapezoid to the right of each edge in each band, ordered left to right and bottom to top."""

    ring: np.ndarray
    bottom: np.ndarray
    height: np.ndarray
    bottom_middle: np.ndarray
    top_middle: np.ndarray
    bottom_width: np.ndarray
    top_width: np.ndarray

    def area(self) -> np.ndarray:
        """Return the area of each trapezoid."""
        return self.height * (self.bottom_width + self.top_width) / 2

    def moments(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first moments of area: the integrals of x and y over each trapezoid."""
        bottom_weight = self.height * (2 * self.bottom_width + self.top_width) / 6
        top_weight = self.height * (self.bottom_width + 2 * self.top_width) / 6
        return (
            bottom_weight * self.bottom_middle + top_weight * self.top_middle,
            bottom_weight * self.bottom + top_weight * (self.bottom + self.height),
        )


def inside(labels: np.ndarray, mask: np.ndarray | bool = True) -> np.ndarray:
    """For crossings in sweep order, return whether the gap after each is inside any region selected by ``mask``.

    A line crosses each labelled region's edges an even number of times, so crossings alternate between entry and exit.
    """
    depth_delta = np.empty(len(labels), np.int64)
    depth_delta[np.argsort(labels, kind="stable")] = 1 - 2 * (
        np.arange(len(labels)) & 1
    )
    return np.cumsum(depth_delta * mask) > 0


def decompose_into_trapezoids(edges: Edges, ring_group: np.ndarray) -> Trapezoids:
    """Split each group of rings into horizontal bands at every vertex and edge intersection."""
    num_edges = len(edges.ring)
    edge_group = ring_group[edges.ring]
    error_bound = _EPSILON * np.maximum(np.abs(edges.x0), np.abs(edges.x1))
    event_group = np.tile(edge_group, 2)
    event_y = np.concatenate([edges.y0, edges.y1])
    while True:
        order = np.lexsort((event_y, event_group))
        is_distinct = run_start_mask(event_group[order], event_y[order])
        band_y = event_y[order][is_distinct]
        event_rank = np.empty(len(order), np.int64)
        event_rank[order] = np.cumsum(is_distinct) - 1

        edge_idx, band = expand_ranges(
            event_rank[:num_edges], event_rank[num_edges : 2 * num_edges]
        )
        bottom_x, top_x = edges.x_at(edge_idx, band_y[band]), edges.x_at(
            edge_idx, band_y[band + 1]
        )
        order = np.lexsort((bottom_x + top_x, band))
        edge_idx, band, bottom_x, top_x = (
            edge_idx[order],
            band[order],
            bottom_x[order],
            top_x[order],
        )
        bottom_y, top_y = band_y[band], band_y[band + 1]

        tolerance = np.where(
            np.roll(run_start_mask(band), -1),
            np.inf,
            error_bound[edge_idx] + np.roll(error_bound[edge_idx], -1),
        )
        bottom_gap, top_gap = (
            np.where(np.abs(gap) > tolerance, gap, 0)
            for gap in (np.roll(bottom_x, -1) - bottom_x, np.roll(top_x, -1) - top_x)
        )
        # Adjacent edges that swap order within a band intersect, so split the band again at the intersection.
        swap_idx = np.flatnonzero(np.sign(bottom_gap) * np.sign(top_gap) < 0)
        intersection_y = (
            bottom_y[swap_idx]
            + (top_y - bottom_y)[swap_idx]
            * bottom_gap[swap_idx]
            / (bottom_gap - top_gap)[swap_idx]
        )
        is_new_event = (intersection_y > bottom_y[swap_idx]) & (
            intersection_y < top_y[swap_idx]
        )
        if not is_new_event.any():
            midpoints = bottom_x + bottom_gap / 2, top_x + top_gap / 2
            return Trapezoids(
                edges.ring[edge_idx],
                bottom_y,
                top_y - bottom_y,
                *midpoints,
                bottom_gap,
                top_gap
            )
        event_group = np.concatenate(
            [event_group, edge_group[edge_idx[swap_idx[is_new_event]]]]
        )
        event_y = np.concatenate([event_y, intersection_y[is_new_event]])


def scan(
    edges: Edges,
    ring_group: np.ndarray,
    ring_spacing: np.ndarray,
    ring_line_ranges: tuple[np.ndarray, np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return edge crossings with the scanlines y = (line + 1/2) * spacing, as (ring, line, x) in sweep order.

    ``ring_line_ranges`` gives the half-open range of scanline indices for each ring.
    """
    spacing = ring_spacing[edges.ring]
    endpoint_lines = np.ceil(np.stack([edges.y0, edges.y1]) / spacing - 0.5)
    start, stop = np.clip(
        endpoint_lines, *(limit[edges.ring] for limit in ring_line_ranges)
    ).astype(np.int64)
    edge_idx, line = expand_ranges(start, stop)
    ring = edges.ring[edge_idx]
    x = edges.x_at(edge_idx, (line + 0.5) * spacing[edge_idx])
    order = np.lexsort((x, line, ring_group[ring]))
    return ring[order], line[order], x[order]


def find_covered_runs(is_covered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end crossing indices for each run of covered gaps."""
    transitions = np.diff(is_covered.astype(np.int8), prepend=0)
    return np.flatnonzero(transitions > 0), np.flatnonzero(transitions < 0)
