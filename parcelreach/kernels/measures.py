"""Compute areas, centroids and overlaps for a batch of geometries.

Coordinates are first made relative to a nearby vertex. A parcel's width is about a millionth of its longitude,
so summing products of raw coordinates would lose most significant digits.
"""

import numpy as np
import pyarrow as pa

from parcelreach.kernels.arrays import argmax_per_group, records, run_start_mask
from parcelreach.kernels.shapes import Shapes, concat_geoms
from parcelreach.kernels.sweep import Trapezoids, inside, decompose_into_trapezoids


def planar_area(shapes: Shapes) -> np.ndarray:
    """Return each geometry's shoelace area (shells minus holes), without repairing invalid rings."""
    _, _, cross = _shoelace_terms(shapes)
    return _subtract_holes(shapes, np.abs(shapes.ring_sum(cross)) / 2)


def size(geoms: pa.Array) -> pa.Array:
    """Return each geometry's area and bounding box."""
    shapes = Shapes(geoms)
    return records(shapes.missing, area=planar_area(shapes), **_bounding_boxes(shapes))


def screen(geoms: pa.Array) -> pa.Array:
    """Return the area and a fast validity check: all rings are star-shaped and repeat only their closing vertex."""
    shapes = Shapes(geoms)
    is_duplicate = (shapes.x == shapes.x[shapes.next]) & (
        shapes.y == shapes.y[shapes.next]
    )
    is_closed = shapes.ring_sum(is_duplicate != (shapes.next == shapes.ring_start)) == 0
    failed_ring_counts = np.bincount(
        shapes.ring_shape, ~(is_closed & shapes.star_shaped()), shapes.count
    )
    return records(
        shapes.missing, area=planar_area(shapes), is_plain=failed_ring_counts == 0
    )


def measure(geoms: pa.Array) -> pa.Array:
    """Return the area, perimeter, bounding box and centroid (the first vertex if the area is not positive)."""
    shapes = Shapes(geoms)
    ring_area, *moments = _ring_area_moments(shapes)
    net_area = _subtract_holes(shapes, ring_area)
    is_fallback = net_area <= 1e-13 * np.bincount(
        shapes.ring_shape, ring_area, shapes.count
    )

    def compute_centroid(coords: np.ndarray, moment: np.ndarray) -> np.ndarray:
        origin = shapes.first(coords)
        ring_shift = (
            np.append(coords, 0)[shapes.ring_offsets[:-1]] - origin[shapes.ring_shape]
        )
        net_moment = _subtract_holes(shapes, moment + ring_area * ring_shift)
        return origin + net_moment / np.where(is_fallback, np.inf, net_area)

    return records(
        shapes.missing,
        area=planar_area(shapes),
        perimeter=_perimeter(shapes),
        **_bounding_boxes(shapes),
        x=compute_centroid(shapes.x, moments[0]),
        y=compute_centroid(shapes.y, moments[1]),
        is_fallback=is_fallback,
    )


def interior(geoms: pa.Array) -> pa.Array:
    """Return each geometry's covered area, total width variation and a representative interior point.

    The point is the midpoint of the geometry's largest trapezoid, or the first vertex if the interior is empty.
    """
    shapes = Shapes(geoms)
    x = shapes.first(shapes.x)
    y = shapes.first(shapes.y)
    edges = shapes.edges(
        shapes.x - x[shapes.vertex_shape], shapes.y - y[shapes.vertex_shape]
    )
    trapezoids = decompose_into_trapezoids(edges, shapes.ring_shape)
    shape_idx = shapes.ring_shape[trapezoids.ring]
    area = trapezoids.area() * inside(shapes.ring_polygon[trapezoids.ring])
    largest = argmax_per_group(shape_idx, area)
    largest = largest[area[largest] > 0]
    x[shape_idx[largest]] += (trapezoids.bottom_middle + trapezoids.top_middle)[
        largest
    ] / 2
    y[shape_idx[largest]] += (trapezoids.bottom + trapezoids.height / 2)[largest]
    covered_area = np.bincount(shape_idx, area, shapes.count).astype(float)
    width_variation = _total_width_variation(
        trapezoids, shape_idx, area > 0, shapes.count
    )
    return records(
        shapes.missing, held_area=covered_area, width_change=width_variation, x=x, y=y
    )


def overlap(first: pa.Array, second: pa.Array) -> pa.Array:
    """Return the intersection and union areas for each pair of geometries."""
    num_pairs = len(first)
    shapes = Shapes(concat_geoms(first, second))
    pair_idx = shapes.ring_shape % max(num_pairs, 1)
    x, y = (
        coords - shapes.first(coords)[pair_idx[shapes.vertex_ring]]
        for coords in (shapes.x, shapes.y)
    )
    trapezoids = decompose_into_trapezoids(shapes.edges(x, y), pair_idx)
    polygon_idx = shapes.ring_polygon[trapezoids.ring]
    is_first = shapes.ring_shape[trapezoids.ring] < num_pairs
    in_first = inside(polygon_idx, is_first)
    in_second = inside(polygon_idx, ~is_first)

    def sum_area(is_covered: np.ndarray) -> np.ndarray:
        return np.bincount(
            pair_idx[trapezoids.ring], trapezoids.area() * is_covered, num_pairs
        ).astype(float)

    return records(
        common_area=sum_area(in_first & in_second),
        joint_area=sum_area(in_first | in_second),
    )


def _total_width_variation(
    trapezoids: Trapezoids,
    shape_idx: np.ndarray,
    is_covered: np.ndarray,
    num_shapes: int,
) -> np.ndarray:
    """Return the total variation of each geometry's horizontal cross-section width, from south to north."""
    is_band_start = run_start_mask(shape_idx, trapezoids.bottom)
    band = np.cumsum(is_band_start) - 1
    bottom_width, top_width = (
        np.bincount(band, width * is_covered)
        for width in (trapezoids.bottom_width, trapezoids.top_width)
    )
    shape_idx = shape_idx[is_band_start]
    bottom = trapezoids.bottom[is_band_start]
    height = trapezoids.height[is_band_start]
    touches_next = (shape_idx == np.roll(shape_idx, -1)) & (
        np.abs(np.roll(bottom, -1) - bottom - height) <= 1e-6 * height
    )
    shared_width = np.minimum(top_width, np.roll(bottom_width, -1)) * touches_next
    return np.bincount(
        shape_idx,
        bottom_width + np.abs(top_width - bottom_width) + top_width - 2 * shared_width,
        num_shapes,
    ).astype(float)


def _bounding_boxes(shapes: Shapes) -> dict[str, np.ndarray]:
    return {
        "xmin": shapes.reduce(np.minimum, shapes.x),
        "ymin": shapes.reduce(np.minimum, shapes.y),
        "xmax": shapes.reduce(np.maximum, shapes.x),
        "ymax": shapes.reduce(np.maximum, shapes.y),
    }


def _perimeter(shapes: Shapes) -> np.ndarray:
    return shapes.reduce(
        np.add,
        np.hypot(shapes.x[shapes.next] - shapes.x, shapes.y[shapes.next] - shapes.y),
    )


def _shoelace_terms(shapes: Shapes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return coordinates relative to each ring's first vertex, and the shoelace term of each outgoing edge."""
    x = shapes.x - shapes.x[shapes.ring_start]
    y = shapes.y - shapes.y[shapes.ring_start]
    return x, y, x * y[shapes.next] - y * x[shapes.next]


def _ring_area_moments(shapes: Shapes) -> list[np.ndarray]:
    """Return the area of each ring's even-odd interior, and its x and y moments about the ring's first vertex."""
    x, y, cross = _shoelace_terms(shapes)
    cross = cross * np.sign(shapes.ring_sum(cross))[shapes.vertex_ring]
    shoelace_results = (
        shapes.ring_sum(cross) / 2,
        shapes.ring_sum(cross * (x + x[shapes.next])) / 6,
        shapes.ring_sum(cross * (y + y[shapes.next])) / 6,
    )
    is_star_shaped = shapes.star_shaped()
    trapezoids = decompose_into_trapezoids(
        shapes.edges(x, y, ~is_star_shaped), np.arange(len(is_star_shaped))
    )
    is_inside = inside(trapezoids.ring)
    return [
        np.where(
            is_star_shaped,
            shoelace_values,
            np.bincount(trapezoids.ring, values * is_inside, len(is_star_shaped)),
        )
        for shoelace_values, values in zip(
            shoelace_results, (trapezoids.area(), *trapezoids.moments())
        )
    ]


def _subtract_holes(shapes: Shapes, ring_values: np.ndarray) -> np.ndarray:
    signed_values = np.where(shapes.is_shell, ring_values, -ring_values)
    return np.bincount(shapes.ring_shape, signed_values, shapes.count).astype(float)
