"""Reference planar geometry, computed per shape and mostly with exact fractions. Vertices are (x, y) tuples."""

import math
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np


def box(x0, y0, x1, y1):
    """Return a rectangle as a closed, counter-clockwise ring."""
    return [
        (float(x), float(y))
        for x, y in ((x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0))
    ]


def get_rings(geom):
    return [ring for polygon in geom for ring in polygon]


def get_vertices(geom):
    return [vertex for ring in get_rings(geom) for vertex in ring]


def get_edges(ring):
    return list(zip(ring, [*ring[1:], *ring[:1]]))


def is_missing(geom):
    try:
        return not get_vertices(geom) or not all(
            math.isfinite(x) and math.isfinite(y) for x, y in get_vertices(geom)
        )
    except TypeError:
        return True


def bounds(geom):
    xs, ys = zip(*get_vertices(geom))
    return min(xs), min(ys), max(xs), max(ys)


def boxes_intersect(a, b):
    return a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]


def area(geom):
    """Return the area of the shells minus the holes, using the shoelace formula."""
    return float(
        sum(
            (-1 if i else 1) * abs(_shoelace_moments(ring)[0])
            for rings in geom
            for i, ring in enumerate(rings)
        )
    )


def centre(geom):
    """Return the even-odd centroid as (x, y, is_fallback), using the first vertex if the area is not positive."""
    total = np.zeros(3, object)
    for rings in geom:
        for i, ring in enumerate(rings):
            if is_sound(ring):
                moments = np.array(_shoelace_moments(ring), object)
                moments *= 1 if moments[0] > 0 else -1
            else:
                moments = integrate([[[ring]]], all)
            total += -moments if i else moments
    if total[0] <= 0:
        return *get_vertices(geom)[0], True
    return float(total[1] / total[0]), float(total[2] / total[0]), False


def held_area(geom):
    """Return the area the geometry covers, applying the even-odd rule per polygon and counting overlaps once."""
    if len(get_rings(geom)) == 1 and is_sound(get_rings(geom)[0]):
        return area(geom)
    return float(integrate([geom], all)[0])


def integrate(geoms, predicate):
    """Return the exact area and first moments of the region whose per-geometry memberships satisfy ``predicate``."""
    edges = [
        (*sorted(edge), (geom_idx, polygon_idx))
        for geom_idx, geom in enumerate(geoms)
        for polygon_idx, polygon in enumerate(geom)
        for ring in polygon
        for edge in get_edges(_to_fractions(ring))
        if edge[0][0] != edge[1][0]
    ]
    lines = [
        (a[0], b[0], slope := (b[1] - a[1]) / (b[0] - a[0]), a[1] - slope * a[0], part)
        for a, b, part in edges
    ]
    total, pending_lines, active_lines = (
        np.zeros(3, object),
        sorted(lines, reverse=True),
        [],
    )
    for start, stop in pairwise(sorted({x for line in lines for x in line[:2]})):
        while pending_lines and pending_lines[-1][0] <= start:
            active_lines.append(pending_lines.pop())
        active_lines = [line for line in active_lines if stop <= line[1]]
        equations = [line[2:] for line in active_lines]
        intersection_xs = {
            (b[1] - a[1]) / (a[0] - b[0])
            for a, b in combinations(equations, 2)
            if a[0] != b[0]
        }
        for left, right in pairwise(
            sorted({start, stop} | {x for x in intersection_xs if start < x < stop})
        ):
            midpoint, covering_parts = (left + right) / 2, set()
            for below, above in pairwise(
                sorted(equations, key=lambda line, x=midpoint: line[0] * x + line[1])
            ):
                covering_parts ^= {below[2]}
                if predicate(
                    any(part[0] == geom_idx for part in covering_parts)
                    for geom_idx in range(len(geoms))
                ):
                    # Simpson's rule is exact for these polynomials.
                    for x, weight in ((left, 1), (midpoint, 4), (right, 1)):
                        low = below[0] * x + below[1]
                        high = above[0] * x + above[1]
                        total += (
                            np.array([1, x, (low + high) / 2], object)
                            * (high - low)
                            * (right - left)
                            * weight
                            / 6
                        )
    return total


def is_sound(ring):
    """Return whether the ring is closed and simple: nonzero area, no duplicate vertices, self-touches or crossings."""
    if len(ring) < 4 or ring[0] != ring[-1] or len(set(ring)) != len(ring) - 1:
        return False
    points = np.array(ring)
    a = points[:-1, None]
    b = points[1:, None]
    p = points[None]
    orientation = np.sign(
        (b - a)[..., 0] * (p - a)[..., 1] - (b - a)[..., 1] * (p - a)[..., 0]
    )
    straddles = orientation[:, :-1] * orientation[:, 1:] < 0
    on_edge = (orientation == 0) & (((p - a) * (p - b)).sum(axis=2) < 0)
    return not (straddles & straddles.T).any() and not on_edge.any()


def is_clockwise(ring):
    return _shoelace_moments(ring)[0] < 0


def locate(geom, x, y):
    """Return boolean masks for the points strictly inside the geometry and those on its boundary."""
    x, y = np.asarray(x, float), np.asarray(y, float)
    inside = np.zeros(x.shape, bool)
    on_boundary = np.zeros(x.shape, bool)
    if is_missing(geom):
        return inside, on_boundary
    xmin, ymin, xmax, ymax = bounds(geom)
    in_bbox = (x >= xmin) & (x <= xmax) & (y >= ymin) & (y <= ymax)
    x, y = x[in_bbox], y[in_bbox]
    for polygon in geom:
        odd_crossings = np.zeros(x.shape, bool)
        on_edge = np.zeros(x.shape, bool)
        for (ax, ay), (bx, by) in (
            edge for ring in polygon for edge in get_edges(ring)
        ):
            cross = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
            on_edge |= (cross == 0) & ((x - ax) * (x - bx) + (y - ay) * (y - by) <= 0)
            odd_crossings ^= ((ay > y) != (by > y)) & ((cross > 0) == (by > ay))
        inside[in_bbox] |= odd_crossings
        on_boundary[in_bbox] |= on_edge
    return inside & ~on_boundary, on_boundary


def covers_points(geom, x, y):
    return np.logical_or(*locate(geom, x, y))


def sample_lattice_points(xmin, ymin, xmax, ymax, count):
    """Return evenly distributed points in a bounding box, for estimating areas."""
    offsets = np.arange(count) + 0.4321
    return xmin + (xmax - xmin) * offsets / count, ymin + (ymax - ymin) * (
        offsets * (5**0.5 - 1) / 2 % 1
    )


def distance_to_segment(point, a, b):
    p, a, b = (complex(*vertex) for vertex in (point, a, b))
    fraction = min(max(((p - a) / (b - a)).real, 0), 1) if a != b else 0
    return abs(p - a - fraction * (b - a))


def meters(x1, y1, x2, y2):
    x1, y1, x2, y2 = map(np.radians, (x1, y1, x2, y2))
    haversine = (
        np.sin((y2 - y1) / 2) ** 2
        + np.cos(y1) * np.cos(y2) * np.sin((x2 - x1) / 2) ** 2
    )
    return 2 * 6_371_008.8 * np.arcsin(np.sqrt(haversine))


def geohash(x, y):
    intervals, bits = [[-180.0, 180.0], [-90.0, 90.0]], ""
    for i in range(60):
        interval, value = intervals[i % 2], (x, y)[i % 2]
        in_upper_half = value >= sum(interval) / 2
        interval[0 if in_upper_half else 1] = sum(interval) / 2
        bits += str(int(in_upper_half))
    return "".join(
        "0123456789bcdefghjkmnpqrstuvwxyz"[int(bits[i : i + 5], 2)]
        for i in range(0, 60, 5)
    )


def _to_fractions(ring):
    return [(Fraction(x), Fraction(y)) for x, y in ring]


def _shoelace_moments(ring):
    terms = [
        (a[0] * b[1] - a[1] * b[0], a[0] + b[0], a[1] + b[1])
        for a, b in get_edges(_to_fractions(ring))
    ]
    return (
        sum(cross / 2 for cross, _, _ in terms),
        sum(cross * x / 6 for cross, x, _ in terms),
        sum(cross * y / 6 for cross, _, y in terms),
    )
