"""Test the raw parcel shape jobs against an exact geometry reference implementation."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest

from parcelreach.operators.adjacency import find_contiguous_blocks
from parcelreach.plans import shapes
from parcelreach.sources.tables import read_table
from tests.support import plane
from tests.support.brute_force import columns, components, extract_digits, group_rows
from tests.support.frames import assert_rows_equal, plain


def test_shape_measures(run, truth):
    assert_rows_equal(
        run(shapes.shape_measures),
        [(s.shape_id, s.area, *s.box, s.geohash) for s in truth.shapes],
    )


def test_centroids_match_to_machine_precision(run, truth):
    assert_rows_equal(
        run(shapes.shape_centroids),
        columns(truth.shapes, "shape_id x y is_fallback"),
        relative=3e-16,
    )


def test_repair_produces_valid_rings_covering_same_region(run, truth):
    repaired = {row.shape_id: plain(row) for row in run(shapes.shape_repair).collect()}
    assert repaired.keys() == {shape.shape_id for shape in truth.located}
    for shape in truth.located:
        _, was_repaired, area, geom = repaired[shape.shape_id]
        assert was_repaired != all(map(plane.is_sound, plane.get_rings(shape.geom)))
        assert area == pytest.approx(plane.area(geom), rel=1e-9, abs=0)
        if was_repaired:
            assert all(map(plane.is_sound, plane.get_rings(geom)))
            assert area == pytest.approx(plane.held_area(shape.geom), rel=1e-8, abs=0)
            points = plane.sample_lattice_points(*shape.box, 200)
            assert (
                plane.locate(geom, *points)[0] == plane.locate(shape.geom, *points)[0]
            ).all()
        else:
            assert geom == shape.geom


def test_surface_points_are_strictly_inside(run, truth):
    points = {row.shape_id: row for row in run(shapes.shape_surface_points).collect()}
    assert points.keys() == {shape.shape_id for shape in truth.located}
    for duplicates in group_rows(
        truth.located, lambda shape: repr(shape.geom)
    ).values():
        [(has_interior, x, y)] = {points[shape.shape_id][1:] for shape in duplicates}
        if has_interior:
            assert plane.locate(duplicates[0].geom, x, y)[0]
        else:
            assert (
                plane.held_area(duplicates[0].geom) == 0
                and (x, y) == plane.get_vertices(duplicates[0].geom)[0]
            )


def test_tract_assignment(run, truth):
    assert_rows_equal(
        run(shapes.shape_tract_assign),
        [(s.shape_id, s.tract, len(s.tracts)) for s in truth.shapes],
    )


def test_isochrone_join_covers_all_polygon_files(run, truth):
    expected = [
        (
            file.path,
            len(truth.held_by(file, border=False)),
            len(ids),
            min(ids, default=None),
            max(ids, default=None),
        )
        for file in truth.files
        if file.geom
        for ids in [truth.held_by(file)]
    ]
    assert_rows_equal(run(shapes.shape_isochrone_join), expected)


def test_overlapping_pairs(run, truth):
    sorted_shapes = sorted(truth.located, key=lambda shape: shape.shape_id)
    areas = np.array([plane.held_area(s.geom) for s in sorted_shapes])
    boxes = np.array([s.box for s in sorted_shapes])
    expected = []
    for i, a in enumerate(sorted_shapes):
        overlap_dims = (
            np.minimum(boxes[i:, 2:], boxes[i, 2:])
            - np.maximum(boxes[i:, :2], boxes[i, :2])
        ).clip(0)
        min_areas = np.minimum(areas[i:], areas[i])
        for j in np.flatnonzero(
            (overlap_dims.prod(axis=1) >= 0.09 * min_areas) & (min_areas > 0)
        )[1:]:
            b = sorted_shapes[i + j]
            overlap_ratio = (
                1.0
                if a.geom == b.geom
                else float(plane.integrate([a.geom, b.geom], all)[0] / min_areas[j])
            )
            if overlap_ratio >= 0.1:
                expected.append((a.shape_id, b.shape_id, a.src == b.src, overlap_ratio))
    assert_rows_equal(run(shapes.overlapping_shapes), expected)


def test_contiguous_blocks_with_and_without_contraction(spark, data_dir, run, truth):
    first_ids = {}
    edges = [
        (s.shape_id, first_ids.setdefault(v, s.shape_id))
        for s in truth.located
        for v in plane.get_vertices(s.geom)
    ]
    block_by_shape = components([shape.shape_id for shape in truth.shapes], edges)
    block_sizes = Counter(block_by_shape.values())
    expected = [
        (shape_id, block_id, block_sizes[block_id])
        for shape_id, block_id in block_by_shape.items()
    ]
    assert_rows_equal(run(shapes.contiguous_blocks), expected)
    edges_per_task = (len(block_by_shape) - len(block_sizes)) // 10
    assert_rows_equal(
        find_contiguous_blocks(
            read_table(spark, data_dir, "parcel_shapes"), edges_per_task
        ),
        expected,
    )


def test_area_quantiles_are_within_rank_tolerance(run, truth):
    areas = {
        src: sorted(s.area for s in group)
        for src, group in group_rows(truth.located, lambda s: s.src).items()
    }
    rows = run(shapes.approx_area_quantiles).collect()
    expected = [
        (src, percentile, len(areas[src]))
        for src in areas
        for percentile in (1, 25, 50, 75, 95, 99)
    ]
    assert_rows_equal([row[:3] for row in rows], expected)
    for src, percentile, count, area in rows:
        min_rank = bisect_left(areas[src], area) + 1
        max_rank = bisect_right(areas[src], area)
        tolerance = 0.002 * count + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
        )


def test_frequent_accounts(run, truth):
    counts = Counter(
        str(int(extract_digits(s.raw_id))) if extract_digits(s.raw_id) else "none"
        for s in truth.shapes
    )
    min_count = math.floor(len(truth.shapes) / 1000) + 1
    assert_rows_equal(
        run(shapes.frequent_accounts),
        [item for item in counts.items() if item[1] >= min_count],
    )
