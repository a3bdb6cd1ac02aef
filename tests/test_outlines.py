"""Tests for polygon repair and ring nesting. A small grid makes random rings touch, overlap and cross frequently."""

import math
from random import Random

import pytest

from parcelreach.operators.outlines import repair_polygons, with_shell_id
from parcelreach.schemas import GEOM
from tests.support import plane
from tests.support.frames import assert_rows_equal, create_df, plain

BOW_TIE = [[[(0, 0), (2, 2), (2, 0), (0, 2), (0, 0)]]]


def generate_random_geom(rng, origin, grid_step):
    def generate_ring():
        coords = [
            (rng.randint(0, 6), rng.randint(0, 6)) for _ in range(rng.randint(1, 8))
        ]
        return [
            (origin[0] + x * grid_step, origin[1] + y * grid_step)
            for x, y in coords + coords[: rng.randint(0, 1)]
        ]

    return [[generate_ring() for _ in range(rng.randint(1, 2))]]


def star(sides):
    """Build a star whose edges cross at nearly the same point, at coordinates that doubles can't represent exactly."""
    angles = [math.pi * i / sides + 0.1 for i in range(sides)]
    endpoints = [
        (math.cos(angle + k * math.pi), math.sin(angle + k * math.pi))
        for angle in angles
        for k in (0, 1)
    ]
    return [[[(-90.1 + x / 1000, 22.3 + y / 1000) for x, y in endpoints]]]


def collect_repaired_geoms(spark, geoms):
    rows = repair_polygons(
        create_df(spark, f"id int, geom {GEOM}", list(enumerate(geoms)))
    ).collect()
    return [plain(row)[1:] for row in sorted(rows)]


def test_repair_produces_valid_rings_and_is_idempotent(spark):
    rng = Random(0)
    geoms = [
        BOW_TIE,
        *map(star, (5, 9, 14)),
        *(generate_random_geom(rng, (-115, 21), 2.0**-14) for _ in range(400)),
    ]
    geoms += [generate_random_geom(rng, (-3, 0), 1.0) for _ in range(100)]
    results = collect_repaired_geoms(spark, [*geoms, None, [], [[]], [[[]]]])
    for [rings], (was_repaired, area, geom) in zip(geoms, results, strict=True):
        assert was_repaired != all(map(plane.is_sound, rings))
        assert all(map(plane.is_sound, plane.get_rings(geom)))
        if was_repaired:
            assert area == pytest.approx(plane.held_area([rings]), rel=1e-7, abs=0)
    assert results[0][1] == 2 and list(map(len, results[0][2])) == [1, 1]
    expected_second_pass = [(False, area, geom) for _, area, geom in results if geom]
    assert (
        collect_repaired_geoms(spark, [geom for *_, geom in expected_second_pass])
        == expected_second_pass
    )


def test_assigns_each_hole_to_smallest_enclosing_shell(spark):
    size = 8000
    middle_shell = [(x / 10, 10) for x in range(100, 10 * size)] + [
        (x / 10, 20) for x in range(10 * size, 99, -1)
    ]
    middle_shell.append(middle_shell[0])
    outer_shell = plane.box(0, 0, size + 10, 30)
    outer_hole = plane.box(5, 5, size + 5, 25)[::-1]
    middle_holes = [plane.box(x, 12, x + 1, 15)[::-1] for x in range(12, size - 2, 2)]
    inner_shell = plane.box(12.2, 13, 12.8, 14)
    inner_hole = plane.box(12.4, 13.2, 12.6, 13.4)[::-1]
    rings = [
        outer_shell,
        outer_hole,
        middle_shell,
        inner_shell,
        inner_hole,
        *middle_holes,
    ]
    # Shells in part 2 also enclose the rings of part 1, but must not affect their assignment.
    rows = [(1, *ring) for ring in enumerate(rings)] + [
        (2, 0, outer_shell),
        (2, 1, outer_hole),
        (2, 2, plane.box(9, 9, 99, 21)),
    ]
    nested_df = with_shell_id(
        create_df(
            spark, "part int, ring_id int, ring array<struct<x:double,y:double>>", rows
        )
    )
    shell_ids = [0, 0, 2, 3, 3, *[2] * len(middle_holes), 0, 0, 2]
    assert_rows_equal(
        nested_df.select("part", "ring_id", "shell_id"),
        [(*row[:2], shell_id) for row, shell_id in zip(rows, shell_ids)],
    )
