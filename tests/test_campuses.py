"""Tests for the campus list, campus scenarios and distances to campuses."""

import csv

import numpy as np
import pytest

from parcelreach.operators.proximity import find_nearest_sites, join_within_distance
from parcelreach.plans import campuses
from parcelreach.sources.raw_files import read_campus_csv
from tests.support import plane
from tests.support.brute_force import columns, components, group_rows, number
from tests.support.frames import assert_rows_equal, create_df


def find_three_nearest_sites(points, sites):
    ids, x, y = map(np.array, zip(*sorted(sites)))
    for point_id, *location in points:
        meters = plane.meters(*location, x, y)
        for rank, i in enumerate(np.argsort(meters, kind="stable")[:3], 1):
            yield point_id, rank, int(ids[i]), float(meters[i])


def generate_global_points(count, seed):
    """Generate random points worldwide, near a pole, on both sides of the antimeridian and in one dense cluster."""
    rng = np.random.default_rng(seed)
    regions = [
        ((0, 0), (180, 90)),
        ((0, 89.99), (180, 0.01)),
        ((180, 5), (0.02, 0.02)),
        ((-90, 22), (0.05, 0.05)),
    ]
    coords = np.concatenate(
        [
            center + rng.uniform(-1, 1, (count // 4, 2)) * spread
            for center, spread in regions
        ]
    )
    return [(i, x, y) for i, (x, y) in enumerate(coords.tolist())]


def create_point_and_site_dfs(spark, points, sites):
    schema_suffix = "bigint, x double, y double"
    return create_df(spark, f"point_id {schema_suffix}", points), create_df(
        spark, f"site_id {schema_suffix}", sites
    )


def test_load_campuses_from_csv(spark, truth, tmp_path, warehouse):
    rows = [list(vars(campus.raw).values())[1:] for campus in truth.campuses]
    header = [
        f" {name.replace('_', ' ').title()}"
        for name in list(vars(truth.campuses[0].raw))[1:]
    ]
    with open(tmp_path / "campuses.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows([header, *rows])
    raw_campuses = read_campus_csv(spark, str(tmp_path / "campuses.csv"))
    expected = [
        (
            i,
            c.unitid_ipeds,
            c.opeid8,
            c.campus_name or None,
            c.campus_type or None,
            c.sector_code,
        )
        + ((c.zip or "")[:5] or None, c.x, c.y, number(c.accuracyscore))
        for i, c in enumerate(truth.campuses, 1)
    ]
    for _ in range(2):
        assert_rows_equal(campuses.load_campuses(raw_campuses, warehouse), expected)


def test_scenario_grid(run, truth):
    expected = [
        (
            s.scenario,
            *s.parts,
            len(s.campuses),
            sum(c.campus_id in s.campuses for c, _ in truth.isochrones(s.mode)),
        )
        for s in truth.scenarios()
    ]
    assert_rows_equal(run(campuses.scenario_grid), expected)


def test_nearest_campuses(run, truth):
    sites = columns(
        [campus for campus in truth.campuses if campus.x is not None], "campus_id x y"
    )
    expected = find_three_nearest_sites(columns(truth.located, "shape_id x y"), sites)
    assert_rows_equal(run(campuses.nearest_campuses), expected, absolute=1e-6)


@pytest.mark.parametrize("site_count", [2, 400])
def test_find_nearest_sites_with_global_points(spark, site_count):
    points = generate_global_points(600, seed=1)
    sites = generate_global_points(400, seed=2)[:site_count]
    nearest = find_nearest_sites(
        *create_point_and_site_dfs(spark, points, sites), 3, sites_per_cell=40
    )
    assert_rows_equal(nearest, find_three_nearest_sites(points, sites), absolute=1e-4)


def test_join_within_distance_with_global_points(spark):
    points = generate_global_points(200, seed=3)
    sites = generate_global_points(100, seed=4)
    pairs = join_within_distance(
        *create_point_and_site_dfs(spark, points, sites), 1500
    ).select("point_id", "site_id")
    assert_rows_equal(
        pairs,
        [(a, b) for a, *p in points for b, *s in sites if plane.meters(*p, *s) <= 1500],
    )


def test_campus_markets(run, truth):
    ids, x, y = map(np.array, zip(*columns(truth.campuses, "campus_id x y")))
    edges = [
        (c.campus_id, int(i))
        for c, f in truth.isochrones("transit")
        for i in ids[plane.covers_points(f.geom, x, y)]
    ]
    market_by_campus = components(ids.tolist(), edges)
    expected = [
        (
            campus.campus_id,
            market_id,
            len(members),
            len({member.opeid8 for member in members} - {None}),
        )
        for market_id, members in group_rows(
            truth.campuses, lambda campus: market_by_campus[campus.campus_id]
        ).items()
        for campus in members
    ]
    assert_rows_equal(run(campuses.campus_markets), expected)
