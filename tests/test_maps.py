"""Tests for map rollups, district dissolves and tiles."""

import json
import math
import random
from itertools import product
from unittest import mock

import pytest

from parcelreach.operators.batches import expand_rows
from parcelreach.operators.components import connected_components
from parcelreach.operators.districts import dissolve_districts, trace_districts
from parcelreach.operators.maps import (
    build_page_manifests,
    build_tile_features,
    with_outline_error,
    with_tile_file,
)
from parcelreach.operators.outlines import repair_polygons
from parcelreach.plans import maps
from parcelreach.plans.access_counts import store_layer_and_counts
from parcelreach.plans.study import Study
from parcelreach.schemas import GEOM
from tests.support import plane
from tests.support.brute_force import (
    MODES,
    changed,
    components,
    group_rows,
    over,
    total,
)
from tests.support.frames import assert_rows_equal, create_df, plain


@pytest.fixture(scope="module")
def classed(truth):
    use_codes = {
        (r.src, r.tax_id): r.use_code
        for r in reversed(truth.records)
        if r.use_code and r.tax_id
    }

    def get_use_code(shape):
        return (
            use_codes.get((shape.src, shape.tax_id))
            if truth.sources(shape.src).has_roll
            else shape.use_code
        )

    active_shapes = [
        shape for shape in truth.located if truth.sources(shape.src).active
    ]
    return [
        changed(
            shape, use_class=(get_use_code(shape) or "").strip(" ").upper()[:1] or "?"
        )
        for shape in active_shapes
    ]


def lots(spark, rows):
    return create_df(
        spark,
        f"shape_id bigint, use_class string, geom {GEOM}",
        [(i, *row) for i, row in enumerate(rows)],
    )


def repair_and_dissolve(spark, rows):
    return dissolve_districts(repair_polygons(lots(spark, rows)))


def create_map_parcels_df(spark, *geoms):
    parcels_df = lots(spark, [("B", geom) for geom in geoms])
    return parcels_df.selectExpr(
        "*", "0D AS x", "0D AS y", "struct(0L AS walk) AS reach"
    )


def lonlat_to_tile(lon, lat):
    return int((lon + 180) / 360 * 2**14), int(
        (0.5 - math.log(math.tan(math.radians(45 + lat / 2))) / math.tau) * 2**14
    )


def json_lines(path):
    return list(map(json.loads, path.read_text().splitlines()))


def test_population_grid(run, truth):
    reach = truth.reach("transit")
    geohashed = [
        changed(p, cell=plane.geohash(p.x, p.y), campuses=len(reach[p.shape_id]))
        for p in truth.residents
    ]
    expected = [
        (
            cell,
            len(group),
            total(p.people for p in group),
            total(p.people * bool(p.campuses) for p in group),
        )
        + (max(p.campuses for p in group),)
        for precision in (4, 5, 6, 7)
        for cell, group in group_rows(
            geohashed, lambda p, n=precision: p.cell[:n]
        ).items()
    ]
    assert_rows_equal(run(maps.population_grid), expected)


def test_land_use_by_tract(run, classed):
    expected = [
        (tract, use_class, len(group), area, over(area, total(s.area for s in shapes)))
        for tract, shapes in group_rows(
            [s for s in classed if s.tract], lambda s: s.tract
        ).items()
        for use_class, group in group_rows(shapes, lambda s: s.use_class).items()
        for area in [total(s.area for s in group)]
    ]
    assert_rows_equal(run(maps.land_use_by_tract), expected)


def test_districts_cover_their_parcels(run, classed):
    districts = run(maps.land_use_dissolve).collect()
    shapes_with_area = [shape for shape in classed if plane.held_area(shape.geom) > 0]
    assert sum(district.parcels for district in districts) == len(shapes_with_area)
    for district in districts:
        assert plane.area(plain(district.geom)) == pytest.approx(
            district.area, rel=1e-9, abs=0
        )

    first_shape_by_edge = {}
    adjacent_pairs = [
        (
            shape.shape_id,
            first_shape_by_edge.setdefault(
                (shape.use_class, *sorted(edge)), shape.shape_id
            ),
        )
        for shape in shapes_with_area
        if all(map(plane.is_sound, plane.get_rings(shape.geom)))
        for ring in plane.get_rings(shape.geom)
        for edge in plane.get_edges(ring)[:-1]
    ]
    component_ids = components(
        [shape.shape_id for shape in shapes_with_area], adjacent_pairs
    )
    assert {district.district_id for district in districts} <= set(
        component_ids.values()
    )


def test_district_ring_areas_sum_to_parcel_area(run, classed):
    rings = run(maps.district_rings).collect()
    distinct_geoms = {
        (shape.use_class, repr(shape.geom)): shape.geom for shape in classed
    }
    assert sum(ring.area for ring in rings) == pytest.approx(
        sum(map(plane.held_area, distinct_geoms.values())), rel=1e-9
    )
    shells = {(ring.district_id, ring.ring_id) for ring in rings if ring.area > 0}
    assert shells == {(ring.district_id, ring.shell_id) for ring in rings}


def test_parcels_enclosing_another_use_class_dissolve_into_polygon_with_hole(spark):
    coords = [(x, y) for y in range(3) for x in range(3)]
    parcels = [
        ("AF"[x == y == 1], [[plane.box(x, y, x + 1, y + 1)[:: 1 if x else -1]]])
        for x, y in coords
    ]
    districts = repair_and_dissolve(
        spark, [*parcels, parcels[0], ("A", [[plane.box(3, 3, 4, 4)]]), ("A", None)]
    ).collect()
    actual = [
        (*row[:4], [plane.bounds([[ring]]) for ring in plane.get_rings(row.geom)])
        for row in districts
    ]
    expected = [
        (0, "A", 9, 8.0, [(0, 0, 3, 3), (1, 1, 2, 2)]),
        (4, "F", 1, 1.0, [(1, 1, 2, 2)]),
    ]
    assert_rows_equal(actual, [*expected, (10, "A", 1, 1.0, [(3, 3, 4, 4)])])


def test_large_district_with_random_id_order_dissolves_into_one_square(spark):
    coords = random.Random(0).sample(list(product(range(70), repeat=2)), 4900)
    districts_df = repair_and_dissolve(
        spark, [("A", [[plane.box(x, y, x + 1, y + 1)]]) for x, y in coords]
    )
    assert_rows_equal(
        districts_df, [(0, "A", 4900, 4900.0, [[plane.box(0, 0, 70, 70)]])]
    )


def test_small_district_edges_bypass_global_connected_components(spark):
    geoms = [
        [[plane.box(x, y, x + 1 / 64, y + 1 / 64)]]
        for x, y in product(range(10), repeat=2)
    ]
    with mock.patch(
        "parcelreach.operators.components.connected_components",
        wraps=connected_components,
    ) as components_spy:
        districts_df = repair_and_dissolve(spark, [("A", geom) for geom in geoms])
    assert_rows_equal(
        districts_df, [(i, "A", 1, 1 / 4096, geom) for i, geom in enumerate(geoms)]
    )
    assert sum(call.args[0].count() for call in components_spy.call_args_list) < len(
        geoms
    )


def test_single_cell_districts_are_traced_without_reshuffling_edges(spark):
    step = 1 / 256
    coords = list(product(range(20), repeat=2))
    parcels = [
        ("A", [[plane.box(x + i * step, y, x + (i + 1) * step, y + step)]])
        for x, y in coords
        for i in (0, 1)
    ]
    with mock.patch(
        "parcelreach.operators.components.expand_rows", wraps=expand_rows
    ) as expand_rows_spy:
        districts_df = repair_and_dissolve(spark, parcels)
    expected_geoms = [[[plane.box(x, y, x + 2 * step, y + step)]] for x, y in coords]
    assert_rows_equal(
        districts_df,
        [(2 * i, "A", 2, 2 * step**2, geom) for i, geom in enumerate(expected_geoms)],
    )
    assert expand_rows_spy.call_args.args[0].count() < len(coords)


@pytest.mark.parametrize("batch_rows", [40, 10_000])
def test_rings_and_ids_are_independent_of_cell_and_batch_boundaries(
    spark, configure, batch_rows
):
    rng = random.Random(2)
    coords = rng.sample(list(product(range(-30, 30), repeat=2)), 1800)
    boxes = [
        [plane.box(x / 256, y / 256, (x + 1) / 256, (y + 1) / 256)] for x, y in coords
    ]
    # Some parcels are two-part multipolygons, usually with each part in a different cell.
    geoms = [[box] for box in boxes[60:]] + [boxes[i : i + 2] for i in range(0, 60, 2)]
    shapes_df = lots(spark, [(rng.choice("AAB"), geom) for geom in geoms]).selectExpr(
        "*", "size(geom) / 65536 AS area"
    )
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    # With the whole map in one cell and two use classes, no task can determine that it has a complete district.
    with mock.patch("parcelreach.operators.districts._CELLS_PER_DEGREE", 1):
        expected_dfs = trace_districts(shapes_df)
    for actual_df, expected_df in zip(trace_districts(shapes_df), expected_dfs):
        assert_rows_equal(actual_df, expected_df)


def test_random_parcels_dissolve_into_valid_rings_with_exact_coverage(spark):
    grid = list(product(range(16), repeat=2))
    coords = random.Random(1).sample(grid, 150)
    districts = repair_and_dissolve(
        spark, [("A", [[plane.box(x, y, x + 1, y + 1)]]) for x, y in coords]
    ).collect()
    rings = [
        ring for district in districts for ring in plane.get_rings(plain(district.geom))
    ]
    assert all(map(plane.is_sound, rings)) and all(
        plane.area(plain(row.geom)) == row.parcels for row in districts
    )
    vertical_edges = [
        (a[0], *sorted((a[1], b[1])))
        for ring in rings
        for a, b in zip(ring, ring[1:])
        if a[0] == b[0]
    ]
    covered = {
        (x, y)
        for x, y in grid
        if sum(
            edge_x <= x and ymin <= y < ymax for edge_x, ymin, ymax in vertical_edges
        )
        % 2
    }
    assert covered == set(coords)


def test_tiles_include_every_parcel_with_access_counts(
    spark, data_dir, truth, tmp_path, warehouse
):
    (tmp_path / "latest.txt").write_text("an earlier edition")
    index = maps.publish_tiles(
        store_layer_and_counts(Study(spark, data_dir), warehouse), str(tmp_path)
    ).collect()
    version_dir = tmp_path / (tmp_path / "latest.txt").read_text().strip()
    manifests = map(json_lines, version_dir.glob("*/*/pages.jsonl"))
    listed_pages = [
        page for manifest in manifests for tile in manifest for page in tile["pages"]
    ]
    tiles = {page: json_lines(version_dir / page) for page in listed_pages}
    assert {page: len(features) for page, features in tiles.items()} == {
        row.file_name: row.features for row in index
    }
    located_parcels = [parcel for parcel in truth.layer if parcel.x is not None]
    for zoom in maps.OVERVIEW_ZOOMS:
        bins = [
            feature
            for row in index
            if row.zoom == zoom
            for feature in tiles[row.file_name]
        ]
        assert sum(feature["properties"]["parcels"] for feature in bins) == len(
            located_parcels
        )

    reach = {mode: truth.reach(mode) for mode in MODES}
    feature_lookup = {
        (name, f["properties"].get("shape_id")): f
        for name, features in tiles.items()
        for f in features
    }
    unmapped_ids = {
        row.shape_id for row in warehouse.read("unmapped_parcels").collect()
    }
    assert unmapped_ids == {
        p.shape_id
        for p in located_parcels
        if p.box[2] - p.box[0] >= 180 or max(map(abs, p.box)) > 180
    }
    for parcel in (
        parcel for parcel in located_parcels if parcel.shape_id not in unmapped_ids
    ):
        feature = feature_lookup[
            "14/{}/{}-0.geojsonl".format(
                *lonlat_to_tile(*plane.get_vertices(parcel.geom)[0])
            ),
            parcel.shape_id,
        ]
        assert feature["geometry"]["coordinates"] == json.loads(json.dumps(parcel.geom))
        assert all(
            feature["properties"][mode] == len(reach[mode][parcel.shape_id])
            for mode in MODES
        )


@pytest.mark.parametrize(
    "rings",
    [
        [plane.box(-90.001, 22, -89.601, 22.0001)],
        [[(-90.001, 22), (-89.3, 22.5), (-89.5, 22.52)]],
        [plane.box(-90.001, 22, -89.7, 22.3), plane.box(-89.93, 22.07, -89.77, 22.23)],
    ],
)
def test_polygon_is_assigned_to_exactly_the_tiles_it_intersects(spark, rings):
    def tile_to_lonlat(column, row):
        return column / 2**14 * 360 - 180, math.degrees(
            math.atan(math.sinh(math.pi * (1 - row / 2**13)))
        )

    xmin, ymin, xmax, ymax = plane.bounds([rings])
    candidates = product(
        *(
            range(low - 1, high + 2)
            for low, high in zip(lonlat_to_tile(xmin, ymax), lonlat_to_tile(xmax, ymin))
        )
    )
    tile_geoms = {
        (x, y): [[plane.box(*tile_to_lonlat(x, y + 1), *tile_to_lonlat(x + 1, y))]]
        for x, y in candidates
    }
    expected = [
        tile
        for tile, tile_geom in tile_geoms.items()
        if plane.integrate([[rings], tile_geom], all)[0] > 0
    ]
    assert_rows_equal(
        build_tile_features(create_map_parcels_df(spark, [rings]), [14], [8])
        .filter("zoom = 14")
        .select("tile_x", "tile_y"),
        expected,
    )


def test_corrupt_geometries_are_rejected_with_a_reason(spark):
    parcels_df = create_map_parcels_df(
        spark, [[plane.box(-170, -80, 170, 80)]], [[plane.box(0, 0, 1, 1e9)]]
    )
    assert (
        with_outline_error(parcels_df).select("fault").dropna().distinct().count() == 2
    )
    assert_rows_equal(
        build_tile_features(parcels_df, [14], [8]).select("zoom", "parcels"), [(8, 2)]
    )


def test_manifest_lists_every_page_of_paginated_tile(spark):
    features_df = spark.range(1000).selectExpr(
        "14 AS zoom", "1 AS tile_x", "2 AS tile_y", "id AS position"
    )
    pages_df = (
        with_tile_file(features_df, 400)
        .groupBy("zoom", "tile_x", "tile_y", "file_name")
        .count()
    )
    [(name, _, line)] = build_page_manifests(
        pages_df.withColumnRenamed("count", "features")
    ).collect()
    assert name == "14/1/pages.jsonl" and pages_df.filter("count >= 400").isEmpty()
    assert json.loads(line) == {
        "y": 2,
        "features": 1000,
        "pages": [f"14/1/2-{page}.geojsonl" for page in range(3)],
    }
