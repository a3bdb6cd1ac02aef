"""Test spatial joins and graph operators against brute force, covering the small- and large-input code paths."""

import random
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from parcelreach.functions.geo import box_geohash, geohash
from parcelreach.operators.box_join import (
    index_shapes,
    join_intersecting_boxes,
    self_join_intersecting_boxes,
)
from parcelreach.operators.components import connected_components, label_link_components
from parcelreach.operators.parcels import with_area_weights
from parcelreach.operators.spatial_join import (
    BROADCAST_BYTES,
    POINTS_PER_SLICE,
    PolygonIndex,
)
from parcelreach.schemas import GEOM
from tests.support import plane
from tests.support.brute_force import components
from tests.support.frames import assert_rows_equal, create_df


def generate_random_polygons(count):
    """Return (id, geometry) pairs for random polygons, a null geometry and two very large boxes.

    The random rings use a coarse grid so that many test points lie on edges and vertices.
    """
    rng = random.Random(3)

    def generate_ring():
        return [
            (rng.randint(-6, 6) / 1, rng.randint(-6, 6) / 1)
            for _ in range(rng.randint(1, 9))
        ]

    geoms = [
        [
            [generate_ring() for _ in range(rng.randint(1, 2))]
            for _ in range(rng.randint(1, 3))
        ]
        for _ in range(count)
    ]
    return list(
        enumerate(
            [
                *geoms,
                None,
                [[plane.box(-900, -1, 4000, 2)]],
                [[plane.box(-1e12, -1e12, 0, 1e12)]],
            ]
        )
    )


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    ("cells_per_degree", "broadcast"),
    [(0.25, True), (1, True), (4, False), (0.5, False)],
)
def test_point_in_polygon(spark, configure, cells_per_degree, broadcast):
    if not broadcast:
        configure(BROADCAST_BYTES[0], 0)
        configure(POINTS_PER_SLICE[0], 5)
    polygons = generate_random_polygons(40)
    coords = [step / 4 for step in range(-26, 27)]
    points = list(product(coords, coords))
    expected = []
    for name, geom in polygons:
        inside, on_boundary = plane.locate(geom, *zip(*points))
        expected += [
            (*point, name, bool(b))
            for point, i, b in zip(points, inside, on_boundary)
            if i or b
        ]

    index = PolygonIndex(
        create_df(spark, f"name int, geom {GEOM}", polygons), cells_per_degree
    )
    points_df = create_df(
        spark, "x double, y double", [*points, (None, None), (1e15, 0.0)]
    )
    assert_rows_equal(index.join(points_df).drop("shard"), expected)
    counts = index.summarize(points_df, polygons="count(name)").selectExpr(
        "count(*)", "sum(polygons)"
    )
    assert_rows_equal(counts, [(len(points) + 2, len(expected))])


def test_skewed_cell_is_split_across_tasks_and_aggregated_without_extra_shuffle(
    spark, configure
):
    configure(BROADCAST_BYTES[0], 0)
    configure(POINTS_PER_SLICE[0], 500)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    index = PolygonIndex(
        create_df(spark, f"name int, geom {GEOM}", [(1, [[plane.box(0, 0, 0.1, 0.1)]])])
    )
    points = spark.range(30_000).selectExpr("id", "0.05D AS x", "0.05D AS y")
    partition_sizes = [
        size
        for _, size in index.join(points)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 10_000
    plan = get_final_plan(index.summarize(points, polygons="count(name)"))
    assert "Exchange" not in plan.partition("Join")[0]


def test_area_weighting_uses_skew_join_for_skewed_tract(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    parcels = spark.range(60_000).selectExpr(
        "string(if(id % 3 > 0, 0, id % 100)) AS tract", "double(id) AS area"
    )
    assert "skew=true" in get_final_plan(with_area_weights(parcels))


def test_intersecting_boxes_of_mixed_sizes_match_exactly_once(spark):
    rng = random.Random(1)

    def generate_boxes(count):
        corners = ((rng.randint(-50, 50), rng.randint(-50, 50)) for _ in range(count))
        sizes = (0, 0.01, 1, 4, 16, 70)
        boxes = [
            (x, y, x + rng.choice(sizes), y + rng.choice(sizes)) for x, y in corners
        ]
        shapes = create_df(
            spark,
            f"id int, geom {GEOM}",
            [(i, [[plane.box(*box)]]) for i, box in enumerate(boxes)],
        )
        return list(enumerate(boxes)), index_shapes(shapes)

    (left, left_boxes), (right, right_boxes) = generate_boxes(150), generate_boxes(80)
    for actual, candidates in (
        (
            join_intersecting_boxes(left_boxes, ["id"], right_boxes, ["id"]).select(
                "a.id", "b.id"
            ),
            product(left, right),
        ),
        (
            self_join_intersecting_boxes(left_boxes, "id").selectExpr(
                "least(a.id, b.id)", "greatest(a.id, b.id)"
            ),
            combinations(left, 2),
        ),
    ):
        assert_rows_equal(
            actual,
            [(i, j) for (i, a), (j, b) in candidates if plane.boxes_intersect(a, b)],
        )


@pytest.mark.parametrize("links_per_task", [100_000, 300])
def test_connected_components_of_path_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(2000)] + [(-5, i) for i in range(3000, 4000)]
    edges += [tuple(rng.sample(range(5000, 6000), 2)) for _ in range(500)]
    edges_df = create_df(spark, "a bigint, b bigint", edges).repartition(7)
    expected = components({node for edge in edges for node in edge}, edges)
    assert_rows_equal(connected_components(edges_df, links_per_task), expected.items())


@pytest.mark.parametrize("order", ["a", "hash(a, b)"])
def test_edges_are_labelled_with_min_component_node_across_batches(
    spark, configure, order
):
    edges = (
        [(i, i + 1) for i in range(300) if i % 70]
        + [(-5, i) for i in range(400, 500)]
        + [(900, 900), (2, 3)]
    )
    edges_df = create_df(spark, "a bigint, b bigint", edges).orderBy(F.expr(order))
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    labels = components({node for edge in edges for node in edge}, edges)
    assert_rows_equal(
        label_link_components(edges_df, "a", "b", "chain"),
        [(a, b, labels[a]) for a, b in edges],
    )


def test_geohashes_at_cell_edges_and_out_of_range(spark):
    coords = [
        0.0,
        -0.0,
        45.0,
        -90.0,
        90.0,
        180.0,
        -181.0,
        1e300,
        -5e-324,
        45 / 2**20,
        45 / 2**20 * (1 - 2**-53),
        21.37,
    ]
    points = create_df(spark, "x double, y double", product(coords, coords))
    hashes = points.select("x", "y", geohash("x", "y"), box_geohash("x", "y", "x", "y"))
    assert_rows_equal(
        hashes, [(x, y, *[plane.geohash(x, y)] * 2) for x, y in product(coords, coords)]
    )
