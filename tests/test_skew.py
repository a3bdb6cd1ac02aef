"""Test joins on skewed inputs, where one hot key has most of the rows. No single task should do most of the work."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelreach.operators import gap_fill
from parcelreach.operators.box_join import index_shapes, self_join_intersecting_boxes
from parcelreach.operators.clusters import find_density_clusters, pair_point_batches
from parcelreach.operators.parcels import (
    ACCOUNT_KEY,
    join_all_records,
    expand_account_records,
)
from parcelreach.operators.proximity import iter_leaf_cells
from parcelreach.operators.skew import salted_join
from parcelreach.operators.spatial_join import BROADCAST_BYTES, PolygonIndex
from parcelreach.schemas import GEOM
from tests.support import plane
from tests.support.frames import assert_rows_equal, create_df

SKEWED_ACCOUNT_EXPRS = (
    "'a.zip' AS archive_name",
    "'a' AS src",
    "'0' AS tax_id",
    "'A1' AS use_code",
)


@pytest.fixture(autouse=True)
def as_on_a_cluster(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def assert_partitions_balanced(df, expected_count):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == expected_count
        and max(partition_sizes) < 0.4 * expected_count
    )


def test_self_join_is_balanced_for_near_duplicate_shapes(spark):
    shapes = create_df(
        spark,
        f"id int, geom {GEOM}",
        [(i, [[plane.box(1 + i * 1e-9, 1, 3, 3)]]) for i in range(2000)],
    )
    assert_partitions_balanced(
        self_join_intersecting_boxes(index_shapes(shapes), "id"), 2000 * 1999 // 2
    )


def test_joins_are_balanced_for_skewed_placeholder_account(spark):
    shapes = spark.range(3000).selectExpr(
        "id AS shape_id", *SKEWED_ACCOUNT_EXPRS, "true AS has_roll"
    )
    records = spark.range(200).selectExpr(*SKEWED_ACCOUNT_EXPRS, "id AS units")
    assert_partitions_balanced(
        join_all_records(
            shapes, records, ("archive_name", *ACCOUNT_KEY), shapes_per_slice=100
        ),
        600_000,
    )
    null_area_shapes = shapes.selectExpr(
        "*", "double(NULL) AS area", "1L AS units", "200L AS copies"
    )
    assert_partitions_balanced(
        expand_account_records(null_area_shapes, records, shapes_per_slice=100), 600_000
    )


def test_neighbour_join_is_balanced_when_many_tracts_share_a_vertex(spark, monkeypatch):
    arc_points = [(math.cos(i / 200), math.sin(i / 200)) for i in range(1200)]
    rows = [
        (str(i), None if i else 5.0, [[[(0, 0), *arc_points[2 * i : 2 * i + 2]]]])
        for i in range(600)
    ]
    joins = []
    monkeypatch.setattr(
        gap_fill,
        "salted_join",
        lambda *args: joins.append(salted_join(*args)) or joins[-1],
    )
    imputed = gap_fill.impute_from_neighbours(
        create_df(spark, f"tract string, income double, geom {GEOM}", rows), "income"
    )
    assert_rows_equal(imputed.select("income").distinct(), [(5.0,)])
    assert_partitions_balanced(joins[0], 599 * 602)


def test_clustering_is_balanced_for_nearby_dense_cells(spark):
    # Two parallel streets. Their bounding boxes are within the clustering radius of each other,
    # but only one home in the middle of each street is within that radius of the other street.
    offsets = np.linspace(0.01, 0.69, 6000).tolist()
    streets = [
        [(t, t) for t in offsets] + [(0.37, 0.33)],
        [(0.71 + t, t - 0.71) for t in offsets[:-200]] + [(1.04, -0.34)],
    ]
    rows = [
        (0, side == 0, (-1.0, 2.0, -1.0, 2.0), *point)
        for side, street in enumerate(streets)
        for point in street
    ]
    box = "struct<xmin:double,xmax:double,ymin:double,ymax:double>"
    schema = f"pair int, is_first boolean, facing {box}, x double, y double"
    points = create_df(spark, schema, rows)
    batch_pairs = pair_point_batches(points, 1.0)
    assert batch_pairs.filter(
        "greatest(size(points), size(other.points)) > 320"
    ).isEmpty()
    assert_partitions_balanced(batch_pairs, batch_pairs.count())
    homes = create_df(
        spark,
        "shape_id bigint, x double, y double",
        [(i, *row[-2:]) for i, row in enumerate(rows)],
    )
    for predicate, expected in (("true", 1), ("x != 0.37 AND x != 1.04", 2)):
        assert (
            find_density_clusters(homes.filter(predicate), 1.0, 10)
            .select("cluster_id")
            .distinct()
            .count()
            == expected
        )


def test_only_dense_cell_is_subdivided(spark):
    dense = [(-90 + i * 1e-4, 22 + j * 1e-4) for i, j in product(range(20), repeat=2)]
    sparse = [(70 + i, 10 + j) for i, j in product(range(0, 40, 10), repeat=2)]
    points = create_df(
        spark,
        "point_id bigint, x double, y double",
        [(i, *p) for i, p in enumerate(dense + sparse)],
    )
    sites = points.selectExpr(
        "0L AS cell_x", "0L AS cell_y", "struct(point_id AS site_id, x, y) AS site"
    )
    coarsest, *finer = (
        level.selectExpr("inline(points)")
        for level in iter_leaf_cells(points, sites, 3, 100)
    )
    assert_rows_equal(
        coarsest.select("x", "y"), [(float(x), float(y)) for x, y in sparse]
    )
    assert sum(level.count() for level in finer) == len(dense)


def test_join_parallelism_scales_with_polygon_count(spark, configure):
    configure(BROADCAST_BYTES[0], 0)
    configure("spark.parcelreach.tiles.bytesPerTask", 10_000)
    count = 3 * max(8, spark.sparkContext.defaultParallelism)
    polygons = create_df(
        spark,
        f"name int, geom {GEOM}",
        [(x, [[plane.box(x, 0, x + 0.1, 0.1)]]) for x in range(count)],
    )
    matches = PolygonIndex(polygons).join(
        spark.range(count).selectExpr("id", "id + 0.05D AS x", "0.05D AS y")
    )
    assert_rows_equal(matches.select("id", "name"), [(x, x) for x in range(count)])
    assert matches.rdd.getNumPartitions() >= count
