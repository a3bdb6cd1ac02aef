"""Data that only appears small because of file compression must not be collected on the driver for a broadcast."""

import re
from unittest import mock

import pytest

from parcelreach.operators.access import catchments, build_reach_index
from parcelreach.operators.census import attach_measures
from parcelreach.operators.competition import (
    build_coverage_classes,
    select_greedy_cover,
)
from parcelreach.operators.coverage import compute_covered_share
from parcelreach.operators.isochrones import join_campus_polygons
from parcelreach.operators.parcels import assign_tracts, build_tract_index
from parcelreach.operators.spatial_join import BROADCAST_BYTES
from parcelreach.schemas import GEOM
from tests.support import plane
from tests.support.frames import assert_rows_equal, create_df


@pytest.fixture
def stored(spark, configure, tmp_path):
    """Return a function that round-trips geometries through a Parquet file well below the broadcast threshold."""
    configure("spark.sql.autoBroadcastJoinThreshold", "40k")
    configure(BROADCAST_BYTES[0], 40_000)

    def round_trip(id_col, rings):
        df = create_df(
            spark,
            f"{id_col} string, geom {GEOM}",
            [(str(i), [[ring]]) for i, ring in enumerate(rings)],
        )
        df.coalesce(1).write.parquet(path := str(tmp_path / id_col))
        return spark.read.parquet(path)

    return round_trip


def get_broadcast_joins(df):
    """Return the join keys and build side of each broadcast hash join in an already collected DataFrame."""
    plan = (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    return re.findall(
        r"BroadcastHashJoin \[(.*?)\].*Build(\w+)", re.sub(r"#\d+L?", "", plan)
    )


def test_detailed_geometries_are_joined_without_broadcast(stored):
    ring = [(i / 1024, 0) for i in range(1024)] + [(1, 0), (1, 1), (0, 1)]
    zones = stored("zone", [ring] * 3)
    covers = stored("cover", [[*ring, (0, y / 4)] for y in (1, 2, 3)])
    shares = compute_covered_share(zones, "zone", covers)
    assert_rows_equal(shares, [(zone, 1.0) for zone in "012"], absolute=0.01)
    assert "level, cell_x, cell_y, slice" not in dict(get_broadcast_joins(shares))


def test_large_tract_index_from_small_file_is_not_broadcast(spark, stored):
    tract_index = build_tract_index(
        stored("geoid", [plane.box(x, 0, x + 0.4, 0.4) for x in range(5)])
    )
    assigned = assign_tracts(
        spark.range(30_000).selectExpr("id", "id % 5 + 0.2D AS x", "0.2D AS y"),
        tract_index,
    )
    assert_rows_equal(
        counts := assigned.groupBy("tract").count(),
        [(tract, 6000) for tract in "01234"],
    )
    assert ("cell", "Left") not in get_broadcast_joins(counts)


def test_large_reach_index_from_few_catchments_is_not_broadcast(spark, stored):
    index = build_reach_index(
        stored("opeid8", [plane.box(x / 64, 0, 0.4, 0.4) for x in range(5)]), "opeid8"
    )
    reached = catchments(
        spark.range(30_000).selectExpr("id", "0.2D AS x", "0.4D AS y"),
        index,
        ["opeid8"],
        border=True,
    )
    assert_rows_equal(
        counts := reached.groupBy("opeid8").count(),
        [(opeid8, 30_000) for opeid8 in "01234"],
    )
    assert ("cell", "Left") not in get_broadcast_joins(counts)


def test_wide_survey_from_small_file_is_not_broadcast(spark, stored, tmp_path):
    exprs = (f"'{i}' AS measure_{i}" for i in range(30))
    spark.range(0, 1000, 1, 1).selectExpr("'US' || id AS geo_id", *exprs).write.parquet(
        path := str(tmp_path / "rows")
    )
    tracts = stored("geoid", [plane.box(0, 0, 1, 1)] * 3).selectExpr(
        "*", "'07' AS statefp", "'001' AS countyfp"
    )
    census = attach_measures(tracts, spark.read.parquet(path)).select(
        "tract", "measure_29"
    )
    assert_rows_equal(census, [(tract, 29.0) for tract in "012"])
    assert not get_broadcast_joins(census)


def test_campuses_and_polygons_from_small_files_are_not_broadcast(
    spark, stored, tmp_path
):
    campuses = spark.range(0, 3000, 1, 1).selectExpr(
        "1L AS unitid_ipeds", "string(id % 3) AS opeid8", "'main' AS kind"
    )
    campuses.write.parquet(path := str(tmp_path / "campuses"))
    ring = [(i / 1024, 0) for i in range(1024)] + [(1, 1), (0, 0)]
    polygons = stored("opeid8", [ring] * 3).selectExpr(
        "*", "bigint(size(geom)) AS unitid_ipeds"
    )
    joined = join_campus_polygons(spark.read.parquet(path), polygons)
    counts = (
        joined.selectExpr("kind", "size(geom[0][0]) AS vertices")
        .groupBy("kind", "vertices")
        .count()
    )
    assert_rows_equal(counts, [("main", len(ring), 3000)])
    assert not get_broadcast_joins(counts)


def test_greedy_cover_does_not_broadcast_large_covered_set(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "100k")
    pairs = spark.range(1, 4096).selectExpr(
        "id AS shape_id", "explode(sequence(0, 11)) AS candidate", "1D AS people"
    )
    classes = build_coverage_classes(pairs.filter("bit_get(shape_id, candidate) = 1"))
    with mock.patch.object(
        type(classes), "collect", autospec=True, side_effect=type(classes).collect
    ) as collect_spy:
        selected = select_greedy_cover(classes, 4)
    assert_rows_equal(
        selected, [(i + 1, i, 2048 / 2**i, 4096 - 2048 / 2**i) for i in range(4)]
    )
    assert not get_broadcast_joins(collect_spy.call_args.args[0])
