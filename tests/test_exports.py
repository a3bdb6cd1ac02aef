"""Tests for the parcel layer export and the campus directory."""

import csv
import json
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from parcelreach.kernels.wkb import to_wkb
from parcelreach.plans import exports
from parcelreach.plans.campuses import load_campuses
from parcelreach.plans.maps import read_map_parcels
from parcelreach.schemas import GEOM
from parcelreach.sources.buckets import Buckets
from parcelreach.sources.geoparquet import write_geoparquet
from tests.support import plane
from tests.support.brute_force import MODES, columns, group_rows, number
from tests.support.frames import assert_rows_equal, create_df

UNIT_SQUARE = [[plane.box(0, 0, 1, 1)]]


def wkb(geom):
    if plane.is_missing(geom):
        return None
    encoded = struct.pack("<BII", 1, 6, len(geom))
    for rings in geom:
        encoded += struct.pack("<BII", 1, 3, len(rings))
        for ring in rings:
            closed = ring if ring[:1] == ring[-1:] else [*ring, ring[0]]
            encoded += struct.pack("<I", len(closed)) + b"".join(
                struct.pack("<dd", *vertex) for vertex in closed
            )
    return encoded


def write_parcel_layer(warehouse, counties, scenario_template):
    """Write one square parcel per county entry, each with two reachable campuses in one scenario per travel mode."""
    schema = "shape_id long, src string, tax_id string, use_code string, units long, tract string, tract_pct double"
    schema += f", ctr_x double, ctr_y double, archive_name string, geom {GEOM}"
    rows = [
        {"shape_id": i, "src": src, "ctr_x": 0.5, "geom": UNIT_SQUARE}
        for i, src in enumerate(counties, 1)
    ]
    layout = {"partition_by": "src", "buckets": Buckets("shape_id", 4)}
    parcels = warehouse.replace(
        "parcels", create_df(warehouse.spark, schema, rows), **layout
    )
    scenario_col = F.explode(
        F.lit([scenario_template.format(mode) for mode in MODES])
    ).alias("scenario")
    counts = parcels.select(
        "shape_id", "src", scenario_col, F.expr("2L AS institution_count")
    )
    warehouse.replace("access_counts", counts, **layout)
    warehouse.replace(
        "scenarios",
        counts.selectExpr("scenario", f"{warehouse.next_version('parcels')} AS layer"),
    )


def test_to_wkb_handles_degenerate_geometries():
    geoms = [
        None,
        [[[(0, 0), (1, 0), (0, 1)], [], [(5, 5)]], [], UNIT_SQUARE[0]],
        [],
        UNIT_SQUARE,
        [[[(0, None)]]],
    ]
    vertex_type = pa.struct([("x", pa.float64()), ("y", pa.float64())])
    assert to_wkb(
        pa.array(geoms, pa.list_(pa.list_(pa.list_(vertex_type))))
    ).to_pylist() == list(map(wkb, geoms))


def test_parcel_layer_export(run, truth):
    reach = {mode: truth.reach(mode) for mode in MODES}
    scenarios = sorted(truth.scenarios(), key=lambda s: s.scenario)

    def count_reachable_campuses(shape_id, scenario):
        return sum(
            campus.campus_id in scenario.campuses
            for campus in reach[scenario.mode][shape_id]
        )

    expected = [
        (
            *row,
            encoded and encoded.hex(),
            [count_reachable_campuses(row[0], scenario) for scenario in scenarios],
        )
        for *row, geom in columns(
            truth.layer, "shape_id src tax_id use_code units tract tract_pct geom"
        )
        for encoded in [wkb(geom)]
    ]
    assert_rows_equal(run(exports.parcel_layer_export), expected)


def test_reexport_removes_stale_counties_and_scenarios(spark, warehouse, tmp_path):
    for counties, scenario_template in (
        (["old", "a/b", "a/b"], "gone_all_{}_30"),
        (["a/b"], "x.`y`_all_{}_30"),
    ):
        write_parcel_layer(warehouse, counties, scenario_template)
        exported = exports.export_parcel_layer(warehouse, str(tmp_path / "export"))
    assert_rows_equal(exported, [(1, "a/b", *[None] * 5, wkb(UNIT_SQUARE), 2, 2, 2)])
    assert pq.read_table(tmp_path / "export").num_rows == 1
    schema, *other_schemas = map(
        pq.read_schema, (tmp_path / "export").rglob("*.parquet")
    )
    assert other_schemas and all(other.names == schema.names for other in other_schemas)
    assert schema.names[-4::3] == [
        "geometry",
        "accessibility_x.`y`_all_walk_30_inst_count",
    ]
    metadata = json.loads(schema.metadata[b"geo"])
    assert metadata["columns"][metadata["primary_column"]] == {
        "encoding": "WKB",
        "geometry_types": ["MultiPolygon"],
    }

    warehouse.replace("parcels", warehouse.read("parcels"))
    with pytest.raises(ValueError, match="run the analysis again"):
        exports.export_parcel_layer(warehouse, str(tmp_path / "export"))


def test_bucketed_join_of_geometries_and_counts_avoids_shuffle(
    warehouse, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    write_parcel_layer(warehouse, ["elm", "oak"] * 20, "all_all_{}_30")
    for joined in (
        exports.build_parcel_export(warehouse, ["all_all_walk_30"]).drop("file"),
        read_map_parcels(warehouse),
    ):
        joined.explain()
        plan = capsys.readouterr().out
        assert (
            "Join" in plan
            and "Exchange" not in plan
            and plan.count("Bucketed: true") == 2
        )
        assert [set(row[-1]) for row in joined.collect()] == [{2}] * 40


def test_large_county_is_exported_to_multiple_files(spark, tmp_path):
    parcels = create_df(
        spark,
        f"shape_id long, src string, geom {GEOM}",
        [(i, "big", UNIT_SQUARE) for i in range(1000)],
    )
    repartitioned = parcels.selectExpr(
        "*", "array(shape_id) AS numbers", "shape_id % 4 AS file"
    ).repartition("file")
    write_geoparquet(repartitioned, ["n"], str(tmp_path))
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("county-big/*.parquet")
    ]
    assert sum(row_counts) == 1000 and max(row_counts) < 320


def test_campus_directory(run, truth):
    delivered = sorted(
        (r for r in truth.delivered if r.layer_kind == "county"),
        key=lambda r: (r.layer, r.record_no),
    )
    counties = {
        geoid: max(records, key=lambda r: (r.fetched_at, r.archive_name))
        for geoid, records in group_rows(
            delivered, lambda r: r.cells.get("GEOID")
        ).items()
        if geoid
    }

    def find_containing_area(areas, c):
        matches = (
            geoid
            for geoid, area in areas.items()
            if c.x is not None and plane.covers_points(area.geom, c.x, c.y)
        )
        return min(matches, default=None)

    expected = []
    for c in truth.campuses:
        county = find_containing_area(counties, c)
        text_fields = (
            value or None
            for value in (c.campus_name, c.street, c.zip, (c.zip or "")[:5], c.sector)
        )
        expected.append(
            (
                c.campus_id,
                c.unitid_ipeds,
                c.opeid8,
                *text_fields,
                c.sector_code,
                c.campus_type or None,
            )
            + (
                *map(number, (c.latitude, c.longitude, c.accuracyscore)),
                find_containing_area(truth.census, c),
                county,
            )
            + (
                county and counties[county].cells.get("NAME"),
                county and county in truth.region,
            )
        )
    assert_rows_equal(run(exports.campus_directory), expected)


def test_extra_columns_pass_through_to_directory(spark, warehouse, tmp_path):
    campus = {
        "campus_id": 1,
        "campus_name": ' "Elm",\nCollege ',
        "latitude": "0.5",
        "longitude": "0.5",
    }
    raw_campuses = create_df(spark, "campus_rows", [campus]).selectExpr(
        "*", "'007' AS `phone.no`", "'Elmshire' AS County"
    )
    load_campuses(raw_campuses, warehouse)
    area = create_df(spark, f"geoid string, geom {GEOM}", [("07001", UNIT_SQUARE)])
    warehouse.replace("census", area.withColumnRenamed("geoid", "tract"))
    warehouse.replace(
        "boundaries",
        area.selectExpr("*", "'county' AS layer_kind", "'Elm' AS boundary_name"),
    )
    warehouse.replace("county_sources", create_df(spark, "county_sources", []))
    for campuses_per_file in (1, 1000):
        exports.publish_directory(
            warehouse, str(tmp_path / "directory"), campuses_per_file
        )
    files = (tmp_path / "directory").rglob("*.csv")
    [row] = (
        row
        for file in files
        for row in csv.DictReader(file.read_text().splitlines(keepends=True))
    )
    assert (row["campus_name"], row["phone.no"], row["listed_County"]) == (
        campus["campus_name"],
        "007",
        "Elmshire",
    )
    assert (row["county"], row["county_name"], row["in_region"]) == (
        "07001",
        "Elm",
        "false",
    )
