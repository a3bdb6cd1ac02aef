"""Tests for zip archives, shapefiles, projections and their ingestion jobs."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from parcelreach.operators.projection import reproject, with_crs
from parcelreach.plans import deliveries
from parcelreach.plans.study import Study
from parcelreach.schemas import GEOM
from parcelreach.sources.archives import (
    CHUNK_BYTES,
    read_archived_roll_lines,
    select_roll_members,
    expand_archives,
)
from parcelreach.sources.files import TaskStorage
from parcelreach.sources.raw_files import read_archive_folder
from parcelreach.sources.shapefiles import (
    decode_records,
    plan_layer_runs,
    with_attributes,
)
from parcelreach.sources.tables import read_table
from tests.support import gis_files
from tests.support.brute_force import ReferenceResults, changed, columns, group_rows
from tests.support.frames import assert_rows_equal, create_df
from tests.support.plane import box


@pytest.fixture
def archives(spark, data_dir, truth, tmp_path):
    (tmp_path / "zips").mkdir()
    for archive in truth.archives:
        (tmp_path / "zips" / archive.archive_name).write_bytes(archive.zip_bytes)
    manifest = read_table(spark, data_dir, "source_archives").drop("zip_bytes")
    return read_archive_folder(spark, str(tmp_path / "zips"), manifest)


@pytest.fixture
def merged(truth):
    incoming = [r for r in truth.delivered if int(getattr(r, "tax_id", None) or 0)]
    upserts = group_rows(incoming, lambda r: (r.src, r.tax_id))
    existing_keys = set(columns(truth.shapes, "src tax_id"))
    unchanged = [
        shape for shape in truth.shapes if (shape.src, shape.tax_id) not in upserts
    ]
    rows = [
        (s.src, s.tax_id, "kept", s.shape_id, None, None, s.geom) for s in unchanged
    ]
    for key, records in upserts.items():
        _, latest = max(columns(records, "fetched_at archive_name"))
        action = "replaced" if key in existing_keys else "inserted"
        rows += [
            (*key, action, None, latest, r.record_no, r.geom)
            for r in records
            if r.archive_name == latest
        ]
    return rows


@pytest.fixture
def boundaries(truth):
    records = [
        r
        for r in truth.delivered
        if r.layer_kind in ("tract", "county") and r.cells.get("GEOID")
    ]
    records.sort(key=lambda r: (r.layer, r.record_no))
    latest_records = (
        max(group, key=lambda r: (r.fetched_at, r.archive_name))
        for group in group_rows(
            records, lambda r: (r.layer_kind, r.cells["GEOID"])
        ).values()
    )
    fields = "geoid", "statefp", "countyfp", "name"
    return [
        changed(r, **{field: r.cells.get(field.upper()) for field in fields})
        for r in latest_records
    ]


def test_archive_members(run, truth):
    expected = [
        (archive.archive_name, name, len(content), hashlib.md5(content).hexdigest())
        for archive in truth.archives
        for name, content in archive.members.items()
    ]
    assert_rows_equal(run(deliveries.archive_members), expected)


def test_duplicate_member_names_resolve_to_deepest_then_last_entry(spark):
    inner_zip = gis_files.zipped([("x/a.txt", b"deep")])
    zip_bytes = gis_files.zipped(
        [
            ("in.zip", inner_zip),
            ("a.txt", b"shallow"),
            ("b.txt", b"first"),
            ("b.txt", b"last"),
        ]
    )
    members = expand_archives(create_df(spark, "zip_bytes binary", [(zip_bytes,)]))
    extracted = [
        (row.member, TaskStorage().read(row.part.asDict())) for row in members.collect()
    ]
    assert_rows_equal(extracted, [("a.txt", b"deep"), ("b.txt", b"last")])


def test_shapefile_records(run, truth):
    expected = columns(
        truth.layer_records, "archive_name layer record_no names values geom"
    )
    assert_rows_equal(run(deliveries.shapefile_records), expected, relative=0)


def test_layer_decodes_correctly_across_splits(spark):
    shell = box(0, 0, 9, 9)[::-1]
    hole = box(1, 1, 8, 8)
    island = box(2, 2, 7, 7)[::-1]
    island_hole = box(3, 3, 4, 4)
    orphan = box(20, 20, 21, 21)
    records = [
        ((f" {i}",), [island_hole, shell, orphan, island, hole]) for i in range(1, 12)
    ]
    archive = [
        (
            "a.zip",
            gis_files.zipped(gis_files.layer("lots", ["N"], records, deleted=[4])),
        )
    ]
    members = expand_archives(
        create_df(spark, "archive_name string, zip_bytes binary", archive)
    )
    decoded = with_attributes(
        decode_records(plan_layer_runs(members, records_per_run=3))
    )
    decoded = decoded.select("record_no", "field_values", "geom")
    assert_rows_equal(
        decoded,
        [
            (i, [str(i)], [[shell, hole], [orphan], [island, island_hole]])
            for i in range(1, 12)
            if i != 4
        ],
    )


def test_row_and_task_sizes_are_bounded_for_large_layer(spark, tmp_path):
    files = gis_files.layer(
        "lots",
        ["N"],
        [((str(i),), [box(i, 0, i + 1, 1)[::-1]]) for i in range(1, 100_001)],
    )
    (tmp_path / "a.zip").write_bytes(gis_files.zipped(files))
    manifest = create_df(
        spark,
        "source_archives",
        [{"archive_name": name} for name in ("a.zip", "absent.zip")],
    )
    delivered = deliveries.Deliveries(
        read_archive_folder(spark, str(tmp_path), manifest.drop("zip_bytes"))
    )
    assert len(files["lots.shp"]) > 10 * CHUNK_BYTES
    assert (
        max(
            len(repr(row))
            for df in (delivered.members, delivered.layers)
            for row in df.collect()
        )
        < 3000
    )
    valid_df = with_attributes(delivered.records()).filter(
        "record_no = field_values[0] AND record_no = geom[0][0][0].x"
    )
    partition_sizes = [
        size for _, size in valid_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) <= 30_000
    assert_rows_equal(delivered.rejections().select("archive_name"), [("absent.zip",)])


def test_one_corrupt_split_rejects_entire_layer(spark):
    files = gis_files.layer(
        "lots", ["N"], [((str(i),), [box(0, 0, 1, 1)]) for i in range(9)]
    )
    # Deliberately truncate the file partway through the last record.
    archive = [
        ("a.zip", gis_files.zipped(files | {"lots.shp": files["lots.shp"][:-8]}))
    ]
    members = expand_archives(
        create_df(spark, "archive_name string, zip_bytes binary", archive)
    )
    assert decode_records(plan_layer_runs(members, records_per_run=2)).isEmpty()


def test_load_downloads_ingests_only_configured_files(spark, warehouse):
    def build_layer(stem, account):
        return gis_files.layer(stem, ["ACCT"], [((account,), [box(0, 0, 1, 1)[::-1]])])

    shape_zip = gis_files.zipped(
        build_layer("gis/LOTS", "7")
        | build_layer("old_lots", "8")
        | {"roll_csv.txt": "id,code\n7,B9"}
    )
    zips = [(f"{src}.zip", "parcel", src, None, shape_zip) for src in "abcd"] + [
        ("cut.zip", "roll", None, None, b"PK")
    ]
    for name, roll in (("ra.zip", "id,code\n7,A1\n8,A1"), ("rb.zip", "code,id\nB2,7")):
        inner_zip = gis_files.zipped(
            {"2024/export.txt": roll, "2023/export.txt": "id,code\n7,A9"}
        )
        zips.append(
            (name, "roll", None, None, gis_files.zipped({"inner.zip": inner_zip}))
        )
    defaults = {
        "active": True,
        "has_roll": True,
        "id_pad": 13,
        "roll_id_column": "id",
        "roll_code_column": "code",
    }
    sources = create_df(
        spark,
        "county_sources",
        [defaults | {"src": src, "id_field": "acct"} for src in "abcd"],
    )
    configs = zip(
        "abcd",
        ("lots.shp", "lots.shp", "lots.shp", "other.shp"),
        ("ra.zip", "rb.zip", "cut.zip", None),
    )
    configs = [(*row, "2024/export.txt", "csv") for row in configs] + [
        ("a", "lots.shp", "ra.zip", "lost.txt", "csv")
    ]
    schema = "src string, layer_name string, roll_archive string, roll_member string, layout string"
    settings = create_df(spark, schema, configs)
    for _ in range(2):
        loaded = deliveries.load_downloads(
            create_df(spark, "source_archives", zips), sources, settings, warehouse
        )
        assert_rows_equal(
            loaded.selectExpr("src", "int(tax_id)", "use_code"),
            [("a", 7, "A1"), ("b", 7, "B2")],
        )
    reasons = {
        row.archive_name: row.reason.partition(":")[0]
        for row in warehouse.read("rejected_downloads").collect()
    }
    missing_file_reasons = {
        "d.zip": "the named layer is absent",
        "ra.zip": "the named roll file is absent",
    }
    assert reasons == missing_file_reasons | {"cut.zip": "unreadable zip"}

    # Neither a missing tax roll nor a new, deliberately truncated shapefile zip may delete existing rows.
    bad_zips = [zips[0], ("b2.zip", "parcel", "b", None, shape_zip[:99]), zips[-1]]
    reloaded = deliveries.load_downloads(
        create_df(spark, "source_archives", bad_zips), sources, settings, warehouse
    )
    assert_rows_equal(reloaded, loaded)


def test_corrupt_deliveries_never_fail_the_job(spark):
    rng = random.Random(0)
    records = [((str(i),), [box(0, 0, 9, 9)[::-1], box(1, 1, 2, 2)]) for i in range(3)]
    files = {
        name: content
        for name, content in gis_files.layer("a", ["N"], records).items()
        if name != "a.prj"
    }
    files["a.prj"] = gis_files.lambert(33.0, 45.0, 23.0, -96.0).encode()

    def corrupt_bytes(content):
        # Deliberately corrupt the content: sometimes truncate it, then overwrite a few bytes.
        corrupted = bytearray(
            content[: rng.choice((None, None, rng.randrange(1, len(content))))]
        )
        for _ in range(3):
            corrupted[rng.randrange(len(corrupted))] = rng.choice(
                (0, 255, rng.randrange(256))
            )
        return bytes(corrupted)

    zips = [
        gis_files.zipped(files | {name: corrupt_bytes(files[name])})
        for name in list(files) * 250
    ]
    zips += [corrupt_bytes(gis_files.zipped(files)) for _ in range(500)]
    rows = [
        ("whole", gis_files.zipped(files)),
        *((str(i), content) for i, content in enumerate(zips)),
    ]
    delivered = deliveries.Deliveries(
        create_df(spark, "archive_name string, zip_bytes binary", rows)
    )
    accepted = {
        row.archive_name for row in with_attributes(delivered.records()).collect()
    }
    assert "whole" in accepted and len(
        accepted
    ) + delivered.rejections().count() == len(rows)


def test_roll_lines_are_preserved_across_chunk_boundaries(spark):
    lines = ["", "Åse\rsaid", "", "", *(f"line {i}" * i for i in range(9)), "last\r"]
    zip_bytes = gis_files.zipped(
        {"inner.zip": gis_files.zipped({"roll_csv.txt": "\r\n".join(lines)})}
    )
    archive = create_df(
        spark,
        "src string, archive_name string, zip_bytes binary",
        [("a", "a.zip", zip_bytes)],
    )
    rolls = select_roll_members(expand_archives(archive, chunk_bytes=7))
    assert_rows_equal(
        read_archived_roll_lines(rolls).select("line_no", "line_text"),
        enumerate(lines, 1),
    )


def test_reprojection(run, truth):
    expected = columns(truth.delivered, "archive_name layer record_no crs_kind geom")
    assert_rows_equal(run(deliveries.shape_reproject), expected, relative=1e-12)


def test_projections_are_inverted_or_rejected(spark):
    snyder_prj = gis_files.lambert(33.0, 45.0, 23.0, -96.0)
    southern = gis_files.lambert(-18.0, -36.0, 0.0, -80.0)
    tangent = gis_files.lambert(30.0, 30.0, 30.0, -70.0)
    in_grads = gis_files.GEOGRAPHIC_WKT.replace("0.01745", "0.0157")
    invalid_prjs = [
        None,
        "",
        snyder_prj[:-9],
        snyder_prj.replace("Parallel_2", "Other"),
        in_grads,
    ]
    # The first pair of coordinates is the worked example in Snyder's manual.
    points = {snyder_prj: (1894410.9, 1564649.5)} | {
        prj: gis_files.project(prj, -75, 35) for prj in (southern, tangent)
    }
    rows = [(prj.replace(",", ",\n "), [[[points[prj]]]]) for prj in points] + [
        (prj, None) for prj in invalid_prjs
    ]
    valid_df = with_crs(create_df(spark, f"prj string, geom {GEOM}", rows)).filter(
        "crs IS NOT NULL"
    )
    assert_rows_equal(
        reproject(valid_df), [([[[(-75.0, 35.0)]]], "lambert")] * 3, absolute=1e-6
    )


def test_every_archive_yields_records_or_rejection_reason(run, truth):
    rejected = run(deliveries.archive_rejections).collect()
    accepted = {record.archive_name for record in truth.delivered}
    assert {row.archive_name for row in rejected} == {
        archive.archive_name for archive in truth.archives
    } - accepted
    assert all(row.reason for row in rejected)


def test_load_boundaries(archives, boundaries, warehouse):
    expected = columns(
        boundaries, "layer_kind geoid statefp countyfp name archive_name geom"
    )
    assert_rows_equal(
        deliveries.load_boundaries(archives, warehouse), expected, relative=1e-12
    )


def test_builds_parcel_layer_from_deliveries_only(run, data_dir, truth, boundaries):
    records = sorted(
        (r for r in truth.delivered if hasattr(r, "tax_id")),
        key=lambda r: (r.archive_name, r.record_no),
    )
    records.sort(key=lambda record: record.fetched_at, reverse=True)
    reference = ReferenceResults(
        data_dir,
        parcel_shapes=[
            changed(record, shape_id=i, raw_id=record.tax_id)
            for i, record in enumerate(records)
        ],
        tract_shapes=[
            boundary for boundary in boundaries if boundary.layer_kind == "tract"
        ],
    )
    reference.records = [
        record
        for archive in truth.archives
        for record in truth.archived_records(archive)
    ]
    expected = columns(
        reference.layer, "src tax_id use_code units area x y tract tract_pct"
    )
    assert_rows_equal(run(deliveries.delivered_parcel_layer), expected, relative=1e-7)


def test_ingest_archives_is_idempotent(spark, data_dir, archives, truth, warehouse):
    expected = []
    for shapes in group_rows(
        [r for r in truth.delivered if hasattr(r, "tax_id")], lambda r: r.archive_name
    ).values():
        records = truth.archived_records(shapes[0])
        residential_parcels = truth.match(
            shapes, [r for r in records if truth.is_residential(r.src, r.use_code)]
        )
        expected += columns(
            residential_parcels, "archive_name src record_no tax_id use_code units geom"
        )
    sources = Study(spark, data_dir).sources
    for _ in range(2):
        assert_rows_equal(
            deliveries.ingest_archives(archives, sources, warehouse),
            expected,
            relative=1e-12,
        )


def test_delivery_merge(run, merged):
    assert_rows_equal(run(deliveries.shape_delivery_merge), merged, relative=1e-12)


def test_merge_deliveries_is_order_independent_and_idempotent(
    spark, data_dir, merged, warehouse
):
    study = Study(spark, data_dir)
    deliveries.store_shapes(study.table("parcel_shapes"), study.sources, warehouse)
    delivered = deliveries.read_delivered_shapes(
        study.table("source_archives"), study.sources
    )
    for predicate in ("hash(archive_name) > 0", "hash(archive_name) <= 0", "true"):
        version = warehouse.next_version("shapes")
        shapes = deliveries.merge_deliveries(delivered.filter(predicate), warehouse)
    assert warehouse.next_version("shapes") == version
    assert_rows_equal(shapes.drop("fetched_at", "use_code"), merged, relative=1e-12)
