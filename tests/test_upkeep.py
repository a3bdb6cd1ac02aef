"""Test how incremental deliveries and county withdrawals update the stored parcel layer and published reports."""

from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from parcelreach.plans import upkeep
from parcelreach.plans.expansion import add_counties
from parcelreach.plans.layer_audit import audit_layer, evaluate_layer_rules
from parcelreach.plans.parcels import build_parcel_layer
from parcelreach.plans.study import Study
from parcelreach.sources.tables import stream_table
from parcelreach.sources.warehouse import Warehouse
from parcelreach.streaming.parcels import track_deliveries
from tests.support import gis_files
from tests.support.brute_force import (
    MODES,
    ReferenceResults,
    changed,
    columns,
    group_rows,
    total,
)
from tests.support.frames import assert_rows_equal, create_df
from tests.support.plane import box
from tests.support.town import format_roll_lines


@pytest.fixture(scope="module")
def updated(data_dir, truth):
    """Recompute the reference results from the shapes that remain after all deliveries and withdrawals."""
    candidates = [
        record
        for record in truth.delivered
        if int(getattr(record, "tax_id", None) or 0)
    ]
    accounts = group_rows(candidates, lambda r: (r.src, r.tax_id))
    latest = {
        account: max(columns(records, "fetched_at archive_name"))[1]
        for account, records in accounts.items()
    }
    latest_records = [
        record
        for record in candidates
        if latest[record.src, record.tax_id] == record.archive_name
    ]
    latest_records.sort(key=lambda record: (record.layer, record.record_no))
    shapes = [
        changed(s, archive_name=None, record_no=None)
        for s in truth.shapes
        if (s.src, s.tax_id) not in latest
    ]
    shapes += [
        changed(record, shape_id=10**12 + i, raw_id=record.tax_id)
        for i, record in enumerate(latest_records)
    ]
    rebuilt = ReferenceResults(
        data_dir,
        parcel_shapes=[
            s for s in shapes if (truth.sources(s.src).fips or "")[-1:] != "9"
        ],
    )
    rolls = {
        archive.archive_name: truth.archived_records(archive)
        for archive in truth.archives
    } | {None: truth.records}
    rebuilt.county_parcels = [
        parcel
        for name, archive_shapes in group_rows(
            rebuilt.shapes, lambda shape: shape.archive_name
        ).items()
        for parcel in rebuilt.match(
            archive_shapes,
            [r for r in rolls[name] if truth.is_residential(r.src, r.use_code)],
        )
    ]
    return rebuilt


@pytest.fixture
def study(spark):
    """Create a study in which county 'a' displaces the duplicate accounts 1 and 2 of county 'm'.

    Account 2 is displaced by an oversize parcel. County 'far' is the only source in its tract.
    """
    shapes = [
        (1, "a", "1", "A1", 0.1),
        (2, "a", "2", "A1", 0.2, 0.01),
        (3, "a", "3", "A1", 0.3),
    ]
    shapes += [
        (4, "m", "1", "A2", 0.1),
        (5, "m", "2", "B1", 0.2, 0.01),
        (6, "far", "6", "A1", 1.5),
    ]
    settings = {"active": True, "id_field": "acct", "use_code_field": "use"}
    return Study(
        spark,
        county_sources=create_df(
            spark,
            "county_sources",
            [settings | {"src": src} for src in ("a", "m", "far")],
        ),
        parcel_shapes=create_df(
            spark,
            "parcel_shapes",
            [(*shape[:4], [[lot(*shape[4:])]]) for shape in shapes],
        ),
        roll_lines=create_df(spark, "roll_lines", []),
        tract_shapes=create_df(
            spark,
            "tract_shapes",
            [(f"t{x}", "", "", [[box(x, 0, x + 1, 1)]]) for x in (0, 1)],
        ),
    )


@pytest.fixture
def delivery(spark):
    """Return a factory for deliveries containing a valid zip for county 'a' and a truncated zip for 'far'.

    The factory takes the fetch day and any number of (account, use code, longitude) records.
    """

    def create_delivery(day, *records):
        files = gis_files.layer(
            "lots",
            ["ACCT", "USE"],
            [(attributes, [lot(x)]) for *attributes, x in records],
        )
        zips = [
            (f"a{day}.zip", "a", gis_files.zipped(files)),
            ("cut.zip", "far", b"PK"),
        ]
        fetched_at = datetime(2024, 3, day, tzinfo=UTC)
        return create_df(
            spark,
            "source_archives",
            [(name, "parcel", src, fetched_at, data) for name, src, data in zips],
        )

    return create_delivery


def lot(x, side_length=0.001):
    return box(x, 0.1, x + side_length, 0.1 + side_length)[::-1]


def get_partition_files(warehouse, table, src):
    return set(warehouse.read(table, [src]).inputFiles())


def test_incremental_update_matches_full_rebuild(run, truth, updated):
    fields = "shape_id archive_name record_no src tax_id use_code units area x y tract tract_pct"
    expected = columns(
        [changed(p, shape_id=None) if p.archive_name else p for p in updated.layer],
        fields,
    )
    assert any(p.archive_name for p in updated.layer) and {
        p.src for p in updated.layer
    } < {p.src for p in truth.layer}
    assert_rows_equal(run(upkeep.parcel_layer_upkeep), expected, relative=1e-7)


def test_preview_counts_parcels_before_and_after_update(run, truth, updated):
    before, after = (
        Counter(parcel.src for parcel in reference.layer)
        for reference in (truth, updated)
    )
    delivered = Counter(parcel.src for parcel in updated.layer if parcel.archive_name)
    counties = run(upkeep.layer_change_preview).filter(
        "parcels_before + parcels_after > 0"
    )
    expected = [
        (src, before[src], delivered[src], after[src]) for src in before | after
    ]
    assert_rows_equal(
        counties.select("src", "parcels_before", "arrived", "parcels_after"), expected
    )


def test_updated_layer_passes_audit(run, updated):
    audit_rows = run(upkeep.stored_layer_audit).collect()
    assert [row for row in audit_rows if row.faults] == [] and len(
        {row.rule for row in audit_rows}
    ) == 6
    assert {
        row.src: row.examined for row in audit_rows if row.rule == "weight"
    } == Counter(p.src for p in updated.layer)


def test_deliveries_can_arrive_out_of_order_and_after_withdrawals(
    spark, data_dir, updated, warehouse, tmp_path
):
    build_parcel_layer(study := Study(spark, data_dir), warehouse)
    upkeep.update_layer(
        warehouse,
        study.sources,
        withdrawn=study.sources.filter(upkeep.WITHDRAWN_CONDITION),
    )
    study.table("source_archives").repartition(2, "archive_name").write.parquet(
        landing_dir := str(tmp_path / "landing")
    )
    track_deliveries(
        stream_table(spark, landing_dir, "source_archives", 1), study, warehouse
    ).awaitTermination()
    fields = "archive_name record_no src tax_id use_code units area tract tract_pct"
    assert_rows_equal(
        warehouse.read("parcels").select(fields.split()),
        columns(updated.layer, fields),
        relative=1e-7,
    )


def test_report_refresh_applies_updates_and_is_idempotent(
    spark, data_dir, truth, updated, tmp_path, monkeypatch
):
    monkeypatch.setattr(Warehouse, "scratch", lambda _: Warehouse(spark, str(tmp_path)))
    metrics = upkeep.delivery_report_refresh(spark, data_dir).collect()
    warehouse = Warehouse(spark, str(tmp_path))
    report_dir = tmp_path / "reports"

    def iter_report_cells(reference):
        for (family, scenario), rows in reference.reports().items():
            _, *measures = (
                (report_dir / f"{family}_all_all_walk_30.tsv")
                .read_text()
                .partition("\n")[0]
                .split("\t")
            )
            yield from (
                ((family, scenario, n, name), value)
                for n, *row in rows
                for name, value in zip(measures, row)
            )

    before = dict(iter_report_cells(truth))
    after = dict(iter_report_cells(updated))
    presence = dict.fromkeys(before, "before") | {
        key: "both" if key in before else "after" for key in after
    }
    expected = [
        (*key, status, before.get(key), after.get(key))
        for key, status in presence.items()
    ]
    assert before != after
    assert_rows_equal(metrics, expected, absolute=0.00050001)
    assert_rows_equal(
        *(
            [row for row in rows if row[0] == "population"]
            for rows in (metrics, expected)
        ),
        absolute=1e-8,
    )

    lines = [
        line.split("\t")
        for line in (report_dir / "institution_pop.tsv").read_text().splitlines()[2:]
    ]
    catchments = (
        (mode, *catchment)
        for mode in MODES
        for catchment in updated.catchments(mode, False).items()
    )
    expected_pop = [
        (str(opeid8), mode, total(p.pops[3] for p in homes))
        for mode, opeid8, homes in catchments
    ]
    assert_rows_equal(
        [(*line[:2], float(line[-1]) if line[-1] else None) for line in lines],
        expected_pop,
        relative=1e-7,
    )
    assert (
        warehouse.read("access_counts")
        .join(warehouse.read("parcels"), ["src", "shape_id"], "left_anti")
        .isEmpty()
    )
    assert set(warehouse.changed_partitions("access_counts", 1)) == set(
        warehouse.changed_partitions("parcels", 1)
    )

    study = Study(spark, data_dir)
    tables = ("parcels", "access_counts", "catchment_weights", "scenarios")
    withdrawn = study.sources.filter(upkeep.WITHDRAWN_CONDITION)
    upkeep.refresh_reports(
        warehouse, str(report_dir), study.table("source_archives"), withdrawn
    )
    assert [warehouse.next_version(table) for table in tables] == [2] * 4
    unchanged = [
        (*row[:4], row.value_after) for row in metrics if row.presence != "before"
    ]
    assert_rows_equal(
        upkeep.read_published_metrics(spark, str(report_dir)), unchanged, absolute=1e-12
    )
    assert (
        max(report_dir.iterdir(), key=lambda file: file.stat().st_mtime_ns)
        == report_dir / "index.txt"
    )


def test_update_restores_displaced_duplicates_and_preserves_other_partitions(
    study, delivery, warehouse, monkeypatch
):
    def read_layer():
        return warehouse.read("parcels").selectExpr(
            "src", "int(tax_id)", "use_code", "tract_pct", "geom[0][0][0].x"
        )

    def fail_before_reserve_write(table, *args, extend=warehouse.extend):
        if table == "reserve_parcels":
            raise InterruptedError("stopped for the test")
        extend(table, *args)

    build_parcel_layer(study, warehouse)
    unaffected_files = get_partition_files(warehouse, "parcels", "far")
    far_row = ("far", 6, "A1", 1.0, 1.5)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "extend", fail_before_reserve_write)
        upkeep.update_layer(
            warehouse,
            study.sources,
            delivery(9, ("1", "F1", 0.1), ("7", "B7", 0.7), ("7", "A7", 0.7)),
        )
    with pytest.raises(ValueError, match="stopped halfway"):
        upkeep.preview_update(warehouse, study.sources)
    upkeep.update_layer(warehouse, study.sources, delivery(2, ("1", "A9", 0.1)))
    assert_rows_equal(
        read_layer(),
        [
            ("a", 3, "A1", 1 / 3, 0.3),
            ("a", 7, "B7", 1 / 3, 0.7),
            ("m", 1, "A2", 1 / 3, 0.1),
            far_row,
        ],
    )
    assert_rows_equal(
        warehouse.read("rejected_parcel_archives").select("archive_name"),
        [("cut.zip",)],
    )

    upkeep.update_layer(
        warehouse, study.sources, withdrawn=study.sources.filter("src = 'a'")
    )
    assert_rows_equal(
        read_layer(),
        [("m", 1, "A2", 1 / 101, 0.1), ("m", 2, "B1", 100 / 101, 0.2), far_row],
    )
    assert_rows_equal(
        warehouse.read("census").select("tract", "residential_area"),
        [("t0", 101e-6), ("t1", 1e-6)],
    )
    assert_rows_equal(
        warehouse.read("oversize_audit"), [("m", 2, 0, 2), ("far", 1, 0, 1)]
    )
    assert (
        warehouse.read("reserve_parcels").isEmpty()
        and warehouse.read("delivered_accounts").isEmpty()
    )

    add_counties(study, warehouse, reloaded=["m"])
    assert_rows_equal(
        read_layer(), [("a", 1, "A1", 0.5, 0.1), ("a", 3, "A1", 0.5, 0.3), far_row]
    )
    expected_reserve = [(2, "oversize"), (4, "displaced"), (5, "displaced")]
    assert_rows_equal(
        warehouse.read("reserve_parcels").select("shape_id", "place"), expected_reserve
    )
    assert unaffected_files and unaffected_files == get_partition_files(
        warehouse, "parcels", "far"
    )


def test_preview_is_read_only_and_update_enforces_max_loss(
    study, delivery, warehouse, tmp_path
):
    build_parcel_layer(study, warehouse)
    paths_before = set(tmp_path.rglob("*"))
    # Account 1 becomes commercial, account 6 displaces the only parcel in 'far', and account 7 is duplicated.
    zips = delivery(
        1, ("1", "F1", 0.1), ("6", "A1", 1.5), ("7", "A1", 0.7), ("7", "A2", 0.7)
    )
    expected = [
        ("a", False, 3, 2, 1, 0, 2, 0, 1, 3),
        ("far", False, 0, 1, 0, 1, 0, 0, 0, 0),
    ]
    expected.append(("m", False, 0, 0, 0, 0, 0, 1, 0, 1))
    assert_rows_equal(upkeep.preview_update(warehouse, study.sources, zips), expected)
    assert set(tmp_path.rglob("*")) == paths_before

    with pytest.raises(ValueError, match="would go: far from 1 to 0"):
        upkeep.update_layer(warehouse, study.sources, zips, max_loss=0.5)
    assert warehouse.next_version("parcels") == 1 and not warehouse.has(
        "last_layer_change"
    )
    layer = upkeep.update_layer(
        warehouse, study.sources, zips, study.sources.filter("src = 'far'"), max_loss=0
    )
    assert_rows_equal(layer.groupBy("src").count(), [("a", 3), ("m", 1)])


def test_audit_reports_rows_violating_each_rule(study, warehouse):
    def get_violations():
        return (
            evaluate_layer_rules(warehouse)
            .filter("NOT holds")
            .select("rule", "shape_id", "tract")
        )

    build_parcel_layer(study, warehouse)
    assert_rows_equal(get_violations(), [])
    # Deliberately corrupt the tables to trigger each audit rule.
    corrupted_parcels = warehouse.read("parcels").withColumn(
        "tract", F.expr("if(shape_id = 3, NULL, tract)")
    )
    warehouse.extend("parcels", corrupted_parcels)
    warehouse.extend("reserve_parcels", warehouse.read("reserve_parcels", []), ["a"])
    warehouse.replace(
        "loaded_counties", warehouse.read("loaded_counties").filter("src != 'far'")
    )
    account = warehouse.read("reserve_parcels").filter("shape_id = 4")
    warehouse.extend(
        "delivered_accounts",
        account.withColumns({"fetched_at": F.now(), "archive_name": F.lit("m.zip")}),
    )
    expected = [
        ("tract", 3, None),
        ("weight", 3, None),
        ("weight", 1, "t0"),
        ("tract_land", None, "t0"),
    ]
    assert_rows_equal(
        get_violations(),
        [*expected, ("place", 5, None), ("county", 6, "t1"), ("delivery", 4, None)],
    )
    expected_weight_audit = [
        ("weight", "a", 2, 2, 1, "t0"),
        ("weight", "far", 1, 0, None, None),
    ]
    assert_rows_equal(
        audit_layer(warehouse).filter("rule = 'weight'"), expected_weight_audit
    )


def test_parcel_archive_is_applied_only_with_its_roll_archive(spark, warehouse):
    county = {"active": True, "has_roll": True, "id_pad": 13, "id_field": "acct"}
    rolls = [
        (src, f"{src}.txt", "narrow", 1, *format_roll_lines("narrow", [("1", "A1", 1)]))
        for src in "ab"
    ]
    inputs = {
        "county_sources": create_df(
            spark, "county_sources", [county | {"src": src} for src in "ab"]
        ),
        "parcel_shapes": create_df(
            spark,
            "parcel_shapes",
            [(i, src, "1", None, [[lot(i)]]) for i, src in enumerate("ab")],
        ),
        "tract_shapes": create_df(spark, "tract_shapes", []),
    }
    build_parcel_layer(
        Study(spark, roll_lines=create_df(spark, "roll_lines", rolls), **inputs),
        warehouse,
    )

    shapes = gis_files.zipped(
        gis_files.layer("lots", ["ACCT"], [(("1",), [lot(5)]), (("2",), None)])
    )
    roll = "\n".join(
        format_roll_lines("narrow", [("1", "B1", 1), ("2", "A2", 1), ("2", "A3", 1)])
    )
    zips = [(f"{src}.zip", "parcel", src, None, shapes) for src in "ab"]
    zips.append(
        ("roll-a.zip", "roll", "a", None, gis_files.zipped({"export.dat": roll}))
    )
    schema = "src string, layer_name string, roll_archive string, roll_member string, layout string"
    settings = create_df(
        spark,
        schema,
        [(src, "lots.shp", f"roll-{src}.zip", "export.dat", "narrow") for src in "ab"],
    )
    upkeep.update_layer(
        warehouse,
        inputs["county_sources"],
        create_df(spark, "source_archives", zips),
        settings=settings,
    )
    add_counties(
        Study(spark, roll_lines=create_df(spark, "roll_lines", []), **inputs),
        warehouse,
        reloaded=["b"],
    )
    layer = warehouse.read("parcels").select("src", "use_code", "record_no")
    assert_rows_equal(
        layer, [("a", "B1", 1), ("a", "A2", 2), ("a", "A3", 2), ("b", "A1", None)]
    )


def test_withdrawn_parcels_are_not_auto_broadcast_based_on_file_size(
    study, warehouse, configure, monkeypatch
):
    build_parcel_layer(study, warehouse)
    configure("spark.sql.autoBroadcastJoinThreshold", "10m")
    extend, anti_joins = warehouse.extend, []

    def spy_on_extend(table, df, *args):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        anti_joins.extend(line for line in plan.splitlines() if "LeftAnti" in line)
        extend(table, df, *args)

    monkeypatch.setattr(warehouse, "extend", spy_on_extend)
    layer = upkeep.update_layer(
        warehouse, study.sources, withdrawn=study.sources.filter("src = 'a'")
    )
    assert_rows_equal(layer.select("shape_id"), [(4,), (5,), (6,)])
    assert anti_joins and not any("Broadcast" in join for join in anti_joins)
