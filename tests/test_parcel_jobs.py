"""Tests for the jobs that build the weighted parcel layer."""

from collections import Counter

from parcelreach.operators.census import apportion_population
from parcelreach.operators.parcels import (
    with_area_weights,
    build_distinct_parcels,
    drop_oversize,
    get_first_records,
    identify_shapes,
)
from parcelreach.plans import parcels
from parcelreach.plans.study import Study
from parcelreach.settings import WORKING_AGE
from tests.support import plane
from tests.support.brute_force import columns, group_rows, over, total
from tests.support.frames import assert_rows_equal, create_df


def test_county_load(run, truth):
    expected = columns(
        truth.county_parcels,
        "shape_id src tax_id use_code units file_name line_no geom",
    )
    assert_rows_equal(run(parcels.county_parcel_load), expected)


def test_load_respects_keep_staging_and_overwrites_on_rerun(
    spark, data_dir, truth, warehouse
):
    study = Study(spark, data_dir)
    parcels.load_county_parcels(study, warehouse, keep_staging=True)
    active_records = [
        record for record in truth.home_records if truth.sources(record.src).active
    ]
    assert warehouse.read("staged_records").count() == len(active_records)
    assert parcels.load_county_parcels(study, warehouse).count() == len(
        truth.county_parcels
    )
    assert warehouse.read("staged_shapes").isEmpty()
    inactive_sources = [
        source for source in truth.table("county_sources") if not source.active
    ]
    assert_rows_equal(
        warehouse.read("skipped_sources"), columns(inactive_sources, "src active")
    )


def test_dedupe(run, truth):
    expected = columns(
        truth.survivors, "shape_id src tax_id use_code units geohash copies"
    )
    assert_rows_equal(run(parcels.parcel_dedupe), expected)


def test_dedupe_avoids_join_explosion_on_skewed_tax_id(spark):
    sources_df = create_df(
        spark, "county_sources", [{"src": "a", "id_pad": 13, "has_roll": True}]
    )
    parcel_df = create_df(
        spark, "parcel_shapes", [(0, "a", "7", None, [[plane.box(0, 0, 1e-4, 1e-4)]])]
    )
    shapes_df = parcel_df.selectExpr(
        "explode(sequence(1L, 40000L)) AS shape_id", "* EXCEPT (shape_id)"
    )
    records_df = spark.range(1_000_000).selectExpr(
        "'a' AS src",
        "'f' AS file_name",
        "id AS line_no",
        "'0000000000007' AS tax_id",
        "'A1' AS use_code",
        "id AS units",
    )
    deduped_df = build_distinct_parcels(
        identify_shapes(shapes_df, sources_df), get_first_records(records_df)
    )
    assert_rows_equal(
        deduped_df.select("shape_id", "units", "copies"), [(1, 0, 40_000 * 1_000_000)]
    )


def test_oversize_audit(run, truth):
    before, after = (
        Counter(parcel.src for parcel in rows)
        for rows in (truth.survivors, truth.layer)
    )
    assert_rows_equal(
        run(parcels.oversize_audit),
        [(src, n, n - after[src], after[src]) for src, n in before.items()],
    )


def test_drops_only_parcels_strictly_above_area_limit(spark):
    valid_rows = [(0.00004, "B1"), (0.00003, "A1"), (None, "A1")]
    assert_rows_equal(
        drop_oversize(
            create_df(
                spark, "area double, use_code string", [*valid_rows, (0.000031, "A1")]
            )
        ),
        valid_rows,
    )


def test_builds_layer_and_writes_census_and_audit_tables(
    spark, data_dir, truth, warehouse
):
    layer_df = parcels.build_parcel_layer(Study(spark, data_dir), warehouse)
    assert_rows_equal(
        layer_df,
        columns(
            truth.layer,
            "shape_id src tax_id use_code units area x y tract tract_pct geom",
        ),
    )
    parcels_by_tract = group_rows(truth.layer, lambda parcel: parcel.tract)
    expected = [
        (tract, total(parcel.area for parcel in parcels_by_tract[tract]))
        for tract in truth.census
    ]
    assert_rows_equal(
        warehouse.read("census").select("tract", "residential_area"), expected
    )
    assert_rows_equal(
        warehouse.read("oversize_audit").selectExpr("sum(parcels_after)"),
        [(len(truth.layer),)],
    )


def test_tract_residential_area(run, truth):
    parcels_by_tract = group_rows(truth.layer, lambda parcel: parcel.tract)
    expected = []
    for geoid, tract in truth.census.items():
        area = total(parcel.area for parcel in parcels_by_tract[geoid])
        units = (
            sum(parcel.units for parcel in parcels_by_tract[geoid])
            if parcels_by_tract[geoid]
            else None
        )
        expected.append(
            (
                geoid,
                len(parcels_by_tract[geoid]),
                units,
                area,
                over(area, plane.area(tract.geom or [])),
            )
        )
    assert_rows_equal(run(parcels.tract_residential_area), expected)


def test_parcel_population(run, truth):
    assert_rows_equal(
        run(parcels.parcel_population),
        [(p.shape_id, p.tract, *p.pops) for p in truth.residents],
    )


def test_population_is_apportioned_by_area(spark):
    parcel_rows = [("t", 30.0), ("t", 10.0), ("t", 10.0), ("flat", 0.0), (None, 5.0)]
    population_schema = ", ".join(f"{name} double" for name in WORKING_AGE)
    tract_rows = [(tract, "07", "001", 1.0, 1.0, None, 4.0) for tract in ("t", "flat")]
    census_df = create_df(
        spark,
        f"tract string, statefp string, countyfp string, {population_schema}",
        tract_rows,
    )
    apportioned_df = apportion_population(
        with_area_weights(create_df(spark, "tract string, area double", parcel_rows)),
        census_df,
    )
    assert_rows_equal(
        apportioned_df.select("pop_black", "pop_all"),
        [(None, 2.4), (None, 0.8), (None, 0.8), (None, None)],
    )


def test_population_balance(run, truth):
    parcels_by_county = group_rows(truth.residents, lambda parcel: parcel.county)
    weighted_tracts = {
        parcel.tract for parcel in truth.residents if parcel.tract_pct is not None
    }
    expected = []
    for county, tracts in group_rows(
        truth.census.values(), lambda tract: tract.county
    ).items():
        pop_by_tract = {
            tract.geoid: tract.values.get("demog_pop_18_to_64_all") for tract in tracts
        }
        unallocated = (
            count
            for tract, count in pop_by_tract.items()
            if tract not in weighted_tracts
        )
        sums = (
            total(values) or 0.0
            for values in (
                pop_by_tract.values(),
                (p.people for p in parcels_by_county[county]),
                unallocated,
            )
        )
        expected.append(
            (
                county,
                county in truth.region,
                len(tracts),
                list(pop_by_tract.values()).count(None),
                *sums,
            )
        )
    assert_rows_equal(run(parcels.population_balance_audit), expected)
