"""Tests for incrementally adding counties to the stored parcel layer."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from parcelreach.plans.expansion import add_counties, county_expansion_refresh
from parcelreach.plans.parcels import build_parcel_layer
from parcelreach.plans.study import Study
from tests.support.brute_force import ReferenceResults, changed
from tests.support.frames import assert_rows_equal, create_df
from tests.support.plane import box


def test_incremental_changes_match_diff_of_full_builds(spark, town, tmp_path):
    data_dir = str(shutil.copytree(town, tmp_path / "tables"))
    sources = pq.read_table(f"{town}/county_sources.parquet")
    active_flags = pa.array([(True, False, None)[i % 3] for i in range(len(sources))])
    sources = sources.drop_columns("active").append_column("active", active_flags)
    pq.write_table(sources, f"{data_dir}/county_sources.parquet")
    base = ReferenceResults(data_dir)
    expanded = ReferenceResults(
        data_dir,
        county_sources=[
            changed(row, active=True) for row in base.table("county_sources")
        ],
    )
    before, after = (
        {(p.shape_id, p.src, p.tract): p.tract_pct for p in ref.layer if p.tract}
        for ref in (base, expanded)
    )
    affected_tracts = {tract for _, _, tract in before.keys() ^ after.keys()}
    changes = dict.fromkeys(before, "removed") | {
        key: "reweighted" if key in before else "added" for key in after
    }
    expected = [
        (*key, change, before.get(key), after.get(key))
        for key, change in changes.items()
        if key[2] in affected_tracts
    ]
    assert {"added", "reweighted"} <= {row[3] for row in expected}
    assert_rows_equal(county_expansion_refresh(spark, data_dir), expected)


def test_deduplicates_across_existing_and_new_counties_after_interruption(
    spark, warehouse, monkeypatch
):
    def make_square(x, side=0.001):
        return [[box(x, 0.1, x + side, 0.1 + side)]]

    # Counties 'a' and 'z' are new: 'a' takes precedence over 'm', and 'z' duplicates an oversize parcel dropped from 'm'.
    shapes = [
        (1, "m", "1", "A1", make_square(0.1)),
        (2, "m", "2", "A1", make_square(0.2, 0.01)),
        (3, "m", "3", "A1", make_square(0.3)),
    ]
    shapes += [
        (4, "a", "1", "A1", make_square(0.1)),
        (5, "z", "2", "B1", make_square(0.2, 0.01)),
        (6, "z", "6", "A1", make_square(0.6)),
    ]
    shapes += [(7, "z", "7", "A1", None), (8, "far", "8", "A1", make_square(1.5))]
    inputs = {
        "parcel_shapes": create_df(spark, "parcel_shapes", shapes),
        "roll_lines": create_df(spark, "roll_lines", []),
        "tract_shapes": create_df(
            spark,
            "tract_shapes",
            [(f"t{x}", "", "", [[box(x, 0, x + 1, 1)]]) for x in (0, 1)],
        ),
    }

    def build_study(*counties):
        sources = create_df(
            spark, "county_sources", [{"src": src, "active": True} for src in counties]
        )
        return Study(spark, county_sources=sources, **inputs)

    def fail_on_parcels_write(table, *args, original_extend=warehouse.extend, **kwargs):
        if table == "parcels":
            raise InterruptedError("stopped for the test")
        original_extend(table, *args, **kwargs)

    build_parcel_layer(build_study("m", "far"), warehouse)
    warehouse.replace("county_sources", build_study("m", "far").sources)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "extend", fail_on_parcels_write)
        add_counties(build_study("m", "far", "a", "z"), warehouse)
    changes = add_counties(build_study("m", "far", "a", "z"), warehouse).select(
        "shape_id", "change", "pct_after"
    )
    assert_rows_equal(
        changes,
        [
            (1, "removed", None),
            (3, "reweighted", 1 / 3),
            (4, "added", 1 / 3),
            (6, "added", 1 / 3),
        ],
    )
    assert (
        add_counties(build_study("m", "far", "a", "z"), warehouse).isEmpty()
        and warehouse.next_version("parcels") == 2
    )

    stored = warehouse.read("parcels").selectExpr(
        "shape_id", "contains(input_file_name(), '-whole/')"
    )
    assert_rows_equal(
        stored, [(3, False), (4, False), (6, False), (7, False), (8, True)]
    )
    assert_rows_equal(
        warehouse.read("census").select("tract", "residential_area"),
        [("t0", 3e-6), ("t1", 1e-6)],
    )
    assert_rows_equal(
        warehouse.read("oversize_audit").filter("src = 'm'"), [("m", 2, 1, 1)]
    )
    assert warehouse.read("county_sources").filter("active").count() == 4
