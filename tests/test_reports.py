"""Tests for the published reports, their output files and end-to-end study runs."""

import pytest
from pyspark.sql import functions as F

from parcelreach.plans import rebuild, reports
from parcelreach.plans.campuses import load_campuses
from parcelreach.plans.publishing import make_reports_cumulative, analyse
from parcelreach.plans.rebuild import RebuildOptions
from parcelreach.plans.study import Study
from tests.support.brute_force import GROUPS, MODES, group_rows, total
from tests.support.frames import assert_rows_equal

SHARE_COLUMNS = [f"pct_pop_18_to_64_{group}" for group in GROUPS]
HEADER = "\t".join(["institution_count", *SHARE_COLUMNS])
# Maximum error from rounding to three decimal places.
ROUNDING_TOLERANCE = 0.0005 + 1e-9


@pytest.fixture(scope="module")
def published(truth):
    return truth.reports()


@pytest.fixture(scope="module")
def institution_rows(truth):
    catchments = {mode: truth.catchments(mode, border=False) for mode in MODES}
    return [("all", "all", "all", 99999, *truth.region_totals)] + [
        (
            str(key),
            mode,
            provider,
            30,
            *(total(p.pops[i] for p in catchments[mode][key]) for i in range(4)),
        )
        for key in sorted(catchments["walk"])
        for mode, provider in MODES.items()
    ]


def file_name(family, scenario):
    return f"{family}_{scenario.replace('%', '%25').replace('/', '%2F').replace(':', '%3A')}.tsv"


def get_family_rows(published, target_family):
    return [
        (scenario, *row)
        for (family, scenario), rows in published.items()
        if family == target_family
        for row in rows
    ]


def test_population_report(run, published):
    assert_rows_equal(
        run(reports.population_access_report), get_family_rows(published, "population")
    )


@pytest.mark.parametrize(
    ("query", "family"),
    [
        (reports.poverty_access_report, "econ"),
        (reports.attainment_access_report, "attainment"),
    ],
)
def test_ratio_reports(run, published, query, family):
    rows = run(query).collect()
    assert_rows_equal(
        rows, get_family_rows(published, family), absolute=ROUNDING_TOLERANCE
    )
    assert all(
        value == round(value, 3)
        for row in rows
        for value in row[2:]
        if value is not None
    )


def test_institution_report(run, institution_rows):
    assert_rows_equal(run(reports.institution_population_report), institution_rows)


def test_publishes_expected_report_files(run, published, institution_rows):
    rows_by_file = {file_name(*key): rows for key, rows in published.items()} | {
        "institution_pop.tsv": institution_rows
    }
    expected = [
        (
            name,
            line_no,
            len(rows),
            *(str(rows[i][0]) if rows else None for i in (0, -1)),
        )
        for line_no, (name, rows) in enumerate(sorted(rows_by_file.items()), 1)
    ]
    assert_rows_equal(run(reports.analysis_publish), expected)


def test_cumulative_population_report(run, truth, published):
    pairs = zip(
        get_family_rows(truth.reports(cumulative=False), "population"),
        get_family_rows(published, "population"),
    )
    expected = [
        (*raw[:2], *cell)
        for raw, cumulative in pairs
        for cell in zip(SHARE_COLUMNS, raw[2:], cumulative[2:])
    ]
    assert_rows_equal(run(reports.population_report_accumulate), expected)


def test_make_reports_cumulative_is_idempotent(tmp_path, warehouse):
    report_dir = tmp_path / "reports"
    report_dir.mkdir()
    old_path = report_dir / "population_all_all_walk_30.tsv"
    new_path = report_dir / "population_all_all_walk_45.tsv"
    raw_tsv = f"{HEADER}\r\n10\t0.25\t\t\t0.1\r\n0\t0.5\t0.5\t\t0.7\r\n2\t0.25\t1\t\t0.2\r\n(3 rows)\r\n"
    cumulative_tsv = (
        f"{HEADER}\n0\t1.0\t1.5\t\t1.0\n2\t0.5\t1.0\t\t{0.1 + 0.2}\n10\t0.25\t\t\t0.1\n"
    )
    for path in (old_path, new_path, old_path):
        path.write_bytes(raw_tsv.encode())
        make_reports_cumulative(str(report_dir), warehouse)
    assert old_path.read_text() == new_path.read_text() == cumulative_tsv


def test_growth_check(run, truth, published):
    all_reports = published | truth.reports(45) | truth.reports(60)
    series = {(family, scenario[:-3]) for family, scenario in all_reports}
    row_counts = {
        key: [
            len(all_reports[key[0], f"{key[1]}_{minutes}"]) for minutes in (30, 45, 60)
        ]
        for key in series
    }
    assert_rows_equal(
        run(reports.report_growth_check),
        [
            (*key, *counts, counts == sorted(counts))
            for key, counts in row_counts.items()
        ],
    )


def test_duplicate_check(run, published):
    def get_content_key(key):
        decimals = 9 if key[0] == "population" else 3
        return key[0], repr(
            [
                [value and round(value, decimals) for value in row]
                for row in published[key]
            ]
        )

    groups = [
        ["institution_pop.tsv"],
        *(
            [file_name(*k) for k in keys]
            for keys in group_rows(published, get_content_key).values()
        ),
    ]
    expected = [(name, min(names), len(names)) for names in groups for name in names]
    assert_rows_equal(run(reports.report_duplicate_check), expected)


def test_checks_detect_missing_reports_and_near_duplicates(spark, tmp_path):
    (tmp_path / "econ_a_b_all_walk_30.tsv").write_bytes(
        b"n\tshare\r\n0\t0.1000000000001\r\n"
    )
    (tmp_path / "econ_a_b_all_walk_60.tsv").write_bytes(b"n\tshare\n0\t1e-1\n")
    (tmp_path / "notes.tsv").write_bytes(b"0\t0.1\nn\tshare\n")
    assert_rows_equal(
        reports.check_growth(spark, str(tmp_path)),
        [("econ", "a_b_all_walk", 1, None, 1, False)],
    )
    duplicates_df = reports.check_duplicates(spark, str(tmp_path)).select(
        "first_file", "copies"
    )
    assert_rows_equal(
        duplicates_df, [("econ_a_b_all_walk_30.tsv", 2)] * 2 + [("notes.tsv", 1)]
    )


def test_full_rebuild(run, published):
    cells_by_line = group_rows(run(rebuild.full_rebuild).collect(), lambda row: row[:3])
    actual = [
        (*key, *(row.value for row in cells)) for key, cells in cells_by_line.items()
    ]
    assert_rows_equal(
        actual,
        [(*key, *row) for key, rows in published.items() for row in rows],
        absolute=ROUNDING_TOLERANCE,
    )


def test_resumed_rebuild_skips_completed_and_disabled_phases(
    spark, data_dir, institution_rows, tmp_path, warehouse
):
    report_dir = tmp_path / "reports"

    def run_rebuild(**options):
        rebuild.rebuild(
            Study(spark, data_dir),
            warehouse,
            str(report_dir),
            RebuildOptions(**options),
        )

    with pytest.raises(FileNotFoundError, match="parcels"):
        run_rebuild(parcels=False, run_id="first")
    run_rebuild(run_id="first", analysis=False)
    run_rebuild(run_id="first", isochrones=False)
    assert [
        warehouse.next_version(table) for table in ("parcels", "isochrones", "campuses")
    ] == [1, 1, 3]
    assert not warehouse.read("census").filter("residential_area > 0").isEmpty()

    header, *lines = (
        line.split("\t")
        for line in (report_dir / "institution_pop.tsv").read_text().splitlines()
    )
    assert header[:4] == ["opeid8", "mode", "provider", "time"]
    assert [tuple(line[:3]) for line in lines] == [row[:3] for row in institution_rows]
    assert (report_dir / "index.txt").read_text().splitlines() == sorted(
        path.name for path in report_dir.glob("*.tsv")
    )


def test_rerun_with_different_sectors_overwrites_counts_and_index(
    spark, data_dir, tmp_path, warehouse
):
    report_dir = tmp_path / "reports"
    study = Study(spark, data_dir)
    rebuild.rebuild(study, warehouse, str(report_dir))
    (report_dir / "notes.txt").write_text("someone else's")
    trade_campuses_df = study.table("campus_rows").withColumn("sector", F.lit("Trade"))
    load_campuses(trade_campuses_df, warehouse)
    analyse(warehouse, str(report_dir))

    scenario_files = set((report_dir / "index.txt").read_text().split()) - {
        "institution_pop.tsv"
    }
    assert len(scenario_files) == 81 and {
        name.split("_")[1] for name in scenario_files
    } == {"all", "4yr", "trade"}
    assert reports.check_duplicates(spark, str(report_dir)).count() == 82
    assert (report_dir / "notes.txt").read_text() == "someone else's"
    sectors_df = (
        warehouse.read("access_counts").selectExpr("split(scenario, '_')[0]").distinct()
    )
    assert_rows_equal(sectors_df, [("all",), ("trade",)])
    with pytest.raises(ValueError, match="60"):
        analyse(warehouse, str(report_dir), [30, 60])
