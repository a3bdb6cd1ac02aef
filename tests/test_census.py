"""Tests for the census survey and the tract adjacency graph."""

import numpy as np
import pytest

from parcelreach.operators.adjacency import compute_hops_to_hosts
from parcelreach.operators.gap_fill import impute_from_neighbours
from parcelreach.operators.skew import in_blocks
from parcelreach.plans import census
from parcelreach.schemas import GEOM
from parcelreach.sources.raw_files import read_csv
from parcelreach.sources.tables import read_table
from tests.support import plane
from tests.support.brute_force import group_rows
from tests.support.frames import assert_rows_equal, create_df


def create_tract_strip_df(spark, incomes):
    rows = [
        (f"t{i:03d}", income, [[plane.box(i, 0, i + 1, 1)]])
        for i, income in enumerate(incomes)
    ]
    return create_df(spark, f"tract string, income double, geom {GEOM}", rows)


def test_survey_values_are_cleaned(run, truth):
    assert_rows_equal(
        run(census.survey_values),
        [(row.tract, *item) for row in truth.survey for item in row.values.items()],
    )


def test_survey_duplicate_tracts(run, truth):
    expected = [
        (tract, len(rows), len({repr(row.values) for row in rows}))
        for tract, rows in group_rows(truth.survey, lambda row: row.tract).items()
        if tract and len(rows) > 1
    ]
    assert_rows_equal(run(census.survey_duplicate_tracts), expected)


def test_region_population(run, truth):
    assert_rows_equal(run(census.region_population), [tuple(truth.region_totals)])


def test_load_census_is_idempotent(spark, data_dir, truth, warehouse):
    inputs = [
        read_table(spark, data_dir, name) for name in ("tract_shapes", "survey_rows")
    ]
    measures = list(truth.survey[0].values)
    expected = [
        (t.geoid, t.statefp, t.countyfp, *map(t.values.get, measures), t.geom)
        for t in truth.census.values()
    ]
    for _ in range(2):
        assert_rows_equal(census.load_census(*inputs, warehouse), expected)


def test_duplicate_tracts_are_quarantined_or_raise_in_strict_mode(
    spark, tmp_path, warehouse
):
    path = tmp_path / "measures.csv"
    path.write_text(
        'geo_id, tract , percent_rented ,rent\n1US01,x,12.5%,"$1,200"\n1US02,x,1%,1\n9US02,x,1%,1\n'
    )
    tracts = create_df(
        spark,
        "tract_shapes",
        [(geoid, "07", "001", None) for geoid in ("01", "02", "03")],
    )
    survey = read_csv(spark, str(path))
    with pytest.raises(census.DuplicateTractError, match="02"):
        census.load_census(tracts, survey, warehouse, strict=True)
    assert not warehouse.has("census")
    loaded = census.load_census(tracts, survey, warehouse).select(
        "tract", "pct_rented", "rent"
    )
    assert_rows_equal(
        loaded, [("01", 0.125, 1200.0), ("02", None, None), ("03", None, None)]
    )
    assert_rows_equal(
        warehouse.read("refused_survey_rows").select("geo_id"), [("1US02",), ("9US02",)]
    )


@pytest.fixture
def several_blocks(monkeypatch):
    """Fail the test unless the tract graph is partitioned across multiple tasks."""
    block_counts = []

    def in_blocks_spy(*args):
        blocks = in_blocks(*args)
        block_counts.append(blocks.select("block").distinct().count())
        return blocks

    for module in ("adjacency", "gap_fill"):
        monkeypatch.setattr(f"parcelreach.operators.{module}.in_blocks", in_blocks_spy)
    yield
    assert min(block_counts) > 1


def test_gap_fill(run, truth, several_blocks):
    graph = truth.tract_neighbours
    incomes = {
        geoid: tract.values.get("median_income")
        for geoid, tract in truth.census.items()
    }
    known, gaps = {
        geoid: income for geoid, income in incomes.items() if income is not None
    }, []
    while frontier := [
        t
        for t in graph
        if t not in known and t not in gaps and {*known, *gaps} & set(graph[t])
    ]:
        gaps += frontier
    laplacian = [
        [len(graph[a]) if a == b else -(b in graph[a]) for b in gaps] for a in gaps
    ]
    known_sums = [
        sum(known.get(neighbour, 0) for neighbour in graph[tract]) for tract in gaps
    ]
    imputed = dict(
        zip(
            gaps,
            np.linalg.solve(
                np.reshape(laplacian, (len(gaps),) * 2), known_sums
            ).tolist(),
        )
    )
    origin = (
        dict.fromkeys(graph, "unknown")
        | dict.fromkeys(imputed, "filled")
        | dict.fromkeys(known, "survey")
    )
    assert_rows_equal(
        run(census.survey_gap_fill),
        [(tract, (known | imputed).get(tract), origin[tract]) for tract in graph],
    )


def test_large_gap_is_imputed_across_multiple_blocks(spark, several_blocks):
    tracts = create_tract_strip_df(spark, [0.0, *[None] * 5, 60.0, None, 80.0])
    imputed = impute_from_neighbours(tracts, "income", links_per_task=5).select(
        "tract", "income"
    )
    assert_rows_equal(imputed, [(f"t{i:03d}", 10.0 * i) for i in range(9)])


def test_tract_hops_to_campus(run, truth, several_blocks):
    x, y = np.reshape(
        [(c.x, c.y) for c in truth.campuses if c.sector_code == "pub4y" and c.x],
        (-1, 2),
    ).T
    frontier = {
        geoid: (0, geoid)
        for geoid, tract in truth.census.items()
        if plane.covers_points(tract.geom, x, y).any()
    }
    visited, graph = {}, truth.tract_neighbours
    while frontier:
        visited |= frontier
        candidates = [
            (dst, (hops + 1, host))
            for src, (hops, host) in frontier.items()
            for dst in graph[src]
        ]
        frontier = {
            tract: label
            for tract, label in sorted(candidates, reverse=True)
            if tract not in visited
        }
    assert_rows_equal(
        run(census.tract_hops_to_campus),
        [(tract, *visited.get(tract, (None, None))) for tract in truth.census],
    )


def test_hops_propagate_across_blocks_in_long_chain(spark):
    hosts = create_df(spark, "tract string", [("t000",), ("t060",)])
    hops = compute_hops_to_hosts(
        create_tract_strip_df(spark, [None] * 200), hosts, links_per_task=200
    )
    assert_rows_equal(
        hops,
        [(f"t{i:03d}", *min((i, "t000"), (abs(i - 60), "t060"))) for i in range(200)],
    )
