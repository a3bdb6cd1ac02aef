"""Tests for the campus access analyses."""

from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest

from parcelreach.operators.clusters import find_density_clusters
from parcelreach.operators.competition import (
    build_coverage_classes,
    select_greedy_cover,
)
from parcelreach.operators.estimates import draw_priority_sample
from parcelreach.plans import access, access_counts
from parcelreach.plans.access_counts import COUNTS, ModeCounts
from tests.support import plane
from tests.support.brute_force import MODES, columns, components, group_rows, total
from tests.support.frames import assert_rows_equal, create_df
from tests.support.town import START_TIME, feature


def people(parcels):
    return total(parcel.people for parcel in parcels) or 0.0


def get_parcels_without_access(truth):
    walk_reach = truth.reach("walk")
    transit_reach = truth.reach("transit")
    return [
        parcel
        for parcel in truth.residents
        if not walk_reach[parcel.shape_id] and not transit_reach[parcel.shape_id]
    ]


def greedy_max_coverage(candidates):
    covered_ids, cumulative_gain = set(), 0.0
    for rank in range(1, 11):
        gains = {
            key: people(p for p in parcels if p.shape_id not in covered_ids)
            for key, parcels in candidates.items()
        }
        if (max_gain := max(gains.values(), default=0)) > 0:
            selected = min(
                key for key, gain in gains.items() if gain >= max_gain * (1 - 1e-9)
            )
            covered_ids |= {parcel.shape_id for parcel in candidates[selected]}
            cumulative_gain += gains[selected]
            yield rank, selected, gains[selected], cumulative_gain


def dbscan(points):
    ids, x, y = (np.array([point[i] for point in points]) for i in range(3))
    neighbors = {
        point_id: ids[(x - px) ** 2 + (y - py) ** 2 <= 0.002**2].tolist()
        for point_id, px, py in points
    }
    core_ids = {
        point_id
        for point_id, neighbor_ids in neighbors.items()
        if len(neighbor_ids) >= 10
    }
    labels = components(
        core_ids, [(a, b) for a in core_ids for b in neighbors[a] if b in core_ids]
    )
    for point_id, neighbor_ids in neighbors.items():
        cluster_id = min(
            (labels[neighbor] for neighbor in neighbor_ids if neighbor in core_ids),
            default=None,
        )
        yield point_id, (
            "core"
            if point_id in core_ids
            else "noise" if cluster_id is None else "border"
        ), cluster_id


def test_access_counts_per_scenario(run, truth):
    reach = {mode: truth.reach(mode) for mode in MODES}
    counts = Counter(
        (parcel.shape_id, s.scenario)
        for s in truth.scenarios()
        for parcel in truth.layer
        for campus in reach[s.mode][parcel.shape_id]
        if campus.campus_id in s.campuses
    )
    assert_rows_equal(
        run(access_counts.parcel_access_counts),
        [(*key, count) for key, count in counts.items()],
    )


def test_incremental_refresh_matches_full_recompute(run, truth):
    expected = []
    for mode in MODES:
        before, after = truth.reach(mode), truth.reach(mode, added=truth.harvested)
        expected += [
            (p.shape_id, mode, len(before[p.shape_id]), len(after[p.shape_id]))
            for p in truth.layer
        ]
    assert_rows_equal(
        run(access_counts.access_count_refresh),
        [row for row in expected if row[2] != row[3]],
    )


def test_interrupted_refresh_recovers_idempotently(spark, warehouse, monkeypatch):
    def create_files_df(campus_key, west):
        text = feature([[plane.box(west, 0, west + 1, 1)]])
        return create_df(
            spark,
            "isochrone_files",
            [(f"otp/{campus_key}-walk-30.geojson", text, START_TIME)],
        )

    def fail_on_counts_upsert(
        store, table, *args, upsert=access_counts.upsert, **kwargs
    ):
        if table == COUNTS:
            raise InterruptedError
        upsert(store, table, *args, **kwargs)

    parcels_df = create_df(
        spark, "shape_id bigint, x double, y double", [(1, 0.5, 0.5), (2, 5.5, 0.5)]
    )
    counts = ModeCounts(
        warehouse,
        parcels_df,
        create_df(spark, "unitid_ipeds bigint, opeid8 bigint", [(1, 9), (1, 9)]),
    )
    counts.add_files(create_files_df("1-09", west=0))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(access_counts, "upsert", fail_on_counts_upsert)
        counts.add_files(create_files_df("1-9", west=5))
    counts.add_files(create_files_df("1-9", west=5))
    assert counts.add_files(create_files_df("1-9", west=5)).isEmpty()
    assert_rows_equal(
        warehouse.read(COUNTS).drop("region"), [(1, "walk", 0), (2, "walk", 2)]
    )


def test_travel_time_bands(run, truth):
    expected = []
    for mode in MODES:
        min_minutes = {
            shape_id: minutes
            for minutes in (60, 45, 30, 15)
            for shape_id in truth.reach(mode, minutes)
        }
        bands = group_rows(
            truth.residents,
            lambda p, lookup=min_minutes: (p.tract, lookup.get(p.shape_id, 99999)),
        )
        expected += [
            (tract, mode, minutes, len(group), people(group))
            for (tract, minutes), group in bands.items()
        ]
    assert_rows_equal(run(access.travel_time_bands), expected)


def test_access_deserts(run, truth):
    expected = []
    for county, parcels in group_rows(
        get_parcels_without_access(truth), lambda parcel: parcel.county
    ).items():
        tracts = [
            (t, len(group), round(people(group), 3))
            for t, group in group_rows(parcels, lambda p: p.tract).items()
        ]
        top_tracts = sorted(tracts, key=lambda row: (-row[2], row[0]))[:10]
        expected += [
            (county, rank, *row) for rank, row in enumerate(top_tracts, 1) if row[2] > 0
        ]
    assert_rows_equal(run(access.access_deserts), expected)


def test_car_dependence(run, truth):
    no_car_free_access_ids = {
        parcel.shape_id for parcel in get_parcels_without_access(truth)
    }
    drive_reach = truth.reach("drive")

    def classify_access(parcel):
        return (
            "car_free"
            if parcel.shape_id not in no_car_free_access_ids
            else "drive_only" if drive_reach[parcel.shape_id] else "none"
        )

    expected = [
        (*key, len(group), *(total(p.pops[i] for p in group) or 0.0 for i in range(4)))
        for key_fn in (
            lambda p: (p.county, classify_access(p)),
            lambda p: ("all", classify_access(p)),
        )
        for key, group in group_rows(truth.residents, key_fn).items()
    ]
    assert_rows_equal(run(access.car_dependence), expected)


def test_unit_weight_sensitivity(run, truth):
    sums = {
        (parcel.county, mode): np.zeros(3)
        for parcel in truth.residents
        for mode in MODES
    }
    for mode in MODES:
        reach = truth.reach(mode)
        for parcels in group_rows(
            truth.residents, lambda parcel: parcel.tract
        ).values():
            total_units = sum(max(p.units, 1) for p in parcels)
            population = parcels[0].values.get("demog_pop_18_to_64_all") or 0
            for p in (parcel for parcel in parcels if reach[parcel.shape_id]):
                sums[p.county, mode] += (
                    np.array(
                        [
                            p.tract_pct or 0,
                            max(p.units, 1) / total_units,
                            1 / len(parcels),
                        ]
                    )
                    * population
                )
    assert_rows_equal(
        run(access.unit_weight_sensitivity),
        [(*key, *values.tolist()) for key, values in sums.items()],
    )


def test_areal_weighting(run, truth):
    isochrones = [
        (plane.bounds(file.geom), file.geom) for _, file in truth.isochrones("transit")
    ]
    reach, expected = truth.reach("transit"), []
    parcels_by_tract = group_rows(
        [parcel for parcel in truth.residents if parcel.tract_pct is not None],
        lambda parcel: parcel.tract,
    )
    for geoid, tract in truth.census.items():
        if not plane.is_missing(tract.geom):
            tract_bbox = plane.bounds(tract.geom)
            candidates = [
                rings
                for bbox, geom in isochrones
                if plane.boxes_intersect(bbox, tract_bbox)
                for rings in geom
            ]
            points = plane.sample_lattice_points(*tract_bbox, 20_000)
            area_share = float(
                plane.covers_points(candidates, *points)[
                    plane.covers_points(tract.geom, *points)
                ].mean()
            )
            weight = total(
                parcel.tract_pct * bool(reach[parcel.shape_id])
                for parcel in parcels_by_tract[geoid]
            )
            expected.append(
                (
                    geoid,
                    area_share,
                    weight,
                    bool(
                        plane.covers_points(candidates, *plane.centre(tract.geom)[:2])
                    ),
                )
            )
    rows = run(access.areal_weighting_comparison).collect()
    assert_rows_equal(
        [row[:2] for row in rows], [row[:2] for row in expected], absolute=0.012
    )
    assert_rows_equal(
        [(row[0], *row[2:]) for row in rows], [(row[0], *row[2:]) for row in expected]
    )


def test_underserved_clusters(run, truth):
    reach = truth.reach("transit")
    underserved_parcels = [
        parcel
        for parcel in truth.layer
        if parcel.x is not None and not reach[parcel.shape_id]
    ]
    assert_rows_equal(
        run(access.underserved_clusters),
        dbscan(columns(underserved_parcels, "shape_id x y")),
    )


def test_clustering_handles_sparse_dense_and_coincident_points(spark):
    rng = np.random.default_rng(5)
    blobs = [
        rng.normal(center, 0.0001, (150, 2))
        for center in ((0.05, 0.0), (0.0524, 0.0002), (0.0552, 0.0))
    ]
    coincident_points = np.full((10, 2), 0.1), np.full((9, 2), 0.2)
    coords = np.concatenate(
        [rng.uniform(-0.02, 0.02, (1100, 2)), *blobs, *coincident_points]
    )
    points = [
        (int(i), x, y)
        for i, (x, y) in zip(rng.permutation(len(coords)), coords.tolist())
    ]
    clusters_df = find_density_clusters(
        create_df(spark, "shape_id bigint, x double, y double", points), 0.002, 10
    )
    assert_rows_equal(clusters_df, dbscan(points))


def test_institution_catchments(run, truth):
    expected = set()
    for mode in MODES:
        reach = truth.reach(mode, border=False)
        expected |= {
            (campus.opeid8, mode, p.shape_id, p.tract)
            for p in truth.layer
            for campus in reach[p.shape_id]
        }
    assert_rows_equal(run(access.institution_catchments), expected)


def test_closure_impact(run, truth):
    expected = []
    for mode in MODES:
        catchments = truth.catchments(mode, border=True)
        institution_counts = Counter(
            parcel.shape_id for parcels in catchments.values() for parcel in parcels
        )
        for institution, parcels in catchments.items():
            exclusive_parcels = [
                parcel for parcel in parcels if institution_counts[parcel.shape_id] == 1
            ]
            expected.append(
                (
                    institution,
                    mode,
                    people(parcels),
                    len(exclusive_parcels),
                    people(exclusive_parcels),
                )
            )
    assert_rows_equal(run(access.closure_impact), expected)


def test_catchment_overlap(run, truth):
    catchments = {
        key: set(columns(parcels, "shape_id people"))
        for key, parcels in truth.catchments("drive", False).items()
    }
    expected = [
        (
            a,
            b,
            len(overlap),
            total(count for _, count in overlap),
            len(overlap) / len(catchments[a] | catchments[b]),
        )
        for a, b in combinations(sorted(catchments), 2)
        if (overlap := catchments[a] & catchments[b])
    ]
    assert_rows_equal(run(access.catchment_overlap), expected)


def test_greedy_cover(run, truth):
    assert_rows_equal(
        run(access.greedy_campus_cover),
        greedy_max_coverage(truth.catchments("drive", border=True)),
    )


def test_greedy_cover_breaks_ties_by_lowest_candidate_id(spark):
    coverage_df = spark.range(200).selectExpr(
        "id % 2 AS shape_id", "id AS candidate", "1D + id % 2 * 1e-12 AS people"
    )
    assert_rows_equal(
        select_greedy_cover(build_coverage_classes(coverage_df), 10),
        [(1, 0, 1.0, 1.0), (2, 1, 1.0, 2.0)],
    )


def test_new_site_selection(run, truth):
    demand = get_parcels_without_access(truth)
    x, y = np.reshape(columns(demand, "x y"), (-1, 2)).T
    sites = {
        geoid: plane.centre(t.geom)[:2]
        for geoid, t in truth.census.items()
        if not plane.is_missing(t.geom)
    }
    parcels_by_site = {
        geoid: [
            demand[i] for i in np.flatnonzero(plane.meters(*sites[geoid], x, y) <= 2000)
        ]
        for geoid in sites
    }
    expected = [
        (rank, geoid, *sites[geoid], gain)
        for rank, geoid, gain, _ in greedy_max_coverage(parcels_by_site)
    ]
    assert_rows_equal(run(access.new_site_selection), expected)


def test_floating_catchment(run, truth):
    reach, demand = truth.reach("drive"), Counter()
    for parcel in truth.residents:
        demand.update(
            {campus.campus_id: parcel.people for campus in reach[parcel.shape_id]}
        )
    supply_ratios = {
        campus_id: 1000 / population
        for campus_id, population in demand.items()
        if population > 0
    }
    expected = [
        (
            p.shape_id,
            len(reach[p.shape_id]),
            total(supply_ratios.get(c.campus_id) for c in reach[p.shape_id]) or 0.0,
        )
        for p in truth.residents
    ]
    assert_rows_equal(run(access.floating_catchment_score), expected)


def test_approx_parcel_counts_are_within_tolerance(run, truth):
    exact_counts = Counter()
    for mode, minutes in product(MODES, range(15, 121, 15)):
        reach = truth.reach(mode, minutes)
        for parcel in truth.layer:
            exact_counts.update(
                {
                    (sector, mode, minutes)
                    for campus in reach[parcel.shape_id]
                    for sector in campus.sectors
                }
            )
    estimates = {
        row[:3]: row.parcels for row in run(access.approx_parcels_reached).collect()
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_sampled_access_shares_are_within_tolerance(run, truth):
    inhabited = [parcel for parcel in truth.residents if parcel.people > 0]
    reach = {mode: truth.reach(mode) for mode in MODES}
    expected = [
        (
            mode,
            min_campuses,
            people(p for p in inhabited if len(reach[mode][p.shape_id]) >= min_campuses)
            / people(inhabited),
        )
        for mode, min_campuses in product(MODES, (1, 2, 3, 5))
    ]
    rows = run(access.sampled_access_estimate).collect()
    assert_rows_equal([row[:3] for row in rows], expected, absolute=0.02)
    [sample_size] = {row.sampled_parcels for row in rows}
    assert 0.97 * min(len(inhabited), 20_000) <= sample_size <= 20_000


def test_priority_sample_is_bounded_deterministic_and_robust_to_skewed_weights(spark):
    parcels_df = spark.range(300_000).selectExpr(
        "id AS shape_id", "0D AS x", "0D AS y", "if(id < 3, 1e5, 1D) AS people"
    )
    agg_exprs = (
        "count(*)",
        "sum(shape_id)",
        "sum(if(shape_id < 3, people, 0)) / sum(people)",
    )
    first, second = (
        draw_priority_sample(df, 5000).selectExpr(*agg_exprs).first()
        for df in (parcels_df, parcels_df.repartition(5))
    )
    assert first[:2] == second[:2] and 4800 < first[0] <= 5000
    assert first[2] == pytest.approx(0.5, abs=0.02)
