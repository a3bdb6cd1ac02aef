"""Campus accessibility analyses. Unless stated otherwise, access means a travel time of at most 30 minutes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelreach.operators import competition, equity, estimates
from parcelreach.operators.access import (
    catchments,
    build_reach_index,
    find_unreached_parcels,
)
from parcelreach.operators.clusters import find_density_clusters
from parcelreach.operators.coverage import compute_covered_share
from parcelreach.operators.geometry import compute_shape_centres
from parcelreach.operators.isochrones import TRIP_COLUMNS
from parcelreach.operators.proximity import join_within_distance
from parcelreach.plans.study import Study
from parcelreach.settings import CAR_FREE_MODES, MAX_MINUTES, get_durations
from parcelreach.sources.warehouse import Warehouse
from parcelreach.workspace import checkpoint, run_in_parallel

MAX_BAND_MINUTES = 60
DESERTS_PER_COUNTY = 10
NUM_SELECTED_SITES = 10
SITE_RADIUS_METERS = 2000
CLUSTER_RADIUS_DEGREES = 0.002
CLUSTER_MIN_HOMES = 10
SAMPLE_SIZE = 20_000
SAMPLE_THRESHOLDS = (1, 2, 3, 5)


def travel_time_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the population per tract and mode by travel time to the nearest campus: 15, 30, 45, 60 or over 60 minutes."""
    study = Study(spark, data_dir)
    minutes = get_durations(MAX_BAND_MINUTES)
    return equity.compute_travel_time_bands(
        *study.residents_and(lambda: study.reach(*TRIP_COLUMNS, minutes=minutes))
    )


def access_deserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tracts per county by population with no car-free access to a campus."""
    study = Study(spark, data_dir)
    return equity.find_access_deserts(
        *study.residents_and(lambda: study.reach(modes=CAR_FREE_MODES)),
        DESERTS_PER_COUNTY,
    )


def car_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population with car-free, car-only or no campus access, per county and demographic group."""
    study = Study(spark, data_dir)
    return equity.compute_car_dependence(
        *study.residents_and(lambda: study.reach("travel_mode"))
    )


def unit_weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the population with access under dwelling-unit and uniform parcel weights against land-area weights."""
    study = Study(spark, data_dir)
    steps = (
        lambda: study.parcels,
        lambda: study.reach("travel_mode"),
        lambda: study.census,
    )
    return equity.compute_weight_sensitivity(*run_in_parallel(spark, *steps))


def areal_weighting_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tract's transit access as measured by area overlap, by residential parcels and by tract centre."""
    study = Study(spark, data_dir)
    tracts = study.table("tract_shapes").selectExpr("geoid AS tract", "geom")
    transit_isochrones = checkpoint(study.isochrones(modes=["transit"]).select("geom"))
    parcels, index, by_area = run_in_parallel(
        spark,
        lambda: study.parcels,
        lambda: build_reach_index(transit_isochrones),
        lambda: checkpoint(compute_covered_share(tracts, "tract", transit_isochrones)),
    )
    by_centre = index.summarize(
        compute_shape_centres(tracts, "tract"), centre_served="count(campuses) > 0"
    ).drop("x", "y")
    return by_area.join(
        equity.compute_served_share(parcels, index), "tract", "left"
    ).join(by_centre, "tract")


def underserved_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense clusters of residential parcels with no transit access to a campus."""
    study = Study(spark, data_dir)
    parcels, index = study.homes_and(lambda: study.reach(modes=["transit"]))
    unreached_parcels = checkpoint(
        find_unreached_parcels(parcels.select("shape_id", "x", "y"), index)
    )
    return find_density_clusters(
        unreached_parcels, CLUSTER_RADIUS_DEGREES, CLUSTER_MIN_HOMES
    )


def institution_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parcels underlying the institution report.

    Each parcel appears once per institution and mode whose catchment strictly contains it.
    """
    study = Study(spark, data_dir)
    key_cols = ["opeid8", "travel_mode"]
    parcels, index = study.homes_and(lambda: study.reach(*key_cols))
    covered = catchments(
        parcels.select("shape_id", "x", "y", "tract"), index, key_cols, border=False
    )
    return covered.select(*key_cols, "shape_id", "tract")


def closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population that would lose all access by a travel mode if a given institution closed."""
    study = Study(spark, data_dir)
    return competition.compute_closure_impact(
        *study.residents_and(lambda: study.reach("opeid8", "travel_mode")),
        study.campuses,
    )


def catchment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise population overlap between institutions' driving catchments."""
    return competition.compute_catchment_overlap(
        _classify_institutions_by_drive(Study(spark, data_dir), border=False)
    )


def greedy_campus_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ten institutions by greedy maximum coverage of the population in their driving catchments."""
    selected = competition.select_greedy_cover(
        _classify_institutions_by_drive(Study(spark, data_dir), border=True),
        NUM_SELECTED_SITES,
    )
    return selected.withColumnRenamed("candidate", "opeid8")


def new_site_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select ten tract centres as new campus sites, to cover the most people who lack car-free access."""
    study = Study(spark, data_dir)
    residents, index = study.residents_and(lambda: study.reach(modes=CAR_FREE_MODES))
    demand = find_unreached_parcels(
        residents.select("shape_id", "x", "y", "people"), index
    )
    # Deduplicate tracts that share a centre, since only the lowest GEOID could be selected.
    centres = compute_shape_centres(study.table("tract_shapes"), "geoid").dropna()
    sites = checkpoint(centres.groupBy("x", "y").agg(F.expr("min(geoid) AS candidate")))
    coverage_classes = competition.build_coverage_classes(
        join_within_distance(demand, sites, SITE_RADIUS_METERS)
    )
    selected = competition.select_greedy_cover(coverage_classes, NUM_SELECTED_SITES)
    return sites.join(F.broadcast(selected), "candidate").selectExpr(
        "pick", "candidate AS tract", "x", "y", "added_people"
    )


def floating_catchment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each parcel's floating catchment score: campuses reachable by car per 1,000 competing residents."""
    study = Study(spark, data_dir)
    drive_isochrones = study.isochrones(modes=["drive"])
    return competition.compute_floating_catchment(
        *study.residents_and(lambda: competition.dedupe_polygons(drive_isochrones))
    )


def approx_parcels_reached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of reachable parcels per sector, mode and duration from stored sketches."""
    study = Study(spark, data_dir)
    parcels, index = study.homes_and(
        lambda: study.reach(
            "sector_code", *TRIP_COLUMNS, minutes=get_durations(MAX_MINUTES)
        )
    )
    sketches = Warehouse.scratch(spark).replace(
        "reach_sketches", estimates.reach_sketches(parcels, index)
    )
    return estimates.estimate_parcels_per_sector(sketches)


def sampled_access_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of the population with campus access from a sample of parcels."""
    study = Study(spark, data_dir)
    residents, index = study.residents_and(lambda: study.reach("travel_mode"))
    return estimates.compute_shares_in_reach(
        estimates.draw_priority_sample(residents, SAMPLE_SIZE), index, SAMPLE_THRESHOLDS
    )


def _classify_institutions_by_drive(study: Study, border: bool) -> DataFrame:
    return competition.build_institution_classes(
        *study.residents_and(lambda: study.reach("opeid8", modes=["drive"])), border
    )
