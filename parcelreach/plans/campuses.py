"""Jobs that load and analyse campus data."""

from pyspark.sql import DataFrame, SparkSession

from parcelreach.operators.campuses import (
    CAMPUS_COLUMNS,
    clean_campuses,
    with_scenario_counts,
    scenarios,
)
from parcelreach.operators.competition import assign_markets
from parcelreach.operators.geometry import compute_shape_centres
from parcelreach.operators.isochrones import attach_isochrones
from parcelreach.operators.proximity import find_nearest_sites
from parcelreach.plans.study import Study
from parcelreach.settings import STUDY_MINUTES
from parcelreach.sources.warehouse import Warehouse

NEAREST_CAMPUSES = 3


def load_campuses(campus_rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the ``campuses`` table with cleaned, typed rows. Duplicates are kept and each counts as a campus.

    All columns are stored, but only those needed for the analysis are returned.
    """
    return warehouse.replace("campuses", clean_campuses(campus_rows)).select(
        *CAMPUS_COLUMNS
    )


def scenario_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every scenario (sector, campus type and mode) with its count of matching campuses."""
    study = Study(spark, data_dir)
    campus_isochrones = attach_isochrones(
        study.campuses, study.polygons(), [STUDY_MINUTES]
    )
    return with_scenario_counts(scenarios(study.campuses), campus_isochrones)


def nearest_campuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest campuses to each parcel shape by straight-line distance."""
    study = Study(spark, data_dir)
    points = compute_shape_centres(study.table("parcel_shapes")).withColumnRenamed(
        "shape_id", "point_id"
    )
    nearest = find_nearest_sites(
        points,
        study.campuses.selectExpr("campus_id AS site_id", "x", "y"),
        NEAREST_CAMPUSES,
    )
    return nearest.toDF("shape_id", "place", "campus_id", "meters")


def campus_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group campuses into local markets: the connected components formed by 30-minute transit trips."""
    study = Study(spark, data_dir)
    return assign_markets(study.campuses, study.isochrones(modes=["transit"]))
