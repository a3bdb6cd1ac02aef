"""Jobs that load and analyse census tracts and their survey measures."""

from pyspark.sql import DataFrame, SparkSession

from parcelreach.operators.adjacency import compute_hops_to_hosts
from parcelreach.operators.campuses import select_campuses
from parcelreach.operators.census import (
    attach_measures,
    refused_survey_rows,
    region_totals,
    find_duplicate_tracts,
    unpivot_survey,
)
from parcelreach.operators.gap_fill import impute_from_neighbours
from parcelreach.operators.spatial_join import PolygonIndex
from parcelreach.plans.study import Study
from parcelreach.sources.tables import read_table
from parcelreach.sources.warehouse import Warehouse

HOST_SECTOR = "pub4y"


class DuplicateTractError(ValueError):
    """Raised when the census survey contains more than one row for a tract."""


def load_census(
    tract_shapes: DataFrame,
    survey_rows: DataFrame,
    warehouse: Warehouse,
    strict: bool = False,
) -> DataFrame:
    """Merge the survey measures into the ``census`` table, which contains every tract and its geometry.

    Rows for duplicate tracts are quarantined in ``refused_survey_rows``, since the correct one can't be determined.
    With ``strict``, they fail the load before the merge. Residential areas written by the parcel phase are preserved.
    """
    rejected = warehouse.replace(
        "refused_survey_rows", refused_survey_rows(survey_rows)
    )
    if strict and (first_rejected := rejected.first()):
        raise DuplicateTractError(
            f"Tract {first_rejected.repeated_tract} has several rows; see refused_survey_rows."
        )
    census = attach_measures(tract_shapes, survey_rows)
    if (
        warehouse.has("census")
        and "residential_area" in (existing := warehouse.read("census")).columns
    ):
        census = census.join(
            existing.select("tract", "residential_area"), "tract", "left"
        )
    return warehouse.replace("census", census)


def survey_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the census survey into numeric values, with one row per tract and measure."""
    return unpivot_survey(read_table(spark, data_dir, "survey_rows"))


def survey_duplicate_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate tracts in the census survey and flag whether their rows conflict."""
    return find_duplicate_tracts(read_table(spark, data_dir, "survey_rows"))


def region_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the metro region's working-age population by group, the denominators of all published population shares."""
    study = Study(spark, data_dir)
    return region_totals(study.census, study.sources)


def survey_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median income per tract, imputing suppressed values with the mean of neighbouring tracts."""
    study = Study(spark, data_dir)
    return impute_from_neighbours(
        attach_measures(study.table("tract_shapes"), study.table("survey_rows")),
        "median_income",
    )


def tract_hops_to_campus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tract's hop count in the adjacency graph to the nearest tract with a public four-year campus."""
    study = Study(spark, data_dir)
    tracts = study.table("tract_shapes").selectExpr("geoid AS tract", "geom")
    campus_tracts = PolygonIndex(tracts).join(
        select_campuses(study.campuses, HOST_SECTOR).select("x", "y").distinct()
    )
    return compute_hops_to_hosts(tracts, campus_tracts)
