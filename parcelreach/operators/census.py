"""Clean the census survey, join it to tracts and apportion its population to parcels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelreach.functions.census import (
    PERCENT_PREFIX,
    clean_survey_value,
    normalize_measure_name,
    tract_from_geo_id,
)
from parcelreach.operators.skew import join_aggregate
from parcelreach.settings import GROUPS, WORKING_AGE
from parcelreach.workspace import without_size_estimate

COUNTY = "concat(statefp, countyfp) AS county"


def get_survey_measures(survey_rows: DataFrame) -> dict[str, str]:
    """Map each survey measure column to its normalized name."""
    return {
        name: normalize_measure_name(name)
        for name in survey_rows.columns
        if name not in ("geo_id", "tract")
    }


def clean_survey(survey_rows: DataFrame) -> DataFrame:
    """Return each survey row's ``tract`` and an array of its cleaned ``values``, in measure order."""
    measures = get_survey_measures(survey_rows)
    raw_values = F.expr(f"array({', '.join(f'`{name}`' for name in measures)})")
    is_percent = F.expr(
        f"array({', '.join(str(name.startswith(PERCENT_PREFIX)) for name in measures.values())})"
    )
    values = F.zip_with(raw_values, is_percent, clean_survey_value)
    return survey_rows.select(
        tract_from_geo_id("geo_id").alias("tract"), values.alias("values")
    )


def unpivot_survey(survey_rows: DataFrame) -> DataFrame:
    """Unpivot the cleaned survey into rows of ``tract``, ``measure`` and ``value``."""
    measure_names = F.lit(list(get_survey_measures(survey_rows).values()))
    exploded = clean_survey(survey_rows).selectExpr(
        "tract", "posexplode(values) AS (place, value)"
    )
    return exploded.select(
        "tract", F.get(measure_names, "place").alias("measure"), "value"
    )


def find_duplicate_tracts(survey_rows: DataFrame) -> DataFrame:
    """Return duplicate tracts with their row count and number of distinct versions after cleaning."""
    count_exprs = F.expr("count(*) AS n_rows"), F.expr(
        "count(DISTINCT values) AS n_versions"
    )
    return (
        clean_survey(survey_rows)
        .filter("tract != ''")
        .groupBy("tract")
        .agg(*count_exprs)
        .filter("n_rows > 1")
    )


def refused_survey_rows(survey_rows: DataFrame) -> DataFrame:
    """Return the raw rows of duplicate tracts, with the tract code in ``repeated_tract``."""
    keyed = survey_rows.withColumn("repeated_tract", tract_from_geo_id("geo_id"))
    duplicates = (
        keyed.groupBy("repeated_tract")
        .count()
        .filter("count > 1 AND repeated_tract != ''")
    )
    return join_aggregate(keyed, duplicates, "repeated_tract", "left_semi")


def attach_measures(tract_shapes: DataFrame, survey_rows: DataFrame) -> DataFrame:
    """Return every tract with one column per measure, null unless the tract has exactly one survey row."""
    survey_by_tract = (
        without_size_estimate(clean_survey(survey_rows))
        .groupBy("tract")
        .agg(F.expr("if(count(*) = 1, any_value(values), NULL) AS values"))
    )
    measure_exprs = (
        f"values[{i}] AS `{name}`"
        for i, name in enumerate(get_survey_measures(survey_rows).values())
    )
    tracts = tract_shapes.withColumnRenamed("geoid", "tract").join(
        survey_by_tract, "tract", "left"
    )
    return tracts.selectExpr("tract", "statefp", "countyfp", *measure_exprs, "geom")


def with_region_flag(census: DataFrame, sources: DataFrame) -> DataFrame:
    """Add ``county`` and an ``in_region`` flag, true if the county matches any metro region source, active or not."""
    metro_counties = (
        sources.filter("msa")
        .selectExpr("fips AS county", "true AS in_region")
        .distinct()
    )
    return (
        census.selectExpr("*", COUNTY)
        .join(metro_counties, "county", "left")
        .fillna({"in_region": False})
    )


def region_totals(census: DataFrame, sources: DataFrame) -> DataFrame:
    """Return a single row with the metro region's working-age population for each group."""
    region_tracts = census.join(
        sources.filter("msa"), F.expr("fips = concat(statefp, countyfp)"), "left_semi"
    )
    return region_tracts.selectExpr(*(f"sum({name}) AS {name}" for name in WORKING_AGE))


def apportion_population(parcels: DataFrame, census: DataFrame) -> DataFrame:
    """Return the weighted parcels that match a tract, with its ``county`` and their share of its population.

    Columns ``pop_latinx`` to ``pop_all`` may be fractional or null. ``people`` is ``pop_all`` with nulls set to 0.
    """
    share_exprs = (
        f"tract_pct * {measure} AS pop_{group}"
        for group, measure in zip(GROUPS, WORKING_AGE)
    )
    joined = join_aggregate(
        parcels, census.selectExpr("tract", COUNTY, *WORKING_AGE), "tract"
    )
    return joined.selectExpr(*parcels.columns, "county", *share_exprs).selectExpr(
        "*", "coalesce(pop_all, 0D) AS people"
    )
