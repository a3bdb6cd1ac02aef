"""Clean and cast the campus list, and build the scenarios used to filter it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelreach.functions.campuses import (
    CAMPUS_TYPES,
    MATCH_ALL,
    FOUR_YEAR,
    scenario_campus_types,
    scenario_label,
    sector_code,
    scenario_sectors,
    zip5,
)
from parcelreach.functions.geo import point
from parcelreach.functions.text import decimal_number, null_if_empty, whole_number
from parcelreach.settings import STUDY_MINUTES, TRAVEL_MODES

SCENARIO_COLUMNS = ("sector", "campus_type", "travel_mode", "travel_minutes")
# Campus columns required by the analysis.
CAMPUS_COLUMNS = "campus_id unitid_ipeds opeid8 campus_name campus_type sector_code zip5 x y accuracyscore".split()


def clean_campuses(raw_campuses: DataFrame) -> DataFrame:
    """Parse the campus list's numeric columns and derive a location, five-digit postal code and sector code.

    All input columns are preserved, with unrecognized ones cast to string. Columns whose names collide with a derived
    column are prefixed with ``listed_``.
    """
    numeric_parsers = dict.fromkeys(("unitid_ipeds", "opeid8"), whole_number)
    numeric_parsers |= dict.fromkeys(
        ("latitude", "longitude", "accuracyscore"), decimal_number
    )
    derived = {"zip": ("zip5", zip5), "sector": ("sector_code", sector_code)}
    columns = [F.col("campus_id")]
    for name in (name for name in raw_campuses.columns if name != "campus_id"):
        value = null_if_empty(F.col(f"`{name.replace('`', '``')}`").cast("string"))
        is_reserved = name.lower() in (
            "x",
            "y",
            "zip5",
            "sector_code",
            "tract",
            "county",
            "county_name",
            "in_region",
        )
        columns.append(
            (numeric_parsers[name](value) if name in numeric_parsers else value).alias(
                "listed_" * is_reserved + name
            )
        )
        if name in derived:
            columns.append(derived[name][1](value).alias(derived[name][0]))
    location = point("longitude", "latitude")
    return raw_campuses.select(*columns).withColumns(
        {"x": location["x"], "y": location["y"]}
    )


def select_campuses(
    campuses: DataFrame, sector: str = MATCH_ALL, campus_type: str = MATCH_ALL
) -> DataFrame:
    """Filter campuses by a scenario's sector and campus type."""
    in_sector = F.array_contains(scenario_sectors(F.col("sector_code")), sector)
    return campuses.filter(
        in_sector & F.array_contains(scenario_campus_types("campus_type"), campus_type)
    )


def explode_scenarios(campuses: DataFrame) -> DataFrame:
    """Explode each row into one row per matching ``sector`` and ``campus_type`` combination (at most six)."""
    by_sector = campuses.withColumn(
        "sector", F.explode(scenario_sectors(F.col("sector_code")))
    )
    return by_sector.withColumn(
        "campus_type", F.explode(scenario_campus_types("campus_type"))
    )


def explode_modes(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``travel_mode``."""
    return df.selectExpr("*", f"explode(array{TRAVEL_MODES}) AS travel_mode")


def explode_trips(df: DataFrame, minutes: Sequence[int]) -> DataFrame:
    """Explode each row into one row per ``travel_mode`` and given ``travel_minutes`` value."""
    return explode_modes(df).withColumn(
        "travel_minutes", F.explode(F.lit(sorted(set(minutes))))
    )


def institutions(campuses: DataFrame) -> DataFrame:
    """Return the distinct non-null ``opeid8`` values."""
    return campuses.select("opeid8").dropna().distinct()


def scenarios(
    campuses: DataFrame, minutes: Sequence[int] = (STUDY_MINUTES,)
) -> DataFrame:
    """Return every ``scenario`` and its dimensions, including scenarios that match no campus."""
    default_sectors = campuses.sparkSession.sql(
        f"SELECT explode(array('{MATCH_ALL}', '{FOUR_YEAR}')) AS sector"
    )
    sectors = default_sectors.union(
        campuses.select(F.explode(scenario_sectors(F.col("sector_code"))))
    ).distinct()
    combinations = sectors.selectExpr(
        "sector", f"explode(array{(MATCH_ALL, *CAMPUS_TYPES)}) AS campus_type"
    )
    return explode_trips(combinations, minutes).select(
        scenario_label().alias("scenario"), *SCENARIO_COLUMNS
    )


def with_scenario_counts(
    scenario_grid: DataFrame, campus_isochrones: DataFrame
) -> DataFrame:
    """Add ``campuses`` and ``with_polygon`` counts to each scenario, using the output of ``attach_isochrones``."""
    count_exprs = F.expr("count(*) AS campuses"), F.expr(
        "count(file_path) AS with_polygon"
    )
    scenario_counts = (
        explode_scenarios(campus_isochrones)
        .groupBy(scenario_label().alias("scenario"))
        .agg(*count_exprs)
    )
    return scenario_grid.join(scenario_counts, "scenario", "left").fillna(
        0, ["campuses", "with_polygon"]
    )
