"""Column expressions for campus attributes and the scenarios that filter on them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replacements that convert a lowercase sector name to its code, applied in this order.
SECTOR_ABBREVIATIONS = (
    ("private", "priv"),
    ("public", "pub"),
    ("2-year", "2y"),
    ("4-year", "4y"),
    ("not-for-profit", "nonprofit"),
    ("for-profit", "forprofit"),
    (" ", ""),
)
MATCH_ALL = "all"
FOUR_YEAR = "4yr"
FOUR_YEAR_CODES = ("privnonprofit4y", "pub4y")
CAMPUS_TYPES = ("main", "branch")


def sector_code(sector: Column | str) -> Column:
    """'Public 2-year' becomes 'pub2y'."""
    code = F.lower(sector)
    for term, abbreviation in SECTOR_ABBREVIATIONS:
        code = F.replace(code, F.lit(term), F.lit(abbreviation))
    return code


def zip5(postal_code: Column | str) -> Column:
    """Return the first five characters of a postal code."""
    return F.substring(postal_code, 1, 5)


def scenario_sectors(code: Column) -> Column:
    """Return the scenario sectors that match a campus: 'all', its own code and, if applicable, '4yr'."""
    return (
        F.when(
            code.isin(*FOUR_YEAR_CODES),
            F.array(F.lit(MATCH_ALL), code, F.lit(FOUR_YEAR)),
        )
        .when(~code.isin("", MATCH_ALL, FOUR_YEAR), F.array(F.lit(MATCH_ALL), code))
        .otherwise(F.lit([MATCH_ALL]))
    )


def scenario_campus_types(campus_type: Column | str) -> Column:
    """Return the scenario campus types that match a campus: 'all', plus 'main' or 'branch' (case-insensitive)."""
    lower_type = F.lower(campus_type)
    return F.when(
        lower_type.isin(*CAMPUS_TYPES), F.array(F.lit(MATCH_ALL), lower_type)
    ).otherwise(F.lit([MATCH_ALL]))


def scenario_label() -> Column:
    """Build a row's scenario label, such as '4yr_main_drive_30'."""
    return F.concat_ws(
        "_",
        "sector",
        "campus_type",
        "travel_mode",
        F.col("travel_minutes").cast("string"),
    )


def scenario_series(label: Column | str) -> Column:
    """Strip the duration suffix from a scenario label."""
    return F.regexp_replace(label, r"_[0-9]+\z", "")


def scenario_minutes(label: Column | str) -> Column:
    """Extract the duration in minutes from the end of a scenario label."""
    return F.substring_index(label, "_", -1).try_cast("int")
