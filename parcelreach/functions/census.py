"""Parsing and normalization of census survey values and headers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelreach.functions.text import decimal_number, trim_whitespace

# Census notation for top-coded and bottom-coded median incomes.
OPEN_ENDED_VALUES = {"250,000+": 250000.0, "2,500-": 2500.0}
PERCENT_PREFIX = "pct_"


def normalize_measure_name(header: str) -> str:
    """Convert a column header to a measure name, replacing a leading 'percent_' with 'pct_'."""
    return (
        PERCENT_PREFIX + header.removeprefix("percent_")
        if header.startswith("percent_")
        else header
    )


def tract_from_geo_id(geo_id: Column | str) -> Column:
    """Extract the tract code that follows the last 'US'."""
    return F.substring_index(geo_id, "US", -1)


def clean_survey_value(cell: Column, is_percent: Column) -> Column:
    """Parse a cell as a number, with percentages as fractions. Suppressed values such as '-' or '(X)' become null."""
    open_ended_map = F.create_map(
        *(F.lit(item) for entry in OPEN_ENDED_VALUES.items() for item in entry)
    )
    numeric_text = F.when(is_percent, F.translate(cell, "$,%", "")).otherwise(
        F.translate(cell, "$,", "")
    )
    number = decimal_number(numeric_text) / F.when(is_percent, 100).otherwise(1)
    return F.coalesce(F.try_element_at(open_ended_map, trim_whitespace(cell)), number)
