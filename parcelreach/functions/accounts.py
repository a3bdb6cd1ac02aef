"""Normalization of tax account IDs and land-use codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelreach.functions.text import (
    extract_digits,
    null_if_empty,
    trim_whitespace,
    whole_number,
)

ROLL_ID_WIDTH = 13
DEFAULT_SHAPE_ID_WIDTH = 20

# Residential land-use codes: A is single-family, B is multifamily, and F1M, M1 and M3 are mobile homes.
STANDARD_CODE_PATTERN = r"^(?:A|B|(?:F1M|M1|M3)\z)"
# Residential codes for counties that use the 'any_m' rule.
ANY_M_CODE_PATTERN = "^[ABM]"
# Residential codes accepted from a parcel layer attribute.
LAYER_CODE_PATTERN = "^[AB]"
MULTIFAMILY_PREFIX = "B"


def normalize_shape_tax_id(raw_id: Column | str, width: Column | str) -> Column:
    """Extract the digits of a shape's account ID and zero-pad or truncate them to the county's width."""
    return F.lpad(
        extract_digits(raw_id), F.coalesce(width, F.lit(DEFAULT_SHAPE_ID_WIDTH)), "0"
    )


def normalize_roll_tax_id(raw_id: Column | str) -> Column:
    """Extract the digits of a tax roll account ID and zero-pad them without truncating."""
    digits = extract_digits(raw_id)
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(ROLL_ID_WIDTH)), "0")


def normalize_account_number(raw_id: Column | str) -> Column:
    """Extract digits and strip leading zeros to compare IDs of unknown width. An all-zero ID becomes '0'."""
    return F.regexp_replace(extract_digits(raw_id), "^0+(?=[0-9])", "")


def use_code(raw_code: Column | str) -> Column:
    """Trim and uppercase a tax roll land-use code, returning null if it is empty."""
    return null_if_empty(F.upper(trim_whitespace(raw_code)))


def normalize_layer_use_code(raw_code: Column | str) -> Column:
    """Trim space padding from a layer's land-use code and uppercase it."""
    return F.upper(F.trim(raw_code))


def is_residential(code: Column, code_rule: Column) -> Column:
    """Check whether a normalized tax roll code is residential under the county's rule."""
    return F.when(code_rule == "any_m", code.rlike(ANY_M_CODE_PATTERN)).otherwise(
        code.rlike(STANDARD_CODE_PATTERN)
    )


def parse_units(text: Column | str) -> Column:
    """Parse the number of dwelling units, defaulting to 1 if parsing fails."""
    return F.coalesce(whole_number(text), F.lit(1))
