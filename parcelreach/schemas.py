"""Explicit schemas of the raw inputs. Schema inference is never used."""

from pyspark.sql.types import ArrayType, DoubleType, StructType

from parcelreach.settings import (
    ADULT_TOTAL,
    DEGREE_HOLDERS,
    POVERTY_BANDS,
    POVERTY_TOTAL,
    WORKING_AGE,
)

# Polygons > rings (shell first, then holes) > vertices. x is the longitude and y the latitude.
GEOM = "array<array<array<struct<x:double,y:double>>>>"
GEOM_TYPE = ArrayType(
    ArrayType(ArrayType(StructType().add("x", DoubleType()).add("y", DoubleType())))
)

# The projections accepted for layers in the source_archives table. Any other is rejected there.
ARCHIVED_PROJECTIONS = "geographic lambert web_mercator"

_SURVEY_COLUMNS = (
    "geo_id",
    "tract",
    *WORKING_AGE,
    POVERTY_TOTAL,
    *POVERTY_BANDS,
    ADULT_TOTAL,
    *DEGREE_HOLDERS,
    "median_income",
    "percent_uninsured",
    "pct_no_vehicle",
)

INPUT_SCHEMAS = {
    "county_sources": (
        "src string, active boolean, msa boolean, fips string, id_field string, id_pad int, "
        "use_code_field string, has_roll boolean, roll_id_column string, roll_code_column string, "
        "code_rule string"
    ),
    "parcel_shapes": f"shape_id bigint, src string, raw_id string, use_code string, geom {GEOM}",
    "roll_lines": "src string, file_name string, layout string, line_no bigint, line_text string",
    "tract_shapes": f"geoid string, statefp string, countyfp string, geom {GEOM}",
    "survey_rows": ", ".join(f"{name} string" for name in _SURVEY_COLUMNS),
    "campus_rows": (
        "campus_id bigint, unitid_ipeds string, opeid8 string, campus_name string, street string, "
        "zip string, sector string, campus_type string, latitude string, longitude string, "
        "accuracyscore string"
    ),
    "isochrone_files": "file_path string, geojson string, written_at timestamp",
    "provider_responses": (
        "response_id bigint, provider string, unitid_ipeds string, opeid8 string, travel_mode string, "
        "travel_minutes int, http_status int, body string, received_at timestamp"
    ),
    "source_archives": (
        "archive_name string, layer_kind string, src string, fetched_at timestamp, zip_bytes binary"
    ),
}
