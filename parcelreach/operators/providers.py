"""Build request parameters and parse responses for the four routing providers. This module sends no requests."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelreach.functions.evaluation import bind_once
from parcelreach.functions.geojson import geometry_to_geom, parse_json
from parcelreach.functions.text import decimal_number, whole_number
from parcelreach.operators.isochrones import (
    FEATURE_SCHEMA,
    POLYGON_KEY,
    polygon_path,
    with_validated_geom,
)
from parcelreach.settings import TRIAL_MINUTES, get_durations

REQUEST_KEY = ("provider", *POLYGON_KEY)


class ProviderConfig(NamedTuple):
    """A provider's API names for its supported travel modes, and the format of its other request parameters."""

    api_modes: dict[str, str]
    minutes: tuple[int, ...]
    departure: str | None
    cutoff_per_minute: int = 60
    longitude_first: bool = False


# The request parameters of each routing service.
PROVIDERS = {
    "otp": ProviderConfig(
        {"walk": "WALK", "transit": "TRANSIT,WALK"},
        get_durations(120),
        "01-15-2020 4:30pm",
    ),
    "mapbox": ProviderConfig(
        {"drive": "driving"},
        get_durations(60),
        None,
        cutoff_per_minute=1,
        longitude_first=True,
    ),
    "bing": ProviderConfig(
        {"walk": "walk", "drive": "drive"}, (TRIAL_MINUTES,), "1/15/2020 20:30Z"
    ),
    "traveltime": ProviderConfig(
        {"walk": "walking", "drive": "driving", "transit": "public_transport"},
        (TRIAL_MINUTES,),
        "2020-09-02T20:30:00Z",
    ),
}

_TRAVELTIME_BODY_SQL = """to_json(named_struct('departure_searches', array(named_struct(
    'id', concat_ws('-', unitid_ipeds, opeid8, travel_mode),
    'coords', named_struct('lat', y, 'lng', x),
    'transportation', named_struct('type', api_mode),
    'departure_time', departure,
    'travel_time', cutoff))))"""


def build_request_grid(campus_rows: DataFrame) -> DataFrame:
    """Build one request per required campus polygon, with the provider's parameters and optional JSON ``body``.

    IDs and coordinates are passed through as entered. Among rows with the same raw IDs, the first supplies the origin.
    """
    with_coordinates = campus_rows.withColumns(
        {"x": decimal_number("longitude"), "y": decimal_number("latitude")}
    )
    has_ids = (
        whole_number("unitid_ipeds").isNotNull() & whole_number("opeid8").isNotNull()
    )
    origins = (
        with_coordinates.filter(has_ids)
        .dropna(subset=["x", "y"])
        .groupBy("unitid_ipeds", "opeid8")
        .agg(F.expr("min(struct(campus_id, latitude, longitude, x, y)) AS first"))
    )
    requests = origins.selectExpr(
        "unitid_ipeds",
        "opeid8",
        "first.*",
        f"inline(array({', '.join(_build_request_templates())}))",
    )
    return requests.withColumn("file_path", polygon_path()).selectExpr(
        "file_path",
        "campus_id",
        "provider",
        "travel_mode",
        "travel_minutes",
        "if(longitude_first, longitude || ',' || latitude, latitude || ',' || longitude) AS origin",
        "api_mode",
        "cutoff",
        "departure",
        f"if(provider = 'traveltime', {_TRAVELTIME_BODY_SQL}, NULL) AS body",
    )


def exclude_existing_files(df: DataFrame, existing_files: DataFrame) -> DataFrame:
    """Return the rows whose ``file_path`` is not in ``existing_files``."""
    return df.join(existing_files.select("file_path"), "file_path", "left_anti")


def with_response_polygon(responses: DataFrame) -> DataFrame:
    """Add the ``geom`` parsed from each response body, or null. Also supports streaming DataFrames."""
    provider = F.col("provider")
    succeeded = F.expr("http_status = 200")
    geometry = (
        F.when(
            provider.isin("otp", "mapbox") & succeeded, _parse_first_feature_geometry()
        )
        .when(provider == "bing", _parse_lat_lon_geometry())
        .when((provider == "traveltime") & succeeded, _parse_shell_geometry())
    )
    decoded = bind_once(
        geometry,
        lambda value: geometry_to_geom(value, latitude_first=provider == "bing"),
    )
    return with_validated_geom(responses, decoded)


def select_new_polygon_responses(
    responses: DataFrame, existing_files: DataFrame
) -> DataFrame:
    """Return the earliest parsed response with a polygon for each missing file, with the ``properties`` to write."""
    valid_responses = responses.filter(
        r"geom IS NOT NULL AND unitid_ipeds RLIKE r'^[0-9]+\z' AND opeid8 RLIKE r'^[0-9]+\z'"
    )
    properties_sql = "if(provider = 'otp', get_json_object(body, '$.features[0].properties'), NULL) AS properties"
    earliest_responses = valid_responses.groupBy(polygon_path().alias("file_path")).agg(
        F.expr(
            f"min_by(struct(response_id, geom, {properties_sql}), struct(received_at, response_id)) AS reply"
        )
    )
    return exclude_existing_files(earliest_responses, existing_files).select(
        "file_path", "reply.*"
    )


def failed_replies(responses: DataFrame) -> DataFrame:
    """Return the parsed responses that failed, with status and error message. Polls of healthy jobs are excluded."""
    job_error_sql = (
        "get_json_object(body, '$.resourceSets[0].resources[0].errorMessage')"
    )
    message_sql = f"""coalesce(
        nullif({job_error_sql}, ''), get_json_object(body, '$.message'),
        CASE WHEN http_status IS NULL THEN 'timed out' WHEN http_status = 200 THEN 'no polygon' ELSE body END)"""
    failures = responses.filter(
        f"geom IS NULL AND (provider = 'bing' AND {job_error_sql} = '') IS NOT TRUE"
    )
    return failures.selectExpr(
        "response_id", *REQUEST_KEY, "http_status", f"{message_sql} AS message"
    ).distinct()


def _build_request_templates() -> list[str]:
    return [
        f"""struct('{name}' AS provider, '{mode}' AS travel_mode, {minutes} AS travel_minutes,
            '{api_mode}' AS api_mode, {minutes * provider.cutoff_per_minute} AS cutoff,
            nullif('{provider.departure or ""}', '') AS departure, {provider.longitude_first} AS longitude_first)"""
        for name, provider in PROVIDERS.items()
        for mode, api_mode in provider.api_modes.items()
        for minutes in provider.minutes
    ]


def _extract_body_json(path: str) -> Column:
    """Extract the JSON text at ``path`` from a complete response body. Other fields may have any schema."""
    root_field, bracket, subpath = path.partition("[")
    return F.get_json_object(
        parse_json("body", f"{root_field}:string")[root_field], f"${bracket}{subpath}"
    )


def _ring_to_polygon(ring: Column) -> Column:
    rings = F.when(ring.startswith("["), F.format_string("[%s]", ring))
    return F.struct(F.lit("Polygon").alias("type"), rings.alias("coordinates"))


def _parse_first_feature_geometry() -> Column:
    first_feature = F.get(parse_json("body", "features:array<string>")["features"], 0)
    return F.from_json(first_feature, f"struct<{FEATURE_SCHEMA}>")["geometry"]


def _parse_lat_lon_geometry() -> Column:
    return _ring_to_polygon(
        _extract_body_json("resourceSets[0].resources[0].polygons[0].coordinates[0]")
    )


def _parse_shell_geometry() -> Column:
    vertices = F.from_json(
        _extract_body_json("results[0].shapes[0].shell"),
        "array<struct<lat:double,lng:double>>",
    )
    return _ring_to_polygon(
        F.to_json(
            F.transform(vertices, lambda vertex: F.array(vertex["lng"], vertex["lat"]))
        )
    )
