"""Validate isochrone (travel-time polygon) files and join them to campuses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelreach.functions.evaluation import (
    evaluate_columns_once,
    expand_struct_once,
    bind_once,
)
from parcelreach.functions.geo import has_geom
from parcelreach.functions.geojson import geometry_to_geom, parse_json
from parcelreach.operators.campuses import explode_trips
from parcelreach.operators.skew import join_aggregate
from parcelreach.settings import (
    PREFERRED_PROVIDER,
    TRAVEL_MODES,
    TRIAL_MINUTES,
    TRIAL_PROVIDERS,
)
from parcelreach.workspace import without_size_estimate

CAMPUS_ID_COLUMNS = ("unitid_ipeds", "opeid8")
TRIP_COLUMNS = ("travel_mode", "travel_minutes")
POLYGON_KEY = (*CAMPUS_ID_COLUMNS, *TRIP_COLUMNS)
FEATURE_SCHEMA = "geometry:struct<type:string,coordinates:string>"

_STEM_PATTERN = f"[0-9]{{1,18}}-[0-9]{{1,18}}-({'|'.join(TRAVEL_MODES)})"
_TIMED_PATH_PATTERN = f"({'|'.join(sorted(set(PREFERRED_PROVIDER.values())))})/{_STEM_PATTERN}-[0-9]{{1,9}}"
_TRIAL_PATH_PATTERN = f"({'|'.join(TRIAL_PROVIDERS)})/{_STEM_PATTERN}"
_VALID_PATH_PATTERN = rf"^({_TIMED_PATH_PATTERN}|{_TRIAL_PATH_PATTERN})\.geojson\z"


def polygon_path() -> Column:
    """Build a request's file path: provider/unitid-opeid-mode-minutes.geojson. Trial providers omit the minutes."""
    minutes_sql = f"if(provider IN {TRIAL_PROVIDERS}, NULL, string(travel_minutes))"
    return F.expr(
        f"provider || '/' || concat_ws('-', unitid_ipeds, opeid8, travel_mode, {minutes_sql}) || '.geojson'"
    )


def preferred_provider() -> Column:
    """Return the preferred isochrone provider for a row's ``travel_mode``."""
    when_clauses = " ".join(
        f"WHEN '{mode}' THEN '{provider}'"
        for mode, provider in PREFERRED_PROVIDER.items()
    )
    return F.expr(f"CASE travel_mode {when_clauses} END")


def with_file_keys(files: DataFrame) -> DataFrame:
    """Add the provider, campus ids, mode and minutes parsed from ``file_path``; all null for an invalid path."""
    keys_sql = f"""struct(
        words[0] AS provider, bigint(words[1]) AS unitid_ipeds, bigint(words[2]) AS opeid8, words[3] AS travel_mode,
        coalesce(try_cast(words[4] AS int), {TRIAL_MINUTES}) AS travel_minutes)"""
    tokenized = files.selectExpr(
        "*",
        f"if(file_path RLIKE r'{_VALID_PATH_PATTERN}', split(file_path, '[/.-]'), NULL) AS words",
    )
    return tokenized.select(
        "*", expand_struct_once(F.expr(f"if(words IS NULL, NULL, {keys_sql})"))
    ).drop("words")


def with_validated_geom(df: DataFrame, parsed_geom: Column) -> DataFrame:
    """Add ``parsed_geom`` as ``geom``; null if it is empty or any coordinate is not a number."""
    return df.select("*", evaluate_columns_once(geom=parsed_geom)).withColumn(
        "geom", F.when(has_geom(), F.col("geom"))
    )


def with_file_geom(files: DataFrame) -> DataFrame:
    """Replace the ``geojson`` Feature text with its parsed ``geom``; null if it isn't a well-formed polygon."""
    parsed_geom = bind_once(
        parse_json("geojson", FEATURE_SCHEMA)["geometry"], geometry_to_geom
    )
    return with_validated_geom(files, parsed_geom).drop("geojson")


def validate_polygon_files(files: DataFrame) -> DataFrame:
    """Return every file with its keys, its polygon and a ``status`` of 'ok', 'bad_name' or 'bad_geometry'."""
    keyed_files = with_file_keys(files).withColumn(
        "geojson", F.expr("if(provider IS NULL, NULL, geojson)")
    )
    status_sql = "CASE WHEN provider IS NULL THEN 'bad_name' WHEN geom IS NULL THEN 'bad_geometry' ELSE 'ok' END"
    return with_file_geom(keyed_files).selectExpr(
        "file_path", f"{status_sql} AS status", "provider", *POLYGON_KEY, "geom"
    )


def filter_preferred_files(
    files: DataFrame, minutes: Sequence[int], modes: Sequence[str] = TRAVEL_MODES
) -> DataFrame:
    """Keep the preferred providers' files for the given trips, filtering by path before any file is opened."""
    files = files.filter(
        F.col("file_path").rlike(
            rf"-({'|'.join(modes)})-0*({'|'.join(map(str, minutes))})\.geojson"
        )
    )
    is_requested = F.col("travel_minutes").isin(*minutes) & F.col("travel_mode").isin(
        *modes
    )
    return with_file_keys(files).filter(
        is_requested & (F.col("provider") == preferred_provider())
    )


def load_valid_polygons(keyed_files: DataFrame) -> DataFrame:
    """Return one valid polygon per provider, campus ids and trip, from files whose keys are already parsed."""
    return dedupe_by_file_path(with_file_geom(keyed_files).filter("geom IS NOT NULL"))


def dedupe_by_file_path(polygons: DataFrame) -> DataFrame:
    """Deduplicate polygons whose file names differ only in leading zeros, keeping the path that sorts last."""
    aggregates = F.expr("max(file_path) AS file_path"), F.expr(
        "max_by(geom, file_path) AS geom"
    )
    return polygons.groupBy("provider", *POLYGON_KEY).agg(*aggregates)


def join_campus_polygons(campuses: DataFrame, polygons: DataFrame) -> DataFrame:
    """Inner join campuses to polygons on both campus id columns."""
    return without_size_estimate(campuses).join(
        without_size_estimate(polygons), list(CAMPUS_ID_COLUMNS)
    )


def attach_isochrones(
    campuses: DataFrame, polygons: DataFrame, minutes: Sequence[int]
) -> DataFrame:
    """Return one row per campus row, mode and duration; ``file_path`` and ``geom`` are null if no isochrone matches."""
    trips = explode_trips(campuses, minutes).withColumn(
        "provider", preferred_provider()
    )
    return join_aggregate(trips, polygons, ["provider", *POLYGON_KEY], "left")


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find files with identical content, ignoring line endings. Digests are shuffled instead of the content."""
    contents = files.select(
        "file_path", F.regexp_replace("geojson", r"\r\n?", "\n").alias("text")
    )
    # The second digest guards against crafted MD5 collisions.
    digests = contents.select(
        "file_path", evaluate_columns_once(md5=F.md5("text"), check=F.xxhash64("text"))
    )
    groups = digests.groupBy("md5", "check").agg(
        F.expr("min(file_path) AS first_path"), F.expr("count(*) AS copies")
    )
    duplicates = join_aggregate(digests, groups.filter("copies > 1"), ["md5", "check"])
    return duplicates.select("file_path", "first_path", "copies", "md5")
