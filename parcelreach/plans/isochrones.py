"""Jobs that plan requests for, extract, load and validate isochrones (travel-time polygons)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelreach.functions.geo import vertices
from parcelreach.operators import isochrones, providers
from parcelreach.operators.audits import find_nesting_violations, audit_campus_polygons
from parcelreach.operators.coverage import covered_area, compute_provider_overlap
from parcelreach.operators.geometry import simplify_polygons
from parcelreach.operators.isochrones import (
    CAMPUS_ID_COLUMNS,
    POLYGON_KEY,
    TRIP_COLUMNS,
)
from parcelreach.plans.study import Study, record_loaded_minutes
from parcelreach.settings import (
    MAX_MINUTES,
    STUDY_MINUTES,
    TRIAL_MINUTES,
    get_durations,
)
from parcelreach.sources.merges import upsert
from parcelreach.sources.raw_files import with_geojson, write_geojson
from parcelreach.sources.tables import read_table
from parcelreach.sources.warehouse import Warehouse
from parcelreach.workspace import checkpoint, run_in_parallel

# In degrees; about 50 metres.
SIMPLIFY_TOLERANCE = 0.0005


def plan_requests(
    campus_rows: DataFrame, files: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite ``pending_requests`` with the requests that have no file yet, partitioned by provider."""
    pending = providers.exclude_existing_files(
        providers.build_request_grid(campus_rows), files
    )
    return warehouse.replace("pending_requests", pending, partition_by="provider")


def harvest_isochrones(
    responses: DataFrame, files: DataFrame, output_dir: str, warehouse: Warehouse
) -> DataFrame:
    """Write a GeoJSON file to ``output_dir`` for each request that has a successful response and is not in ``files``.

    Existing files are never overwritten, so an interrupted run is safe to retry. Failed responses are written to
    ``failed_replies``. Returns the new files, read back as a DataFrame, each with its ``response_id``.
    """
    parsed_responses = checkpoint(providers.with_response_polygon(responses))
    new_responses, _ = run_in_parallel(
        warehouse.spark,
        lambda: checkpoint(
            providers.select_new_polygon_responses(parsed_responses, files)
        ),
        lambda: warehouse.replace(
            "failed_replies", providers.failed_replies(parsed_responses)
        ),
    )
    write_geojson(new_responses, output_dir, replace=False)
    return with_geojson(new_responses.select("file_path", "response_id"), output_dir)


def load_isochrones(
    files: DataFrame,
    campuses: DataFrame,
    warehouse: Warehouse,
    max_minutes: int = STUDY_MINUTES,
) -> DataFrame:
    """Upsert the preferred providers' polygons into ``isochrones`` and return them joined to the campus rows.

    A valid file replaces its campus's polygon. Other polygons are retained, unless their mode and duration has no
    files at all, in which case they are deleted. Polygons are keyed by campus ids, so they remain valid when the
    campus list is reordered.
    """
    minutes = get_durations(max_minutes)
    preferred_files = isochrones.filter_preferred_files(files, minutes)
    polygons = isochrones.load_valid_polygons(preferred_files).join(
        campuses, list(CAMPUS_ID_COLUMNS), "left_semi"
    )
    to_delete = None
    if warehouse.has("isochrones"):
        existing = warehouse.read("isochrones").filter(
            F.col("travel_minutes").isin(*minutes)
        )
        to_delete = existing.join(
            preferred_files.select(*TRIP_COLUMNS).distinct(),
            list(TRIP_COLUMNS),
            "left_anti",
        )
    upsert(
        warehouse,
        "isochrones",
        polygons,
        POLYGON_KEY,
        to_delete,
        partition_by="travel_mode",
    )
    record_loaded_minutes(warehouse, minutes)
    campus_isochrones = isochrones.attach_isochrones(
        campuses, warehouse.read("isochrones"), minutes
    )
    return campus_isochrones.select(
        "campus_id", *TRIP_COLUMNS, "provider", "file_path", "geom"
    )


def isochrone_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending isochrone requests with each provider's parameters."""
    study = Study(spark, data_dir)
    return plan_requests(
        study.table("campus_rows"),
        study.table("isochrone_files"),
        Warehouse.scratch(spark),
    ).drop("body")


def response_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the polygon from each provider response that contains one."""
    responses = providers.with_response_polygon(
        read_table(spark, data_dir, "provider_responses")
    )
    return (
        responses.filter("geom IS NOT NULL")
        .select("response_id", "provider", "geom")
        .dropDuplicates(["response_id"])
    )


def provider_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed provider responses with their status and message."""
    return providers.failed_replies(
        providers.with_response_polygon(
            read_table(spark, data_dir, "provider_responses")
        )
    )


def isochrone_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write new polygon files from the logged responses and read them back."""
    study = Study(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    files = harvest_isochrones(
        study.table("provider_responses"),
        study.table("isochrone_files"),
        warehouse.path("polygons"),
        warehouse,
    )
    return isochrones.with_file_geom(files).select("file_path", "response_id", "geom")


def isochrone_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every polygon file with the keys parsed from its name, its geometry, and whether both are valid."""
    return isochrones.validate_polygon_files(_files(spark, data_dir))


def isochrone_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polygon files with identical content, such as a transit polygon that duplicates the walking one."""
    return isochrones.find_duplicate_files(_files(spark, data_dir))


def isochrone_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each valid polygon for mapping and report its vertex counts before and after."""
    vertex_count = F.size(vertices()).cast("bigint")
    valid = (
        isochrones.validate_polygon_files(_files(spark, data_dir))
        .filter("status = 'ok'")
        .withColumn("vertices_before", vertex_count)
    )
    simplified = simplify_polygons(valid, SIMPLIFY_TOLERANCE)
    return simplified.select(
        "file_path", "vertices_before", vertex_count.alias("vertices_after"), "geom"
    )


def isochrone_nesting_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find isochrones that are not contained in the same campus's isochrone for the next longer duration."""
    study = Study(spark, data_dir)
    return find_nesting_violations(
        study.campuses, study.polygons(get_durations(MAX_MINUTES))
    )


def campus_polygon_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each campus and mode is included in the analysis with a valid polygon, and the reason if not."""
    study = Study(spark, data_dir)
    return audit_campus_polygons(
        study.campuses,
        isochrones.filter_preferred_files(
            study.table("isochrone_files"), [STUDY_MINUTES]
        ),
    )


def service_area_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area covered by at least one campus's isochrone, per mode and duration."""
    return covered_area(Study(spark, data_dir).isochrones(get_durations(MAX_MINUTES)))


def provider_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between the trial and preferred providers' polygons, to support provider selection."""
    comparable_files = isochrones.with_file_keys(_files(spark, data_dir)).filter(
        f"travel_minutes = {TRIAL_MINUTES}"
    )
    return compute_provider_overlap(isochrones.load_valid_polygons(comparable_files))


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "isochrone_files")
