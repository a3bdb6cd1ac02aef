"""Data quality checks for inputs and outputs. Each returns its findings as rows without failing the job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelreach.functions.campuses import scenario_minutes, scenario_series
from parcelreach.operators.campuses import explode_modes
from parcelreach.operators.census import with_region_flag
from parcelreach.operators.geometry import with_outside_point_count
from parcelreach.operators.isochrones import CAMPUS_ID_COLUMNS, with_file_geom
from parcelreach.operators.skew import join_aggregate
from parcelreach.settings import WORKING_AGE_TOTAL

# In degrees (about 0.1 mm). Allows for coordinate rounding by providers.
BORDER_TOLERANCE = 1e-9
_COMPARISON_DECIMALS = 9


def audit_roll_matches(
    shapes: DataFrame, records: DataFrame, sources: DataFrame
) -> DataFrame:
    """Report tax id match counts and join cardinality between shapes and records for each given source.

    Both sides are counted per id in a single aggregation, which avoids running the join itself.
    """
    combined = shapes.selectExpr("src", "tax_id", "true AS is_shape").union(
        records.selectExpr("src", "tax_id", "false")
    )
    count_exprs = F.expr("count_if(is_shape) AS shapes"), F.expr(
        "count_if(NOT is_shape) AS records"
    )
    metric_exprs = {
        "ids_matched": "count_if(tax_id IS NOT NULL AND shapes > 0 AND records > 0)",
        "ids_shape_only": "count_if(tax_id IS NOT NULL AND records = 0)",
        "ids_roll_only": "count_if(tax_id IS NOT NULL AND shapes = 0)",
        "shapes_without_id": "sum(if(tax_id IS NULL, shapes, 0))",
        "records_without_id": "sum(if(tax_id IS NULL, records, 0))",
        "joined_rows": "sum(if(tax_id IS NULL, 0, shapes * records))",
    }
    id_counts = combined.groupBy("src", "tax_id").agg(*count_exprs)
    source_metrics = id_counts.groupBy("src").agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in metric_exprs.items())
    )
    return sources.select("src").join(source_metrics, "src", "left").fillna(0)


def reconcile_population(
    parcels: DataFrame, census: DataFrame, sources: DataFrame
) -> DataFrame:
    """Report each county's census population, the amount allocated to parcels, and that lost in unweighted tracts."""
    weights = parcels.groupBy("tract").agg(F.expr("sum(tract_pct) AS weight"))
    tracts = with_region_flag(census, sources).withColumnRenamed(
        WORKING_AGE_TOTAL, "people"
    )
    metric_exprs = (
        "count(*) AS tracts",
        "count_if(people IS NULL) AS tracts_unknown",
        "coalesce(sum(people), 0D) AS census_people",
        "coalesce(sum(weight * people), 0D) AS placed_people",
        "coalesce(sum(if(weight IS NULL, people, NULL)), 0D) AS lost_people",
    )
    return (
        tracts.join(weights, "tract", "left")
        .groupBy("county", "in_region")
        .agg(*map(F.expr, metric_exprs))
    )


def find_nesting_violations(campuses: DataFrame, polygons: DataFrame) -> DataFrame:
    """Return polygons with shell vertices outside the next longer duration's polygon for the same campus and mode."""
    window_sql = (
        "OVER (PARTITION BY unitid_ipeds, opeid8, travel_mode ORDER BY travel_minutes)"
    )
    pairs = polygons.selectExpr(
        *CAMPUS_ID_COLUMNS,
        "travel_mode",
        "travel_minutes",
        "flatten(array_compact(transform(geom, rings -> get(rings, 0)))) AS shells",
        f"lead(travel_minutes) {window_sql} AS next_minutes",
        f"lead(geom) {window_sql} AS geom",
    )
    outside_counts = with_outside_point_count(
        pairs.filter("next_minutes IS NOT NULL"), "shells", BORDER_TOLERANCE
    )
    return campuses.join(
        outside_counts.filter("outside > 0"), list(CAMPUS_ID_COLUMNS)
    ).selectExpr(
        "campus_id",
        "travel_mode",
        "travel_minutes",
        "next_minutes",
        "points AS vertices",
        "outside AS escaped",
    )


def audit_campus_polygons(campuses: DataFrame, named_files: DataFrame) -> DataFrame:
    """Return the first failed polygon check, or 'ok', per campus and mode, given files of a single duration."""
    join_keys = [*CAMPUS_ID_COLUMNS, "travel_mode"]
    preferred_geom = F.expr("max_by(geom, if(geom IS NULL, NULL, file_path)) AS geom")
    files = (
        with_file_geom(named_files)
        .groupBy(*join_keys)
        .agg(preferred_geom, F.expr("count(*) AS files"))
    )
    joined = join_aggregate(explode_modes(campuses), files, join_keys, "left")
    with_location = joined.selectExpr(
        "*", "if(x IS NULL, NULL, array(struct(x, y))) AS location"
    )
    finding_sql = """CASE WHEN unitid_ipeds IS NULL OR opeid8 IS NULL THEN 'no_ids' WHEN files IS NULL THEN 'no_file'
        WHEN geom IS NULL THEN 'bad_file' WHEN x IS NULL THEN 'no_location' WHEN outside > 0 THEN 'outside'
        ELSE 'ok' END AS finding"""
    return with_outside_point_count(
        with_location, "location", BORDER_TOLERANCE
    ).selectExpr("campus_id", "travel_mode", finding_sql)


def check_report_monotonicity(lines: DataFrame, minutes: Sequence[int]) -> DataFrame:
    """Check that each report series covers all durations and that row counts never decrease with duration.

    ``lines`` has one row per line of a scenario report, with its ``family``, ``scenario`` and ``line_no``.
    """
    row_counts = lines.groupBy("family", "scenario").agg(
        F.expr("count_if(line_no > 1) AS data_rows")
    )
    columns = {f"rows_{duration}": duration for duration in sorted(minutes)}
    names = list(columns)
    monotonic_sql = " AND ".join(
        f"{shorter} <= {longer}" for shorter, longer in zip([names[0], *names], names)
    )
    return (
        row_counts.withColumn("minutes", scenario_minutes("scenario"))
        .groupBy("family", scenario_series("scenario").alias("series"))
        .agg(
            *(
                F.expr(f"max(if(minutes = {duration}, data_rows, NULL)) AS {name}")
                for name, duration in columns.items()
            )
        )
        .selectExpr("*", f"({monotonic_sql}) IS TRUE AS passed")
    )


def find_duplicate_reports(lines: DataFrame) -> DataFrame:
    """Return each file with the ``first_file`` and number of ``copies`` among files identical after rounding.

    Files are compared by a 128-bit digest of their numbered lines, which avoids collecting any file in one task.
    """
    normalize_sql = f"coalesce(string(round(try_cast(field AS double), {_COMPARISON_DECIMALS}) + 0D), field)"
    normalized = lines.selectExpr(
        "file_name",
        "line_no",
        f"array_join(transform(fields, field -> {normalize_sql}), '\\t') AS text",
    )
    digest_sql = ", ".join(
        f"bit_xor(xxhash64({seed}, line_no, text))" for seed in (1, 2)
    )
    file_digests = normalized.groupBy("file_name").agg(
        F.expr(f"struct({digest_sql}) AS content")
    )
    groups = file_digests.groupBy("content").agg(
        F.expr("min(file_name) AS first_file"), F.expr("count(*) AS copies")
    )
    return join_aggregate(file_digests, groups, "content").drop("content")
