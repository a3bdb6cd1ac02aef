"""Build weighted residential parcels from county shapes and tax roll records.

The result depends on the order of the steps: join, deduplicate, drop oversize parcels, assign tracts, compute weights.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelreach.functions.accounts import (
    LAYER_CODE_PATTERN,
    MULTIFAMILY_PREFIX,
    normalize_layer_use_code,
    normalize_shape_tax_id,
)
from parcelreach.functions.evaluation import evaluate_columns_once
from parcelreach.operators.geometry import with_measures
from parcelreach.operators.skew import join_aggregate, salt_join_inputs, salted_join
from parcelreach.operators.spatial_join import PolygonIndex
from parcelreach.settings import MAX_PARCEL_AREA
from parcelreach.workspace import snapshot

ACCOUNT_KEY = ("src", "tax_id")
# The deduplication key, and the columns that rank parcels within a group of duplicates.
DUPLICATE = ("tax_id", "geohash")
PARCEL = ("src", "shape_id")
SHAPES_PER_SLICE = 1000


def identify_shapes(
    shapes: DataFrame, sources: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join shapes to their source settings, add ``tax_id`` and ``has_roll``, and normalise ``use_code``."""
    settings = sources.selectExpr("src", "id_pad", "has_roll IS TRUE AS has_roll")
    identified = shapes.join(settings, "src", how).select(
        "*", evaluate_columns_once(tax_id=normalize_shape_tax_id("raw_id", "id_pad"))
    )
    return identified.withColumn("use_code", normalize_layer_use_code("use_code")).drop(
        "raw_id", "id_pad"
    )


def possible_homes(shapes: DataFrame) -> DataFrame:
    """Keep identified shapes with a tax id to look up or, if the county has no roll, a residential layer code."""
    return shapes.filter(
        f"if(has_roll, tax_id IS NOT NULL, use_code RLIKE '{LAYER_CODE_PATTERN}')"
    )


def select_residential_parcels(
    shapes: DataFrame, records: DataFrame, on: Sequence[str] = ACCOUNT_KEY
) -> DataFrame:
    """Return the identified shapes that are residential, with their ``use_code`` and ``units``.

    Counties with a roll produce one row per shape and matching residential record. Other counties are filtered on the
    layer's use code. A single left join handles both cases, so the shapes are read once.
    """
    roll_records = records.withColumnRenamed("use_code", "roll_code").withColumn(
        "has_roll", F.lit(True)
    )
    return (
        join_aggregate(possible_homes(shapes), roll_records, [*on, "has_roll"], "left")
        .filter("NOT has_roll OR roll_code IS NOT NULL")
        .withColumns(
            {
                "use_code": F.expr("coalesce(roll_code, use_code)"),
                "units": F.expr("coalesce(units, 1)"),
            }
        )
        .drop("roll_code", "has_roll")
    )


def join_all_records(
    shapes: DataFrame,
    records: DataFrame,
    on: Sequence[str] = ACCOUNT_KEY,
    shapes_per_slice: int = SHAPES_PER_SLICE,
) -> DataFrame:
    """Run ``select_residential_parcels`` on all records, salting the join to spread skewed accounts across tasks."""
    salted_inputs = salt_join_inputs(shapes, records, on, shapes_per_slice)
    return select_residential_parcels(*salted_inputs, on=(*on, "slice")).drop("slice")


def get_first_records(records: DataFrame, on: Sequence[str] = ACCOUNT_KEY) -> DataFrame:
    """Return each account's first record by file and line, with the account's record count as ``copies``."""
    first_record = F.expr("min(struct(file_name, line_no, use_code, units)) AS first")
    accounts = (
        records.filter("tax_id IS NOT NULL")
        .groupBy(*on)
        .agg(first_record, F.expr("count(*) AS copies"))
    )
    return accounts.select(*on, "first.*", "copies")


def build_candidate_parcels(
    shapes: DataFrame, accounts: DataFrame, on: Sequence[str] = ACCOUNT_KEY
) -> DataFrame:
    """Return residential parcels with their measures instead of their geometry, at most one row per shape.

    Only a shape's match with its account's first record can survive deduplication. Joining to ``accounts``, the output
    of ``get_first_records``, therefore avoids a many-to-many fan-out. Shapes with missing geometry are never
    deduplicated: each such row represents ``copies`` parcels.
    """
    measured = with_measures(possible_homes(shapes))
    measured = measured.select(
        *on, "shape_id", "has_roll", "use_code", "geohash", "area", "x", "y"
    )
    return select_residential_parcels(measured, accounts, on).fillna({"copies": 1})


def build_distinct_parcels(shapes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the deduplicated output of ``build_candidate_parcels``."""
    return dedupe_parcels(build_candidate_parcels(shapes, accounts))


def with_parcel_status(candidates: DataFrame, status_col: str = "place") -> DataFrame:
    """Label each stored candidate as 'displaced' (by a duplicate), 'oversize' or 'layer', in that order of precedence.

    Few parcels have duplicates, so the join usually doesn't need to shuffle the rest.
    """
    sort_key = F.struct(*PARCEL)
    groups = candidates.dropna(subset=DUPLICATE).groupBy(*DUPLICATE)
    duplicate_groups = (
        groups.agg(F.min(sort_key).alias("winner"), F.count("*").alias("rivals"))
        .filter("rivals > 1")
        .drop("rivals")
    )
    status = (
        F.when(sort_key > F.col("winner"), "displaced")
        .when(is_oversize(), "oversize")
        .otherwise("layer")
    )
    return (
        candidates.join(snapshot(duplicate_groups), list(DUPLICATE), "left")
        .withColumn(status_col, status)
        .drop("winner")
    )


def expand_account_records(
    parcels: DataFrame,
    records: DataFrame,
    shapes_per_slice: int = SHAPES_PER_SLICE,
    on: Sequence[str] = ACCOUNT_KEY,
) -> DataFrame:
    """Expand candidate parcels with missing geometry into one row per record of their account."""
    needs_expansion = F.expr("area IS NULL AND copies > 1")
    shapes = parcels.filter(needs_expansion).drop("use_code", "units", "copies")
    account_records = records.selectExpr(*on, "use_code", "units", "1L AS copies")
    return parcels.filter(~needs_expansion).unionByName(
        salted_join(shapes, account_records, on, shapes_per_slice)
    )


def dedupe_parcels(parcels: DataFrame) -> DataFrame:
    """Deduplicate parcels by tax id and geohash cell, within and across counties.

    The first row by ``src``, ``shape_id``, ``file_name`` and ``line_no`` is kept, as are all rows with a null tax id
    or geohash. ``copies`` becomes the group size, with each row weighted by its existing ``copies`` (default 1).
    """
    sort_cols = ["src", "shape_id", "file_name", "line_no"]
    passthrough_cols = [
        name
        for name in parcels.columns
        if name not in (*sort_cols, "tax_id", "geohash", "copies")
    ]
    weight_sql = "coalesce(copies, 1)" if "copies" in parcels.columns else "1"
    fallback_key = F.expr(
        "if(tax_id IS NULL OR geohash IS NULL, struct(shape_id, file_name, line_no), NULL)"
    )
    return (
        parcels.groupBy("tax_id", "geohash", fallback_key)
        .agg(
            F.expr(f"min(struct({', '.join(sort_cols + passthrough_cols)})) AS first"),
            F.expr(f"sum({weight_sql}) AS copies"),
        )
        .select("tax_id", "geohash", "first.*", "copies")
    )


def is_oversize(max_area: float = MAX_PARCEL_AREA) -> Column:
    """Check whether a parcel is too large to be fully residential. False for multifamily parcels and null areas."""
    return F.expr(
        f"(area > {max_area!r}D AND NOT startswith(use_code, '{MULTIFAMILY_PREFIX}')) IS TRUE"
    )


def drop_oversize(parcels: DataFrame, max_area: float = MAX_PARCEL_AREA) -> DataFrame:
    """Filter out oversize parcels."""
    return parcels.filter(~is_oversize(max_area))


def audit_oversize_removal(
    parcels: DataFrame, max_area: float = MAX_PARCEL_AREA
) -> DataFrame:
    """Count each county's parcels from ``build_distinct_parcels`` before and after ``drop_oversize``."""
    counts = (
        F.expr("sum(if(area IS NULL, copies, 1)) AS parcels_before"),
        F.count_if(is_oversize(max_area)).alias("parcels_removed"),
    )
    return (
        parcels.groupBy("src")
        .agg(*counts)
        .selectExpr("*", "parcels_before - parcels_removed AS parcels_after")
    )


def build_tract_index(tract_shapes: DataFrame) -> PolygonIndex:
    """Build the census tract index for ``assign_tracts``. Identical geometries collapse to the lowest ``geoid``."""
    outlines = tract_shapes.groupBy("geom").agg(
        F.expr("min(geoid) AS geoid"), F.expr("count(*) AS tracts")
    )
    return PolygonIndex(outlines)


def assign_tracts(points: DataFrame, tract_index: PolygonIndex) -> DataFrame:
    """Add ``tracts_touched`` and the lowest matching ``geoid`` as ``tract``, which breaks ties on boundaries."""
    return tract_index.summarize(
        points, tract="min(geoid)", tracts_touched="coalesce(sum(tracts), 0)"
    )


def with_area_weights(parcels: DataFrame) -> DataFrame:
    """Add ``tract_pct``, the parcel's share of its tract's residential area."""
    tract_areas = parcels.groupBy("tract").agg(F.expr("sum(area) AS tract_area"))
    joined = join_aggregate(parcels, tract_areas, "tract", "left")
    return joined.selectExpr(
        *parcels.columns, "try_divide(area, tract_area) AS tract_pct"
    )


def tract_land(parcels: DataFrame) -> DataFrame:
    """Aggregate ``parcels``, dwelling ``units`` and ``residential_area`` for each tract that has parcels."""
    totals = (
        "count(*) AS parcels",
        "try_sum(units) AS units",
        "sum(area) AS residential_area",
    )
    return (
        parcels.filter("tract IS NOT NULL").groupBy("tract").agg(*map(F.expr, totals))
    )


def with_use_class(shapes: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``use_class`` to identified shapes of any land use: the first character of the use code, or '?'.

    For counties with a roll, the code comes from the account's first record with a non-null ``use_code``.
    """
    roll_codes = get_first_records(records.filter("use_code IS NOT NULL")).selectExpr(
        *ACCOUNT_KEY, "use_code AS roll_code"
    )
    use_class_sql = "coalesce(nullif(left(if(has_roll, roll_code, use_code), 1), ''), '?') AS use_class"
    return join_aggregate(shapes, roll_codes, ACCOUNT_KEY, "left").selectExpr(
        *shapes.columns, use_class_sql
    )
