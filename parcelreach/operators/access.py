"""Compute campus accessibility for parcels using spatial joins with isochrones.

``isochrones`` always has one row per campus row and polygon, as returned by ``join_campus_polygons``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelreach.functions.campuses import (
    CAMPUS_TYPES,
    MATCH_ALL,
    scenario_label,
    scenario_sectors,
)
from parcelreach.operators.isochrones import (
    CAMPUS_ID_COLUMNS,
    POLYGON_KEY,
    TRIP_COLUMNS,
)
from parcelreach.operators.spatial_join import PolygonIndex
from parcelreach.settings import TRAVEL_MODES


def build_reach_index(isochrones: DataFrame, *group_columns: str) -> PolygonIndex:
    """Index the distinct polygons in each group, with a ``campuses`` count per polygon.

    Deduplication ensures parcels are matched against each polygon once, even if a campus or polygon is repeated.
    """
    return PolygonIndex(
        isochrones.groupBy("geom", *group_columns).agg(F.expr("count(*) AS campuses"))
    )


def build_scenario_index(isochrones: DataFrame, *group_columns: str) -> PolygonIndex:
    """Build a reach index grouped by the columns that determine a campus's scenarios, plus ``group_columns``."""
    campus_type = F.expr(
        f"if(lower(campus_type) IN {CAMPUS_TYPES}, lower(campus_type), NULL)"
    )
    return build_reach_index(
        isochrones.withColumn("campus_type", campus_type),
        "sector_code",
        "campus_type",
        *TRIP_COLUMNS,
        *group_columns,
    )


def build_access_cube(matches: DataFrame, parcel_columns: Sequence[str]) -> DataFrame:
    """Return ``parcel_columns`` and ``institution_count`` per parcel and ``scenario``, omitting zero counts.

    ``matches`` is the result of a single spatial join with an index from ``build_scenario_index``. Campuses are
    counted by sector code before each code is exploded into its sectors, and neither aggregation needs a shuffle.
    Campus types and modes stay pivoted until the end, so both aggregations have several times fewer groups than
    there are scenarios.
    """
    pivot_columns = {
        f"{campus_type}_{mode}": (campus_type, mode)
        for campus_type in (MATCH_ALL, *CAMPUS_TYPES)
        for mode in TRAVEL_MODES
    }
    count_exprs = (
        f"sum(if(travel_mode = '{mode}' AND ({campus_type == MATCH_ALL} OR campus_type = '{campus_type}'), campuses, 0)) AS {name}"
        for name, (campus_type, mode) in pivot_columns.items()
    )
    group_keys = "shard", *parcel_columns, "travel_minutes"
    code_counts = matches.groupBy(*group_keys, "sector_code").agg(
        *map(F.expr, count_exprs)
    )
    exploded = code_counts.withColumn(
        "sector", F.explode(scenario_sectors(F.col("sector_code")))
    )
    sector_counts = exploded.groupBy(*group_keys, "sector").agg(
        *(F.sum(name).alias(name) for name in pivot_columns)
    )
    counts = sector_counts.select(
        *group_keys,
        "sector",
        F.posexplode(F.array(*pivot_columns)).alias("kind", "institution_count"),
    )
    types, modes = (
        F.lit(list(names))[F.col("kind")] for names in zip(*pivot_columns.values())
    )
    reachable = counts.filter("institution_count > 0").withColumns(
        {"campus_type": types, "travel_mode": modes}
    )
    return reachable.select(
        *parcel_columns, scenario_label().alias("scenario"), "institution_count"
    )


def count_reachable_campuses(
    parcels: DataFrame, index: PolygonIndex, modes: Sequence[str] = TRAVEL_MODES
) -> DataFrame:
    """Add a column named after each mode with the number of reachable campus rows, or 0 if there are none."""
    return index.summarize(
        parcels,
        **{mode: f"sum(if(travel_mode = '{mode}', campuses, 0))" for mode in modes},
    )


def unpivot_modes(df: DataFrame, value_column: str) -> DataFrame:
    """Unpivot the per-mode columns into ``travel_mode`` and ``value_column``."""
    structs_sql = ", ".join(
        f"struct('{mode}' AS travel_mode, {mode} AS {value_column})"
        for mode in TRAVEL_MODES
    )
    return df.selectExpr(
        f"* EXCEPT ({', '.join(TRAVEL_MODES)})", f"inline(array({structs_sql}))"
    )


def find_unreached_parcels(parcels: DataFrame, index: PolygonIndex) -> DataFrame:
    """Return the parcels outside every polygon of an index from ``build_reach_index``."""
    return (
        index.summarize(parcels, polygons="count(campuses)")
        .filter("polygons = 0")
        .drop("polygons")
    )


def catchments(
    parcels: DataFrame, index: PolygonIndex, group_columns: Sequence[str], border: bool
) -> DataFrame:
    """Return each parcel once per group with a polygon containing it, including boundary matches if ``border``."""
    matches = index.join(parcels)
    return (
        (matches if border else matches.filter("NOT on_border"))
        .select("shard", *parcels.columns, *group_columns)
        .distinct()
    )


def detect_polygon_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming polygons that are new or supersede a stored one, with the old geometry as ``displaced``."""
    existing = stored.selectExpr(
        *POLYGON_KEY, "file_path AS held_path", "geom AS displaced"
    )
    joined = incoming.join(existing, list(POLYGON_KEY), "left")
    return joined.filter("held_path IS NULL OR file_path > held_path").drop("held_path")


def compute_count_deltas(
    parcels: DataFrame, campuses: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the nonzero ``change`` in campus count per parcel and ``travel_mode``.

    ``changes`` comes from ``detect_polygon_changes``. Only those polygons are tested: a new geometry adds its campus
    count and a superseded geometry subtracts it.
    """
    campus_counts = campuses.groupBy(*CAMPUS_ID_COLUMNS).agg(
        F.expr("count(*) AS campuses")
    )
    signed_counts = changes.join(campus_counts, list(CAMPUS_ID_COLUMNS)).selectExpr(
        "travel_mode",
        "inline(array(struct(geom, campuses), struct(displaced AS geom, -campuses AS campuses)))",
    )
    net_counts = (
        signed_counts.groupBy("travel_mode", "geom")
        .agg(F.expr("sum(campuses) AS campuses"))
        .filter("campuses != 0")
    )
    matches = PolygonIndex(net_counts).join(parcels)
    deltas = matches.groupBy("shard", *parcels.columns, "travel_mode").agg(
        F.expr("sum(campuses) AS change")
    )
    return deltas.filter("change != 0").drop("shard")
