"""Campus access equity metrics by geography and population group.

``residents`` are parcels with their population, as returned by ``apportion_population``. ``index`` is the output of
``build_reach_index``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelreach.functions.campuses import MATCH_ALL
from parcelreach.functions.geo import geohash
from parcelreach.operators.access import (
    count_reachable_campuses,
    unpivot_modes,
    find_unreached_parcels,
)
from parcelreach.operators.census import COUNTY
from parcelreach.operators.spatial_join import PolygonIndex
from parcelreach.settings import (
    GROUPS,
    TRAVEL_MODES,
    UNLIMITED_MINUTES,
    WORKING_AGE_TOTAL,
)

_POINT_COLUMNS = ("shape_id", "x", "y")


def compute_travel_time_bands(residents: DataFrame, index: PolygonIndex) -> DataFrame:
    """Aggregate parcels and population by tract, mode and minimum travel time to any campus."""
    min_time_exprs = {
        mode: f"coalesce(min(if(travel_mode = '{mode}', travel_minutes, NULL)), {UNLIMITED_MINUTES})"
        for mode in TRAVEL_MODES
    }
    travel_times = unpivot_modes(
        index.summarize(
            residents.select(*_POINT_COLUMNS, "tract", "people"), **min_time_exprs
        ),
        "travel_minutes",
    )
    agg_exprs = F.expr("count(*) AS parcels"), F.expr("sum(people) AS people")
    return travel_times.groupBy("tract", "travel_mode", "travel_minutes").agg(
        *agg_exprs
    )


def find_access_deserts(
    residents: DataFrame, index: PolygonIndex, top_n: int
) -> DataFrame:
    """Return the ``top_n`` tracts per county, ranked by population outside every indexed polygon."""
    unreached = find_unreached_parcels(
        residents.select(*_POINT_COLUMNS, "county", "tract", "people"), index
    )
    agg_exprs = F.expr("count(*) AS cut_off_parcels"), F.expr(
        "round(sum(people), 3) AS cut_off_people"
    )
    tracts = (
        unreached.groupBy("county", "tract")
        .agg(*agg_exprs)
        .filter("cut_off_people > 0")
    )
    rank_sql = "row_number() OVER (PARTITION BY county ORDER BY cut_off_people DESC, tract) AS place"
    return tracts.selectExpr(
        "county", rank_sql, "tract", "cut_off_parcels", "cut_off_people"
    ).filter(f"place <= {top_n}")


def compute_car_dependence(residents: DataFrame, index: PolygonIndex) -> DataFrame:
    """Aggregate parcels and population by access type ('car_free', 'drive_only' or 'none'), per county and overall."""
    population_cols = [f"pop_{group}" for group in GROUPS]
    agg_exprs = [
        F.expr(f"coalesce(sum({name}), 0D) AS {name}") for name in population_cols
    ]
    access_sql = "CASE WHEN walk + transit > 0 THEN 'car_free' WHEN drive > 0 THEN 'drive_only' ELSE 'none' END AS access"
    campus_counts = count_reachable_campuses(
        residents.select(*_POINT_COLUMNS, "county", *population_cols), index
    )
    counties = campus_counts.groupBy("county", F.expr(access_sql)).agg(
        F.expr("count(*) AS parcels"), *agg_exprs
    )
    with_total = counties.withColumn(
        "county", F.expr(f"explode(array(county, '{MATCH_ALL}'))")
    )
    return with_total.groupBy("county", "access").agg(
        F.expr("sum(parcels) AS parcels"), *agg_exprs
    )


def compute_weight_sensitivity(
    parcels: DataFrame, index: PolygonIndex, census: DataFrame
) -> DataFrame:
    """Compare the population in reach per county and mode under land-area, dwelling-unit and uniform apportionment."""
    tract_parcels = parcels.filter("tract IS NOT NULL").selectExpr(
        *_POINT_COLUMNS, "tract", "tract_pct", "double(greatest(units, 1)) AS homes"
    )
    share_exprs = {
        "area": "sum(if(campuses > 0, tract_pct, 0))",
        "units": "sum(if(campuses > 0, homes, 0)) / sum(homes)",
        "parcel": "count_if(campuses > 0) / count(*)",
    }
    return (
        unpivot_modes(count_reachable_campuses(tract_parcels, index), "campuses")
        .groupBy("tract", "travel_mode")
        .agg(*(F.expr(f"{sql} AS by_{basis}") for basis, sql in share_exprs.items()))
        .join(
            census.selectExpr("tract", COUNTY, f"{WORKING_AGE_TOTAL} AS people"),
            "tract",
        )
        .groupBy("county", "travel_mode")
        .agg(
            *(
                F.expr(f"coalesce(sum(by_{basis} * people), 0D) AS people_by_{basis}")
                for basis in share_exprs
            )
        )
    )


def rollup_by_geohash(
    residents: DataFrame, index: PolygonIndex, precisions: Sequence[int]
) -> DataFrame:
    """Aggregate total population and population covered by the index per geohash cell at each precision.

    Parcels are aggregated only at the finest precision; coarser cells are rolled up from those results.
    """
    campus_counts = index.summarize(
        residents.select(*_POINT_COLUMNS, "people"),
        reached="coalesce(sum(campuses), 0)",
    )
    finest_cells = campus_counts.groupBy(
        F.substring(geohash("x", "y"), 1, max(precisions)).alias("cell")
    ).agg(
        F.expr("count(*) AS parcels"),
        F.expr("sum(people) AS people"),
        F.expr("sum(if(reached > 0, people, 0)) AS reached_people"),
        F.expr("max(reached) AS max_campuses"),
    )
    prefixes_sql = ", ".join(f"left(cell, {precision})" for precision in precisions)
    agg_exprs = (
        F.expr(f"sum({name}) AS {name}")
        for name in ("parcels", "people", "reached_people")
    )
    cells = finest_cells.selectExpr("*", f"explode(array({prefixes_sql})) AS geohash")
    return cells.groupBy("geohash").agg(
        *agg_exprs, F.expr("max(max_campuses) AS max_campuses")
    )


def compute_served_share(parcels: DataFrame, index: PolygonIndex) -> DataFrame:
    """Return ``parcel_share``, the fraction of each tract's residential land on parcels covered by the index."""
    weighted = parcels.filter("tract_pct IS NOT NULL").select(
        *_POINT_COLUMNS, "tract", "tract_pct"
    )
    served = index.summarize(weighted, is_served="count(campuses) > 0")
    return served.groupBy("tract").agg(
        F.expr("sum(if(is_served, tract_pct, 0)) AS parcel_share")
    )
