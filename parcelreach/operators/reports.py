"""Build the published reports: population by number of reachable campuses and by institution.

The three scenario report families share a schema: one row per ``family``, ``scenario`` and ``institution_count``,
with a ``cells`` array in the family's column order.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelreach.functions.campuses import MATCH_ALL
from parcelreach.operators.campuses import institutions, explode_trips
from parcelreach.operators.census import apportion_population
from parcelreach.operators.isochrones import TRIP_COLUMNS, preferred_provider
from parcelreach.settings import (
    ADULT_TOTAL,
    DEGREE_HOLDERS,
    GROUPS,
    POVERTY_BANDS,
    POVERTY_TOTAL,
    UNLIMITED_MINUTES,
    WORKING_AGE,
    WORKING_AGE_TOTAL,
)


class ReportFamily(NamedTuple):
    """A report's column names, their source measures, and the census universe that must be positive in a tract."""

    columns: tuple[str, ...]
    measures: tuple[str, ...]
    universe: str


POPULATION_FAMILY = "population"
REPORT_FAMILIES = {
    POPULATION_FAMILY: ReportFamily(
        tuple(f"pct_pop_18_to_64_{group}" for group in GROUPS),
        WORKING_AGE,
        WORKING_AGE_TOTAL,
    ),
    "econ": ReportFamily(
        (*POVERTY_BANDS, "pct_totpop"), (*POVERTY_BANDS, POVERTY_TOTAL), POVERTY_TOTAL
    ),
    "attainment": ReportFamily(DEGREE_HOLDERS, DEGREE_HOLDERS, ADULT_TOTAL),
}
RATIO_DECIMALS = 3

_BUCKET_KEY = ("scenario", "institution_count")
_CELL_KEY = ("family", "place")


def build_scenario_reports(
    parcels: DataFrame,
    access_counts: DataFrame,
    census: DataFrame,
    totals: DataFrame,
    scenarios: DataFrame,
    families: Sequence[str] = tuple(REPORT_FAMILIES),
) -> DataFrame:
    """Build the reports for each scenario, bucketing parcels by exact number of reachable campuses, including 0.

    Population cells are shares of the regional ``totals``. The other families' cells are rounded shares of the
    row's own universe. ``access_counts`` is the output of ``build_access_cube`` for the weighted ``parcels``.
    """
    region_totals = totals.select(F.array(*WORKING_AGE)).scalar()
    shares_sql = f"""if(family = '{POPULATION_FAMILY}',
        transform(region, (total, i) -> try_divide(sums[i + 1], total)),
        transform(slice(sums, 2, size(sums)), part -> round(try_divide(part, sums[0]), {RATIO_DECIMALS})))"""
    bucket_sums = _aggregate_buckets(
        parcels, access_counts, census, scenarios, families
    )
    return bucket_sums.withColumn("region", region_totals).selectExpr(
        "family", *_BUCKET_KEY, f"{shares_sql} AS cells"
    )


def to_cumulative_reports(reports: DataFrame) -> DataFrame:
    """Convert the population family from 'exactly k campuses' to 'k or more'. Other families are unchanged."""
    window = "OVER (PARTITION BY family, scenario ORDER BY institution_count DESC)"
    running_sums = ", ".join(
        f"sum(get(cells, {i})) {window}" for i in range(len(GROUPS))
    )
    return reports.withColumn(
        "cells",
        F.expr(f"if(family = '{POPULATION_FAMILY}', array({running_sums}), cells)"),
    )


def build_family_table(reports: DataFrame, family: str) -> DataFrame:
    """Return one family's rows with ``cells`` expanded into named columns."""
    column_exprs = (
        f"cells[{i}] AS {name}"
        for i, name in enumerate(REPORT_FAMILIES[family].columns)
    )
    return reports.filter(f"family = '{family}'").selectExpr(
        *_BUCKET_KEY, *column_exprs
    )


def with_measure_names(reports: DataFrame) -> DataFrame:
    """Add ``measures``, the column names for each row's ``cells``."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN array{family.columns}"
        for name, family in REPORT_FAMILIES.items()
    )
    return reports.selectExpr("*", f"CASE family {when_clauses} END AS measures")


def catchment_weights(matches: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum the weights of parcels strictly inside each institution's polygons by tract, trip and ``extra_keys``.

    ``matches`` is the spatial join result for the weighted parcels. A parcel counts once per institution, even if
    it is within reach of several of its campuses.
    """
    group_keys = "tract", "opeid8", *TRIP_COLUMNS, *extra_keys
    interior_matches = (
        matches.filter("NOT on_border")
        .select("shard", "shape_id", "tract_pct", *group_keys)
        .distinct()
    )
    return interior_matches.groupBy(*group_keys).agg(
        F.expr("sum(tract_pct) AS tract_pct")
    )


def compute_institution_population(
    weights: DataFrame,
    census: DataFrame,
    campuses: DataFrame,
    totals: DataFrame,
    minutes: Sequence[int],
) -> DataFrame:
    """Compute working-age population from the ``catchment_weights`` and append a row of regional ``totals``.

    An empty catchment has null sums.
    """
    catchment_key = ["opeid8", *TRIP_COLUMNS]
    population_aggs = (
        F.expr(f"sum(pop_{group}) AS {measure}")
        for group, measure in zip(GROUPS, WORKING_AGE)
    )
    catchment_population = (
        apportion_population(weights, census)
        .groupBy(*catchment_key)
        .agg(*population_aggs)
    )
    all_catchments = explode_trips(institutions(campuses), minutes).withColumn(
        "provider", preferred_provider()
    )
    report = all_catchments.join(
        catchment_population, catchment_key, "left"
    ).selectExpr(
        "string(opeid8) AS opeid8",
        "travel_mode",
        "provider",
        "travel_minutes",
        *WORKING_AGE,
    )
    return report.union(
        totals.selectExpr(*[f"'{MATCH_ALL}'"] * 3, str(UNLIMITED_MINUTES), *WORKING_AGE)
    )


def _aggregate_buckets(
    parcels: DataFrame,
    access_counts: DataFrame,
    census: DataFrame,
    scenarios: DataFrame,
    families: Sequence[str],
) -> DataFrame:
    """Compute weighted ``sums`` per family and bucket: the family's universe first, then its measures.

    Bucket 0 is the total minus the reached parcels, which avoids cross joining unreached parcels with scenarios.
    Parcel counts determine whether that remainder exists, is null or is exactly zero, so rounding has no effect.
    """
    measure_specs = [
        (name, position, measure)
        for name in families
        for position, measure in enumerate(
            (REPORT_FAMILIES[name].universe, *REPORT_FAMILIES[name].measures)
        )
    ]
    measure_structs = ", ".join(
        f"struct('{name}' AS family, {position} AS place, {measure} AS value, {REPORT_FAMILIES[name].universe} AS universe)"
        for name, position, measure in measure_specs
    )

    def compute_weighted_sums(df: DataFrame, *keys: str) -> DataFrame:
        count_exprs = (
            "count(*) AS n",
            "count(tract_pct) AS known",
            "count_if(tract_pct != 0) AS nonzero",
        )
        sum_exprs = (
            "sum(n) AS n",
            "sum(if(value IS NULL, 0, known)) AS known",
            "sum(if(value != 0, nonzero, 0)) AS nonzero",
        )
        return (
            df.groupBy("tract", *keys)
            .agg(*map(F.expr, count_exprs), F.expr("sum(tract_pct) AS weight"))
            .join(census, "tract")
            .selectExpr(
                *keys,
                "n",
                "known",
                "nonzero",
                "weight",
                f"inline(array({measure_structs}))",
            )
            .filter("universe > 0")
            .groupBy(*keys, *_CELL_KEY)
            .agg(*map(F.expr, sum_exprs), F.expr("sum(weight * value) AS total"))
        )

    reached_sums = compute_weighted_sums(access_counts, *_BUCKET_KEY).selectExpr(
        "* EXCEPT (institution_count)",
        "stack(2, institution_count, 1, 0L, -1) AS (institution_count, sign)",
    )
    key_structs = ", ".join(
        f"struct('{name}' AS family, {position} AS place)"
        for name, position, _ in measure_specs
    )
    zero_buckets = scenarios.selectExpr(
        "scenario",
        "0L AS institution_count",
        "1 AS sign",
        f"inline(array({key_structs}))",
    )
    value_sql = "CASE WHEN sum(sign * known) = 0 THEN NULL WHEN sum(sign * nonzero) = 0 THEN 0D ELSE sum(sign * total) END"
    return (
        reached_sums.unionByName(
            zero_buckets.join(compute_weighted_sums(parcels), list(_CELL_KEY))
        )
        .repartition("family", "scenario")
        .groupBy(*_BUCKET_KEY, *_CELL_KEY)
        .agg(F.expr("sum(sign * n) AS n"), F.expr(f"{value_sql} AS value"))
        .filter("n > 0")
        .groupBy("family", *_BUCKET_KEY)
        .agg(F.expr("sort_array(collect_list(struct(place, value))).value AS sums"))
    )
