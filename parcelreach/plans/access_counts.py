"""Full and incremental refreshes of the stored counts of reachable campuses per parcel."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelreach.functions.geo import region_geohash
from parcelreach.operators.access import (
    build_access_cube,
    compute_count_deltas,
    detect_polygon_changes,
    build_scenario_index,
)
from parcelreach.operators.campuses import scenarios
from parcelreach.operators.isochrones import (
    POLYGON_KEY,
    filter_preferred_files,
    load_valid_polygons,
)
from parcelreach.operators.reports import catchment_weights
from parcelreach.plans.isochrones import harvest_isochrones
from parcelreach.plans.parcels import PARCELS, build_parcel_layer
from parcelreach.plans.study import Study, read_stored_parcels
from parcelreach.settings import STUDY_MINUTES
from parcelreach.sources.merges import append_partials, lookup, upsert
from parcelreach.sources.warehouse import Warehouse
from parcelreach.workspace import (
    checkpoint,
    run_in_parallel,
    snapshot,
    without_size_estimate,
)

ACCESS_COUNTS = "access_counts"
CATCHMENTS = "catchment_weights"
SCENARIOS = "scenarios"
COUNTS = "mode_counts"
COUNTED_POLYGONS = "counted_polygons"
COUNT_KEY = ["shape_id", "travel_mode"]

_WEIGHT_COLUMNS = ("shape_id", "tract", "tract_pct")


class CampusAccess(NamedTuple):
    """Weighted parcels, their campus counts per scenario, catchment weights per institution, and the scenario grid."""

    parcels: DataFrame
    counts: DataFrame
    catchments: DataFrame
    grid: DataFrame


def count_campuses(
    study: Study,
    minutes: Sequence[int] = (STUDY_MINUTES,),
    layer: DataFrame | None = None,
) -> CampusAccess:
    """Count the campuses reachable from each parcel within the given durations.

    Uses the stored ``layer`` and its ``src`` column if provided, and the study's parcels otherwise. The counts and
    catchment weights are derived from the same spatial join.
    """
    county_cols = [] if layer is None else ["src"]
    parcels, index, grid = run_in_parallel(
        study.spark,
        lambda: (study.parcels if layer is None else layer).select(
            *_WEIGHT_COLUMNS, *county_cols, "x", "y"
        ),
        lambda: build_scenario_index(study.isochrones(minutes), "opeid8"),
        lambda: checkpoint(scenarios(study.campuses, minutes)),
    )
    matches = index.join(parcels)
    return CampusAccess(
        parcels,
        build_access_cube(matches, [*_WEIGHT_COLUMNS, *county_cols]),
        catchment_weights(matches, *county_cols),
        grid,
    )


def update_counts(
    study: Study, warehouse: Warehouse, minutes: Sequence[int] = (STUDY_MINUTES,)
) -> CampusAccess:
    """Refresh ``access_counts`` and ``catchment_weights`` from the stored parcel layer and return the stored tables.

    If only some counties' parcels have changed since the last run, only those are recomputed. The counts use the
    layer's layout to allow a bucketed join. ``scenarios`` is written last and records the input versions used.
    """
    layer, changed_counties = read_stored_parcels(warehouse), None
    if warehouse.has(SCENARIOS) and (
        last_run := warehouse.read(SCENARIOS).first()
    ).basis == _get_counts_fingerprint(warehouse, minutes):
        changed_counties = warehouse.changed_partitions(PARCELS, last_run.layer)
    if changed_counties is None:
        access = count_campuses(study, minutes, layer)
        run_in_parallel(
            study.spark,
            lambda: warehouse.replace(
                ACCESS_COUNTS, access.counts, **warehouse.layout(PARCELS)._asdict()
            ),
            lambda: warehouse.replace(CATCHMENTS, access.catchments),
        )
    elif changed_counties:
        access = count_campuses(
            study,
            minutes,
            layer.filter(is_changed := F.col("src").isin(changed_counties)),
        )
        unchanged_catchments = warehouse.read(CATCHMENTS).filter(~is_changed)
        run_in_parallel(
            study.spark,
            lambda: warehouse.extend(ACCESS_COUNTS, access.counts, changed_counties),
            lambda: warehouse.replace(
                CATCHMENTS, unchanged_catchments.unionByName(access.catchments)
            ),
        )
    if changed_counties != []:
        lineage_cols = {
            "layer": F.lit(warehouse.next_version(PARCELS)),
            "basis": F.lit(_get_counts_fingerprint(warehouse, minutes)),
        }
        warehouse.replace(SCENARIOS, access.grid.withColumns(lineage_cols))
    return CampusAccess(
        layer,
        warehouse.read(ACCESS_COUNTS),
        without_size_estimate(warehouse.read(CATCHMENTS)),
        warehouse.read(SCENARIOS),
    )


class ModeCounts:
    """The incrementally updated ``mode_counts`` table: ``institution_count`` per parcel and mode, 0 if there is no row.

    Processed polygons are tracked in a second table, so only new or higher-priority files trigger work. Both tables
    share version numbers, and the polygons are committed first. A version gap indicates an interrupted update, which
    is replayed before the next one starts. Counts are partitioned by region, so a polygon affects few partitions.
    """

    def __init__(self, warehouse: Warehouse, parcels: DataFrame, campuses: DataFrame):
        self._warehouse = warehouse
        self._parcels = parcels.select("shape_id", "x", "y")
        self._campuses = campuses

    def add_files(self, files: DataFrame) -> DataFrame:
        """Update the counts from polygon files and return ``count_before`` and ``count_after`` for changed rows."""
        warehouse = self._warehouse
        version = warehouse.next_version(COUNTED_POLYGONS)
        incoming = snapshot(
            load_valid_polygons(filter_preferred_files(files, [STUDY_MINUTES]))
        )
        if warehouse.next_version(COUNTS) < version:
            self._apply(
                warehouse.read(COUNTED_POLYGONS).filter(f"version = {version - 1}"),
                version - 1,
            )
        existing = self._counted(incoming) if version else incoming.limit(0)
        changes = checkpoint(
            detect_polygon_changes(existing, incoming).withColumn(
                "version", F.lit(version)
            )
        )
        append_partials(
            warehouse, COUNTED_POLYGONS, changes, _get_latest_polygons, version
        )
        return self._apply(changes, version)

    def _counted(self, arrived: DataFrame) -> DataFrame:
        """Return the latest processed polygon per incoming key, reading geometries only from versions with a match."""
        existing = self._warehouse.read(COUNTED_POLYGONS).join(
            arrived, list(POLYGON_KEY), "left_semi"
        )
        versions = [
            version for (version,) in existing.select("version").distinct().collect()
        ]
        return _get_latest_polygons(existing.filter(F.col("version").isin(versions)))

    def _apply(self, changes: DataFrame, version: int) -> DataFrame:
        warehouse, before_expr = self._warehouse, "0L"
        deltas = compute_count_deltas(
            self._parcels, self._campuses, changes
        ).withColumn("region", region_geohash("x", "y"))
        if warehouse.has(COUNTS):
            deltas = snapshot(deltas)
            before_expr = "coalesce(institution_count, 0)"
            deltas = deltas.join(
                lookup(warehouse, COUNTS, deltas, COUNT_KEY).drop("region"),
                COUNT_KEY,
                "left",
            )
        count_exprs = (
            f"{before_expr} AS count_before",
            f"{before_expr} + change AS count_after",
        )
        updated = checkpoint(deltas.selectExpr(*COUNT_KEY, "region", *count_exprs))
        counts = updated.selectExpr(
            *COUNT_KEY, "region", "count_after AS institution_count"
        )
        upsert(
            warehouse, COUNTS, counts, COUNT_KEY, partition_by="region", version=version
        )
        return updated.drop("region")


def get_stored_scenarios(warehouse: Warehouse) -> list[str]:
    """Return the scenario labels of the stored counts in code-point order, nine per sector and duration.

    Raises ``ValueError`` if the counts are older than the parcel layer, as new parcels would appear to have no access.
    """
    rows = warehouse.read(SCENARIOS).select("scenario", "layer").distinct().collect()
    if any(row.layer != warehouse.next_version(PARCELS) for row in rows):
        raise ValueError(
            "The parcel layer has changed since the campuses were counted: run the analysis again."
        )
    return sorted(row.scenario for row in rows)


def get_stored_minutes(warehouse: Warehouse) -> list[int]:
    """Return the durations of the stored counts, or the default study duration if no counts exist yet."""
    if not warehouse.has(SCENARIOS):
        return [STUDY_MINUTES]
    return sorted(
        minutes
        for (minutes,) in warehouse.read(SCENARIOS)
        .select("travel_minutes")
        .distinct()
        .collect()
    )


def with_counts(
    layer: DataFrame, warehouse: Warehouse, labels: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Add aggregates of each stored parcel's counts for the given scenarios, without shuffling either join side."""
    counts = warehouse.read(ACCESS_COUNTS).filter(F.col("scenario").isin(*labels))
    return layer.join(
        counts.groupBy("shape_id").agg(*agg_exprs).hint("merge"), "shape_id", "left"
    )


def store_layer_and_counts(study: Study, warehouse: Warehouse) -> Warehouse:
    """Write the parcel layer and its access counts, which are the inputs to maps and exports."""
    build_parcel_layer(study, warehouse)
    update_counts(study, warehouse)
    return warehouse


def parcel_access_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the campuses within 30 minutes per parcel and scenario. Zero counts are omitted."""
    counts = count_campuses(Study(spark, data_dir)).counts
    return (
        Warehouse.scratch(spark)
        .replace(ACCESS_COUNTS, counts)
        .drop("tract", "tract_pct")
    )


def access_count_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the initial counts, upsert the changes from newly fetched polygons, and return those changes."""
    study = Study(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    files = study.table("isochrone_files")
    parcels, new_files = study.homes_and(
        lambda: harvest_isochrones(
            study.table("provider_responses"),
            files,
            warehouse.path("polygons"),
            warehouse,
        )
    )
    counts = ModeCounts(warehouse, parcels, study.campuses)
    counts.add_files(files)
    return counts.add_files(new_files)


def _get_counts_fingerprint(warehouse: Warehouse, minutes: Sequence[int]) -> str:
    """Return a fingerprint of all dependencies of the stored counts except the parcel layer.

    The output tables' own versions are included to detect an interrupted refresh.
    """
    versions = [
        warehouse.next_version(table)
        for table in ("campuses", "isochrones", ACCESS_COUNTS, CATCHMENTS)
    ]
    return f"versions {versions}, minutes {sorted(minutes)}"


def _get_latest_polygons(changes: DataFrame) -> DataFrame:
    return (
        changes.groupBy(*POLYGON_KEY)
        .agg(F.max_by(F.struct("*"), "version").alias("latest"))
        .select("latest.*")
    )
