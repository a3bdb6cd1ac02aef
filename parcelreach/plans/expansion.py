"""Incremental loads of whole counties into the stored parcel layer, without reloading the others."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelreach.operators import parcels
from parcelreach.operators.skew import join_aggregate
from parcelreach.plans.layer_changes import (
    apply_layer_change,
    build_county_events,
    apply_pending_change,
    read_stored_candidates,
)
from parcelreach.plans.parcels import (
    LOADED_COUNTIES,
    PARCELS,
    build_parcel_layer,
    with_storage_columns,
)
from parcelreach.plans.study import Study
from parcelreach.sources.merges import get_partition_values, upsert
from parcelreach.sources.warehouse import Warehouse
from parcelreach.workspace import checkpoint, snapshot


def add_counties(
    study: Study, warehouse: Warehouse, reloaded: Sequence[str] = ()
) -> DataFrame:
    """Merge active counties that aren't loaded yet into the stored layer and return the parcels in affected tracts.

    Active counties listed in ``reloaded`` have all their stored data overwritten, including earlier deliveries.
    If a county's inputs yield no residential parcels, it is treated as a failed download and keeps its existing data.

    The result matches a full build over the same counties. Deduplication can keep either the new parcel or its stored
    duplicate, even one that was filtered out for its size. Only counties with a changed parcel are rewritten, and an
    interrupted run is safe to retry. If ``county_sources`` exists, the loaded counties' settings are upserted into it
    for use by later deliveries.
    """
    before = warehouse.read(PARCELS)
    version = warehouse.next_version(PARCELS)
    apply_pending_change(warehouse)
    retained_counties = warehouse.read(LOADED_COUNTIES).filter(
        ~F.col("src").isin(*reloaded)
    )
    to_load = snapshot(
        study.sources.filter("active").join(retained_counties, "src", "left_anti")
    )
    if counties := get_partition_values(to_load, "src"):
        if warehouse.has("county_sources"):
            upsert(warehouse, "county_sources", to_load, ["src"])
        should_load = F.col("src").isin(counties)
        inputs = {
            name: study.table(name).filter(should_load)
            for name in ("parcel_shapes", "roll_lines")
        }
        incoming = _build_candidates(
            Study(study.spark, county_sources=to_load, **inputs)
        )
        incoming = _resolve_id_collisions(
            incoming, read_stored_candidates(warehouse).filter(~should_load)
        )
        failed = warehouse.read(LOADED_COUNTIES).join(
            incoming.select("src").distinct(), "src", "left_anti"
        )
        apply_layer_change(
            warehouse,
            incoming,
            snapshot(
                build_county_events(to_load.join(failed, "src", "left_anti"), "loaded")
            ),
        )
    changed_counties = warehouse.changed_partitions(PARCELS, version)
    return _diff_layers(
        before.filter(F.col("src").isin(changed_counties)),
        warehouse.read(PARCELS, changed_counties),
    )


def county_expansion_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parcels added, removed or reweighted by loading all inactive counties into the stored layer."""
    study = Study(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    build_parcel_layer(study, warehouse)
    expanded_study = Study(
        spark, data_dir, county_sources=study.sources.withColumn("active", F.lit(True))
    )
    return add_counties(expanded_study, warehouse)


def _build_candidates(study: Study) -> DataFrame:
    records = checkpoint(study.residential_records)
    candidates = checkpoint(
        parcels.build_candidate_parcels(
            study.active_shapes, parcels.get_first_records(records)
        )
    )
    return snapshot(
        with_storage_columns(parcels.expand_account_records(candidates, records), study)
    )


def _resolve_id_collisions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Offset all incoming shape ids past the existing maximum if any collide, preserving their order.

    Collisions are possible because every load from archives assigns shape ids from scratch.
    """
    if existing.join(incoming, "shape_id", "left_semi").isEmpty():
        return incoming
    offset = (
        existing.agg(F.max("shape_id")).first()[0]
        + 1
        - incoming.agg(F.min("shape_id")).first()[0]
    )
    return incoming.withColumn("shape_id", F.col("shape_id") + offset)


def _diff_layers(before: DataFrame, after: DataFrame) -> DataFrame:
    join_keys = ["shape_id", "src", "tract"]
    old = before.filter("tract IS NOT NULL").selectExpr(
        *join_keys, "true AS was", "tract_pct AS pct_before"
    )
    new = after.filter("tract IS NOT NULL").selectExpr(
        *join_keys, "true AS stays", "tract_pct AS pct_after"
    )
    change_expr = "CASE WHEN was AND stays THEN 'reweighted' WHEN was THEN 'removed' ELSE 'added' END AS change"
    diff = snapshot(
        old.join(new, join_keys, "full").selectExpr(
            *join_keys, change_expr, "pct_before", "pct_after"
        )
    )
    affected_tracts = diff.filter("change != 'reweighted'").select("tract").distinct()
    return join_aggregate(diff, affected_tracts, "tract", "left_semi").select(
        diff.columns
    )
