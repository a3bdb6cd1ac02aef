"""Incremental updates of the stored parcel layer and published reports from new deliveries and county withdrawals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelreach.operators import parcels
from parcelreach.operators.parcels import ACCOUNT_KEY
from parcelreach.plans.access_counts import get_stored_minutes
from parcelreach.plans.deliveries import (
    Deliveries,
    create_parcel_deliveries,
    store_rejected_archives,
)
from parcelreach.plans.layer_audit import audit_layer
from parcelreach.plans.layer_changes import (
    apply_layer_change,
    build_county_events,
    apply_pending_change,
    preview_change,
    require_no_pending_change,
    read_stored_candidates,
)
from parcelreach.plans.parcels import (
    DELIVERED_ACCOUNTS,
    FIRST_DELIVERED_ID,
    LAYER_COLUMNS,
    LOADED_COUNTIES,
    PARCELS,
    build_parcel_layer,
    source_shape_id,
)
from parcelreach.plans.publishing import analyse, read_published_metrics
from parcelreach.plans.rebuild import rebuild
from parcelreach.plans.study import Study
from parcelreach.sources.merges import lookup
from parcelreach.sources.warehouse import Warehouse
from parcelreach.workspace import (
    checkpoint,
    run_in_parallel,
    snapshot,
    without_size_estimate,
)

# Predicate on the county settings that selects the counties the queries withdraw.
WITHDRAWN_CONDITION = "endswith(fips, '9')"

_DELIVERY_VERSION = "struct(fetched_at, archive_name)"


def update_layer(
    warehouse: Warehouse,
    sources: DataFrame,
    archives: DataFrame | None = None,
    withdrawn: DataFrame | None = None,
    settings: DataFrame | None = None,
    max_loss: float | None = None,
) -> DataFrame:
    """Apply zipped deliveries to the stored layer, delete the ``withdrawn`` counties by ``src``, and return the layer.

    A delivery replaces all parcels of each account in it, unless a newer one was already applied. Accounts that are no
    longer residential are deleted, and duplicates of a deleted parcel are ranked again. Deliveries and withdrawals are
    order-independent and idempotent, so an interrupted run can safely be retried.

    Deliveries for counties outside the layer are ignored. Invalid ones go to ``rejected_parcel_archives`` and delete
    nothing. With ``settings`` the zips are treated as ``Downloads``, whose rolls come in separate zips.

    Changed codes or misaligned fields in a delivery look like deleted homes. ``max_loss`` guards against that: if a
    remaining county would lose more than this fraction of its parcels, the layer is unchanged and an error names it.
    """
    apply_pending_change(warehouse)
    apply_layer_change(
        warehouse,
        *_prepare_update(warehouse, sources, archives, withdrawn, settings, warehouse),
        max_loss,
    )
    return warehouse.read(PARCELS)


def preview_update(
    warehouse: Warehouse,
    sources: DataFrame,
    archives: DataFrame | None = None,
    withdrawn: DataFrame | None = None,
    settings: DataFrame | None = None,
) -> DataFrame:
    """Report the parcels that ``update_layer`` would add and remove per county, without writing to the warehouse."""
    require_no_pending_change(warehouse)
    changes = _prepare_update(
        warehouse,
        sources,
        archives,
        withdrawn,
        settings,
        Warehouse.scratch(warehouse.spark),
    )
    return preview_change(warehouse, *changes)


def refresh_reports(
    warehouse: Warehouse,
    output_dir: str,
    archives: DataFrame | None = None,
    withdrawn: DataFrame | None = None,
    settings: DataFrame | None = None,
    max_loss: float | None = None,
) -> None:
    """Update the layer of an earlier rebuild, recompute the changed counties' counts and overwrite the reports.

    The reports cover the durations last published. Withdrawing counties doesn't change the regional totals.
    """
    update_layer(
        warehouse,
        warehouse.read("county_sources"),
        archives,
        withdrawn,
        settings,
        max_loss,
    )
    analyse(warehouse, output_dir, get_stored_minutes(warehouse))


def parcel_layer_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parcel layer after applying all deliveries and withdrawing counties whose FIPS code ends in 9."""
    study = Study(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    build_parcel_layer(study, warehouse)
    layer = update_layer(
        warehouse,
        study.sources,
        study.table("source_archives"),
        study.sources.filter(WITHDRAWN_CONDITION),
    )
    return layer.select(
        source_shape_id().alias("shape_id"),
        "archive_name",
        "record_no",
        *LAYER_COLUMNS[1:],
    )


def layer_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the per-county effect of the deliveries and withdrawals of ``parcel_layer_upkeep``."""
    study = Study(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    build_parcel_layer(study, warehouse)
    return preview_update(
        warehouse,
        study.sources,
        study.table("source_archives"),
        study.sources.filter(WITHDRAWN_CONDITION),
    )


def stored_layer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored layer's violations per rule and county after the changes of ``parcel_layer_upkeep``."""
    study = Study(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    build_parcel_layer(study, warehouse)
    update_layer(
        warehouse,
        study.sources,
        study.table("source_archives"),
        study.sources.filter(WITHDRAWN_CONDITION),
    )
    return audit_layer(warehouse)


def delivery_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every published metric before and after the deliveries and withdrawals of ``parcel_layer_upkeep``."""
    study = Study(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    output_dir = warehouse.path("reports")
    join_keys = ["family", "scenario", "institution_count", "measure"]
    rebuild(study, warehouse, output_dir)
    before = read_published_metrics(spark, output_dir).selectExpr(
        *join_keys, "true AS was", "value AS value_before"
    )
    refresh_reports(
        warehouse,
        output_dir,
        study.table("source_archives"),
        study.sources.filter(WITHDRAWN_CONDITION),
    )
    after = read_published_metrics(spark, output_dir).selectExpr(
        *join_keys, "true AS stays", "value AS value_after"
    )
    presence_expr = "CASE WHEN was AND stays THEN 'both' WHEN was THEN 'before' ELSE 'after' END AS presence"
    return before.join(after, join_keys, "full").selectExpr(
        *join_keys, presence_expr, "value_before", "value_after"
    )


def _prepare_update(
    warehouse: Warehouse,
    sources: DataFrame,
    archives: DataFrame | None,
    withdrawn: DataFrame | None,
    settings: DataFrame | None,
    rejects_warehouse: Warehouse,
) -> tuple[DataFrame, DataFrame]:
    """Build an update's incoming parcels and change events. Invalid zips are recorded in ``rejects_warehouse``."""
    loaded_counties = warehouse.read(LOADED_COUNTIES)
    withdrawn_counties = (
        loaded_counties.limit(0)
        if withdrawn is None
        else loaded_counties.join(withdrawn, "src", "left_semi")
    )
    incoming_parcels = warehouse.read(PARCELS, [])
    events = build_county_events(withdrawn_counties, "withdrawn")
    if archives is not None:
        sources = snapshot(
            sources.join(
                loaded_counties.subtract(withdrawn_counties), "src", "left_semi"
            )
        )
        deliveries = create_parcel_deliveries(archives, sources, settings)
        (shapes, accounts), records = run_in_parallel(
            warehouse.spark,
            lambda: _select_newer_shapes(warehouse, deliveries.account_shapes(sources)),
            lambda: without_size_estimate(deliveries.home_records(sources)),
        )
        incoming_parcels, _ = run_in_parallel(
            warehouse.spark,
            lambda: _build_candidates(deliveries, shapes, records),
            lambda: store_rejected_archives(deliveries, rejects_warehouse),
        )
        events = events.unionByName(accounts.withColumn("move", F.lit("delivered")))
    return incoming_parcels, snapshot(events)


def _select_newer_shapes(
    warehouse: Warehouse, shapes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the shapes of each account's latest delivery, if newer than the stored version, and those accounts.

    The assigned ids increase with layer and record number, so deduplication ranks these shapes like any others.
    """
    incoming_versions = without_size_estimate(
        snapshot(
            shapes.groupBy(*ACCOUNT_KEY).agg(
                F.expr(f"max({_DELIVERY_VERSION}) AS newest")
            )
        )
    )
    stored_versions = lookup(
        warehouse, DELIVERED_ACCOUNTS, incoming_versions, ACCOUNT_KEY
    ).selectExpr(*ACCOUNT_KEY, f"{_DELIVERY_VERSION} AS held")
    updated_accounts = (
        incoming_versions.join(stored_versions, list(ACCOUNT_KEY), "left")
        .filter("held IS NULL OR newest > held")
        .select(*ACCOUNT_KEY, "newest.*")
    )
    max_shape_id = (
        read_stored_candidates(warehouse)
        .filter("archive_name IS NOT NULL")
        .agg(F.max("shape_id"))
        .first()[0]
    )
    sorted_shapes = shapes.join(
        updated_accounts, [*ACCOUNT_KEY, "archive_name"], "left_semi"
    ).orderBy("archive_name", "layer", "record_no")
    shape_id = F.monotonically_increasing_id() + (
        FIRST_DELIVERED_ID if max_shape_id is None else max_shape_id + 1
    )
    return (
        without_size_estimate(
            snapshot(
                parcels.possible_homes(sorted_shapes).withColumn("shape_id", shape_id)
            )
        ),
        updated_accounts,
    )


def _build_candidates(
    deliveries: Deliveries, shapes: DataFrame, records: DataFrame
) -> DataFrame:
    join_keys = deliveries.roll_key
    candidates = checkpoint(
        parcels.build_candidate_parcels(
            shapes, parcels.get_first_records(records, join_keys), join_keys
        )
    )
    expanded = parcels.expand_account_records(candidates, records, on=join_keys).drop(
        "archive_name"
    )
    with_geometry = expanded.join(
        shapes.select("shape_id", "archive_name", "record_no", "geom"), "shape_id"
    )
    return snapshot(with_geometry.withColumnsRenamed({"x": "ctr_x", "y": "ctr_y"}))
