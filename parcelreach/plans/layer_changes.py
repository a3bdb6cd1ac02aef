"""Incrementally update the stored parcel layer so that it matches a full rebuild from the changed inputs.

Every candidate parcel is stored, either in the layer or, if it is oversize or displaced by a duplicate, in the reserve
table. A change adds some candidates and retracts others. Only the affected duplicate groups are deduplicated again,
only the affected tracts are reweighted, and only county partitions with a changed row are rewritten.

Several tables must be updated together, so each change is first written to a change log of idempotent rows (*moves*).
A run that finds an incomplete change finishes applying it before starting its own.

A change can contain entire counties, whose keys compress so well in Parquet that Spark underestimates their size.
Its rows are therefore wrapped in ``without_size_estimate`` before they are joined.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelreach.operators import parcels
from parcelreach.operators.parcels import ACCOUNT_KEY, DUPLICATE, PARCEL
from parcelreach.operators.skew import join_aggregate
from parcelreach.operators.spatial_join import PolygonIndex
from parcelreach.plans.parcels import (
    CANDIDATE_COLUMNS,
    DELIVERED_ACCOUNTS,
    LAST_CHANGE,
    LOADED_COUNTIES,
    PARCELS,
    RESERVE,
    STORED_COLUMNS,
    get_pending_change_marker,
)
from parcelreach.sources.merges import lookup, get_partition_values
from parcelreach.sources.warehouse import Warehouse
from parcelreach.workspace import run_in_parallel, snapshot, without_size_estimate

# SQL predicates for rows that enter, leave or are excluded from the layer. Incoming rows have a null ``place``.
_CHANGE_CONDITIONS = {
    "retracted": "place = 'layer' AND move = 'out'",
    "displaced": "place = 'layer' AND move != 'out'",
    "arrived": "place IS NULL AND move = 'layer'",
    "restored": "place != 'layer' AND move = 'layer'",
    "set_aside": "place IS NULL AND move IN ('oversize', 'displaced')",
}


def apply_layer_change(
    warehouse: Warehouse,
    incoming: DataFrame,
    events: DataFrame,
    max_loss: float | None = None,
) -> None:
    """Retract the stored candidates matched by ``events`` and deduplicate ``incoming`` against the rest.

    An event's ``move`` is 'delivered' for an account, with the ``fetched_at`` and ``archive_name`` of its delivery, or
    'loaded' or 'withdrawn' for a whole county. Incoming rows must have ``CANDIDATE_COLUMNS`` and globally unique ids.

    The whole change is rejected if a county that isn't withdrawn would shrink by more than the fraction ``max_loss``.
    """
    if max_loss is not None and not 0 <= max_loss <= 1:
        raise ValueError(f"The loss allowed is a share from 0 to 1, not {max_loss}.")
    if events.isEmpty():
        return
    moves = _moves(warehouse, incoming, events)
    if max_loss is not None:
        _check_max_loss(
            _summarize_county_changes(warehouse, moves := snapshot(moves)), max_loss
        )
    warehouse.replace(LAST_CHANGE, moves)
    apply_pending_change(warehouse)


def preview_change(
    warehouse: Warehouse, incoming: DataFrame, events: DataFrame
) -> DataFrame:
    """Dry-run ``apply_layer_change`` and summarize each county that has parcels or is affected. No table is written.

    ``parcels_after`` is ``parcels_before``, minus those ``retracted`` or ``displaced`` by a duplicate, plus those that
    ``arrived`` or were ``restored`` from the reserve. Incoming rows routed to the reserve count as ``set_aside``.
    """
    return snapshot(
        _summarize_county_changes(warehouse, _moves(warehouse, incoming, events))
    )


def require_no_pending_change(warehouse: Warehouse) -> None:
    """Refuses a layer whose tables disagree because its last change was stopped halfway."""
    if get_pending_change_marker(warehouse):
        raise ValueError(
            "The last change of the parcel layer was stopped halfway: run a refresh to finish it."
        )


def apply_pending_change(warehouse: Warehouse) -> None:
    """Apply the logged change to every affected table, unless it is already marked complete."""
    if not (marker := get_pending_change_marker(warehouse)):
        return
    moves = without_size_estimate(warehouse.read(LAST_CHANGE))
    steps = _apply_to_layer, _apply_to_reserve, _apply_to_accounts, _apply_to_counties
    layer_counties, reserve_counties, *_ = run_in_parallel(
        warehouse.spark, *(partial(step, warehouse, moves) for step in steps)
    )
    _update_oversize_audit(warehouse, [*{*layer_counties, *reserve_counties}])
    warehouse.root.add_text(marker, "")


def read_stored_candidates(warehouse: Warehouse) -> DataFrame:
    """Return the union of the layer and the reserve, with each row's ``place``: 'layer', 'oversize' or 'displaced'."""
    return _union_all(
        warehouse.read(PARCELS).withColumn("place", F.lit("layer")),
        warehouse.read(RESERVE),
    )


def load_tract_index(warehouse: Warehouse) -> PolygonIndex:
    """Build a spatial index of the stored census tracts for ``assign_tracts``."""
    return parcels.build_tract_index(
        warehouse.read("census").selectExpr("tract AS geoid", "geom")
    )


def build_county_events(counties: DataFrame, move: str) -> DataFrame:
    """Build a 'loaded' or 'withdrawn' event for each county, keyed by ``src``."""
    null_columns = (
        "string(NULL) AS tax_id",
        "timestamp(NULL) AS fetched_at",
        "string(NULL) AS archive_name",
    )
    return counties.selectExpr(f"'{move}' AS move", "src", *null_columns)


def _moves(warehouse: Warehouse, incoming: DataFrame, events: DataFrame) -> DataFrame:
    """Build the change log: the events, plus candidates whose ``place`` changes, with the new one or 'out' as ``move``.

    Duplicate detection scans all counties but reads only a few columns. Geometries are fetched only for changed rows.
    """
    incoming, dedup_columns = without_size_estimate(
        incoming.select(*CANDIDATE_COLUMNS)
    ), (*PARCEL, *DUPLICATE, "use_code", "area")
    existing = read_stored_candidates(warehouse).select(
        *dedup_columns, "tract", "place"
    )

    def resolve_changes() -> tuple[DataFrame, DataFrame]:
        account_events = events.filter("move = 'delivered'")
        county_events = events.filter("move != 'delivered'")
        account_matches = existing.filter(
            _county_partition_filter(account_events)
        ).join(without_size_estimate(account_events), list(ACCOUNT_KEY), "left_semi")
        retracted = without_size_estimate(
            snapshot(
                account_matches.unionByName(
                    existing.filter(_county_partition_filter(county_events))
                )
            )
        )
        affected_keys = (
            retracted.select(*DUPLICATE).union(incoming.select(*DUPLICATE)).distinct()
        )
        duplicates = join_aggregate(
            existing, affected_keys, DUPLICATE, "left_semi"
        ).join(retracted, list(PARCEL), "left_anti")
        candidates = snapshot(_union_all(duplicates, incoming.select(*dedup_columns)))
        reclassified = parcels.with_parcel_status(candidates, "move").filter(
            "move IS DISTINCT FROM place"
        )
        return retracted, without_size_estimate(
            snapshot(reclassified.select(*PARCEL, "tract", "place", "move").distinct())
        )

    (retracted, status_changes), tracts = run_in_parallel(
        warehouse.spark, resolve_changes, lambda: load_tract_index(warehouse)
    )
    table_filters = {PARCELS: "place = 'layer'", RESERVE: "place != 'layer'"}
    fetched = (
        lookup(warehouse, table, status_changes.filter(condition), PARCEL)
        for table, condition in table_filters.items()
    )
    changed = _union_all(
        incoming, *(df.select(*CANDIDATE_COLUMNS) for df in fetched)
    ).join(status_changes, list(PARCEL))
    centroids = changed.filter("move = 'layer' AND ctr_x IS NOT NULL").selectExpr(
        *PARCEL, "ctr_x AS x", "ctr_y AS y"
    )
    tract_matches = parcels.assign_tracts(centroids, tracts).selectExpr(
        *PARCEL, "tract AS found"
    )
    with_tracts = (
        changed.join(tract_matches, list(PARCEL), "left")
        .withColumn("tract", F.coalesce("found", "tract"))
        .drop("found")
    )
    return _union_all(with_tracts, retracted.withColumn("move", F.lit("out")), events)


def _summarize_county_changes(warehouse: Warehouse, moves: DataFrame) -> DataFrame:
    existing = warehouse.read(PARCELS).selectExpr(
        "src", "string(NULL) AS place", "'held' AS move"
    )
    conditions = {
        "delivered_accounts": "move = 'delivered'",
        "parcels_before": "move = 'held'",
        **_CHANGE_CONDITIONS,
    }
    agg_exprs = "any(move = 'withdrawn') AS is_withdrawn", *(
        f"count_if({sql}) AS {name}" for name, sql in conditions.items()
    )
    counties = (
        existing.union(moves.select(existing.columns))
        .groupBy("src")
        .agg(*map(F.expr, agg_exprs))
    )
    return counties.selectExpr(
        "*",
        "parcels_before - retracted - displaced + arrived + restored AS parcels_after",
    )


def _check_max_loss(county_summary: DataFrame, max_loss: float) -> None:
    loss = F.expr("try_divide(parcels_before - parcels_after, parcels_before)")
    if violations := county_summary.filter(
        ~F.col("is_withdrawn") & (loss > max_loss)
    ).collect():
        details = ", ".join(
            f"{row.src} from {row.parcels_before} to {row.parcels_after}"
            for row in sorted(violations)
        )
        raise ValueError(
            f"The layer was left as it is, since too many parcels would go: {details}."
        )


def _apply_to_layer(warehouse: Warehouse, moves: DataFrame) -> list[str]:
    """Insert and delete parcels, recompute area weights in their tracts, and return the rewritten counties."""
    changed = moves.filter("'layer' IN (place, move)")
    inserts = moves.filter("move = 'layer'")
    tracts = snapshot(changed.select("tract").dropna().distinct())
    stored_weights = warehouse.read(PARCELS).select(
        *PARCEL, "tract", "area", "tract_pct"
    )
    retained = snapshot(
        stored_weights.join(tracts, "tract", "left_semi").join(
            changed, list(PARCEL), "left_anti"
        )
    )
    areas = _union_all(
        retained.select("tract", "area"), inserts.select("tract", "area"), tracts
    ).dropna(subset="tract")
    tract_areas = snapshot(
        areas.groupBy("tract").agg(F.expr("struct(sum(area) AS area) AS land"))
    )
    reweighted = retained.join(tract_areas, "tract").filter(
        "tract_pct IS DISTINCT FROM try_divide(area, land.area)"
    )
    if not (
        counties := get_partition_values(
            reweighted.select("src").union(changed.select("src")), "src"
        )
    ):
        return []
    unchanged = warehouse.read(PARCELS, counties).join(
        changed, list(PARCEL), "left_anti"
    )
    layer = _union_all(unchanged, inserts).join(tract_areas, "tract", "left")
    layer = layer.withColumn(
        "tract_pct", F.expr("nvl2(land, try_divide(area, land.area), tract_pct)")
    )
    census = warehouse.read("census").join(
        tract_areas.withColumnRenamed("land", "_land"), "tract", "left"
    )
    census = census.withColumn(
        "residential_area", F.expr("nvl2(_land, _land.area, residential_area)")
    )
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.extend(PARCELS, layer.select(*STORED_COLUMNS), counties),
        lambda: warehouse.replace("census", census.drop("_land")),
    )
    return counties


def _apply_to_reserve(warehouse: Warehouse, moves: DataFrame) -> list[str]:
    is_excluded = F.col("move").isin("oversize", "displaced")
    changed = moves.filter(is_excluded | (F.col("place") != "layer"))
    if counties := get_partition_values(changed, "src"):
        unchanged = warehouse.read(RESERVE, counties).join(
            changed, list(PARCEL), "left_anti"
        )
        inserts = moves.filter(is_excluded).selectExpr(
            *CANDIDATE_COLUMNS, "move AS place"
        )
        warehouse.extend(RESERVE, unchanged.unionByName(inserts), counties)
    return counties


def _apply_to_accounts(warehouse: Warehouse, moves: DataFrame) -> None:
    """Upsert each account's delivery, even if it yields no parcel. Loading or withdrawing a county clears its rows."""
    account_events = moves.filter("move = 'delivered'")
    county_events = moves.filter("move IN ('loaded', 'withdrawn')")
    counties = get_partition_values(account_events.union(county_events), "src")
    existing = warehouse.read(DELIVERED_ACCOUNTS, counties)
    unchanged = existing.join(account_events, list(ACCOUNT_KEY), "left_anti").filter(
        ~_county_partition_filter(county_events)
    )
    warehouse.extend(
        DELIVERED_ACCOUNTS,
        unchanged.unionByName(account_events.select(existing.columns)),
        counties,
    )


def _apply_to_counties(warehouse: Warehouse, moves: DataFrame) -> None:
    loaded, withdrawn = (
        moves.filter(F.col("move") == move).select("src")
        for move in ("loaded", "withdrawn")
    )
    warehouse.replace(
        LOADED_COUNTIES,
        warehouse.read(LOADED_COUNTIES).union(loaded).subtract(withdrawn),
    )


def _update_oversize_audit(warehouse: Warehouse, counties: list[str]) -> None:
    oversize = warehouse.read(RESERVE, counties).filter("place = 'oversize'")
    deduplicated = _union_all(warehouse.read(PARCELS, counties), oversize).withColumn(
        "copies", F.lit(1)
    )
    unchanged = warehouse.read("oversize_audit").filter(~F.col("src").isin(counties))
    warehouse.replace(
        "oversize_audit",
        unchanged.unionByName(parcels.audit_oversize_removal(deduplicated)),
    )


def _county_partition_filter(df: DataFrame) -> Column:
    """Build a filter on the counties in ``df``, using literal values so that Spark can prune partitions."""
    return F.col("src").isin(get_partition_values(df, "src"))


def _union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
