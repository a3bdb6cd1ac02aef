"""Streaming jobs for tax rolls, shapes, deliveries and polygon files. Results are independent of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelreach.functions.geo import REGION_GEOHASH_LENGTH
from parcelreach.operators import parcels, rolls
from parcelreach.operators.campuses import explode_modes
from parcelreach.operators.parcels import ACCOUNT_KEY
from parcelreach.plans.access_counts import COUNT_KEY, COUNTS, ModeCounts
from parcelreach.plans.parcels import PARCELS
from parcelreach.plans.study import Study
from parcelreach.plans.upkeep import update_layer
from parcelreach.sources.merges import lookup, upsert
from parcelreach.sources.warehouse import Warehouse
from parcelreach.streaming.runner import start
from parcelreach.workspace import run_in_parallel, snapshot

ACCOUNTS = "accounts"
SURVIVORS = "surviving_parcels"

# Parcels without a tax ID are never duplicates, so their key includes the shape ID.
_DEDUP_KEY = "struct(tax_id, geohash, if(tax_id IS NULL, shape_id, NULL) AS lone_shape) AS duplicate_key"
_REGION = f"left(geohash, {REGION_GEOHASH_LENGTH}) AS region"


def track_accounts(
    roll_lines: DataFrame,
    study: Study,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``accounts`` with each residential account's record count, total units and first use code.

    Each roll file must arrive within a single batch, because parsing its lines requires its headers.
    """

    def aggregate_accounts(df: DataFrame) -> DataFrame:
        agg_exprs = (
            "sum(records) AS records",
            "sum(total_units) AS total_units",
            "min(first) AS first",
        )
        return df.groupBy(*ACCOUNT_KEY).agg(*map(F.expr, agg_exprs))

    def upsert_batch(lines: DataFrame, batch_id: int) -> None:
        residential = rolls.filter_residential(
            rolls.roll_records(lines, study.sources), study.sources
        )
        accounts = aggregate_accounts(
            residential.filter("tax_id IS NOT NULL").selectExpr(
                *ACCOUNT_KEY,
                "1L AS records",
                "cast(units AS decimal(38)) AS total_units",
                "struct(file_name, line_no, use_code) AS first",
            )
        )
        if warehouse.has(ACCOUNTS):
            accounts = snapshot(accounts)
            accounts = aggregate_accounts(
                accounts.unionByName(lookup(warehouse, ACCOUNTS, accounts, ACCOUNT_KEY))
            )
        upsert(
            warehouse,
            ACCOUNTS,
            accounts,
            ACCOUNT_KEY,
            partition_by="src",
            version=batch_id,
        )

    return start(roll_lines, warehouse, ACCOUNTS, upsert_batch, interval)


def read_current_accounts(warehouse: Warehouse) -> DataFrame:
    """Read the accounts written so far by ``track_accounts``."""
    units_expr = "try_cast(total_units AS bigint) AS total_units"
    return warehouse.read(ACCOUNTS).selectExpr(
        *ACCOUNT_KEY, "records", units_expr, "first.use_code"
    )


def track_parcels(
    shapes: DataFrame, study: Study, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``surviving_parcels`` with the deduplicated residential parcels and their tracts.

    The duplicate with the lowest ``(src, shape_id)`` is kept, so a late arrival can replace a stored parcel.
    Oversize parcels are also stored, because they still take precedence over their lower-ranked duplicates.
    """
    accounts, tracts = run_in_parallel(
        study.spark,
        lambda: snapshot(parcels.get_first_records(study.residential_records)),
        lambda: study.tracts,
    )
    active_sources = study.sources.filter("active")

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        candidates = parcels.build_distinct_parcels(
            parcels.identify_shapes(batch, active_sources), accounts
        ).filter("x IS NOT NULL")
        candidates = candidates.selectExpr(
            _DEDUP_KEY,
            _REGION,
            "src",
            "shape_id",
            "use_code",
            "units",
            "area",
            "x",
            "y",
        )
        if warehouse.has(SURVIVORS):
            candidates = snapshot(candidates)
            existing = lookup(warehouse, SURVIVORS, candidates, ["duplicate_key"])
            existing_ranks = existing.selectExpr(
                "duplicate_key", "struct(src, shape_id) AS held"
            )
            candidates = candidates.join(
                existing_ranks, "duplicate_key", "left"
            ).filter("held IS NULL OR struct(src, shape_id) < held")
        updates = parcels.assign_tracts(candidates.drop("held"), tracts)
        upsert(
            warehouse,
            SURVIVORS,
            updates,
            ["duplicate_key"],
            partition_by="region",
            version=batch_id,
        )

    return start(shapes, warehouse, SURVIVORS, upsert_batch, interval)


def read_current_tract_land(warehouse: Warehouse) -> DataFrame:
    """Return each tract's parcel count and residential land area from the current output of ``track_parcels``."""
    return parcels.tract_land(parcels.drop_oversize(warehouse.read(SURVIVORS))).drop(
        "units"
    )


def track_deliveries(
    archives: DataFrame, study: Study, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Update the stored ``parcels`` layer, its weights and its tract land totals as zipped deliveries arrive."""
    return start(
        archives,
        warehouse,
        PARCELS,
        lambda batch, _: update_layer(warehouse, study.sources, batch),
        interval,
    )


def track_access(
    files: DataFrame, study: Study, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Update ``mode_counts`` as polygon files arrive. Each batch evaluates only its own polygons."""
    counts = ModeCounts(warehouse, study.homes, study.campuses)
    return start(
        files, warehouse, COUNTS, lambda batch, _: counts.add_files(batch), interval
    )


def read_current_people_by_count(
    residents: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Aggregate parcels and people by travel mode and reachable campus count (including 0) from ``track_access``."""
    with_counts = (
        explode_modes(residents)
        .join(warehouse.read(COUNTS), COUNT_KEY, "left")
        .fillna({"institution_count": 0})
    )
    agg_exprs = F.expr("count(*) AS parcels"), F.expr("sum(people) AS people")
    return with_counts.groupBy("travel_mode", "institution_count").agg(*agg_exprs)
