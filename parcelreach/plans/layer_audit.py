"""Consistency checks that the stored parcel layer matches a full rebuild from its candidates.

A layer updated in place for months can drift because of a restored backup, a second writer or a manual edit. The
audit recomputes all derived values from the stored tables alone, without reading parcel geometries.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelreach.operators import parcels
from parcelreach.operators.parcels import ACCOUNT_KEY, PARCEL
from parcelreach.plans.layer_changes import (
    require_no_pending_change,
    read_stored_candidates,
    load_tract_index,
)
from parcelreach.plans.parcels import DELIVERED_ACCOUNTS, LOADED_COUNTIES, PARCELS
from parcelreach.sources.warehouse import Warehouse
from parcelreach.workspace import run_in_parallel, snapshot

# Relative tolerance: floating-point sums of areas vary slightly with summation order.
TOLERANCE = 1e-9


def evaluate_layer_rules(warehouse: Warehouse) -> DataFrame:
    """Evaluate each ``rule`` against the stored rows and return the result in the ``holds`` column.

    Rows are identified by ``src``, ``shape_id`` and ``tract``. The rules are:

    - 'county': a candidate's county is loaded.
    - 'delivery': a candidate comes from its account's latest delivery, or has no archive if there was no delivery.
    - 'place': a candidate's status (in the layer, oversize or displaced) matches the size and deduplication rules.
    - 'tract': a parcel is assigned to the tract that contains its centre.
    - 'weight': a parcel's weight equals its share of the total parcel area in its tract.
    - 'tract_land': a tract's residential area in ``census`` equals that total. These rows have no county.
    """
    require_no_pending_change(warehouse)
    candidates = read_stored_candidates(warehouse).drop("geom")
    layer = warehouse.read(PARCELS)
    statuses, tract_index, tract_areas = run_in_parallel(
        warehouse.spark,
        lambda: parcels.with_parcel_status(candidates, "due"),
        lambda: load_tract_index(warehouse),
        lambda: snapshot(
            parcels.tract_land(layer).selectExpr("tract", "residential_area AS land")
        ),
    )
    loaded_counties = warehouse.read(LOADED_COUNTIES).selectExpr(
        "src", "true AS is_loaded"
    )
    latest_deliveries = warehouse.read(DELIVERED_ACCOUNTS).selectExpr(
        *ACCOUNT_KEY, "archive_name AS latest"
    )
    centres = layer.filter("ctr_x IS NOT NULL").selectExpr(
        *PARCEL, "tract AS stored", "ctr_x AS x", "ctr_y AS y"
    )
    assignments = parcels.assign_tracts(centres, tract_index).selectExpr(
        *PARCEL, "stored AS tract", "tract AS found"
    )
    null_key_cols = "string(NULL) AS src", "bigint(NULL) AS shape_id"
    census = warehouse.read("census").selectExpr(
        *null_key_cols, "tract", "residential_area"
    )
    rules = {
        "county": (candidates.join(loaded_counties, "src", "left"), "is_loaded"),
        "delivery": (
            candidates.join(latest_deliveries, list(ACCOUNT_KEY), "left"),
            "archive_name <=> latest",
        ),
        "place": (statuses, "place = due"),
        "tract": (assignments, "tract <=> found"),
        "weight": (
            layer.join(tract_areas, "tract", "left"),
            _approx_equal_sql("tract_pct", "try_divide(area, land)"),
        ),
        "tract_land": (
            census.join(tract_areas, "tract", "full"),
            _approx_equal_sql("residential_area", "land"),
        ),
    }
    results = (
        df.selectExpr(
            f"'{rule}' AS rule", *PARCEL, "tract", f"({condition}) IS TRUE AS holds"
        )
        for rule, (df, condition) in rules.items()
    )
    return reduce(DataFrame.union, results)


def audit_layer(warehouse: Warehouse) -> DataFrame:
    """Aggregate the results of ``evaluate_layer_rules`` by rule and county.

    Returns the row count (``examined``), the violation count (``faults``), and the lowest failing shape id and tract.
    """
    agg_exprs = (
        "count(*) AS examined",
        "count_if(NOT holds) AS faults",
        "min(shape_id) FILTER (WHERE NOT holds) AS first_shape_id",
        "min(tract) FILTER (WHERE NOT holds) AS first_tract",
    )
    return (
        evaluate_layer_rules(warehouse)
        .groupBy("rule", "src")
        .agg(*map(F.expr, agg_exprs))
    )


def _approx_equal_sql(actual: str, expected: str) -> str:
    return f"{actual} <=> {expected} OR abs({actual} - {expected}) <= {TOLERANCE} * abs({expected})"
