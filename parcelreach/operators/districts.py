"""Dissolve shapes that share an edge and a ``use_class`` into districts, and trace their boundaries.

With every ring oriented so its interior is on the left, a shared edge occurs once in each direction and cancels in a
sum, regardless of district size. The remaining edges form chains, which are traced independently. Edges are
range-partitioned by grid cell, so most chains are traced within a single task. Only chains that may continue in
another cell or batch are shuffled again.
"""

from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelreach.kernels.arrays import (
    label_connected_components,
    to_list_array,
    records,
    run_start_mask,
)
from parcelreach.kernels.chains import trace_chains
from parcelreach.kernels.shapes import Shapes
from parcelreach.operators import components
from parcelreach.operators.batches import Expansion, apply_kernel, expand_rows
from parcelreach.operators.outlines import assemble_polygons, with_shell_id
from parcelreach.operators.skew import spread
from parcelreach.schemas import GEOM
from parcelreach.workspace import (
    checkpoint,
    run_in_parallel,
    snapshot,
    without_size_estimate,
)

_EDGE_COLUMNS = ["x0", "y0", "x1", "y1"]
# Edges are sorted by grid cell. Cells are large enough to fully contain most chains.
_CELLS_PER_DEGREE = 16
# Number of Arrow batches traced together, so that most cells in a chunk are complete.
_BATCHES_PER_CHUNK = 8
_TRACE_SCHEMA = f"""
    link struct<lot bigint, leader bigint, is_final boolean>,
    border struct<lot bigint, use_class string, x0 double, y0 double, x1 double, y1 double, net bigint>,
    traced struct<chain bigint, district_id bigint, rings {GEOM}>"""


class Districts(NamedTuple):
    """One row per district in ``totals``, and one per boundary ring in ``rings``, where ``part`` is the district id."""

    totals: DataFrame
    rings: DataFrame


def trace_districts(repaired: DataFrame) -> Districts:
    """Build districts from the output of ``repair_polygons`` without collecting a district into one row or task.

    The totals have ``district_id`` (the minimum ``shape_id``), ``use_class``, ``parcels`` and ``area``. Duplicate
    geometries count as separate parcels but contribute their area only once.
    """
    lot_aggs = "min(shape_id) AS lot", "count(*) AS parcels", "any_value(area) AS area"
    lots = checkpoint(
        repaired.groupBy("use_class", "geom").agg(*map(F.expr, lot_aggs))
    ).filter("area > 0")
    edge_schema = (
        "x0 double, y0 double, x1 double, y1 double, way bigint, is_astride boolean"
    )
    edges = expand_rows(
        lots, _extract_directed_edges, ["lot", "use_class"], edge_schema
    )
    # Hash collisions are harmless: the endpoints just share a chain. Districts that touch at a corner also share a
    # chain until they are split by district id.
    endpoint_exprs = [f"xxhash64(use_class, x{suffix}, y{suffix})" for suffix in "01"]
    net_edges = _aggregate_edges(edges).selectExpr(
        "*", f"{endpoint_exprs[0]} AS first", f"{endpoint_exprs[1]} AS second"
    )
    results = without_size_estimate(
        snapshot(net_edges.mapInArrow(_trace_batches, _TRACE_SCHEMA))
    )
    links, borders, traced = (
        results.filter(f"{name} IS NOT NULL").select(f"{name}.*")
        for name in results.columns
    )
    labels, chain_edges = run_in_parallel(
        repaired.sparkSession,
        lambda: without_size_estimate(
            components.connected_components(
                links.filter("NOT is_final").drop("is_final")
            )
        ),
        lambda: components.label_link_components(borders, *endpoint_exprs, "chain"),
    )
    rings = (
        spread(_with_district_id(chain_edges, labels), "chain", "district_id")
        .groupBy("chain", "district_id")
        .agg(F.expr("sort_array(collect_list(struct(x0, y0, x1, y1, net))) AS sides"))
        .select(
            "chain",
            "district_id",
            apply_kernel(trace_chains, GEOM, "sides").alias("rings"),
        )
        .union(traced)
        .selectExpr("chain", "district_id", "posexplode(flatten(rings))")
        .selectExpr(
            "district_id AS part", "xxhash64(chain, pos) AS ring_id", "col AS ring"
        )
    )
    labelled_lots = _with_district_id(
        lots.drop("geom"), labels.union(links.filter("is_final").drop("is_final"))
    )
    district_aggs = F.expr("sum(parcels) AS parcels"), F.expr("sum(area) AS area")
    return Districts(
        labelled_lots.groupBy("district_id", "use_class").agg(*district_aggs),
        with_shell_id(rings),
    )


def dissolve_districts(repaired: DataFrame) -> DataFrame:
    """Return the totals from ``trace_districts`` with each district's rings assembled into one ``geom``."""
    totals, rings = trace_districts(repaired)
    return totals.join(
        assemble_polygons(rings).withColumnRenamed("part", "district_id"),
        "district_id",
        "left",
    )


def _with_district_id(df: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = df.join(labels.toDF("lot", "district_id"), "lot", "left")
    return labelled.withColumn("district_id", F.coalesce("district_id", "lot"))


def _aggregate_edges(edges: DataFrame) -> DataFrame:
    """Sort edges by grid cell and add the minimum lot id sharing each edge as ``lowest``.

    One row of that lot carries ``net``, the sum of the edge's ``way`` values.
    """
    # Range-partition on integers: Spark normalises double window keys, which would trigger a second shuffle.
    partition_cols = ["cell", "use_class", "strip"]
    cell_sql = ", ".join(f"rint({axis}0 * {_CELLS_PER_DEGREE})" for axis in "xy")
    partitioned = edges.selectExpr(
        "*", f"hash({cell_sql}) AS cell", "floor(x0 * 1e9) AS strip"
    ).repartitionByRange(*partition_cols)
    edge_window = (
        f"PARTITION BY {', '.join(partition_cols + _EDGE_COLUMNS)} ORDER BY lot"
    )
    unbounded_window = (
        f"OVER ({edge_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    net_sql = f"if(row_number() OVER ({edge_window}) = 1, sum(way) {unbounded_window}, 0) AS net"
    min_lot_sql = f"if(way = 0, lot, min(lot) {unbounded_window}) AS lowest"
    net_edges = partitioned.selectExpr(
        "cell", "lot", "use_class", *_EDGE_COLUMNS, "is_astride", min_lot_sql, net_sql
    )
    return net_edges.filter(
        "lot != lowest OR net != 0 OR is_astride"
    ).sortWithinPartitions("cell", "use_class")


def _trace_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run ``_trace_local_chains`` on each chunk, yielding ``_TRACE_SCHEMA`` rows with exactly one non-null column."""
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        results = _trace_local_chains(pa.concat_batches(chunk))
        for name, rows in results.items():
            yield pa.record_batch(
                {
                    column: pa.nulls(len(rows), results[column].type)
                    for column in results
                }
                | {name: rows}
            )


def _trace_local_chains(edges: pa.RecordBatch) -> dict[str, pa.StructArray]:
    """Trace the chains that are complete within a chunk of aggregated edges.

    Returns complete chains as ``traced`` and the edges of the others as ``border``. Each ``link`` maps a lot to the
    minimum lot connected to it within the chunk. A link ``is_final`` unless its district may continue elsewhere:
    through a lot that spans cells, or in the first or last (cell, use class) group, which may be incomplete.
    """
    lots, (lot_idx, min_lot_idx) = np.unique(
        [edges["lot"].to_numpy(), edges["lowest"].to_numpy()], return_inverse=True
    )
    nodes, endpoints = np.unique(
        [edges["first"].to_numpy(), edges["second"].to_numpy()], return_inverse=True
    )
    values = {name: edges[name].to_numpy() for name in (*_EDGE_COLUMNS, "net")}
    is_border = values["net"] != 0
    lot_labels = label_connected_components(lot_idx, min_lot_idx, len(lots))
    node_labels = label_connected_components(*endpoints[:, is_border], len(nodes))
    district = lot_labels[lot_idx]
    chain = node_labels[endpoints[0]]

    group_ids = np.cumsum(
        run_start_mask(edges["cell"].to_numpy(), np.asarray(edges["use_class"]))
    )
    incomplete_districts = district[
        np.asarray(edges["is_astride"])
        | (group_ids == 1)
        | (group_ids == group_ids[-1])
    ]
    is_open = np.isin(
        chain, node_labels[endpoints[:, np.isin(district, incomplete_districts)]]
    )

    closed_idx = np.flatnonzero(is_border & ~is_open)
    closed_idx = closed_idx[
        np.lexsort(
            [key[closed_idx] for key in reversed([chain, district, *values.values()])]
        )
    ]
    starts = np.flatnonzero(run_start_mask(chain[closed_idx], district[closed_idx]))
    rings = trace_chains(
        to_list_array(
            records(**values).take(closed_idx), np.append(starts, len(closed_idx))
        )
    )
    links = records(
        lot=lots,
        leader=lots[lot_labels],
        is_final=~np.isin(lot_labels, incomplete_districts),
    )
    return {
        "link": links.filter(lots != lots[lot_labels]),
        "border": records(
            lot=lots[district], use_class=edges["use_class"], **values
        ).filter(is_border & is_open),
        "traced": records(
            chain=nodes[chain[closed_idx[starts]]],
            district_id=lots[district[closed_idx[starts]]],
            rings=rings,
        ),
    }


def _extract_directed_edges(batch: pa.RecordBatch) -> Expansion:
    """Extract the edges of valid rings with endpoints in (x, y) order. ``way`` is 1 if the interior is on the left.

    ``is_astride`` flags lots with vertices in multiple grid cells. An edge is assigned to the cell of its lower
    endpoint. If it ends in another cell, a zero-length marker edge with ``way`` 0 makes it visible to that cell.
    """
    shapes = Shapes(batch["geom"])
    # Adding 0 normalises -0 to 0, so equal edges have identical representations.
    x = shapes.x + 0.0
    y = shapes.y + 0.0
    next_idx = shapes.next
    orientation = np.sign(
        shapes.ring_sum(
            (x + x[next_idx] - 2 * x[shapes.ring_start]) * (y[next_idx] - y)
        )
    )
    interior_sign = np.where(shapes.is_shell, orientation, -orientation).astype(
        np.int64
    )
    start = np.flatnonzero((x != x[next_idx]) | (y != y[next_idx]))
    end = next_idx[start]
    is_ascending = (x[start] < x[end]) | ((x[start] == x[end]) & (y[start] < y[end]))
    low = np.where(is_ascending, start, end)
    high = np.where(is_ascending, end, start)
    direction = np.where(is_ascending, 1, -1) * interior_sign[shapes.vertex_ring[start]]

    cell = np.rint(np.array([x, y]) * _CELLS_PER_DEGREE)
    shape_idx = shapes.vertex_shape
    multi_cell_shapes = shape_idx[run_start_mask(*cell) & ~run_start_mask(shape_idx)]
    markers = high[(cell[:, low] != cell[:, high]).any(axis=0)]
    low = np.append(low, markers)
    high = np.append(high, markers)
    direction = np.append(direction, np.zeros_like(markers))
    values = (
        x[low],
        y[low],
        x[high],
        y[high],
        direction,
        np.isin(shape_idx[low], multi_cell_shapes),
    )
    return shape_idx[low], {
        name: pa.array(column)
        for name, column in zip([*_EDGE_COLUMNS, "way", "is_astride"], values)
    }
