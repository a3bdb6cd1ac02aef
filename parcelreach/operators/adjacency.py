"""Adjacency operations: contiguous parcel blocks and hop distances between tracts.

Shapes are adjacent if they share an exact vertex. They are linked through that vertex rather than pairwise, so the
cost of a vertex is linear in the number of shapes that share it.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelreach.functions.geo import has_geom, vertices
from parcelreach.operators.components import LINKS_PER_TASK, connected_components
from parcelreach.operators.skew import in_blocks, join_aggregate, spread
from parcelreach.workspace import (
    checkpoint,
    materialize_with_metrics,
    snapshot,
    temporary_snapshots,
)

_UNREACHABLE_DISTANCE = 2**62


def explode_vertices(shapes: DataFrame, key: str) -> DataFrame:
    """Return one row of ``key``, ``x`` and ``y`` per vertex, skipping shapes with missing geometry."""
    return shapes.select(key, F.inline(F.when(has_geom(), vertices())))


def find_contiguous_blocks(
    shapes: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each shape with the minimum id and the size of its connected component of adjacent shapes."""
    shape_vertices = checkpoint(explode_vertices(shapes, "shape_id"))
    id_ranges = shape_vertices.groupBy("x", "y").agg(
        F.expr("min(shape_id) AS lowest"), F.expr("max(shape_id) AS highest")
    )
    links = join_aggregate(
        shape_vertices, id_ranges.filter("lowest < highest"), ["x", "y"]
    ).filter("shape_id != lowest")
    labels = connected_components(
        links.select("shape_id", "lowest"), links_per_task
    ).toDF("shape_id", "block_id")
    labels_with_size = join_aggregate(
        labels, labels.groupBy("block_id").count(), "block_id"
    )
    return (
        shapes.select("shape_id")
        .join(labels_with_size, "shape_id", "left")
        .selectExpr(
            "shape_id",
            "coalesce(block_id, shape_id) AS block_id",
            "coalesce(count, 1) AS block_size",
        )
    )


def compute_hops_to_hosts(
    tracts: DataFrame, hosts: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return the nearest host and its hop distance for each ``tract``, breaking ties by lowest host code.

    Tracts are partitioned into blocks of consecutive codes, which are mostly neighbours. Each iteration relaxes
    distances to convergence within every block, then propagates them across block boundaries. The iteration count
    therefore scales with the number of blocks on a path rather than with its length.
    """
    tract_junctions = explode_vertices(tracts, "tract").selectExpr(
        "tract", "concat_ws(' ', x + 0D, y + 0D) AS junction"
    )
    seeds = hosts.selectExpr("tract", "0 AS hops", "tract AS host_tract").distinct()
    links = in_blocks(
        tract_junctions.join(seeds, "tract", "left"), links_per_task, "tract"
    )

    label_sql = "if(hops IS NULL, NULL, struct(hops, host_tract))"
    improved_count_sql = f"count_if(NOT least(offer, {label_sql}) <=> {label_sql})"
    with temporary_snapshots(tracts.sparkSession) as save_snapshot:
        while True:
            links = save_snapshot(
                spread(links, "block")
                .groupBy("block")
                .applyInArrow(_relax_block_distances, links.schema)
            )
            by_junction = links.withColumn("hops", F.expr("hops + 1")).groupBy(
                "junction"
            )
            candidates = join_aggregate(
                links, by_junction.agg(F.expr(f"min({label_sql}) AS offer")), "junction"
            )
            candidates, metrics = materialize_with_metrics(
                candidates, save_snapshot, better=improved_count_sql
            )
            if not metrics["better"]:
                break
            links = candidates.selectExpr(
                "tract",
                "junction",
                f"inline(array(least(offer, {label_sql})))",
                "block",
            )
        distances = snapshot(links.select("tract", "hops", "host_tract").distinct())
    return tracts.select("tract").join(distances, "tract", "left")


def _relax_block_distances(links: pa.Table) -> pa.Table:
    """Relax distances over a block's tract-junction links until convergence."""
    tract_idx, junction_idx = (
        pc.index_in(links[name], pc.unique(links[name])).to_numpy()
        for name in ("tract", "junction")
    )
    hosts = pc.unique(links["host_tract"]).drop_null().sort()
    # Encode each label as a single integer that sorts by distance, then by host.
    stride = max(len(hosts), 1)
    initial_labels = pc.add(
        pc.multiply(links["hops"].cast(pa.int64()), stride),
        pc.index_in(links["host_tract"], hosts),
    )
    tract_labels = np.full(tract_idx.max() + 1, _UNREACHABLE_DISTANCE)
    junction_labels = np.full(junction_idx.max() + 1, _UNREACHABLE_DISTANCE)
    candidates = initial_labels.fill_null(_UNREACHABLE_DISTANCE).to_numpy()
    while (improved := candidates < tract_labels[tract_idx]).any():
        np.minimum.at(tract_labels, tract_idx[improved], candidates[improved])
        np.minimum.at(junction_labels, junction_idx, tract_labels[tract_idx])
        candidates = junction_labels[junction_idx] + stride
    hops, host_idx = (
        pa.array(part, mask=tract_labels[tract_idx] == _UNREACHABLE_DISTANCE)
        for part in np.divmod(tract_labels[tract_idx], stride)
    )
    updated_columns = {
        "hops": hops.cast(pa.int32()),
        "host_tract": hosts.take(host_idx),
    }
    return pa.table(
        {name: updated_columns.get(name, links[name]) for name in links.column_names}
    )
