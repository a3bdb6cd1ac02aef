"""Connected components by iterative graph contraction.

Based on Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions" (2018). Each
iteration merges every node into its minimum-hash neighbour, which removes a constant fraction of the nodes. The
number of iterations is logarithmic in the size of the graph, regardless of its diameter.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelreach.kernels.arrays import label_connected_components
from parcelreach.operators.batches import Expansion, expand_rows
from parcelreach.operators.skew import join_aggregate
from parcelreach.workspace import (
    materialize_with_metrics,
    snapshot,
    temporary_snapshots,
    without_size_estimate,
)

# Maximum number of links to resolve in a single task.
LINKS_PER_TASK = 500_000


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each ``node`` linked to another node, with its component's minimum node id as ``component``.

    ``links`` is an edge list with two columns of node ids. Direction and duplicates are ignored.
    """
    links = links.toDF("node", "component")
    contractions = []
    with temporary_snapshots(links.sparkSession) as temp_snapshot:
        while True:
            # Reduce each batch to a spanning forest first to limit shuffle volume for dense subgraphs.
            forests = links.mapInArrow(
                lambda batches: map(_link_to_min_node, batches), links.schema
            )
            links, metrics = materialize_with_metrics(
                forests.filter("node != component"), temp_snapshot, links="count(*)"
            )
            if metrics["links"] <= links_per_task:
                break
            contractions.append(
                temp_snapshot(
                    _select_min_hash_neighbours(links, seed=len(contractions))
                )
            )
            links = _relabel(
                _relabel(links, "node", contractions[-1]), "component", contractions[-1]
            ).distinct()

        labels = links.repartition(1).mapInArrow(_merge_remaining_links, links.schema)
        for contraction in reversed(contractions):
            labels = _relabel(contraction, "component", temp_snapshot(labels))
        labels = snapshot(labels)
    if not contractions:
        return labels
    min_nodes = labels.groupBy("component").agg(F.expr("min(node) AS lowest"))
    return join_aggregate(labels, min_nodes, "component").selectExpr(
        "node", "lowest AS component"
    )


def with_component(
    df: DataFrame, key: str, links: DataFrame, output_col: str
) -> DataFrame:
    """Add the component id of each row's ``key`` as ``output_col``. Rows without links default to their own key."""
    labels = connected_components(links).toDF(key, output_col)
    return df.join(labels, key, "left").withColumn(
        output_col, F.coalesce(output_col, key)
    )


def label_link_components(
    links: DataFrame, src_sql: str, dst_sql: str, output_col: str
) -> DataFrame:
    """Add the minimum node id of each link's component as ``output_col``.

    ``src_sql`` and ``dst_sql`` are SQL expressions for the link's bigint node ids. Each batch is contracted to its
    local components, and only those that share a node go through the distributed algorithm. Labels do not depend on
    row order, but colocating adjacent links leaves few components to merge.
    """
    with_endpoints = links.selectExpr(
        "*", f"{src_sql} AS _first", f"{dst_sql} AS _second"
    )
    labelled = without_size_estimate(
        snapshot(
            expand_rows(
                with_endpoints,
                _label_batch_components,
                links.columns,
                "_piece bigint",
                LINKS_PER_TASK,
            )
        )
    )
    endpoints = labelled.selectExpr(
        "_piece", f"explode(array({src_sql}, {dst_sql})) AS node"
    )
    shared_nodes = (
        endpoints.groupBy("node")
        .agg(F.expr("collect_set(_piece) AS met"))
        .filter("size(met) > 1")
    )
    return with_component(
        labelled,
        "_piece",
        shared_nodes.selectExpr("explode(met)", "array_min(met)"),
        output_col,
    ).drop("_piece")


def _label_batch_components(links: pa.RecordBatch) -> Expansion:
    """Label each link with the minimum node id of its component within the batch."""
    nodes, endpoints = np.unique(
        np.concatenate([links["_first"], links["_second"]]), return_inverse=True
    )
    src, dst = endpoints.reshape(2, -1)
    return np.arange(len(src)), {
        "_piece": pa.array(nodes[label_connected_components(src, dst, len(nodes))[src]])
    }


def _select_min_hash_neighbours(links: DataFrame, seed: int) -> DataFrame:
    neighbours = links.selectExpr(
        "stack(4, node, component, component, node, node, node, component, component) AS (node, neighbour)"
    )
    return neighbours.groupBy("node").agg(
        F.expr(f"min_by(neighbour, xxhash64(neighbour, {seed})) AS component")
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = df.join(labels.toDF(column, "label"), column, "left")
    return joined.withColumn(column, F.coalesce("label", column)).select(
        "node", "component"
    )


def _merge_remaining_links(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if remaining := list(batches):
        yield _link_to_min_node(pa.concat_batches(remaining))


def _link_to_min_node(links: pa.RecordBatch) -> pa.RecordBatch:
    """Link each node to the minimum node of its component within the batch."""
    endpoints = pa.concat_arrays(links.columns)
    nodes = pc.unique(endpoints).sort()
    src, dst = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    return pa.record_batch(
        [nodes, nodes.take(label_connected_components(src, dst, len(nodes)))],
        schema=links.schema,
    )
