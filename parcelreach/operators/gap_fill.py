"""Impute suppressed values of a tract measure so that each imputed value is the mean of its neighbours' values.

This is a sparse, symmetric linear system that decomposes into one system per gap: a connected set of tracts with
missing values. It is solved by distributed conjugate gradients with a block Jacobi preconditioner. Gaps nearly always
span only a few tracts and fit in one block, in which case the solver converges in one iteration. Only gaps too large
for a block need more.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelreach.functions.geo import geom_hash
from parcelreach.operators.adjacency import explode_vertices
from parcelreach.operators.components import LINKS_PER_TASK, with_component
from parcelreach.operators.skew import in_blocks, join_aggregate, salted_join, spread
from parcelreach.workspace import (
    checkpoint,
    materialize_with_metrics,
    snapshot,
    temporary_snapshots,
)

# The solver stops once the squared residual norm falls to this fraction of its initial value.
_CONVERGENCE_TOLERANCE = 1e-24
_VERTICES_PER_SLICE = 16


def impute_from_neighbours(
    tracts: DataFrame, measure: str, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each ``tract`` with its observed or imputed ``measure`` and that value's ``origin``.

    The origin is 'survey', 'filled', or 'unknown' if the tract is not connected to any known value.
    """
    keyed = checkpoint(
        tracts.select(
            "tract", F.col(measure).alias("given"), geom_hash().alias("node"), "geom"
        )
    )
    terms = checkpoint(_build_linear_system(keyed))
    terms = with_component(
        terms, "node", terms.filter("weight > 0").select("node", "neighbour"), "gap"
    )
    gaps = terms.groupBy("gap").agg(
        *map(F.expr, ("count(*) AS size", "min(low) AS floor", "max(high) AS ceiling"))
    )
    solvable = join_aggregate(terms, gaps.filter("floor IS NOT NULL"), "gap")
    # Split large gaps by tract code, since consecutive codes are usually adjacent.
    blocks = in_blocks(
        solvable,
        links_per_task,
        "gap",
        F.expr(f"if(size > {links_per_task}, place, NULL)"),
    )
    with temporary_snapshots(tracts.sparkSession) as temp_snapshot:
        solution = snapshot(_solve_conjugate_gradient(blocks, temp_snapshot))
    origin_sql = "CASE WHEN given IS NOT NULL THEN 'survey' WHEN value IS NOT NULL THEN 'filled' ELSE 'unknown' END"
    imputed = keyed.join(solution, "node", "left")
    return imputed.selectExpr(
        "tract", f"coalesce(given, value) AS {measure}", f"{origin_sql} AS origin"
    )


def _build_linear_system(tracts: DataFrame) -> DataFrame:
    """Build the terms of: sum(diagonal) * value[node] - sum(weight * value[neighbour]) = sum(pull).

    Tracts with identical geometry have the same neighbours and get the same value, so they form a single node.
    """
    total_aggs = (
        "count(*) - count(given) AS unknown",
        "count(given) AS known",
        "coalesce(sum(given), 0D) AS total",
    )
    attribute_aggs = (
        "min(given) AS low",
        "max(given) AS high",
        "min(tract) AS place",
        "any_value(geom) AS geom",
    )
    nodes = checkpoint(
        tracts.groupBy("node").agg(*map(F.expr, (*total_aggs, *attribute_aggs)))
    )
    unknown_nodes = nodes.filter("unknown > 0")
    neighbour_vertices = explode_vertices(nodes, "node").withColumnRenamed(
        "node", "neighbour"
    )
    pairs = salted_join(
        explode_vertices(unknown_nodes, "node"),
        neighbour_vertices,
        ["x", "y"],
        _VERTICES_PER_SLICE,
    )
    coupling_sql = "if(node = neighbour, 0, unknown)"
    return (
        pairs.select("node", "neighbour")
        .distinct()
        .join(
            unknown_nodes.selectExpr("node", "place", "double(unknown) AS copies"),
            "node",
        )
        .join(nodes.drop("place").withColumnRenamed("node", "neighbour"), "neighbour")
        .selectExpr(
            "node",
            "place",
            "neighbour",
            f"copies * {coupling_sql} AS weight",
            f"copies * (known + {coupling_sql}) AS diagonal",
            "copies * total AS pull",
            "low",
            "high",
        )
    )


def _solve_conjugate_gradient(
    terms: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Solve the system with the single-reduction conjugate gradient method of Chronopoulos and Gear (1989)."""
    static_cols = "node", "block", "diagonal", "floor", "ceiling"
    couplings = terms.filter("weight > 0").select(
        "block", "node", "neighbour", "weight"
    )
    agg_exprs = F.expr("sum(diagonal) AS diagonal"), F.expr("sum(pull) AS residual")
    state = terms.groupBy("node", "block", "floor", "ceiling").agg(*agg_exprs)
    state = materialize(
        state.selectExpr(
            *static_cols, "0D AS value", "residual", "0D AS direction", "0D AS effect"
        )
    )
    initial_norm = prev_norm = alpha = None
    while True:
        by_block = (
            spread(state, "block")
            .groupBy("block")
            .cogroup(spread(couplings, "block").groupBy("block"))
        )
        preconditioned = by_block.applyInArrow(
            _apply_block_preconditioner,
            state.withColumn("guess", F.col("value")).schema,
        )
        state, metrics = materialize_with_metrics(
            preconditioned, materialize, norm="coalesce(sum(residual * guess), 0D)"
        )
        norm = metrics["norm"]
        initial_norm = initial_norm or metrics["norm"]
        if norm <= _CONVERGENCE_TOLERANCE * initial_norm:
            return state.selectExpr(
                "node", "least(greatest(value, floor), ceiling) AS value"
            )
        neighbour_terms = couplings.join(
            state.selectExpr("node AS neighbour", "guess"), "neighbour"
        )
        state = state.join(
            neighbour_terms.groupBy("node").agg(
                F.expr("sum(weight * guess) AS pulled")
            ),
            "node",
            "left",
        )
        state = state.withColumn(
            "response", F.expr("diagonal * guess - coalesce(pulled, 0D)")
        )
        state, metrics = materialize_with_metrics(
            state, materialize, curvature="sum(guess * response)"
        )
        beta = norm / prev_norm if alpha else 0.0
        alpha = norm / (metrics["curvature"] - (beta * norm / alpha if alpha else 0))
        prev_norm = norm
        direction_sql = f"(guess + {beta!r}D * direction)"
        matvec_sql = f"(response + {beta!r}D * effect)"
        state = state.selectExpr(
            *static_cols,
            f"value + {alpha!r}D * {direction_sql} AS value",
            f"residual - {alpha!r}D * {matvec_sql} AS residual",
            f"{direction_sql} AS direction",
            f"{matvec_sql} AS effect",
        )


def _apply_block_preconditioner(state: pa.Table, couplings: pa.Table) -> pa.Table:
    """Add the preconditioned residual as ``guess`` by solving the block without its couplings to other blocks."""
    nodes = state["node"].combine_chunks()
    local_couplings = couplings.filter(pc.is_in(couplings["neighbour"], nodes))
    node_idx, neighbour_idx = (
        pc.index_in(local_couplings[name], nodes).to_numpy()
        for name in ("node", "neighbour")
    )
    weight = local_couplings["weight"].to_numpy()
    diagonal = state["diagonal"].to_numpy()
    residual = state["residual"].to_numpy()
    solution = np.zeros(len(nodes))
    direction = residual / diagonal
    norm = initial_norm = residual @ direction
    while norm > _CONVERGENCE_TOLERANCE / 1e4 * initial_norm:
        matvec = diagonal * direction - np.bincount(
            node_idx, weight * direction[neighbour_idx], len(nodes)
        )
        alpha = norm / (direction @ matvec)
        solution = solution + alpha * direction
        residual = residual - alpha * matvec
        prev_norm = norm
        norm = residual @ (residual / diagonal)
        direction = residual / diagonal + norm / prev_norm * direction
    return state.append_column("guess", pa.array(solution))
