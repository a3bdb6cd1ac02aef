"""Build rings from the boundary edges that remain after repairing or dissolving polygons.

A chain is a connected set of edges ``x0, y0, x1, y1``. ``net`` is an edge's multiplicity; negative means reversed.
"""

import numpy as np
import pyarrow as pa

from parcelreach.kernels.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    records,
    run_start_mask,
)
from parcelreach.kernels.outlines import build_closed_rings, to_geoms


def trace_chains(chains: pa.Array) -> pa.Array:
    """Convert each chain to single-ring polygons, dropping collinear vertices.

    Most chains visit each vertex only once. These are ordered in one vectorized pass using pointer jumping.
    """
    x0, y0, x1, y1, net = (field.to_numpy() for field in chains.flatten().flatten())
    offsets = lengths_to_offsets(lengths := chains.value_lengths().to_numpy())
    chain_idx = offsets_to_parent_indices(offsets)
    start, end = np.where(net > 0, [[x0, y0], [x1, y1]], [[x1, y1], [x0, y0]])
    by_start, by_end = (
        np.lexsort((*points[::-1], chain_idx)) for points in (start, end)
    )
    prev_edge = by_end[np.argsort(by_start)]
    heads = by_start[offsets[:-1]]

    ancestor = prev_edge.copy()
    rank = np.ones(len(chain_idx), np.int64)
    ancestor[heads], rank[heads] = heads, 0
    for _ in range(int(lengths.max(initial=0)).bit_length()):
        ancestor, rank = ancestor[ancestor], rank + rank[ancestor]
    is_irregular = (
        (np.abs(net) != 1)
        | (ancestor != heads[chain_idx])
        | ~run_start_mask(chain_idx, *start[:, by_start])
    )
    delta = end - start
    position = start - start[:, heads[chain_idx]]
    areas = np.bincount(
        chain_idx, position[0] * delta[1] - position[1] * delta[0], len(chains)
    )
    needs_fallback = (np.bincount(chain_idx, is_irregular, len(chains)) > 0) | (
        areas == 0
    )

    corners = np.flatnonzero(
        ~needs_fallback[chain_idx] & _is_turn(delta, delta[:, prev_edge])
    )
    corners = corners[np.lexsort((rank[corners], chain_idx[corners]))]
    corner_offsets = lengths_to_offsets(
        np.bincount(chain_idx[corners], minlength=len(chains))[~needs_fallback]
    )
    x, y = start[
        :, np.insert(corners, corner_offsets[1:], corners[corner_offsets[:-1]])
    ].copy()
    unit_offsets = np.arange(len(corner_offsets))
    simple_geoms = to_list_array(
        to_list_array(
            to_list_array(records(x=x, y=y), corner_offsets + unit_offsets),
            unit_offsets,
        ),
        unit_offsets,
    )
    fallback_geoms = to_geoms(
        [
            [[_drop_collinear_vertices(ring)] for ring in _trace_rings(edges)]
            for edges in chains.filter(needs_fallback).to_pylist()
        ]
    )
    return pa.concat_arrays([simple_geoms, fallback_geoms]).take(
        np.argsort(np.argsort(needs_fallback, stable=True))
    )


def walk_chains(chains: pa.Array) -> pa.Array:
    """Convert each chain to single-ring polygons, keeping all vertices. The edges need not be connected."""
    return to_geoms(
        [[[ring] for ring in _trace_rings(edges)] for edges in chains.to_pylist()]
    )


def _trace_rings(edges: list[dict]) -> list[np.ndarray]:
    """Trace the rings of a possibly self-touching chain."""
    directed_edges = []
    for x0, y0, x1, y1, net in map(dict.values, edges):
        directed_edges += [
            ((x0, y0), (x1, y1)) if net > 0 else ((x1, y1), (x0, y0))
        ] * abs(net)
    return build_closed_rings(directed_edges)


def _drop_collinear_vertices(ring: np.ndarray) -> np.ndarray:
    delta = np.diff(ring, axis=0).T
    corners = ring[:-1][_is_turn(delta, np.roll(delta, 1, axis=1))]
    return np.concatenate([corners, corners[:1]])


def _is_turn(outgoing: np.ndarray, incoming: np.ndarray) -> np.ndarray:
    return outgoing[0] * incoming[1] != outgoing[1] * incoming[0]
