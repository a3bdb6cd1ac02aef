"""Split polygons into grid tiles, so that point-in-polygon becomes an equi-join on the cell key.

A tile is the portion of one polygon in one cell. Interior cells need no containment test. Boundary cells
store only the edges that intersect them, plus enough parity information about the others for ray casting:

A ray cast east from a point also crosses edges that lie entirely east of the cell. It crosses such an edge
if exactly one endpoint is above the point. Shared endpoints cancel along a chain of these edges, leaving
two cases. Endpoints above the cell's row count for every point and are encoded in the part's ``sign``.
Endpoints within the row are shared with the cell's own edges and are encoded in their ``below`` and ``beside``.
"""

import numpy as np
import pyarrow as pa

from parcelreach.kernels.arrays import (
    expand_ranges,
    to_list_array,
    lengths_to_offsets,
    records,
    run_start_mask,
)
from parcelreach.kernels.shapes import Edges, Shapes

EDGE_TYPE = "struct<x0:double,y0:double,x1:double,y1:double,below:double,beside:double>"
TILE_SCHEMA = (
    f"level int, cell bigint, parts array<struct<sign:double,edges:array<{EDGE_TYPE}>>>"
)

# A polygon wider than this many cells moves to the next coarser level, where cells are LEVEL_FACTOR times as wide.
MAX_CELLS_ACROSS = 64
LEVEL_FACTOR = 8
# A cell key packs the level, row and column. This is the exclusive bound on absolute row and column indices.
AXIS_LIMIT = 2**26
# Padding on each edge's column range to absorb rounding error, in cell units.
_TOLERANCE = 1e-6


def split_into_tiles(
    geoms: pa.Array, cells_per_degree: float
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Return each tile's source row index and the ``TILE_SCHEMA`` columns. Interior tiles have null parts."""
    shapes = Shapes(geoms)
    level = _levels(shapes, cells_per_degree)
    edges = shapes.edges(shapes.x, shapes.y)
    scale = (cells_per_degree / float(LEVEL_FACTOR) ** level)[
        shapes.ring_shape[edges.ring]
    ]
    grid_edges = Edges(edges.ring, *(values * scale for values in edges[1:]))

    part, row, column, edge = _cell_entries(grid_edges, shapes.ring_polygon[edges.ring])
    shape = shapes.polygon_shape[part]
    cell_key = (level[shape] * 2 * AXIS_LIMIT + row) * 2 * AXIS_LIMIT + column
    order = np.lexsort((part, cell_key, shape))
    part, row, column, edge, shape, cell_key = (
        a[order] for a in (part, row, column, edge, shape, cell_key)
    )

    is_edge = edge >= 0
    cell_edges, row, column = edge[is_edge], row[is_edge], column[is_edge]
    low_sign, high_sign = (
        np.where(
            (np.floor(y[cell_edges]) == row) & (np.floor(x[cell_edges]) > column),
            -1.0,
            1.0,
        )
        for x, y in ((grid_edges.x0, grid_edges.y0), (grid_edges.x1, grid_edges.y1))
    )
    endpoints = {
        name: getattr(edges, name)[cell_edges] for name in ("x0", "y0", "x1", "y1")
    }

    is_part_start = run_start_mask(cell_key, part)
    part_offsets = np.append(np.flatnonzero(is_part_start), len(part))
    tile_offsets = np.append(np.flatnonzero(run_start_mask(cell_key, shape)), len(part))
    edge_offsets = lengths_to_offsets(is_edge)
    parts = records(
        sign=np.where(
            np.diff(lengths_to_offsets(~is_edge)[part_offsets]) > 0, -1.0, 1.0
        ),
        edges=to_list_array(
            records(**endpoints, below=low_sign * high_sign, beside=high_sign),
            edge_offsets[part_offsets],
        ),
    )
    tile_starts = tile_offsets[:-1]
    return shape[tile_starts], {
        "level": pa.array(level[shape[tile_starts]], pa.int32()),
        "cell": pa.array(cell_key[tile_starts]),
        "parts": to_list_array(
            parts,
            lengths_to_offsets(is_part_start)[tile_offsets],
            np.diff(edge_offsets[tile_offsets]) == 0,
        ),
    }


def _levels(shapes: Shapes, cells_per_degree: float) -> np.ndarray:
    """Return the finest grid level at which each geometry fits within ``MAX_CELLS_ACROSS`` and the cell key range."""
    required_scale = np.ones(shapes.count)
    for coords in (shapes.x, shapes.y):
        low = shapes.reduce(np.minimum, coords)
        high = shapes.reduce(np.maximum, coords)
        min_cell_size = np.maximum(
            high / MAX_CELLS_ACROSS - low / MAX_CELLS_ACROSS,
            np.maximum(high, -low) / 2**25,
        )
        required_scale = np.maximum(required_scale, min_cell_size * cells_per_degree)
    return np.ceil(np.log2(required_scale) / np.log2(LEVEL_FACTOR)).astype(np.int64)


def _cell_entries(edges: Edges, edge_part: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return (part, row, column, edge) entries for edges given in cell units.

    Emits one entry for each cell that an edge intersects, and one with edge -1 for each cell where an odd
    number of the part's edges cross the top of its row further east.
    """
    last_row = np.floor(edges.y1).astype(np.int64)
    edge, row = expand_ranges(np.floor(edges.y0).astype(np.int64), last_row + 1)
    part = edge_part[edge]
    entry_x, exit_x = edges.x0[edge], edges.x1[edge]
    is_upward = (edges.y0 < edges.y1)[edge]
    entry_x[is_upward] = edges.x_at(
        edge[is_upward], np.maximum(row, edges.y0[edge])[is_upward]
    )
    exit_x[is_upward] = edges.x_at(
        edge[is_upward], np.minimum(row + 1, edges.y1[edge])[is_upward]
    )
    min_column = np.floor(np.minimum(entry_x, exit_x) - _TOLERANCE).astype(np.int64)
    max_column = np.floor(np.maximum(entry_x, exit_x) + _TOLERANCE).astype(np.int64)
    boundary_idx, boundary_column = expand_ranges(min_column, max_column + 1)

    top_crossings = np.flatnonzero(row < last_row[edge])
    top_crossings = top_crossings[
        np.lexsort((min_column[top_crossings], row[top_crossings], part[top_crossings]))
    ]
    span_idx, odd_parity_column = expand_ranges(
        min_column[top_crossings[0::2]], min_column[top_crossings[1::2]]
    )

    source_idx = np.concatenate([boundary_idx, top_crossings[0::2][span_idx]])
    entry_edge = np.concatenate([edge[boundary_idx], np.full(len(span_idx), -1)])
    return (
        part[source_idx],
        row[source_idx],
        np.concatenate([boundary_column, odd_parity_column]),
        entry_edge,
    )
