"""Spatial joins by great-circle distance. Points and sites have ``x`` and ``y`` columns in degrees."""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelreach.functions.geo import great_circle_meters
from parcelreach.kernels.arrays import lengths_to_offsets
from parcelreach.operators.batches import Expansion, expand_rows
from parcelreach.operators.skew import (
    join_aggregate,
    compute_salt_counts,
    spread,
    with_salt,
)
from parcelreach.settings import EARTH_RADIUS_METERS
from parcelreach.workspace import checkpoint, snapshot

SITES_PER_CELL = 512
POINTS_PER_BATCH = 2048

# Cell widths are in degrees. Starting from the maximum, each refinement splits a cell into an 8x8 grid.
_MAX_CELL_WIDTH = 512.0
_MIN_CELL_WIDTH = 2.0**-21
_SPLIT_FACTOR = 8
_CELL_COLUMNS = ["cell_x", "cell_y"]


def join_within_distance(
    points: DataFrame, sites: DataFrame, max_meters: float
) -> DataFrame:
    """Join each point to every site within ``max_meters``. Site coordinates become ``site_x`` and ``site_y``.

    The join key is a 3D grid cell over the unit sphere, so the poles and the antimeridian need no special handling.
    """
    cell_size = max(max_meters, 1.0) / EARTH_RADIUS_METERS * (1 + 1e-6)
    cell_exprs = [
        f"floor({axis} / {cell_size!r}D)"
        for axis in (
            "cos(radians(y)) * cos(radians(x))",
            "cos(radians(y)) * sin(radians(x))",
            "sin(radians(y))",
        )
    ]
    neighbor_offsets = ", ".join(
        f"struct({i} AS i, {j} AS j, {k} AS k)"
        for i, j, k in product((-1, 0, 1), repeat=3)
    )
    replicated_sites = sites.selectExpr(
        "*", f"inline(array({neighbor_offsets}))"
    ).withColumns(
        {name: F.expr(f"{name} + {sql}") for name, sql in zip("ijk", cell_exprs)}
    )
    indexed_points = points.withColumns(
        {name: F.expr(sql) for name, sql in zip("ijk", cell_exprs)}
    )
    pairs = indexed_points.join(
        replicated_sites.withColumnsRenamed({"x": "site_x", "y": "site_y"}), list("ijk")
    ).drop(*"ijk")
    return pairs.filter(great_circle_meters("x", "y", "site_x", "site_y") <= max_meters)


def find_nearest_sites(
    points: DataFrame, sites: DataFrame, k: int, sites_per_cell: int = SITES_PER_CELL
) -> DataFrame:
    """Return each point's ``k`` nearest sites as ``point_id``, ``place`` (rank), ``site_id`` and ``meters``.

    There is no distance limit, and ties go to the lower ``site_id``. Grid cells that contain points are refined
    until few candidates remain, keeping only sites that could be among the nearest to some location in the cell.
    The cell's points are then ranked against those candidates in bounded batches. Only dense cells are refined further.
    """
    # Normalize out-of-range coordinates to the equivalent point on the sphere.
    latitude = "degrees(asin(sin(radians(y))))"
    longitude = "degrees(atan2(cos(radians(y)) * sin(radians(x)), cos(radians(y)) * cos(radians(x))))"
    in_range = "abs(x) <= 180 AND abs(y) <= 90"
    points = points.dropna(subset=["x", "y"]).selectExpr(
        "point_id",
        f"if({in_range}, x, {longitude}) AS x",
        f"if({in_range}, y, {latitude}) AS y",
    )
    points = checkpoint(points)
    # Among sites at the same location, only the k lowest IDs can be selected.
    candidates = (
        sites.dropna(subset=["x", "y"])
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY x, y ORDER BY site_id) AS turn"
        )
        .filter(f"turn <= {k}")
        .selectExpr("0L AS cell_x", "0L AS cell_y", "struct(site_id, x, y) AS site")
    )
    leaf_batches = reduce(
        DataFrame.union,
        iter_leaf_cells(points, checkpoint(candidates), k, sites_per_cell),
    )
    leaf_batches = spread(leaf_batches, "width", *_CELL_COLUMNS, "slice").select(
        "points", "sites"
    )
    output_schema = "point_id bigint, place int, site_id bigint, meters double"
    return expand_rows(
        leaf_batches, lambda batch: _rank_nearest_sites(batch, k), [], output_schema
    )


def iter_leaf_cells(
    points: DataFrame, candidates: DataFrame, k: int, sites_per_cell: int
) -> Iterator[DataFrame]:
    """Yield batched ``points`` and candidate ``sites`` for the leaf cells at each ``width``, refining dense cells."""
    width = _MAX_CELL_WIDTH
    while True:
        width /= _SPLIT_FACTOR
        indexed_points = points.withColumns(
            {
                f"cell_{axis}": F.expr(
                    f"floor(({axis} + {_MAX_CELL_WIDTH / 2}D) / {width!r}D)"
                )
                for axis in "xy"
            }
        )
        cells = snapshot(
            compute_salt_counts(indexed_points, _CELL_COLUMNS, POINTS_PER_BATCH)
        )
        candidates = snapshot(_prune_candidates(candidates, cells, width, k))
        needs_split = (F.col("count") > sites_per_cell) & F.lit(width > _MIN_CELL_WIDTH)
        dense_cells = snapshot(
            candidates.groupBy(*_CELL_COLUMNS).count().filter(needs_split)
        )

        point_batches = with_salt(
            indexed_points.join(dense_cells, _CELL_COLUMNS, "left_anti"),
            cells,
            _CELL_COLUMNS,
        ).groupBy(*_CELL_COLUMNS, "slice")
        point_batches = point_batches.agg(
            F.expr("collect_list(struct(point_id, x, y)) AS points"),
            F.lit(width).alias("width"),
        )
        leaf_candidates = candidates.join(
            dense_cells, _CELL_COLUMNS, "left_anti"
        ).groupBy(*_CELL_COLUMNS)
        yield join_aggregate(
            point_batches,
            leaf_candidates.agg(F.expr("sort_array(collect_list(site)) AS sites")),
            _CELL_COLUMNS,
        )
        if dense_cells.isEmpty():
            return
        points = snapshot(indexed_points.join(dense_cells, _CELL_COLUMNS, "left_semi"))


def _prune_candidates(
    candidates: DataFrame, cells: DataFrame, width: float, k: int
) -> DataFrame:
    """Assign each cell its parent's candidates, pruning those farther than ``k`` others throughout the cell."""
    parents = cells.groupBy(
        *(F.expr(f"{name} DIV {_SPLIT_FACTOR}") for name in _CELL_COLUMNS)
    )
    children_by_parent = parents.agg(
        F.expr("collect_list(struct(cell_x, cell_y))")
    ).toDF(*_CELL_COLUMNS, "children")
    cell_center = (
        f"((child.{name} + 0.5D) * {width!r}D - {_MAX_CELL_WIDTH / 2}D)"
        for name in _CELL_COLUMNS
    )
    child_candidates = join_aggregate(
        candidates, children_by_parent, _CELL_COLUMNS
    ).selectExpr("site", "explode(children) AS child")
    child_candidates = child_candidates.select(
        "child.*",
        "site",
        great_circle_meters(*cell_center, "site.x", "site.y").alias("meters"),
    )
    diagonal = EARTH_RADIUS_METERS * math.radians(width) * math.sqrt(2) * (1 + 1e-6)
    distance_bounds = (
        child_candidates.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY cell_x, cell_y ORDER BY meters) AS turn",
        )
        .filter(f"turn <= {k}")
        .groupBy(*_CELL_COLUMNS)
        .agg(F.expr(f"max(meters) + {diagonal!r}D AS farthest"))
    )
    return (
        join_aggregate(child_candidates, distance_bounds, _CELL_COLUMNS)
        .filter("meters <= farthest")
        .select(*_CELL_COLUMNS, "site")
    )


def _rank_nearest_sites(batch: pa.RecordBatch, k: int) -> Expansion:
    columns = {"point_id": [], "place": [], "site_id": [], "meters": []}
    for (point_ids, points), (site_ids, sites) in zip(
        _to_unit_vectors(batch["points"]), _to_unit_vectors(batch["sites"])
    ):
        squared_distances = sum(
            (points[axis][:, None] - sites[axis]) ** 2 for axis in range(3)
        )
        point_indices = np.arange(len(point_ids))
        for rank in range(1, min(k, len(site_ids)) + 1):
            nearest = squared_distances.argmin(axis=1)
            antipode_distances = np.linalg.norm(points + sites[:, nearest], axis=0)
            columns["point_id"].append(point_ids)
            columns["place"].append(np.full(len(point_indices), rank, np.int32))
            columns["site_id"].append(site_ids[nearest])
            columns["meters"].append(
                2
                * EARTH_RADIUS_METERS
                * np.arctan2(
                    np.sqrt(squared_distances[point_indices, nearest]),
                    antipode_distances,
                )
            )
            squared_distances[point_indices, nearest] = np.inf
    return np.empty(0, np.int64), {
        name: pa.array(np.concatenate(chunks)) for name, chunks in columns.items()
    }


def _to_unit_vectors(location_lists: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Convert each list of (id, x, y) to its IDs and 3D unit vectors."""
    ids, x, y = (field.to_numpy() for field in location_lists.flatten().flatten())
    x, y = np.radians(x), np.radians(y)
    vectors = np.stack([np.cos(y) * np.cos(x), np.cos(y) * np.sin(x), np.sin(y)])
    split_indices = lengths_to_offsets(location_lists.value_lengths().to_numpy())[1:-1]
    return list(
        zip(np.split(ids, split_indices), np.split(vectors, split_indices, axis=1))
    )
