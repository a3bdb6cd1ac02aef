"""Point-in-polygon spatial join.

Polygons are split into tiles along a grid and equi-joined to points on the grid cell. Most points fall in an
interior tile and need no containment test. The rest are tested in the JVM against the few edges that cross
their cell, so the cost per pair doesn't grow with the polygon's vertex count.

The size of the tiles is estimated when they are materialized. If it is within the broadcast threshold, they are
broadcast. Otherwise both sides are shuffled by cell, and hot cells are salted.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelreach.kernels.tiles import (
    AXIS_LIMIT,
    LEVEL_FACTOR,
    TILE_SCHEMA,
    split_into_tiles,
)
from parcelreach.operators.batches import Expansion, expand_rows
from parcelreach.operators.skew import (
    explode_salts,
    join_aggregate,
    compute_salt_counts,
    spread,
    with_salt,
)
from parcelreach.workspace import (
    checkpoint,
    materialize_with_metrics,
    snapshot,
    without_size_estimate,
)

# Spark session config options, as (key, default) pairs.
BROADCAST_BYTES = ("spark.parcelreach.tiles.broadcastBytes", str(64 << 20))
POINTS_PER_SLICE = ("spark.parcelreach.tiles.pointsPerSlice", "2000")
BYTES_PER_TASK = ("spark.parcelreach.tiles.bytesPerTask", str(32 << 20))

_EDGE_ORIENTATION = "signum((e.y1 - e.y0) * (x - e.x0) - (e.x1 - e.x0) * (y - e.y0))"
# -1 if the edge flips the point's inside/outside parity, 0 if the point is on the edge, and 1 otherwise.
_EDGE_SIGN = f"""
    CASE WHEN y < e.y0 THEN e.below
         WHEN y < e.y1 THEN e.beside * {_EDGE_ORIENTATION}
         WHEN y = e.y1 AND {_EDGE_ORIENTATION} = 0 AND (x - e.x0) * (x - e.x1) <= 0 THEN 0D
         ELSE 1D END"""
# -1 if the point is inside the part, 0 if it is on one of its rings, and 1 if it is outside.
_PART_SIGN = f"aggregate(part.edges, part.sign, (so_far, e) -> so_far * {_EDGE_SIGN})"
_CONTAINS_POINT = f"parts IS NULL OR exists(parts, part -> {_PART_SIGN} <= 0)"
_ON_BOUNDARY = f"parts IS NOT NULL AND exists(parts, part -> {_PART_SIGN} = 0)"


class PolygonIndex:
    """A reusable grid index of polygons for point-in-polygon joins.

    ``polygons`` must have a ``geom`` column. Its other columns are copied to every tile and returned with each
    match, so select only those that are needed. Points must have ``x`` and ``y`` columns.
    """

    def __init__(self, polygons: DataFrame, cells_per_degree: float = 128):
        if math.frexp(cells_per_degree)[0] != 0.5:
            raise ValueError(
                "cells_per_degree must be a power of two, so that finding a cell is exact."
            )

        def split_batch(batch: pa.RecordBatch) -> Expansion:
            source_indices, tiles = split_into_tiles(batch["geom"], cells_per_degree)
            payload_bytes = batch.drop_columns(["geom"]).nbytes / max(batch.num_rows, 1)
            # Spark's row format takes up to twice as many bytes as Arrow's format.
            bytes_per_tile = 64 + 2 * int(
                payload_bytes + tiles["parts"].nbytes / max(len(source_indices), 1)
            )
            return source_indices, tiles | {
                "bytes": pa.array(np.full(len(source_indices), bytes_per_tile))
            }

        self._cells_per_degree = cells_per_degree
        self.columns = [name for name in polygons.columns if name != "geom"]
        tiles = expand_rows(
            polygons, split_batch, self.columns, f"{TILE_SCHEMA}, bytes bigint"
        )
        tiles, metrics = materialize_with_metrics(
            tiles, levels="collect_set(level)", bytes="sum(bytes)"
        )
        self._tiles = tiles.drop("level", "bytes")
        self._levels = sorted(metrics["levels"]) or [0]
        self._bytes = metrics["bytes"] or 0

    def join(self, points: DataFrame) -> DataFrame:
        """Return one row per point and covering polygon, with the columns of both, ``on_border`` and ``shard``.

        Filter on ``NOT on_border`` for strict containment. Rows are partitioned by ``shard``, which is the same
        for all matches of a point, so grouping by point and ``shard`` needs no further shuffle.
        """
        matches = self._match(points, "inner")
        return matches.select(
            *points.columns,
            *self.columns,
            "shard",
            F.expr(f"{_ON_BOUNDARY} AS on_border"),
        )

    def summarize(self, points: DataFrame, **aggregates: str) -> DataFrame:
        """Return each distinct row of ``points`` with SQL aggregates over its covering polygons, boundary included.

        Unmatched points and points with null coordinates are aggregated over a single row of nulls.
        """
        agg_exprs = (F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
        return (
            self._match(points, "left")
            .groupBy("shard", *points.columns)
            .agg(*agg_exprs)
            .drop("shard")
        )

    def _match(self, points: DataFrame, how: str) -> DataFrame:
        can_broadcast = self._bytes <= int(
            points.sparkSession.conf.get(*BROADCAST_BYTES)
        )
        return (
            self._match_by_broadcast(points, how)
            if can_broadcast
            else self._match_by_shuffle(points, how)
        )

    def _match_by_broadcast(self, points: DataFrame, how: str) -> DataFrame:
        sharded = spread(
            points.withColumn("shard", F.xxhash64(*points.columns)), "shard"
        )
        probes = sharded.withColumn("probe", self._cells("x", "y"))
        return probes.join(
            F.broadcast(self._tiles),
            F.expr(f"probe = cell AND ({_CONTAINS_POINT})"),
            how,
        )

    def _match_by_shuffle(self, points: DataFrame, how: str) -> DataFrame:
        points_per_slice = int(points.sparkSession.conf.get(*POINTS_PER_SLICE))
        grid_cols = ["grid_x", "grid_y"]
        gridded_points = checkpoint(points).withColumns(
            {
                f"grid_{axis}": F.expr(f"floor({axis} * {self._cells_per_degree}D)")
                for axis in "xy"
            }
        )
        salt_counts = checkpoint(
            compute_salt_counts(
                gridded_points.dropna(subset=grid_cols), grid_cols, points_per_slice
            )
        )
        # Replicate tiles of every level to the finest cells that contain points, so each point is shuffled only once.
        corner_exprs = (f"{name} / {self._cells_per_degree}D" for name in grid_cols)
        tiles = join_aggregate(
            without_size_estimate(self._tiles),
            salt_counts.withColumn("cell", self._cells(*corner_exprs)),
            "cell",
        )
        tiles = tiles.select("*", explode_salts()).select(
            *self.columns, "parts", F.struct(*grid_cols, "slice").alias("tile_shard")
        )
        # Points with null coordinates never match. Salt them by row hash to avoid null-key skew.
        salt = F.when(F.expr("x + y IS NULL"), F.hash(*points.columns)).otherwise(
            F.col("slice")
        )
        sharded = with_salt(
            gridded_points, snapshot(salt_counts.filter("slices > 1")), grid_cols
        ).select(
            *points.columns, F.struct(*grid_cols, salt.alias("slice")).alias("shard")
        )
        # Matches are aggregated in the join task, so scale the partition count with the tile data to bound task size.
        min_partitions = self._bytes // int(
            points.sparkSession.conf.get(*BYTES_PER_TASK)
        )
        sharded = spread(sharded, "shard", at_least=min_partitions)
        tiles = spread(tiles, "tile_shard", at_least=min_partitions)
        return sharded.join(
            tiles.hint("merge"),
            F.expr(f"shard = tile_shard AND ({_CONTAINS_POINT})"),
            how,
        )

    def _cells(self, x: str, y: str) -> Column:
        """Return an expression for a point's cell key, generating one row per grid level that has tiles."""

        def build_cell_key(level: int) -> str:
            scale = self._cells_per_degree / float(LEVEL_FACTOR) ** level
            column, row = (
                f"least(greatest(floor({coord} * {scale!r}D), {1 - AXIS_LIMIT}), {AXIS_LIMIT - 1})"
                for coord in (x, y)
            )
            return f"({level * 2 * AXIS_LIMIT}L + {row}) * {2 * AXIS_LIMIT} + {column}"

        keys = [build_cell_key(level) for level in self._levels]
        return F.expr(
            keys[0] if len(keys) == 1 else f"explode(array({', '.join(keys)}))"
        )
