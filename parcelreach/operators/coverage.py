"""Estimate the union area of travel-time polygons using scanlines.

A geometric union of thousands of polygons would have to run in a single task. Instead, each polygon is converted to
spans on evenly spaced horizontal scanlines, and spans are merged per scanline, which scales to any number of tasks.

The sampling error for a shape is at most half the spacing times the total variation of its width from south to north.
The spacing is half of what that bound allows for ``tolerance``, leaving a margin for the vertices that overlaps add.
Zero-width spikes have no effect. Tall shapes are scanned in slabs, so there is no limit on the number of scanlines.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelreach.kernels.arrays import run_start_mask
from parcelreach.kernels.shapes import Shapes, concat_geoms
from parcelreach.kernels.sweep import inside, scan, find_covered_runs
from parcelreach.operators.batches import Expansion, expand_rows
from parcelreach.operators.box_join import index_shapes, join_intersecting_boxes
from parcelreach.operators.geometry import (
    with_bounding_box,
    with_interior_point,
    with_overlap_areas,
)
from parcelreach.operators.isochrones import (
    CAMPUS_ID_COLUMNS,
    TRIP_COLUMNS,
    preferred_provider,
)
from parcelreach.operators.skew import join_aggregate, spread
from parcelreach.settings import TRIAL_PROVIDERS
from parcelreach.workspace import checkpoint

_SPAN_SCHEMA = "line bigint, west double, east double"
# Scanlines are merged in segments of this many spacings, so no task processes a line across the whole map.
_SPACINGS_PER_SEGMENT = 4096
_LINES_PER_SLAB = 2048
# A smaller spacing would fall below the floating-point precision of map coordinates.
_MIN_SPACING = 2.0**-46


def covered_area(isochrones: DataFrame, tolerance: float = 0.008) -> DataFrame:
    """Return the number of ``campuses`` with a polygon and their union's ``covered_area``, per mode and duration."""
    deduped = isochrones.groupBy(*TRIP_COLUMNS, "geom").agg(
        F.expr("count(*) AS campuses")
    )
    polygons = checkpoint(with_bounding_box(with_interior_point(deduped)))
    spacing_sql = _scanline_spacing_sql(
        "sum(held_area)", "sum(width_change)", tolerance
    )
    trips = checkpoint(
        polygons.groupBy(*TRIP_COLUMNS).agg(
            F.expr("sum(campuses) AS campuses"), F.expr(spacing_sql)
        )
    )

    # Colocate nearby polygons in the same batch so most of their overlap is merged before the shuffle.
    tile_exprs = [f"floor({axis} / spacing / 256) AS district_{axis}" for axis in "xy"]
    partition_cols = [*TRIP_COLUMNS, "slab", "district_x", "district_y"]
    nonempty = join_aggregate(
        polygons.filter("held_area > 0").drop("campuses"), trips, TRIP_COLUMNS
    )
    slabs = nonempty.selectExpr(
        *TRIP_COLUMNS,
        "spacing",
        "geom",
        *tile_exprs,
        _explode_slabs_sql("ymin", "ymax", "spacing"),
    )
    partitioned = spread(slabs, *partition_cols).sortWithinPartitions(*partition_cols)
    spans = expand_rows(
        partitioned, _union_spans, [*TRIP_COLUMNS, "spacing"], _SPAN_SCHEMA
    )

    segment_width = f"(spacing * {_SPACINGS_PER_SEGMENT})"
    clipped_spans = (
        spans.selectExpr(
            "*",
            f"explode(sequence(floor(west / {segment_width}), floor(east / {segment_width}))) AS stretch",
        )
        .withColumn("west", F.expr(f"greatest(west, stretch * {segment_width})"))
        .withColumn("east", F.expr(f"least(east, (stretch + 1) * {segment_width})"))
    )
    areas = _compute_union_area(clipped_spans, list(TRIP_COLUMNS), within=["stretch"])
    return trips.join(areas, list(TRIP_COLUMNS), "left").selectExpr(
        *TRIP_COLUMNS, "campuses", "coalesce(area, 0D) AS covered_area"
    )


def compute_covered_share(
    zones: DataFrame, key: str, polygons: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Return the ``area_share`` covered by at least one polygon for each zone with positive area."""
    spacing_sql = _scanline_spacing_sql("held_area", "width_change", tolerance)
    zone_index = index_shapes(
        with_interior_point(zones)
        .filter("held_area > 0")
        .selectExpr(key, "geom", "held_area", spacing_sql)
    )
    pairs = join_intersecting_boxes(
        zone_index,
        [key, "spacing", "geom"],
        index_shapes(polygons.select("geom").distinct()),
        ["geom"],
    )
    slabs_sql = _explode_slabs_sql(
        "greatest(a.ymin, b.ymin)", "least(a.ymax, b.ymax)", "a.spacing"
    )
    pairs = pairs.selectExpr(
        f"a.{key}", "a.spacing", "a.geom", "b.geom AS cover", slabs_sql
    )
    spans = expand_rows(
        spread(pairs, key, "slab", F.hash("cover")),
        _intersect_spans,
        [key, "spacing"],
        _SPAN_SCHEMA,
    )
    zone_areas = zone_index.rows.join(
        _compute_union_area(spans, [key], within=[]), key, "left"
    )
    return zone_areas.selectExpr(
        key, "least(1D, coalesce(area, 0D) / held_area) AS area_share"
    )


def compute_provider_overlap(polygons: DataFrame) -> DataFrame:
    """Compute intersection over union between each trial provider's polygon and the preferred one for the same trip."""
    join_keys = [*CAMPUS_ID_COLUMNS, *TRIP_COLUMNS]
    preferred = polygons.filter(F.col("provider") == preferred_provider())
    pairs = polygons.filter(F.col("provider").isin(*TRIAL_PROVIDERS)).join(
        preferred.selectExpr(
            *join_keys, "file_path AS preferred_path", "geom AS preferred_geom"
        ),
        join_keys,
    )
    return with_overlap_areas(pairs, "geom", "preferred_geom").selectExpr(
        "provider",
        *CAMPUS_ID_COLUMNS,
        "travel_mode",
        "preferred_path",
        "try_divide(common_area, joint_area) AS overlap",
    )


def _scanline_spacing_sql(area: str, width_change: str, tolerance: float) -> str:
    return f"greatest(try_divide({tolerance}D * {area}, {width_change}), {_MIN_SPACING}D) AS spacing"


def _explode_slabs_sql(ymin: str, ymax: str, spacing: str) -> str:
    first_slab, last_slab = (
        f"floor({y} / {spacing} / {_LINES_PER_SLAB})" for y in (ymin, ymax)
    )
    return f"explode(sequence({first_slab}, {last_slab})) AS slab"


def _compute_union_area(
    spans: DataFrame, keys: list[str], within: list[str]
) -> DataFrame:
    """Compute the union ``area`` per key. Each span contributes only the part east of all preceding spans."""
    partition_sql = ", ".join([*keys, *within, "line"])
    prev_max_east = f"max(east) OVER (PARTITION BY {partition_sql} ORDER BY west ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    increments = spans.selectExpr(
        *keys,
        f"spacing * greatest(0D, east - greatest(west, {prev_max_east})) AS added",
    )
    return increments.groupBy(*keys).agg(F.expr("sum(added) AS area"))


def _union_spans(batch: pa.RecordBatch) -> Expansion:
    """Return the union of polygon spans for each run of consecutive rows with the same trip."""
    shapes = Shapes(batch["geom"])
    run_ids = np.cumsum(
        run_start_mask(
            *(batch[name].to_numpy(zero_copy_only=False) for name in TRIP_COLUMNS)
        )
    )
    ring, line, x = _scan_slabs(
        batch, shapes, shapes.ring_shape, run_ids[shapes.ring_shape]
    )
    return _build_spans(
        shapes.ring_shape[ring], line, x, inside(shapes.ring_polygon[ring])
    )


def _intersect_spans(batch: pa.RecordBatch) -> Expansion:
    """Return the spans in the intersection of each row's ``geom`` and ``cover``."""
    shapes = Shapes(concat_geoms(batch["geom"], batch["cover"]))
    ring_row = shapes.ring_shape % batch.num_rows
    ring, line, x = _scan_slabs(batch, shapes, ring_row, ring_row)
    polygon = shapes.ring_polygon[ring]
    is_zone = shapes.ring_shape[ring] < batch.num_rows
    return _build_spans(
        ring_row[ring], line, x, inside(polygon, is_zone) & inside(polygon, ~is_zone)
    )


def _scan_slabs(
    batch: pa.RecordBatch, shapes: Shapes, ring_row: np.ndarray, ring_group: np.ndarray
) -> tuple:
    first_line = batch["slab"].to_numpy()[ring_row] * _LINES_PER_SLAB
    spacing = batch["spacing"].to_numpy()[ring_row]
    return scan(
        shapes.edges(shapes.x, shapes.y),
        ring_group,
        spacing,
        (first_line, first_line + _LINES_PER_SLAB),
    )


def _build_spans(
    row: np.ndarray, line: np.ndarray, x: np.ndarray, is_covered: np.ndarray
) -> Expansion:
    start, end = find_covered_runs(is_covered)
    start, end = start[x[start] < x[end]], end[x[start] < x[end]]
    return row[start], {
        "line": pa.array(line[start]),
        "west": pa.array(x[start]),
        "east": pa.array(x[end]),
    }
