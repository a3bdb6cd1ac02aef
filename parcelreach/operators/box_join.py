"""Spatial join on bounding box intersection, using a hierarchical grid.

Each box is indexed in at most four cells at the level matching its size, and also probes all coarser levels.
Regardless of the size distribution, a cell therefore indexes only a few non-overlapping boxes, and no box is
replicated to many cells. Cells with many overlapping boxes are salted.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelreach.operators.geometry import with_bounding_box
from parcelreach.operators.skew import salted_join
from parcelreach.workspace import materialize_with_metrics, without_size_estimate

PROBES_PER_SLICE = 64

# Ratio of cell widths between consecutive grid levels.
_LEVEL_FACTOR = 4
_MIN_CELL_WIDTH = 1e-9
_BOX_COLUMNS = ("level", "xmin", "ymin", "xmax", "ymax")


class BoxIndex(NamedTuple):
    """Materialized shapes with their bounding box and grid ``level``, plus the distinct levels present."""

    rows: DataFrame
    levels: list[int]


def index_shapes(shapes: DataFrame) -> BoxIndex:
    """Build a ``BoxIndex`` from shapes, skipping those with missing geometry."""
    return index_boxes(with_bounding_box(shapes).filter("xmin IS NOT NULL"))


def index_boxes(boxes: DataFrame) -> BoxIndex:
    """Build a ``BoxIndex`` from rows that already have a bounding box."""
    level_sql = f"int(ceil(log({_LEVEL_FACTOR}, greatest(xmax - xmin, ymax - ymin, {_MIN_CELL_WIDTH})))) AS level"
    indexed, metrics = materialize_with_metrics(
        boxes.selectExpr("*", level_sql), levels="collect_set(level)"
    )
    return BoxIndex(without_size_estimate(indexed), sorted(metrics["levels"]) or [0])


def join_intersecting_boxes(
    left: BoxIndex,
    left_columns: Sequence[str],
    right: BoxIndex,
    right_columns: Sequence[str],
) -> DataFrame:
    """Return left-right shape pairs whose boxes intersect, as structs ``a`` and ``b`` of the given columns."""
    left_matches = _probe_grid(left, left_columns, right, right_columns)
    right_matches = _probe_grid(right, right_columns, left, left_columns).filter(
        "visitor.level < host.level"
    )
    return left_matches.selectExpr("visitor AS a", "host AS b").union(
        right_matches.select("host", "visitor")
    )


def self_join_intersecting_boxes(boxes: BoxIndex, key: str, *columns: str) -> DataFrame:
    """Return unique pairs of distinct shapes whose boxes intersect, as structs ``a`` and ``b`` of the given columns."""
    pairs = _probe_grid(boxes, (key, *columns), boxes, (key, *columns))
    unique_pairs = pairs.filter(
        f"visitor.level < host.level OR visitor.{key} < host.{key}"
    )
    return unique_pairs.selectExpr("visitor AS a", "host AS b")


def _probe_grid(
    probe_index: BoxIndex,
    probe_columns: Sequence[str],
    build_index: BoxIndex,
    build_columns: Sequence[str],
) -> DataFrame:
    """Join each probe box (``visitor``) to the intersecting build boxes (``host``) at the same or a coarser level."""
    probe_df = probe_index.rows.select(
        F.struct(*probe_columns, *_BOX_COLUMNS).alias("visitor"),
        F.explode(F.lit(build_index.levels)).alias("level"),
    )
    build_df = build_index.rows.select(
        F.struct(*build_columns, *_BOX_COLUMNS).alias("host"), "level"
    )
    probe_df = _explode_to_cells(probe_df.filter("level >= visitor.level"), "visitor")
    pairs = salted_join(
        probe_df,
        _explode_to_cells(build_df, "host"),
        ["level", "cell_x", "cell_y"],
        PROBES_PER_SLICE,
    )
    reference_point = {
        axis: f"greatest(visitor.{axis}min, host.{axis}min)" for axis in "xy"
    }
    intersect_conditions = (
        f"{reference_point[axis]} <= least(visitor.{axis}max, host.{axis}max)"
        for axis in "xy"
    )
    # A pair can match in several cells. Deduplicate by keeping the cell with the intersection's lower-left corner.
    dedup_conditions = (
        f"cell_{axis} = {_cell_index_sql(reference_point[axis])}" for axis in "xy"
    )
    return pairs.filter(
        " AND ".join((*intersect_conditions, *dedup_conditions))
    ).select("visitor", "host")


def _cell_index_sql(coordinate_sql: str) -> str:
    return f"floor({coordinate_sql} / pow({_LEVEL_FACTOR}, level))"


def _explode_to_cells(df: DataFrame, box_column: str) -> DataFrame:
    for axis in "xy":
        cell_range_sql = f"sequence({_cell_index_sql(f'{box_column}.{axis}min')}, {_cell_index_sql(f'{box_column}.{axis}max')})"
        df = df.selectExpr("*", f"explode({cell_range_sql}) AS cell_{axis}")
    return df
