"""Detect overlapping shapes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelreach.functions.geo import geom_hash
from parcelreach.operators.box_join import index_shapes, self_join_intersecting_boxes
from parcelreach.operators.geometry import with_interior_point, with_overlap_areas
from parcelreach.operators.skew import salted_join, spread
from parcelreach.workspace import checkpoint

_DUPLICATES_PER_SLICE = 256


def find_overlapping_pairs(shapes: DataFrame, min_share: float) -> DataFrame:
    """Find pairs of shapes whose exact intersection area is at least ``min_share`` of the smaller shape's area.

    Identical geometries are measured once. The candidate search uses only bounding boxes, and geometry is joined back
    for the few pairs whose boxes overlap enough.
    """
    hashed_shapes = shapes.withColumn("outline", geom_hash())
    distinct_geoms = hashed_shapes.groupBy("outline").agg(
        F.expr("any_value(geom) AS geom"), F.expr("count(*) AS copies")
    )
    box_index = index_shapes(
        with_interior_point(distinct_geoms)
        .filter("held_area > 0")
        .drop("x", "y", "width_change")
    )
    outlines = box_index.rows

    box_overlap_sql = " * ".join(
        f"(least(a.{axis}max, b.{axis}max) - greatest(a.{axis}min, b.{axis}min))"
        for axis in "xy"
    )
    candidates = (
        self_join_intersecting_boxes(box_index, "outline", "held_area")
        .selectExpr("*", "least(a.held_area, b.held_area) AS smaller_area")
        .filter(f"{box_overlap_sql} >= {min_share * (1 - 1e-9)!r}D * smaller_area")
        .selectExpr("a.outline", "b.outline AS other", "smaller_area")
    )
    for join_key in ("outline", "other"):
        candidates = candidates.join(
            outlines.selectExpr(f"outline AS {join_key}", f"geom AS {join_key}_geom"),
            join_key,
        )
    overlaps = with_overlap_areas(
        spread(candidates, "outline", "other"), "outline_geom", "other_geom"
    ).selectExpr(
        "outline", "other", "least(1D, common_area / smaller_area) AS overlap_share"
    )
    duplicate_pairs = outlines.filter("copies > 1").selectExpr(
        "outline", "outline", "1D"
    )
    pairs = overlaps.filter(F.col("overlap_share") >= min_share).union(duplicate_pairs)
    return _expand_to_shape_pairs(
        pairs, checkpoint(hashed_shapes.select("outline", "shape_id", "src"))
    )


def _expand_to_shape_pairs(pairs: DataFrame, shape_lookup: DataFrame) -> DataFrame:
    """Expand outline pairs into shape pairs, salting the joins to handle skew from heavily duplicated outlines."""
    right_shapes = shape_lookup.toDF("other", "other_id", "other_src")
    left_matches = salted_join(shape_lookup, pairs, ["outline"], _DUPLICATES_PER_SLICE)
    return (
        salted_join(right_shapes, left_matches, ["other"], _DUPLICATES_PER_SLICE)
        .filter("outline != other OR shape_id < other_id")
        .selectExpr(
            "least(shape_id, other_id) AS shape_a",
            "greatest(shape_id, other_id) AS shape_b",
            "src = other_src AS same_source",
            "overlap_share",
        )
    )
