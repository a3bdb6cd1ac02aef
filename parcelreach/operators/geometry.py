"""Geometry transformations for DataFrames with a ``geom`` column. None of them triggers a shuffle."""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelreach.functions.evaluation import expand_struct_once
from parcelreach.functions.geo import bounding_box, box_geohash, has_geom
from parcelreach.kernels.containment import count_outside
from parcelreach.kernels.measures import interior, measure, overlap, size
from parcelreach.kernels.simplify import simplify
from parcelreach.operators.batches import apply_kernel
from parcelreach.schemas import GEOM

_BOX_SCHEMA = "xmin double, ymin double, xmax double, ymax double"


def with_area_and_bounds(shapes: DataFrame) -> DataFrame:
    """Add ``area``, the bounding box and ``geohash`` like ``with_measures``, but skip the centroid sweep."""
    size_columns = _kernel_columns(size, f"area double, {_BOX_SCHEMA}", "geom")
    return shapes.select("*", size_columns).withColumn("geohash", box_geohash())


def with_measures(shapes: DataFrame) -> DataFrame:
    """Add ``area``, ``perimeter``, the bounding box, ``geohash``, the centroid ``x``, ``y`` and ``is_fallback``.

    The area is planar, in square degrees, and computed on the unrepaired geometry. The centroid uses the even-odd
    rule, so both lobes of a bow-tie polygon count; a zero-area shape falls back to its first vertex.
    All added columns are null when the geometry is missing.
    """
    size_fields = f"area double, perimeter double, {_BOX_SCHEMA}"
    measures = _kernel_columns(
        measure, f"{size_fields}, x double, y double, is_fallback boolean", "geom"
    )
    return shapes.select("*", measures).withColumn("geohash", box_geohash())


def with_interior_point(shapes: DataFrame) -> DataFrame:
    """Add ``held_area``, ``width_change`` and a point ``x``, ``y`` that is never in a hole or on the boundary.

    ``held_area`` is the area with self-overlaps counted once. When it is 0, the point falls back to the first vertex.
    ``width_change`` is the total variation in the shape's width from south to north.
    """
    fields = "held_area double, width_change double, x double, y double"
    return shapes.select("*", _kernel_columns(interior, fields, "geom"))


def with_overlap_areas(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Add the exact intersection area (``common_area``) and union area (``joint_area``) of two geometry columns."""
    return pairs.select(
        "*",
        _kernel_columns(
            overlap, "common_area double, joint_area double", left_col, right_col
        ),
    )


def with_outside_point_count(
    df: DataFrame, points_col: str, tolerance: float
) -> DataFrame:
    """Add counts of the distinct ``points`` in an array column and of those ``outside`` the row's ``geom``.

    Points within ``tolerance`` degrees of the boundary are not counted as outside.
    """
    kernel = partial(count_outside, tolerance=tolerance)
    return df.select(
        "*",
        _kernel_columns(kernel, "points bigint, outside bigint", "geom", points_col),
    )


def with_bounding_box(shapes: DataFrame) -> DataFrame:
    """Add ``xmin``, ``ymin``, ``xmax`` and ``ymax``, computed in the JVM; null when the geometry is missing."""
    bbox = F.struct(*(bound.alias(name) for name, bound in bounding_box().items()))
    return shapes.select("*", expand_struct_once(F.when(has_geom(), bbox)))


def simplify_polygons(shapes: DataFrame, tolerance: float) -> DataFrame:
    """Simplify each ring so that every removed vertex is within ``tolerance`` degrees of the result."""
    return shapes.withColumn(
        "geom", apply_kernel(partial(simplify, tolerance=tolerance), GEOM, "geom")
    )


def compute_shape_centres(shapes: DataFrame, key: str = "shape_id") -> DataFrame:
    """Return each shape's ``key`` and centroid ``x``, ``y`` for use in spatial joins."""
    return with_measures(shapes.select(key, "geom")).select(key, "x", "y")


def _kernel_columns(
    kernel: Callable[..., pa.Array], fields: str, *input_cols: str
) -> Column:
    return expand_struct_once(apply_kernel(kernel, f"struct<{fields}>", *input_cols))
