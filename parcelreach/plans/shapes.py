"""Jobs that process raw parcel shapes, regardless of county or land use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelreach.operators import adjacency
from parcelreach.operators.estimates import (
    estimate_area_quantiles,
    find_frequent_accounts,
)
from parcelreach.operators.geometry import (
    compute_shape_centres,
    with_interior_point,
    with_measures,
    with_area_and_bounds,
)
from parcelreach.operators.isochrones import validate_polygon_files
from parcelreach.operators.outlines import repair_polygons
from parcelreach.operators.overlaps import find_overlapping_pairs
from parcelreach.operators.parcels import assign_tracts
from parcelreach.operators.spatial_join import PolygonIndex
from parcelreach.plans.study import Study
from parcelreach.sources.tables import read_table
from parcelreach.sources.warehouse import Warehouse

MIN_OVERLAP_SHARE = 0.1
AREA_PERCENTILES = (1, 25, 50, 75, 95, 99)
PLACEHOLDER_SHARE = 0.001


def shape_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shape's area, bounding box and smallest enclosing geohash cell."""
    return with_area_and_bounds(_read_shapes(spark, data_dir)).select(
        "shape_id", "area", "xmin", "ymin", "xmax", "ymax", "geohash"
    )


def shape_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shape's centroid, which represents it in all spatial joins."""
    return with_measures(_read_shapes(spark, data_dir)).selectExpr(
        "shape_id", "x AS ctr_x", "y AS ctr_y", "is_fallback"
    )


def shape_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each shape by splitting self-intersecting rings and removing spikes and zero-area rings."""
    return repair_polygons(_read_shapes(spark, data_dir).select("shape_id", "geom"))


def shape_surface_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a point on each shape's surface, for labels and for shapes whose centroid falls in a hole or outside."""
    points = with_interior_point(_read_shapes(spark, data_dir)).filter(
        "held_area IS NOT NULL"
    )
    return points.selectExpr("shape_id", "held_area > 0 AS has_interior", "x", "y")


def shape_tract_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each shape to the census tract that contains its centroid."""
    study = Study(spark, data_dir)
    return assign_tracts(
        compute_shape_centres(study.table("parcel_shapes")), study.tracts
    ).drop("x", "y")


def shape_isochrone_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join shape centroids to the polygon files that contain them, store the pairs and aggregate them per file.

    Tiles and pairs reference a polygon by a surrogate key, which the ``polygon_files`` table maps to its file.
    """
    study = Study(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    valid_files = (
        validate_polygon_files(study.table("isochrone_files"))
        .filter("status = 'ok'")
        .select("file_path", "geom")
    )
    files = warehouse.replace(
        "polygon_files",
        valid_files.withColumn("polygon_id", F.monotonically_increasing_id()),
    )
    matches = PolygonIndex(files.drop("file_path")).join(
        compute_shape_centres(study.table("parcel_shapes"))
    )
    pairs = warehouse.replace(
        "shape_polygon_pairs", matches.select("shape_id", "polygon_id", "on_border")
    )
    polygon_stats = pairs.groupBy("polygon_id").agg(
        F.expr("count_if(NOT on_border) AS n_inside"),
        F.expr("count(*) AS n_touching"),
        F.expr("min(shape_id) AS min_shape_id"),
        F.expr("max(shape_id) AS max_shape_id"),
    )
    return (
        files.join(polygon_stats, "polygon_id", "left")
        .drop("polygon_id", "geom")
        .fillna(0, ["n_inside", "n_touching"])
    )


def overlapping_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of overlapping shapes, whose shared land would be double-counted in area weights."""
    return find_overlapping_pairs(_read_shapes(spark, data_dir), MIN_OVERLAP_SHARE)


def contiguous_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each shape to its block, a connected component of adjacent shapes."""
    return adjacency.find_contiguous_blocks(_read_shapes(spark, data_dir))


def approx_area_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate parcel area quantiles per county, for evaluating the oversize threshold."""
    return estimate_area_quantiles(
        with_area_and_bounds(_read_shapes(spark, data_dir)), AREA_PERCENTILES
    )


def frequent_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholder account numbers frequent enough to cause a row explosion in the join with the rolls."""
    return find_frequent_accounts(_read_shapes(spark, data_dir), PLACEHOLDER_SHARE)


def _read_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "parcel_shapes")
