"""Cluster shapes by grid cell and query them by map window."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelreach.functions.geo import hilbert_index
from parcelreach.operators.box_join import index_boxes, join_intersecting_boxes
from parcelreach.operators.geometry import with_bounding_box

CELLS_PER_DEGREE = 64
CELL_COLUMNS = ["cell_x", "cell_y"]
BOX_COLUMNS = ("xmin", "ymin", "xmax", "ymax")

# Number of bits needed to index cells across 360 degrees.
_CELL_BITS = (360 * CELLS_PER_DEGREE).bit_length()


def cluster_by_cell(shapes: DataFrame) -> DataFrame:
    """Add each shape's bounding box and the cell containing its centre, then sort in Hilbert order for writing.

    Any range of the Hilbert curve covers a compact area, so both wide and tall windows intersect few files. Range
    partitioning also uses ``shape_id``, so a dense cell spans several consecutive files instead of one oversized file.
    """
    cell_exprs = {
        f"cell_{axis}": F.expr(
            f"floor(({axis}min + {axis}max) / 2 * {CELLS_PER_DEGREE})"
        )
        for axis in "xy"
    }
    indexed = (
        with_bounding_box(shapes)
        .withColumns(cell_exprs)
        .withColumn("_step", hilbert_index(*CELL_COLUMNS, _CELL_BITS))
    )
    return indexed.orderBy("_step", *CELL_COLUMNS, "shape_id").drop("_step")


def cell_extents(stored_shapes: DataFrame) -> DataFrame:
    """Return the ``shapes`` count, bounding box and ``files`` for each non-empty cell of a file-backed table."""
    extent_exprs = (F.expr(f"{bound[1:]}({bound}) AS {bound}") for bound in BOX_COLUMNS)
    files = F.collect_set("_metadata.file_name").alias("files")
    return (
        stored_shapes.filter("cell_x IS NOT NULL")
        .groupBy(CELL_COLUMNS)
        .agg(F.expr("count(*) AS shapes"), *extent_exprs, files)
    )


def filter_by_window(
    boxes: DataFrame, xmin: float, ymin: float, xmax: float, ymax: float
) -> DataFrame:
    """Return the shapes or cells whose bounding box intersects a map window, including its boundary."""
    return boxes.filter(_intersects_box(xmin, ymin, xmax, ymax))


def join_windows_to_cells(windows: DataFrame, extents: DataFrame) -> DataFrame:
    """Join each window to the cells it intersects, with its box and any extra columns in a ``window`` struct."""
    extra_columns = [name for name in windows.columns if name not in BOX_COLUMNS]
    indexes = index_boxes(windows.filter("xmin <= xmax AND ymin <= ymax")), index_boxes(
        extents.select(*CELL_COLUMNS, *BOX_COLUMNS)
    )
    return join_intersecting_boxes(
        indexes[0], extra_columns, indexes[1], CELL_COLUMNS
    ).selectExpr("a AS window", "b.cell_x", "b.cell_y")


def join_shapes_to_windows(
    stored_shapes: DataFrame, window_cells: DataFrame
) -> DataFrame:
    """Join each shape to every ``window`` its bounding box intersects, flagging full containment as ``inside``.

    ``window_cells`` is the output of ``join_windows_to_cells``.
    """
    west, south, east, north = (F.col(f"window.{bound}") for bound in BOX_COLUMNS)
    is_inside = (
        (F.col("xmin") >= west)
        & (F.col("ymin") >= south)
        & (F.col("xmax") <= east)
        & (F.col("ymax") <= north)
    )
    return (
        stored_shapes.join(window_cells, CELL_COLUMNS)
        .filter(_intersects_box(west, south, east, north))
        .withColumn("inside", is_inside)
    )


def _intersects_box(
    west: Column | float,
    south: Column | float,
    east: Column | float,
    north: Column | float,
) -> Column:
    return (
        (F.col("xmin") <= east)
        & (F.col("xmax") >= west)
        & (F.col("ymin") <= north)
        & (F.col("ymax") >= south)
    )
