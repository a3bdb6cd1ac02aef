"""Store shapes with an index of cell extents, and use it to prune files in map window queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelreach.operators import cells
from parcelreach.plans.study import Study
from parcelreach.sources.warehouse import Warehouse
from parcelreach.workspace import snapshot

SHAPES_BY_CELL = "shapes_by_cell"
CELL_EXTENTS = "cell_extents"
SHAPES_PER_FILE = 200_000
# Degrees to either side of a campus.
CAMPUS_WINDOW = {"x": 0.02, "y": 0.005}


def store_by_cell(
    shapes: DataFrame, warehouse: Warehouse, shapes_per_file: int = SHAPES_PER_FILE
) -> DataFrame:
    """Overwrite ``shapes_by_cell`` and its index ``cell_extents``, and return the index without its file lists."""
    version = warehouse.next_version(SHAPES_BY_CELL)
    stored_shapes = warehouse.replace(
        SHAPES_BY_CELL, cells.cluster_by_cell(shapes), rows_per_file=shapes_per_file
    )
    return warehouse.replace(
        CELL_EXTENTS, cells.cell_extents(stored_shapes), version
    ).drop("files")


def read_window(
    warehouse: Warehouse, xmin: float, ymin: float, xmax: float, ymax: float
) -> DataFrame:
    """Read the stored shapes whose bounding box intersects a window, opening only the files of intersecting cells."""
    matching_extents = cells.filter_by_window(
        warehouse.read(CELL_EXTENTS), xmin, ymin, xmax, ymax
    )
    return cells.filter_by_window(
        _read_cell_files(warehouse, matching_extents), xmin, ymin, xmax, ymax
    )


def read_windows(warehouse: Warehouse, windows: DataFrame) -> DataFrame:
    """Read many windows at once, returning each intersecting shape and ``window`` pair with an ``inside`` flag."""
    extents = warehouse.read(CELL_EXTENTS)
    window_cells = snapshot(cells.join_windows_to_cells(windows, extents))
    return cells.join_shapes_to_windows(
        _read_cell_files(
            warehouse, extents.join(window_cells, cells.CELL_COLUMNS, "left_semi")
        ),
        window_cells,
    )


def shape_grid_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the shapes clustered by grid cell, so that window queries scan little data, and return the cell index."""
    return store_by_cell(
        Study(spark, data_dir).table("parcel_shapes"), Warehouse.scratch(spark)
    )


def map_window_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored shapes in the map window around each campus, as a desktop viewer would."""
    study = Study(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    store_by_cell(study.table("parcel_shapes"), warehouse)
    bound_signs = {"min": "-", "max": "+"}
    bbox_exprs = (
        f"{axis} {bound_signs[bound]} {offset}D AS {axis}{bound}"
        for bound in bound_signs
        for axis, offset in CAMPUS_WINDOW.items()
    )
    matches = read_windows(
        warehouse, study.campuses.selectExpr("campus_id", *bbox_exprs)
    )
    return matches.select("window.campus_id", "shape_id", "src", "inside", "geom")


def _read_cell_files(warehouse: Warehouse, extents: DataFrame) -> DataFrame:
    """Read the shapes in the given cells' files. Spark prunes the other files by name."""
    if warehouse.next_version(CELL_EXTENTS) != warehouse.next_version(SHAPES_BY_CELL):
        raise ValueError(
            "The shapes were stored without their index: store them again."
        )
    file_names = [
        name for (name,) in extents.select(F.explode("files")).distinct().collect()
    ]
    return warehouse.read(SHAPES_BY_CELL).filter(
        F.col("_metadata.file_name").isin(file_names)
    )
