"""Test Hilbert-ordered shape storage and map window (bounding box) queries against it."""

import math
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from parcelreach.functions.geo import hilbert_index
from parcelreach.plans import windows
from parcelreach.sources.tables import read_table
from tests.support import plane
from tests.support.brute_force import columns, group_rows
from tests.support.frames import assert_rows_equal


def test_hilbert_curve_is_contiguous_and_visits_each_cell_once(spark):
    cells = spark.range(1024).selectExpr("id % 32 - 16 AS x", "id DIV 32 - 16 AS y")
    ordered_cells = sorted(cells.select(hilbert_index("x", "y", 5), "x", "y").collect())
    assert [index for index, *_ in ordered_cells] == list(range(1024))
    assert all(abs(a.x - b.x) + abs(a.y - b.y) == 1 for a, b in pairwise(ordered_cells))


def test_layout_by_cell(spark, data_dir, truth, warehouse):
    cells = group_rows(
        truth.located,
        lambda s: tuple(math.floor(32 * (s.box[i] + s.box[i + 2])) for i in (0, 1)),
    )
    expected = [
        (*cell, len(group), *plane.bounds([p for s in group for p in s.geom]))
        for cell, group in cells.items()
    ]
    assert_rows_equal(
        windows.store_by_cell(read_table(spark, data_dir, "parcel_shapes"), warehouse),
        expected,
    )
    stored_shapes = warehouse.read("shapes_by_cell")
    window = truth.located[0].box
    assert stored_shapes.count() == len(truth.shapes)
    intersecting = [
        shape for shape in truth.located if plane.boxes_intersect(shape.box, window)
    ]
    assert_rows_equal(
        windows.read_window(warehouse, *window).select("shape_id"),
        columns(intersecting, "shape_id"),
    )
    assert windows.read_window(warehouse, 0, -80, 1, -79).isEmpty()
    warehouse.replace("shapes_by_cell", stored_shapes)
    with pytest.raises(ValueError, match="without their index"):
        windows.read_window(warehouse, *window)


def test_wide_and_tall_window_queries_prune_files(spark, warehouse, tmp_path):
    centre = "struct((id % 128 + 0.5D) / 64 AS x, (id DIV 128 + 0.5D) / 64 AS y)"
    shapes = spark.range(128 * 128).selectExpr(
        "id AS shape_id", f"array(array(array({centre}))) AS geom"
    )
    windows.store_by_cell(shapes, warehouse, shapes_per_file=160)
    files = {
        file: file.read_bytes()
        for file in tmp_path.glob("*/shapes_by_cell/*/*.parquet")
    }
    ids_by_file = {
        file: set(pq.ParquetFile(file).read()["shape_id"].to_pylist()) for file in files
    }
    ids_by_window = {
        (0, 1, 2, 1.01): range(64 * 128, 65 * 128),
        (0.5, 0, 0.51, 2): range(32, 128 * 128, 128),
    }
    for window, ids in ids_by_window.items():
        required = {file for file in files if ids_by_file[file].intersection(ids)}
        assert len(files) > 100 and len(required) <= 20
        for file, content in files.items():
            file.write_bytes(
                content
                if file in required
                else b"Deliberately damaged, so that reading it would fail."
            )
        assert sorted(
            row.shape_id for row in windows.read_window(warehouse, *window).collect()
        ) == list(ids)
