"""Property-based tests for the geometry kernels. A small grid makes rings touch, overlap and cross frequently."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelreach.kernels.containment import count_outside
from parcelreach.kernels.measures import interior, measure, overlap
from parcelreach.kernels.simplify import simplify
from tests.support import plane
from tests.support.frames import plain

VERTEX_TYPE = pa.struct([("x", pa.float64()), ("y", pa.float64())])
GRID_STEP = 2.0**-14

vertices = st.tuples(st.integers(0, 6), st.integers(0, 6)).map(
    lambda v: (-115 + v[0] * GRID_STEP, 21 + v[1] * GRID_STEP)
)
polygons = st.lists(st.lists(vertices, min_size=1, max_size=8), min_size=1, max_size=2)
geoms = st.lists(polygons, min_size=1, max_size=2)
hypothesis_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


def make_sliced_array(*values):
    """Return the values and a trailing null as an Arrow slice with a nonzero offset, as kernels receive in a batch."""
    return pa.array(
        [[[plane.box(0, 0, 1, 1)]], *values, None],
        pa.list_(pa.list_(pa.list_(VERTEX_TYPE))),
    ).slice(1)


@hypothesis_settings
@given(geoms)
def test_area_and_centroid(geom):
    result, null_result = measure(make_sliced_array(geom)).to_pylist()
    assert null_result is None and result["area"] == plane.area(geom)
    assert (result["x"], result["y"], result["is_fallback"]) == pytest.approx(
        plane.centre(geom), rel=0, abs=1e-12
    )


@hypothesis_settings
@given(geoms)
def test_interior_point(geom):
    result = interior(make_sliced_array(geom))[0].as_py()
    assert result["held_area"] == pytest.approx(plane.held_area(geom), rel=1e-12, abs=0)
    assert plane.locate(geom, result["x"], result["y"])[0] == (result["held_area"] > 0)


@hypothesis_settings
@given(polygons, polygons)
def test_overlap(first, second):
    expected = [
        float(plane.integrate([[first], [second]], combine)[0])
        for combine in (all, any)
    ]
    assert list(
        overlap(make_sliced_array([first]), make_sliced_array([second]))[0]
        .as_py()
        .values()
    ) == pytest.approx(expected, rel=1e-12, abs=0)


@hypothesis_settings
@given(geoms, st.lists(vertices, min_size=1, max_size=20))
def test_counts_distinct_points_outside_geometry(geom, points):
    result = count_outside(
        make_sliced_array(geom), pa.array([points, None], pa.list_(VERTEX_TYPE)), 1e-12
    )[0].as_py()
    assert result == {
        "points": len(set(points)),
        "outside": (~plane.covers_points(geom, *zip(*set(points)))).sum(),
    }


def test_simplify_keeps_four_vertices_of_tiny_ring():
    ring = [(0, 0), (1e-5, 0), (2e-5, 0), (2e-5, 2e-5), (0, 1e-5), (0, 0)]
    [[simplified_ring, short_ring]] = plain(
        simplify(make_sliced_array([[ring, ring[:3]]]), 0.0005)[0].as_py()
    )
    assert (
        simplified_ring == [(0, 0), (2e-5, 0), (2e-5, 2e-5), (0, 0)]
        and short_ring == ring[:3]
    )


@pytest.mark.parametrize("kernel", [measure, interior])
def test_handles_empty_geometries_and_batches(kernel):
    assert kernel(make_sliced_array([], [[]], [[[]]])).to_pylist() == [None] * 4
    assert kernel(make_sliced_array().slice(0, 0)).to_pylist() == []
