"""Well-known binary (WKB) encoding, as defined by OGC Simple Feature Access."""

import numpy as np
import pyarrow as pa

from parcelreach.kernels.arrays import expand_ranges, lengths_to_offsets
from parcelreach.kernels.shapes import Shapes

_LITTLE_ENDIAN, _POLYGON, _MULTIPOLYGON = 1, 3, 6
# A geometry header holds the byte order, type and member count. A ring header holds the point count.
_GEOMETRY_BYTES = 9
_RING_BYTES = 4
_POINT_BYTES = 16


def to_wkb(geoms: pa.Array) -> pa.Array:
    """Encode each geometry as a little-endian MultiPolygon, or null if missing. The only repair is closing rings."""
    shapes = Shapes(geoms)
    ring_start = shapes.ring_offsets[:-1]
    ring_size = np.diff(shapes.ring_offsets)
    last_idx = shapes.ring_offsets[1:][ring_size > 0] - 1
    is_open = np.zeros(len(ring_size), bool)
    is_open[ring_size > 0] = np.logical_or(
        *(
            coords[last_idx] != coords[shapes.next[last_idx]]
            for coords in (shapes.x, shapes.y)
        )
    )
    point_counts = ring_size + is_open

    # Cumulative byte sizes of the preceding rings, polygons and shapes, respectively.
    ring_bytes = lengths_to_offsets(_RING_BYTES + _POINT_BYTES * point_counts)
    polygon_bytes = ring_bytes[shapes.polygon_offsets] + _GEOMETRY_BYTES * np.arange(
        len(shapes.polygon_offsets)
    )
    shape_bytes = polygon_bytes[shapes.shape_offsets] + _GEOMETRY_BYTES * np.arange(
        shapes.count + 1
    )
    buffer = np.zeros(shape_bytes[-1] + 8, np.uint8)

    def write_values(
        dtype: str, positions: np.ndarray, values: np.ndarray | int
    ) -> None:
        np.ndarray(shape_bytes[-1], dtype, buffer, strides=1)[positions] = values

    polygon_pos = polygon_bytes[:-1] + _GEOMETRY_BYTES * (shapes.polygon_shape + 1)
    headers = (shape_bytes[:-1], _MULTIPOLYGON, shapes.shape_offsets), (
        polygon_pos,
        _POLYGON,
        shapes.polygon_offsets,
    )
    for header_pos, geom_type, member_offsets in headers:
        write_values("u1", header_pos, _LITTLE_ENDIAN)
        write_values("<u4", header_pos + 1, geom_type)
        write_values("<u4", header_pos + 5, np.diff(member_offsets))
    ring_pos = ring_bytes[:-1] + _GEOMETRY_BYTES * (
        shapes.ring_polygon + shapes.ring_shape + 2
    )
    write_values("<u4", ring_pos, point_counts)
    ring, point_idx = expand_ranges(np.zeros_like(point_counts), point_counts)
    for byte_offset, coords in ((0, shapes.x), (8, shapes.y)):
        write_values(
            "<f8",
            ring_pos[ring] + _RING_BYTES + _POINT_BYTES * point_idx + byte_offset,
            coords[ring_start[ring] + point_idx % ring_size[ring]],
        )
    encoded = pa.Array.from_buffers(
        pa.large_binary(),
        shapes.count,
        [None, pa.py_buffer(shape_bytes), pa.py_buffer(buffer)],
    )
    return encoded.take(pa.array(np.arange(shapes.count), mask=shapes.missing)).cast(
        pa.binary()
    )
