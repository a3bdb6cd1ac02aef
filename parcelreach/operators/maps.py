"""Partition parcels into map tiles at multiple zoom levels."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelreach.functions.geo import has_geom
from parcelreach.functions.geojson import to_feature
from parcelreach.kernels.shapes import Shapes
from parcelreach.operators.batches import Expansion, expand_rows
from parcelreach.operators.geometry import with_bounding_box
from parcelreach.operators.skew import compute_salt_counts, with_salt

FEATURES_PER_PAGE = 5000

# An overview tile has 2 ** 4 bins along each axis.
_BIN_BITS = 4
# Padding in degrees around each tile row, larger than any rounding error in its latitude bounds.
_EPSILON = 1e-11
# Latitude limit of the square Web Mercator projection.
_MAX_MERCATOR_LATITUDE = 85.0511287798066
_TILE_COLUMNS = ["zoom", "tile_x", "tile_y"]


def with_outline_error(parcels: DataFrame) -> DataFrame:
    """Add ``fault``, the reason an outline can't be rendered, or null. These errors come from corrupt coordinates."""
    is_out_of_bounds = (
        "exists(flatten(flatten(geom)), v -> abs(v.x) > 180 OR abs(v.y) > 90)"
    )
    lon_deltas = "transform(ring, (v, i) -> abs(v.x - ring[(i + 1) % size(ring)].x))"
    wraps_globe = f"exists(flatten(geom), ring -> array_max({lon_deltas}) >= 180)"
    error_sql = f"""CASE WHEN {is_out_of_bounds} THEN 'a vertex is off the globe'
        WHEN {wraps_globe} THEN 'a side goes the long way around the globe' END"""
    return parcels.withColumn(
        "fault",
        F.when(~has_geom(), "the outline is missing").otherwise(F.expr(error_sql)),
    )


def build_tile_features(
    parcels: DataFrame, outline_zooms: Sequence[int], overview_zooms: Sequence[int]
) -> DataFrame:
    """Build the GeoJSON ``feature`` rows of each Web Mercator tile, with their ``parcels`` and ``max_campuses`` counts.

    The input has ``shape_id``, the centroid, ``geom`` and a ``reach`` struct with one campus count per field.
    At outline zooms, a parcel appears in every tile it intersects, unless its outline has an error. At overview
    zooms, where a parcel would be smaller than a pixel, each non-empty bin of a tile becomes one square with the mean
    counts of its parcels.
    """
    reach_fields = parcels.schema["reach"].dataType.names
    max_campuses_sql = (
        f"greatest({', '.join(f'reach.{name}' for name in reach_fields)}, 0)"
    )
    tile_rows = (
        with_bounding_box(with_outline_error(parcels).filter("fault IS NULL"))
        .withColumn(
            "feature", to_feature("geom", F.expr("to_json(struct(shape_id, reach.*))"))
        )
        .withColumn("zoom", F.explode(F.lit(list(outline_zooms))))
        .withColumn(
            "tile_y",
            F.expr(
                f"explode(sequence({_tile_y_sql('ymax', 'zoom')}, {_tile_y_sql('ymin', 'zoom')}))"
            ),
        )
        .selectExpr(
            "zoom",
            "tile_y",
            "shape_id",
            "feature",
            f"{max_campuses_sql} AS max_campuses",
            "geom",
        )
    )
    outlines = expand_rows(
        tile_rows,
        _compute_tile_ranges,
        tile_rows.columns[:-1],
        "west bigint, east bigint",
    ).selectExpr(
        "zoom",
        "explode(sequence(west, east)) AS tile_x",
        "tile_y",
        "shape_id AS position",
        "feature",
        "1L AS parcels",
        "max_campuses",
    )

    bin_zoom = f"(zoom + {_BIN_BITS})"
    means_sql = ", ".join(
        f"round(avg(reach.{name}), 2) AS {name}" for name in reach_fields
    )
    bins = (
        parcels.withColumn("zoom", F.explode(F.lit(list(overview_zooms))))
        .groupBy(
            "zoom",
            F.expr(f"{_column('x', bin_zoom)} AS bin_x"),
            F.expr(f"{_tile_y_sql('y', bin_zoom)} AS bin_y"),
        )
        .agg(
            *map(
                F.expr,
                (
                    "count(*) AS parcels",
                    f"max({max_campuses_sql}) AS max_campuses",
                    f"struct({means_sql}) AS reach",
                ),
            )
        )
    )
    corners_sql = ", ".join(
        f"""struct((bin_x + {dx}) / pow(2, {bin_zoom}) * 360 - 180 AS x,
                   degrees(atan(sinh(pi() * (1 - 2 * (bin_y + {dy}) / pow(2, {bin_zoom}))))) AS y)"""
        for dx, dy in ((0, 1), (1, 1), (1, 0), (0, 0), (0, 1))
    )
    bin_feature = to_feature(
        F.expr(f"array(array(array({corners_sql})))"),
        F.expr("to_json(struct(parcels, reach.*))"),
    )
    overviews = bins.withColumn("feature", bin_feature).selectExpr(
        "zoom",
        f"shiftright(bin_x, {_BIN_BITS})",
        f"shiftright(bin_y, {_BIN_BITS})",
        "shiftleft(bin_y, 32) + bin_x",
        "feature",
        "parcels",
        "max_campuses",
    )
    return outlines.union(overviews)


def with_tile_file(
    features: DataFrame, features_per_page: int = FEATURES_PER_PAGE
) -> DataFrame:
    """Add ``file_name``, the tile page each feature belongs to: zoom/x/y-0.geojsonl, then y-1.geojsonl and so on."""
    paged = with_salt(
        features,
        compute_salt_counts(features, _TILE_COLUMNS, features_per_page),
        _TILE_COLUMNS,
    )
    file_name_sql = "format_string('%d/%d/%d-%d.geojsonl', zoom, tile_x, tile_y, slice) AS file_name"
    return paged.selectExpr(*features.columns, file_name_sql)


def build_page_manifests(pages: DataFrame) -> DataFrame:
    """Build the zoom/x/pages.jsonl manifests: one line per tile with its ``y``, ``features`` and ``pages``."""
    entry_sql = "to_json(struct(tile_y AS y, sum(features) AS features, sort_array(collect_list(file_name)) AS pages))"
    tiles = pages.groupBy(*_TILE_COLUMNS).agg(F.expr(f"{entry_sql} AS line"))
    return tiles.selectExpr(
        "concat_ws('/', zoom, tile_x, 'pages.jsonl') AS file_name",
        "tile_y AS position",
        "line",
    )


def _compute_tile_ranges(batch: pa.RecordBatch) -> Expansion:
    """Compute the ranges of tiles that each outline's edges or interior intersect within its tile row."""
    shapes = Shapes(batch["geom"])
    grid_size = 2 ** batch["zoom"].to_numpy().astype(np.int64)
    tile_y = batch["tile_y"].to_numpy()
    north, south = (
        np.degrees(np.arctan(np.sinh(np.pi * (1 - 2 * bound / grid_size))))
        for bound in (tile_y, tile_y + 1)
    )
    north = np.where(tile_y == 0, 90, north + _EPSILON)
    south = np.where(tile_y == grid_size - 1, -90, south - _EPSILON)
    edges = shapes.edges(shapes.x, shapes.y)
    edge_shape = shapes.ring_shape[edges.ring]

    edge_idx = np.flatnonzero(
        (edges.y0 <= north[edge_shape]) & (edges.y1 >= south[edge_shape])
    )
    endpoint_xs = np.stack([edges.x0[edge_idx], edges.x1[edge_idx]])
    is_rising = edges.y0[edge_idx] < edges.y1[edge_idx]
    for endpoint_x, y in zip(
        endpoint_xs,
        (
            np.maximum(edges.y0, south[edge_shape]),
            np.minimum(edges.y1, north[edge_shape]),
        ),
    ):
        endpoint_x[is_rising] = edges.x_at(edge_idx[is_rising], y[edge_idx[is_rising]])
    scanline_y = (north + south)[edge_shape] / 2
    crossing_idx = np.flatnonzero((edges.y0 <= scanline_y) & (scanline_y < edges.y1))
    x = edges.x_at(crossing_idx, scanline_y[crossing_idx])
    order = np.lexsort((x, shapes.ring_polygon[edges.ring[crossing_idx]]))

    range_shape = np.concatenate(
        [edge_shape[edge_idx], edge_shape[crossing_idx[order[::2]]]]
    )
    lon_ranges = np.hstack([np.sort(endpoint_xs, axis=0), x[order].reshape(-1, 2).T])
    # Offset each outline's tile columns into a disjoint interval so one cumulative maximum can merge ranges per outline.
    offset = range_shape * 2 * grid_size.max()
    west, east = offset + np.clip(
        np.floor((lon_ranges + 180) / 360 * grid_size[range_shape]),
        0,
        grid_size[range_shape] - 1,
    ).astype(np.int64)
    order = np.argsort(west)
    west = west[order]
    east = np.maximum.accumulate(east[order])
    offset = offset[order]
    is_range_start = west > np.append(-1, east[:-1])[: len(west)]
    columns = {
        "west": (west - offset)[is_range_start],
        "east": (east - offset)[np.roll(is_range_start, -1)],
    }
    return range_shape[order][is_range_start], {
        name: pa.array(values) for name, values in columns.items()
    }


def _column(x: str, zoom: str) -> str:
    return _tile_index_sql(f"({x} + 180) / 360", zoom)


def _tile_y_sql(y: str, zoom: str) -> str:
    return _tile_index_sql(
        f"(1 - asinh(tan(radians(least(greatest({y}, -{_MAX_MERCATOR_LATITUDE}D), {_MAX_MERCATOR_LATITUDE}D)))) / pi()) / 2",
        zoom,
    )


def _tile_index_sql(fraction: str, zoom: str) -> str:
    return f"least(greatest(floor({fraction} * pow(2, {zoom})), 0), shiftleft(1L, {zoom}) - 1)"
