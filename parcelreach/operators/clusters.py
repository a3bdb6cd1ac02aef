"""Exact grid-based density clustering (DBSCAN), following Gan and Tao, "DBSCAN Revisited" (2015).

Cells are sized so that all points in a cell are within the radius of each other. Points in a dense cell are therefore
core points without any distance computation, and clusters are connected components of cells instead of points. Only
points in sparse cells (fewer than ``min_points`` points) are joined to neighbouring cells to count their neighbours.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelreach.operators.components import with_component
from parcelreach.operators.skew import (
    join_aggregate,
    salted_join,
    compute_salt_counts,
    with_salt,
)
from parcelreach.workspace import checkpoint

# Cell width as a fraction of the radius. Just under 1/sqrt(2), and over 1/2 so neighbours are at most two cells apart.
_CELL_SIZE_FACTOR = 0.7
_POINTS_PER_SLICE = 256
_CELL_COLUMNS = ["cell_x", "cell_y"]
_NEIGHBOUR_OFFSETS = [(dx, dy) for dx in range(-2, 3) for dy in range(-2, 3)]
_BOX_AGG_SQL = (
    "struct(min(x) AS xmin, max(x) AS xmax, min(y) AS ymin, max(y) AS ymax) AS box"
)
_DIRECTIONS = ("x", "-x", "y", "-y", "x + y", "x - y", "y - x", "-x - y")


def find_density_clusters(
    points: DataFrame, radius: float, min_points: int
) -> DataFrame:
    """Assign each point a ``role`` ('core', 'border' or 'noise') and a ``cluster_id``.

    The cluster id is the cluster's minimum core ``shape_id``. A core point has at least ``min_points`` points within
    the planar ``radius``, including itself. A border point takes the minimum cluster id of its core neighbours.
    """
    within_radius_sql = f"(x - other_x) * (x - other_x) + (y - other_y) * (y - other_y) <= {radius * radius!r}D"
    binned = points.withColumns(
        {
            f"cell_{axis}": F.floor(F.col(axis) / (radius * _CELL_SIZE_FACTOR))
            for axis in "xy"
        }
    )
    locations = binned.groupBy(*_CELL_COLUMNS, "x", "y").agg(
        F.expr("count(*) AS weight"), F.expr("min(shape_id) AS lowest")
    )
    locations = checkpoint(locations)
    core_flags = locations.groupBy(*_CELL_COLUMNS).agg(
        F.expr(f"sum(weight) >= {min_points} AS is_core")
    )
    locations = checkpoint(join_aggregate(locations, core_flags, _CELL_COLUMNS))

    candidates = locations.selectExpr(
        *_CELL_COLUMNS, "x AS other_x", "y AS other_y", "weight"
    )
    sparse_locations = locations.filter("NOT is_core").selectExpr(
        *_CELL_COLUMNS, "x", "y", "struct(cell_x, cell_y, lowest) AS spot"
    )
    classified = (
        salted_join(
            candidates,
            _explode_to_neighbour_cells(sparse_locations),
            _CELL_COLUMNS,
            _POINTS_PER_SLICE,
        )
        .filter(within_radius_sql)
        .groupBy("spot.cell_x", "spot.cell_y", "x", "y", "spot.lowest")
        .agg(F.expr(f"sum(weight) >= {min_points} AS is_core"))
    )
    locations = checkpoint(
        classified.unionByName(locations.filter("is_core").drop("weight"))
    )
    core_points = locations.filter("is_core")

    extremes_sql = ", ".join(
        f"max_by(struct(x, y), {direction})" for direction in _DIRECTIONS
    )
    cells = core_points.groupBy(*_CELL_COLUMNS).agg(
        *map(
            F.expr,
            ("min(lowest) AS node", f"array({extremes_sql}) AS extremes", _BOX_AGG_SQL),
        )
    )
    cells = checkpoint(cells)
    clusters = with_component(
        cells.select(*_CELL_COLUMNS, "node"),
        "node",
        _find_cell_links(cells, core_points, radius),
        "cluster_id",
    )
    core_points = checkpoint(
        join_aggregate(core_points, clusters, _CELL_COLUMNS).select(
            *_CELL_COLUMNS, "x", "y", "cluster_id"
        )
    )

    candidates = core_points.selectExpr(
        *_CELL_COLUMNS, "x AS other_x", "y AS other_y", "cluster_id"
    )
    border_points = (
        salted_join(
            candidates,
            _explode_to_neighbour_cells(locations.filter("NOT is_core")),
            _CELL_COLUMNS,
            _POINTS_PER_SLICE,
        )
        .filter(within_radius_sql)
        .groupBy("x", "y")
        .agg(F.expr("'border' AS role"), F.expr("min(cluster_id) AS cluster_id"))
    )
    roles = border_points.union(
        core_points.selectExpr("x", "y", "'core'", "cluster_id")
    )
    return points.join(roles, ["x", "y"], "left").selectExpr(
        "shape_id", "coalesce(role, 'noise') AS role", "cluster_id"
    )


def _explode_to_neighbour_cells(
    df: DataFrame, offsets: list[tuple[int, int]] = _NEIGHBOUR_OFFSETS
) -> DataFrame:
    neighbours_sql = ", ".join(
        f"try_add(cell_x, {dx}), try_add(cell_y, {dy})" for dx, dy in offsets
    )
    return df.selectExpr(
        "* EXCEPT (cell_x, cell_y)",
        f"stack({len(offsets)}, {neighbours_sql}) AS (cell_x, cell_y)",
    )


def _find_cell_links(
    cells: DataFrame, core_points: DataFrame, radius: float
) -> DataFrame:
    """Return pairs of cells that have core points within ``radius`` of each other.

    Bounding boxes prune most pairs, and extreme points confirm most others. For the rest, points within ``radius`` of
    the other cell's box are batched by subcell, and only batches within ``radius`` of each other are compared.
    """
    neighbours = _explode_to_neighbour_cells(
        cells.selectExpr(*_CELL_COLUMNS, "struct(*) AS other"),
        [offset for offset in _NEIGHBOUR_OFFSETS if offset > (0, 0)],
    )
    pairs = checkpoint(
        neighbours.join(cells, _CELL_COLUMNS)
        .filter(_boxes_within_radius_sql("box", "other.box", radius))
        .selectExpr(
            "struct(node, other.node AS other_node) AS pair",
            f"{_any_within_radius_sql('extremes', 'other.extremes', radius)} AS is_proven",
            "struct(cell_x, cell_y, other.box AS facing, true AS is_first) AS here",
            "struct(other.cell_x AS cell_x, other.cell_y AS cell_y, box AS facing, false AS is_first) AS there",
        )
    )
    unresolved_cells = pairs.filter("NOT is_proven").selectExpr(
        "pair", "inline(array(here, there))"
    )
    verified_pairs = pair_point_batches(
        core_points.join(unresolved_cells, _CELL_COLUMNS), radius
    ).filter(_any_within_radius_sql("points", "other.points", radius))
    return (
        pairs.filter("is_proven")
        .select("pair.*")
        .union(verified_pairs.select("pair.*"))
    )


def pair_point_batches(points: DataFrame, radius: float) -> DataFrame:
    """For each cell ``pair``, join bounded batches of ``points`` to ``other`` batches that may be within ``radius``."""
    point_box_sql = "named_struct('xmin', x, 'xmax', x, 'ymin', y, 'ymax', y)"
    subcell_sql = f"struct(floor(x / {radius / 16!r}D) AS i, floor(y / {radius / 16!r}D) AS j) AS patch"
    group_keys = ["pair", "is_first", "patch"]
    points = checkpoint(
        points.filter(
            _boxes_within_radius_sql(point_box_sql, "facing", radius)
        ).selectExpr(*group_keys[:2], subcell_sql, "x", "y")
    )
    salted = with_salt(
        points, compute_salt_counts(points, group_keys, _POINTS_PER_SLICE), group_keys
    )
    batches = checkpoint(
        salted.groupBy(*group_keys, "slice").agg(
            F.expr("collect_list(struct(x, y)) AS points"), F.expr(_BOX_AGG_SQL)
        )
    )
    other_batches = batches.filter("NOT is_first").selectExpr(
        "pair", "struct(points, box) AS other"
    )
    batch_pairs = salted_join(
        batches.filter("is_first").select("pair", "points", "box"),
        other_batches,
        ["pair"],
        rows_per_slice=4,
    )
    return batch_pairs.filter(_boxes_within_radius_sql("box", "other.box", radius))


def _boxes_within_radius_sql(left: str, right: str, radius: float) -> str:
    gaps = (
        f"greatest(0D, {left}.{axis}min - {right}.{axis}max, {right}.{axis}min - {left}.{axis}max)"
        for axis in "xy"
    )
    return " + ".join(f"{gap} * {gap}" for gap in gaps) + f" <= {radius * radius!r}D"


def _any_within_radius_sql(left: str, right: str, radius: float) -> str:
    within_radius_sql = (
        f"(a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= {radius * radius!r}D"
    )
    return f"exists({left}, a -> exists({right}, b -> {within_radius_sql}))"
