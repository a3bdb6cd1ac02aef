"""Repair invalid geometries and assemble polygons from rings, using one row per edge.

An edge runs from its ``low`` to its ``high`` endpoint, ordered by x and then y. It belongs to a ``part``, such as one
polygon or district, and is compared only with edges of that part that share a grid ``cell`` with it. Cells are about
as large as the part's edges, so the cost scales with the number of edges and intersections rather than all edge pairs.
"""

from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelreach.functions.evaluation import evaluate_columns_once
from parcelreach.functions.rings import (
    is_malformed_sql,
    ring_edges_sql,
    signed_area_sql,
    turn,
)
from parcelreach.kernels.chains import walk_chains
from parcelreach.kernels.measures import screen
from parcelreach.operators.batches import apply_kernel
from parcelreach.schemas import GEOM
from parcelreach.workspace import checkpoint, snapshot, temporary_snapshots

_EDGE_COLUMNS = ("part", "cell", "grain", "low", "high")
_EDGE_EXTENT_SQL = "greatest({0}high.x - {0}low.x, abs({0}high.y - {0}low.y))"
_EDGES_CROSS_SQL = " AND ".join(
    f"{turn(f'{line}low', f'{line}high', f'{edge}low')} * {turn(f'{line}low', f'{line}high', f'{edge}high')} < 0"
    for line, edge in (("", "other."), ("other.", ""))
)
_ENDPOINT_ON_EDGE_SQL = {
    end: f"{end} > low AND {end} < high AND {turn('low', 'high', end)} = 0"
    for end in ("other.low", "other.high")
}
# An edge is also assigned to cells within this fraction of a cell width, which exceeds any rounding error.
_CELL_MARGIN = 1e-6
# In rare cases, rounding an intersection point creates a new intersection. Splitting again nearly always removes it.
_MAX_EXACT_ATTEMPTS = 2


def repair_polygons(shapes: DataFrame) -> DataFrame:
    """Replace ``geom`` with valid rings covering the same region, and add ``was_repaired`` and the new ``area``.

    Valid shapes are unchanged, zero-area shapes become empty arrays, and rows with missing geometry are dropped.
    Nearly all shapes pass a row-level check and are never shuffled, at the cost of reading ``shapes`` twice.
    """
    passthrough_cols = [name for name in shapes.columns if name != "geom"]
    screen_result = evaluate_columns_once(
        _screen=apply_kernel(screen, "struct<area double, is_plain boolean>", "geom")
    )
    screened = shapes.select("*", screen_result)
    candidates = screened.filter("NOT _screen.is_plain").drop("_screen")
    candidates = snapshot(
        candidates.withColumn("_suspect", F.monotonically_increasing_id())
    )
    polygons = candidates.selectExpr("_suspect", "posexplode(geom) AS (place, rings)")
    polygons = polygons.selectExpr("struct(_suspect, place) AS part", "rings")

    part_geom_sql = "struct(part.place, coalesce(mended, filter(array(rings), kept -> size(kept) > 0)) AS geom)"
    repairs = (
        polygons.join(_rebuild_invalid_polygons(polygons), "part", "left")
        .groupBy("part._suspect")
        .agg(
            F.expr(
                f"if(count(mended) > 0, flatten(sort_array(collect_list({part_geom_sql})).geom), NULL) AS _mended"
            )
        )
    )
    resolved = candidates.join(repairs, "_suspect", "left")
    resolved = resolved.withColumns(
        {"was_repaired": F.isnotnull("_mended"), "geom": F.coalesce("_mended", "geom")}
    )
    valid_shapes = screened.filter("_screen.is_plain").withColumn(
        "was_repaired", F.lit(False)
    )
    columns = (
        *passthrough_cols,
        "was_repaired",
        F.expr("coalesce(_screen.area, 0) AS area"),
        "geom",
    )
    return valid_shapes.select(*columns).union(
        resolved.select("*", screen_result).select(*columns)
    )


def with_shell_id(rings: DataFrame) -> DataFrame:
    """Add each ring's signed ``area`` and its polygon's ``shell_id``. Rings must have the polygon interior on the left.

    ``ring_id`` identifies a ring within its ``part``. A spatial join assigns each hole to its smallest enclosing shell.
    The part's largest shell, which has most of the edges, is the default and so needs no containment test.
    """
    rings = snapshot(rings.selectExpr("*", f"{signed_area_sql('ring')} AS area"))
    summary = rings.groupBy("part").agg(
        F.expr("max_by(ring_id, struct(abs(area), ring_id)) AS largest"),
        F.expr("count_if(area > 0) AS shells"),
        F.expr("any(area < 0) AS has_holes"),
    )
    parts_with_holes = snapshot(summary.filter("has_holes").drop("has_holes"))
    # A shell's shell_id is its own ring_id, so only holes need to be shuffled for the lookup.
    shells = rings.filter("(area < 0) IS NOT TRUE").withColumn(
        "shell_id", F.col("ring_id")
    )
    holes = rings.filter("area < 0").join(parts_with_holes, "part", "left")
    if (multi_shell_parts := parts_with_holes.filter("shells > 1")).isEmpty():
        return shells.union(holes.select(*rings.columns, "largest"))
    candidate_rings = checkpoint(
        rings.join(snapshot(multi_shell_parts), "part").filter("ring_id != largest")
    )
    holes = holes.join(
        _find_enclosing_shells(candidate_rings), ["part", "ring_id"], "left"
    )
    return shells.union(holes.select(*rings.columns, F.coalesce("nearest", "largest")))


def assemble_polygons(rings: DataFrame) -> DataFrame:
    """Assemble the rings returned by ``with_shell_id`` into one ``geom`` per ``part``."""
    shell_first_rings = F.expr(
        "sort_array(collect_list(struct(ring_id != shell_id, ring))).ring AS rings"
    )
    polygons = (
        rings.repartition("part").groupBy("part", "shell_id").agg(shell_first_rings)
    )
    return polygons.groupBy("part").agg(
        F.expr("sort_array(collect_list(rings)) AS geom")
    )


def _find_enclosing_shells(rings: DataFrame) -> DataFrame:
    """Return each hole's smallest enclosing shell as ``nearest``, omitting holes that have none."""
    edges = rings.selectExpr(
        "part", "ring_id", "area", f"posexplode({ring_edges_sql('ring')})"
    ).select("*", "col.*")
    cell_sizes = snapshot(
        edges.groupBy("part").agg(
            F.expr(f"2 * avg({_EDGE_EXTENT_SQL.format('')}) AS cell")
        )
    )
    edges = edges.drop("col").join(cell_sizes, "part")
    shell_edges = edges.filter("area > 0").withColumn(
        "shell", F.struct("area", "ring_id")
    )
    enclosing = _ray_cast_edges(
        edges.filter("area < 0 AND pos = 0"), shell_edges, "shell"
    ).filter("is_inside AND shell.area >= -area")
    return snapshot(
        enclosing.groupBy("part", "ring_id").agg(
            F.expr("min(shell).ring_id AS nearest")
        )
    )


def _rebuild_invalid_polygons(polygons: DataFrame) -> DataFrame:
    """Rebuild each ``part`` that has invalid ``rings`` using the even-odd rule, returning its polygons as ``mended``."""
    edges = _extract_polygon_edges(polygons)
    with temporary_snapshots(polygons.sparkSession) as temp_snapshot:
        intersections = temp_snapshot(_find_edge_intersections(edges))
        malformed = polygons.filter(
            f"exists(rings, ring -> {is_malformed_sql('ring')})"
        ).select("part")
        invalid_parts = snapshot(
            malformed.union(
                intersections.filter("is_own_ring").select("part")
            ).distinct()
        )
        boundary = _extract_boundary_edges(
            edges.join(invalid_parts, "part", "left_semi"),
            intersections.join(invalid_parts, "part", "left_semi"),
            temp_snapshot,
        )
        # The ray is cast to the right of a steep rising segment, and to the left of a falling or shallow one.
        direction_sql = "if(is_inside = (NOT is_steep OR high.y < low.y), 1L, -1L)"
        segments = F.expr(
            f"sort_array(collect_list(struct(low.x x0, low.y y0, high.x x1, high.y y1, {direction_sql} AS net)))"
        )
        chains = (
            _ray_cast_edges(boundary, boundary)
            .groupBy("part")
            .agg(segments.alias("pieces"))
        )
        traced_rings = F.posexplode(
            F.flatten(apply_kernel(walk_chains, GEOM, "pieces"))
        ).alias("ring_id", "ring")
        rings = with_shell_id(chains.select("part", traced_rings))
    return invalid_parts.join(assemble_polygons(rings), "part", "left").selectExpr(
        "part", "coalesce(geom, array()) AS mended"
    )


def _extract_polygon_edges(polygons: DataFrame) -> DataFrame:
    """Return each edge with its ``ring_no``, its polygon's ``cell`` size and the intersection precision ``grain``."""
    edge_arrays = polygons.select(
        "part",
        evaluate_columns_once(
            sides=F.expr(f"transform(rings, ring -> {ring_edges_sql('ring')})"),
            reach=F.expr(
                "array_max(transform(flatten(rings), v -> greatest(abs(v.x), abs(v.y), 1e-250)))"
            ),
        ),
    )
    total_extent_sql = f"aggregate(flatten(sides), 0D, (total, side) -> total + {_EDGE_EXTENT_SQL.format('side.')})"
    cell_size = F.expr(
        f"greatest(try_divide(2 * {total_extent_sql}, size(flatten(sides))), reach * 1e-9)"
    )
    precision_sql = (
        "pow(2, floor(greatest(log2(reach) - 52, log2(cell) - 42))) AS grain"
    )
    with_cell_size = edge_arrays.select("*", evaluate_columns_once(cell=cell_size))
    rings = with_cell_size.selectExpr(
        "part", "cell", precision_sql, "posexplode(sides) AS (ring_no, own)"
    )
    return rings.selectExpr("part", "cell", "grain", "ring_no", "inline(own)")


def _extract_boundary_edges(
    edges: DataFrame,
    intersections: DataFrame,
    temp_snapshot: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the segments that bound the even-odd interior, verifying that they intersect only at their endpoints.

    A part whose segments keep crossing is snapped to progressively coarser grids, starting at the least significant
    digit of its coordinates. This merges the points that cause the rounding errors; at worst, no segments remain.
    """
    converged = []
    for attempt in count(1):
        snap_factor = (
            8.0 ** (attempt - _MAX_EXACT_ATTEMPTS)
            if attempt > _MAX_EXACT_ATTEMPTS
            else 0
        )
        segments = temp_snapshot(
            _split_and_cancel_edges(
                edges, _collect_split_points(intersections), snap_factor
            )
        )
        intersections = temp_snapshot(
            _find_edge_intersections(segments.withColumn("ring_no", F.lit(0)))
        )
        if intersections.isEmpty():
            return reduce(DataFrame.unionByName, converged, segments)
        converged.append(segments.join(intersections, "part", "left_anti"))
        edges = segments.join(intersections, "part", "left_semi")


def _find_edge_intersections(edges: DataFrame) -> DataFrame:
    """Pair each edge with every ``other`` edge that crosses it or ends between its endpoints, once per shared cell."""
    num_steps = f"greatest(ceil({_EDGE_EXTENT_SQL.format('')} / cell), 1)"
    edge_cells = edges.selectExpr("*", f"explode(sequence(1, {num_steps})) AS bit")
    for axis in "xy":
        endpoints = (
            f"low.{axis} + (high.{axis} - low.{axis}) * {step} / {num_steps}"
            for step in ("(bit - 1)", "bit")
        )
        edge_cells = edge_cells.selectExpr(
            "*", f"{_explode_cell_range_sql(*endpoints)} AS cell_{axis}"
        )
    other_edges = edge_cells.selectExpr(
        "part",
        "cell_x",
        "cell_y",
        "ring_no AS other_ring",
        "struct(low, high) AS other",
    )
    pairs = edge_cells.join(other_edges, ["part", "cell_x", "cell_y"]).filter(
        "low < other.high AND other.low < high"
    )
    intersections = pairs.filter(
        " OR ".join([_EDGES_CROSS_SQL, *_ENDPOINT_ON_EDGE_SQL.values()])
    )
    return intersections.selectExpr(
        *_EDGE_COLUMNS, "other", "ring_no = other_ring AS is_own_ring"
    )


def _collect_split_points(intersections: DataFrame) -> DataFrame:
    """Return each edge from ``_find_edge_intersections`` with the points at which to split it."""

    def cross_product_sql(point: str) -> str:
        return f"(({point}.x - p.low.x) * (q.high.y - q.low.y) - ({point}.y - p.low.y) * (q.high.x - q.low.x))"

    def intersection_sql(axis: str) -> str:
        a, b, c, d = (
            f"{edge}.{end}.{axis}" for edge in "pq" for end in ("low", "high")
        )
        rounded = f"rint(({a} + try_divide({cross_product_sql('q.low')} * ({b} - {a}), {cross_product_sql('p.high')})) / grain) * grain"
        return f"least(greatest({rounded}, least({a}, {b}), least({c}, {d})), greatest({a}, {b}), greatest({c}, {d}))"

    # Put each pair in canonical order so that both edges compute exactly the same intersection point.
    pairs = intersections.selectExpr(
        "*",
        "least(struct(low, high), other) AS p",
        "greatest(struct(low, high), other) AS q",
    )
    endpoints_sql = ", ".join(
        f"if({is_on_edge}, {end}, NULL)"
        for end, is_on_edge in _ENDPOINT_ON_EDGE_SQL.items()
    )
    points_sql = f"array(if({_EDGES_CROSS_SQL}, struct({intersection_sql('x')} AS x, {intersection_sql('y')} AS y), NULL), {endpoints_sql})"
    return pairs.selectExpr(
        *_EDGE_COLUMNS, f"explode(array_compact({points_sql})) AS stop"
    )


def _split_and_cancel_edges(
    edges: DataFrame, split_points: DataFrame, snap_factor: float
) -> DataFrame:
    """Split edges, snap to a grid of ``snap_factor * grain`` if nonzero, and cancel duplicate segments in pairs."""
    grouped = (
        edges.selectExpr(*_EDGE_COLUMNS, "NULL AS stop")
        .union(split_points.select(*_EDGE_COLUMNS, "stop"))
        .groupBy(*_EDGE_COLUMNS)
    )
    edge_splits = grouped.agg(
        F.expr("count_if(stop IS NULL) AS copies"), F.collect_set("stop").alias("stops")
    )
    projection_sql = (
        "(v.x - low.x) * (high.x - low.x) + (v.y - low.y) * (high.y - low.y)"
    )
    points_sql = f"array(low) || sort_array(transform(stops, v -> struct({projection_sql} AS along, v AS v))).v || array(high)"
    if snap_factor:
        snapped = (
            f"rint(v.{axis} / grain / {snap_factor}D) * grain * {snap_factor}D AS {axis}"
            for axis in "xy"
        )
        points_sql = f"transform({points_sql}, v -> struct({', '.join(snapped)}))"
    polylines = edge_splits.filter("copies % 2 = 1").select(
        "part", "cell", "grain", evaluate_columns_once(points=F.expr(points_sql))
    )
    segments = polylines.selectExpr(
        "part", "cell", "grain", f"inline({ring_edges_sql('points', closed=False)})"
    )
    return (
        segments.groupBy(*_EDGE_COLUMNS).count().filter("count % 2 = 1").drop("count")
    )


def _ray_cast_edges(
    query_edges: DataFrame, boundary_edges: DataFrame, *group_cols: str
) -> DataFrame:
    """Test by ray casting whether each query edge's midpoint ``is_inside`` its part's boundary, per ``group_cols``.

    The ray is cast east if the edge ``is_steep``, and otherwise north, which is done by swapping the axes.
    It is tested only against boundary edges in the same band of cells.
    """

    def orient_axes_sql(point: str) -> str:
        return f"if(is_steep, {point}, struct({point}.y AS x, {point}.x AS y))"

    rays = query_edges.selectExpr(
        "*", "abs(high.y - low.y) >= high.x - low.x AS is_steep"
    )
    origins = rays.selectExpr(
        "*", f"{orient_axes_sql('low')} AS a", f"{orient_axes_sql('high')} AS b"
    )
    origins = origins.selectExpr("*", "floor((a.y + b.y) / 2 / cell) AS band")
    both_orientations = boundary_edges.selectExpr(
        "*", "explode(array(true, false)) AS is_steep"
    )
    non_horizontal = both_orientations.selectExpr(
        "*", f"{orient_axes_sql('low')} AS c", f"{orient_axes_sql('high')} AS d"
    ).filter("c.y != d.y")
    edge_bands = non_horizontal.selectExpr(
        "part",
        "is_steep",
        *group_cols,
        "c",
        "d",
        f"{_explode_cell_range_sql('c.y', 'd.y')} AS band",
    )

    # Use coordinates relative to the edge's endpoint so the midpoint stays exact even for very short edges.
    dx, dy = (f"((b.{axis} - a.{axis}) / 2 - (c.{axis} - a.{axis}))" for axis in "xy")
    crossing_sign = (
        "(int(d.y - a.y > (b.y - a.y) / 2) - int(c.y - a.y > (b.y - a.y) / 2))"
    )
    is_crossed = f"{crossing_sign} * ((d.x - c.x) * {dy} - (d.y - c.y) * {dx}) > 0"
    pairs = origins.join(edge_bands, ["part", "is_steep", "band"])
    return pairs.groupBy(*rays.columns, *group_cols).agg(
        F.expr(f"count_if({is_crossed}) % 2 = 1 AS is_inside")
    )


def _explode_cell_range_sql(start: str, end: str) -> str:
    low, high = (f"{func}({start}, {end}) / cell" for func in ("least", "greatest"))
    return f"explode(sequence(floor({low} - {_CELL_MARGIN}), floor({high} + {_CELL_MARGIN})))"
