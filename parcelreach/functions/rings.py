"""SQL builders for single rings (arrays of vertices). They return strings so they can be used inside SQL lambdas."""


def turn(start: str, end: str, point: str) -> str:
    """Build an orientation test: 1 if the point is left of the line from start to end, -1 if right, 0 if collinear."""
    left_term, right_term = _cross_product_terms_sql(start, end, point)
    return f"signum({left_term} - {right_term})"


def ring_edges_sql(ring: str, closed: bool = True) -> str:
    """Build SQL for the nonzero-length edges as ``low``/``high`` endpoints. A closed ring wraps around to its start."""
    endpoints = (
        f"corner, {ring}[(at + 1) % size({ring})]"
        if closed
        else f"corner, get({ring}, at + 1)"
    )
    edges = f"transform({ring}, (corner, at) -> struct(least({endpoints}) AS low, greatest({endpoints}) AS high))"
    return f"filter({edges}, side -> side.low != side.high)"


def signed_area_sql(ring: str) -> str:
    """Build SQL for the signed area of a ring with at least three vertices, positive if counter-clockwise."""
    left_term, right_term = _cross_product_terms_sql(
        f"{ring}[0]", f"{ring}[at - 1]", f"{ring}[at]"
    )
    return f"({_sum_over_edges_sql(ring, f'{left_term} - {right_term}')} / 2)"


def is_malformed_sql(ring: str) -> str:
    """Build SQL that checks whether a ring has too few vertices, is unclosed, or has duplicate vertices."""
    sorted_vertices = f"array(sort_array(slice({ring}, 2, size({ring}))))"
    has_duplicates = f"exists({sorted_vertices}, sorted -> size(filter(sorted, (corner, at) -> corner = get(sorted, at + 1))) > 0)"
    return f"if({_is_closed_sql(ring)}, {has_duplicates}, true)"


def _is_closed_sql(ring: str) -> str:
    return f"size({ring}) >= 4 AND get({ring}, 0) = try_element_at({ring}, -1)"


def _sum_over_edges_sql(ring: str, term: str) -> str:
    return f"aggregate(sequence(1, size({ring}) - 1), 0D, (sum, at) -> sum + ({term}))"


def _cross_product_terms_sql(origin: str, p1: str, p2: str) -> tuple[str, str]:
    return tuple(
        f"({p1}.{u} - {origin}.{u}) * ({p2}.{v} - {origin}.{v})"
        for u, v in ("xy", "yx")
    )
