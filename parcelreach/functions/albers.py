"""Column expressions that invert the Albers equal-area conic projection used by most statewide and national layers.

Based on Snyder, "Map Projections: A Working Manual" (1987), chapter 14.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelreach.functions.spheroid import (
    SQUARED_ECCENTRICITY,
    coefficients,
    unproject_via_sphere,
)

# Series coefficients for converting authalic latitude to geodetic latitude.
_AUTHALIC_TO_LATITUDE_COEFFS = (
    (4 / 3, 4 / 45, -16 / 35, -2582 / 14175),
    (0, 46 / 45, 152 / 945, -11966 / 14175),
    (0, 0, 3044 / 2835, 3802 / 14175),
    (0, 0, 0, 6059 / 4725),
)


def albers_constants() -> Column:
    """Compute the constants shared by all vertices of a layer from its projection parameter columns."""
    lat1 = "radians(standard_parallel_1)"
    lat2 = "radians(standard_parallel_2)"
    secant_n = f"try_divide({_squared_parallel_radius_sql(lat1)} - {_squared_parallel_radius_sql(lat2)}, {_authalic_q_sql(lat2)} - {_authalic_q_sql(lat1)})"
    albers_c = f"{_squared_parallel_radius_sql(lat1)} + n * {_authalic_q_sql(lat1)}"
    return F.expr(f"""transform(array(coalesce({secant_n}, sin({lat1}))), n -> struct(
        n AS opening,
        try_divide(n * unit, axis) AS per_unit,
        {albers_c} AS reach,
        sqrt({albers_c} - n * {_authalic_q_sql("radians(latitude_of_origin)")}) AS to_apex,
        n * {_authalic_q_sql("pi() / 2")} AS to_pole,
        {coefficients(_AUTHALIC_TO_LATITUDE_COEFFS)} AS to_latitude))[0]""")


def from_albers(geom: str, crs: str) -> Column:
    """Convert a geometry to longitude/latitude, given a struct of projection parameters and ``cone`` constants."""
    cone = f"{crs}.cone"
    # Distances from the apex are scaled by the cone constant, whose sign corrects the orientation of a southern cone.
    steps = (
        (
            f"(v.x - {crs}.false_easting) * {cone}.per_unit",
            f"{cone}.to_apex - (v.y - {crs}.false_northing) * {cone}.per_unit",
        ),
        (
            f"try_divide(atan2(v.x, v.y), {cone}.opening)",
            f"asin(try_divide({cone}.reach - v.x * v.x - v.y * v.y, {cone}.to_pole))",
        ),
    )
    return unproject_via_sphere(
        geom, steps, f"{crs}.central_meridian", f"{cone}.to_latitude"
    )


def _squared_parallel_radius_sql(latitude: str) -> str:
    return f"try_divide(pow(cos({latitude}), 2), 1 - {SQUARED_ECCENTRICITY} * pow(sin({latitude}), 2))"


def _authalic_q_sql(latitude: str) -> str:
    """Build SQL for the area between the equator and a parallel, in units of pi times the squared semi-major axis."""
    e = f"sqrt({SQUARED_ECCENTRICITY})"
    sin_lat = f"sin({latitude})"
    terms = f"try_divide({sin_lat}, 1 - pow({e} * {sin_lat}, 2)) + coalesce(try_divide(atanh({e} * {sin_lat}), {e}), {sin_lat})"
    return f"(pow(1 - flattening, 2) * ({terms}))"
