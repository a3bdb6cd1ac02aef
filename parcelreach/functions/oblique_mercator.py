"""Column expressions that invert the Hotine oblique Mercator projection used in Michigan and the Alaskan panhandle.

Based on Snyder, "Map Projections: A Working Manual" (1987), chapter 9. The spheroid is mapped to a sphere, then to a
cylinder along the *central line*: the great circle through the projection center at the given azimuth.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelreach.functions.spheroid import (
    CONFORMAL_TO_LATITUDE_COEFFS,
    SQUARED_ECCENTRICITY,
    coefficients,
    unproject_via_sphere,
)


def oblique_mercator_constants(origin_at_center: str) -> Column:
    """Compute the constants shared by all vertices of a layer from its projection parameter columns.

    Unless ``origin_at_center`` is true, the false origin is where the central line crosses the sphere's equator.
    """
    e2 = SQUARED_ECCENTRICITY
    center_lat = "radians(latitude_of_origin)"
    azimuth = "radians(azimuth)"
    w_squared = f"(1 - {e2} * pow(sin({center_lat}), 2))"
    lon_scale = f"sqrt(1 + try_divide({e2} * pow(cos({center_lat}), 4), 1 - {e2}))"
    isometric_lat = f"(asinh(tan({center_lat})) - sqrt({e2}) * atanh(sqrt({e2}) * sin({center_lat})))"
    # Tangent of the center's latitude on the sphere, and sine of the central line's azimuth at the equator.
    tan_sphere_lat = f"tan({center_lat}) * sqrt(try_divide(1 - {e2}, {w_squared}))"
    sin_gamma0 = f"(sin({azimuth}) / hypot(1, rise))"
    return F.expr(f"""transform(array({tan_sphere_lat}), rise -> struct(
        try_divide(unit * {w_squared}, axis * scale_factor * (1 - flattening)) AS radians_per_unit,
        radians(coalesce(grid_angle, azimuth)) AS turn,
        if({origin_at_center}, atan2(rise, cos({azimuth})), 0D) AS origin_arc,
        asin({sin_gamma0}) AS tilt,
        {lon_scale} AS winding,
        asinh(rise) - {lon_scale} * {isometric_lat} AS lift,
        central_meridian - degrees(try_divide(atan2(rise * {sin_gamma0}, cos({azimuth})), {lon_scale})) AS meridian,
        {coefficients(CONFORMAL_TO_LATITUDE_COEFFS)} AS to_latitude))[0]""")


def from_oblique_mercator(geom: str, crs: str) -> Column:
    """Convert a geometry to longitude/latitude, given a struct of projection parameters and ``line`` constants."""
    line = f"{crs}.line"
    grid_angle = f"{line}.turn"
    gamma0 = f"{line}.tilt"
    # Scale to radians, rotate to the central line's axes, convert to spherical Mercator, then unproject to a sphere.
    steps = (
        (
            f"(v.x - {crs}.false_easting) * {line}.radians_per_unit",
            f"(v.y - {crs}.false_northing) * {line}.radians_per_unit",
        ),
        (
            f"v.x * cos({grid_angle}) - v.y * sin({grid_angle})",
            f"v.y * cos({grid_angle}) + v.x * sin({grid_angle}) + {line}.origin_arc",
        ),
        (
            f"atan2(sinh(v.x) * cos({gamma0}) + sin(v.y) * sin({gamma0}), cos(v.y))",
            f"atanh((sin(v.y) * cos({gamma0}) - sinh(v.x) * sin({gamma0})) / cosh(v.x))",
        ),
        (
            f"try_divide(v.x, {line}.winding)",
            f"atan(sinh(try_divide(v.y - {line}.lift, {line}.winding)))",
        ),
    )
    return unproject_via_sphere(geom, steps, f"{line}.meridian", f"{line}.to_latitude")
