"""Column expressions for the inverse transverse Mercator projection, used by UTM and many State Plane zones.

Uses the Krueger series in the spheroid's third flattening n, as given by Karney, "Transverse Mercator with an Accuracy
of a Few Nanometers" (2011). Four terms keep the error well under a millimetre across any zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelreach.functions.spheroid import (
    CONFORMAL_TO_LATITUDE_COEFFS,
    THIRD_FLATTENING,
    coefficients,
    harmonic_series_sql,
    unproject_via_sphere,
)

# Coefficients of n through n^4 for harmonics 1 to 4 of each series.
_LATITUDE_TO_ARC_COEFFS = (
    (-3 / 2, 0, 9 / 16, 0),
    (0, 15 / 16, 0, -15 / 32),
    (0, 0, -35 / 48, 0),
    (0, 0, 0, 315 / 512),
)
_MAP_TO_SPHERE_COEFFS = (
    (1 / 2, -2 / 3, 37 / 96, -1 / 360),
    (0, 1 / 48, 1 / 15, -437 / 1440),
    (0, 0, 17 / 480, -37 / 840),
    (0, 0, 0, 4397 / 161280),
)


def transverse_mercator_constants() -> Column:
    """Compute the constants shared by all vertices of a layer from its projection parameter columns."""
    n = THIRD_FLATTENING
    origin = "radians(latitude_of_origin)"
    radius = f"scale_factor * axis * (1 - flattening / 2) * (1 + pow({n}, 2) / 4 + pow({n}, 4) / 64)"
    return F.expr(f"""struct(
        try_divide(unit, {radius}) AS radians_per_unit,
        {origin} + {harmonic_series_sql(coefficients(_LATITUDE_TO_ARC_COEFFS), f"sin({{k}} * {origin})")} AS origin_arc,
        {coefficients(_MAP_TO_SPHERE_COEFFS)} AS to_sphere,
        {coefficients(CONFORMAL_TO_LATITUDE_COEFFS)} AS to_latitude)""")


def from_transverse_mercator(geom: str, crs: str) -> Column:
    """Unproject a geometry to longitude/latitude, given a struct of projection parameters and ``zone`` constants."""
    zone = f"{crs}.zone"
    # Transform each vertex v in three steps: scale to radians, convert to the spherical projection, then invert it.
    steps = (
        (
            f"(v.x - {crs}.false_easting) * {zone}.radians_per_unit",
            f"(v.y - {crs}.false_northing) * {zone}.radians_per_unit + {zone}.origin_arc",
        ),
        (
            "v.x - "
            + harmonic_series_sql(
                f"{zone}.to_sphere", "cos({k} * v.y) * sinh({k} * v.x)"
            ),
            "v.y - "
            + harmonic_series_sql(
                f"{zone}.to_sphere", "sin({k} * v.y) * cosh({k} * v.x)"
            ),
        ),
        ("atan2(sinh(v.x), cos(v.y))", "asin(sin(v.y) / cosh(v.x))"),
    )
    return unproject_via_sphere(
        geom, steps, f"{crs}.central_meridian", f"{zone}.to_latitude"
    )
