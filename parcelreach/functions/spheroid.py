"""Shared SQL helpers for the inverse projections. They read the ``flattening`` column and take angles in radians.

A *series* converts between latitude types. For each of harmonics 1 to 4, it lists the coefficients of n to n^4, where n
is the spheroid's third flattening. See Karney, "On Auxiliary Latitudes" (2023).
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

THIRD_FLATTENING = "try_divide(flattening, 2 - flattening)"
SQUARED_ECCENTRICITY = "(flattening * (2 - flattening))"
# Series coefficients for converting conformal latitude to geodetic latitude.
CONFORMAL_TO_LATITUDE_COEFFS = (
    (2, -2 / 3, -2, 116 / 45),
    (0, 7 / 3, -8 / 5, -227 / 45),
    (0, 0, 56 / 15, -136 / 35),
    (0, 0, 0, 4279 / 630),
)


def coefficients(series: Sequence[Sequence[float]]) -> str:
    """Build a SQL array of a series' four coefficients, evaluated for the row's spheroid."""
    format_term = f"{{!r}}D * pow({THIRD_FLATTENING}, {{}})".format
    polynomials = (
        " + ".join(format_term(c, power) for power, c in enumerate(coeffs, 1) if c)
        for coeffs in series
    )
    return f"array({', '.join(polynomials)})"


def harmonic_series_sql(coeffs: str, term_template: str) -> str:
    """Build SQL that sums four terms weighted by ``coeffs``, substituting k = 2, 4, 6 and 8 into ``term_template``."""
    return f"({' + '.join(f'{coeffs}[{i}] * {term_template.format(k=2 * i + 2)}' for i in range(4))})"


def unproject_via_sphere(
    geom: str, steps: Sequence[tuple[str, str]], meridian: str, latitude_coeffs: str
) -> Column:
    """Unproject a geometry to degrees. Each step maps vertex v to a new (x, y); the last yields spherical coordinates.

    Longitudes on the sphere are relative to ``meridian`` (in degrees). ``latitude_coeffs`` holds the series
    coefficients for converting to geodetic latitude.
    """
    geodetic_step = (
        f"{meridian} + degrees(v.x)",
        f"degrees(v.y + {harmonic_series_sql(latitude_coeffs, 'sin({k} * v.y)')})",
    )
    ring = "ring"
    for x, y in (*steps, geodetic_step):
        ring = f"transform({ring}, v -> struct({x} AS x, {y} AS y))"
    return F.expr(f"transform({geom}, rings -> transform(rings, ring -> {ring}))")
