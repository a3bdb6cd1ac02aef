"""Inverse map projections, based on Snyder, "Map Projections: A Working Manual" (1987), chapters 7 and 15."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from parcelreach.kernels.shapes import Shapes

# Each fixed-point iteration adds more than two digits of latitude precision on any Earth spheroid.
_LATITUDE_ITERATIONS = 8


def to_degrees(geoms: pa.Array, crs: pa.Array) -> pa.Array:
    """Unproject each geometry to longitude/latitude, given a struct of its projection ``kind`` and parameters."""
    shapes = Shapes(geoms)
    fields = {
        field.name: values.to_numpy(zero_copy_only=False)
        for field, values in zip(crs.type, crs.flatten())
    }
    kinds = fields.pop("kind")
    x, y = shapes.x.copy(), shapes.y.copy()
    for kind, inverse in (
        ("lambert", _inverse_lambert),
        ("tangent_lambert", _inverse_lambert),
        ("web_mercator", _inverse_web_mercator),
    ):
        mask = (kinds == kind)[shapes.vertex_shape]
        params = SimpleNamespace(
            **{
                name: values[shapes.vertex_shape[mask]]
                for name, values in fields.items()
            }
        )
        east = (x[mask] - params.false_easting) * params.unit / params.axis
        north = (y[mask] - params.false_northing) * params.unit / params.axis
        longitude, latitude = np.degrees(inverse(east, north, params))
        x[mask], y[mask] = params.central_meridian + longitude, latitude
    return shapes.with_vertices(x, y)


def _inverse_web_mercator(
    east: np.ndarray, north: np.ndarray, _: SimpleNamespace
) -> tuple[np.ndarray, np.ndarray]:
    return east, np.arctan(np.sinh(north))


def _inverse_lambert(
    east: np.ndarray, north: np.ndarray, given: SimpleNamespace
) -> tuple[np.ndarray, np.ndarray]:
    eccentricity = np.sqrt(given.flattening * (2 - given.flattening))

    def spheroid_term(latitude: np.ndarray) -> np.ndarray:
        return eccentricity * np.arctanh(eccentricity * np.sin(latitude))

    def isometric_latitude(latitude: np.ndarray) -> np.ndarray:
        return np.arcsinh(np.tan(latitude)) - spheroid_term(latitude)

    def parallel_radius(latitude: np.ndarray) -> np.ndarray:
        return np.cos(latitude) / np.sqrt(1 - (eccentricity * np.sin(latitude)) ** 2)

    lat1, lat2, lat0 = np.radians(
        [given.standard_parallel_1, given.standard_parallel_2, given.latitude_of_origin]
    )
    # Without standard parallels, the cone is tangent to the spheroid at the latitude of origin.
    lat1, lat2 = (
        np.where(np.isnan(parallel), lat0, parallel) for parallel in (lat1, lat2)
    )
    east, north = np.array([east, north]) / np.nan_to_num(given.scale_factor, nan=1)
    log_radius_ratio = np.log(parallel_radius(lat1) / parallel_radius(lat2))
    cone_constant = np.divide(
        log_radius_ratio,
        isometric_latitude(lat2) - isometric_latitude(lat1),
        out=np.sin(lat1),
        where=lat1 != lat2,
    )
    lat1_radius = parallel_radius(lat1) / cone_constant
    apex_dy = (
        lat1_radius
        * np.exp(cone_constant * (isometric_latitude(lat1) - isometric_latitude(lat0)))
        - north
    )

    target_isometric = (
        isometric_latitude(lat1)
        - np.log(np.hypot(east, apex_dy) / np.abs(lat1_radius)) / cone_constant
    )
    latitude = np.zeros_like(target_isometric)
    for _ in range(_LATITUDE_ITERATIONS):
        latitude = np.arctan(np.sinh(target_isometric + spheroid_term(latitude)))
    return (
        np.arctan2(np.sign(cone_constant) * east, np.sign(cone_constant) * apex_dy)
        / cone_constant,
        latitude,
    )
