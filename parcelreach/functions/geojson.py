"""Strict JSON parsing and conversion between GeoJSON geometries and multipolygons."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelreach.functions.evaluation import bind_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_JSON_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# Matches the opening quote of a string whose content starts like an array or object. Never matches a closing quote.
_NESTED_JSON_PATTERN = (
    r'"(?=(?:\s|\\[nrt]|\\u00(?:20|0[9aAdD]))*+(?:[\[{]|\\u00[57][bB]))'
)


def parse_json(text: Column | str, fields: str) -> Column:
    """Parse the declared ``fields`` from text that is exactly one JSON object. Return null for any other text.

    ``from_json`` alone ignores trailing text and returns partial results for malformed input. To detect both, the text
    is wrapped in an array and followed by a sentinel element holding its hash, which the input can't forge.

    A field declared as a string accepts any value as raw JSON. String values that look like an array or object are
    prefixed with a tilde so that they aren't mistaken for one when the field is parsed later.
    """
    checksum = F.xxhash64(text)
    escaped = F.regexp_replace(text, _NESTED_JSON_PATTERN, '"~')
    wrapped = F.concat(
        F.lit('{"items":['),
        escaped,
        F.lit(',{"seal":'),
        checksum.cast("string"),
        F.lit("}]}"),
    )

    def extract_payload(document: Column) -> Column:
        items = document["items"]
        has_sentinel = (F.array_size(items) == 2) & (
            F.get(items, 1)["seal"] == checksum.cast("string")
        )
        return F.when(has_sentinel & document["broken"].isNull(), F.get(items, 0))

    return bind_once(
        F.from_json(
            wrapped,
            f"items array<struct<{fields},seal:string>>, broken string",
            _STRICT_JSON_OPTIONS,
        ),
        extract_payload,
    )


def geometry_to_geom(
    geometry: Column, *, latitude_first: Column | bool = False
) -> Column:
    """Convert a GeoJSON Polygon or MultiPolygon to a multipolygon, keeping each position's first two coordinates.

    ``geometry`` has the fields ``type`` and ``coordinates``, the latter as JSON text. Other types and invalid nesting
    return null. Non-numeric coordinates are kept as nulls, which ``has_geom`` rejects.
    """
    geom_type = geometry["type"]
    coordinates = geometry["coordinates"]
    template = F.when(geom_type == "MultiPolygon", "%s").when(
        geom_type == "Polygon", "[%s]"
    )
    polygons_json = F.when(
        coordinates.startswith("["),
        F.printf(template, F.regexp_replace(coordinates, _JSON_STRING_PATTERN, '""')),
    )
    x_index = F.lit(latitude_first).cast("int")

    def to_vertex(position: Column) -> Column:
        x, y = (
            F.get(position, index).try_cast("double")
            for index in (x_index, 1 - x_index)
        )
        return F.struct(x.alias("x"), y.alias("y"))

    # The string fallback also accepts positions that contain arrays or objects, but is slower and rarely needed.
    candidates = (
        F.from_json(
            polygons_json,
            f"array<array<array<array<{data_type}>>>>",
            _STRICT_JSON_OPTIONS,
        )
        for data_type in ("double", "string")
    )
    return F.coalesce(
        *(_map_vertices(candidate, to_vertex) for candidate in candidates)
    )


def to_feature(geom: Column | str, properties: Column) -> Column:
    """Serialize a GeoJSON Feature. ``properties`` is a JSON object string; any other value yields empty properties."""
    coordinates = F.to_json(
        _map_vertices(geom, lambda vertex: F.array(vertex["x"], vertex["y"]))
    )
    return F.concat(
        F.lit('{"type":"Feature","properties":'),
        F.when(properties.startswith("{"), properties).otherwise("{}"),
        F.lit(',"geometry":{"type":"MultiPolygon","coordinates":'),
        coordinates,
        F.lit("}}"),
    )


def _map_vertices(polygons: Column | str, func: Callable[[Column], Column]) -> Column:
    return F.transform(
        polygons, lambda rings: F.transform(rings, lambda ring: F.transform(ring, func))
    )
