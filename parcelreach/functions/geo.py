"""Points, bounding boxes and geohashes. Arguments are column names or SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelreach.settings import EARTH_RADIUS_METERS

GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
REGION_GEOHASH_LENGTH = 3
_BASE_32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
# A 12-character geohash has 30 bits per axis.
_AXIS_BITS = 30
# Hilbert curve state table, indexed by orientation and then by quadrant (south-west, north-west, south-east,
# north-east). Each entry is (visit order, next orientation).
_HILBERT_QUADRANTS = (
    ((0, 1), (1, 0), (3, 3), (2, 0)),
    ((0, 0), (3, 2), (1, 1), (2, 1)),
    ((2, 2), (3, 1), (1, 2), (0, 3)),
    ((2, 3), (1, 3), (3, 0), (0, 2)),
)


def point(x: str, y: str) -> Column:
    """Build a point struct, or return null if either coordinate is null."""
    return F.expr(
        f"if({x} IS NULL OR {y} IS NULL, NULL, named_struct('x', {x}, 'y', {y}))"
    )


def vertices(geom: str = "geom") -> Column:
    """Flatten the vertices of all rings into one array."""
    return F.expr(f"flatten(flatten({geom}))")


def has_geom(geom: str = "geom") -> Column:
    """Return false if the geometry is missing: null, empty, or containing a null or non-finite element."""
    all_vertices = f"flatten(flatten({geom}))"
    is_finite = "abs(v.x) < double('inf') AND abs(v.y) < double('inf')"
    return F.expr(
        f"(array_size({all_vertices}) > 0 AND forall({all_vertices}, v -> {is_finite})) IS TRUE"
    )


def geom_hash(geom: str = "geom") -> Column:
    """Compute a deterministic 128-bit hash of a geometry, which is far cheaper to shuffle than the geometry itself."""
    # Hashing nested arrays ignores their boundaries, so include the array sizes.
    sizes = f"transform({geom}, rings -> size(rings)), transform(flatten({geom}), ring -> size(ring))"
    return F.expr(f"hex(xxhash64({geom}, {sizes})) || '-' || hex(xxhash64(0, {geom}))")


def bounding_box(geom: str = "geom") -> dict[str, Column]:
    """Return the xmin, ymin, xmax and ymax columns of a geometry, which must satisfy ``has_geom``."""
    return {
        f"{axis}{bound}": F.expr(f"array_{bound}(flatten(flatten({geom})).{axis})")
        for bound in ("min", "max")
        for axis in "xy"
    }


def great_circle_meters(x1: str, y1: str, x2: str, y2: str) -> Column:
    """Compute the haversine distance in meters between two points given in degrees."""
    haversine = (
        f"pow(sin(radians({y2} - {y1}) / 2), 2)"
        f" + cos(radians({y1})) * cos(radians({y2})) * pow(sin(radians({x2} - {x1}) / 2), 2)"
    )
    return F.expr(
        f"{2 * EARTH_RADIUS_METERS}D * asin(sqrt(least(1D, greatest(0D, {haversine}))))"
    )


def geohash(x: str, y: str) -> Column:
    """Encode a point as a 12-character geohash. Out-of-range coordinates are clamped to the outermost cell."""
    # Parsing binary digits as base 4 spreads them over every other bit for interleaving.
    x_bits, y_bits = (
        f"bigint(conv(bin({index}), 4, 10))"
        for index in (_quantize_coordinate_sql(x, 180), _quantize_coordinate_sql(y, 90))
    )
    base32 = f"lpad(conv(2 * {x_bits} + {y_bits}, 10, 32), 12, '0')"
    encoded = f"translate({base32}, '{_BASE_32_DIGITS}', '{GEOHASH_ALPHABET}')"
    return F.expr(f"if({x} IS NULL OR {y} IS NULL, NULL, {encoded})")


def region_geohash(x: str, y: str) -> Column:
    """Return the geohash prefix (a cell about 150 km wide) used to partition tables that are updated by region."""
    return F.left(geohash(x, y), F.lit(REGION_GEOHASH_LENGTH))


def box_geohash(
    xmin: str = "xmin", ymin: str = "ymin", xmax: str = "xmax", ymax: str = "ymax"
) -> Column:
    """Return the smallest geohash cell that contains a bounding box, or an empty string if no single cell does."""

    def count_prefix_bits(low: str, high: str, limit: int) -> str:
        xor = f"({_quantize_coordinate_sql(low, limit)} ^ {_quantize_coordinate_sql(high, limit)})"
        return f"({_AXIS_BITS + 1} - octet_length(bin(2 * {xor} + 1)))"

    prefix_bits = f"least(2 * {count_prefix_bits(xmin, xmax, 180)}, 2 * {count_prefix_bits(ymin, ymax, 90)} + 1)"
    return F.left(geohash(xmin, ymin), F.expr(f"int({prefix_bits} DIV 5)"))


def hilbert_index(cell_x: str, cell_y: str, bits: int) -> Column:
    """Compute a cell's Hilbert index in a square grid of ``2 ** bits`` cells per side, centered on the origin.

    Cells with consecutive indices are adjacent. Cells outside the grid are clamped to the nearest cell inside it.
    """
    offset = 2 ** (bits - 1)
    x, y = (
        f"(least(greatest({axis}, {-offset}), {offset - 1}) + {offset})"
        for axis in (cell_x, cell_y)
    )
    # The lowest two bits of the accumulator hold the orientation.
    transitions = ", ".join(
        str(4 * rank + state)
        for quadrants in _HILBERT_QUADRANTS
        for rank, state in quadrants
    )
    transition = f"array({transitions})[int((so_far & 3) * 4 + bit_get({x}, bit) * 2 + bit_get({y}, bit))]"
    return F.expr(
        f"aggregate(sequence({bits - 1}, 0), 0L, (so_far, bit) -> so_far DIV 4 * 16 + {transition}) DIV 4"
    )


def _quantize_coordinate_sql(value: str, limit: int) -> str:
    """Build SQL that quantizes a coordinate in -limit..limit to a cell index.

    The cell size is 45 degrees divided by a power of two. Scaling by that power is exact and the rest is integer
    arithmetic, so a coordinate near a cell boundary is never rounded across it.
    """
    scale = 2**_AXIS_BITS * 45 // (2 * limit)
    scaled = f"floor(least(greatest({value}, -{limit}D), {limit}D) * {scale})"
    return f"least(({scaled} + {limit * scale}) DIV 45, {2**_AXIS_BITS - 1})"
