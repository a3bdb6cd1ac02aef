"""Test data builders and naive reference implementations for zip archives, shapefiles and map projections."""

import io
import math
import re
import struct
import warnings
import zipfile
from itertools import pairwise

from tests.support import plane

GEOGRAPHIC_WKT = (
    'GEOGCS["Local",DATUM["Local",SPHEROID["Clarke_1866",6378206.4,294.9786982]],'
    'PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433]]'
)


def build_projected_wkt(projection, unit=1.0, **parameters):
    parameters_wkt = "".join(
        f'PARAMETER["{name}",{value}],' for name, value in parameters.items()
    )
    return f'PROJCS["Local",{GEOGRAPHIC_WKT},PROJECTION["{projection}"],{parameters_wkt}UNIT["Length",{unit}]]'


def lambert(
    parallel_1,
    parallel_2,
    origin_latitude,
    central_meridian,
    false_easting=0.0,
    false_northing=0.0,
    unit=1.0,
):
    return build_projected_wkt(
        "Lambert_Conformal_Conic",
        unit,
        False_Easting=false_easting,
        False_Northing=false_northing,
        Central_Meridian=central_meridian,
        Standard_Parallel_1=parallel_1,
        Standard_Parallel_2=parallel_2,
        Latitude_Of_Origin=origin_latitude,
    )


WEB_MERCATOR_WKT = build_projected_wkt(
    "Mercator_Auxiliary_Sphere",
    False_Easting=500.0,
    False_Northing=0.0,
    Central_Meridian=10.0,
)


def get_projection_kind(prj):
    for marker, kind in (
        ("Lambert_Conformal_Conic", "lambert"),
        ("Mercator_Auxiliary_Sphere", "web_mercator"),
    ):
        if marker in prj:
            return kind
    return "geographic" if prj.startswith("GEOGCS") else None


def project(prj, longitude, latitude):
    """Project a longitude and latitude to (x, y) using the standard forward formulas."""
    if get_projection_kind(prj) in (None, "geographic"):
        return longitude, latitude
    params = {
        name: float(value)
        for name, value in re.findall(r'PARAMETER\["(\w+)",([^]]+)', prj)
    }
    semi_major_axis, inverse_flattening = map(
        float, re.search(r'SPHEROID\["\w+",([^,]+),([^]]+)', prj).groups()
    )
    unit = float(re.findall(r'UNIT\["\w+",([^]]+)', prj)[-1])
    delta_lon = math.radians(longitude - params["Central_Meridian"])
    phi = math.radians(latitude)
    if get_projection_kind(prj) == "web_mercator":
        x = delta_lon
        y = math.log(math.tan(math.pi / 4 + phi / 2))
    else:
        e = math.sqrt(2 / inverse_flattening - inverse_flattening**-2)

        def m(p):
            return math.cos(p) / math.sqrt(1 - (e * math.sin(p)) ** 2)

        def t(p):
            return math.tan(math.pi / 4 - p / 2) / (
                (1 - e * math.sin(p)) / (1 + e * math.sin(p))
            ) ** (e / 2)

        latitude_keys = (
            "Standard_Parallel_1",
            "Standard_Parallel_2",
            "Latitude_Of_Origin",
        )
        p1, p2, p0 = (math.radians(params[name]) for name in latitude_keys)
        n = (
            math.sin(p1)
            if p1 == p2
            else math.log(m(p1) / m(p2)) / math.log(t(p1) / t(p2))
        )
        f = m(p1) / (n * t(p1) ** n)
        x = f * t(phi) ** n * math.sin(n * delta_lon)
        y = f * t(p0) ** n - f * t(phi) ** n * math.cos(n * delta_lon)
    return (
        x * semi_major_axis / unit + params["False_Easting"],
        y * semi_major_axis / unit + params["False_Northing"],
    )


def unproject(prj, x, y, initial_guess):
    """Invert ``project`` numerically using Newton's method."""
    if get_projection_kind(prj) == "geographic":
        return x, y
    (longitude, latitude), step = initial_guess, 1e-5
    for _ in range(50):
        px, py = project(prj, longitude, latitude)
        (a, c), (b, d) = (
            ((perturbed[0] - px) / step, (perturbed[1] - py) / step)
            for perturbed in (
                project(prj, longitude + step, latitude),
                project(prj, longitude, latitude + step),
            )
        )
        delta_lon, delta_lat = d * (x - px) - b * (y - py), a * (y - py) - c * (x - px)
        delta_lon, delta_lat = (
            max(-10, min(10, value / (a * d - b * c)))
            for value in (delta_lon, delta_lat)
        )
        longitude, latitude = longitude + delta_lon, latitude + delta_lat
        if abs(delta_lon) + abs(delta_lat) < 1e-12:
            break
    return longitude, latitude


def zipped(members):
    """Return zip archive bytes built from a dict, or from (name, content) pairs to allow duplicate names."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED
    ) as archive:
        for name, content in members.items() if isinstance(members, dict) else members:
            archive.writestr(name, content)
    return buffer.getvalue()


def extract_zip_members(data):
    """Extract nested zips breadth-first into a dict keyed by base name. Return None if any archive is corrupt."""
    members, pending_zips = {}, [data]
    try:
        while pending_zips:
            archives, pending_zips = [
                zipfile.ZipFile(io.BytesIO(content)) for content in pending_zips
            ], []
            for archive, entry in (
                (archive, entry) for archive in archives for entry in archive.infolist()
            ):
                if entry.filename.lower().endswith(".zip"):
                    pending_zips.append(archive.read(entry))
                elif not entry.is_dir():
                    members[entry.filename.split("/")[-1]] = archive.read(entry)
    except zipfile.BadZipFile:
        return None
    return members


def layer(
    stem, fields, records, prj=GEOGRAPHIC_WKT, utf8=False, shape_type=5, deleted=()
):
    """Build a shapefile's component files. Each record is (values, rings or None), with the rings in degrees.

    Each field is either a text field name or a (name, type code, width, decimal places) tuple.
    """
    fields = [
        (field, "C", 24, 0) if isinstance(field, str) else field for field in fields
    ]
    widths = [width for _, _, width, _ in fields]
    shp_body, shx_body = bytearray(), bytearray()
    for record_no, (_, rings) in enumerate(records, 1):
        coords = [
            value
            for ring in rings or ()
            for vertex in ring
            for value in project(prj or "", *vertex)
        ]
        offsets = [sum(map(len, rings[:i])) for i in range(len(rings or ()))]
        fmt = f"<i32xii{len(offsets)}i{len(coords)}d{16 + 4 * len(coords) if shape_type == 15 else 0}x"
        shape = (
            struct.pack(
                fmt, shape_type, len(offsets), len(coords) // 2, *offsets, *coords
            )
            if rings
            else bytes(4)
        )
        shx_body += struct.pack(">ii", 50 + len(shp_body) // 2, len(shape) // 2)
        shp_body += struct.pack(">ii", record_no, len(shape) // 2) + shape

    def add_header(content):
        return (
            struct.pack(">i20xi", 9994, 50 + len(content) // 2)
            + struct.pack("<ii64x", 1000, shape_type)
            + content
        )

    dbf = bytearray(
        struct.pack(
            "<B3xIHH20x", 3, len(records), 33 + 32 * len(fields), 1 + sum(widths)
        )
    )
    dbf += (
        b"".join(
            struct.pack("<11sc4xBB14x", *map(str.encode, field[:2]), *field[2:])
            for field in fields
        )
        + b"\r"
    )
    for record_no, (values, _) in enumerate(records, 1):
        dbf += b"*" if record_no in deleted else b" "
        dbf += b"".join(
            value.encode("utf-8" if utf8 else "cp1252").ljust(width)
            for value, width in zip(values, widths)
        )
    files = {
        "shp": add_header(shp_body),
        "shx": add_header(shx_body),
        "dbf": dbf,
        "prj": prj,
        "cpg": utf8 and "UTF-8",
    }
    return {
        f"{stem}.{extension}": content
        for extension, content in files.items()
        if content
    }


def read_layer(members, shp_name):
    """Return a shapefile's projection WKT and (record_no, names, values, geom) records, both empty if unreadable."""
    files = {
        name[-3:].lower(): members[name]
        for name in members
        if name[:-3].lower() == shp_name[:-3].lower()
    }
    encoding = "utf-8" if b"UTF-8" in files.get("cpg", b"").upper() else "cp1252"
    if not {"shx", "dbf"} <= files.keys() or files["shp"][32] not in (5, 15, 25):
        return "", []
    shp = io.BytesIO(files["shp"][100:])
    dbf = files["dbf"]
    num_records, header_size, record_size = struct.unpack("<IHH", dbf[4:12])
    fields = [
        (dbf[pos : pos + 11].rstrip(b"\0").decode(), dbf[pos + 16])
        for pos in range(32, header_size - 1, 32)
    ]
    records = []
    try:
        for record_no in range(1, num_records + 1):
            shape = shp.read(2 * struct.unpack(">ii", shp.read(8))[1])
            row = io.BytesIO(
                dbf[header_size + (record_no - 1) * record_size :][:record_size]
            )
            is_deleted = row.read(1) == b"*"
            values = [
                row.read(width).decode(encoding).strip(" ") or None
                for _, width in fields
            ]
            if not is_deleted:
                records.append(
                    (
                        record_no,
                        [field for field, _ in fields],
                        values,
                        _geom(shape) if shape[0] else None,
                    )
                )
    except struct.error:
        return "", []
    return files.get("prj", b"").decode(), records


def _geom(shape):
    num_parts, num_points = struct.unpack_from("<ii", shape, 36)
    points = [
        struct.unpack_from("<dd", shape, 44 + 4 * num_parts + 16 * i)
        for i in range(num_points)
    ]
    rings = [
        points[a:b]
        for a, b in pairwise(
            [*struct.unpack_from(f"<{num_parts}i", shape, 44), num_points]
        )
    ]
    shells = list(filter(plane.is_clockwise, rings))

    def find_shell(ring):
        enclosing = [
            shell
            for shell in shells
            if plane.covers_points([[shell]], *zip(*ring)).all()
        ]
        return (
            ring
            if ring in shells or not enclosing
            else min(enclosing, key=lambda shell: plane.area([[shell]]))
        )

    exteriors = [ring for ring in rings if find_shell(ring) is ring]
    return [
        [
            ring,
            *(hole for hole in rings if hole is not ring and find_shell(hole) is ring),
        ]
        for ring in exteriors
    ]
