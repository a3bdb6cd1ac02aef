"""A small, fully synthetic study dataset covering the data quality issues that the jobs must handle."""

import json
import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from parcelreach.schemas import GEOM, INPUT_SCHEMAS
from tests.support import gis_files
from tests.support.plane import box

# Coordinates are offset from the origin by integer multiples of this step, so a point can lie exactly on a boundary.
GRID_STEP_DEGREES = 2.0**-18
TOWN_ORIGIN = (-90.0625, 22.46875)
TRACT_SIDE_STEPS = 8192
COLUMNS, ROWS = 7, 4
START_TIME = datetime(2024, 3, 1, tzinfo=UTC)

# One county per column of tracts: (name, active, msa, id width, roll layout, code rule).
COUNTIES = (
    ("tabby", True, True, 13, "tab", "standard"),
    ("comma", True, True, 13, "csv", "any_m"),
    ("broad", True, False, 13, "wide", "standard"),
    ("slim", True, True, 13, "narrow", None),
    ("print", True, None, 13, "report", "standard"),
    ("coded", True, True, 13, None, "standard"),
    ("asleep", None, True, None, "narrow", "standard"),
)
USE_CODES = ("A1",) * 8 + ("a2", " B1", "B2", "F1M", "M1", "M2", "F1", "C1", "")

# Edge-case multipolygons on a nominal 8 x 8 grid. Each polygon is a list of rings.
EDGE_CASE_GEOMS = (
    [[[(0, 0), (8, 8), (8, 0), (0, 6), (0, 0)]]],
    [[[(0, 0), (8, 8), (8, 0), (0, 8), (0, 0)]]],
    [[[(0, 0), (8, 0), (8, 4), (14, 7), (8, 4), (8, 8), (0, 8), (0, 0)]]],
    [[[(0, 0), (8, 0), (8, 8), (0, 8)]]],
    [[[(0, 0), (0, 8), (8, 8), (8, 8), (8, 0), (0, 0)]]],
    [[[(0, 0), (3, 1), (9, 3), (0, 0)]]],
    [[[(4, 4)]]],
    [[box(0, 0, 8, 8), box(2, 2, 6, 6)]],
    [[box(0, 0, 8, 8), box(0, 0, 8, 8)]],
    [[box(0, 0, 8, 8), [(2, 2), (6, 6), (6, 2), (2, 6), (2, 2)]]],
    [[box(0, 0, 2, 8)], [box(6, 0, 8, 8)]],
    [[[(0, 0), (8, 0), (8, 1), (1, 1), (1, 7), (8, 7), (8, 8), (0, 8), (0, 0)]]],
    [[[(4, 8), (6, 0), (0, 5), (8, 5), (2, 0), (4, 8)]]],
    [[], [box(0, 0, 8, 8)]],
)
MISSING_GEOMS = (
    None,
    [],
    [[]],
    [[[]]],
    [None],
    [[[(1.0, math.nan), (2.0, 2.0)]]],
    [[[(1.0, 1.0), None]]],
)

_VERTEX_TYPE = pa.struct([("x", pa.float64()), ("y", pa.float64())])
_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    GEOM: pa.list_(pa.list_(pa.list_(_VERTEX_TYPE))),
}


def write_town(directory, seed=7):
    """Generate all input tables, write them to ``directory`` and return its path."""
    rng = random.Random(seed)
    shapes, roll_records = _parcels(rng)
    campuses = _campuses(rng)
    return write_tables(
        directory,
        county_sources=_build_source_rows(),
        parcel_shapes=shapes,
        roll_lines=_build_roll_line_rows(rng, roll_records),
        tract_shapes=_build_tract_rows(),
        survey_rows=_build_survey_rows(rng),
        campus_rows=campuses,
        isochrone_files=_build_polygon_file_rows(rng, campuses),
        provider_responses=_build_response_rows(rng, campuses),
        source_archives=_build_archive_rows(rng),
    )


def write_tables(directory, **tables):
    """Write each input table's tuples to Parquet and return the directory path. Omitted tables are written empty."""
    for name, ddl in INPUT_SCHEMAS.items():
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[dtype])
                for column, dtype in map(str.split, ddl.split(", "))
            ]
        )
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), f"{directory}/{name}.parquet"
        )
    return str(directory)


def grid_to_degrees(east, north):
    """Convert an offset from ``TOWN_ORIGIN``, in grid steps, to (longitude, latitude)."""
    return (
        TOWN_ORIGIN[0] + east * GRID_STEP_DEGREES,
        TOWN_ORIGIN[1] + north * GRID_STEP_DEGREES,
    )


def place_geom(grid_geom, east, north, scale=1):
    """Scale a geometry, translate it by (east, north) grid steps from ``TOWN_ORIGIN`` and convert it to degrees."""
    return [
        [
            [grid_to_degrees(east + x * scale, north + y * scale) for x, y in ring]
            for ring in rings
        ]
        for rings in grid_geom
    ]


def feature(geom, **json_options):
    """Serialize a multipolygon as a GeoJSON Feature string."""
    geom_type, coordinates = (
        ("Polygon", geom[0]) if len(geom) == 1 else ("MultiPolygon", geom)
    )
    geometry = {"coordinates": coordinates, "type": geom_type}
    return json.dumps(
        {"type": "Feature", "properties": {"time": 1800}, "geometry": geometry},
        **json_options,
    )


def format_roll_lines(layout, records):
    """Format (id, code, units) records as appraisal roll lines in the given layout."""
    lines = ['Owner,"Lot, block",Account,Code'] if layout == "csv" else []
    for account, code, units in records:
        if layout.startswith("tab"):
            fields = [account, code, "NUÑEZ’S", *[""] * 29, str(units), *[""] * 4]
            lines.append("\t".join(fields[: int(layout[3:])]))
        elif layout == "csv":
            lines.append(f'"DOE, ""J"" \\",LOT 4,"{account}",{code}')
        elif layout == "wide":
            lines.append(f"{'ÅSE':546}{account:2195}{code:10}000123000")
        elif layout == "narrow":
            lines.append(f"{account:>12}2024{'ÅSE, JO':47}{code[:2]:2}000123000")
        else:
            lines += [
                f" {account}  Effective Acres: 0.2  Imp HS: 1  Market: 2",
                "DOE, J",
            ]
            lines += [f"1 ELM  State Codes: D1, {code},  Map ID: 7", "Page 2"]
    return lines


def _county_fips(column):
    return f"07{2 * column + 1:03d}"


def _build_source_rows():
    rows = [
        (
            name,
            active,
            msa,
            _county_fips(i),
            "acct",
            width,
            None if roll else "USE",
            roll and True,
            "Account",
            "Code",
            rule,
        )
        for i, (name, active, msa, width, roll, rule) in enumerate(COUNTIES)
    ]
    rows.append(("twin", False, True, _county_fips(0), None, 13, None, True))
    return [*rows, ("short", True, False, None, None, 3, "USE", False)]


def _build_tract_rows():
    side, half, tracts = TRACT_SIDE_STEPS, TRACT_SIDE_STEPS // 2, []
    ring = [
        (0, 0),
        (half, 256),
        (side, 0),
        (side, side),
        (half, side + 256),
        (0, side),
        (0, 0),
    ]
    geom_with_island = [
        [ring, box(1000, 1000, 6000, 6000)],
        [box(2000, 2000, 4000, 4000)],
    ]
    for column in range(COLUMNS):
        for row in range(ROWS):
            grid_geom = geom_with_island if (column, row) == (1, 1) else [[ring]]
            tracts.append(
                (
                    f"{_county_fips(column)}{row + 4 * column:06d}",
                    place_geom(grid_geom, column * side, row * side),
                )
            )
    tracts += [
        ("07001000900", tracts[2][1]),
        ("07001000901", tracts[2][1]),
        ("07003000902", None),
    ]
    tracts += [
        (f"0700500090{i}", place_geom([[box(0, 0, 4000, 4000)]], 4000 * i, -20000))
        for i in (3, 4)
    ]
    return [(geoid, geoid[:2], geoid[2:5], geom) for geoid, geom in tracts]


def _build_survey_rows(rng):
    rows = []
    suppression_markers = ("-", "(X)", None, "N", "", "0")
    for geoid, *_ in _build_tract_rows():
        groups, bands, degrees = (
            rng.sample(range(limit), n) for limit, n in ((900, 3), (400, 9), (200, 3))
        )
        counts = [
            *groups,
            sum(groups) + 40,
            sum(bands),
            *bands,
            sum(degrees) + 700,
            *degrees,
            sum(degrees),
        ]
        values = [
            rng.choice(suppression_markers) if rng.random() < 0.04 else f"{n:,}"
            for n in counts
        ]
        income = rng.choice(
            (f"${rng.randint(20, 140)},500 ",) * 4
            + ("250,000+", "2,500-", "-", "-", None)
        )
        rows.append(
            (
                f"1400000US{geoid}",
                "Tract",
                *values,
                None if geoid[-3] == "9" else income,
                "\xa09.5%",
                "12%",
            )
        )
    duplicates = [
        rows[5],
        (f"14000US{rows[9][0][9:]}", *rows[10][1:]),
        *[(None, *rows[0][1:])] * 2,
    ]
    return [*rows[:-1], *duplicates, ("US99999999999", "x", "NaN", "1e999", "1d")]


def _parcels(rng):
    shapes, roll_records = [], {}

    def add_parcel(src, geom, code=None):
        src_records = roll_records.setdefault(src, [])
        account_no = 10100 + len(src_records)
        code = code or rng.choice(USE_CODES)
        for roll_code in [code, *rng.sample(USE_CODES, 2)][
            : rng.choice((0, 1, 1, 1, 1, 1, 1, 2, 3))
        ]:
            src_records.append(
                (
                    f"R{account_no}",
                    roll_code,
                    rng.choice((1, 1, 12, 0, -2, "1,200", "")),
                )
            )
        shapes.append(
            (src, rng.choice(("R{}", " {} ", "0-{}")).format(account_no), code, geom)
        )

    for column, src in enumerate(
        [*(county[0] for county in COUNTIES), "short", "unlisted"]
    ):
        west = column % COLUMNS * TRACT_SIDE_STEPS
        for _ in range(9):
            east = west + rng.randrange(TRACT_SIDE_STEPS)
            north = rng.randrange(ROWS * TRACT_SIDE_STEPS)
            for lot in range(rng.choice((1, 3, 8, 12, 30))):
                grid_geom = (
                    rng.choice(EDGE_CASE_GEOMS)
                    if rng.random() < 0.15
                    else [[box(0, 0, 8, 8)]]
                )
                add_parcel(
                    src,
                    place_geom(
                        grid_geom, east + lot // 2 * 128, north + lot % 2 * 128, 16
                    ),
                )
        for geom in MISSING_GEOMS:
            add_parcel(src, geom, code="A1")
        # Centroids on a four-tract corner, on a slanted boundary, on an isochrone boundary and outside all tracts.
        for east, north in (
            (0, TRACT_SIDE_STEPS),
            (1024, TRACT_SIDE_STEPS + 64),
            (4096, 6000),
            (0, -9000),
        ):
            add_parcel(
                src,
                place_geom([[box(-40, -40, 40, 40)]], west + east, north),
                code="A1",
            )
        for code in ("A1", "B1"):
            add_parcel(
                src, place_geom([[box(0, 0, 1500, 1500)]], west + 900, 20000), code=code
            )

    add_parcel(
        "coded", place_geom(EDGE_CASE_GEOMS[1], 4000 * 3 + 50, -19000, 16), code="A1"
    )
    add_parcel("coded", [[[(-x, y) for x, y in shapes[0][3][-1][0]]]], code="A1")
    for _ in range(12):
        add_parcel(
            "coded",
            place_geom([[box(0, 0, 300, 300)]], 5 * TRACT_SIDE_STEPS + 700, 700),
            code="B1",
        )
    for src, raw_id, code, geom in rng.sample(shapes, 60):
        duplicate_id = rng.choice((raw_id,) * 6 + (None, "ROW", "0"))
        shapes.append((rng.choice((src, src, "coded")), duplicate_id, code, geom))
    add_parcel(
        "coded", place_geom([[box(0, 0, 300, 300)]], 5 * TRACT_SIDE_STEPS + 800, 750)
    )
    return [(3 * i - 20, *shape) for i, shape in enumerate(shapes)], roll_records


def _build_roll_line_rows(rng, roll_records):
    files = [
        ("unlisted", "narrow", format_roll_lines("narrow", roll_records["unlisted"])),
        ("tabby", "ebcdic", ["10100 A1"]),
    ]
    for src, _, _, _, layout, _ in COUNTIES:
        for i, file_layout in enumerate(
            ("tab37", "tab31")
            if layout == "tab"
            else (layout, layout) if layout else ()
        ):
            lines = format_roll_lines(
                file_layout,
                [
                    *roll_records[src][i::2],
                    ("n/a", "A1", 1),
                    ("0", "A1", 1),
                    ("101010101", "A1", 1),
                ],
            )
            for _ in range(4):
                line = rng.choice(lines[1:])
                lines.insert(
                    rng.randrange(1, len(lines)),
                    rng.choice(("", line, line + "\t", "x,y")),
                )
            files.append(
                (
                    src,
                    file_layout,
                    (
                        ["State Codes: A1 Map ID: any", *lines]
                        if layout == "report"
                        else lines
                    ),
                )
            )
    files.append(("comma", "csv", ["Account,Use", "10100,A1"]))
    return [
        (src, f"{src}/roll {i}.txt", layout, line_no, line)
        for i, (src, layout, lines) in enumerate(files)
        for line_no, line in enumerate(lines, 1)
    ]


def _campuses(rng):
    sectors = [
        "Public 2-year",
        "PUBLIC  4-YEAR ",
        "Private not-for-profit 4-year",
        "Public 4-year",
    ]
    sectors += ["n/a: 5%", "All", "4yr", "", None]
    rows = []
    for i in range(27):
        x, y = grid_to_degrees(
            rng.randrange(COLUMNS * TRACT_SIDE_STEPS),
            rng.randrange(ROWS * TRACT_SIDE_STEPS),
        )
        address = (
            f' "Élan"\nCollege,\r\n{i}\\',
            "1 Elm\r\nSuite\n2",
            rng.choice(("07030-1234", "703", "")),
        )
        campus_type = rng.choice(("Main", "MAIN", "branch", "Main ", "", None))
        rows.append(
            [
                f"{600 + i}",
                f"{90 + i // 2:04d}",
                *address,
                sectors[i % 9],
                campus_type,
                f"{y:.6f}",
                f"{x:.6f}",
                " .9",
            ]
        )
    rows[3][0], rows[4][1], rows[5][7], rows[6][8] = "n/a", None, "", "NaN"
    rows += [rows[0], rows[0], rows[0], rows[0], ["0601", *rows[1][1:5], *rows[2][5:]]]
    return [(i, *row) for i, row in enumerate(rows, 1)]


def _reach(rng, campus, mode, minutes):
    x, y = (
        grid_to_degrees(9000, 9000)
        if {"", "NaN"} & {*campus[8:10]}
        else (float(campus[9]), float(campus[8]))
    )
    radius = (
        minutes
        * {"walk": 0.0005, "transit": 0.001, "drive": 0.002}[mode]
        * rng.choice((1, 1, 1, 0.5))
    )

    def build_ring(max_radius, x_offset=0.0):
        polar_coords = [
            (max_radius * rng.uniform(0.7, 1), math.tau * i / 13) for i in range(13)
        ]
        ring = [
            [
                round(x + x_offset + r * math.cos(angle), 5),
                round(y + r * math.sin(angle), 5),
            ]
            for r, angle in polar_coords
        ]
        return [*ring, ring[0]]

    with_hole = [[build_ring(radius), build_ring(radius / 3)]]
    overlapping = [[build_ring(radius)], [build_ring(radius / 2, radius)]]
    return rng.choice([[[build_ring(radius)]]] * 4 + [with_hole, overlapping])


def _build_trip_scenarios():
    provider_modes = [("otp", "walk"), ("otp", "transit"), ("mapbox", "drive")]
    trial_scenarios = [
        ("bing", "drive", 30),
        ("traveltime", "transit", 30),
        ("otp", "drive", 30),
    ]
    return [
        (*trip, minutes) for trip in provider_modes for minutes in (15, 30, 45, 60)
    ] + [("otp", "walk", 120), *trial_scenarios]


def _build_polygon_file_rows(rng, campuses):
    # Deliberately invalid file contents.
    invalid_texts = (
        "",
        "[]",
        '{"geometry": null}',
        '{"geometry": {"type": "LineString", "coordinates": [[0, 0], [1, 1]]}}',
    )
    files, text = {}, ""
    for campus in campuses:
        for provider, mode, minutes in _build_trip_scenarios():
            if rng.random() < 0.8:
                valid_text = feature(
                    _reach(rng, campus, mode, minutes), indent=rng.choice((None, 2))
                )
                text = rng.choice(
                    [valid_text] * 30
                    + [
                        valid_text[:-1],
                        *invalid_texts,
                        text,
                        text.replace("\n", "\r\n"),
                    ]
                )
                suffix = f"-{minutes}" if provider in ("otp", "mapbox") else ""
                files[f"{provider}/{campus[1]}-{campus[2]}-{mode}{suffix}.geojson"] = (
                    text
                )
    files["mapbox/602-91-drive-30.geojson"] = feature(
        place_geom([[box(4096, 0, 4096 + 3 * TRACT_SIDE_STEPS, 6000)]], 0, 0)
    )
    files["otp/608-94-walk-45.geojson"] = feature(
        [[[[-90.06, 22.5], [90.06, 22.52], [-90.06, 22.54], [-90.06, 22.5]]]]
    )
    files["otp/1-1-walk-30.geojson"] = files["otp/600-90-walk-30 copy.geojson"] = (
        feature([[box(-91, 22, -89, 23)]])
    )
    return [(path, text, START_TIME) for path, text in files.items()]


def _build_response_body(provider, geom):
    if provider == "bing":
        return {
            "resourceSets": [
                {
                    "resources": [
                        {"polygons": [{"coordinates": [[p[::-1] for p in geom[0][0]]]}]}
                    ]
                }
            ]
        }
    if provider == "traveltime":
        return {
            "results": [
                {
                    "shapes": [
                        {"shell": [{"lat": y, "lng": x} for x, y in geom[0][0]]},
                        7,
                    ]
                }
            ]
        }
    return {"features": [json.loads(feature(geom)), "more"]}


def _build_response_rows(rng, campuses):
    rows = []
    for campus in [*campuses[:20], (0, "610", "95", *campuses[10][3:])]:
        for provider, mode, minutes in [
            trip for trip in _build_trip_scenarios() if trip[2] == 30
        ]:
            timestamp = START_TIME + timedelta(minutes=rng.randrange(300))
            for _ in range(rng.choice((1, 2, 4))):
                body = json.dumps(
                    _build_response_body(provider, _reach(rng, campus, mode, minutes))
                )
                response = rng.choice(
                    [(200, body)] * 5
                    + [(206, body), (200, body[:-1]), (429, "{}"), (None, None)]
                )
                timestamp += timedelta(seconds=rng.choice((0, 30, 600, 601, 5000)))
                rows.append(
                    (
                        len(rows),
                        provider,
                        campus[1],
                        campus[2],
                        mode,
                        minutes,
                        *response,
                        timestamp,
                    )
                )
    return rows + rng.sample(rows, 20)


def _build_archive_rows(rng):
    lambert_feet_wkt = gis_files.lambert(21.5, 23.5, 20.0, -91.0, 2e6, 1e7, 0.3048)
    projections = gis_files.GEOGRAPHIC_WKT, lambert_feet_wkt, gis_files.WEB_MERCATOR_WKT

    def build_rings():
        shells = [box(0, 0, 8, 8)[::-1], box(9, 0, 12, 8)[::-1]]
        grid_rings = rng.choice(
            [shells[:1]] * 3 + [[*shells, box(2, 2, 4, 4)], [box(0, 0, 8, 8)], None]
        )
        return (
            grid_rings
            and place_geom(
                [grid_rings], rng.randrange(40000), rng.randrange(30000), 16
            )[0]
        )

    def build_parcel_files(layout=None, variant=0, **options):
        ids = [
            str(rng.choice((10100, 20100)) + rng.randrange(12)) for _ in range(10)
        ] + ["0", ""]
        records = [
            ((account, rng.choice(USE_CODES), "Åse’s"), build_rings())
            for account in ids
        ]
        options = {
            "prj": projections[variant % 3],
            "utf8": variant % 2,
            "shape_type": (5, 15)[variant % 2],
        } | options
        files = gis_files.layer(
            "gis/Lots", ["ACCT", "use", "OWNER"], records, deleted=[3], **options
        )
        if layout:
            layout, encoding = (
                ("tab37", "cp1252") if layout == "tab" else (layout, "utf-8")
            )
            lines = format_roll_lines(
                layout, [(account, rng.choice(USE_CODES), 4) for account in ids[2:]]
            )
            files[f"roll_{layout}.txt"] = (
                ("\n", "\r\n")[variant % 2].join(lines).encode(encoding)
            )
        return files

    archives = [
        ("parcel", src, build_parcel_files(layout, n))
        for src, _, _, _, layout, _ in COUNTIES
        for n in range(3)
    ]
    valid_files = build_parcel_files()
    for files in (
        {
            "Lots.dbf": b"stale",
            "empty/": b"",
            "INNER.ZIP": gis_files.zipped(valid_files),
        },
        {
            name.upper() if name.endswith("dbf") else name: content
            for name, content in valid_files.items()
        },
        valid_files | {"inner.zip": b"not a zip"},
        valid_files | {"gis/Lots.shp": valid_files["gis/Lots.shp"][:-200]},
        build_parcel_files(prj=None),
        build_parcel_files(prj='LOCAL_CS["Site",UNIT["Meter",1.0]]'),
        build_parcel_files(shape_type=3),
        {"notes.txt": b""},
    ):
        archives.append(("parcel", "coded", files))
    for variant in range(6):
        kind, fields = (
            ("tract", ["geoid", "STATEFP", "COUNTYFP"])
            if variant % 2
            else ("county", ["GEOID", "NAME"])
        )
        geoids = rng.choices(("07001", "07003", "07005", ""), k=5)
        records = [
            ((geoid, "07", "001")[: len(fields)], build_rings()) for geoid in geoids
        ]
        archives.append(
            (
                kind,
                None,
                gis_files.layer("bounds", fields, records, projections[variant % 3]),
            )
        )
    rows = [
        (
            f"{kind} {i}.zip",
            kind,
            src,
            START_TIME + timedelta(days=rng.randrange(3)),
            gis_files.zipped(files),
        )
        for i, (kind, src, files) in enumerate(archives)
    ]
    return [
        *rows,
        ("cut.zip", "parcel", "coded", START_TIME, rows[0][4][:300]),
        ("empty.zip", "tract", None, START_TIME, b""),
    ]
