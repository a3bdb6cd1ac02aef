"""Row-by-row Python reference implementation of the study. It shares no code with the library."""

import csv
import json
import math
import os
import re
from collections import defaultdict
from functools import cached_property
from types import SimpleNamespace as Row

import numpy as np
import pyarrow.parquet as pq

from tests.support import gis_files, plane
from tests.support.frames import plain

MODES = {"walk": "otp", "drive": "mapbox", "transit": "otp"}
GROUPS = ("latinx", "white", "black", "all")
WORKING_AGE = [f"demog_pop_18_to_64_{group}" for group in GROUPS]


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def columns(rows, names):
    return [tuple(getattr(row, name) for name in names.split()) for row in rows]


def changed(row, **values):
    return Row(**vars(row) | values)


def total(values):
    """Sum the non-null values, or return None if there are none."""
    non_null_values = [value for value in values if value is not None]
    return math.fsum(non_null_values) if non_null_values else None


def multiply_nullable(a, b):
    return None if a is None or b is None else a * b


def over(a, b):
    return a / b if a is not None and b else None


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    adjacency, component_ids = defaultdict(set), {}
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += adjacency[node]
    return component_ids


def extract_digits(text):
    return re.sub("[^0-9]", "", text or "")


def whole(text):
    return int(text) if re.fullmatch(r"\s*[+-]?[0-9]{1,18}\s*", text or "") else None


def number(text):
    try:
        return float(text) if math.isfinite(float(text)) else None
    except (TypeError, ValueError):
        return None


def geometry_to_geom(geometry):
    polygons = {
        "Polygon": [geometry["coordinates"]],
        "MultiPolygon": geometry["coordinates"],
    }[geometry["type"]]
    geom = [
        [
            [(position[0] + 0.0, position[1] + 0.0) for position in ring]
            for ring in rings
        ]
        for rings in polygons
    ]
    return None if plane.is_missing(geom) else geom


def parse_polygon_file(path, text):
    path_match = re.fullmatch(
        r"(\w+)/(\d{1,18})-(\d{1,18})-(walk|drive|transit)(?:-(\d{1,9}))?\.geojson",
        path,
    )
    if not path_match or path_match[1] not in (
        ("otp", "mapbox") if path_match[5] else ("bing", "traveltime")
    ):
        return Row(path=path, status="bad_name", key=(None,) * 5, geom=None)
    try:
        geom = geometry_to_geom(json.loads(text)["geometry"])
    except (ValueError, LookupError, TypeError):
        geom = None
    key = (
        path_match[1],
        int(path_match[2]),
        int(path_match[3]),
        path_match[4],
        int(path_match[5] or 30),
    )
    return Row(path=path, status="ok" if geom else "bad_geometry", key=key, geom=geom)


def parse_response_polygon(response):
    try:
        body = json.loads(response.body)
        if response.provider == "bing":
            ring = [
                (x, y)
                for y, x, *_ in _first(
                    body, "resourceSets", "resources", "polygons", "coordinates"
                )
            ]
        elif response.http_status != 200:
            return None
        elif response.provider == "traveltime":
            ring = [
                (vertex["lng"], vertex["lat"])
                for vertex in _first(body, "results", "shapes")["shell"]
            ]
        else:
            return geometry_to_geom(_first(body, "features")["geometry"])
        return geometry_to_geom({"type": "Polygon", "coordinates": [ring]})
    except (ValueError, LookupError, TypeError):
        return None


def _first(document, *array_keys):
    for key in array_keys:
        document = document[key][0]
    return document


class ReferenceResults:
    """Expected study results for a directory of Parquet tables. Tables can be overridden with in-memory rows."""

    def __init__(self, data_dir, **tables):
        self._folder = data_dir
        self._tables = tables
        self._held = {}

    def table(self, name):
        if name in self._tables:
            return self._tables[name]
        rows = pq.read_table(f"{self._folder}/{name}.parquet").to_pylist()
        return [
            Row(**{column: plain(value) for column, value in row.items()})
            for row in rows
        ]

    @cached_property
    def sources(self):
        sources_by_src = {row.src: row for row in self.table("county_sources")}
        default_source = Row(**dict.fromkeys(vars(next(iter(sources_by_src.values())))))
        return lambda src: sources_by_src.get(src, default_source)

    @cached_property
    def region(self):
        return {row.fips for row in self.table("county_sources") if row.msa}

    def is_residential(self, src, code):
        if self.sources(src).code_rule == "any_m":
            return (code or "").startswith(("A", "B", "M"))
        return (code or "").startswith(("A", "B")) or code in ("F1M", "M1", "M3")

    def tax_id(self, src, raw_id):
        width = self.sources(src).id_pad or 20
        return (
            extract_digits(raw_id).zfill(width)[:width]
            if extract_digits(raw_id)
            else None
        )

    def parse_roll(self, src, file_name, layout, lines):
        """Parse one tax roll file into records. ``lines`` maps line numbers to line text."""
        fields_by_line, source = {}, self.sources(src)
        header = (
            {name: i for i, name in enumerate(next(csv.reader([lines.get(1, "")])))}
            if layout == "csv"
            else {}
        )
        column_indices = [
            header.get(source.roll_id_column),
            header.get(source.roll_code_column),
        ]
        account = None
        for line_no, line in sorted(lines.items()):
            if layout in ("tab37", "tab31") and len(fields := line.split("\t")) == int(
                layout[3:]
            ):
                fields_by_line[line_no] = (
                    fields[0],
                    fields[1],
                    fields[32] if layout == "tab37" else None,
                )
            elif layout == "csv" and line_no > 1 and None not in column_indices:
                if len(fields := next(csv.reader([line]))) > max(column_indices):
                    fields_by_line[line_no] = (
                        fields[column_indices[0]],
                        fields[column_indices[1]],
                        None,
                    )
            elif layout == "wide" and line[2741:2751].strip():
                fields_by_line[line_no] = line[546:596], line[2741:2751], None
            elif layout == "narrow" and line[63:65].strip():
                fields_by_line[line_no] = line[:12], line[63:65], None
            elif layout == "report" and all(
                marker in line for marker in ("Effective Acres", "Imp HS:", "Market:")
            ):
                account = Row(line_no=line_no, raw_id=line.split()[0], codes=[])
            elif (
                account
                and len(
                    parts := re.split(r"\sMap ID:", line.partition("State Codes: ")[2])
                )
                > 1
            ):
                account.codes += [
                    code.strip().upper() for code in parts[0].split(",") if code.strip()
                ]
                for code in sorted(
                    account.codes, key=lambda code: not self.is_residential(src, code)
                )[:1]:
                    fields_by_line[account.line_no] = account.raw_id, code, None
        return [
            Row(
                src=src,
                file_name=file_name,
                layout=layout,
                line_no=line_no,
                tax_id=(
                    extract_digits(raw_id).zfill(13) if extract_digits(raw_id) else None
                ),
                use_code=code.strip().upper() or None,
                units=1 if whole(units) is None else whole(units),
            )
            for line_no, (raw_id, code, units) in fields_by_line.items()
        ]

    @cached_property
    def records(self):
        lines_by_file = group_rows(
            self.table("roll_lines"),
            lambda line: (line.src, line.file_name, line.layout),
        )
        return [
            record
            for file_key, lines in sorted(lines_by_file.items())
            for record in self.parse_roll(
                *file_key, {line.line_no: line.line_text for line in lines}
            )
        ]

    @cached_property
    def home_records(self):
        return [
            record
            for record in self.records
            if self.is_residential(record.src, record.use_code)
        ]

    @cached_property
    def shapes(self):
        shapes = self.table("parcel_shapes")
        for shape in shapes:
            shape.tax_id = self.tax_id(shape.src, shape.raw_id)
            shape.area = shape.x = shape.y = shape.is_fallback = shape.geohash = None
            shape.box = (None,) * 4
            if not plane.is_missing(shape.geom):
                shape.area, shape.box = plane.area(shape.geom), plane.bounds(shape.geom)
                shape.x, shape.y, shape.is_fallback = plane.centre(shape.geom)
                shape.geohash = os.path.commonprefix(
                    [plane.geohash(*shape.box[:2]), plane.geohash(*shape.box[2:])]
                )
            shape.tracts = []
        x, y = np.array(columns(shapes, "x y"), float).reshape(-1, 2).T
        for tract in self.census.values():
            for i in np.flatnonzero(plane.covers_points(tract.geom, x, y)):
                shapes[i].tracts.append(tract.geoid)
        return [
            changed(shape, tract=min(shape.tracts, default=None)) for shape in shapes
        ]

    @cached_property
    def located(self):
        return [shape for shape in self.shapes if shape.x is not None]

    def match(self, shapes, records):
        """Return the residential parcels of active sources, joining shapes to roll records if the source has a roll."""
        records_by_key = group_rows(
            [r for r in records if r.tax_id], lambda r: (r.src, r.tax_id)
        )
        parcels = []
        for shape in (shape for shape in shapes if self.sources(shape.src).active):
            code = (shape.use_code or "").strip(" ").upper()
            if self.sources(shape.src).has_roll:
                parcels += [
                    changed(shape, **vars(record))
                    for record in records_by_key[shape.src, shape.tax_id]
                ]
            elif code.startswith(("A", "B")):
                parcels.append(
                    changed(shape, use_code=code, units=1, file_name=None, line_no=None)
                )
        return parcels

    @cached_property
    def county_parcels(self):
        return self.match(self.shapes, self.home_records)

    @cached_property
    def survivors(self):
        def get_dedup_key(parcel):
            return (
                id(parcel)
                if None in (parcel.tax_id, parcel.geohash)
                else (parcel.tax_id, parcel.geohash)
            )

        return [
            changed(
                min(group, key=lambda p: (p.src, p.shape_id, p.file_name, p.line_no)),
                copies=len(group),
            )
            for group in group_rows(self.county_parcels, get_dedup_key).values()
        ]

    @cached_property
    def layer(self):
        eligible_parcels = [
            p
            for p in self.survivors
            if (p.area or 0) <= 0.00003 or p.use_code.startswith("B")
        ]
        area_by_tract = {
            tract: total(p.area for p in group)
            for tract, group in group_rows(eligible_parcels, lambda p: p.tract).items()
        }
        return [
            changed(
                p, tract_pct=over(p.area, area_by_tract[p.tract]) if p.tract else None
            )
            for p in eligible_parcels
        ]

    @cached_property
    def residents(self):
        parcels = []
        for parcel in (parcel for parcel in self.layer if parcel.tract):
            county, values = (
                self.census[parcel.tract].county,
                self.census[parcel.tract].values,
            )
            populations = [
                multiply_nullable(parcel.tract_pct, values.get(measure))
                for measure in WORKING_AGE
            ]
            parcels.append(
                changed(
                    parcel,
                    county=county,
                    values=values,
                    pops=populations,
                    people=populations[3] or 0.0,
                )
            )
        return parcels

    @cached_property
    def survey(self):
        def parse_measure(measure, raw_value):
            raw_value = (raw_value or "").strip()
            is_percentage = measure.startswith("pct_")
            value = over(
                number(re.sub("[$,%]" if is_percentage else "[$,]", "", raw_value)),
                100 if is_percentage else 1,
            )
            return {"250,000+": 250000.0, "2,500-": 2500.0}.get(raw_value, value)

        rows = []
        for row in self.table("survey_rows"):
            raw_values = {
                re.sub("^percent_", "pct_", name): raw_value
                for name, raw_value in list(vars(row).items())[2:]
            }
            values = {
                measure: parse_measure(measure, raw_value)
                for measure, raw_value in raw_values.items()
            }
            rows.append(
                Row(tract=row.geo_id and row.geo_id.split("US")[-1], values=values)
            )
        return rows

    @cached_property
    def census(self):
        values_by_tract = {
            tract: rows[0].values
            for tract, rows in group_rows(self.survey, lambda r: r.tract).items()
            if not rows[1:]
        }
        return {
            t.geoid: changed(
                t,
                county=t.statefp + t.countyfp,
                values=values_by_tract.get(t.geoid, {}),
            )
            for t in self.table("tract_shapes")
        }

    @cached_property
    def region_totals(self):
        return [
            total(
                t.values.get(m) for t in self.census.values() if t.county in self.region
            )
            for m in WORKING_AGE
        ]

    @cached_property
    def tract_neighbours(self):
        vertices = {
            geoid: set(plane.get_vertices(tract.geom or []))
            for geoid, tract in self.census.items()
        }
        return {
            a: [b for b in vertices if a != b and vertices[a] & vertices[b]]
            for a in vertices
        }

    @cached_property
    def campuses(self):
        abbreviations = {
            "private": "priv",
            "public": "pub",
            "-year": "y",
            "not-for-": "non",
            "for-": "for",
            " ": "",
        }
        campuses = []
        for row in self.table("campus_rows"):
            x, y = number(row.longitude), number(row.latitude)
            code = (
                re.sub(
                    "|".join(abbreviations),
                    lambda match: abbreviations[match[0]],
                    row.sector.lower(),
                )
                if row.sector
                else None
            )
            sectors = {"all", code} - {None, "", "4yr"} | (
                {"4yr"} if code in ("pub4y", "privnonprofit4y") else set()
            )
            campuses.append(
                changed(
                    row,
                    raw=row,
                    unitid_ipeds=whole(row.unitid_ipeds),
                    opeid8=whole(row.opeid8),
                    x=None if y is None else x,
                    y=None if x is None else y,
                    sector_code=code,
                    sectors=sectors,
                    kinds={"all", (row.campus_type or "").lower()},
                )
            )
        return campuses

    def scenarios(self, minutes=30):
        return [
            Row(
                scenario=f"{sector}_{campus_type}_{mode}_{minutes}",
                parts=(sector, campus_type, mode, minutes),
                mode=mode,
                campuses={
                    c.campus_id
                    for c in self.campuses
                    if sector in c.sectors and campus_type in c.kinds
                },
            )
            for sector in {"all", "4yr"}.union(
                *(campus.sectors for campus in self.campuses)
            )
            for campus_type in ("all", "main", "branch")
            for mode in MODES
        ]

    @cached_property
    def files(self):
        return [
            parse_polygon_file(row.file_path, row.geojson)
            for row in self.table("isochrone_files")
        ]

    @cached_property
    def replies(self):
        unique_responses = {
            (response.received_at, response.response_id): response
            for response in self.table("provider_responses")
        }
        return [
            changed(response, geom=parse_response_polygon(response))
            for _, response in sorted(unique_responses.items())
        ]

    @cached_property
    def harvested(self):
        files = {}
        existing_paths = {file.path for file in self.files}
        for r in self.replies:
            minutes_suffix = (
                "" if r.provider in ("bing", "traveltime") else f"-{r.travel_minutes}"
            )
            path = f"{r.provider}/{r.unitid_ipeds}-{r.opeid8}-{r.travel_mode}{minutes_suffix}.geojson"
            if (
                r.geom
                and (r.unitid_ipeds or "").isdigit()
                and (r.opeid8 or "").isdigit()
                and path not in existing_paths
            ):
                files.setdefault(
                    path,
                    changed(
                        parse_polygon_file(path, ""),
                        geom=r.geom,
                        response_id=r.response_id,
                    ),
                )
        return list(files.values())

    def isochrones(self, mode, minutes=30, added=()):
        """Return a (campus, file) pair for each campus that has an isochrone polygon."""
        files_by_key = {
            file.key: file
            for file in sorted([*self.files, *added], key=lambda file: file.path)
            if file.geom
        }
        campus_files = (
            (
                c,
                files_by_key.get(
                    (MODES[mode], c.unitid_ipeds, c.opeid8, mode, minutes)
                ),
            )
            for c in self.campuses
        )
        return [(campus, file) for campus, file in campus_files if file]

    @cached_property
    def _centres(self):
        return list(map(np.array, zip(*columns(self.located, "shape_id x y"))))

    def held_by(self, file, border=True):
        """Return the IDs of shapes whose centre is in the file's polygon, including its boundary if ``border``."""
        if file.path not in self._held:
            ids, x, y = self._centres
            inside, on_boundary = plane.locate(file.geom, x, y)
            self._held[file.path] = (
                ids[inside].tolist(),
                ids[inside | on_boundary].tolist(),
            )
        return self._held[file.path][border]

    def reach(self, mode, minutes=30, border=True, added=()):
        """Return the reachable campuses, keyed by shape ID."""
        campuses_by_shape = defaultdict(list)
        for campus, file in self.isochrones(mode, minutes, added):
            for shape_id in self.held_by(file, border):
                campuses_by_shape[shape_id].append(campus)
        return campuses_by_shape

    def catchments(self, mode, border):
        """Return the residential parcels in each institution's catchment, keyed by ``opeid8``."""
        campuses_by_shape = self.reach(mode, border=border)
        catchments = {
            campus.opeid8: [] for campus in self.campuses if campus.opeid8 is not None
        }
        for parcel in self.residents:
            for institution in {
                campus.opeid8 for campus in campuses_by_shape[parcel.shape_id]
            }:
                catchments[institution].append(parcel)
        return catchments

    def reports(self, minutes=30, cumulative=True):
        """Return the unrounded rows of each report, keyed by (family, scenario)."""
        poverty_bands = [
            f"povertylevel_{band}percent"
            for band in (50, 125, 150, 185, 200, 300, 400, 500, "over500")
        ]
        families = {
            "population": (WORKING_AGE, WORKING_AGE[3]),
            "econ": ([*poverty_bands, "poverty_pop_all"], "poverty_pop_all"),
            "attainment": (
                [f"attainm_bach_to_higher_{group}" for group in GROUPS],
                "attainm_pop_25_to_over_all",
            ),
        }
        reachable_campuses = {mode: self.reach(mode, minutes) for mode in MODES}

        def compute_weighted_sum(parcels, measure):
            return total(
                multiply_nullable(p.tract_pct, p.values[measure]) for p in parcels
            )

        def iter_report_rows(family, scenario):
            measures, universe = families[family]
            populated_parcels = [
                p for p in self.residents if (p.values.get(universe) or 0) > 0
            ]
            buckets = group_rows(
                populated_parcels,
                lambda p: sum(
                    c.campus_id in scenario.campuses
                    for c in reachable_campuses[scenario.mode][p.shape_id]
                ),
            )
            sums = {
                count: [
                    compute_weighted_sum(buckets[count], measure)
                    for measure in measures
                ]
                for count in sorted(buckets)
            }
            for count, bucket_sums in sums.items():
                if family == "population":
                    higher_bucket_sums = [
                        sums[other] for other in sums if other > count and cumulative
                    ]
                    yield count, *map(
                        over,
                        map(total, zip(bucket_sums, *higher_bucket_sums)),
                        self.region_totals,
                    )
                else:
                    yield count, *map(
                        over,
                        bucket_sums,
                        [compute_weighted_sum(buckets[count], universe)]
                        * len(bucket_sums),
                    )

        return {
            (family, s.scenario): list(iter_report_rows(family, s))
            for family in families
            for s in self.scenarios(minutes)
        }

    @cached_property
    def archives(self):
        return [
            changed(row, members=gis_files.extract_zip_members(row.zip_bytes) or {})
            for row in self.table("source_archives")
        ]

    def archived_records(self, archive):
        for name, content in archive.members.items():
            if name.startswith("roll_") and name.endswith(".txt"):
                text = content.decode("cp1252" if "tab" in name else "utf-8")
                lines = dict(enumerate(text.replace("\r\n", "\n").split("\n"), 1))
                yield from self.parse_roll(
                    archive.src, f"{archive.archive_name}/{name}", name[5:-4], lines
                )

    @cached_property
    def layer_records(self):
        records = []
        for archive in self.archives:
            for name in (
                name for name in archive.members if name.lower().endswith(".shp")
            ):
                prj, features = gis_files.read_layer(archive.members, name)
                for record_no, names, values, geom in features:
                    record = changed(
                        archive,
                        layer=name,
                        prj=prj,
                        record_no=record_no,
                        names=names,
                        values=values,
                    )
                    records.append(
                        changed(
                            record,
                            cells=dict(zip(map(str.upper, names), values)),
                            geom=geom,
                        )
                    )
        return records

    @cached_property
    def delivered(self):
        """Return the layer records that have a supported projection, reprojected to longitude/latitude degrees."""
        records, last_vertex = [], (-100.0, 20.0)
        for raw_record in (
            record
            for record in self.layer_records
            if gis_files.get_projection_kind(record.prj)
        ):
            geom = raw_record.geom and [
                [
                    [
                        last_vertex := gis_files.unproject(
                            raw_record.prj, *vertex, last_vertex
                        )
                        for vertex in ring
                    ]
                    for ring in rings
                ]
                for rings in raw_record.geom
            ]
            record = changed(
                raw_record,
                geom=geom,
                crs_kind=gis_files.get_projection_kind(raw_record.prj),
            )
            if (
                record.layer_kind == "parcel"
                and (source := self.sources(record.src)).active
            ):
                record.tax_id = self.tax_id(
                    record.src, record.cells.get((source.id_field or "").upper())
                )
                record.use_code = record.cells.get(
                    (source.use_code_field or "").upper()
                )
            records.append(record)
        return records
