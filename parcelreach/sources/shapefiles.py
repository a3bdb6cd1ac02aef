"""Polygon shapefile reader, based on ESRI's Shapefile Technical Description (1998) and the dBase III format.

Each layer is split into runs (contiguous record ranges) using only its headers. A task validates and decodes a run by
reading just that range of the index, geometry and attribute files, so no row or task has to hold an entire layer.
Attributes are decoded only when a query needs them.
"""

import re
import struct
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelreach.functions.fields import field_type
from parcelreach.functions.text import decode_text, null_if_empty
from parcelreach.kernels.arrays import (
    expand_ranges,
    to_list_array,
    lengths_to_offsets,
    records,
    run_start_mask,
)
from parcelreach.kernels.outlines import assign_holes, to_geoms
from parcelreach.kernels.shapes import concat_geoms
from parcelreach.operators.batches import map_rows, stream_rows
from parcelreach.operators.projection import reproject, with_crs
from parcelreach.operators.skew import spread
from parcelreach.schemas import GEOM
from parcelreach.sources.archives import CHUNK_BYTES, MEMBER_COLUMNS
from parcelreach.sources.files import FILE_PART, Folder, TaskStorage
from parcelreach.sources.listing import list_files

RECORDS_PER_RUN = 5000

# Shape types: Polygon, PolygonZ and PolygonM have the same layout through the end of the x/y coordinates.
_NULL_SHAPE = 0
_POLYGON_TYPES = (5, 15, 25)
_FILE_CODE = 9994
_HEADER_BYTES = 100
# Polygon record layout: shape type, bounding box, ring count, point count, ring start indices, points.
_COUNTS_OFFSET = 36
_RINGS_OFFSET = 44
_DELETED_FLAG = ord("*")
# Upper bound on the size of a .dbf header, a .prj file or a .cpg file.
_SMALL_FILE_BYTES = 1 << 16

_LAYER_FILE_PATTERN = r"(?i)\.(shp|shx|dbf|prj|cpg)\z"
_FILES_SCHEMA = f"struct<shp:{FILE_PART},shx:{FILE_PART},dbf:{FILE_PART},rows_at:bigint,row_width:bigint>"
_RUN_COLUMNS = (
    "layer string, prj string, problem string, is_utf8 boolean, "
    f"fields array<struct<name:string,start:int,width:int,type:string>>, files {_FILES_SCHEMA}, "
    "first_record bigint, records bigint"
)


def read_shapefiles(spark: SparkSession, folder: str) -> DataFrame:
    """Read all valid unzipped layers under a folder, with decoded attributes and coordinates in degrees.

    Each layer's subfolder is used as its ``archive_name``.
    """
    uri = F.concat(F.lit(f"{Folder(spark, folder).uri}/"), "file_name")
    members = (
        list_files(spark, folder)
        .withColumn("uri", uri)
        .selectExpr(
            r"regexp_replace(file_name, r'/?[^/]*\z', '') AS archive_name",
            "substring_index(file_name, '/', -1) AS member",
            "struct(uri, 0L AS offset, size) AS part",
        )
    )
    return with_attributes(
        reproject(
            decode_records(with_crs(plan_layer_runs(members)).filter("crs IS NOT NULL"))
        )
    )


def plan_layer_runs(
    members: DataFrame, records_per_run: int = RECORDS_PER_RUN
) -> DataFrame:
    """Split the layers in extracted archive members into validated runs, each with its ``layer`` and ``prj``.

    A layer is a .shp file plus a .shx and a .dbf with the same stem (case-insensitive). If any part of a layer is
    unreadable, ``problem`` is set on all of its rows. Archive-level columns are preserved.
    """
    archive_cols = [name for name in members.columns if name not in MEMBER_COLUMNS]
    storage = TaskStorage()
    stems = (
        members.filter(F.col("member").rlike(_LAYER_FILE_PATTERN))
        .withColumn("stem", F.expr("lower(left(member, length(member) - 4))"))
        .transform(spread, "archive_name", "stem")
        .groupBy(*archive_cols, "stem")
        .agg(F.expr("map_from_entries(collect_list(struct(member, part))) AS parts"))
    )
    runs = map_rows(
        stems, partial(plan_runs, storage, records_per_run), archive_cols, _RUN_COLUMNS
    )
    passthrough_cols = [name for name in runs.columns if name != "problem"]
    validated = map_rows(
        _repartition_runs(runs),
        partial(check_runs, storage),
        passthrough_cols,
        "problem string",
    )
    return validated.withColumn(
        "problem", F.expr("min(problem) OVER (PARTITION BY archive_name, layer)")
    )


def decode_records(runs: DataFrame) -> DataFrame:
    """Return one row per non-deleted record, with its ``record_no`` and its ``geom`` in the layer's source CRS.

    Clockwise rings are shells. Other rings become holes of the smallest enclosing shell.
    """
    valid_runs = _repartition_runs(runs.filter("problem IS NULL AND records > 0"))
    passthrough_cols = [
        name
        for name in runs.columns
        if name not in ("problem", "files", "first_record", "records")
    ]
    record_schema = f"record_no bigint, cells binary, geom {GEOM}"
    return stream_rows(
        valid_runs, partial(decode_run, TaskStorage()), passthrough_cols, record_schema
    )


def with_attributes(df: DataFrame) -> DataFrame:
    """Decode all attributes of each record into ``field_names`` and ``field_values``."""
    decoded = {
        "field_names": F.col("fields.name"),
        "field_values": F.transform("fields", _decode_field),
    }
    return df.withColumns(decoded).drop("fields", "cells", "is_utf8")


def attribute(name: Column) -> Column:
    """Return the value of attribute ``name`` (case-insensitive), or null if the layer has no such attribute."""
    return _decode_field(
        F.get(
            F.filter("fields", lambda field: F.upper(field["name"]) == F.upper(name)), 0
        )
    )


def unpack_layers(members: DataFrame, runs: DataFrame, folder: str) -> None:
    """Extract the layers in ``runs`` to plain files for external tools, with one subfolder per archive."""
    root = Folder(members.sparkSession, folder)
    storage = TaskStorage()
    root.create()
    uri = root.uri

    def copy_files(files: Iterator[dict]) -> Iterator[dict]:
        for file in files:
            with storage.create(
                f"{uri}/archive-{quote(file['archive_name'], safe='')}/{file['member']}"
            ) as stream:
                for start in range(0, file["part"]["size"], CHUNK_BYTES):
                    stream.write(storage.read(file["part"], start, CHUNK_BYTES))
        return iter(())

    def with_stem(df: DataFrame, path_col: str) -> DataFrame:
        return df.withColumn(
            "stem", F.lower(F.regexp_replace(path_col, _LAYER_FILE_PATTERN, "/"))
        )

    matched = with_stem(members, "member").join(
        with_stem(runs, "layer"), ["archive_name", "stem"], "left_semi"
    )
    files = spread(
        matched.select("archive_name", "member", "part"), "archive_name", "member"
    )
    map_rows(files, copy_files, [], "member string").write.format("noop").mode(
        "append"
    ).save()


def _decode_field(field: Column) -> Column:
    return null_if_empty(
        F.trim(
            decode_text(
                F.substring("cells", field["start"], field["width"]), F.col("is_utf8")
            )
        )
    )


def _repartition_runs(runs: DataFrame) -> DataFrame:
    return spread(runs, "archive_name", "layer", "first_record")


def plan_runs(storage: TaskStorage, size: int, stems: Iterator[dict]) -> Iterator[dict]:
    """Yield runs of at most ``size`` records for each layer in a stem's ``parts``, or a ``problem`` if unreadable."""
    for stem in stems:
        parts = dict(stem["parts"])
        for layer in (name for name in parts if name.lower().endswith(".shp")):
            # If file names differ only in case, prefer the sidecar file whose stem matches the layer's exactly.
            ranked = sorted(
                parts,
                key=lambda name, layer_stem=layer[:-3]: (name[:-3] == layer_stem, name),
            )
            try:
                metadata, count = _describe(
                    storage,
                    {name[-3:].lower(): parts[name] for name in [*ranked, layer]},
                )
            except (ValueError, struct.error) as error:
                yield stem | {"layer": layer, "problem": f"unreadable layer: {error}"}
                continue
            run_size = min(size, 1 + CHUNK_BYTES // metadata["files"]["row_width"])
            for start in range(0, max(count, 1), run_size):
                run = {
                    "layer": layer,
                    "first_record": start + 1,
                    "records": min(run_size, count - start),
                }
                yield stem | metadata | run


def _describe(storage: TaskStorage, parts: dict[str, dict]) -> tuple[dict, int]:
    """Return the metadata shared by a layer's runs and its record count, reading only the headers."""
    if not {"shx", "dbf"} <= parts.keys():
        raise ValueError("its .shx or .dbf is absent")
    headers = {
        ext: storage.read(parts[ext], 0, _SMALL_FILE_BYTES)
        for ext in parts.keys() - {"shx"}
    }
    file_code = struct.unpack_from(">i", headers["shp"])[0]
    shape_type = struct.unpack_from("<i", headers["shp"], 32)[0]
    if file_code != _FILE_CODE or shape_type not in _POLYGON_TYPES:
        raise ValueError("it is not a polygon shapefile")
    is_utf8 = bool(re.search(rb"(?i)utf[-_ ]?8|65001", headers.get("cpg", b"")))
    count, header_size, row_width = struct.unpack_from("<IHH", headers["dbf"], 4)
    names, widths, types = [], [], []
    for offset in range(32, header_size - 32, 32):
        if headers["dbf"][offset : offset + 1] == b"\r":
            break
        name, type_code, width, decimal_places = struct.unpack_from(
            "<11sB4xBB", headers["dbf"], offset
        )
        names.append(
            name.partition(b"\0")[0]
            .decode("utf-8" if is_utf8 else "cp1252", errors="replace")
            .strip(" ")
        )
        widths.append(width)
        types.append(field_type(chr(type_code), width, decimal_places))
    is_indexed = parts["shx"]["size"] == _HEADER_BYTES + 8 * count
    if (
        not is_indexed
        or sum(widths) >= row_width
        or header_size + count * row_width > parts["dbf"]["size"]
    ):
        raise ValueError("its attribute table lacks one whole row for each shape")
    return {
        "prj": (
            headers["prj"].decode("utf-8-sig", errors="replace")
            if "prj" in headers
            else None
        ),
        "is_utf8": is_utf8,
        # Positions are 1-based, and the first byte of each row is the deletion flag.
        "fields": list(zip(names, accumulate(widths, initial=2), widths, types)),
        "files": parts | {"rows_at": header_size, "row_width": row_width},
    }, count


def check_runs(storage: TaskStorage, runs: Iterator[dict]) -> Iterator[dict]:
    """Yield each run, setting ``problem`` if any of its shapes cannot be decoded."""
    for run in runs:
        if run["records"] and not all(
            chunk.is_sound() for chunk in _stretches(storage, run)
        ):
            run["problem"] = "unreadable layer: its shapes are cut short or corrupt"
        yield run


def decode_run(storage: TaskStorage, run: dict) -> Iterator[dict[str, pa.Array]]:
    """Yield ``record_no``, raw ``cells`` and ``geom`` for a validated run's non-deleted records, chunk by chunk."""
    files = run["files"]
    first_record = run["first_record"]
    width = files["row_width"]
    for chunk in _stretches(storage, run):
        count = len(chunk.at)
        row_bytes = storage.read(
            files["dbf"], files["rows_at"] + (first_record - 1) * width, count * width
        )
        cells = pa.Array.from_buffers(
            pa.binary(width), count, [None, pa.py_buffer(row_bytes)]
        ).cast(pa.binary())
        columns = {
            "record_no": pa.array(first_record + np.arange(count)),
            "cells": cells,
            "geom": chunk.geoms(),
        }
        not_deleted = np.frombuffer(row_bytes, np.uint8)[::width] != _DELETED_FLAG
        yield {name: column.filter(not_deleted) for name, column in columns.items()}
        first_record += count


def _stretches(storage: TaskStorage, run: dict) -> Iterator["_Stretch"]:
    """Read a run's shapes in chunks of roughly ``CHUNK_BYTES``."""
    entries = storage.read(
        run["files"]["shx"],
        _HEADER_BYTES + 8 * (run["first_record"] - 1),
        8 * run["records"],
    )
    # Index entries are measured in 16-bit words and point to each record's 8-byte header.
    offsets, sizes = (
        2 * np.frombuffer(entries, ">u4").reshape(-1, 2).astype(np.int64) + (8, 0)
    ).T
    boundaries = np.flatnonzero(run_start_mask(offsets // CHUNK_BYTES))[1:]
    for chunk_offsets, record_sizes in zip(
        np.split(offsets, boundaries), np.split(sizes, boundaries)
    ):
        start = int(chunk_offsets.min())
        end = int((chunk_offsets + record_sizes).max())
        in_bounds = end <= run["files"]["shp"]["size"]
        data = (
            storage.read(run["files"]["shp"], start, end - start) if in_bounds else b""
        )
        yield _Stretch(data, chunk_offsets - start, record_sizes)


class _Stretch:
    """A chunk of a .shp file, with the byte offset and size of each record in it."""

    def __init__(self, data: bytes, offsets: np.ndarray, size: np.ndarray):
        self._data = data
        self.at = offsets
        self._size = size

    def is_sound(self) -> bool:
        """Return whether every record can be decoded."""
        if not ((self._size >= 4) & (self.at + self._size <= len(self._data))).all():
            return False
        non_null = self._integers(self.at) != _NULL_SHAPE
        offsets = self.at[non_null]
        sizes = self._size[non_null]
        if not (
            np.isin(self._integers(offsets), _POLYGON_TYPES) & (sizes >= _RINGS_OFFSET)
        ).all():
            return False
        n_rings = self._integers(offsets + _COUNTS_OFFSET)
        n_points = self._integers(offsets + _COUNTS_OFFSET + 4)
        if (_RINGS_OFFSET + 4 * n_rings + 16 * n_points > sizes).any():
            return False
        record_idx, ring_idx = expand_ranges(np.zeros_like(n_rings), n_rings)
        starts = self._integers(offsets[record_idx] + _RINGS_OFFSET + 4 * ring_idx)
        return bool(
            (
                (starts <= n_points[record_idx])
                & ((ring_idx == 0) | (starts >= np.roll(starts, 1)))
            ).all()
        )

    def geoms(self) -> pa.Array:
        """Decode the records into a geom column. Single-ring records are vectorized; others loop to assign holes."""
        shape_idx = np.flatnonzero(self._integers(self.at) != _NULL_SHAPE)
        offsets = self.at[shape_idx]
        n_rings = self._integers(offsets + _COUNTS_OFFSET)
        n_points = self._integers(offsets + _COUNTS_OFFSET + 4)
        point_offsets = offsets + _RINGS_OFFSET + 4 * n_rings
        is_single_ring = n_rings == 1
        first_point = self._integers(offsets[is_single_ring] + _RINGS_OFFSET)
        record_idx, point_idx = expand_ranges(first_point, n_points[is_single_ring])
        x_offsets = point_offsets[is_single_ring][record_idx] + 16 * point_idx
        unit_offsets = np.arange(is_single_ring.sum() + 1)
        vertices = records(
            x=self._numbers("<f8", x_offsets), y=self._numbers("<f8", x_offsets + 8)
        )
        single_ring_geoms = to_list_array(
            to_list_array(
                to_list_array(
                    vertices, lengths_to_offsets(n_points[is_single_ring] - first_point)
                ),
                unit_offsets,
            ),
            unit_offsets,
        )

        multi_ring_shapes = []
        for i in np.flatnonzero(~is_single_ring):
            starts = self._integers(
                offsets[i] + _RINGS_OFFSET + 4 * np.arange(n_rings[i])
            )
            coords = np.frombuffer(
                self._data, "<f8", 2 * n_points[i], point_offsets[i]
            ).reshape(-1, 2)
            multi_ring_shapes.append(
                assign_holes(
                    [coords[a:b] for a, b in pairwise([*starts, n_points[i]])],
                    shell_sign=-1,
                )
            )
        geom_idx = np.full(len(self.at), -1)
        geom_idx[
            np.concatenate([shape_idx[is_single_ring], shape_idx[~is_single_ring]])
        ] = np.arange(len(shape_idx))
        return concat_geoms(single_ring_geoms, to_geoms(multi_ring_shapes)).take(
            pa.array(geom_idx, mask=geom_idx < 0)
        )

    def _integers(self, offsets: np.ndarray) -> np.ndarray:
        return self._numbers("<u4", offsets).astype(np.int64)

    def _numbers(self, dtype: str, offsets: np.ndarray) -> np.ndarray:
        """Read ``dtype`` values at the given byte offsets, which may be unaligned."""
        n_positions = max(0, len(self._data) - np.dtype(dtype).itemsize + 1)
        return np.ndarray(n_positions, dtype, self._data, strides=1)[offsets]
