"""Extract the member files of zipped deliveries.

Members are streamed in chunks to the cluster's shared storage and concatenated into pack files. Rows hold only the
location of the bytes, so multiple tasks can later read byte ranges of one member in parallel.
"""

import hashlib
import io
import lzma
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelreach.functions.text import decode_text
from parcelreach.operators.batches import map_rows
from parcelreach.operators.skew import spread
from parcelreach.sources.files import FILE_PART, Folder, TaskStorage
from parcelreach.sources.raw_files import ROLL_IS_UTF8
from parcelreach.workspace import new_scratch_path, snapshot

CHUNK_BYTES = 1 << 20
MEMBER_COLUMNS = ("member", "part", "md5", "line_runs", "problem")

_LINE_RUNS = "array<struct<start:bigint,size:bigint,first_line:bigint>>"
# Exceptions the standard library raises for a truncated, corrupt, encrypted or infinitely nested zip.
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class StorageError(Exception):
    """A storage I/O failure, as opposed to a corrupt zip. The task should be retried."""


def expand_archives(
    archives: DataFrame,
    output_dir: str | None = None,
    flatten: bool = True,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Expand ``zip_bytes``, or a ``zip_uri``, into one row per ``member``, storing its bytes under ``output_dir``.

    Each row has the stored ``part``, its ``md5``, and ``line_runs``: line-aligned byte ranges of about ``chunk_bytes``.
    Nested zips are extracted recursively. ``flatten`` strips directories from member names. On a name collision the
    most deeply nested member is kept, then the last. An unreadable archive yields one row with a ``problem`` and no
    member.
    """
    spark = archives.sparkSession
    storage = TaskStorage()
    root = Folder(spark, output_dir or new_scratch_path(spark, "members")).uri

    def open_archive(archive: dict) -> BinaryIO:
        if "zip_bytes" in archive:
            return io.BytesIO(archive.pop("zip_bytes"))
        uri = archive["zip_uri"]
        return (
            io.BufferedReader(_StoredZipReader(storage.open(uri)), 1 << 16)
            if uri and storage.has(uri)
            else io.BytesIO()
        )

    def expand_partition(rows: Iterator[dict]) -> Iterator[dict]:
        if (first_row := next(rows, None)) is None:
            return
        with storage.create(uri := f"{root}/{uuid.uuid4().hex}") as stream:
            pack_file = _PackFile(stream, uri, chunk_bytes)
            for archive in chain([first_row], rows):
                with open_archive(archive) as zip_stream:
                    yield from (
                        archive | member
                        for member in _extract_members(zip_stream, pack_file, flatten)
                    )

    passthrough_cols = [
        name for name in archives.columns if name not in ("zip_bytes", "zip_uri")
    ]
    member_schema = f"member string, part {FILE_PART}, md5 string, line_runs {_LINE_RUNS}, problem string"
    return snapshot(
        map_rows(archives, expand_partition, passthrough_cols, member_schema)
    )


def select_roll_members(members: DataFrame) -> DataFrame:
    """Select the members named roll_LAYOUT.txt, adding their ``layout`` and the ``file_name`` ARCHIVE/MEMBER."""
    layout_expr = r"regexp_extract(member, r'^roll_(.+)\.txt\z', 1) AS layout"
    return members.selectExpr(
        "*", "archive_name || '/' || member AS file_name", layout_expr
    ).filter("layout != ''")


def read_archived_roll_lines(rolls: DataFrame) -> DataFrame:
    """Read the lines of members with a ``src``, ``file_name`` and ``layout``. Large rolls are split across tasks."""
    storage = TaskStorage()

    def read_splits(splits: Iterator[dict]) -> Iterator[dict]:
        for split in splits:
            data = storage.read(split["part"], split["start"], split["size"])
            yield split | {
                "run": data[:-1].removesuffix(b"\r") if data.endswith(b"\n") else data
            }

    splits = spread(
        rolls.selectExpr("src", "file_name", "layout", "part", "inline(line_runs)"),
        "file_name",
        "start",
    )
    chunks = map_rows(
        splits, read_splits, ["src", "file_name", "layout", "first_line"], "run binary"
    )
    lines = chunks.select(
        "*", F.posexplode(F.split(decode_text("run", F.expr(ROLL_IS_UTF8)), r"\r?\n"))
    )
    return lines.selectExpr(
        "src", "file_name", "layout", "first_line + pos AS line_no", "col AS line_text"
    )


class _PackFile:
    """A file in shared storage that a task appends extracted members to."""

    def __init__(self, stream: pa.NativeFile, uri: str, chunk_bytes: int):
        self._stream = stream
        self._uri = uri
        self.chunk_bytes = chunk_bytes

    def add(self, content: BinaryIO) -> dict:
        offset = self._stream.tell()
        digest = hashlib.md5(usedforsecurity=False)
        splits = []
        size, split_start, first_line = 0, 0, 1
        while chunk := content.read(self.chunk_bytes):
            with _wrap_storage_errors():
                self._stream.write(chunk)
            digest.update(chunk)
            if line_count := chunk.count(b"\n"):
                split_end = size + chunk.rindex(b"\n") + 1
                splits.append((split_start, split_end - split_start, first_line))
                split_start = split_end
                first_line = first_line + line_count
            size += len(chunk)
        if split_start < size:
            splits.append((split_start, size - split_start, first_line))
        return {
            "part": (self._uri, offset, size),
            "md5": digest.hexdigest(),
            "line_runs": splits,
        }


class _StoredZipReader(io.RawIOBase):
    """A seekable reader for a stored zip. Failed reads raise ``StorageError`` to distinguish them from corruption."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._at = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if (position := offset + (0, self._at, self._size)[whence]) < 0:
            raise OSError("a position before the start")
        self._at = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        if (size := min(len(buffer), self._size - self._at)) <= 0:
            return 0
        with _wrap_storage_errors():
            buffer[:size] = self._file.read_at(size, self._at)
        self._at += size
        return size

    def close(self) -> None:
        self._file.close()
        super().close()


@contextmanager
def _wrap_storage_errors() -> Iterator[None]:
    try:
        yield
    except OSError as error:
        raise StorageError(error) from error


def _extract_members(
    zip_stream: BinaryIO, pack_file: _PackFile, flatten: bool
) -> list[dict]:
    try:
        entries_by_depth = sorted(
            _iter_entries(zip_stream, pack_file, depth=0), key=lambda entry: entry[0]
        )
    except _ZIP_ERRORS as error:
        return [{"problem": f"unreadable zip: {error}"}]
    members_by_name = {
        path.rpartition("/")[2] if flatten else path: metadata
        for _, path, metadata in entries_by_depth
    }
    return [{"member": name} | metadata for name, metadata in members_by_name.items()]


def _iter_entries(
    zip_stream: BinaryIO, pack_file: _PackFile, depth: int
) -> Iterator[tuple[int, str, dict]]:
    with zipfile.ZipFile(zip_stream) as archive:
        for entry in (
            entry for entry in archive.infolist() if entry.filename.rpartition("/")[2]
        ):
            with archive.open(entry) as content:
                if entry.filename.lower().endswith(".zip"):
                    # Seeking in a member decompresses it again, so buffer nested zips in memory unless they are large.
                    nested_zip = (
                        io.BytesIO(content.read())
                        if entry.file_size <= pack_file.chunk_bytes
                        else content
                    )
                    yield from _iter_entries(nested_zip, pack_file, depth + 1)
                else:
                    yield depth, entry.filename, pack_file.add(content)
