"""Utilities for reading and writing named files on the executors."""

import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelreach.operators.batches import iter_row_dicts
from parcelreach.operators.skew import spread
from parcelreach.workspace import snapshot

LATEST_FILE = "latest.txt"
# Reference to a byte range in a file. Rows store this instead of the bytes themselves.
FILE_PART = "struct<uri:string,offset:bigint,size:bigint>"

# Matches the scheme and optional host of a URI.
_URI_PREFIX_PATTERN = r"\w+:(?://[^/]*)?"


class Folder:
    """A folder on any Hadoop file system available to the session. Intended for listings and small marker files."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(hadoop_path).toString()
        # Spark readers treat every path as a glob, so escape special characters to match the folder literally.
        self.pattern = re.sub(r"[][{}*?\\]", r"\\\g<0>", self.uri)

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._new_path(self.uri))

    def has(self, name: str) -> bool:
        """Return whether a relative path exists."""
        return self._files.exists(self._path(name))

    def names_descending(self, subfolder: str, glob: str = "*") -> Iterator[str]:
        """Iterate over the names in a subfolder in descending order, fetching each lazily from the JVM."""
        statuses = (
            self._files.globStatus(self._new_path(f"{self.pattern}/{subfolder}/{glob}"))
            or ()
        )
        return (statuses[i].getPath().getName() for i in reversed(range(len(statuses))))

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_path = self._path(_make_temp_path(name))
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path(name)):
            raise OSError(f"Could not add {self.uri}/{name}.")

    def relative_name(self, uri_col: str) -> Column:
        """Convert a URI column, such as Spark's ``_metadata.file_path``, to paths relative to this folder."""
        path = f"url_decode(replace(regexp_replace({uri_col}, r'^{_URI_PREFIX_PATTERN}', ''), '+', '%2B'))"
        return F.expr(
            f"substring({path}, {len(re.sub(f'^{_URI_PREFIX_PATTERN}', '', self.uri)) + 2})"
        )

    def _path(self, name: str):
        return self._new_path(f"{self.uri}/{name}")


class TaskStorage:
    """File system access for executor tasks, using the same URIs as Spark."""

    def __init__(self) -> None:
        self._systems: dict[str, tuple[pyarrow.fs.FileSystem, str]] = {}

    def has(self, uri: str) -> bool:
        """Return whether a file exists at the URI."""
        return self.details(uri).is_file

    def details(self, uri: str) -> pyarrow.fs.FileInfo:
        """Return the type, size and modification time of the entry at the URI."""
        fs, path = self._resolve(uri)
        return fs.get_file_info(path)

    def entries(self, uri: str) -> list[pyarrow.fs.FileInfo]:
        """List a folder non-recursively."""
        fs, path = self._resolve(uri)
        return fs.get_file_info(pyarrow.fs.FileSelector(path.rstrip("/")))

    def scan(self, uri: str) -> Iterator[pyarrow.fs.FileInfo]:
        """Like ``entries``, but stream mounted folders without sizes or mtimes to avoid one request per entry."""
        fs, path = self._resolve(uri)
        if not isinstance(fs, pyarrow.fs.LocalFileSystem):
            yield from self.entries(uri)
            return
        with os.scandir(path) as dir_entries:
            for entry in (
                entry for entry in dir_entries if entry.is_dir() or entry.is_file()
            ):
                file_type = (
                    pyarrow.fs.FileType.Directory
                    if entry.is_dir()
                    else pyarrow.fs.FileType.File
                )
                yield pyarrow.fs.FileInfo(entry.path, file_type)

    def open(self, uri: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        fs, path = self._resolve(uri)
        return fs.open_input_file(path)

    def read(self, part: dict, start: int = 0, size: int | None = None) -> bytes:
        """Read a byte range from a ``FILE_PART``, stopping at the end of the part."""
        size = max(
            0, part["size"] - start if size is None else min(size, part["size"] - start)
        )
        with self.open(part["uri"]) as file:
            return file.read_at(size, part["offset"] + start) if size else b""

    @contextmanager
    def create(self, uri: str) -> Iterator[pa.NativeFile]:
        """Write to a hidden temp file, then rename it, so readers never see partial files and task retries are safe."""
        fs, path = self._resolve(uri)
        fs.create_dir(posixpath.dirname(path))
        with fs.open_output_stream(
            temp_path := _make_temp_path(path), compression=None, buffer_size=1 << 16
        ) as stream:
            yield stream
        fs.move(temp_path, path)

    def _resolve(self, uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
        uri_prefix, path = re.fullmatch(
            f"(?s)({_URI_PREFIX_PATTERN})/(.*)", uri
        ).groups()
        if uri_prefix not in self._systems:
            # Hadoop and Arrow use different URI schemes for S3.
            self._systems[uri_prefix] = pyarrow.fs.FileSystem.from_uri(
                f"{uri_prefix.replace('s3a:', 's3:')}/"
            )
        fs, base_path = self._systems[uri_prefix]
        return fs, posixpath.join(base_path, path)


def read_lines(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Read all files under a folder as rows of ``file_name``, 1-based ``line_no`` and undecoded ``line``.

    Supports LF and CRLF line endings. Large files are read in parallel blocks, so each line number is the line's
    position within its block plus the line count of all preceding blocks.
    """
    root = Folder(spark, folder)
    text_df = spark.read.text(
        root.pattern, lineSep="\n", pathGlobFilter=glob, recursiveFileLookup=True
    )
    lines_df = snapshot(
        text_df.selectExpr(
            "_metadata.file_path AS uri",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS position",
            "binary(value) AS line",
        )
    )
    blocks_df = lines_df.groupBy("uri", "block").agg(
        F.expr("min(position) AS first"), F.expr("count(*) AS size")
    )
    line_offset = F.sum("size").over(
        Window.partitionBy("uri").orderBy("block")
    ) - F.col("size")
    blocks_df = snapshot(
        blocks_df.withColumns(
            {"before": line_offset, "file_name": root.relative_name("uri")}
        )
    )
    return lines_df.join(blocks_df, ["uri", "block"]).selectExpr(
        "file_name",
        "before + position - first + 1 AS line_no",
        "if(endswith(line, X'0D'), substring(line, 1, length(line) - 1), line) AS line",
    )


def write_files(
    lines_df: DataFrame, folder: str, replace: bool = True, line_end: str = "\n"
) -> None:
    """Write (``file_name``, ``position``, ``line``) rows to the named files, sorted by position within each file.

    ``line`` may be string or binary. Existing files are skipped unless ``replace`` is true.
    """
    root = Folder(lines_df.sparkSession, folder)
    root.create()
    uri, storage = root.uri, TaskStorage()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, rows in groupby(iter_row_dicts(batches), key=itemgetter("file_name")):
            if {"", ".", ".."} & set(name.split("/")):
                raise ValueError(f"{name!r} is not a path below the output folder.")
            if replace or not storage.has(f"{uri}/{name}"):
                with storage.create(f"{uri}/{name}") as stream:
                    for row in rows:
                        stream.write(row["line"] + line_end.encode())
        return iter(())

    sorted_df = spread(lines_df, "file_name").sortWithinPartitions(
        "file_name", "position"
    )
    sink_df = sorted_df.selectExpr("file_name", "binary(line) AS line").mapInArrow(
        write_partition, "file_name string"
    )
    sink_df.write.format("noop").mode("append").save()


@contextmanager
def new_edition(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the URI of a new versioned output subfolder, then point ``latest.txt`` to it on success.

    Readers switch atomically and never see stale files from earlier runs, even though nothing is deleted.
    """
    name = f"edition-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}"
    edition = Folder(spark, f"{folder}/{name}")
    edition.create()
    yield edition.uri
    with TaskStorage().create(
        f"{Folder(spark, folder).uri}/{LATEST_FILE}"
    ) as pointer_file:
        pointer_file.write(f"{name}\n".encode())


def get_latest_edition(spark: SparkSession, folder: str) -> Folder:
    """Return the subfolder published by the last successful ``new_edition``."""
    return Folder(
        spark, f"{folder}/{Folder(spark, folder).read_text(LATEST_FILE).strip()}"
    )


def _make_temp_path(path: str) -> str:
    return posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
