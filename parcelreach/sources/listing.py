"""Distributed file listing and reading. Both run on the executors, so the driver never holds the file list."""

from collections.abc import Iterable, Iterator
from fnmatch import fnmatchcase
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelreach.operators.batches import map_rows
from parcelreach.operators.skew import spread
from parcelreach.sources.files import Folder, TaskStorage, write_files
from parcelreach.workspace import materialize_with_metrics, create_local_df, snapshot

REQUESTS_PER_PREFIX = 32
# The leading underscore makes Spark and Arrow ignore this file when reading the folder as a table.
MANIFEST_FILE = "_files.txt"

# Number of entries an object store returns per list request.
_ENTRIES_PER_PAGE = 1000
_BATCH_BYTES = 16 << 20
_FILE_COLUMNS = "file_name string, modified_at timestamp, size bigint"


def list_files(
    spark: SparkSession,
    folder: str,
    glob: str = "*",
    requests_per_prefix: int = REQUESTS_PER_PREFIX,
) -> DataFrame:
    """Recursively list ``file_name``, ``modified_at`` and ``size`` for all non-hidden files, including empty ones.

    Each task traverses its prefix until it reaches ``requests_per_prefix``. Unvisited subfolders become the prefixes
    of the next pass, so a small tree needs one task and a large tree quickly fans out. In a very large mounted folder,
    the task keeps streaming names past the limit, and the size and mtime lookups are distributed across all tasks.
    """
    root = Folder(spark, folder)
    storage = TaskStorage()
    if not root.has(""):
        raise FileNotFoundError(f"There is no folder {root.uri}.")
    uri = root.uri

    def fetch_metadata(files: Iterable[dict]) -> Iterator[dict]:
        for name in (file["file_name"] for file in files):
            if (entry := storage.details(f"{uri}/{name}")).is_file:
                yield _file_row(name, entry)

    def walk_prefixes(prefix_rows: Iterator[dict]) -> Iterator[dict]:
        for row in prefix_rows:
            pending_prefixes, request_count = [row["prefix"]], 0
            while pending_prefixes and request_count < requests_per_prefix:
                prefix, request_count = pending_prefixes.pop(), request_count + 1
                visible_entries = (
                    entry
                    for entry in storage.scan(f"{uri}/{prefix}")
                    if not _is_hidden(entry)
                )
                for entry_count, entry in enumerate(visible_entries, 1):
                    request_count += entry_count % _ENTRIES_PER_PAGE == 0
                    name = prefix + entry.base_name
                    within_limit = request_count <= requests_per_prefix
                    if entry.is_file and fnmatchcase(entry.base_name, glob):
                        file = _file_row(name, entry)
                        yield from (
                            fetch_metadata([file])
                            if entry.size is None and within_limit
                            else [file]
                        )
                    elif entry.type == pa.fs.FileType.Directory and within_limit:
                        pending_prefixes.append(f"{name}/")
                    elif entry.type == pa.fs.FileType.Directory:
                        yield {"prefix": f"{name}/"}
            yield from ({"prefix": prefix} for prefix in pending_prefixes)

    prefixes_df = create_local_df(spark, [("",)], "prefix string")
    result_dfs = []
    while True:
        entries_df = map_rows(
            prefixes_df, walk_prefixes, [], f"prefix string, {_FILE_COLUMNS}"
        )
        entries_df, metrics = materialize_with_metrics(
            entries_df,
            snapshot,
            prefixes="count(prefix)",
            bare="count(file_name) - count(size)",
        )
        result_dfs.append(entries_df.filter("size IS NOT NULL").drop("prefix"))
        if metrics["bare"]:
            missing_metadata_df = spread(
                entries_df.filter("size IS NULL").select("file_name").dropna(),
                "file_name",
            )
            result_dfs.append(
                snapshot(
                    map_rows(missing_metadata_df, fetch_metadata, [], _FILE_COLUMNS)
                )
            )
        if not metrics["prefixes"]:
            return reduce(DataFrame.union, result_dfs)
        prefixes_df = spread(entries_df.select("prefix").dropna(), "prefix")


def read_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """List the files under a folder, repartition them across tasks and add their ``content``."""
    return with_content(spread(list_files(spark, folder, glob), "file_name"), folder)


def with_content(files_df: DataFrame, folder: str) -> DataFrame:
    """Add each ``file_name``'s bytes as ``content``. Files are read after filtering and only if the column is used."""
    uri = Folder(files_df.sparkSession, folder).uri
    storage = TaskStorage()

    def read_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for names in batches:
            contents, buffered_bytes = [], 0
            for file_count, name in enumerate(names.to_pylist(), 1):
                with storage.open(f"{uri}/{name}") as file:
                    contents.append(file.read())
                if (
                    buffered_bytes := buffered_bytes + len(contents[-1])
                ) > _BATCH_BYTES or file_count == len(names):
                    yield pa.array(contents, pa.binary())
                    contents, buffered_bytes = [], 0

    return files_df.withColumn(
        "content", F.arrow_udf(read_contents, "binary")("file_name")
    )


def register_file_names(
    names_df: DataFrame, folder: str, name_pattern: str
) -> DataFrame:
    """Add each ``file_name`` to the folder's manifest and return all entries matching the regex ``name_pattern``.

    A job that publishes under fixed names rewrites every returned file, with zero rows if it no longer has data.
    This prevents duplicate rows, keeps file references in saved maps valid and leaves unrelated files untouched.
    """
    spark = names_df.sparkSession
    if Folder(spark, folder).has(MANIFEST_FILE):
        manifest_df = with_content(
            create_local_df(spark, [(MANIFEST_FILE,)], "file_name string"), folder
        )
        names_df = names_df.union(
            manifest_df.selectExpr(
                "explode(regexp_extract_all(string(content), '.+', 0))"
            )
        )
    names_df = snapshot(names_df.distinct())
    lines_df = names_df.selectExpr("file_name AS position", "file_name AS line")
    write_files(lines_df.withColumn("file_name", F.lit(MANIFEST_FILE)), folder)
    return names_df.filter(F.col("file_name").rlike(rf"^{name_pattern}\z"))


def _is_hidden(entry: pa.fs.FileInfo) -> bool:
    return entry.base_name.startswith(("_", "."))


def _file_row(name: str, entry: pa.fs.FileInfo) -> dict:
    return {"file_name": name, "modified_at": entry.mtime, "size": entry.size}
