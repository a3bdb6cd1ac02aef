"""Versioned Parquet tables used to pass results between the study's pipeline phases."""

import json
import uuid
from collections.abc import Collection, Iterable, Iterator
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelreach.sources.buckets import Buckets
from parcelreach.sources.files import Folder
from parcelreach.workspace import new_scratch_path

_SCHEMA_FILE = "_schema.json"
# Without placeholders, Spark would write empty strings and nulls to the same partition folder.
_PARTITION_PLACEHOLDERS = {"": "__empty__", None: "__null__"}
_PLACEHOLDER_TO_VALUE = {
    placeholder: value for value, placeholder in _PARTITION_PLACEHOLDERS.items()
}


class TableLayout(NamedTuple):
    """A table's string partition column, optional bucketing within partitions, and row limit per file."""

    partition_by: str | None = None
    buckets: Buckets | None = None
    rows_per_file: int = 0


class Warehouse:
    """A folder of single-writer Parquet tables that support full and partition-level overwrites.

    Each write puts standard Spark output in a new versioned folder and is committed by adding a schema file there.
    A partition is read from the latest commit that contains it. As a result, an interrupted job leaves the table
    unchanged, a job can read the table it is writing, and no data is ever deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.root = spark, Folder(spark, path)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Return the URI of ``name`` under the warehouse root."""
        return f"{self.root.uri}/{name}"

    def has(self, table: str) -> bool:
        """Return whether the table has a committed write."""
        return self.next_version(table) > 0

    def next_version(self, table: str) -> int:
        """Return the version of the table's next write. Versions start at 0."""
        return next(
            (_parse_write_number(commit) + 1 for commit in self._writes(table)), 0
        )

    def layout(self, table: str) -> TableLayout:
        """Return the table's storage layout."""
        return self._describe(table)[1]

    def read(
        self, table: str, partitions: Collection[str | None] | None = None
    ) -> DataFrame:
        """Read the latest version of the table, optionally limited to the given partitions."""
        schema, (partition_col, buckets, _) = self._describe(table)
        commits = list(self._writes(table))
        reader = self.spark.read.schema(schema)
        if not partition_col:
            return reader.parquet(
                *(f"{self.root.pattern}/{commit}" for commit in commits)
            )
        reader = reader.option("basePath", self.path(table))
        folders = {
            value: folder
            for value, folder in self._folders(commits).items()
            if partitions is None or value in partitions
        }
        if buckets and partitions is None:
            paths = {
                _PARTITION_PLACEHOLDERS.get(value, value): self.path(folder)
                for value, folder in folders.items()
            }
            df = buckets.read(
                self.spark, schema, partition_col, self.path(commits[0]), paths
            )
        else:
            df = reader.parquet(
                *(f"{self.root.pattern}/{folder}" for folder in folders.values())
            )
        return df.replace(_PLACEHOLDER_TO_VALUE, subset=partition_col).to(schema)

    def replace(
        self, table: str, df: DataFrame, version: int | None = None, **layout
    ) -> DataFrame:
        """Overwrite the table with ``df``, using the given ``TableLayout`` fields, and return the stored table."""
        self._write(table, "whole", df, TableLayout(**layout), version)
        return self.read(table)

    def extend(
        self,
        table: str,
        df: DataFrame,
        emptied: Iterable = (),
        version: int | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df`` or ``emptied``, or append if the table is unpartitioned."""
        self._write(
            table,
            "part",
            df.to(self._describe(table)[0]),
            self.layout(table),
            version,
            emptied,
        )

    def changed_partitions(
        self, table: str, start_version: int
    ) -> list[str | None] | None:
        """Return the partitions overwritten at or after ``start_version``, or None if there was a full overwrite."""
        commits = [
            commit
            for commit in self._writes(table)
            if _parse_write_number(commit) >= start_version
        ]
        return (
            None
            if commits and commits[-1].endswith("whole")
            else list(self._folders(commits))
        )

    def _write(
        self,
        table: str,
        mode: str,
        df: DataFrame,
        layout: TableLayout,
        version: int | None,
        emptied=(),
    ) -> None:
        commit_dir = f"{table}/_write={version or self.next_version(table):010d}-{uuid.uuid4().hex[:8]}-{mode}"
        metadata = json.dumps(
            {"schema": df.schema.toNullable().jsonValue(), "layout": layout}
        )
        if partition_col := layout.partition_by:
            df = df.replace("", _PARTITION_PLACEHOLDERS[""], partition_col).fillna(
                {partition_col: _PARTITION_PLACEHOLDERS[None]}
            )
        if layout.buckets:
            layout.buckets.write(df, partition_col, self.path(commit_dir))
        else:
            # Rebalancing coalesces a small partition into one file while splitting a large one across tasks.
            writer = (
                df.hint("rebalance", F.col(partition_col)) if partition_col else df
            ).write
            writer.option("maxRecordsPerFile", layout.rows_per_file).parquet(
                self.path(commit_dir), partitionBy=partition_col
            )
        for value in (
            set(emptied) - self._folders([commit_dir]).keys() if emptied else ()
        ):
            Folder(
                self.spark,
                self.path(
                    f"{commit_dir}/{partition_col}={quote(_PARTITION_PLACEHOLDERS.get(value, value), safe='')}"
                ),
            ).create()
        self.root.add_text(f"{commit_dir}/{_SCHEMA_FILE}", metadata)

    def _writes(self, table: str) -> Iterator[str]:
        """Yield the folders of committed writes, newest first, up to and including the latest full overwrite."""
        for name in self.root.names_descending(table):
            if self.root.has(f"{table}/{name}/{_SCHEMA_FILE}"):
                yield f"{table}/{name}"
                if name.endswith("whole"):
                    return

    def _folders(self, commits: list[str]) -> dict[str | None, str]:
        """Map each partition value to its latest folder."""
        folders = (
            f"{commit}/{name}"
            for commit in reversed(commits)
            for name in self.root.names_descending(commit, "*=*")
        )
        return {
            _PLACEHOLDER_TO_VALUE.get(
                name := unquote(folder.rpartition("=")[2]), name
            ): folder
            for folder in folders
        }

    def _describe(self, table: str) -> tuple[StructType, TableLayout]:
        if not (latest_commit := next(self._writes(table), None)):
            raise FileNotFoundError(
                f"No table {table!r} in {self.root.uri}: run the phase that stores it first."
            )
        schema, (partition_col, buckets, rows_per_file) = json.loads(
            self.root.read_text(f"{latest_commit}/{_SCHEMA_FILE}")
        ).values()
        return StructType.fromJson(schema), TableLayout(
            partition_col, buckets and Buckets(*buckets), rows_per_file
        )


def _parse_write_number(commit_dir: str) -> int:
    return int(commit_dir.rpartition("=")[2].partition("-")[0])
