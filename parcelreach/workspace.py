"""Helpers for materializing intermediate results in the cluster's shared folder so they survive executor loss."""

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not current_dir or posixpath.dirname(urlparse(current_dir).path) != urlparse(
            configured_dir
        ).path.rstrip("/"):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="parcelreach-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for reuse and truncate the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def snapshot(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` like ``checkpoint``, but as Parquet so that Spark knows the actual size.

    Use this in loops: a checkpoint inherits its plan's size estimate, which compounds with each iteration.
    """
    return _materialize_to_parquet(
        rows.sparkSession, rows, new_scratch_path(rows.sparkSession, "snapshot")
    )


def without_size_estimate(rows: DataFrame) -> DataFrame:
    """Drop the size estimate of ``rows``, so a join broadcasts them only if runtime statistics show they are small.

    Spark estimates from compressed file sizes and assumes one element per array and one row per explode. For polygons,
    this underestimates by orders of magnitude. An RDD has no size estimate, and neither does a union with one.
    """
    spark = rows.sparkSession
    return rows.union(spark.createDataFrame(spark.sparkContext.emptyRDD(), rows.schema))


@contextmanager
def temporary_snapshots(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``snapshot`` that writes to a temporary folder, which is deleted on exit.

    Any result needed after the block must be saved with the regular ``snapshot`` before the block exits.
    """
    folder = new_scratch_path(spark, "steps")
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(path)
    try:
        yield lambda rows: _materialize_to_parquet(
            spark, rows, f"{folder}/{uuid.uuid4().hex}"
        )
    finally:
        fs.delete(path, True)


def materialize_with_metrics(
    rows: DataFrame,
    materialize: Callable[[DataFrame], DataFrame] = checkpoint,
    **aggregates: str,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and return the result along with the named SQL aggregates computed over it."""
    df = materialize(rows)
    return (
        df,
        df.selectExpr(*(f"{sql} AS {name}" for name, sql in aggregates.items()))
        .collect()[0]
        .asDict(),
    )


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small local DataFrame, e.g. of model coefficients, that can be read without launching tasks."""
    struct_type = StructType.fromDDL(schema)
    table = pa.table(
        {name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)}
    )
    return spark.createDataFrame(table, struct_type)


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that small stages can use otherwise idle cores."""
    get_shared_folder(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def _materialize_to_parquet(
    spark: SparkSession, rows: DataFrame, path: str
) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
