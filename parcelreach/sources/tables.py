"""Readers for the raw input tables, stored as Parquet in a single folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelreach.schemas import ARCHIVED_PROJECTIONS, INPUT_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``data_dir/name.parquet`` with its declared schema, adding ``projections`` for ``source_archives``."""
    df = spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return (
        df.withColumn("projections", F.lit(ARCHIVED_PROJECTIONS))
        if name == "source_archives"
        else df
    )


def stream_table(
    spark: SparkSession, landing_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream table ``name`` from the Parquet files that arrive in ``landing_dir``."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(landing_dir)
