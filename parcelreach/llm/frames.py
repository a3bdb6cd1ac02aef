"""Shared DataFrame helpers for keys, sampling, temporary columns and shuffle cleanup."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def utf8(col_name: str) -> Column:
    """Encode a column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(col_name).cast("string").cast("binary"), F.lit(b""))


def digest(data: Column) -> Column:
    """Return the first 128 bits of the SHA-256 hash, for use as a compact join key."""
    return F.substring(F.unhex(F.sha2(data, 256)), 1, 16)


def document_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a key that distinguishes documents even if ids are null or duplicated."""
    return digest(F.concat(utf8("doc_id"), F.lit(b":"), utf8("text")))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def hash_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample up to ``size`` rows with the lowest hashes of ``key``.

    A prefilter limits the final task's input to about twice that many rows.
    """
    key_hash = F.pmod(F.xxhash64(key), 2**53)
    return (
        df.filter(key_hash < 2**53 * (2 * size + 50) / max(df.count(), 1))
        .orderBy(key_hash, *df.columns)
        .limit(size)
    )


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each result is materialized, instead of waiting for garbage collection."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)
