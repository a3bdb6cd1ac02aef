"""Bucketed tables, which Spark joins on their bucket key without shuffling either side.

Spark reads bucketing metadata only from its catalog. Tables are registered there as external, so the warehouse still
owns the files, and a new session needs no metastore to find them again.
"""

import re
import uuid
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelreach.operators.skew import spread

# Config key and default value for the target number of rows per bucket in a new table.
ROWS_PER_BUCKET = ("spark.parcelreach.warehouse.rowsPerBucket", "2000000")

_MIN_ROWS = 50_000


class Buckets(NamedTuple):
    """A bucket spec: each partition is hashed by ``key`` into ``files`` buckets, each sorted by ``key``."""

    key: str
    files: int

    @classmethod
    def sized(cls, spark: SparkSession, key: str, row_count: int) -> "Buckets":
        """Size the spec for ``row_count``, up to Spark's limit, with at least one bucket per core unless they'd be tiny."""
        min_buckets = min(spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS)
        target_buckets = max(
            1 + row_count // int(spark.conf.get(*ROWS_PER_BUCKET)), min_buckets
        )
        return cls(
            key,
            min(
                target_buckets,
                int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
            ),
        )

    def write(self, df: DataFrame, partition_by: str, output_dir: str) -> None:
        """Write one file per partition and bucket to a new directory."""
        table_name = f"parcelreach_{uuid.uuid4().hex}"
        repartitioned = spread(df, partition_by, F.pmod(F.hash(self.key), self.files))
        writer = repartitioned.write.bucketBy(self.files, self.key).sortBy(self.key)
        writer.saveAsTable(
            table_name, "parquet", partitionBy=partition_by, path=output_dir
        )
        df.sparkSession.sql(f"DROP TABLE {table_name}")

    def read(
        self,
        spark: SparkSession,
        schema: StructType,
        partition_by: str,
        version_dir: str,
        partition_dirs: Mapping[str, str],
    ) -> DataFrame:
        """Register and read the table version written to ``version_dir``, with its partitions at ``partition_dirs``."""
        table_name = f"parcelreach_{uuid.uuid5(uuid.NAMESPACE_URL, version_dir).hex}"
        spark.sql(
            f"""
            CREATE TABLE IF NOT EXISTS {table_name} ({schema.toDDL()}) USING parquet PARTITIONED BY ({partition_by})
            CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.files} BUCKETS LOCATION {_quote_sql_string(version_dir)}"""
        )
        if partition_dirs:
            partition_specs = (
                f"PARTITION ({partition_by} = {_quote_sql_string(value)}) LOCATION {_quote_sql_string(path)}"
                for value, path in partition_dirs.items()
            )
            spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partition_specs)}"
            )
        return spark.table(table_name)


def _quote_sql_string(text: str) -> str:
    return "'" + re.sub(r"['\\$]", lambda match: rf"\u{ord(match[0]):04x}", text) + "'"
