"""Skew-resistant joins and aggregations for data with hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelreach.workspace import materialize_with_metrics, snapshot


def join_aggregate(
    rows: DataFrame, aggregated: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate on its grouping key, as a skew-safe alternative to a window over that key.

    A window would send all rows of a hot key to one task. Adaptive query execution (AQE) can split a skewed join
    partition, but only if both sides come directly from a shuffle. The aggregate's keys are therefore passed through
    a generator, which hides their existing partitioning from the planner and forces a new shuffle.
    """
    keys = [on] if isinstance(on, str) else list(on)
    keys_sql = ", ".join(keys)
    return rows.join(
        aggregated.selectExpr(
            f"inline(array(struct({keys_sql})))", f"* EXCEPT ({keys_sql})"
        ),
        keys,
        how,
    )


def compute_salt_counts(
    rows: DataFrame, keys: Sequence[str], rows_per_slice: int
) -> DataFrame:
    """Compute the number of salt buckets (``slices``) per key, targeting ``rows_per_slice`` rows per bucket."""
    return rows.groupBy(*keys).agg(
        F.expr(f"int(ceil(count(*) / {rows_per_slice})) AS slices")
    )


def with_salt(
    rows: DataFrame, salt_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the salt column ``slice``. The salt is hash-based, so it is deterministic across task retries."""
    salt = F.pmod(F.xxhash64(*rows.columns), F.expr("coalesce(slices, 1)")).cast("int")
    hot_keys = salt_counts.filter("slices > 1").select(*keys, "slices")
    return (
        join_aggregate(rows, hot_keys, keys, "left")
        .withColumn("slice", salt)
        .drop("slices")
    )


def explode_salts() -> Column:
    """Replicate a row for each ``slice`` from 0 to ``slices - 1``, to join with rows salted by ``with_salt``."""
    return F.expr("explode(sequence(0, slices - 1)) AS slice")


def salt_join_inputs(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], rows_per_slice: int
) -> tuple[DataFrame, DataFrame]:
    """Salt hot keys in ``rows`` and replicate them in ``other`` for a many-to-many join on ``keys`` and ``slice``.

    AQE detects skew from a task's input size, so it misses keys with few input rows but a large join fan-out.
    """
    hot_keys = snapshot(
        compute_salt_counts(rows, keys, rows_per_slice).filter("slices > 1")
    )
    replicated = (
        other.join(hot_keys, list(keys), "left")
        .fillna({"slices": 1})
        .select("*", explode_salts())
    )
    return with_salt(rows, hot_keys, keys), replicated.drop("slices")


def salted_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], rows_per_slice: int
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys in ``rows`` into buckets of about ``rows_per_slice`` rows."""
    rows, other = salt_join_inputs(rows, other, keys, rows_per_slice)
    return spread(rows, *keys, "slice").join(other, [*keys, "slice"]).drop("slice")


def in_blocks(
    rows: DataFrame, rows_per_block: int, *order_by: Column | str
) -> DataFrame:
    """Range-partition rows by ``order_by`` and add the partition ID as ``block``.

    Targets at least one partition per core and at most about ``rows_per_block`` rows per partition.
    """
    materialized, metrics = materialize_with_metrics(rows, snapshot, size="count(*)")
    num_blocks = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        -(-metrics["size"] // rows_per_block),
    )
    return snapshot(
        materialized.repartitionByRange(num_blocks, *order_by).withColumn(
            "block", F.spark_partition_id()
        )
    )


def with_row_number(rows: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based row number in the current row order, using per-partition offsets."""
    materialized = snapshot(
        rows.selectExpr(
            "*",
            "spark_partition_id() AS _block",
            "monotonically_increasing_id() AS _id",
        )
    )
    partition_stats = materialized.groupBy("_block").agg(
        F.min("_id").alias("first"), F.count("*").alias("size")
    )
    offsets = partition_stats.selectExpr(
        "_block", "sum(size) OVER (ORDER BY _block) - size - first + 1 AS _shift"
    )
    numbered = materialized.join(snapshot(offsets), "_block").withColumn(
        output_col, F.expr("_id + _shift")
    )
    return numbered.drop("_block", "_id", "_shift")


def spread(rows: DataFrame, *by: Column | str, at_least: int = 1) -> DataFrame:
    """Hash-partition rows before a step with a high per-row cost.

    AQE sizes partitions by bytes and would otherwise coalesce them into a few slow tasks. The partition count is the
    maximum of the default parallelism, ``spark.sql.shuffle.partitions`` (if explicitly set) and ``at_least``.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    return rows.repartition(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions, at_least), *by
    )
