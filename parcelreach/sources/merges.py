"""Incremental upserts and appends whose cost scales with the affected data rather than the whole table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelreach.sources.warehouse import Warehouse
from parcelreach.workspace import snapshot

BATCHES_PER_COMPACTION = 128


def upsert(
    warehouse: Warehouse,
    table: str,
    rows: DataFrame,
    keys: Sequence[str],
    cleared: DataFrame | None = None,
    partition_by: str | None = None,
    version: int | None = None,
) -> None:
    """Delete existing rows with keys in ``rows`` or ``cleared``, then insert ``rows``.

    Only affected partitions are rewritten, and a table keeps its original partitioning. The partition column must be
    a string column determined by the key and must also be present in ``cleared``. Small tables can be unpartitioned.
    Nothing is written to an existing table if the inputs are empty and no ``version`` is given.

    Streaming jobs pass the batch ID as ``version``. If the latest version is replayed after a restart, it is skipped.
    """
    if _is_replayed_batch(warehouse, table, version):
        return
    if not warehouse.has(table):
        warehouse.replace(table, rows, version, partition_by=partition_by)
        return
    partition_col = warehouse.layout(table).partition_by
    rows = keys_df = snapshot(rows)
    if cleared is not None:
        columns = [name for name in rows.columns if name in (*keys, partition_col)]
        keys_df = snapshot(
            rows.select(columns).union(cleared.select(columns)).distinct()
        )
    if version is None and keys_df.isEmpty():
        return
    affected_partitions = get_partition_values(keys_df, partition_col)
    merged_df = _null_safe_join(
        warehouse.read(table, affected_partitions), keys_df, keys, "left_anti"
    ).unionByName(rows)
    if partition_col:
        warehouse.extend(table, merged_df, affected_partitions, version)
    else:
        warehouse.replace(table, merged_df, version)


def lookup(
    warehouse: Warehouse, table: str, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows matching the keys in ``keys_df``, reading only their partitions. ``keys_df`` must be a snapshot."""
    table_df = warehouse.read(
        table, get_partition_values(keys_df, warehouse.layout(table).partition_by)
    )
    return _null_safe_join(table_df, keys_df, keys, "left_semi")


def append_partials(
    warehouse: Warehouse,
    table: str,
    partials_df: DataFrame,
    reduce_fn: Callable[[DataFrame], DataFrame],
    version: int,
    batches_per_compaction: int = BATCHES_PER_COMPACTION,
) -> None:
    """Append a batch's partial aggregates to a table that is merged on read with ``reduce_fn``.

    Use this when a batch's keys are spread across the whole table. Each batch writes only its own rows, apart from
    a periodic compaction that keeps the file count low.
    """
    if _is_replayed_batch(warehouse, table, version):
        return
    if not warehouse.has(table):
        warehouse.replace(table, partials_df, version)
    elif version % batches_per_compaction:
        warehouse.extend(table, partials_df, version=version)
    else:
        warehouse.replace(
            table, reduce_fn(warehouse.read(table).unionByName(partials_df)), version
        )


def get_partition_values(
    rows: DataFrame, partition_col: str | None
) -> list[str | None] | None:
    """Collect the distinct partition values, or return None if there is no partition column.

    Collecting is safe because the cardinality is bounded by the number of counties or map regions.
    """
    return partition_col and [
        value for (value,) in rows.select(partition_col).distinct().collect()
    ]


def _is_replayed_batch(warehouse: Warehouse, table: str, version: int | None) -> bool:
    latest_version = warehouse.next_version(table) - 1
    if version is not None and version < latest_version:
        raise ValueError(
            f"Table {table!r} is past version {version}: its stream lost its progress or is another's."
        )
    return version == latest_version


def _null_safe_join(
    table_df: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on a struct of the key columns so that nulls compare equal."""
    join_key = F.struct(*keys).alias("_key")
    return (
        table_df.select("*", join_key)
        .join(keys_df.select(join_key), "_key", how)
        .drop("_key")
    )
