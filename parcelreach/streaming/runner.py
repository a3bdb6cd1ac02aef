"""Runner for streaming queries that write to warehouse tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from parcelreach.sources.warehouse import Warehouse
from parcelreach.workspace import temporary_snapshots


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    table: str,
    write_batch: Callable[[DataFrame, int], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch of new or updated rows and its batch ID.

    With an ``interval`` such as '1 minute', the query keeps running; otherwise it processes the available data and
    stops. The checkpoint is stored in the warehouse, so a restarted query resumes where it left off. The last batch
    may be replayed after a restart, so ``write_batch`` must be idempotent.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch to evaluate it exactly once and read it back in a session with adaptive execution.
        with temporary_snapshots(warehouse.spark) as materialize:
            write_batch(materialize(batch), batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=warehouse.path(f"streams/{table}"))
