"""Python tasks materialize only a few rows as objects at a time, regardless of batch size."""

import tracemalloc
from collections import deque
from unittest import mock

import pyarrow as pa
import pytest

from parcelreach.operators.batches import map_rows, stream_rows
from parcelreach.sources.files import write_files


def measure_peak_memory(spark, step, batch):
    """Return the peak memory used by Python objects while the task for ``step`` processes one batch."""
    df = spark.createDataFrame(pa.table(batch.slice(0, 1)))
    with mock.patch.object(type(df), "mapInArrow") as mock_map_in_arrow:
        step(df)
    tracemalloc.start()
    try:
        deque(mock_map_in_arrow.call_args.args[0](iter([batch])), maxlen=0)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(
    "step",
    [
        lambda df: map_rows(df, iter, ["part"], "problem string"),
        lambda df: stream_rows(df, lambda row: (), ["part"], "problem string"),
    ],
    ids=["map_rows", "stream_rows"],
)
def test_nested_rows_are_processed_with_bounded_memory(spark, step):
    batch = pa.record_batch(
        {"part": [{"uri": f"{i:500}", "size": i} for i in range(10_000)]}
    )
    assert measure_peak_memory(spark, step, batch) < batch.nbytes / 4


def test_write_files_does_not_copy_batch(spark, tmp_path):
    batch = pa.record_batch(
        {"file_name": ["a.zip"] * 2000, "line": [b"z" * 5000] * 2000}
    )

    def step(df):
        write_files(df.selectExpr("*", "0 AS position"), str(tmp_path), line_end="")

    assert measure_peak_memory(spark, step, batch) < batch.nbytes / 4
    assert (tmp_path / "a.zip").stat().st_size == 2000 * 5000
