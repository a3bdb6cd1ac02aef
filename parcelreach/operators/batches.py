"""Run Python functions over Arrow batches, in chunks small enough to bound task memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The input row index for each output row, and the new output columns.
Expansion = tuple[np.ndarray, dict[str, pa.Array]]

# Kernels allocate arrays many times the size of their input, up to quadratic size for jagged polygons.
_MAX_KERNEL_BYTES = 1 << 20
_MAX_KERNEL_SQUARED_BYTES = 1 << 32
_MAX_OUTPUT_BYTES = 1 << 20
# Rows use far more memory as Python objects than in Arrow, so limit how many are held at once.
_PYTHON_CHUNK_ROWS = 128


def apply_kernel(
    kernel: Callable[..., pa.Array], result_type: str, *columns: Column | str
) -> Column:
    """Apply ``kernel`` to the given columns as an Arrow UDF."""

    def run(*arrays: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(arrays), names=[str(i) for i in range(len(arrays))]
        )
        return pa.concat_arrays(
            [kernel(*chunk.columns) for chunk in _split_batch(batch, batch.num_rows)]
        )

    return F.arrow_udf(run, result_type)(*columns)


def expand_rows(
    rows: DataFrame,
    kernel: Callable[[pa.RecordBatch], Expansion],
    keep: Sequence[str],
    added: str,
    max_rows: int = 512,
) -> DataFrame:
    """Expand each row into zero or more rows with the ``keep`` columns and those in the DDL schema ``added``."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch(batch, max_rows):
                source_indices, columns = kernel(chunk)
                yield pa.record_batch(
                    {name: chunk[name].take(source_indices) for name in keep} | columns
                )

    return rows.mapInArrow(process_batches, _schema(rows, keep, added))


def map_rows(
    rows: DataFrame,
    convert: Callable[[Iterator[dict]], Iterable[dict]],
    keep: Sequence[str],
    added: str,
) -> DataFrame:
    """Apply ``convert`` to each partition's rows, which describe files or file ranges, and stream the output.

    Each yielded row has the ``keep`` columns and a subset of those in the DDL schema ``added``.
    """
    schema = _schema(rows, keep, added)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in convert(iter_row_dicts(batches)):
            buffer.append(row)
            buffer_bytes += sum(
                len(value) if isinstance(value, bytes | str) else 64
                for value in row.values()
            )
            if buffer_bytes > _MAX_OUTPUT_BYTES or len(buffer) == _PYTHON_CHUNK_ROWS:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return rows.mapInArrow(process_batches, schema)


def stream_rows(
    rows: DataFrame,
    expand: Callable[[dict], Iterable[dict[str, pa.Array]]],
    keep: Sequence[str],
    added: str,
) -> DataFrame:
    """Like ``expand_rows``, but for high fan-out: ``expand`` yields each row's output columns in chunks."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, row in enumerate(iter_row_dicts([batch])):
                for chunk in map(pa.record_batch, expand(row)):
                    passthrough = batch.select(keep).take(
                        np.full(chunk.num_rows, row_idx)
                    )
                    yield pa.record_batch(
                        [*passthrough.columns, *chunk.columns],
                        [*keep, *chunk.column_names],
                    )

    return rows.mapInArrow(process_batches, _schema(rows, keep, added))


def iter_row_dicts(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate over the batches' rows as dicts, converting one small chunk at a time."""
    return (
        row
        for batch in batches
        for chunk in _split_batch(batch, _PYTHON_CHUNK_ROWS)
        for row in chunk.to_pylist()
    )


def _schema(rows: DataFrame, keep: Sequence[str], added: str) -> StructType:
    return StructType(
        [*(rows.schema[name] for name in keep), *StructType.fromDDL(added)]
    )


def _split_batch(batch: pa.RecordBatch, max_rows: int) -> Iterator[pa.RecordBatch]:
    num_rows, num_bytes = batch.num_rows, batch.nbytes
    if num_rows <= 1 or (
        num_rows <= max_rows
        and num_bytes <= _MAX_KERNEL_BYTES
        and num_bytes * num_bytes <= _MAX_KERNEL_SQUARED_BYTES * num_rows
    ):
        yield batch
    else:
        yield from _split_batch(batch.slice(0, num_rows // 2), max_rows)
        yield from _split_batch(batch.slice(num_rows // 2), max_rows)
