"""Utilities for processing text and vector columns in size-bounded Arrow batches."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from parcelreach.kernels.arrays import run_start_mask
from parcelreach.llm.frames import unique_column_name

CHUNK_BYTES = 1 << 20

_WHITESPACE_RE = re.compile(rb"\s")


class WorkerSingleton:
    """An object built lazily from broadcast data, once per Python worker, and reused across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable, source: object):
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"source": source})

    def get(self) -> Any:
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(cache["source"])
        return cache["built"]


def with_kernel_columns(
    df: DataFrame,
    kernel: Callable[..., Sequence],
    schema_ddl: str,
    *input_cols: Column,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema_ddl``. ``kernel`` takes an Arrow array per input and returns one per output field."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in pieces(
            map(pa.RecordBatch.from_struct_array, batches), piece_bytes
        ):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(kernel(*batch.columns), arrow_fields)
            ]
            yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    result_col = unique_column_name(df, "result")
    input_struct = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(input_cols))
    )
    # Mark the UDF as nondeterministic so the optimizer doesn't re-evaluate it for every filter on its result.
    result_df = df.withColumn(
        result_col, F.arrow_udf(apply_kernel, schema).asNondeterministic()(input_struct)
    )
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def pieces(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``max_bytes`` each. A row that exceeds the limit gets its own batch."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > max_bytes:
            midpoint = batch.num_rows // 2
            yield from pieces(
                [batch.slice(0, midpoint), batch.slice(midpoint)], max_bytes
            )
        elif batch.num_rows:
            yield batch


def iter_text_blocks(text: bytes, block_bytes: int = 1 << 16) -> Iterator[bytes]:
    """Split text at whitespace into blocks of about ``block_bytes``, to limit how many words are in memory at once."""
    start = 0
    while len(text) - start > 1.5 * block_bytes and (
        match := _WHITESPACE_RE.search(text, start + block_bytes)
    ):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans two batches. The input must be sorted by ``key``."""
    pending = []
    for batch in batches:
        last_group_start = int(group_offsets(batch[key].to_numpy())[-2])
        if last_group_start or (pending and pending[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def group_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    return np.append(np.flatnonzero(run_start_mask(*keys)), len(keys[0]))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_matrix(vectors: pa.Array, min_width: int = 1) -> np.ndarray:
    """Stack vectors as the rows of a matrix with at least ``min_width`` columns, zero-padding shorter vectors."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def each_list(lists: pa.ListArray) -> Iterator[np.ndarray]:
    """Iterate over a numeric Arrow list array as zero-copy NumPy views."""
    values = lists.values.to_numpy()
    return (values[start:end] for start, end in pairwise(lists.offsets.to_pylist()))
