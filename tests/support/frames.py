"""Helpers for creating small DataFrames and comparing results."""

import math
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelreach.schemas import INPUT_SCHEMAS


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. ``schema`` is a DDL string or the name of an input table."""
    struct_type = StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def plain(value):
    """Recursively convert Rows and dicts to tuples, and normalize datetimes to UTC."""
    if isinstance(value, dict):
        value = tuple(value.values())
    if isinstance(value, tuple):
        return tuple(map(plain, value))
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return list(map(plain, value)) if isinstance(value, list) else value


def assert_rows_equal(actual, expected, relative=1e-9, absolute=1e-18):
    """Assert that the rows match in any order, comparing floats within the given tolerances."""
    actual_rows, expected_rows = (
        sorted(
            map(plain, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            row, expected_row, relative, absolute
        ), f"{row} != {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _row_sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [_format_for_sort(value) for value in row]


def _format_for_sort(value):
    if isinstance(value, list | tuple):
        return " ".join(map(_format_for_sort, value[:2]))
    return f"{value:.9g}" if isinstance(value, float) else repr(value)


def _is_close(a, b, relative, absolute):
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(
            _is_close(x, y, relative, absolute) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=relative, abs_tol=absolute) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
