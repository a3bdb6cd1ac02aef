"""Test each query that has an equivalent SQL statement against that statement's result in DuckDB."""

from importlib import resources

import duckdb
import pytest

from parcelreach import plans
from parcelreach.cli import get_named_queries
from parcelreach.schemas import INPUT_SCHEMAS
from tests.support.frames import assert_rows_equal

SQL_STATEMENT_NAMES = sorted(
    file.name.removesuffix(".sql")
    for file in resources.files(plans).iterdir()
    if file.name.endswith(".sql")
)


@pytest.mark.parametrize("name", SQL_STATEMENT_NAMES)
def test_query_matches_duckdb_sql(spark, town, sample_root, name):
    for folder in (town, str(sample_root / "sf0.01")):
        conn = duckdb.connect()
        for table in INPUT_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
            )
        expected = conn.sql(plans.duckdb_sql(name))
        actual = get_named_queries()[name](spark, folder)
        assert actual.columns == list(expected.columns)
        assert_rows_equal(actual, expected.fetchall(), relative=0)
