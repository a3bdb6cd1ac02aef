"""Runnable jobs and queries that combine sources, operators and sinks."""

from importlib import resources


def duckdb_sql(query_name: str) -> str:
    """Return a query's equivalent DuckDB SQL over the input tables. Only available for queries expressible in SQL."""
    return (
        resources.files(__name__)
        .joinpath(f"{query_name}.sql")
        .read_text(encoding="utf-8")
    )
