"""Streaming aggregations over the provider response log.

Responses can be logged days late and must still be counted, so these streams set no watermark. Their state holds
the response IDs seen so far, which ``build_session`` keeps on disk in RocksDB. A micro-batch's keys are spread across
the whole table, so each batch appends partial aggregates, and the ``read_current_`` functions merge them on read.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelreach.operators.isochrones import CAMPUS_ID_COLUMNS
from parcelreach.operators.providers import REQUEST_KEY, with_response_polygon
from parcelreach.sources.merges import append_partials
from parcelreach.sources.warehouse import Warehouse
from parcelreach.streaming.runner import start

REQUESTS = "requests"
PROVIDER_HEALTH = "provider_health"
RETRY_SESSIONS = "retry_sessions"
SESSION_GAP_SECONDS = 600


def track_requests(
    responses: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Stream each request's response count and earliest response with a polygon to ``requests``."""
    value_exprs = "1L AS replies", "struct(received_at, response_id, geom) AS winner"
    deduplicated_df = _deduplicate_replies(
        responses.dropna(subset=list(CAMPUS_ID_COLUMNS)), *REQUEST_KEY, *value_exprs
    )
    return _start_aggregation_stream(
        deduplicated_df, warehouse, REQUESTS, _aggregate_by_request, interval
    )


def read_current_requests(warehouse: Warehouse) -> DataFrame:
    """Read and merge the per-request partial aggregates written by ``track_requests``."""
    return _aggregate_by_request(warehouse.read(REQUESTS)).select(
        *REQUEST_KEY, "replies", "winner.response_id", "winner.geom"
    )


def track_provider_health(
    responses: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Stream response, failure, throttling and polygon counts per provider and UTC hour to ``provider_health``."""
    count_exprs = (
        "1L AS replies",
        "bigint(NOT http_status <=> 200) AS failed",
        "bigint(http_status <=> 429) AS throttled",
        "bigint(geom IS NOT NULL) AS polygons",
    )
    hour_expr = f"timestamp_seconds({_slot(3600)} * 3600) AS hour_start"
    deduplicated_df = _deduplicate_replies(
        responses, "provider", hour_expr, *count_exprs
    )
    return _start_aggregation_stream(
        deduplicated_df, warehouse, PROVIDER_HEALTH, _aggregate_by_hour, interval
    )


def read_current_provider_health(warehouse: Warehouse) -> DataFrame:
    """Read and merge the hourly partial aggregates written by ``track_provider_health``."""
    return _aggregate_by_hour(warehouse.read(PROVIDER_HEALTH))


def track_retry_sessions(
    responses: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Stream each request's sessions (runs of responses at most ten minutes apart) to ``retry_sessions``.

    Spark's session windows don't support update mode, and a late response may bridge two stored sessions. Each
    micro-batch therefore writes its own sessions, which are merged on read.
    """
    span_exprs = (
        "received_at AS started_at",
        "received_at AS ended_at",
        "1L AS replies",
        "geom IS NOT NULL AS succeeded",
    )
    deduplicated_df = _deduplicate_replies(
        responses.dropna(subset=list(CAMPUS_ID_COLUMNS)), *REQUEST_KEY, *span_exprs
    )
    return _start_aggregation_stream(
        deduplicated_df, warehouse, RETRY_SESSIONS, _sessionize, interval
    )


def read_current_retry_sessions(warehouse: Warehouse) -> DataFrame:
    """Read and merge the partial sessions written by ``track_retry_sessions``."""
    return _sessionize(warehouse.read(RETRY_SESSIONS))


def merge_sessions(spans: DataFrame) -> DataFrame:
    """Merge each request's time spans that overlap or are at most ``SESSION_GAP_SECONDS`` apart."""
    window_spec = f"PARTITION BY {', '.join(REQUEST_KEY)} ORDER BY started_at"
    previous_end_expr = f"max(ended_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged_df = spans.selectExpr(
        "*",
        f"unix_micros(started_at) - unix_micros({previous_end_expr}) > {SESSION_GAP_SECONDS}e6 AS opens",
    )
    return _merge_spans_by(
        flagged_df.selectExpr("*", f"count_if(opens) OVER ({window_spec}) AS session"),
        "session",
    )


def _start_aggregation_stream(
    responses: DataFrame,
    warehouse: Warehouse,
    table: str,
    aggregate: Callable[[DataFrame], DataFrame],
    interval: str | None,
) -> StreamingQuery:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_partials(warehouse, table, aggregate(batch_df), aggregate, batch_id)

    return start(responses, warehouse, table, write_batch, interval)


def _aggregate_by_request(rows: DataFrame) -> DataFrame:
    earliest_expr = "min_by(winner, if(winner.geom IS NULL, NULL, struct(winner.received_at, winner.response_id))) AS winner"
    return rows.groupBy(*REQUEST_KEY).agg(
        F.expr("sum(replies) AS replies"), F.expr(earliest_expr)
    )


def _aggregate_by_hour(rows: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(column).alias(column)
        for column in ("replies", "failed", "throttled", "polygons")
    )
    return rows.groupBy("provider", "hour_start").agg(*sum_exprs)


def _sessionize(spans: DataFrame) -> DataFrame:
    # Spans starting in the same time bucket always share a session, so pre-aggregating bounds the rows per hot key.
    return merge_sessions(
        _merge_spans_by(spans, _slot(SESSION_GAP_SECONDS, "started_at"))
    )


def _merge_spans_by(spans: DataFrame, group_expr: str) -> DataFrame:
    agg_exprs = (
        "min(started_at) AS started_at",
        "max(ended_at) AS ended_at",
        "sum(replies) AS replies",
        "any(succeeded) AS succeeded",
    )
    return (
        spans.groupBy(*REQUEST_KEY, F.expr(f"{group_expr} AS burst"))
        .agg(*map(F.expr, agg_exprs))
        .drop("burst")
    )


def _slot(bucket_seconds: int, timestamp_column: str = "received_at") -> str:
    """Return SQL for a time bucket index, counted from the epoch to be independent of the Spark session time zone."""
    return f"floor(unix_seconds({timestamp_column}) / {bucket_seconds})"


def _deduplicate_replies(responses: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate responses by ``response_id``. Response bodies are decoded and dropped before the shuffle."""
    return (
        with_response_polygon(responses)
        .selectExpr("response_id", *columns)
        .dropDuplicates(["response_id"])
    )
