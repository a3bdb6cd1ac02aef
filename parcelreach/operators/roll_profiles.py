"""Infer the layout of an undocumented tax roll from the account numbers on the county's shapes."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelreach.functions.accounts import (
    LAYER_CODE_PATTERN,
    normalize_account_number,
    use_code,
)
from parcelreach.functions.text import trim_whitespace
from parcelreach.operators.rolls import (
    CSV_FIELDS_SQL,
    IS_REPORT_HEADER_SQL,
    REPORT_CODES_MARKERS,
)
from parcelreach.operators.skew import join_aggregate, spread
from parcelreach.workspace import checkpoint, materialize_with_metrics, snapshot

# Shorter numbers produce too many false matches.
MIN_ID_DIGITS = 5
# Land-use code format: a class letter, a digit and an optional suffix.
CODE_PATTERN = "[A-Za-z][0-9][A-Za-z]?"
# Approximate limit on the numbers that one task looks up among the known IDs.
NUMBERS_PER_TASK = 250_000

_FILE_KEY = ("src", "file_name")
_EXTENT_AGGS = ("sum(hits) AS hits", "min(start) AS start", "max(end) AS end")


def extract_known_ids(shapes: DataFrame, min_digits: int = MIN_ID_DIGITS) -> DataFrame:
    """Return each county's distinct ``account`` numbers with at least ``min_digits`` digits."""
    accounts = shapes.select("src", normalize_account_number("raw_id").alias("account"))
    return accounts.filter(f"length(account) >= {min_digits}").distinct()


def count_id_end_offsets(
    lines: DataFrame, known_ids: DataFrame, marker: str
) -> DataFrame:
    """Count known ID matches (``hits``) by county and ``end_offset`` in trimmed lines that contain ``marker``.

    To avoid searching every line for every ID, numeric tokens are pre-aggregated by value and offset. Their
    substrings with the length of any known ID are then joined to the IDs.
    """
    known_ids, metrics = materialize_with_metrics(
        known_ids, lengths="collect_set(length(account))"
    )
    marker_lines = lines.withColumn("line_text", trim_whitespace("line_text")).filter(
        F.col("line_text").contains(marker)
    )
    token_counts = (
        _extract_tokens(marker_lines, f"[0-9]{{{MIN_ID_DIGITS},}}", "src")
        .groupBy("src", "token", "start")
        .count()
    )
    substrings_sql = f"""array_distinct(flatten(transform(
        filter(array({", ".join(map(str, metrics["lengths"] or [MIN_ID_DIGITS]))}), n -> n <= length(token)),
        n -> transform(sequence(1, length(token) - n + 1), i -> substring(token, i, n)))))"""
    candidates = token_counts.selectExpr(
        "*", f"explode({substrings_sql}) AS account"
    ).filter("NOT startswith(account, '0')")
    # Splitting on an ID finds its non-overlapping matches from left to right.
    end_offsets_sql = """aggregate(slice(gaps, 1, size(gaps) - 1), array(start),
        (ends, gap) -> array_append(ends, element_at(ends, -1) + length(gap) + length(account)),
        ends -> slice(ends, 2, size(ends)))"""
    matches = candidates.join(known_ids, ["src", "account"]).selectExpr(
        "*", "split(token, account) AS gaps"
    )
    offsets = matches.selectExpr(
        "src", "count", f"explode({end_offsets_sql}) AS end_offset"
    )
    return offsets.groupBy("src", "end_offset").agg(F.expr("sum(count) AS hits"))


def infer_layouts(
    lines: DataFrame, known_ids: DataFrame, numbers_per_task: int = NUMBERS_PER_TASK
) -> DataFrame:
    """Infer the layout settings of each roll file from its contents.

    ``format`` is 'report', 'tab', 'csv' or 'fixed'. The ID position is where most of the county's known IDs occur,
    and the code position is where most lines look like a land-use code. Delimited files get the number of ``fields``
    and the zero-based indexes ``id_field`` and ``code_field``. CSV files also get the header names ``id_column`` and
    ``code_column``. Fixed-width files get zero-based, end-exclusive character spans. ``id_share`` and ``code_share``
    are the fractions of the file's records that support the inferred layout.
    """
    nonempty_lines = lines.select(*_FILE_KEY, "line_no", "line_text").filter(
        "line_text != ''"
    )
    file_formats = checkpoint(_detect_formats(nonempty_lines))
    lines_with_format = join_aggregate(
        nonempty_lines, file_formats.select("file_name", "format"), "file_name"
    )
    fields = checkpoint(_extract_delimited_cells(lines_with_format))
    fixed_width_lines = lines_with_format.filter("format = 'fixed'")

    id_candidates = fields.union(_extract_numeric_cells(fixed_width_lines)).withColumn(
        "account", normalize_account_number("token")
    )
    code_candidates = fields.union(
        _extract_tokens(fixed_width_lines, CODE_PATTERN, *_FILE_KEY).selectExpr(
            "*", "start + length(token)"
        )
    )
    codes = code_candidates.filter(use_code("token").rlike(rf"^{CODE_PATTERN}\z"))
    layouts = file_formats
    # Score by distinct IDs (room counts match only a few) and by residential codes (dominant only in the real field).
    accounts = _group_by_alignment(
        _count_known_id_matches(id_candidates, known_ids, numbers_per_task), "account"
    ).withColumn("typical", F.lit(1))
    codes = _group_by_alignment(
        codes.withColumns(
            {"is_home": use_code("token").rlike(LAYER_CODE_PATTERN), "hits": F.lit(1)}
        ),
        "is_home",
    )
    for name, scores in (
        ("id", accounts),
        ("code", codes.selectExpr("*", "if(is_home, hits, 0) AS typical")),
    ):
        layouts = layouts.join(
            _infer_field_span(scores).toDF("file_name", name), "file_name", "left"
        )
    return layouts.selectExpr(
        "src",
        "file_name",
        "format",
        "fields",
        *(
            f"if(format IN ('tab', 'csv'), {name}.start, NULL) AS {name}_field"
            for name in ("id", "code")
        ),
        *(f"get(header, {name}.start) AS {name}_column" for name in ("id", "code")),
        *(
            f"if(format = 'fixed', {name}.{bound}, NULL) AS {name}_{bound}"
            for name in ("id", "code")
            for bound in ("start", "end")
        ),
        *(
            f"least(1D, coalesce({name}.hits, 0) / records) AS {name}_share"
            for name in ("id", "code")
        ),
    )


def _extract_tokens(lines: DataFrame, pattern: str, *keep_columns: str) -> DataFrame:
    """Extract each match of ``pattern`` in ``line_text`` as a ``token`` with its zero-based ``start`` offset."""
    tokenized = lines.selectExpr(
        *keep_columns,
        f"regexp_extract_all(line_text, r'{pattern}', 0) AS token",
        f"split(line_text, r'{pattern}') AS gaps",
    )
    start_offsets_sql = """aggregate(
        transform(token, (text, i) -> length(text) + length(gaps[i + 1])), array(length(gaps[0])),
        (starts, step) -> array_append(starts, element_at(starts, -1) + step),
        starts -> slice(starts, 1, size(starts) - 1))"""
    return tokenized.selectExpr("*", f"{start_offsets_sql} AS start").selectExpr(
        *keep_columns, "inline(arrays_zip(token, start))"
    )


def _detect_formats(lines: DataFrame) -> DataFrame:
    """Detect each file's ``format``, number of ``records`` and, if applicable, number of ``fields`` and ``header``."""
    line_features = lines.selectExpr(
        "*",
        "size(split(line_text, '\\t')) AS tab_fields",
        f"{CSV_FIELDS_SQL} AS csv_cells",
    )
    file_stats = line_features.groupBy("src", "file_name").agg(
        F.expr("count(*) AS lines"),
        F.expr(f"count_if({IS_REPORT_HEADER_SQL}) AS headers"),
        F.expr("mode(tab_fields, true) AS tab_fields"),
        F.expr("mode(size(csv_cells), true) AS csv_fields"),
        F.expr("max(if(line_no = 1, csv_cells, NULL)) AS header"),
        F.expr("count_if(contains(line_text, '   ')) AS padded"),
    )
    # Names such as 'DOE, JANE' give fixed-width lines a consistent comma count too, so use padding to rule out CSV.
    format_sql = """CASE WHEN tab_fields > 1 THEN 'tab' WHEN headers > 0 THEN 'report'
        WHEN csv_fields > 1 AND size(header) = csv_fields AND 2 * padded < lines THEN 'csv' ELSE 'fixed' END"""
    return file_stats.selectExpr("*", f"{format_sql} AS format").selectExpr(
        "src",
        "file_name",
        "format",
        "CASE format WHEN 'tab' THEN tab_fields WHEN 'csv' THEN csv_fields END AS fields",
        "if(format = 'csv', header, NULL) AS header",
        "CASE format WHEN 'report' THEN headers WHEN 'csv' THEN greatest(lines - 1, 1) ELSE lines END AS records",
    )


def _extract_delimited_cells(lines: DataFrame) -> DataFrame:
    """Extract each field containing a digit as a ``token``, with its index as the span ``start`` to ``end``."""
    report_cells_sql = f"""array(
        if({IS_REPORT_HEADER_SQL}, regexp_extract(line_text, r'\\S+', 0), NULL),
        regexp_extract(line_text, r'{REPORT_CODES_MARKERS[0]}\\s*(\\w*)', 1))"""
    fields_sql = f"""CASE format WHEN 'tab' THEN split(line_text, '\\t') WHEN 'csv' THEN {CSV_FIELDS_SQL}
        WHEN 'report' THEN {report_cells_sql} END"""
    cells = lines.selectExpr(
        *_FILE_KEY, f"posexplode({fields_sql}) AS (start, token)"
    ).filter("token RLIKE '[0-9]'")
    return cells.selectExpr(*_FILE_KEY, "token", "start", "start + 1 AS end")


def _extract_numeric_cells(lines: DataFrame) -> DataFrame:
    """Extract numbers and their long prefixes and suffixes from fixed-width lines, as IDs may adjoin other fields."""
    numbers = _extract_tokens(lines, "[0-9](?:[0-9.-]*[0-9])?", *_FILE_KEY)
    with_lengths = numbers.selectExpr(
        "*",
        f"explode(sequence(least({MIN_ID_DIGITS}, length(token)), length(token))) AS size",
    )
    prefix = "struct(left(token, size) AS token, start, start + size AS end)"
    suffix = "struct(right(token, size) AS token, start + length(token) - size AS start, start + length(token) AS end)"
    # A suffix that differs from a longer one only by leading zeros would double-count the same ID.
    is_distinct_suffix = "right(token, size) RLIKE '^[1-9]' AND left(token, length(token) - size) RLIKE '[1-9]'"
    return with_lengths.selectExpr(
        *_FILE_KEY,
        f"inline(if({is_distinct_suffix}, array({prefix}, {suffix}), array({prefix})))",
    )


def _count_known_id_matches(
    candidates: DataFrame, known_ids: DataFrame, numbers_per_task: int
) -> DataFrame:
    """Count ``hits`` by position for each ``account`` known in the same county, partitioned by account.

    Numbers compress to a few bytes each, so partitions are sized by row count rather than shuffle bytes.
    """
    cells = candidates.select(*_FILE_KEY, "account", "start", "end")
    partial_counts = cells.mapInArrow(
        _count_distinct_rows, StructType([*cells.schema]).add("hits", "long")
    )
    partial_counts, metrics = materialize_with_metrics(
        partial_counts, snapshot, size="count(*)"
    )
    min_partitions = -(-metrics["size"] // numbers_per_task)
    counties_by_account = (
        spread(known_ids, "account", at_least=min_partitions)
        .groupBy("account")
        .agg(F.collect_set("src").alias("counties"))
    )
    matches = spread(partial_counts, "account", at_least=min_partitions).join(
        counties_by_account.hint("merge"), "account"
    )
    return matches.filter("array_contains(counties, src)")


def _count_distinct_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch into distinct rows with ``hits``, to avoid skew from numbers repeated on every line."""
    for batch in batches:
        counts = (
            pa.table(batch)
            .group_by(batch.column_names, use_threads=False)
            .aggregate([([], "count_all")])
        )
        yield from counts.rename_columns({"count_all": "hits"}).to_batches()


def _group_by_alignment(cells: DataFrame, key: str) -> DataFrame:
    """Aggregate cells by file, ``key`` and start or end ``edge``, since a field may be left- or right-aligned."""
    cell_edges = cells.selectExpr("*", "explode(array(start, -end)) AS edge")
    return cell_edges.groupBy("file_name", "edge", key).agg(*map(F.expr, _EXTENT_AGGS))


def _infer_field_span(aligned_cells: DataFrame) -> DataFrame:
    """Return each file's span of aligned cells at the edge with the highest total ``typical`` score."""
    edge_scores = aligned_cells.groupBy("file_name", "edge").agg(
        F.expr("sum(typical) AS typical"), *map(F.expr, _EXTENT_AGGS)
    )
    return edge_scores.groupBy("file_name").agg(
        F.expr("max_by(struct(hits, start, end), struct(typical, hits, edge))")
    )
