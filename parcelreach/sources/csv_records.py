"""Split CSV files with multiline quoted fields into records, using multiple tasks per file.

Whether a line starts inside quotes depends on all preceding lines. However, each line applies one of three transitions
to the quote state: it preserves it, toggles it, or resets it to a constant. The state is therefore the value of the
last reset plus the parity of the toggles since. This prefix sum is computed within each file block, then across blocks.
Unlike a plain quote count, it is robust to a stray quote in an unquoted field.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelreach.functions.evaluation import evaluate_columns_once
from parcelreach.workspace import snapshot

_UNCLOSED_QUOTED_FIELD = '"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES = (
    rf'\A(?:(?:{_UNCLOSED_QUOTED_FIELD}"|(?!"))[^,]*+,)*+{_UNCLOSED_QUOTED_FIELD}\z'
)
# The quote state at the end of a line, indexed by the state at its start (0 = outside quotes, 1 = inside).
_QUOTE_TRANSITION = f"""if(contains(line, '"'),
    array(int(line RLIKE r'{_ENDS_IN_QUOTES}'), int('"' || line RLIKE r'{_ENDS_IN_QUOTES}')),
    array(0, 1))"""


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the text of each ``record`` with its file-order sort key ``place``, skipping headers and empty lines."""
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS position",
        "value AS line",
    )
    lines = lines.select("*", evaluate_columns_once(effect=F.expr(_QUOTE_TRANSITION)))
    lines = snapshot(_with_prefix_transition(lines, "uri, block", "position"))
    blocks = lines.groupBy("uri", "block").agg(
        F.expr("max_by(transform(before, state -> effect[state]), position) AS effect"),
        F.expr("min(position) FILTER (WHERE line != '') AS first"),
    )
    is_header_block = "count(first) OVER (PARTITION BY uri ORDER BY block) = 1"
    blocks = _with_prefix_transition(blocks, "uri", "block").selectExpr(
        "uri",
        "block",
        "before[0] AS entry",
        f"if({is_header_block}, first, NULL) AS header",
    )
    flagged_lines = lines.join(snapshot(blocks), ["uri", "block"]).selectExpr(
        "struct(uri, block, position) AS place",
        "position <=> header AS is_header",
        "before[entry] = 0 AS opens",
        "effect[before[entry]] = 0 AS closes",
        "line AS record",
    )
    # Merging within blocks leaves at most two incomplete fragments per block.
    fragments = snapshot(
        _merge_fragments(
            flagged_lines.filter("NOT (opens AND closes)"), "place.uri, place.block"
        )
    )
    cross_block_records = _merge_fragments(
        fragments.filter("NOT (opens AND closes)"), "place.uri"
    )
    records = (
        flagged_lines.union(fragments)
        .filter("opens AND closes")
        .union(cross_block_records)
    )
    return records.filter("NOT is_header AND record != ''").select("place", "record")


def _with_prefix_transition(
    df: DataFrame, partition_by: str, order_by: str
) -> DataFrame:
    """Add ``before``, the composition of the ``effect`` transitions of all preceding rows in the window."""
    window_spec = f"PARTITION BY {partition_by} ORDER BY {order_by}"
    preceding_window = f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    with_toggle_count = df.selectExpr(
        "*", f"count_if(effect[0] > effect[1]) OVER ({window_spec}) AS swaps"
    )
    with_last_reset = with_toggle_count.selectExpr(
        "*",
        f"last(if(effect[0] = effect[1], effect[0] + swaps, NULL), true) OVER ({preceding_window}) AS anchor",
    )
    state_expr = (
        "int((coalesce(anchor, start) + swaps - int(effect[0] > effect[1])) % 2)"
    )
    return with_last_reset.selectExpr(
        *df.columns, f"transform(array(0, 1), start -> {state_expr}) AS before"
    )


def _merge_fragments(fragments: DataFrame, partition_by: str) -> DataFrame:
    """Concatenate each fragment that starts a record with its continuation fragments."""
    record_number_expr = (
        f"count_if(opens) OVER (PARTITION BY {partition_by} ORDER BY place)"
    )
    agg_exprs = (
        "min(place) AS place",
        "any(is_header) AS is_header",
        "any(opens) AS opens",
        "any(closes) AS closes",
        "array_join(sort_array(collect_list(struct(place, record))).record, '\\n') AS record",
    )
    with_record_key = fragments.selectExpr(
        "*", f"struct({partition_by}, {record_number_expr} AS number) AS owner"
    )
    return with_record_key.groupBy("owner").agg(*map(F.expr, agg_exprs)).drop("owner")
