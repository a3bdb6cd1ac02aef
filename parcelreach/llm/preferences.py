"""Preference pair formatting for training, as in Rafailov et al., "Direct Preference Optimization" (2023).

Implemented entirely with Spark SQL expressions; no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelreach.functions.evaluation import evaluate_columns_once
from parcelreach.operators.skew import join_aggregate
from parcelreach.workspace import snapshot


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering chat turns. Defaults to ChatML.

    Each turn is rendered as ``opening``, role, ``after_role``, text, ``closing`` and ``separator``, in that order.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"


def format_preferences(
    chosen_df: DataFrame,
    rejected_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render each pair's common prefix as ``prompt`` and the remaining turns as chosen and rejected completions.

    Both inputs have one row per turn: ``conv_id``, ``turn`` (zero-based index), ``role`` and ``text``. The output has
    ``conv_id``, ``part``, ``prompt_turns``, ``prompt``, the ``chosen`` and ``rejected`` completions, and their loss
    masks. A mask lists end-exclusive code point spans covering the text and closing marker of each turn of the trained
    role. Concatenating the prompt and a completion gives the fully rendered conversation for that side.

    By default, each pair produces one row with ``part`` 0. Set ``turns_per_part`` to split it into consecutive rows of
    at most that many turns, so row and task sizes stay bounded regardless of conversation length.

    Identical sides produce empty completions, and a missing side produces an empty prompt. Null text is treated as
    empty, a null role becomes ``unknown``, and a null turn sorts first. Rows are deduplicated, and distinct rows with
    the same turn number are ordered by role and text. Rows with a null ``conv_id`` are dropped. Other columns are
    ignored, and empty inputs produce empty output.
    """
    turns_df = _normalize_turns(chosen_df, is_chosen=True).union(
        _normalize_turns(rejected_df, is_chosen=False)
    )
    turns_df = (
        _with_part_number(turns_df, turns_per_part)
        if turns_per_part
        else turns_df.selectExpr("*", "0L AS part")
    )
    parts_df = turns_df.groupBy("conv_id", "part").agg(
        F.expr("sort_array(collect_set(message) FILTER (WHERE is_chosen)) AS chosen"),
        F.expr(
            "sort_array(collect_set(message) FILTER (WHERE NOT is_chosen)) AS rejected"
        ),
    )
    turn_matches_expr = (
        "zip_with(chosen, rejected, (a, b) -> a.role <=> b.role AND a.text <=> b.text)"
    )
    prefix_length = F.expr(
        f"int(array_position({turn_matches_expr} || array(false), false) - 1)"
    )
    parts_df = parts_df.select("*", evaluate_columns_once(shared=prefix_length))
    if turns_per_part:
        # Exclude matching turns from the prompt once an earlier part has diverged.
        diverged_by_conv = parts_df.filter(
            "shared < greatest(size(chosen), size(rejected))"
        ).groupBy("conv_id")
        parts_df = join_aggregate(
            parts_df,
            diverged_by_conv.agg(F.min("part").alias("diverged")),
            "conv_id",
            "left",
        )
        parts_df = parts_df.withColumn(
            "shared", F.expr("if(part > diverged, 0, shared)")
        )

    completions = {
        side: F.expr(f"slice({side}, shared + 1, size({side}))")
        for side in ("chosen", "rejected")
    }
    return parts_df.select(
        "conv_id",
        "part",
        F.col("shared").alias("prompt_turns"),
        _render_messages(F.expr("slice(chosen, 1, shared)"), template).alias("prompt"),
        *(
            _render_messages(messages, template).alias(side)
            for side, messages in completions.items()
        ),
        *(
            _loss_mask(messages, template).alias(f"{side}_mask")
            for side, messages in completions.items()
        ),
    )


def _normalize_turns(turns_df: DataFrame, is_chosen: bool) -> DataFrame:
    return turns_df.filter("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        "struct(turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text) AS message",
        f"{is_chosen} AS is_chosen",
    )


def _with_part_number(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Deduplicate turns and add a ``part`` column.

    Turns are numbered using per-partition offsets, so one side of a conversation can span multiple tasks.
    """
    key_cols = ["conv_id", "is_chosen"]
    position_exprs = (
        "spark_partition_id() AS block",
        "monotonically_increasing_id() AS position",
    )
    sorted_df = snapshot(
        turns_df.distinct()
        .orderBy(*key_cols, "message")
        .selectExpr("*", *position_exprs)
    )
    offsets_df = sorted_df.groupBy(*key_cols, "block").agg(
        F.min("position").alias("first"), F.count("*").alias("size")
    )
    offsets_df = offsets_df.selectExpr(
        "*",
        "sum(size) OVER (PARTITION BY conv_id, is_chosen ORDER BY block) - size AS before",
    )
    part_expr = f"(before + position - first) div {turns_per_part} AS part"
    return sorted_df.join(offsets_df, [*key_cols, "block"]).selectExpr(
        *turns_df.columns, part_expr
    )


def _render_messages(messages: Column, template: ChatTemplate) -> Column:
    def render_turn(message: Column) -> Column:
        header = F.lit(template.opening), message["role"], F.lit(template.after_role)
        return F.concat(
            *header, message["text"], F.lit(template.closing + template.separator)
        )

    return F.array_join(F.transform(messages, render_turn), "")


def _loss_mask(messages: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = (
            acc["at"]
            + F.length(message["role"])
            + len(template.opening + template.after_role)
        )
        end = start + F.length(message["text"]) + len(template.closing)
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(
            message["role"] == template.trained_role, extended_spans
        ).otherwise(acc["spans"])
        return F.struct(
            (end + len(template.separator)).alias("at"), spans.alias("spans")
        )

    initial_acc = F.expr(
        "CAST(struct(0, array()) AS struct<at: long, spans: array<struct<start: long, end: long>>>)"
    )
    return F.aggregate(messages, initial_acc, accumulate_spans)["spans"]
