"""The chat turns in these tests are synthetic."""

import re
from random import Random

from parcelreach.llm.preferences import format_preferences
from parcelreach.workspace import create_local_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def render_chat(messages):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages)


def table(spark, conversations):
    rows = [
        (i, turn, *message)
        for i, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]
    return create_local_df(spark, rows[::-1], TURNS_SCHEMA)


def test_parts_concatenate_to_common_prefix_and_masked_completions(spark):
    rng = Random(10)
    choices = [
        (role, text) for role in ("user", "assistant") for text in ("yes", "😀 é\n", "")
    ]
    chosen = [rng.choices(choices, k=rng.randint(0, 12)) for _ in range(200)] + [
        [("assistant", "x" * 500_000)]
    ]
    truncated = (messages[: rng.randint(0, 30)] for messages in chosen)
    rejected = [
        [m if rng.random() < 0.85 else rng.choice(choices) for m in messages]
        for messages in truncated
    ]
    rows = sorted(
        format_preferences(
            table(spark, chosen), table(spark, rejected), turns_per_part=4
        ).collect()
    )
    for i, pair in enumerate(zip(chosen, rejected)):
        parts = [row for row in rows if row.conv_id == i]
        prefix_length = [*(a == b for a, b in zip(*pair)), False].index(False)
        assert "".join(part.prompt for part in parts) == render_chat(
            pair[0][:prefix_length]
        )
        assert sum(part.prompt_turns for part in parts) == prefix_length
        for side, messages in zip(("chosen", "rejected"), pair):
            assert "".join(part[side] for part in parts) == render_chat(
                messages[prefix_length:]
            )
            targets = [
                part[side][start:end]
                for part in parts
                for start, end in part[f"{side}_mask"]
            ]
            assert targets == [
                f"{text}<|im_end|>"
                for role, text in messages[prefix_length:]
                if role == "assistant"
            ]


def test_handles_nulls_duplicates_and_extra_columns(spark):
    shared_rows = [
        (1, None, "system", "s"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
    ]
    shared_rows.append((None, 0, "user", "stray"))
    chosen = create_local_df(
        spark, [*shared_rows, *shared_rows, (1, 2, "assistant", "good")], TURNS_SCHEMA
    )
    rejected = create_local_df(
        spark, [*shared_rows, (1, 2, "assistant", None)], TURNS_SCHEMA
    )
    (pair,) = format_preferences(
        chosen.selectExpr("*", "1 AS part", "2 AS chosen"), rejected
    ).collect()
    assert pair.prompt == render_chat(
        [("system", "s"), ("unknown", ""), ("user", "a"), ("user", "b")]
    )
    assert (pair.chosen, pair.rejected) == (
        render_chat([("assistant", "good")]),
        render_chat([("assistant", "")]),
    )


def test_query_plan_has_no_python_udfs(spark, sample_dir, capsys):
    turns = spark.read.parquet(f"{sample_dir}/conversations.parquet")
    format_preferences(turns, turns).explain()
    plan = capsys.readouterr().out
    assert "Aggregate" in plan and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas")
    )


def test_empty_tables(spark):
    assert format_preferences(table(spark, []), table(spark, [])).collect() == []


def test_splits_conversation_with_duplicate_turn_numbers_into_bounded_parts(spark):
    chosen = spark.range(3000).selectExpr(
        "0L AS conv_id", "int(id % 3) AS turn", "'user' AS role", "id || ';' AS text"
    )
    rejected = chosen.selectExpr(
        "conv_id", "turn", "role", "if(turn = 1, 'x' || text, text) AS text"
    )
    rows = (
        format_preferences(chosen, rejected, turns_per_part=16)
        .orderBy("part")
        .collect()
    )
    concatenated = (
        "".join(row[name] for row in rows) for name in ("prompt", "chosen", "rejected")
    )
    prompt_texts, chosen_texts, rejected_texts = (
        re.findall(r"(x?\d+);", text) for text in concatenated
    )
    assert max((row.prompt + row.chosen).count(";") for row in rows) <= 128
    assert (
        sorted(map(int, prompt_texts)) == list(range(0, 3000, 3))
        and sum(row.prompt_turns for row in rows) == 1000
    )
    assert [int(text) % 3 for text in chosen_texts] == [1] * 1000 + [2] * 1000 and len(
        set(chosen_texts)
    ) == 2000
    assert (
        sorted(rejected_texts[:1000])
        == sorted(f"x{text}" for text in chosen_texts[:1000])
        and rejected_texts[1000:] == chosen_texts[1000:]
    )


def test_unsplit_long_pair_matches_concatenated_parts(spark):
    chosen = spark.range(9000).selectExpr(
        "0L AS conv_id", "id % 1100 AS turn", "'user' AS role", "string(id) AS text"
    )
    rejected = chosen.where("text != '5450'")
    (pair,) = format_preferences(chosen, rejected).collect()
    parts = (
        format_preferences(chosen, rejected, turns_per_part=500)
        .orderBy("part")
        .collect()
    )
    assert pair.chosen.startswith(render_chat([("user", "5450")])) and len(parts) == 18
    assert all(
        pair[name] == "".join(part[name] for part in parts)
        for name in ("prompt", "chosen", "rejected")
    )
