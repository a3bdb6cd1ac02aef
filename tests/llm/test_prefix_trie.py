"""The chat turns in these tests are synthetic."""

import hashlib
from collections import defaultdict
from random import Random

import pytest

from parcelreach.llm.prefix_trie import build_prefix_trie, with_ending_digests
from parcelreach.workspace import create_local_df
from tests.llm.corpus import sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def get_conversation_paths(rows):
    """Map each non-null conversation ID to its ordered (role, text) turns."""
    paths = defaultdict(tuple)
    normalized = [
        (conv_id, turn is not None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    ]
    for conv_id, *_, role, text in sorted(
        row for row in normalized if row[0] is not None
    ):
        paths[conv_id] += ((role, text),)
    return dict(paths)


def build_reference_trie(paths):
    """Compute the expected statistics for every trie node by brute force."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            ids_by_prefix[path[:depth]].append(conv_id)
            children[path[:depth]].update(path[depth : depth + 1])
    nodes = []
    for node, ids in ids_by_prefix.items():
        subtree = {
            paths[i][:depth]
            for i in ids
            for depth in range(len(node), len(paths[i]) + 1)
        }
        num_leaves = sum(not children[descendant] for descendant in subtree)
        saved_tokens = sum(
            (len(ids_by_prefix[descendant]) - 1) * len(descendant[-1][1])
            for descendant in subtree
            if descendant
        )
        ending_digest = hashlib.sha256(
            ",".join(str(i) for i in ids if paths[i] == node).encode()
        ).hexdigest()
        parent = ids_by_prefix[node[:-1]][0] if node else None
        nodes.append(
            (
                ids[0],
                len(node),
                parent,
                len(ids),
                len(children[node]),
                num_leaves,
                saved_tokens,
                ending_digest,
            )
        )
    return sorted_rows(nodes)


def collect_node_stats(trie):
    return sorted_rows(with_ending_digests(trie).drop("node", "parent").collect())


@pytest.mark.parametrize(
    ("turns_per_piece", "pieces_per_shard"), [(32, 100_000), (3, 25), (1, 90)]
)
def test_nodes_match_reference_across_piece_and_shard_sizes(
    spark, turns_per_piece, pieces_per_shard
):
    rng = Random(11)
    messages = [("user", "hi 😀"), ("use", "rhi 😀"), ("assistant", "")]
    ids = rng.sample(range(-500, 500), 300)
    rows = [
        (conv_id, 3000 * turn - 5000, *message)
        for conv_id in ids
        for turn, message in enumerate(
            rng.choices(messages, [8, 1, 1], k=rng.randint(0, 9))
        )
    ]
    conv_ids_df = create_local_df(
        spark, [(conv_id,) for conv_id in [*ids, ids[0], None]], "conv_id long"
    )
    trie = build_prefix_trie(
        create_local_df(spark, rows[::-1], TURNS_SCHEMA),
        conv_ids_df,
        turns_per_piece,
        pieces_per_shard,
    )
    assert collect_node_stats(trie) == build_reference_trie(
        dict.fromkeys(ids, ()) | get_conversation_paths(rows)
    )


def test_handles_nulls_ties_duplicates_long_texts_and_extra_columns(spark):
    shared_prefix = [
        (None, "system", "s"),
        (0, None, None),
        (1, "user", "b"),
        (1, "user", "a"),
        (1, "user", "a"),
    ]
    rows = [(conv_id, *turn) for conv_id in (1, 2, None) for turn in shared_prefix]
    rows += [
        (2, 7, "assistant", "é" * 500_000),
        (3, 5, "system", "s"),
        (3, 6, "", ""),
        (3, 8, "user", "a"),
    ]
    turns = create_local_df(spark, rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS depth", "2 AS node", "3 AS Stretch", "4 AS path"
    )
    assert collect_node_stats(build_prefix_trie(turns)) == build_reference_trie(
        get_conversation_paths(rows)
    )


def test_distributes_duplicate_conversations_across_shards(spark):
    turns = spark.range(6000).selectExpr(
        "id div 2 AS conv_id", "id % 2 AS turn", "'user' AS role", "'hello' AS text"
    )
    trie = build_prefix_trie(turns, pieces_per_shard=150)
    assert trie.endings.selectExpr("max(size(conv_ids))").first()[0] < 400
    assert collect_node_stats(trie) == build_reference_trie(
        get_conversation_paths(turns.collect())
    )


def test_scales_to_very_long_conversations(spark):
    turns = spark.range(40_000).selectExpr(
        "id % 2 AS conv_id", "id div 2 AS turn", "'' AS role", "'ab' AS text"
    )
    nodes = build_prefix_trie(turns).nodes
    expected = "n_convs = 2 AND n_leaves = 1 AND saved_tokens = 2 * (20001 - greatest(depth, 1))"
    assert (
        nodes.count()
        == nodes.filter(f"{expected} AND n_children = int(depth < 20000)").count()
        == 20_001
    )


def test_empty_table(spark):
    assert (
        collect_node_stats(build_prefix_trie(create_local_df(spark, [], TURNS_SCHEMA)))
        == []
    )
