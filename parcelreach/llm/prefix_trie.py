"""Prefix trie over conversation turns, for measuring how much of a chat corpus consists of shared prefixes.

Paths are range-partitioned into sorted shards, and the first path of each shard is its *splitter*. Paths through the
same node are adjacent in sort order, so any node that spans shards lies on a splitter's path. The trie of splitter
paths, the *skeleton*, is broadcast. Each shard computes all other nodes locally and emits additive partial aggregates
for skeleton nodes.

To bound row size, each path is split into *pieces* of a few turns. A piece is rooted at its *stem*, the last node of
the previous piece. Turns are shuffled as 128-bit hashes rather than text, and a node's key is the XOR of the turn
hashes along its path.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelreach.kernels.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_start_mask,
)
from parcelreach.llm.batches import unflatten_bytes
from parcelreach.llm.frames import digest
from parcelreach.operators.skew import spread
from parcelreach.workspace import (
    checkpoint,
    materialize_with_metrics,
    snapshot,
    temporary_snapshots,
)

TURNS_PER_PIECE = 32
PIECES_PER_SHARD = 100_000
# Maximum skeleton size, at 20 bytes per node. Shards are enlarged as needed to stay within this limit.
SKELETON_NODES = 1 << 22

_TURN_NUMBERS_PER_SORT = 4096
_HASH_HALVES = ("high", "low")
_SUM_COLUMNS = ("n_convs", "n_leaves", "saved_tokens")
_SHARD_NODE_SCHEMA = (
    "node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ending array<long>, is_partial boolean, is_stem boolean"
)


class PrefixTrie(NamedTuple):
    """Trie nodes (one row each) and the ``conv_ids`` that end at each ``node``, in ascending chunks of bounded size."""

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns_df: DataFrame,
    conversations_df: DataFrame | None = None,
    turns_per_piece: int = TURNS_PER_PIECE,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> PrefixTrie:
    """Build a trie with one node per distinct conversation prefix, including subtree statistics.

    ``turns_df`` is ordered as described in ``number_turns``, and its other columns are ignored. ``conversations_df``
    can supply additional ``conv_id`` values that have no turns. The root is the empty prefix at ``depth`` 0. If there
    are no conversations, the trie has no nodes, not even a root.

    Each node has its key ``node``, its ``parent`` key, and ``n_convs``, the number of conversations with that prefix.
    Its ``conv_id`` is the smallest of their IDs, and the node represents turn number ``depth`` of that conversation. It
    also has ``parent_conv_id``, ``n_children``, and two aggregates over its subtree, including itself: ``n_leaves`` and
    ``saved_tokens``, the code points saved by processing each node's text once for all conversations that share it.
    """
    if turns_per_piece < 1 or pieces_per_shard < 1:
        raise ValueError(
            "A piece needs at least one turn, and a shard at least one piece."
        )
    build_nodes = partial(
        _build_shard_nodes,
        turns_per_piece=turns_per_piece,
        pieces_per_shard=pieces_per_shard,
    )
    with temporary_snapshots(turns_df.sparkSession) as temp_snapshot:
        split_df = _split_into_pieces(turns_df, conversations_df, turns_per_piece)
        split_df, metrics = materialize_with_metrics(
            split_df, temp_snapshot, pieces="count(*)", later="count_if(base > 0)"
        )
        pieces = _attach_prefix_paths(split_df, turns_per_piece).selectExpr(
            "*", "0L AS n_leaves", "0L AS saved_tokens"
        )
        if metrics["later"]:
            stems_df = build_nodes(pieces.filter("base > 0"), metrics["later"]).filter(
                "is_stem"
            )
            pieces = _with_descendant_sums(pieces, temp_snapshot(stems_df))
        shard_nodes_df = snapshot(build_nodes(pieces, metrics["pieces"]))

    # A stem duplicates the last node of earlier pieces, which already account for every count except n_children.
    min_exprs = (
        f"min({name}) AS {name}"
        for name in ("parent", "conv_id", "depth", "parent_conv_id")
    )
    sum_exprs = (f"sum(if(is_stem, 0, {name})) AS {name}" for name in _SUM_COLUMNS)
    agg_exprs = map(F.expr, (*min_exprs, *sum_exprs, "sum(n_children) AS n_children"))
    merged_df = snapshot(
        shard_nodes_df.filter("is_partial").groupBy("node").agg(*agg_exprs)
    )
    nodes_df = (
        shard_nodes_df.filter("NOT is_partial")
        .drop("ending", "is_partial", "is_stem")
        .unionByName(merged_df)
    )
    joined_df = nodes_df.join(
        merged_df.selectExpr("node AS parent", "conv_id AS reduced_id"),
        "parent",
        "left",
    )
    return PrefixTrie(
        joined_df.withColumn(
            "parent_conv_id", F.coalesce("reduced_id", "parent_conv_id")
        ).select(nodes_df.columns),
        shard_nodes_df.filter("size(ending) > 0").selectExpr(
            "node", "ending AS conv_ids"
        ),
    )


def with_ending_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a hash of the sorted, comma-separated IDs of conversations ending there.

    SHA-256 must be computed sequentially, so ID chunks are serialized in parallel and then streamed to it in order.
    """

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        chunks = (
            chunk for batch in batches for chunk in zip(*batch.to_pydict().values())
        )
        for node, node_chunks in groupby(chunks, itemgetter(0)):
            hasher = hashlib.sha256()
            for i, (_, ids) in enumerate(node_chunks):
                hasher.update(b"," + ids if i else ids)
            yield {"node": node, "ends_sha256": hasher.hexdigest()}

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(list(rows))
            for rows in batched(iter_digests(batches), 10_000)
        )

    serialized_df = trie.endings.selectExpr(
        "node", "conv_ids[0] AS first", "binary(array_join(conv_ids, ',')) AS ids"
    )
    sorted_df = (
        spread(serialized_df, "node")
        .sortWithinPartitions("node", "first")
        .drop("first")
    )
    hashed_df = trie.nodes.join(
        sorted_df.mapInArrow(compute_digests, "node binary, ends_sha256 string"),
        "node",
        "left",
    )
    return hashed_df.fillna({"ends_sha256": hashlib.sha256().hexdigest()})


def number_turns(turns_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return each turn's ``conv_id``, one-based position ``depth``, and ``columns`` derived from ``role`` and ``text``.

    Rows are ordered by ``turn`` (nulls first), then by role and text (nulls treated as empty). Duplicate rows count as
    separate turns. Rows with a null ``conv_id`` are dropped.

    Long conversations are sorted in buckets of turn numbers. Text is used as a sort key only in buckets with ties.
    """
    bucketed_df = turns_df.filter("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
        f"coalesce(turn div {_TURN_NUMBERS_PER_SORT}, {-(2**62)}) AS stretch",
    )
    counts_df = bucketed_df.groupBy("conv_id", "stretch").agg(
        F.count("*").alias("size"), F.count_distinct("turn").alias("turns")
    )
    offset_expr = (
        "sum(size) OVER (PARTITION BY conv_id ORDER BY stretch) - size AS before"
    )
    bucket_stats_df = counts_df.selectExpr(
        "conv_id", "stretch", "size > turns AS has_ties", offset_expr
    ).filter("has_ties OR before > 0")
    tiebreaker = F.expr("if(has_ties, struct(role, text), NULL) AS tie")
    keyed_df = bucketed_df.join(
        snapshot(bucket_stats_df), ["conv_id", "stretch"], "left"
    )
    keyed_df = keyed_df.select(
        "conv_id",
        "stretch",
        "before",
        "turn",
        tiebreaker,
        F.struct(*columns).alias("wanted"),
    )
    row_number_expr = "row_number() OVER (PARTITION BY conv_id, stretch ORDER BY turn NULLS FIRST, tie)"
    return keyed_df.selectExpr(
        "conv_id", f"coalesce(before, 0) + {row_number_expr} AS depth", "wanted.*"
    )


def _split_into_pieces(
    turns_df: DataFrame, conversations_df: DataFrame | None, turns_per_piece: int
) -> DataFrame:
    """Split conversations into pieces, each with its turn offset ``base``, ``steps`` and the XOR of each hash half."""
    content_hash = digest(F.expr("binary(length(role) || ':' || role || text)")).alias(
        "content"
    )
    steps_df = number_turns(
        turns_df, content_hash, F.expr("bigint(length(text)) AS size")
    ).selectExpr(
        "conv_id",
        f"(depth - 1) div {turns_per_piece} * {turns_per_piece} AS base",
        "struct(depth, xxhash64(depth, content) AS high, xxhash64(content, depth) AS low, size) AS step",
    )
    if conversations_df is not None:
        steps_df = steps_df.union(
            conversations_df.filter("conv_id IS NOT NULL").selectExpr(
                "bigint(conv_id)", "0L", "NULL"
            )
        )
    xor_exprs = (F.expr(f"bit_xor(step.{half}) AS {half}") for half in _HASH_HALVES)
    return steps_df.groupBy("conv_id", "base").agg(
        F.expr("sort_array(collect_list(step)) AS steps"), *xor_exprs
    )


def _attach_prefix_paths(pieces: DataFrame, turns_per_piece: int) -> DataFrame:
    """Return each piece's ``path`` and ``sizes``, starting at its stem, and whether a piece follows (``goes_on``)."""
    window_spec = "PARTITION BY conv_id ORDER BY base"
    stems_df = pieces.filter(f"base > 0 OR size(steps) = {turns_per_piece}").selectExpr(
        "conv_id",
        "base",
        f"array({', '.join(f'(bit_xor({half}) OVER ({window_spec})) ^ {half}' for half in _HASH_HALVES)}) AS stem",
        f"lead(base) OVER ({window_spec}) AS next_base",
    )
    return pieces.join(stems_df, ["conv_id", "base"], "left").selectExpr(
        "conv_id",
        "base",
        "coalesce(stem, array(0L, 0L)) || flatten(transform(steps, step -> array(step.high, step.low))) AS path",
        "array(0L) || steps.size AS sizes",
        "next_base IS NOT NULL AS goes_on",
    )


def _with_descendant_sums(pieces: DataFrame, stems_df: DataFrame) -> DataFrame:
    """Propagate each stem's subtree totals to earlier pieces.

    Only the pieces of the stem's smallest ``conv_id`` receive the totals, so each ancestor counts them exactly once.
    """
    sum_cols = ("n_leaves", "saved_tokens")
    join_keys = ["conv_id", "base"]
    agg_exprs = F.min("conv_id").alias("conv_id"), *(
        F.sum(name).alias(name) for name in sum_cols
    )
    stem_totals_df = stems_df.groupBy("node", F.col("depth").alias("base")).agg(
        *agg_exprs
    )
    multi_piece_df = (
        pieces.filter("base > 0 OR goes_on")
        .select(join_keys)
        .join(stem_totals_df, join_keys, "left")
        .fillna(0, sum_cols)
    )
    suffix_sum_exprs = (
        f"sum({name}) OVER (PARTITION BY conv_id ORDER BY base DESC) - {name} AS {name}"
        for name in sum_cols
    )
    return (
        pieces.drop(*sum_cols)
        .join(
            multi_piece_df.selectExpr(*join_keys, *suffix_sum_exprs), join_keys, "left"
        )
        .fillna(0, sum_cols)
    )


def _build_shard_nodes(
    pieces: DataFrame, count: int, turns_per_piece: int, pieces_per_shard: int
) -> DataFrame:
    """Range-partition ``count`` pieces into shards and build each shard's nodes.

    Nodes shared with other shards or with earlier or later pieces are marked as partial.
    """
    sc = pieces.sparkSession.sparkContext
    target_shards = max(sc.defaultParallelism, -(-count // pieces_per_shard))
    num_shards = max(1, min(target_shards, SKELETON_NODES // (turns_per_piece + 1)))
    # Include conv_id in the sort key so duplicate conversations can span shards instead of causing skew.
    sort_cols = "path", "goes_on", "conv_id"
    sharded_df = pieces.repartitionByRange(num_shards, *sort_cols).sortWithinPartitions(
        *sort_cols
    )
    sharded_df = checkpoint(sharded_df.withColumn("shard", F.spark_partition_id()))
    splitters = sharded_df.groupBy("shard").agg(F.min("path").alias("path")).toArrow()
    return sharded_df.mapInArrow(
        partial(_finalize_shard, sc.broadcast(_build_skeleton(splitters))),
        _SHARD_NODE_SCHEMA,
    )


def _build_skeleton(splitters: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted node keys on the splitter paths and the last shard that contains each node's conversations."""
    splitters = splitters.sort_by([("shard", "descending")])
    keys, offsets = _node_keys(splitters["path"].combine_chunks())
    splitter_idx = offsets_to_parent_indices(offsets)
    # Skip stems other than the root (the all-zero key), since their conversations are counted in earlier pieces.
    include_mask = ~run_start_mask(splitter_idx) | (keys == b"")
    unique_keys, first_idx = np.unique(keys[include_mask], return_index=True)
    return (
        unique_keys,
        splitters["shard"].to_numpy()[splitter_idx[include_mask][first_idx]],
    )


def _node_keys(paths: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened node keys of all paths and the offsets that delimit each path."""
    offsets = lengths_to_offsets(paths.value_lengths().to_numpy() // 2)
    hashes = paths.flatten().to_numpy().reshape(-1, 2)
    prefix_xor = np.bitwise_xor.accumulate(hashes)
    return (
        prefix_xor ^ (prefix_xor ^ hashes)[offsets[offsets_to_parent_indices(offsets)]]
    ).view("S16").ravel(), offsets


def _finalize_shard(
    skeleton: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    shard = pa.concat_batches(batches)
    keys, offsets = _node_keys(shard["path"])
    piece_idx = offsets_to_parent_indices(offsets)
    has_next_piece = shard["goes_on"].to_numpy(zero_copy_only=False)
    level = np.arange(len(keys)) - offsets[piece_idx]

    # After a stable sort by level, each run of equal keys is one node.
    level_order = np.argsort(level, stable=True)
    is_run_start = run_start_mask(level[level_order], keys[level_order])
    node_idx = np.empty_like(level)
    node_idx[level_order] = np.cumsum(is_run_start) - 1
    first_idx = level_order[is_run_start]
    last_node = node_idx[offsets[1:] - 1]
    keys = keys[first_idx]
    level = level[first_idx]
    parent = node_idx[first_idx - 1]
    num_nodes = len(first_idx)
    depth = shard["base"].to_numpy()[piece_idx[first_idx]] + level
    min_conv_id = np.minimum.reduceat(
        shard["conv_id"].to_numpy()[piece_idx[level_order]],
        np.flatnonzero(is_run_start),
    )

    # A skeleton node is counted only in its last shard. Conversations ending at the node sort first, so if the node has
    # children, that shard sees at least one of them.
    skeleton_keys, last_shard = skeleton.value
    skeleton_idx = np.minimum(
        np.searchsorted(skeleton_keys, keys), len(skeleton_keys) - 1
    )
    in_skeleton = skeleton_keys[skeleton_idx] == keys
    is_owner = ~in_skeleton | (last_shard[skeleton_idx] == shard["shard"][0].as_py())
    is_continued = np.bincount(last_node[has_next_piece], minlength=num_nodes) > 0
    conv_counts = np.bincount(node_idx)
    child_counts = np.bincount(parent[is_owner & (level > 0)], minlength=num_nodes)
    subtree_sums = {
        "n_leaves": (
            is_owner
            & ~is_continued
            & (np.bincount(parent[level > 0], minlength=num_nodes) == 0)
        ).astype(int),
        "saved_tokens": (conv_counts - is_owner)
        * shard["sizes"].flatten().to_numpy()[first_idx],
    }
    for name, totals in subtree_sums.items():
        np.add.at(totals, last_node, shard[name].to_numpy())
        for current_level in range(level[-1], 0, -1):
            level_slice = slice(
                *np.searchsorted(level, [current_level, current_level + 1])
            )
            np.add.at(totals, parent[level_slice], totals[level_slice].copy())

    terminal_nodes = last_node[~has_next_piece]
    ending_conv_ids = (
        shard["conv_id"]
        .filter(~has_next_piece)
        .take(np.argsort(terminal_nodes, stable=True))
    )
    binary_keys = unflatten_bytes(
        keys.view(np.uint8), 16 * np.arange(num_nodes + 1)
    ).cast(pa.binary())
    columns = {
        "node": binary_keys,
        "parent": binary_keys.take(pa.array(parent, mask=level == 0)),
        "conv_id": min_conv_id,
        "depth": depth,
        "parent_conv_id": pa.array(min_conv_id[parent], mask=level == 0),
        "n_convs": conv_counts,
        "n_children": child_counts,
        **subtree_sums,
        "ending": to_list_array(
            ending_conv_ids,
            lengths_to_offsets(np.bincount(terminal_nodes, minlength=num_nodes)),
        ),
        "is_partial": in_skeleton | is_continued | (level == 0),
        "is_stem": (level == 0) & (depth > 0),
    }
    yield from pa.table(columns).to_batches(max_chunksize=50_000)
