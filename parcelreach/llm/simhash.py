"""Near-duplicate detection with SimHash, using BK-trees to find fingerprints within a small Hamming distance.

Based on Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Burkhard and Keller, "Some
Approaches to Best-Match File Searching" (1973).

Fingerprints within ``r`` bits match on at least one of ``r + 1`` bit bands. Each distinct fingerprint is therefore
assigned to one shard per band and looked up only in the trees of those shards. With three bands, the search scales
linearly up to about four billion distinct fingerprints. Beyond that, shards are salted into slices and the cost grows
quadratically.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelreach.llm.batches import each_list, iter_text_blocks, with_kernel_columns
from parcelreach.llm.frames import document_key, unique_column_name, utf8
from parcelreach.operators.components import with_component
from parcelreach.operators.skew import (
    join_aggregate,
    compute_salt_counts,
    spread,
    with_salt,
)
from parcelreach.workspace import snapshot

WORDS_PER_SHINGLE = 3
MAX_HAMMING_DISTANCE = 2
HASH_SEED = 42
NODES_PER_TREE = 2048
MAX_BROADCAST_BYTES = 4 << 20

_FINGERPRINT_BITS = 64
_NODE_BYTES = 13


def with_fingerprint(
    docs: DataFrame, shingle_size: int = WORDS_PER_SHINGLE
) -> DataFrame:
    """Add the 64-bit SimHash ``fingerprint`` of ``text``: the bitwise majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lower-cased. A text shorter than a shingle counts as one
    shingle. Null, empty and blank texts have fingerprint zero. An existing ``fingerprint`` column is overwritten.
    """

    def kernel(texts: pa.Array) -> list:
        return [[_compute_simhash(text, shingle_size) for text in texts.to_pylist()]]

    return with_kernel_columns(docs, kernel, "fingerprint long", utf8("text"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = WORDS_PER_SHINGLE,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the lowest id in its connected component.

    Texts without words are grouped like any others. Duplicate rows are preserved. Rows with null ids are matched as
    usual, and a group with only null ids has a null ``component_id``. Other columns are ignored, and empty input gives
    empty output.
    """
    fingerprints, groups = _cluster_fingerprints(docs, shingle_size, max_distance)
    component_ids = groups.groupBy("component").agg(
        F.min("first.doc_id").alias("component_id")
    )
    labels = join_aggregate(groups, component_ids, "component").select(
        "fingerprint", "component_id"
    )
    return fingerprints.join(labels, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = WORDS_PER_SHINGLE,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns: the lowest ``doc_id``, nulls last.

    Ties on id are broken by hashes of the text and of the whole row.
    """
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "copy")
    _, groups = _cluster_fingerprints(docs, shingle_size, max_distance)
    canonical_keys = (
        groups.groupBy("component")
        .agg(F.min("first")["key"].alias(key_col))
        .select(key_col)
    )
    keyed = docs.select(
        "*",
        document_key().alias(key_col),
        F.xxhash64(F.struct("*").cast("string")).alias(rank_col),
    )
    deduplicated = keyed.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    ).filter(F.col(rank_col) == 1)
    return deduplicated.join(canonical_keys, key_col, "left_semi").drop(
        key_col, rank_col
    )


def find_similar_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    nodes_per_tree: int = NODES_PER_TREE,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the ``probe, found`` pairs of fingerprints that differ by at most ``max_distance`` bits.

    Expects a materialised table of distinct ``fingerprint`` values. Each pair appears at least once, and at most once
    per band. Oversized shards are split into several trees of about ``nodes_per_tree`` nodes. The trees are broadcast
    if their total size is at most ``broadcast_bytes``; otherwise a shuffle join gives the same result.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(
            f"The distance must be from 0 to {_FINGERPRINT_BITS - 1} bits, not {max_distance}."
        )
    num_bands = max_distance + 1
    num_nodes = fingerprints.count() * num_bands
    shards_per_band = 1 + 2 * num_nodes // (num_bands * nodes_per_tree)
    masks = [
        _to_signed_int64(
            sum(1 << bit for bit in range(band, _FINGERPRINT_BITS, num_bands))
        )
        for band in range(num_bands)
    ]
    shard_exprs = (
        f"pmod(xxhash64(fingerprint & {mask}L), {shards_per_band}L) * {num_bands} + {band}"
        for band, mask in enumerate(masks)
    )
    sharded = fingerprints.selectExpr(
        "fingerprint", f"explode(array({', '.join(shard_exprs)})) AS shard"
    )
    sharded = with_salt(
        sharded, compute_salt_counts(sharded, ["shard"], nodes_per_tree), ["shard"]
    )
    trees = sharded.groupBy("shard", "slice").agg(
        F.sort_array(F.collect_list("fingerprint")).alias("nodes")
    )
    trees = snapshot(
        with_kernel_columns(
            trees,
            _build_trees,
            "parents array<int>, edges array<tinyint>",
            F.col("nodes"),
        )
    )

    probes = spread(
        trees.selectExpr("shard", "slice AS home", "nodes AS probes"), "shard", "home"
    )
    if num_nodes * _NODE_BYTES <= broadcast_bytes:
        lookups = probes.join(F.broadcast(trees), "shard").filter("home <= slice")
    else:
        slice_pairs = probes.join(trees.select("shard", "slice"), "shard").filter(
            "home <= slice"
        )
        lookups = slice_pairs.join(trees, ["shard", "slice"])
    lookups = lookups.selectExpr(
        "probes", "nodes", "parents", "edges", "home = slice AS at_home"
    )
    return lookups.mapInArrow(
        partial(_search_trees, radius=max_distance), "probe long, found long"
    )


def build_tree(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a BK-tree of distinct fingerprints rooted at the first, returning each node's parent and distance to it.

    All nodes are inserted together, level by level. The first node at a given distance from a parent becomes its child.
    """
    parents = np.zeros(len(nodes), np.int32)
    edges = np.zeros(len(nodes), np.int8)
    pending = np.arange(1, len(nodes))
    while len(pending):
        edges[pending] = _hamming_distance(nodes[pending], nodes[parents[pending]])
        slots = (
            parents[pending].astype(np.int64) * (_FINGERPRINT_BITS + 1) + edges[pending]
        )
        _, first_idx, slot_idx = np.unique(
            slots, return_index=True, return_inverse=True
        )
        child = pending[first_idx][slot_idx]
        pending, child = pending[child != pending], child[child != pending]
        parents[pending] = child
    return parents, edges


def search_bk_tree(
    probes: np.ndarray,
    nodes: np.ndarray,
    parents: np.ndarray,
    edges: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return all (probe, node) pairs within a Hamming distance of ``radius``.

    By the triangle inequality, a probe at distance d from a node need only follow edges d - radius to d + radius.
    """
    children = np.zeros((len(nodes), _FINGERPRINT_BITS + 1 + 2 * radius), np.int32)
    children[parents[1:], edges[1:].astype(int) + radius] = np.arange(1, len(nodes))
    children_in_range = np.lib.stride_tricks.sliding_window_view(
        children, 2 * radius + 1, axis=1
    )
    node_idx = np.zeros(len(probes), np.int32)
    pairs = []
    while len(probes):
        distance = _hamming_distance(probes, nodes[node_idx])
        pairs.append((probes[distance <= radius], nodes[node_idx[distance <= radius]]))
        candidates = children_in_range[node_idx, distance]
        probes = probes[np.nonzero(candidates)[0]]
        node_idx = candidates[candidates > 0]
    return tuple(np.concatenate(side) for side in zip(*pairs))


def _cluster_fingerprints(
    docs: DataFrame, shingle_size: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's fingerprint, and each distinct fingerprint's ``first`` document and ``component``."""
    fingerprints = with_fingerprint(docs.select("doc_id", "text"), shingle_size)
    fingerprints = snapshot(
        fingerprints.select("doc_id", document_key().alias("key"), "fingerprint")
    )
    first_doc = F.expr("min(struct(doc_id IS NULL AS unnamed, doc_id, key)) AS first")
    distinct_fingerprints = snapshot(fingerprints.groupBy("fingerprint").agg(first_doc))
    edges = find_similar_fingerprints(
        distinct_fingerprints.select("fingerprint"), max_distance
    )
    return fingerprints, with_component(
        distinct_fingerprints, "fingerprint", edges, "component"
    )


def _compute_simhash(text: bytes, shingle_size: int) -> int:
    words, bit_counts, num_shingles = [], np.zeros(_FINGERPRINT_BITS, np.int64), 0
    for block in iter_text_blocks(text):
        words = words[max(0, len(words) - shingle_size + 1) :] + block.lower().split()
        shingles = map(
            b" ".join, zip(*(islice(words, i, None) for i in range(shingle_size)))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hashes)
    if words and not num_shingles:
        return _to_signed_int64(xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED))
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def _build_trees(shards: pa.Array) -> list:
    return list(zip(*map(build_tree, each_list(shards))))


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for is_same_slice, *search_args in zip(
            batch["at_home"].to_pylist(), *map(each_list, batch.columns[:4])
        ):
            probes, matches = search_bk_tree(*search_args, radius)
            pair_filter = probes < matches if is_same_slice else slice(None)
            if len(probes[pair_filter]):
                yield pa.record_batch(
                    {"probe": probes[pair_filter], "found": matches[pair_filter]}
                )


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> (_FINGERPRINT_BITS - 1) << _FINGERPRINT_BITS)
