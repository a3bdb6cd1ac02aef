"""Near-duplicate embedding detection using Euclidean locality-sensitive hashing (LSH) and exact cosine verification.

Based on Datar, Immorlica, Indyk and Mirrokni, "Locality-Sensitive Hashing Scheme Based on p-Stable Distributions"
(2004). Unit vectors with cosine similarity c are ``sqrt(2 - 2c)`` apart, so the quantised Gaussian projections of
similar vectors tend to collide.

Instead of full vectors, only *sketches* are shuffled to buckets. A sketch holds the sign bits of additional
projections, so its size is independent of the dimension. Nodes in a bucket with similar sketches form a candidate group
(the ``party`` column). Vectors are joined back for verification once per group, however many hash tables produce it.

Pairs are never shuffled: each verification task emits only per-vector link counts and a spanning forest. Dense clusters
skip pairwise comparison: vectors within half the threshold angle of a centroid form a clique, so their link counts
follow from its size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelreach.kernels.arrays import label_connected_components, to_list_array
from parcelreach.llm.batches import (
    as_matrix,
    unflatten_bytes,
    flatten_bytes,
    group_offsets,
    rebatch_by_key,
    with_kernel_columns,
)
from parcelreach.llm.frames import shuffles_released
from parcelreach.operators.components import with_component
from parcelreach.operators.skew import join_aggregate, spread
from parcelreach.workspace import materialize_with_metrics, snapshot

MIN_COSINE = 0.93
RECALL = 0.999
ROWS_PER_SLICE = 1024
SKETCH_BITS = 256
# Each hash table shuffles every sketch once, so this limits peak shuffle disk usage.
TABLES_PER_PASS = 5

_TARGET_BUCKET_ROWS = 512
_MIN_PROJECTIONS = 3
# Expressed as a multiple of the distance threshold.
_BIN_WIDTH = 4.0
# Fraction of the false negative budget allocated to the sketch filter. The rest goes to the hash tables.
_SKETCH_MISS_RATE = 0.1
_CANDIDATE_GROUP_SCHEMA = "node long, clique long, table int, side tinyint, party long"


@dataclass(frozen=True)
class HashTables:
    """LSH parameters: ``tables`` keys per vector, each from ``projections`` random projections binned by ``width``.

    Vectors that share a key are compared if the Hamming distance of their sketches is at most ``sketch_radius``.
    """

    width: float
    projections: int
    tables: int
    sketch_radius: int = SKETCH_BITS
    seed: int = 0

    @classmethod
    def tuned(cls, num_rows: int, min_cosine: float, recall: float) -> "HashTables":
        """Choose parameters that keep buckets small for ``num_rows`` unrelated vectors and meet the target recall."""
        radius = max(math.sqrt(2 - 2 * min_cosine), 1e-3)
        width = _BIN_WIDTH * radius
        required_projections = math.log(
            _TARGET_BUCKET_ROWS / max(num_rows, 1)
        ) / math.log(collision_probability(math.sqrt(2), width))
        projections = max(_MIN_PROJECTIONS, math.ceil(required_projections))
        table_miss_rate = (1 - recall) * (1 - _SKETCH_MISS_RATE)
        sketch_miss_rate = (1 - recall) * _SKETCH_MISS_RATE
        tables = math.log(table_miss_rate) / math.log(
            1 - collision_probability(radius, width) ** projections
        )
        return cls(
            width,
            projections,
            math.ceil(tables),
            sketch_radius(radius, sketch_miss_rate),
        )

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return one row of LSH keys per unit vector. Zero-padding a vector does not change its keys."""
        rng = np.random.default_rng(self.seed)
        total_projections = self.tables * self.projections
        shifts = rng.random(total_projections)
        multipliers = rng.integers(1, 2**63, total_projections)
        bins = np.floor(
            unit_vectors
            @ rng.standard_normal((unit_vectors.shape[1], total_projections))
            / self.width
            + shifts
        )
        return (
            (bins.astype(np.int64) * multipliers)
            .reshape(len(unit_vectors), self.tables, -1)
            .sum(axis=2)
        )

    def sketches(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return one row of packed sign bits per unit vector, using projections independent of the LSH keys."""
        directions = np.random.default_rng([self.seed, 1]).standard_normal(
            (unit_vectors.shape[1], SKETCH_BITS)
        )
        return np.packbits(unit_vectors @ directions > 0, axis=1)


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that one projection maps two points ``distance`` apart to the same bin."""
    ratio = width / distance
    return math.erf(ratio / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * ratio) * (
        1 - math.exp(-(ratio**2) / 2)
    )


def sketch_radius(distance: float, max_miss_rate: float) -> int:
    """Return the smallest Hamming radius that meets ``max_miss_rate`` for unit vectors ``distance`` apart."""
    flip_prob = 2 * math.asin(distance / 2) / math.pi
    probabilities = (
        math.comb(SKETCH_BITS, k) * flip_prob**k * (1 - flip_prob) ** (SKETCH_BITS - k)
        for k in range(SKETCH_BITS, 0, -1)
    )
    return sum(tail_prob > max_miss_rate for tail_prob in accumulate(probabilities))


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each input row of ``vec_id, embedding, label``.

    Rows with the same label are linked if their double-precision cosine similarity is at least ``min_cosine``. A pair
    exactly at the threshold is found with probability ``recall`` regardless of table size, and more similar pairs with
    higher probability. Each connected component is identified by its minimum id, and that row is marked as kept.

    Rows have no links if their label is null, or their vector is null, zero or has a null or non-finite element.
    Shorter vectors are zero-padded. Duplicate rows link to each other. A row with a null id is linked as usual but is
    never kept. Other columns are ignored, and empty input produces empty output.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError(
            f"Can't find the cosine {min_cosine} with a recall of {recall}."
        )
    digest_parts = (
        F.xxhash64(F.lit(salt), F.size("embedding"), "label", "embedding")
        for salt in range(2)
    )
    keyed_df = vectors.select(
        F.col("vec_id").cast("long"),
        "label",
        "embedding",
        F.struct(*digest_parts).alias("digest"),
    )
    is_valid = "label IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    # Deduplicate identical vectors into one node, so exact duplicates add no comparisons.
    grouped_vectors = keyed_df.where(is_valid).groupBy("digest", "label", "embedding")
    nodes = grouped_vectors.agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    label_counts = keyed_df.dropna(subset="label").groupBy("label").count()
    max_label_rows, total_rows = label_counts.agg(
        F.max("count"), F.sum("count")
    ).first()
    hash_tables = HashTables.tuned(max_label_rows or 0, min_cosine, recall)

    with shuffles_released(vectors.sparkSession):
        hashed_nodes = with_lsh_keys(
            nodes.withColumn("node", F.monotonically_increasing_id()), hash_tables
        )
        nodes = with_cliques(hashed_nodes, min_cosine, rows_per_slice)
        cliques = nodes.where("clique IS NOT NULL")
        cliques = join_aggregate(
            cliques,
            cliques.groupBy("clique").agg(F.sum("copies").alias("size")),
            "clique",
        )
        edges = cliques.selectExpr(
            "node", "size - copies AS links", "clique AS joined_to"
        )
        candidate_groups = find_candidate_groups(nodes, hash_tables, rows_per_slice)
        for tiles in _iter_vector_tiles(
            candidate_groups,
            hashed_nodes,
            TABLES_PER_PASS * max(total_rows or 0, ROWS_PER_SLICE),
        ):
            verified_edges = tiles.mapInArrow(
                partial(_verify_tiles, min_cosine=min_cosine), edges.schema
            )
            edges = edges.union(snapshot(verified_edges))
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = nodes.select("node", "digest", "copies", "first_id").join(
        degrees, "node", "left"
    )
    nodes = nodes.withColumn("links", F.expr("coalesce(links, 0) + copies - 1")).where(
        "links > 0"
    )
    nodes = snapshot(
        with_component(nodes, "node", edges.select("node", "joined_to"), "component")
    )
    component_min_ids = nodes.groupBy("component").agg(
        F.min("first_id").alias("lowest")
    )
    joined_df = keyed_df.select("vec_id", "digest").join(
        join_aggregate(nodes, component_min_ids, "component"), "digest", "left"
    )
    output_exprs = (
        "coalesce(links, 0) AS n_links",
        "nvl2(links, lowest, vec_id) AS component_id",
    )
    return joined_df.selectExpr("vec_id", *output_exprs).withColumn(
        "kept", F.expr("(vec_id = component_id) IS TRUE")
    )


def with_lsh_keys(nodes: DataFrame, hash_tables: HashTables) -> DataFrame:
    """Add the ``keys`` (one per hash table) and ``sketch`` columns and materialize the result."""

    def hash_embeddings(embeddings: pa.Array) -> list:
        unit_vectors = _normalize_embeddings(embeddings)
        row_offsets = np.arange(len(embeddings) + 1)
        sketches = unflatten_bytes(
            hash_tables.sketches(unit_vectors).ravel(), row_offsets * (SKETCH_BITS // 8)
        )
        return [
            to_list_array(
                hash_tables.keys(unit_vectors).ravel(), row_offsets * hash_tables.tables
            ),
            sketches.cast(pa.binary()),
        ]

    return snapshot(
        with_kernel_columns(
            nodes,
            hash_embeddings,
            "keys array<long>, sketch binary",
            F.col("embedding"),
        )
    )


def with_cliques(
    hashed_nodes: DataFrame, min_cosine: float, hot_bucket_threshold: int
) -> DataFrame:
    """Drop ``embedding`` and add ``clique``, the minimum node id of a group whose members are all guaranteed to link.

    A node in buckets with more than ``hot_bucket_threshold`` rows is assigned to the largest one. It joins that
    bucket's clique if it is close to the centroid of the assigned nodes. Other nodes get a null ``clique``.
    """

    def compute_cosines(embeddings: pa.Array, centroids: pa.Array) -> list:
        unit_vectors = _normalize_embeddings(embeddings)
        centroids = _normalize_embeddings(centroids)
        return [
            np.einsum("ij,ij->i", unit_vectors, centroids[:, : unit_vectors.shape[1]])
        ]

    members = _bucket_members(hashed_nodes).select("node", "bucket")
    hot_buckets = snapshot(
        members.groupBy("bucket").count().where(F.col("count") > hot_bucket_threshold)
    )
    assignments = (
        members.join(hot_buckets, "bucket")
        .groupBy("node")
        .agg(F.expr("max(struct(count, bucket)).bucket AS home"))
    )
    candidates = snapshot(
        hashed_nodes.select("node", "label", "embedding").join(assignments, "node")
    )
    scaled = candidates.selectExpr(
        "*", "array_max(transform(embedding, x -> abs(double(x)))) AS scale"
    )
    sums = scaled.selectExpr("*", "posexplode(embedding)").groupBy(
        "label", "home", "pos"
    )
    sums = sums.agg(F.expr("sum(col / scale) AS total")).groupBy("label", "home")
    centroids = sums.agg(
        F.expr("sort_array(collect_list(struct(pos, total))).total AS centre")
    )
    scored = join_aggregate(
        candidates, centroids.where("exists(centre, x -> x != 0)"), ["label", "home"]
    )
    scored = with_kernel_columns(
        scored, compute_cosines, "cosine double", F.col("embedding"), F.col("centre")
    )
    is_near_centroid = F.col("cosine") >= math.sqrt((1 + min_cosine) / 2) + 1e-9
    clique_members = snapshot(
        scored.where(is_near_centroid).select("node", "label", "home")
    )
    clique_ids = join_aggregate(
        clique_members,
        clique_members.groupBy("label", "home").agg(F.min("node").alias("clique")),
        ["label", "home"],
    )
    return snapshot(
        hashed_nodes.drop("embedding").join(
            clique_ids.select("node", "clique"), "node", "left"
        )
    )


def find_candidate_groups(
    nodes: DataFrame, hash_tables: HashTables, rows_per_slice: int
) -> DataFrame:
    """Return each ``node`` of each distinct candidate group, with the group's first ``table`` and its ``side`` there.

    The group id, ``party``, is a hash of the members. All of a group's pairs are compared in the first hash table that
    produces it, so later occurrences are redundant.
    """
    screen_tiles = partial(_screen_tiles, radius=hash_tables.sketch_radius)
    passes = iter_tile_passes(nodes, hash_tables.tables, rows_per_slice)
    groups_per_pass = [
        snapshot(tiles.mapInArrow(screen_tiles, _CANDIDATE_GROUP_SCHEMA))
        for tiles in passes
    ]
    first_table_aggs = F.min("table").alias("table"), F.min_by("side", "table").alias(
        "side"
    )
    return (
        reduce(DataFrame.union, groups_per_pass)
        .groupBy("party", "node", "clique")
        .agg(*first_table_aggs)
    )


def iter_tile_passes(
    hashed_nodes: DataFrame, num_tables: int, rows_per_slice: int
) -> Iterator[DataFrame]:
    """Yield sketches partitioned and sorted by tile, ``TABLES_PER_PASS`` hash tables at a time.

    A tile is a whole bucket, or one or two slices of a hot bucket. A hot bucket's largest clique gets dedicated slices,
    which are compared with the remaining (``loose``) slices but not with each other.
    """
    members = _bucket_members(hashed_nodes)
    clique_counts = members.groupBy("bucket", "clique").count().groupBy("bucket")
    largest_clique = F.expr("max(nvl2(clique, struct(count, clique), NULL)) AS core")
    bucket_stats = clique_counts.agg(F.expr("sum(count) AS size"), largest_clique)
    slice_counts = bucket_stats.where(F.col("size") > rows_per_slice).selectExpr(
        "bucket",
        "core.clique AS core",
        f"ceil((size - coalesce(core.count, 0)) / {rows_per_slice}) AS loose",
        f"ceil(core.count / {rows_per_slice}) AS tight",
    )
    sliced = members.join(snapshot(slice_counts), "bucket", "left").fillna(
        {"loose": 1, "tight": 0}
    )
    sliced = sliced.where("loose > 0").selectExpr(
        "*",
        "if(clique = core, loose + pmod(hash(node), tight), pmod(hash(node), loose)) AS own",
        "explode(sequence(0, if(clique = core, loose, loose + tight) - 1)) AS other",
    )
    tiles = sliced.selectExpr(
        "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
        "tinyint(sign(own - other)) AS side",
        "coalesce(clique, node) AS clique",
        "table",
        "node",
        "sketch",
    )
    for first_table in range(0, num_tables, TABLES_PER_PASS):
        pass_tiles = tiles.where(
            F.col("table").between(first_table, first_table + TABLES_PER_PASS - 1)
        )
        yield spread(pass_tiles, "tile").sortWithinPartitions("tile", "label", "table")


def _bucket_members(hashed_nodes: DataFrame) -> DataFrame:
    members = hashed_nodes.selectExpr("*", "posexplode(keys) AS (table, key)")
    return members.withColumn("bucket", F.xxhash64("label", "table", "key"))


def _iter_vector_tiles(
    candidate_groups: DataFrame, hashed_nodes: DataFrame, rows_per_pass: int
) -> Iterator[DataFrame]:
    """Join candidate groups to their vectors and yield sorted tiles, in passes of about ``rows_per_pass`` rows."""
    candidate_groups, metrics = materialize_with_metrics(
        candidate_groups, snapshot, members="count(*)"
    )
    num_passes = -(-metrics["members"] // rows_per_pass)
    tile_exprs = (
        "party AS tile",
        "slice(keys, 1, table) AS earlier_keys",
        "string(label) AS label",
    )
    for pass_idx in range(num_passes):
        candidate_vectors = candidate_groups.where(
            F.pmod("party", num_passes) == pass_idx
        ).join(hashed_nodes, "node")
        tiles = candidate_vectors.selectExpr(
            *tile_exprs, "side", "clique", "table", "node", "copies", "embedding"
        )
        yield spread(tiles, "tile").sortWithinPartitions("tile", "label", "table")


def _screen_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        tile, side, node, clique = (
            batch[name].to_numpy() for name in ("tile", "side", "node", "clique")
        )
        sketch_words = (
            flatten_bytes(batch["sketch"])[0]
            .view(np.uint64)
            .reshape(-1, SKETCH_BITS // 64)
            .T
        )
        roots = np.arange(len(node))
        for start, end in pairwise(group_offsets(tile).tolist()):
            if end - start == 1:
                continue
            left, right = _tile_comparison_rows(side, start, end)
            hamming_distances = np.zeros((len(left), len(right)), np.uint16)
            for word in sketch_words:
                hamming_distances += np.bitwise_count(word[left, None] ^ word[right])
            src, dst = np.divmod(
                np.flatnonzero(hamming_distances <= radius), len(right)
            )
            src, dst = left[src], right[dst]
            if (is_cross_clique := clique[src] != clique[dst]).any():
                roots[start:end] = start + label_connected_components(
                    src[is_cross_clique] - start,
                    dst[is_cross_clique] - start,
                    end - start,
                )
        # Offset node ids by one: zero hashes to zero and would not affect the sum.
        group_ids = np.zeros(len(node), np.int64)
        np.add.at(group_ids, roots, pd.util.hash_array(node + 1).view(np.int64))
        members = batch.select(["node", "clique", "table", "side"]).append_column(
            "party", pa.array(group_ids[roots])
        )
        yield members.filter(np.bincount(roots)[roots] > 1)


def _tile_comparison_rows(
    side: np.ndarray, start: int, end: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right row indices to compare. A single-slice tile is compared with itself."""
    return start + np.flatnonzero(side[start:end] <= 0), start + np.flatnonzero(
        side[start:end] >= 0
    )


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        tile, side, table = (
            batch[name].to_numpy() for name in ("tile", "side", "table")
        )
        node, copies, clique = (
            batch[name].to_numpy() for name in ("node", "copies", "clique")
        )
        label = batch["label"].dictionary_encode().indices.to_numpy()
        unit_vectors = _normalize_embeddings(batch["embedding"])
        earlier_keys = as_matrix(batch["earlier_keys"])
        link_counts = np.zeros(len(node), np.int64)
        roots = np.arange(len(node))
        for start, end in pairwise(group_offsets(tile, label, table).tolist()):
            if end - start == 1:
                continue
            left, right = _tile_comparison_rows(side, start, end)
            src, dst = np.nonzero(
                unit_vectors[left] @ unit_vectors[right].T >= min_cosine
            )
            src, dst = left[src], right[dst]
            # Count each pair once: in its clique, or otherwise in the first hash table where it collides.
            is_new_pair = ((side[src] != 0) | (src < dst)) & (
                clique[src] != clique[dst]
            )
            for keys in earlier_keys.T[: table[start]]:
                src, dst = src[is_new_pair], dst[is_new_pair]
                is_new_pair = keys[src] != keys[dst]
            src, dst = src[is_new_pair], dst[is_new_pair]
            if len(src):
                np.add.at(link_counts, src, copies[dst])
                np.add.at(link_counts, dst, copies[src])
                roots[start:end] = start + label_connected_components(
                    src - start, dst - start, end - start
                )
        yield pa.record_batch(
            {"node": node, "links": link_counts, "joined_to": node[roots]}
        ).filter(link_counts > 0)


def _normalize_embeddings(embeddings: pa.Array) -> np.ndarray:
    matrix = as_matrix(embeddings).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
