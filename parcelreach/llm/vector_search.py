"""Exact top-k search over integer vectors, pruned by segment statistics at several resolutions.

Based on Hwang, Han and Ahn, "A Fast Nearest Neighbor Search Algorithm by Nonlinear Embedding" (2012). If two vectors
are split into the same segments, their squared distance is at least the sum over the segments of
``size * ((mean - mean')² + (stddev - stddev')²)``, and finer segments give a tighter bound. Since
``2 q·x = |q|² + |x|² - distance²``, this also gives an upper bound on the inner product.
"""

from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelreach.llm.batches import as_matrix
from parcelreach.operators.skew import spread
from parcelreach.workspace import materialize_with_metrics, snapshot

ROWS_PER_BLOCK = 32_768

Metric = Literal["inner_product", "euclidean"]

_RESULT_SCHEMA = "query_id long, vec_id long, score long"
_QUERY_BATCH_SIZE = 256
_CANDIDATE_BATCH_SIZE = 2048
_MAX_VALUES_PER_BATCH = 1 << 20
_MAX_SAFE_SCORE = 0.999 * 2**63
# While more than this fraction of pairs remains, a dense matrix product is cheaper than gathering individual pairs.
_DENSITY_THRESHOLD = 1 / 32


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if x is null, non-finite or would overflow a long."""
    return F.transform(
        vector,
        lambda x: F.when(
            F.abs(scaled := x.cast("double") * scale) < 2.0**63, F.floor(scaled)
        ),
    )


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: Metric = "inner_product",
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id, rank, vec_id, score``.

    Both inputs have a ``vec_id`` and an integer ``vector``. The score is the inner product or the negative squared
    distance. Ties go to the lower id, and a query never matches its own id. Shorter vectors are zero-padded. Inputs
    are deduplicated by id, keeping the lexicographically smallest vector. Rows with a null id, vector or component are
    dropped, as are pairs whose exact score overflows a long. Other columns are ignored, and the result is empty if
    either input is empty.

    Both sides are hash-partitioned into blocks of about ``rows_per_block``, and each block pair is searched separately.
    """
    if k < 1 or metric not in ("inner_product", "euclidean"):
        raise ValueError(f"Can't search for the best {k} by {metric}.")
    (queries, query_count), (candidates, candidate_count) = _prepare_vectors(
        queries
    ), _prepare_vectors(candidates)
    query_blocks = 1 + query_count // rows_per_block
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    candidate_blocks = max(
        1 + candidate_count // rows_per_block, parallelism // query_blocks
    )

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        replica_col: str,
        num_replicas: int,
    ):
        df = df.withColumn(
            block_col, F.expr(f"int(pmod(xxhash64(vec_id), {num_blocks}))")
        )
        df = df.withColumn(
            replica_col, F.expr(f"explode(sequence(0, {num_replicas - 1}))")
        )
        return spread(df, "query_block", "candidate_block").groupBy(
            "query_block", "candidate_block"
        )

    tile_top_k = (
        group_by_tile(
            queries, "query_block", query_blocks, "candidate_block", candidate_blocks
        )
        .cogroup(
            group_by_tile(
                candidates,
                "candidate_block",
                candidate_blocks,
                "query_block",
                query_blocks,
            )
        )
        .applyInArrow(
            lambda left, right: _search_tile(left, right, k, metric), _RESULT_SCHEMA
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return tile_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def compute_segment_statistics(vectors: np.ndarray) -> list[np.ndarray]:
    """Return segment means and standard deviations scaled by ``sqrt(size)`` at each resolution, coarse to fine.

    Each embedding preserves its vector's norm, and distances between embeddings are lower bounds on vector distances.
    """
    dim, levels = vectors.shape[1], []
    for size in sorted(
        {max(2, dim // num_segments) for num_segments in (1, 4, 16, 64)}, reverse=True
    ):
        starts = np.arange(0, dim, size)
        sizes = np.diff(starts, append=dim)
        means = np.add.reduceat(vectors, starts, axis=1, dtype=float) / sizes
        sum_sq_deviations = np.add.reduceat(
            (vectors - np.repeat(means, sizes, axis=1)) ** 2, starts, axis=1
        )
        levels.append(np.hstack([means * np.sqrt(sizes), np.sqrt(sum_sq_deviations)]))
    return levels


def survivors(
    queries: list[np.ndarray], candidates: list[np.ndarray], max_sq_dist: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return indices of the pairs whose squared-distance lower bound is within ``max_sq_dist`` at every resolution."""
    sq_norm_sums = np.add.outer(
        *(np.square(side[0]).sum(axis=1) for side in (queries, candidates))
    )
    # The lower bound is ``sq_norm_sums - 2 * product``. The tolerance prevents rounding errors from pruning ties.
    min_product = (sq_norm_sums * (1 - 1e-9) - max_sq_dist) / 2
    keep_mask = np.ones(max_sq_dist.shape, bool)
    for left, right in zip(queries, candidates):
        if np.count_nonzero(keep_mask) > _DENSITY_THRESHOLD * keep_mask.size:
            keep_mask &= left @ right.T >= min_product
        else:
            pairs = np.nonzero(keep_mask)
            keep_mask[pairs] = (
                _paired_inner_products(left, right, *pairs) >= min_product[pairs]
            )
    return np.nonzero(keep_mask)


def _prepare_vectors(df: DataFrame) -> tuple[DataFrame, int]:
    valid_df = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<long>) AS vector"
    ).filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    deduped_df, metrics = materialize_with_metrics(
        valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector")),
        snapshot,
        size="count(*)",
    )
    return deduped_df, metrics["size"]


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, metric: Metric
) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if queries.num_rows and candidates.num_rows:
        vectors = as_matrix(candidates["vector"])
        query_vectors = as_matrix(queries["vector"], vectors.shape[1])
        vectors = np.pad(
            vectors, [(0, 0), (0, query_vectors.shape[1] - vectors.shape[1])]
        )
        search = partial(
            _search_with_pruning,
            candidates["vec_id"].to_numpy(),
            vectors,
            compute_segment_statistics(vectors),
            k,
            metric,
        )
        num_batches = 1 + len(query_vectors) // _QUERY_BATCH_SIZE
        results += map(
            search,
            np.array_split(queries["vec_id"].to_numpy(), num_batches),
            np.array_split(query_vectors, num_batches),
        )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _search_with_pruning(
    ids: np.ndarray,
    vectors: np.ndarray,
    levels: list[np.ndarray],
    k: int,
    metric: Metric,
    query_ids: np.ndarray,
    queries: np.ndarray,
) -> np.ndarray:
    """Scan candidates in chunks of increasing size so that each query's k-th best score enables pruning early."""
    query_levels = compute_segment_statistics(queries)
    query_sq_norms, sq_norms = (
        np.einsum("ij,ij->i", side, side) for side in (queries, vectors)
    )
    query_norms, norms = (
        np.linalg.norm(side[0], axis=1) for side in (query_levels, levels)
    )
    top_k = np.zeros((3, 0), np.int64)
    thresholds = np.full(len(queries), -np.inf)
    start = 0
    while start < len(ids):
        chunk = slice(start, start + min(start + k + 1, _CANDIDATE_BATCH_SIZE))
        if metric == "inner_product":
            max_sq_dist = np.add.outer(
                query_norms**2 - 2 * thresholds, norms[chunk] ** 2
            )
        else:
            max_sq_dist = np.add.outer(-thresholds, np.zeros_like(sq_norms[chunk]))
        query_idx, vec_idx = survivors(
            query_levels, [level[chunk] for level in levels], max_sq_dist
        )
        vec_idx = vec_idx + start
        scores = _paired_inner_products(queries, vectors, query_idx, vec_idx)
        max_abs_scores = query_norms[query_idx] * norms[vec_idx]
        if metric == "euclidean":
            scores = 2 * scores - query_sq_norms[query_idx] - sq_norms[vec_idx]
            max_abs_scores = (query_norms[query_idx] + norms[vec_idx]) ** 2
        is_eligible = (ids[vec_idx] != query_ids[query_idx]) & (
            scores >= thresholds[query_idx]
        )
        # int64 arithmetic wraps around, so a score is correct whenever its true value fits, even if its terms overflow.
        for i in np.flatnonzero(is_eligible & (max_abs_scores >= _MAX_SAFE_SCORE)):
            is_eligible[i] = int(scores[i]) == _arbitrary_precision_score(
                queries[query_idx[i]], vectors[vec_idx[i]], metric
            )
        top_k = np.hstack(
            [top_k, np.stack([query_idx, ids[vec_idx], scores])[:, is_eligible]]
        )
        top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
        ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
        thresholds[top_k[0, ranks == k - 1]] = top_k[2, ranks == k - 1]
        top_k, start = top_k[:, ranks < k], chunk.stop
    return np.stack([query_ids[top_k[0]], top_k[1], top_k[2]])


def _arbitrary_precision_score(
    query: np.ndarray, vector: np.ndarray, metric: Metric
) -> int:
    pairs = zip(query.tolist(), vector.tolist())
    return sum(
        a * b if metric == "inner_product" else -((a - b) ** 2) for a, b in pairs
    )


def _paired_inner_products(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the inner products of the given row pairs in batches."""
    num_batches = 1 + len(left_idx) * left.shape[1] // _MAX_VALUES_PER_BATCH
    batches = zip(
        np.array_split(left_idx, num_batches), np.array_split(right_idx, num_batches)
    )
    return np.concatenate(
        [np.einsum("ij,ij->i", left[i], right[j]) for i, j in batches]
    )
