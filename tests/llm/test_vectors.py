import math
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from parcelreach.llm import embedding_dedup, queries, vector_search
from parcelreach.llm.embedding_dedup import HashTables, find_near_duplicate_vectors
from parcelreach.workspace import create_local_df
from tests.llm.corpus import components, sorted_rows, write_table

VECTORS_SCHEMA = "vec_id long, vector array<long>"
INVALID_VECTORS = [None, [1.0, None], [1.0, math.nan], [math.inf, 1.0], [-math.inf]]


def write_embeddings(data_dir, vectors):
    ids = pa.array(range(0, 50 * len(vectors), 50), pa.int64())
    return write_table(
        data_dir,
        "embeddings",
        vec_id=ids,
        embedding=pa.array(vectors, pa.list_(pa.float32())),
        label=ids,
    )


def test_nearest_embeddings_match_reference_sql(spark, tmp_path, sample):
    vectors = [row["embedding"] for row in sample("embeddings")[:150]]
    data_dir = write_embeddings(
        tmp_path,
        [*INVALID_VECTORS, *vectors, *[vectors[0]] * 14, [0.0] * 64, [0.0] * 64],
    )
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view("embeddings")
    expected = connection.sql(queries.NEAREST_EMBEDDINGS_SQL).fetchall()
    assert sorted_rows(
        queries.nearest_embeddings(spark, data_dir).collect()
    ) == sorted_rows(expected)


@pytest.mark.parametrize(
    ("metric", "k"), [("inner_product", 5), ("euclidean", 5), ("inner_product", 500)]
)
def test_multi_block_search_matches_full_scan(spark, metric, k):
    rng = np.random.default_rng(0)
    vectors = {
        i: rng.integers(-2, 3, rng.choice([0, 5, 11, 11])).tolist() for i in range(300)
    }
    rows = [
        *vectors.items(),
        (0, vectors[0]),
        (1, [9] * 11),
        (None, [1]),
        (300, None),
        (310, [1, None]),
    ]
    vectors_df = create_local_df(spark, rows, VECTORS_SCHEMA).selectExpr(
        "*", "1 AS score", "2 AS query_block"
    )
    padded = {
        i: np.pad(np.array(vector, int), (0, 11 - len(vector)))
        for i, vector in vectors.items()
    }
    score_fn = (
        np.dot if metric == "inner_product" else lambda a, b: -np.square(a - b).sum()
    )
    expected = [
        (query_id, rank, neighbour_id, -int(negated_score))
        for query_id in range(0, 300, 10)
        for rank, (negated_score, neighbour_id) in enumerate(
            sorted(
                (-score_fn(padded[query_id], vector), i)
                for i, vector in padded.items()
                if i != query_id
            )[:k],
            1,
        )
    ]
    result_df = vector_search.search_top_k(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, k, metric, rows_per_block=20
    )
    assert sorted_rows(result_df.collect()) == sorted_rows(expected)


def test_scores_remain_exact_beyond_double_precision(spark):
    large = 3 * 10**9
    vectors_df = create_local_df(
        spark,
        [(0, [large, 1]), *((i, [large, i]) for i in range(1, 40)), (99, [2**62])],
        VECTORS_SCHEMA,
    )
    actual = vector_search.search_top_k(
        vectors_df.filter("vec_id = 0"), vectors_df, 2
    ).collect()
    assert sorted_rows(actual) == [(0, 1, 39, large**2 + 39), (0, 2, 38, large**2 + 38)]


@pytest.mark.parametrize(
    ("metric", "other", "score"),
    [
        ("inner_product", [5, 4 * 10**9], 2 * 10**10),
        ("euclidean", [4 * 10**9 + 3, 4], -25),
    ],
)
def test_finds_large_norm_vectors_when_score_does_not_overflow(
    spark, metric, other, score
):
    vectors_df = create_local_df(
        spark,
        [(0, [4 * 10**9, 0]), (1, other), (2, [1, 1]), (3, [-(2**40), 0])],
        VECTORS_SCHEMA,
    )
    assert sorted_rows(
        vector_search.search_top_k(
            vectors_df.filter("vec_id = 0"), vectors_df, 1, metric
        ).collect()
    ) == [(0, 1, 1, score)]


def test_lower_bounds_tighten_with_resolution_and_prune_candidates():
    vectors = np.random.default_rng(1).integers(-9, 10, (200, 50)).cumsum(axis=1)
    levels = vector_search.compute_segment_statistics(vectors)
    distances = [
        np.square(level[:, None] - level).sum(axis=2) for level in (*levels, vectors)
    ]
    assert all((bound <= distances[-1] + 1e-6).all() for bound in distances)
    assert sorted(means := [bound.mean() for bound in distances]) == means
    thresholds = np.full((200, 200), np.quantile(distances[-1], 0.02))
    candidate_mask = np.zeros((200, 200), bool)
    candidate_mask[vector_search.survivors(levels, levels, thresholds)] = True
    assert (
        candidate_mask[distances[-1] <= thresholds].all()
        and candidate_mask.mean() < 0.03
    )


def test_near_duplicate_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    cluster = rng.normal(size=24) + rng.normal(size=(150, 24)) * rng.uniform(
        0.05, 0.4, (150, 1)
    )
    vectors = [
        *cluster.tolist(),
        *rng.normal(size=(150, 24)).tolist(),
        *(3 * cluster[:9]).tolist(),
        *cluster[:9].tolist(),
    ]
    rows = [
        (i, vector, i % 3 // 2)
        for i, vector in enumerate([*vectors, [1.0, 2.0], [1.0, 2.0, 0.0]])
    ]
    rows += [rows[200], (None, vectors[201], 0)]
    isolated_rows = [
        (400 + i, vector, 0)
        for i, vector in enumerate(
            [*INVALID_VECTORS, *INVALID_VECTORS, [], [0.0], [0.0]]
        )
    ]
    isolated_rows += [(500, vectors[0], None), (501, vectors[0], None)]
    unit_vectors = [
        np.pad(vector, (0, 24 - len(vector))) / np.linalg.norm(vector)
        for _, vector, _ in rows
    ]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (i, j)
        for i, j in pairs
        if rows[i][2] == rows[j][2] and unit_vectors[i] @ unit_vectors[j] >= 0.93
    ]
    degrees = np.bincount(np.ravel(edges), minlength=len(rows)).tolist()
    expected = [
        (row[0], degree, min_id, row[0] == min_id)
        for row, degree, min_id in zip(rows, degrees, components(len(rows), edges))
    ]
    expected += [(row[0], 0, row[0], True) for row in isolated_rows]
    embeddings_df = create_local_df(
        spark, rows + isolated_rows, "vec_id long, embedding array<double>, label int"
    )
    result_df = find_near_duplicate_vectors(
        embeddings_df.selectExpr("*", "1 AS node", "2 AS kept"),
        recall=1 - 1e-9,
        rows_per_slice=30,
    )
    assert len(edges) > 1000 and sorted_rows(result_df.collect()) == sorted_rows(
        expected
    )


def test_embedding_groups_match_brute_force(spark, tmp_path):
    rng = np.random.default_rng(5)
    vectors = (
        (rng.normal(size=(30, 1, 64)) + 0.2 * rng.normal(size=(30, 4, 64)))
        .reshape(-1, 64)
        .astype("f4")
    )
    labels = rng.integers(2, size=120)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    edges = [
        (i, j)
        for i, j in combinations(range(120), 2)
        if labels[i] == labels[j] and unit_vectors[i] @ unit_vectors[j] >= 0.93
    ]
    degrees = np.bincount(np.ravel(edges), minlength=120).tolist()
    expected = [
        (i, degrees[i], min_id, i == min_id)
        for i, min_id in enumerate(components(120, edges))
    ]
    data_dir = write_table(
        tmp_path, "embeddings", vec_id=range(120), embedding=list(vectors), label=labels
    )
    assert len(edges) > 50 and sorted_rows(
        queries.embedding_groups(spark, data_dir).collect()
    ) == sorted_rows(expected)


@pytest.mark.parametrize(("min_cosine", "most_copies"), [(0.93, 3), (1.0, 13)])
def test_splits_skewed_bucket_into_bounded_tiles_and_skips_intra_clique_pairs(
    spark, min_cosine, most_copies
):
    cluster = (
        1
        + np.random.default_rng(3).normal(size=(600, 8))
        * np.repeat([0.001, 0.5], [570, 30])[:, None]
    )
    rows = [(i, 0, 1, vector) for i, vector in enumerate(cluster.tolist())]
    nodes_df = create_local_df(
        spark, rows, "node long, label int, copies long, embedding array<double>"
    )
    hashed_df = embedding_dedup.with_cliques(
        embedding_dedup.with_lsh_keys(nodes_df, HashTables(1.5, 3, 2)), min_cosine, 50
    )
    [tiles_df] = embedding_dedup.iter_tile_passes(hashed_df, 2, rows_per_slice=50)
    tile_sizes = [row["count"] for row in tiles_df.groupBy("tile").count().collect()]
    assert max(tile_sizes) < 150 and sum(tile_sizes) <= 2 * 600 * most_copies


@pytest.mark.parametrize("rows", [100, 10**6, 10**9])
def test_lsh_recall_at_threshold_holds_across_table_sizes(rows):
    rng = np.random.default_rng(4)
    bases = np.linalg.qr(rng.normal(size=(3000, 64, 2))).Q
    first = bases[:, :, 0]
    second = bases @ [0.93, math.sqrt(1 - 0.93**2)]
    hash_tables = HashTables.tuned(rows, 0.93, 0.999)
    hamming_distances = np.bitwise_count(
        hash_tables.sketches(first) ^ hash_tables.sketches(second)
    ).sum(axis=1)
    has_shared_key = (hash_tables.keys(first) == hash_tables.keys(second)).any(axis=1)
    assert (
        has_shared_key & (hamming_distances <= hash_tables.sketch_radius)
    ).mean() > 0.995


def make_vector_pairs(cosines, seed):
    """Return independent pairs of unit vectors, where rows 2i and 2i + 1 have cosine similarity ``cosines[i]``."""
    bases = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(cosines), 64, 2))
    ).Q
    paired_vectors = np.einsum(
        "ijk,ki->ij", bases, [cosines, np.sqrt(1 - np.square(cosines))]
    )
    return np.stack([bases[:, :, 0], paired_vectors], axis=1).reshape(-1, 64)


def test_finds_pairs_just_above_threshold_and_none_just_below(spark, tmp_path):
    vectors = make_vector_pairs([0.9301] * 2000 + [0.9299] * 500, seed=6)
    data_dir = write_table(
        tmp_path,
        "embeddings",
        vec_id=range(5000),
        embedding=list(vectors),
        label=[0] * 5000,
    )
    linked_rows = (
        queries.embedding_groups(spark, data_dir).filter("n_links > 0").collect()
    )
    assert all(
        (row.n_links, row.component_id) == (1, row.vec_id // 2 * 2)
        and row.vec_id < 4000
        for row in linked_rows
    )
    assert len(linked_rows) / 4000 > 0.995


def test_vectors_are_fetched_once_and_only_for_near_duplicates(spark):
    rows = [
        (i, 0, 1, vector)
        for i, vector in enumerate(
            make_vector_pairs([0.99] * 20 + [0.0] * 480, seed=7).tolist()
        )
    ]
    nodes_df = create_local_df(
        spark, rows, "node long, label int, copies long, embedding array<double>"
    )
    hash_tables = HashTables.tuned(len(rows), 0.93, 0.999)
    nodes_df = embedding_dedup.with_cliques(
        embedding_dedup.with_lsh_keys(nodes_df, hash_tables), 0.93, 1024
    )
    assert "embedding" not in nodes_df.columns
    members = embedding_dedup.find_candidate_groups(
        nodes_df, hash_tables, 1024
    ).collect()
    assert (
        sorted(row.node for row in members) == list(range(40))
        and len({row.party for row in members}) == 20
    )


def test_vector_with_nulls_is_not_a_duplicate_of_its_non_null_values(spark):
    rows = [
        (1, [1.0], 0),
        (2, [1.0], 0),
        (3, [1.0, None], 0),
        (4, [0.0, 1.0], None),
        (5, [1.0], None),
    ]
    result_df = find_near_duplicate_vectors(
        create_local_df(spark, rows, "vec_id long, embedding array<float>, label int")
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (i, int(i < 3), i - (i == 2), i != 2) for i in range(1, 6)
    ]


@pytest.mark.parametrize(
    "query", [queries.nearest_embeddings, queries.embedding_groups]
)
def test_empty_table(spark, tmp_path, query):
    assert query(spark, write_embeddings(tmp_path, [])).collect() == []
