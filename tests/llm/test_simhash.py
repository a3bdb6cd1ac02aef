import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from parcelreach.llm import queries, simhash
from parcelreach.workspace import create_local_df
from tests.llm.corpus import components, documents, prose, sorted_rows, write_documents


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


@pytest.fixture(scope="module")
def grouped(odd_documents):
    """Return (doc_id, text, fingerprint, group) rows, including a chain of incrementally edited near-duplicates."""
    rng = Random(2)
    words = prose(rng, 900).split()
    rows = list(odd_documents)
    for doc_id in range(100, 130):
        words[rng.randrange(len(words))] = "changed"
        rows.append((doc_id, " ".join(words)))
    fingerprints = [fingerprint(text) for _, text in rows]
    edges = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2
    ]
    assert any(fingerprints[i] != fingerprints[j] for i, j in edges)
    return [
        (*row, bits, group)
        for row, bits, group in zip(rows, fingerprints, components(len(rows), edges))
    ]


def lowest_id(grouped_rows, group):
    return min(
        (row[0] for row in grouped_rows if row[3] == group and row[0] is not None),
        default=None,
    )


def test_groups_match_brute_force(spark, tmp_path, grouped):
    result_df = queries.simhash_groups(
        spark, write_documents(tmp_path, [row[:2] for row in grouped])
    )
    expected = [
        (doc_id, f"{bits:016x}", lowest_id(grouped, group))
        for doc_id, _, bits, group in grouped
    ]
    assert sorted_rows(result_df.collect()) == sorted_rows(expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark, grouped):
    docs_df = documents(spark, [row[:2] for row in grouped]).selectExpr(
        "*", "1 AS key", "2 AS copy", "3 AS fingerprint"
    )
    expected = [
        (lowest_id(grouped, group), 1, 2, 3) for group in {row[3] for row in grouped}
    ]
    assert sorted_rows(
        simhash.drop_near_duplicates(docs_df).drop("text").collect()
    ) == sorted_rows(expected)


@pytest.mark.parametrize(
    ("distance", "broadcast_bytes"), [(2, 0), (3, simhash.MAX_BROADCAST_BYTES)]
)
def test_finds_all_similar_pairs_in_skewed_shards_with_or_without_broadcast(
    spark, configure, distance, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = Random(3)
    fingerprints = {
        -12345 ^ sum(1 << bit for bit in rng.sample(range(0, 63, 4), 3))
        for _ in range(400)
    }
    fingerprints |= {rng.getrandbits(63) for _ in range(300)} | {0, -(1 << 63)}
    fingerprints_df = create_local_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges_df = simhash.find_similar_fingerprints(
        fingerprints_df, distance, nodes_per_tree=16, broadcast_bytes=broadcast_bytes
    )
    expected = {
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    }
    assert {tuple(sorted(edge)) for edge in edges_df.collect()} == expected


def test_bk_tree_children_are_keyed_by_hamming_distance_to_parent():
    nodes = np.unique(np.random.default_rng(0).integers(0, 1 << 20, 500))
    parents, distances = simhash.build_tree(nodes)
    assert (
        distances[1:].tolist()
        == [
            int(node ^ nodes[parent]).bit_count()
            for node, parent in zip(nodes, parents)
        ][1:]
    )
    assert len(set(zip(parents[1:], distances[1:]))) == len(nodes) - 1


def test_empty_table(spark, tmp_path):
    assert queries.simhash_groups(spark, write_documents(tmp_path, [])).collect() == []
