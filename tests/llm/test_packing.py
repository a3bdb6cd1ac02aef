import math
import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from parcelreach.llm import packing, queries
from parcelreach.llm.packing import PackingRules, pack_best_fit
from parcelreach.llm.word_cache import WordCache, get_vocabulary_path
from parcelreach.workspace import create_local_df
from tests.llm.corpus import documents, prose, sorted_rows, write_documents

EDGE_CASE_STRINGS = [
    *" \n\t.,'s1aZΣİ中😀\x01\x1c\x85\xa0",
    "\N{COMBINING ACUTE ACCENT}",
    "\N{EM SPACE}",
    "<|endoftext|>",
    "'ll",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return get_vocabulary_path(queries.PACKING_TOKENIZER)


def assert_gapless(rows, max_tokens):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length or 0
    assert max(sequence_lengths.values()) <= max_tokens
    return len(sequence_lengths)


def test_pieces_match_tokenizer_and_pack_into_fewest_sequences(
    spark, tmp_path, odd_documents, tokenizer_file
):
    rng = Random(6)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    texts = [
        "a " * 4095,
        "a " * 4096,
        *("".join(rng.choices(EDGE_CASE_STRINGS, k=40)) for _ in range(300)),
    ]
    rows = [*odd_documents, *enumerate(texts, 100)]
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 4096)):
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    len(chunk := ids[start : start + 4096]),
                    zlib.crc32(chunk),
                )
            )
    packed = queries.packed_documents(spark, write_documents(tmp_path, rows)).collect()
    assert sorted_rows(row[:5] for row in packed) == sorted_rows(expected)
    assert assert_gapless(packed, 4096) == math.ceil(
        sum(row.length for row in packed) / 4096
    )


@pytest.mark.parametrize("choice", ["residual_norm", "dot_product"])
def test_respects_all_capacity_limits(choice):
    lengths = np.sort(np.random.default_rng(0).geometric(0.08, 2000).clip(max=50))[::-1]
    bins, _ = pack_best_fit(lengths, PackingRules(100, 9, 2600, (1, 1, 1), choice))
    loads = [np.bincount(bins, lengths**power) for power in (1, 0, 2)]
    assert [int(load.max()) for load in loads[:2]] == [100, 9] and 2500 < loads[
        2
    ].max() <= 2600


def test_weights_determine_choice_among_feasible_bins():
    lengths = np.array([7, 4, 1, 1, 1])
    assert pack_best_fit(lengths, PackingRules(10, 5, 100, (1, 0, 0)))[0].tolist() == [
        0,
        1,
        0,
        0,
        0,
    ]
    assert pack_best_fit(np.array([6, 5, 5, 1]), PackingRules(10, 5, 100, (0, 1, 0)))[
        0
    ].tolist() == [0, 1, 1, 0]
    assert pack_best_fit(np.array([8, 3, 3, 1]), PackingRules(10, 5, 100, (0, 1, 0)))[
        0
    ].tolist() == [0, 1, 1, 1]


def test_pools_are_balanced_under_key_skew_and_have_disjoint_sequences(spark):
    rng = Random(7)
    rows = [(None, rng.randint(1, 60), 1, 2, 3) for _ in range(3000)] + [
        (None, None, 1, 2, 3)
    ]
    pieces = create_local_df(
        spark, rows, "doc_id long, length long, row int, pool int, offset int"
    )
    packed = packing.pack_pieces(
        pieces, PackingRules(tokens=100), pieces_per_pool=400
    ).collect()
    assert sorted_rows(row[:4] for row in packed) == sorted_rows(
        row[:4] for row in rows
    )
    assert (
        assert_gapless(packed, 100)
        <= 1.02 * sum(row.length or 0 for row in packed) / 100
    )
    assert np.bincount([row.sequence_id % 8 for row in packed]).max() < 450


def test_sequences_concatenate_piece_token_ids(spark, tokenizer_file):
    docs = documents(spark, [(1, "a b c"), (2, None)])
    pieces = packing.tokenize_into_pieces(docs, tokenizer_file, word_by_word=False)
    (sequence,) = packing.assemble_sequences(packing.pack_pieces(pieces)).collect()
    ids = Tokenizer.from_file(tokenizer_file).encode("a b c").ids
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [*ids, 1, 1]
    assert (sequence.doc_ids, sequence.lengths) == ([1, 2], [4, 1])


def test_word_cache_eviction_does_not_change_results():
    def encode_as_byte_ids(words):
        return pa.array([[*word.encode()] for word in words], pa.list_(pa.int32()))

    rng, cache = Random(8), WordCache(max_bytes=2000)
    for _ in range(5):
        texts = [prose(rng, 200).encode() for _ in range(3)]
        ids = cache.encode(pa.array(texts), encode_as_byte_ids)
        assert list(map(bytes, ids.to_pylist())) == texts


def test_rejects_piece_longer_than_sequence(spark):
    with pytest.raises(ValueError, match="doesn't fit"):
        packing.pack_pieces(create_local_df(spark, [(5000,)], "length long"))


def test_empty_table(spark, tmp_path):
    assert (
        queries.packed_documents(spark, write_documents(tmp_path, [])).collect() == []
    )


@pytest.mark.parametrize("choice", ["residual_norm", "dot_product"])
def test_assigns_each_piece_to_lowest_cost_feasible_bin(choice):
    rules = PackingRules(64, 5, 1500, (1.0, 0.5, 0.25), choice)
    rng = Random(5)
    capacity = (64, 5, 1500)
    lengths = [rng.randint(1, 38) for _ in range(400)]
    free_capacity = []

    def weighted_dot(left, right):
        return sum(
            w * a * b / limit**2
            for w, a, b, limit in zip(rules.weights, left, right, capacity)
        )

    for length, bin_id, offset in zip(
        lengths, *pack_best_fit(np.array(lengths), rules)
    ):
        demand = length, 1, length**2
        residuals = [
            [free - needed for free, needed in zip(available, demand)]
            for available in [*free_capacity, capacity]
        ]
        feasible_bins = [i for i in range(len(free_capacity)) if min(residuals[i]) >= 0]
        if choice == "residual_norm":
            costs = {i: weighted_dot(residuals[i], residuals[i]) for i in feasible_bins}
        else:
            costs = {
                i: -weighted_dot(free_capacity[i], demand)
                / math.sqrt(weighted_dot(free_capacity[i], free_capacity[i]))
                for i in feasible_bins
            }
        assert (
            costs[bin_id] <= min(costs.values()) + 1e-12
            if feasible_bins
            else bin_id == len(free_capacity)
        )
        assert offset == 64 - residuals[bin_id][0] - length
        free_capacity[bin_id : bin_id + 1] = [residuals[bin_id]]
