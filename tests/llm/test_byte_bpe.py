import base64
import hashlib
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import tiktoken

from parcelreach.llm import queries
from parcelreach.llm.byte_bpe import (
    MAX_SQL_WORD_LENGTH,
    SPLIT_PATTERN,
    ByteBpe,
    BpeCodec,
)
from parcelreach.llm.word_cache import get_vocabulary_path
from parcelreach.workspace import create_local_df
from tests.llm.corpus import documents, sorted_rows, write_documents

EDGE_CASE_STRINGS = [
    *"   \n\r\t\v.,'s1aaZЖ中😀\0\x1c\x1f\x85\xa0½\N{EM SPACE}\N{IDEOGRAPHIC SPACE}",
    "<|endoftext|>",
    "'ll",
]


def load(name):
    lines = map(bytes.split, Path(get_vocabulary_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return ranks, tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("name", [queries.BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_encode_matches_tiktoken_on_edge_cases_and_long_words(name):
    (ranks, reference), rng = load(name), Random(9)
    texts = [
        "".join(rng.choices(EDGE_CASE_STRINGS, k=rng.randint(0, 30)))
        for _ in range(2000)
    ]
    for length in (7, MAX_SQL_WORD_LENGTH, MAX_SQL_WORD_LENGTH + 1, 20_001):
        texts += [
            "a" * length,
            " " * length,
            "=" * length,
            "".join(rng.choices("etaoinsh", k=length)),
        ]
    texts += [
        "".join(rng.choice("-=*_.") * rng.randint(1, 150) for _ in range(9)),
        "x" + "中😀ab" * 200,
    ]
    codec = BpeCodec(ranks)
    data = pa.array([text.encode() for text in texts])
    ids = codec.encode(data)
    assert ids.to_pylist() == list(map(reference.encode_ordinary, texts))
    assert codec.decode(ids) == data
    assert codec.encode(pa.array([b"b" * 999])).to_pylist() == [
        reference.encode_ordinary("b" * 999)
    ]
    assert codec.decode(codec.encode(pa.array([b""]))).to_pylist() == [b""]


def test_round_trip_digests_match_reference(spark, tmp_path, odd_documents):
    _, reference = load(queries.BYTE_RANKS)
    expected = []
    for doc_id, text in odd_documents:
        ids = reference.encode_ordinary(text or "")
        digests = (
            hashlib.sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), text or "")
        )
        expected.append((doc_id, len(ids), *digests))
    result = queries.token_round_trip(spark, write_documents(tmp_path, odd_documents))
    assert sorted_rows(result.collect()) == sorted_rows(expected)


def test_token_ids_decode_to_original_text(spark, odd_documents):
    codec = ByteBpe(spark, get_vocabulary_path(queries.BYTE_RANKS))
    decoded = codec.decode(
        codec.encode(documents(spark, odd_documents)).drop("text")
    ).select("doc_id", "decoded")
    assert sorted_rows(decoded.collect()) == sorted_rows(
        (i, (text or "").encode()) for i, text in odd_documents
    )


def test_invalid_token_ids_decode_to_null(spark):
    rows = [
        ([64, 65], b"ab"),
        ([], b""),
        (None, None),
        ([64, None], None),
        ([64, 50256], None),
        ([-1], None),
    ]
    df = (
        create_local_df(spark, rows, "ids array<int>, result binary")
        .selectExpr("*", "1 AS decoded")
        .coalesce(1)
    )
    decoded = (
        ByteBpe(spark, get_vocabulary_path(queries.BYTE_RANKS)).decode(df).collect()
    )
    assert (
        [row.decoded for row in decoded]
        == [row.result for row in decoded]
        == [row[1] for row in rows]
    )


def test_round_trip_handles_empty_table(spark, tmp_path):
    assert (
        queries.token_round_trip(spark, write_documents(tmp_path, [])).collect() == []
    )
