"""Byte-level BPE encoding and decoding, implemented as DuckDB queries that each task runs on its own partition.

Based on Sennrich et al., "Neural Machine Translation of Rare Words with Subword Units" (2016). The vocabulary is a
``tiktoken`` rank file, and the token IDs match that library's output for ordinary text.
"""

import base64
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate, batched
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelreach.kernels.arrays import lengths_to_offsets, offsets_to_parent_indices
from parcelreach.llm.batches import (
    WorkerSingleton,
    unflatten_bytes,
    flatten_bytes,
    pieces,
    with_kernel_columns,
)
from parcelreach.llm.frames import utf8
from parcelreach.llm.word_cache import WordCache, concat_lists

# Pre-tokenization pattern: splits text into words that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Query cost is quadratic in word length, so longer words are encoded in overlapping windows.
MAX_SQL_WORD_LENGTH = 256

# Each row holds a token, its position in a word and the next token. Each iteration merges every word's leftmost
# lowest-rank pair. A word with no mergeable pair is marked as finished and excluded from later iterations.
BPE_MERGE_SQL = """
WITH RECURSIVE tokens(word, position, token, follower, finished) AS (
    SELECT word, position, token, follower, false FROM symbols
    UNION ALL (
        WITH unfinished AS (SELECT * FROM tokens WHERE NOT finished),
        choices AS (
            SELECT word, min(rank) AS merged, arg_min(position, rank::BIGINT << 32 | position) AS place
            FROM unfinished JOIN merges USING (token, follower)
            GROUP BY word
        )
        SELECT
            word,
            CASE WHEN position > place THEN position - 1 ELSE position END,
            CASE WHEN position = place + 1 THEN merged ELSE token END,
            CASE WHEN position = place - 1 THEN merged ELSE follower END,
            place IS NULL
        FROM unfinished LEFT JOIN choices USING (word)
        WHERE position IS DISTINCT FROM place
    )
)
SELECT list(token ORDER BY position) FROM tokens WHERE finished GROUP BY word ORDER BY word
"""

DECODE_TOKENS_SQL = """
SELECT text, list(bytes ORDER BY position)
FROM encoded JOIN vocabulary USING (token)
GROUP BY text
ORDER BY text
"""

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_TEXT_BATCH_BYTES = 2 << 20
# The recursive query retains the rows from every iteration, on the order of a hundred times its input size.
_QUERY_BATCH_BYTES = 1 << 18
_TOKEN_BATCH_SIZE = 1 << 16
_WINDOW_BYTES = 80
_WINDOW_STRIDE = 56
_WINDOWS_AT_ONCE = 512


class ByteBpe:
    """A BPE tokenizer whose vocabulary is read on the driver and broadcast. Its size is independent of the data.

    Rows are processed independently, and empty input gives empty output. Output columns overwrite same-named columns.
    """

    def __init__(self, spark: SparkSession, rank_file: str):
        lines = filter(
            None, map(bytes.split, Path(rank_file).read_bytes().splitlines())
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(f"{rank_file} doesn't give every byte a rank.")
        self._codec = WorkerSingleton(spark, BpeCodec, ranks)

    def encode(self, df: DataFrame) -> DataFrame:
        """Tokenize ``text`` into ``ids``. Null or empty text has no tokens. Special tokens are treated as plain text."""
        codec = self._codec
        return with_kernel_columns(
            df,
            lambda texts: [codec.get().encode(texts)],
            "ids array<int>",
            utf8("text"),
            piece_bytes=_TEXT_BATCH_BYTES,
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``ids`` into a binary ``decoded`` column, null if ``ids`` is null or has a null or unknown ID."""
        codec = self._codec
        return with_kernel_columns(
            df, lambda ids: [codec.get().decode(ids)], "decoded binary", F.col("ids")
        )

    def round_trip(self, df: DataFrame) -> DataFrame:
        """Encode and then decode in a single UDF, so that one worker holds the vocabulary instead of two."""
        codec = self._codec

        def encode_and_decode(texts: pa.Array) -> list:
            return [ids := codec.get().encode(texts), codec.get().decode(ids)]

        return with_kernel_columns(
            df,
            encode_and_decode,
            "ids array<int>, decoded binary",
            utf8("text"),
            piece_bytes=_TEXT_BATCH_BYTES,
        )


class BpeCodec:
    """A per-worker BPE encoder and decoder, backed by a private in-memory DuckDB database."""

    def __init__(self, ranks: dict[bytes, int]):
        self._cache = WordCache()
        self._database = _create_vocabulary_database(ranks)
        self._sizes = {rank: len(token) for token, rank in ranks.items()}
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._cache.encode(texts, self._split_and_encode)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        row_offsets = lengths_to_offsets(lengths)
        tokens = pc.list_flatten(ids)
        matched_counts = np.zeros_like(lengths)
        byte_lengths = np.zeros_like(lengths)
        chunks = [np.zeros(0, np.uint8)]
        for start in range(0, len(tokens), _TOKEN_BATCH_SIZE):
            positions = start + np.arange(
                len(batch := tokens[start : start + _TOKEN_BATCH_SIZE]), dtype=np.int32
            )
            row_idx = offsets_to_parent_indices(
                np.clip(row_offsets, start, start + len(batch))
            ).astype(np.int32)
            matched_idx, token_bytes = self._query(
                DECODE_TOKENS_SQL,
                "encoded",
                {"text": row_idx, "position": positions, "token": batch},
            )
            data, offsets = flatten_bytes(token_bytes.values)
            matched_counts[matched_idx] += np.diff(token_bytes.offsets)
            byte_lengths[matched_idx] += np.diff(offsets[token_bytes.offsets])
            chunks.append(data)
        decoded = unflatten_bytes(
            np.concatenate(chunks), lengths_to_offsets(byte_lengths)
        ).cast(pa.binary())
        return pc.if_else(
            pc.and_(ids.is_valid(), matched_counts == lengths), decoded, None
        )

    def _split_and_encode(self, chunks: list[str]) -> pa.ListArray:
        word_lists = pa.array(
            list(map(regex.compile(SPLIT_PATTERN).findall, chunks)),
            pa.list_(pa.large_string()),
        )
        words = word_lists.values.cast(pa.large_binary()).dictionary_encode()
        batches = pieces(
            [pa.record_batch({"word": words.dictionary})], _QUERY_BATCH_BYTES
        )
        ids = pa.concat_arrays([self._encode_words(batch["word"]) for batch in batches])
        return concat_lists(ids.take(words.indices), word_lists.offsets)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_long = pc.binary_length(words).to_numpy() > MAX_SQL_WORD_LENGTH
        long_words = words.filter(is_long).to_pylist()
        windows = self._each_contracted(
            word[start:stop]
            for word in long_words
            for start, stop in _iter_word_windows(word)
        )
        long_word_ids = pa.array(
            [self._splice(word, windows) for word in long_words], _TOKEN_IDS_TYPE
        )
        original_order = np.argsort(np.argsort(is_long, stable=True))
        return pa.concat_arrays(
            [self._contract(words.filter(~is_long)), long_word_ids]
        ).take(original_order)

    def _contract(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(words)
        word_idx = offsets_to_parent_indices(offsets).astype(np.int32)
        tokens = self._byte_tokens[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        positions = (np.arange(len(data)) - offsets[word_idx]).astype(np.int32)
        symbols = {
            "word": word_idx,
            "position": positions,
            "token": tokens,
            "follower": next_tokens,
        }
        return self._query(BPE_MERGE_SQL, "symbols", symbols)[0].cast(_TOKEN_IDS_TYPE)

    def _each_contracted(self, words: Iterator[bytes]) -> Iterator[list[int]]:
        for batch in batched(words, _WINDOWS_AT_ONCE):
            distinct = pa.array(batch).dictionary_encode()
            yield from self._contract(distinct.dictionary).take(
                distinct.indices
            ).to_pylist()

    def _splice(self, word: bytes, windows: Iterator[list[int]]) -> list[int]:
        """Combine the token IDs of overlapping windows into the encoding of a long word.

        An encoding is correct if every adjacent token pair is unchanged when re-encoded in isolation, so two encodings
        can be joined at any token they share at the same offset. A window with none is extended left and re-encoded.
        """
        merged_tokens, window_cache = [], {}
        for (start, stop), ids in zip(_iter_word_windows(word), windows):
            while True:
                window_tokens = list(
                    zip(accumulate(map(self._sizes.get, ids), initial=start), ids)
                )
                overlap = set(window_tokens).intersection(
                    merged_tokens[bisect_left(merged_tokens, (start,)) :]
                )
                if overlap or not start:
                    break
                start = merged_tokens[
                    max(bisect_right(merged_tokens, (start,)) - 1, 0)
                ][0]
                if (extended_window := word[start:stop]) not in window_cache:
                    (window_cache[extended_window],) = self._each_contracted(
                        iter([extended_window])
                    )
                ids = window_cache[extended_window]
            anchor = min(overlap) if start else (0,)
            merged_tokens[bisect_left(merged_tokens, anchor) :] = window_tokens[
                bisect_left(window_tokens, anchor) :
            ]
        return [token for _, token in merged_tokens]

    def _query(self, sql: str, view_name: str, columns: dict) -> list[pa.Array]:
        result = (
            self._database.register(view_name, pa.table(columns))
            .sql(sql)
            .to_arrow_table()
        )
        return [column.combine_chunks() for column in result.columns]


def _iter_word_windows(word: bytes) -> Iterator[tuple[int, int]]:
    starts = range(0, len(word) - _WINDOW_BYTES + _WINDOW_STRIDE, _WINDOW_STRIDE)
    return ((start, start + _WINDOW_BYTES) for start in starts)


def _create_vocabulary_database(ranks: dict[bytes, int]) -> duckdb.DuckDBPyConnection:
    """Create a database with a ``vocabulary`` table and a ``merges`` table of every two-token split of each token."""
    merges = [
        (ranks[token[:split]], ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    connection = duckdb.connect(config={"threads": 1, "temp_directory": ""})
    columns = list(np.array(merges, np.int32).reshape(-1, 3).T)
    connection.from_arrow(pa.table(columns, ["token", "follower", "rank"])).create(
        "merges"
    )
    tokens = pa.array(ranks.values(), pa.int32())
    connection.from_arrow(pa.table({"token": tokens, "bytes": list(ranks)})).create(
        "vocabulary"
    )
    return connection
