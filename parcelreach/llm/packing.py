"""Sequence packing of training documents using best-fit vector bin packing.

Based on Panigrahy et al., "Heuristics for Vector Bin Packing" (2011), and Ding et al., "Fewer Truncations Improve
Language Modeling" (2024). Each sequence has a capacity for tokens, documents and attention cost. Without cross-document
attention, the attention cost of a document is the square of its length.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcelreach.kernels.arrays import expand_ranges, to_list_array, lengths_to_offsets
from parcelreach.llm.batches import WorkerSingleton, unflatten_bytes, pieces
from parcelreach.llm.frames import unique_column_name, utf8
from parcelreach.llm.word_cache import WordCache
from parcelreach.operators.skew import spread
from parcelreach.workspace import materialize_with_metrics, snapshot

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
PIECES_PER_POOL = 10_000

_TEXT_BATCH_BYTES = 4 << 20
_WORDS_PER_CALL = 256
_WORD_SEPARATOR = " \x01 "


@dataclass(frozen=True)
class PackingRules:
    """Per-sequence capacity limits and the heuristic for choosing among sequences that can fit a piece.

    ``weights`` apply to tokens, documents and attention, each normalized by its capacity. ``residual_norm`` picks the
    sequence with the least remaining capacity after placement. ``dot_product`` picks the one whose remaining capacity
    vector is best aligned with the piece's demand vector.
    """

    tokens: int = SEQUENCE_TOKENS
    documents: int = 1024
    attention: int = SEQUENCE_TOKENS**2
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    choice: Literal["residual_norm", "dot_product"] = "residual_norm"

    def __post_init__(self):
        if (
            min(self.tokens, self.documents, self.attention) < 1
            or min(self.weights) < 0
            or not any(self.weights)
        ):
            raise ValueError(
                "Capacities must be positive, and weights neither negative nor all zero."
            )
        if self.choice not in ("residual_norm", "dot_product"):
            raise ValueError(f"Unknown choice of bins: {self.choice}.")


def tokenize_into_pieces(
    docs_df: DataFrame,
    tokenizer_file: str,
    max_tokens: int = SEQUENCE_TOKENS,
    eod_token_id: int = END_OF_DOCUMENT_ID,
    word_by_word: bool = True,
) -> DataFrame:
    """Tokenize each ``text``, append ``eod_token_id``, and split only the documents longer than ``max_tokens``.

    Each output row has ``doc_id``, the ``piece`` index, its ``start`` offset in the document, its ``length``, and its
    token ``ids`` as little-endian uint32 values. Null or empty text produces one piece containing only
    ``eod_token_id``. Every input row is treated as a separate document, regardless of its ID. Disable ``word_by_word``
    for tokenizers whose tokens can span whitespace.
    """
    tokenizer = WorkerSingleton(
        docs_df.sparkSession, _CachingTokenizer, Path(tokenizer_file).read_text("utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, _TEXT_BATCH_BYTES):
            encoded = tokenizer.get().encode(batch["data"], word_by_word)
            offsets = encoded.offsets.to_numpy().astype(np.int64)
            token_ids = np.insert(
                encoded.values.to_numpy(), offsets[1:], eod_token_id
            ).astype("<u4")
            doc_lengths = np.diff(offsets) + 1
            doc_idx, piece_idx = expand_ranges(
                np.zeros_like(doc_lengths), -(-doc_lengths // max_tokens)
            )
            piece_lengths = np.minimum(
                doc_lengths[doc_idx] - piece_idx * max_tokens, max_tokens
            )
            id_bytes = unflatten_bytes(
                token_ids.view(np.uint8),
                token_ids.itemsize * lengths_to_offsets(piece_lengths),
            )
            columns = [
                batch["doc_id"].take(doc_idx),
                piece_idx.astype(np.int32),
                piece_idx * max_tokens,
                piece_lengths,
            ]
            yield pa.record_batch(
                [*columns, id_bytes.cast(pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    texts_df = docs_df.select(F.col("doc_id").cast("long"), utf8("text").alias("data"))
    return texts_df.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    df: DataFrame,
    rules: PackingRules = PackingRules(),
    pieces_per_pool: int = PIECES_PER_POOL,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and a contiguous ``offset`` in that sequence, based on its token ``length``.

    Rows are distributed evenly into pools of about ``pieces_per_pool``, regardless of their keys, and each pool is
    packed in descending length order. Only lengths, not payloads, are shuffled to the pools. Duplicate rows are placed
    separately, a null length counts as zero, and a piece too large for an empty sequence raises ``ValueError``.
    Existing ``sequence_id`` and ``offset`` columns are replaced, and empty input produces empty output.
    """
    id_col = unique_column_name(df, "row")
    indexed_df = df.drop("sequence_id", "offset").withColumn(
        id_col, F.monotonically_increasing_id()
    )
    snapshot_df, metrics = materialize_with_metrics(
        indexed_df, snapshot, pieces="count(*)", longest="coalesce(max(length), 0)"
    )
    if metrics["longest"] > rules.tokens or metrics["longest"] ** 2 > rules.attention:
        raise ValueError(
            f"A piece of {metrics['longest']} tokens doesn't fit into an empty sequence."
        )
    num_pools = 1 + metrics["pieces"] // pieces_per_pool

    def pack_pool(key: tuple, pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("length", "descending"), (id_col, "ascending")])
        bins, offsets = pack_best_fit(pool["length"].to_numpy(), rules)
        return pa.table(
            {
                id_col: pool[id_col],
                "sequence_id": bins * num_pools + key[0].as_py(),
                "offset": offsets,
            }
        )

    lengths_df = snapshot_df.selectExpr(
        id_col,
        "greatest(length, 0L) AS length",
        f"pmod(xxhash64({id_col}), {num_pools}) AS pool",
    )
    assignments_df = (
        spread(lengths_df, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, f"{id_col} long, sequence_id long, offset long")
    )
    return snapshot_df.join(assignments_df, id_col).drop(id_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated token ``ids``, document IDs and piece lengths in order."""
    grouped_df = packed_df.groupBy("sequence_id").agg(
        F.expr("sort_array(collect_list(struct(offset, doc_id, length, ids))) AS parts")
    )
    return grouped_df.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, binary(''), (joined, ids) -> concat(joined, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.length AS lengths",
    )


def pack_best_fit(
    lengths: np.ndarray, rules: PackingRules
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order and return the bin index and offset of each.

    A new bin is opened only when the piece fits in no open bin. Ties go to the bin that was opened first.
    """
    capacity = np.array([[rules.tokens], [rules.documents], [rules.attention]], float)
    weights = np.array(rules.weights) / capacity[:, 0] ** 2
    demands = np.stack(
        [lengths, np.ones(len(lengths)), np.square(lengths, dtype=float)], axis=1
    )[:, :, None]
    residual = np.repeat(capacity, len(lengths), axis=1)
    num_bins = 0
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    for piece_idx, demand in enumerate(demands):
        feasible = np.flatnonzero((residual[:, :num_bins] >= demand).all(axis=0))
        if not len(feasible):
            bin_idx, num_bins = num_bins, num_bins + 1
        elif rules.choice == "residual_norm":
            bin_idx = feasible[
                np.argmin(weights @ (residual[:, feasible] - demand) ** 2)
            ]
        else:
            available = residual[:, feasible]
            bin_idx = feasible[
                np.argmax(
                    weights
                    @ (available * demand)
                    / np.sqrt(weights @ available**2 + 1e-18)
                )
            ]
        bins[piece_idx], offsets[piece_idx] = (
            bin_idx,
            rules.tokens - residual[0, bin_idx],
        )
        residual[:, bin_idx] -= demand[:, 0]
    return bins, offsets


class _CachingTokenizer:
    """Tokenizer wrapper that caches token IDs so each distinct word is encoded only once."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._cache = WordCache()
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array, word_by_word: bool) -> pa.ListArray:
        if word_by_word:
            return self._cache.encode(texts, self._encode_words)
        return self._encode_each(
            [text.decode(errors="replace") for text in texts.to_pylist()]
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_each(self, texts: Sequence[str]) -> pa.ListArray:
        return pa.array(list(map(self._ids, texts)), pa.list_(pa.int32()))

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        return pa.concat_arrays(
            [self._encode_together(batch) for batch in batched(words, _WORDS_PER_CALL)]
        )

    def _encode_together(self, words: Sequence[str]) -> pa.ListArray:
        """Encode words in one call to amortize call overhead, or individually if the separator tokens are ambiguous."""
        token_ids = np.array(self._ids(_WORD_SEPARATOR.join(words)), np.int32)
        sep_ids = self._ids(_WORD_SEPARATOR)
        if (
            len(sep_ids) != 1
            or len(sep_positions := np.flatnonzero(token_ids == sep_ids[0]))
            != len(words) - 1
        ):
            return self._encode_each(words)
        return to_list_array(
            np.delete(token_ids, sep_positions),
            lengths_to_offsets(
                np.diff(sep_positions, prepend=-1, append=len(token_ids)) - 1
            ),
        )
