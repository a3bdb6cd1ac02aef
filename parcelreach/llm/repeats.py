"""Exact substring deduplication: remove every repeated passage, found by sorting suffixes up to the passage length.

The task follows Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022), and the sort follows
Schürmann and Stoye, "An Incomplex Algorithm for Fast Suffix Array Construction" (2007).

One row per suffix would be many times the size of the corpus. Instead, runs of adjacent suffixes are partitioned into
q-gram buckets, and bytes are fetched, as an *excerpt*, only for runs that share a bucket. Identical excerpts are
deduplicated, and each task refines whole buckets. A bucket too large for one task is first repartitioned by longer
q-grams. The q-gram hashes only select which suffixes are compared, so collisions cost time but never change the result.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelreach.llm.batches import (
    flatten_bytes,
    group_offsets,
    pieces,
    rebatch_by_key,
    with_kernel_columns,
)
from parcelreach.llm.frames import (
    digest,
    document_key,
    shuffles_released,
    unique_column_name,
    utf8,
)
from parcelreach.llm.suffix_buckets import (
    bucket_windows_by_minimizer,
    find_repeated_windows,
    compute_window_ends,
)
from parcelreach.operators.skew import join_aggregate, spread
from parcelreach.workspace import snapshot, temporary_snapshots

PASSAGE_BYTES = 400
PASSAGE_WORDS = 51
BUCKET_BYTES = 1 << 20

_BLOCK_BYTES = 1 << 16
# Each rebucketing pass divides the number of window bytes outside the q-gram by this factor.
_SLACK_DIVISOR = 8
_RANGE_SCHEMA = "key binary, start long, size long"
_REST_OF_WORD_RE = re.compile(rb"(?<=\s\S)\S*|")


def with_repeats_removed(
    docs: DataFrame,
    length: int = PASSAGE_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
    words: int | None = None,
) -> DataFrame:
    """Find the UTF-8 bytes of ``text`` covered by a substring of ``length`` bytes that also occurs elsewhere.

    Adds ``repeated_spans``, the maximal end-exclusive spans of those bytes, and ``kept_bytes``, the remaining bytes.
    Every occurrence counts, including the first and overlapping ones within a document. Matches never cross document
    boundaries. Null and short texts have no spans. Each row is a separate document regardless of its id, so duplicate
    rows match each other.

    ``clean_text`` holds the complete characters in the kept bytes. If ``words`` is set, it also excludes any shorter
    repeated substring that spans that many words, through the end of its last word. Existing columns with these three
    names are overwritten, and empty input gives empty output.
    """

    def kernel(texts: pa.Array, covered: pa.Array) -> list:
        return list(zip(*map(clean_document, texts.to_pylist(), covered.to_pylist())))

    def clean_document(text: bytes, covered: list[list[int]] | None) -> tuple:
        spans, parts = _remove_covered_spans(text, covered and covered[0])
        kept_bytes = b"".join(parts)
        if covered and words:
            word_spans = (
                (start, _REST_OF_WORD_RE.match(text, end).end())
                for start, end in _remove_covered_spans(text, covered[1])[0]
            )
            _, parts = _remove_covered_spans(
                text,
                [offset for span in sorted([*spans, *word_spans]) for offset in span],
            )
        return spans, kept_bytes, _decode_complete_characters(parts)

    range_dfs = (
        _find_repeats(_to_keyed_bytes(docs), length, word_limit, bucket_bytes)
        for word_limit in dict.fromkeys([None, words])
    )
    annotated, covered_col = _with_covered_ranges(docs, *range_dfs)
    output_schema = "repeated_spans array<struct<start: long, end: long>>, kept_bytes binary, clean_text string"
    return with_kernel_columns(
        annotated, kernel, output_schema, utf8("text"), F.col(covered_col)
    ).drop(covered_col)


def remove_repeats(
    docs: DataFrame,
    length: int = PASSAGE_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
    words: int | None = None,
) -> DataFrame:
    """Remove repeated passages from ``text``, along with any multi-byte character split by a passage boundary.

    A passage is any substring of ``length`` bytes and, if ``words`` is set, also any shorter one with that many words.
    Words are delimited by ASCII whitespace, and a passage may start or end in the middle of a word.

    Documents whose entire text is removed are dropped. Documents without repeats are unchanged, even if null or empty.
    """

    def get_remaining_text(text: bytes | None, covered: list[int]) -> str | None:
        return text and _decode_complete_characters(
            _remove_covered_spans(text, covered)[1]
        )

    def kernel(texts: pa.Array, covered: pa.Array) -> list:
        return [list(map(get_remaining_text, texts.to_pylist(), covered.to_pylist()))]

    ranges = _find_repeats(texts := _to_keyed_bytes(docs), length, words, bucket_bytes)
    if words is not None:
        # A window ends at the first byte of its last word, so search the reversed text to cover the rest of that word.
        texts_with_repeats = join_aggregate(
            texts, ranges.select("key").distinct(), "key", "left_semi"
        )
        ranges = ranges.union(
            _find_repeats_reversed(texts_with_repeats, length, words, bucket_bytes)
        )
    annotated, covered_col = _with_covered_ranges(docs, ranges)
    remaining_col = unique_column_name(annotated, "rest")
    affected_text = F.when(F.col(covered_col).isNotNull(), utf8("text"))
    cleaned = with_kernel_columns(
        annotated,
        kernel,
        f"{remaining_col} string",
        affected_text,
        F.col(covered_col)[0],
    )
    return (
        cleaned.filter(f"{remaining_col} IS DISTINCT FROM ''")
        .withColumn("text", F.coalesce(remaining_col, "text"))
        .drop(covered_col, remaining_col)
    )


def _to_keyed_bytes(docs: DataFrame) -> DataFrame:
    return docs.select(
        document_key().alias("key"), utf8("text").alias("data")
    ).withColumn("windows", F.length("data"))


def _with_covered_ranges(
    docs: DataFrame, *range_dfs: DataFrame
) -> tuple[DataFrame, str]:
    """Join the ranges onto ``docs`` and return the result with the name of the new column.

    The column holds one array per DataFrame in ``range_dfs``, with alternating start and end offsets sorted by start.
    """
    key_col = unique_column_name(docs, "key")
    covered_col = unique_column_name(docs, "covered")
    ranges = reduce(
        DataFrame.union,
        (df.withColumn("search", F.lit(i)) for i, df in enumerate(range_dfs)),
    )
    offsets_template = "flatten(sort_array(collect_set(array(start, start + size)) FILTER (WHERE search = {})))"
    offset_arrays = F.array(
        *(F.expr(offsets_template.format(i)) for i in range(len(range_dfs)))
    )
    ranges_by_doc = ranges.groupBy("key").agg(offset_arrays).toDF(key_col, covered_col)
    return (
        join_aggregate(
            docs.withColumn(key_col, document_key()), ranges_by_doc, key_col, "left"
        ).drop(key_col),
        covered_col,
    )


def _find_repeats(
    texts: DataFrame, length: int, words: int | None, bucket_bytes: int
) -> DataFrame:
    """Run ``_repeated_ranges`` on full texts and materialise the result."""
    if length < 1:
        raise ValueError(f"A passage must have at least one byte, not {length}.")
    if words is not None and words < 1:
        raise ValueError(f"A passage must have at least one word, not {words}.")
    with shuffles_released(texts.sparkSession), temporary_snapshots(
        texts.sparkSession
    ) as temp_snapshot:
        return snapshot(
            _repeated_ranges(
                texts, length, max(1, length // 4), words, bucket_bytes, temp_snapshot
            )
        )


def _find_repeats_reversed(
    texts: DataFrame, length: int, words: int, bucket_bytes: int
) -> DataFrame:
    """Find repeated ranges in the reversed texts and map them back to offsets in the original texts."""

    def kernel(data: pa.Array) -> list:
        return [[text[::-1] for text in data.to_pylist()]]

    with shuffles_released(texts.sparkSession), temporary_snapshots(
        texts.sparkSession
    ) as temp_snapshot:
        reversed_texts = temp_snapshot(
            with_kernel_columns(texts, kernel, "data binary", F.col("data"))
        )
        text_sizes = reversed_texts.select("key", "windows").distinct()
        ranges = join_aggregate(
            _find_repeats(reversed_texts, length, words, bucket_bytes),
            text_sizes,
            "key",
        )
        return snapshot(
            ranges.selectExpr("key", "windows - start - size AS start", "size")
        )


def _repeated_ranges(
    texts: DataFrame,
    length: int,
    gram: int,
    words: int | None,
    bucket_bytes: int,
    keep: Callable,
) -> DataFrame:
    """Return the possibly overlapping ranges of ``data`` covered by repeated windows, for each ``key``.

    The ``windows`` column gives the number of leading windows to check in each row.
    """
    excerpts = _shared_excerpts(texts, length, gram, words, keep)
    excerpt_counts = keep(
        excerpts.groupBy("bucket", "excerpt", "size").agg(F.count("*").alias("copies"))
    )
    ranges = excerpt_counts.filter("copies > 1").selectExpr(
        "excerpt AS key", "0L AS start", "size"
    )

    bucket_sizes = excerpt_counts.groupBy("bucket").agg(F.expr("sum(size) AS bytes"))
    oversized_buckets = keep(
        bucket_sizes.filter(
            (F.col("bytes") > bucket_bytes) & F.lit(gram < length)
        ).select("bucket")
    )
    distinct_excerpts = excerpts.groupBy(
        "bucket", F.col("excerpt").alias("key"), "data", "windows"
    )
    distinct_excerpts = distinct_excerpts.agg(F.count("*").alias("copies"))
    if not oversized_buckets.isEmpty():
        to_rebucket = keep(
            distinct_excerpts.join(oversized_buckets, "bucket", "left_semi").drop(
                "bucket"
            )
        )
        longer_gram = length - (length - gram) // _SLACK_DIVISOR
        rebucketed_ranges = _repeated_ranges(
            to_rebucket.drop("copies"), length, longer_gram, words, bucket_bytes, keep
        )
        ranges = ranges.union(
            keep(
                rebucketed_ranges.join(
                    to_rebucket.filter("copies = 1"), "key", "left_semi"
                )
            )
        )
        distinct_excerpts = distinct_excerpts.join(
            oversized_buckets, "bucket", "left_anti"
        )
    buckets = spread(distinct_excerpts, "bucket").sortWithinPartitions("bucket")
    ranges = ranges.union(
        buckets.mapInArrow(
            partial(_find_repeats_in_buckets, length=length, words=words), _RANGE_SCHEMA
        )
    )

    occurrences = excerpts.select("key", "start", "excerpt").join(
        ranges.toDF("excerpt", "shift", "size"), "excerpt"
    )
    return occurrences.selectExpr("key", "start + shift AS start", "size")


def _shared_excerpts(
    texts: DataFrame, length: int, gram: int, words: int | None, keep: Callable
) -> DataFrame:
    """Return the runs of windows that share a bucket, with their bytes (``data``) and digest (``excerpt``)."""
    assign_buckets = partial(_bucket_excerpts, length=length, gram=gram, words=words)
    runs = keep(
        texts.mapInArrow(
            assign_buckets,
            f"{_RANGE_SCHEMA}, windows long, bucket long, recurs boolean",
        )
    )
    shared_buckets = (
        runs.groupBy("bucket")
        .agg(F.expr("sum(1 + int(recurs)) AS anchors"))
        .filter("anchors > 1")
    )
    candidates = join_aggregate(runs, shared_buckets, "bucket", "left_semi")
    candidates = candidates.groupBy("key").agg(
        F.expr("sort_array(collect_set(struct(start, size, windows, bucket))) AS runs")
    )
    return keep(
        join_aggregate(texts, candidates, "key")
        .selectExpr("key", "data", "inline(runs)")
        .withColumn("data", F.expr("substring(data, start + 1, size)"))
        # Windows starting in the same word can share an end offset, so equal bytes don't imply equal window counts.
        .withColumn("excerpt", digest(F.concat(utf8("windows"), F.lit(b":"), "data")))
    )


def _bucket_excerpts(
    batches: Iterator[pa.RecordBatch], length: int, gram: int, words: int | None
) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, _BLOCK_BYTES):
        data, offsets = flatten_bytes(batch["data"])
        start_limits = offsets[:-1] + batch["windows"].to_numpy()
        # A batch spans multiple blocks only when it holds a single long text.
        for block_start in range(0, len(data), _BLOCK_BYTES):
            block = data[block_start : block_start + _BLOCK_BYTES + length - 1]
            bounds = np.clip(offsets - block_start, 0, len(block))
            window_counts = (
                np.clip(start_limits - block_start, 0, _BLOCK_BYTES) - bounds[:-1]
            )
            runs = bucket_windows_by_minimizer(
                block, bounds, length, gram, words, window_counts
            )
            text_idx = runs.pop("text")
            start = runs.pop("start")
            first_window = bounds[text_idx] + start
            size = (
                compute_window_ends(block, length, words)[
                    first_window + runs["windows"] - 1
                ]
                - first_window
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(text_idx),
                    "start": start + block_start,
                    "size": size,
                }
                | runs
            )


def _find_repeats_in_buckets(
    batches: Iterator[pa.RecordBatch], length: int, words: int | None
) -> Iterator[pa.RecordBatch]:
    for excerpts in rebatch_by_key(pieces(batches, 2 * _BLOCK_BYTES), "bucket"):
        bucket_sizes = np.diff(group_offsets(excerpts["bucket"].to_numpy()))
        # Skip buckets that hold only duplicates of one excerpt, since they can't be split further.
        excerpts = excerpts.filter(
            (np.repeat(bucket_sizes, bucket_sizes) > 1)
            | (excerpts["copies"].to_numpy() == 1)
        )
        data, offsets = flatten_bytes(excerpts["data"])
        starts = find_repeated_windows(
            data, offsets, length, words, excerpts["windows"].to_numpy()
        )
        excerpt_idx = np.searchsorted(offsets, starts, "right") - 1
        # Duplicated excerpts are already known to be repeated in full, so only emit ranges for unique ones.
        if (is_unique := excerpts["copies"].to_numpy()[excerpt_idx] == 1).any():
            starts = starts[is_unique]
            excerpt_idx = excerpt_idx[is_unique]
            bounds = group_offsets(starts - np.arange(len(starts)), excerpt_idx)
            ends = compute_window_ends(data, length, words)[starts[bounds[1:] - 1]]
            starts = starts[bounds[:-1]]
            excerpt_idx = excerpt_idx[bounds[:-1]]
            yield pa.record_batch(
                {
                    "key": excerpts["key"].take(excerpt_idx),
                    "start": starts - offsets[excerpt_idx],
                    "size": ends - starts,
                }
            )


def _remove_covered_spans(
    text: bytes, covered: list[int] | None
) -> tuple[list[tuple[int, int]], list[bytes]]:
    """Merge overlapping or adjacent ranges, and return the merged spans and the parts of ``text`` outside them."""
    bounds = []
    for start, end in batched(covered or (), 2):
        if bounds and start <= bounds[-1]:
            bounds[-1] = max(bounds[-1], end)
        else:
            bounds += start, end
    return list(batched(bounds, 2)), [
        text[start:end] for start, end in batched([0, *bounds, len(text)], 2)
    ]


def _decode_complete_characters(parts: list[bytes]) -> str:
    return "".join(part.decode(errors="ignore") for part in parts)
