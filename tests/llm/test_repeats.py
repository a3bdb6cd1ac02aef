import hashlib
import re
from collections import Counter
from itertools import compress
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelreach.kernels.arrays import lengths_to_offsets
from parcelreach.llm import queries, repeats
from parcelreach.llm.suffix_buckets import (
    bucket_windows_by_minimizer,
    find_repeated_windows,
)
from tests.llm.corpus import documents, prose, sorted_rows, write_documents

small_alphabet_texts = st.lists(
    st.text("ab\0", max_size=60).map(str.encode), min_size=1, max_size=6
)


def remove_repeats_brute_force(texts, length):
    """Yield the removed spans and remaining bytes of each text, computed by counting every window."""
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(text[i : i + length])
        for text in texts
        for i in range(len(text) - length + 1)
    )
    for text in texts:
        keep_mask = bytearray(b"\1" * len(text))
        for i in range(len(text) - length + 1):
            if window_counts[hash(text[i : i + length])] > 1:
                keep_mask[i : i + length] = bytes(length)
        yield [run.span() for run in re.finditer(b"\0+", keep_mask)], bytes(
            compress(text, keep_mask)
        )


def word_windows(text, length, words):
    """Map each start offset to the shortest window that has ``length`` bytes or overlaps ``words`` words."""
    pattern = re.compile(rb"\s*+(?:\S++\s++){%d}\S" % (words - 1))
    ends = (
        match.end() if (match := pattern.match(text, i, i + length)) else i + length
        for i in range(len(text))
    )
    return {i: text[i:end] for i, end in enumerate(ends) if end <= len(text)}


def flat(texts):
    return np.frombuffer(b"".join(texts), np.uint8), lengths_to_offsets(
        list(map(len, texts))
    )


@given(small_alphabet_texts, st.integers(1, 13))
@settings(deadline=None, max_examples=300)
def test_repeated_windows_match_brute_force(texts, length):
    data, offsets = flat(texts)
    windows = {
        offset + i: text[i : i + length]
        for text, offset in zip(texts, offsets)
        for i in range(len(text) - length + 1)
    }
    window_counts = Counter(windows.values())
    expected = [
        offset for offset, window in windows.items() if window_counts[window] > 1
    ]
    assert find_repeated_windows(data, offsets, length).tolist() == expected


@given(small_alphabet_texts, st.integers(1, 6), st.integers(0, 7))
@settings(deadline=None, max_examples=300)
def test_runs_cover_each_window_once_and_duplicates_share_a_bucket(
    texts, ngram_size, extra_bytes
):
    length, texts = ngram_size + extra_bytes, [
        *texts,
        *[b"c"] * (ngram_size + extra_bytes),
    ]
    buckets, starts = {}, []
    for text_index, start, count, bucket, may_repeat in zip(
        *bucket_windows_by_minimizer(*flat(texts), length, ngram_size).values()
    ):
        windows = [
            texts[text_index][i : i + length] for i in range(start, start + count)
        ]
        assert count <= length and (may_repeat or len(set(windows)) == count)
        assert all(buckets.setdefault(window, bucket) == bucket for window in windows)
        starts += [(text_index, i) for i in range(start, start + count)]
    assert starts == [
        (n, i) for n, text in enumerate(texts) for i in range(len(text) - length + 1)
    ]


@given(
    st.lists(st.text("aab \n", max_size=80).map(str.encode), min_size=1, max_size=6),
    st.integers(1, 12),
    st.integers(0, 12),
    st.integers(1, 7),
)
@settings(deadline=None, max_examples=500)
def test_word_limited_windows_bucket_consistently_and_match_brute_force(
    texts, ngram_size, extra_bytes, words
):
    texts = [*texts, texts[0][3:] + b"c"]
    length, (data, offsets) = ngram_size + extra_bytes, flat(texts)
    windows = {
        offset + i: w
        for text, offset in zip(texts, offsets)
        for i, w in word_windows(text, length, words).items()
    }
    window_counts = Counter(windows.values())
    buckets = {}
    starts = []
    assert find_repeated_windows(data, offsets, length, words).tolist() == [
        offset for offset in windows if window_counts[windows[offset]] > 1
    ]
    for text_index, start, count, bucket, may_repeat in zip(
        *bucket_windows_by_minimizer(data, offsets, length, ngram_size, words).values()
    ):
        run = range(offsets[text_index] + start, offsets[text_index] + start + count)
        assert may_repeat or len({windows[offset] for offset in run}) == count
        assert all(
            buckets.setdefault(windows[offset], bucket) == bucket for offset in run
        )
        starts += run
    assert starts == list(windows)


def test_word_based_removal_matches_brute_force_for_long_texts_and_skewed_buckets(
    spark,
):
    rng = Random(6)
    passage = prose(rng, 55)
    long_text = prose(rng, 30_000)
    texts = [f"{prose(rng, 30)} {passage} {prose(rng, 30)}" for _ in range(80)]
    texts += [
        long_text,
        f"<{long_text.encode()[130_900:131_280].decode(errors='ignore')}>",
        f"<{'a b ' * 27}>",
    ]
    buffers = [np.frombuffer(text.encode(), np.uint8).copy() for text in texts]
    for direction in (1, -1):
        windows = [word_windows(text.encode()[::direction], 400, 51) for text in texts]
        window_counts = Counter(
            window for text_windows in windows for window in text_windows.values()
        )
        for buffer, text_windows in zip(buffers, windows):
            for i, window in text_windows.items():
                if window_counts[window] > 1:
                    buffer[::direction][i : i + len(window)] = 0xFF
    expected = [buffer.tobytes().decode(errors="ignore") for buffer in buffers]
    deduplicated_df = repeats.remove_repeats(
        documents(spark, list(enumerate(texts))), bucket_bytes=2000, words=51
    )
    assert [row.text for row in sorted(deduplicated_df.collect())] == expected
    assert all(len(remaining) < len(text) for remaining, text in zip(expected, texts))


def test_digests_match_brute_force(spark, tmp_path, odd_documents):
    rng = Random(4)
    at_threshold = "".join(rng.choices("xyz", k=400))
    below_threshold = "".join(rng.choices("uvw", k=399))
    split_passage = prose(rng, 100)
    long_text = max((text or "" for _, text in odd_documents), key=len)
    texts = [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        "q" * 400,
        "r" * 401,
        "tick tock " * 30_000,
    ]
    texts += [
        split_passage,
        split_passage[:250],
        split_passage[250:],
        long_text[120_000:140_000],
    ]
    rows = [*odd_documents, *enumerate(texts, 100)]
    expected = [
        (
            doc_id,
            size := len((text or "").encode()),
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            rows, remove_repeats_brute_force([text for _, text in rows], 400)
        )
    ]
    actual = queries.repeated_passages(spark, write_documents(tmp_path, rows)).collect()
    assert sorted_rows(row[:5] for row in actual) == sorted_rows(expected)
    assert all(len(row.text.encode()) <= row.n_bytes - row.n_removed for row in actual)


def test_training_text_also_excludes_repeats_meeting_only_word_threshold(
    spark, tmp_path
):
    rng = Random(6)
    short_passage = " ".join(rng.choices(["ab", "cd", "éf"], k=51))
    too_few_words = prose(rng, 50)
    long_passage = prose(rng, 150)
    rows = list(
        enumerate(
            template.format(passage)
            for passage in (short_passage, too_few_words, long_passage)
            for template in ("<{} >", "[{}\n]")
        )
    )
    actual = sorted(
        queries.repeated_passages(
            spark, write_documents(tmp_path, [*rows, (6, None)])
        ).collect()
    )
    assert [row.text for row in actual] == [
        "< >",
        "[\n]",
        rows[2][1],
        rows[3][1],
        "< >",
        "[\n]",
        "",
    ]
    assert [row.n_removed for row in actual] == [
        0,
        0,
        0,
        0,
        len(long_passage.encode()),
        len(long_passage.encode()),
        0,
    ]


def test_splits_skewed_buckets_when_every_document_shares_a_passage(spark, monkeypatch):
    rng = Random(5)
    passage = prose(rng, 14)
    ngram_sizes = []
    original_fn = repeats._shared_excerpts
    texts = [prose(rng, 12) + passage + prose(rng, 12) for _ in range(150)]
    monkeypatch.setattr(
        repeats,
        "_shared_excerpts",
        lambda *args: ngram_sizes.append(args[2]) or original_fn(*args),
    )
    deduplicated_df = repeats.with_repeats_removed(
        documents(spark, list(enumerate(texts))), length=40, bucket_bytes=400
    )
    actual = [
        (list(map(tuple, row.repeated_spans)), row.kept_bytes)
        for row in sorted(deduplicated_df.collect())
    ]
    assert actual == list(remove_repeats_brute_force(texts, 40))
    assert ngram_sizes == [10, 37, 40]


def test_removal_preserves_valid_utf8_and_other_columns(spark):
    rows = [
        (1, "aé0123456789éb"),
        (2, "c©0123456789èd"),
        (3, "0123456789"),
        (4, None),
        (5, ""),
        (None, "clean"),
    ]
    docs = documents(spark, rows).selectExpr(
        "*", "1 AS key", "2 AS covered", "3 AS rest", "4 AS result"
    )
    expected = [(*row, 1, 2, 3, 4) for row in [(1, "ab"), (2, "cd"), *rows[3:]]]
    assert sorted_rows(repeats.remove_repeats(docs, length=8).collect()) == sorted_rows(
        expected
    )


def test_empty_table(spark, tmp_path):
    assert (
        queries.repeated_passages(spark, write_documents(tmp_path, [])).collect() == []
    )
