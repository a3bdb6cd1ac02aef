"""Vectorised suffix-sorting routines that each task runs on its partition of the corpus.

A *window* is the first ``length`` bytes of a suffix. If ``words`` is given, it is truncated as soon as it overlaps that
many words. Texts are concatenated in ``data`` and delimited by ``offsets``. Windows that cross a text boundary are
ignored, and if ``counts`` is given, only that many windows from the start of each text are considered.
"""

from collections.abc import Callable

import numpy as np

from parcelreach.kernels.arrays import expand_ranges
from parcelreach.llm.batches import group_offsets

_INITIAL_GRAM_SIZE = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


def compute_window_ends(
    data: np.ndarray, length: int, words: int | None = None
) -> np.ndarray:
    """Return the exclusive end of the window at each byte. Ends are non-decreasing and may exceed ``len(data)``."""
    starts = np.arange(len(data))
    if words is None:
        return starts + length
    is_space = np.concatenate([[True], _IS_SPACE.take(data), [True]])
    word_starts, word_ends = (
        np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2).T
    )
    # All windows that start in a word or in the whitespace before it share the same last word.
    end_limits = np.concatenate([word_starts + 1, np.full(words, len(data) + length)])[
        words - 1 :
    ]
    ends = np.repeat(end_limits, np.diff(word_ends, prepend=0, append=len(data)))
    return np.minimum(
        ends if words > 1 else np.maximum(ends, starts + 1), starts + length
    )


def find_repeated_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    length: int,
    words: int | None = None,
    counts: np.ndarray | None = None,
) -> np.ndarray:
    """Return the sorted start offsets of all duplicate windows, using bucket-pointer refinement.

    Suffixes are initially bucketed by their first few bytes, and ``bucket_ids`` maps each suffix to its bucket.
    Suffixes in a bucket share ``depth`` bytes, so sorting them by the bucket id ``depth`` bytes ahead doubles the
    depth. Each pass reads the ids written by the previous one, and singleton buckets are not sorted again. A window of
    up to twice the depth is identified by its size and the bucket ids of its first and last ``depth`` bytes.
    """
    starts = np.arange(len(data))
    ends = compute_window_ends(data, length, words)
    sizes = (ends - starts) * (
        starts
        < np.repeat(_window_start_limits(ends, offsets, counts), np.diff(offsets))
    )
    min_size = int(sizes.min(initial=length, where=sizes > 0))
    depth, duplicates = min(_INITIAL_GRAM_SIZE, min_size), []
    padded = np.concatenate([data, np.zeros(depth, np.uint8)]).astype(np.uint64)
    keys = sum(
        padded[i : i + len(data)] << np.uint64(8 * (depth - 1 - i))
        for i in range(depth)
    )
    id_bits = np.uint64(len(data).bit_length())
    bucket_ids = np.zeros(len(data) + length, np.uint64)
    suffixes = _split_buckets(starts, keys, bucket_ids)
    while True:
        if 2 * depth > min_size:
            candidates = suffixes[sizes[suffixes] // depth == 1]
            candidates = candidates[bucket_ids[ends[candidates] - depth] > 0]
            pair_ids = np.zeros_like(bucket_ids)
            candidates = _split_buckets(
                candidates,
                bucket_ids[candidates] << id_bits
                | bucket_ids[ends[candidates] - depth],
                pair_ids,
            )
            duplicates.append(
                _split_buckets(
                    candidates,
                    sizes[candidates].view(np.uint64) << id_bits | pair_ids[candidates],
                    pair_ids,
                )
            )
        if 2 * depth > length:
            return np.sort(np.concatenate(duplicates))
        next_ids = bucket_ids[suffixes + depth]
        depth *= 2
        bucket_ids[suffixes[next_ids == 0]] = 0
        suffixes = suffixes[next_ids > 0]
        next_ids = next_ids[next_ids > 0]
        suffixes = _split_buckets(
            suffixes, bucket_ids[suffixes] << id_bits | next_ids, bucket_ids
        )


def bucket_windows_by_minimizer(
    data: np.ndarray,
    offsets: np.ndarray,
    length: int,
    gram: int,
    words: int | None = None,
    counts: np.ndarray | None = None,
) -> dict[str, np.ndarray]:
    """Bucket all windows by their *minimizer*, the ``gram``-byte substring with the lowest hash.

    Identical windows share a minimizer, as do most adjacent ones. The result has one entry per run of up to ``length``
    adjacent windows: the ``text`` index, the run's ``start`` within that text, the number of ``windows``, the
    ``bucket``, and whether the minimizer ``recurs`` in the run. If it doesn't, the run's windows are all distinct.
    Like a window, a minimizer is truncated once it overlaps its proportional share of ``words``.
    """
    ends = compute_window_ends(data, length, words)
    gram_sizes = gram
    grams_per_window = length - gram + 1
    if words is not None:
        starts = np.arange(len(data))
        gram_ends = compute_window_ends(data, gram, max(1, words * gram // length))
        gram_sizes = gram_ends - starts
        if gram < length:
            grams_per_window = (
                np.cumsum(np.bincount(gram_ends, minlength=len(data) + length))[ends]
                - starts
            )
    hashes = _aggregate_windows(
        np.pad(data, (0, 2 * length)).astype(np.uint64),
        len(data),
        gram_sizes,
        _combine_hashes,
    )
    sort_keys = hashes * _HASH_MULTIPLIER & ~_LOW_32_BITS_MASK | np.arange(
        len(hashes), dtype=np.uint64
    )
    minimizers = _aggregate_windows(
        np.pad(sort_keys, (0, 2 * length)), len(data), grams_per_window, np.minimum
    )

    start_limits = _window_start_limits(ends, offsets, counts)
    split_points = np.unique(
        np.concatenate([group_offsets(minimizers), offsets, start_limits])
    )
    text_idx = np.searchsorted(offsets, split_points[:-1], "right") - 1
    is_valid = split_points[:-1] < start_limits[text_idx]
    text_idx = text_idx[is_valid]
    run_starts = split_points[:-1][is_valid]
    run_ends = split_points[1:][is_valid]
    buckets = hashes[minimizers[run_starts] & _LOW_32_BITS_MASK].view(np.int64)

    # In periodic text the minimizer changes position but not value. Merge these runs, then split at fixed intervals.
    bounds = group_offsets(buckets, text_idx)
    first_run, last_run = bounds[:-1], bounds[1:] - 1
    group_idx, chunk_idx = expand_ranges(
        np.zeros_like(first_run),
        -((run_starts[first_run] - run_ends[last_run]) // length),
    )
    first_run = first_run[group_idx]
    last_run = last_run[group_idx]
    chunk_starts = run_starts[first_run] + chunk_idx * length
    return {
        "text": text_idx[first_run],
        "start": chunk_starts - offsets[text_idx[first_run]],
        "windows": np.minimum(run_ends[last_run] - chunk_starts, length),
        "bucket": buckets[first_run],
        "recurs": first_run != last_run,
    }


def _window_start_limits(
    ends: np.ndarray, offsets: np.ndarray, counts: np.ndarray | None
) -> np.ndarray:
    """Return the exclusive upper bound on window start offsets for each text."""
    limits = np.maximum(offsets[:-1], np.searchsorted(ends, offsets[1:], "right"))
    return limits if counts is None else np.minimum(limits, offsets[:-1] + counts)


def _split_buckets(
    suffixes: np.ndarray, keys: np.ndarray, bucket_ids: np.ndarray
) -> np.ndarray:
    """Sort suffixes by key, update ``bucket_ids`` in place (0 for singletons) and return the non-singleton suffixes."""
    if not len(suffixes):
        return suffixes
    bits = len(bucket_ids).bit_length()
    if int(keys.max()).bit_length() + bits <= 64:
        # Sorting packed integers is several times faster than argsort.
        packed = np.sort(keys << np.uint64(bits) | suffixes.view(np.uint64))
        keys = packed >> np.uint64(bits)
        suffixes = (packed & np.uint64((1 << bits) - 1)).view(np.int64)
    else:
        order = np.argsort(keys)
        keys, suffixes = keys[order], suffixes[order]
    is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
    is_duplicate = ~(is_boundary[:-1] & is_boundary[1:])
    bucket_ids[suffixes] = np.cumsum(is_boundary[:-1], dtype=np.uint64) * is_duplicate
    return suffixes[is_duplicate]


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    hashes = first * _HASH_MULTIPLIER
    hashes += second
    hashes ^= hashes >> np.uint64(29)
    return hashes


def _aggregate_windows(
    values: np.ndarray, count: int, spans: int | np.ndarray, combine: Callable
) -> np.ndarray:
    """Aggregate the span starting at each of the first ``count`` values by combining possibly overlapping halves."""
    if np.isscalar(spans):
        for step in _doubling_steps(spans):
            values = combine(values[:-step], values[step:])
        return values[:count]
    aggregates = np.empty(count, values.dtype)
    bit_lengths = np.frexp(spans.astype(np.float32))[1].astype(np.int8)
    for power in range(bit_lengths.max(initial=0)):
        width = 1 << power
        if power:
            values = combine(values[: -width // 2], values[width // 2 :])
        indices = np.flatnonzero(bit_lengths == power + 1)
        aggregates[indices] = combine(
            values.take(indices), values.take(indices + (spans.take(indices) - width))
        )
    return aggregates


def _doubling_steps(span: int) -> list[int]:
    """Return the shifts that grow a single-value aggregate to cover ``span`` values by repeated doubling."""
    return [
        min(1 << power, span - (1 << power)) for power in range((span - 1).bit_length())
    ]
