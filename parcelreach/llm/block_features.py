"""Feature extraction for the block labeller: tag path, hashed bag-of-words and layout features."""

import math
from collections import Counter
from collections.abc import Sequence
from itertools import islice

import numpy as np
import pyarrow as pa

from parcelreach.llm.batches import flatten_bytes
from parcelreach.llm.html_blocks import PATH_SLOTS, Block, Element

WORD_BUCKETS = 128

_NUM_LAYOUT_FEATURES = 26
_PATH_BYTES = math.ceil(len(PATH_SLOTS) / 8)
NUM_FEATURES = 8 * _PATH_BYTES + WORD_BUCKETS + _NUM_LAYOUT_FEATURES


def extract_block_features(pages: Sequence[list[Block]]) -> np.ndarray:
    """Return a feature matrix with one row per block, in page order."""
    blocks = [block for page in pages for block in page]
    if not blocks:
        return np.zeros((0, NUM_FEATURES), np.float32)
    paths = b"".join([block.element.path.to_bytes(_PATH_BYTES) for block in blocks])
    paths = np.unpackbits(np.frombuffer(paths, np.uint8)).reshape(len(blocks), -1)
    layout = np.array(
        [row for page in pages if page for row in _layout_features(page)], np.float32
    )
    return np.hstack(
        [paths, _hashed_word_features([block.text for block in blocks]), layout],
        dtype=np.float32,
    )


def _hashed_word_features(texts: list[str]) -> np.ndarray:
    """Return each text's relative word frequency per hash bucket. A word's hash sums its byte bigram hashes."""
    data, offsets = flatten_bytes(
        pa.array([f" {text}".encode().lower() for text in texts])
    )
    bigram_hashes = (
        data.astype(np.uint32) << 8 | np.append(data[1:], np.uint8(ord(" ")))
    ) * np.uint32(0x9E3779B1)
    word_starts = np.flatnonzero(data == ord(" "))
    buckets = (
        np.add.reduceat(bigram_hashes * bigram_hashes >> 16, word_starts) % WORD_BUCKETS
    )
    word_counts = np.diff(np.searchsorted(word_starts, offsets))
    flat_indices = np.repeat(
        np.arange(len(texts)) * WORD_BUCKETS, word_counts
    ) + buckets.astype(np.int64)
    bucket_counts = np.bincount(
        flat_indices, minlength=len(texts) * WORD_BUCKETS
    ).reshape(len(texts), -1)
    return np.divide(bucket_counts, word_counts[:, None] + 2, dtype=np.float32)


def _layout_features(page: list[Block]) -> list[tuple]:
    """Compute layout features per block, comparing its *group* (parent container) with the page's other groups."""
    groups = [_parent_container(block.element.block) for block in page]
    titles = _find_title_headings(page)
    title_groups = {_parent_container(title.block) for title in titles}
    title_signatures = {
        (_parent_container(group), group.look) for group in title_groups
    }
    # An element that contains the title is not boilerplate, regardless of its name.
    non_boilerplate = {None, *(title.furniture for title in titles)}
    unlinked_chars = Counter()
    linked_chars = Counter()
    content_chars = Counter()
    boilerplate_chars = Counter()
    for block, group in zip(page, groups):
        unlinked_length = len(block.text) - block.linked
        unlinked_chars[group] += unlinked_length
        linked_chars[group] += block.linked
        boilerplate_chars[block.element.furniture] += unlinked_length
        content_chars[group] += unlinked_length * (
            block.element.furniture in non_boilerplate
        )
    total_unlinked = unlinked_chars.total() + 1
    block_counts = Counter(groups)
    main_group = max(
        unlinked_chars, key=lambda group: (content_chars[group], unlinked_chars[group])
    )
    group_signature_counts = Counter(
        (_parent_container(group), group.look) for group in unlinked_chars
    )
    block_signature_counts = Counter(
        (group, block.element.block.look) for block, group in zip(page, groups)
    )
    group_features = {
        group: (
            unlinked_chars[group] / total_unlinked,
            linked_chars[group] / (linked_chars[group] + unlinked_chars[group]),
            _log_scale(block_counts[group], 16),
            _log_scale(
                group_signature_counts[_parent_container(group), group.look] - 1, 8
            ),
            group is main_group,
            _parent_container(group) is main_group,
            _parent_container(group) is _parent_container(main_group),
            group is _parent_container(main_group),
            group.look == main_group.look,
            group in title_groups,
            _parent_container(group) in title_groups,
            (_parent_container(group), group.look) in title_signatures,
            bool(title_groups),
            group.look.endswith("."),
        )
        for group in unlinked_chars
    }
    rows = []
    prev_block = page[0].element.block
    prev_group = None
    for block, group in zip(page, groups):
        element, text = block.element, block.text
        rows.append(
            (
                *group_features[group],
                _log_scale(len(text), 1000),
                block.linked / len(text),
                text[-1] in ".!?",
                element.furniture is not None,
                element.furniture not in non_boilerplate,
                element.furniture is not None
                and boilerplate_chars[element.furniture] / total_unlinked,
                element.furniture is not None and not element.in_content,
                element.in_content,
                element.block.container is element.block,
                block_signature_counts[group, element.block.look] / block_counts[group],
                group is prev_group,
                math.tanh((element.block.depth - prev_block.depth) / 2),
            )
        )
        prev_block, prev_group = element.block, group
    return rows


def _find_title_headings(page: list[Block]) -> list[Element]:
    """Return the unlinked ``h1`` headings, falling back to the first unlinked ``h2`` outside boilerplate."""
    unlinked = [block.element for block in page if not block.linked]
    h2_headings = (
        element
        for element in unlinked
        if element.block.tag == "h2" and element.furniture is None
    )
    return [element for element in unlinked if element.block.tag == "h1"] or list(
        islice(h2_headings, 1)
    )


def _parent_container(element: Element) -> Element:
    return element.parent.container if element.parent else element


def _log_scale(count: int, max_count: int) -> float:
    return min(math.log1p(count) / math.log1p(max_count), 1.0)
