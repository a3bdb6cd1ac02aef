"""Index arithmetic for ragged arrays stored as flat values and offsets."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand the half-open integer ranges ``[start[i], stop[i])`` into the arrays (range index, value)."""
    offsets = lengths_to_offsets(np.maximum(stop - start, 0))
    range_idx = offsets_to_parent_indices(offsets)
    return range_idx, start[range_idx] + np.arange(offsets[-1]) - offsets[range_idx]


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that selects the first element in each run of equal keys."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def argmax_per_group(group_ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return the index of each group's highest score, breaking ties by first occurrence."""
    order = np.lexsort((-scores, group_ids))
    return order[run_start_mask(group_ids[order])]


def label_connected_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node with the lowest index in its connected component, given edges between ``src`` and ``dst``."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels[labels] != labels).any():
            labels = labels[labels]
        unmerged = labels[src] != labels[dst]
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
    return labels


def to_list_array(
    values: pa.Array, offsets: np.ndarray, null_mask: np.ndarray | None = None
) -> pa.ListArray:
    """Build an Arrow list array, with nulls where ``null_mask`` is true."""
    mask = None if null_mask is None else pa.array(null_mask)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values, mask=mask)


def records(
    null_mask: np.ndarray | None = None, **fields: np.ndarray | pa.Array
) -> pa.StructArray:
    """Build an Arrow struct array, with nulls where ``null_mask`` is true."""
    mask = None if null_mask is None else pa.array(null_mask)
    return pa.StructArray.from_arrays(
        list(fields.values()), names=list(fields), mask=mask
    )
