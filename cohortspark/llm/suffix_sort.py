"""A depth-limited, most-significant-digit radix sort of the suffixes in one bucket."""

import numpy as np
import pyarrow as pa

from cohortspark.llm.arrays import (
    to_bytes_and_offsets,
    split_by_size,
    ranges,
    run_offsets,
    run_start_mask,
)
from cohortspark.llm.suffix_runs import sliding_uint64
from cohortspark.llm.tasks import Columns

# Number of suffixes sorted per batch, chosen to fit in a core's cache.
_SORT_BATCH_SIZE = 1 << 16


def find_equal_windows(
    data: np.ndarray, suffixes: np.ndarray, group_ids: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes in each group by their first ``depth`` bytes and return those that remain tied.

    ``suffixes`` are positions in ``data``, and ``group_ids`` are their group numbers in ascending order. Each pass
    sorts every group by its next digit (as many bytes as fit in a 64-bit word alongside the group id) and splits the
    group where that digit changes. Singleton groups are fully sorted and are dropped. Returns the remaining suffixes,
    sorted, with their group ids; these are exactly the windows that occur more than once.
    """
    words = sliding_uint64(data, ">")
    group_ids = group_ids.astype(np.uint64)
    sorted_bytes = 0
    while sorted_bytes < depth and len(suffixes):
        digit_bytes = min(
            (63 - int(group_ids[-1]).bit_length()) // 8, depth - sorted_bytes
        )
        keys = group_ids << np.uint64(8 * digit_bytes) | words[sorted_bytes:][
            suffixes
        ] >> np.uint64(64 - 8 * digit_bytes)
        # After the first pass the keys are nearly sorted, which the stable sort exploits.
        order = np.argsort(keys, kind="stable" if sorted_bytes else None)
        is_group_start = run_start_mask(keys[order])
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        suffixes = suffixes[order[is_tied]]
        group_ids = np.cumsum(is_group_start[is_tied], dtype=np.uint64)
        sorted_bytes = sorted_bytes + digit_bytes
    return suffixes, group_ids


def find_later_occurrences(runs: pa.RecordBatch, depth: int) -> Columns:
    """Return ``doc_id``, ``checksum``, ``start`` and ``end`` of spans whose windows also occur in a smaller doc_id."""
    runs = _filter_shared_anchors(runs)
    data, offsets = to_bytes_and_offsets(runs["bytes"])
    doc_ids = runs["doc_id"].to_numpy()
    counts = np.diff(offsets) - depth + 1
    anchors = runs["anchor"].to_numpy()
    bounds = run_offsets(anchors)
    is_duplicate = np.zeros(len(data), bool)
    for anchor_start, anchor_end in split_by_size(
        np.add.reduceat(counts, bounds[:-1]), _SORT_BATCH_SIZE
    ):
        batch = slice(bounds[anchor_start], bounds[anchor_end])
        byte_start = offsets[batch.start]
        byte_end = offsets[batch.stop]
        suffixes = ranges(offsets[batch] - byte_start, counts[batch])
        group_ids = np.repeat(np.cumsum(run_start_mask(anchors[batch])), counts[batch])
        suffixes, group_ids = find_equal_windows(
            data[byte_start:byte_end], suffixes, group_ids, depth
        )
        suffix_doc_ids = np.repeat(doc_ids[batch], counts[batch] + depth - 1)[suffixes]
        group_bounds = run_offsets(group_ids)
        is_duplicate[byte_start + suffixes] = suffix_doc_ids > np.repeat(
            np.minimum.reduceat(suffix_doc_ids, group_bounds[:-1]),
            np.diff(group_bounds),
        )

    starts, stops = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    rows = np.searchsorted(offsets, starts, side="right") - 1
    shift = runs["start"].to_numpy()[rows] - offsets[rows]
    return (
        doc_ids[rows],
        runs["checksum"].take(rows),
        starts + shift,
        stops + depth - 1 + shift,
    )


def _filter_shared_anchors(runs: pa.RecordBatch) -> pa.RecordBatch:
    """Sort runs by anchor (the leading radix digit) and drop anchors that occur in only one document."""
    anchors = runs["anchor"].to_numpy()
    order = np.argsort(anchors)
    bounds = run_offsets(anchors[order])
    doc_ids = runs["doc_id"].to_numpy()[order]
    is_shared = np.minimum.reduceat(doc_ids, bounds[:-1]) < np.maximum.reduceat(
        doc_ids, bounds[:-1]
    )
    return runs.take(order[np.repeat(is_shared, np.diff(bounds))])
