"""Split texts into runs of suffixes, the compact format in which suffixes are shuffled.

Only the first ``depth`` bytes of a suffix, its window, are compared. A window's anchor is its minimizer: the smallest
hash of any byte n-gram in it. Equal windows have equal anchors, as do most adjacent windows. A run is a sequence of
adjacent windows with the same anchor, stored as the bytes they cover: about four bytes per suffix instead of ``depth``.

Identical runs within a text have the same matches. A long text, which may repeat one line or character many times,
therefore emits only the first occurrence of each run, and its matches are propagated to the others at the end.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cohortspark.llm.arrays import (
    binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    ranges,
    run_start_mask,
    compress_numbers,
    unsqueeze,
)

# ``checksum`` distinguishes different texts with the same id; ``start`` is the run's byte offset in its text.
_NUMERIC_DTYPES = {
    "doc_id": np.int64,
    "checksum": np.int32,
    "start": np.int32,
    "anchor": np.uint32,
}
_COLUMN_NAMES = [*_NUMERIC_DTYPES, "bytes"]

_WORD_BYTES = 8
# Odd multipliers that mix the two 64-bit words of an n-gram into the upper bits of its hash.
_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_CACHE_BLOCK_BYTES = 1 << 16
_RUN_WINDOWS = 256
_LONG_TEXT_BYTES = 1 << 16


def sliding_uint64(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Return the eight bytes starting at each position as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(_WORD_BYTES, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def split_into_runs(
    texts: pa.RecordBatch, depth: int, part: int = 0, num_parts: int = 1
) -> pa.RecordBatch:
    """Split a ``doc_id``, ``checksum``, ``text`` batch into runs, keeping those with ``anchor % num_parts == part``."""
    runs, first_indices = _extract_all_runs(texts, depth, part, num_parts)
    is_first = first_indices == np.arange(len(runs))
    return runs if is_first.all() else runs.filter(is_first)


def expand_to_duplicate_runs(
    text: bytes, starts: np.ndarray, ends: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Propagate a text's spans, sorted by start, to the duplicate runs that :func:`split_into_runs` omitted."""
    if len(text) < _LONG_TEXT_BYTES:
        return starts, ends
    runs, first_indices = _extract_all_runs(
        pa.record_batch({"doc_id": [0], "checksum": [0], "text": [text]}), depth, 0, 1
    )
    run_starts = runs["start"].to_numpy()
    bounds = np.append(np.searchsorted(starts, run_starts), len(starts))
    counts = np.diff(bounds)[first_indices]
    span_indices = ranges(bounds[first_indices], counts)
    shifts = np.repeat(run_starts - run_starts[first_indices], counts)
    return starts[span_indices] + shifts, ends[span_indices] + shifts


def _extract_all_runs(
    texts: pa.RecordBatch, depth: int, part: int, num_parts: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the runs and the index of each one's representative: itself, or the first identical run in a long text."""
    data, offsets = to_bytes_and_offsets(texts["text"])
    anchors = _compute_anchors(data, depth)
    window_limits = np.maximum(offsets[1:] - depth + 1, offsets[:-1])
    is_boundary = np.append(run_start_mask(anchors), True)
    is_boundary[offsets] = is_boundary[window_limits] = True
    bounds = np.flatnonzero(is_boundary)
    if len(long_runs := np.flatnonzero(np.diff(bounds) > _RUN_WINDOWS)):
        num_splits = (bounds[long_runs + 1] - bounds[long_runs] - 1) // _RUN_WINDOWS
        is_boundary[
            np.repeat(bounds[long_runs], num_splits)
            + ranges(np.ones_like(num_splits), num_splits) * _RUN_WINDOWS
        ] = True
        bounds = np.flatnonzero(is_boundary)
    starts, ends = bounds[:-1], bounds[1:]
    rows = np.searchsorted(offsets, starts, side="right") - 1
    is_selected = (starts < window_limits[rows]) & (anchors[starts] % num_parts == part)
    starts = starts[is_selected]
    ends = ends[is_selected]
    rows = rows[is_selected]
    run_starts = (starts - offsets[rows]).astype(np.int32)
    run_bytes = _extract_slices(data, starts, ends - starts + depth - 1)
    columns = [
        texts["doc_id"].take(rows),
        texts["checksum"].take(rows),
        run_starts,
        anchors[starts],
        run_bytes,
    ]

    first_indices = np.arange(len(rows))
    long_text_runs = np.flatnonzero((np.diff(offsets) >= _LONG_TEXT_BYTES)[rows])
    content_ids = pc.dictionary_encode(
        run_bytes.take(long_text_runs)
    ).indices.to_numpy()
    _, unique_indices, inverse = np.unique(
        rows[long_text_runs] << 32 | content_ids, return_index=True, return_inverse=True
    )
    first_indices[long_text_runs] = long_text_runs[unique_indices[inverse]]
    return pa.record_batch(columns, _COLUMN_NAMES), first_indices


def split_duplicate_runs(runs: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split runs into those that still need sorting and those that duplicate a run with a smaller doc_id."""
    content_ids = pc.dictionary_encode(runs["bytes"]).indices.to_numpy()
    doc_ids = runs["doc_id"].to_numpy()
    min_doc_ids = np.full(len(runs), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, content_ids, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[content_ids]
    return runs.filter(~is_duplicate), runs.filter(is_duplicate)


def rehash_hot_anchors(
    runs: pa.RecordBatch, hot_anchors: np.ndarray, depth: int
) -> pa.RecordBatch:
    """Split runs with a hot anchor into single windows, each re-anchored by a hash of all its bytes."""
    is_hot = np.isin(runs["anchor"].to_numpy(), hot_anchors)
    if not is_hot.any():
        return runs
    hot_runs = runs.filter(is_hot)
    data, offsets = to_bytes_and_offsets(hot_runs["bytes"])
    counts = np.diff(offsets) - depth + 1
    rows = np.repeat(np.arange(len(hot_runs)), counts)
    starts = ranges(offsets[:-1], counts)
    windows = _extract_slices(data, starts, np.full(len(starts), depth))
    window_starts = (
        hot_runs["start"].to_numpy()[rows] + starts - offsets[rows]
    ).astype(np.int32)
    anchors = np.fromiter(
        (xxhash.xxh32_intdigest(window.as_buffer()) for window in windows), np.uint32
    )
    columns = [
        hot_runs["doc_id"].take(rows),
        hot_runs["checksum"].take(rows),
        window_starts,
        anchors,
        windows,
    ]
    return pa.concat_batches(
        [runs.filter(~is_hot), pa.record_batch(columns, _COLUMN_NAMES)]
    )


def serialize_runs(runs: pa.RecordBatch) -> list[bytes]:
    """Serialize runs, compressing each column separately."""
    data, offsets = to_bytes_and_offsets(runs["bytes"])
    columns = [
        *(runs[name].to_numpy() for name in _NUMERIC_DTYPES),
        np.diff(offsets).astype(np.int32),
        data,
    ]
    return [compress_numbers(column) for column in columns]


def deserialize_runs(payload: list[bytes]) -> pa.RecordBatch:
    *numeric_columns, lengths, data = map(
        unsqueeze, payload, [*_NUMERIC_DTYPES.values(), np.int32, np.uint8]
    )
    return pa.record_batch(
        [*numeric_columns, binary_array(data, lengths_to_offsets(lengths))],
        _COLUMN_NAMES,
    )


def _compute_anchors(data: np.ndarray, depth: int) -> np.ndarray:
    """Compute the anchor of the window at each position. Values are meaningless for windows that overrun their text."""
    ngram_bytes = min(2 * _WORD_BYTES, depth)
    second_word_offset = max(ngram_bytes - _WORD_BYTES, 0)
    unused_bits = np.uint64(8 * max(_WORD_BYTES - ngram_bytes, 0))
    first_factor, second_factor = (
        multiplier << unused_bits for multiplier in _HASH_MULTIPLIERS
    )
    num_ngrams = depth - ngram_bytes + 1
    words = sliding_uint64(np.concatenate([data, np.zeros(depth, np.uint8)]), "<")
    anchors = np.empty(len(data), np.uint32)
    for start in range(0, len(data), _CACHE_BLOCK_BYTES):
        end = min(start + _CACHE_BLOCK_BYTES, len(data))
        hashes = words[start : end + num_ngrams - 1] * first_factor
        hashes += (
            words[
                start + second_word_offset : end + second_word_offset + num_ngrams - 1
            ]
            * second_factor
        )
        min_hashes = (hashes >> max(np.uint64(32), unused_bits)).astype(np.uint32)
        width = 1
        while width < num_ngrams:
            step = min(width, num_ngrams - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        anchors[start:end] = min_hashes
    return anchors


def _extract_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    views = pa.LargeListViewArray.from_arrays(starts, lengths, data)
    return binary_array(views.flatten().to_numpy(), lengths_to_offsets(lengths))
