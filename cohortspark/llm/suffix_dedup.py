"""Remove substrings that also occur in an earlier document, using a depth-limited suffix sort of the corpus.

The sort is a most-significant-digit radix sort. The leading digits come from each suffix's anchor hash
(:mod:`~cohortspark.llm.suffix_runs`) and are sorted by shuffles with bounded fan-out until a bucket fits in one task.
The task then sorts on the actual bytes (:mod:`~cohortspark.llm.suffix_sort`), so hashes only determine partitioning
and never whether a suffix is a duplicate.

Two sources of bucket skew are handled. Exact copies of a passage are deduplicated before every shuffle, keeping the
earliest. Phrases that are frequent in varying contexts are detected by sampling, and their suffixes are rehashed
across buckets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    explode,
    isnotnull,
    left,
    length,
    lit,
    sequence,
    shiftleft,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from cohortspark.llm.arrays import run_offsets
from cohortspark.llm.corpus import doc_id, text_bytes, hash_to_unit_interval
from cohortspark.llm.suffix_runs import (
    split_into_runs,
    deserialize_runs,
    rehash_hot_anchors,
    split_duplicate_runs,
    serialize_runs,
    expand_to_duplicate_runs,
)
from cohortspark.llm.suffix_sort import find_later_occurrences
from cohortspark.llm.tasks import (
    Batches,
    Columns,
    iter_bundles,
    iter_chunks,
    map_batches,
)
from cohortspark.llm.tiles import hash_bucket
from cohortspark.session import get_parallelism, session_settings
from cohortspark.workspace import materialize

_PAYLOAD_SCHEMA = "bucket long, parcel array<binary>"
_REPEAT_SCHEMA = "doc_id long, checksum int, start int, end int"
_CUT_RESULT_SCHEMA = "spans array<struct<start: int, end: int>>, kept binary"
# Sentinel bucket for runs already known to be duplicates. They need no sorting and can go to any task.
_RESOLVED_BUCKET = -1

_CHUNK_BYTES = 4 << 20
_TASKS_PER_PARTITION = 8
_MAX_HOT_ANCHORS = 100_000
_SAMPLED_SUFFIXES_PER_BUCKET = 8192
_SAMPLE_SEGMENT_SIZE = 1024
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class SortLayout:
    """Partitioning settings for the sort. They do not affect the results.

    ``sweeps`` is the number of passes over the input. Each rereads the texts and sorts a subset of the suffixes, so
    more sweeps use less disk. ``bucket_suffixes`` is the number of suffixes a task sorts at a time. ``fan_out`` is the
    maximum number of sub-buckets that one shuffle splits a bucket into.
    """

    sweeps: int = 2
    bucket_suffixes: int = 4 << 20
    fan_out: int = 256


def find_repeats(
    documents: DataFrame, min_bytes: int = 50, layout: SortLayout = SortLayout()
) -> DataFrame:
    """Return each row's ``doc_id``, the repeated ``spans`` of its text, and the remaining bytes as ``kept``.

    A byte is repeated if it lies in a substring of ``min_bytes`` that also occurs in a document with a smaller doc_id.
    Spans are maximal, sorted, and given as UTF-8 offsets ``start`` and ``end`` (exclusive). Null text is treated as
    empty, and texts of any length are searched in full. Rows with the same id are not matched against each other, and
    rows with a null id are excluded from matching. Other columns are dropped, and empty input gives empty output.
    """
    texts_df = documents.select("doc_id", "text")
    return _cut_repeats(texts_df, min_bytes, layout, whole_characters=False).select(
        "row.doc_id", "spans", "kept"
    )


def remove_repeats(
    documents: DataFrame, min_bytes: int = 50, layout: SortLayout = SortLayout()
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from each document, preserving all columns.

    Characters that partially overlap a span are removed too, so texts remain valid UTF-8. Documents whose entire text
    is removed are dropped; null and empty texts are left unchanged.
    """
    deduped_df = _cut_repeats(documents, min_bytes, layout, whole_characters=True)
    text = when(isnotnull("row.text"), col("kept").cast("string"))
    remaining_df = deduped_df.filter((length("kept") > 0) | (size("spans") == 0))
    return remaining_df.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _cut_repeats(
    documents: DataFrame, depth: int, layout: SortLayout, whole_characters: bool
) -> DataFrame:
    """Return ``row``, ``spans`` and ``kept``. Non-null text in ``row`` is emptied to avoid transferring it twice."""
    if depth < 2:
        raise ValueError("A repeat must be at least two bytes long")
    join_keys = [doc_id(), F.hash(text_bytes()).alias("checksum")]
    repeats_df = _find_repeat_spans(
        documents.select(*join_keys, text_bytes()).filter(isnotnull("doc_id")),
        depth,
        layout,
    )
    spans_df = repeats_df.groupBy("doc_id", "checksum").agg(
        collect_set(_pack_span("start", "end")).alias("found")
    )
    row = struct("*").withField("text", left("text", lit(0))).alias("row")
    joined_df = documents.select(*join_keys, text_bytes(), row).join(
        spans_df, ["doc_id", "checksum"], "left"
    )
    schema = StructType(
        [joined_df.schema["row"], *StructType.fromDDL(_CUT_RESULT_SCHEMA)]
    )
    remove_spans = partial(_cut_texts, depth=depth, whole=whole_characters)
    return map_batches(joined_df.select("row", "text", "found"), remove_spans, schema)


def _find_repeat_spans(texts: DataFrame, depth: int, layout: SortLayout) -> DataFrame:
    """Return possibly overlapping spans whose union covers exactly the repeated bytes."""
    spark = texts.sparkSession
    total_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    buckets = max(
        math.ceil(total_bytes / layout.sweeps / layout.bucket_suffixes),
        get_parallelism(spark),
        2,
    )
    num_shuffles = math.ceil(math.log(buckets, layout.fan_out))
    fan_out = math.ceil(buckets ** (1 / num_shuffles))
    sorter = _SuffixSorter(depth, layout, _find_hot_anchors(texts, depth, layout))
    # Which runs are marked as duplicates depends on row order, so sort to keep task retries deterministic.
    texts = texts.sortWithinPartitions("doc_id", "checksum")

    def run_sweep(part: int) -> DataFrame:
        payloads = map_batches(
            texts,
            partial(sorter.deal_texts, part=part, buckets=fan_out),
            _PAYLOAD_SCHEMA,
        )
        for level in range(1, num_shuffles):
            shuffled = _repartition_by_bucket(
                payloads, fan_out**level, shares=fan_out ** (num_shuffles - level)
            )
            payloads = map_batches(
                shuffled,
                partial(sorter.deal_further, buckets=fan_out ** (level + 1)),
                _PAYLOAD_SCHEMA,
            )
        shuffled = _repartition_by_bucket(payloads, fan_out**num_shuffles, shares=1)
        return materialize(
            map_batches(shuffled, sorter.sort, _REPEAT_SCHEMA), "repeats"
        )

    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        return reduce(DataFrame.union, map(run_sweep, range(layout.sweeps)))


def _repartition_by_bucket(payloads: DataFrame, buckets: int, shares: int) -> DataFrame:
    """Split each bucket into ``shares`` salted sub-buckets and assign them to partitions round-robin.

    Hash partitioning would give some tasks several times more data than others.
    """
    bucket, payload = col("bucket"), col("parcel")
    num_partitions = min(
        buckets * shares, _TASKS_PER_PARTITION * get_parallelism(payloads.sparkSession)
    )
    salted_bucket = (
        bucket * shares + hash_bucket(payload, shares) if shares > 1 else bucket
    )
    partition_id = when(
        bucket == _RESOLVED_BUCKET, hash_bucket(payload, num_partitions)
    ).otherwise(salted_bucket % num_partitions)
    return payloads.repartitionById(
        num_partitions, partition_id.cast("int")
    ).sortWithinPartitions(bucket, xxhash64(payload))


def _find_hot_anchors(texts: DataFrame, depth: int, layout: SortLayout) -> np.ndarray:
    """Return the anchors whose distinct runs fill more than a quarter of a bucket, as estimated from a sample.

    Sampling short segments rather than documents also detects anchors that occur in only a few long texts.
    """

    def extract_runs(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
            yield split_into_runs(chunk, depth).select(["anchor", "bytes"]).columns

    sample_rate = min(_SAMPLED_SUFFIXES_PER_BUCKET / layout.bucket_suffixes, 1.0)
    starts = sequence(lit(0), length("text"), lit(_SAMPLE_SEGMENT_SIZE))
    sampled_starts = F.filter(
        starts, lambda start: hash_to_unit_interval(col("doc_id"), start) < sample_rate
    )
    segments = transform(
        sampled_starts,
        lambda start: substring("text", start + 1, _SAMPLE_SEGMENT_SIZE + depth - 1),
    )
    segments_df = texts.select(
        "doc_id", lit(0).alias("checksum"), explode(segments).alias("text")
    )
    runs_df = map_batches(
        segments_df, extract_runs, "anchor long, bytes binary"
    ).distinct()
    counts_df = runs_df.groupBy("anchor").agg(
        F.sum(length("bytes") - depth + 1).alias("suffixes")
    )
    hot_anchors_df = counts_df.filter(
        col("suffixes") > sample_rate * layout.bucket_suffixes / 4
    ).orderBy(desc("suffixes"))
    return np.array(
        [row.anchor for row in hot_anchors_df.take(_MAX_HOT_ANCHORS)], np.uint32
    )


@dataclass(frozen=True)
class _SuffixSorter:
    """Executor-side steps that run before, between and after the shuffles of the sort."""

    depth: int
    layout: SortLayout
    crowded_anchors: np.ndarray

    def deal_texts(self, texts: Batches, part: int, buckets: int) -> Iterator[Columns]:
        for chunk in iter_chunks(texts, "text", _CHUNK_BYTES):
            runs, duplicates = split_duplicate_runs(
                split_into_runs(chunk, self.depth, part, self.layout.sweeps)
            )
            yield self._parcels(
                rehash_hot_anchors(runs, self.crowded_anchors, self.depth),
                duplicates,
                buckets,
            )

    def deal_further(self, payloads: Batches, buckets: int) -> Iterator[Columns]:
        for bucket, run_batches in _group_by_bucket(payloads):
            for runs in map(
                pa.concat_batches, iter_bundles(run_batches, 4 * _CHUNK_BYTES)
            ):
                unresolved, duplicates = (
                    (runs.slice(0, 0), runs)
                    if bucket == _RESOLVED_BUCKET
                    else split_duplicate_runs(runs)
                )
                yield self._parcels(unresolved, duplicates, buckets)

    def sort(self, payloads: Batches) -> Iterator[Columns]:
        for bucket, run_batches in _group_by_bucket(payloads):
            # A typical bucket fits in one bundle. Any excess is duplicates, as each upstream task keeps one copy.
            bundles = map(
                pa.concat_batches,
                iter_bundles(run_batches, 8 * self.layout.bucket_suffixes),
            )
            if bucket == _RESOLVED_BUCKET:
                yield from map(_runs_to_spans, bundles)
                continue
            runs = next(bundles)
            for bundle in bundles:
                runs, duplicates = split_duplicate_runs(
                    pa.concat_batches([runs, bundle])
                )
                yield _runs_to_spans(duplicates)
            yield find_later_occurrences(runs, self.depth)

    def _parcels(
        self, runs: pa.RecordBatch, duplicates: pa.RecordBatch, buckets: int
    ) -> Columns:
        bucket_ids = runs["anchor"].to_numpy() // self.layout.sweeps % buckets
        order = np.argsort(bucket_ids, kind="stable")
        runs, bucket_ids = runs.take(order), bucket_ids[order]
        payloads = {
            int(bucket_ids[start]): serialize_runs(runs[start:end])
            for start, end in pairwise(run_offsets(bucket_ids))
        }
        if len(duplicates):
            payloads[_RESOLVED_BUCKET] = serialize_runs(duplicates)
        return list(payloads), list(payloads.values())


def _group_by_bucket(payloads: Batches) -> Iterator[tuple[int, Batches]]:
    rows = (
        (bucket.as_py(), payload)
        for batch in payloads
        for bucket, payload in zip(batch["bucket"], batch["parcel"])
    )
    for bucket, bucket_rows in groupby(rows, itemgetter(0)):
        yield bucket, (deserialize_runs(payload.as_py()) for _, payload in bucket_rows)


def _runs_to_spans(runs: pa.RecordBatch) -> Columns:
    return (
        runs["doc_id"],
        runs["checksum"],
        runs["start"],
        pc.add(runs["start"], pc.binary_length(runs["bytes"])),
    )


def _pack_span(start_col: str, end_col: str) -> Column:
    return shiftleft(col(start_col).cast("long"), 32) + col(end_col)


def _cut_texts(batches: Batches, depth: int, whole: bool) -> Iterator[Columns]:
    for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
        texts, spans = chunk["text"].to_pylist(), [[]] * len(chunk)
        for row in np.flatnonzero(chunk["found"].is_valid()):
            text = texts[row]
            starts, ends = np.divmod(
                np.sort(chunk["found"][row].values.to_numpy()), 1 << 32
            )
            spans[row] = _merge_spans(
                *expand_to_duplicate_runs(text, starts, ends, depth)
            )
            bounds = [0, *(bound for span in spans[row] for bound in span), len(text)]
            segments = [
                text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            ]
            texts[row] = b"".join(
                segment.decode(errors="ignore").encode() if whole else segment
                for segment in segments
            )
        yield chunk["row"], spans, texts


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    ends = np.maximum.accumulate(ends)
    gaps = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[np.append(True, gaps)].tolist(), ends[np.append(gaps, True)].tolist()
        )
    )
