"""Near-duplicate document detection with SimHash and an exact, tiled comparison of fingerprints.

Fingerprints are deduplicated first, so exact duplicates add no comparisons. The distinct fingerprints are split into
tiles that each have a single popcount. The Hamming distance between two fingerprints is at least the difference of
their popcounts, so only tiles with popcounts within the radius are paired. Each pair is compared exhaustively using
XOR and popcount.

This is still quadratic, so large inputs are first partitioned into hash buckets (lanes) that are tiled independently.
Given ``radius + k`` disjoint bit fields, two fingerprints within the radius match on at least k. A lane holds the
fingerprints that share a value for one combination of k fields (Manku et al., "Detecting Near-Duplicates for Web
Crawling", 2007). To keep lanes small, the fields widen as the corpus grows, and k increases once they reach their
maximum width. None of these configurations produces false negatives.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_list,
    concat_ws,
    explode,
    isnull,
    lit,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from cohortspark.llm.components import with_component_ids, with_roots
from cohortspark.llm.corpus import doc_id, text_bytes
from cohortspark.llm.tasks import Batches, Columns, map_batches
from cohortspark.llm.tiles import SpanningForest, with_tiles
from cohortspark.operators.skew import build_hot_key_filter
from cohortspark.session import get_parallelism
from cohortspark.workspace import materialize

BITS = 64
SHINGLE_SEED = 42

# Number of comparisons per vectorized step, sized to fit in the CPU cache.
_STEP_PAIRS = 1 << 16
_VOTES_TOGETHER = 1 << 14


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``documents``.

    Fingerprints are connected if their Hamming distance is at most ``radius``, and the component id is the smallest
    doc_id in the connected component. Null, empty and blank texts have fingerprint 0 and are matched like any other.
    Texts are never truncated. Duplicate rows are preserved, and a component id is null only if all of its doc_ids are
    null. Other columns are dropped, and empty input produces empty output.
    """
    groups = with_component_ids(
        _with_fingerprint_roots(documents, shingle_words, radius), "doc_id"
    )
    return groups.select("doc_id", col("node").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by :func:`find_near_duplicate_groups`.

    The row with the smallest doc_id is kept (nulls last). Ties are broken by a hash of the text.
    """
    first_row = F.min(struct(isnull("doc_id"), "doc_id", "row_key")).alias("first")
    clustered = _with_fingerprint_roots(documents, shingle_words, radius)
    canonical_keys = clustered.groupBy("root").agg(first_row).select("first.row_key")
    rows = documents.select(_row_key(), struct("*").alias("row"))
    if (is_hot := build_hot_key_filter(clustered, ["row_key"])) is not None:
        # Duplicates of a row would all shuffle to one join task, so deduplicate hot keys map-side first to avoid skew.
        rows = rows.filter(~is_hot).union(
            rows.filter(is_hot).dropDuplicates(["row_key"])
        )
    rows = rows.join(canonical_keys, "row_key", "left_semi")
    dedup_window = Window.partitionBy("row_key").orderBy("row_key")
    return (
        rows.withColumn("repeat", row_number().over(dedup_window))
        .filter(col("repeat") == 1)
        .select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash of a text. A bit is set if it is set in more than half of the shingle hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than one shingle forms a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _VOTES_TOGETHER):
        bits = np.unpackbits(hashes[start : start + _VOTES_TOGETHER].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def find_fingerprint_edges(
    nodes: DataFrame, radius: int, tile_rows: int = 4096, lane_rows: int = 32_768
) -> DataFrame:
    """Return edges connecting exactly the distinct ``node`` fingerprints that are transitively within ``radius``.

    ``tile_rows`` and ``lane_rows`` tune performance and do not affect the connected components.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"The radius must be from 0 to {BITS - 1}")
    nodes = materialize(nodes, "fingerprints")
    masks = array(
        *[
            lit(mask).cast("long")
            for mask in lane_masks(nodes.count(), radius, lane_rows)
        ]
    )
    lane = xxhash64("mask", col("node").bitwiseAND(col("mask"))).alias("lane")
    bucketed = nodes.withColumn("mask", explode(masks)).select(
        "node", lane, bit_count("node").alias("ones")
    )
    tiled = with_tiles(bucketed, ["lane", "ones"], tile_rows)
    left_keys = ["lane", "ones", "tile"]
    right_keys = ["lane", "other_ones", "other_tile"]
    tiles = materialize(
        tiled.groupBy(left_keys).agg(collect_list("node").alias("nodes")), "tiles"
    )

    # Pair tiles by key and join their contents afterwards, so the pairs of a skewed lane are spread across tasks.
    right_tiles = tiles.toDF(*right_keys, "others")
    candidate_popcounts = explode(
        sequence("other_ones", col("other_ones") + radius)
    ).alias("ones")
    pairs = (
        tiles.select(left_keys)
        .join(right_tiles.select(*right_keys, candidate_popcounts), ["lane", "ones"])
        .filter((col("other_ones") < col("ones")) | (col("other_tile") <= col("tile")))
        .join(tiles, left_keys)
        .repartition(get_parallelism(nodes.sparkSession), *right_keys)
        .join(right_tiles, right_keys)
    )
    return map_batches(
        pairs.select("nodes", "others"),
        partial(_compare_tiles, radius=radius),
        "node long, root long",
    )


def lane_masks(num_fingerprints: int, radius: int, lane_rows: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``radius`` are equal under at least one mask.

    The masks minimize the estimated number of comparisons among ``num_fingerprints`` fingerprints. Each mask shuffles
    a full copy of the fingerprints, so the cost model assumes at least ``lane_rows`` rows per lane.
    """
    target_bits = math.log2(max(num_fingerprints / lane_rows, 1))

    def field_width(k: int) -> int:
        return min(math.ceil(target_bits / k), BITS // (radius + k))

    def estimate_comparisons(k: int) -> float:
        return math.comb(radius + k, k) * max(
            num_fingerprints / 2 ** (k * field_width(k)), lane_rows
        )

    best_k = min(range(1, BITS - radius + 1), key=estimate_comparisons)
    if estimate_comparisons(best_k) >= num_fingerprints:
        return [0]
    field_masks = [
        (2 ** field_width(best_k) - 1) << (i * field_width(best_k))
        for i in range(radius + best_k)
    ]
    return (
        np.array(list(map(sum, combinations(field_masks, best_k))), np.uint64)
        .view(np.int64)
        .tolist()
    )


def _with_fingerprint_roots(
    documents: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def compute_fingerprints(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            fingerprints = [
                fingerprint(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield batch["doc_id"], batch["row_key"], fingerprints

    texts = documents.select(doc_id(), _row_key(), text_bytes())
    rows = materialize(
        map_batches(
            texts, compute_fingerprints, "doc_id long, row_key string, node long"
        ),
        "simhash",
    )
    return with_roots(
        rows, find_fingerprint_edges(rows.select("node").distinct(), radius)
    )


def _row_key() -> Column:
    return concat_ws(":", "doc_id", xxhash64("text")).alias("row_key")


def _compare_tiles(batches: Batches, radius: int) -> Iterator[Columns]:
    for batch in batches:
        tile_pairs = zip(batch["nodes"], batch["others"])
        edges = [
            _find_close_pairs(left.values.to_numpy(), right.values.to_numpy(), radius)
            for left, right in tile_pairs
        ]
        yield [np.concatenate(endpoints) for endpoints in zip(*edges)]


def _find_close_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> Columns:
    forest = SpanningForest(left, right)
    step = max(_STEP_PAIRS // len(right), 1)
    for start in range(0, len(left), step):
        distances = np.bitwise_count(
            left[start : start + step, None].view(np.uint64) ^ right.view(np.uint64)
        )
        if distances.min() <= radius:
            left_indices, right_indices = np.nonzero(distances <= radius)
            forest.link(left[start + left_indices], right[right_indices])
    return forest.edges()
