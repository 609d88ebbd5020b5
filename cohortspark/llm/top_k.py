"""Exact maximum inner product search, using branch and bound over vectors in a dimension-major layout.

Queries are partitioned into blocks and candidates into shards, both of bounded size, and every block is paired with
every shard. Within a pair, inner products are accumulated one block of dimensions at a time. The contribution of the
remaining dimensions is bounded by the product of the remaining norms, so candidates whose upper bound cannot beat a
query's k-th score are pruned before the next block is read. Each shard emits at most k candidates per query.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from cohortspark.llm.tasks import Columns, map_cogroups
from cohortspark.llm.tiles import hash_bucket
from cohortspark.llm.vectors import is_finite_vector, to_padded_matrix
from cohortspark.session import get_parallelism

_NO_SCORE, _HIGHEST_SCORE = -(2**63), 2**63 - 1
# Integer sums below this limit are exact in double precision.
_EXACT_DOUBLE_LIMIT = 2**52
# Queries in a batch share one candidate set, so each block of dimensions takes a single matrix multiplication.
_QUERY_BATCH_SIZE = 16
# Tiles start small to establish pruning thresholds early, then double up to the size of a core's cache.
_FIRST_TILE, _LARGEST_TILE = 128, 4096


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each component x of ``embedding`` to the long floor(scale * x).

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    valid_df = embeddings.filter(isnotnull("vec_id") & is_finite_vector("embedding"))
    vector = transform(
        "embedding", lambda component: floor(component.cast("double") * scale)
    )
    return valid_df.select(col("vec_id").cast("long"), vector.alias("vector"))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_dimensions: int = 16,
    shard_components: int = 1 << 22,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's ``k`` largest inner products.

    Both inputs must have the schema returned by :func:`quantize`. Candidates with the query's own id are excluded, ties
    go to the smaller vec_id, and a query with fewer than ``k`` candidates gets all of them. Duplicate candidates are
    preserved; queries are deduplicated by id and vector. Missing dimensions are treated as zero. Scores are exact, and
    are clamped to the long range on overflow. The result is empty if either input is empty.
    ``block_dimensions`` and ``shard_components`` only affect performance.
    """
    if k < 1 or block_dimensions < 1:
        raise ValueError("k and block_dimensions must be positive")
    queries = queries.select("vec_id", "vector").distinct()
    candidates = candidates.select("vec_id", "vector")
    num_blocks = _count_shards(queries, shard_components)
    num_shards = max(
        _count_shards(candidates, shard_components),
        math.ceil(get_parallelism(queries.sparkSession) / num_blocks),
    )

    def partition_and_replicate(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        replica_ids = explode(sequence(lit(0), lit(num_replicas - 1)))
        replicated_df = df.withColumn(
            bucket_col, hash_bucket(struct("vec_id", "vector"), num_buckets)
        ).withColumn(replica_col, replica_ids)
        return replicated_df.repartition(
            get_parallelism(df.sparkSession), "block", "shard"
        )

    query_grid_df = partition_and_replicate(
        queries.withColumn("query", xxhash64("vector")),
        "block",
        num_blocks,
        "shard",
        num_shards,
    )
    candidate_grid_df = partition_and_replicate(
        candidates, "shard", num_shards, "block", num_blocks
    )
    shard_top_k_df = map_cogroups(
        query_grid_df.withColumnsRenamed(
            {"vec_id": "query_id", "vector": "query_vector"}
        ).groupBy("block", "shard"),
        candidate_grid_df.groupBy("block", "shard"),
        partial(_search_shard, k=k, block_dimensions=block_dimensions),
        "query_id long, query long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "query").orderBy(desc("score"), "vec_id")
    )
    return shard_top_k_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


@dataclass(frozen=True)
class Tile:
    """A batch of vectors in dimension-major layout, indexed as ``blocks[block, dimension, vector]``.

    ``rest[block, vector]`` is an integer upper bound on the vector's norm from that block onward.
    """

    ids: np.ndarray
    blocks: np.ndarray
    rest: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, block_dimensions: int) -> "Tile":
        blocks = np.ascontiguousarray(vectors.T, np.float64).reshape(
            -1, block_dimensions, len(ids)
        )
        squared_norms = np.vstack([np.square(blocks).sum(axis=1), np.zeros(len(ids))])
        return cls(
            ids,
            blocks,
            np.ceil(np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1]) * (1 + 1e-9)),
            vectors,
        )

    def in_big_integers(self) -> "Tile":
        blocks = self.vectors.T.astype(object).reshape(self.blocks.shape)
        return Tile(self.ids, blocks, np.frompyfunc(int, 1, 1)(self.rest), self.vectors)


def prune_candidates(
    queries: Tile, tile: Tile, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices in ``tile`` of candidates that exceed any query's threshold, and their scores for all queries."""
    needs_bigint = queries.rest[0].max() * tile.rest[0].max() >= _EXACT_DOUBLE_LIMIT
    if needs_bigint:
        queries = queries.in_big_integers()
        tile = tile.in_big_integers()
    thresholds = np.where(
        thresholds > _NO_SCORE, thresholds.astype(tile.rest.dtype), -math.inf
    )[:, None]
    active = np.arange(len(tile.ids))
    scores = np.zeros((len(queries.ids), len(tile.ids)), tile.blocks.dtype)
    for next_block, (query_block, candidate_block) in enumerate(
        zip(queries.blocks, tile.blocks), 1
    ):
        scores += query_block.T @ (
            candidate_block
            if len(active) == len(tile.ids)
            else candidate_block.take(active, axis=1)
        )
        is_viable = (
            scores + np.outer(queries.rest[next_block], tile.rest[next_block, active])
            > thresholds
        ).any(axis=0)
        if not is_viable.all():
            active = active[is_viable]
            scores = scores.compress(is_viable, axis=1)
    return active, (
        scores.clip(-_HIGHEST_SCORE, _HIGHEST_SCORE) if needs_bigint else scores
    ).astype(np.int64)


def _count_shards(df: DataFrame, shard_components: int) -> int:
    total_components = df.agg(F.sum(F.size("vector") + 1)).first()[0] or 1
    return math.ceil(total_components / shard_components)


def _search_shard(
    queries: pa.Table, candidates: pa.Table, k: int, block_dimensions: int
) -> Iterator[Columns]:
    if not (len(queries) and len(candidates)):
        return
    vector_columns = queries["query_vector"], candidates["vector"]
    max_length = max(
        pc.max(pc.list_value_length(column)).as_py() for column in vector_columns
    )
    width = max(math.ceil(max_length / block_dimensions), 1) * block_dimensions
    # Sort by id so that ties go to the smaller id: a later candidate must strictly exceed the threshold.
    candidates = candidates.sort_by("vec_id")
    ids, vectors = candidates["vec_id"].to_numpy(), to_padded_matrix(
        candidates["vector"], width
    )
    query_ids = queries["query_id"].to_numpy()
    query_vectors = to_padded_matrix(queries["query_vector"], width)
    # Process the highest-magnitude dimensions first so that the upper bounds tighten fastest.
    dimension_order = np.argsort(
        -np.linalg.norm(vectors, axis=0) * np.linalg.norm(query_vectors, axis=0)
    )
    vectors, query_vectors = (
        vectors[:, dimension_order],
        query_vectors[:, dimension_order],
    )
    tiles = [
        Tile.of(ids[tile_slice], vectors[tile_slice], block_dimensions)
        for tile_slice in _iter_growing_tiles(len(ids))
    ]

    top_ids = np.zeros((len(queries), k), np.int64)
    top_scores = np.full((len(queries), k), _NO_SCORE)
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        query_tile = Tile.of(query_ids[batch], query_vectors[batch], block_dimensions)
        for tile in tiles:
            active, scores = prune_candidates(query_tile, tile, top_scores[batch, -1])
            scores[query_tile.ids[:, None] == tile.ids[active]] = _NO_SCORE
            all_ids = np.hstack(
                [top_ids[batch], np.broadcast_to(tile.ids[active], scores.shape)]
            )
            all_scores = np.hstack([top_scores[batch], scores])
            order = np.argsort(~all_scores, axis=1, kind="stable")[:, :k]
            top_ids[batch], top_scores[batch] = np.take_along_axis(
                all_ids, order, 1
            ), np.take_along_axis(all_scores, order, 1)
    rows, ranks = np.nonzero(top_scores > _NO_SCORE)
    yield query_ids[rows], queries["query"].to_numpy()[rows], top_ids[
        rows, ranks
    ], top_scores[rows, ranks]


def _iter_growing_tiles(num_vectors: int) -> Iterator[slice]:
    start, size = 0, _FIRST_TILE
    while start < num_vectors:
        yield slice(start, start + size)
        start = start + size
        size = min(2 * size, _LARGEST_TILE)
