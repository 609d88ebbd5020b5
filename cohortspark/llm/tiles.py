"""Split groups of any size into tiles for pairwise comparison, and track matches without materializing all pairs."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, count, pmod, xxhash64

from cohortspark.llm.tasks import Columns
from cohortspark.workspace import prepare_lookup_table


def with_tiles(
    df: DataFrame, keys: Sequence[str], rows_per_tile: Column | int
) -> DataFrame:
    """Assign each key's rows to tiles of at most roughly ``rows_per_tile``, by hashing the unique ``node`` column.

    Adds ``tiles``, the key's tile count, and ``tile``, the row's zero-based tile index. Keys must not be null.
    ``rows_per_tile`` may be an aggregate expression over a key's rows.
    """
    tile_counts_df = df.groupBy(*keys).agg(
        ceil(count("*") / rows_per_tile).cast("int").alias("tiles")
    )
    joined_df = df.join(
        prepare_lookup_table(tile_counts_df.filter(col("tiles") > 1)),
        list(keys),
        "left",
    ).fillna(1, "tiles")
    return joined_df.withColumn("tile", hash_bucket(col("node"), col("tiles")))


def hash_bucket(key: Column, num_buckets: Column | int) -> Column:
    """Deterministically hash ``key`` to a bucket in ``[0, num_buckets)``."""
    return pmod(xxhash64(key), num_buckets).cast("int")


class SpanningForest:
    """Union-find over the nodes of two tiles, storing their connectivity as at most one edge per node."""

    def __init__(self, left: np.ndarray, right: np.ndarray):
        self._nodes = np.union1d(left, right)
        self._roots = np.arange(len(self._nodes))

    def link(self, src: np.ndarray, dst: np.ndarray) -> None:
        src = np.searchsorted(self._nodes, src)
        dst = np.searchsorted(self._nodes, dst)
        while (is_disjoint := self._roots[src] != self._roots[dst]).any():
            src = self._roots[src[is_disjoint]]
            dst = self._roots[dst[is_disjoint]]
            np.minimum.at(self._roots, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def roots_of(self, nodes: np.ndarray) -> np.ndarray:
        """Return the root of each node, which is the smallest node in its connected component."""
        return self._nodes[self._roots[np.searchsorted(self._nodes, nodes)]]

    def edges(self) -> Columns:
        """Return all non-root nodes and their roots as two parallel arrays."""
        roots = self._nodes[self._roots]
        return self._nodes[roots != self._nodes], roots[roots != self._nodes]
