"""Per-class histograms of sampling hashes, used to find the bucket that contains a class's n-th smallest hash.

With few classes, the histogram size is bounded regardless of row count, so it is processed on the driver without
further Spark jobs. With more classes, it stays in a DataFrame. Both implementations give the same results.
"""

from collections import Counter
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    posexplode,
    row_number,
    shiftright,
    xxhash64,
)

from cohortspark.operators.skew import get_hot_key_threshold
from cohortspark.workspace import prepare_lookup_table, materialize, create_small_table

MAX_LISTED_CLASSES = 8

# Hashes that differ only in these low-order bits share a bucket (the ``range`` column).
_RANGE_BITS = 48


class CollectedHashCounts:
    """Driver-side counts for up to ``MAX_LISTED_CLASSES`` classes. ``classes`` holds each ``label`` and ``size``."""

    def __init__(self, spark: SparkSession, counts: pa.Table) -> None:
        aggregations = [("range", "list"), ("count", "list")]
        by_class = (
            counts.sort_by("range")
            .group_by("label", use_threads=False)
            .aggregate(aggregations)
        )
        self._spark, self._ranges = spark, {}
        for label, buckets, sizes in zip(
            by_class["label"].to_pylist(),
            by_class["range_list"],
            by_class["count_list"],
        ):
            self._ranges[label] = buckets.values.to_numpy(), np.cumsum(
                np.append(0, sizes.values.to_numpy())
            )
        sizes = {
            label: int(offsets[-1]) for label, (_, offsets) in self._ranges.items()
        }
        self.classes = create_small_table(
            spark, sizes.items(), "label string, size long"
        )
        self.peers = dict(sorted(Counter(sizes.values()).items()))

    def with_rules(self, rules: list[tuple], schema: str, seed: int) -> DataFrame:
        """Join classes to ``rules`` by size and add ``turn``, a random zero-based rank among equal-sized classes."""
        sorted_classes = sorted(
            self.classes.select(
                "size", _build_label_tiebreaker(seed), "label"
            ).collect(),
            key=lambda row: row[:2],
        )
        labels_by_size = {
            size: [row.label for row in rows]
            for size, rows in groupby(sorted_classes, lambda row: row.size)
        }
        joined_rows = [
            (label, tiebreak_rank, *rule)
            for rule in rules
            for tiebreak_rank, label in enumerate(labels_by_size[rule[0]])
        ]
        return create_small_table(
            self._spark, joined_rows, f"label string, turn long, size long, {schema}"
        )

    def holding(self, quotas_df: DataFrame) -> DataFrame:
        """Map each positive rank, by ``_class`` and ``part``, to its bucket (``holding``) and in-bucket ``rank``."""
        cutoff_buckets = []
        for label, ranks in quotas_df.select("label", "ranks").collect():
            for split_index, rank in enumerate(ranks):
                if rank > 0:
                    buckets, offsets = self._ranges[label]
                    bucket_index = np.searchsorted(offsets, rank) - 1
                    cutoff_buckets.append(
                        (
                            label,
                            split_index,
                            int(buckets[bucket_index]),
                            rank - int(offsets[bucket_index]),
                        )
                    )
        return broadcast(
            create_small_table(
                self._spark,
                cutoff_buckets,
                "_class string, part int, holding long, rank long",
            )
        )


class DistributedHashCounts:
    """DataFrame-backed equivalent of :class:`CollectedHashCounts` for any number of classes."""

    def __init__(self, counts: DataFrame) -> None:
        class_window = Window.partitionBy("label")
        window_sums = {
            "through": F.sum("count").over(class_window.orderBy("range")),
            "size": F.sum("count").over(class_window),
        }
        self._ranges = materialize(counts.withColumns(window_sums), "ticket-ranges")
        self.classes = self._ranges.filter(col("through") == col("size")).select(
            "label", "size"
        )

    @cached_property
    def peers(self) -> dict[int, int]:
        """Number of classes of each size. Safe to collect, as n rows give fewer than sqrt(2n) distinct sizes."""
        return dict(sorted(self.classes.groupBy("size").count().collect()))

    def with_rules(self, rules: list[tuple], schema: str, seed: int) -> DataFrame:
        """Join classes to ``rules`` by size. If a size is a hot key, rank ``turn`` per slice and add slice offsets."""
        rules_df = broadcast(
            create_small_table(self.classes.sparkSession, rules, f"size long, {schema}")
        )
        partition_cols = ["size"]
        classes_df = self.classes.withColumn("opening", lit(0))
        if max(self.peers.values(), default=0) >= get_hot_key_threshold(self.classes):
            partition_cols = ["size", "slice"]
            sliced_df = self.classes.withColumn(
                "slice", get_hash_bucket(_build_label_tiebreaker(seed))
            )
            slice_offset = F.sum("count").over(
                Window.partitionBy("size").orderBy("slice")
            ) - col("count")
            classes_df = sliced_df.join(
                sliced_df.groupBy(*partition_cols)
                .count()
                .select(*partition_cols, slice_offset.alias("opening")),
                partition_cols,
            )
        tiebreak_rank = (
            col("opening")
            + row_number().over(
                Window.partitionBy(*partition_cols).orderBy(
                    _build_label_tiebreaker(seed), "label"
                )
            )
            - 1
        )
        return classes_df.withColumn("turn", tiebreak_rank).join(rules_df, "size")

    def holding(self, quotas_df: DataFrame) -> DataFrame:
        ranks_df = quotas_df.select(
            col("label").alias("_class"), posexplode("ranks").alias("part", "rank")
        )
        rank_in_bucket = col("rank") - col("through") + col("count")
        cutoff_buckets_df = self._ranges.join(
            ranks_df,
            col("label").eqNullSafe(col("_class"))
            & rank_in_bucket.between(1, col("count")),
        )
        return prepare_lookup_table(
            cutoff_buckets_df.select(
                "_class",
                "part",
                col("range").alias("holding"),
                rank_in_bucket.alias("rank"),
            )
        )


HashCounts = CollectedHashCounts | DistributedHashCounts


def count_sampling_hashes(hashes_df: DataFrame) -> HashCounts:
    """Count rows by ``label`` and hash bucket of ``ticket`` in one pass."""
    counts = materialize(
        hashes_df.groupBy(
            "label", get_hash_bucket(col("ticket")).alias("range")
        ).count(),
        "ticket-counts",
    )
    # Fetch one row more than MAX_LISTED_CLASSES classes can produce, so a truncated result always has too many classes.
    collected_counts = (
        counts.coalesce(1).limit((MAX_LISTED_CLASSES << 64 - _RANGE_BITS) + 1).toArrow()
    )
    if (
        pc.count_distinct(collected_counts["label"], mode="all").as_py()
        <= MAX_LISTED_CLASSES
    ):
        return CollectedHashCounts(hashes_df.sparkSession, collected_counts)
    return DistributedHashCounts(counts)


def get_hash_bucket(hash_value: Column) -> Column:
    return shiftright(hash_value, _RANGE_BITS)


def _build_label_tiebreaker(seed: int) -> Column:
    return xxhash64(lit(seed), "label")
