"""Size-balanced sharding by range partitioning on sampled split points.

Records are ordered by the hash of a group key and then the hash of their id, so each shard is a random sample and
records in a group are adjacent. Quantiles of a size-weighted sample split that order into many more ranges than
shards. Exact statistics are then collected per range, and ranges that are too large for a task or overflow the shard
they start in are resampled and split again. Sampling therefore affects convergence speed, not the balance guarantee.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    greatest,
    lit,
    pmod,
    row_number,
    shiftleft,
    struct,
    xxhash64,
)

from cohortspark.functions.lookup import as_join_key, search_sorted, literal_array
from cohortspark.llm.arrays import lengths_to_offsets
from cohortspark.llm.corpus import hash_to_unit_interval
from cohortspark.session import get_parallelism
from cohortspark.workspace import materialize, create_small_table

# Number of low bits of a record's position that hold the id hash. The high bits hold the group hash.
_ID_HASH_BITS = 24
_RANGES_PER_TASK = 16
_SAMPLES_PER_RANGE = 8
# Maximum number of subranges requested for a range because it spans a shard boundary.
_BOUNDARY_SPLIT_FACTOR = 64
_RANGE_STATS_DTYPE = np.dtype(
    [(name, np.int64) for name in ("low", "high", "size", "rows", "largest")]
)


def assign_shards(
    records: DataFrame,
    num_shards: int,
    id_column: str,
    group: Column,
    size: Column,
    tolerance: float = 0.001,
) -> DataFrame:
    """Add or replace the zero-based columns ``shard`` and ``slot`` (a consecutive row index within each shard).

    A shard's total ``size`` deviates from the mean by at most the largest record or ``tolerance`` times the mean.
    Records with the same ``group`` share a shard unless that would violate this bound. Null groups and ids are treated
    as ordinary values, and sizes that are null or below 1 count as 1. Rows with the same group and id count as one
    record, but each gets its own slot. Some shards are empty if there are too few records, and empty input produces
    empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    position = shiftleft(xxhash64(group), _ID_HASH_BITS) + pmod(
        xxhash64(id_column), 1 << _ID_HASH_BITS
    )
    row = struct(records.drop("shard", "slot")["*"])
    keyed = records.select(row, position, greatest(size.cast("long"), lit(1))).toDF(
        "row", "position", "size"
    )
    keyed = materialize(keyed, "records")
    ranges = _compute_balanced_ranges(
        keyed.select("position", "size"), num_shards, tolerance
    )

    end_offsets = np.cumsum(ranges["size"])
    shard_ids = (
        (end_offsets - ranges["size"] / 2) * num_shards / end_offsets[-1:]
    ).astype(np.int64)
    row_offsets = lengths_to_offsets(ranges["rows"])[:-1]
    first_slots = row_offsets - row_offsets[np.searchsorted(shard_ids, shard_ids)]
    assigned = _with_ranges(
        keyed, ranges, "shard int, first_slot long", shard_ids, first_slots
    )
    slot = (
        col("first_slot")
        + row_number().over(Window.partitionBy("range").orderBy("position"))
        - 1
    )
    return assigned.select("row.*", "shard", slot.alias("slot"))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write each shard as Parquet to a new ``shard=<n>`` directory, with file names and rows in slot order."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _compute_balanced_ranges(
    keys: DataFrame, num_shards: int, tolerance: float
) -> np.ndarray:
    """Split ranges until balanced and return their sorted stats. Range count scales with shards and tasks, not rows."""
    ranges = _collect_range_stats(keys, lit(0))
    target_size = ranges["size"].sum() / (
        _RANGES_PER_TASK * max(get_parallelism(keys.sparkSession), num_shards)
    )
    iteration = 0
    while (
        (
            split_counts := _count_required_splits(
                ranges, num_shards, target_size, tolerance
            )
        )
        > 1
    ).any():
        iteration += 1
        split_points = np.union1d(
            ranges["low"], _sample_split_points(keys, ranges, split_counts, iteration)
        )
        ranges = _collect_range_stats(keys, _range_index(split_points))
    return ranges


def _count_required_splits(
    ranges: np.ndarray, num_shards: int, target_size: float, tolerance: float
) -> np.ndarray:
    if not len(ranges):
        return np.zeros(0)
    sizes = ranges["size"]
    start_offsets = lengths_to_offsets(ranges["size"])[:-1]
    shard_size = sizes.sum() / num_shards
    boundary_offset = (
        np.round((start_offsets + sizes / 2) / shard_size) * shard_size - start_offsets
    )
    overflow = np.minimum(boundary_offset, sizes - boundary_offset)
    is_single_group = ranges["low"] >> _ID_HASH_BITS == ranges["high"] >> _ID_HASH_BITS
    max_overflow = (
        np.maximum(tolerance * shard_size, is_single_group * ranges["largest"].max())
        / 2
    )
    boundary_splits = np.where(
        overflow > max_overflow,
        np.minimum(_BOUNDARY_SPLIT_FACTOR, 4 * ranges["rows"]),
        1,
    )
    task_splits = np.where(
        sizes > 2 * np.maximum(target_size, max_overflow),
        np.ceil(sizes / target_size),
        1,
    )
    return np.where(
        ranges["low"] < ranges["high"], np.maximum(boundary_splits, task_splits), 1
    )


def _sample_split_points(
    keys: DataFrame, ranges: np.ndarray, split_counts: np.ndarray, seed: int
) -> np.ndarray:
    """Return quantiles of a size-weighted sample, enough to split each range into ``split_counts`` subranges.

    A range that contains multiple groups is split only at group boundaries.
    """
    sampling_rates = np.where(
        split_counts > 1, split_counts * _SAMPLES_PER_RANGE / ranges["size"], 0
    )
    sample_count = floor(
        col("size") * col("hits_per_byte")
        + hash_to_unit_interval(col("position"), lit(seed))
    )
    weighted = _with_ranges(
        keys, ranges, "hits_per_byte double", sampling_rates
    ).withColumn("hits", sample_count)
    sample = weighted.filter(col("hits") > 0).groupBy("position").sum("hits").toArrow()
    quantiles = np.sort(np.repeat(sample[0].to_numpy(), sample[1].to_numpy()))[
        ::_SAMPLES_PER_RANGE
    ]

    enclosing = ranges[np.searchsorted(ranges["low"], quantiles, side="right") - 1]
    align_bits = np.where(
        enclosing["low"] >> _ID_HASH_BITS == enclosing["high"] >> _ID_HASH_BITS,
        0,
        _ID_HASH_BITS,
    )
    split_points = quantiles >> align_bits << align_bits
    # The first record or group in a range can only be split off by a split point placed after it.
    return np.where(
        split_points > enclosing["low"], split_points, split_points + (1 << align_bits)
    )


def _collect_range_stats(keys: DataFrame, range_index: Column) -> np.ndarray:
    aggregates = (
        F.min("position"),
        F.max("position"),
        F.sum("size"),
        count("*"),
        F.max("size"),
    )
    rows = (
        keys.withColumn("range", range_index)
        .groupBy("range")
        .agg(*aggregates)
        .drop("range")
        .collect()
    )
    return np.array(sorted(map(tuple, rows)), _RANGE_STATS_DTYPE)


def _range_index(lower_bounds: np.ndarray) -> Column:
    return (
        search_sorted(
            literal_array(lower_bounds.tolist(), "bigint"),
            len(lower_bounds),
            col("position"),
            inclusive=True,
        )
        - 1
    )


def _with_ranges(
    df: DataFrame, ranges: np.ndarray, schema: str, *columns: np.ndarray
) -> DataFrame:
    """Add each row's ``range`` index and join the per-range values in ``columns``."""
    lookup_rows = zip(range(len(ranges)), *(column.tolist() for column in columns))
    lookup_df = create_small_table(
        df.sparkSession, lookup_rows, f"range long, {schema}"
    )
    return df.withColumn("range", as_join_key(_range_index(ranges["low"]))).join(
        broadcast(lookup_df), "range", "left"
    )
