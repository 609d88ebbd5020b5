"""Data skew handling: detect hot keys and split their rows into slices small enough for one task.

Sampling here only affects partitioning. Every row is still processed, and results do not depend on
which keys are classified as hot or where the slice boundaries fall.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    collect_set,
    desc,
    pmod,
    rand,
    spark_partition_id,
    when,
    xxhash64,
    year,
)
from pyspark.sql.types import TimestampNTZType

from cohortspark.functions.lookup import search_sorted, literal_array
from cohortspark.functions.names import col, quote_columns
from cohortspark.functions.numbers import finite_or_null
from cohortspark.functions.times import EPOCH, epoch, seconds_between
from cohortspark.session import get_parallelism

HOT_KEY_THRESHOLD_CONFIG_KEY = "spark.cohortspark.hotKeyRows"
DEFAULT_HOT_KEY_THRESHOLD = 250_000
MAX_SLICES = 1 << 15

_SAMPLE_ROWS_PER_HOT_KEY = 256
_KEY_SAMPLING_FACTOR = 256
_SLICES_PER_TASK = 4


def get_hot_key_threshold(df: DataFrame) -> int:
    """Return the minimum row count for a hot key, as configured in the DataFrame's session."""
    return int(
        df.sparkSession.conf.get(
            HOT_KEY_THRESHOLD_CONFIG_KEY, str(DEFAULT_HOT_KEY_THRESHOLD)
        )
    )


def build_hot_key_filter(
    df: DataFrame, keys: Sequence[str], sample_df: DataFrame | None = None
) -> Column | None:
    """Build a predicate on ``keys`` that matches rows with hot keys, or return None if there are none.

    A key is hot if it has at least ``spark.cohortspark.hotKeyRows`` rows. Only the hashes of the largest
    keys are collected, a few per task; any other key holds only a fraction of an average task's rows.
    Key frequencies are estimated from ``sample_df`` if given, otherwise from a new sample of ``df``.
    """
    return _build_filter_from_sample(
        _sample_rows(df, keys) if sample_df is None else sample_df, keys
    )


def profile_key_distribution(df: DataFrame, key: str) -> tuple[list, int]:
    """Return the hot keys (see :func:`build_hot_key_filter`) and the approximate number of distinct keys.

    A single pass over ``df`` takes both a row sample to detect hot keys and a key sample to estimate cardinality.
    """
    is_sampled_key = pmod(xxhash64(col(key)), _KEY_SAMPLING_FACTOR) == 0
    flagged_df = df.select(
        col(key), (rand(seed=0) < _get_sampling_rate(df)).alias("_is_sampled")
    )
    sample_df = flagged_df.filter(F.col("_is_sampled") | is_sampled_key).persist()
    try:
        is_hot = build_hot_key_filter(df, [key], sample_df.filter("_is_sampled"))
        hot_keys, n_sampled_keys = sample_df.agg(
            array() if is_hot is None else collect_set(when(is_hot, col(key))),
            approx_count_distinct(when(is_sampled_key, col(key))),
        ).first()
        return hot_keys, n_sampled_keys * _KEY_SAMPLING_FACTOR
    finally:
        sample_df.unpersist()


def compute_hot_key_slices(
    df: DataFrame, keys: Sequence[str], column: str
) -> tuple[Column, "Slices"] | None:
    """Return the hot key filter and the :class:`Slices` of ``column`` over the matching rows, from one sample."""
    sample_df = _sample_rows(df, [*keys, column]).persist()
    try:
        is_hot = _build_filter_from_sample(sample_df, keys)
        return (
            None
            if is_hot is None
            else (is_hot, Slices.of_sample(sample_df.filter(is_hot), column))
        )
    finally:
        sample_df.unpersist()


def build_salt_column(num_salts: Column | int) -> Column:
    """Build a salt in ``[0, num_salts)`` from the partition ID, separating equal rows from different input partitions.

    Unlike a random salt, it is deterministic across task retries.
    """
    return pmod(spark_partition_id(), num_salts)


@dataclass(frozen=True)
class Slices:
    """Approximate quantile ranges of a numeric or timestamp column, numbered 0 to ``last``."""

    cuts: Column
    last: int

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> "Slices":
        return cls.of_sample(_sample_rows(df, [column]), column)

    @classmethod
    def of_sample(cls, sample_df: DataFrame, column: str) -> "Slices":
        is_timestamp = isinstance(sample_df.schema[column].dataType, TimestampNTZType)
        if is_timestamp:
            numeric_value = when(
                year(col(column)).between(2, 9998),
                seconds_between(epoch(), col(column)),
            )
        else:
            numeric_value = finite_or_null(col(column).cast("double"))
        numeric_df = sample_df.select(numeric_value.alias("number"))
        num_slices = _get_slice_count(sample_df)
        # A single task merges all the quantile sketches, so first reduce the scan's large partition count.
        repartitioned_df = numeric_df.repartition(
            get_parallelism(sample_df.sparkSession)
        )
        boundaries = repartitioned_df.approxQuantile(
            "number", [i / num_slices for i in range(1, num_slices)], 0.5 / num_slices
        )
        if is_timestamp:
            boundaries = [
                (EPOCH + timedelta(seconds=boundary)).isoformat()
                for boundary in boundaries
            ]
        return cls(
            literal_array(boundaries, "timestamp_ntz" if is_timestamp else "double"),
            len(boundaries),
        )

    def containing(self, value: Column) -> Column:
        """Return the value's slice index. Equal values share a slice, and the index is non-decreasing in the value."""
        return search_sorted(self.cuts, self.last, value, inclusive=True)

    def scattering(self, value: Column) -> Column:
        """Like :meth:`containing`, but salt a value that spans several slices across all of them."""
        first_slice = search_sorted(self.cuts, self.last, value, inclusive=False)
        return first_slice + build_salt_column(self.containing(value) - first_slice + 1)


def _sample_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*quote_columns(columns)).sample(_get_sampling_rate(df), seed=0)


def _build_filter_from_sample(
    sample_df: DataFrame, keys: Sequence[str]
) -> Column | None:
    key_hash = xxhash64(*quote_columns(keys))
    top_keys = (
        sample_df.groupBy(key_hash.alias("key"))
        .count()
        .filter(
            F.col("count")
            >= _get_sampling_rate(sample_df) * get_hot_key_threshold(sample_df)
        )
        .orderBy(desc("count"))
        .take(_get_slice_count(sample_df))
    )
    return key_hash.isin([row.key for row in top_keys]) if top_keys else None


def _get_sampling_rate(df: DataFrame) -> float:
    return min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / get_hot_key_threshold(df))


def _get_slice_count(df: DataFrame) -> int:
    return min(_SLICES_PER_TASK * get_parallelism(df.sparkSession), MAX_SLICES)
