"""Exact and approximate percentiles on a 0 to 100 scale."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    count,
    floor,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    struct,
    when,
    zeroifnull,
)

from cohortspark.functions.names import (
    Names,
    as_list,
    col,
    quote_columns,
    require_columns,
)
from cohortspark.operators.ranking import compute_cumulative_counts
from cohortspark.operators.reshape import unpivot_finite_values
from cohortspark.operators.skew import build_salt_column
from cohortspark.session import get_parallelism
from cohortspark.workspace import create_small_table

DEFAULT_PERCENTILES = (1, 2, 10, 25, 50)

# A KLL sketch of size k has a normalized rank error of at most 2.296 / k^0.9723.
_KLL_ERROR = 2.296
_KLL_ERROR_POWER = 0.9723
_LARGEST_KLL = 65_535


def column_percentiles(
    table: DataFrame, columns: Names, percentiles: Sequence[float] = DEFAULT_PERCENTILES
) -> DataFrame:
    """Compute exact percentiles of each column's finite values; see :func:`exact_percentiles`."""
    return exact_percentiles(
        unpivot_finite_values(table, columns), as_list(columns), percentiles
    )


def exact_percentiles(
    values_df: DataFrame, features: Sequence[str], percentiles: Sequence[float]
) -> DataFrame:
    """Compute linearly interpolated percentiles of ``value`` per ``feature``, including features with no values.

    Returns ``feature``, ``percentile``, ``n_values`` and ``percentile_value``. Uses cumulative counts, which are
    exact at any scale, because Spark's ``percentile`` holds all distinct values in a single task.
    """
    _validate_percentiles(percentiles)

    def value_at_rank(rank: Column) -> Column:
        return F.max(when(F.col("n_below") <= rank, F.col("value")))

    def interpolate_percentile(percentile: float) -> Column:
        rank = (F.col("n_total") - 1) * percentile / 100
        lower = value_at_rank(floor(rank))
        upper = value_at_rank(ceil(rank))
        return struct(
            lit(percentile).alias("percentile"),
            zeroifnull(F.max("n_total")).alias("n_values"),
            (lower + (upper - lower) * F.max(rank % 1)).alias("percentile_value"),
        )

    features_df = create_small_table(
        values_df.sparkSession, zip(features), "feature string"
    )
    return (
        compute_cumulative_counts(values_df, {"n": count("*")})
        .unionByName(features_df, allowMissingColumns=True)
        .groupBy("feature")
        .agg(array(*map(interpolate_percentile, percentiles)).alias("found"))
        .select("feature", inline("found"))
    )


def approximate_percentiles(
    table: DataFrame,
    column: str,
    by: Names = None,
    percentiles: Sequence[float] = DEFAULT_PERCENTILES,
    rank_error: float = 0.0002,
) -> DataFrame:
    """Return ``n_values`` and an ``estimate`` per group and percentile, with a rank error of at most ``rank_error``.

    The error bound holds with 99% probability; see :func:`estimate_kll_quantiles`.
    """
    _validate_percentiles(percentiles)
    group_columns = quote_columns(require_columns(table, by))
    return (
        estimate_kll_quantiles(
            table,
            column,
            by,
            [percentile / 100 for percentile in percentiles],
            rank_error,
        )
        .withColumn("percentile", lit(list(percentiles)))
        .select(
            *group_columns, "n_values", inline(arrays_zip("percentile", "estimate"))
        )
        .select(*group_columns, "percentile", "n_values", "estimate")
    )


def estimate_kll_quantiles(
    table: DataFrame,
    column: str,
    by: Names,
    probabilities: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Return ``n_values`` and an ``estimate`` array of the quantiles at ``probabilities`` for each non-empty group.

    Each scan task emits one KLL sketch per group, and the sketches are merged in a two-stage aggregation. This avoids
    a sort and scales to any group size or number of tasks.
    """
    group_columns = quote_columns(require_columns(table, by))
    value = col(column).cast("double")
    sketch_size = min(
        math.ceil((_KLL_ERROR / rank_error) ** (1 / _KLL_ERROR_POWER)), _LARGEST_KLL
    )
    salt = build_salt_column(get_parallelism(table.sparkSession))
    return (
        table.select(*group_columns, value.alias("_value"), salt.alias("_lane"))
        .dropna(subset="_value")
        .groupBy(*group_columns, "_lane")
        .agg(
            count("*").alias("n_values"),
            kll_sketch_agg_double("_value", sketch_size).alias("_sketch"),
        )
        .groupBy(*group_columns)
        .agg(
            F.sum("n_values").alias("n_values"),
            kll_merge_agg_double("_sketch", sketch_size).alias("_sketch"),
        )
        .filter(F.col("n_values") > 0)
        .withColumn(
            "estimate",
            kll_sketch_get_quantile_double("_sketch", lit(np.array(probabilities))),
        )
        .drop("_sketch")
    )


def _validate_percentiles(percentiles: Sequence[float]) -> None:
    if not percentiles or not all(0 <= percentile <= 100 for percentile in percentiles):
        raise ValueError(f"Expected percentiles between 0 and 100, got {percentiles}")
