"""Exact cumulative counts over a whole DataFrame, used for percentiles, ranks and ROC curves."""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    monotonically_increasing_id,
    shiftright,
    zeroifnull,
)

from cohortspark.functions.lookup import as_join_key, literal_array
from cohortspark.operators.skew import Slices
from cohortspark.workspace import materialize

# monotonically_increasing_id() stores the row index in the lower 33 bits and the partition ID in the upper bits.
_ROW_BITS = 33


def add_global_row_number(
    df: DataFrame, order_by: Column | list[Column | str], output_col: str
) -> DataFrame:
    """Add a zero-based global row number. Range partitions are numbered in parallel; only their sizes are collected."""
    sorted_df = materialize(
        df.orderBy(order_by).withColumn(output_col, monotonically_increasing_id()),
        "ordered",
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    return sorted_df.withColumn(
        output_col,
        get(literal_array(offsets, "bigint"), partition_id)
        + col(output_col) % (1 << _ROW_BITS),
    )


def compute_cumulative_counts(
    values_df: DataFrame, count_exprs: Mapping[str, Column]
) -> DataFrame:
    """Return cumulative counts for each distinct ``feature`` and ``value``. Both columns must be non-null.

    Each aggregate in ``count_exprs`` produces three columns: ``<name>`` for the value itself, ``<name>_below``
    summed over the feature's smaller values, and ``<name>_total`` summed over all of its values.

    A window partitioned only by feature would run each feature in a single task. Instead, rows are aggregated
    by value and range-partitioned into slices. Each slice is summed independently, then offset by the totals
    of the preceding slices.
    """
    slices = Slices.fit(values_df, "value")
    value_counts_df = (
        values_df.groupBy("feature", "value")
        .agg(*[count_expr.alias(name) for name, count_expr in count_exprs.items()])
        .withColumn("slice", as_join_key(slices.containing(col("value"))))
    )
    feature_window = Window.partitionBy("feature")
    preceding_slices_window = feature_window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_values_window = (
        Window.partitionBy("feature", "slice")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    slice_offsets_df = (
        value_counts_df.groupBy("feature", "slice")
        .agg(*[F.sum(name).alias(name) for name in count_exprs])
        .select(
            "feature",
            "slice",
            *[
                zeroifnull(F.sum(name).over(preceding_slices_window)).alias(
                    f"{name}_opening"
                )
                for name in count_exprs
            ],
            *[
                F.sum(name).over(feature_window).alias(f"{name}_total")
                for name in count_exprs
            ],
        )
    )
    within_slice_sums = {
        f"{name}_below": zeroifnull(F.sum(name).over(preceding_values_window))
        for name in count_exprs
    }
    return (
        value_counts_df.withColumns(within_slice_sums)
        .join(slice_offsets_df, ["feature", "slice"])
        .withColumns(
            {
                f"{name}_below": col(f"{name}_opening") + col(f"{name}_below")
                for name in count_exprs
            }
        )
        .drop("slice", *[f"{name}_opening" for name in count_exprs])
    )
