"""Nearest-neighbour distance ratio (NNDR), a measure of privacy leakage in synthetic data.

A real record has a ratio near 0 if its nearest synthetic neighbour is much closer than the second nearest.
Lower ratios for the generator's training records than for holdout records indicate memorisation.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    isnull,
    lit,
    posexplode,
    rand,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from cohortspark.functions.names import Names, quote_columns, require_columns
from cohortspark.functions.wide import to_double_array, shift_and_scale
from cohortspark.operators.box_tree import Metric
from cohortspark.operators.dictionary import (
    CATEGORY,
    CategoryDictionary,
    explode_categories,
)
from cohortspark.operators.neighbours import CELL_TARGETS, two_nearest
from cohortspark.operators.percentiles import DEFAULT_PERCENTILES, exact_percentiles
from cohortspark.operators.reshape import union_with_label
from cohortspark.operators.scaling import Scaler
from cohortspark.operators.selection import keep_finite
from cohortspark.session import run_concurrently
from cohortspark.workspace import materialize, create_report_table

# Histogram resolution for estimated ratios: the number of steps between 0 and 1.
_RATIO_STEPS = 2000
_SIDE = "_table"
_SIDES = ("train", "holdout")
_TABLES = (*_SIDES, "synthetic")
_SCORE_ROWS = {
    "NNDR train": "nndr_train",
    "NNDR holdout": "nndr_holdout",
    "NNDR ratio": "nndr_ratio",
}


def find_closest_records(
    real: DataFrame, synthetic: DataFrame, columns: Sequence[str], key: Names
) -> DataFrame:
    """Return distances ``d1``, ``d2`` and their ``ratio`` per real record, using finite, unscaled ``columns``."""
    point = to_double_array(columns).alias("point")
    queries = keep_finite(real, columns).select(
        *quote_columns(require_columns(real, key)), point
    )
    return two_nearest(
        queries, keep_finite(synthetic, columns).select(point)
    ).withColumn("ratio", _distance_ratio())


def nndr(
    train: DataFrame,
    holdout: DataFrame,
    synthetic: DataFrame,
    discrete: Names,
    percentiles: Sequence[float] = DEFAULT_PERCENTILES,
) -> DataFrame:
    """Compute exact ``nndr_train`` and ``nndr_holdout`` and their quotient ``nndr_ratio`` per ``percentile``.

    Distances use all columns of ``train``, and rows with missing or non-finite numeric values are dropped. The train
    or holdout result is null if any of its ratios is undefined, e.g. when a record has two exact synthetic copies.
    """
    queries, targets, metric = _encode_as_points(
        _usable(train, holdout, synthetic, discrete), discrete
    )
    neighbours = two_nearest(queries, targets, metric=metric)
    ratios = materialize(
        neighbours.select("feature", _distance_ratio().alias("value")), "ratios"
    )
    undefined_sides = ratios.filter(isnull("value")).select("feature").distinct()
    value_if_defined = when(isnull("undefined"), col("percentile_value"))
    return (
        exact_percentiles(ratios.dropna(), _SIDES, percentiles)
        .join(undefined_sides.withColumn("undefined", lit(True)), "feature", "left")
        .groupBy("percentile")
        .agg(*_aggregate_by_side(value_if_defined))
        .withColumn("nndr_ratio", try_divide("nndr_train", "nndr_holdout"))
    )


def approximate_nndr(
    train: DataFrame,
    holdout: DataFrame,
    synthetic: DataFrame,
    discrete: Names,
    percentiles: Sequence[float] = DEFAULT_PERCENTILES,
    audited_records: int = 40_000,
    cell_targets: int = CELL_TARGETS,
) -> DataFrame:
    """Estimate :func:`nndr` at lower cost while still scoring every record, and report the row count used per table.

    Every record gets an approximate ratio from a bounded-cost search. A random sample of about ``audited_records``
    rows each from train and holdout is also searched exactly, and weighted by inverse sampling probability to correct
    the ratio histogram. The estimate's rank is therefore unbiased regardless of search accuracy, with a standard error
    of at most about 50 / sqrt(audited_records) percentile points. Undefined ratios are skipped.
    """
    records = _usable(train, holdout, synthetic, discrete)
    row_counts = dict.fromkeys(_TABLES, 0) | dict(
        records.groupBy(_SIDE).count().collect()
    )
    queries, targets, metric = _encode_as_points(records, discrete)

    side_weights = [max(row_counts[side] / audited_records, 1.0) for side in _SIDES]
    sample_weight = when(col("feature") == _SIDES[0], side_weights[0]).otherwise(
        side_weights[1]
    )
    exact_weight = when(rand(0) * sample_weight < 1, sample_weight).otherwise(0.0)
    weights = posexplode(array(1 - col("exact_weight"), "exact_weight")).alias(
        "is_exact", "weight"
    )
    weighted_queries = queries.withColumn("exact_weight", exact_weight).select(
        "feature", "point", weights
    )
    neighbours = two_nearest(
        weighted_queries.filter(col("weight") != 0),
        targets,
        col("is_exact") == 0,
        cell_targets,
        metric,
    )

    histograms = {side: np.zeros(_RATIO_STEPS + 1) for side in _SIDES}
    binned_df = neighbours.select(
        "feature",
        F.round(_distance_ratio() * _RATIO_STEPS).cast("int").alias("step"),
        "weight",
    ).dropna()
    for side, bin_index, count in (
        binned_df.groupBy("feature", "step").sum("weight").collect()
    ):
        histograms[side][bin_index] = count
    rows = [
        (
            p,
            *(_interpolate_percentile(histograms[side], p) for side in _SIDES),
            *row_counts.values(),
        )
        for p in percentiles
    ]
    percentile_type = (
        "int" if all(isinstance(p, int) for p in percentiles) else "double"
    )
    ddl_fields = [
        f"percentile {percentile_type}",
        *(f"nndr_{side} double" for side in _SIDES),
        *(f"n_{name} long" for name in row_counts),
    ]
    return create_report_table(train.sparkSession, rows, ", ".join(ddl_fields))


def nndr_score(
    train: DataFrame,
    holdout: DataFrame,
    synthetic: DataFrame,
    discrete: Names,
    percentiles: Sequence[float] = DEFAULT_PERCENTILES,
) -> DataFrame:
    """Return the exact train and holdout NNDR and their quotient, with one column per percentile."""
    return to_score_table(nndr(train, holdout, synthetic, discrete, percentiles))


def to_score_table(by_percentile: DataFrame) -> DataFrame:
    """Pivot NNDR results into three rows labelled by ``score``, with ``Percentile <p>`` columns in ascending order."""
    percentile_rows = sorted(by_percentile.collect(), key=lambda row: row.percentile)
    percentile_fields = [
        StructField(f"Percentile {row.percentile:g}", DoubleType())
        for row in percentile_rows
    ]
    rows = [
        (label, *[row[column] for row in percentile_rows])
        for label, column in _SCORE_ROWS.items()
    ]
    schema = StructType([StructField("score", StringType()), *percentile_fields])
    return create_report_table(by_percentile.sparkSession, rows, schema)


def _usable(
    train: DataFrame, holdout: DataFrame, synthetic: DataFrame, discrete: Names
) -> DataFrame:
    """Union the three tables with a source label, keeping only rows whose numeric values are all finite."""
    categorical_cols = require_columns(train, discrete)
    dfs = {
        name: df.select(*quote_columns(train.columns))
        for name, df in zip(_TABLES, (train, holdout, synthetic))
    }
    return keep_finite(
        union_with_label(dfs, _SIDE),
        [name for name in train.columns if name not in categorical_cols],
    )


def _encode_as_points(
    records: DataFrame, discrete: Names
) -> tuple[DataFrame, DataFrame, Metric]:
    """Encode records as ``point`` vectors and return the real queries, the synthetic targets and the distance metric.

    Queries carry their source table in ``feature``. A point has one element per column. Distances are equivalent to
    one-hot encoding the categories of all three tables and scaling every dimension by its standard deviation in train.
    """
    categorical_cols = require_columns(records, discrete)
    side = col(_SIDE)
    numeric_cols = [
        name for name in records.columns if name not in (_SIDE, *categorical_cols)
    ]
    scaler, (dictionary, metric) = run_concurrently(
        records.sparkSession,
        lambda: Scaler.fit(records.filter(side == "train"), numeric_cols),
        lambda: _build_weighted_categories(records, categorical_cols),
    )
    scaled_values = array(
        *[shift_and_scale(name, 0, scale) for name, scale in scaler.deviations.items()]
    )
    point = concat(
        scaled_values.cast("array<double>"), col("_codes").cast("array<double>")
    ).alias("point")
    encoded_df = dictionary.with_codes(records, categorical_cols, "_codes")
    queries = encoded_df.filter(side != "synthetic").select(
        side.alias("feature"), point
    )
    return queries, encoded_df.filter(side == "synthetic").select(point), metric


def _build_weighted_categories(
    records: DataFrame, categorical_cols: list[str]
) -> tuple[CategoryDictionary, Metric]:
    """Index categories in order of cost (the square of the scaled one-hot value) and build the matching metric.

    Cost depends only on a category's count in train, and a column of n rows has fewer than sqrt(2n) distinct counts.
    """
    is_train = col(_SIDE) == "train"
    count = col("count")
    n_train = float(records.filter(is_train).count())
    category_counts = (
        explode_categories(records, categorical_cols, _SIDE)
        .groupBy(*CATEGORY)
        .agg(count_if(is_train).alias("count"))
    )
    cost = coalesce(try_divide(lit(n_train**2), count * (n_train - count)), lit(1.0))
    dictionary = CategoryDictionary.in_order(
        category_counts.withColumn("cost", cost), col("cost")
    )
    cost_levels = (
        dictionary.entries.groupBy("cost")
        .agg(F.min("index").alias("first"))
        .toArrow()
        .sort_by("cost")
    )
    boundaries = cost_levels["first"].to_numpy()[1:]
    costs = cost_levels["cost"].to_numpy()
    return dictionary, Metric(len(categorical_cols), boundaries, costs)


def _interpolate_percentile(histogram: np.ndarray, percentile: float) -> float | None:
    """Interpolate a percentile from the estimated ratio histogram, or return None if it is empty."""
    cumulative_counts = np.maximum.accumulate(np.cumsum(histogram))
    if cumulative_counts[-1] < 0.5:
        return None
    rank = max(cumulative_counts[-1] - 1, 0) * percentile / 100
    lower_bin, upper_bin = np.searchsorted(
        cumulative_counts,
        np.minimum(np.floor(rank) + [0.5, 1.5], cumulative_counts[-1]),
    )
    return float(lower_bin + (upper_bin - lower_bin) * (rank % 1)) / _RATIO_STEPS


def _distance_ratio() -> Column:
    return try_divide("d1", "d2")


def _aggregate_by_side(value: Column) -> list[Column]:
    return [
        F.max(when(col("feature") == side, value)).alias(f"nndr_{side}")
        for side in _SIDES
    ]
