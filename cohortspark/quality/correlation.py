"""Correlation matrices for tables with both numeric and categorical columns.

Numeric pairs use Spearman's rank correlation, categorical pairs use Cramér's V, and mixed pairs use
the correlation ratio.
"""

import math
import sys
from collections.abc import Sequence
from functools import partial
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, ifnull, least, lit
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from cohortspark.functions.names import (
    Names,
    col,
    quote_columns,
    deduplicate_names,
    require_columns,
)
from cohortspark.operators.selection import keep_finite
from cohortspark.quality.association import correlation_ratio, cramers_v, spearman
from cohortspark.session import map_concurrently
from cohortspark.workspace import create_report_table, create_small_table

ColumnPair = tuple[str, str]


def compute_mixed_correlations(
    table: DataFrame, discrete: Names, drop_incomplete: bool = False
) -> DataFrame:
    """Return ``method`` and ``correlation`` for every ordered column pair. Columns not in ``discrete`` are numeric.

    Undefined correlations are null. This includes every pair with a numeric column that has missing values, and mixed
    pairs whose numeric column has infinite values. ``drop_incomplete`` uses only rows whose numeric values are all finite.
    """
    rows = [
        (*pair, *result)
        for pair, result in _compute_pair_correlations(
            table, discrete, drop_incomplete
        ).items()
    ]
    schema = "feature_a string, feature_b string, method string, correlation double"
    return create_small_table(table.sparkSession, rows, schema)


def correlation_matrix(
    table: DataFrame, discrete: Names, drop_incomplete: bool = False
) -> DataFrame:
    """Compute the square correlation matrix of all columns. Columns not in ``discrete`` are treated as numeric."""
    return to_correlation_matrix(
        compute_mixed_correlations(table, discrete, drop_incomplete), table.columns
    )


def to_correlation_matrix(pairs: DataFrame, features: Sequence[str]) -> DataFrame:
    """Pivot pairwise correlations into a square matrix in ``features`` order, with a leading row label column."""
    correlations = {
        (row.feature_a, row.feature_b): row.correlation
        for row in pairs.take(len(features) ** 2)
    }
    label_field = StructField(deduplicate_names(["feature"], features)[0], StringType())
    schema = StructType(
        [label_field, *[StructField(name, DoubleType()) for name in features]]
    )
    return create_report_table(
        pairs.sparkSession,
        [(a, *[correlations[a, b] for b in features]) for a in features],
        schema,
    )


def correlation_gap(
    real: DataFrame, synthetic: DataFrame, discrete: Names
) -> DataFrame:
    """Return real and synthetic correlations and their absolute ``gap`` per pair of distinct columns, on complete rows."""
    dfs = [real, synthetic.select(*quote_columns(real.columns))]
    compute_correlations = partial(
        _compute_pair_correlations, discrete=discrete, drop_incomplete=True
    )
    real_corr, synthetic_corr = map_concurrently(
        real.sparkSession, compute_correlations, dfs
    )
    rows = [
        (*pair, *real_corr[pair], synthetic_corr[pair][1])
        for pair in combinations(sorted(real.columns), 2)
    ]
    schema = "feature_a string, feature_b string, method string, real_value double, synthetic_value double"
    gap = F.abs(F.col("real_value") - F.col("synthetic_value"))
    return create_small_table(real.sparkSession, rows, schema).withColumn("gap", gap)


def _compute_max_abs_values(
    table: DataFrame, numeric_cols: Sequence[str]
) -> dict[str, float]:
    """Return the maximum absolute value of each column, or NaN if the column has missing values."""
    max_exprs = [
        F.max(ifnull(F.abs(col(name).cast("double")), lit(math.nan)))
        for name in numeric_cols
    ]
    return (
        {
            name: max_abs or 0.0
            for name, max_abs in zip(numeric_cols, table.agg(*max_exprs).first())
        }
        if numeric_cols
        else {}
    )


def _compute_pair_correlations(
    table: DataFrame, discrete: Names, drop_incomplete: bool
) -> dict[ColumnPair, tuple[str, float | None]]:
    discrete = require_columns(table, discrete)
    numeric_cols = [name for name in table.columns if name not in discrete]
    input_df = keep_finite(table, numeric_cols) if drop_incomplete else table
    max_abs = (
        dict.fromkeys(numeric_cols, 0.0)
        if drop_incomplete
        else _compute_max_abs_values(table, numeric_cols)
    )
    complete_cols = [name for name in numeric_cols if not math.isnan(max_abs[name])]
    finite_cols = [name for name in complete_cols if math.isfinite(max_abs[name])]
    max_double = lit(sys.float_info.max)
    clamped_cols = {
        name: least(greatest(col(name), -max_double), max_double)
        for name in complete_cols
        if name not in finite_cols
    }
    tasks = []
    if complete_cols:
        tasks.append(
            lambda: spearman(input_df.withColumns(clamped_cols), complete_cols)
        )
    if discrete:
        tasks.append(lambda: cramers_v(input_df, discrete))
    if finite_cols and discrete:
        tasks.append(lambda: correlation_ratio(input_df, discrete, finite_cols))
    # Safe to collect: each task returns only one row per column pair.
    results = map_concurrently(table.sparkSession, lambda task: task().collect(), tasks)
    correlations = {
        frozenset((row.feature_a, row.feature_b)): row.correlation
        for rows in results
        for row in rows
    }
    methods = ("spearman", "correlation_ratio", "cramers_v")
    return {
        (a, b): (
            methods[(a in discrete) + (b in discrete)],
            correlations.get(frozenset((a, b))),
        )
        for a, b in product(table.columns, repeat=2)
    }
