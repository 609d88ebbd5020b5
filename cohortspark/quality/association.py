"""Measures of association between columns.

Each function computes all column pairs together and returns ``feature_a``, ``feature_b`` and ``correlation``.
Numeric columns must be finite. In discrete columns, null is treated as its own category.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    count,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from cohortspark.functions.lookup import literal_array
from cohortspark.functions.names import col, quote_columns, require_columns
from cohortspark.operators.joins import merge, salted_join
from cohortspark.operators.percentiles import estimate_kll_quantiles
from cohortspark.operators.ranking import compute_cumulative_counts
from cohortspark.operators.reshape import unpivot_finite_values
from cohortspark.operators.scaling import Scaler
from cohortspark.workspace import materialize

# Maximum number of ranks (16 bytes each) to broadcast, summed across all columns.
MAX_BROADCAST_RANKS = 2_000_000


def spearman(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact Spearman correlations, using average ranks for ties. Constant columns yield null.

    Only distinct values are ranked. Small rank lookups are joined back with a broadcast join, so the input is
    shuffled only for high-cardinality columns, whose most frequent values are salted to avoid skew.
    """
    value_counts = compute_cumulative_counts(
        unpivot_finite_values(table, columns), {"n": count("*")}
    )
    centred_rank = (F.col("n_below") + F.col("n") / 2) / F.col("n_total") - 0.5
    ranks = materialize(
        value_counts.select("feature", "value", centred_rank.alias("rank")), "ranks"
    )
    cardinalities = dict(ranks.groupBy("feature").count().take(len(columns)))

    numeric_df = _to_doubles_with_row_id(table, columns)
    ranked_df = numeric_df
    broadcast_budget = MAX_BROADCAST_RANKS
    for name, value_col in zip(columns, numeric_df.columns):
        lookup = ranks.filter(F.col("feature") == name).select(
            F.col("value").alias(value_col), "rank"
        )
        if cardinalities.get(name, 0) <= broadcast_budget:
            ranked_df = ranked_df.join(broadcast(lookup), value_col)
            broadcast_budget = broadcast_budget - cardinalities.get(name, 0)
        else:
            ranked_df = salted_join(ranked_df, lookup, value_col, stored=numeric_df)
        ranked_df = ranked_df.drop(value_col).withColumnRenamed(
            "rank", f"{value_col}_rank"
        )
    return _compute_pearson(ranked_df, columns)


def approximate_spearman(
    table: DataFrame, columns: Sequence[str], resolution: int = 500
) -> DataFrame:
    """Estimate Spearman correlations to within a few thousandths, using two scans and no shuffle of the input.

    The first scan sketches ``resolution`` quantiles per column. The second approximates each value's rank
    as the number of quantiles below it, counting ties as half.
    """
    numeric_df = _to_doubles_with_row_id(table, columns)
    probabilities = [(i + 0.5) / resolution for i in range(resolution)]
    quantiles_df = estimate_kll_quantiles(
        unpivot_finite_values(numeric_df, numeric_df.columns),
        "value",
        "feature",
        probabilities,
        0.25 / resolution,
    )
    quantiles_by_name = dict(quantiles_df.select("feature", "estimate").collect())
    column_quantiles = [quantiles_by_name.get(name, []) for name in numeric_df.columns]
    bin_cols = [f"{name}_bin" for name in numeric_df.columns]
    splits, ranks = [], []
    for name, quantiles in zip(bin_cols, column_quantiles):
        # Give each quantile value its own bin, since many rows may be tied on it.
        lower_bounds = sorted(
            {
                -math.inf,
                0.0,
                *quantiles,
                *[math.nextafter(q, math.inf) for q in quantiles],
            }
        )
        midranks = [
            (bisect_left(quantiles, bound) + bisect_right(quantiles, bound)) / 2
            for bound in lower_bounds
        ]
        centred_ranks = literal_array(
            [rank / resolution - 0.5 for rank in midranks], "double"
        )
        splits.append([*lower_bounds, math.inf])
        ranks.append(get(centred_ranks, F.col(name).cast("int")).alias(name))
    binned_df = Bucketizer(
        splitsArray=splits, inputCols=numeric_df.columns, outputCols=bin_cols
    ).transform(numeric_df)
    return _compute_pearson(binned_df.select(*ranks), columns)


def cramers_v(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Cramér's V without bias correction. Constant columns yield null.

    Uses chi-square / n = sum(count^2 / (row total * column total)) - 1, so empty contingency cells can be omitted.
    """
    pairs = [
        struct(
            *_build_pair_columns(a, b),
            col(a).cast("string").alias("a"),
            col(b).cast("string").alias("b"),
        )
        for a, b in combinations_with_replacement(columns, 2)
    ]
    pair_keys = ["feature_a", "feature_b"]
    contingency_df = (
        table.groupBy(*quote_columns(columns))
        .agg(count("*").alias("_n"))
        .select(inline(array(*pairs)), "_n")
        .groupBy(*pair_keys, "a", "b")
        .agg(F.sum("_n").alias("n"))
    )
    with_marginals = contingency_df
    for side in ("a", "b"):
        marginals = contingency_df.groupBy(*pair_keys, side).agg(
            F.sum("n").alias(f"n_{side}")
        )
        with_marginals = merge(with_marginals, marginals, [*pair_keys, side], "inner")
    row_fraction = F.col("n") / F.col("n_a")
    column_fraction = F.col("n") / F.col("n_b")
    min_cardinality = F.round(least(F.sum(row_fraction), F.sum(column_fraction)))
    phi_squared = greatest(F.sum(row_fraction * column_fraction) - 1, lit(0.0))
    correlation = _clamp_correlation(sqrt(try_divide(phi_squared, min_cardinality - 1)))
    return with_marginals.groupBy(*pair_keys).agg(correlation.alias("correlation"))


def correlation_ratio(
    table: DataFrame, discrete: Sequence[str], numeric: Sequence[str]
) -> DataFrame:
    """Compute eta squared, the fraction of variance explained by category. Constant numeric columns yield 0."""
    scaler = Scaler.fit(table, numeric)
    sum_cols = {name: f"_sum_{i}" for i, name in enumerate(numeric)}

    def build_group_key(name: str) -> Column:
        return struct(
            lit(name).alias("feature_a"), col(name).cast("string").alias("category")
        )

    def compute_eta_squared(name: str) -> Column:
        """Divide the between-group sum of squares by the total, which for z-scores equals the row count."""
        eta_squared = F.sum(F.col(sum_cols[name]) ** 2 / F.col("_n")) / F.sum("_n")
        return struct(
            lit(name).alias("feature_b"),
            _clamp_correlation(eta_squared).alias("correlation"),
        )

    return (
        table.groupBy(*quote_columns(discrete))
        .agg(
            count("*").alias("_n"),
            *[
                F.sum(scaler.z_score(name)).alias(sum_col)
                for name, sum_col in sum_cols.items()
            ],
        )
        .select(
            inline(array(*map(build_group_key, discrete))), "_n", *sum_cols.values()
        )
        .groupBy("feature_a", "category")
        .agg(*[F.sum(sum_col).alias(sum_col) for sum_col in ("_n", *sum_cols.values())])
        .groupBy("feature_a")
        .agg(array(*map(compute_eta_squared, numeric)).alias("shares"))
        .select("feature_a", inline("shares"))
    )


def _compute_pearson(centred_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute Pearson correlations and ``n_rows``. Column means must be near 0 to avoid losing precision."""
    pairs = list(combinations_with_replacement(sorted(names), 2))
    col_map = dict(zip(names, centred_df.columns))

    def covariance_sql(a: str, b: str) -> str:
        return f"(avg({col_map[a]} * {col_map[b]}) - avg({col_map[a]}) * avg({col_map[b]}))"

    # Build the expressions as SQL strings, because the number of pairs is quadratic in the number of columns.
    correlation_exprs = [
        f"try_divide({covariance_sql(a, b)}, sqrt({covariance_sql(a, a)} * {covariance_sql(b, b)}))"
        for a, b in pairs
    ]
    pair = get(literal_array(pairs, "array<string>"), "place")
    return (
        centred_df.agg(
            count("*").alias("n_rows"),
            expr(f"array({', '.join(correlation_exprs)})").alias("values"),
        )
        .select("n_rows", posexplode("values").alias("place", "correlation"))
        .select(
            pair[0].alias("feature_a"),
            pair[1].alias("feature_b"),
            "n_rows",
            "correlation",
        )
        .withColumn("correlation", _clamp_correlation(F.col("correlation")))
    )


def _to_doubles_with_row_id(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns to double, aliased by position. Adding zero normalizes -0.0 to 0.0, so they count as one value."""
    names = require_columns(table, columns)
    return table.select(
        *[
            (col(name).cast("double") + 0.0).alias(f"value_{i}")
            for i, name in enumerate(names)
        ]
    )


def _build_pair_columns(a: str, b: str) -> tuple[Column, Column]:
    return lit(a).alias("feature_a"), lit(b).alias("feature_b")


def _clamp_correlation(correlation: Column) -> Column:
    return when(F.abs(correlation) > 1, signum(correlation)).otherwise(correlation)
