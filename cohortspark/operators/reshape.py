"""Unpivot and union helpers that let a single aggregation cover many columns or DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, posexplode

from cohortspark.functions.lookup import literal_array
from cohortspark.functions.names import Names, require_columns
from cohortspark.functions.numbers import is_finite
from cohortspark.functions.wide import to_double_array


def unpivot_finite_values(
    df: DataFrame, columns: Names, *passthrough_cols: Column | str
) -> DataFrame:
    """Unpivot ``columns`` to one row per finite value: ``feature`` (column name), ``value`` and ``passthrough_cols``."""
    column_names = require_columns(df, columns)
    exploded_values = posexplode(to_double_array(column_names)).alias(
        "feature", "value"
    )
    return (
        df.select(exploded_values, *passthrough_cols)
        .filter(is_finite(col("value")))
        .withColumn("feature", get(literal_array(column_names, "string"), "feature"))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_label(
    dfs_by_label: Mapping[str | float, DataFrame], label_col: str
) -> DataFrame:
    """Union the DataFrames, prepending a ``label_col`` column that identifies each row's source."""
    return union_all(
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )
