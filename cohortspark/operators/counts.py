"""Counts of rows, classes and non-missing values. All counts are partially aggregated before the shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    count_distinct,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from cohortspark.functions.names import Names, col, quote_columns, require_columns
from cohortspark.functions.numbers import is_present
from cohortspark.operators.selection import drop_missing, select_features
from cohortspark.session import get_parallelism
from cohortspark.workspace import materialize

_VALUES_PER_BLOCK = 1000


def count_by(
    table: DataFrame, keys: Names, output: str, counted: str | None = None
) -> DataFrame:
    """Count the non-missing values of ``counted`` per key, excluding rows with a missing key value.

    ``counted`` defaults to the first non-key column. If the table has only key columns, rows are counted instead.
    """
    key_names = require_columns(table, keys)
    value_columns = require_columns(table, counted) or [
        name for name in table.columns if name not in key_names
    ]
    count = F.count(_value_or_null(table, value_columns[0]) if value_columns else "*")
    return (
        drop_missing(table, key_names)
        .groupBy(*quote_columns(key_names))
        .agg(count.alias(output))
    )


def class_counts(table: DataFrame, targets: Names) -> DataFrame:
    """Return ``n_rows`` per ``target`` and ``class_value``, with each target's ``n_classes`` and ``n_missing``."""
    target_names = require_columns(table, targets)
    counts = materialize(
        table.select(
            *[
                _value_or_null(table, name).cast("string").alias(name)
                for name in target_names
            ]
        )
        .unpivot([], quote_columns(target_names), "target", "class_value")
        .groupBy("target", "class_value")
        .agg(F.count("*").alias("n_rows")),
        "classes",
    )
    totals = counts.groupBy("target").agg(
        F.count("class_value").alias("n_classes"),
        F.sum(when(isnull("class_value"), F.col("n_rows")).otherwise(0)).alias(
            "n_missing"
        ),
    )
    # The totals are safe to broadcast: they have only one row per target column.
    return counts.filter(isnotnull("class_value")).join(broadcast(totals), "target")


def crosstab(
    table: DataFrame, rows: str, columns: str, empty_cells: bool = True
) -> DataFrame:
    """Return the long-format contingency table of two columns, with ``n_rows`` per pair of non-missing values.

    Both columns may have any cardinality. Empty cells come from a blocked cross join, which balances work across tasks.
    """
    cells = count_by(select_features(table, [rows, columns]), [rows, columns], "n_rows")
    if not empty_cells:
        return cells
    cells = materialize(cells, "cells")
    cardinalities = cells.agg(
        approx_count_distinct(col(rows)), approx_count_distinct(col(columns))
    ).first()
    block_counts = dict(
        zip(
            ("_row_block", "_column_block"),
            (n // _VALUES_PER_BLOCK + 1 for n in cardinalities),
        )
    )

    def replicate_values(name: str, hash_column: str, replica_column: str) -> DataFrame:
        values = (
            cells.select(col(name))
            .distinct()
            .withColumn(hash_column, pmod(F.hash(col(name)), block_counts[hash_column]))
        )
        replicated = values.withColumn(
            replica_column,
            explode(sequence(lit(0), lit(block_counts[replica_column] - 1))),
        )
        return replicated.repartition(
            get_parallelism(table.sparkSession), *block_counts
        )

    grid = (
        replicate_values(rows, *block_counts)
        .join(replicate_values(columns, *reversed(block_counts)), list(block_counts))
        .drop(*block_counts)
    )
    return grid.join(cells, [rows, columns], "left").fillna(0, "n_rows")


def column_profile(table: DataFrame, distinct: bool = False) -> DataFrame:
    """Return each column's position, data type, ``n_rows``, ``n_filled`` and, optionally, exact ``n_distinct``."""

    def build_profile(ordinal: int, name: str) -> Column:
        value = _value_or_null(table, name)
        return struct(
            lit(name).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(table.schema[name].dataType.simpleString()).alias("data_type"),
            F.count("*").alias("n_rows"),
            F.count(value).alias("n_filled"),
            *([count_distinct(value).alias("n_distinct")] if distinct else []),
        )

    profiles = [
        build_profile(ordinal, name)
        for ordinal, name in enumerate(table.columns, start=1)
    ]
    return table.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def _value_or_null(table: DataFrame, name: str) -> Column:
    return when(is_present(col(name), table.schema[name].dataType), col(name))
