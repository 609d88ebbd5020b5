"""Column selection, row filtering and sorting."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    lit,
    posexplode,
    sort_array,
    struct,
    substring,
)

from cohortspark.functions.names import (
    Names,
    as_list,
    col,
    quote_columns,
    require_columns,
)
from cohortspark.functions.wide import all_finite

_NAME_MATCHERS = {
    "startswith": lambda name, text: name.startswith(text),
    "endswith": lambda name, text: name.endswith(text),
    "full_match": operator.eq,
}
# Above this many prefixes, a single set lookup is faster than one predicate per prefix.
_MAX_PUSHDOWN_PREFIXES = 32


def select_features(table: DataFrame, columns: Names, strict: bool = True) -> DataFrame:
    """Select ``columns`` in the given order. Missing columns raise an error if ``strict`` and are skipped otherwise."""
    if strict:
        return table.select(*quote_columns(require_columns(table, columns)))
    return table.select(
        *quote_columns(name for name in as_list(columns) if name in table.columns)
    )


def drop_missing(table: DataFrame, columns: Names = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (all columns by default)."""
    return table.dropna(
        subset=quote_columns(require_columns(table, columns) or table.columns)
    )


def keep_finite(table: DataFrame, columns: Names) -> DataFrame:
    """Keep the rows in which all of ``columns`` are finite numbers."""
    return table.filter(all_finite(require_columns(table, columns)))


def name_matches(name: Column, text: str, match_type: str) -> Column:
    """Build a predicate that tests whether ``name`` starts with, ends with or equals the literal ``text``."""
    if match_type not in _NAME_MATCHERS:
        raise ValueError(
            f"Unknown match type {match_type!r}; choose from {list(_NAME_MATCHERS)}"
        )
    return _NAME_MATCHERS[match_type](name, text)


def retrieve_values(
    table: DataFrame,
    text: str,
    match_type: str = "startswith",
    name_column: str = "result_name",
    value_column: str = "result_value",
) -> DataFrame:
    """Extract one measurement type from a name/value table into a column named ``text``."""
    require_columns(table, [name_column, value_column])
    matched_df = table.filter(name_matches(col(name_column), text, match_type))
    return matched_df.drop(name_column).withColumnRenamed(value_column, text)


def find_unique_ids(
    table: DataFrame,
    codes: Sequence[str],
    code_column: str,
    id_columns: Names,
    first_characters: int = 0,
) -> DataFrame:
    """Return the distinct IDs of rows whose code or code prefix is in ``codes``, dropping IDs with missing values."""
    require_columns(table, code_column)
    target_codes = [str(code) for code in as_list(codes)]
    matched_df = table.filter(
        matches_any_code(
            col(code_column).cast("string"), target_codes, first_characters
        )
    )
    return drop_missing(select_features(matched_df, id_columns)).distinct()


def matches_any_code(
    code: Column, codes: Sequence[str], first_characters: int = 0
) -> Column:
    """Test whether the code or its prefix is in ``codes``, in a form that supports Parquet predicate pushdown."""
    if first_characters <= 0:
        return code.isin(list(codes))
    prefixes = [candidate for candidate in codes if len(candidate) == first_characters]
    if len(prefixes) > _MAX_PUSHDOWN_PREFIXES:
        return (code >= min(codes)) & substring(code, 1, first_characters).isin(
            list(codes)
        )
    short_codes = [
        candidate for candidate in codes if len(candidate) < first_characters
    ]
    return reduce(
        operator.or_,
        map(code.startswith, prefixes),
        code.isin(short_codes) if short_codes else lit(False),
    )


def sort_rows(table: DataFrame, by: Names) -> DataFrame:
    """Sort ascending with nulls last. Spark range-partitions on the full sort key, which can split hot keys too."""
    return table.orderBy(
        *[col(name).asc_nulls_last() for name in require_columns(table, by)]
    )


def preview(table: DataFrame, by: Names, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in ascending order with a one-based ``ordinal``, avoiding a full sort."""
    sort_keys = [
        sort_key for name in as_list(by) for sort_key in (col(name).isNull(), col(name))
    ]
    entries = collect_list(
        struct(*sort_keys, struct(*quote_columns(table.columns)).alias("_row"))
    )
    return (
        sort_rows(table, by)
        .limit(n)
        .agg(sort_array(entries).alias("entries"))
        .select(posexplode("entries._row").alias("place", "row"))
        .select((F.col("place") + 1).alias("ordinal"), "row.*")
    )
