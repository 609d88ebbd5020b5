"""Filter rows by membership in any of several key sets, each of arbitrary size."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit

from cohortspark.functions.names import col, quote_columns
from cohortspark.operators.bloom import KeyFilter
from cohortspark.operators.joins import MAX_BROADCAST_KEYS, broadcast_filter_join, merge
from cohortspark.workspace import materialize, get_row_count

_IS_MARKED = "_in_any_set"


@dataclass(frozen=True)
class KeySet:
    """The distinct values of a column, materialized as an exact table and a Bloom filter. Null is never a member."""

    key: str
    members: DataFrame
    sieve: KeyFilter

    @classmethod
    def of(cls, table: DataFrame, key: str) -> "KeySet":
        members_df = materialize(table.select(col(key)).distinct(), "members")
        return cls(key, members_df, KeyFilter.of(members_df, key).stored())

    def marked(self, df: DataFrame, output: str) -> DataFrame:
        """Add a boolean ``output`` column flagging whether each row's key is a member, with no false positives."""
        members_df = self.members.withColumn(output, lit(True))
        joined_df = merge(
            df, members_df, self.key, match_nulls=False, salt_hot_keys=True
        )
        return joined_df.withColumn(output, isnotnull(col(output)))


def filter_by_any_key(df: DataFrame, key_sets: Sequence[KeySet]) -> DataFrame:
    """Return the rows that match any key set. Existing duplicates are preserved, and multiple matches add none.

    A single join with an OR condition would be a nested loop join. Instead, Bloom filters drop most non-matching rows
    at scan time, and only the remaining distinct keys are joined with each set to find the false positives. These are
    removed with a broadcast anti join. The full rows are joined with the sets only if there are too many to broadcast.
    """
    if not key_sets:
        return df.limit(0)
    candidates_df = (
        _flag_any_match(df, [key_set.sieve for key_set in key_sets])
        .filter(_IS_MARKED)
        .drop(_IS_MARKED)
    )
    keys_df = materialize(
        candidates_df.select(
            *quote_columns(dict.fromkeys(key_set.key for key_set in key_sets))
        ).distinct(),
        "likely-keys",
    )
    false_positives_df = materialize(
        _flag_any_match(keys_df, key_sets).filter(~F.col(_IS_MARKED)).drop(_IS_MARKED),
        "foreign-keys",
    )
    if get_row_count(false_positives_df) <= MAX_BROADCAST_KEYS:
        return broadcast_filter_join(candidates_df, false_positives_df, "left_anti")
    return _flag_any_match(candidates_df, key_sets).filter(_IS_MARKED).drop(_IS_MARKED)


def _flag_any_match(
    df: DataFrame, key_filters: Sequence[KeySet | KeyFilter]
) -> DataFrame:
    flag_columns = [f"_in_set_{index}" for index in range(len(key_filters))]
    flagged_df = df
    for key_filter, flag_column in zip(key_filters, flag_columns):
        flagged_df = key_filter.marked(flagged_df, flag_column)
    return flagged_df.select(
        *quote_columns(df.columns),
        reduce(or_, map(F.col, flag_columns)).alias(_IS_MARKED),
    )
