"""Equi-joins with pandas-style semantics: shared key columns, suffixes on name collisions, and null-safe matching."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, sequence, when

from cohortspark.functions.names import Names, col, quote_columns, require_columns
from cohortspark.operators.bloom import KeyFilter
from cohortspark.operators.skew import (
    build_hot_key_filter,
    get_hot_key_threshold,
    build_salt_column,
)
from cohortspark.session import get_parallelism, estimate_sort_partitions
from cohortspark.workspace import get_row_count

JOIN_TYPES = ("left", "inner", "right", "outer")
SUFFIXES = ("_x", "_y")
MAX_BROADCAST_KEYS = 1_000_000


def merge(
    left: DataFrame,
    right: DataFrame,
    on: Names,
    how: str = "left",
    columns: Names = None,
    match_nulls: bool = True,
    salt_hot_keys: bool = False,
    bound_tasks: bool = False,
) -> DataFrame:
    """Join ``right``, optionally limited to ``columns``, to the base table ``left`` on same-named join keys.

    Non-key columns present on both sides get the suffixes ``_x`` and ``_y``. Null keys match each other unless
    ``match_nulls`` is False, which is also faster for keys that are never null.

    ``left`` is assumed to be the skewed side. Adaptive query execution (AQE) can only split its hot keys in inner
    and left joins, so right and outer joins are built from one of these plus the unmatched right rows.
    ``salt_hot_keys`` salts hot keys up front, at the cost of an extra pass over the left keys. Use it where AQE
    does not handle skew: joins against an aggregate and joins in a streaming micro-batch.

    ``bound_tasks`` implies salting and also counts both tables, which should be materialized. The number of
    partitions then scales with the row count, so per-task memory does not grow with the tables.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"Unknown join kind {how!r}; choose from {JOIN_TYPES}")
    keys = require_columns(right, require_columns(left, on))
    if not keys:
        raise ValueError("A merge needs at least one key")
    if bound_tasks and match_nulls:
        raise ValueError(
            "Spark sizes the tasks of a join on matching nulls itself; turn match_nulls off"
        )
    num_partitions = (
        estimate_sort_partitions(
            left.sparkSession, get_row_count(left) + get_row_count(right)
        )
        if bound_tasks
        else None
    )
    if columns is not None:
        right = right.select(
            *quote_columns(dict.fromkeys([*keys, *require_columns(right, columns)]))
        )
    left_names, right_names = resolve_column_collisions(
        left.columns, [name for name in right.columns if name not in keys]
    )
    right_keys = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    left = left.toDF(*left_names.values())
    right = right.toDF(
        *[right_keys.get(name) or right_names[name] for name in right.columns]
    )
    equals = Column.eqNullSafe if match_nulls else Column.__eq__
    join_conditions = [
        equals(col(key), col(right_key)) for key, right_key in right_keys.items()
    ]

    join_type = "left" if how in ("left", "outer") else "inner"
    is_hot = build_hot_key_filter(left, keys) if salt_hot_keys or bound_tasks else None

    def maybe_repartition(
        df: DataFrame, key_columns: Iterable[str], *salt_columns: str
    ) -> DataFrame:
        return (
            df.repartition(num_partitions, *quote_columns(key_columns), *salt_columns)
            if num_partitions
            else df
        )

    if is_hot is None:
        joined_df = maybe_repartition(left, keys).join(
            maybe_repartition(right, right_keys.values()), join_conditions, join_type
        )
    else:
        salted_left, salted_right = _salt_hot_keys(left, right, right_keys, is_hot)
        joined_df = maybe_repartition(salted_left, keys, "_salt").join(
            maybe_repartition(salted_right, right_keys.values(), "_right_salt"),
            [*join_conditions, F.col("_salt") == F.col("_right_salt")],
            join_type,
        )
    merged_df = joined_df.select(
        *quote_columns([*left_names.values(), *right_names.values()])
    )

    if how in ("right", "outer"):
        left_keys_df = left.select(*quote_columns(keys))
        if num_partitions and is_hot is not None:
            left_keys_df = left_keys_df.where(~is_hot).union(
                left_keys_df.where(is_hot).distinct()
            )
        unmatched_df = maybe_repartition(right, right_keys.values()).join(
            maybe_repartition(left_keys_df, keys).distinct(),
            join_conditions,
            "left_anti",
        )
        right_only_df = unmatched_df.withColumnsRenamed(
            {right_key: key for key, right_key in right_keys.items()}
        )
        merged_df = merged_df.unionByName(right_only_df, allowMissingColumns=True)
    return merged_df


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    stored: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left join on one column, salting hot keys to spread their left rows across all tasks.

    Hot keys are detected in ``left``. If ``left`` is expensive to compute, pass the materialized table that its
    keys come from as ``stored`` to scan that instead.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"Copied right rows would be repeated in a {how} join")
    source_df = left if stored is None else stored
    is_hot = (
        build_hot_key_filter(source_df, [key])
        if get_row_count(source_df) >= get_hot_key_threshold(source_df)
        else None
    )
    if is_hot is None:
        return left.join(right, key, how)
    salted_left, salted_right = _salt_hot_keys(
        left, right.withColumnRenamed(key, "_right_key"), {key: "_right_key"}, is_hot
    )
    salted_right = salted_right.withColumnsRenamed(
        {"_right_key": key, "_right_salt": "_salt"}
    )
    return salted_left.join(salted_right, [key, "_salt"], how).drop("_salt")


def prefilter_by_keys(
    facts_df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``facts_df`` before a shuffle, using a Bloom filter built from the materialized ``keys_df``.

    Matching rows are always kept; a few non-matching rows may remain as false positives.
    """
    return KeyFilter.of(keys_df, keys).passing(facts_df)


def broadcast_filter_join(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Run a null-safe semi or anti join on all columns of ``keys_df``, broadcasting it to avoid a shuffle.

    ``keys_df`` should have at most ``MAX_BROADCAST_KEYS`` rows.
    """
    aliased_df = keys_df.toDF(
        *[f"_listed_{index}" for index in range(len(keys_df.columns))]
    )
    join_conditions = [
        col(name).eqNullSafe(F.col(alias))
        for name, alias in zip(keys_df.columns, aliased_df.columns)
    ]
    return df.join(broadcast(aliased_df), join_conditions, how)


def resolve_column_collisions(
    left: Sequence[str], right: Sequence[str]
) -> tuple[dict[str, str], dict[str, str]]:
    """Map each side's columns to their output names, adding suffixes on case-insensitive collisions."""
    collisions = {name.casefold() for name in left} & {
        name.casefold() for name in right
    }

    def add_suffix(names: Sequence[str], suffix: str) -> dict[str, str]:
        return {
            name: name + suffix if name.casefold() in collisions else name
            for name in names
        }

    return add_suffix(left, SUFFIXES[0]), add_suffix(right, SUFFIXES[1])


def _salt_hot_keys(
    left: DataFrame, right: DataFrame, right_keys: dict[str, str], is_hot: Column
) -> tuple[DataFrame, DataFrame]:
    """Salt the left rows of hot keys and replicate the matching right rows once per salt value."""
    num_salts = get_parallelism(left.sparkSession)
    as_left_keys = {
        key: col(right_key).try_cast(left.schema[key].dataType)
        for key, right_key in right_keys.items()
    }
    right_salt = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    return (
        left.withColumn(
            "_salt", when(is_hot, build_salt_column(num_salts)).otherwise(0)
        ),
        right.withColumns(as_left_keys)
        .withColumn("_right_salt", right_salt)
        .drop(*right_keys),
    )
