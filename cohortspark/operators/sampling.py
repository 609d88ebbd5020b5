"""Exact-size random sampling that is independent of row order and partitioning.

Each row gets a seeded hash of its key (the ``ticket`` column), and the rows with the lowest hashes in each class are
sampled. Bucketing hashes by their leading bits locates each class's cutoff hash, so only that bucket needs sorting.
Rows are then selected by joining to a table of cutoffs, which scales to any number of classes.
"""

import math
from collections.abc import Callable
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    coalesce,
    collect_list,
    explode,
    floor,
    lead,
    least,
    lit,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from cohortspark.functions.names import Names, col, quote_columns, require_columns
from cohortspark.operators.ticket_counts import (
    HashCounts,
    count_sampling_hashes,
    get_hash_bucket,
)
from cohortspark.workspace import prepare_lookup_table, materialize, create_small_table

SUBSETS = ("train", "test")

_COPIES_PER_BLOCK = 10_000
_SAMPLED_COL = "_drawn"

# Returns ``ranks`` for each class (``label``): the cumulative row count at the end of every split except the last.
QuotaFunction = Callable[[HashCounts], DataFrame]


def flag_train_rows(
    table: DataFrame,
    output_col: str,
    key: Names,
    train_size: float = 0.7,
    stratify: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add a column that is true for exactly ``floor(train_size * n)`` random rows. ``key`` must be unique.

    An integer ``train_size`` is an absolute row count. With ``stratify``, rows are allocated proportionally
    to every class, including null, using the largest remainder method.
    """
    if not (train_size > 0 if isinstance(train_size, int) else 0 < train_size < 1):
        raise ValueError(
            f"train_size must be a share between 0 and 1 or a number of rows, got {train_size}"
        )

    def compute_quotas(counts: HashCounts) -> DataFrame:
        size_histogram = counts.peers
        n_total = sum(size * count for size, count in size_histogram.items())
        n_train = (
            train_size
            if isinstance(train_size, int)
            else math.floor(Fraction(str(train_size)) * n_total)
        )
        if n_train > n_total:
            raise ValueError(f"Cannot draw {n_train} of {n_total} rows")
        base_quotas = {
            size: n_train * size // n_total
            for size in sorted(
                size_histogram, key=lambda size: -(n_train * size % n_total)
            )
        }
        n_unallocated = n_train - sum(
            quota * size_histogram[size] for size, quota in base_quotas.items()
        )
        rules = zip(
            base_quotas,
            base_quotas.values(),
            accumulate(map(size_histogram.get, base_quotas), initial=0),
        )
        gets_extra_row = F.col("ahead") + F.col("turn") < n_unallocated
        allocation_df = counts.with_rules(list(rules), "share long, ahead long", seed)
        return allocation_df.withColumn(
            "ranks", array(F.col("share") + gets_extra_row.cast("long"))
        )

    class_expr = col(require_columns(table, stratify)[0]) if stratify else lit("all")
    return _draw(
        table, output_col, key, f"split:{seed}", class_expr, compute_quotas
    ).withColumn(output_col, col(output_col) == 0)


def add_train_test_split(
    table: DataFrame, key: Names, stratify: str, train_size: float = 0.7, seed: int = 0
) -> DataFrame:
    """Add a ``subset`` column of 'train' or 'test', as assigned by :func:`flag_train_rows`."""
    flagged_df = flag_train_rows(table, "subset", key, train_size, stratify, seed)
    return flagged_df.withColumn(
        "subset", when(F.col("subset"), SUBSETS[0]).otherwise(SUBSETS[1])
    )


def train_test_split(
    table: DataFrame,
    train_size: float = 0.7,
    stratify: str | None = None,
    seed: int = 0,
    key: Names = None,
) -> tuple[DataFrame, DataFrame]:
    """Split a table into train and test sets; see :func:`flag_train_rows`.

    Pass a unique ``key`` if one exists. Otherwise rows are identified by all their columns plus an index
    that distinguishes duplicates, which requires a shuffle.
    """
    keyed_df = table if key else materialize(add_copy_index(table), "numbered-rows")
    flagged_df = flag_train_rows(
        keyed_df, _SAMPLED_COL, key or keyed_df.columns, train_size, stratify, seed
    )
    return tuple(
        flagged_df.filter(F.col(_SAMPLED_COL) == is_train).select(
            *quote_columns(table.columns)
        )
        for is_train in (True, False)
    )


def flag_balanced_sample(
    table: DataFrame, output_col: str, key: Names, label: str, seed: int = 0
) -> DataFrame:
    """Add a column that is true for all cases (label 1) and an equal number of random controls (label 0)."""

    def compute_quotas(counts: HashCounts) -> DataFrame:
        class_sizes = dict(counts.classes.collect())
        n_cases = class_sizes.get("case", 0)
        n_controls = class_sizes.get("control", 0)
        if n_controls < n_cases:
            raise ValueError(
                f"Cannot balance {n_cases} cases with only {n_controls} controls"
            )
        ranks = [("case", [n_cases]), ("control", [n_cases])]
        return create_small_table(
            table.sparkSession, ranks, "label string, ranks array<long>"
        )

    require_columns(table, label)
    class_expr = when(col(label) == 1, "case").when(col(label) == 0, "control")
    return _draw(
        table, output_col, key, f"balance:{seed}", class_expr, compute_quotas
    ).withColumn(output_col, col(output_col) == 0)


def undersample(
    table: DataFrame, label: str, seed: int = 0, key: Names = None
) -> DataFrame:
    """Keep all cases and sample as many controls without replacement. Raises if there are too few controls."""
    keyed_df = table if key else materialize(add_copy_index(table), "numbered-rows")
    flagged_df = flag_balanced_sample(
        keyed_df, _SAMPLED_COL, key or keyed_df.columns, label, seed
    )
    return flagged_df.filter(_SAMPLED_COL).select(*quote_columns(table.columns))


def add_stratified_folds(
    table: DataFrame,
    output_col: str,
    key: Names,
    label: str,
    n_folds: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Add a one-based fold number. Fold sizes differ by at most one row, both per class and overall."""

    def compute_quotas(counts: HashCounts) -> DataFrame:
        """Compute the fold boundaries that round-robin assignment would give, one class after another."""
        size_histogram = counts.peers
        rules = zip(
            size_histogram,
            accumulate(
                (size * count for size, count in size_histogram.items()), initial=0
            ),
        )
        class_offset = F.col("ahead") + F.col("turn") * F.col("size")

        def count_through_fold(n_rows: Column, fold: Column) -> Column:
            return floor(n_rows / n_folds) * fold + least(n_rows % n_folds, fold)

        fold_numbers = sequence(lit(1), lit(n_folds - 1))
        ranks = transform(
            fold_numbers,
            lambda fold: count_through_fold(class_offset + F.col("size"), fold)
            - count_through_fold(class_offset, fold),
        )
        return counts.with_rules(list(rules), "ahead long", seed).withColumn(
            "ranks", ranks
        )

    require_columns(table, label)
    return _draw(
        table, output_col, key, f"fold:{seed}", col(label), compute_quotas, n_folds
    ).withColumn(output_col, col(output_col) + 1)


def add_copy_index(table: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Index each row's duplicates in ``_copy``, in blocks so that heavily duplicated rows are spread across tasks.

    If ``num_partitions`` is set, each row's partition and position depend only on the table's contents.
    """
    n_copies = F.col("_copies")
    block_start = F.col("_start")
    quoted_cols = quote_columns(table.columns)
    # groupBy normalizes -0.0 to 0.0, so also group zeros by their string form and restore the sign from it.
    float_dtypes = {
        name: dtype for name, dtype in table.dtypes if dtype in ("float", "double")
    }
    zero_strings = {
        f"_zero_{i}": when(col(name) == 0, col(name).cast("string"))
        for i, name in enumerate(float_dtypes)
    }
    restored_floats = {
        name: coalesce(F.col(zero_col).cast(float_dtypes[name]), col(name))
        for zero_col, name in zip(zero_strings, float_dtypes)
    }
    counts_df = (
        table.withColumns(zero_strings)
        .groupBy(*quoted_cols, *zero_strings)
        .agg(F.count("*").alias("_copies"))
        .withColumns(restored_floats)
    )
    blocks_df = counts_df.withColumn(
        "_start", explode(sequence(lit(0), n_copies - 1, lit(_COPIES_PER_BLOCK)))
    )
    block_hash = xxhash64(*quoted_cols, block_start)
    if num_partitions:
        blocks_df = blocks_df.repartition(
            num_partitions, block_hash
        ).sortWithinPartitions(block_hash, *quoted_cols)
    else:
        blocks_df = blocks_df.repartition(block_hash)
    copy_indices = sequence(
        block_start, least(block_start + _COPIES_PER_BLOCK, n_copies) - 1
    )
    return blocks_df.select(*quoted_cols, explode(copy_indices).alias("_copy"))


def _draw(
    table: DataFrame,
    output_col: str,
    key: Names,
    seed: str,
    class_expr: Column,
    quota_fn: QuotaFunction,
    n_splits: int = 2,
) -> DataFrame:
    """Add a zero-based split index, dividing each class in hash order at the ranks returned by ``quota_fn``."""
    row_hash = _build_sampling_hash(table, key, seed)
    label = class_expr.cast("string")
    cutoffs_df = _last_tickets(
        table.select(label.alias("label"), row_hash.alias("ticket")), quota_fn
    )
    n_remaining_cutoffs = zeroifnull(
        array_size(F.filter("_last_tickets", lambda cutoff: row_hash <= cutoff))
    )
    joined_df = table.join(cutoffs_df, label.eqNullSafe(F.col("_class")), "left")
    return joined_df.withColumn(output_col, n_splits - 1 - n_remaining_cutoffs).drop(
        *cutoffs_df.columns
    )


def _last_tickets(hashes_df: DataFrame, quota_fn: QuotaFunction) -> DataFrame:
    """Return the cutoff hashes (``_last_tickets``) of each ``_class``, one per positive rank."""
    counts = count_sampling_hashes(hashes_df)
    in_cutoff_bucket = F.col("label").eqNullSafe(F.col("_class")) & (
        get_hash_bucket(F.col("ticket")) == F.col("holding")
    )
    hash_window = Window.partitionBy("_class", "part").orderBy("ticket")
    window_cols = {
        "place": row_number().over(hash_window),
        "is_tied": lead("ticket").over(hash_window) == F.col("ticket"),
    }
    cutoffs_df = (
        hashes_df.join(counts.holding(quota_fn(counts)), in_cutoff_bucket)
        .withColumns(window_cols)
        .filter(F.col("place") == F.col("rank"))
        .groupBy("_class")
        .agg(
            collect_list("ticket").alias("_last_tickets"),
            bool_or("is_tied").alias("_tied"),
        )
    )
    lookup_df = prepare_lookup_table(cutoffs_df)
    if not lookup_df.filter("_tied").isEmpty():
        raise ValueError("Cannot draw an exact number of rows: the key is not unique")
    return lookup_df


def _build_sampling_hash(table: DataFrame, key: Names, seed: str) -> Column:
    """Build a seeded hash of the key. xxhash64 skips nulls, so composite keys also hash null indicators."""
    key_cols = [col(name) for name in require_columns(table, key)]
    return xxhash64(
        lit(seed), *key_cols, *[key_col.isNull() for key_col in key_cols[1:]]
    )
