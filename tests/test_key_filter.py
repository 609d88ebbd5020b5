import pytest
from pyspark.sql.functions import avg, col

from cohortspark.operators.bloom import FILTER_BYTES_CONFIG_KEY, KeyFilter
from tests.support import get_physical_plan, collect_sorted, settings, table


def test_ten_million_keys_give_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 30_000_000, 3)
    key_filter = KeyFilter.of(keys_df, "id")
    flagged_df = key_filter.marked(spark.range(30_000_000), "passes")
    pass_rates = dict(
        flagged_df.groupBy(col("id") % 3 == 0)
        .agg(avg(col("passes").cast("int")))
        .collect()
    )
    assert pass_rates[True] == 1 and pass_rates[False] < 0.01
    assert key_filter.n_bytes < 21_000_000


@pytest.mark.parametrize(("budget", "most_passing"), [(100_000, 0.05), (51_200, 0.25)])
def test_small_memory_budget_is_respected_with_more_false_positives(
    spark, budget, most_passing
):
    with settings({FILTER_BYTES_CONFIG_KEY: budget}):
        key_filter = KeyFilter.of(spark.range(100_000), "id").stored()
    assert 0 < key_filter.n_bytes <= budget
    assert key_filter.passing(spark.range(100_000)).count() == 100_000
    assert (
        key_filter.passing(spark.range(100_000, 200_000)).count()
        < most_passing * 100_000
    )


def test_filter_over_budget_skips_broadcast_and_passes_all_rows(spark):
    with settings({FILTER_BYTES_CONFIG_KEY: 1024}):
        key_filter = KeyFilter.of(spark.range(100_000), "id")
    filtered_df = key_filter.marked(
        key_filter.passing(spark.range(-5, 5)), "passes"
    ).filter("passes")
    assert len(filtered_df.collect()) == 10 and "Broadcast" not in get_physical_plan(
        filtered_df
    )


def test_filter_uses_broadcast_join_without_shuffle(spark):
    filtered_df = (
        KeyFilter.of(spark.range(100), "id").stored().passing(spark.range(10_000))
    )
    filtered_df.collect()
    assert "BroadcastHashJoin" in get_physical_plan(
        filtered_df
    ) and "hashpartitioning" not in get_physical_plan(filtered_df)


def test_filter_handles_composite_keys_nulls_duplicates_and_narrower_types(any_mode):
    key_filter = KeyFilter.of(
        table("a long, `b.c` string", (1, "x"), (None, "y"), (1, "x")), ["a", "b.c"]
    )
    facts_df = table(
        "a int, `b.c` string, v int",
        (1, "x", 1),
        (1, "x", 1),
        (None, "y", 2),
        (1, "y", 3),
        (2, "x", 4),
    )
    assert collect_sorted(key_filter.passing(facts_df)) == [
        (None, "y", 2),
        (1, "x", 1),
        (1, "x", 1),
    ]
    assert key_filter.marked(facts_df, "passes").columns == ["a", "b.c", "v", "passes"]


def test_empty_filter_rejects_all_rows(spark):
    assert KeyFilter.of(spark.range(0), "id").passing(spark.range(1000)).count() == 0
