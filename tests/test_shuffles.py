"""Tests that shuffle volume and task size stay small on large tables."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from cohortspark import session
from cohortspark.clinical import cohorts
from cohortspark.operators import key_set
from cohortspark.operators.bloom import FILTER_BYTES_CONFIG_KEY
from cohortspark.operators.dictionary import CategoryDictionary, explode_categories
from cohortspark.operators.joins import merge
from cohortspark.plans import code_mortality, experiments
from cohortspark.sources.delimited import read_csv, write_csv
from tests.support import get_physical_plan, collect_sorted, settings, table

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def find_shuffles(df) -> list[str]:
    return [
        line
        for line in get_physical_plan(df).splitlines()
        if "Exchange hashpartitioning" in line
    ]


def test_encode_sets_shuffles_by_key_only(any_skew):
    visits_df = table("hadm_id long", (1,), (2,))
    facts_df = table(
        "hadm_id long, code string",
        (1, "a"),
        (1, "a"),
        (1, None),
        (2, "a"),
        (2, "new"),
        (2, "new"),
    )
    with settings(NO_BROADCAST_CONF):
        train_df = code_mortality._deduplicate_per_visit(
            facts_df, ("code",), visits_df.filter("hadm_id = 1")
        )
        dictionary = CategoryDictionary.fit(train_df)
        assert collect_sorted(dictionary.entries.select("index", "count")) == [
            (0, 1),
            (1, 1),
        ]
        encoded_df = dictionary.encode_sets(
            visits_df, explode_categories(facts_df, ["code"], "hadm_id"), "hadm_id"
        )
        assert collect_sorted(encoded_df) == [(1, [0, 1], 0), (2, [1], 1)]
        assert not any("category" in line for line in find_shuffles(encoded_df))


def test_csv_written_from_one_large_partition_is_read_in_parallel(spark, tmp_path):
    df = spark.range(450_000, numPartitions=1).withColumn("text", lit("two\nlines"))
    write_csv(df, str(tmp_path / "rows.csv"))
    with settings({"spark.sql.files.maxPartitionBytes": "1m"}):
        loaded_df = read_csv(spark, str(tmp_path / "rows.csv"), df.schema).filter(
            col("text") == "two\nlines"
        )
        partition_sizes = [
            size
            for _, size in loaded_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 450_000 and max(partition_sizes) <= 200_000


def test_right_merge_bounds_rows_per_task(spark, monkeypatch, any_skew):
    monkeypatch.setattr(session, "_MOST_SORTED_ROWS", 200)
    left = spark.range(3000).selectExpr("nullif(id % 1000, 7) AS key", "id AS a")
    right = spark.range(5, 1100).selectExpr("nullif(id, 9) AS key", "id AS b")
    with settings(NO_BROADCAST_CONF):
        merged_df = merge(
            left, right, "key", "right", match_nulls=False, bound_tasks=True
        )
        actual = collect_sorted(merged_df.withColumn("task", spark_partition_id()))
    assert [row[:-1] for row in actual] == collect_sorted(
        left.join(right, "key", "right")
    )
    assert max(Counter(row[-1] for row in actual).values()) <= 300


def test_ablation_runs_on_same_visits_build_cohort_once(spark, tmp_path, monkeypatch):
    calls = []
    cohort_df = table(
        "hadm_id long, n_diagnoses long, bmi double, n_medications long", (1, 2, 3.0, 4)
    )

    def fake_disease_cohort(hospital, icd_code, **options):
        calls.append(options)
        return cohort_df

    monkeypatch.setattr(cohorts, "disease_cohort", fake_disease_cohort)
    monkeypatch.setattr(
        experiments,
        "predict_mortality",
        lambda df, *_: df.selectExpr("concat_ws(' ', *) AS row"),
    )
    actual = dict(
        collect_sorted(
            experiments.compare_feature_groups(spark, "", str(tmp_path)).select(
                "run_name", "row"
            )
        )
    )
    assert len(calls) == 3 and all(
        call["with_readings"] and call["with_medications"] for call in calls
    )
    ablated_rows = {
        "no_diagnoses": "1 3.0 4",
        "no_readings": "1 2 4",
        "no_medications": "1 2 3.0",
    }
    assert actual == dict.fromkeys(experiments.ABLATIONS, "1 2 3.0 4") | ablated_rows


@pytest.mark.parametrize("most_keys", [0, 100])
def test_filter_by_any_key_shuffles_only_when_false_positives_exceed_broadcast_limit(
    monkeypatch, most_keys
):
    monkeypatch.setattr(key_set, "MAX_BROADCAST_KEYS", most_keys)
    expected = [
        (None, 10, "a"),
        (1, None, "b"),
        (1, 10, "c"),
        (1, 10, "c"),
        (2, 10, "d"),
    ]
    df = table(
        "p long, v long, x string",
        *expected,
        (2, 11, "e"),
        (2, None, "f"),
        (None, None, "g"),
    )
    with settings(NO_BROADCAST_CONF | {FILTER_BYTES_CONFIG_KEY: 0}):
        key_sets = [
            key_set.KeySet.of(table("p long, v long", (1, 10)), key) for key in "pv"
        ]
        filtered_df = key_set.filter_by_any_key(df, key_sets)
        assert collect_sorted(filtered_df) == expected and bool(
            find_shuffles(filtered_df)
        ) == (most_keys == 0)
