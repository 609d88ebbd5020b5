"""Tests for the query plan properties that let jobs scale to large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from cohortspark.clinical.visits import patient_visits_with_diagnosis
from cohortspark.operators.asof import asof_join
from cohortspark.operators.joins import merge, prefilter_by_keys, salted_join
from cohortspark.operators.ranking import compute_cumulative_counts
from cohortspark.operators.sampling import train_test_split
from cohortspark.operators.skew import (
    HOT_KEY_THRESHOLD_CONFIG_KEY,
    build_hot_key_filter,
)
from cohortspark.queries import cohorts, joins, models, studies, tables
from cohortspark.sources.hospital import Hospital, read_table
from cohortspark.workspace import prepare_lookup_table
from tests.support import data_dir, get_physical_plan, collect_sorted, settings, table

N_ROWS = 120_000


@pytest.fixture
def as_on_a_cluster():
    """Simulate a cluster run with many shuffle partitions, no auto-broadcast and no partition coalescing."""
    large_scale_conf = {
        HOT_KEY_THRESHOLD_CONFIG_KEY: 2000,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(large_scale_conf):
        yield


def largest_task_share(df) -> float:
    # Hash every column so that column pruning cannot remove the work being measured.
    partition_counts_df = df.groupBy(spark_partition_id()).agg(
        count("*").alias("n"), F.max(F.hash("*"))
    )
    partition_sizes = [row.n for row in partition_counts_df.collect()]
    assert sum(partition_sizes) == N_ROWS
    return max(partition_sizes) / N_ROWS


def events(spark, minute_expr: str):
    """Build skewed events with a third of the rows on key 0, timestamped at the given SQL minute offset."""
    timestamp_expr = (
        f"TIMESTAMP_NTZ '2150-01-01' + make_dt_interval(0, 0, int({minute_expr}))"
    )
    return spark.range(0, N_ROWS, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 0, id % 20000) AS k", f"{timestamp_expr} AS t"
    )


@pytest.mark.parametrize("key", ["k", None])
@pytest.mark.parametrize(
    "minute", ["id", "500", "NULL"], ids=["spread", "one instant", "undated"]
)
def test_asof_join_spreads_hot_key_across_tasks(spark, as_on_a_cluster, key, minute):
    assert (
        largest_task_share(
            asof_join(events(spark, minute), events(spark, "id + 1"), "t", "t", key)
        )
        < 0.2
    )


def test_salted_merge_spreads_hot_key_across_tasks(spark, as_on_a_cluster):
    df = events(spark, "0")
    assert (
        largest_task_share(merge(df, df.groupBy("k").count(), "k", match_nulls=False))
        > 1 / 3
    )
    assert (
        largest_task_share(
            merge(
                df, df.groupBy("k").count(), "k", match_nulls=False, salt_hot_keys=True
            )
        )
        < 0.1
    )


def test_salted_join_spreads_hot_key_across_tasks(spark, as_on_a_cluster):
    assert (
        largest_task_share(
            salted_join(events(spark, "0"), spark.range(20_000).toDF("k"), "k")
        )
        < 0.1
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(any_skew, how):
    left = table(
        "v int, k double", *[(1, 0.0), (2, -0.0), (3, None), (4, 7.0)] * 4, (5, 1.0)
    )
    right = table(
        "w string, k double",
        ("a", 0.0),
        ("b", -0.0),
        ("c", None),
        ("d", 1.0),
        ("e", 2.0),
    )
    salted_df = salted_join(left, right, "k", how)
    expected_df = left.join(right, "k", how)
    assert (salted_df.columns, collect_sorted(salted_df)) == (
        expected_df.columns,
        collect_sorted(expected_df),
    )


def test_cumulative_counts_spread_single_feature_across_tasks(spark, as_on_a_cluster):
    values_df = spark.range(N_ROWS).selectExpr(
        "'only' AS feature", "exp(id / 1000) AS value"
    )
    assert (
        largest_task_share(compute_cumulative_counts(values_df, {"n": count("*")}))
        < 0.1
    )


def test_hot_key_filter_matches_only_hot_keys(spark, as_on_a_cluster):
    df = events(spark, "0")
    assert df.filter(build_hot_key_filter(df, ["k"])).select(
        "k"
    ).distinct().collect() == [(0,)]
    assert build_hot_key_filter(df.filter("k > 0"), ["k"]) is None


@pytest.mark.parametrize(
    "query",
    [
        cohorts.heart_failure_cohort,
        joins.admissions_around_discharge,
        joins.diagnoses_against_crosswalk,
        studies.readmission_labels,
        tables.study_percentiles,
        tables.drugs_by_route,
        models.stay_roc_curve,
    ],
)
def test_plans_avoid_single_partition_stages_cross_joins_and_python_udfs(
    spark, as_on_a_cluster, query
):
    plan = get_physical_plan(query(spark, data_dir("sf0.001")))
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|InArrow", plan)


@pytest.fixture(scope="module")
def lopsided_hospital(spark, tmp_path_factory) -> str:
    """Write a skewed hospital dataset where one adult has half of all visits and one code half of all diagnoses."""
    output_dir = str(tmp_path_factory.mktemp("lopsided"))
    input_dir = data_dir("sf0.01")
    adult = (
        read_table(spark, input_dir, "patients")
        .filter("anchor_age > 30 AND anchor_year_group LIKE '2%3'")
        .first()
    )
    for table_name in (
        "patients",
        "admissions",
        "diagnoses_icd",
        "prescriptions",
        "omr",
        "icd_crosswalk",
    ):
        df = read_table(spark, input_dir, table_name)
        is_reassigned = F.hash("hadm_id") % 2 == 0
        for column, hot_value in {
            "subject_id": adult.subject_id,
            "icd_code": "I509",
        }.items():
            if {"hadm_id", column} <= set(df.columns):
                df = df.withColumn(
                    column, when(is_reassigned, hot_value).otherwise(col(column))
                )
        df.repartition(4).write.parquet(f"{output_dir}/{table_name}.parquet")
    return output_dir


@pytest.mark.parametrize(
    ("query", "key"),
    [
        (cohorts.heart_failure_cohort, "subject_id"),
        (cohorts.study_cohort, "subject_id"),
        (joins.diagnoses_against_crosswalk, "icd_code"),
    ],
)
def test_aqe_splits_skewed_join_at_default_skew_factor(
    spark, lopsided_hospital, query, key
):
    small_partition_conf = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    with settings(small_partition_conf):
        result_df = query(spark, lopsided_hospital)
        result_df.toArrow()
    assert re.search(
        rf"Join\(skew=true\) \[(coalesce\()?{key}#", get_physical_plan(result_df)
    )


def test_icd_code_filter_is_pushed_down(spark):
    with settings({"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_physical_plan(
            tables.heart_failure_visit_ids(spark, data_dir("sf0.001"))
        )
    assert "Or(StringStartsWith(icd_code,I50),StringStartsWith(icd_code,428))" in plan


def test_cohort_scans_diagnoses_once_and_prefilters_facts_before_shuffle(spark):
    hospital = Hospital(spark, data_dir("sf0.001"))
    visits_df = patient_visits_with_diagnosis(
        hospital.diagnoses, col("icd_code").startswith("I50")
    )
    assert get_physical_plan(visits_df).count("FileScan") == 1
    plan = get_physical_plan(cohorts.heart_failure_cohort(spark, hospital.folder))
    assert (
        "diagnoses_icd" not in plan
        and len(re.findall(r"BroadcastHashJoin .*_filter_block.*LeftSemi", plan)) == 2
    )
    n_cohort_readings = hospital.readings.join(
        visits_df, "subject_id", "left_semi"
    ).count()
    assert (
        prefilter_by_keys(hospital.readings, visits_df, ["subject_id"]).count()
        == n_cohort_readings
        < hospital.readings.count()
    )


def test_cohort_scans_use_column_pruning_and_predicate_pushdown(spark):
    with settings({"spark.sql.maxMetadataStringLength": 1000}):
        scans = re.findall(
            r"FileScan parquet.*",
            get_physical_plan(cohorts.heart_failure_cohort(spark, data_dir("sf0.001"))),
        )
    expected = {
        "prescriptions": "ReadSchema: struct<hadm_id:bigint>",
        "omr": "StringStartsWith(result_name,BMI)",
        "patients": "GreaterThanOrEqual(anchor_age,18)",
    }
    for table_name, pushed_down in expected.items():
        (table_scan,) = [scan for scan in scans if f"/{table_name}.parquet" in scan]
        assert pushed_down in table_scan


def test_cumulative_counts_aggregate_input_once(spark):
    result_df = models.stay_roc_curve(spark, data_dir("sf0.001"))
    result_df.collect()
    assert get_physical_plan(result_df).count("FileScan") == 1


def test_lookup_table_is_broadcast_only_within_row_limit(spark, as_on_a_cluster):
    for max_rows, strategy in {10: "BroadcastHashJoin", 9: "SortMergeJoin"}.items():
        joined_df = spark.range(100).join(
            prepare_lookup_table(spark.range(10), max_rows), "id"
        )
        assert len(joined_df.collect()) == 10 and strategy in get_physical_plan(
            joined_df
        )


def test_train_test_split_does_not_shuffle(spark):
    assert not re.search(
        r"\bExchange",
        get_physical_plan(train_test_split(spark.range(1000), key="id")[0]),
    )
