"""Tests for partition-level reloads and for clustered layouts that enable data skipping."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import char, col, expr, format_string, input_file_name

from cohortspark.clinical.cohorts import disease_cohort
from cohortspark.operators.bloom import FILTER_BYTES_CONFIG_KEY
from cohortspark.operators.key_set import KeySet, filter_by_any_key
from cohortspark.operators.selection import find_unique_ids
from cohortspark.plans.extract import extract_cohort
from cohortspark.plans.ingest import ingest_file
from cohortspark.plans.periods import reload_periods, write_by_period
from cohortspark.queries.cohorts import HEART_FAILURE_COHORT_SQL
from cohortspark.sources.delimited import ALL_MISSING_TOKENS, write_csv
from cohortspark.sources.filesystem import Location
from cohortspark.sources.hospital import Hospital
from cohortspark.sources.layout import Layout, write_clustered
from cohortspark.sources.parquet import read_parquet
from tests.support import (
    assert_matches_sql,
    data_dir,
    collect_sorted,
    count_scanned_rows,
    settings,
    table,
)

EXISTING_ROWS = [
    (1, datetime(2150, 1, 1), "None"),
    (1, datetime(2150, 1, 1), "None"),
    (2, datetime(2151, 12, 31, 23, 59), "old"),
    (3, None, "undated"),
]
DELIVERY_CSV = """drug,hadm_id,starttime
"#N/A",4,2151-06-01 00:00:00.000001
n/a,5,None
<NA>,5,
new,6,2152-01-01 00:00:00
"""
EXPECTED_RELOADED_ROWS = [
    (1, datetime(2150, 1, 1), "None", "kept"),
    (1, datetime(2150, 1, 1), "None", "kept"),
    (4, datetime(2151, 6, 1, microsecond=1), None, "replaced"),
    (5, None, None, "replaced"),
    (5, None, None, "replaced"),
    (6, datetime(2152, 1, 1), "new", "added"),
]


@pytest.fixture
def paths(tmp_path) -> tuple[str, str]:
    table_path = tmp_path / "prescriptions.parquet"
    delivery_path = tmp_path / "delivery.csv"
    write_by_period(
        table("hadm_id long, starttime timestamp_ntz, drug string", *EXISTING_ROWS),
        str(table_path),
        "starttime",
    )
    delivery_path.write_text(DELIVERY_CSV)
    return str(table_path), str(delivery_path)


def test_reload_overwrites_only_delivered_partitions(spark, paths, tmp_path):
    mtimes = {
        file: file.stat().st_mtime_ns
        for file in Path(paths[0]).rglob("period=2150/*.parquet")
    }
    reloaded_df = reload_periods(spark, *paths, ALL_MISSING_TOKENS)
    assert collect_sorted(reloaded_df) == EXPECTED_RELOADED_ROWS
    assert mtimes and mtimes == {
        file: file.stat().st_mtime_ns
        for file in Path(paths[0]).rglob("period=2150/*.parquet")
    }

    rerun_df = reload_periods(spark, *paths, ALL_MISSING_TOKENS)
    assert collect_sorted(rerun_df.drop("outcome")) == [
        row[:-1] for row in EXPECTED_RELOADED_ROWS
    ]
    assert collect_sorted(Hospital(spark, str(tmp_path)).prescriptions) == [
        row[:-1] for row in EXPECTED_RELOADED_ROWS
    ]
    assert (
        count_scanned_rows(read_parquet(spark, paths[0]).filter("period = 2152")) == 1
    )


def test_reload_interrupted_before_commit_preserves_table_and_can_be_retried(
    spark, paths, monkeypatch
):
    def raise_interrupt(*_):
        raise InterruptedError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "rename_to", raise_interrupt)
        reload_periods(spark, *paths, ALL_MISSING_TOKENS)
    assert collect_sorted(read_parquet(spark, paths[0]).drop("period")) == EXISTING_ROWS
    assert (
        collect_sorted(reload_periods(spark, *paths, ALL_MISSING_TOKENS))
        == EXPECTED_RELOADED_ROWS
    )


def test_invalid_or_empty_delivery_leaves_table_unchanged(spark, paths):
    with pytest.raises(PySparkException, match="None"):
        reload_periods(spark, *paths)
    Path(paths[1]).write_text("hadm_id,starttime\n7,2150-01-01 00:00:00\n")
    with pytest.raises(KeyError, match="drug"):
        reload_periods(spark, *paths)
    Path(paths[1]).write_text("hadm_id,starttime,drug\n")
    assert collect_sorted(reload_periods(spark, *paths)) == [
        (*row, "kept") for row in EXISTING_ROWS
    ]


def test_clustered_ingest_enables_data_skipping(spark, tmp_path):
    icd_code = format_string("%s%03d", char(65 + col("id") % 23), col("id") % 997)
    diagnoses_df = spark.range(600_000).select(
        expr("2 * (id DIV 2)"), expr("id DIV 2"), icd_code
    )
    write_csv(
        diagnoses_df.toDF("subject_id", "hadm_id", "icd_code"),
        str(tmp_path / "diagnoses_icd.csv"),
    )
    clustered_df = ingest_file(
        spark, str(tmp_path / "diagnoses_icd.csv"), str(tmp_path), clustered=True
    )
    matched_df = find_unique_ids(
        clustered_df, ["I50", "C42"], "icd_code", "hadm_id", first_characters=3
    )
    assert 0 < count_scanned_rows(matched_df) < 0.03 * 600_000
    assert matched_df.count() == sum(
        (n % 23, n % 997 // 10) in {(8, 50), (2, 42)} for n in range(600_000)
    )
    assert count_scanned_rows(clustered_df.filter("subject_id = 300001")) == 0


def test_clustered_write_spreads_hot_key_across_files(spark, tmp_path):
    df = spark.range(40_000).selectExpr("if(id % 4 = 0, id, 7) AS patient")
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": False}):
        clustered_df = write_clustered(
            df, str(tmp_path / "rows"), Layout(["patient", "absent"])
        )
    row_counts = [
        n
        for _, n in clustered_df.select(input_file_name().alias("file"))
        .groupBy("file")
        .count()
        .collect()
    ]
    assert sum(row_counts) == 40_000 and max(row_counts) < 10_000


@pytest.mark.parametrize(
    "filter_bytes", [1 << 20, 0], ids=["filtered", "too many keys to filter"]
)
def test_filter_by_any_key_preserves_duplicates_without_fan_out(any_skew, filter_bytes):
    keys_df = table("patient long, visit long", (1, 10), (1, 11), (None, 12))
    expected = [(None, 12), (1, None), (1, 10), (1, 10), (1, 99), (2, 11)]
    with settings({FILTER_BYTES_CONFIG_KEY: filter_bytes}):
        key_sets = [KeySet.of(keys_df, key) for key in keys_df.columns]
    assert (
        collect_sorted(
            filter_by_any_key(
                table(keys_df.schema, *expected, (2, 99), (None, None)), key_sets
            )
        )
        == expected
    )


def test_extract_contains_raw_rows_and_reproduces_cohort(spark, tmp_path):
    input_dir = data_dir("sf0.001")
    assert extract_cohort(spark, input_dir, str(tmp_path), icd_code="none").isEmpty()
    extract_cohort(spark, input_dir, str(tmp_path))
    assert_matches_sql(
        disease_cohort(Hospital(spark, str(tmp_path))),
        HEART_FAILURE_COHORT_SQL,
        input_dir,
    )
    prescriptions_sql = f"""WITH c AS ({HEART_FAILURE_COHORT_SQL}) SELECT * FROM prescriptions
        WHERE subject_id IN (SELECT subject_id FROM c) OR hadm_id IN (SELECT hadm_id FROM c)"""
    assert_matches_sql(
        read_parquet(spark, str(tmp_path / "prescriptions.parquet")),
        prescriptions_sql,
        input_dir,
    )
