"""Test that streaming results match batch results regardless of arrival order, batch boundaries and restarts."""

import json
import os
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cohortspark.plans.models import train_and_store
from cohortspark.queries import streams
from cohortspark.queries.models import load_valid_records
from cohortspark.session import RECOMMENDED_SETTINGS
from cohortspark.sources.filesystem import Location
from cohortspark.sources.schemas import DEATH_FLAG
from cohortspark.streaming.hospital import (
    CohortEnrolmentJob,
    MedicationCountsJob,
    NearestBmiJob,
    OmopPersonsJob,
    VitalsJob,
)
from cohortspark.streaming.records import RecordScoringJob, RuleMonitorJob
from cohortspark.streaming.tables import AppendTable, UpsertTable
from tests.support import (
    assert_matches_sql,
    data_dir,
    collect_sorted,
    run_sql,
    settings,
    table,
)

SCALE = "sf0.001"


def run_with_crash_and_restart(spark, work_dir: Path, job_class, *job_args):
    """Stream the shuffled table as three files, crashing and restarting between batch 1's write and its commit."""
    job = job_class(spark, str(work_dir / "job"), *job_args)
    input_dir = work_dir / "inbox"
    source_table = pq.read_table(f"{data_dir(SCALE)}/{job.source_table}.parquet")
    split_indices = np.array_split(
        np.random.default_rng(0).permutation(len(source_table)), 3
    )
    input_dir.mkdir()
    for i in (0, 1):
        pq.write_table(source_table.take(split_indices[i]), input_dir / f"{i}.parquet")

    original_store = job.store

    def store_and_crash(batch_df, batch_id):
        original_store(batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError("crashed for the test")

    job.store = store_and_crash
    with settings(RECOMMENDED_SETTINGS):
        with pytest.raises(StreamingQueryException, match="crashed for the test"):
            job.catch_up(str(input_dir), files_per_batch=1)
        pq.write_table(source_table.take(split_indices[2]), input_dir / "late.parquet")
        os.utime(input_dir / "late.parquet", (1e9, 1e9))
        restarted_job = job_class(spark, str(work_dir / "job"), *job_args)
        restarted_job.catch_up(str(input_dir))
    return restarted_job


@pytest.mark.parametrize(
    ("job_class", "needs_data", "sql"),
    [
        pytest.param(
            MedicationCountsJob,
            False,
            streams.RUNNING_MEDICATION_COUNTS_SQL,
            id="medications",
        ),
        pytest.param(
            CohortEnrolmentJob, True, streams.ENROLLED_VISITS_SQL, id="enrolment"
        ),
        pytest.param(NearestBmiJob, True, streams.CURRENT_NEAREST_BMI_SQL, id="bmi"),
        pytest.param(OmopPersonsJob, True, streams.CURRENT_PERSONS_SQL, id="persons"),
    ],
)
def test_incremental_tables_match_batch_sql(
    spark, tmp_path, any_skew, job_class, needs_data, sql
):
    data_path = data_dir(SCALE)
    job = run_with_crash_and_restart(
        spark, tmp_path, job_class, *[data_path] * needs_data
    )
    assert_matches_sql(
        job.result().select(*run_sql(sql, data_path).column_names), sql, data_path
    )


def test_vital_readings_are_parsed_or_quarantined_exactly_once(spark, tmp_path):
    job = run_with_crash_and_restart(spark, tmp_path, VitalsJob)
    assert_matches_sql(job.result(), streams.TYPED_VITALS_SQL, data_dir(SCALE))
    vitals_df = spark.read.parquet(str(tmp_path / "inbox")).filter(
        "result_name RLIKE '^(BMI|Blood Pressure)'"
    )
    assert job.quarantine.read().count() == vitals_df.count() - job.result().count() > 0


def test_violations_are_counted_and_quarantined_exactly_once(spark, tmp_path):
    job = run_with_crash_and_restart(
        spark, tmp_path, RuleMonitorJob, streams.PLAUSIBILITY_RULE
    )
    assert_matches_sql(job.result(), streams.RUNNING_RULE_SCORE_SQL, data_dir(SCALE))
    quarantined_ids = [row.record_id for row in job.quarantine.read().collect()]
    assert (
        len(quarantined_ids)
        == len(set(quarantined_ids))
        == job.result().first().n_violations
        > 0
    )


def test_records_are_scored_exactly_once_with_saved_model(spark, tmp_path):
    train_path = str(tmp_path / "train")
    model_path = str(tmp_path / "model")
    load_valid_records(
        spark, data_dir(SCALE), "train_records", DEATH_FLAG
    ).write.parquet(train_path)
    model = train_and_store(
        spark, train_path, model_path, DEATH_FLAG, exclude="record_id"
    )
    metadata = json.loads((tmp_path / "model" / "model.json").read_text())
    assert set(metadata["inputs"]) == {"numeric", "scaler", "encoder"}
    job = run_with_crash_and_restart(spark, tmp_path, RecordScoringJob, model_path)
    predictions_df = model.predict(spark.read.parquet(str(tmp_path / "inbox")))
    expected_df = predictions_df.selectExpr(
        "record_id", "probabilities IS NOT NULL", "probabilities[1]"
    )
    assert collect_sorted(job.result()) == collect_sorted(expected_df)


def test_jobs_return_a_result_for_empty_input(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    monitor = RuleMonitorJob(spark, str(tmp_path / "a"), "bmi > 0")
    assert collect_sorted(monitor.catch_up(str(tmp_path / "inbox"))) == [(0, 0, None)]
    assert (
        MedicationCountsJob(spark, str(tmp_path / "b"))
        .catch_up(str(tmp_path / "inbox"))
        .isEmpty()
    )


def test_upsert_table_is_consistent_across_snapshots_and_replayed_batches(
    spark, tmp_path
):
    schema = StructType.fromDDL("k int, v string")
    upsert_table = UpsertTable(
        Location(spark, str(tmp_path)), schema, "k", snapshot_every=3
    )
    batches = [[(1, "a"), (2, "a")], [(1, None)], [(3, "c")], [], [(2, "e"), (4, "e")]]
    expected = {}
    for batch_id, changes in enumerate(batches):
        for _ in range(2):
            upsert_table.upsert(table(schema, *changes), batch_id)
        assert dict(collect_sorted(upsert_table.read(before=batch_id))) == expected
        expected.update(changes)
        assert collect_sorted(upsert_table.read()) == sorted(expected.items())
    assert {Path(file).parent.name for file in upsert_table.read().inputFiles()} == {
        "batch_id=2",
        "batch_id=3",
        "batch_id=4",
    }


@pytest.mark.parametrize(
    "job_class", [CohortEnrolmentJob, NearestBmiJob, OmopPersonsJob]
)
def test_only_first_batch_reads_static_table(spark, tmp_path, job_class):
    job = job_class(spark, str(tmp_path / "job"), data_dir(SCALE))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for i in (0, 1):
        pq.write_table(
            pq.read_table(f"{data_dir(SCALE)}/{job.source_table}.parquet"),
            input_dir / f"{i}.parquet",
        )
    with settings({"spark.sql.shuffle.partitions": 2}):
        query = job.start(str(input_dir), files_per_batch=1)
    query.awaitTermination()
    sources = [
        source for progress in query.recentProgress for source in progress.sources
    ]
    first_batch_rows, second_batch_rows = (
        source.numInputRows for source in sources if "inbox" not in source.description
    )
    assert first_batch_rows > 100 and second_batch_rows == 0


def test_input_file_count_per_batch_is_bounded(spark, tmp_path, monkeypatch):
    file_counts = []
    original_append = AppendTable.append

    def count_and_append(self, df, batch_id):
        file_counts.append((self.folder.name, len(df.inputFiles())))
        original_append(self, df, batch_id)

    monkeypatch.setattr(AppendTable, "append", count_and_append)
    job = NearestBmiJob(spark, str(tmp_path), data_dir(SCALE))
    hadm_id = job.result().first().hadm_id
    for batch_id in range(32):
        reading = (hadm_id, datetime(2100 + batch_id, 1, 1), str(batch_id))
        job.store(
            table(
                "hadm_id long, chartdate timestamp_ntz, result_value string", reading
            ),
            batch_id,
        )
    assert {
        count for folder_name, count in file_counts if folder_name == "changes"
    } == {0}
    assert (
        max(count for folder_name, count in file_counts if folder_name == "snapshots")
        <= 2 * 16 + 1
    )
    assert job.result().filter(col("hadm_id") == hadm_id).first().bmi == 31
