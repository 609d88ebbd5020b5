"""Tests for the stateful per-patient join of visits and readings, and the streaming cohort built from it."""

import cProfile
import pstats
import random
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortspark.operators.skew import HOT_KEY_THRESHOLD_CONFIG_KEY
from cohortspark.queries.cohorts import HEART_FAILURE_COHORT_SQL
from cohortspark.session import RECOMMENDED_SETTINGS
from cohortspark.streaming import timelines
from cohortspark.streaming.cohort import SOURCE_TABLES, DiseaseCohortJob
from cohortspark.streaming.hospital import CohortEnrolmentJob
from tests.support import (
    assert_matches_sql,
    data_dir,
    with_read_counter,
    settings,
    table,
)

EVENT_COLUMNS = ["subject_id", "lane", "kind", "hadm_id", "time", "text"]
MICROS_PER_DAY = 86_400_000_000


class FakeGroupState(SimpleNamespace):
    """Test double for Spark's per-key ``GroupState``."""

    exists = False

    def update(self, value: tuple) -> None:
        self.exists, self.get = True, value


@pytest.mark.parametrize(("lanes", "days"), [(1, 30), (4, 8), (7, 400), (16, 3000)])
def test_salted_state_finds_nearest_readings_out_of_order_and_emits_only_changes(
    lanes, days
):
    rng = random.Random(lanes)
    states = [FakeGroupState() for _ in range(lanes)]
    admit_times, readings, emitted = {}, [], {}

    def random_timestamp() -> int:
        return rng.randrange(-days, days) * MICROS_PER_DAY // 2

    def find_nearest_reading(admit_time: int) -> tuple:
        return min(
            readings,
            key=lambda reading: (
                abs(reading[0] - admit_time),
                reading[0],
                reading[1] is None,
                reading[1] or "",
            ),
        )

    for _ in range(12):
        texts = rng.choices(["b", "a", "", None], k=rng.choice([0, 1, 40]))
        reading_events = [(1, 0, "bmi", 0, random_timestamp(), text) for text in texts]
        new_admit_times = {
            len(admit_times) + i: random_timestamp() for i in range(rng.choice([0, 30]))
        }
        visit_events = [
            (
                1,
                admit_time // MICROS_PER_DAY % lanes,
                "_visit",
                hadm_id,
                admit_time,
                None,
            )
            for hadm_id, admit_time in new_admit_times.items()
        ]
        routed_batches = timelines._route_hot_key_readings(
            lanes, [pd.DataFrame(reading_events, columns=EVENT_COLUMNS)]
        )
        events = pd.DataFrame(
            visit_events
            + [
                row for batch in routed_batches for row in batch.itertuples(False, None)
            ],
            columns=EVENT_COLUMNS,
        )
        for salt, rows in events.groupby("lane"):
            for updates in timelines._update_timeline_state(
                (1, salt, lanes), [rows], states[salt]
            ):
                for _, hadm_id, _, _, time, text in updates.itertuples(False):
                    assert emitted.get(hadm_id) != (time, text)
                    emitted[hadm_id] = time, text
        admit_times |= new_admit_times
        readings += [(time, text) for *_, time, text in reading_events]
        assert emitted == {
            hadm_id: find_nearest_reading(admit_time)
            for hadm_id, admit_time in admit_times.items()
            if readings
        }


def test_shared_state_key_isolates_patients_without_per_patient_function_calls():
    def count_function_calls(n_patients: int) -> int:
        subject_ids = range(n_patients)
        state = FakeGroupState()
        profile = cProfile.Profile()
        first_batch = [
            (subject_id, 0, "_visit", subject_id, 5 * MICROS_PER_DAY, None)
            for subject_id in subject_ids
        ]
        first_batch += [
            (subject_id, 0, "_note", 0, 0, f"note {subject_id}")
            for subject_id in subject_ids
            if subject_id % 3
        ]
        second_batch = [
            (subject_id, 0, "bmi", 0, day * MICROS_PER_DAY, f"{subject_id} {day}")
            for subject_id in subject_ids[::2]
            for day in (9, 6, 4)
        ]
        second_batch += [
            (subject_id, 0, "_question", subject_id, 0, None)
            for subject_id in subject_ids
        ] * 2
        assert not list(
            timelines._update_timeline_state(
                (0, 0, 1), [pd.DataFrame(first_batch, columns=EVENT_COLUMNS)], state
            )
        )
        (emitted,) = profile.runcall(
            list,
            timelines._update_timeline_state(
                (0, 0, 1), [pd.DataFrame(second_batch, columns=EVENT_COLUMNS)], state
            ),
        )
        expected = [
            (subject_id, "bmi", f"{subject_id} 4") for subject_id in subject_ids[::2]
        ]
        expected += [
            (subject_id, "_note", f"note {subject_id}")
            for subject_id in subject_ids
            if subject_id % 3
        ]
        assert sorted(zip(emitted.hadm_id, emitted.kind, emitted.text)) == sorted(
            expected
        )
        return pstats.Stats(profile).total_calls

    assert 2 * count_function_calls(20) > count_function_calls(2000)


def test_uses_rocksdb_state_store_and_per_table_batch_sizes(spark, tmp_path):
    data_path = data_dir("sf0.001")
    n_files = dict(zip(SOURCE_TABLES, (1, 2, 3, 1)))
    for name in SOURCE_TABLES:
        source_df = spark.read.parquet(f"{data_path}/{name}.parquet")
        source_df.repartition(2 * n_files[name]).write.parquet(
            str(tmp_path / "inbox" / name)
        )
    with settings({"spark.sql.shuffle.partitions": 2}):
        job = DiseaseCohortJob(spark, str(tmp_path / "job"), data_path)
        query = job.start(str(tmp_path / "inbox"), files_per_batch=n_files)
        query.awaitTermination()
    assert len(query.recentProgress) == 2
    assert all(
        "rocksdbSstFileSize" in operator.customMetrics
        for operator in query.lastProgress.stateOperators
    )
    assert_matches_sql(job.result(), HEART_FAILURE_COHORT_SQL, data_path)


def test_prepare_plans_salting_in_one_pass_without_reading_prescriptions(
    spark, tmp_path
):
    patients_df = spark.range(60_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, 7, id) AS subject_id"
    )
    readings_df, readings_counter = with_read_counter(
        patients_df.selectExpr("*", "'25' AS result_value")
    )
    prescriptions_df, prescriptions_counter = with_read_counter(
        patients_df.selectExpr("*", "subject_id AS hadm_id")
    )
    with settings({HOT_KEY_THRESHOLD_CONFIG_KEY: 10_000}):
        job = DiseaseCohortJob(
            spark, str(tmp_path), data_dir("sf0.001"), hot_patients=[3]
        )
        job.prepare([readings_df, prescriptions_df])
    assert job.lanes.hot_patients == [3, 7]
    assert job.lanes.buckets == pytest.approx(
        max(40_000 // 512, job.lanes.count), rel=0.15
    )
    assert (readings_counter.value, prescriptions_counter.value) == (60_000, 0)


@pytest.mark.parametrize("patients", [[], [None, None], [1, 1, None]])
def test_prepare_handles_empty_null_and_duplicate_patient_ids(
    spark, tmp_path, patients
):
    job = CohortEnrolmentJob(spark, str(tmp_path), data_dir("sf0.001"))
    job.prepare([table("subject_id long", *zip(patients))])
    assert job.lanes.hot_patients == [] and job.lanes.buckets == job.lanes.count


def test_hot_key_readings_are_balanced_across_salts():
    readings = pd.DataFrame(
        [
            (1, 0, "bmi", 0, hour * MICROS_PER_DAY // 24, "25")
            for hour in range(24 * 160)
        ],
        columns=EVENT_COLUMNS,
    )
    (routed,) = timelines._route_hot_key_readings(16, [readings])
    assert (
        routed.lane.nunique() == 16
        and routed.lane.value_counts().max() < 1.2 * len(readings) / 16
    )


def test_cohort_is_correct_after_each_batch_and_crash_recovery_and_reads_incrementally(
    spark, tmp_path
):
    data_path = Path(data_dir("sf0.001"))
    input_dir = tmp_path / "inbox"
    snapshot_dir = tmp_path / "so-far"
    tables = {
        name: pq.read_table(data_path / f"{name}.parquet") for name in SOURCE_TABLES
    }
    snapshot_dir.mkdir()
    for name in ("patients", "icd_crosswalk", *SOURCE_TABLES):
        (input_dir / name).mkdir(parents=True)
        (snapshot_dir / f"{name}.parquet").symlink_to(
            input_dir / name if name in SOURCE_TABLES else data_path / f"{name}.parquet"
        )

    def write_input_batch(batch_index: int) -> None:
        for name, source_table in tables.items():
            row_indices = np.array_split(
                np.random.default_rng(0).permutation(len(source_table)), 3
            )[batch_index]
            pq.write_table(
                source_table.take(row_indices),
                input_dir / name / f"{batch_index}.parquet",
            )

    def create_job() -> DiseaseCohortJob:
        return DiseaseCohortJob(spark, str(tmp_path / "job"), str(data_path))

    def store_and_crash(batch_df, batch_id):
        create_job().store(batch_df, batch_id)
        raise InterruptedError("crashed for the test")

    with settings(
        RECOMMENDED_SETTINGS
        | {HOT_KEY_THRESHOLD_CONFIG_KEY: 150, "spark.sql.shuffle.partitions": 2}
    ):
        for batch_index in range(3):
            write_input_batch(batch_index)
            if batch_index == 1:
                failing_job = create_job()
                failing_job.store = store_and_crash
                with pytest.raises(
                    StreamingQueryException, match="crashed for the test"
                ):
                    failing_job.catch_up(str(input_dir))
            assert_matches_sql(
                create_job().catch_up(str(input_dir)),
                HEART_FAILURE_COHORT_SQL,
                str(snapshot_dir),
            )

        job = create_job()
        hadm_id = job.result().dropna(subset="n_medications").first().hadm_id
        prescriptions = tables["prescriptions"].filter(
            tables["prescriptions"]["hadm_id"].to_numpy() == hadm_id
        )
        pq.write_table(prescriptions[:1], input_dir / "prescriptions" / "again.parquet")
        query = job.start(str(input_dir))
        query.awaitTermination()
    assert job.lanes.hot_patients and [
        progress.numInputRows for progress in query.recentProgress
    ] == [1]
    assert set(
        pd.read_parquet(tmp_path / "job" / "cohort" / "changes" / "batch_id=3").hadm_id
    ) == {hadm_id}
    assert_matches_sql(job.result(), HEART_FAILURE_COHORT_SQL, str(snapshot_dir))
