"""Tests for validating and upserting deliveries. All records, valid and malformed, are synthetic."""

import gzip

import pytest

from cohortspark.plans.ingest import apply_deliveries, ingest_deliveries
from cohortspark.sources.parquet import write_parquet
from tests.support import collect_sorted, settings, table

HEADER = 'remark,subject_id,"hadm_id",admittime,ethnicity,hospital_expire_flag'
ADMIT_TIME = "2150-01-02 03:04:05"


def test_upsert_keeps_latest_record_per_visit_and_is_idempotent(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    admissions_path = str(tmp_path / "admissions.parquet")
    input_dir.mkdir()
    (input_dir / "2.csv").write_text(
        f"{HEADER}\n,1,1,{ADMIT_TIME},first,0\n,1,1,{ADMIT_TIME},,1\n,1,1,never,bad,1\n"
    )
    (input_dir / "10.csv").write_text(
        f"{HEADER}\n\n\n\n,1,1,{ADMIT_TIME},sorts earlier,0\n,1,3,{ADMIT_TIME},new,0\n"
    )
    write_parquet(
        table("hadm_id long, race string", (1, "old"), (2, "untouched")),
        admissions_path,
    )

    for new_visit_outcome in ("inserted", "replaced"):
        outputs = ingest_deliveries(spark, str(input_dir), str(tmp_path))
        assert collect_sorted(outputs["rejected"]) == [
            ("2.csv", 4, ",1,1,never,bad,1", "unreadable admittime")
        ]
        merged_df = apply_deliveries(
            spark, str(tmp_path / "accepted.parquet"), admissions_path
        )
        assert collect_sorted(
            merged_df.select(
                "hadm_id", "race", "hospital_expire_flag", "outcome", "file_name"
            )
        ) == [
            (1, None, 1, "replaced", "2.csv"),
            (2, "untouched", None, "kept", None),
            (3, "new", 0, new_visit_outcome, "10.csv"),
        ]
