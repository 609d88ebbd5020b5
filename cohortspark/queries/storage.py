"""Queries that pass tables between steps through files."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cohortspark.clinical.icd import HEART_FAILURE_ROOTS, ROOT_LENGTH
from cohortspark.plans.chain import run_chain
from cohortspark.queries.sql_parts import MEDICATION_COUNTS_SQL
from cohortspark.sources.delimited import read_csv, write_csv
from cohortspark.sources.filesystem import Location
from cohortspark.sources.hospital import read_table, table_path
from cohortspark.sources.parquet import read_parquet
from cohortspark.sources.schemas import DEATH_FLAG, PRESCRIPTIONS_SCHEMA
from cohortspark.workspace import new_temp_path


def orders_through_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all drug orders through CSV, preserving free text, timestamps and IDs."""
    path = f"{new_temp_path(spark, 'csv-export')}/prescriptions.csv"
    write_csv(read_table(spark, data_dir, "prescriptions"), path)
    return read_csv(spark, path, PRESCRIPTIONS_SCHEMA)


ORDERS_THROUGH_CSV_SQL = """
SELECT subject_id, hadm_id, starttime, stoptime,
    nullif(COLUMNS('^(drug|dose_val_rx|dose_unit_rx|route|instructions)$'), '')
FROM prescriptions"""


def cohort_by_resumed_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a small heart failure cohort in five persisted steps, stopping after the third and then resuming."""
    config = _build_cohort_chain_config(spark, data_dir, new_temp_path(spark, "chain"))
    run_chain(spark, config, stop_after=3)
    run_chain(spark, config)
    return read_parquet(spark, f"{config['folder']}/cohort.parquet")


COHORT_BY_RESUMED_CHAIN_SQL = f"""
SELECT hadm_id, n_medications, subject_id, admittime, hospital_expire_flag, anchor_age, gender
FROM (SELECT DISTINCT hadm_id FROM diagnoses_icd WHERE left(icd_code, 3) IN ('I50', '428'))
LEFT JOIN {MEDICATION_COUNTS_SQL} USING (hadm_id)
LEFT JOIN admissions USING (hadm_id)
LEFT JOIN patients USING (subject_id)"""


def _build_cohort_chain_config(
    spark: SparkSession, data_dir: str, output_dir: str
) -> dict[str, Any]:
    def get_source_path(table_name: str) -> str:
        return Location(spark, table_path(spark, data_dir, table_name)).qualified.path

    code_filter = {
        "codes": HEART_FAILURE_ROOTS,
        "code_column": "icd_code",
        "first_characters": ROOT_LENGTH,
    }
    return {
        "folder": output_dir,
        "steps": [
            {
                "operator": "find_unique_ids",
                "inputs": get_source_path("diagnoses_icd"),
                "outputs": "visits.parquet",
                "params": {"id_columns": "hadm_id", **code_filter},
            },
            {
                "operator": "count_by",
                "inputs": get_source_path("prescriptions"),
                "outputs": "medications.parquet",
                "params": {
                    "keys": "hadm_id",
                    "output": "n_medications",
                    "counted": "hadm_id",
                },
            },
            {
                "operator": "merge",
                "inputs": ["visits.parquet", "medications.parquet"],
                "outputs": "with_medications.parquet",
                "params": {"on": "hadm_id"},
            },
            {
                "operator": "merge",
                "inputs": ["with_medications.parquet", get_source_path("admissions")],
                "outputs": "with_admissions.parquet",
                "params": {
                    "on": "hadm_id",
                    "columns": ["subject_id", "admittime", DEATH_FLAG],
                },
            },
            {
                "operator": "merge",
                "inputs": ["with_admissions.parquet", get_source_path("patients")],
                "outputs": "cohort.parquet",
                "params": {"on": "subject_id", "columns": ["anchor_age", "gender"]},
            },
        ],
    }
