"""Equi-joins and as-of joins between the hospital tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortspark.operators.asof import DIRECTIONS, MatchSpec, asof_join, match_in_time
from cohortspark.operators.joins import merge
from cohortspark.operators.selection import retrieve_values
from cohortspark.queries.sql_parts import (
    ANY_BMI_SQL,
    ANY_PRESSURE_SQL,
    nearest_reading_sql,
)
from cohortspark.sources.hospital import Hospital

_ORDER_COLUMNS = ("subject_id", "hadm_id", "starttime", "drug")


def orders_with_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join drug orders to admissions on ``subject_id`` and ``hadm_id``."""
    hospital = Hospital(spark, data_dir)
    joined_df = merge(
        hospital.prescriptions,
        hospital.admissions,
        ["subject_id", "hadm_id"],
        match_nulls=False,
    )
    return joined_df.select(*_ORDER_COLUMNS, "admittime", "dischtime", "admission_type")


ORDERS_WITH_ADMISSION_SQL = """
SELECT subject_id, hadm_id, starttime, drug, admittime, dischtime, admission_type
FROM prescriptions LEFT JOIN admissions USING (subject_id, hadm_id)"""


def orders_with_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join drug orders to patients, salting the ID shared by unidentified patients if it is a hot key."""
    hospital = Hospital(spark, data_dir)
    orders = hospital.prescriptions
    patients = hospital.patients
    joined_df = merge(
        orders, patients, "subject_id", "inner", match_nulls=False, salt_hot_keys=True
    )
    return joined_df.select(*_ORDER_COLUMNS, "gender", "anchor_age", "dod")


ORDERS_WITH_PATIENT_SQL = """
SELECT subject_id, hadm_id, starttime, drug, gender, anchor_age, dod
FROM prescriptions JOIN patients USING (subject_id)"""


def admissions_with_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right join diagnoses to admissions, keeping ``subject_id`` from both sides."""
    hospital = Hospital(spark, data_dir)
    joined_df = merge(
        hospital.diagnoses,
        hospital.admissions,
        "hadm_id",
        "right",
        match_nulls=False,
        bound_tasks=True,
    )
    return joined_df.select(
        "hadm_id", "subject_id_x", "seq_num", "icd_code", "subject_id_y", "admittime"
    )


ADMISSIONS_WITH_DIAGNOSES_SQL = """
SELECT hadm_id, d.subject_id AS subject_id_x, seq_num, icd_code, a.subject_id AS subject_id_y, admittime
FROM diagnoses_icd d RIGHT JOIN admissions a USING (hadm_id)"""


def diagnoses_against_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join diagnoses to the crosswalk on the complete ICD code (null-safe) to expose unmatched rows."""
    hospital = Hospital(spark, data_dir)
    crosswalk = hospital.crosswalk.withColumnRenamed("diagnosis_code", "icd_code")
    joined_df = merge(hospital.diagnoses, crosswalk, "icd_code", "outer")
    return joined_df.select(
        "icd_code", "hadm_id", "seq_num", "icd_version", "line_no", "icd10cm"
    )


DIAGNOSES_AGAINST_CROSSWALK_SQL = """
SELECT coalesce(icd_code, diagnosis_code) AS icd_code, hadm_id, seq_num, icd_version, line_no, icd10cm
FROM diagnoses_icd FULL JOIN icd_crosswalk ON icd_code IS NOT DISTINCT FROM diagnosis_code"""


def pressure_nearest_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each admission to the patient's nearest blood pressure reading, before or after."""
    hospital = Hospital(spark, data_dir)
    visits = hospital.admissions.select("hadm_id", "subject_id", "admittime")
    return asof_join(
        visits,
        _get_readings(hospital, "Blood Pressure"),
        "admittime",
        "chartdate",
        "subject_id",
    )


PRESSURE_NEAREST_ADMISSION_SQL = f"""
SELECT hadm_id, subject_id, admittime, chartdate, result_value
FROM admissions LEFT JOIN {nearest_reading_sql(ANY_PRESSURE_SQL)} USING (hadm_id)"""


def weight_before_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each drug order to the patient's latest weight at or before the order's start time."""
    hospital = Hospital(spark, data_dir)
    orders = hospital.prescriptions.select(*_ORDER_COLUMNS)
    weights = _get_readings(hospital, "Weight (Lbs)", "full_match")
    return asof_join(
        orders, weights, "starttime", "chartdate", "subject_id", "backward"
    )


WEIGHT_BEFORE_ORDER_SQL = """
SELECT p.subject_id, hadm_id, starttime, drug, chartdate, result_value
FROM prescriptions p ASOF LEFT JOIN (
    SELECT subject_id, chartdate, min(result_value) AS result_value FROM omr
    WHERE result_name = 'Weight (Lbs)' AND chartdate IS NOT NULL GROUP BY ALL
) r ON p.subject_id = r.subject_id AND starttime >= chartdate"""


def bmi_after_discharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each admission to the patient's first follow-up BMI at or after discharge."""
    hospital = Hospital(spark, data_dir)
    visits = hospital.admissions.select("hadm_id", "subject_id", "dischtime")
    return asof_join(
        visits,
        _get_readings(hospital, "BMI"),
        "dischtime",
        "chartdate",
        "subject_id",
        "forward",
    )


BMI_AFTER_DISCHARGE_SQL = f"""
SELECT hadm_id, a.subject_id, dischtime, chartdate, result_value
FROM admissions a ASOF LEFT JOIN (
    SELECT subject_id, chartdate, min(result_value) AS result_value FROM omr
    WHERE {ANY_BMI_SQL} AND chartdate IS NOT NULL GROUP BY ALL
) r ON a.subject_id = r.subject_id AND dischtime <= chartdate"""


def admissions_around_discharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each discharge to the previous, next and nearest admission across all patients."""
    admissions = Hospital(spark, data_dir).admissions
    matched_df = match_in_time(
        admissions.select("hadm_id", "dischtime"),
        admissions.select("hadm_id", "admittime"),
        "dischtime",
        "admittime",
        {direction: MatchSpec(direction) for direction in DIRECTIONS},
    )
    match_fields = (
        "backward.hadm_id",
        "backward.admittime",
        "forward.hadm_id",
        "forward.admittime",
        "nearest.hadm_id",
    )
    return matched_df.select(
        "hadm_id",
        "dischtime",
        *[col(name).alias(name.replace(".", "_")) for name in match_fields],
    )


ADMISSIONS_AROUND_DISCHARGE_SQL = """
WITH starts AS (SELECT admittime, min(hadm_id) AS hadm_id FROM admissions GROUP BY 1)
SELECT a.hadm_id, dischtime, b.hadm_id AS backward_hadm_id, b.admittime AS backward_admittime,
    f.hadm_id AS forward_hadm_id, f.admittime AS forward_admittime,
    CASE WHEN b.hadm_id IS NULL OR f.admittime - dischtime < dischtime - b.admittime
        THEN f.hadm_id ELSE b.hadm_id END AS nearest_hadm_id
FROM admissions a
ASOF LEFT JOIN starts b ON dischtime >= b.admittime
ASOF LEFT JOIN starts f ON dischtime <= f.admittime"""


def _get_readings(
    hospital: Hospital, result_name: str, match_type: str = "startswith"
) -> DataFrame:
    return retrieve_values(
        hospital.readings, result_name, match_type
    ).withColumnRenamed(result_name, "result_value")
