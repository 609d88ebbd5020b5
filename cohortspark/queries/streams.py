"""Queries that run the streaming jobs until all available source files are processed."""

from pyspark.sql import DataFrame, SparkSession

from cohortspark.queries.models import fit_on_records, load_valid_records
from cohortspark.queries.omop import ETHNICITY_CONCEPT_SQL, GENDER_CONCEPT_SQL
from cohortspark.queries.quality import WITHOUT_NAN_SQL
from cohortspark.queries.sql_parts import (
    ANY_BMI_SQL,
    ANY_PRESSURE_SQL,
    MEDICATION_COUNTS_SQL,
    parse_decimal_sql,
    nearest_reading_sql,
    parse_blood_pressure_sql,
    disease_code_roots_sql,
)
from cohortspark.sources.hospital import table_path
from cohortspark.sources.schemas import DEATH_FLAG
from cohortspark.streaming.hospital import (
    CohortEnrolmentJob,
    MedicationCountsJob,
    NearestBmiJob,
    OmopPersonsJob,
    VitalsJob,
)
from cohortspark.streaming.job import StreamJob
from cohortspark.streaming.records import RecordScoringJob, RuleMonitorJob
from cohortspark.workspace import new_temp_path

PLAUSIBILITY_RULE = "bp_systolic > bp_diastolic and los_days > 0 and n_medications >= 0"


def typed_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse streamed readings into typed BMI and blood pressure rows, quarantining malformed ones."""
    return _run_stream_job(VitalsJob(spark, new_temp_path(spark, "vitals")), data_dir)


TYPED_VITALS_SQL = f"""
SELECT subject_id, chartdate, if({ANY_BMI_SQL}, 'bmi', 'bp') AS kind,
    CASE WHEN {ANY_BMI_SQL} THEN {parse_decimal_sql("result_value")} END AS bmi,
    CASE WHEN {ANY_PRESSURE_SQL} THEN {parse_blood_pressure_sql("result_value", 1)} END AS bp_systolic,
    CASE WHEN {ANY_PRESSURE_SQL} THEN {parse_blood_pressure_sql("result_value", 2)} END AS bp_diastolic
FROM omr WHERE chartdate IS NOT NULL AND coalesce(bmi, bp_systolic + bp_diastolic) IS NOT NULL"""


def running_medication_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running medication count per visit from streamed drug orders."""
    return _run_stream_job(
        MedicationCountsJob(spark, new_temp_path(spark, "medication-counts")), data_dir
    )


RUNNING_MEDICATION_COUNTS_SQL = f"SELECT * FROM {MEDICATION_COUNTS_SQL}"


def enrolled_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrol each adult heart failure visit once, when its first qualifying diagnosis arrives."""
    return _run_stream_job(
        CohortEnrolmentJob(spark, new_temp_path(spark, "enrolment"), data_dir), data_dir
    )


ENROLLED_VISITS_SQL = f"""
SELECT DISTINCT subject_id, hadm_id, gender, anchor_age AS age FROM diagnoses_icd JOIN patients USING (subject_id)
WHERE anchor_age >= 18 AND left(icd_code, 3) IN {disease_code_roots_sql("I50")}"""


def current_nearest_bmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the BMI reading nearest in time to each admission, updating it when a closer one arrives."""
    return _run_stream_job(
        NearestBmiJob(spark, new_temp_path(spark, "nearest-bmi"), data_dir), data_dir
    )


CURRENT_NEAREST_BMI_SQL = f"""
SELECT hadm_id, subject_id, chartdate, {parse_decimal_sql("result_value")} AS bmi
FROM admissions LEFT JOIN {nearest_reading_sql(ANY_BMI_SQL)} USING (hadm_id)"""


def current_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one OMOP person row per patient, based on their latest streamed admission."""
    return _run_stream_job(
        OmopPersonsJob(spark, new_temp_path(spark, "persons"), data_dir), data_dir
    ).select(
        "person_id",
        "gender_concept_id",
        "year_of_birth",
        "ethnicity_concept_id",
        "gender_source_value",
        "ethnicity_source_value",
        "latest_hadm_id",
    )


CURRENT_PERSONS_SQL = f"""
SELECT subject_id AS person_id, {GENDER_CONCEPT_SQL} AS gender_concept_id, anchor_year - anchor_age AS year_of_birth,
    {ETHNICITY_CONCEPT_SQL} AS ethnicity_concept_id, gender AS gender_source_value, race AS ethnicity_source_value,
    hadm_id AS latest_hadm_id
FROM admissions JOIN patients USING (subject_id)
QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY admittime DESC, hadm_id DESC) = 1"""


def running_rule_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the fraction of streamed synthetic records that pass the plausibility rule, quarantining the rest."""
    return _run_stream_job(
        RuleMonitorJob(spark, new_temp_path(spark, "rule-monitor"), PLAUSIBILITY_RULE),
        data_dir,
    )


RUNNING_RULE_SCORE_SQL = f"""
SELECT count(*) AS n_rows, n_rows - count(*) FILTER ({PLAUSIBILITY_RULE}) AS n_violations,
    1 - n_violations / nullif(n_rows, 0) AS score
FROM (SELECT {WITHOUT_NAN_SQL} FROM synthetic_records)"""


def arriving_mortality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a mortality model on the training records, save it, and use it to score streamed holdout records."""
    output_dir = new_temp_path(spark, "mortality-scores")
    model = fit_on_records(
        load_valid_records(spark, data_dir, "train_records", DEATH_FLAG), DEATH_FLAG
    )
    model.save(spark, f"{output_dir}/model")
    return _run_stream_job(
        RecordScoringJob(spark, output_dir, f"{output_dir}/model"), data_dir
    )


def _run_stream_job(job: StreamJob, data_dir: str) -> DataFrame:
    return job.catch_up(table_path(job.spark, data_dir, job.source_table))
