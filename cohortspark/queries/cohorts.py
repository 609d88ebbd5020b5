"""Queries for diagnosis codes, cohorts and cohort features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull

from cohortspark.clinical import audits, cohorts, feasibility, icd, visits, vitals
from cohortspark.clinical.labels import confirmed_death, died_in_hospital
from cohortspark.operators.joins import salted_join
from cohortspark.plans.cohorts import build_visit_features, compare_diseases
from cohortspark.plans.extract import extract_cohort
from cohortspark.queries.sql_parts import (
    CONVERTED_DIAGNOSES_SQL,
    DIAGNOSIS_COUNTS_SQL,
    FIRST_MATCHES_SQL,
    MEDICATION_COUNTS_SQL,
    MIN_VALID_YEAR_SQL,
    STANDARD_VITALS_SQL,
    STAY_SECONDS_SQL,
    WHOLE_HOURS_SQL,
    nearest_vitals_sql,
    disease_code_roots_sql,
)
from cohortspark.sources.hospital import Hospital
from cohortspark.sources.schemas import DEATH_FLAG
from cohortspark.workspace import new_temp_path


def heart_failure_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adult heart failure visits with demographics, length of stay, counts, and nearest BMI and blood pressure."""
    return cohorts.disease_cohort(Hospital(spark, data_dir))


def _heart_failure_cohort_sql(vitals_sql: str) -> str:
    return f"""
SELECT subject_id, hadm_id, gender, anchor_age AS age, anchor_year, anchor_year_group, dod,
    anchor_year - anchor_age AS yob, {MIN_VALID_YEAR_SQL} AS min_valid_year, admittime, dischtime, admission_type,
    admission_location, discharge_location, insurance, marital_status, race, hospital_expire_flag,
    {STAY_SECONDS_SQL} / 3600 AS los_hours, n_diagnoses, chartdate_x, bmi, chartdate_y, bp_systolic, bp_diastolic,
    n_medications
FROM (SELECT DISTINCT subject_id, hadm_id FROM diagnoses_icd WHERE left(icd_code, 3) IN {disease_code_roots_sql("I50")})
JOIN patients USING (subject_id)
LEFT JOIN (SELECT * FROM admissions LEFT JOIN {vitals_sql} USING (hadm_id)) USING (subject_id, hadm_id)
LEFT JOIN {DIAGNOSIS_COUNTS_SQL} USING (hadm_id)
LEFT JOIN {MEDICATION_COUNTS_SQL} USING (hadm_id)
WHERE anchor_age >= 18"""


HEART_FAILURE_COHORT_SQL = _heart_failure_cohort_sql(nearest_vitals_sql())


def cohort_with_known_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adult heart failure visits with the latest BMI and blood pressure as of admission."""
    return cohorts.disease_cohort(Hospital(spark, data_dir), direction="backward")


COHORT_WITH_KNOWN_READINGS_SQL = _heart_failure_cohort_sql(
    nearest_vitals_sql("chartdate <= admittime")
)


def full_code_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return systolic heart failure visits matched on full ICD codes, without demographics or vitals."""
    hospital = Hospital(spark, data_dir)
    cohort = cohorts.disease_cohort(
        hospital, "I502", by_root=False, with_demographics=False, with_readings=False
    )
    stay_cols = ("admittime", "dischtime", DEATH_FLAG, "los_hours")
    return cohort.select(*cohorts.VISIT_KEY, *stay_cols, "n_diagnoses", "n_medications")


FULL_CODE_COHORT_SQL = f"""
SELECT subject_id, hadm_id, admittime, dischtime, hospital_expire_flag, {STAY_SECONDS_SQL} / 3600 AS los_hours,
    n_diagnoses, n_medications
FROM (
    SELECT DISTINCT subject_id, hadm_id FROM diagnoses_icd
    WHERE icd_code IN (SELECT unnest([icd9cm, icd10cm]) FROM icd_crosswalk WHERE starts_with(icd10cm, 'I502')))
LEFT JOIN admissions USING (subject_id, hadm_id)
LEFT JOIN {DIAGNOSIS_COUNTS_SQL} USING (hadm_id)
LEFT JOIN {MEDICATION_COUNTS_SQL} USING (hadm_id)"""


def survived_converted_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-fatal coronary or kidney disease admissions after ICD-9 conversion, with length of stay in whole hours."""
    cohort = cohorts.build_icd10_cohort(Hospital(spark, data_dir), "I25|N18")
    stay_cols = (
        "admittime",
        "dischtime",
        "admission_type",
        "discharge_location",
        "los_hours",
    )
    return cohort.select("hadm_id", "subject_id", *stay_cols)


SURVIVED_CONVERTED_COHORT_SQL = f"""
SELECT hadm_id, subject_id, admittime, dischtime, admission_type, discharge_location, {WHOLE_HOURS_SQL} AS los_hours
FROM admissions
WHERE hospital_expire_flag = 0
    AND hadm_id IN (
        SELECT hadm_id FROM {CONVERTED_DIAGNOSES_SQL} WHERE regexp_matches(left(converted, 3), 'I25|N18'))"""


def study_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the study cohort: adult heart failure admissions after ICD-9 conversion, with patient data, counts and vitals."""
    return cohorts.study_cohort(Hospital(spark, data_dir))


STUDY_COHORT_SQL = f"""
SELECT hadm_id, subject_id, admittime, dischtime, {WHOLE_HOURS_SQL} AS los_hours, admission_type, admission_location,
    discharge_location, insurance, race AS ethnicity, marital_status, hospital_expire_flag, anchor_year, anchor_age,
    anchor_year - anchor_age AS yob, {MIN_VALID_YEAR_SQL} AS min_valid_year, dod, gender, anchor_age AS age,
    n_diagnoses AS comorbs, bmi, bp_systolic, bp_diastolic, coalesce(n_medications, 0) AS presc_meds
FROM admissions JOIN patients USING (subject_id)
JOIN {STANDARD_VITALS_SQL} USING (hadm_id)
JOIN {DIAGNOSIS_COUNTS_SQL} USING (hadm_id)
LEFT JOIN {MEDICATION_COUNTS_SQL} USING (hadm_id)
WHERE hadm_id IN (SELECT hadm_id FROM {CONVERTED_DIAGNOSES_SQL} WHERE starts_with(converted, 'I50'))
    AND anchor_age >= 18 AND min_valid_year IS NOT NULL AND bmi IS NOT NULL AND bp_systolic IS NOT NULL"""


def visit_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the unencoded feature table of heart failure visits, with no age filter."""
    return build_visit_features(spark, data_dir, new_temp_path(spark, "visit-features"))


VISIT_FEATURE_TABLE_SQL = f"""
SELECT hadm_id, anchor_age, gender, bmi, bp_systolic, bp_diastolic, n_medications, n_diagnoses, admission_type,
    admission_location, {STAY_SECONDS_SQL} / 86400 AS los_days, hospital_expire_flag
FROM (SELECT DISTINCT hadm_id FROM diagnoses_icd WHERE left(icd_code, 3) IN ('I50', '428'))
LEFT JOIN admissions USING (hadm_id)
LEFT JOIN patients USING (subject_id)
LEFT JOIN {nearest_vitals_sql()} USING (hadm_id)
LEFT JOIN {DIAGNOSIS_COUNTS_SQL} USING (hadm_id)
LEFT JOIN {MEDICATION_COUNTS_SQL} USING (hadm_id)"""


def patient_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's age, year of birth and the date-shifted year in which their records end."""
    return visits.demographics(Hospital(spark, data_dir).patients).drop("anchor_age")


PATIENT_DEMOGRAPHICS_SQL = f"""
SELECT * EXCLUDE (anchor_age), anchor_year - anchor_age AS yob, {MIN_VALID_YEAR_SQL} AS min_valid_year,
    anchor_age AS age
FROM patients"""


def adult_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adult admissions with a non-null ``min_valid_year``, with demographics and diagnosis and medication counts."""
    hospital = Hospital(spark, data_dir)
    return (
        hospital.admissions.join(
            visits.count_diagnoses(hospital.diagnoses), "hadm_id", "left"
        )
        .join(visits.medication_counts(hospital.prescriptions), "hadm_id", "left")
        .withColumn("presc_meds", zeroifnull("n_medications"))
        .transform(cohorts.add_patient_info, hospital.patients, hospital.admissions)
        .select(
            "hadm_id",
            "subject_id",
            "gender",
            "age",
            "yob",
            "min_valid_year",
            "dod",
            "n_diagnoses",
            "presc_meds",
        )
    )


ADULT_ADMISSIONS_SQL = f"""
SELECT hadm_id, subject_id, gender, age, yob, min_valid_year, dod, n_diagnoses, coalesce(n_medications, 0) AS presc_meds
FROM admissions JOIN ({PATIENT_DEMOGRAPHICS_SQL}) USING (subject_id)
LEFT JOIN {DIAGNOSIS_COUNTS_SQL} USING (hadm_id)
LEFT JOIN {MEDICATION_COUNTS_SQL} USING (hadm_id)
WHERE age >= 18 AND min_valid_year IS NOT NULL"""


def visit_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each admission's length of stay in fractional and whole hours, and its flagged and confirmed death labels."""
    hospital = Hospital(spark, data_dir)
    return salted_join(
        hospital.admissions, hospital.patients, "subject_id", "left"
    ).select(
        "hadm_id",
        visits.length_of_stay_hours(),
        visits.length_of_stay_hours(whole=True).alias("los_whole_hours"),
        died_in_hospital().alias("flagged_death"),
        confirmed_death().alias("confirmed_death"),
    )


VISIT_OUTCOMES_SQL = f"""
SELECT hadm_id, {STAY_SECONDS_SQL} / 3600 AS los_hours, {WHOLE_HOURS_SQL} AS los_whole_hours,
    coalesce(hospital_expire_flag = 1, false)::INT AS flagged_death,
    CASE WHEN hospital_expire_flag = 1 AND dod IS NOT NULL THEN 1
        WHEN hospital_expire_flag = 0 OR dod IS NULL THEN 0 END AS confirmed_death
FROM admissions LEFT JOIN patients USING (subject_id)"""


def closest_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each admission with its nearest standard BMI and blood pressure readings, where they can be parsed."""
    hospital = Hospital(spark, data_dir)
    admission_times = hospital.admissions.select("hadm_id", "subject_id", "admittime")
    return vitals.add_standard_vitals(admission_times, hospital.readings)


CLOSEST_VITALS_SQL = f"""
SELECT hadm_id, subject_id, admittime, bmi, bp_systolic, bp_diastolic
FROM admissions LEFT JOIN {STANDARD_VITALS_SQL} USING (hadm_id)"""


def diagnoses_in_icd10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each diagnosis to ICD-10, both by code root and by full code."""
    hospital = Hospital(spark, data_dir)
    root_mapped_df = icd.standardize_codes(hospital.diagnoses, hospital.crosswalk)
    return icd.convert_to_icd10(
        root_mapped_df, hospital.crosswalk, by_root=False, output="full_icd10_convert"
    )


DIAGNOSES_IN_ICD10_SQL = f"""
SELECT d.* EXCLUDE (converted), converted AS root_icd10_convert, left(converted, 3) AS root,
    CASE WHEN icd_version = 9 THEN icd10cm ELSE icd_code END AS full_icd10_convert
FROM {CONVERTED_DIAGNOSES_SQL} d LEFT JOIN {FIRST_MATCHES_SQL} ON icd_code = diagnosis_code"""


def unmapped_icd9_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ICD-9 roots with no ICD-10 mapping, with counts of the affected diagnoses and visits."""
    hospital = Hospital(spark, data_dir)
    return icd.unmapped_roots(hospital.diagnoses, hospital.crosswalk)


UNMAPPED_ICD9_ROOTS_SQL = f"""
SELECT left(icd_code, 3) AS icd9_root, if(diagnosis_code IS NULL, 'not_listed', 'no_target') AS reason,
    count(*) AS n_diagnoses, count(DISTINCT hadm_id) AS n_visits, count(DISTINCT icd_code) AS n_codes
FROM diagnoses_icd LEFT JOIN {FIRST_MATCHES_SQL} ON left(icd_code, 3) = diagnosis_code
WHERE icd_version = 9 AND icd_code IS NOT NULL AND icd10cm IS NULL GROUP BY ALL"""


def crosswalk_lookup_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the visits matched per disease across crosswalk join keys and root vs. full-code lookups."""
    hospital = Hospital(spark, data_dir)
    return audits.conversion_audit(hospital.diagnoses, hospital.crosswalk)


CROSSWALK_LOOKUP_COMPARISON_SQL = """
WITH firsts AS (
    SELECT * FROM (
        SELECT unnest(['diagnosis_code', 'icd9cm']) AS lookup_column, unnest([diagnosis_code, icd9cm]) AS sought, *
        FROM icd_crosswalk)
    QUALIFY row_number() OVER (PARTITION BY lookup_column, sought ORDER BY line_no) = 1),
converted AS (
    SELECT lookup_column, by_root, hadm_id, icd_version, if(icd_version = 9, icd10cm, icd_code) AS code,
        unnest(['I50', 'I25', 'N18', 'J44']) AS disease
    FROM (
        SELECT *, unnest([true, false]) AS by_root, unnest([left(icd_code, 3), icd_code]) AS sought
        FROM (SELECT *, unnest(['diagnosis_code', 'icd9cm']) AS lookup_column FROM diagnoses_icd))
    LEFT JOIN firsts USING (lookup_column, sought)),
visits AS (
    SELECT lookup_column, by_root, disease, hadm_id, count(*) FILTER (starts_with(code, disease)) > 0 AS found,
        count(*) FILTER (icd_version = 9 AND code IS NULL) AS unconverted
    FROM converted GROUP BY ALL)
SELECT lookup_column, by_root, disease, count(*) FILTER (found) AS n_visits,
    count(*) FILTER (found AND NOT usual) AS n_gained, count(*) FILTER (usual AND NOT found) AS n_lost,
    sum(unconverted)::BIGINT AS n_unconverted
FROM visits
JOIN (SELECT disease, hadm_id, found AS usual FROM visits WHERE lookup_column = 'diagnosis_code' AND by_root)
USING (disease, hadm_id) GROUP BY ALL"""


def disease_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write adult cohorts for the four studied diseases and compare size, deaths, length of stay and medication counts."""
    return compare_diseases(spark, data_dir, new_temp_path(spark, "diseases"))


DISEASE_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{disease}' AS disease, (SELECT count(DISTINCT r) FROM {disease_code_roots_sql(disease)} t(r)) AS n_roots,
        count(*) AS n_visits, count(DISTINCT subject_id) AS n_patients,
        count(*) FILTER (hospital_expire_flag = 1) AS n_deaths,
        avg({STAY_SECONDS_SQL} / 3600) AS mean_los_hours, avg(n_medications) AS mean_medications
    FROM (SELECT DISTINCT subject_id, hadm_id FROM diagnoses_icd WHERE left(icd_code, 3) IN {disease_code_roots_sql(disease)})
    JOIN patients USING (subject_id) LEFT JOIN admissions USING (subject_id, hadm_id)
    LEFT JOIN {MEDICATION_COUNTS_SQL} USING (hadm_id) WHERE anchor_age >= 18"""
    for disease in icd.STUDIED_DISEASES
)


def definition_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the overlap between heart failure visits matched by literal roots, crosswalk code set and ICD-9 conversion."""
    return feasibility.compute_definition_overlap(Hospital(spark, data_dir))


DEFINITION_OVERLAP_SQL = f"""
SELECT by_literal, by_code_set, by_conversion, count(*) AS n_visits FROM (
    SELECT count(*) FILTER (left(icd_code, 3) IN ('I50', '428')) > 0 AS by_literal,
        count(*) FILTER (left(icd_code, 3) IN {disease_code_roots_sql("I50")}) > 0 AS by_code_set,
        count(*) FILTER (starts_with(converted, 'I50')) > 0 AS by_conversion
    FROM {CONVERTED_DIAGNOSES_SQL} GROUP BY hadm_id)
GROUP BY ALL"""


def cohort_size_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate patient and visit counts per ICD-10 root, to assess which diseases are feasible to study."""
    return feasibility.estimate_cohort_sizes(Hospital(spark, data_dir))


def heart_failure_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all raw rows for the heart failure cohort's patients and visits, and return counts per table and patient."""
    return extract_cohort(spark, data_dir, new_temp_path(spark, "extract"))


HEART_FAILURE_EXTRACT_SQL = f"""
WITH cohort AS MATERIALIZED ({HEART_FAILURE_COHORT_SQL}),
marked AS (
    SELECT *, subject_id IN (SELECT subject_id FROM cohort) AS is_study_patient,
        hadm_id IN (SELECT hadm_id FROM cohort) AS is_study_row
    FROM (
        SELECT 'patients' AS table_name, subject_id, NULL::BIGINT AS hadm_id FROM patients
        UNION ALL SELECT 'omr', subject_id, NULL FROM omr
        UNION ALL SELECT 'admissions', subject_id, hadm_id FROM admissions
        UNION ALL SELECT 'diagnoses_icd', subject_id, hadm_id FROM diagnoses_icd
        UNION ALL SELECT 'prescriptions', subject_id, hadm_id FROM prescriptions))
SELECT table_name, subject_id, is_study_patient, count(*) AS n_rows, count(*) FILTER (is_study_row) AS n_study_rows,
    count(DISTINCT hadm_id) AS n_visits
FROM marked WHERE is_study_patient OR is_study_row GROUP BY ALL"""
