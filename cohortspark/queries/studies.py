"""Mortality and readmission labels, and end-to-end experiments from raw tables to evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession

from cohortspark.clinical import feasibility
from cohortspark.clinical.cohorts import disease_cohort
from cohortspark.clinical.labels import label_readmissions
from cohortspark.plans.code_mortality import run_code_mortality
from cohortspark.plans.experiments import (
    compare_feature_groups,
    predict_mortality,
    run_matrix_experiment,
)
from cohortspark.plans.similar_visits import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    run_similar_visits,
)
from cohortspark.plans.studies import run_study
from cohortspark.plans.validation import validate_externally
from cohortspark.queries.cohorts import STUDY_COHORT_SQL, VISIT_FEATURE_TABLE_SQL
from cohortspark.queries.sql_parts import (
    CONVERTED_DIAGNOSES_SQL,
    readmission_groups_sql,
)
from cohortspark.sources.hospital import Hospital, table_path
from cohortspark.sources.schemas import DEATH_FLAG
from cohortspark.workspace import new_temp_path

_STAY_COLUMNS = ("hadm_id", "subject_id", "admittime", "dischtime")


def mortality_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the study cohort's confirmed deaths and controls to CSV and read them back."""
    groups_df = run_study(
        spark, data_dir, new_temp_path(spark, "study"), "mortality", tune=False
    )
    return groups_df.select(
        *_STAY_COLUMNS,
        "los_hours",
        "discharge_location",
        "ethnicity",
        DEATH_FLAG,
        "dod",
        "bmi",
        "y_label",
    )


MORTALITY_GROUPS_SQL = f"""
SELECT hadm_id, subject_id, admittime, dischtime, los_hours, nullif(discharge_location, '') AS discharge_location,
    nullif(ethnicity, '') AS ethnicity, hospital_expire_flag, dod, bmi,
    CASE WHEN hospital_expire_flag = 1 AND dod IS NOT NULL THEN 1
        WHEN hospital_expire_flag = 0 OR dod IS NULL THEN 0 END AS y_label
FROM ({STUDY_COHORT_SQL}) WHERE y_label IS NOT NULL"""


def readmission_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the study cohort's visits by 14-day readmission group as CSV, and list them as read back."""
    groups_df = run_study(
        spark, data_dir, new_temp_path(spark, "study"), "readmission", tune=False
    )
    return groups_df.select(*_STAY_COLUMNS, "los_hours", "visit_group", "y_label")


READMISSION_GROUPS_SQL = f"""
SELECT hadm_id, subject_id, admittime, dischtime, los_hours, visit_group,
    CASE visit_group WHEN 'case' THEN 1 WHEN 'control' THEN 0 END AS y_label
FROM {readmission_groups_sql(f"({STUDY_COHORT_SQL})")}"""


def readmission_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each patient's first visit by 14-day readmission, using all admissions."""
    return label_readmissions(
        Hospital(spark, data_dir).admissions.select(*_STAY_COLUMNS)
    )


READMISSION_LABELS_SQL = f"""
SELECT hadm_id, subject_id, admittime, dischtime, visit_group FROM {readmission_groups_sql("admissions")}"""


def readmission_task_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases, controls and redundant visits for four diseases with 7-, 14- and 30-day readmission windows."""
    return feasibility.compute_readmission_task_sizes(Hospital(spark, data_dir))


READMISSION_TASK_SIZES_SQL = f"""
WITH tasks AS (SELECT disease, unnest([7, 14, 30]) AS gap_days FROM unnest(['I50', 'I25', 'N18', 'J44']) t(disease)),
visits AS (
    SELECT * FROM admissions
    JOIN (SELECT DISTINCT hadm_id, left(converted, 3) AS disease FROM {CONVERTED_DIAGNOSES_SQL}) USING (hadm_id)
    JOIN tasks USING (disease))
SELECT disease, gap_days, count(*) FILTER (visit_group = 'case') AS n_cases,
    count(*) FILTER (visit_group = 'control') AS n_controls, count(*) FILTER (visit_group = 'redundant') AS n_redundant
FROM tasks LEFT JOIN {readmission_groups_sql("visits", "gap_days", "disease, gap_days, subject_id")}
USING (disease, gap_days) GROUP BY ALL"""


def mortality_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict in-hospital mortality for the heart failure cohort and report ROC AUC on the test set."""
    return predict_mortality(disease_cohort(Hospital(spark, data_dir)))


def rebalanced_mortality_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict mortality for a class-balanced heart failure cohort and report F1 on the test set."""
    return predict_mortality(disease_cohort(Hospital(spark, data_dir)), rebalance=True)


def mortality_by_feature_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline mortality experiment with a full-code variant and an ablation of each feature group."""
    return compare_feature_groups(
        spark, data_dir, new_temp_path(spark, "feature-groups")
    )


def mortality_at_another_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the hospital's heart failure visits, weighting deaths 5:1, and evaluate on the holdout records."""
    holdout_path = table_path(spark, data_dir, "holdout_records")
    return validate_externally(
        spark,
        data_dir,
        holdout_path,
        new_temp_path(spark, "validation"),
        {"0": 1, "1": 5},
    )


def matrix_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save a feature matrix and split from the raw tables, fit a logistic model and save its ROC AUC."""
    return run_matrix_experiment(
        spark, data_dir, new_temp_path(spark, "matrix-experiment")
    )


def tuned_mortality_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a mortality model's penalty by five-fold cross-validation on balanced visits and test the best model."""
    return run_study(spark, data_dir, new_temp_path(spark, "study"), "mortality")


def tuned_readmission_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a 14-day readmission model's penalty by five-fold cross-validation on balanced visits and test the best model."""
    return run_study(spark, data_dir, new_temp_path(spark, "study"), "readmission")


def mortality_from_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict mortality for each admission from all its diagnosis codes and drug regimens, using a saved vocabulary."""
    return run_code_mortality(spark, data_dir, new_temp_path(spark, "code-mortality"))


def outcomes_of_similar_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict outcomes for heart failure visits from 2160 onward using their five nearest neighbours before 2160."""
    return run_similar_visits(
        spark,
        data_dir,
        new_temp_path(spark, "similar-visits"),
        2160,
        settings='{"n_neighbors": 5}',
    )


_SQUARED_DISTANCE_SQL = " + ".join(
    [
        f"((a.{name} - b.{name}) / coalesce(nullif(deviations.{name}, 0), 1)) ^ 2"
        for name in NUMERIC_FEATURES
    ]
    + [f"if(a.{name} IS DISTINCT FROM b.{name}, 2, 0)" for name in CATEGORICAL_FEATURES]
)
OUTCOMES_OF_SIMILAR_VISITS_SQL = f"""
WITH used AS MATERIALIZED (
    SELECT v.*, main_diagnosis, year(admittime) < 2160 AS is_train
    FROM ({VISIT_FEATURE_TABLE_SQL}) v JOIN admissions USING (hadm_id)
    JOIN (SELECT hadm_id, first(icd_code ORDER BY seq_num, icd_code) AS main_diagnosis FROM diagnoses_icd GROUP BY 1)
    USING (hadm_id)
    WHERE isfinite(los_days + {" + ".join(NUMERIC_FEATURES)}) AND v.hospital_expire_flag IN (0, 1)),
deviations AS (SELECT stddev_pop(COLUMNS({NUMERIC_FEATURES})) FROM used WHERE is_train),
pairs AS MATERIALIZED (
    SELECT a.hadm_id, b.hadm_id AS neighbour_id, sqrt({_SQUARED_DISTANCE_SQL}) AS distance, b.los_days,
        b.hospital_expire_flag AS flag,
        row_number() OVER (PARTITION BY a.hadm_id ORDER BY round(distance, 9), b.hadm_id)::INT AS ordinal
    FROM used a, used b, deviations WHERE b.is_train AND NOT a.is_train QUALIFY ordinal <= 5),
votes AS (SELECT hadm_id, avg(flag) AS probability, avg(los_days) AS predicted_los_days FROM pairs GROUP BY 1),
judged AS (SELECT * FROM votes JOIN used USING (hadm_id))
SELECT hadm_id, ordinal, neighbour_id, distance, probability, predicted_los_days,
    (SELECT avg(sign(p.probability - n.probability) + 1) / 2 FROM judged p, judged n
        WHERE p.hospital_expire_flag > n.hospital_expire_flag) AS roc_auc,
    (SELECT sqrt(avg((predicted_los_days - los_days) ^ 2)) FROM judged) AS rmse
FROM pairs JOIN votes USING (hadm_id)"""
