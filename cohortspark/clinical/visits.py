"""Patient- and visit-level transformations shared by the cohort builders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnull,
    struct,
    substring,
    try_add,
    try_subtract,
    when,
)

from cohortspark.functions.numbers import is_full_match
from cohortspark.functions.times import hours_between, whole_hours_between
from cohortspark.operators.counts import count_by

ADULT_AGE = 18
# The last actual calendar year covered by the date-shifted records.
LAST_RECORDED_YEAR = 2019


def adults(patients: DataFrame) -> DataFrame:
    """Filter to patients who are adults in their anchor year."""
    return patients.filter(col("anchor_age") >= ADULT_AGE)


def year_of_birth() -> Column:
    return try_subtract("anchor_year", "anchor_age")


def demographics(patients: DataFrame) -> DataFrame:
    """Add ``age``, ``yob`` (year of birth) and ``min_valid_year`` (the shifted year in which records end)."""
    group_end_year = substring("anchor_year_group", -4, 4)
    years_remaining = LAST_RECORDED_YEAR - when(
        is_full_match(group_end_year, "[0-9]{4}"), group_end_year.try_cast("int")
    )
    return patients.withColumns(
        {
            "yob": year_of_birth(),
            "min_valid_year": try_add("anchor_year", years_remaining),
            "age": col("anchor_age"),
        }
    )


def length_of_stay_hours(whole: bool = False) -> Column:
    """Return the length of stay as ``los_hours``. It is negative if the recorded discharge precedes the admission."""
    duration_fn = whole_hours_between if whole else hours_between
    return duration_fn(col("admittime"), col("dischtime")).alias("los_hours")


def count_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Count the diagnoses with a ``seq_num`` per visit as ``n_diagnoses``, including duplicates."""
    return count_by(diagnoses, "hadm_id", "n_diagnoses", counted="seq_num")


def medication_counts(prescriptions: DataFrame) -> DataFrame:
    """Count prescriptions per visit as ``n_medications``, including duplicates. Visits with none are omitted."""
    return count_by(prescriptions.select("hadm_id"), "hadm_id", "n_medications")


def get_main_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Return each visit's ``main_diagnosis``: its first code ordered by ``seq_num``, then ``icd_code``, nulls last."""
    sort_keys = [
        key for name in ("seq_num", "icd_code") for key in (isnull(name), name)
    ]
    return diagnoses.groupBy("hadm_id").agg(
        F.min(struct(*sort_keys))["icd_code"].alias("main_diagnosis")
    )


def visits_with_diagnosis(diagnoses: DataFrame, condition: Column) -> DataFrame:
    """Return ``hadm_id`` and ``n_diagnoses`` for visits with a diagnosis matching ``condition``, in a single pass."""
    return (
        diagnoses.groupBy("hadm_id")
        .agg(
            bool_or(condition).alias("qualifies"), count("seq_num").alias("n_diagnoses")
        )
        .filter("qualifies")
        .drop("qualifies")
    )


def patient_visits_with_diagnosis(diagnoses: DataFrame, condition: Column) -> DataFrame:
    """Like :func:`visits_with_diagnosis`, but with one row per visit and ``subject_id`` that has a matching diagnosis."""
    per_patient = diagnoses.groupBy("subject_id", "hadm_id").agg(
        bool_or(condition).alias("qualifies"), count("seq_num").alias("n_diagnoses")
    )
    per_visit = per_patient.withColumn(
        "n_diagnoses", F.sum("n_diagnoses").over(Window.partitionBy("hadm_id"))
    )
    return per_visit.filter("qualifies").drop("qualifies")
