"""Three ways to select the visits for a disease and add their features.

* :func:`disease_cohort` expands the disease into a set of ICD-9 and ICD-10 codes.
* :func:`build_icd10_cohort` converts every diagnosis to ICD-10 and then matches the disease.
* :func:`visit_features` takes a literal list of roots and needs no crosswalk.

Each scans the diagnoses once and materializes the selected visits. Prescriptions and readings are then prefiltered
to those visits and their patients before the shuffle, so a rare disease costs little more than the table scans.
"""

from collections.abc import Iterable, Mapping, Sequence
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when, zeroifnull

from cohortspark.clinical import icd
from cohortspark.clinical.visits import (
    adults,
    demographics,
    medication_counts,
    patient_visits_with_diagnosis,
    length_of_stay_hours,
    visits_with_diagnosis,
)
from cohortspark.clinical.vitals import VITALS, add_nearest_vitals, add_standard_vitals
from cohortspark.functions.names import require_columns
from cohortspark.functions.times import days_between
from cohortspark.operators.joins import prefilter_by_keys, salted_join
from cohortspark.operators.selection import drop_missing, select_features
from cohortspark.sources.hospital import Hospital
from cohortspark.sources.schemas import (
    ADMISSIONS_SCHEMA,
    LABELLED_VISITS_SCHEMA,
    PATIENTS_SCHEMA,
    STUDY_RECORDS_SCHEMA,
)
from cohortspark.workspace import materialize

VISIT_KEY = ["subject_id", "hadm_id"]
_VISIT_SOURCES = ["diagnoses", "patients", "admissions", "prescriptions", "readings"]
_ADMISSION_GROUP = [
    *(name for name in ADMISSIONS_SCHEMA.names if name not in VISIT_KEY),
    "los_hours",
]
_READING_GROUP = ["chartdate_x", "bmi", "chartdate_y", "bp_systolic", "bp_diastolic"]
# Columns added by each option that does not affect which rows are in the cohort.
_ADDED_BY = {
    "with_diagnoses": ["n_diagnoses"],
    "with_readings": _READING_GROUP,
    "with_medications": ["n_medications"],
}
COHORT_COLUMNS = [
    *VISIT_KEY,
    *(
        "gender",
        "age",
        "anchor_year",
        "anchor_year_group",
        "dod",
        "yob",
        "min_valid_year",
    ),
    *_ADMISSION_GROUP,
    "n_diagnoses",
    *_READING_GROUP,
    "n_medications",
]


def disease_cohort(
    hospital: Hospital,
    icd_code: str = icd.HEART_FAILURE,
    by_root: bool = True,
    with_demographics: bool = True,
    with_admissions: bool = True,
    with_diagnoses: bool = True,
    with_readings: bool = True,
    with_medications: bool = True,
    direction: str = "nearest",
) -> DataFrame:
    """Return one row per visit diagnosed with the disease, with up to five feature groups.

    Demographics also restrict the cohort to known adults. The other groups never drop a visit and are
    null where there is no matching data. Source tables of disabled groups are not opened.
    """
    if with_readings and not with_admissions:
        raise ValueError(
            "Readings are matched to the admission time, so they need the admission group"
        )
    is_required = dict(
        patients=with_demographics,
        admissions=with_admissions,
        prescriptions=with_medications,
        readings=with_readings,
    )
    hospital.open("crosswalk", "diagnoses", *filter(is_required.get, is_required))
    patients = (
        demographics(adults(select_features(hospital.patients, PATIENTS_SCHEMA.names)))
        if with_demographics
        else None
    )
    has_disease = icd.has_code(
        icd.build_code_sets(hospital.crosswalk, [icd_code], by_root)[icd_code], by_root
    )
    if with_diagnoses:
        cohort = patient_visits_with_diagnosis(hospital.diagnoses, has_disease)
    else:
        cohort = hospital.diagnoses.filter(has_disease).select(*VISIT_KEY).distinct()
    if with_admissions:
        cohort = _join_matching_admission(cohort, hospital.admissions)
    if with_demographics or with_medications or with_readings:
        cohort = materialized = materialize(cohort, "cohort-visits")
    if with_demographics:
        cohort = salted_join(materialized, patients, "subject_id")
    if with_medications:
        cohort = _add_medication_counts(cohort, hospital.prescriptions, materialized)
    if with_readings:
        cohort = add_nearest_vitals(cohort, hospital.readings, direction, materialized)
    return select_features(cohort, COHORT_COLUMNS, strict=False)


class SharedCohorts:
    """Builds and caches the cohorts of one hospital and disease for several runs, each defined by its options.

    Runs that select the same visits share one materialized :func:`disease_cohort` with the union of their feature groups.
    """

    def __init__(self, runs: Iterable[Mapping[str, Any]]) -> None:
        self._runs, self._stored = list(runs), {}
        self._locks = {self._selection(run): Lock() for run in self._runs}

    def build(self, hospital: Hospital, icd_code: str, **options: Any) -> DataFrame:
        """Return the :func:`disease_cohort` for one of the runs. Safe to call concurrently."""
        cache_key = self._selection(options)
        matching_runs = [run for run in self._runs if self._selection(run) == cache_key]
        if len(matching_runs) < 2:
            return disease_cohort(hospital, icd_code, **options)
        with self._locks[cache_key]:
            if cache_key not in self._stored:
                merged_options = options | {
                    flag: any(run.get(flag, True) for run in matching_runs)
                    for flag in _ADDED_BY
                }
                self._stored[cache_key] = materialize(
                    disease_cohort(hospital, icd_code, **merged_options),
                    "shared-cohort",
                )
        cols_to_drop = [
            name
            for flag, names in _ADDED_BY.items()
            if not options.get(flag, True)
            for name in names
        ]
        return self._stored[cache_key].drop(*cols_to_drop)

    @staticmethod
    def _selection(options: Mapping[str, Any]) -> tuple:
        flags = [
            options.get(name, True)
            for name in ("by_root", "with_demographics", "with_admissions")
        ]
        return *flags, options.get("direction", "nearest")


def refresh_cohort(
    cohort: DataFrame,
    changes: DataFrame,
    hospital: Hospital,
    direction: str = "nearest",
) -> DataFrame:
    """Incrementally update a :func:`disease_cohort` from materialized ``changes`` holding one admission per visit.

    Only the affected visits are recomputed. ``outcome`` marks each row as 'changed' or 'kept'.
    """
    cohort = select_features(cohort, COHORT_COLUMNS, strict=False)
    require_columns(cohort, _ADMISSION_GROUP)
    affected = cohort.join(changes, "hadm_id", "left_semi").withColumn(
        "_before", struct(*cohort.columns)
    )
    updated = _join_matching_admission(
        affected.drop(*_ADMISSION_GROUP, *_READING_GROUP), changes
    )
    if set(_READING_GROUP) <= set(cohort.columns):
        materialized = materialize(updated, "renewed-visits")
        updated = add_nearest_vitals(
            materialized, hospital.readings, direction, materialized
        )
    outcome = when(struct(*cohort.columns) == col("_before"), "kept").otherwise(
        "changed"
    )
    unaffected = cohort.join(changes, "hadm_id", "left_anti").withColumn(
        "outcome", lit("kept")
    )
    return updated.select(*cohort.columns, outcome.alias("outcome")).unionByName(
        unaffected
    )


def build_icd10_cohort(
    hospital: Hospital, disease: str = icd.HEART_FAILURE, filter_deaths: bool = True
) -> DataFrame:
    """Return the admissions with a diagnosis whose ICD-10 root contains a match for the regex ``disease``.

    Adds ``los_hours`` in whole hours and ``n_diagnoses``. With ``filter_deaths``, only visits that the
    patient is known to have survived are kept.
    """
    has_disease = icd.build_icd10_conditions(hospital.crosswalk, [disease])[disease]
    admissions = hospital.admissions.select("*", length_of_stay_hours(whole=True))
    if filter_deaths:
        admissions = admissions.filter(col("hospital_expire_flag") == 0)
    return admissions.join(
        visits_with_diagnosis(hospital.diagnoses, has_disease), "hadm_id"
    )


def add_patient_info(
    visits: DataFrame, patients: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Join demographics onto the visits, keeping only adults with a non-null ``min_valid_year``.

    If ``visits`` is expensive to compute, pass the materialized table that its patients come from as ``stored``.
    """
    eligible_patients = drop_missing(demographics(adults(patients)), "min_valid_year")
    return salted_join(visits, eligible_patients, "subject_id", stored=stored)


def study_cohort(
    hospital: Hospital,
    disease: str = icd.HEART_FAILURE,
    filter_deaths: bool = False,
    direction: str = "nearest",
) -> DataFrame:
    """Return the adult visits from :func:`build_icd10_cohort` that have vitals, with the outcome study columns."""
    hospital.open("crosswalk", *_VISIT_SOURCES)
    materialized = materialize(
        build_icd10_cohort(hospital, disease, filter_deaths), "cohort-visits"
    )
    visits = (
        add_patient_info(materialized, hospital.patients)
        .transform(_add_medication_counts, hospital.prescriptions, materialized)
        .withColumn("presc_meds", zeroifnull("n_medications"))
        .withColumnsRenamed({"race": "ethnicity", "n_diagnoses": "comorbs"})
        .transform(add_standard_vitals, hospital.readings, direction, materialized)
    )
    return drop_missing(visits, VITALS).select(
        *(name for name in LABELLED_VISITS_SCHEMA.names if name != "y_label")
    )


def visit_features(
    hospital: Hospital, roots: Sequence[str] = icd.HEART_FAILURE_ROOTS
) -> DataFrame:
    """Build the unencoded training table of visits matching any of the roots. Features with no source row are null."""
    hospital.open(*_VISIT_SOURCES)
    diagnosed_visits = visits_with_diagnosis(hospital.diagnoses, icd.has_code(roots))
    materialized = materialize(
        diagnosed_visits.join(hospital.admissions, "hadm_id", "left"), "cohort-visits"
    )
    return (
        materialized.withColumn(
            "los_days", days_between(col("admittime"), col("dischtime"))
        )
        .transform(salted_join, hospital.patients, "subject_id", "left", materialized)
        .transform(_add_medication_counts, hospital.prescriptions, materialized)
        .transform(add_nearest_vitals, hospital.readings, stored=materialized)
        .select(
            "hadm_id",
            *(name for name in STUDY_RECORDS_SCHEMA.names if name != "record_id"),
        )
    )


def _add_medication_counts(
    visits: DataFrame, prescriptions: DataFrame, stored: DataFrame
) -> DataFrame:
    return visits.join(
        medication_counts(prefilter_by_keys(prescriptions, stored, ["hadm_id"])),
        "hadm_id",
        "left",
    )


def _join_matching_admission(visits: DataFrame, admissions: DataFrame) -> DataFrame:
    """Left-join the admissions on both ``hadm_id`` and ``subject_id``.

    ``subject_id`` uses a range predicate so that Spark partitions by ``hadm_id`` alone, as it does for the counts.
    """
    stays = select_features(admissions, ADMISSIONS_SCHEMA.names).select(
        "*", length_of_stay_hours()
    )
    stays = stays.withColumnsRenamed({"hadm_id": "_visit", "subject_id": "_patient"})
    same_patient = col("subject_id").between(col("_patient"), col("_patient"))
    return visits.join(
        stays, (col("hadm_id") == col("_visit")) & same_patient, "left"
    ).drop("_visit", "_patient")
