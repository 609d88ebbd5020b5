"""Study feasibility reports: cohort sizes and their sensitivity to the cohort definition.

Each report covers all diseases, gaps or definitions in a single pass over the diagnoses.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    isnotnull,
    lit,
    struct,
)

from cohortspark.clinical import icd
from cohortspark.clinical.cohorts import VISIT_KEY
from cohortspark.clinical.labels import readmitted_within, build_visit_histories
from cohortspark.clinical.visits import adults, medication_counts, length_of_stay_hours
from cohortspark.operators.joins import salted_join
from cohortspark.sources.hospital import Hospital
from cohortspark.sources.schemas import DEATH_FLAG
from cohortspark.workspace import materialize, create_small_table

DEFAULT_READMISSION_GAPS = (7, 14, 30)

# 2^14 registers give a standard error of 0.8%, and near-exact counts up to about 1,500.
_HLL_PRECISION_BITS = 14


def disease_visits(
    hospital: Hospital, roots_by_disease: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the adult visits for each ``disease``, with age, length of stay, death flag and medication count."""
    stays = hospital.admissions.select(
        *VISIT_KEY, "admittime", "dischtime", DEATH_FLAG, length_of_stay_hours()
    )
    patients = adults(hospital.patients).select("subject_id", "gender", "anchor_age")
    return (
        icd.tag_diseases(
            hospital.diagnoses,
            {
                disease: icd.has_code(roots)
                for disease, roots in roots_by_disease.items()
            },
        )
        .select("disease", *VISIT_KEY)
        .distinct()
        .join(stays, VISIT_KEY, "left")
        .join(medication_counts(hospital.prescriptions), "hadm_id", "left")
        .transform(salted_join, patients, "subject_id", stored=stays)
    )


def summarize_diseases(
    visits: DataFrame, roots_by_disease: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Aggregate the output of :func:`disease_visits` to one row per disease, including diseases with no visits."""
    totals = visits.groupBy("disease").agg(
        count("*").alias("n_visits"),
        count_distinct("subject_id").alias("n_patients"),
        count_if(col(DEATH_FLAG) == 1).alias("n_deaths"),
        avg("los_hours").alias("mean_los_hours"),
        avg("n_medications").alias("mean_medications"),
    )
    root_counts = [(disease, len(roots)) for disease, roots in roots_by_disease.items()]
    diseases = create_small_table(
        visits.sparkSession, root_counts, "disease string, n_roots long"
    )
    return diseases.join(totals, "disease", "left").fillna(
        0, ["n_visits", "n_patients", "n_deaths"]
    )


def compute_readmission_task_sizes(
    hospital: Hospital,
    diseases: Sequence[str] = icd.STUDIED_DISEASES,
    gaps: Sequence[int] = DEFAULT_READMISSION_GAPS,
) -> DataFrame:
    """Count the cases, controls and redundant visits in each disease's ICD-10 cohort, per readmission gap in days."""
    tagged_diagnoses = icd.tag_diseases(
        hospital.diagnoses, icd.build_icd10_conditions(hospital.crosswalk, diseases)
    )
    cohort_keys = tagged_diagnoses.select("disease", "hadm_id").distinct()
    stays = hospital.admissions.select(*VISIT_KEY, "admittime", "dischtime")
    visits = materialize(stays.join(cohort_keys, "hadm_id"), "disease-visits")

    def count_visit_groups(gap_days: int) -> Column:
        n_cases = count_if(readmitted_within(gap_days))
        return struct(
            lit(gap_days).alias("gap_days"),
            n_cases.alias("n_cases"),
            (count("n_visits") - n_cases).alias("n_controls"),
            F.sum(greatest(col("n_visits") - 2, lit(0))).alias("n_redundant"),
        )

    return (
        build_visit_histories(visits, ["disease", "subject_id"])
        .unionByName(
            create_small_table(hospital.spark, zip(diseases), "disease string"),
            allowMissingColumns=True,
        )
        .groupBy("disease")
        .agg(array(*map(count_visit_groups, gaps)).alias("sizes"))
        .select("disease", inline("sizes"))
    )


def compute_definition_overlap(
    hospital: Hospital,
    disease: str = icd.HEART_FAILURE,
    roots: Sequence[str] = icd.HEART_FAILURE_ROOTS,
) -> DataFrame:
    """Count the diagnosed visits for each combination of the three cohort definitions."""
    definitions = {
        "by_literal": icd.has_code(roots),
        "by_code_set": icd.has_code(
            icd.build_code_sets(hospital.crosswalk, [disease])[disease]
        ),
        "by_conversion": icd.build_icd10_conditions(hospital.crosswalk, [disease])[
            disease
        ],
    }
    return (
        hospital.diagnoses.groupBy("hadm_id")
        .agg(
            *[
                bool_or(condition.eqNullSafe(True)).alias(name)
                for name, condition in definitions.items()
            ]
        )
        .groupBy(*definitions)
        .agg(count("*").alias("n_visits"))
    )


def estimate_cohort_sizes(hospital: Hospital) -> DataFrame:
    """Count diagnoses per ICD-10 root, and estimate distinct patients and visits with HyperLogLog sketches."""

    def estimate_distinct(col_name: str) -> Column:
        # Union the sketch with itself so the estimate depends only on its registers and not on row order.
        sketch = hll_sketch_agg(col_name, _HLL_PRECISION_BITS)
        return hll_sketch_estimate(hll_union(sketch, sketch))

    return (
        icd.standardize_codes(hospital.diagnoses, hospital.crosswalk)
        .filter(isnotnull("root"))
        .groupBy("root")
        .agg(
            count("*").alias("n_diagnoses"),
            estimate_distinct("subject_id").alias("approx_patients"),
            estimate_distinct("hadm_id").alias("approx_visits"),
        )
    )
