"""Build cohorts from a data folder and write them to Parquet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortspark.clinical import cohorts, feasibility, icd
from cohortspark.sources.deliveries import last_deliveries
from cohortspark.sources.hospital import DEFAULT_VERSION, Hospital
from cohortspark.sources.parquet import read_parquet, write_parquet, write_tables
from cohortspark.workspace import materialize


def build_disease_cohort(
    spark: SparkSession,
    data_path: str,
    output_path: str,
    crosswalk_path: str | None = None,
    icd_code: str = icd.HEART_FAILURE,
    by_root: bool = True,
    with_demographics: bool = True,
    with_admissions: bool = True,
    with_diagnoses: bool = True,
    with_readings: bool = True,
    with_medications: bool = True,
    direction: str = "nearest",
) -> DataFrame:
    """Write the cohort of visits diagnosed with a disease, including the selected feature groups."""
    cohort_df = cohorts.disease_cohort(
        Hospital(spark, data_path, crosswalk_path),
        icd_code,
        by_root,
        with_demographics,
        with_admissions,
        with_diagnoses,
        with_readings,
        with_medications,
        direction,
    )
    return write_parquet(cohort_df, output_path)


def refresh_disease_cohort(
    spark: SparkSession,
    data_path: str,
    accepted_path: str,
    cohort_path: str,
    direction: str = "nearest",
) -> DataFrame:
    """Incrementally update a stored disease cohort from ingested deliveries, flagging the changed rows.

    ``direction`` must match the value used to build the cohort. The new version is swapped in only once fully
    written, so an interrupted run is safe to retry.
    """
    cohort_df = read_parquet(spark, cohort_path)
    changes_df = last_deliveries(read_parquet(spark, accepted_path))
    return write_parquet(
        cohorts.refresh_cohort(
            cohort_df, changes_df, Hospital(spark, data_path), direction
        ),
        cohort_path,
    )


def build_study_cohort(
    spark: SparkSession,
    data_path: str,
    output_path: str,
    crosswalk_path: str | None = None,
    disease: str = icd.HEART_FAILURE,
    filter_deaths: bool = False,
    version: str = DEFAULT_VERSION,
) -> DataFrame:
    """Write the adult visits with vitals whose diagnoses match a disease after conversion to ICD-10."""
    hospital = Hospital(spark, data_path, crosswalk_path, version)
    return write_parquet(
        cohorts.study_cohort(hospital, disease, filter_deaths), output_path
    )


def build_visit_features(
    spark: SparkSession,
    data_path: str,
    output_path: str,
    roots: Sequence[str] = icd.HEART_FAILURE_ROOTS,
) -> DataFrame:
    """Write the unencoded training table for visits with a diagnosis under one of the ICD ``roots``."""
    return write_parquet(
        cohorts.visit_features(Hospital(spark, data_path), roots), output_path
    )


def compare_diseases(
    spark: SparkSession,
    data_path: str,
    output_folder: str,
    crosswalk_path: str | None = None,
    diseases: Sequence[str] = icd.STUDIED_DISEASES,
) -> DataFrame:
    """Write each disease's adult visits to ``<disease>.parquet`` and a comparison to ``summary.parquet``."""
    hospital = Hospital(spark, data_path, crosswalk_path)
    code_sets = icd.build_code_sets(hospital.crosswalk, diseases)
    visits_df = materialize(
        feasibility.disease_visits(hospital, code_sets), "disease-visits"
    )
    outputs = {
        disease: visits_df.filter(col("disease") == disease) for disease in diseases
    }
    outputs["summary"] = feasibility.summarize_diseases(visits_df, code_sets)
    return write_tables(outputs, output_folder)["summary"]


def report_feasibility(
    spark: SparkSession,
    data_path: str,
    output_folder: str,
    crosswalk_path: str | None = None,
    diseases: Sequence[str] = icd.STUDIED_DISEASES,
    gaps: Sequence[int] = feasibility.DEFAULT_READMISSION_GAPS,
) -> dict[str, DataFrame]:
    """Write study feasibility reports: cohort sizes, readmission task sizes and unmapped ICD roots."""
    hospital = Hospital(spark, data_path, crosswalk_path)
    reports = {
        "cohort_sizes": feasibility.estimate_cohort_sizes(hospital),
        "readmission_sizes": feasibility.compute_readmission_task_sizes(
            hospital, diseases, gaps
        ),
        "unmapped_roots": icd.unmapped_roots(hospital.diagnoses, hospital.crosswalk),
    }
    return write_tables(reports, output_folder)
