"""Extract a self-contained study dataset from the hospital tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, when

from cohortspark.clinical import icd
from cohortspark.clinical.cohorts import VISIT_KEY, disease_cohort
from cohortspark.operators.key_set import KeySet, filter_by_any_key
from cohortspark.operators.reshape import union_with_label
from cohortspark.plans.ingest import HOSPITAL_TABLES, read_export
from cohortspark.session import map_concurrently
from cohortspark.sources.delimited import is_delimited
from cohortspark.sources.hospital import Hospital, table_path
from cohortspark.sources.layout import HOSPITAL_LAYOUTS, write_clustered
from cohortspark.sources.parquet import read_parquet, write_parquet
from cohortspark.workspace import materialize


def extract_cohort(
    spark: SparkSession,
    data_path: str,
    output_folder: str,
    crosswalk_path: str | None = None,
    icd_code: str = icd.HEART_FAILURE,
    by_root: bool = True,
) -> DataFrame:
    """Write all raw rows for a disease cohort's patients and visits to a standalone data folder.

    The folder contains the crosswalk and the five hospital tables, with values unchanged but clustered for lookups by
    patient or diagnosis code, so any job can run on it in place of the full dataset. It includes cohort patients'
    other visits, as well as rows of a study visit recorded under a different patient. Returns the row, study row and
    visit counts per table and patient, computed from the written files.
    """
    hospital = Hospital(spark, data_path, crosswalk_path)
    options = dict.fromkeys(
        ("with_admissions", "with_diagnoses", "with_readings", "with_medications"),
        False,
    )
    cohort = materialize(
        disease_cohort(hospital, icd_code, by_root, **options).select(*VISIT_KEY),
        "cohort-visits",
    )
    patient_keys, visit_keys = map_concurrently(
        spark, lambda key: KeySet.of(cohort, key), VISIT_KEY
    )

    def extract_table(name: str) -> DataFrame:
        source_path = table_path(spark, data_path, name)
        df = (
            read_export(spark, source_path)
            if is_delimited(source_path)
            else read_parquet(spark, source_path)
        )
        filtered = filter_by_any_key(
            df, [keys for keys in (patient_keys, visit_keys) if keys.key in df.columns]
        )
        return write_clustered(
            filtered, f"{output_folder}/{name}.parquet", HOSPITAL_LAYOUTS[name]
        )

    extracted_tables = dict(
        zip(HOSPITAL_TABLES, map_concurrently(spark, extract_table, HOSPITAL_TABLES))
    )
    write_parquet(hospital.crosswalk, f"{output_folder}/icd_crosswalk.parquet")
    return _summarize_extract(extracted_tables, patient_keys, visit_keys)


def _summarize_extract(
    tables: Mapping[str, DataFrame], patient_keys: KeySet, visit_keys: KeySet
) -> DataFrame:
    def count_by_patient(df: DataFrame) -> DataFrame:
        n_rows = col("count")
        zero = lit(0).cast("long")
        if visit_keys.key not in df.columns:
            return df.groupBy("subject_id").agg(count("*"), zero, zero)
        visit_counts = visit_keys.marked(
            materialize(df.groupBy(*VISIT_KEY).count(), "visit-sizes"), "is_studied"
        )
        n_study_rows = when(col("is_studied"), n_rows).otherwise(zero)
        return visit_counts.groupBy("subject_id").agg(
            F.sum(n_rows), F.sum(n_study_rows), count("hadm_id")
        )

    count_columns = "n_rows", "n_study_rows", "n_visits"
    table_counts = map_concurrently(
        patient_keys.members.sparkSession, count_by_patient, tables.values()
    )
    counts = union_with_label(
        {
            name: df.toDF("subject_id", *count_columns)
            for name, df in zip(tables, table_counts)
        },
        "table_name",
    )
    joined = counts.join(
        patient_keys.members.withColumn("is_member", lit(True)), "subject_id", "left"
    )
    return joined.select(
        "table_name",
        "subject_id",
        isnotnull("is_member").alias("is_study_patient"),
        *count_columns,
    )
