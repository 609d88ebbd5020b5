"""Selection, counting and profiling queries over the source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from cohortspark.clinical.icd import HEART_FAILURE_ROOTS, ROOT_LENGTH
from cohortspark.functions.numbers import parse_decimal
from cohortspark.operators import counts, selection
from cohortspark.operators.percentiles import (
    approximate_percentiles,
    column_percentiles,
)
from cohortspark.operators.reshape import union_with_label, union_all
from cohortspark.queries.sql_parts import unpivot_numeric_sql
from cohortspark.sources.hospital import read_table
from cohortspark.sources.parquet import write_parquet, write_tables
from cohortspark.sources.schemas import STUDY_NUMERIC_COLUMNS, TABLE_SCHEMAS
from cohortspark.workspace import new_temp_path


def model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the mortality model's columns that exist in the admissions table, in the model's order."""
    columns = [
        "hadm_id",
        "age",
        "bmi",
        "admission_type",
        "admission_location",
        "insurance",
        "race",
    ]
    columns += ["marital_status", "gender", "hospital_expire_flag"]
    return selection.select_features(
        read_table(spark, data_dir, "admissions"), columns, strict=False
    )


MODEL_COLUMNS_SQL = """
SELECT hadm_id, admission_type, admission_location, insurance, race, marital_status, hospital_expire_flag
FROM admissions"""


def complete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training records that contain no null or NaN values."""
    return selection.drop_missing(read_table(spark, data_dir, "train_records"))


COMPLETE_RECORDS_SQL = """
SELECT * FROM train_records
WHERE COLUMNS(*) IS NOT NULL AND NOT (isnan(bmi) OR isnan(bp_systolic) OR isnan(bp_diastolic) OR isnan(los_days))"""


def measurements_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter readings by name prefix, suffix and exact match, write each result and return their union."""
    patterns = {
        "startswith": "BMI",
        "endswith": "(Lbs)",
        "full_match": "Blood Pressure",
    }
    readings_df = read_table(spark, data_dir, "omr")
    tables = {
        match_type: selection.retrieve_values(readings_df, pattern, match_type)
        for match_type, pattern in patterns.items()
    }
    saved_tables = write_tables(tables, new_temp_path(spark, "measurements"))
    return union_all(
        saved_tables[match_type]
        .withColumnRenamed(pattern, "result_value")
        .select(
            lit(pattern).alias("retrieve_string"),
            lit(match_type).alias("match_type"),
            "*",
        )
        for match_type, pattern in patterns.items()
    )


MEASUREMENTS_BY_NAME_SQL = """
SELECT * EXCLUDE (result_name) FROM (
    SELECT 'BMI' AS retrieve_string, 'startswith' AS match_type, * FROM omr WHERE starts_with(result_name, 'BMI')
    UNION ALL SELECT '(Lbs)', 'endswith', * FROM omr WHERE ends_with(result_name, '(Lbs)')
    UNION ALL SELECT 'Blood Pressure', 'full_match', * FROM omr WHERE result_name = 'Blood Pressure')"""


def heart_failure_visit_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct visits with a diagnosis whose ICD root is I50 or 428."""
    diagnoses_df = read_table(spark, data_dir, "diagnoses_icd")
    return selection.find_unique_ids(
        diagnoses_df,
        HEART_FAILURE_ROOTS,
        "icd_code",
        ["subject_id", "hadm_id"],
        ROOT_LENGTH,
    )


HEART_FAILURE_VISIT_IDS_SQL = """
SELECT DISTINCT subject_id, hadm_id FROM diagnoses_icd WHERE left(icd_code, 3) IN ('I50', '428')"""


def first_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all admissions sorted by patient and admission time, and return the first five."""
    sort_columns = ["subject_id", "admittime", "hadm_id"]
    sorted_df = selection.sort_rows(
        read_table(spark, data_dir, "admissions"), sort_columns
    )
    saved_df = write_parquet(sorted_df, new_temp_path(spark, "sorted-admissions"))
    return selection.preview(
        saved_df.select(
            "subject_id", "hadm_id", "admittime", "dischtime", "admission_type"
        ),
        sort_columns,
    )


FIRST_VISITS_SQL = """
SELECT row_number() OVER (ORDER BY subject_id, admittime, hadm_id)::INT AS ordinal,
    subject_id, hadm_id, admittime, dischtime, admission_type
FROM admissions ORDER BY ordinal LIMIT 5"""


def started_orders_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count drug orders with a non-null start time per visit and route."""
    return counts.count_by(
        read_table(spark, data_dir, "prescriptions"),
        ["subject_id", "hadm_id", "route"],
        "n_orders",
    )


STARTED_ORDERS_BY_ROUTE_SQL = """
SELECT subject_id, hadm_id, route, count(starttime) AS n_orders
FROM prescriptions WHERE route IS NOT NULL GROUP BY ALL"""


def target_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per class for three candidate targets, to check for class imbalance before training."""
    targets = ["hospital_expire_flag", "admission_type", "discharge_location"]
    return counts.class_counts(read_table(spark, data_dir, "admissions"), targets)


TARGET_CLASS_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS target, {name}::VARCHAR AS class_value, count(*) AS n_rows, count(*) OVER () AS n_classes,
        (SELECT count(*) FROM admissions WHERE {name} IS NULL) AS n_missing
    FROM admissions WHERE {name} IS NOT NULL GROUP BY {name}"""
    for name in ("hospital_expire_flag", "admission_type", "discharge_location")
)


def drugs_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full contingency table of drug by route, including zero counts."""
    return counts.crosstab(
        read_table(spark, data_dir, "prescriptions"), "drug", "route"
    )


DRUGS_BY_ROUTE_SQL = """
WITH cells AS (
    SELECT drug, route, count(*) AS n FROM prescriptions WHERE drug IS NOT NULL AND route IS NOT NULL GROUP BY ALL)
SELECT drug, route, coalesce(n, 0) AS n_rows
FROM (SELECT DISTINCT drug, unnest((SELECT list(DISTINCT route) FROM cells)) AS route FROM cells)
LEFT JOIN cells USING (drug, route)"""

_PROFILED_TABLES = ("prescriptions", "train_records")


def column_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and non-missing count of each column in a raw table and a study table."""
    return union_with_label(
        {
            name: counts.column_profile(read_table(spark, data_dir, name))
            for name in _PROFILED_TABLES
        },
        "table_name",
    )


COLUMN_PROFILES_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, {ordinal} AS ordinal,
        '{field.dataType.simpleString()}' AS data_type, count(*) AS n_rows,
        count({field.name}) FILTER (typeof({field.name}) <> 'DOUBLE' OR {field.name}::VARCHAR <> 'nan') AS n_filled
    FROM {table}"""
    for table in _PROFILED_TABLES
    for ordinal, field in enumerate(TABLE_SCHEMAS[table], start=1)
)


def study_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles for each numeric column of the training records."""
    return column_percentiles(
        read_table(spark, data_dir, "train_records"), STUDY_NUMERIC_COLUMNS
    )


STUDY_PERCENTILES_SQL = f"""
SELECT feature, unnest([1, 2, 10, 25, 50]) AS percentile, count(*) AS n_values,
    unnest(quantile_cont(x, [0.01, 0.02, 0.1, 0.25, 0.5])) AS percentile_value
FROM {unpivot_numeric_sql("train_records")} GROUP BY feature"""


def reading_percentile_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles for each type of numeric outpatient reading."""
    readings_df = read_table(spark, data_dir, "omr").filter(isnotnull("result_name"))
    parsed_df = readings_df.withColumn("number", parse_decimal(col("result_value")))
    return approximate_percentiles(parsed_df, "number", by="result_name")
