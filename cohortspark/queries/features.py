"""Queries for type conversion, feature engineering, encoding and scaling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat_ws, isnotnull, posexplode, when

from cohortspark.operators import features
from cohortspark.operators.encoding import CategoryIndex, Encoder
from cohortspark.operators.reshape import union_with_label, union_all
from cohortspark.operators.scaling import Scaler, standardize
from cohortspark.plans.experiments import build_feature_matrix
from cohortspark.queries.cohorts import VISIT_FEATURE_TABLE_SQL
from cohortspark.queries.sql_parts import (
    ALL_FINITE_SQL,
    parse_decimal_sql,
    unpivot_numeric_sql,
    nan_to_null_sql,
)
from cohortspark.sources.hospital import read_table
from cohortspark.sources.parquet import write_parquet
from cohortspark.sources.schemas import DEATH_FLAG, STUDY_NUMERIC_COLUMNS
from cohortspark.workspace import new_temp_path


def typed_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly cast four patient columns to string, float, integer and datetime, and write the result to Parquet."""
    column_types = {
        "subject_id": "str",
        "anchor_age": "float",
        "anchor_year": "int",
        "dod": "datetime",
    }
    typed_df = features.cast_columns(
        read_table(spark, data_dir, "patients"), column_types
    )
    return write_parquet(typed_df, new_temp_path(spark, "typed-patients"))


TYPED_PATIENTS_SQL = """
SELECT subject_id::VARCHAR AS subject_id, gender, anchor_age::DOUBLE AS anchor_age,
    anchor_year::BIGINT AS anchor_year, anchor_year_group, dod::TIMESTAMP AS dod
FROM patients"""


def numeric_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each drug order's free-text dose as a number, returning null for non-numeric values."""
    orders = read_table(spark, data_dir, "prescriptions").select(
        "hadm_id", "drug", "dose_val_rx"
    )
    return features.to_numeric(orders.withColumn("dose", col("dose_val_rx")), "dose")


_DOSE_SQL = parse_decimal_sql("dose_val_rx", padding="[[:space:]]")
NUMERIC_DOSES_SQL = (
    f"SELECT hadm_id, drug, dose_val_rx, {_DOSE_SQL} AS dose FROM prescriptions"
)


def stays_as_day_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert admission and discharge timestamps to fractional ordinal days."""
    stays = read_table(spark, data_dir, "admissions").select(
        "hadm_id", "admittime", "dischtime"
    )
    return features.date_to_numeric(stays, ["admittime", "dischtime"])


STAYS_AS_DAY_NUMBERS_SQL = """
SELECT hadm_id, epoch_us(admittime) / 86400e6 + 719163 AS admittime, epoch_us(dischtime) / 86400e6 + 719163 AS dischtime
FROM admissions"""


def derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive sum, difference and product features from column pairs in the training records."""
    records = read_table(spark, data_dir, "train_records")
    derived_df = (
        records.transform(
            features.engineer_feature, "n_medications", "n_diagnoses", "add"
        )
        .transform(features.engineer_feature, "bp_systolic", "bp_diastolic", "subtract")
        .transform(features.engineer_feature, "anchor_age", "bmi", "multiply")
    )
    return derived_df.drop(*(name for name in records.columns if name != "record_id"))


DERIVED_FEATURES_SQL = f"""
SELECT record_id, n_medications::BIGINT + n_diagnoses AS n_medications_add_n_diagnoses,
    {nan_to_null_sql("bp_systolic - bp_diastolic")} AS bp_systolic_subtract_bp_diastolic,
    {nan_to_null_sql("anchor_age * bmi")} AS anchor_age_multiply_bmi
FROM train_records"""


def pressure_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split blood pressure readings on '/' into columns, write them to Parquet, and return one row per part.

    The reading with the most parts determines the number of columns.
    """
    readings = read_table(spark, data_dir, "omr").filter(
        col("result_name").startswith("Blood Pressure")
    )
    wide_df = write_parquet(
        features.expand_feature(readings, "result_value", "/"),
        new_temp_path(spark, "pressures"),
    )
    split_columns = [name for name in wide_df.columns if name not in readings.columns]
    return wide_df.select(
        "subject_id",
        "chartdate",
        when(isnotnull(split_columns[0]), concat_ws("/", *split_columns)).alias(
            "result_value"
        ),
        posexplode(array(*split_columns)).alias("piece_no", "piece"),
    )


PRESSURE_PIECES_SQL = """
WITH used AS (
    SELECT *, string_split(result_value, '/') AS pieces FROM omr WHERE starts_with(result_name, 'Blood Pressure'))
SELECT subject_id, chartdate, result_value, place::INT AS piece_no, pieces[place + 1] AS piece
FROM (SELECT *, unnest(range((SELECT greatest(max(len(pieces)), 1) FROM used))) AS place FROM used)"""


def admission_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode three admission columns, write the result, and return the indicators in long format."""
    admissions = read_table(spark, data_dir, "admissions")
    encoder = Encoder.fit(
        admissions,
        ["admission_type", "admission_location", "marital_status"],
        nan_is_missing=True,
    )
    encoded = encoder.encode(admissions).stored_at(
        new_temp_path(spark, "encoded-admissions")
    )
    return encoded.long_form("hadm_id").select(
        "hadm_id", "feature", "ordinal", "feature_value"
    )


ADMISSION_INDICATORS_SQL = """
WITH cells AS (
    SELECT hadm_id, unnest([1, 2, 3]) AS place,
        unnest(['admission_type', 'admission_location', 'marital_status']) AS source,
        unnest([coalesce(x, 'nan') FOR x IN [admission_type, admission_location, marital_status]]) AS category
    FROM admissions),
features AS (
    SELECT *, row_number() OVER (ORDER BY place, category = 'nan', category)::INT - 1 AS ordinal
    FROM (SELECT DISTINCT place, source, category FROM cells))
SELECT hadm_id, f.source || '_' || f.category AS feature, ordinal, (c.category = f.category)::DOUBLE AS feature_value
FROM cells c JOIN features f USING (place)"""


def standardized_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training records' numeric columns as z-scores, along with the label."""
    records = read_table(spark, data_dir, "train_records").select(
        "record_id", *STUDY_NUMERIC_COLUMNS, DEATH_FLAG
    )
    return standardize(records, STUDY_NUMERIC_COLUMNS)


_Z_SCORES_SQL = ", ".join(f"""CASE WHEN isfinite({name}::DOUBLE) THEN
        ({name} - (SELECT avg({name}) FROM train_records WHERE isfinite({name}::DOUBLE)))
        / (SELECT coalesce(nullif(stddev_pop({name}), 0), 1) FROM train_records WHERE isfinite({name}::DOUBLE))
    END AS {name}""" for name in STUDY_NUMERIC_COLUMNS)
STANDARDIZED_RECORDS_SQL = (
    f"SELECT record_id, {_Z_SCORES_SQL}, hospital_expire_flag FROM train_records"
)


def records_scaled_as_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the holdout and synthetic records and index their admission location.

    The scaler is fitted on the training records only; the category index is fitted on all three tables.
    """
    train = read_table(spark, data_dir, "train_records")
    eval_tables = {
        name: read_table(spark, data_dir, name)
        for name in ("holdout_records", "synthetic_records")
    }
    location_indexer = CategoryIndex.fit(
        union_all([train, *eval_tables.values()]), "admission_location"
    )
    scaled_df = Scaler.fit(train, STUDY_NUMERIC_COLUMNS).transform(
        union_with_label(eval_tables, "table_name")
    )
    indexed_df = location_indexer.transform(scaled_df, "location_index")
    return indexed_df.select(
        "table_name",
        "record_id",
        *STUDY_NUMERIC_COLUMNS,
        col("location_index").cast("int"),
    )


RECORDS_SCALED_AS_TRAIN_SQL = f"""
WITH others AS (
    SELECT 'holdout_records' AS table_name, * FROM holdout_records
    UNION ALL SELECT 'synthetic_records', * FROM synthetic_records),
places AS (
    SELECT admission_location AS place,
        row_number() OVER (ORDER BY admission_location NULLS LAST)::INT - 1 AS location_index
    FROM (SELECT admission_location FROM others UNION SELECT admission_location FROM train_records))
SELECT table_name, record_id, {_Z_SCORES_SQL}, location_index
FROM others JOIN places ON admission_location IS NOT DISTINCT FROM place"""


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the encoded, standardised training matrix for heart failure visits and return it in long format."""
    matrix = build_feature_matrix(
        spark, data_dir, new_temp_path(spark, "feature-matrix")
    )
    return matrix.long_form("hadm_id").select("hadm_id", "feature", "feature_value")


FEATURE_MATRIX_SQL = f"""
WITH visits AS MATERIALIZED ({VISIT_FEATURE_TABLE_SQL}),
complete AS (SELECT * FROM visits WHERE {ALL_FINITE_SQL} AND hospital_expire_flag IS NOT NULL),
cells AS (
    SELECT hadm_id, unnest(['gender', 'admission_type', 'admission_location']) AS source,
        unnest([coalesce(x, 'nan') FOR x IN [gender, admission_type, admission_location]]) AS category
    FROM visits)
SELECT hadm_id, source || '_' || f.category AS feature, (c.category = f.category)::DOUBLE AS feature_value
FROM cells c JOIN (SELECT DISTINCT source, category FROM cells) f USING (source)
WHERE hadm_id IN (SELECT hadm_id FROM complete)
UNION ALL SELECT hadm_id, 'hospital_expire_flag', hospital_expire_flag FROM complete
UNION ALL SELECT hadm_id, feature, (x - avg(x) OVER same) / coalesce(nullif(stddev_pop(x) OVER same, 0), 1)
FROM {unpivot_numeric_sql("complete", "hadm_id")} WINDOW same AS (PARTITION BY feature)"""
