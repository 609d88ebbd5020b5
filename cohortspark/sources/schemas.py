"""Explicit schemas. Schema inference would turn the code ``0389`` into 389 and costs an extra pass over the data."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_STRING = StringType()
_TIMESTAMP = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


PATIENTS_SCHEMA = _build_schema(
    subject_id=_ID,
    gender=_STRING,
    anchor_age=_INT,
    anchor_year=_INT,
    anchor_year_group=_STRING,
    dod=DateType(),
)
ADMISSIONS_SCHEMA = _build_schema(
    hadm_id=_ID,
    subject_id=_ID,
    admittime=_TIMESTAMP,
    dischtime=_TIMESTAMP,
    admission_type=_STRING,
    admission_location=_STRING,
    discharge_location=_STRING,
    insurance=_STRING,
    marital_status=_STRING,
    race=_STRING,
    hospital_expire_flag=_INT,
)
DIAGNOSES_SCHEMA = _build_schema(
    subject_id=_ID, hadm_id=_ID, seq_num=_INT, icd_code=_STRING, icd_version=_INT
)
PRESCRIPTIONS_SCHEMA = _build_schema(
    subject_id=_ID,
    hadm_id=_ID,
    starttime=_TIMESTAMP,
    stoptime=_TIMESTAMP,
    drug=_STRING,
    dose_val_rx=_STRING,
    dose_unit_rx=_STRING,
    route=_STRING,
    instructions=_STRING,
)
READINGS_SCHEMA = _build_schema(
    subject_id=_ID, chartdate=_TIMESTAMP, result_name=_STRING, result_value=_STRING
)
DELIVERED_LINES_SCHEMA = _build_schema(
    file_name=_STRING, line_no=_ID, line_text=_STRING
)
CROSSWALK_SCHEMA = _build_schema(
    line_no=_ID,
    diagnosis_code=_STRING,
    diagnosis_description=_STRING,
    icd9cm=_STRING,
    icd10cm=_STRING,
)
VOCABULARY_SCHEMA = _build_schema(
    vocabulary=_STRING,
    source_value=_STRING,
    omop_concept_id=_ID,
    omop_concept_name=_STRING,
)
STUDY_RECORDS_SCHEMA = _build_schema(
    record_id=_ID,
    anchor_age=_INT,
    gender=_STRING,
    bmi=_DOUBLE,
    bp_systolic=_DOUBLE,
    bp_diastolic=_DOUBLE,
    n_medications=_INT,
    n_diagnoses=_INT,
    admission_type=_STRING,
    admission_location=_STRING,
    los_days=_DOUBLE,
    hospital_expire_flag=_INT,
)
LABELLED_VISITS_SCHEMA = _build_schema(
    hadm_id=_ID,
    subject_id=_ID,
    admittime=_TIMESTAMP,
    dischtime=_TIMESTAMP,
    los_hours=LongType(),
    admission_type=_STRING,
    admission_location=_STRING,
    discharge_location=_STRING,
    insurance=_STRING,
    ethnicity=_STRING,
    marital_status=_STRING,
    hospital_expire_flag=_INT,
    anchor_year=_INT,
    anchor_age=_INT,
    yob=_INT,
    min_valid_year=_INT,
    dod=DateType(),
    gender=_STRING,
    age=_INT,
    comorbs=LongType(),
    bmi=_DOUBLE,
    bp_systolic=LongType(),
    bp_diastolic=LongType(),
    presc_meds=LongType(),
    y_label=_INT,
)

TABLE_SCHEMAS = {
    "patients": PATIENTS_SCHEMA,
    "admissions": ADMISSIONS_SCHEMA,
    "diagnoses_icd": DIAGNOSES_SCHEMA,
    "prescriptions": PRESCRIPTIONS_SCHEMA,
    "omr": READINGS_SCHEMA,
    "admission_lines": DELIVERED_LINES_SCHEMA,
    "icd_crosswalk": CROSSWALK_SCHEMA,
    "concept_vocabulary": VOCABULARY_SCHEMA,
    "train_records": STUDY_RECORDS_SCHEMA,
    "holdout_records": STUDY_RECORDS_SCHEMA,
    "synthetic_records": STUDY_RECORDS_SCHEMA,
}

# Per table, maps a schema column to the alias it may have in the source data.
COLUMN_ALIASES = {
    "admissions": {"race": "ethnicity"},
    "icd_crosswalk": {"line_no": "ordinal"},
}

# Column roles shared by study records and the visit feature table.
STUDY_NUMERIC_COLUMNS = (
    "anchor_age",
    "bmi",
    "bp_systolic",
    "bp_diastolic",
    "n_medications",
    "n_diagnoses",
    "los_days",
)
STUDY_CATEGORICAL_COLUMNS = ("gender", "admission_type", "admission_location")
DEATH_FLAG = "hospital_expire_flag"
