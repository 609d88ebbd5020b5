"""DuckDB SQL fragments shared by the queries' ``*_SQL`` constants."""

from cohortspark.sources.schemas import STUDY_NUMERIC_COLUMNS

NUMBERS_SQL = ", ".join(STUDY_NUMERIC_COLUMNS)
ALL_FINITE_SQL = " AND ".join(
    f"isfinite({name}::DOUBLE)" for name in STUDY_NUMERIC_COLUMNS
)
STAY_SECONDS_SQL = "(date_diff('microsecond', admittime, dischtime) / 1e6)"
WHOLE_HOURS_SQL = f"trunc({STAY_SECONDS_SQL} / 3600 + 0.5)::BIGINT"
MIN_VALID_YEAR_SQL = """CASE WHEN regexp_full_match(right(anchor_year_group, 4), '[0-9]{4}')
    THEN anchor_year + 2019 - right(anchor_year_group, 4)::INT END"""
FIRST_MATCHES_SQL = """(
    SELECT diagnosis_code, icd10cm FROM icd_crosswalk
    QUALIFY row_number() OVER (PARTITION BY diagnosis_code ORDER BY line_no) = 1)"""
CONVERTED_DIAGNOSES_SQL = f"""(
    SELECT d.*, CASE WHEN icd_version = 9 THEN icd10cm ELSE icd_code END AS converted
    FROM diagnoses_icd d LEFT JOIN {FIRST_MATCHES_SQL} ON left(icd_code, 3) = diagnosis_code)"""
DIAGNOSIS_COUNTS_SQL = (
    "(SELECT hadm_id, count(seq_num) AS n_diagnoses FROM diagnoses_icd GROUP BY 1)"
)
MEDICATION_COUNTS_SQL = (
    "(SELECT hadm_id, count(*) AS n_medications FROM prescriptions GROUP BY 1)"
)
ANY_BMI_SQL = "starts_with(result_name, 'BMI')"
ANY_PRESSURE_SQL = "starts_with(result_name, 'Blood Pressure')"


def parse_decimal_sql(expr: str, padding: str = " ") -> str:
    pattern = rf"{padding}*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?{padding}*"
    cast_expr = f"TRY_CAST({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def nan_to_null_sql(expr: str) -> str:
    return f"CASE WHEN NOT isnan(({expr})::DOUBLE) THEN {expr} END"


def parse_blood_pressure_sql(expr: str, part_index: int) -> str:
    return parse_decimal_sql(f"string_split({expr}, '/')[{part_index}]")


def disease_code_roots_sql(icd10_prefix: str) -> str:
    return f"(SELECT left(unnest([icd9cm, icd10cm]), 3) FROM icd_crosswalk WHERE starts_with(icd10cm, '{icd10_prefix}'))"


def nearest_reading_sql(name_condition: str) -> str:
    """Build a subquery for each admission's nearest matching reading by ranking all of the patient's readings.

    Admissions without a matching reading are omitted.
    """
    return f"""(
    SELECT hadm_id, chartdate, result_value FROM admissions JOIN omr USING (subject_id)
    WHERE {name_condition} AND chartdate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hadm_id
        ORDER BY abs(date_diff('microsecond', admittime, chartdate)), chartdate, result_value NULLS LAST) = 1)"""


def unpivot_numeric_sql(table: str, passthrough_columns: str = "") -> str:
    """Build a subquery that unpivots the numeric study columns into ``feature`` and ``x``, keeping finite values."""
    selects = [
        f"SELECT '{name}' AS feature, {name}::DOUBLE AS x, {passthrough_columns} FROM {table}"
        for name in STUDY_NUMERIC_COLUMNS
    ]
    return f"(SELECT * FROM ({' UNION ALL '.join(selects)}) WHERE isfinite(x))"


def readmission_groups_sql(
    visits_table: str, gap_days: str = "14", patient_key: str = "subject_id"
) -> str:
    """Build a subquery that adds ``visit_group`` and drops the last visit of each patient with multiple visits."""
    return f"""(
    SELECT * EXCLUDE (place, n, first_end), CASE
        WHEN place > 1 THEN 'redundant'
        WHEN n > 1 AND bool_or(admittime > first_end AND admittime <= first_end + to_days({gap_days}))
            OVER (PARTITION BY {patient_key}) THEN 'case'
        ELSE 'control' END AS visit_group
    FROM (
        SELECT *, row_number() OVER history AS place, first_value(dischtime) OVER history AS first_end,
            count(*) OVER (PARTITION BY {patient_key}) AS n
        FROM {visits_table} WINDOW history AS (PARTITION BY {patient_key} ORDER BY admittime, hadm_id))
    QUALIFY place = 1 OR place < n)"""


def nearest_vitals_sql(condition: str = "true") -> str:
    """Build a subquery for each admission's nearest BMI and blood pressure among readings matching ``condition``."""
    bmi_sql, pressure_sql = (
        nearest_reading_sql(f"{name_condition} AND {condition}")
        for name_condition in (ANY_BMI_SQL, ANY_PRESSURE_SQL)
    )
    return f"""(
    SELECT hadm_id, b.chartdate AS chartdate_x, {parse_decimal_sql("b.result_value")} AS bmi, p.chartdate AS chartdate_y,
        {parse_blood_pressure_sql("p.result_value", 1)} AS bp_systolic, {parse_blood_pressure_sql("p.result_value", 2)} AS bp_diastolic
    FROM {bmi_sql} b FULL JOIN {pressure_sql} p USING (hadm_id))"""


STANDARD_VITALS_SQL = f"""(
    SELECT hadm_id, bmi, pieces[1]::BIGINT AS bp_systolic, pieces[2]::BIGINT AS bp_diastolic FROM (
        SELECT hadm_id, {parse_decimal_sql("b.result_value")} AS bmi,
            CASE WHEN regexp_full_match(p.result_value, ' *[+-]?[0-9]+ */ *[+-]?[0-9]+ *')
                THEN string_split(p.result_value, '/') END AS pieces
        FROM {nearest_reading_sql("result_name = 'BMI (kg/m2)'")} b
        FULL JOIN {nearest_reading_sql("result_name = 'Blood Pressure'")} p USING (hadm_id)))"""
