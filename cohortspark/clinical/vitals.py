"""Extract BMI and blood pressure from outpatient readings.

A visit's reading is selected by time alone and parsed afterwards, so an unparseable value yields null instead of
falling back to the next closest reading. Same-day ties are broken by the lexicographically smallest value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, isnotnull, isnull, split, when

from cohortspark.functions.numbers import INTEGER_PATTERN, is_full_match, parse_decimal
from cohortspark.operators.asof import MatchSpec, match_in_time
from cohortspark.operators.selection import name_matches

BMI_PREFIX = "BMI"
BMI_NAME = "BMI (kg/m2)"
BLOOD_PRESSURE_NAME = "Blood Pressure"
VITALS = ("bmi", "bp_systolic", "bp_diastolic")


def filter_vital_readings(
    readings: DataFrame, standard_only: bool = False
) -> DataFrame:
    """Filter to BMI and blood pressure readings and add their ``kind``, 'bmi' or 'bp'.

    With ``standard_only``, only the two standard result names match; otherwise their variants match too.
    """
    result_name = col("result_name")
    match_type = "full_match" if standard_only else "startswith"
    is_bmi = name_matches(
        result_name, BMI_NAME if standard_only else BMI_PREFIX, match_type
    )
    is_bp = name_matches(result_name, BLOOD_PRESSURE_NAME, match_type)
    return readings.filter(is_bmi | is_bp).withColumn(
        "kind", when(is_bmi, "bmi").otherwise("bp")
    )


def parse_vitals(readings: DataFrame) -> DataFrame:
    """Parse the output of :func:`filter_vital_readings` into numeric columns, flagging invalid rows in ``problem``."""
    raw_value = col("result_value")
    is_bmi = col("kind") == "bmi"
    parsed_cols = {
        "bmi": when(is_bmi, parse_decimal(raw_value)),
        "bp_systolic": when(~is_bmi, _parse_blood_pressure(raw_value, 0)),
        "bp_diastolic": when(~is_bmi, _parse_blood_pressure(raw_value, 1)),
    }
    is_parsed = isnotnull("bmi") | (
        isnotnull("bp_systolic") & isnotnull("bp_diastolic")
    )
    error_reason = when(isnull("chartdate"), "no date").when(
        ~is_parsed, "unreadable value"
    )
    return (
        filter_vital_readings(readings)
        .withColumns(parsed_cols)
        .withColumn("problem", error_reason)
    )


def add_nearest_vitals(
    visits: DataFrame,
    readings: DataFrame,
    direction: str = "nearest",
    stored: DataFrame | None = None,
) -> DataFrame:
    """Add the BMI and blood pressure readings closest to admission, accepting any result name variant.

    Their dates are ``chartdate_x`` and ``chartdate_y`` respectively. The nearest reading may postdate the
    visit; use ``direction="backward"`` to avoid leaking future data into model features. If ``visits`` is a
    cohort, pass the materialized table of its patients and times as ``stored`` so only their readings are shuffled.
    """
    return with_parsed_vitals(
        _match_readings(visits, filter_vital_readings(readings), direction, stored)
    )


def with_parsed_vitals(matched: DataFrame) -> DataFrame:
    """Replace the matched reading structs ``_bmi`` and ``_bp`` with their dates and parsed values."""
    raw_bp = col("_bp.result_value")
    return matched.withColumns(
        {
            "chartdate_x": col("_bmi.chartdate"),
            "bmi": parse_decimal(col("_bmi.result_value")),
            "chartdate_y": col("_bp.chartdate"),
            "bp_systolic": _parse_blood_pressure(raw_bp, 0),
            "bp_diastolic": _parse_blood_pressure(raw_bp, 1),
        }
    ).drop("_bmi", "_bp")


def add_standard_vitals(
    visits: DataFrame,
    readings: DataFrame,
    direction: str = "nearest",
    stored: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`add_nearest_vitals`, but accept only standard names and require blood pressure to be two integers."""
    matched = _match_readings(
        visits, filter_vital_readings(readings, standard_only=True), direction, stored
    )
    raw_bp = col("_bp.result_value")
    bp_parts = when(
        is_full_match(raw_bp, f" *{INTEGER_PATTERN} */ *{INTEGER_PATTERN} *"),
        split(raw_bp, "/"),
    )
    return matched.withColumns(
        {
            "bmi": parse_decimal(col("_bmi.result_value")),
            "bp_systolic": get(bp_parts, 0).try_cast("bigint"),
            "bp_diastolic": get(bp_parts, 1).try_cast("bigint"),
        }
    ).drop("_bmi", "_bp")


def _match_readings(
    visits: DataFrame, readings: DataFrame, direction: str, stored: DataFrame | None
) -> DataFrame:
    return match_in_time(
        visits,
        readings.select("subject_id", "kind", "chartdate", "result_value"),
        "admittime",
        "chartdate",
        {"_bmi": MatchSpec(direction, "bmi"), "_bp": MatchSpec(direction, "bp")},
        on="subject_id",
        series="kind",
        left_source=stored,
    )


def _parse_blood_pressure(raw_value: Column, index: int) -> Column:
    return parse_decimal(get(split(raw_value, "/"), index))
