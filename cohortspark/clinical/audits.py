"""Audit how the crosswalk lookup strategy and nearest-reading matching affect a cohort."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from cohortspark.clinical import icd
from cohortspark.clinical.vitals import (
    BMI_PREFIX,
    BLOOD_PRESSURE_NAME,
    add_nearest_vitals,
)
from cohortspark.functions.times import days_between
from cohortspark.operators.features import cast_columns

TIMINGS = ("none", "known", "during_stay", "after_discharge")


def conversion_audit(
    diagnoses: DataFrame,
    crosswalk: DataFrame,
    diseases: Sequence[str] = icd.STUDIED_DISEASES,
) -> DataFrame:
    """Count visits per disease for each ICD-9 lookup strategy: either crosswalk column, by root or by full code.

    ``n_gained`` and ``n_lost`` are relative to the default lookup, and ``n_unconverted`` counts the ICD-9 diagnoses
    that a lookup fails to map. All lookups are evaluated in a single pass over the diagnoses.
    """
    lookups = {
        f"_code_{i}": lookup
        for i, lookup in enumerate(product(icd.LOOKUP_COLUMNS, (True, False)))
    }
    baseline_col, visit_aggs = next(iter(lookups)), []
    for code_col, (lookup_col, by_root) in lookups.items():
        diagnoses = icd.convert_to_icd10(
            diagnoses, crosswalk, by_root, code_col, lookup_col
        )
        disease_flags = array(
            *[count_if(col(code_col).startswith(disease)) > 0 for disease in diseases]
        )
        n_unconverted = count_if((col("icd_version") == 9) & isnull(code_col))
        visit_aggs.append(
            struct(
                disease_flags.alias("found"), n_unconverted.alias("unconverted")
            ).alias(code_col)
        )

    def build_report_row(code_col: str, disease_idx: int) -> Column:
        is_match = col(code_col)["found"][disease_idx]
        is_baseline_match = col(baseline_col)["found"][disease_idx]
        return struct(
            lit(lookups[code_col][0]).alias("lookup_column"),
            lit(lookups[code_col][1]).alias("by_root"),
            lit(diseases[disease_idx]).alias("disease"),
            count_if(is_match).alias("n_visits"),
            count_if(is_match & ~is_baseline_match).alias("n_gained"),
            count_if(~is_match & is_baseline_match).alias("n_lost"),
            zeroifnull(F.sum(col(code_col)["unconverted"])).alias("n_unconverted"),
        )

    report_rows = [
        build_report_row(code_col, i)
        for code_col in lookups
        for i in range(len(diseases))
    ]
    return _build_report(diagnoses.groupBy("hadm_id").agg(*visit_aggs), report_rows)


def reading_leakage(
    admissions: DataFrame,
    readings: DataFrame,
    admission_time_format: str | None = None,
    reading_time_format: str | None = None,
) -> DataFrame:
    """Report how often the nearest BMI and blood pressure readings postdate the admission, and by how much.

    Returns one row per kind and timing, with the visit count and the mean and maximum gap in days. String timestamps
    are parsed as ISO 8601 or with their table's Spark datetime pattern; an unparseable value fails the job.
    """
    stays = admissions.select("subject_id", "admittime", "dischtime")
    stays = cast_columns(
        stays, {"admittime": "datetime", "dischtime": "datetime"}, admission_time_format
    )
    typed_readings = cast_columns(
        readings, {"chartdate": "datetime"}, reading_time_format
    )
    matched = add_nearest_vitals(
        stays, typed_readings.withColumn("result_value", lit(""))
    )

    def build_report_row(kind: str, date: Column, timing: str) -> Column:
        base_cases = when(date.isNull(), "none").when(date <= col("admittime"), "known")
        has_timing = (
            base_cases.when(date > col("dischtime"), "after_discharge").otherwise(
                "during_stay"
            )
            == timing
        )
        gap_days = when(has_timing, F.abs(days_between(col("admittime"), date)))
        return struct(
            lit(kind).alias("kind"),
            lit(timing).alias("timing"),
            count_if(has_timing).alias("n_visits"),
            avg(gap_days).alias("mean_gap_days"),
            F.max(gap_days).alias("max_gap_days"),
        )

    dates = {BMI_PREFIX: col("chartdate_x"), BLOOD_PRESSURE_NAME: col("chartdate_y")}
    return _build_report(
        matched,
        [
            build_report_row(kind, date, timing)
            for kind, date in dates.items()
            for timing in TIMINGS
        ],
    )


def _build_report(df: DataFrame, report_rows: Sequence[Column]) -> DataFrame:
    """Return one row per struct of aggregate expressions, even if ``df`` is empty."""
    return df.agg(array(*report_rows).alias("lines")).select(inline("lines"))
