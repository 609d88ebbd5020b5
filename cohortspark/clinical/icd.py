"""ICD-9 and ICD-10 diagnosis codes, and the crosswalk between them.

Code comparisons are exact: they are case- and whitespace-sensitive, and null never matches.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    min_by,
    rlike,
    substring,
    when,
)

from cohortspark.functions.lookup import literal_array
from cohortspark.functions.names import col, require_columns
from cohortspark.operators.selection import matches_any_code
from cohortspark.workspace import prepare_lookup_table

ROOT_LENGTH = 3
# ICD-10 roots of heart failure, coronary artery disease, chronic kidney disease and obstructive lung disease.
STUDIED_DISEASES = ("I50", "I25", "N18", "J44")
HEART_FAILURE = "I50"
# The ICD-10 and ICD-9 roots of heart failure.
HEART_FAILURE_ROOTS = ("I50", "428")
# Crosswalk columns that can serve as the ICD-9 lookup key; the first is the default.
LOOKUP_COLUMNS = ("diagnosis_code", "icd9cm")


def root(code: Column | str) -> Column:
    return substring(code, 1, ROOT_LENGTH)


def build_code_sets(
    crosswalk: DataFrame, diseases: Sequence[str], by_root: bool = True
) -> dict[str, list[str]]:
    """Map each disease to the ICD-9 and ICD-10 codes of the crosswalk rows whose ICD-10 code starts with it.

    With ``by_root``, all codes are first truncated to their roots, so a longer disease code matches nothing.
    """
    icd9_code, icd10_code = (
        _code_or_root(name, by_root) for name in ("icd9cm", "icd10cm")
    )
    codes_df = crosswalk.withColumn("code", explode(array(icd9_code, icd10_code)))
    return _collect_codes_by_disease(
        codes_df, diseases, icd10_code.startswith(F.col("disease"))
    )


def has_code(codes: Sequence[str], by_root: bool = True) -> Column:
    """Return whether a diagnosis has one of the codes, regardless of ICD version."""
    return matches_any_code(F.col("icd_code"), codes, ROOT_LENGTH if by_root else 0)


def build_icd10_conditions(
    crosswalk: DataFrame, diseases: Sequence[str]
) -> dict[str, Column]:
    """Map each disease regex to a predicate for diagnoses whose :func:`standardize_codes` root contains a match.

    Searching the crosswalk instead of converting the diagnoses avoids a join on the full diagnoses table.
    """
    codes_df = _deduplicate_crosswalk(crosswalk, "diagnosis_code").withColumnRenamed(
        "listed_code", "code"
    )
    icd9_roots = _collect_codes_by_disease(
        codes_df, diseases, rlike(root("target_code"), "disease")
    )
    is_icd9 = F.col("icd_version") == 9
    return {
        disease: when(is_icd9, has_code(roots)).otherwise(
            root("icd_code").rlike(disease)
        )
        for disease, roots in icd9_roots.items()
    }


def tag_diseases(diagnoses: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Return one row per diagnosis and ``disease`` whose condition it satisfies."""
    matched_diseases = array(
        *[when(condition, disease) for disease, condition in conditions.items()]
    )
    return diagnoses.withColumn("disease", explode(matched_diseases)).filter(
        isnotnull("disease")
    )


def convert_to_icd10(
    diagnoses: DataFrame,
    crosswalk: DataFrame,
    by_root: bool = True,
    output: str = "root_icd10_convert",
    code_column: str = "diagnosis_code",
) -> DataFrame:
    """Add the ICD-10 equivalent of each code, looking up ICD-9 codes by root or by full code.

    Other codes pass through unchanged. The first crosswalk row for a code is used, and unmapped codes become null.
    """
    lookup_df = prepare_lookup_table(_deduplicate_crosswalk(crosswalk, code_column))
    joined = diagnoses.join(
        lookup_df, _code_or_root("icd_code", by_root) == F.col("listed_code"), "left"
    )
    converted = when(F.col("icd_version") == 9, F.col("target_code")).otherwise(
        F.col("icd_code")
    )
    return joined.withColumn(output, converted).drop("listed_code", "target_code")


def standardize_codes(
    diagnoses: DataFrame,
    crosswalk: DataFrame,
    by_root: bool = True,
    code_column: str = "diagnosis_code",
) -> DataFrame:
    """Add ``root_icd10_convert`` and its ``root``. ICD-9 codes are looked up in the crosswalk's ``code_column``."""
    converted = convert_to_icd10(diagnoses, crosswalk, by_root, code_column=code_column)
    return converted.withColumn("root", root("root_icd10_convert"))


def unmapped_roots(diagnoses: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Report ICD-9 roots with no ICD-10 mapping, with the reason and counts of affected diagnoses, visits and codes."""
    lookup_df = prepare_lookup_table(
        _deduplicate_crosswalk(crosswalk, "diagnosis_code")
    )
    return (
        diagnoses.filter((F.col("icd_version") == 9) & isnotnull("icd_code"))
        .withColumn("icd9_root", root("icd_code"))
        .join(lookup_df, F.col("icd9_root") == F.col("listed_code"), "left")
        .filter(isnull("target_code"))
        .groupBy(
            "icd9_root",
            when(isnull("listed_code"), "not_listed")
            .otherwise("no_target")
            .alias("reason"),
        )
        .agg(
            count("*").alias("n_diagnoses"),
            count_distinct("hadm_id").alias("n_visits"),
            count_distinct("icd_code").alias("n_codes"),
        )
    )


def _code_or_root(col_name: str, by_root: bool) -> Column:
    return root(col_name) if by_root else F.col(col_name)


def _deduplicate_crosswalk(crosswalk: DataFrame, code_column: str) -> DataFrame:
    require_columns(crosswalk, code_column)
    first_target = min_by("icd10cm", "line_no").alias("target_code")
    return crosswalk.groupBy(col(code_column).alias("listed_code")).agg(first_target)


def _collect_codes_by_disease(
    codes_df: DataFrame, diseases: Sequence[str], condition: Column
) -> dict[str, list[str]]:
    """Collect, per disease, the distinct ``code`` values of rows satisfying ``condition``, a predicate on ``disease``.

    Collecting to the driver is safe: the result is bounded by the ICD code system, regardless of crosswalk size.
    """
    matches = codes_df.withColumn(
        "disease", explode(literal_array(diseases, "string"))
    ).filter(condition)
    rows = matches.select("disease", "code").dropna().distinct().collect()
    return {
        disease: sorted(row.code for row in rows if row.disease == disease)
        for disease in diseases
    }
