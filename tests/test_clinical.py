import shutil
from datetime import date, datetime, timedelta

import pandas as pd
import pytest

from cohortspark.clinical import audits, cohorts, feasibility, icd
from cohortspark.clinical.labels import (
    confirmed_death,
    died_in_hospital,
    label_readmissions,
)
from cohortspark.clinical.vitals import add_nearest_vitals, add_standard_vitals
from cohortspark.plans.cohorts import (
    build_study_cohort,
    compare_diseases,
    refresh_disease_cohort,
    report_feasibility,
)
from cohortspark.plans.experiments import build_feature_matrix
from cohortspark.queries.cohorts import cohort_size_estimates
from cohortspark.queries.sql_parts import CONVERTED_DIAGNOSES_SQL, parse_decimal_sql
from cohortspark.queries.tables import reading_percentile_estimates
from cohortspark.sources.hospital import Hospital
from cohortspark.sources.parquet import write_parquet
from cohortspark.sources.schemas import ADMISSIONS_SCHEMA, READINGS_SCHEMA
from tests.support import data_dir, collect_sorted, run_sql, table

# A minimal raw export of synthetic test data.
EXPORT_FILES = {
    "crosswalk.txt": """diagnosis_code diagnosis_description icd9cm icd10cm
428 - 4280 I509
428 - 4281 I501
42822 - 42822 I5022
585 - 5859 NA
585 - 5859 N189""".replace(
        " ", "\t"
    ),
    "hosp/patients.csv": """subject_id,gender,anchor_age,anchor_year,anchor_year_group,dod
1,F,70,2150,2011 - 2013,2150-03-01
2,M,17,2150,2011 - 2013,
3,X,18,2150,unknown,""",
    "hosp/admissions.csv": """subject_id,hadm_id,admittime,dischtime,admission_type,ethnicity,hospital_expire_flag,\
admission_location,discharge_location,insurance,marital_status
1,10,2150-01-10 00:00:00,2150-01-10 02:30:00,URGENT,ASIAN,0,CLINIC REFERRAL,HOME,,
1,11,2150-02-20 00:00:00,2150-03-01 00:00:00,EW EMER.,HISPANIC/LATINO,1,EMERGENCY ROOM,DIED,,
2,20,2150-01-10 00:00:00,,URGENT,,0,,home,,
3,30,2150-01-10 00:00:00,,URGENT,,,,,,""",
    "hosp/diagnoses_icd.csv": """subject_id,hadm_id,seq_num,icd_code,icd_version
1,10,1,42822,9
1,10,,0389,9
1,11,1,I509,10
1,11,1,I509,10
2,20,1,I5022,
3,30,1,4280,10
3,30,2,5859,9
3,11,2,I501,10""",
    "hosp/prescriptions.csv": "subject_id,hadm_id\n1,10\n1,10",
    "hosp/omr.csv": """subject_id,chartdate,result_name,result_value
1,2150-01-01,BMI (kg/m2),24.5
1,2150-01-11,BMI,26
1,2150-01-09,Blood Pressure,120/80""",
}


@pytest.fixture(scope="module")
def hospital(spark, tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("export")
    (export_dir / "hosp").mkdir()
    for file_name, content in EXPORT_FILES.items():
        (export_dir / file_name).write_text(content)
    return Hospital(spark, str(export_dir), str(export_dir / "crosswalk.txt"))


def test_icd_conversion_uses_first_crosswalk_row_even_without_target(hospital):
    by_root_df = icd.standardize_codes(hospital.diagnoses, hospital.crosswalk)
    converted_df = icd.convert_to_icd10(
        by_root_df, hospital.crosswalk, by_root=False, output="whole"
    )
    actual = {
        row.icd_code: (row.root_icd10_convert, row.root, row.whole)
        for row in converted_df.collect()
    }
    assert actual["42822"] == ("I509", "I50", "I5022") and actual["4280"] == (
        "4280",
        "428",
        "4280",
    )
    assert actual["0389"] == actual["5859"] == (None, None, None)
    unmapped_df = icd.unmapped_roots(hospital.diagnoses, hospital.crosswalk)
    assert collect_sorted(unmapped_df) == [
        ("038", "not_listed", 1, 1, 1),
        ("585", "no_target", 1, 1, 1),
    ]


def test_builds_disease_cohort_from_raw_export(hospital):
    cohort_df = cohorts.disease_cohort(hospital)
    columns = (
        "subject_id",
        "hadm_id",
        "min_valid_year",
        "los_hours",
        "n_diagnoses",
        "bmi",
        "n_medications",
    )
    assert collect_sorted(cohort_df.select(*columns)) == [
        (1, 10, 2156, 2.5, 1, 26.0, 2),
        (1, 11, 2156, 216.0, 3, 26.0, None),
        (3, 11, None, None, 3, None, None),
        (3, 30, None, None, 2, None, None),
    ]
    assert (
        cohorts.disease_cohort(hospital, direction="backward")
        .where("hadm_id = 10")
        .first()
        .bmi
        == 24.5
    )
    assert cohorts.disease_cohort(hospital, "I502").isEmpty()


def test_builds_icd10_cohort_with_and_without_deaths(hospital):
    columns = ("hadm_id", "los_hours", "n_diagnoses")
    assert collect_sorted(cohorts.build_icd10_cohort(hospital).select(*columns)) == [
        (10, 3, 1),
        (20, None, 1),
    ]
    with_deaths_df = cohorts.build_icd10_cohort(hospital, filter_deaths=False)
    assert collect_sorted(with_deaths_df.select(*columns)) == [
        (10, 3, 1),
        (11, 216, 3),
        (20, None, 1),
    ]


def test_icd9_code_labeled_as_icd10_matches_all_definitions_except_conversion(hospital):
    assert collect_sorted(feasibility.compute_definition_overlap(hospital)) == [
        (True, True, False, 1),
        (True, True, True, 3),
    ]


def test_builds_visit_features_and_feature_matrix(spark, hospital, tmp_path):
    matrix = build_feature_matrix(spark, hospital.folder, str(tmp_path))
    assert collect_sorted(spark.read.parquet(str(tmp_path / "visits.parquet"))) == [
        (10, 70, "F", 26, 120, 80, 2, 1, "URGENT", "CLINIC REFERRAL", 2.5 / 24, 0),
        (11, 70, "F", 26, 120, 80, None, 3, "EW EMER.", "EMERGENCY ROOM", 9, 1),
        (20, 17, "M", None, None, None, None, 1, "URGENT", None, None, 0),
        (30, 18, "X", None, None, None, None, 2, "URGENT", None, None, None),
    ]
    cells = {
        (row.hadm_id, row.feature): row.feature_value
        for row in matrix.long_form("hadm_id").collect()
    }
    expected_nonzero = {
        (10, name): 1
        for name in (
            "gender_F",
            "admission_type_URGENT",
            "admission_location_CLINIC REFERRAL",
        )
    }
    assert (
        len(cells) == 8 + 3 + 2 + 3
        and {cell: value for cell, value in cells.items() if value} == expected_nonzero
    )


def test_icd_conversion_depends_on_lookup_column(hospital):
    by_full_code_df = icd.standardize_codes(
        hospital.diagnoses, hospital.crosswalk, by_root=False, code_column="icd9cm"
    )
    assert (
        by_full_code_df.where("icd_code = '42822'").first().root_icd10_convert
        == "I5022"
    )
    assert collect_sorted(
        audits.conversion_audit(hospital.diagnoses, hospital.crosswalk, ["I50"]).drop(
            "disease"
        )
    ) == [
        ("diagnosis_code", False, 3, 0, 0, 2),
        ("diagnosis_code", True, 3, 0, 0, 2),
        ("icd9cm", False, 3, 0, 0, 2),
        ("icd9cm", True, 2, 0, 1, 3),
    ]


def test_leakage_audit_parses_custom_timestamp_formats():
    rows = (1, "10.01.2150", "12.01.2150"), (2, None, None)
    admissions_df = table("subject_id long, admittime string, dischtime string", *rows)
    readings_df = table(
        "subject_id long, chartdate string, result_name string",
        (1, "01/13/2150", "BMI"),
    )
    actual = collect_sorted(
        audits.reading_leakage(admissions_df, readings_df, "dd.MM.yyyy", "MM/dd/yyyy")
    )
    assert len(actual) == 8 and [row for row in actual if row[2]] == [
        ("BMI", "after_discharge", 1, 3, 3),
        ("BMI", "none", 1, None, None),
        ("Blood Pressure", "none", 2, None, None),
    ]
    with pytest.raises(Exception, match="Cannot cast column 'chartdate'"):
        audits.reading_leakage(
            admissions_df, readings_df, "dd.MM.yyyy", "dd/MM/yyyy"
        ).collect()


def test_refresh_updates_delivered_visits_and_is_idempotent(spark, hospital, tmp_path):
    cohort_path = str(tmp_path / "cohort")
    accepted_path = str(tmp_path / "accepted")
    write_parquet(cohorts.disease_cohort(hospital), cohort_path)
    admit_time = datetime(2150, 1, 2)
    updates_df = table(
        ADMISSIONS_SCHEMA,
        (10, 1, admit_time, admit_time + timedelta(hours=5), *[None] * 7),
        (11, 3, admit_time, *[None] * 8),
    )
    delivery_df = updates_df.union(hospital.admissions.where("hadm_id = 30"))
    write_parquet(
        delivery_df.selectExpr("*", "'a.csv' AS file_name", "hadm_id AS line_no"),
        accepted_path,
    )
    expected = [
        (1, 10, admit_time, 5, 24.5),
        (1, 11, None, None, None),
        (3, 11, admit_time, None, None),
    ]
    for outcome in ("changed", "kept"):
        refreshed_df = refresh_disease_cohort(
            spark, hospital.folder, accepted_path, cohort_path
        )
        actual = collect_sorted(
            refreshed_df.select(
                "subject_id", "hadm_id", "admittime", "los_hours", "bmi", "outcome"
            )
        )
        assert actual == [
            *((*row, outcome) for row in expected),
            (3, 30, datetime(2150, 1, 10), None, None, "kept"),
        ]


@pytest.mark.parametrize("stored_as", ["csv", "parquet"])
def test_error_names_missing_source_column(spark, hospital, tmp_path, stored_as):
    shutil.copytree(hospital.folder, tmp_path, dirs_exist_ok=True)
    if stored_as == "csv":
        (tmp_path / "hosp/patients.csv").write_text(
            EXPORT_FILES["hosp/patients.csv"].replace("anchor_age", "years")
        )
    else:
        hospital.patients.withColumnRenamed("anchor_age", "years").write.parquet(
            str(tmp_path / "patients.parquet")
        )
    with pytest.raises(KeyError, match=r"not found: \['anchor_age'\]"):
        cohorts.disease_cohort(Hospital(spark, str(tmp_path), hospital.crosswalk_path))


def test_readings_require_admissions(hospital):
    with pytest.raises(ValueError, match="admission group"):
        cohorts.disease_cohort(hospital, with_admissions=False)


def test_tables_for_disabled_column_groups_are_optional(spark, hospital, tmp_path):
    hospital.diagnoses.write.parquet(str(tmp_path / "diagnoses_icd.parquet"))
    diagnoses_only_source = Hospital(spark, str(tmp_path), hospital.crosswalk_path)
    assert collect_sorted(
        cohorts.disease_cohort(diagnoses_only_source, "I502", *[False] * 6)
    ) == [(1, 10), (2, 20)]


def test_reports_include_diseases_without_visits(spark, hospital, tmp_path):
    diseases = ["I50", "J44"]
    summary_df = compare_diseases(
        spark, hospital.folder, str(tmp_path), hospital.crosswalk_path, diseases
    )
    assert collect_sorted(summary_df) == [
        ("I50", 2, 4, 2, 1, 109.25, 2.0),
        ("J44", 0, 0, 0, 0, None, None),
    ]
    assert [
        len(pd.read_parquet(tmp_path / f"{name}.parquet")) for name in ("I50", "J44")
    ] == [4, 0]
    reports = report_feasibility(
        spark,
        hospital.folder,
        str(tmp_path),
        hospital.crosswalk_path,
        diseases,
        [30, 60],
    )
    sizes_df = reports["readmission_sizes"]
    assert collect_sorted(sizes_df) == [
        ("I50", 30, 0, 2, 0),
        ("I50", 60, 1, 1, 0),
        ("J44", 30, 0, 0, 0),
        ("J44", 60, 0, 0, 0),
    ]


def test_malformed_blood_pressure_parsing_in_nearest_and_standard_vitals(any_mode):
    expected = {
        "118 / 74": ((118, 74), (118, 74)),
        "140/90/72": ((140, 90), (None, None)),
        "120.5/80": ((120.5, 80), (None, None)),
        "132/": ((132, None), (None, None)),
        "128": ((128, None), (None, None)),
        "nan/80": ((None, 80), (None, None)),
        None: ((None, None), (None, None)),
    }
    timestamp = datetime(2150, 1, 1)
    visits_df = table(
        "subject_id long, admittime timestamp_ntz",
        *[(i, timestamp) for i in range(len(expected))],
    )
    readings_df = table(
        READINGS_SCHEMA,
        *[(i, timestamp, "Blood Pressure", text) for i, text in enumerate(expected)],
    )
    actual = [
        [row[-2:] for row in collect_sorted(add_vitals(visits_df, readings_df))]
        for add_vitals in (add_nearest_vitals, add_standard_vitals)
    ]
    assert list(zip(*actual)) == list(expected.values())


def test_death_labels():
    death_date = date(2150, 1, 1)
    cases = {
        (1, death_date): (1, 1),
        (1, None): (1, 0),
        (0, death_date): (0, 0),
        (None, death_date): (0, None),
        (None, None): (0, 0),
    }
    labels_df = table("hospital_expire_flag int, dod date", *cases).select(
        died_in_hospital(), confirmed_death()
    )
    assert list(map(tuple, labels_df.collect())) == list(cases.values())


def test_readmission_boundaries_and_overlaps(any_skew):
    one_second = 1 / 86400
    histories = [
        [(0, 1, "control")],
        [(5, 1, "control")],
        [(0, 1, "control"), (1, 2, None)],
        [(0, 1, "case"), (15, 16, None)],
        [(0, 1, "control"), (15 + one_second, 16, None)],
        [(1, 10, "case"), (5, 6, "redundant"), (15, 16, None)],
        [(0, None, "control"), (0, 1, "redundant"), (3, 4, None)],
        [(5, 1, "case"), (90, 91, None)],
    ]

    def to_timestamp(days):
        return None if days is None else datetime(2021, 3, 20) + timedelta(days=days)

    visits = [
        (
            10 * subject_id + visit_index,
            subject_id,
            to_timestamp(start),
            to_timestamp(end),
            label,
        )
        for subject_id, history in enumerate(histories)
        for visit_index, (start, end, label) in enumerate(history)
    ]
    schema = "hadm_id long, subject_id long, admittime timestamp_ntz, dischtime timestamp_ntz"
    admissions_df = table(schema, *[visit[:4] for visit in reversed(visits)])
    assert collect_sorted(label_readmissions(admissions_df)) == [
        visit for visit in visits if visit[-1]
    ]


def test_cohort_size_estimates_are_within_tolerance_and_ignore_duplicates(
    spark, tmp_path
):
    data_path = data_dir("sf0.1")
    sql = f"""SELECT left(converted, 3) AS root, count(*) AS n_diagnoses, count(DISTINCT subject_id) AS approx_patients,
        count(DISTINCT hadm_id) AS approx_visits FROM {CONVERTED_DIAGNOSES_SQL} WHERE root IS NOT NULL GROUP BY 1"""
    exact = run_sql(sql, data_path).to_pandas().set_index("root").sort_index()
    estimates = (
        cohort_size_estimates(spark, data_path)
        .toPandas()
        .set_index("root")
        .sort_index()
    )
    assert estimates.n_diagnoses.equals(exact.n_diagnoses)
    assert ((estimates - exact).abs() <= exact * 0.03).all(axis=None)

    source = Hospital(spark, data_path)
    source.diagnoses.union(source.diagnoses).repartition(5).write.parquet(
        str(tmp_path / "diagnoses_icd.parquet")
    )
    source.crosswalk.write.parquet(str(tmp_path / "icd_crosswalk.parquet"))
    estimates_with_duplicates = (
        cohort_size_estimates(spark, str(tmp_path))
        .toPandas()
        .set_index("root")
        .sort_index()
    )
    assert estimates_with_duplicates.drop(columns="n_diagnoses").equals(
        estimates.drop(columns="n_diagnoses")
    )


def test_reading_percentile_estimates_are_within_rank_tolerance(spark):
    data_path = data_dir("sf0.1")
    readings = (
        run_sql(
            f"SELECT result_name, {parse_decimal_sql('result_value')} AS x FROM omr",
            data_path,
        )
        .to_pandas()
        .dropna()
    )
    values_by_name = dict(list(readings.groupby("result_name").x))
    estimates = reading_percentile_estimates(spark, data_path).collect()
    assert len(estimates) == 5 * len(values_by_name)
    for row in estimates:
        values = values_by_name[row.result_name]
        quantile = row.percentile / 100
        assert row.n_values == len(values)
        assert (values < row.estimate).sum() <= (quantile + 0.0005) * len(values) + 1
        assert (values <= row.estimate).sum() >= (quantile - 0.0005) * len(values) - 1
