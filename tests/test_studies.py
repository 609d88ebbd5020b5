"""End-to-end experiment tests, validated against NumPy reference models fitted on the same samples and splits."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from cohortspark.ml.search import DEFAULT_C_VALUES
from cohortspark.plans import studies
from cohortspark.plans.experiments import (
    MORTALITY_CATEGORIES,
    MORTALITY_NUMBERS,
    predict_mortality,
    run_matrix_experiment,
    run_mortality_experiment,
)
from cohortspark.plans.studies import Study, run_study, tune_on_balanced_visits
from cohortspark.queries import cohorts as cohort_queries
from cohortspark.queries import studies as queries
from cohortspark.sources.hospital import Hospital
from cohortspark.sources.schemas import (
    DEATH_FLAG,
    STUDY_CATEGORICAL_COLUMNS,
    STUDY_NUMERIC_COLUMNS,
)
from tests import brute_force
from tests.brute_force import sigmoid, add_intercept
from tests.support import data_dir, collect_sorted, run_sql, table

SCALE = "sf0.01"


def join_expected_features(result_df, sql: str, required_columns) -> pd.DataFrame:
    """Assert that the result matches the expected visits one-to-one, then join them on ``hadm_id``."""
    expected = (
        run_sql(sql, data_dir(SCALE)).to_pandas().dropna(subset=list(required_columns))
    )
    actual = result_df.toPandas()
    assert sorted(actual.hadm_id) == sorted(expected.hadm_id)
    return actual.merge(expected, on="hadm_id", suffixes=("", "_expected"))


def assert_stratified(visits: pd.DataFrame) -> None:
    is_train = visits.subset == "train"
    assert is_train.sum() == len(visits) * 7 // 10
    assert abs(visits.label[is_train].sum() - visits.label.mean() * is_train.sum()) < 1
    assert (visits.label == visits[DEATH_FLAG]).all()


@pytest.mark.parametrize(
    "query", [queries.mortality_auc, queries.rebalanced_mortality_f1]
)
def test_mortality_prediction(spark, query):
    required_columns = [DEATH_FLAG, *MORTALITY_NUMBERS, *MORTALITY_CATEGORIES]
    visits = join_expected_features(
        query(spark, data_dir(SCALE)),
        cohort_queries.HEART_FAILURE_COHORT_SQL,
        required_columns,
    )
    sampled, train, test = (
        visits.query(f"subset {condition}")
        for condition in ("!= 'unused'", "== 'train'", "== 'test'")
    )
    assert_stratified(sampled)
    x_train, x_sampled = (
        brute_force.design(train, subset, MORTALITY_NUMBERS, MORTALITY_CATEGORIES)
        for subset in (train, sampled)
    )
    expected = sigmoid(
        add_intercept(x_sampled) @ brute_force.fit_logistic(x_train, train.label)
    )
    np.testing.assert_allclose(visits.probability.dropna(), expected, atol=5e-4)
    if "f1" in visits:
        assert len(sampled) == 2 * sampled.label.sum() == 2 * visits.label.sum()
        np.testing.assert_allclose(
            visits.f1, brute_force.f1(test.label, test.probability > 0.5)
        )
    else:
        np.testing.assert_allclose(
            visits.roc_auc, brute_force.auc(test.label, test.probability)
        )


def test_each_feature_group_run_has_its_own_cohort_split_and_model(spark):
    result_df = queries.mortality_by_feature_group(spark, data_dir(SCALE))
    base_sql = cohort_queries.HEART_FAILURE_COHORT_SQL
    no_demographics_sql = base_sql.replace(
        "\nJOIN patients", "\nLEFT JOIN patients"
    ).replace("WHERE anchor_age >= 18", "")
    full_codes_sql = base_sql.replace("left(icd_code, 3)", "icd_code").replace(
        "icd10cm]), 3)", "icd10cm]), 99)"
    )
    runs = {
        "all": (base_sql, []),
        "full_codes": (full_codes_sql, []),
        "no_demographics": (no_demographics_sql, ["age", "gender"]),
        "no_diagnoses": (base_sql, ["n_diagnoses"]),
        "no_readings": (base_sql, ["bmi", "bp_systolic", "bp_diastolic"]),
        "no_medications": (base_sql, ["n_medications"]),
    }
    for name, (sql, excluded) in runs.items():
        features = [
            [column for column in group if column not in excluded]
            for group in (MORTALITY_NUMBERS, MORTALITY_CATEGORIES)
        ]
        visits = join_expected_features(
            result_df.where(result_df.run_name == name),
            sql,
            [DEATH_FLAG, *features[0], *features[1]],
        )
        assert_stratified(visits)
        train = visits[visits.subset == "train"]
        test = visits[visits.subset == "test"]
        weights = brute_force.fit_logistic(
            brute_force.design(train, train, *features), train.label
        )
        expected = sigmoid(
            add_intercept(brute_force.design(train, visits, *features)) @ weights
        )
        np.testing.assert_allclose(visits.probability, expected, atol=5e-4)
        np.testing.assert_allclose(
            visits.roc_auc, brute_force.auc(test.label, test.probability)
        )


def test_experiment_requires_admissions_feature_group(spark, tmp_path):
    with pytest.raises(ValueError, match="holds the label"):
        run_mortality_experiment(
            spark,
            data_dir(SCALE),
            str(tmp_path),
            with_admissions=False,
            with_readings=False,
        )


def test_cohort_without_deaths_yields_null_predictions():
    cohort_df = table(
        "hadm_id long, hospital_expire_flag int, age int",
        *[(hadm_id, 0, 50 + hadm_id) for hadm_id in range(10)],
    )
    assert collect_sorted(predict_mortality(cohort_df, rebalance=True)) == [
        (hadm_id, 0, "unused", None, 0) for hadm_id in range(10)
    ]
    assert {row[2:] for row in predict_mortality(cohort_df).collect()} == {
        ("train", None, None),
        ("test", None, None),
    }


def test_external_validation_applies_class_weights_and_reuses_train_scaling(spark):
    required_columns = [DEATH_FLAG, *STUDY_NUMERIC_COLUMNS]
    train = (
        run_sql(cohort_queries.VISIT_FEATURE_TABLE_SQL, data_dir(SCALE))
        .to_pandas()
        .dropna(subset=required_columns)
    )
    test = (
        run_sql("FROM holdout_records ORDER BY record_id", data_dir(SCALE))
        .to_pandas()
        .dropna(subset=required_columns)
    )
    oversampled = pd.concat([train, *[train[train[DEATH_FLAG] == 1]] * 4])
    x_train, x_test = (
        brute_force.design(
            train, subset, STUDY_NUMERIC_COLUMNS, STUDY_CATEGORICAL_COLUMNS
        )
        for subset in (oversampled, test)
    )
    expected = sigmoid(
        add_intercept(x_test)
        @ brute_force.fit_logistic(x_train, oversampled[DEATH_FLAG])
    )
    actual = (
        queries.mortality_at_another_site(spark, data_dir(SCALE))
        .toPandas()
        .sort_values("record_id")
    )
    assert (
        actual[["record_id", "label"]].values.tolist()
        == test[["record_id", DEATH_FLAG]].values.tolist()
    )
    np.testing.assert_allclose(actual.probability, expected, atol=2e-3)
    np.testing.assert_allclose(
        actual.roc_auc, brute_force.auc(actual.label, actual.probability)
    )


def test_matrix_experiment_matches_reference_model(spark, tmp_path):
    result_df = run_matrix_experiment(spark, data_dir(SCALE), str(tmp_path))
    visits = join_expected_features(
        result_df,
        cohort_queries.VISIT_FEATURE_TABLE_SQL,
        [DEATH_FLAG, *STUDY_NUMERIC_COLUMNS],
    )
    assert_stratified(visits)
    x = brute_force.design(
        visits, visits, STUDY_NUMERIC_COLUMNS, STUDY_CATEGORICAL_COLUMNS
    )
    is_train = visits.subset == "train"
    expected = sigmoid(
        add_intercept(x) @ brute_force.fit_logistic(x[is_train], visits.label[is_train])
    )
    np.testing.assert_allclose(visits.probability, expected, atol=1e-3)
    expected_auc = brute_force.auc(
        visits.label[~is_train], visits.probability[~is_train]
    )
    np.testing.assert_allclose(visits.roc_auc, expected_auc)
    assert pd.read_parquet(tmp_path / "score.parquet").ROCAUC.tolist() == pytest.approx(
        [expected_auc]
    )
    assert len(pd.read_parquet(tmp_path / "train.parquet")) == is_train.sum()


def cross_validated_f1(x, y, folds, c, penalty) -> float:
    scores = []
    for fold in range(1, 6):
        is_held_out = folds == fold
        y_pred = (
            add_intercept(x[is_held_out])
            @ brute_force.fit_logistic(x[~is_held_out], y[~is_held_out], c, penalty)
            > 1e-12
        )
        scores.append(
            (
                brute_force.f1(y[is_held_out], y_pred)
                + brute_force.f1(1 - y[is_held_out], ~y_pred)
            )
            / 2
        )
    return np.mean(scores)


@pytest.mark.parametrize(
    ("task", "groups_sql", "strengths"),
    [
        ("mortality", queries.MORTALITY_GROUPS_SQL, DEFAULT_C_VALUES),
        ("readmission", queries.READMISSION_GROUPS_SQL, DEFAULT_C_VALUES[:-1]),
    ],
    ids=["mortality", "readmission"],
)
def test_grid_search_selects_best_hyperparameters(
    spark, tmp_path, task, groups_sql, strengths
):
    sql = f"SELECT c.*, y_label FROM ({cohort_queries.STUDY_COHORT_SQL}) c JOIN ({groups_sql}) USING (hadm_id)"
    visits = join_expected_features(
        run_study(spark, data_dir(SCALE), str(tmp_path), task),
        sql,
        ["los_hours", "y_label"],
    )
    balanced = visits[visits.subset != "unused"]
    summary = visits.iloc[0]
    is_train = (balanced.subset == "train").to_numpy()
    y = balanced.y_label.to_numpy()
    assert (visits.y_label == visits.y_label_expected).all()
    assert (
        len(balanced)
        == 2 * y.sum()
        == 2 * visits.y_label.sum()
        == visits.prediction.count()
    )
    assert (~is_train).sum() == -(
        -len(balanced) // 5
    ) and visits.fold.count() == is_train.sum()
    assert (
        np.ptp(pd.crosstab(balanced.y_label, balanced.fold).to_numpy(), axis=1) <= 1
    ).all()

    encoded = pd.DataFrame(
        brute_force.design(
            balanced, balanced, studies.NUMERIC_COLUMNS, studies.CATEGORICAL_COLUMNS
        )
    )
    x = brute_force.design(encoded, encoded, numeric=encoded.columns)
    study_dir = tmp_path / f"{task}_I50_gap14_v2.0"
    cv_results = pd.read_parquet(study_dir / "search.parquet")
    train_data = x[is_train], y[is_train], balanced.fold[is_train]
    expected = [
        cross_validated_f1(*train_data, row.c, row.penalty)
        for row in cv_results.itertuples()
    ]
    assert sorted(set(cv_results.c)) == list(strengths)
    np.testing.assert_allclose(cv_results.cv_f1, expected, atol=0.01)
    assert cv_results[cv_results.is_best].values.tolist() == [
        [summary.best_c, summary.best_penalty, cv_results.cv_f1.max(), True]
    ]

    logits = add_intercept(x) @ brute_force.fit_logistic(
        x[is_train], y[is_train], summary.best_c, summary.best_penalty
    )
    assert ((logits > 0) == balanced.prediction)[abs(logits) > 0.02].all()
    recalls = (balanced.prediction == y)[~is_train].groupby(y[~is_train]).mean()
    assert summary.test_auc == pytest.approx(recalls.mean())
    report = pd.read_parquet(study_dir / "classification_report.parquet").set_index(
        "row_name"
    )
    assert report.recall[["0", "1"]].tolist() == pytest.approx(recalls.tolist())
    assert pd.read_parquet(study_dir / "roc_curve.parquet").set_index("threshold").tpr[
        1
    ] == pytest.approx(recalls[1])
    assert spark.read.csv(str(study_dir / "balanced.csv"), header=True).count() == len(
        balanced
    )


@pytest.fixture(scope="module")
def labelled_study(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("study"))
    return Study(
        Hospital(spark, data_dir("sf0.001")), output_dir, "readmission", "I50|N18", 30
    ).label()


def test_rerun_reuses_saved_groups(spark, labelled_study):
    groups_dir = Path(labelled_study.group_path("case")).parent
    assert groups_dir.parent.name == "readmission_I50%7CN18_gap30_v2.0"
    assert sorted(path.name for path in groups_dir.iterdir()) == [
        "case.csv",
        "control.csv",
        "invalid.csv",
        "redundant.csv",
    ]
    assert labelled_study.groups(["invalid"]).isEmpty()

    def rerun(**options):
        output_dir = labelled_study.output_folder
        return run_study(
            spark,
            "/no/data/here",
            output_dir,
            "readmission",
            disease="I50|N18",
            **options,
        )

    assert collect_sorted(
        rerun(gap_days=30, reuse_groups=True, tune=False)
    ) == collect_sorted(labelled_study.groups())
    with pytest.raises(FileNotFoundError):
        rerun(gap_days=7, reuse_groups=True)


@pytest.mark.parametrize("n_cases", [0, 1, 2])
def test_tuning_handles_few_or_no_cases(labelled_study, tmp_path, n_cases):
    visits_df = labelled_study.groups(["control"]).union(
        labelled_study.groups(["case"]).limit(n_cases)
    )
    actual = tune_on_balanced_visits(visits_df, str(tmp_path)).toPandas()
    assert (actual.subset != "unused").sum() == actual.prediction.count() == 2 * n_cases


def test_tuning_fails_with_fewer_controls_than_cases(labelled_study, tmp_path):
    with pytest.raises(ValueError, match="Cannot balance"):
        tune_on_balanced_visits(labelled_study.groups(["case"]), str(tmp_path))
