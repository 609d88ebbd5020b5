import numpy as np
import pandas as pd
import pytest

from cohortspark.ml import few_passes, logistic_sweep
from cohortspark.ml.catalog import CLASSIFIERS, REGRESSORS
from cohortspark.ml.experiment import ml_experiment
from cohortspark.ml.inputs import Inputs
from cohortspark.ml.logistic_sweep import Candidate, fit_logistic_sweep
from cohortspark.ml.models import Model, TooFewClassesError, train_model
from cohortspark.ml.search import penalty_path
from cohortspark.plans.models import apply_stored_model, train_and_store
from cohortspark.queries import models as queries
from cohortspark.queries.streams import arriving_mortality_scores
from cohortspark.sources.schemas import (
    DEATH_FLAG,
    STUDY_CATEGORICAL_COLUMNS,
    STUDY_NUMERIC_COLUMNS,
)
from tests import brute_force, support
from tests.brute_force import add_intercept
from tests.support import data_dir, collect_sorted, table

SCALE = "sf0.01"


def records(split: str, target: str | None) -> pd.DataFrame:
    pdf = (
        pd.read_parquet(f"{data_dir(SCALE)}/{split}_records.parquet")
        .set_index("record_id")
        .sort_index()
    )
    return pdf.dropna(subset=[*STUDY_NUMERIC_COLUMNS, *filter(None, [target])])


def build_design_matrices(
    train: pd.DataFrame, test: pd.DataFrame, target: str
) -> tuple[np.ndarray, np.ndarray]:
    feature_groups = [
        [name for name in group if name != target]
        for group in (STUDY_NUMERIC_COLUMNS, STUDY_CATEGORICAL_COLUMNS)
    ]
    return brute_force.design(train, train, *feature_groups), add_intercept(
        brute_force.design(train, test, *feature_groups)
    )


def reference_mortality_probabilities(
    train: pd.DataFrame, test: pd.DataFrame
) -> np.ndarray:
    x, x_test = build_design_matrices(train, test, DEATH_FLAG)
    return brute_force.sigmoid(x_test @ brute_force.fit_logistic(x, train[DEATH_FLAG]))


def result(spark, query) -> pd.DataFrame:
    return query(spark, data_dir(SCALE)).toPandas()


def test_logistic_regression_matches_reference(spark):
    test = records("holdout", DEATH_FLAG)
    actual = result(spark, queries.holdout_mortality).sort_values("record_id")
    assert (
        actual.record_id.tolist() == test.index.tolist()
        and actual.label.tolist() == test[DEATH_FLAG].tolist()
    )
    np.testing.assert_allclose(
        actual.probability,
        reference_mortality_probabilities(records("train", DEATH_FLAG), test),
        atol=2e-4,
    )
    np.testing.assert_allclose(
        actual.roc_auc, brute_force.auc(actual.label, actual.probability)
    )


def test_multinomial_regression_matches_reference(spark):
    train = records("train", "admission_type")
    test = records("holdout", "admission_type")
    test = test[test.admission_type.isin(train.admission_type)]
    x, x_test = build_design_matrices(train, test, "admission_type")
    one_hot_labels = pd.get_dummies(train.admission_type).to_numpy()
    expected = brute_force.softmax(
        x_test @ brute_force.fit_multinomial(x, one_hot_labels)
    )
    actual = result(spark, queries.holdout_admission_type).sort_values(
        ["record_id", "class_value"]
    )
    np.testing.assert_allclose(actual.probability, expected.ravel(), atol=5e-4)
    assert actual[actual.is_true].class_value.tolist() == test.admission_type.tolist()
    np.testing.assert_allclose(
        actual.roc_auc, brute_force.auc(actual.is_true, actual.probability)
    )


@pytest.mark.parametrize(
    ("query", "target", "fit", "link"),
    [
        (
            queries.holdout_length_of_stay,
            "los_days",
            brute_force.ridge_weights,
            np.asarray,
        ),
        (
            queries.holdout_medication_count,
            "n_medications",
            brute_force.poisson_weights,
            np.exp,
        ),
    ],
)
def test_ridge_and_poisson_regression_match_reference(spark, query, target, fit, link):
    train = records("train", target)
    test = records("holdout", target)
    x, x_test = build_design_matrices(train, test, target)
    actual = result(spark, query).sort_values("record_id")
    np.testing.assert_allclose(
        actual.prediction, link(x_test @ fit(x, train[target])), atol=1e-5
    )
    np.testing.assert_allclose(
        actual.rmse, np.sqrt(np.mean((actual.prediction - actual[target]) ** 2))
    )


def test_tree_model_auc_is_close_to_logistic_baseline(spark):
    test = records("holdout", DEATH_FLAG)
    baseline_auc = brute_force.auc(
        test[DEATH_FLAG],
        reference_mortality_probabilities(records("train", DEATH_FLAG), test),
    )
    actual = result(spark, queries.tree_model_comparison)
    for name, tolerance in {
        "decision_tree": 0.1,
        "random_forest": 0.05,
        "gradient_boosting": 0.05,
    }.items():
        predictions = actual[actual.model_name == name]
        assert (
            sorted(predictions.record_id) == test.index.tolist()
            and predictions.probability.between(0, 1).all()
        )
        np.testing.assert_allclose(
            predictions.roc_auc,
            brute_force.auc(predictions.label, predictions.probability),
        )
        assert predictions.roc_auc.iloc[0] > baseline_auc - tolerance


@pytest.mark.parametrize("kinds", [["ELECTIVE", "URGENT"], ["URGENT"]])
def test_one_or_two_admission_types_return_one_row_per_class(spark, tmp_path, kinds):
    train, test = (records(split, "admission_type") for split in ("train", "holdout"))
    train = train[train.admission_type.isin(kinds)]
    for split, pdf in {"train": train, "holdout": test}.items():
        int_dtypes = dict.fromkeys(
            ["anchor_age", "n_medications", "n_diagnoses", DEATH_FLAG], "Int32"
        )
        pdf.reset_index().astype(int_dtypes).to_parquet(
            tmp_path / f"{split}_records.parquet"
        )
    actual = (
        queries.holdout_admission_type(spark, str(tmp_path))
        .toPandas()
        .sort_values(["record_id", "class_value"])
    )
    assert list(actual) == [
        "record_id",
        "class_value",
        "is_true",
        "probability",
        "roc_auc",
    ]
    x, x_test = build_design_matrices(
        train, test[test.admission_type.isin(kinds)], "admission_type"
    )
    weights = brute_force.fit_multinomial(
        x, pd.get_dummies(train.admission_type).to_numpy()
    )
    np.testing.assert_allclose(
        actual.probability, brute_force.softmax(x_test @ weights).ravel(), atol=5e-4
    )
    assert actual.roc_auc.isna().all() == (len(kinds) == 1)


def test_stay_classifier_auc_is_close_to_logistic_baseline(spark):
    train, test = (records(split, None) for split in ("train", "holdout"))
    bin_edges = [-np.inf, 3, 7, np.inf]
    y_train, y_test = (
        pd.get_dummies(pd.cut(pdf.los_days, bin_edges)).to_numpy()
        for pdf in (train, test)
    )
    x, x_test = build_design_matrices(train, test, "los_days")
    baseline_probabilities = brute_force.softmax(
        x_test @ brute_force.fit_multinomial(x, y_train)
    )
    actual = result(spark, queries.stay_class_comparison).sort_values(
        ["record_id", "class_value"]
    )
    assert set(actual.model_name) == {"gradient_boosting", "random_forest", "sgd"}
    for _, predictions in actual.groupby("model_name"):
        assert (
            predictions.is_true.tolist() == y_test[:, ::-1].ravel().tolist()
            and (predictions.probability >= 0).all()
        )
        np.testing.assert_allclose(
            predictions.groupby("record_id").probability.sum(), 1
        )
        np.testing.assert_allclose(
            predictions.roc_auc,
            brute_force.auc(predictions.is_true, predictions.probability),
        )
        assert (
            predictions.roc_auc.iloc[0]
            > brute_force.auc(y_test.ravel(), baseline_probabilities.ravel()) - 0.04
        )


def test_named_models_outperform_naive_baselines(spark):
    scores = result(spark, queries.named_model_scores).set_index("model_name").score
    assert scores["GaussianNB"] > 0.6 and scores["MLPClassifier"] > 0.6
    assert scores["Lasso"] < records("holdout", None).los_days.std()


def test_synthetic_and_real_training_utility_match_reference(spark):
    test = records("holdout", DEATH_FLAG)
    actual = result(spark, queries.synthetic_training_utility).set_index("trained_on")
    for split in ("train", "synthetic"):
        train = records(split, DEATH_FLAG)
        expected = [
            len(train),
            len(test),
            brute_force.auc(
                test[DEATH_FLAG], reference_mortality_probabilities(train, test)
            ),
        ]
        assert actual.loc[f"{split}_records"].tolist() == pytest.approx(
            expected, abs=1e-3
        )


def test_streaming_records_are_scored_with_saved_model(spark):
    actual = result(spark, arriving_mortality_scores).sort_values("record_id")
    scorable = records("holdout", None)
    assert actual[actual.scorable].record_id.tolist() == scorable.index.tolist()
    assert (
        actual.probability.isna().tolist() == (~actual.scorable).tolist()
        and not actual.scorable.all()
    )
    expected = reference_mortality_probabilities(records("train", DEATH_FLAG), scorable)
    np.testing.assert_allclose(actual.probability.dropna(), expected, atol=2e-4)


def test_penalty_path_minimizes_objective_at_every_point(spark):
    train = records("train", DEATH_FLAG)
    actual = result(spark, queries.mortality_penalty_path)
    x = brute_force.design(train, train, STUDY_NUMERIC_COLUMNS)
    y = train[DEATH_FLAG]
    assert len(actual) == 96
    for (penalty, c), fit in actual.groupby(["penalty", "c"]):
        weights = (
            fit.set_index("feature")
            .weight[[*STUDY_NUMERIC_COLUMNS, "intercept"]]
            .to_numpy()
        )
        min_objective = brute_force.logistic_objective(
            x, y, brute_force.fit_logistic(x, y, c, penalty), c, penalty
        )
        np.testing.assert_allclose(
            fit.objective, brute_force.logistic_objective(x, y, weights, c, penalty)
        )
        assert fit.objective.iloc[0] <= min_objective * (1 + 1e-6)
    assert (
        actual.query("penalty == 'l1' and c == 0.001 and feature != 'intercept'").weight
        == 0
    ).all()


def test_penalty_path_is_empty_for_single_class():
    assert penalty_path(
        table("x double, y int", (1.0, 1), (2.0, 1), (None, 0)), ["x"], "y"
    ).isEmpty()


def test_sweep_handles_separable_collinear_and_single_class_folds():
    rows = [
        (float(x), float(-x), 0.0, int(x > 3), 1 if x > 3 else 2) for x in range(-5, 6)
    ]
    c_values = (0.001, 0.01, 100)
    candidates = [
        Candidate(c, penalty, fold)
        for c in c_values
        for penalty in ("l1", "l2")
        for fold in (0, 1)
    ]
    fits = fit_logistic_sweep(
        table("a double, b double, c double, y int, f int", *rows),
        "abc",
        "y",
        candidates,
        "f",
    )
    x, y = np.array(rows)[:, :3], np.array(rows)[:, 3]
    for candidate, fit in fits.items():
        if candidate.held_out:
            assert fit.confusion.tolist() == [[0, 0], [2, 0]]
        else:
            reference_weights = brute_force.fit_logistic(
                x, y, candidate.c, candidate.penalty
            )
            assert (
                fit.objective
                <= brute_force.logistic_objective(
                    x, y, reference_weights, candidate.c, candidate.penalty
                )
                + 1e-4
            )


@pytest.fixture(scope="module")
def signal(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "a.1": rng.random(800),
            "b": rng.random(800),
            "kind": rng.choice(["u", "v"], 800),
        }
    )
    pdf["amount"] = 1 + 2 * pdf["a.1"] + 3 * (pdf.kind == "v") + rng.random(800) / 2
    pdf["outcome"] = np.where(pdf.amount + rng.normal(size=800) / 2 > 4, 10, 9)
    return (
        pdf,
        spark.createDataFrame(pdf[:500]).coalesce(1),
        spark.createDataFrame(pdf[500:]).coalesce(1),
    )


def minimal_settings(name: str) -> dict:
    if name.startswith("Hist"):
        return {"max_iter": 4}
    if name.startswith(("RandomForest", "GradientBoosting", "Bagging", "ExtraTrees")):
        return {"n_estimators": 4, "max_depth": 4, "n_jobs": -1}
    if name.startswith("KNeighbors"):
        return {"n_neighbors": 9}
    if name.endswith("DiscriminantAnalysis"):
        return {"shrinkage" if name.startswith("Linear") else "reg_param": 0.01}
    if name == "AdaBoostClassifier":
        return {"n_estimators": 4}
    if name == "MLPClassifier":
        return {"hidden_layer_sizes": [3], "max_iter": 15}
    return (
        {"alpha": 0.01}
        if name in REGRESSORS
        and name not in ("LinearRegression", "DecisionTreeRegressor")
        else {}
    )


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_every_classifier_meets_auc_threshold(signal, name):
    _, train, test = signal
    assert (
        ml_experiment(
            train, test, "outcome", name, minimal_settings(name), exclude="amount"
        )
        .first()
        .ROCAUC
        > 0.85
    )


@pytest.mark.parametrize("name", REGRESSORS)
def test_every_regressor_meets_rmse_threshold(signal, name):
    _, train, test = signal
    assert (
        ml_experiment(
            train, test, "amount", name, minimal_settings(name), exclude="outcome"
        )
        .first()
        .RMSE
        < 0.5
    )


def test_gradient_boosting_applies_loss_and_max_features(signal):
    _, train, _ = signal
    inputs = Inputs.fit(train, ["a.1", "b"], "kind")
    params = {"n_estimators": 2, "max_features": 0.5, "loss": "absolute_error"}
    fitted = train_model(
        train, "amount", inputs, "GradientBoostingRegressor", params
    ).fitted
    assert (fitted.getLossType(), fitted.getFeatureSubsetStrategy()) == (
        "absolute",
        "2",
    )
    with pytest.raises(ValueError, match="Unknown loss"):
        train_model(
            train,
            "outcome",
            inputs,
            "GradientBoostingClassifier",
            {"loss": "absolute_error"},
        )


def test_seeded_random_forest_is_independent_of_partitioning(signal):
    _, train, test = signal
    train, inputs = train.union(train.where("b < 0.3")), Inputs.fit(
        train, ["a.1", "b"], "kind", standardize=False
    )
    params = {
        "n_estimators": 5,
        "max_depth": 4,
        "max_samples": 0.5,
        "min_samples_split": 20,
    }

    def fit_forest(df, shuffle_partitions):
        with support.settings({"spark.sql.shuffle.partitions": shuffle_partitions}):
            return train_model(df, "outcome", inputs, "RandomForestClassifier", params)

    first = fit_forest(train.coalesce(1), 1)
    second = fit_forest(train.repartition(7).sortWithinPartitions("b"), 13)
    assert collect_sorted(first.predict(test)) == collect_sorted(second.predict(test))
    forest = first.members[0].stages[-1]
    assert (forest.getSubsamplingRate(), forest.getMinInstancesPerNode()) == (
        pytest.approx(0.5, abs=0.01),
        10,
    )


def test_multiclass_gradient_boosting_save_load_round_trip(spark, tmp_path):
    df = table("x double, y string", *[(float(n), "abc"[n // 10]) for n in range(30)])
    model = train_model(
        df, "y", Inputs.fit(df, "x"), "GradientBoostingClassifier", {"n_estimators": 1}
    )
    model.save(spark, str(tmp_path / "model"))
    predictions = model.load(spark, str(tmp_path / "model")).predict(df).collect()
    assert all("abc"[np.argmax(row.probabilities)] == row.y for row in predictions)


def test_sweep_fallback_for_large_hessian_matches_newton_fit(signal, monkeypatch):
    df = signal[1].selectExpr(
        "`a.1`", "b", "int(outcome = 10) AS y", "if(b < 0.3, 1, 2) AS fold"
    )
    candidates = [Candidate(0.5, "l1", held_out=1), Candidate(0.5, "l2")]
    expected = fit_logistic_sweep(df, ["a.1", "b"], "y", candidates, "fold")
    monkeypatch.setattr(logistic_sweep, "_MAX_CURVATURE_ENTRIES", 1)
    for candidate, fit in fit_logistic_sweep(
        df, ["a.1", "b"], "y", candidates, "fold"
    ).items():
        for actual_field, expected_field in zip(fit, expected[candidate]):
            np.testing.assert_allclose(actual_field, expected_field, atol=2e-3)


def test_reloaded_few_pass_model_matches_fallback_solver(
    spark, signal, tmp_path, monkeypatch
):
    _, train, test = signal
    inputs = Inputs.fit(train, ["a.1", "b"], "kind")
    path = str(tmp_path / "model")
    train_model(train, "outcome", inputs, settings={"C": 0.3}).save(spark, path)
    monkeypatch.setattr(few_passes, "_MAX_FEATURES", 0)
    models = Model.load(spark, path), train_model(
        train, "outcome", inputs, settings={"C": 0.3}
    )
    assert [
        isinstance(model.members[0].stages[-1], few_passes.FewPassLogisticModel)
        for model in models
    ] == [True, False]
    unseen_category_df = test.replace("u", "unseen")
    np.testing.assert_allclose(
        *(
            [row[-1] for row in collect_sorted(model.predict(unseen_category_df))]
            for model in models
        ),
        atol=1e-4,
    )


def test_elastic_net_satisfies_optimality_conditions(signal):
    pdf, train, _ = signal
    params = {"alpha": 0.1, "l1_ratio": 0.3}
    model = train_model(
        train,
        "amount",
        Inputs.fit(train, "a.1", standardize=False),
        "ElasticNet",
        params,
    )
    (_, pred_at_zero), (_, pred_at_one) = collect_sorted(
        model.predict(table("`a.1` double", (0.0,), (1.0,)))
    )
    covariance = np.cov(pdf["a.1"][:500], pdf.amount[:500], ddof=0)
    assert pred_at_one - pred_at_zero == pytest.approx(
        (covariance[0, 1] - 0.03) / (covariance[0, 0] + 0.07), rel=1e-4
    )


def test_class_weights_offset_class_imbalance():
    df = table("x double, y int", *[(x, 0) for x in (0.0, 1.0) * 9], (0.0, 1), (1.0, 1))
    for params, expected_probability in (
        ({}, 0.1),
        ({"class_weight": "balanced"}, 0.5),
        ('{"class_weight": {"1": 3}}', 0.25),
    ):
        model = train_model(df, "y", Inputs.fit(df, "x"), settings=params)
        assert model.predict(df).first().probabilities[1] == pytest.approx(
            expected_probability
        )


def test_saved_model_scores_unseen_categories_but_not_null_numeric_features(
    spark, signal, tmp_path
):
    pdf, train, _ = signal
    train_path, model_path, input_path, scored_path = (
        str(tmp_path / name) for name in "abcd"
    )
    train.write.parquet(train_path)
    train_and_store(spark, train_path, model_path, "outcome", exclude=["amount", "b"])
    table("`a.1` double, kind string", (0.5, "unseen"), (None, "u")).write.parquet(
        input_path
    )
    null_row, unseen_row = collect_sorted(
        apply_stored_model(spark, model_path, input_path, scored_path)
    )

    train_pdf = pdf[:500]
    unseen_pdf = pd.DataFrame({"a.1": [0.5], "kind": ["unseen"]})
    weights = brute_force.fit_logistic(
        brute_force.design(train_pdf, train_pdf, ["a.1"], ["kind"]),
        train_pdf.outcome == 10,
    )
    expected = brute_force.sigmoid(
        add_intercept(brute_force.design(train_pdf, unseen_pdf, ["a.1"], ["kind"]))
        @ weights
    )
    assert null_row[-1] is None and unseen_row[-1][1] == pytest.approx(
        expected[0], abs=1e-4
    )


def test_experiment_rejects_invalid_models_settings_and_data():
    df = table("x double, y int", (1.0, 0), (2.0, 1), (3.0, 2))
    with pytest.raises(ValueError, match="Unknown model"):
        ml_experiment(df, df, "y", "CrystalBall")
    with pytest.raises(ValueError, match=r"no setting \['depth'\]"):
        ml_experiment(df, df, "y", "DecisionTreeClassifier", '{"depth": 2}')
    with pytest.raises(ValueError, match="depth of 30 at most"):
        ml_experiment(df, df, "y", "DecisionTreeClassifier", {"max_depth": 50})
    with pytest.raises(ValueError, match=r"class_weight names \['7'\]"):
        ml_experiment(df, df, "y", settings={"class_weight": {7: 2}})
    with pytest.raises(ValueError, match="2 test rows lack"):
        ml_experiment(
            df, df.union(table(df.schema, (None, 1), (1.0, None))), "y", "GaussianNB"
        )
    with pytest.raises(TooFewClassesError):
        ml_experiment(df.where("y = 0"), df, "y")
    with pytest.raises(ValueError, match="2 training rows lack"):
        ml_experiment(df.union(table(df.schema, (None, 1), (1.0, None))), df, "y")
