"""Test neural networks and Huber regression against numerical gradients, exact solutions and holdout data."""

import numpy as np
import pandas as pd
import pytest

from cohortspark.ml.experiment import ml_experiment
from cohortspark.ml.models import Model, train_on_all_columns
from cohortspark.ml.network import NetworkArchitecture
from cohortspark.ml.training import Passes, TrainingShape, UnfittableError
from cohortspark.queries import models as queries
from cohortspark.sources.schemas import (
    DEATH_FLAG,
    STUDY_CATEGORICAL_COLUMNS,
    STUDY_NUMERIC_COLUMNS,
)
from tests import brute_force
from tests.support import data_dir, table
from tests.test_more_models import records


@pytest.mark.parametrize("activation", ["relu", "tanh", "logistic", "identity"])
@pytest.mark.parametrize(("n_outputs", "n_classes"), [(1, 0), (1, 2), (3, 3)])
def test_gradient_matches_finite_differences(activation, n_outputs, n_classes):
    rng = np.random.default_rng(0)
    network = NetworkArchitecture([4, 5, 3, n_outputs], activation, n_classes > 0)
    weights = network.initial_weights(1)
    loss_args = (
        rng.normal(size=(30, 4)),
        rng.integers(n_classes or 9, size=30).astype(float),
        0.3,
    )
    perturbations = np.eye(len(weights)) * 1e-6
    numerical_gradient = [
        (
            network.loss(weights + delta, *loss_args)
            - network.loss(weights - delta, *loss_args)
        )
        / 2e-6
        for delta in perturbations
    ]
    np.testing.assert_allclose(
        network.gradient(weights, *loss_args), numerical_gradient, atol=1e-7
    )


@pytest.mark.parametrize(
    ("chunk_rows", "sizes"),
    [(8000, [8000, 2000, 8000, 7000]), (20_000, [20_000, 5000])],
)
def test_pass_splits_or_concatenates_batches_into_chunks(spark, chunk_rows, sizes):
    df = spark.range(0, 25_000, numPartitions=1).selectExpr(
        "array(double(id)) AS x", "1d AS y"
    )
    passes = Passes(df, TrainingShape(25_000, 1, 25_000))
    assert passes.total(lambda x, y: [len(x)], 1, list.__add__, chunk_rows) == sizes


def test_mlp_without_hidden_layers_converges_to_ridge_solution(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(40_000, 3))
    y = 5 + x @ [1.0, -0.5, 0.0] + rng.normal(size=len(x))
    train = spark.createDataFrame(pd.DataFrame(x, columns=["a", "b", "c"]).assign(y=y))
    params = {
        "hidden_layer_sizes": [],
        "alpha": 100,
        "batch_size": 200,
        "learning_rate_init": 0.003,
    }
    fitted = train_on_all_columns(train, "y", "MLPRegressor", params).fitted.arrays
    design = brute_force.add_intercept(x)
    penalty = np.diag((design != 1).any(axis=0) * 100 / 200 * len(x))
    expected = design @ np.linalg.solve(design.T @ design + penalty, design.T @ y)
    assert (
        np.abs(x @ fitted["weights"][:-1] + fitted["weights"][-1] - expected).mean()
        < 0.02
    )
    assert len(fitted["losses"]) < 20


def test_relu_mlp_is_independent_of_partitioning_and_separates_rings_after_reload(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    ring = rng.integers(3, size=1500)
    angle = rng.uniform(0, 2 * np.pi, 1500)
    radius = 0.5 + ring + rng.normal(size=1500) / 10
    pdf = pd.DataFrame(
        {"a": radius * np.cos(angle), "b": radius * np.sin(angle), "ring": ring}
    )
    train = spark.createDataFrame(pdf[:1000])
    test = spark.createDataFrame(pdf[1000:])
    params = {
        "hidden_layer_sizes": 24,
        "activation": "relu",
        "learning_rate_init": 0.01,
    }
    partitioned_dfs = train.coalesce(1), train.repartition(5)
    first, second = (
        train_on_all_columns(df, "ring", "MLPClassifier", params)
        for df in partitioned_dfs
    )
    np.testing.assert_array_equal(
        first.fitted.arrays["weights"], second.fitted.arrays["weights"]
    )
    first.save(spark, str(tmp_path / "model"))
    predictions = Model.load(spark, str(tmp_path / "model")).predict(test).collect()
    assert (
        np.mean([np.argmax(row.probabilities) == row.ring for row in predictions])
        > 0.99
    )
    assert (
        ml_experiment(
            train, test, "ring", "MLPClassifier", params | {"activation": "identity"}
        ).first()[0]
        < 0.7
    )


@pytest.mark.parametrize(
    ("settings", "scale", "error", "message"),
    [
        ({"activation": "gelu"}, 1.0, ValueError, "Unknown activation"),
        ({"hidden_layer_sizes": [2000, 2000]}, 1.0, ValueError, "must have at most"),
        ({"max_iter": 1}, 1e200, UnfittableError, "overflowed"),
    ],
)
def test_mlp_raises_descriptive_error_on_invalid_settings_or_overflow(
    settings, scale, error, message
):
    with pytest.raises(error, match=message):
        train_on_all_columns(
            table("x double, y double", (scale, 1.0), (0.0, 2.0)),
            "y",
            "MLPRegressor",
            settings,
        )


def test_huber_regression_is_robust_to_outliers(spark):
    df = (
        spark.range(200)
        .coalesce(1)
        .selectExpr("id / 20 AS x", "2 * x + sin(id) + if(id > 194, 500, 0) AS y")
    )
    huber, ols = (
        train_on_all_columns(df, "y", name).fitted
        for name in ("HuberRegressor", "LinearRegression")
    )
    assert (
        huber.coefficients[0] == pytest.approx(2, abs=0.05) and ols.coefficients[0] > 5
    )


def test_mlp_mortality_auc_is_close_to_logistic_baseline(spark):
    train = records("train", DEATH_FLAG)
    test = records("holdout", DEATH_FLAG)
    x, x_test = (
        brute_force.design(
            train, pdf, list(STUDY_NUMERIC_COLUMNS), STUDY_CATEGORICAL_COLUMNS
        )
        for pdf in (train, test)
    )
    baseline_logits = brute_force.add_intercept(x_test) @ brute_force.fit_logistic(
        x, train[DEATH_FLAG].to_numpy()
    )
    actual = (
        queries.holdout_mortality_by_network(spark, data_dir("sf0.01"))
        .toPandas()
        .sort_values("record_id")
    )
    assert actual.record_id.tolist() == test.index.tolist()
    np.testing.assert_allclose(
        actual.roc_auc, brute_force.auc(actual.label, actual.probability)
    )
    assert (
        actual.roc_auc.iloc[0]
        > brute_force.auc(test[DEATH_FLAG].to_numpy(), baseline_logits) - 0.02
    )


def test_stay_regressors_outperform_mean_baseline(spark):
    test = records("holdout")
    actual = queries.stay_regressor_comparison(spark, data_dir("sf0.01")).toPandas()
    assert set(actual.model_name) == {"neural_network", "huber"}
    for _, scored in actual.sort_values("record_id").groupby("model_name"):
        assert scored.los_days.tolist() == test.los_days.tolist()
        np.testing.assert_allclose(
            scored.rmse, np.sqrt(((scored.los_days - scored.prediction) ** 2).mean())
        )
        assert scored.rmse.iloc[0] < test.los_days.std()
