"""Test models not provided by MLlib against hand-computed cases and exact single-node solutions."""

import math

import numpy as np
import pandas as pd
import pytest

from cohortspark.ml import adaboost, training
from cohortspark.ml.experiment import ml_experiment
from cohortspark.ml.models import Model, train_on_all_columns
from cohortspark.ml.training import Passes, TrainingShape, UnfittableError
from cohortspark.quality.detection import detect_synthetic
from cohortspark.queries import models as queries
from cohortspark.sources.schemas import (
    DEATH_FLAG,
    STUDY_CATEGORICAL_COLUMNS,
    STUDY_NUMERIC_COLUMNS,
)
from tests import brute_force
from tests.brute_force import add_intercept
from tests.support import data_dir, collect_sorted, table

NUMERIC_COLUMNS = list(STUDY_NUMERIC_COLUMNS)


def records(split: str, *required_columns: str) -> pd.DataFrame:
    pdf = (
        pd.read_parquet(f"{data_dir('sf0.01')}/{split}_records.parquet")
        .set_index("record_id")
        .sort_index()
    )
    return pdf.dropna(subset=[*NUMERIC_COLUMNS, *required_columns])


def one_hot_encode(pdf: pd.DataFrame) -> pd.DataFrame:
    filled = pdf.fillna(dict.fromkeys(STUDY_CATEGORICAL_COLUMNS, "nan"))
    return pd.get_dummies(filled, columns=list(STUDY_CATEGORICAL_COLUMNS), dtype=float)


def test_large_partial_sums_are_merged_in_stages(spark, monkeypatch):
    monkeypatch.setattr(training, "_MERGED_BYTES", 1)
    df = spark.range(0, 50_000, numPartitions=5).selectExpr(
        "array(double(id)) AS x", "1d AS y"
    )
    passes = Passes(df, TrainingShape(50_000, 1, 50_000))
    assert passes.total(lambda x, y: np.array([x.sum(), y.sum()]), 2).tolist() == [
        sum(range(50_000)),
        50_000,
    ]


def test_svc_separates_concentric_rings_where_linear_model_fails(spark, tmp_path):
    rng = np.random.default_rng(0)
    ring = rng.integers(2, size=600)
    angle = rng.uniform(0, 2 * math.pi, 600)
    radius = 1 + ring + rng.normal(size=600) / 8
    pdf = pd.DataFrame(
        {"a": radius * np.cos(angle), "b": radius * np.sin(angle), "ring": ring}
    )
    train = spark.createDataFrame(pdf[:400])
    test = spark.createDataFrame(pdf[400:])
    assert ml_experiment(train, test, "ring").first().ROCAUC < 0.6
    train_on_all_columns(train, "ring", "SVC").save(spark, str(tmp_path / "model"))
    predictions = Model.load(spark, str(tmp_path / "model")).predict(test).collect()
    assert all(row.probabilities[row.ring] > 0.5 for row in predictions)


def test_svc_separates_three_classes_one_vs_rest(spark):
    df = spark.range(0, 90, numPartitions=2).selectExpr(
        "id / 30 AS x", "id DIV 30 AS band"
    )
    assert (
        ml_experiment(df, df, "band", "SVC", {"C": 10, "n_components": 20})
        .first()
        .ROCAUC
        > 0.99
    )


def test_kernel_model_scores_every_holdout_record(spark):
    actual = (
        queries.holdout_mortality_by_kernel(spark, data_dir("sf0.01"))
        .toPandas()
        .sort_values("record_id")
    )
    assert actual.record_id.tolist() == records("holdout", DEATH_FLAG).index.tolist()
    np.testing.assert_allclose(
        actual.roc_auc, brute_force.auc(actual.label, actual.probability)
    )
    assert (
        actual.roc_auc.iloc[0] > 0.58
        and abs(actual.probability.mean() - actual.label.mean()) < 0.03
    )


def test_synthetic_detection_approximates_exact_svm(spark):
    actual = (
        queries.synthetic_detectability(spark, data_dir("sf0.01"))
        .toPandas()
        .sort_values(["label", "record_id"])
    )
    pdf = pd.concat([records("train"), records("synthetic")])
    is_train = (actual.subset == "train").to_numpy()
    labels = actual.label.to_numpy()
    assert (
        actual.record_id.tolist() == pdf.index.tolist()
        and is_train.sum() == len(pdf) * 7 // 10
    )
    x = brute_force.design(
        pdf[is_train], pdf, NUMERIC_COLUMNS, [*STUDY_CATEGORICAL_COLUMNS, DEATH_FLAG]
    )
    squared_norms = (x**2).sum(axis=1)
    squared_distances = (
        np.add.outer(squared_norms, squared_norms[is_train]) - 2 * x @ x[is_train].T
    )
    kernel = np.exp(-squared_distances / (x.shape[1] * x[is_train].var()))
    weights = brute_force.solve_svm_dual(kernel[is_train], 2.0 * labels[is_train] - 1)
    exact_margins = add_intercept(kernel[~is_train]) @ weights
    test = actual[~is_train]
    assert np.corrcoef(test.margin, exact_margins)[0, 1] > 0.97
    assert test.roc_auc.iloc[0] == pytest.approx(
        brute_force.auc(test.label, test.probability)
    )
    assert test.roc_auc.iloc[0] > brute_force.auc(test.label, exact_margins) - 0.015
    assert abs(test.probability.mean() - test.label.mean()) < 0.02
    assert np.corrcoef(test.margin, np.log(test.probability / (1 - test.probability)))[
        0, 1
    ] == pytest.approx(1)


def test_synthetic_detection_returns_null_scores_for_too_few_records():
    real_df = table("id int, x double", *((i, i / 2) for i in range(20)))
    scored_df, summary_df = detect_synthetic(real_df, real_df.where("id < 4"), "id", [])
    assert set(
        collect_sorted(scored_df.select("margin", "probability", "roc_auc"))
    ) == {(None, None, None)}
    assert scored_df.count() == 24 and collect_sorted(summary_df) == [(None,)]


def test_adaboost_stage_weights_match_hand_computed_values():
    """Stump 1 misclassifies only x = 5, raising its weight to 5/10. Stump 2 misclassifies x = 3 and 4 (1/10 each)."""
    df = table(
        "x double, y int", (1.0, 1), (2.0, 1), (3.0, 0), (4.0, 0), (5.0, 1), (6.0, 0)
    )
    model = train_on_all_columns(df, "y", "AdaBoostClassifier", {"n_estimators": 2})
    expected = [(0, 2.5, 1, 0, 1 / 6, math.log(5)), (0, 5.5, 1, 0, 2 / 10, math.log(4))]
    np.testing.assert_allclose(model.fitted.stages, expected)
    margins = model.predict(df.where("x = 5"), with_margins=True).first().margins
    np.testing.assert_allclose(margins, [math.log(5), math.log(4)])


@pytest.mark.parametrize(
    ("rows", "stages"),
    [
        pytest.param([(1.0, 0), (3.0, 1)], [(0, 2.0, 0, 1, 0.0, 1.0)], id="no error"),
        pytest.param(
            [(1.0, 0), (1.0, 1), (2.0, 0), (2.0, 1)], [], id="no better than chance"
        ),
        pytest.param([(1.0, 0), (1.0, 1), (1.0, 1)], [], id="no split"),
    ],
)
def test_adaboost_stops_early(rows, stages):
    train = table("x double, y int", *rows)
    model = train_on_all_columns(train, "y", "AdaBoostClassifier")
    assert model.fitted.stages == stages and sum(
        model.predict(train).first().probabilities
    ) == pytest.approx(1)


def assert_optimal_stages(
    x: np.ndarray, y: np.ndarray, stages: list, learning_rate: float = 1.0
) -> None:
    weights = np.full(len(y), 1 / len(y))
    n_classes = y.max() + 1
    for feature, threshold, left_class, right_class, error, stage_weight in stages:
        weights_by_class = np.eye(n_classes)[y] * weights[:, None]
        impurities = [
            brute_force.split_impurities(column, weights_by_class) for column in x.T
        ]
        assert (
            impurities[feature][threshold]
            <= min(min(by_threshold.values(), default=1) for by_threshold in impurities)
            + 1e-9
        )
        is_left = x[:, feature] <= threshold
        assert [left_class, right_class] == [
            weights_by_class[mask].sum(axis=0).argmax() for mask in (is_left, ~is_left)
        ]
        misclassified = np.where(is_left, left_class, right_class) != y
        assert error == pytest.approx(weights[misclassified].sum())
        assert stage_weight == pytest.approx(
            learning_rate * math.log((1 - error) / error * (n_classes - 1))
        )
        weights = (
            weights
            * np.exp(stage_weight * misclassified)
            / (weights @ np.exp(stage_weight * misclassified))
        )


def test_adaboost_refines_coarse_bins_to_optimal_multiclass_split(spark, monkeypatch):
    monkeypatch.setattr(adaboost, "BINS_PER_PASS", 48)
    rng = np.random.default_rng(0)
    x = rng.standard_cauchy(size=(3000, 3))
    y = np.digitize(np.arctan(x).sum(axis=1) + rng.normal(size=3000), [-1, 1])
    df = spark.createDataFrame(pd.DataFrame(x).add_prefix("x").assign(y=y))
    model = train_on_all_columns(
        df, "y", "AdaBoostClassifier", {"n_estimators": 6, "learning_rate": 0.5}
    )
    assert len(model.fitted.stages) == 6
    assert_optimal_stages(x, y, model.fitted.stages, 0.5)


def test_boosted_mortality_rules_are_optimal_at_every_stage(spark):
    actual = queries.boosted_mortality_rules(spark, data_dir("sf0.01")).toPandas()
    train, test = (
        one_hot_encode(records(split, DEATH_FLAG)) for split in ("train", "holdout")
    )
    labels = train.pop(DEATH_FLAG).to_numpy(int)
    stages = actual.assign(feature=train.columns.get_indexer(actual.feature)).drop(
        columns=["stage", "roc_auc"]
    )
    assert actual.stage.tolist() == list(range(1, 51))
    assert_optimal_stages(
        train.to_numpy(float), labels, list(stages.itertuples(index=False))
    )
    feature_values = test.reindex(columns=actual.feature, fill_value=0).to_numpy(float)
    votes = np.where(
        feature_values <= actual.threshold.to_numpy(),
        actual.left_class,
        actual.right_class,
    )
    scores = (votes * actual.stage_weight.to_numpy()).sum(axis=1)
    np.testing.assert_allclose(
        actual.roc_auc, brute_force.auc(test[DEATH_FLAG], scores)
    )


@pytest.mark.parametrize(
    ("quantile", "alpha", "scale"), [(0.2, 0.05, 1.0), (0.5, 0.0, 1e4), (0.9, 3.0, 1.0)]
)
def test_quantile_regression_matches_linear_program_optimum(
    spark, quantile, alpha, scale
):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(25, 2)) * [scale, 1]
    y = 3 + x @ [2 / scale, 0] + rng.standard_t(2, 25)
    df = spark.createDataFrame(pd.DataFrame(x).add_prefix("x").assign(y=y))
    fitted = train_on_all_columns(
        df, "y", "QuantileRegressor", {"quantile": quantile, "alpha": alpha}
    ).fitted.arrays
    exact_weights = brute_force.fit_quantile_exact(x, y, quantile, alpha)
    min_objective, objective = (
        brute_force.pinball_objective(x, y, w, quantile, alpha)
        for w in (exact_weights, fitted["weights"])
    )
    assert (
        fitted["objective"] == pytest.approx(objective)
        and min_objective - 1e-9 <= objective <= 1.001 * min_objective
    )
    assert alpha < 1 or not fitted["weights"][:-1].any()


def test_stay_quantiles_are_near_optimal_and_metrics_match_weights(spark):
    actual = queries.stay_quantiles(spark, data_dir("sf0.01")).toPandas()
    train, test = (
        one_hot_encode(records(split)).drop(columns=DEATH_FLAG)
        for split in ("train", "holdout")
    )
    y = train.pop("los_days").to_numpy()
    y_test = test.pop("los_days").to_numpy()
    scaled_columns = NUMERIC_COLUMNS[:-1]
    for pdf in (test, train):
        pdf[scaled_columns] = (
            pdf[scaled_columns] - train[scaled_columns].mean()
        ) / train[scaled_columns].std(ddof=0)
    x = train.to_numpy()
    x_test = test.reindex(columns=train.columns, fill_value=0).to_numpy()
    assert sorted(set(actual["quantile"])) == [0.1, 0.5, 0.9] and len(actual) == 3 * (
        x.shape[1] + 1
    )
    for quantile, pdf in actual.groupby("quantile"):
        weights = (
            pdf.set_index("feature").weight[[*train.columns, "intercept"]].to_numpy()
        )
        residuals = y_test - add_intercept(x_test) @ weights
        objective = brute_force.pinball_objective(x, y, weights, quantile, 0.001)
        expected = [objective, (residuals <= 0).mean(), np.sqrt((residuals**2).mean())]
        np.testing.assert_allclose(
            pdf[["objective", "coverage", "rmse"]], [expected] * len(pdf)
        )
        reference_weights = brute_force.fit_quantile_irls(x, y, quantile, 0.001)
        assert objective <= 1.0005 * brute_force.pinball_objective(
            x, y, reference_weights, quantile, 0.001
        )


def test_discriminants_match_gaussian_posteriors_and_extra_trees_auc_is_close(spark):
    actual = (
        queries.discriminants_and_extra_trees(spark, data_dir("sf0.01"))
        .toPandas()
        .sort_values("record_id")
    )
    by_model = dict(list(actual.groupby("model_name")))
    train = records("train", DEATH_FLAG)
    test = records("holdout", DEATH_FLAG)
    x_by_class = [
        pdf[NUMERIC_COLUMNS].to_numpy(float) for _, pdf in train.groupby(DEATH_FLAG)
    ]
    class_covariances = [np.cov(x.T) for x in x_by_class]
    pooled_covariance = sum(
        cov * (len(x) - 1) for cov, x in zip(class_covariances, x_by_class)
    ) / (len(train) - 2)
    for name, covariances in (
        ("linear_discriminant", [pooled_covariance] * 2),
        ("quadratic_discriminant", class_covariances),
    ):
        log_densities = []
        for x, covariance in zip(x_by_class, covariances):
            centered = test[NUMERIC_COLUMNS].to_numpy(float) - x.mean(axis=0)
            squared_mahalanobis = (centered @ np.linalg.inv(covariance) * centered).sum(
                axis=1
            )
            log_densities.append(
                math.log(len(x))
                - (squared_mahalanobis + np.linalg.slogdet(covariance)[1]) / 2
            )
        np.testing.assert_allclose(
            by_model[name].probability,
            brute_force.sigmoid(np.diff(log_densities, axis=0)[0]),
        )
    extra_trees = by_model["extra_trees"]
    np.testing.assert_allclose(
        extra_trees.roc_auc, brute_force.auc(test[DEATH_FLAG], extra_trees.probability)
    )
    assert (
        extra_trees.roc_auc.iloc[0]
        > by_model["linear_discriminant"].roc_auc.iloc[0] - 0.03
    )


def test_singular_covariance_raises_without_shrinkage():
    df = table(
        "a double, b double, y int", *((0.1 * i, 0.3 * i + 1, i // 4) for i in range(8))
    )
    with pytest.raises(UnfittableError, match="singular"):
        train_on_all_columns(df, "y", "QuadraticDiscriminantAnalysis")
    assert (
        ml_experiment(df, df, "y", "LinearDiscriminantAnalysis", {"shrinkage": 0.1})
        .first()
        .ROCAUC
        == 1
    )


def test_extra_tree_respects_max_leaf_nodes_and_predicts_leaf_means(spark):
    df = spark.range(0, 500, numPartitions=3).selectExpr(
        "sin(id) AS a", "1d AS fixed", "id / 7 + sin(id) AS y"
    )
    params = {
        "n_estimators": 1,
        "max_leaf_nodes": 10,
        "max_features": 1,
        "random_state": 3,
    }
    partitioned_dfs = df, df.repartition(2)
    first, second = (
        train_on_all_columns(train, "y", "ExtraTreesRegressor", params)
        for train in partitioned_dfs
    )
    leaf_means = first.predict(df).toPandas().groupby("prediction").y.mean()
    assert len(leaf_means) == 10
    np.testing.assert_allclose(leaf_means, leaf_means.index)
    np.testing.assert_array_equal(
        first.fitted.arrays["threshold"], second.fitted.arrays["threshold"]
    )
