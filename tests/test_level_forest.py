"""Tests for the level-wise random forest used on large datasets, compared with MLlib."""

import numpy as np
import pandas as pd
import pytest

from cohortspark.ml import level_forest
from cohortspark.ml.catalog import build_pipeline
from cohortspark.ml.forest import Nodes
from cohortspark.ml.models import Model, train_on_all_columns
from cohortspark.ml.training import ArrayEstimator, TrainingShape
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        rng.integers(20, size=(3000, 3)).astype(float), columns=["a", "b", "c"]
    )
    amount = np.sin(pdf.a / 4) + pdf.b * (pdf.c > 12) / 10 + rng.normal(size=3000) / 2
    return pdf.assign(grade=np.digitize(amount, [0, 1.2]))


def predict_probabilities(model: Model, df) -> np.ndarray:
    return np.array([row[-1] for row in collect_sorted(model.predict(df))])


@pytest.mark.parametrize(
    ("n_rows", "depth", "is_own"),
    [(10**6, 8, True), (10**4, 8, False), (10**6, None, False)],
)
def test_only_shallow_forests_on_large_datasets_bypass_mllib(n_rows, depth, is_own):
    shape = TrainingShape(n_rows, 30, n_rows, 3)
    (stage,) = build_pipeline(
        "RandomForestClassifier", {"max_depth": depth, "max_samples": 0.5}, shape
    ).getStages()
    assert isinstance(stage, ArrayEstimator) == is_own


@pytest.mark.parametrize(
    "settings", [{}, {"criterion": "entropy", "class_weight": {0: 3}}]
)
def test_single_tree_without_sampling_matches_mllib(spark, monkeypatch, rows, settings):
    train_df = spark.createDataFrame(rows).coalesce(1)
    settings = dict(
        settings,
        n_estimators=1,
        max_depth=4,
        max_features=1.0,
        bootstrap=False,
        min_samples_split=120,
    )
    expected = predict_probabilities(
        train_on_all_columns(train_df, "grade", "RandomForestClassifier", settings),
        train_df,
    )
    monkeypatch.setattr(level_forest, "MIN_TREE_ROWS", 0)
    model = train_on_all_columns(train_df, "grade", "RandomForestClassifier", settings)
    assert model.fitted.arrays["child"].shape == (1, 31)
    np.testing.assert_allclose(
        predict_probabilities(model, train_df), expected, atol=1e-12
    )


def test_sampled_forest_approximates_mllib_ignores_partitioning_and_round_trips(
    spark, monkeypatch, rows, tmp_path
):
    train_df = spark.createDataFrame(rows).coalesce(1)
    params = dict(n_estimators=60, max_depth=5, max_samples=0.5, min_samples_split=20)
    expected = predict_probabilities(
        train_on_all_columns(train_df, "grade", "RandomForestClassifier", params),
        train_df,
    )
    monkeypatch.setattr(level_forest, "MIN_TREE_ROWS", 0)
    monkeypatch.setattr(level_forest, "_COUNTS_PER_CONCLUSION", 100_000)
    partitioned_dfs = train_df, train_df.repartition(5)
    model_a, model_b = (
        train_on_all_columns(df, "grade", "RandomForestClassifier", params)
        for df in partitioned_dfs
    )
    model_b.save(spark, str(tmp_path / "model"))
    actual = predict_probabilities(model_a, train_df)
    np.testing.assert_array_equal(
        actual,
        predict_probabilities(Model.load(spark, str(tmp_path / "model")), train_df),
    )
    np.testing.assert_allclose(actual.sum(axis=1), 1)
    assert abs(actual - expected).mean() < 0.03
    trees = map(Nodes, *(model_a.fitted.arrays[name] for name in Nodes._fields))
    assert (
        len({tuple(tree.leaves_of(rows[["a", "b", "c"]].to_numpy())) for tree in trees})
        == 60
    )
