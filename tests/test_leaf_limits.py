"""Tests for trees limited by max_leaf_nodes, compared with a best-first reference implementation."""

import numpy as np
import pandas as pd
import pytest

from cohortspark.ml import best_first
from cohortspark.ml.inputs import Inputs
from cohortspark.ml.models import Model, train_on_all_columns
from cohortspark.ml.reports import PredictionTask, build_risk_group_report
from cohortspark.ml.training import Passes
from cohortspark.queries import models as queries
from cohortspark.sources.schemas import DEATH_FLAG
from tests import brute_force
from tests.support import data_dir, collect_sorted, table
from tests.test_more_models import records, one_hot_encode

FEATURE_COLUMNS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        rng.integers(30, size=(3000, 3)).astype(float), columns=FEATURE_COLUMNS
    )
    amount = np.sin(pdf.a / 5) + pdf.b * (pdf.c > 20) / 15 + rng.normal(size=3000) / 2
    return pdf.assign(amount=amount, grade=np.digitize(amount, [0, 1.2]))


def reference_tree_predictions(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, params: dict
) -> np.ndarray:
    """Return each row's leaf mean from a best-first tree that tries every threshold of every leaf at each step."""
    max_depth = params.get("max_depth", np.inf)
    min_samples_leaf = params.get("min_samples_leaf", 1)

    def weighted_mean(indices: np.ndarray) -> np.ndarray:
        return np.average(y[indices], axis=0, weights=weights[indices])

    def impurity(indices: np.ndarray) -> float:
        if params.get("criterion") == "entropy":
            return -weights[indices] @ np.log(y[indices] @ weighted_mean(indices))
        return weights[indices] @ ((y[indices] - weighted_mean(indices)) ** 2).sum(
            axis=1
        )

    def iter_splits(leaf_idx: int, indices: np.ndarray, depth: int):
        for column in x[indices].T:
            for sides in (
                (indices[column <= threshold], indices[column > threshold])
                for threshold in np.unique(column)[:-1]
            ):
                if depth < max_depth and min(map(len, sides)) >= min_samples_leaf:
                    yield impurity(indices) - sum(map(impurity, sides)), leaf_idx, [
                        (side, depth + 1) for side in sides
                    ]

    leaves = [(np.arange(len(x)), 0)]
    predictions = np.zeros(y.shape)
    while len(leaves) < params["max_leaf_nodes"]:
        candidates = (
            split
            for leaf_idx, leaf in enumerate(leaves)
            for split in iter_splits(leaf_idx, *leaf)
        )
        _, leaf_idx, children = max(candidates, key=lambda split: split[0])
        leaves[leaf_idx : leaf_idx + 1] = children
    for indices, _ in leaves:
        predictions[indices] = weighted_mean(indices)
    return predictions


@pytest.mark.parametrize(
    ("target", "settings"),
    [
        ("amount", {"max_leaf_nodes": 11}),
        ("amount", {"max_leaf_nodes": 6, "max_depth": 3, "min_samples_leaf": 300}),
        ("grade", {"max_leaf_nodes": 9, "class_weight": {"2": 3.5}}),
        ("grade", {"max_leaf_nodes": 7, "criterion": "entropy"}),
    ],
)
def test_tree_matches_best_first_reference(spark, rows, target, settings):
    is_classifier = target == "grade"
    train_df = spark.createDataFrame(rows[[*FEATURE_COLUMNS, target]]).coalesce(1)
    model = train_on_all_columns(
        train_df,
        target,
        f"DecisionTree{'Classifier' if is_classifier else 'Regressor'}",
        settings,
    )
    y = np.eye(3)[rows.grade] if is_classifier else rows[["amount"]].to_numpy()
    weights = np.where(
        rows.grade == 2, settings.get("class_weight", {}).get("2", 1), 1.0
    )
    expected = reference_tree_predictions(
        rows[FEATURE_COLUMNS].to_numpy(), y, weights, settings
    )
    np.testing.assert_allclose(
        np.vstack([row[-1] for row in model.predict(train_df).collect()]),
        expected,
        atol=1e-12,
    )


def test_pass_count_scales_with_depth_and_small_budget_gives_same_tree(
    spark, rows, monkeypatch
):
    train_df = spark.createDataFrame(rows.drop(columns="grade"))
    pass_sizes = []
    original_total = Passes.total
    monkeypatch.setattr(
        Passes,
        "total",
        lambda *args: pass_sizes.append(args[2]) or original_total(*args),
    )
    expected = train_on_all_columns(
        train_df, "amount", "DecisionTreeRegressor", {"max_leaf_nodes": 16}
    ).fitted.arrays
    assert len(pass_sizes) <= 8
    pass_sizes.clear()
    monkeypatch.setattr(best_first, "SUMS_PER_PASS", 600)
    actual = train_on_all_columns(
        train_df, "amount", "DecisionTreeRegressor", {"max_leaf_nodes": 16}
    ).fitted.arrays
    assert max(pass_sizes) <= 600
    np.testing.assert_equal(actual, expected)


def test_forest_respects_leaf_limit_ignores_partitioning_and_round_trips(
    spark, rows, tmp_path
):
    train_df = spark.createDataFrame(rows.drop(columns="amount"))
    params = {"n_estimators": 8, "max_leaf_nodes": 5}
    partitioned_dfs = train_df.coalesce(1), train_df.repartition(
        5
    ).sortWithinPartitions("b")
    model_a, model_b = (
        train_on_all_columns(df, "grade", "RandomForestClassifier", params)
        for df in partitioned_dfs
    )
    arrays = model_a.fitted.arrays
    assert np.isfinite(arrays["threshold"]).sum(axis=1).tolist() == [4] * 8
    assert (
        len(np.unique(arrays["means"][:, 0, 0])) == 8
        and len(np.unique(arrays["feature"][:, 0])) > 1
    )
    model_a.save(spark, str(tmp_path / "model"))
    assert collect_sorted(
        Model.load(spark, str(tmp_path / "model")).predict(train_df)
    ) == collect_sorted(model_b.predict(train_df))


def test_split_falls_back_to_other_features_when_sampled_feature_is_constant():
    train_df = table(
        "a double, b double, x double, y int",
        *[(1.0, 2.0, float(n), n // 4) for n in range(8)],
    )
    params = {
        "n_estimators": 9,
        "max_leaf_nodes": 10**9,
        "max_features": 1,
        "bootstrap": False,
    }
    arrays = train_on_all_columns(
        train_df, "y", "RandomForestClassifier", params
    ).fitted.arrays
    assert arrays["threshold"].tolist() == [[3.5, np.inf, np.inf]] * 9


def test_boosted_trees_respect_leaf_limit(spark, rows):
    train_df = spark.createDataFrame(rows.drop(columns="grade"))
    params = {"max_iter": 2, "max_leaf_nodes": 7}
    fitted = train_on_all_columns(
        train_df, "amount", "HistGradientBoostingRegressor", params
    ).fitted
    assert [(tree.numNodes + 1) // 2 for tree in fitted.trees] == [4, 4]


def test_risk_group_rules_reproduce_group_membership(spark):
    groups = queries.mortality_risk_groups(spark, data_dir("sf0.01")).toPandas()
    assert (
        groups["rank"].tolist() == list(range(1, 13))
        and groups.train_rate.is_monotonic_decreasing
    )
    operators = {">": np.greater, "<=": np.less_equal, "=": np.equal}
    for subset, prefix in (("train", "train"), ("holdout", "test")):
        visits = one_hot_encode(records(subset, DEATH_FLAG))
        rules = [
            [condition.rsplit(" ", 2) for condition in rule.split(" AND ")]
            for rule in groups.rule
        ]
        condition_masks = [
            [operators[op](visits[column], float(bound)) for column, op, bound in rule]
            for rule in rules
        ]
        group_masks = np.array([np.all(masks, axis=0) for masks in condition_masks])
        assert (group_masks.sum(axis=0) == 1).all() and group_masks.sum(
            axis=1
        ).tolist() == groups[f"n_{prefix}"].tolist()
        np.testing.assert_allclose(
            groups[f"{prefix}_rate"],
            [visits[DEATH_FLAG][mask].mean() for mask in group_masks],
        )
    scores = groups.train_rate.to_numpy() @ group_masks
    np.testing.assert_allclose(
        groups.roc_auc, brute_force.auc(visits[DEATH_FLAG].to_numpy(), scores)
    )


@pytest.mark.parametrize(
    ("outcomes", "expected"),
    [([0, 1], [(1, "true", 2, 0.5, 0, None, None)]), ([1, 1], []), ([], [])],
)
def test_risk_group_report_handles_unsplittable_data(outcomes, expected, tmp_path):
    train_df = table("x double, y int", *[(1.0, outcome) for outcome in outcomes])
    task = PredictionTask(
        train_df, train_df.limit(0), "y", Inputs.fit(train_df, "x", standardize=False)
    )
    assert collect_sorted(build_risk_group_report(task, str(tmp_path))) == expected


def test_leaf_limited_forest_has_higher_mortality_auc_than_single_tree(spark):
    result = (
        queries.leaf_limited_comparison(spark, data_dir("sf0.01"))
        .toPandas()
        .sort_values("record_id")
    )
    for _, predictions in result.groupby("model_name"):
        assert (
            predictions.record_id.tolist()
            == records("holdout", DEATH_FLAG).index.tolist()
        )
        np.testing.assert_allclose(
            predictions.roc_auc,
            brute_force.auc(predictions.label, predictions.probability),
        )
    auc_by_model = result.groupby("model_name").roc_auc.first()
    assert auc_by_model["random_forest"] > auc_by_model["decision_tree"] > 0.6
