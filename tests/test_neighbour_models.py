"""Test the k-nearest-neighbour join on numeric and categorical features, and the models and metrics that use it."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortspark.ml.inputs import Inputs
from cohortspark.ml.models import Model, train_model
from cohortspark.operators import neighbours
from cohortspark.operators.box_tree import NO_ID, Metric, grow, find_nearest_points
from cohortspark.operators.neighbours import find_k_nearest
from cohortspark.quality import privacy
from tests.support import collect_sorted, settings, table


def make_mixed_points(size: int, seed: int) -> np.ndarray:
    """Generate two numeric features (discretized to force ties) and two categorical ones (3-level and long-tailed)."""
    rng = np.random.default_rng(seed)
    numeric_features = rng.integers(12, size=(size, 2)) / 10
    return np.column_stack(
        [numeric_features, rng.integers(3, size=size), rng.zipf(1.3, size) % 5000]
    )


def pairwise_distances(
    queries: np.ndarray, targets: np.ndarray, cost=np.ones_like
) -> np.ndarray:
    squared_distances = sum(
        np.subtract.outer(queries[:, axis], targets[:, axis]) ** 2 for axis in (0, 1)
    )
    for query_codes, target_codes in zip(queries.T[2:], targets.T[2:]):
        squared_distances += np.not_equal.outer(
            query_codes, target_codes
        ) * np.add.outer(cost(query_codes), cost(target_codes))
    return np.sqrt(squared_distances)


def k_nearest_indices(distances: np.ndarray, k: int) -> np.ndarray:
    return np.argsort(distances.round(9), kind="stable")[:, :k]


@pytest.mark.parametrize("k", [1, 5, 500])
def test_cell_search_applies_mismatch_costs_and_breaks_ties_by_id(k):
    queries = make_mixed_points(700, 0)
    targets = make_mixed_points(6000, 1)
    metric = Metric(2, steps=[2, 40], costs=[0.02, 0.3, 7.0], decimals=9)
    _, ids = find_nearest_points(
        queries, targets, np.arange(6000), k, metric, np.full(700, np.inf), np.ones(700)
    )
    distances = pairwise_distances(
        queries,
        targets,
        lambda codes: np.select([codes < 2, codes < 40], [0.02, 0.3], 7.0),
    )
    np.testing.assert_array_equal(ids, k_nearest_indices(distances, k))


def test_excludes_points_beyond_radius():
    points = np.array([[0.0], [1.0], [2.0]])
    _, ids = find_nearest_points(
        points[:1], points, np.arange(3), 3, Metric(), np.ones(1), np.ones(1)
    )
    assert ids.tolist() == [[0, 1, NO_ID]]


def test_prunes_bounding_boxes_by_category_mismatch_cost():
    targets = make_mixed_points(20_000, 0)
    metric = Metric(2)
    tree, leaves = grow(targets, 200, metric)
    n_visits = sum(
        len(rows) for _, rows in tree.within(targets[:500], np.full(500, 1.4), metric)
    )
    assert n_visits < 0.06 * 500 * len(leaves)


def test_multi_cell_search_matches_brute_force_with_duplicate_targets():
    queries = make_mixed_points(400, 2)
    targets = make_mixed_points(4500, 3)
    targets[::3], queries[:5] = targets[0], targets[0]
    dfs = [
        table("id long, point array<double>", *enumerate(array.tolist()))
        for array in (queries, targets)
    ]
    result_df = find_k_nearest(*dfs, 7, Metric(2, decimals=9), cell_targets=120)
    _, ids, actual_distances = zip(
        *collect_sorted(result_df.select("id", "neighbours.id", "neighbours.distance"))
    )
    distances = pairwise_distances(queries, targets)
    np.testing.assert_array_equal(ids, k_nearest_indices(distances, 7))
    np.testing.assert_allclose(actual_distances, np.sort(distances)[:, :7], atol=1e-12)


def test_high_cardinality_search_visits_few_cells_and_stays_exact(monkeypatch):
    rng = np.random.default_rng(0)
    visit_counts = []
    original_search_cells = neighbours._search_cells
    points = np.column_stack(
        [rng.integers(60, size=(6300, 2)) / 20, rng.integers([900, 50], size=(6300, 2))]
    )
    queries, targets = points[:300], points[300:]
    queries[:10, 2] = -1

    def spy_search_cells(visits, *args, **kwargs):
        visit_counts.append(visits.count())
        return original_search_cells(visits, *args, **kwargs)

    monkeypatch.setattr(neighbours, "_search_cells", spy_search_cells)
    dfs = [
        table("id long, point array<double>", *enumerate(array.tolist()))
        for array in (queries, targets)
    ]
    result_df = find_k_nearest(*dfs, 5, Metric(2, decimals=9), cell_targets=100)
    _, ids, actual_distances = zip(
        *collect_sorted(result_df.select("id", "neighbours.id", "neighbours.distance"))
    )
    distances = pairwise_distances(queries, targets)
    np.testing.assert_array_equal(ids, k_nearest_indices(distances, 5))
    np.testing.assert_allclose(actual_distances, np.sort(distances)[:, :5], atol=1e-12)
    assert sum(visit_counts) < 8 * len(queries)


def test_excludes_points_with_different_keys():
    points = np.array([[0.0, 1], [5.0, 2], [9.0, 1]])
    metric = Metric(1, n_keys=1)
    queries = np.array([[5.0, 1], [5.0, 3]])
    _, ids = find_nearest_points(
        queries, points, np.arange(3), 3, metric, np.full(2, np.inf), np.ones(2)
    )
    assert ids.tolist() == [[2, 0, NO_ID], [NO_ID] * 3]


def test_salted_duplicate_pruning_keeps_lowest_ids(spark):
    targets = spark.range(0, 900, numPartitions=3).selectExpr(
        "id", "array(double(if(id % 3 = 0, 0, id))) AS point"
    )
    with settings({"spark.sql.optimizer.windowGroupLimitThreshold": 2}):
        result_df = find_k_nearest(table("point array<double>", ([0.0],)), targets, 5)
    assert result_df.select("neighbours.id").first().id == [0, 3, 6, 9, 12]


def test_high_cardinality_nndr_matches_dense_one_hot_encoding(spark, monkeypatch):
    rng = np.random.default_rng(0)
    codes = rng.permutation(np.append(np.arange(5000), rng.integers(8, size=2000)))
    pdf = pd.DataFrame(
        {
            "x": rng.normal(size=7000),
            "code": codes,
            "sex": rng.choice(["f", "m", None], 7000),
        }
    )
    train = slice(0, 3000)
    holdout = slice(3000, 4000)
    synthetic = slice(4000, 7000)
    point_dimensions = []
    original_two_nearest = privacy.two_nearest

    def two_nearest_with_small_cells(queries, targets, metric):
        point_dimensions.extend(
            df.select(F.size("point")).first()[0] for df in (queries, targets)
        )
        return original_two_nearest(queries, targets, cell_targets=300, metric=metric)

    monkeypatch.setattr(privacy, "two_nearest", two_nearest_with_small_cells)
    dfs = [
        spark.createDataFrame(pdf[row_slice])
        for row_slice in (train, holdout, synthetic)
    ]
    actual = (
        privacy.nndr(*dfs, ["code", "sex"], range(0, 101, 5))
        .toPandas()
        .sort_values("percentile")
    )

    dense = pd.get_dummies(pdf, columns=["code", "sex"], dummy_na=True).to_numpy(float)
    stddevs = dense[train].std(axis=0)
    dense /= np.where(stddevs > 0, stddevs, 1)
    squared_norms = (dense**2).sum(axis=1)
    for split, row_slice in (("train", train), ("holdout", holdout)):
        squared_distances = np.sort(
            np.add.outer(squared_norms[row_slice], squared_norms[synthetic])
            - 2 * dense[row_slice] @ dense[synthetic].T
        )
        ratios = np.sqrt(squared_distances[:, 0] / squared_distances[:, 1])
        np.testing.assert_allclose(
            actual[f"nndr_{split}"], np.percentile(ratios, actual.percentile), atol=1e-6
        )
    assert point_dimensions == [3, 3]


@pytest.mark.parametrize(
    ("name", "weights"),
    [("KNeighborsClassifier", "uniform"), ("KNeighborsRegressor", "distance")],
)
def test_reloaded_knn_models_match_brute_force(spark, tmp_path, name, weights):
    points = make_mixed_points(1500, 4)
    labels = np.random.default_rng(0).integers(3, size=1500)
    df = spark.createDataFrame(
        pd.DataFrame(points, columns=["a", "b", "point", "id"])
        .assign(y=labels)
        .reset_index()
    )
    train = df.where("index < 1200")
    test = df.where("index >= 1200")
    inputs = Inputs.fit(train, ["a", "b"], ["point", "id"], standardize=False)
    params = {"n_neighbors": 4, "weights": weights, "cell_rows": 100}
    train_model(train, "y", inputs, name, params, key="index").save(
        spark, str(tmp_path / "model")
    )
    actual = [
        row[-1]
        for row in collect_sorted(
            Model.load(spark, str(tmp_path / "model")).predict(test)
        )
    ]

    distances = pairwise_distances(points[1200:], points[:1200])
    nearest = k_nearest_indices(distances, 4)
    if name == "KNeighborsClassifier":
        np.testing.assert_allclose(actual, np.eye(3)[labels[nearest]].mean(axis=1))
    else:
        inverse_distances = 1 / np.maximum(
            np.take_along_axis(distances, nearest, 1), 1e-100
        )
        np.testing.assert_allclose(
            actual,
            np.average(labels[nearest], axis=1, weights=inverse_distances),
            atol=1e-12,
        )


def test_knn_handles_small_or_empty_training_set_and_null_features():
    train = table("x double, y double", (0.0, 1.0), (0.0, 1.0), (5.0, 4.0))
    test = table("x double", (None,), (1.0,), (1.0,))
    inputs = Inputs.fit(train, "x")
    model, empty_model = (
        train_model(df, "y", inputs, "KNeighborsRegressor")
        for df in (train, train.limit(0))
    )
    assert collect_sorted(model.predict(test)) == [(None, None), (1, 2), (1, 2)]
    assert collect_sorted(empty_model.predict(test)) == [
        (None, None),
        (1, None),
        (1, None),
    ]
    with pytest.raises(ValueError, match="at least one neighbour"):
        train_model(train, "y", inputs, "KNeighborsRegressor", {"n_neighbors": 0})
