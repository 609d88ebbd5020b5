"""Test that training passes stay efficient on large datasets without changing the fitted models."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from cohortspark.ml import kinked, support_vectors
from cohortspark.ml.inputs import held
from cohortspark.ml.quantile import fit_quantile
from cohortspark.ml.training import Passes, TrainingShape

N_ROWS = 6000
X = np.random.default_rng(0).normal(size=(N_ROWS, 3))
Y = ((X**2).sum(axis=1) + np.random.default_rng(1).normal(size=N_ROWS) > 3).astype(
    float
)


@pytest.fixture
def passes(spark):
    shape = TrainingShape(N_ROWS, 3, N_ROWS, 2, smallest_class=int(Y.sum()))
    with held(
        spark.createDataFrame(pa.table({"x": X.tolist(), "y": Y})).repartition(2)
    ) as df:
        yield Passes(df, shape)


@pytest.fixture
def counted(spark, passes):
    """Return an instrumented ``Passes`` and an accumulator that counts the rows it reads."""
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return (
        Passes(passes.rows.mapInArrow(count_rows, passes.rows.schema), passes.shape),
        rows_read,
    )


def test_svm_with_sketched_hessian_matches_unsketched_fit(passes, monkeypatch):
    def fit_and_evaluate() -> tuple[float, np.ndarray]:
        model = support_vectors.fit_support_vectors(passes, n_components=60).arrays
        landmarks, (*weights, intercept) = model["landmarks"], model["weights"]
        data_kernel, landmark_kernel = (
            np.exp(-model["gamma"] * ((x[:, None] - landmarks) ** 2).sum(axis=2))
            for x in (X, landmarks)
        )
        margins = data_kernel @ weights + intercept
        objective = (
            np.maximum(0, 1 - (2 * Y - 1) * margins).sum()
            + weights @ landmark_kernel @ weights / 2
        )
        return objective, support_vectors.SupportVectorModel.outputs(X, **model)[:, -1]

    min_objective, probabilities = fit_and_evaluate()
    monkeypatch.setattr(kinked, "_MOST_UNSKETCHED_WEIGHTS", 10)
    monkeypatch.setattr(kinked, "_sums", None)
    sketched_objective, sketched_probabilities = fit_and_evaluate()
    assert (
        sketched_objective == pytest.approx(min_objective, rel=1e-3)
        and abs(sketched_probabilities - probabilities).max() < 0.02
    )


def test_svm_does_not_recompute_folds_on_every_pass(counted):
    passes, rows_read = counted
    support_vectors.fit_support_vectors(passes, n_components=20, gamma=0.3)
    assert rows_read.value <= 3 * N_ROWS


def test_partial_histograms_are_merged_on_executors_before_collect(passes):
    driver_merge_sizes = []

    def combine(acc, partial):
        driver_merge_sizes.append(len(partial))
        return acc + partial

    repartitioned_passes = Passes(
        passes.rows.repartition(6), replace(passes.shape, n_rows=72_000)
    )
    total = repartitioned_passes.total(
        lambda x, y: np.full(80_000, len(y)), 80_000, combine
    )
    assert set(total) == {N_ROWS} and not driver_merge_sizes


def test_quantile_regression_reads_input_once(counted):
    passes, rows_read = counted
    model = fit_quantile(passes, quantile=0.9, alpha=0.001)
    assert (
        model.arrays["weights"] == pytest.approx([0, 0, 0, 1], abs=1e-3)
        and rows_read.value == N_ROWS
    )


def test_line_search_terminates_when_loss_increase_is_rounding_error():
    problem = kinked.NonsmoothProblem(
        None,
        lambda: np.zeros((1, 1)),
        np.zeros(1),
        np.zeros(1),
        0.1,
        0.1,
        tolerance=0.05,
    )
    path = kinked._Path(problem, kinked.ALL_ROWS)
    losses = 50 + 1e-13 * (kinked._FRACTIONS == 1)
    path.step = np.array([1e-20])
    path.advance(np.hstack([100, 50, losses, 0]), lambda: np.ones((1, 1)))
    assert path.is_finished
