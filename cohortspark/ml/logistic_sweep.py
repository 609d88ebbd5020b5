"""Fit many logistic regressions on the same data using shared passes.

A grid search over 12 settings and 5 folds needs 72 models, which take thousands of passes over the data if
fitted sequentially. Here each pass aggregates the loss, gradient and Hessian for all models at once, and each
model then takes a proximal Newton step (Lee, Sun and Saunders, 2014), so about a dozen passes fit them all.
"""

import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_append, lit, size, zip_with

from cohortspark.batches import to_matrix, register_pickle_by_value
from cohortspark.functions.lookup import literal_array
from cohortspark.functions.names import col
from cohortspark.functions.wide import to_double_array
from cohortspark.ml.inputs import repartition_deterministically, held

register_pickle_by_value(__name__)

PENALTIES = ("l1", "l2")
NO_FOLD = 0

_RELATIVE_TOLERANCE = 1e-9
_MAX_PASSES = 100
_MAX_L1_ITERATIONS = 2000
_OVER_RELAXATION = 1.6
# Models are fitted in groups whose Hessians have at most this many entries in total.
_MAX_CURVATURE_ENTRIES = 1 << 24


@dataclass(frozen=True)
class Candidate:
    """A model that minimises ``c`` times the total log loss, plus the weights' L1 norm or half their squared L2 norm.

    The intercept is not penalised. Rows in the ``held_out`` fold are used for validation instead of training.
    """

    c: float
    penalty: str
    held_out: int = NO_FOLD

    def __post_init__(self) -> None:
        if self.penalty not in PENALTIES or not self.c > 0:
            raise ValueError(
                f"Expected a positive strength and a penalty from {PENALTIES}, got {self}"
            )


class FitResult(NamedTuple):
    """A fitted candidate. ``confusion[label, prediction]`` is the confusion matrix on its held-out rows."""

    weights: np.ndarray
    intercept: float
    objective: float
    confusion: np.ndarray

    def log_odds(self, features: Sequence[str]) -> Column:
        return log_odds(to_double_array(features), self.weights, self.intercept)


def log_odds(features: Column, weights: np.ndarray, intercept: float) -> Column:
    """Return a linear model's score for an ``array<double>`` column of features."""
    terms = zip_with(
        features, literal_array(weights.tolist(), "double"), lambda x, w: x * w
    )
    return aggregate(terms, lit(intercept), lambda acc, term: acc + term)


def fit_logistic_sweep(
    table: DataFrame,
    features: Sequence[str],
    label: str,
    candidates: Sequence[Candidate],
    fold: str | None = None,
) -> dict[Candidate, FitResult]:
    """Fit every candidate to convergence on finite ``features`` and a 0/1 ``label``. Fold numbers start at 1."""
    df = table.select(
        array_append(to_double_array(features), 1.0).alias("x"),
        col(label).cast("double").alias("y"),
        (col(fold) if fold else lit(1)).alias("fold"),
    )
    n_rows, width = df.count(), len(features) + 1
    group_size = _MAX_CURVATURE_ENTRIES // width**2
    if not n_rows:
        raise ValueError("There are no rows to train on")
    results = {}
    with held(repartition_deterministically(df, n_rows, len(candidates))) as df:
        if not group_size:
            return {
                candidate: _fit_with_mllib(df, candidate) for candidate in candidates
            }
        for start in range(0, len(candidates), group_size):
            group = candidates[start : start + group_size]
            results.update(zip(group, fit_newton(df, width, group)))
    return results


def _fit_with_mllib(df: DataFrame, candidate: Candidate) -> FitResult:
    """Minimise the same objective with MLlib, which uses many cheap passes, when the Hessian is too large to store."""
    features = array_to_vector(F.slice("x", 1, size("x") - 1)).alias("features")
    df = df.select(
        features,
        F.col("y").alias("label"),
        (F.col("fold") == candidate.held_out).alias("is_held_out"),
    )
    train_df = df.filter(~F.col("is_held_out"))
    scale = candidate.c * train_df.count()
    l1_ratio = float(candidate.penalty == "l1")
    params = dict(
        regParam=1 / scale,
        elasticNetParam=l1_ratio,
        standardization=False,
        maxIter=10_000,
        tol=1e-10,
    )
    model = LogisticRegression(**params).fit(train_df)
    confusion = np.zeros((2, 2))
    for actual, predicted, n in (
        model.transform(df.filter("is_held_out"))
        .groupBy("label", "prediction")
        .count()
        .collect()
    ):
        confusion[int(actual), int(predicted)] = n
    return FitResult(
        model.coefficients.toArray(),
        model.intercept,
        scale * model.summary.objectiveHistory[-1],
        confusion,
    )


def fit_newton(
    df: DataFrame, width: int, candidates: Sequence[Candidate], polish: bool = False
) -> list[FitResult]:
    """Minimise loss + penalty / c for all candidates on a cached DataFrame of ``x`` (ending in 1), ``y`` and ``fold``.

    ``polish`` applies the final step, which is too small to justify another pass, without evaluating it. Arrays have
    one row per candidate.
    """
    n_models = len(candidates)
    penalty_mask = np.append(np.ones(width - 1), 0.0)
    l1, l2 = (
        np.outer([(cand.penalty == kind) / cand.c for cand in candidates], penalty_mask)
        for kind in PENALTIES
    )
    held_out = np.array([cand.held_out for cand in candidates])
    weights = np.zeros((n_models, width))
    steps = np.zeros((n_models, width))
    objectives = np.full(n_models, np.inf)
    confusions = np.zeros((n_models, 2, 2))

    active = np.arange(n_models)
    for _ in range(_MAX_PASSES):
        # Backtracking line search: accept each active model's step, or halve it for the next pass if it overshoots.
        trial = weights[active] + steps[active]
        loss, confusion, gradient, curvature = _aggregate_loss_stats(
            df, trial, held_out[active]
        )
        objective = loss + (l1[active] * abs(trial) + l2[active] * trial**2 / 2).sum(
            axis=1
        )
        improved = objective <= objectives[active]
        accepted = active[improved]
        rejected = active[~improved]
        steps[rejected] /= 2
        weights[accepted], objectives[accepted], confusions[accepted] = (
            trial[improved],
            objective[improved],
            confusion[improved],
        )

        # Compute the next steps. A model has converged once its expected decrease is within tolerance.
        gradient = gradient[improved] + l2[accepted] * weights[accepted]
        curvature = curvature[improved] + np.eye(width) * (l2[accepted, None] + 1e-10)
        steps[accepted] = _compute_newton_steps(
            weights[accepted], gradient, curvature, l1[accepted]
        )
        l1_change = l1[accepted] * (
            abs(weights[accepted] + steps[accepted]) - abs(weights[accepted])
        )
        expected_decrease = -(gradient * steps[accepted] + l1_change).sum(axis=1)
        active = np.union1d(
            rejected,
            accepted[
                expected_decrease
                > _RELATIVE_TOLERANCE * np.maximum(objectives[accepted], 1)
            ],
        )
        if not len(active):
            break
    else:
        raise RuntimeError(
            f"No convergence in {_MAX_PASSES} passes for {[candidates[i] for i in active]}"
        )
    return [
        FitResult(coefs[:-1], float(coefs[-1]), float(cand.c * objective), confusion)
        for cand, coefs, objective, confusion in zip(
            candidates, weights + polish * steps, objectives, confusions
        )
    ]


def _compute_newton_steps(
    weights: np.ndarray, gradient: np.ndarray, curvature: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Return the step that minimises each model's quadratic approximation plus its L1 penalty."""
    steps = np.zeros_like(weights)
    is_smooth = ~l1.any(axis=1)
    steps[is_smooth] = -np.linalg.solve(
        curvature[is_smooth], gradient[is_smooth, :, None]
    )[:, :, 0]
    if not is_smooth.all():
        steps[~is_smooth] = _solve_l1_steps(
            weights[~is_smooth],
            gradient[~is_smooth],
            curvature[~is_smooth],
            l1[~is_smooth],
        )
    return steps


def _solve_l1_steps(
    weights: np.ndarray, gradient: np.ndarray, curvature: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Solve for the L1-penalised steps with over-relaxed ADMM (Boyd et al., 2011).

    Unlike coordinate descent, ADMM handles collinear indicator features well.
    """
    mean_curvature = np.einsum("mii->mi", curvature).mean(axis=1, keepdims=True)
    # The intercept is unpenalised, so its rho is zero and the linear solve determines it even if the loss is nearly flat.
    rho = np.sqrt(l1 * mean_curvature)
    threshold = np.sqrt(l1 / mean_curvature)
    inverse = np.linalg.inv(curvature + np.eye(weights.shape[1]) * rho[:, None])
    sparse = weights
    dual = (-gradient / rho.max(axis=1, keepdims=True)).clip(-threshold, threshold)
    for _ in range(_MAX_L1_ITERATIONS):
        dense = (
            weights
            + (inverse @ (rho * (sparse - dual - weights) - gradient)[:, :, None])[
                :, :, 0
            ]
        )
        update = _OVER_RELAXATION * (dense - sparse)
        prox_input = sparse + dual + update
        dual = prox_input.clip(-threshold, threshold)
        sparse = prox_input - dual
        if (
            abs(update).max(axis=1) <= 1e-4 * abs(sparse - weights).max(axis=1) + 1e-10
        ).all():
            break
    else:
        warnings.warn(
            f"An L1 step was taken as it stood after {_MAX_L1_ITERATIONS} iterations",
            stacklevel=2,
        )
    return sparse - weights


def _aggregate_loss_stats(
    df: DataFrame, weights: np.ndarray, held_out: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute each model's loss, held-out confusion matrix, gradient and Hessian in a single pass."""
    per_partition = df.mapInArrow(
        partial(_aggregate_partition_stats, weights, held_out),
        "model long, sums array<double>",
    )
    total = vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")
    per_model = per_partition.groupBy("model").agg(total).toArrow().sort_by("model")
    n_models, width = weights.shape
    loss, confusion, gradient, curvature = np.split(
        to_matrix(per_model["sums"]), [1, 5, 5 + width], axis=1
    )
    return (
        loss[:, 0],
        confusion.reshape(n_models, 2, 2),
        gradient,
        curvature.reshape(n_models, width, width),
    )


def _aggregate_partition_stats(
    weights: np.ndarray, held_out: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's partial sums for :func:`_aggregate_loss_stats`, concatenated into one array per model."""
    n_models, width = weights.shape
    sums = np.zeros((n_models, 5 + width + width**2))
    for batch in batches:
        inputs = to_matrix(batch["x"])
        labels = batch["y"].to_numpy()
        folds = batch["fold"].to_numpy()
        for fold in np.unique(held_out):
            is_train = folds != fold
            x = inputs[is_train]
            y = labels[is_train]
            x_val = inputs[~is_train]
            y_val = labels[~is_train].astype(int)
            for model in np.flatnonzero(held_out == fold):
                logits = x @ weights[model]
                log_normaliser = np.logaddexp(0, logits)
                probs = np.exp(logits - log_normaliser)
                x_scaled = x * np.sqrt(probs * (1 - probs))[:, None]
                confusion = np.bincount(
                    2 * y_val + (x_val @ weights[model] > 0), minlength=4
                )
                stats = [
                    (log_normaliser - y * logits).sum(),
                    confusion,
                    (probs - y) @ x,
                    (x_scaled.T @ x_scaled).ravel(),
                ]
                sums[model] += np.hstack(stats)
    yield pa.record_batch({"model": np.arange(n_models), "sums": pa.array(list(sums))})
