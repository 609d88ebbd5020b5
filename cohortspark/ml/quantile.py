"""Linear quantile regression (Koenker and Bassett, 1978) with L1 regularization."""

from functools import partial

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql.functions import array

from cohortspark.batches import register_pickle_by_value
from cohortspark.ml.kinked import MAX_WEIGHTS, NonsmoothProblem
from cohortspark.ml.logistic_sweep import log_odds
from cohortspark.ml.training import (
    FEATURES,
    ArrayRegressor,
    Passes,
    add_intercept_column,
)

register_pickle_by_value(__name__)

_TOLERANCE = 5e-4
# Smoothing leaves some weights near zero. They are zeroed if that raises the objective by at most this fraction.
_SPARSITY_TOLERANCE = 1e-5


class QuantileModel(ArrayRegressor):
    """A fitted quantile regressor. ``weights`` ends with the intercept; ``objective`` is the training objective."""

    @staticmethod
    def outputs(x: np.ndarray, weights: np.ndarray, **_: np.ndarray) -> np.ndarray:
        return add_intercept_column(x) @ weights.reshape(len(weights), -1)

    def _outputs(self) -> Column:
        *weights, intercept = self.arrays["weights"].tolist()
        return array(log_odds(vector_to_array(FEATURES), np.array(weights), intercept))


def fit_quantile(
    passes: Passes,
    *,
    quantile: float = 0.5,
    alpha: float = 1.0,
    fit_intercept: bool = True,
) -> QuantileModel:
    """Minimise the mean pinball loss plus ``alpha`` times the L1 norm of the weights, to within 0.1%."""
    shape = passes.shape
    if not 0 < quantile < 1 or alpha < 0:
        raise ValueError(
            f"Expected a quantile between 0 and 1 and an alpha from 0 on, got {quantile} and {alpha}"
        )
    if shape.n_features >= MAX_WEIGHTS:
        raise ValueError(
            f"Quantile regression sums a square of its inputs, so they must be under {MAX_WEIGHTS}"
        )
    is_intercept = np.arange(shape.n_features + 1) == shape.n_features
    scale = shape.target_deviation or 1.0
    problem = NonsmoothProblem(
        partial(_build_design, quantile, fit_intercept),
        ridge=partial(np.zeros, (len(is_intercept), len(is_intercept))),
        lasso=~is_intercept * float(alpha * shape.n_rows),
        start=is_intercept * shape.target_mean * fit_intercept,
        widest=scale,
        narrowest=1e-7 * min(scale, 1.0) + 1e-12 * (abs(shape.target_mean) + scale),
        tolerance=_TOLERANCE,
    )
    thresholds = np.append(0, scale * 0.5 ** np.arange(30, 3, -1))
    with passes.in_blocks() as blocks:
        (weights,) = problem.solve(blocks)
        trials = np.where(
            is_intercept[:, None] | (abs(weights)[:, None] > thresholds),
            weights[:, None],
            0.0,
        )
        losses = blocks.total(
            partial(_compute_pinball_losses, quantile, trials), len(thresholds)
        )
    objectives = losses / shape.n_rows + alpha * abs(trials[:-1]).sum(axis=0)
    sparsest_index = np.flatnonzero(
        objectives <= objectives.min() * (1 + _SPARSITY_TOLERANCE)
    )[-1]
    return QuantileModel(
        weights=trials[:, sparsest_index], objective=objectives[sparsest_index]
    )


def _build_design(
    quantile: float, fit_intercept: bool, x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, ...]:
    return (
        np.column_stack([x, np.full(len(y), float(fit_intercept))]),
        y,
        np.full(len(y), quantile - 0.5),
    )


def _compute_pinball_losses(
    quantile: float, trials: np.ndarray, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    residuals = y[:, None] - add_intercept_column(x) @ trials
    return np.maximum(quantile * residuals, (quantile - 1) * residuals).sum(axis=0)
