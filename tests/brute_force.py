"""NumPy reference implementations of the library's Spark algorithms, for small inputs."""

from itertools import combinations

import numpy as np
import pandas as pd

_NULL_SENTINEL = "<null>"


def design(
    train_df: pd.DataFrame, df: pd.DataFrame, numeric, categorical=()
) -> np.ndarray:
    """Build the design matrix for ``df``, with standardisation and one-hot encoding fitted on ``train_df``."""
    numeric = list(numeric)
    columns = [
        (df[numeric] - train_df[numeric].mean())
        / train_df[numeric].std(ddof=0).replace(0, 1)
    ]
    for name in categorical:
        columns += [
            df[name].fillna(_NULL_SENTINEL) == value
            for value in train_df[name].fillna(_NULL_SENTINEL).unique()
        ]
    return np.column_stack(columns).astype(float)


def add_intercept(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x))])


def sigmoid(odds: np.ndarray) -> np.ndarray:
    return np.exp(odds - np.logaddexp(0, odds))


def _ridge_matrix(n_weights: int) -> np.ndarray:
    return np.diag([1.0] * (n_weights - 1) + [0.0])


def _solve_newton(x, y, l2_strength, inverse_link, variance_fn) -> np.ndarray:
    x = add_intercept(x)
    weights = np.zeros(x.shape[1])
    ridge = l2_strength * _ridge_matrix(x.shape[1])
    for _ in range(100):
        predicted = inverse_link(x @ weights)
        step = np.linalg.solve(
            (x.T * variance_fn(predicted)) @ x + ridge,
            x.T @ (predicted - y) + ridge @ weights,
        )
        weights -= step / max(1, abs(step).max())
    return weights


def ridge_weights(x, y, alpha=1.0) -> np.ndarray:
    return _solve_newton(x, np.asarray(y), alpha, lambda value: value, np.ones_like)


def poisson_weights(x, y, alpha=1.0) -> np.ndarray:
    return _solve_newton(x, np.asarray(y), alpha * len(x), np.exp, lambda mean: mean)


def fit_logistic(x, y, c=1.0, penalty="l2") -> np.ndarray:
    """Return logistic regression weights, with the intercept last. L1 uses accelerated proximal gradient descent."""
    y = np.asarray(y)
    if penalty == "l2":
        return _solve_newton(x, y, 1 / c, sigmoid, lambda prob: prob * (1 - prob))
    x = add_intercept(x)
    step_size = 4 / np.linalg.norm(x, 2) ** 2
    soft_threshold = step_size / c * _ridge_matrix(x.shape[1]).diagonal()
    weights = lookahead = np.zeros(x.shape[1])
    for iteration in range(3000):
        updated = lookahead - step_size * x.T @ (sigmoid(x @ lookahead) - y)
        previous = weights
        weights = np.sign(updated) * np.maximum(abs(updated) - soft_threshold, 0)
        lookahead = weights + iteration / (iteration + 3) * (weights - previous)
    return weights


def logistic_objective(x, y, weights, c, penalty) -> float:
    logits = add_intercept(x) @ weights
    penalty_term = (
        abs(weights[:-1]).sum() if penalty == "l1" else (weights[:-1] ** 2).sum() / 2
    )
    return c * (np.logaddexp(0, logits) - np.asarray(y) * logits).sum() + penalty_term


def softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def fit_multinomial(x, y_one_hot: np.ndarray) -> np.ndarray:
    x = add_intercept(x)
    n_features = x.shape[1]
    n_classes = y_one_hot.shape[1]
    weights = np.zeros((n_features, n_classes))
    ridge = _ridge_matrix(n_features)
    for _ in range(25):
        probs = softmax(x @ weights)
        covariance = probs[:, :, None] * (np.eye(n_classes) - probs[:, None, :])
        hessian = np.einsum("ni,nj,nab->iajb", x, x, covariance, optimize=True).reshape(
            weights.size, -1
        )
        gradient = x.T @ (probs - y_one_hot) + ridge @ weights
        step = np.linalg.lstsq(
            hessian + np.kron(ridge, np.eye(n_classes)), gradient.ravel()
        )[0]
        weights -= step.reshape(weights.shape) / max(1, abs(step).max())
    return weights


def auc(y_true, scores) -> float:
    y_true = np.asarray(y_true, bool)
    scores = np.asarray(scores)
    return (np.sign(np.subtract.outer(scores[y_true], scores[~y_true])).mean() + 1) / 2


def f1(y_true, y_pred) -> float:
    y_true = np.asarray(y_true, bool)
    y_pred = np.asarray(y_pred, bool)
    return 2 * (y_true & y_pred).sum() / max(1, y_true.sum() + y_pred.sum())


def two_nearest_distances(queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.array(
        [np.sort(np.linalg.norm(targets - query, axis=1))[:2] for query in queries]
    )


def solve_svm_dual(kernel: np.ndarray, signed_labels: np.ndarray) -> np.ndarray:
    """Solve the SVM dual for C = 1 by sequential minimal optimisation. Return the coefficients, then the intercept."""
    weights = np.zeros(len(signed_labels))
    errors = signed_labels.copy()
    lower_bounds = np.minimum(signed_labels, 0)
    upper_bounds = np.maximum(signed_labels, 0)
    while True:
        i_up = np.where(weights < upper_bounds, errors, -np.inf).argmax()
        i_low = np.where(weights > lower_bounds, errors, np.inf).argmin()
        if errors[i_up] - errors[i_low] < 1e-3:
            return np.append(weights, (errors[i_up] + errors[i_low]) / 2)
        unclipped_step = (errors[i_up] - errors[i_low]) / max(
            2 - 2 * kernel[i_up, i_low], 1e-12
        )
        step = min(
            unclipped_step,
            upper_bounds[i_up] - weights[i_up],
            weights[i_low] - lower_bounds[i_low],
        )
        weights[[i_up, i_low]] += step, -step
        errors -= step * (kernel[i_up] - kernel[i_low])


def split_impurities(
    values: np.ndarray, class_weights: np.ndarray
) -> dict[float, float]:
    """Return the weighted Gini impurity at each threshold midway between two adjacent values."""
    sums = pd.DataFrame(class_weights).groupby(values).sum()
    left = sums.cumsum().to_numpy()[:-1]
    sides = left, class_weights.sum(axis=0) - left
    impurities = sum(
        side.sum(axis=1) - (side**2).sum(axis=1) / side.sum(axis=1) for side in sides
    )
    return dict(zip((sums.index[:-1] + sums.index[1:]) / 2, impurities))


def pinball_objective(x, y, weights, quantile, alpha) -> float:
    residuals = y - add_intercept(x) @ weights
    return (
        np.maximum(quantile * residuals, (quantile - 1) * residuals).mean()
        + alpha * abs(weights[:-1]).sum()
    )


def fit_quantile_exact(x, y, quantile, alpha) -> np.ndarray:
    """Fit quantile regression by enumerating the LP vertices, where as many residuals or weights as possible are 0."""
    n_features = x.shape[1]
    constraints = np.vstack([add_intercept(x), np.eye(n_features + 1)[:-1]])
    rhs = np.append(y, np.zeros(n_features))
    active_sets = map(list, combinations(range(len(constraints)), n_features + 1))
    vertices = (
        np.linalg.solve(constraints[active_set], rhs[active_set])
        for active_set in active_sets
    )
    return min(
        vertices, key=lambda weights: pinball_objective(x, y, weights, quantile, alpha)
    )


def fit_quantile_irls(x, y, quantile, alpha) -> np.ndarray:
    """Fit quantile regression by iteratively reweighted least squares, when vertex enumeration is too expensive."""
    x, penalties = add_intercept(x), 2 * alpha * len(x) * _ridge_matrix(x.shape[1] + 1)
    weights = np.ones(x.shape[1])
    for _ in range(600):
        sample_weights = 1 / (abs(y - x @ weights) + 1e-7)
        hessian = (x.T * sample_weights) @ x + penalties / (abs(weights) + 1e-7)
        weights = np.linalg.solve(
            hessian, x.T @ (sample_weights * y + 2 * quantile - 1)
        )
    return weights
