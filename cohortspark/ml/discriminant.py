"""Linear and quadratic discriminant analysis, fitting one Gaussian per class in two passes over the data."""

from collections.abc import Sequence
from functools import partial

import numpy as np

from cohortspark.batches import register_pickle_by_value
from cohortspark.ml.training import (
    ArrayClassifier,
    Passes,
    UnfittableError,
    softmax,
    add_intercept_column,
)

register_pickle_by_value(__name__)

_MAX_SCATTER_ENTRIES = 1 << 23
_SINGULARITY_TOLERANCE = 1e-12


class GaussianDiscriminantModel(ArrayClassifier):
    """Classifier defined by each class's mean, whitening matrix and constant log-density term."""

    @staticmethod
    def outputs(
        x: np.ndarray, means: np.ndarray, whiteners: np.ndarray, constants: np.ndarray
    ) -> np.ndarray:
        # Unlike matrix multiplication, einsum gives exactly the same result for identical rows.
        whitened = (
            np.einsum("ij,kj->ik", x - mean, whitener)
            for mean, whitener in zip(means, whiteners)
        )
        log_densities = (
            constants - np.column_stack([(z**2).sum(axis=1) for z in whitened]) / 2
        )
        return np.hstack([log_densities, softmax(log_densities)])


def fit_linear_discriminant(
    passes: Passes,
    *,
    shrinkage: float | None = None,
    priors: Sequence[float] | None = None,
) -> GaussianDiscriminantModel:
    """Fit LDA with a pooled covariance, shrunk by ``shrinkage`` towards the identity times its mean variance."""
    class_counts, means, scatters = _compute_class_moments(passes)
    pooled_cov = scatters.sum(axis=0) / max(class_counts.sum() - len(class_counts), 1)
    intensity = shrinkage or 0.0
    shrunk_cov = (1 - intensity) * pooled_cov + intensity * np.diag(
        pooled_cov
    ).mean() * np.eye(len(pooled_cov))
    return _build_gaussian_model(
        means,
        [shrunk_cov] * len(class_counts),
        class_counts if priors is None else priors,
    )


def fit_quadratic_discriminant(
    passes: Passes, *, reg_param: float = 0.0, priors: Sequence[float] | None = None
) -> GaussianDiscriminantModel:
    """Fit QDA with one sample covariance per class, shrunk by ``reg_param`` towards the identity."""
    class_counts, means, scatters = _compute_class_moments(passes)
    covariances = scatters / np.maximum(class_counts - 1, 1)[:, None, None]
    shrunk_covs = (1 - reg_param) * covariances + reg_param * np.eye(means.shape[1])
    return _build_gaussian_model(
        means, shrunk_covs, class_counts if priors is None else priors
    )


def _compute_class_moments(passes: Passes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-class counts, means and scatter matrices, using two passes to avoid catastrophic cancellation."""
    n_classes = passes.shape.n_classes
    n_features = passes.shape.n_features
    if n_classes * n_features**2 > _MAX_SCATTER_ENTRIES:
        raise ValueError(
            f"The covariances of {n_features} inputs in {n_classes} classes are too large to hold"
        )
    totals = passes.total(
        lambda x, y: np.equal.outer(np.arange(n_classes), y) @ add_intercept_column(x),
        n_classes * n_features,
    )
    means = totals[:, :-1] / totals[:, -1:]
    return (
        totals[:, -1],
        means,
        passes.total(
            partial(_compute_scatter_matrices, means), n_classes * n_features**2
        ),
    )


def _compute_scatter_matrices(
    means: np.ndarray, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    centered_by_class = (x[y == label] - mean for label, mean in enumerate(means))
    return np.array([centered.T @ centered for centered in centered_by_class])


def _build_gaussian_model(
    means: np.ndarray, covariances: Sequence[np.ndarray], priors: Sequence[float]
) -> GaussianDiscriminantModel:
    if len(priors) != len(means) or min(priors) <= 0:
        raise ValueError(f"Expected {len(means)} positive priors, got {priors}")
    if any(map(_is_singular, means, covariances)):
        raise UnfittableError(
            "A covariance is singular; drop constant and collinear inputs, or shrink it"
        )
    cholesky_factors = np.linalg.cholesky(covariances)
    constants = np.log(np.divide(priors, sum(priors))) - np.log(
        np.einsum("kii->ki", cholesky_factors)
    ).sum(axis=1)
    return GaussianDiscriminantModel(
        means=means, whiteners=np.linalg.inv(cholesky_factors), constants=constants
    )


def _is_singular(mean: np.ndarray, covariance: np.ndarray) -> bool:
    stddevs = np.sqrt(np.diag(covariance))
    if (stddevs <= _SINGULARITY_TOLERANCE * abs(mean)).any():
        return True
    return (
        np.linalg.eigvalsh(covariance / np.outer(stddevs, stddevs))[0]
        <= _SINGULARITY_TOLERANCE
    )
