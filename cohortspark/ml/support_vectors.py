"""A support vector classifier with an RBF kernel and calibrated probabilities.

The decision function is a weighted sum of kernels centred on a bounded number of landmarks (the Nystroem method), so
each pass is linear in the row count. Only the landmarks are sampled: the hinge loss is minimised over all rows.
Probabilities come from Platt scaling (Platt, 1999), fitted on the out-of-fold margins of five-fold cross-validation.
"""

import math
from functools import partial

import numpy as np
from pyspark.sql.functions import (
    col,
    explode,
    get,
    monotonically_increasing_id,
    var_pop,
    xxhash64,
)

from cohortspark.batches import register_pickle_by_value
from cohortspark.ml.kinked import ALL_ROWS, BLOCK_ROWS, MAX_WEIGHTS, NonsmoothProblem
from cohortspark.ml.logistic_sweep import Candidate, fit_logistic_sweep
from cohortspark.ml.training import (
    ArrayClassifier,
    Passes,
    UnfittableError,
    apply_matrix_udf,
    softmax,
    add_intercept_column,
)
from cohortspark.workspace import materialize

register_pickle_by_value(__name__)

NUM_FOLDS = 5

_FEWEST_LANDMARKS, _MOST_LANDMARKS = 512, 2048
_SAMPLES_PER_LANDMARK = 8
# A sampled row with a residual below this is already approximated by the landmarks and adds nothing.
_RESIDUAL_TOLERANCE = 1e-6
# Smaller kernel values do not affect any sum, but their products underflow, which slows the CPU down severely.
_MIN_EXPONENT = -70.0
# Weak regularization, just enough to keep the calibration coefficients finite when the classes are separable.
_CALIBRATION_CANDIDATE = Candidate(10.0, "l2")


class SupportVectorModel(ArrayClassifier):
    """A fitted support vector classifier.

    ``weights`` holds one coefficient per landmark, followed by the intercept. ``curve`` holds the Platt scaling slope
    and intercept, which map a margin to log odds.
    """

    @staticmethod
    def outputs(
        x: np.ndarray,
        landmarks: np.ndarray,
        gamma: np.ndarray,
        weights: np.ndarray,
        curve: np.ndarray,
    ) -> np.ndarray:
        margins = _compute_margins(landmarks, gamma, weights, x)
        probabilities = softmax(
            np.column_stack([np.zeros(len(x)), np.polyval(curve, margins)])
        )
        return np.column_stack([-margins, margins, probabilities])


def fit_support_vectors(
    passes: Passes,
    *,
    C: float = 1.0,
    kernel: str = "rbf",
    gamma: float | str = "scale",
    probability: bool = True,
    n_components: int | None = None,
    random_state: int = 0,
) -> SupportVectorModel:
    """Minimise ``C`` times the summed hinge loss plus half the squared kernel norm; the intercept is not penalised.

    ``n_components`` is the number of landmarks. By default it scales with the square root of the row count, clamped
    between 512 and 2,048.
    """
    shape = passes.shape
    n_landmarks = n_components or min(
        max(4 * math.isqrt(shape.n_rows), _FEWEST_LANDMARKS), _MOST_LANDMARKS
    )
    if (
        kernel != "rbf"
        or not probability
        or not C > 0
        or not 0 < n_landmarks < MAX_WEIGHTS
    ):
        raise ValueError(
            f"Expected the kernel 'rbf', probabilities, a positive C and under {MAX_WEIGHTS} components"
        )
    if shape.smallest_class < NUM_FOLDS:
        raise UnfittableError(
            f"Calibration needs {NUM_FOLDS} rows of each class, but one has {shape.smallest_class}"
        )
    gamma = _resolve_gamma(passes, gamma)
    sample = passes.sample(
        _SAMPLES_PER_LANDMARK * max(n_landmarks, _FEWEST_LANDMARKS), random_state
    )
    landmarks = _select_landmarks(
        sample, n_landmarks, gamma, np.random.default_rng(random_state)
    )

    # Stratify the folds: sort each partition by class, then assign its rows round-robin.
    fold = (monotonically_increasing_id() % NUM_FOLDS).cast("int")
    folds_df = passes.rows.sortWithinPartitions("y", xxhash64("x")).withColumn(
        "fold", fold
    )
    design = partial(_build_design, _KernelFeatureMap(landmarks, gamma))
    ridge = partial(_build_ridge_matrix, landmarks, gamma, C)
    zeros = np.zeros(len(landmarks) + 1)
    problem = NonsmoothProblem(
        design, ridge, zeros, zeros, 0.5, 1e-3, tolerance=0.05, may_sketch=True
    )
    with Passes(folds_df, shape).in_blocks() as blocks:
        *fold_weights, weights = problem.solve(blocks, [*range(NUM_FOLDS), ALL_ROWS])

    out_of_fold_margin = get(
        apply_matrix_udf(
            partial(_compute_margins, landmarks, gamma, np.column_stack(fold_weights)),
            col("x"),
        ),
        "fold",
    )
    margins_df = materialize(
        folds_df.select(out_of_fold_margin.alias("margin"), "y"), "fold-margins"
    )
    (slope,), intercept, *_ = fit_logistic_sweep(
        margins_df, ["margin"], "y", [_CALIBRATION_CANDIDATE]
    )[_CALIBRATION_CANDIDATE]
    return SupportVectorModel(
        landmarks=landmarks, gamma=gamma, weights=weights, curve=[slope, intercept]
    )


def _resolve_gamma(passes: Passes, gamma: float | str) -> float:
    """Return gamma as a float: 'scale' is 1 / (n_features * pooled variance), and 'auto' is 1 / n_features."""
    n_features = passes.shape.n_features
    if gamma == "scale":
        return (
            1
            / n_features
            / (
                passes.rows.select(explode("x").alias("x")).agg(var_pop("x")).first()[0]
                or 1.0
            )
        )
    return 1 / n_features if gamma == "auto" else float(gamma)


def _select_landmarks(
    sample: np.ndarray, n_landmarks: int, gamma: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample landmarks in proportion to their residuals (randomly pivoted Cholesky; Chen et al., 2022)."""
    residuals = np.ones(len(sample))
    factors = np.zeros((n_landmarks, len(sample)))
    pivots = []
    while len(pivots) < n_landmarks and residuals.any():
        pivot = rng.choice(len(sample), p=residuals / residuals.sum())
        prev_factors = factors[: len(pivots)]
        residual_column = (
            np.exp(-gamma * ((sample - sample[pivot]) ** 2).sum(axis=1))
            - prev_factors[:, pivot] @ prev_factors
        )
        factors[len(pivots)] = residual_column / np.sqrt(residual_column[pivot])
        residuals -= factors[len(pivots)] ** 2
        residuals[residuals < _RESIDUAL_TOLERANCE] = 0
        pivots.append(pivot)
    return sample[pivots]


class _KernelFeatureMap:
    """Maps each row to its RBF kernel values against the landmarks, followed by a constant 1 for the intercept.

    Appending the squared norms as extra coordinates lets a single matrix product compute all exponents.
    """

    def __init__(self, landmarks: np.ndarray, gamma: float) -> None:
        self._origin = landmarks[0]
        shifted_landmarks = landmarks - landmarks[0]
        factors = gamma * np.vstack(
            [
                2 * shifted_landmarks.T,
                -np.ones(len(shifted_landmarks)),
                -(shifted_landmarks**2).sum(axis=1),
            ]
        )
        self._factors = np.pad(factors, ((0, 0), (0, 1)))

    def __call__(self, x: np.ndarray) -> np.ndarray:
        shifted_x = x - self._origin
        exponents = (
            add_intercept_column(
                np.column_stack([shifted_x, (shifted_x**2).sum(axis=1)])
            )
            @ self._factors
        )
        return np.exp(
            np.clip(exponents, _MIN_EXPONENT, 0, out=exponents), out=exponents
        )


def _build_ridge_matrix(landmarks: np.ndarray, gamma: float, c: float) -> np.ndarray:
    return np.pad(_KernelFeatureMap(landmarks, gamma)(landmarks)[:, :-1], (0, 1)) / c


def _build_design(
    kernels: _KernelFeatureMap, x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, ...]:
    return kernels(x), 2 * y - 1, y - 0.5


def _compute_margins(
    landmarks: np.ndarray, gamma: float, weights: np.ndarray, x: np.ndarray
) -> np.ndarray:
    """Return the margins, rounded so identical rows tie: a matrix product's last digits depend on row position."""
    feature_map = _KernelFeatureMap(landmarks, gamma)
    blocks = np.split(x, range(BLOCK_ROWS, len(x), BLOCK_ROWS))
    return np.concatenate([feature_map(block) @ weights for block in blocks]).round(8)
