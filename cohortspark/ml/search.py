"""Hyperparameter search over the penalty type and regularization strength of a logistic regression."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from statistics import fmean

import numpy as np
from pyspark.sql import DataFrame

from cohortspark.functions.names import col
from cohortspark.ml.logistic_sweep import (
    NO_FOLD,
    PENALTIES,
    Candidate,
    FitResult,
    fit_logistic_sweep,
)
from cohortspark.operators.scaling import standardize
from cohortspark.operators.selection import keep_finite
from cohortspark.workspace import create_small_table

DEFAULT_C_VALUES = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0)


@dataclass(frozen=True)
class SearchResult:
    """Each candidate's mean cross-validated macro F1, the best candidate, and its refit on the full dataset."""

    scores: dict[Candidate, float]
    best: Candidate
    refit: FitResult


def grid_search(
    table: DataFrame,
    features: Sequence[str],
    label: str,
    fold_col: str,
    n_folds: int,
    strengths: Sequence[float] = DEFAULT_C_VALUES,
) -> SearchResult:
    """Cross-validate both penalties at every C value in ``strengths``. Ties go to the first candidate in the grid."""
    grid = _build_param_grid(strengths)
    fold_ids = range(1, n_folds + 1)
    fold_candidates = [
        replace(candidate, held_out=fold_id)
        for candidate in grid
        for fold_id in (NO_FOLD, *fold_ids)
    ]
    fits = fit_logistic_sweep(table, features, label, fold_candidates, fold_col)

    def compute_mean_score(candidate: Candidate) -> float:
        confusion_matrices = [
            fits[replace(candidate, held_out=fold_id)].confusion for fold_id in fold_ids
        ]
        return fmean(macro_f1(matrix) for matrix in confusion_matrices if matrix.any())

    scores = {candidate: compute_mean_score(candidate) for candidate in grid}
    best = max(grid, key=scores.get)
    return SearchResult(scores, best, fits[best])


def macro_f1(confusion_matrix: np.ndarray) -> float:
    """Return the mean F1 score over the classes present in the true or predicted labels."""
    class_totals = confusion_matrix.sum(axis=0) + confusion_matrix.sum(axis=1)
    return fmean(
        2 * true_positives / total
        for true_positives, total in zip(confusion_matrix.diagonal(), class_totals)
        if total
    )


def penalty_path(
    table: DataFrame,
    features: Sequence[str],
    label: str,
    strengths: Sequence[float] = DEFAULT_C_VALUES,
) -> DataFrame:
    """Return the regularization path for the z-scored features.

    For each ``penalty`` and ``c``, reports the ``weight`` of every feature and the intercept, plus the ``objective``.
    Only rows with finite features and a label of 0 or 1 are used. The result is empty unless both labels occur.
    """
    valid_df = keep_finite(table, features).filter(col(label).isin(0, 1))
    rows = []
    if valid_df.select(col(label)).distinct().count() == 2:
        fits = fit_logistic_sweep(
            standardize(valid_df, features),
            features,
            label,
            _build_param_grid(strengths),
        )
        for candidate, fit in fits.items():
            weights = zip([*features, "intercept"], [*fit.weights, fit.intercept])
            rows += [
                (candidate.penalty, candidate.c, name, weight, fit.objective)
                for name, weight in weights
            ]
    schema = "penalty string, c double, feature string, weight double, objective double"
    return create_small_table(table.sparkSession, rows, schema)


def _build_param_grid(strengths: Sequence[float]) -> list[Candidate]:
    return [Candidate(float(c), penalty) for c in strengths for penalty in PENALTIES]
