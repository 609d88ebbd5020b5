"""Evaluate the utility of synthetic data as a substitute for real training data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from cohortspark.functions.names import Names
from cohortspark.ml.experiment import evaluate
from cohortspark.ml.models import TooFewClassesError, train_on_all_columns
from cohortspark.session import map_concurrently
from cohortspark.workspace import create_small_table


def training_utility(
    sources: Mapping[str, DataFrame],
    holdout: DataFrame,
    target: str,
    exclude: Names = None,
) -> DataFrame:
    """Train the same logistic regression on each source of complete records and evaluate it on the holdout set.

    Returns ``trained_on``, ``n_train``, ``n_test`` and ``roc_auc``, which is null if a class is absent.
    """
    n_test = holdout.count()

    def train_and_evaluate(name: str) -> tuple:
        try:
            model = train_on_all_columns(
                sources[name], target, exclude=exclude, standardize=True
            )
            score = evaluate(model, holdout).score
        except TooFewClassesError:
            score = None
        return name, sources[name].count(), n_test, score

    rows = map_concurrently(holdout.sparkSession, train_and_evaluate, sources)
    return create_small_table(
        holdout.sparkSession,
        rows,
        "trained_on string, n_train long, n_test long, roc_auc double",
    )
