"""A pipeline stage that minimises MLlib's logistic regression objective in about ten passes instead of hundreds.

The one-hot columns of a categorical feature sum to one, leaving directions in which only the penalty changes. MLlib's
solver converges slowly along these, increasingly so as the row count grows. Newton's method is not affected.
"""

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasProbabilityCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_append, col, exp, lit, transform

from cohortspark.ml.logistic_sweep import Candidate, log_odds, fit_newton
from cohortspark.ml.training import MARGIN

# The cost of a Newton pass is quadratic in the feature count, so MLlib's solver is faster above this limit.
_MAX_FEATURES = 256


class FewPassLogisticModel(
    Model,
    HasFeaturesCol,
    HasProbabilityCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Binary logistic model that adds margin and probability vector columns, with one entry per class."""

    weights = Param(
        Params._dummy(),
        "weights",
        "the coefficients, then the intercept",
        TypeConverters.toListFloat,
    )

    def __init__(self, **params: object) -> None:
        super().__init__()
        self._set(**params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        *coefficients, intercept = self.getOrDefault(self.weights)
        logit = log_odds(
            vector_to_array(col(self.getFeaturesCol())),
            np.array(coefficients),
            intercept,
        )
        probabilities = transform(
            array(1 / (1 + exp(-logit))), lambda p: array(1 - p, p)
        )[0]
        margins = array_to_vector(array(-logit, logit))
        return dataset.withColumns(
            {MARGIN: margins, self.getProbabilityCol(): array_to_vector(probabilities)}
        )


class FewPassLogisticRegression(Estimator):
    """Minimises the objective of ``estimator`` on ``n_rows`` rows of standardised numeric and one-hot features."""

    def __init__(
        self, estimator: LogisticRegression, n_rows: int, n_features: int
    ) -> None:
        super().__init__()
        self._stated = estimator
        self._n_features = n_features
        self._candidate = Candidate(1 / (estimator.getRegParam() * n_rows), "l2")

    @staticmethod
    def can_replace(estimator: Estimator, n_features: int, n_classes: int) -> bool:
        """Check for an unweighted binary logistic regression with few features, an intercept and an L2 penalty."""
        if not isinstance(estimator, LogisticRegression) or n_features > _MAX_FEATURES:
            return False
        is_binary = n_classes == 2 and estimator.getFamily() != "multinomial"
        is_ridge = estimator.getRegParam() > 0 and estimator.getElasticNetParam() == 0
        return (
            is_binary
            and is_ridge
            and estimator.getFitIntercept()
            and not estimator.isSet(estimator.weightCol)
        )

    def _fit(self, dataset: DataFrame) -> FewPassLogisticModel:
        features_col = self._stated.getFeaturesCol()
        probability_col = self._stated.getProbabilityCol()
        x = array_append(vector_to_array(col(features_col)), 1.0)
        train_df = dataset.select(x, self._stated.getLabelCol(), lit(1)).toDF(
            "x", "y", "fold"
        )
        (solution,) = fit_newton(
            train_df, self._n_features + 1, [self._candidate], polish=True
        )
        weights = [*solution.weights, solution.intercept]
        return FewPassLogisticModel(
            featuresCol=features_col, probabilityCol=probability_col, weights=weights
        )
