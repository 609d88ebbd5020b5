"""Logistic regression on sparse binary features, whose weight vector may be too large for a single machine.

If the weights fit within the broadcast threshold, MLlib broadcasts them on each iteration. Otherwise they are kept in a
DataFrame: margins and gradients are computed with joins, and the same minimum is found by preconditioned conjugate
gradient (Polak and Ribiere, 1969), with only a few aggregates collected to the driver.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    exp,
    explode,
    lit,
    monotonically_increasing_id,
    when,
)

from cohortspark.functions.names import col, quote_columns
from cohortspark.functions.vectors import indicator_vector
from cohortspark.ml.inputs import repartition_deterministically, held
from cohortspark.ml.models import TooFewClassesError
from cohortspark.operators.joins import merge
from cohortspark.workspace import IterationCheckpointer, materialize

BROADCAST_BYTES_CONFIG_KEY = "spark.cohortspark.broadcastWeightBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

_INTERCEPT_INDEX = -1
_MAX_PASSES = 5000
_MAX_DISTRIBUTED_STEPS = 500
# The distributed fit converges when no single weight's estimated update would change a margin by more than this.
_TOLERANCE = 2e-4
_STEP_SIZES = [0.0, *(2.0**power for power in range(-12, 5))]


@dataclass(frozen=True)
class BroadcastLogisticModel:
    """A logistic regression model whose weights fit in a single broadcast vector."""

    fitted: LogisticRegressionModel

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        """Add the ``probability`` of label 1 to a DataFrame with an ``indices`` column."""
        features_df = encoded_df.withColumn(
            "_features", indicator_vector(F.col("indices"), self.fitted.numFeatures)
        )
        probability = vector_to_array("_probability")[1].alias("probability")
        return self.fitted.transform(features_df).select(
            *quote_columns(encoded_df.columns), probability
        )


@dataclass(frozen=True)
class DistributedLogisticModel:
    """A logistic regression model stored as a DataFrame of ``index`` and ``weight``, with the intercept at index -1."""

    weights: DataFrame

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        """Add the ``probability`` of label 1 to a DataFrame with an ``indices`` column."""
        df = _add_row_ids(encoded_df)
        margins_df = _sum_by_row(_cells(df), self.weights, "weight").withColumnRenamed(
            "weight", "_margin"
        )
        return df.join(margins_df, "_row").select(
            *quote_columns(encoded_df.columns),
            _chance(F.col("_margin")).alias("probability"),
        )


def fit_sparse_logistic(
    encoded_df: DataFrame, label: str, n_features: int, c: float = 1.0
) -> BroadcastLogisticModel | DistributedLogisticModel:
    """Minimise ``c`` times the summed log loss plus half the squared weights; the intercept is not penalised.

    ``encoded_df`` must have a 0/1 ``label`` column and an ``indices`` column listing the distinct indices of each row's
    active features, all below ``n_features``.
    """
    train_df = encoded_df.select("indices", col(label).cast("double").alias("label"))
    binary_label = when(F.col("label").isin(0, 1), F.col("label").cast("int"))
    class_counts = dict(train_df.groupBy(binary_label).count().collect())
    if None in class_counts:
        raise ValueError(
            f"{class_counts[None]} training rows have a {label} other than 0 and 1"
        )
    if len(class_counts) < 2:
        raise TooFewClassesError(label, [str(value) for value in class_counts])
    if 8 * n_features > int(
        encoded_df.sparkSession.conf.get(
            BROADCAST_BYTES_CONFIG_KEY, str(DEFAULT_BROADCAST_BYTES)
        )
    ):
        return DistributedLogisticModel(
            _fit_distributed(
                _add_row_ids(train_df), c, math.log(class_counts[1] / class_counts[0])
            )
        )

    n_rows = sum(class_counts.values())
    column_params = dict(
        featuresCol="_features",
        probabilityCol="_probability",
        rawPredictionCol="",
        predictionCol="",
    )
    solver_params = dict(standardization=False, maxIter=_MAX_PASSES, tol=1e-9)
    estimator = LogisticRegression(
        regParam=1 / (c * n_rows), **solver_params, **column_params
    )
    feature_vector = indicator_vector(F.col("indices"), max(n_features, 1)).alias(
        "_features"
    )
    with held(
        repartition_deterministically(train_df, n_rows).select(feature_vector, "label")
    ) as features_df:
        return BroadcastLogisticModel(estimator.fit(features_df))


def _fit_distributed(train_df: DataFrame, c: float, intercept: float) -> DataFrame:
    """Fit the weights by conjugate gradient, using joins instead of a broadcast.

    Each iteration checkpoints the margins and optimizer state, so lineage stays short and a failure costs one step.
    """
    weight, direction, gradient, descent = (
        F.col(name) for name in ("weight", "direction", "slope", "descent")
    )
    penalty = when(F.col("index") == _INTERCEPT_INDEX, 0.0).otherwise(1 / c)
    nonzeros_df = _cells(train_df)
    checkpoint_margins = IterationCheckpointer("margins")
    checkpoint_weights = IterationCheckpointer("weights")
    margins_df = train_df.select("_row", "label", lit(intercept).alias("margin"))
    initial_cols = {
        "weight": (F.col("index") == _INTERCEPT_INDEX).cast("double") * intercept,
        "direction": lit(0.0),
    }
    state_df = (
        nonzeros_df.select("index")
        .distinct()
        .withColumns(initial_cols | {"descent": lit(0.0)})
    )
    prev_squared_norm = math.inf

    for _ in range(_MAX_DISTRIBUTED_STEPS):
        gradients_df = state_df.withColumnRenamed("descent", "earlier").join(
            _compute_derivatives(nonzeros_df, margins_df), "index"
        )
        gradients_df = gradients_df.withColumn("slope", gradient + penalty * weight)
        state_df = checkpoint_weights(
            gradients_df.withColumn(
                "descent", -gradient / (F.col("curvature") + penalty + 1e-12)
            )
        )
        aggregates = (
            F.sum(-gradient * descent),
            F.sum(-gradient * F.col("earlier")),
            F.max(F.abs(descent)),
        )
        squared_norm, cross_term, max_update = state_df.agg(*aggregates).first()
        if max_update <= _TOLERANCE:
            return state_df.select("index", "weight")

        state_df = state_df.withColumn(
            "direction",
            descent
            + max(0.0, (squared_norm - cross_term) / prev_squared_norm) * direction,
        )
        margins_df = checkpoint_margins(
            margins_df.join(_sum_by_row(nonzeros_df, state_df, "direction"), "_row")
        )
        step_size = _line_search(
            margins_df,
            state_df.select(
                penalty * weight * direction, penalty * direction * direction
            ),
        )
        margins_df = margins_df.select(
            "_row", "label", (F.col("margin") + step_size * direction).alias("margin")
        )
        state_df = state_df.select(
            "index",
            (weight + step_size * direction).alias("weight"),
            "direction",
            "descent",
        )
        prev_squared_norm = squared_norm if step_size else math.inf
    raise RuntimeError(f"No convergence in {_MAX_DISTRIBUTED_STEPS} steps")


def _compute_derivatives(nonzeros_df: DataFrame, margins_df: DataFrame) -> DataFrame:
    """Return the log loss gradient (``slope``) and Hessian diagonal (``curvature``) for each feature index."""
    probability = _chance(F.col("margin"))
    terms = {
        "slope": probability - F.col("label"),
        "curvature": probability * (1 - probability),
    }
    row_terms_df = margins_df.withColumns(terms).select("_row", *terms).hint("merge")
    return (
        nonzeros_df.join(row_terms_df, "_row")
        .groupBy("index")
        .agg(*[F.sum(name).alias(name) for name in terms])
    )


def _line_search(margins_df: DataFrame, penalty_terms_df: DataFrame) -> float:
    """Evaluate the objective's directional derivative at all step sizes in one pass, and interpolate its root."""
    direction = F.col("direction")
    loss_derivatives = [
        F.sum(
            (_chance(F.col("margin") + step_size * direction) - F.col("label"))
            * direction
        )
        for step_size in _STEP_SIZES
    ]
    constant, linear = (
        penalty_terms_df.toDF("constant", "linear").groupBy().sum().first()
    )
    derivatives = (
        np.array(margins_df.agg(*loss_derivatives).first())
        + constant
        + linear * np.array(_STEP_SIZES)
    )
    return float(np.interp(0, derivatives, _STEP_SIZES))


def _sum_by_row(
    nonzeros_df: DataFrame, per_index_df: DataFrame, value_col: str
) -> DataFrame:
    values_df = per_index_df.select("index", value_col).hint("merge")
    joined_df = merge(
        nonzeros_df, values_df, "index", "inner", match_nulls=False, salt_hot_keys=True
    )
    return joined_df.groupBy("_row").agg(F.sum(value_col).alias(value_col))


def _add_row_ids(df: DataFrame) -> DataFrame:
    return materialize(
        df.withColumn("_row", monotonically_increasing_id()), "numbered-rows"
    )


def _cells(df: DataFrame) -> DataFrame:
    return df.select(
        "_row",
        explode(array_append("indices", lit(_INTERCEPT_INDEX).cast("long"))).alias(
            "index"
        ),
    )


def _chance(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))
