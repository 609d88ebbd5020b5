"""Fit a model on a training set and evaluate it on a test set."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, posexplode_outer, when

from cohortspark.functions.lookup import literal_array
from cohortspark.functions.names import Names, col, quote_columns, require_columns
from cohortspark.functions.numbers import is_present
from cohortspark.ml.metrics import rmse, roc_auc
from cohortspark.ml.models import Model, Settings, train_on_all_columns
from cohortspark.session import run_concurrently
from cohortspark.sources.parquet import write_parquet
from cohortspark.workspace import materialize, create_small_table


@dataclass(frozen=True)
class Evaluation:
    """A model's materialized test predictions, with the metric name (ROCAUC or RMSE) and score."""

    predictions: DataFrame
    metric: str
    score: float | None

    @classmethod
    def on_test_subset(cls, scored_df: DataFrame) -> "Evaluation":
        """Materialize rows with ``label``, ``probability`` and ``subset``, and compute ROC AUC on the 'test' subset."""
        predictions_df = materialize(scored_df, "predictions")
        return cls(
            predictions_df,
            "ROCAUC",
            roc_auc(predictions_df.filter("subset = 'test'"), "probability", "label")
            .first()
            .roc_auc,
        )

    def stored_at(self, path: str) -> "Evaluation":
        """Write the single-row :meth:`score_table` to ``path`` as Parquet and return ``self``."""
        write_parquet(self.score_table(), path)
        return self

    def score_table(self) -> DataFrame:
        return create_small_table(
            self.predictions.sparkSession, [(self.score,)], f"{self.metric} double"
        )

    def with_score(self, name: str) -> DataFrame:
        """Return the predictions with the score added as a constant column."""
        return self.predictions.withColumn(name, lit(self.score).cast("double"))


def ml_experiment(
    train: DataFrame,
    test: DataFrame,
    target: str,
    model_name: str = "LogisticRegression",
    settings: Settings = None,
    exclude: Names = None,
    standardize: bool = False,
) -> DataFrame:
    """Fit the named model on the non-target columns of ``train``, and return its ROCAUC or RMSE on ``test``."""
    model = train_on_all_columns(
        train, target, model_name, settings, exclude, standardize
    )
    return evaluate(model, test).score_table()


def ml_predictions(
    train: DataFrame,
    test: DataFrame,
    target: str,
    key: Names = None,
    model_name: str = "LogisticRegression",
    settings: Settings = None,
    exclude: Names = None,
    standardize: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Like ml_experiment, but return both the test predictions, identified by ``key``, and the score."""
    evaluation = evaluate(
        train_on_all_columns(train, target, model_name, settings, exclude, standardize),
        test,
        key,
    )
    return evaluation.predictions, evaluation.score_table()


def evaluate(
    model: Model, test: DataFrame, key: Names = None, per_class: bool = False
) -> Evaluation:
    """Score every test row. As in training, a missing target or a missing or non-finite numeric feature is an error.

    The predictions contain the ``key`` columns and, depending on the model:

    * regression, scored by RMSE: the target and ``prediction``;
    * binary, scored by ROC AUC: ``label`` (1 for the greater class, otherwise 0) and that class's ``probability``;
    * multiclass, or any classifier with ``per_class``, scored by micro-averaged one-vs-rest
      ROC AUC: one row per ``class_value``, with ``is_true`` and ``probability``.

    A row whose class was not seen during training counts as a negative for every class.
    """
    key_cols = quote_columns(require_columns(test, key))
    target_col = col(require_columns(test, model.target)[0])
    has_target = is_present(target_col, test.schema[model.target].dataType)
    scored_df = model.predict(test).withColumn(
        "_usable", model.inputs.complete & has_target
    )
    if model.classes is None:
        output_cols = {model.target: target_col, "prediction": F.col("prediction")}
    elif len(model.classes) == 2 and not per_class:
        output_cols = {
            "label": model.class_index().eqNullSafe(1).cast("int"),
            "probability": F.col("probabilities")[1],
        }
    else:
        exploded_probabilities = posexplode_outer(
            when(F.col("_usable"), F.col("probabilities"))
        )
        scored_df = scored_df.select(
            "*", exploded_probabilities.alias("_place", "_chance")
        )
        output_cols = {
            "class_value": get(literal_array(model.classes, "string"), "_place"),
            "is_true": model.class_index().eqNullSafe(F.col("_place")),
            "probability": F.col("_chance"),
        }
    predictions_df = materialize(
        scored_df.withColumns(output_cols).select(
            *key_cols, *quote_columns(output_cols), "_usable"
        ),
        "predictions",
    )

    def compute_metric() -> float | None:
        *_, label_col, prediction_col = output_cols
        if model.classes is None:
            return predictions_df.agg(
                rmse(col(label_col), col(prediction_col))
            ).first()[0]
        return roc_auc(predictions_df, prediction_col, label_col).first().roc_auc

    n_invalid, score = run_concurrently(
        test.sparkSession,
        predictions_df.filter(~F.col("_usable")).count,
        compute_metric,
    )
    if n_invalid:
        raise ValueError(
            f"{n_invalid} test rows lack the target or a finite number; drop or fill them first"
        )
    return Evaluation(
        predictions_df.drop("_usable"),
        "RMSE" if model.classes is None else "ROCAUC",
        score,
    )
