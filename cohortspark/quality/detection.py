"""Measure how well a classifier distinguishes synthetic from real records. A ROC AUC of 0.5 is chance level."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cohortspark.functions.names import Names, quote_columns, require_columns
from cohortspark.ml.experiment import Evaluation
from cohortspark.ml.inputs import Inputs
from cohortspark.ml.models import Settings, train_model
from cohortspark.ml.training import UnfittableError
from cohortspark.operators.reshape import union_with_label
from cohortspark.operators.sampling import add_train_test_split
from cohortspark.operators.selection import keep_finite
from cohortspark.workspace import materialize


def detect_synthetic(
    real: DataFrame,
    synthetic: DataFrame,
    key: Names,
    discrete: Names,
    model_name: str = "SVC",
    settings: Settings = None,
    train_size: float = 0.7,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Train a synthetic (``label`` 1) vs. real classifier and return the per-record scores and the ROC AUC.

    ``key`` must be unique within each table, and all other columns are used as features. Records with missing or
    non-finite numeric values are dropped. Scaling, category encoding and the model are fitted on a stratified training
    split, and ``roc_auc`` is computed on the test split. Each record gets its ``subset``, its ``margin`` and the
    ``probability`` that it is synthetic; the last two are null if there are too few records to fit the model.
    """
    key_cols = require_columns(real, key)
    categorical_cols = require_columns(real, discrete)
    if conflicts := {"label", "subset"}.intersection(map(str.lower, real.columns)):
        raise ValueError(
            f"The result has columns named {sorted(conflicts)}; rename those of the records"
        )
    numeric_cols = [
        name for name in real.columns if name not in (*key_cols, *categorical_cols)
    ]
    records = keep_finite(
        union_with_label(
            {0: real, 1: synthetic.select(*quote_columns(real.columns))}, "label"
        ),
        numeric_cols,
    )
    records = materialize(
        add_train_test_split(records, ["label", *key_cols], "label", train_size, seed),
        "drawn-records",
    )
    train_df = records.filter("subset = 'train'")
    try:
        model = train_model(
            train_df,
            "label",
            Inputs.fit(train_df, numeric_cols, categorical_cols),
            model_name,
            settings,
        )
        score_cols = {
            "margin": col("margins")[1],
            "probability": col("probabilities")[1],
        }
        scored_df = model.predict(records, with_margins=True).withColumns(score_cols)
    except UnfittableError:
        scored_df = records.withColumns(
            dict.fromkeys(("margin", "probability"), lit(None).cast("double"))
        )
    evaluation = Evaluation.on_test_subset(
        scored_df.select(
            "label", *quote_columns(key_cols), "subset", "margin", "probability"
        )
    )
    return evaluation.with_score("roc_auc"), evaluation.score_table()
