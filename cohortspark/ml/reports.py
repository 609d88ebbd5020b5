"""Report tables for interpretable models: their weights or decision rules, along with test metrics."""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from cohortspark.functions.names import Names, col
from cohortspark.ml.experiment import Evaluation, evaluate
from cohortspark.ml.forest import Nodes
from cohortspark.ml.inputs import Inputs
from cohortspark.ml.models import Model, Settings, parse_settings, train_model
from cohortspark.ml.training import FEATURES, UnfittableError, apply_matrix_udf
from cohortspark.operators.reshape import union_with_label
from cohortspark.session import map_concurrently
from cohortspark.sources.parquet import write_parquet
from cohortspark.workspace import create_report_table

_QUANTILE_WEIGHTS_SCHEMA = "quantile double, feature string, weight double, objective double, coverage double, rmse double"
_BOOSTING_STAGES_SCHEMA = (
    "stage int, feature string, threshold double, left_class int, right_class int, error double, "
    "stage_weight double, roc_auc double"
)
_RISK_GROUPS_SCHEMA = "rank int, rule string, n_train long, train_rate double, n_test long, test_rate double, roc_auc double"


class PredictionTask(NamedTuple):
    """A train/test split for predicting ``target``. ``inputs`` is fitted on ``train``; ``key`` identifies test rows."""

    train: DataFrame
    test: DataFrame
    target: str
    inputs: Inputs
    key: Names = None


def build_quantile_report(
    task: PredictionTask,
    output_folder: str,
    quantiles: Sequence[float],
    settings: Settings = None,
) -> DataFrame:
    """Fit a linear model for each quantile, and return the ``weight`` of every ``feature`` and of the intercept.

    ``objective`` is the final training objective, ``coverage`` the fraction of test targets at or below their
    prediction, and ``rmse`` the test error. Writes the combined ``predictions`` and a ``score_<quantile>`` for each
    quantile. The report is empty if the training set is empty.
    """
    spark = task.train.sparkSession

    def fit_and_evaluate(quantile: float) -> tuple[list[tuple], DataFrame]:
        params = parse_settings(settings) | {"quantile": quantile}
        model = train_model(
            task.train, task.target, task.inputs, "QuantileRegressor", params
        )
        result = evaluate(model, task.test, task.key).stored_at(
            f"{output_folder}/score_{quantile}.parquet"
        )
        (coverage,) = result.predictions.agg(
            avg((col(task.target) <= F.col("prediction")).cast("int"))
        ).first()
        model_arrays = model.fitted.arrays
        weights = zip(
            [*task.inputs.feature_names, "intercept"], model_arrays["weights"].tolist()
        )
        rows = [
            (
                quantile,
                *feature_weight,
                float(model_arrays["objective"]),
                coverage,
                result.score,
            )
            for feature_weight in weights
        ]
        return rows, result.predictions

    try:
        weight_rows, prediction_dfs = zip(
            *map_concurrently(spark, fit_and_evaluate, quantiles)
        )
    except UnfittableError:
        return create_report_table(spark, [], _QUANTILE_WEIGHTS_SCHEMA)
    write_parquet(
        union_with_label(dict(zip(quantiles, prediction_dfs)), "quantile"),
        f"{output_folder}/predictions.parquet",
    )
    return create_report_table(
        spark, [row for rows in weight_rows for row in rows], _QUANTILE_WEIGHTS_SCHEMA
    )


def build_boosting_report(
    task: PredictionTask, output_folder: str, settings: Settings = None
) -> DataFrame:
    """Fit AdaBoost and return its decision stumps with the test ``roc_auc``, which is also written to ``score``.

    Classes are indexed from 0 in ascending order. The report is empty unless the training set has two classes.
    """
    try:
        model = train_model(
            task.train, task.target, task.inputs, "AdaBoostClassifier", settings
        )
        stages, result = model.fitted.stages, evaluate(model, task.test, task.key)
    except UnfittableError:
        stages, result = [], Evaluation(task.test, "ROCAUC", None)
    feature_names = task.inputs.feature_names
    score = result.stored_at(f"{output_folder}/score.parquet").score
    rows = [
        (number, feature_names[stage.feature], *stage[1:], score)
        for number, stage in enumerate(stages, start=1)
    ]
    return create_report_table(task.train.sparkSession, rows, _BOOSTING_STAGES_SCHEMA)


def build_risk_group_report(
    task: PredictionTask,
    output_folder: str,
    n_groups: int = 12,
    settings: Settings = None,
) -> DataFrame:
    """Segment the rows into at most ``n_groups`` with a decision tree, and return the ``rule`` defining each group.

    ``train_rate`` and ``test_rate`` are the fractions of a group's rows with the highest class label; ``test_rate`` is
    null for groups without test rows. ``rank`` 1 has the highest train rate. The tree's test ``roc_auc`` is also
    written to ``score``. The report is empty unless the training set has two classes.
    """
    spark = task.train.sparkSession
    params = parse_settings(settings) | {"max_leaf_nodes": n_groups}
    try:
        model = train_model(
            task.train, task.target, task.inputs, "DecisionTreeClassifier", params
        )
    except UnfittableError:
        Evaluation(task.test, "ROCAUC", None).stored_at(
            f"{output_folder}/score.parquet"
        )
        return create_report_table(spark, [], _RISK_GROUPS_SCHEMA)
    score = (
        evaluate(model, task.test, task.key)
        .stored_at(f"{output_folder}/score.parquet")
        .score
    )
    tree = Nodes(*(model.fitted.arrays[name][0] for name in Nodes._fields))
    train_stats, test_stats = map_concurrently(
        spark, lambda df: _compute_leaf_rates(model, tree, df), [task.train, task.test]
    )
    rules = sorted(
        _extract_leaf_rules(tree, task.inputs),
        key=lambda leaf_rule: (-train_stats[leaf_rule[0]][1], leaf_rule[0]),
    )
    rows = [
        (rank, rule, *train_stats[leaf], *test_stats.get(leaf, (0, None)), score)
        for rank, (leaf, rule) in enumerate(rules, 1)
    ]
    return create_report_table(spark, rows, _RISK_GROUPS_SCHEMA)


def _compute_leaf_rates(
    model: Model, tree: Nodes, df: DataFrame
) -> dict[int, tuple[int, float]]:
    leaf = apply_matrix_udf(
        lambda x: tree.leaves_of(x)[:, None].astype(float), vector_to_array(FEATURES)
    )[0].cast("int")
    is_case = model.class_index().eqNullSafe(len(model.classes) - 1).cast("int")
    leaves_df = model.inputs.vectorized(df, FEATURES).select(
        leaf.alias("leaf"), is_case.alias("is_case")
    )
    return {
        leaf: (n, rate)
        for leaf, n, rate in leaves_df.groupBy("leaf")
        .agg(count("*"), avg("is_case"))
        .collect()
    }


def _extract_leaf_rules(tree: Nodes, inputs: Inputs) -> Iterator[tuple[int, str]]:
    """Yield each leaf with its rule: the tightest bounds on each feature along its decision path."""
    feature_names = inputs.feature_names
    stack = [(0, {})]

    def format_condition(feature: int, low: float, high: float) -> str:
        if feature >= len(inputs.numeric):
            return f"{feature_names[feature]} = {int(high > 1)}"
        bounds = [
            (op, bound)
            for op, bound in ((">", low), ("<=", high))
            if math.isfinite(bound)
        ]
        return " AND ".join(
            f"{feature_names[feature]} {op} {bound:.12g}" for op, bound in bounds
        )

    while stack:
        node, ranges = stack.pop()
        feature, threshold, child = (array[node].item() for array in tree)
        if child == node:
            yield node, " AND ".join(
                format_condition(feature, *limits) for feature, limits in ranges.items()
            ) or "true"
        else:
            low, high = ranges.get(feature, (-math.inf, math.inf))
            stack.append((child, ranges | {feature: (low, threshold)}))
            stack.append((child + 1, ranges | {feature: (threshold, high)}))
