"""Train and save models, run batch inference with saved models, and report on interpretable models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortspark.functions.names import Names, as_list
from cohortspark.ml.inputs import Inputs
from cohortspark.ml.models import Model, Settings, train_on_all_columns
from cohortspark.ml.reports import (
    PredictionTask,
    build_boosting_report,
    build_quantile_report,
    build_risk_group_report,
)
from cohortspark.sources.parquet import read_parquet, write_parquet


def train_and_store(
    spark: SparkSession,
    train_path: str,
    model_path: str,
    target: str,
    model_name: str = "LogisticRegression",
    settings: Settings = None,
    exclude: Names = None,
    standardize: bool = True,
) -> Model:
    """Fit the named model on all columns except ``target`` and ``exclude``, and save it with its scaling and encoding."""
    model = train_on_all_columns(
        read_parquet(spark, train_path),
        target,
        model_name,
        settings,
        exclude,
        standardize,
    )
    model.save(spark, model_path)
    return model


def apply_stored_model(
    spark: SparkSession, model_path: str, input_path: str, output_path: str
) -> DataFrame:
    """Load a saved model and write the input table with the model's predictions added."""
    return write_parquet(
        Model.load(spark, model_path).predict(read_parquet(spark, input_path)),
        output_path,
    )


def report_quantile_weights(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_folder: str,
    target: str,
    key: Names = None,
    quantiles: Sequence[float] = (0.1, 0.5, 0.9),
    settings: Settings = None,
) -> DataFrame:
    """Fit a linear model per quantile on standardised features, and write the ``weights``, predictions and score."""
    task = _load_task(spark, train_path, test_path, target, key, standardize=True)
    return write_parquet(
        build_quantile_report(task, output_folder, quantiles, settings),
        f"{output_folder}/weights.parquet",
    )


def report_boosted_rules(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_folder: str,
    target: str,
    key: Names = None,
    settings: Settings = None,
) -> DataFrame:
    """Fit AdaBoost on unscaled features, and write its weighted decision stumps as ``rules``, along with its score."""
    task = _load_task(spark, train_path, test_path, target, key, standardize=False)
    return write_parquet(
        build_boosting_report(task, output_folder, settings),
        f"{output_folder}/rules.parquet",
    )


def report_risk_groups(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_folder: str,
    target: str,
    key: Names = None,
    n_groups: int = 12,
    settings: Settings = None,
) -> DataFrame:
    """Fit a small decision tree on unscaled features, and write its leaves as ``groups`` with rules and outcome rates."""
    task = _load_task(spark, train_path, test_path, target, key, standardize=False)
    return write_parquet(
        build_risk_group_report(task, output_folder, n_groups, settings),
        f"{output_folder}/groups.parquet",
    )


def _load_task(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    target: str,
    key: Names,
    standardize: bool,
) -> PredictionTask:
    train = read_parquet(spark, train_path)
    test = read_parquet(spark, test_path)
    return PredictionTask(
        train,
        test,
        target,
        Inputs.of_all_columns(train, [target, *as_list(key)], standardize),
        key,
    )
