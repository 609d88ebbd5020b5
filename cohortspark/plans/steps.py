"""Expose table operators as named file-to-file pipeline steps, for use from configuration or the command line."""

import inspect
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cohortspark.clinical.audits import conversion_audit, reading_leakage
from cohortspark.clinical.icd import standardize_codes
from cohortspark.clinical.labels import label_readmissions
from cohortspark.functions.names import Names, require_columns
from cohortspark.ml import metrics
from cohortspark.ml.experiment import ml_experiment, ml_predictions
from cohortspark.ml.search import penalty_path
from cohortspark.operators import (
    counts,
    dictionary,
    encoding,
    features,
    sampling,
    selection,
)
from cohortspark.operators.asof import asof_join
from cohortspark.operators.joins import merge
from cohortspark.operators.percentiles import column_percentiles
from cohortspark.operators.scaling import Scaler, standardize
from cohortspark.plans.ingest import read_export
from cohortspark.quality.constraints import constraint_score, keep_obeying
from cohortspark.quality.correlation import correlation_gap, correlation_matrix
from cohortspark.quality.detection import detect_synthetic
from cohortspark.quality.privacy import approximate_nndr, nndr_score
from cohortspark.quality.utility import training_utility
from cohortspark.sources.delimited import is_delimited
from cohortspark.sources.parquet import read_parquet
from cohortspark.sources.publish import publishing

FINGERPRINT_FILE = "_STEP"


class Operator(NamedTuple):
    """A function that takes ``n_inputs`` DataFrames plus keyword parameters and returns ``n_outputs`` DataFrames."""

    function: Callable[..., DataFrame | tuple[DataFrame, ...]]
    n_inputs: int = 1
    n_outputs: int = 1


def _ingest(table: DataFrame, columns: Names = None) -> DataFrame:
    """Convert a CSV or text file to Parquet, optionally keeping only ``columns``, in the file's column order."""
    selected_columns = require_columns(table, columns) or table.columns
    return selection.select_features(
        table, [name for name in table.columns if name in selected_columns]
    )


def _auto_encode(table: DataFrame) -> DataFrame:
    """Keep columns whose values are all numeric, and one-hot encode the others in place."""
    return encoding.auto_encode(table).table


def _fit_scaler(table: DataFrame, columns: Names) -> DataFrame:
    """Compute the mean and standard deviation of each given column, for use by apply_scaler."""
    return Scaler.fit(table, columns).to_table(table.sparkSession)


def _apply_scaler(table: DataFrame, scaler: DataFrame) -> DataFrame:
    """Standardise a table using the statistics saved by fit_scaler."""
    return Scaler.from_table(scaler).transform(table)


def _fit_encoder(table: DataFrame, columns: Names) -> DataFrame:
    """Collect the categories of each given column, for use by apply_encoder."""
    return encoding.fit_encoder(table, columns).to_table(table.sparkSession)


def _apply_encoder(table: DataFrame, encoder: DataFrame) -> DataFrame:
    """One-hot encode a table using the categories saved by fit_encoder; unseen values set no indicator."""
    return encoding.load_encoder(encoder).transform(table)


def _evaluate_training_utility(
    real: DataFrame,
    synthetic: DataFrame,
    holdout: DataFrame,
    target: str,
    exclude: Names = None,
) -> DataFrame:
    """Compare the holdout ROC AUC of the same model trained on real records and on synthetic records."""
    return training_utility(
        {"real": real, "synthetic": synthetic}, holdout, target, exclude
    )


OPERATORS = {
    "ingest": Operator(_ingest),
    "select_features": Operator(selection.select_features),
    "drop_missing": Operator(selection.drop_missing),
    "keep_finite": Operator(selection.keep_finite),
    "keep_obeying": Operator(keep_obeying),
    "retrieve_values": Operator(selection.retrieve_values),
    "find_unique_ids": Operator(selection.find_unique_ids),
    "sort_rows": Operator(selection.sort_rows),
    "merge": Operator(merge, n_inputs=2),
    "asof_join": Operator(asof_join, n_inputs=2),
    "count_by": Operator(counts.count_by),
    "class_counts": Operator(counts.class_counts),
    "crosstab": Operator(counts.crosstab),
    "column_profile": Operator(counts.column_profile),
    "percentiles": Operator(column_percentiles),
    "cast_columns": Operator(features.cast_columns),
    "to_numeric": Operator(features.to_numeric),
    "date_to_numeric": Operator(features.date_to_numeric),
    "engineer_feature": Operator(features.engineer_feature),
    "expand_feature": Operator(features.expand_feature),
    "one_hot": Operator(encoding.one_hot),
    "auto_encode": Operator(_auto_encode),
    "standardize": Operator(standardize),
    "fit_scaler": Operator(_fit_scaler),
    "apply_scaler": Operator(_apply_scaler, n_inputs=2),
    "fit_encoder": Operator(_fit_encoder),
    "apply_encoder": Operator(_apply_encoder, n_inputs=2),
    "fit_dictionary": Operator(dictionary.fit_dictionary),
    "apply_dictionary": Operator(dictionary.apply_dictionary, n_inputs=2),
    "train_test_split": Operator(sampling.train_test_split, n_outputs=2),
    "undersample": Operator(sampling.undersample),
    "standardize_codes": Operator(standardize_codes, n_inputs=2),
    "conversion_audit": Operator(conversion_audit, n_inputs=2),
    "reading_leakage": Operator(reading_leakage, n_inputs=2),
    "label_readmissions": Operator(label_readmissions),
    "ml_experiment": Operator(ml_experiment, n_inputs=2),
    "ml_predictions": Operator(ml_predictions, n_inputs=2, n_outputs=2),
    "penalty_path": Operator(penalty_path),
    "classification_report": Operator(metrics.classification_report),
    "roc_curve": Operator(metrics.roc_curve),
    "roc_auc": Operator(metrics.roc_auc),
    "correlation_matrix": Operator(correlation_matrix),
    "correlation_gap": Operator(correlation_gap, n_inputs=2),
    "domain_constraint": Operator(constraint_score),
    "nndr": Operator(nndr_score, n_inputs=3),
    "approximate_nndr": Operator(approximate_nndr, n_inputs=3),
    "detect_synthetic": Operator(detect_synthetic, n_inputs=2, n_outputs=2),
    "training_utility": Operator(_evaluate_training_utility, n_inputs=3),
}


@dataclass(frozen=True)
class Step:
    """An operator with its paths and parameters, validated on creation. An output may overwrite one of its inputs."""

    operator: str
    inputs: list[str]
    outputs: list[str]
    params: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.operator not in OPERATORS:
            raise ValueError(
                f"Unknown operator {self.operator!r}; choose from {list(OPERATORS)}"
            )
        function, n_inputs, n_outputs = OPERATORS[self.operator]
        if (len(self.inputs), len(set(self.outputs))) != (n_inputs, n_outputs):
            raise ValueError(
                f"{self.operator} takes {n_inputs} input path(s) and {n_outputs} output path(s)"
            )
        try:
            inspect.signature(function).bind(*self.inputs, **self.params)
        except TypeError as error:
            raise ValueError(f"Bad parameters for {self.operator}: {error}") from error

    def run(self, spark: SparkSession, fingerprint: str | None = None) -> None:
        """Run the operator on Parquet, CSV or text inputs and write Parquet outputs.

        If given, ``fingerprint`` is written into each output and published atomically with it.
        """
        results = OPERATORS[self.operator].function(
            *[self._read(spark, path) for path in self.inputs], **self.params
        )
        # Stage all outputs before publishing any, since one may overwrite an input that the others still need.
        with ExitStack() as stack:
            for path, result in zip(
                self.outputs, results if isinstance(results, tuple) else [results]
            ):
                staging_dir = stack.enter_context(publishing(spark, path))
                result.write.parquet(staging_dir.path)
                if fingerprint:
                    (staging_dir / FINGERPRINT_FILE).write_text(fingerprint)

    def _read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read an input. Dates and timestamps in delimited files stay strings if the step specifies a time format."""
        if not is_delimited(path):
            return read_parquet(spark, path)
        has_time_format = any(
            name.endswith("time_format") and value
            for name, value in self.params.items()
        )
        return read_export(spark, path, parse_times=not has_time_format)
