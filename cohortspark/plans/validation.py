"""External validation of a hospital's mortality model on another site's study, run as a pipeline of persisted steps."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cohortspark.clinical import icd
from cohortspark.functions.names import Names
from cohortspark.ml.experiment import Evaluation
from cohortspark.ml.models import TooFewClassesError
from cohortspark.plans.chain import run_chain
from cohortspark.plans.cohorts import build_visit_features
from cohortspark.sources.filesystem import Location
from cohortspark.sources.parquet import read_parquet, write_tables
from cohortspark.sources.schemas import (
    DEATH_FLAG,
    STUDY_CATEGORICAL_COLUMNS,
    STUDY_NUMERIC_COLUMNS,
)


def validate_externally(
    spark: SparkSession,
    data_path: str,
    study_path: str,
    output_folder: str,
    class_weight: Mapping[str, float] | None = None,
    roots: Sequence[str] = icd.HEART_FAILURE_ROOTS,
) -> DataFrame:
    """Train on the hospital's visits, and score another site's records using the same fitted scaler and encoder.

    Returns ``record_id``, ``label``, ``probability`` and ``roc_auc``; the last two are null unless the hospital's
    visits contain both classes. The output of every step is kept in ``output_folder``.
    """
    folder = Location(spark, output_folder).qualified.path
    build_visit_features(spark, data_path, f"{folder}/visits.parquet", roots)
    steps = build_validation_steps(
        "visits.parquet", Location(spark, study_path).qualified.path, class_weight
    )
    try:
        run_chain(spark, {"folder": folder, "steps": steps}, resume=False)
    except TooFewClassesError:
        records = read_parquet(spark, f"{folder}/test.parquet").select(
            "record_id", col(DEATH_FLAG).alias("label")
        )
        null_evaluation = Evaluation(
            records.withColumn("probability", lit(None).cast("double")), "ROCAUC", None
        )
        write_tables(
            {
                "predictions": null_evaluation.predictions,
                "score": null_evaluation.score_table(),
            },
            folder,
        )
    score = read_parquet(spark, f"{folder}/score.parquet").first().ROCAUC
    return Evaluation(
        read_parquet(spark, f"{folder}/predictions.parquet"), "ROCAUC", score
    ).with_score("roc_auc")


def build_validation_steps(
    train_path: str, test_path: str, class_weight: Mapping[str, float] | None
) -> list[dict[str, Any]]:
    """The chain from two tables of study records to ``predictions.parquet`` and ``score.parquet``."""

    def make_step(
        operator: str, inputs: Names, outputs: Names, **params: Any
    ) -> dict[str, Any]:
        return {
            "operator": operator,
            "inputs": inputs,
            "outputs": outputs,
            "params": params,
        }

    train = "train.parquet"
    test = "test.parquet"
    columns = [*STUDY_NUMERIC_COLUMNS, *STUDY_CATEGORICAL_COLUMNS, DEATH_FLAG]
    steps = []
    for source_path, table, selected_columns in (
        (train_path, train, columns),
        (test_path, test, ["record_id", *columns]),
    ):
        steps.append(
            make_step(
                "select_features",
                source_path,
                f"selected_{table}",
                columns=selected_columns,
            )
        )
        steps.append(
            make_step(
                "keep_finite",
                f"selected_{table}",
                f"finite_{table}",
                columns=STUDY_NUMERIC_COLUMNS,
            )
        )
        steps.append(
            make_step(
                "keep_obeying",
                f"finite_{table}",
                f"used_{table}",
                rule=f"{DEATH_FLAG} in (0, 1)",
            )
        )
    steps.append(
        make_step(
            "fit_scaler",
            f"used_{train}",
            "scaler.parquet",
            columns=STUDY_NUMERIC_COLUMNS,
        )
    )
    steps.append(
        make_step(
            "fit_encoder",
            f"used_{train}",
            "encoder.parquet",
            columns=STUDY_CATEGORICAL_COLUMNS,
        )
    )
    for table in (train, test):
        steps.append(
            make_step(
                "apply_scaler", [f"used_{table}", "scaler.parquet"], f"scaled_{table}"
            )
        )
        steps.append(
            make_step("apply_encoder", [f"scaled_{table}", "encoder.parquet"], table)
        )
    model_params = {
        "target": DEATH_FLAG,
        "key": "record_id",
        "settings": {"class_weight": class_weight},
    }
    return [
        *steps,
        make_step(
            "ml_predictions",
            [train, test],
            ["predictions.parquet", "score.parquet"],
            **model_params,
        ),
    ]
