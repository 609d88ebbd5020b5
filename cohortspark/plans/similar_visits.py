"""Predict a visit's outcome from its k nearest neighbours among earlier visits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, posexplode, when, year

from cohortspark.clinical import icd
from cohortspark.clinical.cohorts import visit_features
from cohortspark.clinical.visits import get_main_diagnoses
from cohortspark.ml.experiment import Evaluation
from cohortspark.ml.inputs import Inputs
from cohortspark.ml.metrics import rmse, roc_auc
from cohortspark.ml.models import Model, Settings, train_model
from cohortspark.operators.joins import prefilter_by_keys
from cohortspark.operators.selection import keep_finite
from cohortspark.session import map_concurrently, run_concurrently
from cohortspark.sources.hospital import Hospital
from cohortspark.sources.parquet import write_parquet, write_tables
from cohortspark.sources.schemas import (
    DEATH_FLAG,
    STUDY_CATEGORICAL_COLUMNS,
    STUDY_NUMERIC_COLUMNS,
)
from cohortspark.workspace import materialize

NUMERIC_FEATURES = [name for name in STUDY_NUMERIC_COLUMNS if name != "los_days"]
CATEGORICAL_FEATURES = [*STUDY_CATEGORICAL_COLUMNS, "main_diagnosis"]

_MODEL_BY_TARGET = {
    DEATH_FLAG: "KNeighborsClassifier",
    "los_days": "KNeighborsRegressor",
}


def run_similar_visits(
    spark: SparkSession,
    data_path: str,
    output_folder: str,
    first_test_year: int,
    roots: Sequence[str] = icd.HEART_FAILURE_ROOTS,
    settings: Settings = None,
) -> DataFrame:
    """Predict mortality and length of stay for each test visit from its nearest neighbours among earlier visits.

    Cohort visits with finite numeric values and a known outcome are written to ``train`` if admitted before
    ``first_test_year`` and to ``test`` otherwise. Distances use the scaled numeric features and the categorical
    features, including the main diagnosis. ``settings`` holds the k-NN hyperparameters, such as ``n_neighbors``.
    Writes and returns ``neighbours``, with one row per test visit and neighbour. Also writes ``mortality_score``
    and ``stay_score``.
    """
    visits = _build_visit_features(Hospital(spark, data_path), roots)
    is_train = year("admittime") < first_test_year
    splits = {
        "train": visits.filter(is_train),
        "test": visits.filter(~is_train.eqNullSafe(True)),
    }
    train, test = write_tables(splits, output_folder).values()
    inputs = Inputs.fit(train, NUMERIC_FEATURES, CATEGORICAL_FEATURES)

    def fit_model(target: str) -> Model:
        return train_model(
            train, target, inputs, _MODEL_BY_TARGET[target], settings, key="hadm_id"
        )

    mortality_model, los_model = map_concurrently(spark, fit_model, _MODEL_BY_TARGET)
    # Both models have the same neighbours, so run the search once and reuse the result.
    with_votes = mortality_model.neighbours.tally(
        mortality_model.neighbours.search(test),
        "shares",
        max(len(mortality_model.classes), 1),
    )
    zero_probability = when(isnotnull("shares"), 0.0)
    probability = (
        col("shares")[mortality_model.classes.index("1")]
        if "1" in mortality_model.classes
        else zero_probability
    )
    predictions = los_model.neighbours.tally(
        with_votes, "predicted_los_days"
    ).withColumn("probability", probability)
    outcome_columns = "row.hadm_id", f"row.{DEATH_FLAG}", "row.los_days"
    predictions = materialize(
        predictions.select(
            *outcome_columns, "neighbours", "probability", "predicted_los_days"
        ),
        "predicted",
    )

    mortality_auc, los_rmse = run_concurrently(
        spark,
        lambda: roc_auc(predictions, "probability", DEATH_FLAG).first().roc_auc,
        lambda: predictions.agg(
            rmse(col("los_days"), col("predicted_los_days"))
        ).first()[0],
    )
    neighbour_pairs = predictions.select(
        "*", posexplode("neighbours").alias("place", "neighbour")
    ).select(
        "hadm_id",
        (col("place") + 1).alias("ordinal"),
        col("neighbour.id").alias("neighbour_id"),
        "neighbour.distance",
        "probability",
        "predicted_los_days",
        lit(mortality_auc).cast("double").alias("roc_auc"),
        lit(los_rmse).cast("double").alias("rmse"),
    )
    Evaluation(predictions, "ROCAUC", mortality_auc).stored_at(
        f"{output_folder}/mortality_score.parquet"
    )
    Evaluation(predictions, "RMSE", los_rmse).stored_at(
        f"{output_folder}/stay_score.parquet"
    )
    return write_parquet(neighbour_pairs, f"{output_folder}/neighbours.parquet")


def _build_visit_features(hospital: Hospital, roots: Sequence[str]) -> DataFrame:
    valid_visits = keep_finite(
        visit_features(hospital, roots), STUDY_NUMERIC_COLUMNS
    ).filter(col(DEATH_FLAG).isin(0, 1))
    valid_visits = materialize(valid_visits, "usable-visits")
    with_diagnosis = valid_visits.join(
        get_main_diagnoses(
            prefilter_by_keys(hospital.diagnoses, valid_visits, ["hadm_id"])
        ),
        "hadm_id",
    )
    return materialize(
        with_diagnosis.join(
            hospital.admissions.select("hadm_id", "admittime"), "hadm_id"
        ),
        "visits",
    )
