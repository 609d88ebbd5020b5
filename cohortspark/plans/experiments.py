"""End-to-end mortality experiments, from the raw hospital tables to evaluation metrics."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from cohortspark.clinical import icd
from cohortspark.clinical.cohorts import SharedCohorts, disease_cohort
from cohortspark.clinical.labels import died_in_hospital
from cohortspark.functions.names import require_columns
from cohortspark.ml.inputs import Inputs
from cohortspark.ml.metrics import f1_score, roc_auc
from cohortspark.ml.models import TooFewClassesError, train_model
from cohortspark.operators.encoding import Encoded, Encoder, Feature
from cohortspark.operators.reshape import union_with_label
from cohortspark.operators.sampling import (
    flag_balanced_sample,
    flag_train_rows,
    train_test_split,
)
from cohortspark.operators.scaling import standardize
from cohortspark.operators.selection import drop_missing, select_features
from cohortspark.plans.cohorts import build_visit_features
from cohortspark.session import map_concurrently
from cohortspark.sources.hospital import Hospital
from cohortspark.sources.parquet import write_parquet, write_tables
from cohortspark.sources.schemas import (
    DEATH_FLAG,
    STUDY_CATEGORICAL_COLUMNS,
    STUDY_NUMERIC_COLUMNS,
)
from cohortspark.workspace import materialize, create_small_table

MORTALITY_NUMBERS = (
    "age",
    "bmi",
    "n_diagnoses",
    "n_medications",
    "los_hours",
    "bp_systolic",
    "bp_diastolic",
)
MORTALITY_CATEGORIES = (
    "admission_type",
    "admission_location",
    "insurance",
    "race",
    "marital_status",
    "gender",
)
# Cohort options for each run of the mortality model's ablation study.
ABLATIONS = {
    "all": {},
    "full_codes": {"by_root": False},
    "no_demographics": {"with_demographics": False},
    "no_diagnoses": {"with_diagnoses": False},
    "no_readings": {"with_readings": False},
    "no_medications": {"with_medications": False},
}


def run_mortality_experiment(
    spark: SparkSession,
    data_path: str,
    output_path: str,
    crosswalk_path: str | None = None,
    icd_code: str = icd.HEART_FAILURE,
    by_root: bool = True,
    with_demographics: bool = True,
    with_admissions: bool = True,
    with_diagnoses: bool = True,
    with_readings: bool = True,
    with_medications: bool = True,
    direction: str = "nearest",
    rebalance: bool = False,
    seed: int = 0,
    build_cohort: Callable[..., DataFrame] = disease_cohort,
) -> DataFrame:
    """Build a disease cohort, predict in-hospital mortality, and write the predictions with their test score."""
    if not with_admissions:
        raise ValueError(
            "The admission group holds the label, so a mortality experiment needs it"
        )
    cohort = build_cohort(
        Hospital(spark, data_path, crosswalk_path),
        icd_code,
        by_root=by_root,
        with_demographics=with_demographics,
        with_admissions=with_admissions,
        with_diagnoses=with_diagnoses,
        with_readings=with_readings,
        with_medications=with_medications,
        direction=direction,
    )
    return write_parquet(predict_mortality(cohort, rebalance, seed), output_path)


def compare_feature_groups(
    spark: SparkSession,
    data_path: str,
    output_folder: str,
    crosswalk_path: str | None = None,
    icd_code: str = icd.HEART_FAILURE,
    runs: Mapping[str, Mapping[str, bool]] = ABLATIONS,
) -> DataFrame:
    """Run the mortality experiment concurrently for each set of cohort options, writing each to ``<run>.parquet``."""
    shared_cohorts = SharedCohorts(runs.values())

    def run_ablation(run_name: str) -> DataFrame:
        path = f"{output_folder}/{run_name}.parquet"
        options = {**runs[run_name], "build_cohort": shared_cohorts.build}
        return run_mortality_experiment(
            spark, data_path, path, crosswalk_path, icd_code, **options
        )

    return union_with_label(
        dict(zip(runs, map_concurrently(spark, run_ablation, runs))), "run_name"
    )


def predict_mortality(
    cohort: DataFrame, rebalance: bool = False, seed: int = 0, train_size: float = 0.7
) -> DataFrame:
    """Train and evaluate a logistic regression on a stratified split of the cohort's visits with no missing values.

    Uses whichever mortality features are present in the cohort. Returns ``hadm_id``, ``label``,
    ``subset``, ``probability`` and the test ``roc_auc``. With ``rebalance``, survivors are undersampled to match
    the number of deaths, unsampled visits are marked 'unused', and the metric is the test ``f1``. If the training
    set does not contain both classes, no model is fitted and ``probability`` is null.
    """
    require_columns(cohort, DEATH_FLAG)
    selected = select_features(
        cohort,
        ["hadm_id", DEATH_FLAG, *MORTALITY_NUMBERS, *MORTALITY_CATEGORIES],
        strict=False,
    )
    visits = materialize(
        drop_missing(selected).withColumn("label", died_in_hospital()),
        "complete-visits",
    )
    if rebalance:
        visits = flag_balanced_sample(visits, "is_kept", "hadm_id", "label", seed)
    is_sampled = col("is_kept") if rebalance else lit(True)
    sampled = flag_train_rows(
        visits.filter(is_sampled), "is_train", "hadm_id", train_size, "label", seed
    )
    sampled = sampled.withColumn(
        "subset", when(col("is_train"), "train").otherwise("test")
    ).drop("is_train")
    visits = materialize(
        sampled.union(visits.filter(~is_sampled).withColumn("subset", lit("unused"))),
        "drawn-visits",
    )

    inputs = Inputs.fit(
        _filter_subset(visits, "train"),
        [name for name in MORTALITY_NUMBERS if name in visits.columns],
        [name for name in MORTALITY_CATEGORIES if name in visits.columns],
    )
    predictions = _fit_and_predict(visits, inputs)
    if rebalance:
        f1 = f1_score(col("label"), (col("probability") > 0.5).cast("int"))
        return predictions.withColumn(
            "f1", lit(_filter_subset(predictions, "test").agg(f1).first()[0])
        )
    return predictions.withColumn(
        "roc_auc", lit(_compute_test_auc(predictions)).cast("double")
    )


def build_feature_matrix(
    spark: SparkSession,
    data_path: str,
    output_folder: str,
    roots: Sequence[str] = icd.HEART_FAILURE_ROOTS,
) -> Encoded:
    """Store ``visits.parquet`` and, made from it, the complete, encoded and standardised ``matrix.parquet``.

    Categories are taken before incomplete visits are dropped, and scales afterwards.
    """
    visits = build_visit_features(
        spark, data_path, f"{output_folder}/visits.parquet", roots
    )
    encoder = Encoder.fit(visits, STUDY_CATEGORICAL_COLUMNS, nan_is_missing=True)
    matrix = encoder.encode(
        standardize(
            drop_missing(visits, [*STUDY_NUMERIC_COLUMNS, DEATH_FLAG]),
            STUDY_NUMERIC_COLUMNS,
        )
    )
    numeric_features = {
        name: Feature.numeric(name) for name in (*STUDY_NUMERIC_COLUMNS, DEATH_FLAG)
    }
    return Encoded(matrix.table, numeric_features | matrix.features).stored_at(
        f"{output_folder}/matrix.parquet"
    )


def run_matrix_experiment(
    spark: SparkSession,
    data_path: str,
    output_folder: str,
    roots: Sequence[str] = icd.HEART_FAILURE_ROOTS,
    train_size: float = 0.7,
    seed: int = 0,
) -> DataFrame:
    """Write the feature matrix, its stratified ``train`` and ``test`` splits, and a logistic regression's ``score``.

    Returns ``hadm_id``, ``label``, ``subset``, ``probability`` and the test ``roc_auc``.
    """
    matrix = build_feature_matrix(spark, data_path, output_folder, roots).table
    features = [name for name in matrix.columns if name not in ("hadm_id", DEATH_FLAG)]
    labelled = matrix.withColumn("label", died_in_hospital()).drop(DEATH_FLAG)
    train, test = train_test_split(labelled, train_size, "label", seed, key="hadm_id")
    splits = write_tables({"train": train, "test": test}, output_folder)

    predictions = _fit_and_predict(
        union_with_label(splits, "subset"),
        Inputs.fit(matrix, features, standardize=False),
    )
    score = _compute_test_auc(predictions)
    write_parquet(
        create_small_table(spark, [(score,)], "ROCAUC double"),
        f"{output_folder}/score.parquet",
    )
    return predictions.withColumn("roc_auc", lit(score).cast("double"))


def _filter_subset(visits: DataFrame, subset: str) -> DataFrame:
    return visits.filter(col("subset") == subset)


def _fit_and_predict(visits: DataFrame, inputs: Inputs) -> DataFrame:
    try:
        model = train_model(_filter_subset(visits, "train"), "label", inputs)
    except TooFewClassesError:
        return visits.select(
            "hadm_id", "label", "subset", lit(None).cast("double").alias("probability")
        )
    probability = when(col("subset") != "unused", col("probabilities")[1]).alias(
        "probability"
    )
    return materialize(
        model.predict(visits).select("hadm_id", "label", "subset", probability),
        "predictions",
    )


def _compute_test_auc(predictions: DataFrame) -> float | None:
    return (
        roc_auc(_filter_subset(predictions, "test"), "probability", "label")
        .first()
        .roc_auc
    )
