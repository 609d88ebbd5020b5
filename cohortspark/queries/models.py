"""Queries that fit models on the training records, evaluate them on the holdout set, and score simple baselines."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from cohortspark.functions.names import Names
from cohortspark.functions.times import hours_between, whole_seconds_between
from cohortspark.ml import metrics
from cohortspark.ml.experiment import Evaluation, evaluate
from cohortspark.ml.inputs import Inputs
from cohortspark.ml.models import Model, TooFewClassesError, train_model
from cohortspark.ml.reports import (
    PredictionTask,
    build_boosting_report,
    build_quantile_report,
    build_risk_group_report,
)
from cohortspark.ml.search import penalty_path
from cohortspark.ml.training import UnfittableError
from cohortspark.operators.reshape import union_with_label
from cohortspark.operators.selection import keep_finite
from cohortspark.quality.detection import detect_synthetic
from cohortspark.quality.utility import training_utility
from cohortspark.queries.sql_parts import STAY_SECONDS_SQL, unpivot_numeric_sql
from cohortspark.session import map_concurrently
from cohortspark.sources.hospital import read_table
from cohortspark.sources.parquet import write_parquet
from cohortspark.sources.schemas import (
    DEATH_FLAG,
    STUDY_CATEGORICAL_COLUMNS,
    STUDY_NUMERIC_COLUMNS,
)
from cohortspark.workspace import new_temp_path, create_small_table

# SQL predicate for each target column that selects the records with a valid target value.
_VALID_TARGET_FILTERS = {
    DEATH_FLAG: f"{DEATH_FLAG} IN (0, 1)",
    "admission_type": "admission_type IS NOT NULL",
    "n_medications": "n_medications >= 0",
    "los_days": "true",
}
# (target, model name, JSON settings) for experiments that run concurrently.
_TREE_MODELS = {
    "decision_tree": (
        DEATH_FLAG,
        "DecisionTreeClassifier",
        '{"max_depth": 5, "random_state": 0}',
    ),
    "random_forest": (
        DEATH_FLAG,
        "RandomForestClassifier",
        '{"n_estimators": 100, "max_depth": 8, "random_state": 0}',
    ),
    "gradient_boosting": (
        DEATH_FLAG,
        "GradientBoostingClassifier",
        '{"n_estimators": 100, "max_depth": 3, "learning_rate": 0.1, "random_state": 0}',
    ),
}
_OTHER_MODELS = {
    "naive_bayes": (DEATH_FLAG, "GaussianNB", "{}"),
    "neural_network": (DEATH_FLAG, "MLPClassifier", '{"hidden_layer_sizes": [8]}'),
    "lasso": ("los_days", "Lasso", '{"alpha": 0.05}'),
}
_LEAF_LIMITED_MODELS = {
    "decision_tree": (
        DEATH_FLAG,
        "DecisionTreeClassifier",
        '{"max_leaf_nodes": 16, "criterion": "entropy"}',
    ),
    "random_forest": (
        DEATH_FLAG,
        "RandomForestClassifier",
        '{"n_estimators": 100, "max_leaf_nodes": 32}',
    ),
}
_LOS_REGRESSORS = {
    "neural_network": (
        "los_days",
        "MLPRegressor",
        '{"hidden_layer_sizes": [16], "activation": "relu", "alpha": 1.0}',
    ),
    "huber": ("los_days", "HuberRegressor", '{"epsilon": 1.35}'),
}
_LOS_MODELS = {
    "gradient_boosting": (
        "GradientBoostingClassifier",
        '{"n_estimators": 30, "max_depth": 3, "learning_rate": 0.1}',
    ),
    "random_forest": (
        "RandomForestClassifier",
        '{"n_estimators": 100, "max_depth": 8, "bootstrap": true, "max_samples": 0.5, "min_samples_split": 20}',
    ),
    "sgd": ("SGDClassifier", '{"loss": "log_loss", "alpha": 0.0001}'),
}
_NUMERIC_MODELS = {
    "linear_discriminant": ("LinearDiscriminantAnalysis", "{}"),
    "quadratic_discriminant": ("QuadraticDiscriminantAnalysis", "{}"),
    "extra_trees": (
        "ExtraTreesClassifier",
        '{"n_estimators": 100, "max_leaf_nodes": 64, "max_features": 2, "random_state": 0}',
    ),
}
_PER_CLASS_SCHEMA = "record_id long, class_value string, is_true boolean, probability double, roc_auc double"


def load_valid_records(
    spark: SparkSession, data_dir: str, table: str, target: str
) -> DataFrame:
    """Read a study table, keeping the records with finite numeric columns and a valid target."""
    return keep_finite(
        read_table(spark, data_dir, table), STUDY_NUMERIC_COLUMNS
    ).filter(_VALID_TARGET_FILTERS[target])


def fit_on_records(
    records: DataFrame,
    target: str,
    model_name: str = "LogisticRegression",
    settings: str = "{}",
) -> Model:
    """Fit a model that predicts ``target`` from the remaining standardised numeric and categorical features."""
    numeric_columns, categorical_columns = (
        [name for name in columns if name != target]
        for columns in (STUDY_NUMERIC_COLUMNS, STUDY_CATEGORICAL_COLUMNS)
    )
    return train_model(
        records,
        target,
        Inputs.fit(records, numeric_columns, categorical_columns),
        model_name,
        settings,
    )


def holdout_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout in-hospital mortality probabilities and ROC AUC from logistic regression."""
    return _run_experiment(
        spark, data_dir, DEATH_FLAG, "LogisticRegression"
    ).with_score("roc_auc")


def holdout_admission_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class admission type probabilities for the holdout records, with the micro-averaged ROC AUC.

    Records whose admission type was not seen in training are excluded.
    """
    target = "admission_type"
    train, holdout = (
        load_valid_records(spark, data_dir, name, target)
        for name in ("train_records", "holdout_records")
    )
    try:
        model = fit_on_records(train, target, settings='{"multi_class": "multinomial"}')
    except TooFewClassesError as error:
        model = Model(
            target, Inputs.fit(train, STUDY_NUMERIC_COLUMNS), error.classes, members=[]
        )
    return _evaluate_model(
        model, holdout.filter(model.class_index().isNotNull()), per_class=True
    ).with_score("roc_auc")


def stay_class_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout probabilities of a short, medium or long stay from gradient boosting, random forest and SGD."""
    los_days = col("los_days")
    stay_class = (
        when(los_days <= 3, "short").when(los_days <= 7, "medium").otherwise("long")
    )
    train, holdout = (
        load_valid_records(spark, data_dir, name, "los_days").withColumn(
            "los_days", stay_class
        )
        for name in ("train_records", "holdout_records")
    )

    def fit_and_evaluate(spec: tuple[str, str]) -> DataFrame:
        return _evaluate_model(
            fit_on_records(train, "los_days", *spec), holdout, per_class=True
        ).with_score("roc_auc")

    try:
        return union_with_label(
            dict(
                zip(
                    _LOS_MODELS,
                    map_concurrently(spark, fit_and_evaluate, _LOS_MODELS.values()),
                )
            ),
            "model_name",
        )
    except TooFewClassesError:
        return create_small_table(spark, [], f"model_name string, {_PER_CLASS_SCHEMA}")


def holdout_length_of_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout length-of-stay predictions and RMSE from ridge regression."""
    return _run_experiment(spark, data_dir, "los_days", "Ridge").with_score("rmse")


def holdout_medication_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout medication count predictions and RMSE from Poisson regression."""
    return _run_experiment(
        spark, data_dir, "n_medications", "PoissonRegressor"
    ).with_score("rmse")


def tree_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions and ROC AUC from a decision tree, a random forest and gradient boosting."""
    results = _run_experiments(spark, data_dir, _TREE_MODELS)
    return union_with_label(
        {name: result.with_score("roc_auc") for name, result in results.items()},
        "model_name",
    )


def named_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout scores for naive Bayes, an MLP and lasso, each specified by model name and JSON settings."""
    results = _run_experiments(spark, data_dir, _OTHER_MODELS)
    rows = [
        (*_OTHER_MODELS[name], result.metric, result.score)
        for name, result in results.items()
    ]
    return create_small_table(
        spark,
        rows,
        "target string, model_name string, settings string, metric string, score double",
    )


def holdout_mortality_by_kernel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout in-hospital mortality probabilities and ROC AUC from a support vector classifier."""
    return _run_experiment(
        spark, data_dir, DEATH_FLAG, "SVC", '{"probability": true}'
    ).with_score("roc_auc")


def holdout_mortality_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout in-hospital mortality probabilities and ROC AUC from a regularised MLP with ReLU activations."""
    settings = '{"hidden_layer_sizes": [32, 16], "activation": "relu", "alpha": 1.0}'
    return _run_experiment(
        spark, data_dir, DEATH_FLAG, "MLPClassifier", settings
    ).with_score("roc_auc")


def stay_regressor_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout length-of-stay predictions and RMSE from an MLP and outlier-robust Huber regression."""
    results = _run_experiments(spark, data_dir, _LOS_REGRESSORS)
    return union_with_label(
        {name: result.with_score("rmse") for name, result in results.items()},
        "model_name",
    )


def leaf_limited_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions and ROC AUC from a tree and a forest grown best-first up to ``max_leaf_nodes``."""
    results = _run_experiments(spark, data_dir, _LEAF_LIMITED_MODELS)
    return union_with_label(
        {name: result.with_score("roc_auc") for name, result in results.items()},
        "model_name",
    )


def mortality_risk_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return twelve risk groups with their training and holdout mortality rates.

    Each group is defined by a human-readable rule and covers at least 1% of visits.
    """
    task = _build_task(
        spark, data_dir, DEATH_FLAG, STUDY_CATEGORICAL_COLUMNS, standardize=False
    )
    return build_risk_group_report(
        task, new_temp_path(spark, "risk-groups"), 12, '{"min_samples_leaf": 0.01}'
    )


def stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quantile regression coefficients and coverage for the 0.1, 0.5 and 0.9 length-of-stay quantiles."""
    task = _build_task(spark, data_dir, "los_days", STUDY_CATEGORICAL_COLUMNS)
    return build_quantile_report(
        task,
        new_temp_path(spark, "stay-quantiles"),
        (0.1, 0.5, 0.9),
        '{"alpha": 0.001}',
    )


def boosted_mortality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 decision stumps and holdout ROC AUC of an AdaBoost mortality model fitted on unscaled features."""
    task = _build_task(
        spark, data_dir, DEATH_FLAG, STUDY_CATEGORICAL_COLUMNS, standardize=False
    )
    return build_boosting_report(
        task,
        new_temp_path(spark, "boosted-rules"),
        '{"n_estimators": 50, "learning_rate": 1.0}',
    )


def discriminants_and_extra_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout mortality probabilities from LDA, QDA and extra trees, using numeric features only.

    A model that cannot be fitted on the training records yields null probabilities.
    """
    task = _build_task(spark, data_dir, DEATH_FLAG)

    def fit_and_evaluate(spec: tuple[str, str]) -> DataFrame:
        try:
            result = evaluate(
                train_model(task.train, DEATH_FLAG, task.inputs, *spec),
                task.test,
                task.key,
            )
        except UnfittableError:
            null_predictions = task.test.select(
                "record_id", DEATH_FLAG, lit(None).cast("double")
            )
            result = Evaluation(
                null_predictions.toDF("record_id", "label", "probability"),
                "ROCAUC",
                None,
            )
        return result.stored_at(new_temp_path(spark, "score")).with_score("roc_auc")

    return union_with_label(
        dict(
            zip(
                _NUMERIC_MODELS,
                map_concurrently(spark, fit_and_evaluate, _NUMERIC_MODELS.values()),
            )
        ),
        "model_name",
    )


def synthetic_detectability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each training and synthetic record with a real-vs-synthetic SVC, and report its test ROC AUC."""
    real, synthetic = (
        read_table(spark, data_dir, name)
        for name in ("train_records", "synthetic_records")
    )
    settings = '{"C": 1.0, "kernel": "rbf", "gamma": "scale", "probability": true}'
    predictions, score_df = detect_synthetic(
        real,
        synthetic,
        "record_id",
        [*STUDY_CATEGORICAL_COLUMNS, DEATH_FLAG],
        "SVC",
        settings,
    )
    write_parquet(score_df, new_temp_path(spark, "score"))
    return predictions


def mortality_penalty_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mortality model's regularisation path for each penalty, showing which coefficients stay non-zero."""
    return penalty_path(
        read_table(spark, data_dir, "train_records"), STUDY_NUMERIC_COLUMNS, DEATH_FLAG
    )


def synthetic_training_utility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure synthetic data utility by comparing the holdout ROC AUC of models trained on real and synthetic data."""
    holdout = load_valid_records(spark, data_dir, "holdout_records", DEATH_FLAG)
    table_names = ("train_records", "synthetic_records")
    training_sets = {
        name: load_valid_records(spark, data_dir, name, DEATH_FLAG)
        for name in table_names
    }
    return training_utility(training_sets, holdout, DEATH_FLAG, exclude="record_id")


def long_stay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classification report for a baseline that predicts death for any stay longer than a week."""
    is_long_stay = hours_between(col("admittime"), col("dischtime")) > 168
    predictions = read_table(spark, data_dir, "admissions").withColumn(
        "prediction", is_long_stay.cast("int")
    )
    return metrics.classification_report(predictions, DEATH_FLAG, "prediction")


LONG_STAY_REPORT_SQL = f"""
WITH used AS (
    SELECT hospital_expire_flag AS truth, ({STAY_SECONDS_SQL} > 168 * 3600)::INT AS guess
    FROM admissions WHERE dischtime IS NOT NULL AND hospital_expire_flag IS NOT NULL),
tallies AS (
    SELECT c, count(*) FILTER (truth = guess) AS tp, count(*) FILTER (truth = c) AS support,
        count(*) FILTER (guess = c) AS guessed
    FROM (SELECT *, unnest(list_distinct([truth, guess])) AS c FROM used) GROUP BY c),
classes AS (
    SELECT c::VARCHAR AS row_name, coalesce(tp / nullif(guessed, 0), 0) AS "precision",
        coalesce(tp / nullif(support, 0), 0) AS recall, 2 * tp / (support + guessed) AS f1, support
    FROM tallies)
SELECT * FROM classes
UNION ALL SELECT 'accuracy', a, a, a, n FROM (SELECT avg((truth = guess)::INT) AS a, count(*) AS n FROM used)
UNION ALL SELECT 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT FROM classes
UNION ALL SELECT 'weighted avg', sum("precision" * support) / sum(support), sum(recall * support) / sum(support),
    sum(f1 * support) / sum(support), sum(support)::BIGINT FROM classes"""


def stay_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full ROC curve for length of stay, in seconds, as a predictor of in-hospital mortality."""
    los_seconds = whole_seconds_between(col("admittime"), col("dischtime"))
    return metrics.roc_curve(
        read_table(spark, data_dir, "admissions").withColumn("stay", los_seconds),
        "stay",
        DEATH_FLAG,
    )


STAY_ROC_CURVE_SQL = f"""
SELECT *, tp / nullif(max(tp) OVER (), 0) AS tpr, fp / nullif(max(fp) OVER (), 0) AS fpr FROM (
    SELECT DISTINCT threshold, sum(flag) OVER higher::BIGINT AS tp, sum(1 - flag) OVER higher::BIGINT AS fp
    FROM (
        SELECT date_sub('second', admittime, dischtime) AS threshold, hospital_expire_flag AS flag
        FROM admissions WHERE dischtime IS NOT NULL AND hospital_expire_flag IN (0, 1))
    WINDOW higher AS (ORDER BY threshold DESC))"""


def feature_aucs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact ROC AUC of each numeric training feature as a predictor of in-hospital mortality."""
    return metrics.roc_auc(
        read_table(spark, data_dir, "train_records"), STUDY_NUMERIC_COLUMNS, DEATH_FLAG
    )


FEATURE_AUCS_SQL = f"""
SELECT feature, count(*) FILTER (flag = 1) AS n_positive, count(*) FILTER (flag = 0) AS n_negative,
    (avg(mean_rank) FILTER (flag = 1) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS roc_auc
FROM (
    SELECT *,
        rank() OVER (PARTITION BY feature ORDER BY x) + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS mean_rank
    FROM {unpivot_numeric_sql("train_records", "hospital_expire_flag AS flag")} WHERE flag IN (0, 1))
GROUP BY feature"""


def _build_task(
    spark: SparkSession,
    data_dir: str,
    target: str,
    categorical_columns: Names = None,
    standardize: bool = True,
) -> PredictionTask:
    train, holdout = (
        load_valid_records(spark, data_dir, name, target)
        for name in ("train_records", "holdout_records")
    )
    numeric_columns = [name for name in STUDY_NUMERIC_COLUMNS if name != target]
    inputs = Inputs.fit(
        train, numeric_columns, categorical_columns, standardize, nan_is_missing=True
    )
    return PredictionTask(train, holdout, target, inputs, "record_id")


def _run_experiment(
    spark: SparkSession,
    data_dir: str,
    target: str,
    model_name: str,
    settings: str = "{}",
) -> Evaluation:
    """Fit on the training records, evaluate on the holdout records and write the score table."""
    model = fit_on_records(
        load_valid_records(spark, data_dir, "train_records", target),
        target,
        model_name,
        settings,
    )
    return _evaluate_model(
        model, load_valid_records(spark, data_dir, "holdout_records", target)
    )


def _evaluate_model(
    model: Model, holdout: DataFrame, per_class: bool = False
) -> Evaluation:
    result = evaluate(model, holdout, "record_id", per_class)
    write_parquet(result.score_table(), new_temp_path(holdout.sparkSession, "score"))
    return result


def _run_experiments(
    spark: SparkSession, data_dir: str, specs: Mapping[str, tuple[str, ...]]
) -> dict[str, Evaluation]:
    return dict(
        zip(
            specs,
            map_concurrently(
                spark,
                lambda spec: _run_experiment(spark, data_dir, *spec),
                specs.values(),
            ),
        )
    )
