"""Case-control studies of in-hospital mortality and readmission: labelling, class balancing, tuning and reporting."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, when

from cohortspark.clinical import icd
from cohortspark.clinical.cohorts import study_cohort
from cohortspark.clinical.labels import (
    DEFAULT_GAP_DAYS,
    confirmed_death,
    label_readmissions,
)
from cohortspark.ml.metrics import classification_report, roc_curve
from cohortspark.ml.search import DEFAULT_C_VALUES, SearchResult, grid_search
from cohortspark.operators.encoding import Encoder
from cohortspark.operators.reshape import union_with_label
from cohortspark.operators.sampling import (
    add_stratified_folds,
    flag_balanced_sample,
    train_test_split,
)
from cohortspark.operators.scaling import Scaler
from cohortspark.operators.selection import drop_missing
from cohortspark.session import map_concurrently, run_concurrently
from cohortspark.sources.delimited import read_csv, write_csv, write_csv_parts
from cohortspark.sources.hospital import DEFAULT_VERSION, Hospital
from cohortspark.sources.parquet import write_tables
from cohortspark.sources.publish import resolve_current_version, publishing
from cohortspark.sources.schemas import LABELLED_VISITS_SCHEMA
from cohortspark.workspace import materialize, create_small_table

logger = logging.getLogger(__name__)

NUMERIC_COLUMNS = (
    "los_hours",
    "age",
    "bmi",
    "comorbs",
    "bp_systolic",
    "bp_diastolic",
    "presc_meds",
)
CATEGORICAL_COLUMNS = (
    "admission_type",
    "admission_location",
    "insurance",
    "ethnicity",
    "marital_status",
    "gender",
)
NUM_FOLDS = 5
TRAIN_SIZE = 0.8
BALANCE_SEED = 42
SPLIT_SEED = 0

# Visit groups written by each task. The "invalid" group is always empty, but is kept for downstream consumers.
GROUPS = {
    "mortality": ("case", "control"),
    "readmission": ("case", "control", "redundant", "invalid"),
}
_C_VALUES_BY_STUDY = {
    "mortality": DEFAULT_C_VALUES,
    "readmission": DEFAULT_C_VALUES[:-1],
}
_SUMMARY_COLUMN_TYPES = {
    "best_c": "double",
    "best_penalty": "string",
    "cv_f1": "double",
    "test_auc": "double",
}


@dataclass(frozen=True)
class Study:
    """A prediction task for one disease. Outputs go to a folder named after the task, disease, gap and source version."""

    hospital: Hospital
    output_folder: str
    task: str
    disease: str = icd.HEART_FAILURE
    gap_days: int = DEFAULT_GAP_DAYS

    def __post_init__(self) -> None:
        if self.task not in GROUPS:
            raise ValueError(f"Unknown task {self.task!r}; choose from {list(GROUPS)}")

    @property
    def folder(self) -> str:
        name = f"{self.task}_{quote(self.disease, safe='')}_gap{self.gap_days}_v{self.hospital.version}"
        return f"{self.output_folder}/{name}"

    def group_path(self, group: str) -> str:
        return (
            resolve_current_version(self.hospital.spark, f"{self.folder}/groups")
            / f"{group}.csv"
        ).path

    def is_labelled(self) -> bool:
        return all(
            resolve_current_version(
                self.hospital.spark, self.group_path(group)
            ).exists()
            for group in GROUPS[self.task]
        )

    def label(self, reuse: bool = False) -> "Study":
        """Build and label the cohort, and write its groups as CSV, atomically replacing any existing groups.

        With ``reuse``, skip the computation if a previous run already wrote all groups.
        """
        if reuse and self.is_labelled():
            return self
        visits = materialize(self._grouped_visits(), "labelled-visits")
        with publishing(self.hospital.spark, f"{self.folder}/groups") as staging_dir:

            def write_group(group: str) -> None:
                group_visits = visits.filter(col("visit_group") == group).select(
                    *LABELLED_VISITS_SCHEMA.names
                )
                write_csv_parts(group_visits, (staging_dir / f"{group}.csv").path)

            map_concurrently(self.hospital.spark, write_group, GROUPS[self.task])
        return self

    def groups(self, names: Sequence[str] | None = None) -> DataFrame:
        """Read the saved groups with their schema and union them, with the group name in ``visit_group``."""
        paths = {group: self.group_path(group) for group in names or GROUPS[self.task]}
        group_dfs = {
            group: read_csv(self.hospital.spark, path, LABELLED_VISITS_SCHEMA)
            for group, path in paths.items()
        }
        return union_with_label(group_dfs, "visit_group")

    def tune(self) -> DataFrame:
        """Run :func:`tune_on_balanced_visits` on the saved cases and controls."""
        return tune_on_balanced_visits(
            self.groups(["case", "control"]), self.folder, _C_VALUES_BY_STUDY[self.task]
        )

    def _grouped_visits(self) -> DataFrame:
        cohort = study_cohort(self.hospital, self.disease)
        label = col("y_label")
        group = col("visit_group")
        if self.task == "mortality":
            labelled = cohort.withColumn("y_label", confirmed_death())
            return labelled.withColumn(
                "visit_group", when(label == 1, "case").when(label == 0, "control")
            )
        grouped = label_readmissions(materialize(cohort, "study-cohort"), self.gap_days)
        return grouped.withColumn(
            "y_label", when(group == "case", 1).when(group == "control", 0)
        )


def run_study(
    spark: SparkSession,
    data_path: str,
    output_folder: str,
    task: str,
    crosswalk_path: str | None = None,
    disease: str = icd.HEART_FAILURE,
    gap_days: int = DEFAULT_GAP_DAYS,
    version: str = DEFAULT_VERSION,
    reuse_groups: bool = False,
    tune: bool = True,
) -> DataFrame:
    """Label a cohort for the 'mortality' or 'readmission' task, write its groups, and optionally tune a model on them."""
    study = Study(
        Hospital(spark, data_path, crosswalk_path, version),
        output_folder,
        task,
        disease,
        gap_days,
    )
    study.label(reuse_groups)
    return study.tune() if tune else study.groups()


def tune_on_balanced_visits(
    labelled: DataFrame, folder: str, c_values: Sequence[float] = DEFAULT_C_VALUES
) -> DataFrame:
    """Balance the classes, tune a logistic regression by cross-validation on 80% of the sample, and test on the rest.

    Writes ``balanced.csv`` and the ``search``, ``classification_report`` and ``roc_curve`` reports.
    Returns each visit's ``subset``, ``fold`` and ``prediction``, with the best hyperparameters and their scores.
    If there are no cases, nothing is sampled: ``subset`` is 'unused' and the other result columns are null.
    """
    visits = materialize(
        drop_missing(labelled, NUMERIC_COLUMNS).select(
            "hadm_id", "y_label", *NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS
        ),
        "visits",
    )
    visits = flag_balanced_sample(visits, "is_kept", "hadm_id", "y_label", BALANCE_SEED)
    sampled = visits.filter("is_kept").drop("is_kept")
    unused = visits.filter(~col("is_kept")).select(
        "hadm_id", "y_label", lit("unused").alias("subset")
    )
    unused = unused.withColumns(
        dict.fromkeys(["fold", "prediction"], lit(None).cast("int"))
    )
    if sampled.isEmpty():
        return unused.withColumns(_build_summary_columns({}))

    (encoder, scaler), split_visits = run_concurrently(
        visits.sparkSession,
        lambda: _encode_and_write(sampled, f"{folder}/balanced.csv"),
        lambda: _split_and_assign_folds(sampled),
    )
    scaled = scaler.transform(encoder.transform(split_visits))
    features = list(scaler.means)
    search = grid_search(
        scaled.filter(col("subset") == "train"),
        features,
        "y_label",
        "fold",
        NUM_FOLDS,
        c_values,
    )
    prediction = (search.refit.log_odds(features) > 0).cast("int").alias("prediction")
    predictions = materialize(
        scaled.select("hadm_id", "y_label", "subset", "fold", prediction), "predictions"
    )
    summary = _write_reports(
        search, predictions.filter(col("subset") == "test"), folder
    )
    logger.info("Tuned %s: %s", folder, summary)
    return predictions.unionByName(unused).withColumns(_build_summary_columns(summary))


def _encode_and_write(visits: DataFrame, path: str) -> tuple[Encoder, Scaler]:
    """Write the one-hot encoded visits as CSV, and return the encoder and a scaler fitted on all features."""
    encoder = Encoder.fit(visits, CATEGORICAL_COLUMNS)
    encoded = encoder.encode(visits)
    write_csv(encoded.table, path)
    return encoder, Scaler.fit(encoded.table, [*NUMERIC_COLUMNS, *encoded.features])


def _split_and_assign_folds(visits: DataFrame) -> DataFrame:
    train, test = train_test_split(visits, TRAIN_SIZE, seed=SPLIT_SEED, key="hadm_id")
    train = add_stratified_folds(
        train, "fold", "hadm_id", "y_label", NUM_FOLDS, SPLIT_SEED
    )
    return union_with_label(
        {"train": train, "test": test.withColumn("fold", lit(None))}, "subset"
    )


def _write_reports(
    search: SearchResult, test: DataFrame, folder: str
) -> dict[str, object]:
    candidates = [
        (params.c, params.penalty, score, params == search.best)
        for params, score in search.scores.items()
    ]
    reports = {
        "search": create_small_table(
            test.sparkSession,
            candidates,
            "c double, penalty string, cv_f1 double, is_best boolean",
        ),
        "classification_report": classification_report(test, "y_label", "prediction"),
        "roc_curve": roc_curve(test, "prediction", "y_label"),
    }
    write_tables(reports, folder)
    # For 0/1 predictions, ROC AUC equals the mean per-class recall (balanced accuracy).
    is_correct = (col("prediction") == col("y_label")).cast("double")
    test_auc = (
        sum(avg(when(col("y_label") == label, is_correct)) for label in (0, 1)) / 2
    )
    return {
        "best_c": search.best.c,
        "best_penalty": search.best.penalty,
        "cv_f1": search.scores[search.best],
        "test_auc": test.agg(test_auc).first()[0],
    }


def _build_summary_columns(summary: Mapping[str, object]) -> dict[str, Column]:
    return {
        name: lit(summary.get(name)).cast(data_type)
        for name, data_type in _SUMMARY_COLUMN_TYPES.items()
    }
