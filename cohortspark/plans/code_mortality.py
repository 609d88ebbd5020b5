"""Predict in-hospital mortality from all diagnosis codes and drug regimens, including rare ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from cohortspark.ml.experiment import Evaluation
from cohortspark.ml.models import TooFewClassesError
from cohortspark.ml.sparse_logistic import fit_sparse_logistic
from cohortspark.operators.dictionary import CategoryDictionary, explode_categories
from cohortspark.operators.reshape import union_with_label, union_all
from cohortspark.operators.sampling import SUBSETS, add_train_test_split
from cohortspark.operators.skew import build_hot_key_filter
from cohortspark.session import estimate_sort_partitions
from cohortspark.sources.hospital import Hospital
from cohortspark.sources.parquet import write_tables
from cohortspark.sources.schemas import DEATH_FLAG
from cohortspark.workspace import materialize, get_row_count

DIAGNOSIS_CODE = ("icd_version", "icd_code")
DRUG_REGIMEN = ("drug", "dose_val_rx", "route")


def run_code_mortality(
    spark: SparkSession,
    data_path: str,
    output_folder: str,
    c: float = 1.0,
    train_size: float = 0.7,
    seed: int = 0,
) -> DataFrame:
    """Dictionary-encode each visit's diagnosis codes and drug regimens, and predict mortality from them.

    Writes the ``dictionary`` fitted on the train set, the encoded ``train`` and ``test`` sets, and the test ``score``.
    Returns every visit with a known outcome, with its counts of known and unseen categories and the ``probability``
    from a logistic regression with inverse regularization strength ``c``. The probability is null unless the train
    set contains both classes.
    """
    hospital = Hospital(spark, data_path)
    outcomes_df = hospital.admissions.select(
        "hadm_id", col(DEATH_FLAG).alias("label")
    ).filter("label IN (0, 1)")
    visits_df = materialize(
        add_train_test_split(outcomes_df, "hadm_id", "label", train_size, seed),
        "drawn-visits",
    )
    sources = {DIAGNOSIS_CODE: hospital.diagnoses, DRUG_REGIMEN: hospital.prescriptions}
    categories_df = union_all(
        [
            explode_categories(fact_df, [category_cols], "hadm_id")
            for category_cols, fact_df in sources.items()
        ]
    )

    train_df = visits_df.filter("subset = 'train'")
    train_categories_df = union_all(
        [
            _deduplicate_per_visit(fact_df, category_cols, train_df)
            for category_cols, fact_df in sources.items()
        ]
    )
    dictionary = CategoryDictionary.fit(train_categories_df).stored_at(
        f"{output_folder}/dictionary.parquet"
    )
    encoded_df = materialize(
        dictionary.encode_sets(visits_df, categories_df, "hadm_id"), "encoded-visits"
    )
    splits = {
        name: encoded_df.filter(col("subset") == name).drop("subset")
        for name in SUBSETS
    }
    splits = write_tables(splits, output_folder)

    try:
        scored_df = fit_sparse_logistic(
            splits["train"], "label", dictionary.size, c
        ).predict(union_with_label(splits, "subset"))
    except TooFewClassesError:
        scored_df = union_with_label(splits, "subset").withColumn(
            "probability", lit(None).cast("double")
        )
    count_cols = {
        "n_known": size("indices").cast("long"),
        "n_categories": lit(dictionary.size).cast("long"),
    }
    output_cols = (
        "hadm_id",
        "label",
        "subset",
        "n_known",
        "n_unseen",
        "n_categories",
        "probability",
    )
    evaluation = Evaluation.on_test_subset(
        scored_df.withColumns(count_cols).select(*output_cols)
    )
    return evaluation.stored_at(f"{output_folder}/score.parquet").with_score("roc_auc")


def _deduplicate_per_visit(
    fact_df: DataFrame, category_cols: tuple[str, ...], visits_df: DataFrame
) -> DataFrame:
    """Return each visit's distinct categories. One shuffle of the raw columns serves the semi join and the distinct."""
    num_partitions = estimate_sort_partitions(
        fact_df.sparkSession, get_row_count(fact_df)
    )
    projected_df = fact_df.select("hadm_id", *category_cols)
    if (is_hot := build_hot_key_filter(projected_df, ["hadm_id"])) is not None:
        projected_df = projected_df.filter(~is_hot).union(
            projected_df.filter(is_hot).distinct()
        )
    return explode_categories(
        projected_df.repartition(num_partitions, "hadm_id")
        .join(visits_df, "hadm_id", "left_semi")
        .distinct(),
        [category_cols],
    )
