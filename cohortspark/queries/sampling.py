"""Exact-size random samples and train/test splits of the admissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortspark.operators.reshape import union_with_label
from cohortspark.operators.sampling import flag_balanced_sample, train_test_split
from cohortspark.sources.hospital import read_table
from cohortspark.sources.parquet import write_parquet, write_tables
from cohortspark.sources.schemas import DEATH_FLAG
from cohortspark.workspace import new_temp_path


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a reproducible 70/30 train/test split and return each admission's subset."""
    return _write_train_test_split(spark, data_dir, stratify=None).select(
        "hadm_id", "subject_id", "subset"
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 70/30 train/test split stratified by mortality and return each admission's subset."""
    return _write_train_test_split(spark, data_dir, stratify=DEATH_FLAG).select(
        "hadm_id", DEATH_FLAG, "subset"
    )


def balanced_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly undersample survivors to match the number of deaths and write the balanced sample.

    Return all deaths and survivors, with a ``kept`` flag marking the sampled rows.
    """
    admissions = read_table(spark, data_dir, "admissions").filter(
        col(DEATH_FLAG).isin(0, 1)
    )
    flagged_df = flag_balanced_sample(
        admissions, "kept", "hadm_id", DEATH_FLAG, seed=42
    )
    write_parquet(
        flagged_df.filter("kept").drop("kept"),
        new_temp_path(spark, "balanced-admissions"),
    )
    return flagged_df.select("hadm_id", "subject_id", DEATH_FLAG, "kept")


def _write_train_test_split(
    spark: SparkSession, data_dir: str, stratify: str | None
) -> DataFrame:
    train, test = train_test_split(
        read_table(spark, data_dir, "admissions"), stratify=stratify, key="hadm_id"
    )
    return union_with_label(
        write_tables({"train": train, "test": test}, new_temp_path(spark, "split")),
        "subset",
    )
