"""Outcome labels: in-hospital mortality, and readmission after a patient's first visit."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    inline,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import TimestampNTZType

from cohortspark.functions.casts import strict_cast
from cohortspark.functions.names import col, quote_columns, require_columns
from cohortspark.operators.joins import merge
from cohortspark.operators.selection import drop_missing
from cohortspark.sources.schemas import DEATH_FLAG

DEFAULT_GAP_DAYS = 14


def died_in_hospital() -> Column:
    """Return 1 if the visit is flagged as ending in death, otherwise 0."""
    return F.col(DEATH_FLAG).eqNullSafe(1).cast("int")


def confirmed_death() -> Column:
    """Return 1 if the death flag is 1 and ``dod`` is set, 0 if the flag is 0 or ``dod`` is null, otherwise null."""
    return when((F.col(DEATH_FLAG) == 0) | isnull("dod"), 0).when(
        F.col(DEATH_FLAG) == 1, 1
    )


def build_visit_histories(
    visits: DataFrame, patient_keys: Sequence[str] = ("subject_id",)
) -> DataFrame:
    """Return per patient ``n_visits``, the ``first_visit`` and ``last_visit`` IDs, and ``wait``, the time to readmission.

    Visits are ordered by admission time, then ID. ``wait`` runs from the first visit's discharge to the
    earliest admission strictly after it, which may not be the second visit when stays overlap.

    A window would put all of a patient's visits in one task. To avoid that skew, this uses two
    aggregations, both with map-side partial aggregation, and a salted join between them.
    """
    keys = quote_columns(patient_keys)
    patient_summary = visits.groupBy(*keys).agg(
        count("*").alias("n_visits"),
        F.min(struct("admittime", "hadm_id", "dischtime")).alias("first"),
        F.max(struct("admittime", "hadm_id"))["hadm_id"].alias("last_visit"),
    )
    first_discharge = F.col("first.dischtime")
    is_readmission = (F.col("n_visits") > 1) & (F.col("admittime") > first_discharge)
    return (
        merge(
            visits.select(*keys, "admittime"),
            patient_summary,
            patient_keys,
            "inner",
            match_nulls=False,
            salt_hot_keys=True,
        )
        .groupBy(
            *keys, "n_visits", F.col("first.hadm_id").alias("first_visit"), "last_visit"
        )
        .agg(
            F.min(when(is_readmission, F.col("admittime") - first_discharge)).alias(
                "wait"
            )
        )
    )


def readmitted_within(gap_days: float) -> Column:
    """Return whether the patient in a :func:`build_visit_histories` row was readmitted within ``gap_days``."""
    return coalesce(F.col("wait") <= lit(timedelta(days=gap_days)), lit(False))


def label_readmissions(
    visits: DataFrame,
    gap_days: float = DEFAULT_GAP_DAYS,
    patient_column: str = "subject_id",
    visit_column: str = "hadm_id",
    admission_column: str = "admittime",
    discharge_column: str = "dischtime",
) -> DataFrame:
    """Label each visit with its ``visit_group`` for a readmission study. Visit IDs must be unique.

    A patient's first visit is a 'case' if they are readmitted within the gap, otherwise a 'control'. Their
    later visits are 'redundant', except for the last, which has no follow-up visit and is dropped.
    Visits with no patient or admission time are also dropped, as they cannot be ordered in a patient's history.
    """
    require_columns(
        visits, [patient_column, visit_column, admission_column, discharge_column]
    )
    stays = visits.select(
        col(patient_column).alias("subject_id"),
        col(visit_column).alias("hadm_id"),
        strict_cast(visits.schema[admission_column], TimestampNTZType()).alias(
            "admittime"
        ),
        strict_cast(visits.schema[discharge_column], TimestampNTZType()).alias(
            "dischtime"
        ),
    )
    first_group = when(readmitted_within(gap_days), "case").otherwise("control")
    first_label = struct(
        F.col("first_visit").alias(visit_column), first_group.alias("visit_group")
    )
    last_label = struct(
        F.col("last_visit").alias(visit_column), lit("last").alias("visit_group")
    )
    first_last_labels = build_visit_histories(
        stays.dropna(subset=["subject_id", "admittime"])
    ).select(
        inline(
            when(F.col("n_visits") > 1, array(first_label, last_label)).otherwise(
                array(first_label)
            )
        )
    )
    return (
        drop_missing(visits, [patient_column, admission_column])
        .join(first_last_labels, visit_column, "left")
        .select(
            *quote_columns(visits.columns),
            coalesce("visit_group", lit("redundant")).alias("visit_group")
        )
        .filter(F.col("visit_group") != "last")
    )
