"""Incrementally maintain a full disease cohort from streaming sources.

The query has two stateful stages. The first, keyed by patient, matches visits to readings and qualifying diagnoses to
demographics. The second, keyed by visit, merges those matches with the admission and the counts. Each micro-batch reads
only its new files.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    from_json,
    inline,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from cohortspark.clinical import icd
from cohortspark.clinical.cohorts import COHORT_COLUMNS, VISIT_KEY
from cohortspark.clinical.visits import adults, demographics, length_of_stay_hours
from cohortspark.clinical.vitals import filter_vital_readings, with_parsed_vitals
from cohortspark.operators.selection import select_features
from cohortspark.session import RECOMMENDED_SETTINGS, session_settings
from cohortspark.sources.hospital import Hospital
from cohortspark.sources.schemas import (
    ADMISSIONS_SCHEMA,
    PATIENTS_SCHEMA,
    PRESCRIPTIONS_SCHEMA,
)
from cohortspark.streaming import timelines
from cohortspark.streaming.job import FileLimit
from cohortspark.streaming.patients import PatientStream, static_table_as_stream
from cohortspark.streaming.tables import UpsertTable
from cohortspark.workspace import create_small_table

SOURCE_TABLES = ("admissions", "diagnoses_icd", "prescriptions", "omr")

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_READING_TYPE = "struct<chartdate: timestamp_ntz, result_value: string>"
_VISIT_STATE_SCHEMA = (
    f"hadm_id long, n_diagnoses long, n_medications long, admission {ADMISSIONS_SCHEMA.simpleString()}, "
    f"members array<struct<subject_id: long, note: string>>, bmi {_READING_TYPE}, bp {_READING_TYPE}"
)


class DiseaseCohortJob(PatientStream):
    """Maintain the full disease cohort as admissions, diagnoses, prescriptions and readings arrive in any order.

    The input path has one subdirectory per source table, named after it. Patients and the crosswalk are static tables
    read from ``data_path``. After every micro-batch, the stored cohort matches what the batch job would build from
    all rows ingested so far.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        data_path: str,
        crosswalk_path: str | None = None,
        icd_code: str = icd.HEART_FAILURE,
        by_root: bool = True,
        hot_patients: Sequence[int] = (),
    ) -> None:
        super().__init__(spark, folder, hot_patients)
        hospital = Hospital(spark, data_path, crosswalk_path)
        self._adults = adults(select_features(hospital.patients, PATIENTS_SCHEMA.names))
        self._qualifies = icd.has_code(
            icd.build_code_sets(hospital.crosswalk, [icd_code], by_root)[icd_code],
            by_root,
        )
        schema = _build_cohort_rows(
            create_small_table(spark, [], _VISIT_STATE_SCHEMA)
        ).schema
        self.cohort = UpsertTable(self.folder / "cohort", schema, VISIT_KEY)

    def sources(self, input_path: str) -> dict[str, str]:
        return {name: f"{input_path.rstrip('/')}/{name}" for name in SOURCE_TABLES}

    def prepare(self, existing_dfs: Iterable[DataFrame]) -> None:
        # Prescriptions are aggregated by visit and never enter per-patient state, so they do not affect salting.
        patient_keyed_dfs = [
            df
            for df in existing_dfs
            if not set(df.columns) <= set(PRESCRIPTIONS_SCHEMA.names)
        ]
        super().prepare([*patient_keyed_dfs, self._adults])

    def start(
        self,
        input_path: str,
        interval: str | None = None,
        files_per_batch: FileLimit = None,
    ) -> StreamingQuery:
        settings = {
            # This check guards against a watermark dropping rows between stateful operators, but no watermark is set.
            "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": False,
            # Every visit stays in state, which Spark's default state store would hold on the heap.
            _STATE_STORE_PROVIDER_KEY: self.spark.conf.get(
                _STATE_STORE_PROVIDER_KEY,
                RECOMMENDED_SETTINGS[_STATE_STORE_PROVIDER_KEY],
            ),
        }
        with session_settings(self.spark, settings):
            return super().start(input_path, interval, files_per_batch)

    def transform(
        self,
        admissions: DataFrame,
        diagnoses: DataFrame,
        prescriptions: DataFrame,
        readings: DataFrame,
    ) -> DataFrame:
        patients = static_table_as_stream(self._adults, self.folder / "adults")
        salting = self.lanes
        events = [
            timelines.build_note_events(
                patients, to_json(struct(*PATIENTS_SCHEMA.names)), salting
            ),
            timelines.build_lookup_events(diagnoses.filter(self._qualifies), salting),
            timelines.visits(admissions, salting),
            timelines.readings(filter_vital_readings(readings), col("kind"), salting),
        ]
        visit_updates = [
            timelines.answers(events, salting),
            admissions.select(
                "hadm_id", struct(*ADMISSIONS_SCHEMA.names).alias("admission")
            ),
            _partial_count_by_visit(
                diagnoses.dropna(subset=["hadm_id", "seq_num"]), "diagnoses"
            ),
            _partial_count_by_visit(prescriptions, "orders"),
        ]
        kind = col("kind")
        return (
            reduce(
                lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
                visit_updates,
            )
            # Shuffle before aggregating: an input row is far smaller than its partial aggregate.
            .repartition("hadm_id")
            .groupBy("hadm_id")
            .agg(
                zeroifnull(F.sum("diagnoses")).alias("n_diagnoses"),
                F.sum("orders").alias("n_medications"),
                F.max("admission").alias("admission"),
                collect_set(
                    when(kind == timelines.NOTE_KIND, struct("subject_id", "note"))
                ).alias("members"),
                *[
                    F.min(when(kind == vital, col("reading"))).alias(vital)
                    for vital in ("bmi", "bp")
                ],
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.cohort.upsert(_build_cohort_rows(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.cohort.read()


def _partial_count_by_visit(df: DataFrame, count_column: str) -> DataFrame:
    """Count rows per visit in each Arrow batch. The stream can aggregate only once, and that step sums these counts."""

    def count_per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                batch["hadm_id"].value_counts().flatten(),
                names=["hadm_id", count_column],
            )

    return df.select("hadm_id").mapInArrow(
        count_per_batch, f"hadm_id long, {count_column} long"
    )


def _build_cohort_rows(visits: DataFrame) -> DataFrame:
    """Return one row per visit and adult with a qualifying diagnosis. Only the admitted patient gets stay details."""
    is_admitted_patient = col("admission.subject_id") == col("subject_id")
    admission_columns = [
        when(is_admitted_patient, col("admission")[name]).alias(name)
        for name in ADMISSIONS_SCHEMA.names
        if name not in VISIT_KEY
    ]
    nearest_vitals = [
        when(is_admitted_patient, col(vital)).alias(f"_{vital}")
        for vital in ("bmi", "bp")
    ]
    cohort_df = (
        visits.select("*", inline("members"))
        .withColumn("patient", from_json("note", PATIENTS_SCHEMA))
        .select(
            "patient.*",
            "hadm_id",
            "n_diagnoses",
            "n_medications",
            *admission_columns,
            *nearest_vitals,
        )
    )
    return with_parsed_vitals(
        demographics(cohort_df).select("*", length_of_stay_hours())
    ).select(*COHORT_COLUMNS)
