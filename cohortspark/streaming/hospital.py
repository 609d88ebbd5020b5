"""Streaming jobs for hospital records.

Records may arrive more than a year late and must still be processed, so there are no watermarks. Stateful jobs
keep one small entry per visit or patient indefinitely; use the RocksDB state store, as ``build_session`` does.
Static tables are loaded into state in the first micro-batch. Later batches reread neither them nor earlier output.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, xxhash64
from pyspark.sql.types import StructType

from cohortspark.clinical import icd, omop
from cohortspark.clinical.visits import adults, medication_counts
from cohortspark.clinical.vitals import BMI_PREFIX, parse_vitals
from cohortspark.functions.numbers import parse_decimal
from cohortspark.sources.hospital import Hospital
from cohortspark.sources.schemas import ADMISSIONS_SCHEMA, READINGS_SCHEMA
from cohortspark.streaming import timelines
from cohortspark.streaming.job import StreamJob
from cohortspark.streaming.patients import PatientStream, static_table_as_stream
from cohortspark.streaming.tables import AppendTable, UpsertTable
from cohortspark.workspace import create_small_table


class VitalsJob(StreamJob):
    """Route incoming readings to typed BMI and blood pressure tables, and quarantine invalid ones."""

    source_table = "omr"
    rereads_batch = True

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        common_ddl = "subject_id long, chartdate timestamp_ntz"
        self.bmi = AppendTable(
            self.folder / "bmi", StructType.fromDDL(f"{common_ddl}, bmi double")
        )
        self.blood_pressure = AppendTable(
            self.folder / "blood_pressure",
            StructType.fromDDL(
                f"{common_ddl}, bp_systolic double, bp_diastolic double"
            ),
        )
        self.quarantine = AppendTable(
            self.folder / "quarantine",
            StructType(list(READINGS_SCHEMA)).add("problem", "string"),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return parse_vitals(df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = isnull("problem")
        is_bmi = col("kind") == "bmi"
        self.bmi.append(batch_df.filter(is_valid & is_bmi), batch_id)
        self.blood_pressure.append(batch_df.filter(is_valid & ~is_bmi), batch_id)
        self.quarantine.append(batch_df.filter(~is_valid), batch_id)

    def result(self) -> DataFrame:
        """Return the valid BMI and blood pressure readings."""
        bmi = self.bmi.read().select(
            "subject_id", "chartdate", lit("bmi").alias("kind"), "bmi"
        )
        return bmi.unionByName(
            self.blood_pressure.read().withColumn("kind", lit("bp")),
            allowMissingColumns=True,
        )


class MedicationCountsJob(StreamJob):
    """Maintain a running count of prescriptions per visit."""

    source_table = "prescriptions"
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = StructType.fromDDL("hadm_id long, n_medications long")
        self.counts = UpsertTable(self.folder / "counts", schema, "hadm_id")

    def transform(self, df: DataFrame) -> DataFrame:
        return medication_counts(df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class CohortEnrolmentJob(PatientStream):
    """Enrol each adult's visit once, when its first qualifying diagnosis arrives.

    Patients and the crosswalk are static tables read from ``data_path``.
    """

    source_table = "diagnoses_icd"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        data_path: str,
        crosswalk_path: str | None = None,
        icd_code: str = icd.HEART_FAILURE,
        hot_patients: Sequence[int] = (),
    ) -> None:
        super().__init__(spark, folder, hot_patients)
        self._hospital = Hospital(spark, data_path, crosswalk_path)
        self._icd_code = icd_code
        self._adults = adults(self._hospital.patients).select(
            "subject_id", "gender", col("anchor_age").alias("age")
        )
        schema = StructType.fromDDL(
            "subject_id long, hadm_id long, gender string, age int"
        )
        self.cohort = AppendTable(self.folder / "cohort", schema)

    def transform(self, df: DataFrame) -> DataFrame:
        root_codes = icd.build_code_sets(self._hospital.crosswalk, [self._icd_code])[
            self._icd_code
        ]
        visits = (
            df.filter(icd.has_code(root_codes))
            .select("subject_id", "hadm_id")
            .dropDuplicates()
        )
        patients = static_table_as_stream(self._adults, self.folder / "adults").select(
            "*", self.lanes.every()
        )
        return visits.select("*", self.lanes.one(xxhash64("hadm_id"))).join(
            patients, ["subject_id", "lane"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.cohort.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.cohort.read()


class NearestBmiJob(PatientStream):
    """Maintain the BMI reading nearest in time to each admission in ``data_path``.

    Readings are matched to visits in per-patient state. Each micro-batch upserts only visits with a closer reading.
    """

    source_table = "omr"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        data_path: str,
        hot_patients: Sequence[int] = (),
    ) -> None:
        super().__init__(spark, folder, hot_patients)
        self._visits = Hospital(spark, data_path).admissions.select(
            "hadm_id", "subject_id", "admittime"
        )
        schema = StructType.fromDDL(
            "hadm_id long, chartdate timestamp_ntz, result_value string"
        )
        self.nearest = UpsertTable(self.folder / "nearest", schema, "hadm_id")

    def prepare(self, existing_dfs: Iterable[DataFrame]) -> None:
        super().prepare([*existing_dfs, self._visits])

    def transform(self, df: DataFrame) -> DataFrame:
        visits = timelines.visits(
            static_table_as_stream(self._visits, self.folder / "admissions"), self.lanes
        )
        readings = timelines.readings(
            df.filter(col("result_name").startswith(BMI_PREFIX)), lit("bmi"), self.lanes
        )
        return timelines.answers([visits, readings], self.lanes).select(
            "hadm_id", "reading.*"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.nearest.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return every admission with its nearest BMI, or nulls if no matching reading has arrived yet."""
        return self._visits.join(self.nearest.read(), "hadm_id", "left").select(
            "hadm_id",
            "subject_id",
            "chartdate",
            parse_decimal(col("result_value")).alias("bmi"),
        )


class OmopPersonsJob(StreamJob):
    """Maintain one OMOP person row per admitted patient in ``data_path``, derived from their latest visit."""

    source_table = "admissions"
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, data_path: str) -> None:
        super().__init__(spark, folder)
        self._patients = Hospital(spark, data_path).patients
        empty_visits = create_small_table(spark, [], ADMISSIONS_SCHEMA).join(
            self._patients, "subject_id"
        )
        self.persons = UpsertTable(
            self.folder / "person", self._as_persons(empty_visits).schema, "person_id"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        patients = static_table_as_stream(self._patients, self.folder / "patients")
        patient_details = patients.select(
            "subject_id", struct(*patients.drop("subject_id").columns).alias("patient")
        )
        visits = df.select(
            "subject_id", struct("admittime", "hadm_id", "race").alias("visit")
        )
        combined_df = patient_details.unionByName(
            visits, allowMissingColumns=True
        ).filter(isnotnull("subject_id"))
        return combined_df.groupBy("subject_id").agg(
            *[F.max(name).alias(name) for name in ("patient", "visit")]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        admitted_df = batch_df.filter(isnotnull("patient") & isnotnull("visit"))
        self.persons.upsert(
            self._as_persons(admitted_df.select("subject_id", "patient.*", "visit.*")),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.persons.read()

    @staticmethod
    def _as_persons(visits: DataFrame) -> DataFrame:
        return omop.person(visits, col("hadm_id").alias("latest_hadm_id"))
