"""Helpers for streams with per-patient state: loading static tables into state, and salting hot patient keys."""

import json
from abc import ABC
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when, xxhash64

from cohortspark.operators.reshape import union_all
from cohortspark.operators.skew import profile_key_distribution
from cohortspark.session import get_parallelism
from cohortspark.sources.filesystem import Location
from cohortspark.sources.parquet import write_parquet
from cohortspark.streaming.job import StreamJob
from cohortspark.workspace import create_small_table

_PATIENTS_PER_BUCKET = 512


def static_table_as_stream(df: DataFrame, folder: Location) -> DataFrame:
    """Return a static table as a stream that emits all rows in the first micro-batch, so later batches do not read it.

    The table is snapshotted to ``folder`` on the first start, and later changes to its source are not picked up.
    """
    if not folder.exists():
        write_parquet(df, folder.path)
    return (
        folder.spark.readStream.schema(df.schema)
        .option("maxFileAge", "36500d")
        .parquet(folder.path)
    )


@dataclass(frozen=True)
class KeySalting:
    """Split the state of each of the ``hot_patients`` across ``count`` salt values. Other patients have a single salt.

    Where state entries are expensive, those other patients are hashed into ``buckets`` shared entries.
    """

    hot_patients: Sequence[int] = ()
    count: int = 1
    buckets: int = 1

    @property
    def is_hot(self) -> Column:
        return col("subject_id").isin(list(self.hot_patients))

    @property
    def of_patient(self) -> Column:
        return when(self.is_hot, self.count).otherwise(1)

    @property
    def bucket(self) -> Column:
        return when(self.is_hot, col("subject_id")).otherwise(
            pmod(xxhash64("subject_id"), self.buckets)
        )

    def one(self, value: Column) -> Column:
        """Return the salt column ``lane``: ``value`` modulo the patient's number of salts."""
        return pmod(value, self.of_patient).cast("int").alias("lane")

    def every(self) -> Column:
        """Return the salt column ``lane``, exploded to replicate the row for each of the patient's salts."""
        return explode(sequence(lit(0), self.of_patient - 1)).alias("lane")


class PatientStream(StreamJob, ABC):
    """A streaming job whose state is keyed by patient and salt.

    State keys cannot change for the lifetime of a checkpoint, so salting is fixed on the first start. It covers the hot
    keys detected in the files present then, plus those listed in ``hot_patients``. Salting never affects results.
    """

    def __init__(
        self, spark: SparkSession, folder: str, hot_patients: Sequence[int] = ()
    ) -> None:
        super().__init__(spark, folder)
        self.lanes = KeySalting(hot_patients, get_parallelism(spark))

    def prepare(self, existing_dfs: Iterable[DataFrame]) -> None:
        salting_file = self.folder / "lanes.json"
        if not salting_file.exists():
            hot_patients_df = create_small_table(
                self.spark, zip(self.lanes.hot_patients), "subject_id long"
            )
            patients = union_all(
                [hot_patients_df, *(df.select("subject_id") for df in existing_dfs)]
            ).dropna()
            salting_file.publish_text(json.dumps(asdict(self._lanes_for(patients))))
        self.lanes = KeySalting(**json.loads(salting_file.read_text()))

    def _lanes_for(self, patients: DataFrame) -> KeySalting:
        hot_keys, n_patients = profile_key_distribution(patients, "subject_id")
        n_buckets = max(n_patients // _PATIENTS_PER_BUCKET, self.lanes.count)
        return KeySalting(
            sorted({*self.lanes.hot_patients, *hot_keys}), self.lanes.count, n_buckets
        )
