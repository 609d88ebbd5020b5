"""Streaming jobs for flat study records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, zeroifnull
from pyspark.sql.types import StructType

from cohortspark.functions.names import Names
from cohortspark.ml.models import Model
from cohortspark.quality.constraints import check_rules
from cohortspark.sources.schemas import STUDY_RECORDS_SCHEMA
from cohortspark.streaming.job import StreamJob
from cohortspark.streaming.tables import AppendTable


class RuleMonitorJob(StreamJob):
    """Track the cumulative pass rate of a data quality rule, and quarantine records that violate it."""

    source_table = "synthetic_records"
    rereads_batch = True

    def __init__(
        self, spark: SparkSession, folder: str, rule: str, text_columns: Names = None
    ) -> None:
        super().__init__(spark, folder)
        self._rule = rule
        self._text_columns = text_columns
        self.quarantine = AppendTable(self.folder / "quarantine", STUDY_RECORDS_SCHEMA)
        schema = StructType.fromDDL("n_rows long, n_violations long, score double")
        self.scores = AppendTable(self.folder / "scores", schema)

    def transform(self, df: DataFrame) -> DataFrame:
        return check_rules(df, {"obeys": self._rule}, self._text_columns)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_violation = ~col("obeys")
        self.quarantine.append(batch_df.filter(is_violation), batch_id)
        batch_counts = batch_df.select(
            lit(1).alias("n_rows"), is_violation.cast("int").alias("n_violations")
        )
        self.scores.append(
            _aggregate_rule_counts(
                self._latest_score(before=batch_id).unionByName(batch_counts)
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return a single row with the score as of the latest micro-batch. ``scores`` holds the history."""
        return _aggregate_rule_counts(self._latest_score())

    def _latest_score(self, before: int | None = None) -> DataFrame:
        return self.scores.read_batches(self.scores.batch_ids(before)[-1:]).select(
            "n_rows", "n_violations"
        )


class RecordScoringJob(StreamJob):
    """Score each incoming record with a saved binary classifier's probability for the positive (greater) label."""

    source_table = "holdout_records"

    def __init__(self, spark: SparkSession, folder: str, model_path: str) -> None:
        super().__init__(spark, folder)
        self._model = Model.load(spark, model_path)
        if len(self._model.classes or ()) != 2:
            raise ValueError(
                f"The model at {model_path} is not a classifier with two classes"
            )
        schema = StructType.fromDDL(
            "record_id long, scorable boolean, probability double"
        )
        self.scores = AppendTable(self.folder / "scores", schema)

    def transform(self, df: DataFrame) -> DataFrame:
        return self._model.predict(df).select(
            "record_id",
            self._model.inputs.complete.alias("scorable"),
            col("probabilities")[1].alias("probability"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.scores.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.scores.read()


def _aggregate_rule_counts(counts: DataFrame) -> DataFrame:
    totals = counts.agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in ("n_rows", "n_violations")]
    )
    return totals.withColumn(
        "score", try_divide(col("n_rows") - col("n_violations"), "n_rows")
    )
