"""Base class for streaming jobs: file source ingestion and checkpoint recovery."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from typing import ClassVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortspark.session import get_parallelism
from cohortspark.sources.filesystem import Location
from cohortspark.sources.hospital import (
    conform_to_schema,
    read_known_table,
    get_source_schema,
)

FileLimit = int | Mapping[str, int] | None

_BATCH_BYTES_PER_TASK = 128 << 20


class StreamJob(ABC):
    """Ingest the Parquet files of known tables as they arrive, and maintain output tables under ``folder``.

    The folder also holds the checkpoint, so a restarted job resumes where it stopped, without
    losing or duplicating input. Keep or delete the folder as a whole.
    """

    source_table: ClassVar[str]
    output_mode: ClassVar[str] = "append"
    rereads_batch: ClassVar[bool] = False

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = Location(spark, folder)

    def sources(self, input_path: str) -> dict[str, str]:
        """Return the input path of each source table."""
        return {self.source_table: input_path}

    def prepare(self, existing_dfs: Iterable[DataFrame]) -> None:
        """Hook called before the query is built, with the existing data of each source that already has files."""

    @abstractmethod
    def transform(self, *source_dfs: DataFrame) -> DataFrame:
        """Build the streaming DataFrame to write, given one DataFrame per source."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, as the last batch may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(
        self,
        input_path: str,
        interval: str | None = None,
        files_per_batch: FileLimit = None,
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval``. Without one, process the available files and stop.

        A backlog is split into micro-batches of about one task's worth of data per core, or of ``files_per_batch``
        files, given as a single limit for all tables or as a limit per table.
        """
        paths = self.sources(input_path)
        source_columns = {
            name: self._stored_columns(path) for name, path in paths.items()
        }
        self.prepare(
            read_known_table(self.spark, path, name)
            for name, path in paths.items()
            if source_columns[name]
        )
        file_limits = (
            files_per_batch
            if isinstance(files_per_batch, Mapping)
            else dict.fromkeys(paths, files_per_batch)
        )
        source_dfs = [
            conform_to_schema(
                self._arriving(name, paths[name], file_limits.get(name)),
                name,
                source_columns[name],
            )
            for name in paths
        ]
        return (
            self.transform(*source_dfs)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(
                self._store_once_computed if self.rereads_batch else self.store
            )
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start()
        )

    def catch_up(self, input_path: str, files_per_batch: FileLimit = None) -> DataFrame:
        """Ingest all unprocessed files and return :meth:`result`."""
        self.start(input_path, files_per_batch=files_per_batch).awaitTermination()
        return self.result()

    def _arriving(
        self, table_name: str, path: str, files_per_batch: int | None
    ) -> DataFrame:
        source = Location(self.spark, path)
        reader = self.spark.readStream.schema(get_source_schema(table_name))
        # By default Spark ignores files more than a week older than the newest one.
        reader.option("maxFileAge", "36500d")
        if files_per_batch:
            reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader.option(
                "maxBytesPerTrigger",
                _BATCH_BYTES_PER_TASK * get_parallelism(self.spark),
            )
        return reader.parquet(source.as_pattern() if source.is_file() else path)

    def _stored_columns(self, input_path: str) -> list[str] | None:
        """Return the column names of the existing input files, or None if there are no files yet."""
        try:
            return self.spark.read.parquet(input_path).columns
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return None

    def _store_once_computed(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            self.store(batch_df, batch_id)
        finally:
            batch_df.unpersist()
