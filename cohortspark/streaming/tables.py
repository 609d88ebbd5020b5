"""Parquet sink tables with exactly-once micro-batch writes, at a cost proportional to the batch size."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from cohortspark.functions.names import Names, as_list, quote_columns
from cohortspark.sources.filesystem import Location
from cohortspark.sources.parquet import write_parquet
from cohortspark.workspace import create_small_table

_BATCH_ID_COLUMN = "batch_id"


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with one atomically written ``batch_id=<n>`` partition per micro-batch."""

    folder: Location
    schema: StructType

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch idempotently: a batch replayed after a restart overwrites its own partition."""
        write_parquet(
            df.select(*quote_columns(self.schema.names)),
            (self.folder / f"{_BATCH_ID_COLUMN}={batch_id}").path,
        )

    def batch_ids(self, before: int | None = None) -> list[int]:
        names = self.folder.child_names()
        committed_ids = [
            int(name.removeprefix(f"{_BATCH_ID_COLUMN}="))
            for name in names
            if name.startswith(f"{_BATCH_ID_COLUMN}=")
        ]
        return sorted(
            batch_id
            for batch_id in committed_ids
            if before is None or batch_id < before
        )

    def read(self) -> DataFrame:
        return self.read_batches(self.batch_ids()).drop(_BATCH_ID_COLUMN)

    def read_batches(self, batch_ids: list[int]) -> DataFrame:
        """Read the given batches, including the ``batch_id`` column."""
        spark = self.folder.spark
        schema = StructType(list(self.schema)).add(_BATCH_ID_COLUMN, "long")
        if not batch_ids:
            return create_small_table(spark, [], schema)
        paths = [
            (self.folder / f"{_BATCH_ID_COLUMN}={batch_id}").path
            for batch_id in batch_ids
        ]
        return (
            spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )


class UpsertTable:
    """A merge-on-read table. Each micro-batch writes only its own rows, and reads return the latest row per key.

    A full snapshot is written every ``snapshot_every`` batches, which bounds how much a reader has to merge.
    Changes and snapshots older than the last two snapshots are no longer read and may be deleted.
    """

    def __init__(
        self, folder: Location, schema: StructType, key: Names, snapshot_every: int = 16
    ) -> None:
        self._changes = AppendTable(folder / "changes", schema)
        self._snapshots = AppendTable(folder / "snapshots", schema)
        self._key = quote_columns(as_list(key))
        self._snapshot_every = snapshot_every

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key. ``df`` must have at most one row per key."""
        self._changes.append(df, batch_id)
        if (
            batch_id + 1
        ) % self._snapshot_every == 0 and batch_id not in self._snapshots.batch_ids():
            self._snapshots.append(self.read(before=batch_id + 1), batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row per key, optionally as of the start of batch ``before``."""
        snapshot_ids = self._snapshots.batch_ids(before)[-1:]
        change_ids = [
            batch_id
            for batch_id in self._changes.batch_ids(before)
            if batch_id > max(snapshot_ids, default=-1)
        ]
        df = self._snapshots.read_batches(snapshot_ids).union(
            self._changes.read_batches(change_ids)
        )
        if len(snapshot_ids + change_ids) <= 1:
            return df.drop(_BATCH_ID_COLUMN)
        latest_row = max_by(
            struct(*quote_columns(self._changes.schema.names)), _BATCH_ID_COLUMN
        )
        return df.groupBy(*self._key).agg(latest_row.alias("row")).select("row.*")
