"""Manage intermediate results: write large ones to shared storage, and keep small ones in memory after a size check."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortspark.sources.filesystem import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 100_000
# Parquet options for tables with very many rows. Ascending integers compress to almost nothing with these settings.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_MAX_BUCKETS = 100_000
_materialized_paths: list[Location] = []
_row_count_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="cohortspark-"))
    return context.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Ensure a checkpoint directory is set so ``checkpoint`` and MLlib's iterative algorithms can truncate lineage."""
    folder = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/cohortspark/{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


def materialize(
    table: DataFrame, label: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write a table to Parquet and read it back, so it is computed only once.

    Unlike a cache, this survives executor loss. Unlike a checkpoint, it is columnar and has a
    known size, so downstream steps can prune columns and choose a suitable join strategy.
    """
    return _stored(table, label, **options or {})[0]


def get_row_count(stored: DataFrame) -> int:
    """Return the row count of a materialized table, cached for all steps that use it for planning."""
    if stored not in _row_count_cache:
        _row_count_cache[stored] = stored.count()
    return _row_count_cache[stored]


class IterationCheckpointer:
    """Materialize each iteration's result, deleting the previous one once the write completes."""

    def __init__(self, label: str) -> None:
        self._label, self._current = label, None

    def __call__(self, table: DataFrame) -> DataFrame:
        previous_location = self._current
        materialized_df, self._current = _stored(table, self._label)
        if previous_location:
            previous_location.remove()
        return materialized_df


def _stored(table: DataFrame, label: str, **options: str) -> tuple[DataFrame, Location]:
    location = Location(table.sparkSession, new_temp_path(table.sparkSession, label))
    table.write.options(**options).mode("errorifexists").parquet(location.path)
    _materialized_paths.append(location)
    return location.spark.read.schema(table.schema).parquet(location.path), location


def materialize_bucketed(
    table: DataFrame, label: str, key: str, buckets: int, **options: object
) -> DataFrame:
    """Like :func:`materialize`, but bucket by ``key`` so that joins and aggregations on it avoid a shuffle.

    Spark reads bucketing metadata only from the catalog, so the table is registered there until it has been loaded.
    """
    spark = table.sparkSession
    path = new_temp_path(spark, label)
    name = f"cohortspark_{uuid.uuid4().hex}"
    writer = table.write.format("parquet").options(path=path, **options)
    writer.bucketBy(min(buckets, _MAX_BUCKETS), key).saveAsTable(name)
    _materialized_paths.append(Location(spark, path))
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


@contextmanager
def clearing_intermediates() -> Iterator[None]:
    """On exit, delete only the tables that :func:`materialize` wrote inside the block.

    Wrap a whole job, including its final write, since DataFrames created in the block may depend on these tables.
    """
    initial_count = len(_materialized_paths)
    try:
        yield
    finally:
        while len(_materialized_paths) > initial_count:
            _materialized_paths.pop().remove()


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame through Arrow, so that reading it needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_report_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Like :func:`create_small_table`, but use one partition so rows are written to a single file in order."""
    return create_small_table(spark, rows, schema).coalesce(1)


def broadcast_if_small(
    table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame | None:
    """Collect a narrow table once and return it with a broadcast hint, or return None if it exceeds ``max_rows``."""
    head = table.limit(max_rows + 1).toArrow()
    return (
        broadcast(table.sparkSession.createDataFrame(head, table.schema))
        if head.num_rows <= max_rows
        else None
    )


def prepare_lookup_table(
    table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Prepare the lookup side of a join whose other side is skewed towards a few hot keys.

    Broadcast it if it is small enough. Otherwise materialize it, so adaptive execution can split skewed partitions.
    """
    broadcast_df = broadcast_if_small(table, max_rows)
    return materialize(table, "lookup") if broadcast_df is None else broadcast_df
