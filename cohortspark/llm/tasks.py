"""Apply a function to the Arrow batches or groups of a DataFrame, declaring the output schema only once."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortspark.llm.arrays import split_by_size
from cohortspark.session import session_settings

Batches = Iterable[pa.RecordBatch]
# One Arrow array, NumPy array or list per output column.
Columns = Sequence


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each partition's record batches to produce the output batches."""
    schema, arrow_schema = _resolve_schemas(schema)
    return df.mapInArrow(
        lambda batches: _to_record_batches(func(batches), arrow_schema), schema
    )


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each group as a single Arrow table. Groups must be bounded in size."""
    schema, arrow_schema = _resolve_schemas(schema)
    return groups.applyInArrow(lambda group: _table(func(group), arrow_schema), schema)


def map_cogroups(
    left: GroupedData,
    right: GroupedData,
    func: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the left and right groups of each key. Either group may be empty."""
    schema, arrow_schema = _resolve_schemas(schema)
    return left.cogroup(right).applyInArrow(
        lambda left_group, right_group: _table(
            func(left_group, right_group), arrow_schema
        ),
        schema,
    )


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits the Arrow batches sent to Python workers to a few megabytes.

    Spark's default of 10,000 rows is costly for token id lists, as several copies of each batch are held off-heap.
    """
    return session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20}
    )


def iter_chunks(
    batches: Batches, column: str, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most roughly ``chunk_bytes`` in the given string or binary column."""
    for batch in batches:
        for start, end in split_by_size(
            pc.binary_length(batch[column]).to_numpy(), chunk_bytes
        ):
            yield batch.slice(start, end - start)


def iter_bundles(batches: Iterable, bundle_bytes: int) -> Iterator[list]:
    """Group consecutive batches into lists, yielding each once its total ``nbytes`` reaches ``bundle_bytes``."""
    bundle, size = [], 0
    for batch in batches:
        bundle.append(batch)
        size += batch.nbytes
        if size >= bundle_bytes:
            yield bundle
            bundle, size = [], 0
    if bundle:
        yield bundle


def _resolve_schemas(schema: StructType | str) -> tuple[StructType, pa.Schema]:
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return schema, to_arrow_schema(schema)


def _to_record_batches(
    results: Iterable[Columns], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for columns in results:
        yield pa.RecordBatch.from_arrays(list(columns), schema=schema)
    _release_memory()


def _release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _table(results: Iterable[Columns], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_batches(_to_record_batches(results, schema), schema)
