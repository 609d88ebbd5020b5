"""Spark session setup, and helpers for parallelism and concurrent actions."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_ROCKSDB_STATE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_FEWEST_SORTED_ROWS = 20_000
_MOST_SORTED_ROWS = 1_000_000

# These settings only affect speed and resource usage, never results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, which codegen for wide projections easily exceeds.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Above this many groups per task, sketch aggregations fall back to sorting all of the task's rows.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "cohortspark") -> SparkSession:
    """Get or create a session with the recommended settings, without overriding any set at submit time."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    submit_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        if not submit_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle stage."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_sort_partitions(spark: SparkSession, n_rows: int) -> int:
    """Estimate the partitions needed to sort or group ``n_rows`` rows in memory while keeping the cores busy."""
    min_partitions = min(get_parallelism(spark), n_rows // _FEWEST_SORTED_ROWS + 1)
    return max(min_partitions, math.ceil(n_rows / _MOST_SORTED_ROWS))


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark action for each of a few items in a thread pool, to avoid idle cores."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run unrelated zero-argument actions concurrently. See :func:`map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)
