"""Partition a table by calendar year, so that a delivery overwrites only the partitions it contains."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, year

from cohortspark.functions.names import col, require_columns
from cohortspark.operators.reshape import union_all
from cohortspark.sources.delimited import MISSING_TOKENS, read_delimited
from cohortspark.sources.filesystem import Location
from cohortspark.sources.parquet import read_parquet
from cohortspark.sources.partitioned import PartitionedTable
from cohortspark.sources.publish import resolve_current_version, publishing

PERIOD_COLUMN = "period"


def write_by_period(df: DataFrame, table_path: str, time_column: str) -> DataFrame:
    """Overwrite the whole table at ``table_path``, partitioned by year. Rows with a null time get their own partition."""
    with publishing(df.sparkSession, table_path) as staging_dir:
        PartitionedTable(staging_dir).replace(
            _add_period_column(df, time_column), PERIOD_COLUMN
        )
    return PartitionedTable(Location(df.sparkSession, table_path)).read()


def store_by_period(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    time_column: str = "starttime",
) -> DataFrame:
    """Partition a Parquet table by calendar year for use with ``reload_periods``. All jobs can read it as before."""
    return write_by_period(read_parquet(spark, input_path), table_path, time_column)


def reload_periods(
    spark: SparkSession,
    table_path: str,
    delivery_path: str,
    missing: Sequence[str] = MISSING_TOKENS,
    time_column: str = "starttime",
) -> DataFrame:
    """Load a CSV delivery of complete years into a year-partitioned table, overwriting only those partitions.

    Empty fields and ``missing`` tokens are read as null. A value that cannot be parsed as its column's type fails
    the load. The load is idempotent and atomic: an interruption leaves either the old table or the new one.
    Returns the table's rows with their partition's ``outcome``: kept, replaced or added.
    """
    table = PartitionedTable(resolve_current_version(spark, table_path))
    schema = table.read([]).drop(PERIOD_COLUMN).schema
    delivery = read_delimited(
        spark, delivery_path, schema, schema.names, missing=missing
    )
    periods_by_outcome = table.replace(
        _add_period_column(delivery, time_column), PERIOD_COLUMN
    )
    outcome_dfs = (
        table.read(periods).withColumn("outcome", lit(outcome))
        for outcome, periods in periods_by_outcome.items()
    )
    return union_all(outcome_dfs).drop(PERIOD_COLUMN)


def _add_period_column(df: DataFrame, time_column: str) -> DataFrame:
    require_columns(df, time_column)
    if PERIOD_COLUMN in map(str.lower, df.columns):
        raise ValueError(f"The table has a column {PERIOD_COLUMN} already")
    return df.withColumn(PERIOD_COLUMN, year(col(time_column)))
