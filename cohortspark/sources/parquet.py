"""Read and write Parquet tables, the interchange format between jobs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortspark.functions.names import quote_columns
from cohortspark.session import map_concurrently
from cohortspark.sources.partitioned import PartitionedTable
from cohortspark.sources.publish import resolve_current_version, publishing


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a plain Parquet table or a :class:`PartitionedTable`. With a schema, data files are only opened on use."""
    location = resolve_current_version(spark, path)
    if (partitioned_table := PartitionedTable(location)).exists():
        return partitioned_table.read(schema=schema)
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(
        location.path
    )


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Overwrite the table at ``path`` and read it back. ``path`` may also be an input of ``df``."""
    spark = df.sparkSession
    with publishing(spark, path) as staging_dir:
        df.write.options(**options or {}).parquet(
            staging_dir.path, partitionBy=list(partition_by) or None
        )
    saved_df = read_parquet(spark, path, df.schema)
    return saved_df.select(*quote_columns(df.columns)) if partition_by else saved_df


def write_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write several tables concurrently, each as ``<name>.parquet``, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    saved_dfs = map_concurrently(
        spark,
        lambda name: write_parquet(tables[name], f"{output_dir}/{name}.parquet"),
        tables,
    )
    return dict(zip(tables, saved_dfs))
