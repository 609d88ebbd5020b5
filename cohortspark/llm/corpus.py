"""Reading the tables of a corpus directory, plus the document helpers shared by the text operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, shiftrightunsigned, xxhash64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables: ``documents``, ``labels``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text"), lit("")).cast("binary").alias("text")


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the smallest key hashes. A pre-filter bounds the rows sent to a single task."""
    key_hash = hash_to_unit_interval(col(key))
    return (
        df.filter(key_hash * df.count() < 2 * limit + 100)
        .orderBy(key_hash)
        .limit(limit)
    )


def hash_to_unit_interval(*keys: Column) -> Column:
    """Hash the keys to a deterministic, uniformly distributed number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)
