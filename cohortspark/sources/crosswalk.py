"""Reader for the tab-separated ICD-9 to ICD-10 crosswalk."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collate, lower, monotonically_increasing_id

from cohortspark.sources.delimited import read_text_columns


def read_crosswalk_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the crosswalk with string codes, lowercase descriptions and an ``ordinal`` row number.

    When a code has several matches the first is used, so file order must be preserved. The crosswalk is
    bounded by the size of the code system, and a single task reads it sequentially in multi-line mode.
    """
    raw_df = read_text_columns(spark, path, multi_line=True)
    if len(raw_df.inputFiles()) != 1:
        raise ValueError(
            f"A crosswalk must be a single file, so that its lines have an order: {path}"
        )
    # Use the UNICODE collation so that lowercasing is locale-independent.
    description = collate(
        lower(collate("diagnosis_description", "UNICODE")), "UTF8_BINARY"
    )
    return raw_df.select(
        (monotonically_increasing_id() + 1).alias("ordinal"), "*"
    ).withColumn("diagnosis_description", description)
