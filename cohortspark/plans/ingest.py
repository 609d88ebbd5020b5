"""Convert delimited exports to Parquet once, so later jobs get splittable files, column pruning and filter pushdown."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructType, TimestampNTZType

from cohortspark.functions.names import Names, require_columns
from cohortspark.session import map_concurrently
from cohortspark.sources import deliveries
from cohortspark.sources.crosswalk import read_crosswalk_file
from cohortspark.sources.delimited import (
    MISSING_TOKENS,
    split_file_name,
    read_delimited,
)
from cohortspark.sources.hospital import table_path
from cohortspark.sources.layout import HOSPITAL_LAYOUTS, Layout, write_clustered
from cohortspark.sources.parquet import read_parquet, write_parquet, write_tables
from cohortspark.sources.schemas import TABLE_SCHEMAS
from cohortspark.workspace import materialize

HOSPITAL_TABLES = ("patients", "admissions", "diagnoses_icd", "prescriptions", "omr")


def read_export(
    spark: SparkSession,
    path: str,
    columns: Names = None,
    multi_line: bool | None = None,
    parse_times: bool = True,
    missing: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Read a CSV or text file with the known table schema matching its name, or infer the schema if there is none."""
    schema = TABLE_SCHEMAS.get(split_file_name(path)[0])
    if schema and not parse_times:
        schema = StructType(
            [
                field
                for field in schema
                if not isinstance(field.dataType, TimestampNTZType | DateType)
            ]
        )
    return read_delimited(spark, path, schema, columns, multi_line, missing)


def ingest_file(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    columns: Names = None,
    multi_line: bool | None = None,
    missing: Sequence[str] = MISSING_TOKENS,
    clustered: bool = False,
) -> DataFrame:
    """Convert a CSV or text file, optionally gzipped, to ``<file name up to the first dot>.parquet``.

    ``missing`` lists the tokens to read as null. With ``clustered``, a hospital table is clustered to enable data
    skipping on lookups by patient or, for the diagnoses table, by code.
    """
    name = split_file_name(input_path)[0]
    df = read_export(spark, input_path, columns, multi_line, missing=missing)
    if not clustered:
        return write_parquet(df, f"{output_folder}/{name}.parquet")
    if name not in HOSPITAL_LAYOUTS:
        raise ValueError(
            f"Only {list(HOSPITAL_LAYOUTS)} have a known layout; give {name} one with cluster_table"
        )
    return write_clustered(
        df, f"{output_folder}/{name}.parquet", HOSPITAL_LAYOUTS[name]
    )


def cluster_table(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    order: Names,
    looked_up: Names = None,
) -> DataFrame:
    """Rewrite a Parquet table sorted by ``order``, with Bloom filters on ``looked_up``, to enable data skipping."""
    df = read_parquet(spark, input_path)
    return write_clustered(
        df,
        output_path,
        Layout(require_columns(df, order), require_columns(df, looked_up)),
    )


def ingest_hospital(
    spark: SparkSession,
    export_folder: str,
    output_folder: str,
    columns: Mapping[str, Sequence[str]] | None = None,
    multi_line: bool | None = None,
    missing: Sequence[str] = MISSING_TOKENS,
    clustered: bool = False,
) -> dict[str, DataFrame]:
    """Ingest the five tables of a hospital export concurrently. ``columns`` maps table names to the columns to keep."""

    def ingest_table(name: str) -> DataFrame:
        source_path = table_path(spark, export_folder, name)
        return ingest_file(
            spark,
            source_path,
            output_folder,
            (columns or {}).get(name),
            multi_line,
            missing,
            clustered,
        )

    return dict(
        zip(HOSPITAL_TABLES, map_concurrently(spark, ingest_table, HOSPITAL_TABLES))
    )


def ingest_crosswalk(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Convert the tab-separated ICD crosswalk to Parquet, recording the original line order."""
    return write_parquet(read_crosswalk_file(spark, input_path), output_path)


def ingest_deliveries(
    spark: SparkSession, input_path: str, output_folder: str
) -> dict[str, DataFrame]:
    """Sort the lines of a folder of admission files into a typed ``accepted.parquet`` and a ``rejected.parquet``."""
    validated_lines = materialize(
        deliveries.check_lines(deliveries.read_lines(spark, input_path)),
        "checked-lines",
    )
    outputs = {
        "accepted": deliveries.accepted_visits(validated_lines),
        "rejected": deliveries.rejected_lines(validated_lines),
    }
    return write_tables(outputs, output_folder)


def apply_deliveries(
    spark: SparkSession, accepted_path: str, admissions_path: str
) -> DataFrame:
    """Upsert ingested deliveries into the admissions table, keeping the latest delivered record for each visit."""
    return deliveries.upsert_admissions(
        admissions_path, read_parquet(spark, accepted_path)
    )
