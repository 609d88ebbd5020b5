"""Read and write comma- and tab-separated files with a header, uncompressed or gzipped."""

from collections.abc import Sequence
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, when
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cohortspark.functions.casts import strict_cast
from cohortspark.functions.names import Names, col, quote_columns, require_columns
from cohortspark.functions.numbers import INTEGER_PATTERN, is_decimal, is_full_match
from cohortspark.session import get_parallelism
from cohortspark.sources.publish import resolve_current_version, publishing

# Tokens that represent a missing value in hospital exports.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")
# The above, plus the tokens written by spreadsheets, C runtimes and DataFrame libraries.
ALL_MISSING_TOKENS = (
    *MISSING_TOKENS,
    *("#N/A", "#N/A N/A", "#NA", "<NA>", "None", "n/a"),
    *("1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN", "-NaN", "-nan"),
)
# Multi-line files are not splittable and are read by one task each, so cap their size.
MAX_ROWS_PER_FILE = 200_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # The default is the NUL character, which would drop NULs from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def split_file_name(path: str) -> list[str]:
    """Split a file name on dots into its stem, followed by its format and compression extensions."""
    return basename(path.rstrip("/")).split(".")


def is_delimited(path: str) -> bool:
    return not {"csv", "txt"}.isdisjoint(split_file_name(path)[1:])


def infer_separator(path: str) -> str:
    if not is_delimited(path):
        raise ValueError(f"Expected a csv or txt file, got {path}")
    return "," if "csv" in split_file_name(path)[1:] else "\t"


def build_field_pattern(separator: str) -> str:
    """Build a regex that captures one quoted or unquoted field and matches its trailing separator."""
    return rf'("(?:[^"]++|"")*+"|(?!")[^{separator}]*+){separator}'


def null_if_missing(column: Column) -> Column:
    return _null_if_in(column, MISSING_TOKENS)


def read_text_columns(
    spark: SparkSession,
    path: str,
    columns: Names = None,
    verbatim: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Read a file, or a directory of files with the same header, as strings. ``columns`` are selected in file order.

    Empty fields become null, as do the other missing-value tokens unless ``verbatim`` is set.
    With ``multi_line``, fields may contain line breaks and each file is read sequentially by one task.
    """
    raw_df = _read(spark, path, None, multi_line)
    requested = require_columns(raw_df, columns) or raw_df.columns
    selected = [name for name in raw_df.columns if name in requested]
    return raw_df.select(
        quote_columns(selected)
        if verbatim
        else [null_if_missing(col(name)).alias(name) for name in selected]
    )


def apply_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to their types in ``schema``, matching by name. Other columns remain strings."""
    fields_to_cast = [field for field in df.schema if field.name in schema.names]
    return df.withColumns(
        {
            field.name: strict_cast(field, schema[field.name].dataType)
            for field in fields_to_cast
        }
    )


def infer_schema(df: DataFrame) -> StructType:
    """Infer types for string columns in one pass. Values with a leading zero are treated as codes and stay strings."""
    types = [LongType(), DoubleType(), StringType()]

    def infer_type_index(value: Column) -> Column:
        return (
            when(value.isNull(), None)
            .when(value.rlike(r"\A0[0-9]") | ~is_decimal(value), 2)
            .when(~is_full_match(value, INTEGER_PATTERN), 1)
            .when(value.try_cast("bigint").isNull(), 2)
            .otherwise(0)
        )

    type_indices = df.agg(
        *[coalesce(F.max(infer_type_index(col(name))), lit(2)) for name in df.columns]
    ).first()
    return StructType(
        [
            StructField(name, types[index])
            for name, index in zip(df.columns, type_indices)
        ]
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    columns: Names = None,
    multi_line: bool | None = None,
    missing: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Read an external export in parallel. Empty fields and ``missing`` tokens become null.

    An uncompressed file is split across tasks unless its fields contain line breaks. Detecting those takes a quick
    extra scan, which passing ``multi_line`` skips. A non-splittable file is read by one task, and its raw strings are
    then repartitioned before casting.
    """
    is_compressed = split_file_name(path)[-1] not in ("csv", "txt")
    if multi_line is None:
        multi_line = is_compressed or not _has_single_line_records(spark, path)
    df = read_text_columns(spark, path, columns, verbatim=True, multi_line=multi_line)
    if (multi_line or is_compressed) and len(df.inputFiles()) < get_parallelism(spark):
        df = df.hint("rebalance")
    df = df.withColumns(
        {name: _null_if_in(col(name), ["", *missing]) for name in df.columns}
    )
    return apply_schema(df, schema or infer_schema(df))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv`. Strings round-trip unchanged, except that empty strings become null."""
    return _read(spark, path, schema, multi_line=True)


def write_csv(df: DataFrame, path: str, gzip: bool = False) -> None:
    """Overwrite ``path`` with a directory of files with headers. Its extensions set the separator and compression.

    With ``gzip``, the files are compressed regardless of the extension.
    """
    with publishing(df.sparkSession, path) as staging_dir:
        write_csv_parts(
            df,
            staging_dir.path,
            infer_separator(path),
            gzip or "gz" in split_file_name(path)[1:],
        )


def write_csv_parts(
    df: DataFrame,
    output_dir: str,
    separator: str = ",",
    gzip: bool = False,
    rows_per_file: int = MAX_ROWS_PER_FILE,
) -> None:
    """Write part files of at most ``rows_per_file`` rows (0 for no limit). ``output_dir`` must not exist yet."""
    timestamp_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, TimestampNTZType)
    ]
    formatted_df = df.withColumns(
        {name: col(name).cast("string") for name in timestamp_columns}
    )
    # In a single-column table, an unquoted null would be an empty line, which readers skip.
    quote_all = len(df.columns) == 1
    formatted_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(
        output_dir,
        sep=separator,
        emptyValue="",
        quoteAll=quote_all,
        compression="gzip" if gzip else "none",
    )


def _null_if_in(column: Column, tokens: Sequence[str]) -> Column:
    return when(~column.isin(*tokens), column)


def _has_single_line_records(spark: SparkSession, path: str) -> bool:
    """Check that no line has an unclosed quote or is whitespace-only (a line-based read would skip the latter)."""
    line = F.col("value")
    separator = infer_separator(path)
    has_closed_quotes = is_full_match(
        concat(line, lit(separator)), f"(?:{build_field_pattern(separator)})*+"
    )
    needs_multi_line = (line.contains('"') & ~has_closed_quotes) | is_full_match(
        line, r"[\x00-\x20]++"
    )
    return (
        spark.read.text(resolve_current_version(spark, path).path)
        .filter(needs_multi_line)
        .count()
        == 0
    )


def _read(
    spark: SparkSession, path: str, schema: StructType | None, multi_line: bool
) -> DataFrame:
    """Read delimited files, failing on malformed records or a header that differs from the other files or the schema."""
    source_path = resolve_current_version(spark, path).path
    separator = infer_separator(path)
    reader = spark.read.options(**_CSV_OPTIONS)
    return reader.csv(
        source_path,
        schema,
        separator,
        multiLine=multi_line,
        mode="FAILFAST",
        enforceSchema=False,
    )
