"""Locate the known tables in a data directory and read them with their declared schemas."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce
from pyspark.sql.types import StructField, StructType

from cohortspark.session import map_concurrently
from cohortspark.sources.crosswalk import read_crosswalk_file
from cohortspark.sources.delimited import is_delimited, read_delimited
from cohortspark.sources.parquet import read_parquet
from cohortspark.sources.publish import resolve_current_version
from cohortspark.sources.schemas import COLUMN_ALIASES, TABLE_SCHEMAS

DEFAULT_VERSION = "2.0"
# Tables stored under core/ rather than hosp/, by raw export version.
_CORE_TABLES = {"1.0": ("patients", "admissions"), "2.0": ()}


def table_path(
    spark: SparkSession, data_dir: str, table_name: str, version: str = DEFAULT_VERSION
) -> str:
    """Resolve a table's path, preferring Parquet and falling back to the raw hospital export layout."""
    if version not in _CORE_TABLES:
        raise ValueError(
            f"Unknown source version {version!r}; choose from {list(_CORE_TABLES)}"
        )
    module = "core" if table_name in _CORE_TABLES[version] else "hosp"
    relative_paths = (
        f"{table_name}.parquet",
        f"{module}/{table_name}.csv.gz",
        f"{module}/{table_name}.csv",
    )
    candidates = [
        f"{data_dir.rstrip('/')}/{relative_path}" for relative_path in relative_paths
    ]
    for path in candidates:
        if resolve_current_version(spark, path).exists():
            return path
    raise FileNotFoundError(f"No table {table_name}; looked for {candidates}")


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, version: str = DEFAULT_VERSION
) -> DataFrame:
    """Read a known table from ``data_dir``, selecting the declared columns present in the source."""
    return read_known_table(
        spark, table_path(spark, data_dir, table_name, version), table_name
    )


def read_known_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet or delimited data at ``path`` using the declared schema of ``table_name``."""
    if not is_delimited(path):
        return conform_to_schema(
            read_parquet(spark, path, get_source_schema(table_name)),
            table_name,
            read_parquet(spark, path).columns,
        )
    if table_name == "icd_crosswalk":
        return conform_to_schema(read_crosswalk_file(spark, path), table_name)
    return conform_to_schema(
        read_delimited(spark, path, get_source_schema(table_name)), table_name
    )


def get_source_schema(table_name: str) -> StructType:
    """Return the declared schema, extended with the column aliases that a source may use."""
    schema = TABLE_SCHEMAS[table_name]
    alias_fields = [
        StructField(alias, schema[name].dataType)
        for name, alias in COLUMN_ALIASES.get(table_name, {}).items()
    ]
    return StructType([*schema.fields, *alias_fields])


def conform_to_schema(
    df: DataFrame, table_name: str, stored: Collection[str] | None = None
) -> DataFrame:
    """Select the declared columns, resolving aliases to their canonical names.

    ``stored`` lists the columns in the source files and defaults to ``df.columns``. Missing columns are omitted rather
    than filled with nulls, so a job that needs one fails with its name, while other jobs can still use the table.
    """
    source_columns = set(df.columns if stored is None else map(str.lower, stored))
    selected = []
    for column in TABLE_SCHEMAS[table_name].names:
        candidates = [
            name
            for name in (column, COLUMN_ALIASES.get(table_name, {}).get(column))
            if name in df.columns
        ]
        if source_columns.intersection(candidates):
            selected.append(
                column
                if candidates == [column]
                else coalesce(*candidates).alias(column)
            )
    return df.select(*selected)


@dataclass(frozen=True)
class Hospital:
    """The tables of one hospital. Tables are loaded lazily, so unused ones need not exist."""

    spark: SparkSession
    folder: str
    crosswalk_path: str | None = None
    version: str = DEFAULT_VERSION
    admissions_path: str | None = None

    def open(self, *table_names: str) -> None:
        """Open several tables concurrently, since each blocks on a file listing and a footer read."""
        map_concurrently(self.spark, lambda name: getattr(self, name), table_names)

    @cached_property
    def patients(self) -> DataFrame:
        return read_table(self.spark, self.folder, "patients", self.version)

    @cached_property
    def admissions(self) -> DataFrame:
        path = self.admissions_path or table_path(
            self.spark, self.folder, "admissions", self.version
        )
        return read_known_table(self.spark, path, "admissions")

    @cached_property
    def diagnoses(self) -> DataFrame:
        return read_table(self.spark, self.folder, "diagnoses_icd", self.version)

    @cached_property
    def prescriptions(self) -> DataFrame:
        return read_table(self.spark, self.folder, "prescriptions", self.version)

    @cached_property
    def readings(self) -> DataFrame:
        return read_table(self.spark, self.folder, "omr", self.version)

    @cached_property
    def crosswalk(self) -> DataFrame:
        path = self.crosswalk_path or table_path(
            self.spark, self.folder, "icd_crosswalk"
        )
        return read_known_table(self.spark, path, "icd_crosswalk")
