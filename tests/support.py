"""Shared test helpers."""

import math
import os
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from cohortspark.session import session_settings
from cohortspark.workspace import create_small_table


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def table(schema, *rows: tuple) -> DataFrame:
    return create_small_table(SparkSession.active(), rows, schema)


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan once the DataFrame has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a DataFrame that reads a single stored table and return the scan's ``numOutputRows`` metric."""
    with settings({"spark.sql.adaptive.enabled": False}):
        replanned_df = df.select("*")
        replanned_df.collect()
    scan = replanned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator counting the rows that subsequent jobs read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def settings(values: dict[str, object]) -> AbstractContextManager[None]:
    return session_settings(SparkSession.active(), values)


def run_sql(sql: str, data_path: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_path``."""
    with duckdb.connect() as connection:
        for path in Path(data_path).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_path: str) -> None:
    """Assert that columns, types and rows match the DuckDB result, ignoring row order and float rounding."""
    actual = df.toArrow()
    expected = run_sql(sql, data_path)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, _sort_rows(actual).columns, _sort_rows(expected).columns
    ):
        if not actual_col.equals(expected_col):
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if not _values_match(*pair)
            ]
            assert (
                not mismatches
            ), f"{len(mismatches)} values of {name} differ, such as {mismatches[:3]}"


def _sort_rows(arrow_table: pa.Table) -> pa.Table:
    fields = sorted(
        arrow_table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return arrow_table.take(
        pc.sort_indices(arrow_table, [(field.name, "ascending") for field in fields])
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-9)
    return actual == expected
