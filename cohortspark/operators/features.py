"""Column type conversions and derived features."""

import operator
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, get, split
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StructField,
)

from cohortspark.functions.casts import strict_cast, parse_data_type
from cohortspark.functions.names import Names, col, require_columns
from cohortspark.functions.numbers import WHITESPACE, nan_to_null, parse_decimal
from cohortspark.functions.times import fractional_ordinal_day

_OPERATIONS = {"add": operator.add, "subtract": operator.sub, "multiply": operator.mul}


def cast_columns(
    table: DataFrame, types: Mapping[str, str], time_format: str | None = None
) -> DataFrame:
    """Strictly cast columns to the given types, e.g. ``{"subject_id": "str", "dod": "datetime"}``.

    An unknown column raises immediately; a value that cannot be cast fails the job that evaluates it.
    Timestamps are parsed as ISO 8601 unless ``time_format`` gives a Spark datetime pattern.
    """
    names = require_columns(table, types)
    return table.withColumns(
        {
            name: strict_cast(
                table.schema[name], parse_data_type(types[name]), time_format
            )
            for name in names
        }
    )


def cast_to_double(field: StructField) -> Column:
    """Cast a column to double, mapping NaN and non-numeric values to null."""
    value = col(field.name)
    if isinstance(field.dataType, NumericType | BooleanType):
        return nan_to_null(value.cast("double"))
    return parse_decimal(value.cast("string"), WHITESPACE)


def to_numeric(table: DataFrame, columns: Names) -> DataFrame:
    """Parse string columns as numbers, with null for unparseable values. Numeric columns are left unchanged."""
    fields = [table.schema[name] for name in require_columns(table, columns)]
    return table.withColumns(
        {
            field.name: cast_to_double(field)
            for field in fields
            if not isinstance(field.dataType, NumericType)
        }
    )


def date_to_numeric(
    table: DataFrame, columns: Names, time_format: str | None = None
) -> DataFrame:
    """Convert timestamp, date or date string columns to fractional ordinal days for use in arithmetic and models.

    Strings are parsed as ISO 8601 unless ``time_format`` gives a Spark datetime pattern.
    """
    names = require_columns(table, columns)
    parsed_df = cast_columns(table, dict.fromkeys(names, "datetime"), time_format)
    return parsed_df.withColumns(
        {name: fractional_ordinal_day(col(name)) for name in names}
    )


def engineer_feature(
    table: DataFrame, first: str, second: str, operation: str = "add"
) -> DataFrame:
    """Add the column ``<first>_<operation>_<second>``. Integers are widened to 64 bits, and NaN becomes null."""
    if operation not in _OPERATIONS:
        raise ValueError(
            f"Unknown operation {operation!r}; choose from {list(_OPERATIONS)}"
        )
    fields = [table.schema[name] for name in require_columns(table, [first, second])]
    operands = [
        (
            col(field.name).cast("bigint")
            if isinstance(field.dataType, IntegralType)
            else col(field.name)
        )
        for field in fields
    ]
    feature = _OPERATIONS[operation](*operands)
    if any(isinstance(field.dataType, FloatType | DoubleType) for field in fields):
        feature = nan_to_null(feature)
    return table.withColumn(f"{first}_{operation}_{second}", feature)


def expand_feature(
    table: DataFrame, feature: str, separator: str, width: int | None = None
) -> DataFrame:
    """Split a delimited value such as ``120/80`` into the string columns ``<feature>_0``, ``<feature>_1``, ...

    A single-character separator is literal; a longer one is a regular expression. Rows with fewer parts are
    padded with nulls. If ``width`` is omitted, an extra scan finds the maximum number of parts.
    """
    require_columns(table, feature)
    parts = split(
        col(feature).cast("string"),
        re.escape(separator) if len(separator) == 1 else separator,
    )
    if width is None:
        width = table.agg(F.max(array_size(parts))).first()[0] or 1
    return table.withColumns(
        {f"{feature}_{index}": get(parts, index) for index in range(width)}
    ).drop(feature)
