"""Strict casts that raise an error naming the column instead of silently losing data."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    raise_error,
    regexp_replace,
    to_timestamp_ntz,
    try_to_timestamp,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    TimestampNTZType,
)

from cohortspark.functions.names import col
from cohortspark.functions.numbers import DECIMAL_PATTERN, is_present, is_full_match

# pandas-style dtype names. Any other name is parsed as a Spark SQL type.
_TYPES_BY_NAME = {
    "str": StringType(),
    "object": StringType(),
    "category": StringType(),
    "bool": BooleanType(),
    "int": LongType(),
    "int8": ByteType(),
    "int16": ShortType(),
    "int32": IntegerType(),
    "int64": LongType(),
    "float": DoubleType(),
    "float32": FloatType(),
    "float64": DoubleType(),
}
_FLOAT_PATTERN = rf"\s*+(?:{DECIMAL_PATTERN}|(?i:[+-]?inf(?:inity)?|nan))\s*+"


def parse_data_type(type_name: str) -> DataType:
    """The type for a name such as ``float``, ``str``, ``datetime64[ns]`` or ``decimal(9,2)``."""
    if "datetime" in type_name:
        return TimestampNTZType()
    return _TYPES_BY_NAME.get(type_name.lower()) or DataType.fromDDL(type_name)


def strict_cast(
    field: StructField, target_type: DataType, time_format: str | None = None
) -> Column:
    """Cast the column to ``target_type``. Missing values stay missing; a value that cannot be cast fails the job."""
    value = col(field.name)
    if field.dataType == target_type:
        return value
    error_prefix = lit(
        f"Cannot cast column '{field.name}' to {target_type.simpleString()}: "
    )
    cast_error = raise_error(concat(error_prefix, value.cast("string")))
    converted = _lossless_cast(value, field.dataType, target_type, time_format)
    return coalesce(converted, when(is_present(value, field.dataType), cast_error))


def _lossless_cast(
    value: Column, source_type: DataType, target_type: DataType, time_format: str | None
) -> Column:
    """Cast the value, returning null where Spark's cast would parse it leniently or truncate it."""
    converted = value.try_cast(target_type)
    if isinstance(source_type, StringType):
        if isinstance(target_type, FloatType | DoubleType):
            return when(is_full_match(value, _FLOAT_PATTERN), converted)
        if isinstance(target_type, IntegralType):
            # Exports write values such as "1.0" in integer columns that contain nulls.
            return coalesce(
                converted, regexp_replace(value, r"\.0+\z", "").try_cast(target_type)
            )
        if isinstance(target_type, TimestampNTZType) and time_format:
            pattern = lit(time_format)
            return when(
                try_to_timestamp(value, pattern).isNotNull(),
                to_timestamp_ntz(value, pattern),
            )
    both_numeric = isinstance(source_type, NumericType) and isinstance(
        target_type, NumericType
    )
    if both_numeric and (
        isinstance(source_type, IntegralType) or isinstance(target_type, IntegralType)
    ):
        return when(converted.try_cast(source_type) == value, converted)
    return converted
