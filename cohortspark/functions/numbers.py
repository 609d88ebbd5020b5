"""Parsing numbers from free text, and handling null, NaN and infinite values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnan, lit, nanvl, try_divide, when
from pyspark.sql.types import DataType, DoubleType, FloatType

# Possessive quantifiers prevent backtracking, so matching stays linear on long free-text values.
INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
SPACE = " "
WHITESPACE = r"\s"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the regular expression matches the entire string."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_decimal(text: Column, padding: str = SPACE) -> Column:
    """Check whether the text is an ASCII decimal. Spark's own cast also accepts ``1d``, ``2f`` and ``nan``."""
    return is_full_match(text, f"{padding}*+{DECIMAL_PATTERN}{padding}*+")


def parse_decimal(text: Column, padding: str = SPACE) -> Column:
    """Parse the text as a double, returning null if it is invalid or not finite."""
    return when(is_decimal(text, padding), finite_or_null(text.try_cast("double")))


def is_finite(number: Column) -> Column:
    """Check whether a number is neither NaN nor infinite. Null input returns null."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    return when(is_finite(number), number)


def nan_to_null(number: Column) -> Column:
    return nanvl(number, lit(None))


def is_present(value: Column, data_type: DataType) -> Column:
    """Check whether a value is neither null nor a floating-point NaN."""
    if isinstance(data_type, FloatType | DoubleType):
        return value.isNotNull() & ~isnan(value)
    return value.isNotNull()


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
