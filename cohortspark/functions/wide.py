"""Per-feature expressions for wide tables, which may have thousands of encoded features.

Each expression is built as a SQL string and passed to Spark in one call. With the Column API every operator
is a separate JVM call, so building a wide projection would take longer than running it.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from cohortspark.functions.names import quote_identifier


def to_double_array(names: Iterable[str]) -> Column:
    """Combine the columns into a single array of doubles."""
    return expr(f"cast(array({', '.join(map(double_sql, names))}) AS array<double>)")


def all_finite(names: Iterable[str]) -> Column:
    """Return true if all of the columns are finite numbers, and false or null otherwise."""
    return expr(" AND ".join(map(_is_finite_sql, names)) or "true")


def shift_and_scale(name: str, shift: float | None, scale: float) -> Column:
    """Return ``(column - shift) / scale``, or null if the value is not finite or ``shift`` is ``None``."""
    if shift is None:
        return expr("double(NULL)")
    return expr(
        f"CASE WHEN {_is_finite_sql(name)} THEN ({double_sql(name)} - double('{shift}')) / double('{scale}') END"
    )


def project_columns(
    df: DataFrame, columns: Sequence[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Select ``columns`` followed by ``expressions``, a mapping of new column names to SQL expressions."""
    return df.selectExpr(*map(_column_sql, columns), *expressions.values()).toDF(
        *columns, *expressions
    )


def indicator_sql(name: str, categories: Iterable[str | None]) -> str:
    """Build SQL that is 1.0 if the column, cast to string, is in ``categories`` (null-safe), and 0.0 otherwise."""
    predicates = [
        f"string({_column_sql(name)}) <=> {_string_literal_sql(category)}"
        for category in categories
    ]
    return f"double({' OR '.join(predicates)})"


def double_sql(name: str) -> str:
    return f"double({_column_sql(name)})"


def _column_sql(name: str) -> str:
    """Quote a column name, avoiding Spark's ``${...}`` variable substitution, which applies even inside backticks."""
    return (
        f"IDENTIFIER({_string_literal_sql(quote_identifier(name))})"
        if "${" in name
        else quote_identifier(name)
    )


def _is_finite_sql(name: str) -> str:
    return f"abs({double_sql(name)}) < double('inf')"


def _string_literal_sql(text: str | None) -> str:
    """Build a hex-encoded string literal, which needs no escaping under any parser setting."""
    return "NULL" if text is None else f"string(x'{text.encode().hex()}')"
