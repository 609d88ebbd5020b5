"""Helpers for column names with special characters, such as the encoded feature ``admission_type_EW EMER.``."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Names = str | Iterable[str] | None


def quote_identifier(name: str) -> str:
    """Quote the name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Return the column with exactly this name, without treating dots as nested field access."""
    return F.col(quote_identifier(name))


def quote_columns(names: Iterable[str]) -> list[str]:
    """Quote column names for use in ``select`` and ``groupBy``."""
    return [quote_identifier(name) for name in names]


def as_list(names: Names) -> list[str]:
    """Normalise a single name, an iterable of names or ``None`` to a list."""
    if names is None:
        return []
    return [names] if isinstance(names, str) else list(names)


def require_columns(df: DataFrame, names: Names) -> list[str]:
    """Return the names as a list, raising ``KeyError`` if any are missing from the DataFrame."""
    required = as_list(names)
    available = set(df.columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise KeyError(f"Columns not found: {missing}; the table has {df.columns}")
    return required


def deduplicate_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Make names unique for Spark by appending ``__2``, ``__3`` and so on to case-insensitive duplicates."""
    seen = {name.casefold() for name in taken}
    unique_names = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.casefold() in seen:
            suffix += 1
            candidate = f"{name}__{suffix}"
        seen.add(candidate.casefold())
        unique_names.append(candidate)
    return unique_names
