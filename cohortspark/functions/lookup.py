"""Lookups in small constant arrays and maps."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    explode,
    from_json,
    get,
    lit,
    nullifzero,
    transform,
    try_element_at,
    when,
    zeroifnull,
)


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build a constant array, sent to Spark as a single literal rather than one per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def let_bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if it is referenced for every array element."""
    return transform(array(value), func)[0]


def as_join_key(value: Column) -> Column:
    """Wrap the value in a generator expression. Use this for join keys that are computed inside a lambda.

    Spark infers filters for one side of a join from the other side's key expression. It can miss a column that is
    only referenced in a lambda, and then fails to resolve it. Spark does not infer filters through a generator.
    """
    return explode(array(value))


def map_values(value: Column, mapping: Mapping[str, int], default: int) -> Column:
    """Map a string to an integer by exact match, returning ``default`` for nulls and unmapped strings."""
    lookup_map = from_json(lit(json.dumps(dict(mapping))), "map<string,bigint>")
    return coalesce(try_element_at(lookup_map, value), lit(default))


def index_of(text: Column, values: Sequence[str | None]) -> Column:
    """Return the zero-based index of ``text`` in ``values``, or null if not found. ``values`` may contain null."""
    position = nullifzero(array_position(literal_array(values, "string"), text)) - 1
    if None in values:
        position = when(text.isNull(), values.index(None)).otherwise(position)
    return position.cast("int")


def search_sorted(
    sorted_array: Column, length: int, value: Column, inclusive: bool
) -> Column:
    """Count the elements of an ascending array below ``value`` (or equal, if ``inclusive``) using binary search."""
    steps = literal_array(
        [1 << bit for bit in reversed(range(length.bit_length()))], "int"
    )

    def advance(index: Column, step: Column) -> Column:
        element = get(sorted_array, index + step - 1)
        return when(
            element <= value if inclusive else element < value, index + step
        ).otherwise(index)

    # Keep the result non-nullable; otherwise joining on it makes Spark repeat the search in a filter on the input rows.
    return zeroifnull(aggregate(steps, lit(0), advance))
