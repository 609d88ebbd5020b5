"""Building MLlib sparse vectors from array columns without leaving the JVM."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StructField, StructType

# MLlib vector indices are signed 32-bit integers.
MAX_VECTOR_SIZE = (1 << 31) - 1


def sparse_vector(indices: Column, values: Column, size: int) -> Column:
    """Build a sparse vector from ascending ``indices`` and ``values``, via JSON as Spark cannot cast a struct to one."""
    if size > MAX_VECTOR_SIZE:
        raise ValueError(
            f"An MLlib vector cannot have {size} entries; work on the lists of indices instead"
        )
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector_struct = struct(*[field.alias(name) for name, field in fields.items()])
    return from_json(
        to_json(struct(vector_struct.alias("v"))),
        StructType([StructField("v", VectorUDT())]),
    )["v"]


def indicator_vector(indices: Column, size: int) -> Column:
    """Build a multi-hot vector that is 1 at ``indices`` and 0 elsewhere. The indices must be distinct."""
    return sparse_vector(
        sort_array(indices), array_repeat(lit(1), F.size(indices)), size
    )
