"""Validation and conversion of embedding vectors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import forall


def is_finite_vector(vector: Column | str) -> Column:
    """Return true if all components of the vector are finite, and false or null otherwise."""
    return forall(vector, lambda component: F.abs(component) < float("inf"))


def to_padded_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``width``."""
    vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix
