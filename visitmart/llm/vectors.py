"""Validate embedding columns and convert them to NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit


def is_finite(vector: Column | str) -> Column:
    """Return whether the vector is non-null and all its elements are finite. Never returns null."""
    # Spark orders NaN above infinity.
    return coalesce(forall(vector, lambda x: F.abs(x) < float("inf")), lit(False))


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int, dtype: type
) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padding shorter vectors."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dimensions), dtype)
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
