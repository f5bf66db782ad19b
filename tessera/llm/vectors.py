"""Columns of vectors: which can be used, and their values as a matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F


def finite(column: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.col(column).isNotNull() & F.forall(
        column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def matrix(vectors: pa.Array) -> np.ndarray:
    """A row for each vector, in double precision.  Vectors of different lengths are an error."""
    sizes = np.unique(vectors.value_lengths().to_numpy(zero_copy_only=False))
    if len(sizes) > 1:
        raise ValueError(f"vectors have different numbers of components: {sizes[0]} and {sizes[-1]}")
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(vectors), int(sizes[0]) if len(sizes) else 0)
