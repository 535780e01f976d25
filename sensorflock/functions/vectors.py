"""Helpers for high-dimensional feature vectors stored in an array column and processed as NumPy matrices."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite_vector(vector_col: str, dim: int) -> Column:
    """Return true for an array of exactly ``dim`` finite numbers, and false or null otherwise."""
    infinity = float("inf")
    # NaN sorts above infinity. array_contains returns null if there is no match and any element is null.
    return (
        (F.size(vector_col) == dim)
        & (F.array_max(vector_col) < infinity)
        & ~F.array_contains(vector_col, F.lit(-infinity).cast("float"))
    )


def as_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a float64 matrix with one row per array."""
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(-1, dim)
    )


def map_vectors(
    vector_col: str, dim: int, func: Callable[[np.ndarray], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to an array column, passing each Arrow batch as a matrix of row vectors."""

    def transform_batch(vectors: pa.Array) -> pa.Array:
        return func(as_matrix(vectors, dim))

    return F.arrow_udf(transform_batch, return_type)(vector_col)
