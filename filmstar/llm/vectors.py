"""Spark and NumPy helpers for embedding vectors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def vector_column(df: DataFrame) -> Column:
    """Alias ``embedding`` as ``vector``, casting to array<double> unless it is array<float>."""
    is_float32 = df.select("embedding").dtypes[0][1] == "array<float>"
    return (
        F.col("embedding")
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector")
    )


def is_valid_vector(column: str) -> Column:
    """Check that a vector is non-null, non-empty and non-zero, with only finite components."""
    is_finite = F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(is_finite & F.exists(column, lambda x: x != 0), F.lit(False))


def as_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    """Return a float64 matrix with one row per vector, zero-padding shorter vectors."""
    values = vectors.flatten().to_numpy().astype(np.float64)
    if len(values) == len(vectors) * dimension:
        return values.reshape(len(vectors), dimension)
    matrix = np.zeros((len(vectors), dimension))
    matrix[np.arange(dimension) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit length along the last axis, avoiding overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)
