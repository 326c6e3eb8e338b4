"""Embedding validation and executor-side matrix helpers."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.functions.arrays import stack_lists


def is_valid_embedding(dimension: int | None = None) -> Column:
    """Check that ``embedding`` is a finite, nonzero vector, of length ``dimension`` if given."""
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = is_finite & F.exists("embedding", lambda x: x != 0)
    return (
        is_valid if dimension is None else is_valid & (F.size("embedding") == dimension)
    )


def common_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the most common dimension among valid vectors (the largest on ties) and its count."""
    counts = (
        vectors.filter(is_valid_embedding())
        .groupBy(F.size("embedding").alias("dimension"))
        .count()
    )
    return tuple(counts.orderBy(F.desc("count"), F.desc("dimension")).first() or (1, 0))


def to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert embeddings to a float64 matrix with one row per vector."""
    return stack_lists(embeddings).astype(np.float64)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, rescaling first to avoid overflow and underflow."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
