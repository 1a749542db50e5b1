"""Helpers for vector columns and their NumPy representation within a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablecast.llm import arrays


def is_finite_vector(vector: Column) -> Column:
    """Return whether ``vector`` is non-null and has no null, NaN or infinite elements."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.coalesce(all_finite, F.lit(False))


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``width``, preserving the dtype."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < np.diff(arrays.list_offsets(vectors))[:, None]] = values
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
