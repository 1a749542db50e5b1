"""Embed texts as L2-normalized vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecast.backends import EmbeddingModel
from tablecast.functions import text as text_sql
from tablecast.functions.literals import quoted

# A word's 64-bit hash is split into three slices, each of which selects a vector index and a sign.
_SLICE_BITS = 21
_SLICES = 3


def embed(
    df: DataFrame,
    text_col: str,
    dimensions: int = 768,
    model: EmbeddingModel | None = None,
    batch_size: int = 64,
) -> DataFrame:
    """Add ``word_count`` and ``embedding`` columns. The embedding is null for a text with no words.

    Without a ``model``, applies signed feature hashing to the text's distinct words (Weinberger et
    al., 2009). Cosine similarity then measures word overlap rather than semantic similarity.
    """
    df = df.withColumn("_words", F.expr(text_sql.words_sql(quoted(text_col))))
    word_count = F.array_size("_words").cast("long")
    if model is None:
        vector = hashed_vector_udf(dimensions)(F.expr(word_hashes_sql("_words")))
    else:
        vector = _model_embedding_udf(model, dimensions, batch_size)(
            F.when(word_count > 0, F.col(text_col))
        )
    return df.withColumns({"word_count": word_count, "embedding": vector}).drop(
        "_words"
    )


def word_hashes_sql(words_sql: str) -> str:
    """Build SQL that maps a word array to distinct hashes, the input of :func:`hashed_vector_udf`."""
    return f"array_distinct(transform({words_sql}, _word -> xxhash64(_word)))"


def hashed_vector_udf(dimensions: int):
    """Create an Arrow UDF that converts a text's word hashes to a unit vector."""

    def hashed_vector(hashes: pa.Array) -> pa.Array:
        return to_unit_vectors(*build_hashed_matrix(hashes, dimensions))

    return F.arrow_udf(hashed_vector, "array<float>")


def build_hashed_matrix(
    hashes: pa.Array, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a signed feature matrix with one row per text that has words, and a mask of those texts."""
    lengths = pc.list_value_length(hashes).fill_null(0).to_numpy()
    has_words = lengths > 0
    row_idx = np.repeat(np.arange(has_words.sum()), lengths[has_words])
    flat_hashes = hashes.flatten().to_numpy()
    matrix = np.zeros((has_words.sum(), dimensions), np.float32)
    for slice_idx in range(_SLICES):
        hash_slice = (flat_hashes >> slice_idx * _SLICE_BITS) % 2**_SLICE_BITS
        signs = (hash_slice % 2 * 2 - 1).astype(np.float32)
        np.add.at(matrix, (row_idx, hash_slice // 2 % dimensions), signs)
    return matrix, has_words


def _model_embedding_udf(model: EmbeddingModel, dimensions: int, batch_size: int):
    def model_vector(texts: pa.Array) -> pa.Array:
        non_null_texts = texts.drop_null().to_pylist()
        matrix = np.zeros((len(non_null_texts), dimensions), np.float32)
        for start in range(0, len(non_null_texts), batch_size):
            batch = non_null_texts[start : start + batch_size]
            vectors = np.asarray(model(batch), np.float32)
            if (
                vectors.shape != (len(batch), dimensions)
                or not np.isfinite(vectors).all()
            ):
                raise ValueError(
                    f"the model must give {dimensions} finite numbers per text"
                )
            matrix[start : start + batch_size] = vectors
        return to_unit_vectors(matrix, texts.is_valid().to_numpy(zero_copy_only=False))

    return F.arrow_udf(model_vector, "array<float>").asNondeterministic()


def to_unit_vectors(matrix: np.ndarray, valid_mask: np.ndarray) -> pa.Array:
    """L2-normalize the rows of ``matrix`` and return them, with nulls where ``valid_mask`` is false."""
    matrix[~matrix.any(axis=1), 0] = 1
    matrix /= np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    offsets = np.append(0, np.cumsum(valid_mask)) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=pa.array(~valid_mask))
