"""Text embeddings trained on a corpus, so related texts are similar even with no words in common.

Terms are unigrams and bigrams. Their co-occurrence matrix is factorised by randomised subspace
iteration (Halko, Martinsson and Tropp, 2011), giving latent semantic analysis (Deerwester et al.,
1990). The matrix is never materialized: each pass multiplies by it one text at a time, and only a
``max_terms`` by ``topics`` matrix is aggregated. The same passes also fit a rating predictor.

An embedding has three components: topics, the predicted rating encoded as an angle, and hashed
words. The hashed words distinguish rare and unseen words and fill the remaining dimensions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecast.functions import text as text_sql
from tablecast.functions.literals import quoted
from tablecast.functions.numbers import finite_or_null
from tablecast.operators.embedding import (
    build_hashed_matrix,
    to_unit_vectors,
    word_hashes_sql,
)
from tablecast.operators.summaries import aggregate_batches
from tablecast.sources.registry import DatasetRegistry
from tablecast.sources.scratch import scratch_tables

# Weights of the topic, rating and hashed word components in cosine similarity.
_COMPONENT_WEIGHTS = (0.45, 0.3, 0.25)

_POWER_ITERATIONS = 2
_OVERSAMPLING = 8
_RIDGE_PENALTY = 1.0


@dataclass(frozen=True)
class _Vocabulary:
    """Hashes of the known ``terms`` in ascending order, and their inverse document frequencies."""

    terms: np.ndarray
    rarity: np.ndarray

    def weigh(self, texts: pa.Array) -> _TermMatrix:
        """Convert texts, given as lists of distinct term hashes, to L2-normalised TF-IDF rows."""
        hashes = texts.flatten().to_numpy()
        text_idx = pc.list_parent_indices(texts).to_numpy()
        term_idx = (
            pc.index_in(pa.array(hashes), pa.array(self.terms)).fill_null(-1).to_numpy()
        )
        text_idx = text_idx[term_idx >= 0]
        term_idx = term_idx[term_idx >= 0].astype(np.int64)
        norms = np.sqrt(np.bincount(text_idx, self.rarity[term_idx] ** 2))
        return _TermMatrix(
            text_idx, term_idx, self.rarity[term_idx] / norms[text_idx], len(texts)
        )


@dataclass(frozen=True)
class _TermMatrix:
    """A sparse document-term matrix. Directions are row vectors with one column per term."""

    text: np.ndarray
    term: np.ndarray
    weight: np.ndarray
    count: int

    def along(self, directions: np.ndarray) -> np.ndarray:
        """Project each text onto each direction."""
        projections = [
            np.bincount(self.text, self.weight * d[self.term], self.count)
            for d in directions
        ]
        return np.array(projections, float)

    def co_occurring(self, directions: np.ndarray) -> np.ndarray:
        """Multiply ``directions`` by the co-occurrence matrix of these texts."""
        num_terms = directions.shape[1]
        projections = self.along(directions)
        return np.array(
            [
                np.bincount(self.term, self.weight * p[self.text], num_terms)
                for p in projections
            ]
        )


@dataclass(frozen=True)
class TextSpace:
    """A fitted model. ``directions`` has one row per topic, then a row of rating coefficients."""

    vocabulary: _Vocabulary
    directions: np.ndarray
    base_rating: float

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        text_col: str,
        rating: Column | None = None,
        topics: int = 48,
        max_terms: int = 50_000,
        seed: int = 0,
    ) -> TextSpace:
        """Fit the model on all texts and an optional, nullable ``rating`` between -1 and 1.

        The vocabulary is the ``max_terms`` most frequent terms that occur in at least two texts.
        If it is empty, embeddings depend only on the hashed words.
        """
        words = F.expr(text_sql.words_sql(quoted(text_col))).alias("words")
        rating = finite_or_null(F.lit(None) if rating is None else rating).alias(
            "rating"
        )
        with scratch_tables(df.sparkSession) as write_scratch:
            tokenized_df = df.dropna(subset=text_col).select(words, rating)
            texts = write_scratch(
                tokenized_df.selectExpr(
                    f"{_term_hashes_sql('words')} AS terms", "rating"
                )
            )
            vocabulary, rating_direction = _build_vocabulary(texts, max_terms)
            directions, intercept = np.zeros((topics + 1, len(rating_direction))), 0.0
            if len(rating_direction):
                basis = _fit_subspace(
                    texts.select("terms"), vocabulary, rating_direction, topics, seed
                )
                gram, rated_gram = aggregate_batches(
                    texts, partial(_compute_gram_matrices, vocabulary, basis)
                )
                top_eigenvectors = np.linalg.eigh(gram[:-2, :-2]).eigenvectors.T[::-1][
                    :topics
                ]
                penalty = _RIDGE_PENALTY * np.eye(len(rated_gram) - 1)
                *coefficients, intercept = np.linalg.solve(
                    rated_gram[:-1, :-1] + penalty, rated_gram[:-1, -1]
                )
                directions[: len(top_eigenvectors)], directions[-1] = (
                    top_eigenvectors @ basis,
                    coefficients @ basis,
                )
        return cls(vocabulary, directions.astype(np.float32), float(intercept))

    @classmethod
    def load(
        cls, registry: DatasetRegistry, name: str, version_name: str | None = None
    ) -> TextSpace:
        """Load the model stored under ``name``."""
        version = registry.find(name, version_name)
        model_df = registry.read(name, version.version_name)
        terms, idf, loadings = model_df.toArrow().sort_by("term")
        directions = (
            pc.list_flatten(loadings)
            .to_numpy()
            .reshape(-1, version.details["directions"])
        )
        vocabulary = _Vocabulary(terms.to_numpy(), idf.to_numpy())
        return cls(vocabulary, directions.T.copy(), version.details["base_rating"])

    def save(
        self, registry: DatasetRegistry, name: str, remark: str | None = None
    ) -> TextSpace:
        """Save the model as the default version of ``name`` and return the reloaded model."""
        num_directions = len(self.directions)
        values = self.directions.T.ravel()
        loadings = pa.ListArray.from_arrays(
            np.arange(0, len(values) + 1, num_directions), values
        )
        columns = {"term": self.vocabulary.terms, "rarity": self.vocabulary.rarity}
        model_df = registry.folder.spark.createDataFrame(
            pa.table(columns | {"loadings": loadings})
        )
        details = {"directions": num_directions, "base_rating": self.base_rating}
        registry.set_default(
            name, registry.save(name, model_df, None, remark, **details).version_name
        )
        return self.load(registry, name)

    def embed(self, df: DataFrame, text_col: str, dimensions: int = 768) -> DataFrame:
        """Add a unit-length ``embedding`` based only on the text's words; null if it has none."""
        df = df.withColumn("_words", F.expr(text_sql.words_sql(quoted(text_col))))
        embedding = self._udf(dimensions)(
            F.expr(word_hashes_sql("_words")), F.expr(_term_hashes_sql("_words"))
        )
        return df.withColumn("embedding", embedding).drop("_words")

    def register(self, spark: SparkSession, name: str, dimensions: int = 768) -> None:
        """Register :meth:`embed` as the SQL function ``name(text)``."""
        spark.udf.register(f"{name}_vector", self._udf(dimensions))
        words = text_sql.words_sql("text")
        body = f"{quoted(f'{name}_vector')}({word_hashes_sql(words)}, {_term_hashes_sql(words)})"
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {quoted(name)}(text STRING) RETURN {body}"
        )

    def _udf(self, dimensions: int):
        hash_dimensions = dimensions - len(self.directions) - 1
        if hash_dimensions < 1:
            raise ValueError(
                f"this model needs more than {len(self.directions) + 1} dimensions"
            )

        def learned_vector(words: pa.Array, terms: pa.Array) -> pa.Array:
            hashed, has_words = build_hashed_matrix(words, hash_dimensions)
            projections = self.vocabulary.weigh(terms.filter(has_words)).along(
                self.directions
            )
            angle = np.pi / 2 * np.tanh(2 * (projections[-1] + self.base_rating))
            components = (
                projections[:-1].T,
                np.column_stack([np.cos(angle), np.sin(angle)]),
                hashed,
            )
            scaled = [
                component
                * weight**0.5
                / np.linalg.norm(component, axis=1, keepdims=True).clip(1e-9)
                for component, weight in zip(components, _COMPONENT_WEIGHTS)
            ]
            return to_unit_vectors(np.hstack(scaled, dtype=np.float32), has_words)

        return F.arrow_udf(learned_vector, "array<float>")


def _term_hashes_sql(words: str) -> str:
    """Return SQL for the distinct unigram and bigram hashes of ``words``."""
    # Avoid nested lambdas: Spark cannot plan them as an argument to a Python UDF.
    next_words = f"slice({words}, 2, size({words}))"
    bigrams = (
        f"zip_with({words}, {next_words}, (_word, _next) -> concat(_word, ' ', _next))"
    )
    return word_hashes_sql(
        f"concat({words}, filter({bigrams}, _pair -> _pair IS NOT NULL))"
    )


def _build_vocabulary(
    texts: DataFrame, max_terms: int
) -> tuple[_Vocabulary, np.ndarray]:
    """Return the vocabulary and each term's IDF-weighted association with high ratings."""
    num_texts, mean_rating = texts.agg(F.count("*"), F.avg("rating")).first()
    by_term = texts.select(F.explode("terms").alias("term"), "rating").groupBy("term")
    rating_deviation = F.coalesce(
        F.sum(F.col("rating") - (mean_rating or 0.0)), F.lit(0.0)
    )
    term_stats_df = by_term.agg(F.count("*").alias("texts"), rating_deviation).filter(
        F.col("texts") > 1
    )
    top_terms = (
        term_stats_df.orderBy(F.desc("texts"), "term")
        .limit(max_terms)
        .toArrow()
        .sort_by("term")
    )
    terms, doc_freq, rating_deviation = (column.to_numpy() for column in top_terms)
    idf = np.log((num_texts + 1) / doc_freq)
    return _Vocabulary(terms, idf), rating_deviation * idf


def _fit_subspace(
    texts: DataFrame,
    vocabulary: _Vocabulary,
    rating_direction: np.ndarray,
    topics: int,
    seed: int,
) -> np.ndarray:
    """Return an orthonormal basis spanning the top topics and the term-rating association.

    Each pass adds one rating direction, like a conjugate gradient step.
    """
    sketch = np.random.default_rng(seed).normal(
        size=(topics + _OVERSAMPLING, len(rating_direction))
    )
    rating_directions = [rating_direction]
    directions = np.vstack([sketch, rating_direction])
    for _ in range(_POWER_ITERATIONS):
        *sketch, rating_direction = aggregate_batches(
            texts, partial(_multiply_by_cooccurrence, vocabulary, directions)
        )
        rating_directions.append(rating_direction)
        basis = np.linalg.qr(np.vstack([*sketch, *rating_directions]).T).Q.T
        directions = np.vstack([basis[: len(sketch)], basis[-1]])
    return np.ascontiguousarray(basis)


def _multiply_by_cooccurrence(
    vocabulary: _Vocabulary, directions: np.ndarray, texts: pa.Array
) -> np.ndarray:
    return vocabulary.weigh(texts).co_occurring(directions).astype(np.float32)


def _compute_gram_matrices(
    vocabulary: _Vocabulary, basis: np.ndarray, texts: pa.Array, ratings: pa.Array
) -> np.ndarray:
    """Return the Gram matrices of ``[projections, 1, rating]`` for all texts and for rated ones."""
    ratings = ratings.to_numpy(zero_copy_only=False)
    projections = vocabulary.weigh(texts).along(basis)
    augmented = np.vstack([projections, np.ones(len(texts)), np.nan_to_num(ratings)])
    return np.stack(
        [matrix @ matrix.T for matrix in (augmented, augmented[:, ~np.isnan(ratings)])]
    )
