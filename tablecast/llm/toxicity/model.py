"""A supervised toxicity classifier: deobfuscation, cue matching and logistic regression."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecast.llm.batches import map_slices, sliced_udf, sanitize_text
from tablecast.llm.minhash import MinHash
from tablecast.llm.sparse_join import sparse_join
from tablecast.llm.tokens import TOKEN_SLICE_SIZE
from tablecast.llm.toxicity.characters import CharacterModel
from tablecast.llm.toxicity.cues import PASSAGE_CHARS, Cues
from tablecast.llm.toxicity.deobfuscation import BEAM_WIDTH, deobfuscate, restore
from tablecast.session import default_settings
from tablecast.sources.scratch import MaterializeFn, scratch_tables

# Without training signal the coefficients stay near this prior and nothing is classified as toxic.
_PRIOR_MEAN = np.array([-4.0, 4.0, 0.0])
_PRIOR_STRENGTH = np.array([0.05, 0.05, 5.0])

# Upper bound on the logit of a text with no cue matches, regardless of the training labels.
_MAX_LOGIT_WITHOUT_CUES = -1.0

# Texts are joined to their labels in this many passes and stored compressed, so that fitting needs
# little more disk space than the corpus itself.
_NUM_FOLDS = 3
_TEXT_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}

_NEAR_DUPLICATE_MINHASH = MinHash(shingle_words=3, bands=16, band_rows=4)

# Newton's method converges quadratically, so the result no longer changes after a step this small.
_CONVERGENCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscation, n-gram cues, and a logistic regression over matches."""

    characters: CharacterModel
    cues: Cues
    coefficients: np.ndarray
    beam: float = BEAM_WIDTH

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "toxic",
        beam: float = BEAM_WIDTH,
    ) -> ToxicityModel:
        """Fit the model on all labelled documents. For ``beam``, see :func:`deobfuscate`.

        Labels are 1 for toxic and 0 for clean; an id with both is treated as toxic. Other label
        values, null texts, labels without a document and all other columns are ignored.
        Near-duplicates count once. With fewer than two classes, no cues are selected and no text
        is classified as toxic.
        """
        label = F.col(label_col).try_cast("int")
        valid_labels = labels.filter(label.isin(0, 1)).select(
            F.col(id_col).alias("id"), label == 1
        )
        valid_labels = (
            valid_labels.toDF("id", "toxic")
            .dropna()
            .groupBy("id")
            .agg(F.max("toxic").alias("toxic"))
        )
        texts = docs.select(
            F.col(id_col).alias("id"), F.col(text_col).alias("text")
        ).dropna()

        spark = docs.sparkSession
        with default_settings(spark, _TEXT_COMPRESSION_CONF), scratch_tables(
            spark
        ) as materialize:
            with scratch_tables(spark) as materialize_staging:
                labelled = _distinct_labelled_texts(
                    texts, materialize_staging(valid_labels), materialize_staging
                )
                char_model = CharacterModel.fit(labelled)
                deobfuscated_text = deobfuscate("text", char_model, beam).alias("text")
                deduplicated = _drop_near_duplicates(labelled, materialize_staging)
                train_df = materialize(deduplicated.select(deobfuscated_text, "toxic"))
            num_toxic, num_clean = train_df.agg(
                F.count_if("toxic"), F.count_if(~F.col("toxic"))
            ).first()
            cues = Cues.fit(train_df, num_toxic, num_clean)

            def extract_features(batch: pa.Array, is_toxic: pa.Array) -> dict:
                features = _features(*cues.worst_passage(batch)).T
                return dict(
                    zip(("constant", "peak", "length", "toxic"), (*features, is_toxic))
                )

            schema = "constant double, peak double, length double, toxic boolean"
            features_df = map_slices(train_df, extract_features, schema)
            coefficients = _fit_logistic_regression(
                materialize(features_df.groupBy(features_df.columns).count())
            )
        return cls(char_model, cues, coefficients, beam)

    def score(self, text: Column | str) -> Column:
        """Return the probability that ``text`` is toxic, based on its highest-scoring passage.

        Long texts are never truncated. A null, empty or cue-free text scores below 0.5.
        """
        return sliced_udf(self._score, "double", TOKEN_SLICE_SIZE)(sanitize_text(text))

    def _score(self, texts: pa.Array) -> pa.Array:
        max_weights, lengths = self.cues.worst_passage(
            restore(texts, self.characters, self.beam)
        )
        logits = _features(max_weights, lengths) @ self.coefficients
        return pa.array(
            _chance(
                np.where(
                    max_weights > 0, logits, logits.clip(max=_MAX_LOGIT_WITHOUT_CUES)
                )
            )
        )


def _distinct_labelled_texts(
    texts: DataFrame, labels: DataFrame, materialize: MaterializeFn
) -> DataFrame:
    """Return the distinct ``(text, toxic)`` pairs. Identical texts hash to the same fold."""
    fold_id = F.pmod(F.xxhash64("text"), _NUM_FOLDS)
    folds = (texts.filter(fold_id == i).join(labels, "id") for i in range(_NUM_FOLDS))
    return reduce(
        DataFrame.union, [materialize(fold.drop("id").distinct()) for fold in folds]
    )


def _drop_near_duplicates(labelled: DataFrame, materialize: MaterializeFn) -> DataFrame:
    """Keep roughly one text per near-duplicate group, so its ordinary words do not become cues.

    A text is kept if it has the minimum key in all of its LSH buckets.
    """
    keyed = labelled.withColumn("key", F.xxhash64("text"))
    entries = keyed.select(
        "key", _NEAR_DUPLICATE_MINHASH.sketch(F.col("text")).alias("sketch")
    )
    entries = entries.select("key", F.explode("sketch.buckets").alias("bucket"))
    bucket_min_keys = entries.groupBy("bucket").agg(F.min("key").alias("key"))
    canonical_keys = (
        bucket_min_keys.groupBy("key")
        .count()
        .filter(F.col("count") == _NEAR_DUPLICATE_MINHASH.bands)
    )
    duplicate_keys = materialize(
        keyed.select("key").join(canonical_keys, "key", "anti")
    )
    return sparse_join(keyed, duplicate_keys, "key", "anti")


def _features(max_weights: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            np.ones(len(max_weights)),
            np.log1p(max_weights),
            np.log(lengths / PASSAGE_CHARS),
        ]
    )


def _chance(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_logistic_regression(counts_df: DataFrame, max_iter: int = 50) -> np.ndarray:
    """Fit a regularised logistic regression by Newton's method, capping steps to avoid overshoot.

    ``counts_df`` has the feature columns, ``toxic`` and a ``count`` of texts. Each iteration runs
    one aggregation.
    """
    features = [F.col(name) for name in counts_df.drop("toxic", "count").columns]
    coefficients, num_features = _PRIOR_MEAN, len(features)
    for _ in range(max_iter):
        logit = sum(
            feature * weight for feature, weight in zip(features, coefficients.tolist())
        )
        prob = (1 + F.tanh(logit / 2)) / 2
        residual, variance = prob - F.col("toxic").cast("double"), prob * (1 - prob)
        terms = [feature * residual for feature in features]
        terms += [x_i * x_j * variance for x_i, x_j in product(features, repeat=2)]
        sums = counts_df.agg(*[F.sum(term * F.col("count")) for term in terms]).first()
        sums = np.array([total or 0.0 for total in sums])
        gradient = sums[:num_features] + _PRIOR_STRENGTH * (coefficients - _PRIOR_MEAN)
        hessian = sums[num_features:].reshape(num_features, num_features) + np.diag(
            _PRIOR_STRENGTH
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients - step / max(1, np.abs(step).max())
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            break
    return coefficients.round(6)
