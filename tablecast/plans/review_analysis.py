"""Review analysis jobs: learned embeddings, answer span extraction and phrase-based translation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecast.functions.text import WORD_CHARACTER
from tablecast.functions.times import timestamp_ntz_literal
from tablecast.operators.answer_spans import WordStatistics
from tablecast.operators.learned_embedding import TextSpace
from tablecast.operators.phrases import PhraseTable
from tablecast.plans.reviews import REVIEW_KEY_COLUMNS, read_reviews
from tablecast.sources.inputs import read_input
from tablecast.sources.store import Store

# Registry names for the embedding model and the corpus statistics.
REVIEW_SPACE = "review_space"
REVIEW_WORDS = "review_words"


def learned_review_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    dimensions: int = 768,
    learn_before: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Fit a semantic embedding model on reviews before ``learn_before`` and embed all reviews.

    Topics are learned from all training reviews, and sentiment from those with a star rating. The
    model is saved as ``review_space`` and does not need ratings at inference time.
    """
    reviews = read_reviews(spark, data_dir)
    stars = F.col("stars")
    training_filter = F.col("review").rlike(WORD_CHARACTER) & (
        F.col("review_date") < timestamp_ntz_literal(learn_before)
    )
    rating = F.when(stars.between(1, 5), (stars - 3) / 2)
    model = TextSpace.fit(reviews.filter(training_filter), "review", rating)
    model = model.save(Store(spark, store_dir).vocabularies, REVIEW_SPACE)
    is_training = F.coalesce(training_filter, F.lit(False)).alias("is_training")
    embedded = model.embed(reviews, "review", dimensions)
    return embedded.select("review_id", "stars", is_training, "embedding")


def review_answer_spans(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    context: int = 2,
) -> DataFrame:
    """Extract an answer span and its offsets for each review and question pair.

    Rare question terms are weighted higher, using corpus statistics saved as ``review_words``.
    Each span includes up to ``context`` words on either side of the matched terms.
    """
    reviews = read_reviews(spark, data_dir)
    registry = Store(spark, store_dir).vocabularies
    statistics = WordStatistics.count(reviews, "review").save(registry, REVIEW_WORDS)
    questions = read_input(spark, data_dir, "review_questions")
    spans = statistics.answer(
        reviews, "review", questions, "question", ["question_id"], context
    )
    return spans.select(
        "review_id", "question_id", "answer", "answer_start", "answer_end", "score"
    )


def review_phrase_translation(
    spark: SparkSession,
    data_dir: str,
    *,
    languages: Sequence[str] = ("en", "fr", "de", "es"),
) -> DataFrame:
    """Translate each review into ``languages`` by phrase, pivoting through English if needed."""
    phrase_table = PhraseTable(
        read_input(spark, data_dir, "glossary_terms"), bridge="en"
    )
    reviews = read_reviews(spark, data_dir).select("review_id", "lang", "review")
    translated = phrase_table.translate(
        reviews, "review", F.col("lang"), languages, REVIEW_KEY_COLUMNS
    )
    return translated.drop("lang", "review")
