"""Jobs that load, enrich, search and format customer reviews."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecast.backends import EmbeddingModel
from tablecast.functions.nulls import all_not_null
from tablecast.functions.templates import fill_template
from tablecast.functions.times import (
    timestamp_ntz_literal,
    format_timestamp_ntz,
    month_start,
)
from tablecast.operators import text
from tablecast.operators.changes import update_where
from tablecast.operators.embedding import embed
from tablecast.operators.learned_sentiment import fit_sentiment_model
from tablecast.operators.ordering import select_rows_at_positions
from tablecast.operators.search import search_patterns
from tablecast.operators.statistics import approximate_distinct
from tablecast.operators.word_lists import WordList
from tablecast.plans.cinema import deduplicate_postings
from tablecast.sources.inputs import read_input
from tablecast.sources.schemas import build_schema
from tablecast.sources.store import Store
from tablecast.sources.tables import Table
from tablecast.sql import register_text_functions

REVIEW_KEY_COLUMNS = ("review_id",)
REVIEW_TABLE_NAME = "reviews"
ENRICHED_COLUMNS = ("review_en", "sentiment", "review_en_summary")
SEARCH_PATTERNS = ("refund", "ÉCRAN", "i'd call", "row _,", "wait%minutes")

_LOADED_COLUMNS = ("review_id", "review_date", "name", "email", "lang", "review")
_REVIEW_TABLE_DDL = """
    review_id bigint not null, review_date timestamp_ntz, name string, email string, lang string,
    review string, review_en string, sentiment double, review_en_summary string, offer string
"""

# Review title formatting: template, preview length, and sentiment and language emoji.
_TITLE_TEMPLATE = "{date} | {opening} ...  {mood}  {flag} "
_PREVIEW_LENGTH = 40
_DELIGHTED = "😊"
_CONTENT = "🤨"
_UNHAPPY = "🤬"
_ENGLISH = "🇬🇧"
_FRENCH = "🇫🇷"
_OTHER_LANGUAGE = "🏴"


@dataclass(frozen=True)
class ReviewEnricher:
    """Translates reviews into English, then scores and summarises the translation.

    Only reviews with a non-null ``name`` are enriched; the others get nulls.
    """

    glossary: WordList
    lexicon: WordList

    @classmethod
    def from_inputs(cls, spark: SparkSession, data_dir: str) -> ReviewEnricher:
        """Create an enricher from the ``glossary_terms`` and ``sentiment_terms`` inputs."""
        return cls(
            WordList.glossary(read_input(spark, data_dir, "glossary_terms")),
            WordList.lexicon(read_input(spark, data_dir, "sentiment_terms")),
        )

    def score_where(
        self,
        reviews: DataFrame,
        condition: Column,
        english_col: str,
        sentiment_col: str,
    ) -> DataFrame:
        """Populate ``english_col`` and ``sentiment_col`` where ``condition`` holds, else set null."""
        df = reviews.withColumn(english_col, F.when(condition, F.col("review")))
        language_pair = F.col("lang"), F.lit("en")
        df = text.translate(
            df,
            english_col,
            self.glossary,
            *language_pair,
            REVIEW_KEY_COLUMNS,
            output=english_col,
        )
        return text.score_sentiment(
            df, english_col, self.lexicon, REVIEW_KEY_COLUMNS, output=sentiment_col
        )

    def score(self, reviews: DataFrame) -> DataFrame:
        """Set ``review_en`` and ``sentiment``."""
        return self.score_where(
            reviews, F.col("name").isNotNull(), "review_en", "sentiment"
        )

    def enrich(self, reviews: DataFrame) -> DataFrame:
        """Set ``review_en``, ``sentiment`` and ``review_en_summary``."""
        return text.summarize(
            self.score(reviews), "review_en", output="review_en_summary"
        )

    def update(self, table: Table, again: bool = False) -> DataFrame:
        """Incrementally :meth:`enrich` the reviews in ``table`` that have a non-null ``name``.

        Set ``again`` to also reprocess reviews that are already enriched.
        """
        needs_enrichment = F.col("name").isNotNull()
        if not again:
            needs_enrichment &= (
                F.col("review").isNotNull() & F.col("review_en").isNull()
            )

        def enrich_pending(df: DataFrame) -> DataFrame:
            scored = self.score_where(df, needs_enrichment, "_english", "_sentiment")
            enriched = text.summarize(scored, "_english", output="_summary")
            values = map(F.col, ("_english", "_sentiment", "_summary"))
            assignments = dict(zip(ENRICHED_COLUMNS, values))
            return update_where(enriched, needs_enrichment, assignments).select(
                df.columns
            )

        return table.rewrite(
            enrich_pending,
            lambda df: df.filter(needs_enrichment),
            spread_by=REVIEW_KEY_COLUMNS,
        )


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw reviews, distributed across partitions for text processing."""
    return read_input(spark, data_dir, "customer_reviews", spread=True)


def read_scored_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw reviews and add ``review_en`` and ``sentiment``."""
    return ReviewEnricher.from_inputs(spark, data_dir).score(
        read_reviews(spark, data_dir)
    )


def load_review_table(store: Store, reviews: DataFrame) -> Table:
    """Insert raw reviews with a new ``review_id`` into the ``reviews`` table and return the table."""
    table = store.table(REVIEW_TABLE_NAME, build_schema(_REVIEW_TABLE_DDL))
    return table.add_absent(reviews.select(*_LOADED_COLUMNS, "offer"), "review_id")


def review_table_load(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Overwrite the review table with the raw reviews, leaving its four derived columns null."""
    table = (
        Store(spark, store_dir)
        .table(REVIEW_TABLE_NAME, build_schema(_REVIEW_TABLE_DDL))
        .create()
    )
    return table.replace(
        read_input(spark, data_dir, "customer_reviews").select(*_LOADED_COLUMNS)
    )


def enrich_reviews(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    again: bool = False,
) -> DataFrame:
    """Insert new reviews, then translate, score and summarise those with a non-null ``name``.

    Sentiment and summary are computed from the translation, so one English lexicon covers every
    language. Reviews in a language without a glossary are processed untranslated. Already enriched
    reviews are skipped; set ``again`` to reprocess them after the glossary or lexicon changes.
    """
    table = load_review_table(Store(spark, store_dir), read_reviews(spark, data_dir))
    updated = ReviewEnricher.from_inputs(spark, data_dir).update(table, again)
    return updated.select("review_id", "review", *ENRICHED_COLUMNS)


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each untranslated review from -1 to 1 using the weighted sentiment lexicon."""
    lexicon = WordList.lexicon(read_input(spark, data_dir, "sentiment_terms"))
    scored = text.score_sentiment(
        read_reviews(spark, data_dir),
        "review",
        lexicon,
        REVIEW_KEY_COLUMNS,
        matched_output="matched_words",
    )
    return scored.select("review_id", "matched_words", "sentiment")


def review_translate(
    spark: SparkSession, data_dir: str, *, languages: Sequence[str] = ("en", "fr")
) -> DataFrame:
    """Translate each review word by word from its declared language into each of ``languages``."""
    glossary = WordList.glossary(read_input(spark, data_dir, "glossary_terms"))
    requests = read_reviews(spark, data_dir).withColumn(
        "to_lang", F.explode(F.lit(list(languages)))
    )
    keys = ["review_id", "to_lang"]
    translated = text.translate(
        requests,
        "review",
        glossary,
        from_lang=F.col("lang"),
        to_lang=F.col("to_lang"),
        row_id=keys,
        replaced_output="replaced_words",
    )
    return translated.select(*keys, "translated_text", "replaced_words")


def review_summarize(
    spark: SparkSession, data_dir: str, *, sentences: int = 2
) -> DataFrame:
    """Extract each review's most representative sentences as a summary, and report its length."""
    reviews = read_reviews(spark, data_dir)
    return text.summarize(
        reviews, "review", sentences, count_output="sentence_count"
    ).select(
        "review_id",
        "sentence_count",
        "summary",
        F.length("summary").alias("summary_length"),
    )


def review_extract_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the best-matching sentence, if any, for each review and question pair."""
    questions = read_input(spark, data_dir, "review_questions")
    answers = text.extract_answers(
        read_reviews(spark, data_dir), "review", questions, "question"
    )
    return answers.select("review_id", "question_id", "answer", "score")


def review_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    dimensions: int = 768,
    model: EmbeddingModel | None = None,
) -> DataFrame:
    """Embed each review as a unit vector. Without a model, similarity reflects word overlap."""
    vectors = embed(read_reviews(spark, data_dir), "review", dimensions, model)
    return vectors.select("review_id", "word_count", "embedding")


def learned_review_sentiment(
    spark: SparkSession, data_dir: str, *, learn_before: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Train a sentiment model on historical star ratings and score all reviews, in any language."""
    is_training = (
        F.col("review").isNotNull()
        & F.col("stars").between(1, 5)
        & (F.col("review_date") < timestamp_ntz_literal(learn_before))
    )
    reviews = read_reviews(spark, data_dir)
    model = fit_sentiment_model(
        reviews.filter(is_training), "review", (F.col("stars") - 3) / 2
    )
    return model.transform(reviews).select(
        "review_id",
        "stars",
        is_training.eqNullSafe(True).alias("is_training"),
        "sentiment",
    )


def sql_text_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sentiment of each review and its English translation with nested SQL functions."""
    enricher = ReviewEnricher.from_inputs(spark, data_dir)
    register_text_functions(spark, enricher.glossary, enricher.lexicon)
    return spark.sql(
        """
        SELECT review_id,
               text_sentiment(text_translate(review, lang, 'en')) AS sentiment,
               text_sentiment(review) AS sentiment_as_written,
               length(text_translate(review, lang, 'en')) AS english_length
        FROM {reviews}
        """,
        reviews=read_reviews(spark, data_dir),
    )


def review_pattern_search(
    spark: SparkSession, data_dir: str, *, patterns: Sequence[str] = SEARCH_PATTERNS
) -> DataFrame:
    """Find reviews containing each pattern, ignoring case. ``_`` and ``%`` are wildcards."""
    matches = search_patterns(read_reviews(spark, data_dir), "review", patterns)
    return matches.select("pattern", "review_id", "lang")


def review_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each review's title from its date, text preview, sentiment emoji and language flag."""
    sentiment = F.col("sentiment")
    lang = F.col("lang")
    title = fill_template(
        _TITLE_TEMPLATE,
        date=format_timestamp_ntz(F.col("review_date")),
        opening=F.substring("review", 1, _PREVIEW_LENGTH),
        mood=F.when(sentiment > 0.5, _DELIGHTED)
        .when(sentiment > 0, _CONTENT)
        .otherwise(_UNHAPPY),
        flag=F.when(lang == "en", _ENGLISH)
        .when(lang == "fr", _FRENCH)
        .otherwise(_OTHER_LANGUAGE),
    )
    reviews = read_scored_reviews(spark, data_dir)
    return reviews.select("review_id", sentiment, title.alias("review_title"))


def review_detail_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build review display fields: heading, formatted numbers, quote-escaped text and offer flag."""
    return read_scored_reviews(spark, data_dir).select(
        "review_id",
        F.concat("name", F.lit(" ("), "email", F.lit(")")).alias("heading"),
        F.format_number("sentiment", 2).alias("sentiment_text"),
        F.replace("review", F.lit("'"), F.lit("''")).alias("safe_review"),
        F.format_number(F.length("review"), 0).alias("length_text"),
        F.col("offer").isNotNull().alias("has_offer"),
    )


def review_lookup_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first, middle and last review in date order.

    Null dates sort last and ties are broken by ``review_id``, so positions are deterministic.
    """
    reviews = read_input(spark, data_dir, "customer_reviews")
    count = reviews.count()
    positions = {"first": 0, "middle": count // 2, "last": count - 1}
    selected = select_rows_at_positions(
        reviews, "review_id", ["review_date"], list(positions.values()), "row_pos"
    )
    position_labels = [
        F.when(F.col("row_pos") == position, name)
        for name, position in positions.items()
    ]
    return selected.withColumn(
        "request", F.explode(F.array_compact(F.array(*position_labels)))
    ).select(
        "request", "row_pos", "review_id", "review_date", "name", "email", "review"
    )


def distinct_reviewers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of email addresses offers could reach, per cinema and overall."""
    reviews = read_input(spark, data_dir, "customer_reviews")
    normalized_email = F.nullif(F.lower(F.trim("email")), F.lit(""))
    scope = F.when(F.col("is_total"), "all").otherwise(
        F.col("cinema_id").cast("string")
    )
    counts = approximate_distinct(reviews, "cinema_id", normalized_email).select(
        scope.alias("scope"),
        F.col("row_count").alias("review_count"),
        F.col("distinct_count").alias("reviewers"),
    )
    return counts.filter(F.col("scope").isNotNull())


def sentiment_and_tickets_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment, ticket sales and unhappy reviews without an offer by cinema and month.

    A month is included if it has reviews or sales. A review is unhappy if ``sentiment <= 0``.
    """
    is_unhappy_without_offer = (F.col("sentiment") <= 0) & F.col("offer").isNull()
    monthly_sentiment = (
        read_scored_reviews(spark, data_dir)
        .filter(all_not_null(["cinema_id", "review_date", "name", "review"]))
        .groupBy("cinema_id", month_start(F.col("review_date")))
        .agg(
            F.count("*").alias("review_count"),
            F.count_if(is_unhappy_without_offer).alias("unhappy_without_offer"),
            F.round(F.avg("sentiment"), 6).alias("mean_sentiment"),
        )
    )
    columns = ["cinema_id", "ticket_date", "qty"]
    monthly_tickets = (
        deduplicate_postings(
            read_input(spark, data_dir, "ticket_sales").filter(all_not_null(columns)),
            *columns,
        )
        .groupBy("cinema_id", month_start(F.col("ticket_date")))
        .agg(F.sum("qty").alias("qty"))
    )
    joined = monthly_sentiment.join(
        monthly_tickets, ["cinema_id", "month_start"], "full"
    )
    return joined.fillna(0, ["review_count", "unhappy_without_offer"])
