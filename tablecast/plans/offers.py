"""Discount offers in reply to reviews: prompts, generation and persistence."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecast.backends import CompletionModel, DigestModel, keep_draft
from tablecast.functions.draws import random_code
from tablecast.functions.nulls import all_not_null
from tablecast.functions.templates import fill_template
from tablecast.functions.times import (
    timestamp_ntz_literal,
    format_timestamp_ntz,
    epoch_seconds,
)
from tablecast.operators import text
from tablecast.operators.changes import get_latest_per_key, update_by_key
from tablecast.operators.completion import report_failures
from tablecast.operators.joins import cross_join_choices
from tablecast.operators.saved_answers import SavedAnswers, with_prompt_hash
from tablecast.operators.word_lists import WordList
from tablecast.plans.reviews import (
    REVIEW_KEY_COLUMNS,
    REVIEW_TABLE_NAME,
    ReviewEnricher,
    read_reviews,
    load_review_table,
    read_scored_reviews,
)
from tablecast.sources.inputs import read_input
from tablecast.sources.scratch import scratch_tables, written
from tablecast.sources.store import Store
from tablecast.sources.tables import Table

log = logging.getLogger(__name__)

# Tables for all generated offers with their terms, and for the applied staff updates.
ISSUED_OFFERS_TABLE = "issued_offers"
STAFF_OFFERS_TABLE = "staff_offers"

# Food discount percentages for happy and unhappy customers.
HAPPY_DISCOUNT = 10
UNHAPPY_DISCOUNT = 25

CODE_PREFIX_LENGTH = 4

# Sort order used to select the latest staff update for each name.
SAVE_ORDER_COLUMNS = ("saved_at", "update_id")

# Prompt templates.
OFFER_CODE_TEMPLATE = (
    "The offer code should be {review_date} in unix epoch time format, prefixed with a random code "
    "no more than four characters long.\n<review>\n{review}\n</review>\nAnswer:"
)
OFFER_EMAIL_TEMPLATE = (
    "Generate an email from the cinema to the customer explaining an offer for 10% discounted food "
    "if the sentiment of the review was happy and 25% if the sentiment was unhappy. "
    "Only generate one offer.:<review>{review}</review>"
)
_REWORD_TEMPLATE = (
    "A cinema is replying to the review below. Rewrite its draft as a short, warm email. Keep the "
    "percentage and the code exactly as they are.\n<review>\n{review}\n</review>\nDraft:\n{draft}"
)
_DRAFT_TEMPLATE = "Thank you for your review. Show the code {code} at reception for {discount}% off food."

_OFFER_TERM_COLUMNS = ("discount", "code_epoch", "offer_code")

# Matches an integer or decimal followed by a percent sign, "percent" or "per cent".
_PERCENTAGE_PATTERN = r"(?iU)(\.?\d++(?:[.,]\d++)*+)\s*(?:[%％]|per ?cent)"


def offer_prompts(
    spark: SparkSession, data_dir: str, *, template: str = OFFER_CODE_TEMPLATE
) -> DataFrame:
    """Build a prompt from the date and English text of each review without an offer.

    The ``template`` placeholders are ``{review_date}`` and ``{review}``.
    """
    prompt = fill_template(
        template,
        review_date=format_timestamp_ntz(F.col("review_date")),
        review=F.replace("translated_text", F.lit("'"), F.lit("")),
    )
    glossary = WordList.glossary(read_input(spark, data_dir, "glossary_terms"))
    pending = read_reviews(spark, data_dir).filter(F.col("offer").isNull())
    pending = text.translate(
        pending, "review", glossary, F.col("lang"), F.lit("en"), REVIEW_KEY_COLUMNS
    )
    prompts = pending.select("review_id", prompt.alias("prompt"))
    return prompts.withColumn("prompt_length", F.length("prompt"))


def needs_offer() -> Column:
    """Check whether a review has no offer yet and has all the fields required to generate one."""
    return F.col("offer").isNull() & all_not_null(["name", "review", "review_date"])


def build_draft_offer(sentiment: Column, seed: int = 0) -> dict[str, Column]:
    """Build the ``discount``, ``code_epoch``, ``offer_code`` and draft ``offer`` columns.

    A code is a random prefix followed by the review's Unix time in seconds, in angle brackets.
    """
    discount = F.when(sentiment > 0, HAPPY_DISCOUNT).otherwise(UNHAPPY_DISCOUNT)
    epoch = epoch_seconds(F.col("review_date"))
    prefix = random_code(CODE_PREFIX_LENGTH, REVIEW_KEY_COLUMNS, seed, "offer code")
    code = fill_template("<{prefix}{epoch}>", prefix=prefix, epoch=epoch)
    draft = fill_template(_DRAFT_TEMPLATE, code=code, discount=discount)
    return {
        "discount": discount,
        "code_epoch": epoch,
        "offer_code": code,
        "offer": draft,
    }


def has_no_conflicting_discount(offer_text: Column, discount: Column) -> Column:
    """Check whether every percentage in the offer text, if any, equals ``discount``."""
    percentages = F.regexp_extract_all(offer_text, F.lit(_PERCENTAGE_PATTERN), 1)
    return F.forall(
        percentages, lambda percentage: percentage == discount.cast("string")
    )


def contains_offer_terms(offer_text: Column, code: Column, discount: Column) -> Column:
    """Check whether the offer text contains the code, the discount and no other percentage."""
    has_discount = offer_text.contains(F.concat(discount.cast("string"), F.lit("%")))
    return (
        offer_text.contains(code)
        & has_discount
        & has_no_conflicting_discount(offer_text, discount)
    )


def write_offers(
    store: Store,
    reviews: Table,
    enricher: ReviewEnricher,
    model: CompletionModel = keep_draft,
    model_name: str = "quillet-34b",
    seed: int = 0,
) -> DataFrame:
    """Write an offer to each stored review that needs one, and return the new offers and terms.

    The offers are also appended to ``issued_offers`` with their ``offer_run`` number. The discount
    and code are computed here; the model only rewrites the text, and the draft is appended to any
    completion that omits them. If the model fails or states a different discount, the next run
    retries the request.
    """
    issued_table = store.table(ISSUED_OFFERS_TABLE)
    completion = F.col("completion")
    discount = F.col("discount")
    run_id = (issued_table.last_batch() or 0) + 1
    prompt = fill_template(
        _REWORD_TEMPLATE, review=F.col("review_en"), draft=F.col("offer")
    )
    drafts = _fill_missing_enrichment(reviews.read().filter(needs_offer()), enricher)
    drafts = drafts.withColumns(build_draft_offer(F.col("sentiment"), seed)).select(
        "review_id",
        *_OFFER_TERM_COLUMNS,
        "offer",
        prompt.alias("prompt"),
        F.lit(model_name).alias("model_name"),
    )
    has_terms = contains_offer_terms(completion, F.col("offer_code"), discount)
    offer = F.when(has_terms, completion).otherwise(
        F.concat(completion, F.lit("\n\n"), "offer")
    )

    with scratch_tables(store.spark) as write_scratch:
        completion_cache = SavedAnswers(store.table("offer_wordings"))
        is_valid = has_no_conflicting_discount(completion, discount)
        generated = completion_cache.ask(
            write_scratch(drafts), model, REVIEW_KEY_COLUMNS, is_valid, ["discount"]
        )
        generated = written(
            generated.select("review_id", *_OFFER_TERM_COLUMNS, offer.alias("offer"))
        )
    if failed_count := generated.filter(F.col("offer").isNull()).count():
        log.warning(
            "%s reviews got no offer; see the errors in %s",
            failed_count,
            completion_cache.table.name,
        )

    new_offers = generated.dropna(subset="offer")
    if not issued_table.exists() or not new_offers.isEmpty():
        issued_table.append(
            new_offers.withColumn("offer_run", F.lit(run_id)), batch_id=run_id
        )
        reviews.update_from(
            new_offers.select("review_id", "offer"), "review_id", "review_id"
        )
    return new_offers


def refresh_reviews(
    store: Store,
    reviews: DataFrame,
    enricher: ReviewEnricher,
    model: CompletionModel = keep_draft,
    model_name: str = "quillet-34b",
) -> Table:
    """Insert and enrich new ``reviews``, then write any missing offers. Safe to rerun on a schedule."""
    table = load_review_table(store, reviews)
    enricher.update(table)
    write_offers(store, table, enricher, model, model_name)
    return table


def apply_staff_offers(store: Store, reviews: Table, updates: DataFrame) -> DataFrame:
    """Update stored reviews with the latest staff offer per author name, and return those offers."""
    with scratch_tables(store.spark) as write_scratch:
        latest = write_scratch(_get_latest_saves(updates))
        reviews.update_from(latest.select("name", "offer"), "name", "review_id")
        return store.table(STAFF_OFFERS_TABLE).replace(latest).select("name", "offer")


def apply_new_staff_offers(store: Store, reviews: Table, updates: DataFrame) -> None:
    """Apply only the staff updates that are newer than the last one applied for each name.

    This is the incremental version of :func:`apply_staff_offers`. Each update is applied once, so
    it does not overwrite an offer generated later.
    """
    applied_table = store.table(STAFF_OFFERS_TABLE)
    sort_key = F.struct(*SAVE_ORDER_COLUMNS)
    latest = _get_latest_saves(updates)
    last_applied = (
        applied_table.create(latest.schema.toNullable())
        .read()
        .select("name", sort_key.alias("last"))
    )
    is_new = F.coalesce(sort_key > F.col("last"), F.lit(True))
    with scratch_tables(store.spark) as write_scratch:
        new_updates = write_scratch(
            latest.join(last_applied, "name", "left").filter(is_new).drop("last")
        )
        if not new_updates.isEmpty():
            reviews.update_from(
                new_updates.select("name", "offer"), "name", "review_id"
            )
            applied_table.upsert(new_updates, ["name"])


def generate_offers(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    model: CompletionModel = keep_draft,
    model_name: str = "quillet-34b",
    seed: int = 0,
) -> DataFrame:
    """Generate and save a discount offer with its own code for every review without one.

    Returns one row per review, with offer terms where ``is_new`` is true. See :func:`write_offers`.
    """
    store = Store(spark, store_dir)
    enricher = ReviewEnricher.from_inputs(spark, data_dir)
    table = load_review_table(store, read_reviews(spark, data_dir))
    new_offers = write_offers(store, table, enricher, model, model_name, seed).drop(
        "offer"
    )
    is_new = F.col("offer_code").isNotNull().alias("is_new")
    return (
        table.read()
        .join(new_offers, "review_id", "left")
        .select("review_id", is_new, *_OFFER_TERM_COLUMNS, "offer")
    )


def offer_write_back(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Apply the latest staff offer per author name to the review table, even if the offer is null.

    Names must match exactly. Every matching review receives the offer and is flagged ``updated``.
    """
    store = Store(spark, store_dir)
    table = load_review_table(store, read_reviews(spark, data_dir))
    applied = apply_staff_offers(
        store, table, read_input(spark, data_dir, "offer_updates")
    )
    offers = table.read().select("review_id", "name", "offer")
    return update_by_key(offers, applied, "name", "review_id", updated="updated")


def review_table_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    model: CompletionModel = keep_draft,
    model_name: str = "quillet-34b",
    backlog_before: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Refresh the review table, preserving existing offers and staff updates.

    A new store is first backfilled with the reviews dated before ``backlog_before``. Each later run
    starts by applying new staff updates to the stored reviews. ``offer_run`` identifies the run
    that generated a review's current offer, if any.
    """
    store = Store(spark, store_dir)
    reviews = read_reviews(spark, data_dir)
    refresh_args = ReviewEnricher.from_inputs(spark, data_dir), model, model_name
    if not store.table(STAFF_OFFERS_TABLE).exists():
        backlog = reviews.filter(
            F.col("review_date") < timestamp_ntz_literal(backlog_before)
        )
        refresh_reviews(store, backlog, *refresh_args)
    updates = read_input(spark, data_dir, "offer_updates")
    apply_new_staff_offers(store, store.table(REVIEW_TABLE_NAME), updates)
    current = refresh_reviews(store, reviews, *refresh_args).read()

    issued = store.table(ISSUED_OFFERS_TABLE).read().groupBy("review_id", "offer")
    latest_runs = issued.agg(F.max("offer_run").alias("offer_run"))
    current = current.join(latest_runs, ["review_id", "offer"], "left")
    return current.select("review_id", "review_en", "sentiment", "offer_run", "offer")


def list_completion_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct names of the completion models listed in ``text_models``."""
    models = read_input(spark, data_dir, "text_models")
    return (
        models.filter(F.col("model_function") == "COMPLETE")
        .select("model_name")
        .distinct()
    )


def offer_model_fan_out(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    model: CompletionModel = DigestModel(),
    authors: Sequence[str] | None = None,
    on_error: str = "abort",
) -> DataFrame:
    """Generate an offer email for each review with every completion model, to compare the models.

    ``authors`` filters the reviews by name. Completions are cached as they arrive, and the table
    ``model_comparison`` also records error messages. Failed requests abort the job after that table
    is written, unless ``on_error`` is ``"skip"``. The next run retries only the failed requests.
    """
    store = Store(spark, store_dir)
    reviews = read_scored_reviews(spark, data_dir)
    if authors is not None:
        reviews = reviews.filter(F.col("name").isin(list(authors)))
    prompt = fill_template(OFFER_EMAIL_TEMPLATE, review=F.col("review_en")).alias(
        "prompt"
    )
    detail_cols = ("name", "email", "sentiment")
    table = store.table("model_comparison")
    with scratch_tables(spark) as write_scratch:
        prompts = write_scratch(
            with_prompt_hash(reviews.select("review_id", *detail_cols, prompt))
        )
        requests = cross_join_choices(prompts, list_completion_models(spark, data_dir))
        completions = SavedAnswers(store.table("saved_emails")).ask(
            requests, model, REVIEW_KEY_COLUMNS
        )
        table.replace(
            completions.select(
                "review_id", "model_name", *detail_cols, "completion", "error"
            )
        )
    return report_failures(table, on_error)


def _get_latest_saves(updates: DataFrame) -> DataFrame:
    valid_updates = updates.filter(F.col("name").isNotNull()).select(
        "name", "offer", *SAVE_ORDER_COLUMNS
    )
    return get_latest_per_key(valid_updates, ["name"], SAVE_ORDER_COLUMNS)


def _fill_missing_enrichment(reviews: DataFrame, enricher: ReviewEnricher) -> DataFrame:
    """Fill in ``review_en`` and ``sentiment`` for reviews that have not been enriched yet."""
    scored = enricher.score_where(
        reviews, F.col("sentiment").isNull(), "_english", "_sentiment"
    )
    english = F.coalesce("review_en", "_english")
    sentiment = F.coalesce("sentiment", "_sentiment")
    return scored.withColumns({"review_en": english, "sentiment": sentiment})
