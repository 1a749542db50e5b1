"""Review enrichment and offer email generation using a language model.

No model is bundled with the library; pass one such as :class:`tablecast.backends.ChatEndpoint`.
Each prompt ends with a draft from the word-list methods, which shows the expected JSON structure.
Without a model, the jobs fall back to a stub that returns each draft unchanged, and ``written_by``
is set to ``stand-in``.

Replies are cached to avoid paying for the same prompt twice. They are validated before being
written to the review table, because a model can be wrong and a review can contain a prompt
injection. Requests whose replies fail validation are retried on the next run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecast.backends import CompletionModel, keep_draft
from tablecast.functions.nulls import all_not_null
from tablecast.functions.templates import fill_template
from tablecast.operators.saved_answers import INVALID_REPLY, SavedAnswers
from tablecast.operators.text import extract_answers
from tablecast.plans.offers import (
    CODE_PREFIX_LENGTH,
    HAPPY_DISCOUNT,
    UNHAPPY_DISCOUNT,
    list_completion_models,
    build_draft_offer,
    needs_offer,
    contains_offer_terms,
)
from tablecast.plans.reviews import (
    ENRICHED_COLUMNS,
    REVIEW_KEY_COLUMNS,
    ReviewEnricher,
    read_reviews,
    load_review_table,
)
from tablecast.sources.inputs import read_input
from tablecast.sources.scratch import written
from tablecast.sources.store import Store
from tablecast.sources.tables import Table

FALLBACK_AUTHOR = "stand-in"

_COMMON_PROMPT_TEMPLATE = (
    "Reply with JSON in the shape of the draft, and nothing else. The draft was made by counting "
    "words, so overrule it freely.\n<review>\n{review}\n</review>\nDraft:\n{draft}"
)
_ENRICHMENT_TEMPLATE = (
    "Translate this cinema review into fluent English (review_en), score its sentiment from -1 to "
    "1, and summarise it in at most two sentences (review_en_summary). Answer each question from "
    "the review alone, with null if it does not say. "
) + _COMMON_PROMPT_TEMPLATE
_OFFER_TEMPLATE = (
    "Decide whether the mood of this cinema review is happy or unhappy. The discount on food is "
    f"{HAPPY_DISCOUNT} percent if happy and {UNHAPPY_DISCOUNT} if unhappy. Make an offer_code of "
    f"one to {CODE_PREFIX_LENGTH} letters or digits of your choice followed by {{epoch}}, all "
    "inside <>. As the offer, write the cinema's email to the customer. It gives the discount with "
    "a % sign and the code, and asks them to show the email at reception. "
) + _COMMON_PROMPT_TEMPLATE


def language_model_enrichment(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    model: CompletionModel | None = None,
    model_name: str = "quillet-34b",
) -> DataFrame:
    """Use a language model to translate, score, summarise and answer questions about reviews.

    Returns one row per review with a non-null name and text, also saved as ``model_enrichment``.
    Rows with ``status`` ``ok`` are written to the review table, which gains an ``answers`` column.
    The rest are ``failed``, or ``invalid`` if a result is missing or out of range or a question
    is omitted.
    """
    store = Store(spark, store_dir)
    review_table = load_review_table(store, read_reviews(spark, data_dir))
    reviews_df = (
        review_table.read().filter(all_not_null(["name", "review"])).drop("answers")
    )
    questions_df = read_input(spark, data_dir, "review_questions")
    answer = F.struct("question_id", "question", "answer")
    answers_df = (
        extract_answers(reviews_df, "review", questions_df, "question")
        .groupBy("review_id")
        .agg(F.sort_array(F.collect_list(answer)).alias("answers"))
    )
    drafts_df = ReviewEnricher.from_inputs(spark, data_dir).enrich(reviews_df)
    drafts_df = drafts_df.join(answers_df, "review_id", "left")

    def is_valid(reply: Column) -> Column:
        has_texts = (
            reply["review_en"].isNotNull() & reply["review_en_summary"].isNotNull()
        )
        answered_ids = F.sort_array(reply["answers"]["question_id"])
        return (
            has_texts
            & reply["sentiment"].between(-1, 1)
            & answered_ids.eqNullSafe(F.col("asked"))
        )

    fields = [*ENRICHED_COLUMNS, "answers"]
    question_ids = F.col("answers.question_id")
    replies_df = _run_validated_completions(
        store,
        model,
        model_name,
        drafts_df,
        _ENRICHMENT_TEMPLATE,
        fields,
        is_valid,
        asked=question_ids,
    )
    results_df = store.table("model_enrichment").replace(replies_df)
    review_table.add_column(results_df.schema["answers"])
    _save_accepted_replies(review_table, results_df, fields)
    return results_df.withColumn("answers", F.to_json("answers"))


def language_model_offer_emails(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    model: CompletionModel | None = None,
    model_name: str | None = None,
) -> DataFrame:
    """Use a language model to generate a complete offer email for each review that needs one.

    ``model_name`` must be a listed completion model and defaults to the first by name. Returns one
    row per submitted review, also saved as the table ``model_offers``. An email is marked ``ok``
    and written to the review table only if its discount matches its mood and it contains a valid
    code, that discount and no other.
    """
    model_name = _resolve_model_name(spark, data_dir, model_name)
    store = Store(spark, store_dir)
    review_table = load_review_table(store, read_reviews(spark, data_dir))
    is_happy = F.col("discount") == HAPPY_DISCOUNT
    drafts_df = (
        ReviewEnricher.from_inputs(spark, data_dir)
        .score(review_table.read().filter(needs_offer()))
        .withColumns(build_draft_offer(F.col("sentiment")))
        .withColumn("mood", F.when(is_happy, "happy").otherwise("unhappy"))
    )
    fields = ["mood", "discount", "offer_code", "offer"]
    epoch = F.col("code_epoch")
    replies_df = _run_validated_completions(
        store,
        model,
        model_name,
        drafts_df,
        _OFFER_TEMPLATE,
        fields,
        _is_valid_offer_email,
        epoch=epoch,
    )
    results_df = store.table("model_offers").replace(replies_df)
    _save_accepted_replies(review_table, results_df, ["offer"])
    return results_df


def _is_valid_offer_email(reply: Column) -> Column:
    mood = reply["mood"]
    discount = reply["discount"]
    code = reply["offer_code"]
    expected_discount = F.when(mood == "happy", HAPPY_DISCOUNT).when(
        mood == "unhappy", UNHAPPY_DISCOUNT
    )
    suffix = F.concat(F.col("epoch").cast("string"), F.lit(">"))
    prefix = F.left(code, F.length(code) - F.length(suffix))
    return (
        (discount == expected_discount)
        & code.endswith(suffix)
        & prefix.rlike(rf"\A<[A-Za-z0-9]{{1,{CODE_PREFIX_LENGTH}}}\z")
        & contains_offer_terms(reply["offer"], code, discount)
    )


def _resolve_model_name(
    spark: SparkSession, data_dir: str, requested_name: str | None
) -> str:
    models_df = list_completion_models(spark, data_dir)
    if requested_name is not None:
        models_df = models_df.filter(F.col("model_name") == requested_name)
    resolved_name = models_df.agg(F.min("model_name")).first()[0]
    if resolved_name is None:
        raise LookupError(
            f"text_models lists no completion model {requested_name or 'at all'}"
        )
    return resolved_name


def _run_validated_completions(
    store: Store,
    model: CompletionModel | None,
    model_name: str,
    drafts_df: DataFrame,
    template: str,
    fields: list[str],
    is_valid: Callable[[Column], Column],
    **extra_cols: Column,
) -> DataFrame:
    """Return ``written_by``, the validated reply's ``fields`` and ``status`` for each review.

    Both ``template`` and ``is_valid`` may reference the columns in ``extra_cols``.
    """
    if model is None:
        model, model_name = keep_draft, FALLBACK_AUTHOR
    draft = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    prompt = fill_template(template, review=F.col("review"), draft=draft, **extra_cols)
    requests_df = drafts_df.withColumns(
        {**extra_cols, "model_name": F.lit(model_name), "prompt": prompt}
    )
    requests_df = written(
        requests_df.select("review_id", *extra_cols, "model_name", "prompt")
    )

    # Extract the JSON object, since models often add a code fence or a greeting around it.
    reply_json = F.regexp_extract("completion", r"(?s)\{.*\}", 0)
    reply = F.from_json(reply_json, drafts_df.select(fields).schema)
    reply_cache = SavedAnswers(store.table("saved_replies"))
    is_valid_reply = F.exists(F.array(reply), is_valid)
    error = F.col("error")
    status = F.when(error.isNull(), "ok").when(error == INVALID_REPLY, "invalid")
    return reply_cache.ask(
        requests_df, model, REVIEW_KEY_COLUMNS, is_valid_reply, list(extra_cols)
    ).select(
        "review_id",
        F.col("model_name").alias("written_by"),
        F.inline_outer(F.array(reply)),
        status.otherwise("failed").alias("status"),
    )


def _save_accepted_replies(
    review_table: Table, results_df: DataFrame, columns: Sequence[str]
) -> None:
    accepted_df = results_df.filter(F.col("status") == "ok").select(
        "review_id", *columns
    )
    review_table.update_from(accepted_df, "review_id", "review_id")
