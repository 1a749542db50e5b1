"""Register the library's text, forecast and model functions for use in ``spark.sql`` queries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tablecast.backends import CompletionModel, DigestModel, TextModel
from tablecast.functions import text as text_sql
from tablecast.functions.literals import quoted
from tablecast.operators.completion import completion_udf
from tablecast.operators.embedding import hashed_vector_udf, word_hashes_sql
from tablecast.operators.forecast.sql_functions import (
    predictions_sql,
    register_forecast_model,
    register_stored_forecast,
)
from tablecast.operators.forecast.table_function import register_forecast_function
from tablecast.operators.model_sql import register_model
from tablecast.operators.model_text import as_completion_model
from tablecast.operators.word_lists import WordList

__all__ = [
    "predictions_sql",
    "register_forecast_function",
    "register_forecast_model",
    "register_model",
    "register_stored_forecast",
    "register_text_functions",
    "register_text_model",
    "set_variables",
]

EMBEDDING_SIZES = (768, 1024)


def register_text_functions(
    spark: SparkSession,
    glossary: WordList,
    lexicon: WordList,
    model: CompletionModel = DigestModel(),
    summary_length: int = 2,
) -> None:
    """Register session-scoped text functions that accept literals or columns and can be nested.

    - ``text_translate(text, from_lang, to_lang)``
    - ``text_sentiment(text)``
    - ``text_summarize(text)``
    - ``text_extract_answer(text, question)``
    - ``text_complete(model_name, prompt)``: returns null if the model call fails
    - ``text_try_complete(model_name, prompt)``: returns a struct of ``completion`` and ``error``
    - ``text_embed_768(text)`` and ``text_embed_1024(text)``

    Spark inlines the first four into the same expressions that the table operators use.
    """
    spark.udf.register("text_try_complete", completion_udf(model))
    translation_expr = glossary.in_function(
        "glossary_entries",
        partial(text_sql.translation, "text"),
        "text",
        ["from_lang", "to_lang"],
    )
    sentiment_expr = lexicon.in_function(
        "lexicon_entries", partial(text_sql.sentiment, "text"), "text"
    )
    definitions = {
        "text_translate(text STRING, from_lang STRING, to_lang STRING)": f"({translation_expr}).text",
        "text_sentiment(text STRING)": f"{sentiment_expr}.score",
        "text_summarize(text STRING)": f"{text_sql.summary_sql('text', summary_length)}.text",
        "text_extract_answer(text STRING, question STRING)": (
            f"{text_sql.answer_in_text_sql('text', 'question')}.text"
        ),
        "text_complete(model_name STRING, prompt STRING)": (
            "text_try_complete(model_name, prompt).completion"
        ),
    }
    for size in EMBEDDING_SIZES:
        spark.udf.register(f"hashed_vector_{size}", hashed_vector_udf(size))
        hashes_expr = word_hashes_sql(text_sql.words_sql("text"))
        definitions[f"text_embed_{size}(text STRING)"] = (
            f"hashed_vector_{size}({hashes_expr})"
        )
    _create_functions(spark, definitions)


def register_text_model(
    spark: SparkSession, model: TextModel, prefix: str = "model"
) -> None:
    """Register text functions backed by a custom ``model``. They accept literals or columns.

    - ``model_translate(text, from_lang, to_lang)``
    - ``model_sentiment(text)``
    - ``model_summarize(text)``
    - ``model_extract_answer(text, question)``

    Each returns null if an argument is null or the model call fails.
    ``model_try(array(task, parts...))`` returns a struct of ``completion`` and ``error``.
    The model is called on every query execution, so persist the result.
    """
    spark.udf.register(f"{prefix}_request", completion_udf(as_completion_model(model)))
    request_expr = "if(array_compact(parts) = parts, to_json(parts), NULL)"

    def build_call_sql(task: str, args_sql: str) -> str:
        return f"{prefix}_try(array('{task}', {args_sql})).completion"

    definitions = {
        "try(parts ARRAY<STRING>)": f"{prefix}_request('', {request_expr})",
        "translate(text STRING, from_lang STRING, to_lang STRING)": (
            build_call_sql("translate", "text, from_lang, to_lang")
        ),
        "sentiment(text STRING)": f"double({build_call_sql('sentiment', 'text')})",
        "summarize(text STRING)": build_call_sql("summarize", "text"),
        "extract_answer(text STRING, question STRING)": build_call_sql(
            "answer", "text, question"
        ),
    }
    _create_functions(
        spark,
        {f"{prefix}_{signature}": body for signature, body in definitions.items()},
    )


def set_variables(spark: SparkSession, **values: object) -> None:
    """Set session variables that later queries can reference as ``name`` or ``session.name``."""
    for name, value in values.items():
        ((_, data_type),) = spark.range(0).select(F.lit(value)).dtypes
        spark.sql(f"DECLARE OR REPLACE VARIABLE {quoted(name)} {data_type}")
        spark.sql(f"SET VARIABLE {quoted(name)} = :value", {"value": value})


def _create_functions(spark: SparkSession, definitions: dict[str, str]) -> None:
    for signature, body in definitions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
