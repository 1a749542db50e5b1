"""Translate, score, summarise and question a text column with classical methods.

They need no language model and give the same result on every run; for fluent results, see
:mod:`tablecast.operators.completion`. A null text gives null results. ``row_id`` names columns that
identify a row, which are needed only when a word list is too large to inline.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecast.functions import text as text_sql
from tablecast.functions.literals import quoted
from tablecast.operators.joins import cross_join_choices
from tablecast.operators.word_lists import ENTRIES_COL, WordList


def translate(
    rows: DataFrame,
    text: str,
    glossary: WordList,
    from_lang: Column,
    to_lang: Column,
    row_id: Sequence[str],
    output: str = "translated_text",
    replaced_output: str | None = None,
) -> DataFrame:
    """Replace each word that the glossary lists for the language pair; all else stays as it is."""
    paired = rows.withColumns({"_from": from_lang, "_to": to_lang})
    paired, entries = glossary.attach(paired, row_id, text, ["_from", "_to"])
    result = text_sql.translation(quoted(text), entries)
    return _expand_struct(paired, result, text=output, replaced=replaced_output).drop(
        "_from", "_to"
    )


def score_sentiment(
    rows: DataFrame,
    text: str,
    lexicon: WordList,
    row_id: Sequence[str],
    output: str = "sentiment",
    matched_output: str | None = None,
) -> DataFrame:
    """Score from -1 to 1 by the lexicon's weights, reversed after a negation; no match is 0."""
    rows, entries = lexicon.attach(rows, row_id, text)
    result = text_sql.sentiment(quoted(text), entries)
    return _expand_struct(rows, result, score=output, matched=matched_output)


def summarize(
    rows: DataFrame,
    text: str,
    length: int = 2,
    output: str = "summary",
    count_output: str | None = None,
) -> DataFrame:
    """Keep the ``length`` most typical sentences, and optionally count all sentences."""
    if length < 1:
        raise ValueError(f"a summary needs at least one sentence, not {length}")
    result = text_sql.summary_sql(quoted(text), length)
    return _expand_struct(rows, result, text=output, sentence_count=count_output)


def extract_answers(
    rows: DataFrame, text: str, questions: DataFrame, question: str
) -> DataFrame:
    """Ask every question of every row, adding the questions' columns, ``answer`` and ``score``.

    Each text and each question is split into words only once.
    """
    prepared = rows.withColumn("_passages", F.expr(text_sql.passages_sql(quoted(text))))
    asked = questions.withColumn(
        "_question", F.expr(text_sql.question_words_sql(quoted(question)))
    )
    result = text_sql.answer("_passages", "_question")
    answered = _expand_struct(
        cross_join_choices(prepared, asked), result, text="answer", score="score"
    )
    return answered.drop("_passages", "_question")


def _expand_struct(
    rows: DataFrame, struct_sql: str, **outputs: str | None
) -> DataFrame:
    """Evaluate a struct once per row, and keep the fields that were given an output name."""
    # As a generator, the struct is not copied into a later filter and computed a second time.
    packed = rows.withColumn("_result", F.explode_outer(F.array(F.expr(struct_sql))))
    fields = {name: F.col("_result")[field] for field, name in outputs.items() if name}
    return packed.withColumns(fields).drop("_result", ENTRIES_COL)
