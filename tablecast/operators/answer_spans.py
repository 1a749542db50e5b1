"""Extractive question answering that weights rare query terms above common ones.

Sentences are scored by BM25 (Robertson and Zaragoza, 2009) using corpus-wide term statistics.
Only question terms are looked up in the statistics, so the texts are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecast.functions import text as text_sql
from tablecast.functions.literals import quoted
from tablecast.operators.joins import MAX_INLINE_ROWS, cross_join_choices
from tablecast.operators.word_lists import ENTRIES_COL, WordList
from tablecast.sources.registry import DatasetRegistry


@dataclass(frozen=True)
class WordStatistics:
    """The number of ``sentences`` containing each ``term``, and their total length in ``words``.

    The row of ``table`` with a null term holds the totals for all sentences.
    """

    table: DataFrame
    max_inline: int = MAX_INLINE_ROWS

    @classmethod
    def count(cls, df: DataFrame, text_col: str) -> WordStatistics:
        """Compute statistics over all sentences, including duplicates. Save the result before use."""
        sentences_df = df.selectExpr(
            f"explode({text_sql.sentences_sql(quoted(text_col))}) AS sentence"
        )
        tokenized_df = sentences_df.select(
            F.expr(text_sql.words_sql("sentence")).alias("words")
        )
        terms = F.array_append(F.array_distinct("words"), None).alias("terms")
        occurrences = tokenized_df.select(terms, F.size("words").alias("length"))
        occurrences = occurrences.select(
            F.explode_outer("terms").alias("term"), "length"
        ).groupBy("term")
        return cls(
            occurrences.agg(
                F.count("*").alias("sentences"), F.sum("length").alias("words")
            )
        )

    @classmethod
    def load(
        cls, registry: DatasetRegistry, name: str, version_name: str | None = None
    ) -> WordStatistics:
        """Load the statistics saved under ``name``."""
        return cls(registry.read(name, version_name))

    def save(self, registry: DatasetRegistry, name: str) -> WordStatistics:
        """Save the statistics as the default version of ``name`` and return the saved copy."""
        registry.set_default(name, registry.save(name, self.table).version_name)
        return self.load(registry, name)

    def answer(
        self,
        df: DataFrame,
        text_col: str,
        questions_df: DataFrame,
        question_col: str,
        question_id_cols: Sequence[str],
        context: int = 2,
    ) -> DataFrame:
        """Answer every question for each row; see :func:`tablecast.functions.text.answer_span_sql`.

        Adds the questions' columns, ``answer``, ``answer_start``, ``answer_end`` and ``score``.
        Out-of-vocabulary terms get the highest inverse document frequency (IDF).
        """
        questions_df, entries_sql = self._weights.attach(
            questions_df, question_id_cols, question_col
        )
        weighted_questions_df = questions_df.withColumn(
            "_asked", F.expr(self._asked(quoted(question_col), entries_sql))
        )
        segmented_df = df.withColumn(
            "_stretches", F.expr(text_sql.sentence_segments_sql(quoted(text_col)))
        )
        span_sql = text_sql.answer_span_sql(
            "_stretches", "_asked", self._mean_length, context
        )
        pairs_df = cross_join_choices(
            segmented_df, weighted_questions_df.drop(ENTRIES_COL)
        )
        return pairs_df.selectExpr("*", f"inline_outer(array({span_sql}))").drop(
            "_stretches", "_asked"
        )

    def register(self, name: str = "text_answer_span", context: int = 2) -> None:
        """Register :meth:`answer` as a SQL function ``name(text, question)`` returning a struct."""

        def build_body_sql(entries_sql: str) -> str:
            return text_sql.let_sql(
                _stretches=text_sql.sentence_segments_sql("text"),
                _asked=self._asked("question", entries_sql),
                result=text_sql.answer_span_sql(
                    "_stretches", "_asked", self._mean_length, context
                ),
            )

        self.table.sparkSession.sql(
            f"""CREATE OR REPLACE TEMPORARY FUNCTION {quoted(name)}(text STRING, question STRING)
                RETURN {self._weights.in_function(f"{name}_weights", build_body_sql, "question")}"""
        )

    @cached_property
    def _totals(self) -> tuple[int, int]:
        return self.table.filter(F.col("term").isNull()).drop("term").first() or (0, 0)

    @property
    def _mean_length(self) -> float:
        sentence_count, word_count = self._totals
        return word_count / sentence_count if sentence_count else 1.0

    @cached_property
    def _weights(self) -> WordList:
        weights_df = self.table.withColumn("value", F.expr(self._rarity("sentences")))
        return WordList(weights_df, max_inline=self.max_inline)

    def _rarity(self, doc_freq_sql: str) -> str:
        return f"ln(1 + ({self._totals[0]}D - {doc_freq_sql} + 0.5D) / ({doc_freq_sql} + 0.5D))"

    def _asked(self, question_sql: str, entries_sql: str) -> str:
        return text_sql.weighted_words_sql(
            question_sql, entries_sql, unlisted=self._rarity("0")
        )
