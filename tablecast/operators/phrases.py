"""Phrase-based glossary translation, with fallback through a bridge (pivot) language.

Each pass uses a trie of source phrases to replace the leftmost longest matches. A small glossary is
serialized with the UDF. A larger one is joined to the texts' word n-grams, so each row gets only
the entries that could match. Both strategies produce the same result.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecast.functions import text as text_sql
from tablecast.operators.joins import (
    MAX_INLINE_ROWS,
    collect_inline_json,
    join_lookup,
    join_sized_lookup,
)
from tablecast.sources.scratch import written

# Matches an alphanumeric word. The capture group keeps the words in the output of split().
_WORD_PATTERN = re.compile(r"([^\W_]+)")

_LANGUAGE_PAIR_COLUMNS = ["from_lang", "to_lang"]
_REPLACEMENT_SCHEMA = "text string, phrases bigint"


class PhraseTable:
    """A glossary built from a table of ``term``, ``from_lang``, ``to_lang`` and ``translated``.

    A term is one or more lowercase words separated by single spaces. Multi-word translations also
    get a reverse entry. Source phrases are deduplicated by preferring forward entries, then the
    replacement that sorts first.
    """

    def __init__(
        self, terms: DataFrame, bridge: str = "en", max_inline: int = MAX_INLINE_ROWS
    ):
        self.bridge, self.max_inline = bridge, max_inline
        forward_df = terms.select(
            *_LANGUAGE_PAIR_COLUMNS, "term", "translated", F.lit(False).alias("is_back")
        ).dropna()
        multiword_df = forward_df.filter(F.col("translated").contains(" "))
        combined_df = forward_df.union(
            multiword_df.select(
                *_LANGUAGE_PAIR_COLUMNS[::-1], "translated", "term", F.lit(True)
            )
        )
        replacement = F.min(F.struct("is_back", "translated"))["translated"].alias(
            "replacement"
        )
        self.entries = written(
            combined_df.groupBy(
                *_LANGUAGE_PAIR_COLUMNS, F.col("term").alias("source")
            ).agg(replacement)
        )

    def translate(
        self,
        df: DataFrame,
        text: str,
        from_lang: Column,
        to_langs: Sequence[str],
        row_id: Sequence[str],
    ) -> DataFrame:
        """Return each row per ``to_lang`` with ``route``, ``translated_text`` and ``phrase_count``.

        The route is ``direct`` if the language pair has entries, ``via_<bridge>`` if there are
        entries to and from the bridge language, and otherwise ``none``, leaving the text unchanged.
        Matching is case-insensitive, and only spaces may separate the words of a phrase.
        ``phrase_count`` counts the multi-word replacements. All three are null for null text.
        """
        original_text, source_lang, target_lang, route = map(
            F.col, (text, "_from", "to_lang", "_route")
        )
        df = df.withColumn("_from", F.when(original_text.isNotNull(), from_lang))
        df = join_sized_lookup(df, self._routes(to_langs), ["_from"], row_id)
        df = self._pass(
            df, original_text, source_lang, F.lit(self.bridge), row_id, "_first"
        )

        df = df.withColumn("to_lang", F.explode(F.lit(list(dict.fromkeys(to_langs)))))
        df = df.withColumn(
            "_route", F.coalesce(F.col("_routes")[target_lang], F.lit("none"))
        )
        is_bridged = route.startswith("via_")
        uses_first_pass = is_bridged | (route == "direct") & (
            target_lang == self.bridge
        )
        current_text = F.when(uses_first_pass, F.col("_first.text")).otherwise(
            original_text
        )
        current_lang = F.when(is_bridged, self.bridge).when(
            ~uses_first_pass & (route != "none"), source_lang
        )
        df = self._pass(
            df, current_text, current_lang, target_lang, [*row_id, "to_lang"], "_last"
        )

        phrase_count = F.when(uses_first_pass, F.col("_first.phrases")).otherwise(
            0
        ) + F.col("_last.phrases")
        output_cols = {
            "route": route,
            "translated_text": F.col("_last.text"),
            "phrase_count": phrase_count,
        }
        has_text = original_text.isNotNull()
        df = df.withColumns(
            {name: F.when(has_text, value) for name, value in output_cols.items()}
        )
        return df.drop("_from", "_routes", "_route", "_first", "_last")

    def _routes(self, to_langs: Sequence[str]) -> DataFrame:
        """Return one row per source language, mapping each reachable target to its route."""
        pairs_df = self.entries.filter(
            F.col("to_lang").isin(self.bridge, *to_langs)
        ).select(_LANGUAGE_PAIR_COLUMNS)
        bridge_pairs = (
            pairs_df.filter(F.col("from_lang") == self.bridge).distinct().collect()
        )
        direct_targets_df = pairs_df.groupBy("from_lang").agg(
            F.collect_set("to_lang").alias("direct")
        )

        def resolve_route(to_lang: str) -> Column:
            has_bridge_pair = F.lit((self.bridge, to_lang) in bridge_pairs)
            return (
                F.when(F.col("from_lang") == to_lang, "none")
                .when(F.array_contains("direct", to_lang), "direct")
                .when(
                    F.array_contains("direct", self.bridge) & has_bridge_pair,
                    f"via_{self.bridge}",
                )
            )

        routes = F.create_map(
            *[
                item
                for lang in set(to_langs)
                for item in (F.lit(lang), resolve_route(lang))
            ]
        )
        return direct_targets_df.select(
            F.col("from_lang").alias("_from"), routes.alias("_routes")
        )

    def _pass(
        self,
        df: DataFrame,
        text: Column,
        from_lang: Column,
        to_lang: Column,
        row_id: Sequence[str],
        output_col: str,
    ) -> DataFrame:
        """Run one translation pass, adding a struct of the new ``text`` and a ``phrases`` count."""
        if self._inlined is not None:
            return df.withColumn(
                output_col, _shared_entries_udf(self._inlined)(text, from_lang, to_lang)
            )
        df = written(df)
        row_key = F.struct(*row_id).alias("_row")
        texts_df = (
            df.select(row_key, from_lang, to_lang, text)
            .toDF("_row", *_LANGUAGE_PAIR_COLUMNS, "text")
            .dropna()
        )
        ngrams = F.expr(text_sql.word_ngrams_sql("text", self._lengths))
        ngrams_df = texts_df.select(
            "_row", *_LANGUAGE_PAIR_COLUMNS, F.explode(ngrams).alias("source")
        )
        matched_df = join_lookup(
            ngrams_df,
            self.entries,
            [*_LANGUAGE_PAIR_COLUMNS, "source"],
            ["_row"],
            "inner",
        )
        row_entries = F.collect_list(F.array("source", "replacement")).alias("_entries")
        df = df.select("*", row_key).join(
            matched_df.groupBy("_row").agg(row_entries), "_row", "left"
        )
        translated = F.arrow_udf(_replace_with_row_entries, _REPLACEMENT_SCHEMA)(
            text, "_entries"
        )
        return df.withColumn(output_col, translated).drop("_row", "_entries")

    @cached_property
    def _inlined(self) -> str | None:
        return collect_inline_json(self.entries, self.max_inline)

    @cached_property
    def _lengths(self) -> list[int]:
        """The distinct word counts of the source phrases, in ascending order."""
        return sorted(
            self.entries.agg(F.collect_set(F.size(F.split("source", " ")))).first()[0]
        )


def replace_phrases(text: str | None, trie: dict) -> tuple[str | None, int]:
    """Replace the leftmost longest matches and return the text and its multi-word match count."""
    if not text or not trie:
        return text, 0
    tokens = _WORD_PATTERN.split(text)
    start, phrase_count = 1, 0
    while start < len(tokens):
        node, end, replacement = trie, start, None
        for index in range(start, len(tokens), 2):
            node = node.get(tokens[index].lower())
            if node and None in node:
                end, replacement = index, node[None]
            if not node or tokens[index + 1].strip(" "):
                break
        if replacement is not None:
            tokens[start : end + 1] = [replacement, *[""] * (end - start)]
            phrase_count += end > start
        start = end + 2
    return "".join(tokens), phrase_count


def _build_trie(entries: Iterable[Sequence[str]]) -> dict:
    """Build a trie of leading keys and source words, storing each replacement under ``None``."""
    root = {}
    for *keys, source, replacement in entries:
        node = root
        for key in (*keys, *source.split(" ")):
            node = node.setdefault(key, {})
        node[None] = replacement
    return root


def _shared_entries_udf(entries: str):
    def replace_with_shared_entries(
        texts: pa.Array, from_langs: pa.Array, to_langs: pa.Array
    ) -> pa.Array:
        tries = _build_trie(entry.values() for entry in json.loads(entries))
        lang_pairs = zip(from_langs.to_pylist(), to_langs.to_pylist())
        return _replace_phrases(
            texts,
            (
                tries.get(from_lang, {}).get(to_lang)
                for from_lang, to_lang in lang_pairs
            ),
        )

    return F.arrow_udf(replace_with_shared_entries, _REPLACEMENT_SCHEMA)


def _replace_with_row_entries(texts: pa.Array, entries: pa.Array) -> pa.Array:
    return _replace_phrases(
        texts, (_build_trie(row_entries or ()) for row_entries in entries.to_pylist())
    )


def _replace_phrases(texts: pa.Array, tries: Iterable[dict]) -> pa.Array:
    results = list(map(replace_phrases, texts.to_pylist(), tries))
    return pa.array(results, pa.struct({"text": pa.string(), "phrases": pa.int64()}))
