"""Lexicon and glossary lookup tables for text expressions.

Spark map lookups are linear scans, so a word list is bucketed into many small maps by the CRC-32 of
each term. A list within the size limit is inlined into the plan as a literal. A larger one is
joined to the tokenised text, so each row gets only the entries it needs. SQL functions cannot use
that join, so each batch instead reads its entries from a sorted Parquet copy of the list.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tablecast.functions import text as text_sql
from tablecast.functions.literals import typed_literal_sql, quoted
from tablecast.operators.joins import MAX_INLINE_ROWS, collect_inline_json, join_lookup
from tablecast.session import get_shared_dir
from tablecast.sources.files import Folder

# Column holding each row's matched entries when the word list is joined rather than inlined.
ENTRIES_COL = "_entries"

_TERMS_PER_MAP = 2


class WordList:
    """Lookup table from lower-case ``term`` to ``value``, in sections such as language pairs."""

    def __init__(
        self,
        table: DataFrame,
        sections: Sequence[str] = (),
        max_inline: int = MAX_INLINE_ROWS,
    ):
        self.sections = list(sections)
        self.max_inline = max_inline
        entries_df = table.select(*sections, "term", "value").dropna()
        self.table = entries_df.where(F.col("term").rlike(text_sql.WORD_CHARACTER))

    @classmethod
    def lexicon(
        cls, terms_df: DataFrame, max_inline: int = MAX_INLINE_ROWS
    ) -> WordList:
        """Build a sentiment lexicon from the columns ``term`` and ``weight``."""
        return cls(
            terms_df.withColumn("value", F.col("weight").cast("double")), (), max_inline
        )

    @classmethod
    def glossary(
        cls, terms_df: DataFrame, max_inline: int = MAX_INLINE_ROWS
    ) -> WordList:
        """Build a glossary from ``term``, ``from_lang``, ``to_lang`` and ``translated``."""
        table = terms_df.withColumn("value", F.col("translated"))
        return cls(table, ("from_lang", "to_lang"), max_inline)

    def in_function(
        self,
        udf_name: str,
        build_body: Callable[[str], str],
        text_expr: str,
        sections: Sequence[str] = (),
    ) -> str:
        """Build a SQL function body that uses the entries for ``text_expr`` and ``sections``.

        If the list is too large to inline, this registers a lookup UDF as ``udf_name``.
        """
        if self._inlined is not None:
            return build_body(self._constant(sections))
        spark = self.table.sparkSession
        lookup_dir = Folder(spark, get_shared_dir(spark)).fresh("word-list-")
        self._distinct().orderBy("term").write.parquet(lookup_dir.path)
        spark.udf.register(
            udf_name, _entry_lookup_udf(lookup_dir.uri, self._entries_type)
        )
        lookup_sql = f"{udf_name}(array({', '.join(sections)}), array_distinct({text_sql.words_sql(text_expr)}))"
        return f"transform(array({lookup_sql}), {ENTRIES_COL} -> {build_body(ENTRIES_COL)})[0]"

    def attach(
        self,
        df: DataFrame,
        row_id: Sequence[str],
        text_col: str,
        sections: Sequence[str] = (),
    ) -> tuple[DataFrame, str]:
        """Return ``df`` and a SQL expression for each row's entries.

        If the list is too large to inline, the entries are joined in as :data:`ENTRIES_COL`.
        """
        if self._inlined is not None:
            return df, self._constant([quoted(name) for name in sections])
        tokens_df = df.select(
            F.struct(*row_id).alias("_row"),
            *[
                F.col(name).alias(alias)
                for name, alias in zip(sections, self.sections, strict=True)
            ],
            F.explode(
                F.array_distinct(F.expr(text_sql.words_sql(quoted(text_col))))
            ).alias("term"),
        )
        join_keys = [*self.sections, "term"]
        matched_df = join_lookup(
            tokens_df, self._distinct(), join_keys, spread_by=["_row"], how="inner"
        )
        entries = F.collect_list(F.struct("term", "value"))
        entries_df = matched_df.groupBy("_row").agg(
            _split_into_maps(entries).alias(ENTRIES_COL)
        )
        keyed_df = df.withColumn("_row", F.struct(*row_id))
        return keyed_df.join(entries_df, "_row", "left").drop("_row"), ENTRIES_COL

    def _constant(self, sections: Sequence[str]) -> str:
        return self._inlined + "".join(f"[{section}]" for section in sections)

    def _distinct(self) -> DataFrame:
        return self.table.groupBy(*self.sections, "term").agg(
            F.max("value").alias("value")
        )

    @property
    def _entries_type(self) -> str:
        return (
            f"array<map<string,{self.table.schema['value'].dataType.simpleString()}>>"
        )

    @cached_property
    def _inlined(self) -> str | None:
        entries_json = collect_inline_json(self.table, self.max_inline)
        if entries_json is None:
            return None
        data_type = self._entries_type
        for _ in self.sections:
            data_type = f"map<string,{data_type}>"
        entries = sorted(json.loads(entries_json), key=lambda entry: entry["value"])
        return typed_literal_sql(_nest_by_section(entries, self.sections), data_type)


def _entry_lookup_udf(uri: str, entries_type: str):
    """Create a UDF that looks up a row's sections and words in the word list stored at ``uri``."""

    def read_entries(sections: pa.Array, words: pa.Array) -> pa.Array:
        term_filter = pc.field("term").isin(words.flatten().unique())
        columns = pq.read_table(uri, filters=term_filter).to_pydict().values()
        lookup = {tuple(key): value for *key, value in zip(*columns)}
        rows = []
        for section, terms in zip(sections.to_pylist(), words.to_pylist()):
            keys = [key for term in terms or () if (key := (*section, term)) in lookup]
            rows.append(
                _nest_by_section(
                    [{"term": key[-1], "value": lookup[key]} for key in keys], ()
                )
            )
        return pa.array(rows, arrow_type)

    arrow_type = to_arrow_type(DataType.fromDDL(entries_type))
    # Mark the UDF nondeterministic so Spark does not inline it into lambdas that use its result.
    return F.arrow_udf(read_entries, entries_type).asNondeterministic()


def _split_into_maps(entries: Column) -> Column:
    num_buckets = F.ceil(F.sqrt(F.size(entries)))

    def build_bucket(bucket_id: Column) -> Column:
        bucket = F.filter(
            entries,
            lambda entry: F.crc32(entry.term.cast("binary")) % num_buckets == bucket_id,
        )
        return F.map_from_entries(bucket)

    return F.transform(F.sequence(F.lit(0), num_buckets - 1), build_bucket)


def _nest_by_section(
    entries: list[dict[str, Any]], sections: Sequence[str]
) -> dict | list:
    if not sections:
        buckets = [{} for _ in range(len(entries) // _TERMS_PER_MAP + 1)]
        for entry in entries:
            buckets[zlib.crc32(entry["term"].encode()) % len(buckets)][
                entry["term"]
            ] = entry["value"]
        return buckets
    grouped = defaultdict(list)
    for entry in entries:
        grouped[entry[sections[0]]].append(entry)
    return {
        name: _nest_by_section(group, sections[1:]) for name, group in grouped.items()
    }
