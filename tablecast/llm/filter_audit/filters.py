"""Text statistics and duplicate flags used by common document filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecast.llm.batches import sanitize_text
from tablecast.llm.group_totals import TwoPhaseAggregate, with_group_totals

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def with_text_counts(
    docs: DataFrame, text_col: str = "text", output: str = "counts"
) -> DataFrame:
    """Add or replace a struct of ``words``, ``distinct_words``, ``capitals`` and ``characters``.

    Words are split on ASCII whitespace and compared without normalization. Capitals are A to Z,
    and characters are code points. All four counts are 0 for null text.
    """
    text = sanitize_text(text_col)

    def build_counts(words: Column) -> Column:
        counts = {
            "words": F.size(words),
            "distinct_words": F.size(F.array_distinct(words)),
            "capitals": F.regexp_count(text, F.lit("[A-Z]")),
            "characters": F.length(text),
        }
        return F.struct(
            *[count.cast("bigint").alias(name) for name, count in counts.items()]
        )

    # Explode a one-element array so the struct is computed once, however many filters read it.
    counts_array = F.transform(
        F.array(F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)), build_counts
    )
    return docs.withColumn(output, F.explode_outer(counts_array))


def with_copy_flag(
    df: DataFrame, digest_col: str, id_col: str = "doc_id", output: str = "is_copy"
) -> DataFrame:
    """Add or replace the duplicate flag ``output``: true if a smaller id has the same digest.

    Rows tied for the smallest id are not flagged. Rows with a null id or digest are never flagged
    and never cause others to be. ``df`` is read twice and shuffled, so it should have few columns
    and be materialized.
    """
    keyed_df = df.select(
        F.struct(digest_col).alias("key"),
        F.col(id_col).alias("id"),
        F.struct("*").alias("row"),
    )
    id_bounds = {
        "first": TwoPhaseAggregate(F.min("id"), F.min),
        "last": TwoPhaseAggregate(F.max("id"), F.max),
    }
    has_duplicates = (F.col("first") < F.col("last")) & F.col("key")[
        digest_col
    ].isNotNull()
    joined_df = with_group_totals(
        keyed_df, ["key"], "id", id_bounds, has_duplicates, "left"
    )
    is_duplicate = F.coalesce(F.col("id") > F.col("first"), F.lit(False))
    return joined_df.select(
        F.col("row").withField(output, is_duplicate).alias("row")
    ).select("row.*")
