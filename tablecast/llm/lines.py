"""Remove boilerplate lines shared by many documents, such as menus, notices and signatures.

Uses only built-in Spark functions. Lines are counted by hash, so a document's text is shuffled only
if it has lines to remove.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecast.functions.literals import quoted
from tablecast.llm.group_totals import TwoPhaseAggregate, with_group_totals
from tablecast.llm.sparse_join import sparse_join
from tablecast.sources.scratch import scratch_tables, written

_ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

# Use 128-bit line hashes, because 64-bit hashes would collide at a trillion lines.
_HASH_COLS = ["hash_high", "hash_low"]


def drop_common_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    output_col: str = "deduplicated",
    min_documents: int = 10,
    min_chars: int = 1,
) -> DataFrame:
    """Drop every occurrence of lines that appear in at least ``min_documents`` documents.

    Lines are split on line feeds and compared by :func:`line_key`; lines whose key has fewer than
    ``min_chars`` code points are always kept. Adds or replaces the struct ``output_col``, with the
    fields ``text`` (the remaining lines, unchanged), ``n_lines`` (the original line count) and
    ``dropped`` (the sorted, zero-based positions of the removed lines).

    All rows and other columns are preserved, regardless of column names. A null or empty text
    counts as one empty line, and null stays null; a text with all lines removed becomes empty. A
    line is counted once per document, and rows with the same id and text count as one document.
    Rows with different text are different documents, even if their id is the same or null. Texts
    are never truncated, and empty input produces empty output.
    """
    if min_documents < 1 or min_chars < 0:
        raise ValueError(
            "min_documents must be positive, and min_chars must not be negative"
        )
    text = F.col(text_col).cast("string")
    doc_key = F.struct(
        F.col(id_col).alias("id"), F.xxhash64(text).alias("variant")
    ).alias("doc")

    with scratch_tables(docs.sparkSession) as materialize:
        lines = materialize(
            _hash_lines(docs.select(doc_key, text.alias("text")), min_chars)
        )
        aggregates = {"documents": TwoPhaseAggregate(F.count_distinct("doc"), F.sum)}
        is_common = F.col("documents") >= min_documents
        common_lines = with_group_totals(
            lines, _HASH_COLS, "doc", aggregates, is_common
        )
        positions = F.sort_array(F.collect_set("position")).alias("dropped")
        dropped_by_doc = written(common_lines.groupBy("doc").agg(positions))

    df = sparse_join(
        docs.select(doc_key, F.struct("*").alias("row")), dropped_by_doc, "doc", "left"
    )
    original = F.col("row")[text_col].cast("string")
    dropped = F.coalesce("dropped", F.array()).alias("dropped")
    df = df.select("row", _split_lines(original).alias("lines"), dropped)
    result = F.struct(
        F.when(
            original.isNotNull(), _reassemble_text(F.col("lines"), F.col("dropped"))
        ).alias("text"),
        F.size("lines").cast("bigint").alias("n_lines"),
        "dropped",
    )
    df = df.withColumn("row", F.col("row").withField(quoted(output_col), result))
    return df.select("row.*")


def line_key(line: Column) -> Column:
    """Normalize ``line`` by trimming ASCII whitespace and lowercasing only ASCII letters."""
    stripped = F.btrim(line, F.lit(_ASCII_WHITESPACE))
    # lower is much faster than translate, but would also change non-ASCII letters.
    is_ascii = F.octet_length(line) == F.length(line)
    return F.when(is_ascii, F.lower(stripped)).otherwise(
        F.translate(stripped, ascii_uppercase, ascii_lowercase)
    )


def _split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _hash_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    """Return the ``doc``, ``position`` and hash of each line with key length >= ``min_chars``."""
    lines = texts.select(
        "doc", F.posexplode(_split_lines(F.col("text"))).alias("position", "line")
    )
    lines = lines.filter(
        F.length(F.btrim("line", F.lit(_ASCII_WHITESPACE))) >= min_chars
    )
    keyed_df = lines.withColumn("key", line_key(F.col("line")))
    hash_cols = [F.xxhash64(F.lit(name), "key").alias(name) for name in _HASH_COLS]
    return keyed_df.select("doc", "position", *hash_cols)


def _reassemble_text(lines: Column, dropped: Column) -> Column:
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), dropped
    )
    return F.array_join(
        F.transform(retained_positions, lambda position: lines[position]), "\n"
    )
