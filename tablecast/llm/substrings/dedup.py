"""Corpus-wide substring deduplication using seed-and-extend matching.

1. Documents are joined on their anchors. Each occurrence is paired only with the anchor's first
   occurrence, its source, so a passage in ``n`` documents produces ``n`` seeds instead of ``n**2``.
2. Each seed is extended in both directions against an excerpt of its source, and matches that reach
   the length threshold are merged into maximal repeats.
3. Two later documents may match each other where both differ from the source. Runs left open
   (unresolved) by extension are therefore extended against a newly selected source, until none
   remain. This makes the result exact; see :mod:`tablecast.llm.substrings.runs`.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecast.llm.batches import map_slices
from tablecast.llm.sparse_join import filter_possible_matches, sparse_join
from tablecast.llm.substrings.matching import RepeatMatcher
from tablecast.llm.substrings.runs import RUN_FIELDS, settle
from tablecast.operators.joins import join_lookup
from tablecast.sources.scratch import MaterializeFn, scratch_tables, written

# Each request is joined to a block of text, so use smaller slices than for narrow rows.
_REQUESTS_PER_SLICE = 500


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    output_col: str = "deduplicated",
    matcher: RepeatMatcher = RepeatMatcher(),
) -> DataFrame:
    """Remove each passage of ``matcher.min_words`` words found in a document with a smaller id.

    Adds or replaces the struct ``output_col``: the remaining ``text``, ``n_words``, ``n_removed``
    and the removed ``spans`` (zero-based word ranges ``[start, end)``). Passages are compared word
    by word against the original input, so the first document keeps them, and repetition within a
    single document is not removed. The remaining text is preserved byte for byte.

    All rows and other columns are preserved, regardless of column names. Null text stays null and
    has zero words. Rows with a null id are excluded from matching, and rows that share an id are
    not deduplicated against each other. Texts are never truncated; empty input gives empty output.
    """
    text = F.col(text_col).cast("string")
    # The text hash distinguishes rows that share an id, so their positions are not mixed up.
    doc_key = F.struct(F.col(id_col).alias("id"), F.hash(text).alias("variant")).alias(
        "doc"
    )
    texts = docs.filter(F.col(id_col).isNotNull()).select(doc_key, text.alias("text"))

    with scratch_tables(docs.sparkSession) as keep:
        requests = keep(
            _build_block_requests(_find_seeds(texts, matcher, keep), matcher)
        )
        extended = keep(_extend_seeds(texts, requests, matcher))
        spans = extended.select("doc", F.inline("spans"))
        for new_spans in _iter_remaining_repeats(
            extended.select("doc", F.inline("open")), matcher, keep
        ):
            spans = spans.unionByName(new_spans)
        spans = written(
            spans.groupBy("doc").agg(_collect_struct_set("start", "end").alias("spans"))
        )

    joined = sparse_join(
        docs.select(doc_key, F.struct("*").alias("row")), spans, "doc", "left"
    )
    result = matcher.cut(F.col("row")[text_col].cast("string"), F.col("spans"))
    passthrough_names = [
        name for name in docs.columns if name.lower() != output_col.lower()
    ]
    passthrough_cols = [F.col("row")[name].alias(name) for name in passthrough_names]
    return joined.select(*passthrough_cols, result.alias(output_col))


def _find_seeds(
    texts: DataFrame, matcher: RepeatMatcher, keep: MaterializeFn
) -> DataFrame:
    """Pair each later occurrence of an anchor shared across documents with its ``first`` one."""
    anchors = keep(texts.select("doc", matcher.anchors(F.col("text")).alias("anchors")))
    anchors = anchors.select("doc", F.inline("anchors"))
    occurrence = F.struct("doc", "position")
    anchor_stats = anchors.groupBy("anchor").agg(
        F.min(occurrence).alias("first"),
        F.max("doc.id").alias("last"),
        F.count("*").alias("count"),
    )
    shared = keep(anchor_stats.filter(F.col("first.doc.id") < F.col("last")))
    seeds = join_lookup(
        anchors, shared, ["anchor"], ["doc"], "inner", counted_in="count"
    )
    return seeds.filter(occurrence != F.col("first"))


def _build_block_requests(seeds: DataFrame, matcher: RepeatMatcher) -> DataFrame:
    """Group each document's seeds by the source block needed to extend them."""
    block, offset = matcher.locate(F.col("first.position"))
    by_block = seeds.groupBy(
        "doc", F.col("first.doc").alias("source"), block.alias("block")
    )
    return by_block.agg(
        _collect_struct_set("position", offset.alias("place")).alias("seeds")
    )


def _extend_seeds(
    texts: DataFrame, requests: DataFrame, matcher: RepeatMatcher
) -> DataFrame:
    """Return the matches and open runs for every document that has a seed.

    The size of each collected list is proportional to the length of a single document.
    """
    required_docs = requests.select(F.explode(F.array("doc", "source")).alias("doc"))
    texts = filter_possible_matches(texts, required_docs, "doc")
    blocks = requests.groupBy(F.col("source").alias("doc")).agg(
        F.collect_set("block").alias("all")
    )
    sources = texts.join(blocks, "doc").dropDuplicates(["doc"])
    excerpts = sources.select(
        "doc", matcher.excerpts(F.col("text"), F.col("all")).alias("cut")
    )
    excerpts = excerpts.select(F.col("doc").alias("source"), F.inline("cut"))

    join_keys = ["source", "block"]
    joined = join_lookup(
        requests, excerpts, join_keys, ["doc"], "inner", _REQUESTS_PER_SLICE
    )
    is_earlier = (F.col("source.id") < F.col("doc.id")).alias("earlier")
    sources_by_doc = joined.groupBy("doc").agg(
        F.collect_list(F.struct("excerpt", is_earlier, "seeds")).alias("sources")
    )
    extension = matcher.extend(F.col("text"), F.col("sources")).alias("found")
    return (
        texts.join(sources_by_doc, "doc")
        .select("doc", extension)
        .select("doc", "found.*")
    )


def _iter_remaining_repeats(
    runs: DataFrame, matcher: RepeatMatcher, keep: MaterializeFn
) -> Iterator[DataFrame]:
    """Yield the duplicate spans among open ``runs``, one DataFrame per round of source selection.

    An anchor with few runs is resolved in one task. The runs of a frequent anchor are split into
    slices, each with a copy of the first run, and any that stay open carry over to the next round.
    """
    run = F.struct(*runs.columns)
    slice_count = F.ceil(F.col("count") / matcher.slice_runs)
    schema = f"doc {dict(runs.dtypes)['doc']}, `end` bigint, {RUN_FIELDS}"
    while not runs.isEmpty():
        anchor_stats = runs.groupBy("anchor").agg(
            F.min(run).alias("run"),
            F.max("doc.id").alias("last"),
            F.count("*").alias("count"),
        )
        shared = keep(
            anchor_stats.filter(F.col("run.doc.id") < F.col("last")).drop("last")
        )
        sources = shared.withColumn(
            "slice", F.explode(F.sequence(F.lit(0), slice_count - 1))
        )

        counts = shared.drop("run")
        salt_cols = ["doc", "start"]
        members = join_lookup(
            runs, counts, ["anchor"], salt_cols, "inner", counted_in="count"
        )
        slice_id = F.pmod(F.xxhash64(*salt_cols), slice_count).alias("slice")
        members = members.select("anchor", "count", slice_id, run.alias("run"))

        groups = sources.unionByName(members).groupBy("anchor", "count", "slice")
        groups = groups.agg(F.sort_array(F.collect_set("run")).alias("runs"))
        groups = groups.select("runs", (slice_count == 1).alias("is_whole"))
        results = keep(
            map_slices(groups, partial(settle, width=matcher.min_words), schema)
        )
        yield results.filter(F.col("end").isNotNull()).select("doc", "start", "end")
        runs = results.filter(F.col("end").isNull()).drop("end")


def _collect_struct_set(*fields: Column | str) -> Column:
    return F.collect_set(F.struct(*fields))
