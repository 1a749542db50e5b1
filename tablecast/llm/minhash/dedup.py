"""Near-duplicate document detection and removal with MinHash LSH."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecast.llm.components import (
    connected_components,
    merge_components,
    map_to_components,
)
from tablecast.llm.minhash import candidates, crowds
from tablecast.llm.minhash.sketches import MinHash
from tablecast.llm.sparse_join import filter_possible_matches, sparse_join
from tablecast.operators.joins import join_lookup
from tablecast.sources.scratch import MaterializeFn, scratch_tables, written

# Rows with a shingle set are wide, so split a hub's pairs at a lower row count than narrow rows.
_PAIRS_PER_SLICE = 200

# A shingle with up to this many sets outside its largest component yields one star of pairs per
# such set. Above this limit, it is routed to blockwise comparison.
_STARS_PER_SHINGLE = 8


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.8,
    minhash: MinHash = MinHash(),
    block_shingles: int = 2**19,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``id_col``, ``n_shingles``, ``component_id`` (the smallest id in
    the connected component) and ``kept`` (whether that is the row's own id). Every edge is verified
    on the full sets, and similar sets that share a bucket always end up in the same component.
    Templated texts are compared in blocks of about ``block_shingles``, which only affects
    performance.

    Null, empty and blank texts never match. Rows with a null id never match either; they are kept
    and have no component. An id identifies one document, so duplicate rows get identical results.
    Texts are never truncated, other columns are ignored, and empty input returns an empty result.
    """
    if not 0 < threshold <= 1 or block_shingles < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and block_shingles at least 1"
        )
    threshold_fraction = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")
    )

    with scratch_tables(docs.sparkSession) as materialize:
        sketches = texts.select("id", minhash.sketch(F.col("text")).alias("sketch"))
        sketches = materialize(sketches.select("id", "sketch.*"))
        is_eligible = F.col("id").isNotNull() & (F.col("size") > 0)

        # Deduplicate identical shingle sets, using the smallest id as the representative.
        unique_sketches = (
            sketches.filter(is_eligible)
            .groupBy("digest")
            .agg(
                F.min("id").alias("first"),
                F.count("*").alias("count"),
                F.any_value("buckets").alias("buckets"),
            )
        )
        unique_sketches = materialize(unique_sketches)
        bucket_entries = unique_sketches.select(
            F.col("first").alias("id"), F.explode("buckets").alias("bucket")
        )
        components = _find_duplicate_components(
            texts,
            bucket_entries,
            minhash,
            threshold_fraction,
            block_shingles,
            materialize,
        )

        duplicate_digests = unique_sketches.filter(F.col("count") > 1).drop("buckets")
        result = join_lookup(
            sketches, duplicate_digests, ["digest"], ["id"], counted_in="count"
        )
        representative_id = F.when(F.col("id").isNotNull(), F.coalesce("first", "id"))
        result = map_to_components(
            result.select("id", "size", representative_id.alias("first")),
            "first",
            components,
        )
        result = result.withColumn("kept", F.col("id").eqNullSafe(F.col("first")))
        return written(result).toDF(id_col, "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.8,
    minhash: MinHash = MinHash(),
) -> DataFrame:
    """Return the input rows that :func:`near_duplicates` keeps, deduplicated by non-null id."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    groups = near_duplicates(texts, "id", "text", threshold, minhash).filter(
        F.col("id").isNotNull()
    )
    id_stats = groups.groupBy("id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicates = written(id_stats.filter(~F.col("kept") | (F.col("rows") > 1)))

    unique_docs = sparse_join(
        docs, duplicates.select("id").toDF(id_col), id_col, "anti"
    )
    repeated_ids = duplicates.filter("kept").select("id").toDF(id_col)
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.unionByName(
        sparse_join(docs, repeated_ids, id_col, "semi").dropDuplicates([id_col])
    )


def _find_duplicate_components(
    texts: DataFrame,
    bucket_entries: DataFrame,
    minhash: MinHash,
    threshold: Fraction,
    block_shingles: int,
    materialize: MaterializeFn,
) -> DataFrame:
    spokes = candidates.stars(bucket_entries, materialize)
    pairs = materialize(spokes.select("id", "hub").distinct())
    candidate_ids = pairs.select(F.explode(F.array("id", "hub")).alias("id")).distinct()
    shingle_sets = sparse_join(texts, candidate_ids, "id", "semi").dropDuplicates(
        ["id"]
    )
    shingle_sets = materialize(
        shingle_sets.select("id", minhash.shingles(F.col("text")).alias("shingles"))
    )
    components = connected_components(
        _verify_pairs(pairs, shingle_sets, threshold), materialize
    )

    unresolved_spokes = candidates.find_unresolved_spokes(
        spokes, components, materialize
    )
    if unresolved_spokes.isEmpty():
        return components
    unresolved_sets = materialize(sparse_join(shingle_sets, unresolved_spokes, "id"))
    edges = _find_spoke_links(unresolved_sets, threshold, block_shingles, materialize)
    return merge_components(components, edges, materialize)


def _find_spoke_links(
    shingle_sets: DataFrame,
    threshold: Fraction,
    block_shingles: int,
    materialize: MaterializeFn,
) -> DataFrame:
    """Find edges the star pass missed: pairwise for rare shingles, blockwise for frequent ones."""
    postings = candidates.find_cross_component_shingles(
        shingle_sets, threshold, materialize
    )
    is_frequent = F.col("outsiders") > _STARS_PER_SHINGLE
    frequent_postings = postings.filter(is_frequent)
    if frequent_postings.isEmpty():
        pairs = materialize(candidates.rare_shingle_pairs(postings, threshold))
        return _verify_pairs(pairs, shingle_sets.drop("component"), threshold)

    block_assignments = crowds.assign_blocks(
        frequent_postings, block_shingles, materialize
    )
    remaining_postings = materialize(
        postings.filter(~is_frequent).unionByName(
            frequent_postings.join(block_assignments, "id", "anti")
        )
    )
    pairs = materialize(
        crowds.filter_uncovered_pairs(
            candidates.rare_shingle_pairs(remaining_postings, threshold),
            block_assignments,
        )
    )
    edges = _verify_pairs(pairs, shingle_sets.drop("component"), threshold)
    return edges.union(
        crowds.find_spanning_links(shingle_sets, block_assignments, threshold)
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the ``(id, hub)`` pairs whose exact Jaccard similarity meets ``threshold``."""
    hub_sets = filter_possible_matches(
        shingle_sets.toDF("hub", "hub_shingles"), pairs, "hub"
    )
    joined = join_lookup(
        pairs.join(shingle_sets, "id"),
        hub_sets,
        ["hub"],
        ["id"],
        "inner",
        _PAIRS_PER_SLICE,
    )
    sizes = (
        F.size(shingles).cast("bigint")
        for shingles in (
            F.array_intersect("shingles", "hub_shingles"),
            "shingles",
            "hub_shingles",
        )
    )
    return joined.filter(candidates.is_similar(*sizes, threshold)).select("id", "hub")
