"""Candidate pair generation for MinHash deduplication.

An LSH bucket of ``n`` sets yields a star graph of ``n - 1`` pairs around one hub. This can miss an
edge between two spokes that are both dissimilar to the hub, so buckets that still span several
components get a second, exact pass using prefix filtering on their rarest shingles (Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", 2008). Texts that only share boilerplate
have no rare shingle in common. When even the rarest shingles occur in many sets, :mod:`crowds`
compares those sets without enumerating pairs.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecast.llm.components import map_to_components
from tablecast.operators.joins import join_lookup
from tablecast.sources.scratch import MaterializeFn


def is_similar(
    overlap: Column, size: Column, other_size: Column, threshold: Fraction
) -> Column:
    """Check whether two sets with ``overlap`` common elements meet the Jaccard ``threshold``."""
    numerator, denominator = threshold.as_integer_ratio()
    return overlap * (numerator + denominator) >= (size + other_size) * numerator


def stars(bucket_entries: DataFrame, keep: MaterializeFn) -> DataFrame:
    """Return ``(bucket, id, hub)`` for each ``(id, bucket)`` entry except the bucket's hub.

    The hub is the set with the most bucket collisions across all bands. It is usually the original
    that the others were derived from and is the same in every band, so the stars overlap.
    """
    shared_buckets = keep(
        bucket_entries.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    members = join_lookup(
        bucket_entries, shared_buckets, ["bucket"], ["id"], "inner", counted_in="count"
    )
    collision_count = F.sum("count").over(Window.partitionBy("id"))
    members = keep(members.select("bucket", "id", collision_count.alias("mates")))

    hub = F.min_by("id", F.struct(-F.col("mates"), "id"))
    hubs = keep(
        members.groupBy("bucket").agg(hub.alias("hub"), F.count("*").alias("count"))
    )
    spokes = join_lookup(members, hubs, ["bucket"], ["id"], "inner", counted_in="count")
    return keep(
        spokes.filter(F.col("id") != F.col("hub")).select("bucket", "id", "hub")
    )


def find_unresolved_spokes(
    spokes: DataFrame, components: DataFrame, keep: MaterializeFn
) -> DataFrame:
    """Return ``(id, component)`` for the spokes of buckets whose spokes span several components."""
    labeled_spokes = spokes.select("bucket", "id", F.col("id").alias("component"))
    labeled_spokes = map_to_components(labeled_spokes, "component", components)
    spans_components = F.min("component") < F.max("component")
    bucket_stats = labeled_spokes.groupBy("bucket").agg(
        spans_components.alias("divided"), F.count("*").alias("count")
    )
    unresolved_buckets = keep(bucket_stats.filter("divided"))
    unresolved_spokes = join_lookup(
        labeled_spokes,
        unresolved_buckets,
        ["bucket"],
        ["id"],
        "inner",
        counted_in="count",
    )
    return keep(unresolved_spokes.select("id", "component").distinct())


def find_cross_component_shingles(
    shingle_sets: DataFrame, threshold: Fraction, keep: MaterializeFn
) -> DataFrame:
    """Return one row per set and prefix shingle that could link the set to another component.

    ``shingle_sets`` has the columns ``id``, ``component`` and ``shingles``. Each output row also
    summarizes the sets with that prefix shingle: their smallest id (``first``), their most common
    component (``largest``) and how many are outside that component (``outsiders``).
    """
    prefixes = keep(_select_prefix_shingles(shingle_sets, threshold, keep))
    component_stats = prefixes.groupBy("shingle", "component").agg(
        F.count("*").alias("count"),
        F.max("leads").alias("leads"),
        F.min("id").alias("first"),
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"),
        F.min("first").alias("first"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
        F.sum("count").alias("count"),
        ((F.count("*") > 1) & F.max("leads")).alias("contested"),
    )
    shingle_stats = keep(shingle_stats.filter("contested"))
    return keep(
        join_lookup(
            prefixes, shingle_stats, ["shingle"], ["id"], "inner", counted_in="count"
        )
    )


def rare_shingle_pairs(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Build ``(id, hub)`` candidate pairs from the output of :func:`find_cross_component_shingles`.

    Every pair includes a set outside the largest component, which avoids self-joining a large group.
    """
    # A similar pair needs ``leads`` on at least one side, so rows without it only join rows with it.
    leads_to_match = F.when(F.col("leads"), F.lit([True, False])).otherwise(
        F.lit([True])
    )
    minority_postings = postings.filter(F.col("component") != F.col("largest")).select(
        "shingle",
        F.explode(leads_to_match).alias("leads"),
        F.struct("id", "component", "size", "rest").alias("hub"),
    )
    max_overlap = F.least("rest", "hub.rest")
    pairs = join_lookup(
        postings, minority_postings, ["shingle", "leads"], ["id"], "inner"
    ).filter(
        (
            (F.col("component") == F.col("largest"))
            | (F.col("component") > F.col("hub.component"))
        )
        & is_similar(max_overlap, F.col("size"), F.col("hub.size"), threshold)
    )
    pair_ids = F.col("id"), F.col("hub.id")
    return pairs.select(
        F.greatest(*pair_ids).alias("id"), F.least(*pair_ids).alias("hub")
    ).distinct()


def _select_prefix_shingles(
    shingle_sets: DataFrame, threshold: Fraction, keep: MaterializeFn
) -> DataFrame:
    """Select each set's prefix: the shingles that could be the rarest shared with a similar set.

    ``rest`` counts the set's shingles from this one onward, in ascending order of frequency.
    ``leads`` is true if the shingle still qualifies when its set is the smaller of the pair.
    """
    size = F.size("shingles").cast("bigint").alias("size")
    postings = shingle_sets.select("id", "component", size, "shingles").select(
        "id", "component", "size", F.explode("shingles").alias("shingle")
    )
    shared_shingles = keep(
        postings.groupBy("shingle").count().filter(F.col("count") > 1)
    )
    postings = join_lookup(
        postings, shared_shingles, ["shingle"], ["id"], "inner", counted_in="count"
    )

    frequency_window = Window.partitionBy("id").orderBy(
        F.desc("count"), F.desc("shingle")
    )
    postings = postings.withColumn(
        "rest", F.row_number().over(frequency_window).cast("bigint")
    )
    suffix_length, size = F.col("rest"), F.col("size")
    in_index_prefix = is_similar(suffix_length, size, size, threshold)
    return postings.filter(
        is_similar(suffix_length, size, suffix_length, threshold)
    ).select(
        "shingle", "id", "component", "size", "rest", in_index_prefix.alias("leads")
    )
