"""Exact blockwise comparison of sets that have no rare shingle, such as templated texts.

Enumerating their pairs would be quadratic. Instead, sets connected by frequent shingles form a
cluster (the ``crowd`` column), which is split into blocks. Each task receives two blocks, with one
copy of each set, and returns only the edges that merge two components. Blocks of a cluster's
largest component are never compared with each other, so a huge group of near-duplicates with a few
outliers is shuffled about twice.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecast.llm import arrays
from tablecast.llm.components import connected_components, map_to_components
from tablecast.llm.minhash.candidates import is_similar
from tablecast.llm.sparse_join import sparse_join
from tablecast.operators.joins import join_lookup
from tablecast.session import get_shuffle_partitions
from tablecast.sources.scratch import MaterializeFn

# Fixed weight added to each set's shingle count, so that blocks of tiny sets are also bounded.
_SET_OVERHEAD = 64

_WORD_BITS = 64


def assign_blocks(
    postings: DataFrame, block_shingles: int, keep: MaterializeFn
) -> DataFrame:
    """Assign sets to blocks, returning ``(id, crowd, block, meets)``.

    A block is compared with the blocks of its cluster whose index is below ``meets``. ``postings``
    comes from ``find_cross_component_shingles`` and must include all rows for each of its shingles.
    A cluster is skipped if it is so sparse that it has fewer pairs than replicated block rows.
    """
    cluster_roots = connected_components(
        postings.select("id", "first").distinct(), keep
    )
    set_stats = postings.groupBy("id", "component", "size").agg(
        F.sum("outsiders").alias("pairs")
    )
    set_stats = keep(
        map_to_components(
            set_stats.withColumn("crowd", F.col("id")), "crowd", cluster_roots
        )
    )
    component_stats = set_stats.groupBy("crowd", "component").agg(
        F.sum(F.col("size") + _SET_OVERHEAD).alias("weight"),
        F.sum("pairs").alias("pairs"),
        F.count("*").alias("count"),
    )
    # The largest component gets dedicated blocks only if it fills at least one.
    dedicated_weight = F.when(
        F.max("weight") >= block_shingles, F.max("weight")
    ).otherwise(0)
    cluster_stats = component_stats.groupBy("crowd").agg(
        F.max_by("component", F.struct("weight", "component")).alias("largest"),
        F.ceil(dedicated_weight / block_shingles).alias("inner"),
        F.ceil((F.sum("weight") - dedicated_weight) / block_shingles).alias("outer"),
        F.sum("pairs").alias("pairs"),
        F.sum("count").alias("count"),
    )
    n_dedicated = F.col("inner")
    n_mixed = F.col("outer")
    id_hash = F.xxhash64("id")
    dense_clusters = keep(
        cluster_stats.filter(F.col("count") * n_mixed <= F.col("pairs")).drop("pairs")
    )
    is_dedicated = (F.col("component") == F.col("largest")) & (n_dedicated > 0)
    block = F.when(is_dedicated, n_mixed + F.pmod(id_hash, n_dedicated)).otherwise(
        F.pmod(id_hash, n_mixed)
    )
    n_compared_blocks = F.when(is_dedicated, n_mixed).otherwise(n_mixed + n_dedicated)
    dense_sets = join_lookup(
        set_stats, dense_clusters, ["crowd"], ["id"], "inner", counted_in="count"
    )
    return keep(
        dense_sets.select(
            "id", "crowd", block.alias("block"), n_compared_blocks.alias("meets")
        )
    )


def filter_uncovered_pairs(pairs: DataFrame, block_assignments: DataFrame) -> DataFrame:
    """Return the ``(id, hub)`` pairs not already covered by a cluster's block comparisons."""
    clusters = block_assignments.select("id", "crowd")
    joined = pairs.join(clusters, "id", "left").join(
        clusters.toDF("hub", "hub_crowd"), "hub", "left"
    )
    is_same_cluster = F.coalesce(F.col("crowd") == F.col("hub_crowd"), F.lit(False))
    return joined.filter(~is_same_cluster).select("id", "hub")


def meetings(shingle_sets: DataFrame, block_assignments: DataFrame) -> DataFrame:
    """Replicate each assigned set once per block pair ``(low, high)`` that it belongs to."""
    other_block = F.explode(F.sequence(F.lit(0), F.col("meets") - 1))
    block_pair_cols = {
        "low": F.least("block", "other"),
        "high": F.greatest("block", "other"),
    }
    replicated = sparse_join(shingle_sets, block_assignments, "id").withColumn(
        "other", other_block
    )
    return replicated.withColumns(block_pair_cols).drop("meets", "other")


def find_spanning_links(
    shingle_sets: DataFrame, block_assignments: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``(id, hub)`` edges with the same connectivity as each cluster's similar pairs."""
    tile_keys = ["crowd", "low", "high"]
    tiles = meetings(shingle_sets, block_assignments).repartition(
        get_shuffle_partitions(shingle_sets.sparkSession), *tile_keys
    )
    schema = shingle_sets.select("id", F.col("id").alias("hub")).schema
    return tiles.groupBy(tile_keys).applyInArrow(
        lambda rows: link_tile(rows, threshold), schema
    )


def link_tile(rows: pa.Table, threshold: Fraction) -> pa.Table:
    """Compare two blocks, or one block with itself, returning fewer edges than input rows."""
    overlap_counter = _OverlapCounter(rows["shingles"].combine_chunks())
    labels = (
        rows["component"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
    )
    blocks = rows["block"].to_numpy()
    sizes = overlap_counter.sizes
    high_block_rows = np.flatnonzero(blocks > blocks.min())

    edges = []
    for row in np.flatnonzero(blocks == blocks.min()):
        other_rows = (
            high_block_rows if len(high_block_rows) else np.arange(row + 1, len(rows))
        )
        other_rows = other_rows[labels[other_rows] != labels[row]]
        is_match = is_similar(
            overlap_counter.count(row, other_rows),
            sizes[row],
            sizes[other_rows],
            threshold,
        )
        if is_match.any():
            matched_labels, first_indices = np.unique(
                labels[other_rows[is_match]], return_index=True
            )
            edges += [
                (row, other_row) for other_row in other_rows[is_match][first_indices]
            ]
            labels[np.isin(labels, matched_labels)] = labels[row]
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table(
        {
            "id": rows["id"].take(endpoints[:, 0]),
            "hub": rows["id"].take(endpoints[:, 1]),
        }
    )


class _OverlapCounter:
    """Counts set overlaps using bitmaps for frequent shingles and an inverted index for the rest.

    A shingle gets a bit if at least 1 in 64 sets contains it, so the bitmaps are no larger than
    the sets.
    """

    def __init__(self, shingle_sets: pa.Array) -> None:
        offsets = arrays.list_offsets(shingle_sets)
        self.sizes = np.diff(offsets)
        set_indices = arrays.row_indices(offsets)
        codes = shingle_sets.flatten().dictionary_encode().indices.to_numpy()
        counts = np.bincount(codes)
        is_frequent = (counts > 1) & (counts * _WORD_BITS >= len(shingle_sets))
        is_indexed = (counts > 1) & ~is_frequent

        frequent_mask = is_frequent[codes]
        word_indices, bit_indices = np.divmod(
            (np.cumsum(is_frequent) - 1)[codes[frequent_mask]], _WORD_BITS
        )
        self._bitmaps = np.zeros(
            (len(shingle_sets), word_indices.max(initial=0) + 1), np.uint64
        )
        np.bitwise_or.at(
            self._bitmaps,
            (set_indices[frequent_mask], word_indices),
            1 << bit_indices.astype(np.uint64),
        )

        indexed_positions = np.flatnonzero(is_indexed[codes])
        self._codes = codes[indexed_positions]
        self._code_offsets = np.searchsorted(indexed_positions, offsets)
        self._holders = set_indices[indexed_positions][self._codes.argsort()]
        self._holder_offsets = arrays.lengths_to_offsets(counts * is_indexed)

    def count(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Count the shingles that the set at ``row`` shares with each set in ``other_rows``."""
        codes = self._codes[self._code_offsets[row] : self._code_offsets[row + 1]]
        starts = self._holder_offsets[codes]
        lengths = self._holder_offsets[codes + 1] - starts
        posting_indices = np.repeat(starts, lengths) + arrays.positions_in_row(
            arrays.lengths_to_offsets(lengths)
        )
        indexed_overlap = np.bincount(
            self._holders[posting_indices], minlength=len(self.sizes)
        )[other_rows]
        bitmap_overlap = np.bitwise_count(
            self._bitmaps[other_rows] & self._bitmaps[row]
        )
        return indexed_overlap + bitmap_overlap.sum(axis=1, dtype=np.int64)
