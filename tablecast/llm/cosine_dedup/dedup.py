"""Clustering of near-duplicate embeddings by cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from tablecast.llm.batches import map_slices, sliced_udf
from tablecast.llm.components import connected_components, map_to_components
from tablecast.llm.cosine_dedup.tiles import TileComparer, to_scaled_matrix
from tablecast.llm.vectors import is_finite_vector, normalize_rows
from tablecast.operators.joins import join_lookup
from tablecast.operators.ordering import with_sorted_position
from tablecast.session import get_shuffle_partitions
from tablecast.sources.scratch import MaterializeFn, scratch_tables, written

# Per-row overhead in bytes, excluding the vector elements.
_ROW_BYTES = 32


def near_duplicate_vectors(
    rows: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
    threshold: float = 0.98,
    tile_rows: int = 512,
    block_bytes: int = 2**24,
) -> DataFrame:
    """Link all vectors whose cosine similarity, in double precision, is at least ``threshold``.

    With ``label_col``, only rows with equal, non-null labels are compared. Returns one row per
    input row: the integer ``id_col``, ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the smallest reachable id) and ``kept`` (whether that is the row's own id).

    Identical vectors are deduplicated before comparison. The distinct vectors are sorted along the
    first principal component and partitioned into blocks of about ``block_bytes``, so a large label
    is spread over many tasks and distant block pairs are pruned. Each task splits its two blocks
    into tiles of ``tile_rows`` along several principal components. Links are counted within the
    tiles, so the full edge list is never materialized.

    A row has no links if its id or vector is null, if the vector is zero, or if any element is null
    or not finite. A row with a null id is kept and has a null ``component_id``. Shorter vectors are
    zero-padded. Duplicate rows count once and get identical results. Other columns are ignored, and
    empty input gives an empty result.
    """
    if not 0 < threshold <= 1 or min(tile_rows, block_bytes) < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and both sizes at least 1"
        )
    input_df = rows.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(vector_col).alias("vector"),
        (F.lit(0) if label_col is None else F.col(label_col)).alias("label"),
    )
    vector = F.col("vector")
    is_valid = is_finite_vector(vector) & F.exists(vector, lambda x: x != 0)
    valid_df = input_df.dropna().filter(is_valid).dropDuplicates(["id"])

    with scratch_tables(rows.sparkSession) as materialize:
        valid_df = materialize(valid_df)
        distinct_df = valid_df.groupBy("label", "vector").agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        )
        distinct_df = materialize(distinct_df)
        comparer = TileComparer(
            _compute_principal_axes(distinct_df), threshold, tile_rows
        )
        matches = materialize(
            _compare_blocks(
                meetings(distinct_df, comparer, block_bytes, materialize), comparer
            )
        )
        components = connected_components(matches.select("id", "root"), materialize)
        link_counts = matches.groupBy(F.col("id").alias("first")).agg(
            F.sum("links").alias("links")
        )

        duplicate_groups = distinct_df.filter(F.col("copies") > 1).withColumnRenamed(
            "id", "first"
        )
        join_keys = ["label", "vector"]
        duplicates = join_lookup(
            valid_df, duplicate_groups, join_keys, ["id"], "inner", counted_in="copies"
        )
        result = input_df.select("id").join(
            duplicates.select("id", "first", "copies"), "id", "left"
        )
        result = result.withColumn("first", F.coalesce("first", "id"))
        result = map_to_components(
            result.join(materialize(link_counts), "first", "left"), "first", components
        )
        result = result.fillna({"links": 0, "copies": 1}).select(
            "id",
            (F.col("links") + F.col("copies") - 1).alias("n_links"),
            F.col("first").alias("component_id"),
            F.col("id").eqNullSafe(F.col("first")).alias("kept"),
        )
        return written(result).withColumnRenamed("id", id_col)


def _compute_principal_axes(distinct_df: DataFrame) -> np.ndarray:
    """Compute the principal axes of the normalized vectors, in order of decreasing variance."""
    width = distinct_df.agg(F.max(F.size("vector"))).first()[0] or 1

    def compute_moments(vectors: pa.Array) -> dict:
        augmented = np.column_stack(
            [normalize_rows(to_scaled_matrix(vectors, width)), np.ones(len(vectors))]
        )
        return {
            "cell": np.arange((width + 1) ** 2),
            "sum": (augmented.T @ augmented).ravel(),
        }

    partial_sums = map_slices(
        distinct_df.select("vector"), compute_moments, "cell bigint, sum double", 2**22
    )
    cells, sums = partial_sums.groupBy("cell").sum("sum").toArrow()
    totals = np.zeros((width + 1, width + 1))
    totals.put(cells.to_numpy(), sums.to_numpy())
    scatter = totals - np.outer(totals[-1], totals[-1]) / max(totals[-1, -1], 1)
    return np.linalg.eigh(scatter[:-1, :-1]).eigenvectors[:, ::-1].copy()


def meetings(
    distinct_df: DataFrame,
    comparer: TileComparer,
    block_bytes: int,
    keep: MaterializeFn,
) -> DataFrame:
    """Replicate each vector once per candidate block pair ``(low, high)`` containing its block."""
    is_float32 = isinstance(
        distinct_df.schema["vector"].dataType.elementType, FloatType
    )
    row_bytes = _ROW_BYTES + len(comparer.axes) * (4 if is_float32 else 8)
    blocked_df = distinct_df.withColumn(
        "lead", sliced_udf(comparer.leads, "double")("vector")
    )
    blocked_df = with_sorted_position(
        blocked_df, [F.col("label"), F.col("lead"), F.col("id")], "block"
    )
    block_id = F.floor(F.col("block") / math.ceil(block_bytes / row_bytes))
    blocked_df = blocked_df.withColumn("block", block_id)
    replicated_df = blocked_df.join(
        keep(_find_block_pairs(blocked_df, comparer.reach, keep)), ["label", "block"]
    )
    return replicated_df.withColumn("second", F.col("block") > F.col("low")).drop(
        "block", "lead"
    )


def _find_block_pairs(
    blocked_df: DataFrame, max_distance: float, keep: MaterializeFn
) -> DataFrame:
    """List, per label and block, the block's pairs ``(low, high)`` within ``max_distance``.

    A sweep line along the first axis, with a start and a stop event per block, finds the last block
    in range of each one.
    """
    extents = blocked_df.groupBy("label", "block").agg(
        F.min("lead"), F.max("lead") + max_distance
    )
    extents = keep(extents.toDF("label", "block", "start", "stop"))
    events = extents.unpivot(["label", "block"], ["start", "stop"], "event", "lead")
    window = Window.partitionBy("label").orderBy("lead")
    stops = events.withColumn("last", F.max("block").over(window)).filter(
        F.col("event") == "stop"
    )
    high = F.explode(F.sequence("block", "last")).alias("high")
    pairs = stops.select("label", F.col("block").alias("low"), high)
    return pairs.withColumn(
        "block", F.explode(F.array_distinct(F.array("low", "high")))
    )


def _compare_blocks(copies: DataFrame, comparer: TileComparer) -> DataFrame:
    """Compare the vectors in each block pair and return ``(id, links, root)`` rows."""
    keys = ["label", "low", "high"]
    pairs = copies.repartition(
        get_shuffle_partitions(copies.sparkSession), *keys
    ).groupBy(keys)
    return pairs.applyInArrow(
        lambda rows: comparer.compare(rows), "id long, links long, root long"
    )
