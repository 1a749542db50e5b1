"""Exact kNN join: assign Voronoi cells, compute bounds, replicate candidates, and search by tile."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, IntegralType

from tablecast.functions.literals import typed_literal
from tablecast.llm import arrays
from tablecast.llm.batches import sliced_udf
from tablecast.llm.knn import voronoi
from tablecast.llm.knn.search import BlockSearch
from tablecast.llm.sampling import sample_by_hash
from tablecast.llm.vectors import is_finite_vector
from tablecast.session import get_shuffle_partitions
from tablecast.sources.scratch import scratch_tables, written

_SAMPLES_PER_PIVOT = 16

# Per-row overhead excluding vector components, and the size of one entry in a neighbour list.
_ROW_BYTES = 32
_NEIGHBOR_BYTES = 24

_INTEGER_BYTES = {"tinyint": 1, "smallint": 2, "int": 4, "bigint": 8}
_COMPONENT_BYTES = _INTEGER_BYTES | {"float": 4, "double": 8}

# Each query is compared with the entire sample, so use small slices to limit memory usage.
_QUERY_SLICE_SIZE = 2**16


def top_k_join(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    skip_own_id: bool = False,
    max_pivots: int = 512,
    tile_rows: int = 4_096,
    block_bytes: int = 2**25,
) -> DataFrame:
    """Find the exact top ``k`` rows of ``data`` by inner product for each query.

    Returns ``query_id``, ``rank`` (1-based), ``neighbor_id`` and ``score``. IDs are integers. Ties
    are broken by ascending ID, and all rows are returned for a query if there are fewer than ``k``.
    ``skip_own_id`` excludes self-matches. Integer vectors produce exact integer scores, clamped to
    the 64-bit range; other vectors produce doubles.

    Pivots are fitted on a sample of 16 rows per pivot. Vectors are shuffled in the narrowest
    lossless type, in blocks of about ``block_bytes`` regardless of cell skew, and each task scores
    ``tile_rows`` vectors at a time. These settings affect performance only, not results.

    Rows with a null ID, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Rows are deduplicated by ID, other columns are ignored, and the result
    is empty if either input is empty.
    """
    if min(k, max_pivots, tile_rows, block_bytes) < 1:
        raise ValueError("k, max_pivots, tile_rows and block_bytes must be at least 1")
    dfs = [_select_valid_vectors(df, id_col, vector_col) for df in (queries, data)]
    element_type = _infer_narrowest_type(dfs)
    score_type = "bigint" if element_type in _INTEGER_BYTES else "double"
    schema = f"query_id bigint, neighbor_id bigint, score {score_type}"
    spark = data.sparkSession
    search_k = k + skip_own_id

    with scratch_tables(spark) as materialize:
        cast_vector = F.col("vector").cast(f"array<{element_type}>")
        queries, data = (
            materialize(df.withColumn("vector", cast_vector).dropDuplicates(["id"]))
            for df in dfs
        )
        if queries.isEmpty() or data.isEmpty():
            return _select_top_k(spark.createDataFrame([], schema), k)

        projection, sample, pivots = _fit_pivots(queries, data, max_pivots)
        queries = materialize(_assign_cells(queries, projection.queries, pivots))
        data = materialize(_assign_cells(data, projection.data, pivots))
        bounded_queries = queries.withColumn(
            "reach", _knn_distance_bound(projection, sample, search_k)
        )
        query_counts, bounds = _compute_cell_stats(
            bounded_queries, data, pivots, search_k
        )

        row_bytes = _ROW_BYTES + projection.width * _COMPONENT_BYTES[element_type]
        query_block_rows = math.ceil(
            block_bytes / (row_bytes + search_k * _NEIGHBOR_BYTES)
        )
        data_block_rows = math.ceil(block_bytes / row_bytes)
        groups = voronoi.group_cells(pivots, query_counts, query_block_rows)
        replicated = needed_by_groups(data, groups, bounds)
        blocks = _blocks(
            queries, replicated, groups, query_counts, query_block_rows, data_block_rows
        )

        search = BlockSearch(projection, pivots, search_k, tile_rows)
        keys = ["group", "query_block", "data_block"]
        left, right = (
            df.repartition(get_shuffle_partitions(spark), *keys).groupBy(keys)
            for df in blocks
        )
        candidates = left.cogroup(right).applyInArrow(
            lambda a, b: search.solve(a, b), schema
        )
        if skip_own_id:
            candidates = candidates.filter(F.col("query_id") != F.col("neighbor_id"))
        return written(_select_top_k(candidates, k))


def _select_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = rows.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector")
    )
    return df.filter(F.col("id").isNotNull() & is_finite_vector(F.col("vector")))


def _infer_narrowest_type(dfs: list[DataFrame]) -> str:
    """Return the narrowest type that losslessly represents all vector components in both inputs."""
    dtypes = [df.schema["vector"].dataType.elementType for df in dfs]
    if not all(isinstance(dtype, IntegralType) for dtype in dtypes):
        return (
            "float"
            if all(isinstance(dtype, FloatType) for dtype in dtypes)
            else "double"
        )
    ranges = [df.select(F.array_min("vector"), F.array_max("vector")) for df in dfs]
    low, high = (
        ranges[0]
        .union(ranges[1])
        .toDF("low", "high")
        .agg(F.min("low"), F.max("high"))
        .first()
    )
    magnitude = max(~(low or 0), high or 0)
    return next(
        name for name, size in _INTEGER_BYTES.items() if magnitude < 2 ** (8 * size - 1)
    )


def _fit_pivots(
    queries: DataFrame, data: DataFrame, max_pivots: int
) -> tuple[voronoi.SphereProjection, np.ndarray, np.ndarray]:
    """Return the sphere projection, a bounded sample of projected data, and the sample's pivots."""
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    max_dim = F.max(F.size("vector"))
    count, data_dim, radius = data.agg(
        F.count("*"), max_dim, F.sqrt(F.max(squared_norm))
    ).first()
    projection = voronoi.SphereProjection(
        max(data_dim, queries.agg(max_dim).first()[0]), radius
    )

    num_pivots = min(max_pivots, math.isqrt(count))
    sample = projection.data(
        sample_by_hash(data, "id", num_pivots * _SAMPLES_PER_PIVOT).toArrow()["vector"]
    )
    return projection, sample, voronoi.choose_pivots(sample, num_pivots)


def _knn_distance_bound(
    projection: voronoi.SphereProjection, sample: np.ndarray, k: int
) -> Column:
    """Upper-bound each query's kNN radius by the distance to its k-th nearest sample point."""
    if len(sample) < k:
        return F.lit(math.inf)

    def compute_kth_distances(vectors: pa.Array) -> pa.Array:
        distances = voronoi.pairwise_distances(projection.queries(vectors), sample)
        return pa.array(np.partition(distances, k - 1, axis=1)[:, k - 1])

    return sliced_udf(compute_kth_distances, "double", _QUERY_SLICE_SIZE)("vector")


def _assign_cells(rows: DataFrame, project_fn, pivots: np.ndarray) -> DataFrame:
    """Add each row's Voronoi ``cell``, and its distance to that cell's pivot as ``depth``."""

    def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
        distances = voronoi.pairwise_distances(project_fn(vectors), pivots)
        cells = distances.argmin(axis=1).astype(np.int32)
        return arrays.to_struct_array(cell=cells, depth=distances.min(axis=1))

    assignment = sliced_udf(find_nearest_pivot, "cell int, depth double")(
        "vector"
    ).alias("placed")
    return rows.select("id", "vector", assignment).select("id", "vector", "placed.*")


def _compute_cell_stats(
    queries: DataFrame, data: DataFrame, pivots: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-cell query counts and pruning bounds, collecting up to ``k + 1`` rows per cell."""
    counts = np.zeros(len(pivots), np.int64)
    radii = np.full(len(pivots), np.nan)
    extents = radii.copy()
    extent = F.max(F.col("depth") + F.col("reach"))
    for cell, *stats in (
        queries.groupBy("cell").agg(F.count("*"), F.max("depth"), extent).collect()
    ):
        counts[cell], radii[cell], extents[cell] = stats
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("depth"))
    nearest_to_pivot = data.select("cell", "depth", rank.alias("place")).filter(
        F.col("place") <= k
    )
    nearest_to_pivot = [
        column.to_numpy() for column in nearest_to_pivot.drop("place").toArrow()
    ]
    bounds = voronoi.compute_pruning_bounds(pivots, radii, nearest_to_pivot, k)
    return counts, np.fmax(bounds, voronoi.compute_ball_bounds(pivots, extents))


def needed_by_groups(
    data: DataFrame, groups: np.ndarray, bounds: np.ndarray
) -> DataFrame:
    """Replicate each row of ``data`` to every cell ``group`` where it is a candidate neighbour."""
    group_ids = range(groups.max() + 1)
    group_bounds = np.array(
        [bounds[groups == group].min(axis=0) for group in group_ids]
    )
    target_groups = sliced_udf(
        partial(_find_target_groups, group_bounds), "array<int>"
    )("cell", "depth")
    return data.withColumn("group", target_groups).withColumn(
        "group", F.explode("group")
    )


def _blocks(
    queries: DataFrame,
    data: DataFrame,
    groups: np.ndarray,
    query_counts: np.ndarray,
    query_block_rows: int,
    data_block_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Hash both inputs into blocks and replicate rows to cover all block pairs in each group."""

    def lookup_ceil(values: np.ndarray, index_col: str) -> Column:
        return typed_literal(np.ceil(values).astype(int).tolist(), "array<int>")[
            F.col(index_col)
        ]

    query_block_counts = np.ceil(np.bincount(groups, query_counts) / query_block_rows)
    data_counts = dict(data.groupBy("group").count().collect())
    data_block_counts = (
        np.array(
            [data_counts.get(group, 0) for group in range(len(query_block_counts))]
        )
        / data_block_rows
    )
    # Split the data into enough blocks to use every core, even if it would fit in fewer.
    min_data_blocks = (
        2 * data.sparkSession.sparkContext.defaultParallelism / query_block_counts.sum()
    )
    num_query_blocks = lookup_ceil(query_block_counts, "group")
    num_data_blocks = lookup_ceil(data_block_counts.clip(min=min_data_blocks), "group")

    queries = queries.withColumn("group", lookup_ceil(groups, "cell"))
    queries = queries.withColumn("query_block", _hash_block(num_query_blocks))
    data = data.withColumn("data_block", _hash_block(num_data_blocks))
    return (
        queries.withColumn("data_block", _explode_blocks(num_data_blocks)),
        data.withColumn("query_block", _explode_blocks(num_query_blocks)),
    )


def _find_target_groups(
    group_bounds: np.ndarray, cells: pa.Array, depths: pa.Array
) -> pa.Array:
    is_candidate = depths.to_numpy()[:, None] >= group_bounds.T[cells.to_numpy()]
    offsets = arrays.lengths_to_offsets(is_candidate.sum(axis=1))
    return arrays.to_list_array(np.nonzero(is_candidate)[1].astype(np.int32), offsets)


def _hash_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("id"), num_blocks).cast("int")


def _explode_blocks(num_blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_blocks - 1))


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "neighbor_id")
    ranked = candidates.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )
    return ranked.select("query_id", "rank", "neighbor_id", "score")
