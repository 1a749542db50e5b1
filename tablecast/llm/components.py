"""Connected components of an edge table, computed by hooking and contraction.

Every node hooks onto its smallest neighbour, the resulting trees are flattened by pointer jumping,
and each tree is contracted to one node of a smaller graph. The number of nodes that still have
edges at least halves every two iterations. Each step is a partial aggregation or a join of two
materialized tables, whose skewed partitions Spark splits, so no component is ever collected into a
single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecast.sources.scratch import MaterializeFn


def connected_components(
    input_edges: DataFrame, materialize: MaterializeFn
) -> DataFrame:
    """Label each node of ``input_edges``, a table of two id columns, with its smallest reachable id.

    Returns the columns ``id`` and ``component``. The smallest node of each component is omitted.
    """
    edges = materialize(_normalize_edges(input_edges))
    forests = []
    while not edges.isEmpty():
        forest = _compress_paths(
            materialize(edges.groupBy("id").agg(F.min("other").alias("component"))),
            materialize,
        )
        forests.append(forest)
        contracted = map_to_components(
            map_to_components(edges, "id", forest), "other", forest
        )
        edges = materialize(_normalize_edges(contracted).distinct())
    if len(forests) > 1:
        return _compress_paths(reduce(DataFrame.union, forests), materialize)
    return forests[0] if forests else edges.toDF("id", "component")


def merge_components(
    components: DataFrame, new_edges: DataFrame, materialize: MaterializeFn
) -> DataFrame:
    """Incrementally update ``components`` with ``new_edges``."""
    edges = new_edges.toDF("id", "other")
    edges = map_to_components(
        map_to_components(edges, "id", components), "other", components
    )
    merges = connected_components(edges, materialize)
    if merges.isEmpty():
        return components
    return materialize(map_to_components(components, "component", merges).union(merges))


def map_to_components(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the ids in ``column`` with their component ids, leaving unmatched ids unchanged."""
    joined = df.join(components.toDF(column, "_component"), column, "left")
    return joined.withColumn(column, F.coalesce("_component", column)).select(
        df.columns
    )


def _normalize_edges(input_edges: DataFrame) -> DataFrame:
    id_cols = input_edges.columns
    edges = input_edges.select(
        F.greatest(*id_cols).alias("id"), F.least(*id_cols).alias("other")
    )
    return edges.filter(F.col("id") != F.col("other"))


def _compress_paths(forest: DataFrame, materialize: MaterializeFn) -> DataFrame:
    """Point every node at its root, halving the tree depth in each iteration."""
    while not forest.join(
        forest.select(F.col("id").alias("component")), "component"
    ).isEmpty():
        forest = materialize(map_to_components(forest, "component", forest))
    return forest
