"""Voronoi partitioning around pivots, with bounds for pruning the data that each cell searches.

This follows Lu, Shen, Chen and Ooi, "Efficient Processing of k Nearest Neighbor Joins using
MapReduce", 2012. One extra coordinate puts all data on a sphere, where a higher inner product is a
shorter distance, so the triangle inequality applies (Bachrach et al., "Speeding Up the Xbox
Recommender System Using a Euclidean Transformation for Inner-Product Spaces", 2014).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tablecast.llm.vectors import to_padded_matrix, normalize_rows

# Widen bounds by more than the rounding error of a distance on the sphere, so ties are not pruned.
_DISTANCE_TOLERANCE = 1e-5

_KMEANS_ITERATIONS = 4


@dataclass(frozen=True)
class SphereProjection:
    """Projects vectors with at most ``width`` dimensions and norm ``radius`` to the unit sphere."""

    width: int
    radius: float

    def data(self, vectors: pa.Array) -> np.ndarray:
        """Project data vectors onto the sphere."""
        scaled = to_padded_matrix(vectors, self.width) / np.float64(self.radius or 1)
        return np.column_stack(
            [scaled, np.sqrt((1 - (scaled**2).sum(axis=1)).clip(min=0))]
        )

    def queries(self, vectors: pa.Array) -> np.ndarray:
        """Project query vectors. A zero vector maps to the origin, equidistant from all data."""
        return normalize_rows(to_padded_matrix(vectors, self.width + 1).astype(float))

    def highest_scores(
        self, queries: np.ndarray, pivots: np.ndarray, radii: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on each query's score for points within ``radii`` of each pivot."""
        doubles = queries.astype(float)
        norms = np.hypot.reduce(doubles, axis=1, keepdims=True, initial=0)
        upper_bounds = (
            doubles @ pivots[:, :-1].T + norms * (radii + _DISTANCE_TOLERANCE)
        ) * (self.radius or 1)
        # Integer scores saturate at the int64 minimum, so clamp the bounds to match.
        return upper_bounds.clip(min=-(2.0**63))


def pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each of ``points`` to each of ``others``."""
    squared = (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ others.T
        + (others**2).sum(axis=1)
    )
    return np.sqrt(squared.clip(min=0))


def choose_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Choose up to ``max_pivots`` pivots by k-means, seeded with the first points of ``sample``."""
    pivots = sample[:max_pivots]
    for _ in range(_KMEANS_ITERATIONS):
        cells = pairwise_distances(sample, pivots).argmin(axis=1)
        pivots = np.array(
            [sample[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    return pivots


def compute_pruning_bounds(
    pivots: np.ndarray,
    query_radii: np.ndarray,
    pivot_neighbors: Sequence[np.ndarray],
    k: int,
) -> np.ndarray:
    """Compute a pruning bound for each pair of query cell and data cell.

    Queries in cell ``i`` can skip data in cell ``j`` closer than ``bounds[i, j]`` to pivot ``j``.

    ``query_radii`` holds each cell's maximum query-to-pivot distance, or NaN if it has no queries.
    ``pivot_neighbors`` holds the cells and pivot distances of the ``k`` data points nearest to each
    pivot. These give an upper bound on the k-th neighbor distance of every query in a cell, so data
    that is provably farther away can be pruned.
    """
    distance_matrix = pairwise_distances(pivots, pivots)
    cells, pivot_distances = pivot_neighbors
    bounds = np.full(distance_matrix.shape, np.inf)
    for cell in np.flatnonzero(~np.isnan(query_radii)):
        upper_bounds = (
            query_radii[cell] + distance_matrix[cell, cells] + pivot_distances
        )
        knn_radius = (
            np.partition(upper_bounds, k - 1)[k - 1]
            if len(upper_bounds) >= k
            else np.inf
        )
        bounds[cell] = (
            distance_matrix[cell] - query_radii[cell] - knn_radius - _DISTANCE_TOLERANCE
        )
    return bounds


def compute_ball_bounds(pivots: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """Compute pruning bounds, assuming each query's neighbors lie within ``radii`` of its pivot."""
    return pairwise_distances(pivots, pivots) - radii[:, None] - _DISTANCE_TOLERANCE


def group_cells(
    pivots: np.ndarray, query_counts: np.ndarray, max_queries: int
) -> np.ndarray:
    """Assign nearby cells to groups of up to ``max_queries`` queries.

    A cell over the limit gets its own group. Nearby cells need mostly the same data, so grouping
    lets it be shuffled once per group.
    """
    distance_matrix = pairwise_distances(pivots, pivots)
    groups = np.zeros(len(pivots), np.int32)
    unassigned = np.flatnonzero(query_counts)
    group_id = 0
    while len(unassigned):
        nearest = unassigned[
            distance_matrix[unassigned[0], unassigned].argsort(kind="stable")
        ]
        num_cells = max(
            1, np.cumsum(query_counts[nearest]).searchsorted(max_queries, "right")
        )
        groups[nearest[:num_cells]] = group_id
        unassigned = nearest[num_cells:]
        group_id = group_id + 1
    return groups
