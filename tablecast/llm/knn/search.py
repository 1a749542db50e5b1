"""Top-k search of one data block for one query block, computing scores one tile at a time.

The nearest cells are scanned first. Each query's current k-th score then prunes more distant cells.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tablecast.llm.knn import voronoi
from tablecast.llm.vectors import to_padded_matrix

_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class BlockSearch:
    """Finds the top ``k`` rows for each query, scoring ``tile_rows`` data rows at a time."""

    sphere: voronoi.SphereProjection
    pivots: np.ndarray
    k: int
    tile_rows: int

    def solve(self, queries: pa.Table, data: pa.Table) -> pa.Table:
        """Return ``(query_id, neighbor_id, score)`` for the top ``k`` neighbors of each query.

        Both input tables have the schema ``(id, vector, cell, depth)``.
        """
        queries, data = queries.sort_by("cell"), data.sort_by("cell")
        vectors = to_padded_matrix(data["vector"], self.sphere.width)
        ids, cells, pivot_distances = (
            data[name].to_numpy() for name in ("id", "cell", "depth")
        )
        radii = np.zeros(len(self.pivots))
        np.maximum.at(radii, cells, pivot_distances)
        starts = range(0, len(data), self.tile_rows)
        tiles = [
            start + ids[start : start + self.tile_rows].argsort() for start in starts
        ]
        tile_cells = [np.unique(cells[tile]) for tile in tiles]

        # Initialize each query's top-k list with sentinels that rank below any real row.
        shape = (len(queries), min(self.k, len(data)))
        limits = np.iinfo(np.int64)
        scores = np.full(shape, -np.inf if vectors.dtype.kind == "f" else limits.min)
        neighbors = np.full(shape, limits.max)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            query_vectors = to_padded_matrix(
                queries["vector"][batch], self.sphere.width
            )
            cell_bounds = self.sphere.highest_scores(query_vectors, self.pivots, radii)
            tile_bounds = [
                cell_bounds[:, cell_ids].max(axis=1) for cell_ids in tile_cells
            ]
            for tile, upper_bound in sorted(
                zip(tiles, tile_bounds), key=lambda pair: -pair[1].sum()
            ):
                active_queries = np.flatnonzero(~(upper_bound < scores[batch, -1]))
                if len(active_queries):
                    products = _inner_products(
                        query_vectors[active_queries], vectors[tile]
                    )
                    _merge(
                        scores, neighbors, start + active_queries, products, ids[tile]
                    )
        query_ids = np.repeat(queries["id"].to_numpy(), shape[1])
        return pa.table(
            {
                "query_id": query_ids,
                "neighbor_id": neighbors.ravel(),
                "score": scores.ravel(),
            }
        )


def _merge(
    scores: np.ndarray,
    neighbors: np.ndarray,
    rows: np.ndarray,
    new_scores: np.ndarray,
    ids: np.ndarray,
) -> None:
    """Merge ``new_scores`` into the sorted top-k lists of ``rows``. ``ids`` must be ascending."""
    can_improve = ~(new_scores.max(axis=1) < scores[rows, -1])
    rows = rows[can_improve]
    new_scores = new_scores[can_improve]
    k = scores.shape[1]
    top_indices = np.nonzero(_top_k_mask(new_scores, k))[1].reshape(
        len(rows), min(k, len(ids))
    )
    all_scores = np.hstack(
        [scores[rows], np.take_along_axis(new_scores, top_indices, axis=1)]
    )
    all_ids = np.hstack([neighbors[rows], ids[top_indices]])
    order = np.lexsort((~all_ids, all_scores))[:, ::-1][:, :k]
    scores[rows] = np.take_along_axis(all_scores, order, axis=1)
    neighbors[rows] = np.take_along_axis(all_ids, order, axis=1)


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right.T``. Integer inputs use doubles only when the result is exact."""
    doubles = left.astype(float), right.astype(float)
    if left.dtype.kind == "f":
        # A sum that overflows in both directions is NaN; map it to -inf so it ranks last.
        return np.fmax(doubles[0] @ doubles[1].T, -np.inf)
    if (
        math.prod(np.abs(matrix).max(initial=0) for matrix in doubles) * left.shape[1]
        < 2**53
    ):
        return (doubles[0] @ doubles[1].T).astype(np.int64)
    exact = left.astype(object) @ right.astype(object).T
    return exact.clip(-(2**63), 2**63 - 1).astype(np.int64)


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` highest scores in each row, breaking ties by lowest index."""
    if scores.shape[1] <= k:
        return np.ones(scores.shape, bool)
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    above = scores > threshold
    tied = scores == threshold
    remaining_slots = k - above.sum(axis=1, keepdims=True)
    return above | tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
