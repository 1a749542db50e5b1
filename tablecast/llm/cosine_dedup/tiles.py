"""Tiled vector comparison, with early pruning of pairs that cannot reach the threshold.

Vectors are rotated so that their leading dimensions have the highest variance. After any prefix of
the dimensions, the rest of a dot product is bounded by the product of the two suffix norms
(Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix Product",
2015).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tablecast.llm.vectors import to_padded_matrix, normalize_rows

# Bounds are accumulated in single precision; each dimension can add this much rounding error.
_ROUNDING_TOLERANCE = 2 * float(np.finfo(np.float32).eps)

_PREFILTER_DIMENSIONS = 16


@dataclass(frozen=True)
class TileComparer:
    """Links vectors whose cosine similarity is at least ``threshold``.

    ``axes`` is an orthonormal basis.
    """

    axes: np.ndarray
    threshold: float
    tile_rows: int

    @property
    def reach(self) -> float:
        """The maximum distance between two linked unit vectors along any axis."""
        return float(np.sqrt(2 - 2 * self.threshold + _ROUNDING_TOLERANCE))

    def leads(self, vectors: pa.Array) -> pa.Array:
        """Project each normalized vector onto the first axis."""
        return pa.array(
            normalize_rows(to_scaled_matrix(vectors, len(self.axes))) @ self.axes[:, 0]
        )

    def compare(self, table: pa.Table) -> pa.Table:
        """Compare the rows flagged ``second`` with the rest, or all pairs if none is flagged.

        Returns one row per linked ``id``, with its number of ``links`` (weighted by each match's
        ``copies``) and ``root``, the smallest id reachable within ``table``. The result is
        therefore never larger than the input.
        """
        table = table.sort_by("id")
        ids, copies, is_second = (
            table[name].to_numpy() for name in ("id", "copies", "second")
        )
        vectors = to_padded_matrix(table["vector"], len(self.axes))
        rotated = np.empty(vectors.shape, np.float32)
        for start in range(0, len(ids), self.tile_rows):
            batch = slice(start, start + self.tile_rows)
            rotated[batch] = normalize_rows(_rescale_rows(vectors[batch])) @ self.axes
        link_counts = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))

        for left, right in self.tile_pairs(
            rotated[:, :_PREFILTER_DIMENSIONS], is_second
        ):
            pair_mask = (left is not right) | (left[:, None] < right)
            left, right, candidates = self._possible(rotated, left, right, pair_mask)
            if not len(left):
                continue
            linked = candidates & (
                _cosine_similarities(vectors[left], vectors[right]) >= self.threshold
            )
            link_counts[left] += linked @ copies[right]
            link_counts[right] += copies[left] @ linked
            endpoints = np.nonzero(linked)
            roots = _union_roots(roots, left[endpoints[0]], right[endpoints[1]])
        return pa.table({"id": ids, "links": link_counts, "root": ids[roots]}).filter(
            link_counts > 0
        )

    def tile_pairs(
        self, points: np.ndarray, is_second: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of each tile pair whose bounding boxes are within :attr:`reach`."""
        left_tiles = self._tiles(points, np.flatnonzero(~is_second))
        right_tiles = (
            self._tiles(points, np.flatnonzero(is_second))
            if is_second.any()
            else left_tiles
        )
        mins = np.array([points[tile].min(axis=0) for tile in right_tiles])
        maxes = np.array([points[tile].max(axis=0) for tile in right_tiles])
        for left_index, tile in enumerate(left_tiles):
            gaps = np.maximum(
                mins - points[tile].max(axis=0), points[tile].min(axis=0) - maxes
            )
            in_range = (
                np.linalg.norm((gaps - _ROUNDING_TOLERANCE).clip(min=0), axis=1)
                <= self.reach
            )
            if right_tiles is left_tiles:
                in_range[:left_index] = False
            yield from (
                (tile, right_tiles[right_index])
                for right_index in np.flatnonzero(in_range)
            )

    def _tiles(self, points: np.ndarray, indices: np.ndarray) -> list[np.ndarray]:
        """Recursively bisect ``indices`` on the highest-variance axis until each part fits a tile."""
        if len(indices) <= self.tile_rows:
            return [indices]
        coordinates = points[indices, points[indices].var(axis=0).argmax()]
        halves = np.array_split(indices[coordinates.argsort()], 2)
        return [tile for half in halves for tile in self._tiles(points, half)]

    def _possible(
        self,
        rotated: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        candidates: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prune candidate pairs whose similarity upper bound is below the threshold.

        Each pass accumulates more dimensions and drops the rows and columns with no candidates left.
        """
        width = len(self.axes)
        stops = [
            stop
            for power in range(32)
            if (stop := _PREFILTER_DIMENSIONS << power) < width
        ]
        products = np.zeros(candidates.shape, np.float32)
        for start, stop in pairwise([0, *stops]):
            products += rotated[left, start:stop] @ rotated[right, start:stop].T
            suffix_norms = (
                np.linalg.norm(rotated[side, stop:], axis=1) for side in (left, right)
            )
            candidates &= (
                products + np.outer(*suffix_norms)
                >= self.threshold - _ROUNDING_TOLERANCE * width
            )
            row_mask = candidates.any(axis=1)
            col_mask = candidates.any(axis=0)
            left, right = left[row_mask], right[col_mask]
            products = products[np.ix_(row_mask, col_mask)]
            candidates = candidates[np.ix_(row_mask, col_mask)]
            if not len(left):
                break
        return left, right, candidates


def to_scaled_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert to a float64 matrix, scaling each row by a power of two so squares cannot overflow."""
    return _rescale_rows(to_padded_matrix(vectors, width))


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    matrix = vectors.astype(float)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = _rescale_rows(left)
    right = _rescale_rows(right)
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the nodes in ``left`` and ``right`` pairwise; return each node's smallest reachable node."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return roots
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
