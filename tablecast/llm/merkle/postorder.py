"""Postorder layout of a Merkle tree's append log, and operations on a single block.

Leaves are level 0. Each group of ``arity`` consecutive nodes has a parent, as does a final partial
group, until one node is left. A node is appended as soon as its last child is complete, so the log
is in postorder, and every position follows from the sizes of the complete subtrees before it.

A parent's digest is the lowercase hex SHA-256 of its children's concatenated digest strings.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from typing import NamedTuple

import numpy as np


class Node(NamedTuple):
    """A log entry for the node at zero-based ``index`` within its ``level``."""

    position: int
    level: int
    index: int
    digest: str


@dataclass(frozen=True)
class Postorder:
    """The tree layout. ``size`` is always the total number of leaves in one tree.

    A tier spans ``block_height`` levels. A block is a subtree within one tier, and is the unit of
    work for building and reading. Block height affects performance but never the result.
    """

    arity: int = 3
    block_height: int = 7

    def __post_init__(self) -> None:
        if self.arity < 2 or self.block_height < 1:
            raise ValueError(
                "need an arity of at least 2 and a block height of at least 1"
            )

    @property
    def block_width(self) -> int:
        """The number of nodes at a block's lowest level."""
        return self.arity**self.block_height

    def height(self, size: int) -> int:
        """Return the level of the root."""
        level = 0
        while self.arity**level < size:
            level += 1
        return level

    def tiers(self, size: int) -> int:
        """Return the number of tiers needed to reach the root."""
        return max(1, -(-self.height(size) // self.block_height))

    def levels(self, tier: int, size: int) -> range:
        """Return the levels of a tier whose nodes have a parent."""
        base_level = tier * self.block_height
        return range(base_level, min(base_level + self.block_height, self.height(size)))

    def positions(
        self, level: np.ndarray | int, index: np.ndarray, size: int
    ) -> np.ndarray:
        """Return the log positions of the given nodes.

        A node comes ``level`` positions after its last leaf. Each base-``arity`` digit of that
        leaf's index gives the number of preceding complete subtrees of the corresponding height.
        """
        last_leaf = np.minimum((index + 1) * self.arity**level, size) - 1
        position = np.zeros_like(last_leaf) + level
        for height in range(self.height(size)):
            subtree_nodes = (self.arity ** (height + 1) - 1) // (self.arity - 1)
            position += last_leaf // self.arity**height % self.arity * subtree_nodes
        return position

    def append(
        self, tier: int, first_index: int, digests: Sequence[str], size: int
    ) -> Iterator[Node]:
        """Yield the nodes that one block appends to the log, in postorder.

        ``digests`` are the block's lowest-level nodes, starting at ``first_index``. They are
        yielded only if they are leaves; otherwise the tier below has already appended them.
        """
        levels = self.levels(tier, size)
        indices = first_index + np.arange(len(digests))
        positions = self.positions(levels.start, indices, size)
        last_index = first_index + len(digests) - 1
        pending_children: dict[int, list[str]] = {level: [] for level in levels}
        for position, index, digest in zip(
            positions.tolist(), indices.tolist(), digests
        ):
            node = Node(position, levels.start, index, digest)
            if tier == 0:
                yield node
            while node.level in levels:
                children = pending_children[node.level]
                children.append(node.digest)
                if len(children) < self.arity and index < last_index:
                    break
                parent = sha256("".join(children).encode()).hexdigest()
                node = Node(
                    node.position + 1, node.level + 1, node.index // self.arity, parent
                )
                children.clear()
                yield node

    def paths(
        self, tier: int, indices: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the proof paths through a tier from its lowest-level nodes at ``indices``.

        Returns each ancestor's child index and sibling count, both indexed by node and level, and
        the log positions of all those siblings in the same order, left to right within each group.
        """
        levels = np.array(self.levels(tier, size), np.int64)[:, None]
        ancestors = indices[:, None, None] // self.arity ** (
            levels - tier * self.block_height
        )
        child_indices = ancestors % self.arity
        sibling_groups = ancestors - child_indices + np.arange(self.arity)
        is_sibling = (sibling_groups != ancestors) & (
            sibling_groups * self.arity**levels < size
        )
        positions = self.positions(levels, sibling_groups, size)[is_sibling]
        return child_indices[..., 0], is_sibling.sum(axis=-1), positions
