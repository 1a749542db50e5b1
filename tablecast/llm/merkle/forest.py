"""Build the append logs of any number of Merkle trees and read inclusion proofs from them.

Tasks process one block at a time, regardless of tree size. Each tier has ``1 / block_width`` as
many rows as the one below, so the cost is dominated by a single shuffle of the leaves.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecast.llm import arrays
from tablecast.llm.merkle.postorder import Node, Postorder
from tablecast.sources.files import Folder

# One step per level: the node's child index (``place``) and the digests of its siblings.
PROOF_SCHEMA = "array<struct<place: int, siblings: array<string>>>"

_LOG_SCHEMA = "position bigint, level bigint, index bigint, digest string, tree bigint, size bigint"


@dataclass(frozen=True)
class MerkleForest:
    """Numbered Merkle trees stored in ``folder``, the largest of which has ``max_size`` leaves.

    A leaf is addressed by its ``tree``, its zero-based ``index`` and that tree's ``size``.
    """

    folder: Folder
    shape: Postorder
    max_size: int

    def build(self, leaves: DataFrame) -> None:
        """Write the logs tier by tier from the address and ``digest`` columns of ``leaves``."""
        base_nodes = leaves.select("tree", "index", "size", "digest")
        for tier in self._tiers:
            blocks = base_nodes.withColumn(
                "block", _int_div("index", self.shape.block_width)
            )
            self._per_block(blocks, _build_block_log, tier, _LOG_SCHEMA).write.parquet(
                self._tier_path(tier)
            )
            is_block_root = F.col("level") == (tier + 1) * self.shape.block_height
            base_nodes = self._read(tier).filter(is_block_root & ~self._is_root)

    def log(self) -> DataFrame:
        """Return every node with its ``tree``, ``position``, ``level``, ``index`` and ``digest``."""
        return self._read(*self._tiers)

    def roots(self) -> DataFrame:
        """Return the root ``digest`` of each ``tree``."""
        return self.log().filter(self._is_root).select("tree", "digest")

    def proofs(self, leaves: DataFrame, root_proofs: DataFrame) -> DataFrame:
        """Add a ``proof`` column to addressed ``leaves``, which are scanned once per tier.

        ``root_proofs`` has one row for each of their trees, whose ``proof`` continues from that
        tree's root. Its other columns are also propagated to the leaves.
        """
        width = self.shape.block_width
        proofs_df = root_proofs.withColumn("index", F.lit(0))
        inherited_schema = root_proofs.drop("tree").schema
        inherited = F.struct(*inherited_schema.names).alias("beyond")
        for tier in reversed(self._tiers):
            ancestor = _int_div("index", width**tier).alias("index")
            targets = (
                leaves.select("tree", ancestor, "size").distinct() if tier else leaves
            )
            block = _int_div("index", width).alias("block")
            requests = targets.select("tree", block, F.struct("*").alias("request"))
            blocks = requests.select("tree", "block").distinct()
            nodes = self._nodes_by_block(tier).join(blocks, blocks.columns, "semi")
            proof_suffixes = proofs_df.select(
                "tree", F.col("index").alias("block"), inherited
            )
            block_inputs = requests.unionByName(nodes, True).unionByName(
                proof_suffixes, True
            )
            schema = f"{targets.schema.toNullable().toDDL()}, {inherited_schema.toNullable().toDDL()}"
            proofs_df = self._per_block(block_inputs, _read_block_proofs, tier, schema)
        return proofs_df

    def _per_block(
        self, df: DataFrame, block_fn: Callable, tier: int, schema: str
    ) -> DataFrame:
        shape = self.shape

        def process_block(block: pa.Table) -> pa.Table:
            return block_fn(shape, tier, block)

        return df.groupBy("tree", "block").applyInArrow(process_block, schema)

    @property
    def _tiers(self) -> range:
        return range(self.shape.tiers(self.max_size))

    @property
    def _is_root(self) -> Column:
        return (F.col("index") == 0) & (
            self._arity_to_the(F.col("level")) >= F.col("size")
        )

    def _arity_to_the(self, exponent: Column) -> Column:
        max_exponent = max(self.shape.height(self.max_size), self.shape.block_height)
        powers = [
            F.lit(self.shape.arity**i).cast("bigint") for i in range(max_exponent + 1)
        ]
        return F.array(*powers)[exponent.cast("int")]

    def _nodes_by_block(self, tier: int) -> DataFrame:
        """Return a tier's nodes keyed by block. Its lowest level is stored in the tier below."""
        top_level = (tier + 1) * self.shape.block_height
        nodes = self._read(*self._tiers[max(tier - 1, 0) : tier + 1])
        nodes = nodes.filter(
            F.col("level").between(top_level - self.shape.block_height, top_level - 1)
        )
        block = _int_div("index", self._arity_to_the(top_level - F.col("level"))).alias(
            "block"
        )
        return nodes.select("tree", block, F.struct("position", "digest").alias("node"))

    def _read(self, *tiers: int) -> DataFrame:
        return self.folder.spark.read.schema(_LOG_SCHEMA).parquet(
            *map(self._tier_path, tiers)
        )

    def _tier_path(self, tier: int) -> str:
        return (self.folder / f"tier-{tier}").path


def _int_div(column: str, divisor: Column | int) -> Column:
    return F.call_function("div", F.col(column), F.lit(divisor))


def _build_block_log(shape: Postorder, tier: int, lowest: pa.Table) -> pa.Table:
    lowest = lowest.sort_by("index")
    tree, first_index, size = (
        lowest[name][0].as_py() for name in ("tree", "index", "size")
    )
    nodes = list(shape.append(tier, first_index, lowest["digest"].to_pylist(), size))
    columns = dict(zip(Node._fields, map(list, zip(*nodes))))
    return pa.table(
        {**columns, "tree": [tree] * len(nodes), "size": [size] * len(nodes)}
    )


def _read_block_proofs(shape: Postorder, tier: int, gathered: pa.Table) -> pa.Table:
    """Build each request's proof from its steps within the block, then the block root's proof."""
    requests, nodes, suffix = (
        gathered[name].drop_null().combine_chunks()
        for name in ("request", "node", "beyond")
    )
    num_requests = len(requests)
    size = requests.field("size")[0].as_py()
    child_indices, sibling_counts, positions = shape.paths(
        tier, requests.field("index").to_numpy(), size
    )

    nodes = nodes.sort(by="position")
    digests = nodes.field("digest").take(
        np.searchsorted(nodes.field("position"), positions)
    )
    siblings = arrays.to_list_array(
        digests, arrays.lengths_to_offsets(sibling_counts.ravel())
    )
    block_steps = arrays.to_struct_array(
        place=child_indices.ravel().astype(np.int32), siblings=siblings
    )
    suffix_steps = suffix.field("proof").flatten()
    order = np.hstack(
        [
            np.arange(len(block_steps)).reshape(child_indices.shape),
            np.tile(np.arange(len(suffix_steps)), (num_requests, 1)),
        ]
    )
    order[:, child_indices.shape[1] :] += len(block_steps)
    steps = pa.concat_arrays([block_steps.cast(suffix_steps.type), suffix_steps]).take(
        order.ravel()
    )

    result = dict(zip(requests.type.names, requests.flatten()))
    result |= dict(
        zip(suffix.type.names, suffix.take(np.zeros(num_requests, np.int64)).flatten())
    )
    result["proof"] = arrays.to_list_array(
        steps, np.arange(num_requests + 1) * order.shape[1]
    )
    return pa.table(result)
