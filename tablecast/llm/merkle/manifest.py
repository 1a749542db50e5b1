"""A persisted manifest: one Merkle tree per source, and a top-level tree over their subroots."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecast.functions.literals import quoted
from tablecast.llm.merkle.forest import PROOF_SCHEMA, MerkleForest
from tablecast.llm.merkle.postorder import Postorder
from tablecast.operators.joins import join_lookup
from tablecast.operators.ordering import with_sorted_position
from tablecast.sources.files import Folder
from tablecast.sources.scratch import scratch_tables, written

_HEADER_NAME = "manifest"

# Entries are narrow rows, so one task can handle this many for a single source or id.
_ENTRIES_PER_SLICE = 5_000


def row_digest(columns: Sequence[str]) -> Column:
    """Return a row's SHA-256, encoding values as ``<UTF-8 byte length>:<text>``, null as ``-``."""
    values = [F.col(quoted(name)).cast("string") for name in columns]
    encoded = [
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    ]
    return F.sha2(F.concat(*[F.coalesce(value, F.lit("-")) for value in encoded]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root digest from ``leaf`` and its ``proof``, or null if either is null."""

    def hash_parent(node: Column, step: Column) -> Column:
        children = F.array_insert(step["siblings"], step["place"] + 1, node)
        return F.sha2(F.array_join(children, ""), 256)

    return F.when(leaf.isNotNull(), F.aggregate(proof, leaf, hash_parent))


@dataclass(frozen=True)
class _ManifestHeader:
    """Metadata needed to read a manifest, published after all tables have been written."""

    id_col: str
    columns: list[str]
    shape: dict[str, int]
    sources: int
    largest_source: int
    root: str | None


@dataclass(frozen=True)
class Manifest:
    """The digests of a dataset snapshot. The ``root`` changes if any row changes."""

    folder: Folder
    header: _ManifestHeader

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        columns: Sequence[str],
        id_col: str = "doc_id",
        source_col: str = "source",
        shape: Postorder = Postorder(),
    ) -> Manifest:
        """Write the :func:`row_digest` of ``columns`` for every row to the new folder ``path``.

        Each source's leaves are sorted by id (nulls first), then by digest. Subroots are sorted by
        source (nulls first, strings in byte order). The result is therefore independent of row
        order and partitioning. Duplicate rows and rows with a null id each get a leaf, and null is
        distinct from the empty string. Values are never truncated, and only digests are shuffled.
        Other columns are ignored, regardless of their names. An empty table has the root ``None``.
        """
        folder = Folder(docs.sparkSession, str(path))
        leaves = docs.select(
            F.col(quoted(id_col)).alias("id"),
            # Wrap the source in a struct to make the join key null-safe.
            F.struct(F.col(quoted(source_col)).alias("source")).alias("key"),
            row_digest(columns).alias("leaf"),
        )
        with scratch_tables(docs.sparkSession) as materialize:
            sort_cols = [F.col(name) for name in ("key", "id", "leaf")]
            leaves = with_sorted_position(materialize(leaves), sort_cols, "number")
            sources = leaves.groupBy("key").agg(
                F.min("number").alias("first"), F.count("*").alias("size")
            )
            sources = materialize(
                with_sorted_position(materialize(sources), [F.col("first")], "tree")
            )
            num_sources, max_size = sources.agg(F.count("*"), F.max("size")).first()

            entries = join_lookup(
                leaves,
                sources,
                ["key"],
                ["number"],
                "inner",
                _ENTRIES_PER_SLICE,
                "size",
            )
            index = (F.col("number") - F.col("first")).alias("index")
            entries = entries.select("id", "key.source", "leaf", "tree", index, "size")
            entries.write.parquet((folder / "entries").path)

        source_forest, top_tree = _forests(folder, shape, num_sources, max_size or 0)
        source_forest.build(_read_entries(folder).withColumnRenamed("leaf", "digest"))
        top_tree.build(_to_top_tree_leaves(source_forest.roots(), num_sources))
        root = top_tree.roots().agg(F.max("digest")).first()[0]
        header = _ManifestHeader(
            id_col, list(columns), asdict(shape), num_sources, max_size or 0, root
        )
        folder.publish_manifest(_HEADER_NAME, asdict(header))
        return cls(folder, header)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Manifest:
        """Load the manifest at ``path``, raising ``LookupError`` if it is missing or incomplete."""
        folder = Folder(spark, str(path))
        if not folder.has_manifest(_HEADER_NAME):
            raise LookupError(f"there is no finished manifest at {path}")
        return cls(folder, _ManifestHeader(**folder.read_manifest(_HEADER_NAME)))

    @property
    def root(self) -> str | None:
        """The digest of the whole dataset."""
        return self.header.root

    def entries(self) -> DataFrame:
        """Return each recorded row's ``id``, ``source``, ``leaf`` and address in the log."""
        return _read_entries(self.folder)

    def log(self) -> DataFrame:
        """Return the append log of every source's ``tree``. Trees are numbered in source order."""
        return self._forests[0].log()

    def proofs(self, entries: DataFrame | None = None) -> DataFrame:
        """Add ``subroot``, ``proof`` and ``root`` to ``entries`` (default: all :meth:`entries`).

        :func:`fold_proof` checks a proof without the manifest. Only the log blocks that contain the
        entries are shuffled.
        """
        entries = self.entries() if entries is None else entries
        source_forest, top_tree = self._forests
        subroots = source_forest.roots().join(
            entries.select("tree").distinct(), "tree", "semi"
        )
        subroots = _to_top_tree_leaves(subroots, self.header.sources)
        root_proof = (
            subroots.select("tree")
            .distinct()
            .withColumn("proof", F.array().cast(PROOF_SCHEMA))
        )
        subroot_proofs = top_tree.proofs(subroots, root_proof).select(
            "index", "digest", "proof"
        )
        proofs_df = source_forest.proofs(
            entries, written(subroot_proofs.toDF("tree", "subroot", "proof"))
        )
        return proofs_df.withColumn("root", F.lit(self.root).cast("string"))

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify every entry against the current dataset ``docs``.

        Returns :meth:`proofs` plus ``found_leaf`` (the current row digest), ``folded_root`` (the
        root computed from it) and ``verified`` (whether that matches the manifest root). If several
        rows have an entry's id, an unchanged row is preferred, then the one with the smallest
        digest. If no row matches, both digests are null.
        """
        key = F.struct("id").alias("key")
        leaf = F.col("leaf")
        address_cols = ["tree", "index"]
        with scratch_tables(docs.sparkSession) as materialize:
            current_leaves = materialize(self._leaves_of(docs))
            digest_lookup = current_leaves.select(leaf, leaf.alias("intact")).distinct()
            id_lookup = current_leaves.groupBy(key).agg(F.min(leaf).alias("least"))
            entries = self.entries().select("*", key)
            for lookup, join_key in ((digest_lookup, "leaf"), (id_lookup, "key")):
                entries = join_lookup(
                    entries,
                    lookup,
                    [join_key],
                    address_cols,
                    "left",
                    _ENTRIES_PER_SLICE,
                )
            entries = entries.withColumn("found_leaf", F.coalesce("intact", "least"))
            entries = written(entries.drop("key", "intact", "least"))
        computed_root = fold_proof(F.col("found_leaf"), F.col("proof"))
        proofs_df = self.proofs(entries).withColumn("folded_root", computed_root)
        return proofs_df.withColumn(
            "verified", F.col("folded_root").eqNullSafe(F.col("root"))
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the ``id`` and ``leaf`` of new, modified or extra duplicate rows in ``docs``."""
        return self._leaves_of(docs).exceptAll(self.entries().select("id", "leaf"))

    @property
    def _forests(self) -> tuple[MerkleForest, MerkleForest]:
        shape = Postorder(**self.header.shape)
        return _forests(
            self.folder, shape, self.header.sources, self.header.largest_source
        )

    def _leaves_of(self, docs: DataFrame) -> DataFrame:
        digest = row_digest(self.header.columns)
        return docs.select(
            F.col(quoted(self.header.id_col)).alias("id"), digest.alias("leaf")
        )


def _forests(
    folder: Folder, shape: Postorder, num_sources: int, max_size: int
) -> tuple[MerkleForest, MerkleForest]:
    return MerkleForest(folder / "sources", shape, max_size), MerkleForest(
        folder / "top", shape, num_sources
    )


def _read_entries(folder: Folder) -> DataFrame:
    return folder.spark.read.parquet((folder / "entries").path)


def _to_top_tree_leaves(subroots: DataFrame, num_sources: int) -> DataFrame:
    tree, size = (F.lit(value).cast("bigint") for value in (0, num_sources))
    return subroots.withColumnRenamed("tree", "index").withColumns(
        {"tree": tree, "size": size}
    )
