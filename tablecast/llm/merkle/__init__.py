"""Merkle manifests: a root hash for a whole dataset and a compact inclusion proof for each row."""

from tablecast.llm.merkle.manifest import Manifest, fold_proof, row_digest
from tablecast.llm.merkle.postorder import Postorder

__all__ = ["Manifest", "Postorder", "fold_proof", "row_digest"]
