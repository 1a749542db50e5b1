"""Exact near-duplicate detection for embeddings, using tiles ordered by principal components."""

from tablecast.llm.cosine_dedup.dedup import near_duplicate_vectors

__all__ = ["near_duplicate_vectors"]
