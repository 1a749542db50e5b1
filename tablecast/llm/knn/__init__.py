"""Exact top-k inner product search, implemented as a Voronoi kNN join."""

from tablecast.llm.knn.join import top_k_join

__all__ = ["top_k_join"]
