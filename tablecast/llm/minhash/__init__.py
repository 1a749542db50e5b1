"""Near-duplicate detection using one-permutation MinHash, verified against full shingle sets."""

from tablecast.llm.minhash.dedup import drop_near_duplicates, near_duplicates
from tablecast.llm.minhash.sketches import MinHash

__all__ = ["MinHash", "drop_near_duplicates", "near_duplicates"]
