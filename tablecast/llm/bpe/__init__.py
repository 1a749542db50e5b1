"""Byte-level BPE encoding and decoding, run as DuckDB queries within each Spark partition."""

from tablecast.llm.bpe.codec import SPLIT_PATTERN
from tablecast.llm.bpe.encoding import BytePairEncoding

__all__ = ["SPLIT_PATTERN", "BytePairEncoding"]
