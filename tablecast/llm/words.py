"""ASCII whitespace tokenization for the deduplication and packing operators."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tablecast.llm.arrays import (
    HASH_MULTIPLIER,
    mix64,
    lengths_to_offsets,
    row_indices,
    positions_in_row,
    reduce_rows,
    to_utf8_bytes,
)
from tablecast.llm.batches import sliced_udf, sanitize_text

_CHUNK_BYTES = 8
_CHUNK_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(_CHUNK_BYTES + 1)], np.uint64
)


@dataclass(frozen=True)
class TokenizedBatch:
    """Word boundaries for a batch of texts.

    ``bounds`` holds each text's byte offset into ``data``, and ``offsets`` holds its word offset.
    Word ``i`` is ``data[starts[i]:ends[i]]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedBatch:
        """Tokenize on ASCII whitespace (space and bytes 9 to 13). A null text has no words."""
        data, bounds = to_utf8_bytes(texts)
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        np.logical_and(is_word_byte[:-1], is_word_byte[1:], out=continues_word[1:-1])
        continues_word[bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(data, bounds, starts, ends, np.searchsorted(starts, bounds))

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices of each text's ``width``-word windows, and per-text offsets."""
        counts = np.maximum(self.counts - width + 1, 0)
        offsets = lengths_to_offsets(counts)
        return (
            np.arange(offsets[-1]) + np.repeat((self.offsets - offsets)[:-1], counts),
            offsets,
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word, in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(_CHUNK_BYTES, np.uint8)])
        chunk_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def read_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return (
                chunk_view[starts]
                & _CHUNK_MASKS[np.minimum(ends - starts, _CHUNK_BYTES)]
            )

        lengths = self.ends - self.starts
        hashes = mix64(
            read_chunks(self.starts, self.ends)
            + lengths.view(np.uint64) * HASH_MULTIPLIER
        )

        long_word_idx = np.flatnonzero(lengths > _CHUNK_BYTES)
        offsets = lengths_to_offsets((lengths[long_word_idx] - 1) // _CHUNK_BYTES)
        word_idx = long_word_idx[row_indices(offsets)]
        chunk_idx = positions_in_row(offsets) + 1
        tail_chunks = read_chunks(
            self.starts[word_idx] + _CHUNK_BYTES * chunk_idx, self.ends[word_idx]
        )
        hashes[long_word_idx] += reduce_rows(
            mix64(mix64(tail_chunks) + chunk_idx.view(np.uint64) * HASH_MULTIPLIER),
            offsets,
        )
        return hashes


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return sliced_udf(
        lambda texts: pa.array(TokenizedBatch.of(texts).counts), "bigint"
    )(sanitize_text(text))
