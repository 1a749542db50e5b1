"""Shingling, MinHash signatures and LSH banding.

A signature hashes each shingle once and keeps the minimum hash in each bin (Li, Owen and Zhang,
"One Permutation Hashing", 2012). An empty bin copies the first non-empty bin in its own random probe
sequence (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from tablecast.llm import arrays
from tablecast.llm.batches import sliced_udf
from tablecast.llm.words import TokenizedBatch


@dataclass(frozen=True)
class MinHash:
    """Splits texts into shingles of ``shingle_words`` words and hashes them to ``bands`` LSH keys.

    Sets with similarity ``s`` share no bucket with probability ``(1 - s**band_rows)**bands``. With
    the defaults, that is 3e-6 at 0.8 and below 1e-12 at 0.9.
    """

    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.band_rows) < 1:
            raise ValueError("shingle_words, bands and band_rows must be at least 1")

    def shingles(self, text: Column) -> Column:
        """Return the distinct shingles of ``text`` as 64-bit hashes, after ASCII lowercasing.

        A text shorter than ``shingle_words`` yields one shingle, or none if it has no words.
        """

        def compute_shingles(texts: pa.Array) -> pa.Array:
            shingles, offsets = self.shingle_sets(texts)
            return arrays.to_list_array(shingles.view(np.int64), offsets)

        return sliced_udf(compute_shingles, "array<bigint>")(text)

    def sketch(self, text: Column) -> Column:
        """Return a struct of the full shingle set's ``size``, 128-bit ``digest`` and ``buckets``."""
        return sliced_udf(
            self._sketch, "size bigint, digest binary, buckets array<bigint>"
        )(text)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text, and their offsets."""
        words = TokenizedBatch.of(pc.ascii_lower(texts))
        hashes = words.hashes()

        # Zero-pad short texts to the length of one shingle.
        padding = np.where(
            words.counts > 0, np.maximum(self.shingle_words - words.counts, 0), 0
        )
        hashes = np.insert(hashes, np.repeat(words.offsets[1:], padding), 0)
        shingle_counts = np.maximum(words.counts + padding - self.shingle_words + 1, 0)
        offsets = arrays.lengths_to_offsets(shingle_counts)
        text_starts = arrays.lengths_to_offsets(words.counts + padding)[:-1]
        shingle_starts = np.repeat(
            text_starts, shingle_counts
        ) + arrays.positions_in_row(offsets)
        shingles = arrays.rolling_hashes(hashes, self.shingle_words)[shingle_starts]

        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        unique_indices = np.flatnonzero(
            arrays.run_start_mask(shingles, arrays.row_indices(offsets))
        )
        return shingles[unique_indices], np.searchsorted(unique_indices, offsets)

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one densified signature per sorted set. Empty sets get an all-zero signature."""
        n_bins = self.bands * self.band_rows
        bins = ((shingles >> 32) * np.uint64(n_bins) >> 32).view(np.int64)
        flat_bins = arrays.row_indices(offsets) * n_bins + bins
        min_indices = np.flatnonzero(arrays.run_start_mask(flat_bins))
        signatures = np.zeros((len(offsets) - 1, n_bins), np.uint64)
        is_filled = np.zeros(signatures.shape, bool)
        signatures.put(flat_bins[min_indices], shingles[min_indices])
        is_filled.put(flat_bins[min_indices], True)

        rows, empty_bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
        probe_hashes = np.arange(n_bins, dtype=np.uint64)
        while len(rows):
            probe_hashes = arrays.mix64(probe_hashes + arrays.HASH_MULTIPLIER)
            source_bins = (probe_hashes % np.uint64(n_bins)).view(np.int64)[empty_bins]
            found = is_filled[rows, source_bins]
            signatures[rows[found], empty_bins[found]] = signatures[
                rows[found], source_bins[found]
            ]
            rows = rows[~found]
            empty_bins = empty_bins[~found]
        return signatures

    def _sketch(self, texts: pa.Array) -> pa.Array:
        shingles, offsets = self.shingle_sets(texts)
        bands = self.signatures(shingles, offsets).reshape(
            len(texts), self.band_rows, self.bands
        )
        buckets = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.band_rows):
            buckets = arrays.mix64(buckets * arrays.HASH_MULTIPLIER + bands[:, row])
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        return arrays.to_struct_array(
            size=np.diff(offsets),
            digest=pa.array(digests, pa.binary()),
            buckets=arrays.to_list_array(
                buckets.view(np.int64).ravel(), np.arange(len(offsets)) * self.bands
            ),
        )
