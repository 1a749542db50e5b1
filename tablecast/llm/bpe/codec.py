"""Per-partition BPE encoding and decoding."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tablecast.llm import arrays
from tablecast.llm.bpe.merging import ID_TYPE, WordMerger

# The pre-tokenization pattern that published byte-level vocabularies use to split text into words.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

DECODE_IN_ORDER = """
SELECT text, list(bytes ORDER BY position) AS tokens
FROM text_ids LEFT JOIN vocabulary USING (id)
GROUP BY text
"""

# A partition's cache is cleared once the cached chunks exceed this many bytes.
_MAX_CACHE_BYTES = 2**22


class Codec:
    """BPE codec for one partition, with a DuckDB connection and a cache of token ids per chunk."""

    def __init__(
        self,
        ranks: dict[bytes, int],
        merges: pa.Table,
        database: duckdb.DuckDBPyConnection,
    ) -> None:
        self._merger = WordMerger(ranks, merges, database)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._known: dict[bytes, bytes] = {}
        self._remembered = 0
        self._database = database
        vocabulary = {"id": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}
        database.from_arrow(pa.table(vocabulary)).create("vocabulary")

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        data, text_offsets = arrays.to_utf8_bytes(texts)
        chunk_offsets = _find_chunk_boundaries(data, text_offsets)
        chunks = (
            arrays.from_utf8_bytes(data, chunk_offsets)
            .view(pa.binary())
            .dictionary_encode()
        )
        distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(distinct_chunks)
        packed_ids = pa.array(
            [self._known[chunk] for chunk in distinct_chunks], pa.binary()
        )
        ids, offsets = arrays.to_utf8_bytes(packed_ids.take(chunks.indices))
        offsets = offsets[chunk_offsets.searchsorted(text_offsets)] // ID_TYPE.itemsize
        return arrays.to_list_array(ids.view(ID_TYPE), offsets)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if any id is out of vocabulary."""
        offsets = arrays.list_offsets(ids)
        columns = {
            "text": arrays.row_indices(offsets).astype(np.int32),
            "position": arrays.positions_in_row(offsets).astype(np.int32),
            "id": ids.flatten(),
        }
        self._database.register("text_ids", pa.table(columns))
        text_indices, tokens = self._database.sql(DECODE_IN_ORDER).to_arrow_table()
        decoded = dict(
            zip(text_indices.to_pylist(), pc.binary_join(tokens, b"").to_pylist())
        )
        return pa.array(
            [decoded.get(index, b"") for index in range(len(ids))], pa.binary()
        )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Return a struct of each text's packed ``ids`` and the bytes ``decoded`` from them."""
        ids = self.encode(texts)
        packed = [
            text_ids.values.to_numpy().astype(ID_TYPE).tobytes() for text_ids in ids
        ]
        return arrays.to_struct_array(
            ids=pa.array(packed, pa.binary()), decoded=self.decode(ids)
        )

    def _learn(self, chunks: list[bytes]) -> None:
        """Encode and cache any uncached ``chunks``. Each word is also cached as its own chunk."""
        if self._remembered > _MAX_CACHE_BYTES:
            self._known, self._remembered = {}, 0
        cache = self._known
        uncached = [chunk for chunk in chunks if chunk not in cache]
        splits = [
            [word.encode() for word in self._split(chunk.decode())]
            for chunk in uncached
        ]
        new_words = {word for split in splits for word in split if word not in cache}
        ids_by_word = self._merger.encode(new_words)
        cache.update((word, ids_by_word[word]) for word in new_words)
        cache.update(
            (chunk, b"".join(map(cache.get, split)))
            for chunk, split in zip(uncached, splits)
        )
        self._remembered += sum(map(len, uncached))


def _find_chunk_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which texts can be chunked without affecting pre-tokenization.

    It is safe to split before any space adjacent to a visible ASCII character. The resulting chunks
    repeat often enough that the regex only has to run on a small fraction of the text.
    """
    is_visible = np.pad((data > 0x20) & (data < 0x7F), 1)
    is_boundary = np.append((data == 0x20) & (is_visible[:-2] | is_visible[2:]), True)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
