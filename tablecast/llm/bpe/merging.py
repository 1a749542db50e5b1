"""BPE merging implemented as a recursive SQL query.

Each word starts as one row per byte. Every iteration joins the rows to the merge table and merges
each word's leftmost lowest-rank pair, until no mergeable pairs remain.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from itertools import accumulate, pairwise

import duckdb
import numpy as np
import pyarrow as pa

from tablecast.llm import arrays

ID_TYPE = np.dtype("<i4")

# A token spans the byte range [position, stop). Each row stores the next token's id, which avoids a
# sort per iteration: the pair's right row becomes the merged token and its left row is dropped.
MERGE_TO_FIXPOINT = """
WITH RECURSIVE tokens (word, position, stop, id, next_id, done) AS (
    SELECT word, position, position + 1, id, next_id, false FROM word_bytes
    UNION ALL (
        WITH chosen AS (
            SELECT word,
                min(rank) AS merged_id,
                arg_min(position, rank::BIGINT << 32 | position) AS left_position,
                arg_min(stop, rank::BIGINT << 32 | position) AS right_position
            FROM tokens JOIN merges ON id = left_id AND next_id = right_id
            WHERE NOT done
            GROUP BY word
        )
        SELECT word,
            if(position = right_position, left_position, position),
            stop,
            if(position = right_position, merged_id, id),
            if(stop = left_position, merged_id, next_id),
            merged_id IS NULL
        FROM tokens LEFT JOIN chosen USING (word)
        WHERE NOT done AND position IS DISTINCT FROM left_position
    )
)
SELECT word, id FROM tokens WHERE done ORDER BY word, position
"""

# Merging is quadratic in word length, so longer words are merged in overlapping windows.
_WINDOW_BYTES = 72
_WINDOW_STRIDE = 48

# Approximate number of input bytes per query, which bounds memory usage.
_QUERY_BYTES = 2**17


class WordMerger:
    """Encodes words as token ids, packed as :data:`ID_TYPE`."""

    def __init__(
        self,
        ranks: dict[bytes, int],
        merges: pa.Table,
        database: duckdb.DuckDBPyConnection,
    ) -> None:
        self._ranks = ranks
        self._widths = {rank: len(token) for token, rank in ranks.items()}
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], ID_TYPE
        )
        self._database = database
        database.from_arrow(merges).create("merges")

    def encode(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """Map each word to its packed token ids. Words already in the vocabulary skip merging."""
        ids_by_word, segments, long_words = {}, set(), []
        for word in words:
            if word in self._ranks:
                ids_by_word[word] = self._ranks[word].to_bytes(
                    ID_TYPE.itemsize, "little"
                )
            elif len(word) <= _WINDOW_BYTES:
                segments.add(word)
            else:
                long_words.append(word)
                segments.update(
                    word[start:stop] for start, stop in _split_into_windows(word)
                )
        ids_by_segment = self._merge(list(segments))
        ids_by_word.update(
            (word, self._spliced(word, ids_by_segment)) for word in long_words
        )
        return ids_by_segment | ids_by_word

    def _merge(self, words: list[bytes]) -> dict[bytes, bytes]:
        ids_by_word = {}
        batch_ids = (
            arrays.lengths_to_offsets([len(word) for word in words])[:-1]
            // _QUERY_BYTES
        )
        for start, stop in pairwise(
            [*np.flatnonzero(arrays.run_start_mask(batch_ids)), len(words)]
        ):
            ids_by_word.update(zip(words[start:stop], self._query(words[start:stop])))
        return ids_by_word

    def _query(self, words: list[bytes]) -> list[bytes]:
        data, offsets = arrays.to_utf8_bytes(pa.array(words, pa.binary()))
        columns = {
            "word": arrays.row_indices(offsets).astype(np.int32),
            "position": arrays.positions_in_row(offsets).astype(np.int32),
            "id": self._byte_ids[data],
            "next_id": self._byte_ids[np.roll(data, -1)],
        }
        columns["next_id"][offsets[1:] - 1] = -1
        self._database.register("word_bytes", pa.table(columns))
        word_indices, ids = self._database.sql(MERGE_TO_FIXPOINT).to_arrow_table()
        packed_ids = ids.to_numpy().astype(ID_TYPE).tobytes()
        bounds = ID_TYPE.itemsize * word_indices.to_numpy().searchsorted(
            np.arange(len(words) + 1)
        )
        return [packed_ids[start:stop] for start, stop in pairwise(bounds.tolist())]

    def _spliced(self, word: bytes, ids_by_segment: dict[bytes, bytes]) -> bytes:
        """Encode a long word by splicing its windows where they share a token at the same offset.

        The result is exact: a token sequence is a word's encoding if and only if every adjacent
        pair is the encoding of its own bytes, and every adjacent pair here comes from one window.
        A window with no shared token is re-merged from progressively earlier token boundaries.
        """
        ids: list[int] = []
        bounds = [0]
        for start, stop in _split_into_windows(word):
            while True:
                segment = word[start:stop]
                if segment not in ids_by_segment:
                    ids_by_segment.update(self._merge([segment]))
                window_ids = np.frombuffer(ids_by_segment[segment], ID_TYPE).tolist()
                window_bounds = list(
                    accumulate(map(self._widths.get, window_ids), initial=start)
                )
                shared = (
                    _find_first_shared_token(bounds, window_bounds) if start else (0, 0)
                )
                if shared:
                    break
                aligned_start = bounds[bisect_right(bounds, start) - 1]
                earlier_start = bounds[
                    bisect_right(bounds, max(2 * start - stop, 0)) - 1
                ]
                start = aligned_start if aligned_start < start else earlier_start
            ids[shared[0] :], bounds[shared[0] :] = (
                window_ids[shared[1] :],
                window_bounds[shared[1] :],
            )
        return np.array(ids, ID_TYPE).tobytes()


def _split_into_windows(word: bytes) -> list[tuple[int, int]]:
    start_limit = len(word) - _WINDOW_BYTES + _WINDOW_STRIDE
    return [
        (start, start + _WINDOW_BYTES)
        for start in range(0, start_limit, _WINDOW_STRIDE)
    ]


def _find_first_shared_token(
    bounds: list[int], other_bounds: list[int]
) -> tuple[int, int] | None:
    """Return the indices of the first token span common to both boundary lists, or ``None``."""
    for other_index, span in enumerate(pairwise(other_bounds)):
        index = bisect_left(bounds, span[0])
        if tuple(bounds[index : index + 2]) == span:
            return index, other_index
    return None
