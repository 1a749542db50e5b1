"""Per-document steps of seed-and-extend matching.

Anchors are selected by winnowing (Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for
Document Fingerprinting", 2003): each window of ``min_words`` words selects its n-gram of
``anchor_words`` words with the smallest hash. Identical windows select the same anchor at the same
offset, so every sufficiently long repeat contains a seed.

A text that repeats a short phrase produces a new anchor for every repetition. Identical runs within
a document are therefore deduplicated: only the first is matched, and its result is applied to all
identical windows at the end.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablecast.llm import arrays
from tablecast.llm.batches import sliced_udf
from tablecast.llm.substrings.runs import RUN_FIELDS, Runs, extend
from tablecast.llm.words import TokenizedBatch

_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"

# A winnowing key packs the high 32 bits of a hash above the position, so ties go to the leftmost.
_POSITION_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class RepeatMatcher:
    """Matches repeats of at least ``min_words`` words. Positions are zero-based word offsets.

    The other fields affect performance only. Shorter anchors mean fewer anchors, but more of them
    are shared by chance. Source text is sent to matching documents in blocks of ``block_words``,
    and each task processes about ``slice_runs`` of the runs that a source leaves open (unresolved).
    """

    min_words: int = 50
    anchor_words: int = 20
    block_words: int = 256
    slice_runs: int = 4_096

    def __post_init__(self) -> None:
        if min(self.anchor_words, self.flank, self.block_words, self.slice_runs) < 1:
            raise ValueError(
                "all sizes must be positive, and anchor_words less than min_words"
            )

    @property
    def flank(self) -> int:
        """Maximum number of words a window can extend beyond either end of its anchor."""
        return self.min_words - self.anchor_words

    def anchors(self, text: Column) -> Column:
        """Return the hash and position of each winnowed anchor in ``text``."""
        return sliced_udf(
            self._anchors, "array<struct<anchor: bigint, position: bigint>>"
        )(text)

    def locate(self, position: Column) -> tuple[Column, Column]:
        """Return the block containing ``position`` and its offset within that block's excerpt."""
        block = F.floor(position / self.block_words)
        return block, position - F.greatest(
            block * self.block_words - self.flank, F.lit(0)
        )

    def excerpts(self, text: Column, blocks: Column) -> Column:
        """For each block, extract the text covering all windows whose anchor can start in it."""
        return_type = "array<struct<block: bigint, excerpt: binary>>"
        return sliced_udf(self._excerpts, return_type)(text, blocks)

    def extend(self, text: Column, sources: Column) -> Column:
        """Extend each seed of ``text`` in both directions against its source's excerpt.

        Each entry of ``sources`` has an ``excerpt``, whether it is from an ``earlier`` document,
        and its ``seeds`` as ``position`` (in the text) and ``place`` (in the excerpt). Returns the
        ``spans`` of matches that reach the length threshold, and the ``open`` runs of windows that
        differ from their seed's source.
        """
        return_type = f"spans {_SPANS_SCHEMA}, open array<struct<{RUN_FIELDS}>>"
        return sliced_udf(self._extend, return_type)(text, sources)

    def cut(self, text: Column, spans: Column) -> Column:
        """Remove each window of ``text`` equal to one in ``spans``, with its trailing whitespace.

        Returns the remaining ``text``, ``n_words``, ``n_removed`` and the maximal ``spans``.
        """
        return_type = (
            f"text string, n_words bigint, n_removed bigint, spans {_SPANS_SCHEMA}"
        )
        return sliced_udf(self._cut, return_type)(text, spans)

    def _winnow(self, words: TokenizedBatch) -> Runs:
        """Group windows into runs by selected anchor, and deduplicate the runs within each text."""
        hashes, (windows, _) = words.hashes(), words.windows(self.min_words)
        anchors = arrays.rolling_hashes(hashes, self.anchor_words)
        keys = anchors & ~_POSITION_MASK | np.arange(len(anchors), dtype=np.uint64)
        min_keys = arrays.sliding_reduce(keys, self.flank + 1, np.minimum)[windows]
        is_run_start = arrays.run_start_mask(min_keys)
        seeds = (min_keys[is_run_start] & _POSITION_MASK).view(np.int64)
        starts = windows[is_run_start]
        ends = windows[np.roll(is_run_start, -1)] + self.min_words

        text_ids = words.offsets.searchsorted(starts, "right")
        run_hashes = (text_ids << 32 | ends - starts).view(np.uint64)
        for offset in range(0, self.min_words + self.flank, self.anchor_words):
            chunk_hashes = anchors[
                np.minimum(starts + offset, ends - self.anchor_words)
            ]
            run_hashes = arrays.mix64(
                run_hashes * arrays.HASH_MULTIPLIER + chunk_hashes
            )
        runs = Runs(hashes, anchors[seeds].view(np.int64), seeds, starts, ends)
        return runs[~pd.Index(run_hashes).duplicated()]

    def _anchors(self, texts: pa.Array) -> pa.Array:
        words = TokenizedBatch.of(texts)
        runs = self._winnow(words)
        offsets, positions = _split_indices_by_text(words, runs.seeds)
        return arrays.to_list_array(
            arrays.to_struct_array(anchor=runs.anchors, position=positions), offsets
        )

    def _excerpts(self, texts: pa.Array, blocks: pa.Array) -> pa.Array:
        words = TokenizedBatch.of(texts)
        offsets = arrays.list_offsets(blocks)
        block_ids = blocks.flatten().to_numpy()
        text_idx = arrays.row_indices(offsets)
        starts = words.offsets[text_idx] + block_ids * self.block_words
        first = np.maximum(starts - self.flank, words.offsets[text_idx])
        last = (
            np.minimum(
                starts + self.block_words + self.min_words, words.offsets[text_idx + 1]
            )
            - 1
        )
        chunks = [
            words.data[a:b].tobytes()
            for a, b in zip(words.starts[first], words.ends[last])
        ]
        excerpts = arrays.to_struct_array(
            block=block_ids, excerpt=pa.array(chunks, pa.binary())
        )
        return arrays.to_list_array(excerpts, offsets)

    def _extend(self, texts: pa.Array, sources: pa.Array) -> pa.Array:
        words = TokenizedBatch.of(texts)
        excerpts = sources.flatten()
        excerpt_idx = arrays.row_indices(arrays.list_offsets(excerpts.field("seeds")))
        text_idx = arrays.row_indices(arrays.list_offsets(sources))[excerpt_idx]
        text_pos, excerpt_pos = (
            field.to_numpy() for field in excerpts.field("seeds").flatten().flatten()
        )
        runs = self._winnow(words)
        runs = runs[np.searchsorted(runs.seeds, words.offsets[text_idx] + text_pos)]

        source_words = TokenizedBatch.of(excerpts.field("excerpt"))
        source_starts = source_words.offsets[excerpt_idx]
        source_ends = source_words.offsets[excerpt_idx + 1]
        source_runs = Runs(
            source_words.hashes(),
            runs.anchors,
            source_starts + excerpt_pos,
            source_starts,
            source_ends,
        )
        starts, ends, open_runs, parents = extend(runs, source_runs, self.min_words)

        is_repeat = np.asarray(excerpts.field("earlier"))[excerpt_idx] & (
            ends - starts >= self.min_words
        )
        packed = arrays.to_struct_array(
            **open_runs.packed(open_runs.starts - words.offsets[text_idx[parents]])
        )
        # Merge matches only where their windows are adjacent, so each window of a span is a repeat.
        span_starts, window_limits = _merge_spans(
            words, starts[is_repeat], ends[is_repeat] - self.min_words + 1
        )
        return arrays.to_struct_array(
            spans=_to_span_lists(
                words, span_starts, window_limits + self.min_words - 1
            ),
            open=arrays.to_list_array(
                packed, np.searchsorted(text_idx[parents], np.arange(len(texts) + 1))
            ),
        )

    def _cut(self, texts: pa.Array, spans: pa.Array) -> pa.Array:
        words = TokenizedBatch.of(texts)
        text_starts = words.offsets[arrays.row_indices(arrays.list_offsets(spans))]
        starts, ends = (
            text_starts + bound.to_numpy() for bound in spans.flatten().flatten()
        )
        if len(starts):
            windows, window_offsets = words.windows(self.min_words)
            is_matched = arrays.range_mask(
                len(words), starts, ends - self.min_words + 1
            )[windows]
            window_hashes = arrays.rolling_hashes(words.hashes(), self.min_words)[
                windows
            ]
            window_hashes += arrays.row_indices(window_offsets).view(np.uint64)
            starts = windows[pd.Index(window_hashes).isin(window_hashes[is_matched])]
        return _remove_spans(
            texts, words, *_merge_spans(words, starts, starts + self.min_words)
        )


def _remove_spans(
    texts: pa.Array, words: TokenizedBatch, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    offsets = np.searchsorted(starts, words.offsets)

    byte_starts = words.starts[starts]
    next_word_starts = np.append(words.starts, len(words.data))[ends]
    byte_ends = np.minimum(
        next_word_starts, words.bounds[arrays.row_indices(offsets) + 1]
    )
    retained_chunks = [
        words.data[a:b]
        for a, b in zip([0, *byte_ends], [*byte_starts, len(words.data)])
    ]
    bounds = words.bounds - arrays.lengths_to_offsets(byte_ends - byte_starts)[offsets]
    remaining = arrays.from_utf8_bytes(np.concatenate(retained_chunks), bounds)
    return arrays.to_struct_array(
        text=pc.if_else(texts.is_valid(), remaining, None),
        n_words=words.counts,
        n_removed=arrays.reduce_rows(ends - starts, offsets),
        spans=_to_span_lists(words, starts, ends),
    )


def _merge_spans(
    words: TokenizedBatch, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent word ranges within each text."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_span_start = arrays.run_start_mask(
        np.searchsorted(words.offsets, starts, "right")
    )
    is_span_start[1:] |= starts[1:] > max_ends[:-1]
    return starts[is_span_start], max_ends[np.roll(is_span_start, -1)]


def _split_indices_by_text(
    words: TokenizedBatch, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group ascending word ``indices`` by text, returning list offsets and per-text positions."""
    offsets = np.searchsorted(indices, words.offsets)
    return offsets, indices - words.offsets[arrays.row_indices(offsets)]


def _to_span_lists(
    words: TokenizedBatch, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    offsets, positions = _split_indices_by_text(words, starts)
    spans = arrays.to_struct_array(start=positions, end=positions + ends - starts)
    return arrays.to_list_array(spans, offsets)
