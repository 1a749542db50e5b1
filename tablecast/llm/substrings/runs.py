"""Extend runs of windows against a source and regroup the windows left open (unresolved).

A run is a sequence of consecutive windows that selected the same anchor occurrence. Two windows
that differ from the source can be equal only if their first mismatch has the same offset and word.
That word is therefore added to the anchor, and a new source is selected among the runs that share
the extended anchor. An anchor cannot be longer than its windows, which bounds the number of rounds.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tablecast.llm import arrays

# Schema of a serialized run: its anchor, the position of its first word, the anchor's word offset
# from that position, and the hashes of its words.
RUN_FIELDS = "anchor bigint, start bigint, seed bigint, words binary"

_HASH_BYTES = 8


@dataclass(frozen=True)
class Runs:
    """Run ``i`` is ``hashes[starts[i]:ends[i]]``, and its anchor begins at ``seeds[i]``."""

    hashes: np.ndarray
    anchors: np.ndarray
    seeds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def unpacked(cls, runs: pa.StructArray) -> Runs:
        """Deserialize runs produced by :meth:`packed`."""
        data, bounds = arrays.to_utf8_bytes(runs.field("words"))
        starts = bounds[:-1] // _HASH_BYTES
        ends = bounds[1:] // _HASH_BYTES
        anchors = runs.field("anchor").to_numpy()
        seeds = starts + runs.field("seed").to_numpy()
        return cls(
            np.frombuffer(data.tobytes(), np.uint64), anchors, seeds, starts, ends
        )

    def __getitem__(self, rows: np.ndarray) -> Runs:
        fields = self.anchors, self.seeds, self.starts, self.ends
        return Runs(self.hashes, *(field[rows] for field in fields))

    def packed(self, positions: np.ndarray) -> dict[str, np.ndarray | pa.Array]:
        """Serialize to :data:`RUN_FIELDS`, given the start ``positions`` within each document."""
        offsets = arrays.lengths_to_offsets(self.ends - self.starts)
        hashes = self.hashes[
            self.starts[arrays.row_indices(offsets)] + arrays.positions_in_row(offsets)
        ]
        words = arrays.from_utf8_bytes(
            hashes.view(np.uint8), offsets * _HASH_BYTES
        ).view(pa.binary())
        seed_offsets = self.seeds - self.starts
        return {
            "anchor": self.anchors,
            "start": positions,
            "seed": seed_offsets,
            "words": words,
        }


class Extension(NamedTuple):
    """Each run's matched range, plus the ``open`` runs split from the runs at ``parents``."""

    starts: np.ndarray
    ends: np.ndarray
    open: Runs
    parents: np.ndarray


def extend(runs: Runs, sources: Runs, width: int) -> Extension:
    """Match each run against its source outward from its anchor, using ``width``-word windows."""
    seeds, source_seeds = runs.seeds, sources.seeds
    max_left = np.minimum(seeds - runs.starts, source_seeds - sources.starts)
    max_right = np.minimum(runs.ends - seeds, sources.ends - source_seeds)
    starts = seeds - _match_lengths(
        runs.hashes, sources.hashes, seeds - 1, source_seeds - 1, max_left, step=-1
    )
    ends = seeds + _match_lengths(
        runs.hashes, sources.hashes, seeds, source_seeds, max_right, step=1
    )

    # Column 0: windows with the word before the match. Column 1: other windows with the word after.
    open_starts = np.column_stack([runs.starts, np.maximum(starts, ends + 1 - width)])
    open_ends = np.column_stack([np.minimum(runs.ends, starts - 1 + width), runs.ends])
    is_open = open_ends - open_starts >= width
    parents = np.nonzero(is_open)[0]
    mismatch_pos = np.column_stack([starts - 1, ends])[is_open]
    offset_hashes = arrays.mix64(
        (runs.anchors[parents] + mismatch_pos - seeds[parents]).view(np.uint64)
    )
    anchors = arrays.mix64(offset_hashes + runs.hashes[mismatch_pos]).view(np.int64)
    open_runs = Runs(
        runs.hashes, anchors, seeds[parents], open_starts[is_open], open_ends[is_open]
    )
    return Extension(starts, ends, open_runs, parents)


def settle(groups: pa.Array, are_whole: pa.Array, width: int) -> dict:
    """Extend each group's runs, which must be sorted by ``doc``, against the group's first run.

    A complete group selects new sources until no runs are open; a slice of a group cannot. Returns
    a row with ``end`` set for each repeat of an earlier document, and a row with a null ``end`` for
    each open run.
    """
    members = groups.flatten()
    group_ids = arrays.row_indices(arrays.list_offsets(groups))
    are_whole = np.asarray(are_whole)
    docs = members.field("doc")
    runs = Runs.unpacked(members)
    doc_codes = docs.field("id").dictionary_encode().indices.to_numpy()
    shift = members.field("start").to_numpy() - runs.starts

    member_idx, tables = np.arange(len(members)), []
    while len(member_idx):
        order = np.lexsort((member_idx, runs.anchors, group_ids[member_idx]))
        is_source = arrays.run_start_mask(
            group_ids[member_idx[order]], runs.anchors[order]
        )
        sources = order[is_source][np.cumsum(is_source)[~is_source] - 1]
        targets = order[~is_source]
        starts, ends, open_runs, parents = extend(runs[targets], runs[sources], width)

        is_repeat = (ends - starts >= width) & (
            doc_codes[member_idx[sources]] != doc_codes[member_idx[targets]]
        )
        member_idx = member_idx[targets]
        repeat_idx = member_idx[is_repeat]
        spans = {
            "start": starts[is_repeat] + shift[repeat_idx],
            "end": ends[is_repeat] + shift[repeat_idx],
        }
        tables.append(pa.table({"doc": docs.take(repeat_idx), **spans}))

        in_whole_group = are_whole[group_ids[member_idx[parents]]]
        deferred_runs = open_runs[~in_whole_group]
        deferred_idx = member_idx[parents[~in_whole_group]]
        packed = deferred_runs.packed(deferred_runs.starts + shift[deferred_idx])
        tables.append(pa.table({"doc": docs.take(deferred_idx), **packed}))
        runs = open_runs[in_whole_group]
        member_idx = member_idx[parents[in_whole_group]]
    result = pa.concat_tables(tables, promote_options="default")
    return {name: result[name].combine_chunks() for name in ("doc", "end", *packed)}


def _match_lengths(
    hashes: np.ndarray,
    source_hashes: np.ndarray,
    starts: np.ndarray,
    source_starts: np.ndarray,
    max_lengths: np.ndarray,
    step: int,
) -> np.ndarray:
    """Count consecutive matching words from each pair of start positions, up to ``max_lengths``."""
    lengths = np.zeros(len(starts), np.int64)
    active = np.flatnonzero(max_lengths > 0)
    while len(active):
        shift = step * lengths[active]
        active = active[
            hashes[starts[active] + shift]
            == source_hashes[source_starts[active] + shift]
        ]
        lengths[active] += 1
        active = active[lengths[active] < max_lengths[active]]
    return lengths
