"""Count the documents that pass each subset of up to five filters, in a single scan.

Subsets are bitmasks in which bit ``f`` represents filter ``f``. Each document is encoded as a
32-bit truth table whose bit ``s`` is set if it passes subset ``s``. Counting the survivors of all
subsets is then a positional population count, done with carry-save adders (Klarqvist, Muła and
Lemire, "Efficient Computation of Positional Population Counts Using SIMD Instructions", 2021).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecast.llm import arrays
from tablecast.llm.batches import map_slices

MAX_FILTERS = 5
WORD_BITS = 2**MAX_FILTERS

# Rows are a few bytes each, so a slice may hold a whole Arrow batch.
_SLICE_SIZE = 2**24


@dataclass(frozen=True)
class SubsetSurvivors:
    """Counts of the documents in each part that pass each subset of ``filters``.

    ``table`` has one row per ``part`` and ``subset``. Its ``survivors`` array holds the total
    count, followed by one count for each of the ``labels``.
    """

    filters: tuple[str, ...]
    labels: tuple[str, ...]
    table: DataFrame

    @classmethod
    def count(
        cls,
        docs: DataFrame,
        failures: Mapping[str, Column],
        part: Column,
        labels: Mapping[str, Column] | None = None,
    ) -> SubsetSurvivors:
        """Count survivors in ``docs``. ``failures`` maps each filter name to its removal condition.

        Null conditions and labels are treated as false, and a null part as the empty string. Rows
        are not deduplicated. Other columns are ignored regardless of their names, and empty input
        produces no parts.
        """
        if not 1 <= len(failures) <= MAX_FILTERS:
            raise ValueError(
                f"a word holds 1 to {MAX_FILTERS} filters, not {len(failures)}"
            )
        labels, subset_count = dict(labels or {}), 2 ** len(failures)
        bitmasks_df = docs.select(
            F.coalesce(part.cast("string"), F.lit("")).alias("part"),
            survival_bitmask(failures.values()).alias("word"),
            F.array(F.lit(True), *map(_is_true, labels.values())).alias("carried"),
        )
        schema = "part string, subset int, survivors array<bigint>"
        counts_df = map_slices(bitmasks_df, _count_slice_survivors, schema, _SLICE_SIZE)
        sums = [F.sum(F.col("survivors")[i]) for i in range(1 + len(labels))]
        grouped = counts_df.filter(F.col("subset") < subset_count).groupBy(
            "part", "subset"
        )
        return cls(
            tuple(failures),
            tuple(labels),
            grouped.agg(F.array(*sums).alias("survivors")),
        )


def survival_bitmask(failures: Iterable[Column]) -> Column:
    """Return a bitmask of the subsets a document passes: those containing no filter it fails."""
    all_subsets = F.lit(2**WORD_BITS - 1)
    truth_tables = (
        F.when(
            fails,
            sum(1 << subset for subset in range(WORD_BITS) if not subset >> index & 1),
        )
        for index, fails in enumerate(failures)
    )
    return reduce(
        Column.bitwiseAND, (table.otherwise(all_subsets) for table in truth_tables)
    )


def positional_popcounts(
    groups: np.ndarray, words: np.ndarray, group_count: int
) -> np.ndarray:
    """Count, for each group and bit position, the 32-bit ``words`` that have that bit set.

    Carry-save adders reduce a group's words of equal weight to one word, plus carries of twice the
    weight. As a result, only one word per binary digit of the counts is unpacked into bits.
    """
    counts = np.zeros((group_count, WORD_BITS), np.int64)
    weight = 1
    while words.any():
        order = np.flatnonzero(words)
        order = order[np.argsort(groups[order], kind="stable")]
        groups, words = groups[order], words[order]
        pending_carries = [(groups[:0], words[:0])]
        while not arrays.run_start_mask(groups).all():
            groups, words, carries = _carry_save_add(groups, words)
            pending_carries.append((groups, carries))
        counts[groups] += weight * (words[:, None] >> np.arange(WORD_BITS) & 1)
        groups, words = map(np.concatenate, zip(*pending_carries))
        weight *= 2
    return counts


def _carry_save_add(groups: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, ...]:
    """Apply one carry-save adder layer within sorted ``groups``; return (groups, sums, carries)."""
    offsets = np.append(np.flatnonzero(arrays.run_start_mask(groups)), len(groups))
    input_index = arrays.positions_in_row(offsets) % 3
    adder_index = np.cumsum(input_index == 0) - 1
    a, b, c = inputs = np.zeros((3, adder_index[-1] + 1), np.uint32)
    inputs[input_index, adder_index] = words
    return groups[input_index == 0], a ^ b ^ c, a & b | (a ^ b) & c


def _count_slice_survivors(parts: pa.Array, words: pa.Array, carried: pa.Array) -> dict:
    encoded_parts = parts.dictionary_encode()
    groups = encoded_parts.indices.to_numpy()
    part_count = len(encoded_parts.dictionary)
    words = words.to_numpy().astype(np.uint32)
    label_masks = np.asarray(carried.flatten()).reshape(len(words), -1).T
    counts = np.dstack(
        [positional_popcounts(groups, words * mask, part_count) for mask in label_masks]
    )
    return {
        "part": encoded_parts.dictionary.take(np.arange(part_count).repeat(WORD_BITS)),
        "subset": np.tile(np.arange(WORD_BITS, dtype=np.int32), part_count),
        "survivors": arrays.to_list_array(
            counts.ravel(), np.arange(0, counts.size + 1, len(label_masks))
        ),
    }


def _is_true(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))
