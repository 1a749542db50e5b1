"""Text deobfuscation with a noisy channel model.

The channel lists the candidate readings of each input character: itself, a lookalike letter, a word
break, or a deletion. These candidates form a lattice, and the Viterbi algorithm finds the path that
minimises the sum of the channel cost and the character-model cost.

The lattice is split only where all paths share the same history, so splitting never changes the
best path. All segments in a batch are decoded together, one character per step.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tablecast.llm import arrays
from tablecast.llm.batches import sliced_udf, sanitize_text
from tablecast.llm.tokens import (
    TOKEN_SLICE_SIZE,
    Tokens,
    normalize_spellings,
    is_word_character,
)
from tablecast.llm.toxicity.characters import (
    WORD_BREAK,
    NGRAM_ORDER,
    CharacterModel,
    extend_histories,
    ngrams_at,
    next_history,
)

# Leetspeak symbols and the letters each can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "|": "il",
    "@": "a",
    "$": "s",
    "+": "t",
    "(": "c",
    "€": "e",
    "*": "aeiou",
}

# Cyrillic and Greek letters that resemble each Latin letter in either lower or upper case.
HOMOGLYPHS = {
    "a": "аα",
    "b": "вβ",
    "c": "с",
    "d": "ԁ",
    "e": "еε",
    "h": "нһη",
    "i": "іι",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "ην",
    "o": "оο",
    "p": "рρ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "x": "хχ",
    "y": "уυ",
}

# Channel costs, as negative log probabilities.
_LOOKALIKE_COST = 1.5
_DIGIT_AS_BREAK_COST = 2.0
_SPACING_COST = 2.5
_REPETITION_COST = 4.0

_EPSILON_SYMBOL = 0

# Prune paths that exceed the best cost by this much (about nine million times less likely).
BEAM_WIDTH = 16.0

_SEGMENT_BATCH_SIZE = 8_192

# A token whose end-of-word cost exceeds this may be the prefix of a split word.
_ABRUPT_ENDING_COST = 6.0

_AT_MOST_ONE_LETTER = r"^[^\pL\pN]*[\pL\pN]?[^\pL\pN]*$"


def deobfuscate(
    text: Column | str, model: CharacterModel, beam: float = BEAM_WIDTH
) -> Column:
    """Return the most likely decoding of the full ``text`` as lowercase, single-spaced words.

    ``Y0u 1d!ot``, ``you i d i o t`` and ``you idiooot`` all become ``you idiot`` if the model knows
    those words. Numbers and punctuation are dropped, and null text returns an empty string. An
    infinite ``beam`` makes the search exhaustive.
    """
    restore_fn = partial(restore, model=model, beam=beam)
    return sliced_udf(restore_fn, "string", TOKEN_SLICE_SIZE)(sanitize_text(text))


def restore(
    texts: pa.Array, model: CharacterModel, beam: float = BEAM_WIDTH
) -> pa.Array:
    """Deobfuscate an Arrow batch, decoding each distinct span once. See :func:`deobfuscate`."""
    spans = _merge_split_tokens(Tokens.of(texts), model)
    code_points, offsets = _terminated_code_points(spans.spellings)
    decoded = _decode(_Lattice.of(code_points, offsets), offsets, model, beam)

    output_idx = np.flatnonzero(decoded != _EPSILON_SYMBOL)
    is_break = decoded[output_idx] == WORD_BREAK
    output_idx = output_idx[~(is_break & np.roll(is_break, 1))]
    words = arrays.from_code_points(
        decoded[output_idx], np.searchsorted(output_idx, offsets)
    )
    joined = pc.binary_join(
        arrays.to_list_array(words.take(spans.indices), spans.offsets), ""
    )
    return pc.ascii_rtrim(joined, " ")


def candidate_readings(
    character: str, is_repeat: bool, is_interior: bool, has_letter_context: bool
) -> list[tuple[int, float]]:
    """Return the ``(code point, cost)`` candidates for a character, most literal first.

    For a letter, ``has_letter_context`` applies only alongside Latin letters, in which case it may
    be a homoglyph.
    """
    if is_word_character(character):
        latin_letters = [
            latin
            for latin, glyphs in HOMOGLYPHS.items()
            if has_letter_context and character in glyphs
        ]
        return [
            (ord(character), 0.0),
            *[(_EPSILON_SYMBOL, _REPETITION_COST)] * is_repeat,
            *[(ord(letter), _LOOKALIKE_COST) for letter in latin_letters],
        ]
    if not has_letter_context:
        return [(WORD_BREAK, 0.0)]
    return [
        (WORD_BREAK, _DIGIT_AS_BREAK_COST * character.isdigit()),
        *[(_EPSILON_SYMBOL, _SPACING_COST)] * is_interior,
        *[(ord(letter), _LOOKALIKE_COST) for letter in LOOKALIKES.get(character, "")],
    ]


@dataclass(frozen=True)
class _Lattice:
    """A lattice of candidate readings, stored as flat arrays.

    Position ``i`` has ``widths[i]`` arcs, starting at ``firsts[i]`` in ``points`` and ``costs``.
    """

    firsts: np.ndarray
    widths: np.ndarray
    points: np.ndarray
    costs: np.ndarray

    @classmethod
    def of(cls, code_points: np.ndarray, offsets: np.ndarray) -> _Lattice:
        alphabet, char_idx = arrays.factorize_code_points(code_points)
        is_letter = np.array([character.isalpha() for character in alphabet], bool)[
            char_idx
        ]
        any_letter, any_latin = (
            arrays.reduce_rows(mask, offsets, np.logical_or).repeat(np.diff(offsets))
            for mask in (is_letter, is_letter & (code_points < 0x80))
        )
        has_letter_context = np.where(is_letter, any_latin, any_letter)
        is_interior = np.ones(len(code_points), bool)
        is_interior[
            np.concatenate([offsets[:-1], offsets[1:] - 2, offsets[1:] - 1])
        ] = False

        lookup_idx = (
            char_idx * 8
            + ~arrays.run_start_mask(code_points) * 4
            + is_interior * 2
            + has_letter_context
        )
        arcs = [
            candidate_readings(character, *flags)
            for character in alphabet
            for flags in np.ndindex(2, 2, 2)
        ]
        arc_offsets = arrays.lengths_to_offsets(
            [len(candidates) for candidates in arcs]
        )
        symbols, costs = np.array([arc for candidates in arcs for arc in candidates]).T
        return cls(
            arc_offsets[lookup_idx],
            np.diff(arc_offsets)[lookup_idx],
            symbols.astype(np.int64),
            costs,
        )


def _merge_split_tokens(tokens: Tokens, model: CharacterModel) -> Tokens:
    """Merge possible word fragments: runs of 3+ single letters, or tokens with unlikely endings."""
    spellings = normalize_spellings(tokens.spellings)
    code_points, offsets = _terminated_code_points(spellings)
    ends_in_letter = pc.utf8_is_alpha(pc.utf8_slice_codeunits(spellings, -1))
    ends_abruptly = (
        model.costs(ngrams_at(code_points, offsets[1:] - 1)) > _ABRUPT_ENDING_COST
    )
    merge_with_next = (ends_abruptly & np.asarray(ends_in_letter))[tokens.indices]

    is_single = np.asarray(pc.match_substring_regex(spellings, _AT_MOST_ONE_LETTER))[
        tokens.indices
    ]
    has_next = np.ones(len(is_single), bool)
    has_next[tokens.offsets[1:] - 1] = False
    is_single_pair = is_single & np.roll(is_single, -1) & has_next
    is_spelled_out = is_single_pair & (
        np.roll(is_single_pair, 1) | np.roll(is_single_pair, -1)
    )
    merge_with_next = merge_with_next & has_next | is_spelled_out

    span_offsets = np.concatenate([[0], np.flatnonzero(~merge_with_next) + 1])
    merged_idx = np.flatnonzero(np.diff(span_offsets) > 1)
    fragments = spellings.take(
        tokens.indices[merge_with_next | np.roll(merge_with_next, 1)]
    )
    fragments = arrays.to_list_array(
        fragments, arrays.lengths_to_offsets(np.diff(span_offsets)[merged_idx])
    )
    indices = tokens.indices[span_offsets[:-1]]
    indices[merged_idx] = len(spellings) + np.arange(len(merged_idx))
    spans = pa.concat_arrays([spellings, pc.binary_join(fragments, " ")])
    return Tokens(spans, indices, span_offsets.searchsorted(tokens.offsets))


def _terminated_code_points(spellings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return arrays.to_code_points(
        pc.binary_join_element_wise(spellings, "", chr(WORD_BREAK))
    )


def _decode(
    lattice: _Lattice, offsets: np.ndarray, model: CharacterModel, beam: float
) -> np.ndarray:
    """Return the decoded code point for each position.

    A segment starts at an ambiguous position and ends once the n-gram history has no ambiguity.
    """
    decoded = lattice.points[lattice.firsts]
    ambiguous_idx = np.flatnonzero(lattice.widths > 1)
    context_ends = np.minimum(
        ambiguous_idx + NGRAM_ORDER,
        offsets[offsets.searchsorted(ambiguous_idx, "right")],
    )
    is_start = ambiguous_idx >= np.append(0, context_ends)[:-1]
    starts = ambiguous_idx[is_start]
    lengths = context_ends[np.roll(is_start, -1)] - starts
    for segments in np.array_split(
        np.argsort(lengths), len(lengths) // _SEGMENT_BATCH_SIZE + 1
    ):
        _viterbi(lattice, starts[segments], lengths[segments], model, beam, decoded)
    return decoded


def _viterbi(
    lattice: _Lattice,
    starts: np.ndarray,
    lengths: np.ndarray,
    model: CharacterModel,
    beam: float,
    decoded: np.ndarray,
) -> None:
    """Write the lowest-cost path through each segment into ``decoded``."""
    segment = np.arange(len(starts))
    history = next_history(ngrams_at(decoded, starts - 1))
    cost = np.zeros(len(starts))
    backpointers = []
    for step in range(lengths.max(initial=0)):
        active = np.flatnonzero(lengths[segment] > step)
        position = starts[segment[active]] + step
        arc_offsets = arrays.lengths_to_offsets(lattice.widths[position])
        parent = active[arrays.row_indices(arc_offsets)]
        arc = lattice.firsts[position].repeat(
            np.diff(arc_offsets)
        ) + arrays.positions_in_row(arc_offsets)
        segment = segment[parent]
        history = history[parent]
        symbol = lattice.points[arc]
        cost = cost[parent] + lattice.costs[arc]

        emits = (symbol != _EPSILON_SYMBOL) & (
            (symbol != WORD_BREAK) | (history != WORD_BREAK)
        )
        grams = extend_histories(history[emits], symbol[emits])
        cost[emits] += model.costs(grams)
        history[emits] = next_history(grams)

        # Among paths with the same history, only the lowest-cost one can be part of the best path.
        segment_offsets = np.append(
            np.flatnonzero(arrays.run_start_mask(segment)), len(segment)
        )
        cost -= arrays.reduce_rows(cost, segment_offsets, np.minimum).repeat(
            np.diff(segment_offsets)
        )
        in_beam = np.flatnonzero(cost <= beam)
        order = in_beam[np.lexsort((cost[in_beam], history[in_beam], segment[in_beam]))]
        survivors = order[arrays.run_start_mask(segment[order], history[order])]
        segment = segment[survivors]
        history = history[survivors]
        cost = cost[survivors]

        finished = np.flatnonzero((lengths[segment] == step + 1) & (cost == 0))
        finished = finished[arrays.run_start_mask(segment[finished])]
        backpointers.append(
            (starts[segment] + step, symbol[survivors], parent[survivors], finished)
        )

    path = np.zeros(0, np.int64)
    for position, symbol, parent, finished in reversed(backpointers):
        path = np.concatenate([path, finished])
        decoded[position[path]] = symbol[path]
        path = parent[path]
