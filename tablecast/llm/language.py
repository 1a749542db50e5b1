"""Language identification with bit-sliced Bloom filters of letter n-grams.

Each language has one Bloom filter per frequency threshold. A filter holds the n-grams whose
frequency in that language, relative to their highest frequency in any language, meets the
threshold. All filters share their hash functions and are stored bit-sliced, with one bit per filter
in each slot (Goodwin et al., "BitFunnel: Revisiting Signatures for Search", 2017). Three lookups
and two ANDs thus give a bitmask of every language that has an n-gram. The predicted language is the
one with the most matching bits over a text, after correcting for expected false positives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecast.functions.literals import typed_literal
from tablecast.llm import arrays
from tablecast.llm.batches import map_slices, sliced_udf, sanitize_text
from tablecast.llm.sparse_join import filter_definite_misses, filter_possible_matches
from tablecast.llm.tokens import (
    TOKEN_SLICE_SIZE,
    Tokens,
    normalize_spellings,
    is_word_character,
)
from tablecast.sources.scratch import MaterializeFn, scratch_tables

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_MAX_NGRAM_LENGTH = 5

# Minimum n-gram frequency for each filter, relative to its highest frequency in any language.
_LEVEL_THRESHOLDS = (0.6, 0.25, 0.1, 0.03)
_LEVEL_MASK = 2 ** len(_LEVEL_THRESHOLDS) - 1
_LANGUAGES_PER_BYTE = 8 // len(_LEVEL_THRESHOLDS)

# The slots of an n-gram are separate bit fields of its 64-bit hash.
_NUM_PROBES = 3
_PROBE_BITS = 21

# Smoothing term added to each language's n-gram total, so tiny samples do not inflate frequencies.
_PRIOR_NGRAMS = 1_000

# Log odds per matching bit. The n-grams of a word overlap, so each adds little evidence.
_LOG_ODDS_PER_BIT = 0.15


@dataclass(frozen=True)
class LanguageModel:
    """The trained ``languages`` and their Bloom filters, with one row of ``slices`` per slot."""

    languages: tuple[str, ...]
    slices: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_col: str = "text",
        lang_col: str = "lang",
        slot_bits: int = 19,
    ) -> LanguageModel:
        """Fit a model on the full text of every labeled document.

        Rows whose text or language is null are ignored, as are all other columns, and duplicate
        rows count once. Each filter has ``2**slot_bits`` slots and only stores n-grams with a
        frequency of at least ``1 / 2**slot_bits``, so it cannot saturate.
        """
        if not 1 <= slot_bits <= _PROBE_BITS:
            raise ValueError(f"slot_bits must be from 1 to {_PROBE_BITS}")
        labeled_df = docs.select(
            F.col(text_col).alias("text"), F.col(lang_col).cast("string")
        )
        labeled_df = labeled_df.toDF("text", "lang").where(F.col("lang").isNotNull())
        doc_counts = dict(
            sorted(labeled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
        )
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} values")

        slices = np.zeros(
            (2**slot_bits, -(-len(doc_counts) // _LANGUAGES_PER_BYTE)), np.uint8
        )
        if doc_counts:
            with scratch_tables(docs.sparkSession) as materialize:
                texts = _deduplicate_texts(labeled_df, list(doc_counts), materialize)
                spelling_counts = _aggregate_counts(
                    texts, _count_spellings, "spelling string"
                )
                ngram_counts = _aggregate_counts(
                    spelling_counts, _count_ngrams, "gram bigint"
                )
                slot, byte, bits = _build_filter_bytes(
                    materialize(ngram_counts), len(doc_counts), len(slices)
                ).toArrow()
            slices[slot.to_numpy(), byte.to_numpy()] = bits.to_numpy()
        return cls(tuple(doc_counts), slices)

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the full text's predicted ``lang`` and a ``score`` from 0 to 1.

        The score is the fraction of possible bits that matched, reduced when another language
        scores similarly. Text in a trained language scores near 1, and an unknown script near 0. A
        text that is null or has no letters is ``und`` with score 0, as is any text if the model has
        no languages. Ties go to the language whose name sorts first.
        """
        identify = partial(self._identify, chance=self.false_positive_rates())
        # Check for letters first: normalization would turn symbols such as U+2122 into letters.
        input_text = F.when(
            sanitize_text(text).rlike(r"\p{L}"), sanitize_text(text)
        ).otherwise("")
        return sliced_udf(identify, "lang string, score double", TOKEN_SLICE_SIZE)(
            input_text
        )

    def false_positive_rates(self) -> np.ndarray:
        """Return each language's expected fraction of matching bits for an unseen n-gram."""
        fill_ratios = np.stack(
            [(self.slices >> bit & 1).mean(axis=0) for bit in range(8)], axis=1
        )
        return (
            (fill_ratios**_NUM_PROBES)
            .reshape(-1, len(_LEVEL_THRESHOLDS))[: len(self.languages)]
            .mean(axis=1)
        )

    def bitmasks(self, hashes: np.ndarray) -> np.ndarray:
        """Return a bitmask of the matching filters for each n-gram hash."""
        slot_mask = np.uint64(len(self.slices) - 1)
        slots = (
            hashes >> _PROBE_BITS * probe & slot_mask for probe in range(_NUM_PROBES)
        )
        return reduce(
            np.bitwise_and, (self.slices.take(s.view(np.int64), axis=0) for s in slots)
        )

    def _identify(self, texts: pa.Array, chance: np.ndarray) -> pa.Array:
        labels = pa.array([*self.languages, UNDETERMINED])
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        counts = self._popcounts(texts)
        if self.languages:
            has_letters = counts[:, -1] > 0
            matched_bits = counts[has_letters, :-1]
            max_bits = counts[has_letters, -1:]
            corrected_bits = ((matched_bits - max_bits * chance) / (1 - chance)).clip(
                0, max_bits
            )
            best = corrected_bits.max(axis=1, keepdims=True)
            normalizer = np.exp(_LOG_ODDS_PER_BIT * (corrected_bits - best)).sum(
                axis=1, keepdims=True
            )
            predictions[has_letters] = corrected_bits.argmax(axis=1)
            scores[has_letters] = (best / max_bits / normalizer).ravel()
        return arrays.to_struct_array(lang=labels.take(predictions), score=scores)

    def _popcounts(self, texts: pa.Array) -> np.ndarray:
        """Count matching bits per text and language. The last column is the maximum possible."""
        tokens = Tokens.of(texts).once_per_text()
        by_spelling = np.zeros((len(self.languages) + 1, len(tokens.spellings)))
        for hashes, spelling_ids in _iter_letter_ngrams(tokens.spellings):
            masks = self.bitmasks(hashes)
            by_spelling[-1] += len(_LEVEL_THRESHOLDS) * np.bincount(
                spelling_ids, minlength=by_spelling.shape[1]
            )
            for language, totals in enumerate(by_spelling[:-1]):
                byte, field = divmod(language, _LANGUAGES_PER_BYTE)
                bits = np.bitwise_count(
                    masks[:, byte] & (_LEVEL_MASK << len(_LEVEL_THRESHOLDS) * field)
                )
                totals += np.bincount(spelling_ids, bits, len(totals))
        by_text = [
            arrays.reduce_rows(row[tokens.indices], tokens.offsets)
            for row in by_spelling
        ]
        return np.stack(by_text, axis=1)


def _iter_letter_ngrams(spellings: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hashes and their indices into ``spellings`` for each n-gram length.

    An n-gram lies within one run of letters, and may include the word boundary at either end.
    """
    padded = pc.binary_join_element_wise("", normalize_spellings(spellings), "", " ")
    code_points, offsets = arrays.to_code_points(padded)
    alphabet, index = arrays.factorize_code_points(code_points)
    in_word = np.array([is_word_character(character) for character in alphabet], bool)[
        index
    ]
    is_letter = np.array([character.isalpha() for character in alphabet], bool)[index]
    symbols = np.where(in_word, code_points, ord(" ")).astype(np.uint64)
    spelling_ids = arrays.row_indices(offsets)

    hashes = symbols
    has_letters = is_letter
    is_contiguous = np.ones(len(code_points), bool)
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        if length > 1:
            hashes = hashes[:-1] * arrays.HASH_MULTIPLIER + symbols[length - 1 :]
            has_letters = has_letters[:-1] | is_letter[length - 1 :]
            is_contiguous = is_contiguous[:-1] & (
                length == 2 or in_word[length - 2 : -1]
            )
        starts = np.flatnonzero(has_letters & is_contiguous)
        yield arrays.mix64(hashes[starts]), spelling_ids[starts]


def _deduplicate_texts(
    labeled_df: DataFrame, languages: list[str], materialize: MaterializeFn
) -> DataFrame:
    """Return distinct (text, language index) pairs, shuffling only texts that may be duplicates."""
    language = (
        F.array_position(typed_literal(languages, "array<string>"), F.col("lang")) - 1
    )
    indexed_df = labeled_df.select(
        sanitize_text("text").alias("text"), language.cast("int").alias("lang")
    )
    keyed_df = indexed_df.withColumn("key", F.xxhash64("text", "lang"))
    duplicate_keys = materialize(
        keyed_df.groupBy("key").count().where(F.col("count") > 1).select("key")
    )
    deduplicated_df = filter_possible_matches(
        keyed_df, duplicate_keys, "key"
    ).distinct()
    return (
        filter_definite_misses(keyed_df, duplicate_keys, "key")
        .union(deduplicated_df)
        .drop("key")
    )


def _aggregate_counts(
    df: DataFrame, count_slice: Callable[..., dict], key_ddl: str
) -> DataFrame:
    """Apply ``count_slice`` to each slice of ``df`` and sum ``count`` by key and ``language``."""
    counts = map_slices(
        df, count_slice, f"{key_ddl}, language int, count double", TOKEN_SLICE_SIZE
    )
    return counts.groupBy(counts.columns[:2]).agg(F.sum("count").alias("count"))


def _count_spellings(texts: pa.Array, languages: pa.Array) -> dict:
    """Compute the document frequency of each spelling per language."""
    parts = []
    for language in languages.unique():
        tokens = Tokens.of(texts.filter(pc.equal(languages, language))).once_per_text()
        doc_freqs = np.bincount(tokens.indices, minlength=len(tokens.spellings)).astype(
            float
        )
        parts.append(
            (tokens.spellings, pa.repeat(language, len(doc_freqs)), pa.array(doc_freqs))
        )
    return dict(
        zip(("spelling", "language", "count"), map(pa.concat_arrays, zip(*parts)))
    )


def _count_ngrams(spellings: pa.Array, languages: pa.Array, uses: pa.Array) -> dict:
    """Count n-grams per language, weighting each spelling by its document frequency in ``uses``."""
    parts = []
    for language in languages.unique():
        language_mask = pc.equal(languages, language)
        doc_freqs = uses.filter(language_mask).to_numpy()
        for hashes, spelling_ids in _iter_letter_ngrams(
            spellings.filter(language_mask).cast(pa.string())
        ):
            index, distinct = pd.factorize(hashes.view(np.int64))
            counts = np.bincount(index, doc_freqs[spelling_ids]).astype(float)
            parts.append(
                (distinct, np.full(len(distinct), language.as_py(), np.int32), counts)
            )
    return dict(zip(("gram", "language", "count"), map(np.concatenate, zip(*parts))))


def _build_filter_bytes(counts: DataFrame, languages: int, num_slots: int) -> DataFrame:
    """Return ``(slot, byte, bits)`` for every nonzero byte of the Bloom filters."""
    totals = dict(counts.groupBy("language").sum("count").collect())
    smoothed_totals = [
        totals.get(language, 0) + _PRIOR_NGRAMS for language in range(languages)
    ]
    language = F.col("language")
    total = typed_literal(smoothed_totals, "array<double>")[language]
    frequencies = counts.withColumn("share", F.col("count") / total)
    relative_freq = F.col("share") / F.max("share").over(Window.partitionBy("gram"))
    ngrams = frequencies.where(F.col("share") * num_slots >= 1).withColumn(
        "relative", relative_freq
    )

    level_flags = [
        (F.col("relative") >= threshold).cast("int") for threshold in _LEVEL_THRESHOLDS
    ]
    level_bits = sum(flag * 2**bit for bit, flag in enumerate(level_flags))
    shift = language % _LANGUAGES_PER_BYTE * len(_LEVEL_THRESHOLDS)
    probes = [
        F.shiftrightunsigned("gram", _PROBE_BITS * probe)
        for probe in range(_NUM_PROBES)
    ]
    slots_df = ngrams.select(
        F.explode(F.array([probe.bitwiseAND(num_slots - 1) for probe in probes])).alias(
            "slot"
        ),
        F.floor(language / _LANGUAGES_PER_BYTE).cast("short").alias("byte"),
        F.call_function("shiftleft", level_bits, shift).cast("short").alias("bits"),
    )
    return slots_df.groupBy(F.col("slot").cast("int"), "byte").agg(F.bit_or("bits"))
