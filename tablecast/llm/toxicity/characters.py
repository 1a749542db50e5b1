"""A character n-gram language model over individual words.

Each n-gram is packed into one integer, 12 bits per character, with the last character in the lowest
bits. A word's history starts as the single symbol ``WORD_BREAK``, which also terminates the word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecast.llm import arrays
from tablecast.llm.batches import map_slices, sanitize_text
from tablecast.llm.tokens import (
    TOKEN_SLICE_SIZE,
    Tokens,
    normalize_spellings,
    is_word_character,
)
from tablecast.sources.scratch import scratch_tables

NGRAM_ORDER = 5
WORD_BREAK = ord(" ")

# Every deobfuscation task holds the model in memory, so cap the number of distinct n-grams.
MAX_NGRAMS = 2**20

_SYMBOL_BITS = 12

# Code points at or above this value are bucketed into the upper half of the symbol range.
_DIRECT_SYMBOLS = 2 ** (_SYMBOL_BITS - 1)

# Smoothing weight, as a pseudo-count, given to the lower-order estimate.
_PRIOR_WEIGHT = 3.0

# Leading and trailing punctuation allowed around an unobfuscated word.
_PUNCTUATION = ".,;:!?¡¿()[]\"'«»“”‘’"


@dataclass(frozen=True)
class _CountTable:
    """A hash table of counts. ``totals`` has a trailing zero that is returned for missing keys."""

    keys: pd.Index
    totals: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray) -> _CountTable:
        codes, unique_keys = pd.factorize(keys)
        return cls(
            pd.Index(unique_keys), np.bincount(codes, counts, len(unique_keys) + 1)
        )

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self.totals[self.keys.get_indexer(keys)]


@dataclass(frozen=True)
class CharacterModel:
    """A character language model that stores n-gram and history counts for each n-gram length."""

    counts: tuple[tuple[_CountTable, _CountTable], ...]

    @classmethod
    def fit(
        cls, docs: DataFrame, text_col: str = "text", max_grams: int = MAX_NGRAMS
    ) -> CharacterModel:
        """Fit the model by counting the n-grams of all unobfuscated words in ``docs``.

        Above ``max_grams`` distinct n-grams, the rarest back off to shorter histories, so every
        occurrence is still counted. If there are no words, the character distribution is uniform.
        """
        texts = docs.select(sanitize_text(text_col).alias("text"))
        counts = map_slices(
            texts, _count_ngrams, "gram bigint, count double", TOKEN_SLICE_SIZE
        )
        with scratch_tables(docs.sparkSession) as materialize:
            for length in range(NGRAM_ORDER, 0, -1):
                counts = materialize(
                    counts.groupBy("gram").agg(F.sum("count").alias("count"))
                )
                if length == 1 or counts.count() <= max_grams:
                    break
                counts = _back_off_ngrams(counts, length - 1, spared=max_grams // 2)
            return cls.of(*map(np.asarray, counts.toArrow()))

    @classmethod
    def of(cls, ngrams: np.ndarray, frequencies: np.ndarray) -> CharacterModel:
        """Build a model from the highest-order n-grams and their frequencies."""
        suffixes = (
            _ngram_suffix(ngrams, length) for length in range(1, NGRAM_ORDER + 1)
        )
        counts = (
            (
                _CountTable.of(suffix, frequencies),
                _CountTable.of(suffix >> _SYMBOL_BITS, frequencies),
            )
            for suffix in suffixes
        )
        return cls(tuple(counts))

    def costs(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the negative log probability of each n-gram's last character given its history."""
        codes, unique_ngrams = pd.factorize(ngrams)
        probs = np.full(len(unique_ngrams), 2.0**-_SYMBOL_BITS)
        for length, (counts, histories) in enumerate(self.counts, 1):
            suffixes = _ngram_suffix(unique_ngrams, length)
            ngram_counts = counts[suffixes]
            history_counts = histories[suffixes >> _SYMBOL_BITS]
            probs = (ngram_counts + _PRIOR_WEIGHT * probs) / (
                history_counts + _PRIOR_WEIGHT
            )
        return -np.log(probs)[codes]


def extend_histories(histories: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    """Append one character to each history and return the resulting n-grams."""
    symbols = np.where(
        code_points < _DIRECT_SYMBOLS,
        code_points,
        _DIRECT_SYMBOLS + code_points % _DIRECT_SYMBOLS,
    )
    return histories << _SYMBOL_BITS | symbols


def next_history(ngrams: np.ndarray) -> np.ndarray:
    """Return the history that follows each n-gram, resetting it at a word break."""
    return np.where(
        _ngram_suffix(ngrams, 1) == WORD_BREAK,
        WORD_BREAK,
        _ngram_suffix(ngrams, NGRAM_ORDER - 1),
    )


def ngrams_at(code_points: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the n-grams ending at ``positions``. Each input word must end with ``WORD_BREAK``."""
    ngrams = np.full(len(positions), WORD_BREAK, np.int64)
    for distance in reversed(range(NGRAM_ORDER)):
        ngrams = extend_histories(
            next_history(ngrams), code_points[np.maximum(positions - distance, -1)]
        )
    return ngrams


def _ngram_suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & (2 ** (_SYMBOL_BITS * length) - 1)


def _back_off_ngrams(counts: DataFrame, length: int, spared: int) -> DataFrame:
    """Truncate n-grams to their last ``length`` characters, except for the most frequent ones."""
    frequency, ngram = F.col("count"), F.col("gram")
    histogram = counts.groupBy(frequency).agg(F.count("*")).collect()
    frequencies, num_ngrams = np.array(sorted(histogram, reverse=True)).T
    is_rare = frequency <= float(frequencies[np.cumsum(num_ngrams) > spared][0])
    suffix = ngram.bitwiseAND(2 ** (_SYMBOL_BITS * length) - 1)
    return counts.withColumn("gram", F.when(is_rare, suffix).otherwise(ngram))


def _count_ngrams(texts: pa.Array) -> dict:
    """Count the n-grams of alphabetic tokens in which no letter occurs three times in a row."""
    tokens = Tokens.of(texts).once_per_text()
    words = pc.utf8_trim(normalize_spellings(tokens.spellings), _PUNCTUATION)
    code_points, offsets = arrays.to_code_points(
        pc.binary_join_element_wise(words, "", " ")
    )
    alphabet, codes = arrays.factorize_code_points(code_points)
    is_invalid = ~np.array(
        [is_word_character(character) for character in alphabet], bool
    )[codes]
    is_invalid[offsets[1:] - 1] = np.diff(offsets) == 1
    is_invalid[2:] |= (code_points[2:] == code_points[1:-1]) & (
        code_points[2:] == code_points[:-2]
    )

    word_idx = arrays.row_indices(offsets)
    positions = np.flatnonzero(
        ~arrays.reduce_rows(is_invalid, offsets, np.logical_or)[word_idx]
    )
    doc_frequencies = np.bincount(tokens.indices, minlength=len(words))[
        word_idx[positions]
    ]
    codes, ngrams = pd.factorize(ngrams_at(code_points, positions))
    return {"gram": ngrams, "count": np.bincount(codes, doc_frequencies).astype(float)}
