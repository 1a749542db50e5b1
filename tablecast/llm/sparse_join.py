"""Bloom filter joins that avoid shuffling the whole corpus when few of its rows have a match."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of (word, bits) rows in the filter. False positives are rare for up to ten million
# keys; beyond that their rate increases, which slows the join but never changes the result.
_FILTER_WORDS = 2**20
_BITS_PER_KEY = 3


def sparse_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Compute ``df.join(lookup, key, how)`` for an inner, semi, left or anti join.

    A blocked Bloom filter built from ``lookup`` selects candidate rows. ``lookup`` is read twice.
    """
    joined = filter_possible_matches(df, lookup, key).join(lookup, key, how)
    if how in ("inner", "semi"):
        return joined
    return filter_definite_misses(df, lookup, key).unionByName(
        joined, allowMissingColumns=True
    )


def filter_possible_matches(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return all rows of ``df`` whose ``key`` is in ``lookup``, plus any false positives."""
    return _apply_bloom_filter(df, lookup, key, "semi")


def filter_definite_misses(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` that :func:`filter_possible_matches` excludes."""
    return _apply_bloom_filter(df, lookup, key, "anti")


def _apply_bloom_filter(
    df: DataFrame, lookup: DataFrame, key: str, how: str
) -> DataFrame:
    word, mask = _bloom_word_and_mask(F.col(key))
    bloom = (
        lookup.groupBy(word.alias("word"))
        .agg(F.bit_or(mask).alias("bits"))
        .alias("_filter")
    )
    word, mask = _bloom_word_and_mask(F.col(f"_rows.{key}"))
    is_set = (word == F.col("_filter.word")) & (
        mask.bitwiseAND(F.col("_filter.bits")) == mask
    )
    return df.alias("_rows").join(F.broadcast(bloom), is_set, how)


def _bloom_word_and_mask(key: Column) -> tuple[Column, Column]:
    """Return the Bloom filter word index for ``key`` and its bit mask within that word."""
    key_hash = F.xxhash64(key)
    fields = (F.shiftright(key_hash, 58 - 6 * i) for i in range(_BITS_PER_KEY))
    bit_positions = (field.bitwiseAND(63).cast("int") for field in fields)
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
        for pos in bit_positions
    )
    return F.pmod(key_hash, _FILTER_WORDS), reduce(Column.bitwiseOR, bits)
