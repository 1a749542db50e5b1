"""Deterministic random values derived from a seed and a row key.

Unlike ``rand``, the results do not depend on row order, partitioning or task retries. ``salt``
decorrelates draws that share a seed and a key, such as a train/test split and its fold assignment.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

Key = Sequence[str | Column]


def random_bits(key: Key, seed: int, salt: str) -> Column:
    """Return 64 pseudorandom bits for each key."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key)


def uniform(key: Key, seed: int, salt: str) -> Column:
    """Return a uniformly distributed double in ``[0, 1)``."""
    return F.shiftrightunsigned(random_bits(key, seed, salt), 11) / float(2**53)


def uniform_int(
    low: Column | int, high: Column | int, key: Key, seed: int, salt: str
) -> Column:
    """Return a uniformly distributed integer from ``low`` to ``high``, inclusive."""
    return low + F.pmod(random_bits(key, seed, salt), F.lit(high - low + 1))


def weighted_choice(
    weights: Mapping[str, float], key: Key, seed: int, salt: str
) -> Column:
    """Sample a name from ``weights`` with probability proportional to its weight."""
    total = sum(weights.values())
    if total <= 0 or min(weights.values()) < 0:
        raise ValueError(
            f"weights must be non-negative and not all zero: {dict(weights)}"
        )
    draw = uniform(key, seed, salt)
    *leading, last = weights
    bounds = zip(leading, accumulate(weights.values()))
    return F.coalesce(
        *[F.when(draw < bound / total, name) for name, bound in bounds], F.lit(last)
    )


def random_code(length: int, key: Key, seed: int, salt: str) -> Column:
    """Return a random string of ``length`` digits and uppercase ASCII letters."""
    number = uniform_int(0, 36**length - 1, key, seed, salt)
    return F.lpad(F.conv(number.cast("string"), 10, 36), length, "0")
