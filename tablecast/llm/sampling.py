"""Size-bounded sampling for model fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_hash(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample up to ``size`` distinct rows by a hash of ``key``, independent of partitioning.

    The table is pre-filtered so that the sort and limit process only a small number of rows.
    """
    key_hash = F.xxhash64(key)
    candidates = df.filter(F.pmod(key_hash, max(df.count(), 1)) < 2 * size)
    return candidates.distinct().orderBy(key_hash).limit(size)
