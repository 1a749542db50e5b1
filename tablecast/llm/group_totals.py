"""Join group aggregates back to each row, using salting to handle skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecast.session import get_shuffle_partitions

_SALT_COL = "_salt"

# Use several salts per partition so that a hot key spreads evenly under hash partitioning.
_SALTS_PER_PARTITION = 4


class TwoPhaseAggregate(NamedTuple):
    """A partial aggregate per salt bucket (``of_slice``) and its final aggregate (``merges``)."""

    of_slice: Column
    merges: Callable[[str], Column]


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    aggregates: Mapping[str, TwoPhaseAggregate],
    having: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to its ``aggregates`` grouped by ``keys``, for groups that satisfy ``having``.

    Each group is salted with a hash of ``salt_by``, so rows with the same value share a bucket.
    Only one partial aggregate row per bucket is shuffled by ``keys`` alone, and the join key
    includes the salt. ``df`` is read twice, and its keys must not be null.
    """
    salt_count = _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn(_SALT_COL, F.pmod(F.hash(salt_by), salt_count))
    partials_df = salted_df.groupBy(*keys, _SALT_COL).agg(
        *[agg.of_slice.alias(name) for name, agg in aggregates.items()]
    )
    window = Window.partitionBy(*keys)
    final_aggs = {
        name: agg.merges(name).over(window) for name, agg in aggregates.items()
    }
    return salted_df.join(
        partials_df.withColumns(final_aggs).filter(having), [*keys, _SALT_COL], how
    ).drop(_SALT_COL)
