"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tablecast.functions.literals import typed_literal
from tablecast.operators.ordering import with_sorted_position
from tablecast.sources.scratch import written

# A table within both limits is small enough to inline as a literal in the query plan.
MAX_INLINE_ROWS = 20_000
MAX_INLINE_ROW_CHARS = 1_000

# Only the most frequent keys are salted; any other key accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1_000
_MAX_SALT_BUCKETS = 4_096


def collect_inline_json(df: DataFrame, max_rows: int = MAX_INLINE_ROWS) -> str | None:
    """Collect ``df`` as a JSON array, or return ``None`` if its rows are too many or too long."""
    row_json = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    json_or_null = F.when(F.length(row_json) <= MAX_INLINE_ROW_CHARS, row_json)
    json_rows = [row[0] for row in df.select(json_or_null).take(max_rows + 1)]
    if len(json_rows) > max_rows or None in json_rows:
        return None
    return f"[{','.join(json_rows)}]"


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    slice_rows: int = 2_000,
    counted_in: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table that has one row per join key, salting hot keys.

    Any key with more than ``slice_rows`` rows, including null, is salted with a hash of the
    ``spread_by`` columns, and its lookup row is replicated per salt bucket. Spark's built-in skew
    handling does not apply when the lookup comes directly from an aggregation, as it usually does.
    ``counted_in`` names a column of ``lookup_df`` with precomputed row counts per key.
    """
    key_hash = F.xxhash64(*keys)
    if counted_in is None:
        counts_df = rows.groupBy(key_hash.alias("hash")).count()
    else:
        counts_df = lookup_df.select(
            key_hash.alias("hash"), F.col(counted_in).alias("count")
        )
    hot_keys = (
        counts_df.filter(F.col("count") > slice_rows)
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    if not hot_keys:
        return rows.join(lookup_df, list(keys), how)

    hot_hashes = [row["hash"] for row in hot_keys]
    bucket_counts = [
        min(math.ceil(row["count"] / slice_rows), _MAX_SALT_BUCKETS) for row in hot_keys
    ]
    hot_key_index = F.array_position(
        typed_literal(hot_hashes, "array<bigint>"), key_hash
    ).cast("int")
    hot_key_buckets = F.element_at(
        typed_literal(bucket_counts, "array<bigint>"), hot_key_index
    )
    num_buckets = F.when(key_hash.isin(hot_hashes), hot_key_buckets).otherwise(1)

    salted_df = rows.withColumn("_slice", F.pmod(F.xxhash64(*spread_by), num_buckets))
    replicated_df = lookup_df.withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_slice"], how).drop("_slice")


def join_sized_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    max_broadcast_rows: int = 500_000,
) -> DataFrame:
    """Left join to a lookup table of fixed-width columns, choosing the strategy by row count.

    The lookup is materialized once. If small enough, it is broadcast to avoid shuffling ``rows``;
    otherwise this falls back to :func:`join_lookup`.
    """
    lookup_df = written(lookup_df)
    if lookup_df.count() <= max_broadcast_rows:
        return rows.join(F.broadcast(lookup_df), list(keys), "left")
    return join_lookup(rows, lookup_df, keys, spread_by)


def cross_join_choices(
    rows: DataFrame, choices_df: DataFrame, max_inline: int = MAX_INLINE_ROWS
) -> DataFrame:
    """Cross join ``rows`` with ``choices_df``, such as questions to ask or models to try.

    A small table of choices is inlined as a literal and exploded, with no join or shuffle.
    A larger one is given row numbers, which serve as the join key.
    """
    choices_json = collect_inline_json(choices_df, max_inline)
    if choices_json is not None:
        return rows.select(
            "*",
            F.inline(F.from_json(F.lit(choices_json), ArrayType(choices_df.schema))),
        )
    numbered_df = with_sorted_position(
        choices_df, [F.col(name) for name in choices_df.columns], "_choice"
    )
    exploded_df = rows.withColumn(
        "_choice", F.explode(F.sequence(F.lit(0), F.lit(numbered_df.count() - 1)))
    )
    # Spark underestimates the exploded side's size and might broadcast it; the hint prevents that.
    return exploded_df.join(numbered_df.hint("shuffle_hash"), "_choice").drop("_choice")
