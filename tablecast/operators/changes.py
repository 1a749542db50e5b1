"""Update and merge operations, implemented as DataFrame transformations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecast.operators.joins import join_lookup


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, according to ``order_cols``.

    Uses an aggregation instead of a window: partial aggregation reduces a hot key to one row per
    task before the shuffle, and it also works on streaming DataFrames.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update columns where ``condition`` is true. All assignments are evaluated on the original row."""
    unknown_cols = [name for name in assignments if name not in df.columns]
    if unknown_cols:
        raise ValueError(f"cannot set {unknown_cols}: the columns are {df.columns}")
    return df.withColumns(
        {
            name: F.when(condition, value.cast(df.schema[name].dataType)).otherwise(
                F.col(name)
            )
            for name, value in assignments.items()
        }
    )


def update_by_key(
    target_df: DataFrame,
    changes_df: DataFrame,
    key: str,
    row_id_col: str,
    updated: str | None = None,
) -> DataFrame:
    """Update each row with the values, including nulls, of the change that matches its ``key``.

    ``changes_df`` must have at most one row per key; see :func:`get_latest_per_key`. Null keys never
    match, and unmatched changes are ignored. ``row_id_col`` must be unique in ``target_df`` and
    spreads hot keys across tasks. ``updated`` names an optional column that flags matched rows.
    """
    value_cols = [name for name in changes_df.columns if name != key]
    lookup_df = changes_df.select(key, F.struct(*value_cols).alias("_change"))
    if key == row_id_col:
        joined_df = target_df.join(lookup_df, key, "left")
    else:
        joined_df = join_lookup(target_df, lookup_df, [key], spread_by=[row_id_col])

    change = F.col("_change")
    result_df = joined_df.select(*target_df.columns, change)
    result_df = update_where(
        result_df, change.isNotNull(), {name: change[name] for name in value_cols}
    )
    if updated:
        result_df = result_df.withColumn(updated, change.isNotNull())
    return result_df.drop("_change")


def outdated(
    target_df: DataFrame, changes_df: DataFrame, key: str, row_id_col: str
) -> DataFrame:
    """Apply :func:`update_by_key` and return only the rows whose values changed."""
    values = F.struct(*[name for name in changes_df.columns if name != key])
    updated_df = update_by_key(
        target_df.withColumn("_before", values), changes_df, key, row_id_col
    )
    return updated_df.filter(values != F.col("_before")).drop("_before")


def upsert(target_df: DataFrame, changes_df: DataFrame, key: str) -> DataFrame:
    """Replace or insert whole records by ``key``, which must be unique on both sides.

    Unlike a full outer join, this lets Spark avoid shuffling the target when ``changes_df`` is small.
    """
    return changes_df.select(target_df.columns).unionByName(
        target_df.join(changes_df, key, "anti")
    )
