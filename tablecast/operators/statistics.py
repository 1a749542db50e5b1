"""Summary statistics for large tables, each computed in one scan with map-side aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecast.functions.literals import quoted
from tablecast.functions.numbers import finite_or_null
from tablecast.operators.moments import compute_pairwise_correlations

# Numeric column names, or a mapping from output name to numeric expression.
NumericColumns = Sequence[str] | Mapping[str, Column]


def correlation_matrix(df: DataFrame, columns: NumericColumns) -> DataFrame:
    """Compute the Pearson correlation ``corr`` for every (``col_a``, ``col_b``) pair.

    Each pair uses the ``pair_count`` rows where both values are finite; ``corr`` is null if either
    column is constant over those rows. This takes a single pass, even for hundreds of columns with
    different null patterns; see :mod:`tablecast.operators.moments`.
    """
    return _compute_correlations(
        df, columns, np.ones((len(columns), len(columns)), bool)
    )


def correlation_pairs(df: DataFrame, columns: NumericColumns) -> DataFrame:
    """Return the lower triangle of :func:`correlation_matrix` (``col_a`` after ``col_b``)."""
    return _compute_correlations(df, columns, np.tri(len(columns), k=-1, dtype=bool))


def _compute_correlations(
    df: DataFrame, columns: NumericColumns, mask: np.ndarray
) -> DataFrame:
    exprs = (
        columns.values()
        if isinstance(columns, Mapping)
        else map(F.col, map(quoted, columns))
    )
    counts, correlations = compute_pairwise_correlations(df, list(exprs))
    names, (row_indices, col_indices) = pa.array(list(columns)), np.nonzero(mask)
    pairs = {
        "col_a": names.take(row_indices),
        "col_b": names.take(col_indices),
        "pair_count": counts[mask],
        "corr": pa.array(correlations[mask], from_pandas=True),
    }
    return df.sparkSession.createDataFrame(pa.table(pairs))


def grouped_summary(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute ``<column>_min``, ``_max``, ``_mean`` and ``_count`` for each group.

    As in pandas, rows with a null key are dropped and NaN is treated as missing.
    """
    value = F.when(~F.isnan(column), F.col(column))
    agg_funcs = {"min": F.min, "max": F.max, "mean": F.avg, "count": F.count}
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            *[func(value).alias(f"{column}_{name}") for name, func in agg_funcs.items()]
        )
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's missing count and the min, max, mean and stddev of its finite values."""
    profiles = []
    for name in columns:
        value = finite_or_null(F.col(name))
        profiles.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count_if(value.isNull()).alias("missing_count"),
                F.min(value).alias("min_value"),
                F.max(value).alias("max_value"),
                F.avg(value).alias("mean_value"),
                F.stddev_samp(value).alias("std_value"),
            )
        )
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def approximate_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percentiles: Sequence[int],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate the percentile ``value`` for each group and ``pct``.

    Only finite values are used and counted in ``row_count``.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    summary_df = (
        df.where(finite_or_null(F.col(column)).isNotNull())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("row_count"),
            F.percentile_approx(column, quantiles, round(1 / rank_error)).alias(
                "value"
            ),
        )
        .withColumn("pct", F.lit(list(percentiles)))
    )
    return summary_df.select(*keys, "row_count", F.inline(F.arrays_zip("pct", "value")))


def approximate_distinct(
    df: DataFrame, key: str, value: Column, sketch_bits: int = 14
) -> DataFrame:
    """Return ``row_count`` and estimated ``distinct_count`` per key, plus an ``is_total`` row.

    A theta sketch retains the ``2 ** sketch_bits`` smallest hashes, so small counts are exact and
    larger ones are typically within 1%. Row order, duplicates and partitioning do not affect them.
    """
    sketches_df = df.groupBy(key).agg(
        F.count("*").alias("rows"),
        F.theta_sketch_agg(value, sketch_bits).alias("sketch"),
    )
    # A rollup over empty input has no grand total row, so add a zero-count placeholder group.
    placeholder_df = df.sparkSession.range(1, numPartitions=1).toDF("rows")
    estimate = F.theta_sketch_estimate(F.theta_union_agg("sketch", sketch_bits))
    totals_df = (
        sketches_df.unionByName(placeholder_df, allowMissingColumns=True)
        .rollup(key)
        .agg(
            (F.grouping(key) == 1).alias("is_total"),
            F.sum("rows").alias("row_count"),
            estimate.alias("distinct_count"),
        )
    )
    return totals_df.where(F.col("is_total") | (F.col("row_count") > 0))
