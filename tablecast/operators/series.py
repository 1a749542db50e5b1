"""Preparation and profiling of daily time series.

Operators that take ``daily_df`` expect at most one row per series and day. Window partitions are
therefore bounded by the number of days, regardless of how many fact rows the largest series has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecast.functions.times import explode_date_range, month_start


def fill_missing_days(
    daily_df: DataFrame, series_cols: Sequence[str], date_col: str, end_date: date
) -> DataFrame:
    """Add rows with null measures for missing days, from each series' first date to ``end_date``.

    Each row is exploded over the dates up to the next row, so the added rows are never shuffled.
    """
    next_date = F.lead(date_col).over(
        Window.partitionBy(*series_cols).orderBy(date_col)
    )
    expanded_df = daily_df.withColumn(
        "_until", F.least(F.date_sub(next_date, 1), F.lit(end_date))
    )
    expanded_df = expanded_df.withColumn(
        "_day", explode_date_range(F.col(date_col), F.col("_until"))
    )
    is_observed = F.col("_day") == F.col(date_col)
    measure_cols = [
        name for name in daily_df.columns if name not in (*series_cols, date_col)
    ]
    return expanded_df.select(
        *series_cols,
        F.col("_day").alias(date_col),
        *[F.when(is_observed, F.col(name)).alias(name) for name in measure_cols],
    )


def find_gaps(
    daily_df: DataFrame, series_cols: Sequence[str], date_col: str
) -> DataFrame:
    """Return the start, end and length of each date gap between consecutive rows of a series."""
    prev_date = F.lag(date_col).over(Window.partitionBy(*series_cols).orderBy(date_col))
    return daily_df.select(
        *series_cols,
        F.date_add(prev_date, 1).alias("gap_start"),
        F.date_sub(date_col, 1).alias("gap_end"),
        (F.datediff(date_col, prev_date) - 1).alias("gap_days"),
    ).filter(F.col("gap_days") > 0)


def compute_lift_by_flags(
    daily_df: DataFrame,
    series_cols: Sequence[str],
    target_col: str,
    flags: Mapping[str, Column],
) -> DataFrame:
    """Compute the mean target per combination of ``flags`` and its ``lift`` over unflagged days."""
    mean_col = f"mean_{target_col}"
    profile_df = daily_df.groupBy(
        *series_cols, *[flag.alias(name) for name, flag in flags.items()]
    ).agg(F.count(target_col).alias("day_count"), F.avg(target_col).alias(mean_col))
    is_baseline = ~reduce(or_, map(F.col, flags))
    baseline_mean = F.max(F.when(is_baseline, F.col(mean_col))).over(
        Window.partitionBy(*series_cols)
    )
    return profile_df.withColumn("lift", F.try_divide(F.col(mean_col), baseline_mean))


def compare_year_over_year(
    facts_df: DataFrame, series_cols: Sequence[str], date_col: str, amount_col: str
) -> DataFrame:
    """Compute monthly totals and compare each month's average per trading day year over year."""
    monthly_df = (
        facts_df.groupBy(*series_cols, month_start(F.col(date_col)))
        .agg(
            F.sum(amount_col).alias(amount_col),
            F.count_distinct(date_col).alias("trading_days"),
        )
        .withColumn(
            "daily_average", F.col(amount_col).cast("double") / F.col("trading_days")
        )
    )
    month_index = F.year("month_start") * 12 + F.month("month_start")
    prior_year_window = (
        Window.partitionBy(*series_cols).orderBy(month_index).rangeBetween(-12, -12)
    )
    comparison_df = monthly_df.withColumn(
        "prior_average", F.max("daily_average").over(prior_year_window)
    )
    return comparison_df.withColumn(
        "ratio", F.try_divide("daily_average", "prior_average")
    )


def compare_periods(
    facts_df: DataFrame,
    date_col: str,
    amount_col: str,
    periods: Mapping[str, tuple[date, date]],
) -> DataFrame:
    """Return one row with ``count_<name>`` and ``average_<name>`` of ``amount_col`` per period."""
    period_filters = {
        name: F.col(date_col).between(start, end)
        for name, (start, end) in periods.items()
    }
    amounts = {
        name: F.when(in_period, F.col(amount_col))
        for name, in_period in period_filters.items()
    }
    return facts_df.filter(reduce(or_, period_filters.values())).agg(
        *[F.count(value).alias(f"count_{name}") for name, value in amounts.items()],
        # Avoid avg, which rounds a decimal result to only a few digits beyond the input scale.
        *[
            F.try_divide(F.sum(value).cast("double"), F.count(value)).alias(
                f"average_{name}"
            )
            for name, value in amounts.items()
        ],
    )
