"""Forecasting data preparation and reports for ticket postings."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecast.functions.nulls import all_not_null
from tablecast.functions.times import is_weekend
from tablecast.operators import series
from tablecast.operators.calendar import Calendar, TimeSplit
from tablecast.plans.cinema import (
    BUSINESS_DATE,
    CALENDAR,
    CINEMA_SERIES,
    aggregate_daily_tickets,
    deduplicate_postings,
)
from tablecast.sources.inputs import read_input

ENRICHED_VIEW = "ticket_sales_enriched"
TRAINING_VIEW = "ticket_sales_training"
PREDICTING_VIEW = "ticket_sales_predicting"


def ticket_sales_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add calendar fields to postings, with a placeholder row per date and type without sales.

    The result is also registered as the temp view ``ticket_sales_enriched``.
    """
    fact_cols = ["posting_id", "cinema_id", "qty", "total_amount"]
    postings = read_input(spark, data_dir, "ticket_sales")
    facts = postings.select(
        *fact_cols, F.col("ticket_date").alias(CALENDAR.day), "ticket_type"
    )
    calendar_cols = CALENDAR.fields(F.col(CALENDAR.day))
    enriched = CALENDAR.align(facts).select(
        *fact_cols, CALENDAR.day, *calendar_cols, "ticket_type"
    )
    enriched.createOrReplaceTempView(ENRICHED_VIEW)
    return spark.table(ENRICHED_VIEW)


def build_chain_sales_calendar(
    postings: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Join chain-wide ``qty`` onto the calendar dimension, leaving nulls where nothing was sold."""
    ticket_date = F.col("ticket_date")
    sales = postings.filter(calendar.covers(ticket_date) & F.col("qty").isNotNull())
    totals = (
        deduplicate_postings(sales, "ticket_date", "ticket_type", "qty")
        .groupBy(ticket_date.alias(calendar.day), "ticket_type")
        .agg(F.sum("qty").alias("qty"))
    )
    calendar_dim = calendar.dimension(postings.sparkSession)
    return calendar_dim.join(totals, [calendar.day, "ticket_type"], "left")


def publish_time_split(postings: DataFrame, today: date | None = None) -> DataFrame:
    """Register the temp views ``ticket_sales_training`` and ``ticket_sales_predicting``.

    Returns both splits in one DataFrame. ``today`` defaults to the current date.
    """
    split = TimeSplit(today) if today else TimeSplit()
    calendar = replace(CALENDAR, last_day=split.last_predicting_day)
    date_col = F.col(calendar.day)
    sales_with_split = build_chain_sales_calendar(postings, calendar).select(
        "ticket_type",
        date_col.cast("timestamp_ntz").alias("ml_date_point"),
        split.name(date_col).alias("split"),
        "qty",
        *calendar.fields(date_col),
    )
    for split_name, view_name in {
        "training": TRAINING_VIEW,
        "predicting": PREDICTING_VIEW,
    }.items():
        sales_with_split.filter(F.col("split") == split_name).drop(
            "split"
        ).createOrReplaceTempView(view_name)
    return sales_with_split


def ticket_time_split(
    spark: SparkSession, data_dir: str, *, today: date | None = BUSINESS_DATE
) -> DataFrame:
    """Split chain-wide daily ticket sales, with calendar fields, into training and prediction sets.

    The prediction set covers a holdout of the last 30 days plus the next 60, so forecasts can be
    evaluated against actuals.
    """
    return publish_time_split(read_input(spark, data_dir, "ticket_sales"), today)


def ticket_split_audit(
    spark: SparkSession, data_dir: str, *, today: date = BUSINESS_DATE
) -> DataFrame:
    """Report counts and end dates per ticket type for the enriched, training and prediction sets.

    Intended as a check before training. ``row_count`` is the size of the calendar-aligned set,
    including duplicate postings and placeholder rows; ``posting_count`` counts distinct postings.
    """
    postings = read_input(spark, data_dir, "ticket_sales")
    daily_counts = (
        postings.filter(CALENDAR.covers(F.col("ticket_date")))
        .groupBy(F.col("ticket_date").alias(CALENDAR.day), "ticket_type")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("posting_id").alias("postings"),
            F.count("qty").alias("quantities"),
        )
    )
    date_col = F.col(CALENDAR.day)
    set_names = F.array_compact(
        F.array(F.lit("enriched"), TimeSplit(today).name(date_col))
    )
    return (
        CALENDAR.slots(spark)
        .join(daily_counts, [CALENDAR.day, "ticket_type"], "left")
        .fillna({"rows": 1, "postings": 0, "quantities": 0})
        .withColumn("set_name", F.explode(set_names))
        .groupBy("set_name", "ticket_type")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("postings").alias("posting_count"),
            F.count("*").alias("day_count"),
            F.count_if(F.col("quantities") > 0).alias("days_with_qty"),
            F.max(date_col).cast("timestamp_ntz").alias("last_point"),
        )
    )


def cinema_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense daily series per cinema and ticket type; dates without postings sum to null."""
    postings = read_input(spark, data_dir, "ticket_sales").filter(
        F.col("cinema_id").isNotNull()
    )
    valid_postings = postings.filter(CALENDAR.covers(F.col("ticket_date")))
    deduplicated = deduplicate_postings(
        valid_postings, *CINEMA_SERIES, "ticket_date", "qty", "total_amount"
    )
    # Start every series with a placeholder row on the first date, including series with no sales.
    placeholders = (
        postings.select("cinema_id")
        .distinct()
        .withColumn("ticket_type", F.explode(F.lit(list(CALENDAR.categories))))
        .withColumn("ticket_date", F.lit(CALENDAR.first_day))
    )
    daily_totals = (
        deduplicated.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(*CINEMA_SERIES, F.col("ticket_date").alias(CALENDAR.day))
        .agg(
            F.count("posting_id").alias("posting_count"),
            F.sum("qty").alias("qty"),
            F.sum("total_amount").alias("total_amount"),
        )
    )
    return series.fill_missing_days(
        daily_totals, CINEMA_SERIES, CALENDAR.day, CALENDAR.last_day
    ).select(
        *CINEMA_SERIES,
        CALENDAR.day,
        CALENDAR.is_holiday(F.col(CALENDAR.day))
        .cast("int")
        .alias("is_school_holiday_week"),
        F.coalesce("posting_count", F.lit(0)).alias("posting_count"),
        "qty",
        "total_amount",
    )


def series_gap_report(
    spark: SparkSession, data_dir: str, *, today: date = BUSINESS_DATE
) -> DataFrame:
    """Find gaps of consecutive missing dates within each cinema's time series.

    Forecasts treat these dates as missing values, so review long gaps before forecasting. A date
    whose total is zero is not a gap.
    """
    daily_totals = aggregate_daily_tickets(
        read_input(spark, data_dir, "ticket_sales"), today
    )
    return series.find_gaps(daily_totals, CINEMA_SERIES, "ticket_date")


def holiday_weekend_profile(
    spark: SparkSession, data_dir: str, *, today: date = BUSINESS_DATE
) -> DataFrame:
    """Compute each cinema's weekend and school holiday ticket lift over term-time weekdays."""
    daily_totals = aggregate_daily_tickets(
        read_input(spark, data_dir, "ticket_sales"), today
    )
    flags = {
        "is_holiday": F.col("holiday"),
        "is_weekend": is_weekend(F.col("ticket_date")),
    }
    return series.compute_lift_by_flags(daily_totals, CINEMA_SERIES, "qty", flags)


def monthly_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cinema's average daily revenue per month, year over year.

    The average is per trading day, so a closure does not look like a fall in demand. Refunds and
    all ticket types are included.
    """
    required_cols = ["cinema_id", "ticket_date", "total_amount"]
    postings = read_input(spark, data_dir, "ticket_sales")
    sales = deduplicate_postings(
        postings.filter(all_not_null(required_cols)), *required_cols
    )
    return series.compare_year_over_year(
        sales, ["cinema_id"], "ticket_date", "total_amount"
    )


def february_average_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the average posting amount in February 2024 with February 2023."""
    periods = {
        "2023": (date(2023, 2, 1), date(2023, 2, 28)),
        "2024": (date(2024, 2, 1), date(2024, 2, 29)),
    }
    sales = deduplicate_postings(
        read_input(spark, data_dir, "ticket_sales"), "ticket_date", "total_amount"
    )
    return (
        series.compare_periods(sales, "ticket_date", "total_amount", periods)
        .withColumnsRenamed({f"count_{year}": f"postings_{year}" for year in periods})
        .withColumn("difference", F.col("average_2024") - F.col("average_2023"))
    )
