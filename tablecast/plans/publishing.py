"""Publish ticket data as catalog tables for SQL-only users."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecast.functions.times import timestamp_ntz_literal, month_start
from tablecast.operators.calendar import TimeSplit
from tablecast.plans.cinema import BUSINESS_DATE, CALENDAR
from tablecast.sources.inputs import read_input
from tablecast.sources.named_tables import CatalogTable
from tablecast.sources.store import Store
from tablecast.sql import set_variables

MONTH_COLUMN = "month_start"


def create_postings_table(table: CatalogTable, postings: DataFrame) -> None:
    """Publish deduplicated ``postings`` partitioned by month. Null dates get their own partition."""
    df = (
        _add_month_column(postings).distinct().withColumn("written_by", F.lit("create"))
    )
    table.publish(df, partition_by=MONTH_COLUMN, defaults={"written_by": "'append'"})


def append_postings(table: CatalogTable, postings: DataFrame) -> None:
    """Append ``postings`` that are known to be new. ``written_by`` defaults to ``'append'``."""
    table.append(_add_month_column(postings).distinct())


def merge_postings_by_month(table: CatalogTable, postings: DataFrame) -> None:
    """Idempotently merge new or already loaded ``postings`` into their month partitions."""
    table.reload(
        _add_month_column(postings),
        lambda df: df.withColumn("written_by", F.lit("reload")).distinct(),
    )


def ticket_catalog_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    schema: str | None = None,
    today: date = BUSINESS_DATE,
    append_since: datetime = datetime(2024, 1, 1),
    reload_since: datetime = datetime(2024, 7, 1),
) -> DataFrame:
    """Publish the calendar and the postings as catalog tables, and query them in plain SQL.

    The tables are ``calendar`` and ``postings`` in ``schema``, which by default is named after the
    store. Postings are split into three batches by ``loaded_at``, and ``written_by`` records which
    load last wrote each row. The query reads ``today`` from the session variable ``business_date``.
    """
    store = Store(spark, store_dir)
    calendar, table = (
        store.named_table(name, schema) for name in ("calendar", "postings")
    )
    calendar.publish(CALENDAR.dimension(spark).drop(CALENDAR.category).distinct())

    postings = read_input(spark, data_dir, "ticket_sales")
    loaded_at = F.col("loaded_at")
    is_historical = loaded_at < timestamp_ntz_literal(append_since)
    is_late = loaded_at >= timestamp_ntz_literal(reload_since)
    create_postings_table(table, postings.filter(is_historical))
    append_postings(table, postings.filter(~is_historical & ~is_late))
    merge_postings_by_month(table, postings.filter(is_late))

    set_variables(spark, business_date=today)
    # The calendar is small enough to broadcast: one row per day for five years.
    return spark.sql(
        f"""
        SELECT /*+ BROADCAST(calendar) */
               posting_id, cinema_id, ticket_date, ticket_type, qty, total_amount,
               month_start, written_by, is_school_holiday_week,
               ticket_date <= date_sub(session.business_date, :holdout_days) AS is_training
        FROM {table.identifier}
        LEFT JOIN {calendar.identifier} AS calendar ON ticket_date = date_value
        """,
        args={"holdout_days": TimeSplit(today).holdout_days},
    )


def _add_month_column(postings: DataFrame) -> DataFrame:
    return postings.withColumn(MONTH_COLUMN, month_start(F.col("ticket_date")))
