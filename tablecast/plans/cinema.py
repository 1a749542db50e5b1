"""The cinema chain's calendar, price list and daily series, shared by the ticket jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecast.functions.nulls import all_not_null
from tablecast.operators.calendar import Calendar
from tablecast.sources.sizing import partition_by

# Default as-of date for jobs; sales data is available through the previous day.
BUSINESS_DATE = date(2024, 7, 1)

TICKET_TYPES = ("Adult", "Child", "Senior")

# The ISO weeks in which schools are closed.
SCHOOL_HOLIDAY_WEEKS = frozenset(
    {8, 9, 14, 15, 16, 17, 22, 23, 31, 32, 33, 34, 35, 36, 44, 45, 51, 52, 53}
)

CALENDAR = Calendar(
    first_day=date(2020, 1, 1),
    last_day=date(2024, 12, 29),
    category="ticket_type",
    categories=TICKET_TYPES,
    holiday_weeks=SCHOOL_HOLIDAY_WEEKS,
)

CINEMA_SERIES = ("cinema_id", "ticket_type")

# The only calendar feature that the forecaster cannot derive from the date automatically.
HOLIDAY_FEATURE = {
    "holiday": f"weekofyear(ticket_date) IN {tuple(sorted(SCHOOL_HOLIDAY_WEEKS))}"
}


class TicketRule(NamedTuple):
    """List price, base revenue range and day-type multipliers for a ticket type."""

    ticket_type: str
    price: Decimal
    lowest_base: int
    highest_base: int
    holiday_weekday: float
    holiday_weekend: float
    term_weekday: float
    term_weekend: float


# The price list and the demand pattern of each ticket type.
TICKET_RULES = (
    TicketRule("Adult", Decimal("10.95"), 1250, 1500, 3.0, 4.0, 2.0, 2.5),
    TicketRule("Child", Decimal("6.95"), 800, 900, 4.0, 4.0, 0.5, 2.0),
    TicketRule("Senior", Decimal("8.00"), 700, 750, 1.0, 0.8, 2.0, 1.75),
)


def get_rule_value(field: str, rules: Sequence[TicketRule] = TICKET_RULES) -> Column:
    """Look up ``field`` in the rule for each row's ``ticket_type``, or null if there is no rule."""
    pairs = [
        F.lit(item)
        for rule in rules
        for item in (rule.ticket_type, getattr(rule, field))
    ]
    return F.create_map(*pairs)[F.col("ticket_type")]


def deduplicate_postings(
    postings_df: DataFrame, *columns: str, together: Sequence[str] = ("posting_id",)
) -> DataFrame:
    """Select ``posting_id`` and ``columns`` and drop duplicates, shuffling only those columns.

    Apply filters first: resent postings are exact duplicates, so a filter treats all copies alike.
    Pass a downstream aggregation's grouping keys as ``together`` to avoid a second shuffle.
    """
    return partition_by(
        postings_df.select("posting_id", *columns), *together
    ).distinct()


def is_valid_sale(today: date, by: Sequence[str] = CINEMA_SERIES) -> Column:
    """Return a predicate for postings that count towards a series keyed by the ``by`` columns."""
    history_calendar = replace(CALENDAR, last_day=today - timedelta(1))
    return history_calendar.covers(F.col("ticket_date")) & all_not_null([*by, "qty"])


def aggregate_daily_tickets(
    postings_df: DataFrame, today: date, by: Sequence[str] = CINEMA_SERIES
) -> DataFrame:
    """Sum ``qty`` per series and ``ticket_date`` before ``today``, and add a ``holiday`` flag.

    Days with no valid postings are omitted rather than zero-filled.
    """
    keys = [*by, "ticket_date"]
    sales_df = deduplicate_postings(
        postings_df.filter(is_valid_sale(today, by)), *keys, "qty", together=keys
    )
    daily_df = sales_df.groupBy(keys).agg(F.sum("qty").alias("qty"))
    return daily_df.withColumns(holiday_feature())


def holiday_feature() -> dict[str, Column]:
    """Return :data:`HOLIDAY_FEATURE` as a mapping from name to column expression."""
    return {name: F.expr(sql) for name, sql in HOLIDAY_FEATURE.items()}
