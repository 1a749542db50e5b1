"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
_WEEKDAYS = "Mon Tue Wed Thu Fri Sat Sun".split()


def iso_weekday(day: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def month_name(day: Column) -> Column:
    """Return ``Jan`` to ``Dec``. Avoids ``monthname``, which builds a formatter for every row."""
    return F.element_at(F.lit(_MONTHS), F.month(day))


def day_name(day: Column) -> Column:
    """Return the abbreviated weekday name, ``Mon`` to ``Sun``."""
    return F.element_at(F.lit(_WEEKDAYS), iso_weekday(day))


def is_weekend(day: Column) -> Column:
    """Return whether ``day`` is a Saturday or Sunday."""
    return iso_weekday(day) >= 6


def in_iso_weeks(day: Column, weeks: Collection[int]) -> Column:
    """Return whether ``day`` falls in one of the given ISO weeks."""
    return F.weekofyear(day).isin(sorted(weeks))


def month_start(timestamp: Column) -> Column:
    """Truncate a date or ``timestamp_ntz`` to the first of the month, aliased ``month_start``."""
    return F.trunc(timestamp.cast("date"), "month").alias("month_start")


def explode_date_range(start: Column, end: Column) -> Column:
    """Generate one row per day from ``start`` to ``end`` inclusive; none if ``end`` is earlier."""
    return F.explode(F.when(start <= end, F.sequence(start, end)))


def timestamp_ntz_literal(timestamp: datetime | str) -> Column:
    """Create a ``timestamp_ntz`` literal; plain ``lit`` would apply the system time zone."""
    return F.lit(str(timestamp)).cast("timestamp_ntz")


def format_timestamp_ntz(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    # date_format would convert through the session time zone and shift times in its DST gap.
    return F.substring_index(timestamp.cast("string"), ".", 1)


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz``, interpreted as UTC, to Unix seconds, rounding down."""
    days = F.unix_date(timestamp.cast("date")).cast("long")
    return (
        days * 86_400
        + F.hour(timestamp) * 3_600
        + F.minute(timestamp) * 60
        + F.second(timestamp)
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), timestamp_ntz_literal("1970-01-01")
    )
