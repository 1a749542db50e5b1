"""Time step (frequency) inference and SQL expressions for period arithmetic."""

from __future__ import annotations

import cmath
import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tablecast.functions.literals import quoted
from tablecast.session import cached

# Maps each named interval to its length and base unit.
_STEP_LENGTHS = {
    "minute": (1, "minute"),
    "hour": (60, "minute"),
    "day": (1, "day"),
    "week": (7, "day"),
    "month": (1, "month"),
    "quarter": (3, "month"),
    "year": (12, "month"),
}
_DAYS_PER_UNIT = {"minute": 1 / 1_440, "day": 1.0, "month": 365.25 / 12}

# The epoch that units are counted from. It falls on a Monday.
_ORIGIN_SQL = "TIMESTAMP_NTZ '0001-01-01'"

# A gap must account for at least this fraction of all gaps to be a candidate step.
_MIN_GAP_FRACTION = 0.25

# Valid intraday step lengths in minutes. Gaps are rounded to the nearest one.
_INTRADAY_STEP_MINUTES = [
    minutes for minutes in range(1, 1_441) if 1_440 % minutes == 0
]

# Minimum phase alignment of timestamps within their periods, from 0 (none) to 1 (exact).
_MIN_PHASE_ALIGNMENT = 0.7


@dataclass(frozen=True)
class Step:
    """Periods of ``count`` minutes, days or months, shifted forward by ``offset`` units.

    By default, hours start on the hour, weeks on Monday and quarters in January. The period methods
    accept and return SQL expressions. A period is identified by its start: a ``timestamp_ntz`` for
    minute-based steps, otherwise a date. To tolerate timestamp jitter, the ``lead`` units before
    that start are also assigned to the period.
    """

    count: int = 1
    unit: str = "day"
    offset: int = 0
    lead: int = 0

    @classmethod
    def parse(cls, text: str) -> Step:
        """Parse a string such as ``week``, ``6 hours`` or ``15 minutes``."""
        match = re.fullmatch(
            rf"([1-9]\d*)? *({'|'.join(_STEP_LENGTHS)})s?", text.strip().lower()
        )
        if not match:
            raise ValueError(
                f"a step is a number of {', '.join(_STEP_LENGTHS)}; not {text!r}"
            )
        length, unit = _STEP_LENGTHS[match[2]]
        return cls(int(match[1] or 1) * length, unit)

    @classmethod
    def infer(
        cls,
        history_df: DataFrame,
        time_col: str,
        series_cols: Sequence[str],
        default: Step | None = None,
    ) -> Step:
        """Infer the step from the shortest common gap between timestamps or dates within a series.

        Timestamps may include seconds and jitter. If neither timestamps nor dates have a regular
        frequency, return ``default``. Without a default, raise ``ValueError``, unless no series has
        a gap, in which case the step is one day.
        """
        gaps = _find_common_gaps(history_df, time_col, series_cols)
        steps = [
            step
            for gap in gaps
            if gap.is_common and (step := _infer_step_from_gap(gap))
        ]
        if gaps and not steps and default is None:
            raise ValueError(f"the values of {time_col} keep no rhythm; give the step")
        return min(steps, key=lambda step: step.days, default=default or DAY)

    @property
    def days(self) -> float:
        """The mean length of a period in days."""
        return self.count * _DAYS_PER_UNIT[self.unit]

    def start(self, time_sql: str) -> str:
        """Return SQL for the start of the period containing ``time_sql``."""
        if self == DAY:
            return f"date({time_sql})"
        units = f"{self._units(time_sql)} + {self.lead}"
        return self._shifted(
            _ORIGIN_SQL, f"{units} - pmod({units} - {self.offset}, {self.count})"
        )

    def after(self, period: str, steps: str) -> str:
        """Return SQL that advances ``period`` by the given number of ``steps``."""
        return self._shifted(period, f"({steps}) * {self.count}")

    def days_between(self, start: str, end: str) -> str:
        """Return SQL for the number of days, possibly fractional, between two periods."""
        if self.unit == "minute":
            return f"(timestampdiff(MINUTE, {start}, {end}) / 1440)"
        return f"datediff({end}, {start})"

    def steps_between(self, start: str, end: str) -> str:
        """Return SQL for the number of steps between two periods."""
        return f"(({self._units(end)} - {self._units(start)}) div {self.count})"

    def _units(self, time_sql: str) -> str:
        return f"timestampdiff({self.unit}, {_ORIGIN_SQL}, CAST({time_sql} AS TIMESTAMP_NTZ))"

    def _shifted(self, time_sql: str, units: str) -> str:
        shifted_sql = (
            f"timestampadd({self.unit}, {units}, CAST({time_sql} AS TIMESTAMP_NTZ))"
        )
        return shifted_sql if self.unit == "minute" else f"date({shifted_sql})"


def _find_common_gaps(
    history_df: DataFrame, time_col: str, series_cols: Sequence[str]
) -> list[Row]:
    """Return the most frequent intraday and calendar gaps, with the mean phase of their end times."""
    minute, day = Step(1, "minute"), Step(1, "day")
    # Truncate to the minute so the distinct rows per series are bounded by its time span.
    times_df = history_df.select(
        F.struct(*series_cols).alias("key"), F.expr(minute.start(quoted(time_col)))
    )
    prev_time = F.lag("t").over(Window.partitionBy("key").orderBy("t"))
    pairs_df = (
        times_df.toDF("key", "t")
        .distinct()
        .withColumn("s", prev_time)
        .dropna(subset="s")
    )

    minutes = "timestampdiff(MINUTE, s, t)"
    months = "months_between(date(t), date(s))"
    rounding_cases = " ".join(
        f"WHEN {minutes} < {math.sqrt(lower * upper)} THEN {lower}"
        for lower, upper in zip(_INTRADAY_STEP_MINUTES, _INTRADAY_STEP_MINUTES[1:])
    )
    days = "datediff(t, s)"
    phase = f"2 * pi() * ({minute._units('t')} % length) / length"
    stack_sql = f"""stack(2,
        true, CASE {rounding_cases} ELSE 1440 END, 'minute', 0L,
        false, if({months} % 1 = 0, int({months}), {days}), if({months} % 1 = 0, 'month', 'day'),
        if({months} % 1 = 0, 0L, {day._units("t")} % {days})
    ) AS (on_clock, length, unit, offset)"""
    gaps_df = pairs_df.selectExpr("s", "t", stack_sql).filter("length > 0")
    counts_df = gaps_df.groupBy("on_clock", "length", "unit", "offset").agg(
        F.count("*").alias("gaps"),
        F.expr(f"min({minutes}) <= length AND length <= max({minutes})").alias(
            "is_met"
        ),
        *[
            F.expr(f"avg({trig_fn}({phase}))").alias(trig_fn)
            for trig_fn in ("cos", "sin")
        ],
    )
    total_exprs = [
        F.sum(F.when(F.col("on_clock") == is_intraday, F.col("gaps")))
        for is_intraday in (False, True)
    ]
    with cached(counts_df):
        total = F.lit(list(counts_df.agg(*total_exprs).first()))[
            F.col("on_clock").cast("int")
        ]
        fraction = F.col("gaps") / total
        ranked_df = counts_df.withColumn(
            "is_common", fraction >= _MIN_GAP_FRACTION
        ).orderBy(F.desc(fraction))
        return ranked_df.take(round(2 / _MIN_GAP_FRACTION))


def _infer_step_from_gap(gap: Row) -> Step | None:
    """Convert a common gap to a step, if possible. Whole days are handled only as calendar gaps."""
    if not gap.on_clock:
        return Step(gap.length, gap.unit, gap.offset)
    alignment, phase = cmath.polar(complex(gap.cos, gap.sin))
    if (
        gap.length == _INTRADAY_STEP_MINUTES[-1]
        or not gap.is_met
        or alignment < _MIN_PHASE_ALIGNMENT
    ):
        return None
    offset = phase / math.tau * gap.length
    if math.isclose(alignment, 1):
        return Step(gap.length, "minute", round(offset) % gap.length)
    resolution = gap.length // math.gcd(gap.length, 4)
    offset = round(offset / resolution) * resolution % gap.length
    return Step(gap.length, "minute", offset, lead=gap.length // 2)


DAY = Step()
WEEK = Step(7)
