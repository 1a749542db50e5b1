"""A calendar dimension keyed by date and category, and alignment of fact tables to it."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecast.functions.times import day_name, in_iso_weeks, iso_weekday, month_name


@dataclass(frozen=True)
class Calendar:
    """The cross product of the dates from ``first_day`` to ``last_day`` and ``categories``."""

    first_day: date
    last_day: date
    category: str
    categories: tuple[str, ...]
    holiday_weeks: frozenset[int] = frozenset()
    day: str = "date_value"

    def fields(self, day: Column) -> dict[str, Column]:
        """Return date attribute columns. The weekday number is a string because it is categorical."""
        return {
            "year": F.year(day),
            "month": F.month(day),
            "month_name": month_name(day),
            "day_of_month": F.dayofmonth(day),
            "day_of_week": iso_weekday(day).cast("string"),
            "day_name": day_name(day),
            "week_of_year": F.weekofyear(day),
            "day_of_year": F.dayofyear(day),
            "is_school_holiday_week": self.is_holiday(day).cast("int"),
        }

    def is_holiday(self, day: Column) -> Column:
        """Return whether ``day`` falls in a holiday week."""
        return in_iso_weeks(day, self.holiday_weeks)

    def covers(self, day: Column) -> Column:
        """Return whether a row's ``day`` and category are in the calendar."""
        is_known_category = F.col(self.category).isin(*self.categories)
        return day.between(self.first_day, self.last_day) & is_known_category

    def slots(self, spark: SparkSession) -> DataFrame:
        """Build a date spine with one row per day and category."""
        offsets_df = spark.range(
            (self.last_day - self.first_day).days + 1, numPartitions=1
        )
        day = F.date_add(F.lit(self.first_day), F.col("id").cast("int"))
        category = F.explode(F.lit(list(self.categories)))
        return offsets_df.select(day.alias(self.day), category.alias(self.category))

    def dimension(self, spark: SparkSession) -> DataFrame:
        """Build the calendar dimension table by adding :meth:`fields` to :meth:`slots`."""
        return self.slots(spark).withColumns(self.fields(F.col(self.day)))

    def align(self, facts_df: DataFrame) -> DataFrame:
        """Right outer join ``facts_df`` to the calendar on its day and category columns.

        A direct join would shuffle all facts onto a few thousand keys. Since the calendar is
        computed, matching facts only need a filter and derived columns; an anti join then finds
        the calendar rows with no facts. Filters on the result are pushed down to the fact scan.
        """
        join_keys = [self.day, self.category]
        matched_df = facts_df.filter(self.covers(F.col(self.day)))
        missing_df = self.slots(facts_df.sparkSession).join(
            matched_df.select(join_keys).distinct(), join_keys, "anti"
        )
        aligned_df = matched_df.unionByName(missing_df, allowMissingColumns=True)
        return aligned_df.withColumns(self.fields(F.col(self.day)))


@dataclass(frozen=True)
class TimeSplit:
    """A date split: training ends ``holdout_days`` before today, then prediction runs to the horizon."""

    today: date = field(default_factory=date.today)
    holdout_days: int = 30
    horizon_days: int = 60

    @property
    def last_training_day(self) -> date:
        """The last day of the training period."""
        return self.today - timedelta(self.holdout_days)

    @property
    def first_predicting_day(self) -> date:
        """The first day of the holdout period."""
        return self.last_training_day + timedelta(1)

    @property
    def last_predicting_day(self) -> date:
        """The last day of the forecast horizon."""
        return self.today + timedelta(self.horizon_days)

    def is_training(self, day: Column) -> Column:
        """Return whether ``day`` belongs to the training set."""
        return day <= self.last_training_day

    def is_predicting(self, day: Column) -> Column:
        """Return whether ``day`` belongs to the prediction set."""
        return day.between(self.first_predicting_day, self.last_predicting_day)

    def name(self, day: Column) -> Column:
        """Return the split name: ``training``, ``predicting``, or null beyond the horizon."""
        return F.when(self.is_training(day), "training").when(
            self.is_predicting(day), "predicting"
        )
