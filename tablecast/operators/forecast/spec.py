"""Specification of the columns and model terms of a time series."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from tablecast.functions.literals import quoted
from tablecast.functions.numbers import finite_or_null
from tablecast.operators.forecast.steps import Step
from tablecast.sources.sizing import partition_by

# Supported functions for aggregating a feature to one value per period.
_AGG_FUNCTIONS = {"sum": F.sum, "mean": F.avg, "min": F.min, "max": F.max}


class Term(NamedTuple):
    """A model term with one effect per ``group`` of periods, multiplied by ``value`` if set.

    Both ``group`` and ``value`` are SQL expressions.
    """

    name: str
    group: str
    value: str | None = None


@dataclass(frozen=True)
class SeriesSpec:
    """The specification of a long-format time series table.

    Attributes:
        time: a date or timestamp column. Rows in the same series and period are summed.
        target: the numeric column to forecast. Periods without a value are missing, not zero.
        series: the key columns that identify a series; empty for a single series.
        features: numeric or boolean columns that are also known for the periods to predict.
        categories: categorical columns that are also known for the periods to predict.
        min_points: the minimum number of periods required to fit a series.
        step: the length of a period. Inferred from the time column by default.
        combine: the aggregation (``sum``, ``mean``, ``min`` or ``max``) for each feature or category
            that may vary within a period. The job fails if an unlisted one varies.
    """

    time: str
    target: str
    series: tuple[str, ...] = ()
    features: tuple[str, ...] = ()
    categories: tuple[str, ...] = ()
    min_points: int = 28
    step: Step | None = None
    combine: Mapping[str, str] = field(default_factory=dict, hash=False)

    def __post_init__(self) -> None:
        if not set(self.combine.values()) <= set(_AGG_FUNCTIONS):
            raise ValueError(
                f"features combine by one of {list(_AGG_FUNCTIONS)}, not {self.combine}"
            )

    @classmethod
    def of_table(
        cls,
        history_df: DataFrame,
        time_col: str,
        target_col: str,
        series_cols: Sequence[str] = (),
        **options: Any,
    ) -> SeriesSpec:
        """Build a spec, classifying each remaining column as a feature or category by its type."""
        exog_schema = history_df.drop(time_col, target_col, *series_cols).schema
        features = [
            f.name
            for f in exog_schema
            if isinstance(f.dataType, NumericType | BooleanType)
        ]
        categories = [name for name in exog_schema.names if name not in features]
        return cls(
            time_col,
            target_col,
            tuple(series_cols),
            tuple(features),
            tuple(categories),
            **options,
        )

    @classmethod
    def from_stored(cls, data: dict[str, Any]) -> SeriesSpec:
        """Deserialise a spec from its JSON representation."""
        fields = {
            key: tuple(v) if isinstance(v, list) else v for key, v in data.items()
        }
        return cls(**{**fields, "step": Step(**data["step"])})

    def with_step(self, history_df: DataFrame) -> SeriesSpec:
        """Return a copy with ``step`` inferred if unset. The methods below require a step."""
        return replace(
            self, step=self.step or Step.infer(history_df, self.time, self.series)
        )

    @property
    def exogenous(self) -> tuple[str, ...]:
        """The columns required for prediction, in addition to the series keys and time."""
        return (*self.features, *self.categories)

    @property
    def period(self) -> str:
        """The SQL expression for the start of a row's period."""
        return self.step.start(quoted(self.time))

    def totals(self, history_df: DataFrame) -> DataFrame:
        """Aggregate to one row per series and period, bounding the size of high-volume series."""
        return history_df.groupBy(
            *self.series, F.expr(self.period).alias(self.time)
        ).agg(
            F.sum(finite_or_null(F.col(self.target))).alias(self.target),
            *[self._combined(name).alias(name) for name in self.exogenous],
        )

    def row_hash(self) -> Column:
        """Hash a row of :meth:`totals`. A series' fingerprint is the XOR of its row hashes."""
        return F.xxhash64(self.time, self.target, *self.exogenous)

    def gather(self, totals_df: DataFrame) -> DataFrame:
        """Partition by series key, so rows are shuffled before fitting widens or replicates them."""
        return partition_by(totals_df, *self.series) if self.series else totals_df

    def terms(self) -> list[Term]:
        """Return the model terms used for both fitting and prediction, with the seasonal term last.

        For periods of a day or less, terms interact with a weekend indicator: a school holiday
        affects a Tuesday far more than a Saturday.
        """
        period, step_days = self.period, self.step.days
        weekend_sql = f"int(weekday({period}) >= 5)" if step_days <= 1 else "0"
        time_of_year = (
            f"{'month' if self.step.unit == 'month' else 'weekofyear'}({period})"
        )
        return [
            *[Term("hour", f"hour({period}) * 2 + {weekend_sql}")] * (step_days < 1),
            *[Term("weekday", f"weekday({period}) + 1")] * (step_days <= 1),
            *[
                Term(name, weekend_sql, _finite_or_null_sql(quoted(name)))
                for name in self.features
            ],
            *[
                Term(name, _label_group_sql(quoted(name), weekend_sql))
                for name in self.categories
            ],
            Term("season", f"{time_of_year} * 2 + {weekend_sql}"),
        ]

    def _combined(self, name: str) -> Column:
        # Rows with a null time belong to no period, so exclude them from the conflict check.
        value = F.when(F.col(self.time).isNotNull(), F.col(name))
        if agg_name := self.combine.get(name):
            return _AGG_FUNCTIONS[agg_name](
                finite_or_null(value) if name in self.features else value
            )
        conflict_error = F.raise_error(
            f"{name} differs within a period; say how to combine its values"
        )
        return F.when(F.min(value) < F.max(value), conflict_error).otherwise(
            F.max(value)
        )


def _finite_or_null_sql(value_sql: str) -> str:
    return (
        f"if(abs(double({value_sql})) < double('infinity'), double({value_sql}), NULL)"
    )


def _label_group_sql(label_sql: str, weekend_sql: str) -> str:
    return (
        f"if({label_sql} IS NULL, NULL, xxhash64(string({label_sql}), {weekend_sql}))"
    )
