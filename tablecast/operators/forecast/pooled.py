"""Pooled forecast model: a per-series level times a day-class factor shared by all series.

A series needs only one day of history, because weekly seasonality and holiday effects are estimated
across all series. The fit is equivalent to a Poisson regression: fitted totals equal actual totals
for every series and every class.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecast.functions.literals import typed_literal
from tablecast.session import materialize

_MAX_CLASSES = 1_000


@dataclass(frozen=True)
class PooledModel:
    """A fitted pooled model.

    Attributes:
        levels: the series key columns and a ``level`` column.
        factors: one factor per day class, or ``None`` if the class was never observed.
    """

    levels: DataFrame
    factors: list[float | None]

    @classmethod
    def fit(
        cls,
        daily_df: DataFrame,
        series_cols: Sequence[str],
        target: Column,
        day_class: Column,
        class_count: int,
        tolerance: float = 1e-8,
        max_iterations: int = 100,
    ) -> PooledModel:
        """Fit the model to a non-negative ``target``. ``day_class`` is a zero-based class index.

        The levels have a closed form given the factors, so only the factors are optimised, using
        Newton's method. Each iteration scans one summary row per series and collects a
        class-by-class matrix.
        """
        if class_count > _MAX_CLASSES:
            raise ValueError(
                f"at most {_MAX_CLASSES} classes can be pooled, not {class_count}"
            )
        summary_df = materialize(
            daily_df.groupBy(*series_cols, day_class.alias("class"))
            .agg(
                F.count(target).alias("days"),
                F.sum(target.cast("double")).alias("total"),
            )
            .filter(F.col("days") > 0)
            .groupBy(*series_cols)
            .agg(
                F.collect_list(F.struct("class", "days", "total")).alias("cells"),
                F.sum("total").alias("series_total"),
            )
        )
        days = np.zeros(class_count)
        totals = np.zeros(class_count)
        class_totals_df = (
            summary_df.select(F.inline("cells")).groupBy("class").sum("days", "total")
        )
        for index, class_days, class_total in class_totals_df.collect():
            days[index], totals[index] = class_days, class_total

        factors = totals / np.maximum(days, 1)
        for _ in range(max_iterations):
            overlap = _compute_overlap_matrix(summary_df, factors)
            if np.all(np.abs(overlap.sum(axis=1) - totals) <= tolerance * totals):
                level = F.try_divide("series_total", _exposure(factors))
                levels_df = summary_df.select(
                    *series_cols, F.coalesce(level, F.lit(0.0)).alias("level")
                )
                return cls(
                    levels_df,
                    [f if count else None for f, count in zip(factors.tolist(), days)],
                )
            factors = factors * np.exp(_newton_step(overlap, totals))
        raise RuntimeError(
            f"the class factors did not settle in {max_iterations} passes"
        )

    def forecast(self, day_class: Column) -> Column:
        """Return the forecast expression for a row of :attr:`levels` and a given ``day_class``."""
        return F.col("level") * typed_literal(self.factors, "array<double>")[day_class]


def _weight(cell: Column, factors: np.ndarray) -> Column:
    return (
        cell["days"] * typed_literal(factors.tolist(), "array<double>")[cell["class"]]
    )


def _exposure(factors: np.ndarray) -> Column:
    """Return the expected total of a series at level 1."""
    return F.aggregate(
        "cells", F.lit(0.0), lambda acc, cell: acc + _weight(cell, factors)
    )


def _compute_overlap_matrix(summary_df: DataFrame, factors: np.ndarray) -> np.ndarray:
    """For each pair of classes, sum each series' total times its fitted shares in both classes.

    Each row of the matrix sums to the fitted total of its class.
    """
    days = F.map_from_arrays("cells.class", "cells.days")
    classes = F.sequence(F.lit(0), F.lit(len(factors) - 1))
    days_by_class = array_to_vector(
        F.transform(classes, lambda index: F.zeroifnull(days[index]))
    )
    cell = F.col("cell")
    weighted_days_df = (
        summary_df.filter(F.col("series_total") > 0)
        .withColumn("days_by_class", days_by_class)
        .withColumn("scale", F.col("series_total") / _exposure(factors) ** 2)
        .withColumn("cell", F.explode("cells"))
        .withColumn("weight", F.col("scale") * _weight(cell, factors))
        .filter(F.col("weight") > 0)
        .groupBy(cell["class"])
        .agg(Summarizer.sum(F.col("days_by_class"), F.col("weight")))
    )
    matrix = np.zeros((len(factors), len(factors)))
    for index, weighted_sum in weighted_days_df.collect():
        matrix[index] = weighted_sum.toArray() * factors
    return matrix


def _newton_step(overlap: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return the Newton update to the log factors, damped so it always improves the likelihood."""
    fitted = overlap.sum(axis=1)
    scale = 1 / np.sqrt(np.where(fitted > 0, fitted, 1))
    hessian = (np.diag(fitted) - overlap) * np.outer(scale, scale)
    # Levels and factors are only identified up to scale; a small ridge avoids a singular matrix.
    hessian += 1e-12 * np.eye(len(totals))
    step = scale * np.linalg.solve(hessian, scale * (totals - fitted))
    step_range = np.ptp(step)
    return step * np.log1p(step_range) / step_range if step_range else step
