"""Backtesting and accuracy metrics on held-out periods."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecast.functions.numbers import finite_or_null, mae, mape, rmse, smape
from tablecast.operators.forecast.fitting import fit_each_series
from tablecast.operators.forecast.model import (
    METRICS,
    MODEL_COL,
    ForecastModel,
    with_forecast,
)
from tablecast.operators.forecast.spec import SeriesSpec
from tablecast.operators.forecast.steps import DAY
from tablecast.sources.scratch import written

_METRICS = (mae, rmse, mape, smape)


def backtest(
    history_df: DataFrame,
    spec: SeriesSpec,
    cutoffs: Sequence[date],
    horizon_days: int = 30,
    level: float = 0.95,
) -> DataFrame:
    """Refit each series up to each cutoff and evaluate it on the next ``horizon_days``.

    Returns one row per series and ``cutoff`` that has a fitted model and test data, with
    ``points``, ``mae``, ``rmse``, ``mape``, ``smape``, the interval ``coverage``, and the
    ``baseline_mae`` of predicting the training mean.
    """
    spec = spec.with_step(history_df)
    date_col = F.col(spec.time).cast("date")
    cutoff_col = F.col("cutoff")
    cutoffs = sorted(set(cutoffs))
    exploded_cutoffs = F.explode(F.lit(cutoffs))
    cutoff_spec = replace(spec, series=(*spec.series, "cutoff"))
    totals_df = written(spec.totals(history_df).dropna(subset=spec.target))

    train_df = spec.gather(totals_df.filter(date_col <= max(cutoffs)))
    model = ForecastModel(cutoff_spec, fit_each_series(train_df, spec, cutoffs))

    test_df = (
        totals_df.filter(
            (date_col > min(cutoffs))
            & (date_col <= max(cutoffs) + timedelta(horizon_days))
        )
        .withColumn("cutoff", exploded_cutoffs)
        .filter(F.datediff(date_col, cutoff_col).between(1, horizon_days))
    )
    return _compute_error_metrics(model, test_df, level)


def evaluated(
    model: ForecastModel, history_df: DataFrame, periods: int, level: float = 0.95
) -> ForecastModel:
    """Return ``model`` with holdout :meth:`ForecastModel.metrics` added to its model table.

    Each series is refitted with its last ``periods`` held out (at most 25% of its rows) and
    evaluated on that holdout. The metrics are the same as in :func:`backtest`.
    """
    spec = replace(model.spec, min_points=1)
    series_key = F.struct(*model.spec.series)
    series_window = Window.partitionBy(*spec.series or [series_key])
    recency_rank = F.row_number().over(series_window.orderBy(F.desc(spec.time)))
    is_holdout = recency_rank <= F.least(
        F.lit(periods), F.count("*").over(series_window) / 4
    )
    totals_df = spec.totals(history_df).dropna(
        subset=[spec.time, spec.target, *spec.exogenous]
    )
    totals_df = written(totals_df.withColumn("_tested", is_holdout))

    eval_model = ForecastModel(
        spec, fit_each_series(spec.gather(totals_df.filter("NOT _tested")), spec)
    )
    metrics_df = _compute_error_metrics(eval_model, totals_df.filter("_tested"), level)
    metrics_col = F.struct(*metrics_df.drop(*spec.series).columns).alias(METRICS)
    metrics_df = metrics_df.select(series_key.alias("_series"), metrics_col)
    models_df = model.table.drop(METRICS).join(
        metrics_df, series_key == F.col("_series"), "left"
    )
    return ForecastModel(model.spec, models_df.drop("_series"))


def interval_report(
    predictions_df: DataFrame, target: str, group_cols: Sequence[str] = ("step",)
) -> DataFrame:
    """Evaluate prediction intervals against the held-out ``target``, grouped by step by default.

    ``points`` counts the rows with both an actual and an interval. ``coverage`` should be close to
    the confidence level at every step. ``share_below`` and ``share_above`` are the fractions of
    actuals below and above the interval.
    """
    actual = finite_or_null(F.col(target))
    lower = F.col("lower_bound")
    upper = F.col("upper_bound")
    conditions = {
        "coverage": actual.between(lower, upper),
        "share_below": actual < lower,
        "share_above": actual > upper,
    }
    return (
        predictions_df.filter((actual + lower).isNotNull())
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("points"),
            *[
                F.avg(condition.cast("double")).alias(name)
                for name, condition in conditions.items()
            ],
            F.avg(upper - lower).alias("mean_width"),
            F.percentile_approx(upper - lower, 0.5).alias("median_width"),
            mae(actual, F.col("forecast")).alias("mae"),
        )
    )


def _compute_error_metrics(
    model: ForecastModel, test_df: DataFrame, level: float
) -> DataFrame:
    spec, model_col = model.spec, F.col(MODEL_COL)
    actual = F.col(spec.target)
    predictions_df = with_forecast(model.matched(test_df), spec, level)
    is_covered = actual.between(F.col("lower_bound"), F.col("upper_bound"))
    return predictions_df.groupBy(*spec.series).agg(
        F.count("*").alias("points"),
        mae(actual, model_col["train_total"] / model_col["train_points"]).alias(
            "baseline_mae"
        ),
        *[
            metric(actual, F.col("forecast")).alias(metric.__name__)
            for metric in _METRICS
        ],
        F.avg(is_covered.cast("double")).alias("coverage"),
    )


def seasonal_naive_errors(
    history_df: DataFrame, spec: SeriesSpec, cutoff: date
) -> DataFrame:
    """Compute per-series errors of a weekly seasonal naive forecast made at ``cutoff``."""
    date_col = F.col(spec.time)
    actual = F.col(spec.target)
    last_train_value = F.max_by(actual, F.when(date_col <= cutoff, date_col))
    totals_df = replace(spec, step=DAY).totals(history_df).filter(actual.isNotNull())
    # Collapse all days up to the cutoff into one row per weekday.
    collapsed_df = (
        spec.gather(totals_df)
        .groupBy(
            *spec.series,
            F.weekday(date_col).alias("_weekday"),
            F.greatest(date_col, F.lit(cutoff)),
        )
        .agg(
            F.max(date_col).alias(spec.time),
            F.max_by(actual, date_col).alias(spec.target),
        )
    )
    weekday_window = Window.partitionBy(*spec.series, "_weekday")
    predictions_df = collapsed_df.withColumn(
        "_naive", last_train_value.over(weekday_window)
    )
    return (
        predictions_df.filter((date_col > cutoff) & F.col("_naive").isNotNull())
        .groupBy(*spec.series)
        .agg(
            F.count("*").alias("points"),
            *[
                metric(actual, F.col("_naive")).alias(metric.__name__)
                for metric in _METRICS
            ],
        )
    )
