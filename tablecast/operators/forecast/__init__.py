"""Forecasting for one or many time series, with prediction intervals, backtests and explanations."""

from tablecast.operators.forecast.backtest import (
    backtest,
    evaluated,
    interval_report,
    seasonal_naive_errors,
)
from tablecast.operators.forecast.model import (
    ForecastModel,
    SeriesError,
    actual_vs_forecast,
)
from tablecast.operators.forecast.pooled import PooledModel
from tablecast.operators.forecast.spec import SeriesSpec
from tablecast.operators.forecast.steps import DAY, WEEK, Step

__all__ = [
    "DAY",
    "WEEK",
    "ForecastModel",
    "PooledModel",
    "SeriesError",
    "SeriesSpec",
    "Step",
    "actual_vs_forecast",
    "backtest",
    "evaluated",
    "interval_report",
    "seasonal_naive_errors",
]
