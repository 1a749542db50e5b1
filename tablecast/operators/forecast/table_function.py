"""A SQL table function (UDTF) that fits a daily forecast at query time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tablecast.functions.normal import normal_width

_RESULT_SCHEMA = (
    "series array<string>, forecast_date date, forecast double, "
    "lower_bound double, upper_bound double"
)
_DEFAULT_OPTIONS = {"series_cols": [], "level": 0.95, "min_points": 28}
_REQUIRED_OPTIONS = {"time_col", "target_col", "periods"}


def register_forecast_function(
    spark: SparkSession, name: str = "trend_forecast"
) -> None:
    """Register a least-squares trend and weekday forecast as the SQL table function ``name``::

        SELECT series[0] AS shop, forecast_date, forecast, lower_bound, upper_bound
        FROM trend_forecast(
            input_data => TABLE(daily_sales) PARTITION BY shop,
            time_col => 'day', target_col => 'qty', series_cols => array('shop'),
            periods => 60, level => 0.95
        )

    Each series with at least ``min_points`` days (28 by default) is fitted with a single slope and
    an intercept per observed weekday. The output has a row for each of the ``periods`` days after
    the last observation, with nulls for weekdays that were never observed. For a single series, use
    ``WITH SINGLE PARTITION`` and omit ``series_cols``. Rows for the same day are summed, but
    pre-aggregating them in the input view is far cheaper.
    """
    spark.udtf.register(name, F.arrow_udtf(_TrendForecast, returnType=_RESULT_SCHEMA))


class _TrendForecast:
    """A UDTF that consumes one series as Arrow batches, keeping only its daily totals in memory."""

    def __init__(self):
        self.options = None
        self.series = None
        self.days = np.empty(0, np.int32)
        self.totals = np.empty(0)

    def eval(
        self, input_data: pa.RecordBatch, **kwargs: pa.Array
    ) -> Iterator[pa.Table]:
        options = {
            **_DEFAULT_OPTIONS,
            **{name: values[0].as_py() for name, values in kwargs.items()},
        }
        if set(options) != _REQUIRED_OPTIONS | set(_DEFAULT_OPTIONS):
            raise ValueError(
                f"give {sorted(_REQUIRED_OPTIONS)}, and optionally {sorted(_DEFAULT_OPTIONS)}"
            )
        keys = [
            input_data[name].unique().cast(pa.string())
            for name in options["series_cols"]
        ]
        series_key = [value for key in keys for value in key.to_pylist()]
        if len(series_key) != len(keys) or self.series not in (None, series_key):
            raise ValueError(
                f"the input table needs PARTITION BY {options['series_cols']}"
            )
        self.options, self.series = options, series_key

        days = input_data[options["time_col"]].cast(pa.date32()).cast(pa.int32())
        values = input_data[options["target_col"]].cast(pa.float64(), safe=False)
        is_valid = pc.and_(days.is_valid(), pc.is_finite(values))
        self.days, index = np.unique(
            np.append(self.days, days.filter(is_valid)), return_inverse=True
        )
        self.totals = np.bincount(
            index, np.append(self.totals, values.filter(is_valid))
        )
        return iter(())

    def terminate(self) -> Iterator[pa.Table]:
        if self.options is None or len(self.days) < max(self.options["min_points"], 1):
            return
        future_days = self.days[-1] + np.arange(
            1, self.options["periods"] + 1, dtype=np.int32
        )
        with np.errstate(all="ignore"):
            forecast, std_error = _forecast_least_squares(
                self.days, self.totals, future_days
            )
        margin = normal_width(float(self.options["level"])) * std_error
        yield pa.table(
            {
                "series": pa.array(
                    [self.series] * len(future_days), pa.list_(pa.string())
                ),
                "forecast_date": pa.array(future_days).cast(pa.date32()),
                "forecast": pa.array(forecast, from_pandas=True),
                "lower_bound": pa.array(forecast - margin, from_pandas=True),
                "upper_bound": pa.array(forecast + margin, from_pandas=True),
            }
        )


def _forecast_least_squares(
    days: np.ndarray, values: np.ndarray, future_days: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return forecasts and their standard errors, with NaN for weekdays that were never observed."""
    weekday = days % 7
    future_weekday = future_days % 7
    counts = np.bincount(weekday, minlength=7)
    mean_day = np.bincount(weekday, days, 7) / counts
    mean_value = np.bincount(weekday, values, 7) / counts
    x = days - mean_day[weekday]
    y = values - mean_value[weekday]
    slope = (x @ y) / (x @ x)
    variance = np.sum((y - slope * x) ** 2) / (len(days) - np.count_nonzero(counts) - 1)
    future_x = future_days - mean_day[future_weekday]
    variance_factor = 1 + 1 / counts[future_weekday] + future_x**2 / (x @ x)
    return mean_value[future_weekday] + slope * future_x, np.sqrt(
        variance * variance_factor
    )
