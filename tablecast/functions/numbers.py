"""Finite-value checks and aggregate metrics for prediction error."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return whether ``value`` is finite, or null for null. Supports Parquet predicate pushdown."""
    return value.between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: Column) -> Column:
    """Cast ``value`` to double, replacing NaN and infinite values with null."""
    number = value.cast("double")
    return F.when(is_finite(number), number)


def mae(actual: Column, predicted: Column) -> Column:
    """Compute the mean absolute error."""
    return F.avg(F.abs(actual - predicted))


def rmse(actual: Column, predicted: Column) -> Column:
    """Compute the root mean squared error."""
    return F.sqrt(F.avg(F.pow(actual - predicted, 2)))


def mape(actual: Column, predicted: Column) -> Column:
    """Compute the mean absolute percentage error as a fraction, ignoring zero actuals."""
    return F.avg(F.try_divide(F.abs(actual - predicted), F.abs(actual)))


def guarded_mape(actual: Column, predicted: Column) -> Column:
    """Compute :func:`mape` over all rows, clamping the denominator to at least 2^-52.

    A single zero actual can make the result extremely large.
    """
    denominator = F.greatest(F.abs(actual), F.lit(sys.float_info.epsilon))
    return F.avg(F.abs(actual - predicted) / denominator)


def smape(actual: Column, predicted: Column) -> Column:
    """Compute the symmetric mean absolute percentage error, from 0 to 2, treating 0/0 as 0."""
    denominator = F.abs(actual) + F.abs(predicted)
    return F.avg(
        F.when(denominator == 0, 0.0).otherwise(
            2 * F.abs(actual - predicted) / denominator
        )
    )
