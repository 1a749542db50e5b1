"""Fit one lightweight model per series.

The model is additive on an inverse hyperbolic sine scale, which makes effects multiplicative like a
log transform but supports zero and negative values::

    asinh(target / unit) = level + slope * days + one effect per term + noise

Effects are group means with empirical Bayes shrinkage towards zero, estimated by backfitting
(Hastie and Tibshirani, 1990). Outliers are downweighted. The level is re-estimated every four
weeks, so a level shift moves the forecast without biasing the trend. A week of the year gets an
effect only to the extent that it is consistent across years. A feature that the target is
proportional to, such as tickets sold for revenue, is also asinh-transformed.

If the last value is a clearly better predictor than the level, the series is modelled as a random
walk on either the transformed or the original scale; see :mod:`.walks`. Prediction intervals come
from the backtest errors of the selected method; see :mod:`.calibration`.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import date
from functools import lru_cache
from itertools import compress, islice
from statistics import NormalDist
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablecast.operators.forecast.calibration import (
    ErrorFunction,
    compute_interval_margins,
    iter_backtest_splits,
)
from tablecast.operators.forecast.spec import SeriesSpec
from tablecast.operators.forecast.walks import SeasonalRandomWalk

FITTED = "fitted"
SKIPPED = "skipped"

_MODEL_SCHEMA = """
    status string, reason string, train_points bigint, train_total double, train_rmse double,
    first_date date, last_date date, last_time timestamp_ntz, fingerprint bigint,
    unit double, level double, slope double, path array<double>, margins array<double>,
    trend_spread double,
    terms array<struct<
        effect: map<bigint, double>, variance: map<bigint, double>,
        unseen_variance: double, unit: double, center: double, spread: double, credit: double
    >>
"""

_BACKFIT_ITERATIONS = 5
_LEVEL_DAYS = 28
_MIN_LEVEL_STEPS = 4
_LEVELS_PER_YEAR = 13

# Minimum number of level changes required to estimate a trend.
_MIN_TREND_STEPS = 4

# Under the prior, a typical effect is about a factor of exp(0.5).
_PRIOR_VARIANCE = 0.25

# Avoids division by zero for a constant series.
_MIN_VARIANCE = 1e-12

# Observations more than this many standard deviations from the fit are downweighted.
_OUTLIER_SIGMAS = 2.5

# A feature whose correlation with the target exceeds this is fitted before the calendar terms,
# which would otherwise absorb the weekly pattern that the feature and target share.
_LEADING_FEATURE_CORRELATION = 0.9

# Method selection and calibration use this many recent periods, which best represent future ones.
_MAX_BACKTEST_STEPS = 2_048

# Random walks are considered if one has a one-step-ahead error below the first ratio, relative to
# the level forecast. Across all horizons, each must then beat the simpler methods by the second
# ratio. Improvements this large rarely occur by chance.
_ERROR_RATIO_VS_LEVEL = 0.75
_ERROR_RATIO_VS_RULE = 0.9

# With a unit this many times the largest value, the asinh transform is linear to twelve digits.
_LINEAR_SCALE_THRESHOLD = 1e6


def fit_each_series(
    totals_df: DataFrame, spec: SeriesSpec, cutoffs: Sequence[date] = ()
) -> DataFrame:
    """Build the model table from :meth:`SeriesSpec.totals`: one row per series, fitted or skipped.

    With ``cutoffs``, each series is read once and gets one row per ``cutoff``, fitted up to that date.
    """
    columns = [
        F.col(spec.time).cast("timestamp_ntz").alias("_time"),
        F.col(spec.target).alias("_target"),
        spec.row_hash().alias("_hash"),
    ]
    for index, term in enumerate(spec.terms()):
        columns.append(F.expr(term.group).alias(f"_group{index}"))
        if term.value is not None:
            columns.append(F.expr(term.value).alias(f"_value{index}"))

    model_schema = StructType.fromDDL("cutoff date," * bool(cutoffs) + _MODEL_SCHEMA)
    arrow_schema = to_arrow_schema(model_schema)
    series_cols = list(spec.series)
    min_points = max(spec.min_points, 1)
    is_exogenous = [term.name in spec.exogenous for term in spec.terms()]
    step_days = spec.step.days

    def build_model_row(periods: pa.Table) -> dict[str, Any]:
        row = _fit_series_model(
            periods.drop_null(), is_exogenous, min_points, step_days
        )
        return row | {"fingerprint": np.bitwise_xor.reduce(periods["_hash"].to_numpy())}

    def fit_series(periods: pa.Table) -> pa.Table:
        sorted_periods = periods.drop_columns(series_cols).sort_by("_time")
        if cutoffs:
            days = sorted_periods["_time"].to_numpy().astype("datetime64[D]")
            end_indices = days.searchsorted(np.array(cutoffs, days.dtype), "right")
            rows = [
                build_model_row(sorted_periods[:end]) | {"cutoff": cutoff}
                for cutoff, end in zip(cutoffs, end_indices)
            ]
        else:
            rows = [build_model_row(sorted_periods)]
        model_table = pa.Table.from_pylist(rows, arrow_schema)
        for name in reversed(series_cols):
            model_table = model_table.add_column(
                0, name, periods[name].take([0] * len(rows))
            )
        return model_table

    key_fields = totals_df.select(series_cols).schema.toNullable().fields
    grouped = totals_df.select(*series_cols, *columns).groupBy(*series_cols)
    return grouped.applyInArrow(
        fit_series, StructType(key_fields + model_schema.fields)
    )


class _TermEffects:
    """Per-group effect estimates for one term, updated during backfitting."""

    def __init__(self, groups: np.ndarray, values: np.ndarray | None = None):
        self.groups, self.index = np.unique(groups, return_inverse=True)
        self.learns_prior = values is None
        self.center = 0.0 if values is None else values.mean()
        self.values = 1.0 if values is None else values - self.center
        self.prior = _PRIOR_VARIANCE / (
            np.var(self.values) if np.ptp(self.values) else 1.0
        )
        self.effect = self.variance = np.zeros(len(self.groups))
        self.fitted = np.zeros(len(groups))
        self.unit = None
        self.leads = False
        self.credit = 0.0

    def refit(
        self, residual: np.ndarray, weight: np.ndarray, noise_variance: float
    ) -> np.ndarray:
        """Fit this term to its partial residual and return the updated residual."""
        partial_residual = residual + self.fitted
        precision = (
            np.bincount(self.index, weight * self.values**2)
            + noise_variance / self.prior
        )
        self.effect = (
            np.bincount(self.index, weight * self.values * partial_residual) / precision
        )
        self.variance = noise_variance / precision
        if self.learns_prior:
            self.prior = np.mean(self.effect**2 + self.variance)
        self.fitted = self.effect[self.index] * self.values
        return partial_residual - self.fitted

    def drop(self) -> None:
        """Remove the term from the model by zeroing its effects and variances."""
        self.effect = self.variance = np.zeros_like(self.effect)
        self.fitted, self.prior = np.zeros_like(self.fitted), 0.0

    def parameters_used(self) -> float:
        """Return the effective degrees of freedom after shrinkage."""
        return np.sum(np.clip(1 - self.variance / self.prior, 0, 1))

    def inputs(self) -> tuple[np.ndarray, ...]:
        """Return the term's input columns: group indices and, for a numeric term, values."""
        return (self.index,) if self.learns_prior else (self.index, self.values)

    def stored(self) -> dict[str, Any]:
        """Serialize the term for the model table."""
        groups = self.groups.tolist()
        return {
            "effect": list(zip(groups, self.effect.tolist())),
            "variance": list(zip(groups, self.variance.tolist())),
            "unseen_variance": self.prior,
            "unit": self.unit,
            "center": self.center,
            "spread": self.fitted.std(),
            "credit": self.credit,
        }


class _NumericFeatureEffects(_TermEffects):
    """Effects of a numeric feature, asinh-transformed if the target is proportional to it."""

    def __init__(
        self, groups: np.ndarray, values: np.ndarray, scaled_target: np.ndarray
    ):
        unit = _estimate_linear_threshold(values)
        scaled_values = np.arcsinh(values / unit)
        raw_corr, scaled_corr = (
            _abs_correlation(v, scaled_target) for v in (values, scaled_values)
        )
        is_proportional = scaled_corr > max(
            raw_corr + 1e-9, _LEADING_FEATURE_CORRELATION
        )
        super().__init__(groups, scaled_values if is_proportional else values)
        self.unit = unit if is_proportional else None
        self.leads = max(raw_corr, scaled_corr) > _LEADING_FEATURE_CORRELATION


class _SeasonalEffects(_TermEffects):
    """Seasonal effects that treat each year, rather than each day, as one observation."""

    def __init__(self, groups: np.ndarray, year: np.ndarray):
        super().__init__(groups)
        cells, self.cell = np.unique(
            year * len(self.groups) + self.index, return_inverse=True
        )
        self.cell_group = cells % len(self.groups)
        self.years = np.bincount(self.cell_group)
        self.prior, self.from_other_years = _MIN_VARIANCE, self.fitted

    def refit(
        self, residual: np.ndarray, weight: np.ndarray, noise_variance: float
    ) -> np.ndarray:
        """Refit the term, applying more shrinkage to weeks that vary more between years."""
        degrees_of_freedom = self.years - 1
        if not degrees_of_freedom.any():
            return residual
        partial_residual = residual + self.fitted
        cell_means = np.bincount(self.cell, weight * partial_residual) / np.bincount(
            self.cell, weight
        )
        group_means = np.bincount(self.cell_group, cell_means) / self.years
        sum_squares = np.bincount(
            self.cell_group, (cell_means - group_means[self.cell_group]) ** 2
        )
        sampling_variance = (
            sum_squares + sum_squares.sum() / degrees_of_freedom.sum()
        ) / self.years**2
        self.prior = max(
            _weighted_mean(group_means**2 - sampling_variance, degrees_of_freedom),
            _MIN_VARIANCE,
        )
        shrinkage_weight = self.prior / (self.prior + sampling_variance)
        self.effect, self.variance = (
            shrinkage_weight * group_means,
            shrinkage_weight * sampling_variance,
        )
        self.fitted = self.effect[self.index]
        other_years_sum = (group_means * self.years)[self.index] - cell_means[self.cell]
        self.from_other_years = (shrinkage_weight / degrees_of_freedom.clip(1))[
            self.index
        ] * other_years_sum
        return partial_residual - self.fitted


class _BackfitResult(NamedTuple):
    """Fitted parameters for one series, plus the data needed to backtest it.

    ``adjusted`` is the scaled target with all term effects except the seasonal one removed.
    ``plain`` also removes the slope and the leave-one-year-out seasonal effect. ``optimism`` is the
    factor by which in-sample residuals underestimate the noise.
    """

    parameters: dict[str, Any]
    trend: np.ndarray
    adjusted: np.ndarray
    plain: np.ndarray
    weight: np.ndarray
    sigma: float
    optimism: float


def _fit_series_model(
    periods: pa.Table, is_exogenous: list[bool], min_points: int, step_days: float
) -> dict[str, Any]:
    """Fit one series from its sorted, non-null periods and return its model table row."""
    columns = {name: periods[name].to_numpy() for name in periods.column_names}
    times = columns["_time"]
    target = columns["_target"]
    row = {"status": SKIPPED, "train_points": len(target), "train_total": target.sum()}
    if len(target):
        first_time = times[0].item()
        last_time = times[-1].item()
        row.update(
            first_date=first_time.date(),
            last_date=last_time.date(),
            last_time=last_time,
        )
    if len(target) < min_points:
        return {
            **row,
            "reason": f"needs {min_points} periods with a value, but has {len(target)}",
        }

    age_days = (times[-1] - times) / np.timedelta64(1, "D")
    *term_groups, seasonal_groups = (
        columns[f"_group{index}"] for index in range(len(is_exogenous))
    )
    with np.errstate(all="ignore"):
        scaled_target = np.arcsinh(target / _estimate_linear_threshold(target))
        terms = [
            (
                _NumericFeatureEffects(groups, columns[f"_value{index}"], scaled_target)
                if f"_value{index}" in columns
                else _TermEffects(groups)
            )
            for index, groups in enumerate(term_groups)
        ]
        terms.append(_SeasonalEffects(seasonal_groups, (age_days // 365).astype(int)))
        level_days = max(_LEVEL_DAYS, _MIN_LEVEL_STEPS * step_days)
        fit = _backfit(age_days, target, terms, _TermEffects(age_days // level_days))
        steps = np.rint(-age_days / step_days).astype(np.int64)
        model = fit.parameters | _select_forecast_method(
            fit, steps, target, terms, step_days, level_days
        )
        _redistribute_collinear_effects(terms, is_exogenous, fit.trend, times)
    if not np.isfinite([model["train_rmse"], *model["margins"]]).all():
        return {**row, "reason": "its values are too large to fit"}
    return {
        **row,
        **model,
        "terms": [term.stored() for term in terms],
        "status": FITTED,
    }


def _backfit(
    age_days: np.ndarray,
    target: np.ndarray,
    all_terms: list[_TermEffects],
    levels: _TermEffects,
) -> _BackfitResult:
    """Fit the terms, slope and levels. ``age_days`` is measured back from the last period."""
    *terms, seasonal_term = sorted(all_terms, key=lambda term: not term.leads)
    unit = _estimate_linear_threshold(target)
    scaled_target = np.arcsinh(target / unit)
    intercept = _median(scaled_target)
    time = age_days.mean() - age_days

    residual = scaled_target - intercept
    weight = np.ones(len(target))
    slope = 0.0
    noise_variance = _estimate_noise_variance(residual)
    for iteration in range(_BACKFIT_ITERATIONS):
        shift = _weighted_mean(residual, weight)
        intercept = intercept + shift
        residual = residual - shift
        for term in terms:
            residual = term.refit(residual, weight, noise_variance)
        if iteration:
            # Attribute transient level changes to the seasonal term first.
            transient = (levels.effect - _rolling_yearly_median(levels.effect))[
                levels.index
            ]
            residual = (
                seasonal_term.refit(residual + transient, weight, noise_variance)
                - transient
            )
        residual += slope * time
        slope = _estimate_robust_slope(
            time, residual + levels.fitted, weight, levels.index
        )
        residual = levels.refit(residual - slope * time, weight, noise_variance)
        noise_variance = _estimate_noise_variance(residual)
        weight = np.minimum(1, _OUTLIER_SIGMAS**2 * noise_variance / residual**2)

    degrees_of_freedom = sum(term.parameters_used() for term in terms)
    level_shift_variance = _estimate_noise_variance(
        np.diff(levels.effect, append=levels.effect[-1]), kept=0.75
    )
    errors = unit * np.sinh(scaled_target - residual) - target
    trend = slope * time + levels.fitted
    parameters = {
        "train_rmse": np.sqrt(np.mean(errors**2)),
        "unit": unit,
        "level": intercept + slope * time[-1] + levels.effect[0],
        "slope": slope,
        "path": [0.0, 0.0],
        "trend_spread": trend.std(),
    }
    adjusted = intercept + trend + seasonal_term.fitted + residual
    detrended = adjusted + slope * age_days - seasonal_term.from_other_years
    optimism = max(1 - degrees_of_freedom / len(target), 0.25) ** -0.5
    sigma = np.sqrt(
        noise_variance * optimism**2 + levels.variance[0] + level_shift_variance
    )
    return _BackfitResult(
        parameters, trend, adjusted, detrended, weight, sigma, optimism
    )


def _select_forecast_method(
    fit: _BackfitResult,
    steps: np.ndarray,
    target: np.ndarray,
    terms: list[_TermEffects],
    step_days: float,
    level_days: float,
) -> dict[str, Any]:
    """Select the level forecast or a random walk, and return its margins and parameter overrides."""
    is_recent = steps > -_MAX_BACKTEST_STEPS
    adjusted = fit.adjusted[is_recent]
    detrended = fit.plain[is_recent]
    weight = fit.weight[is_recent]
    steps, target = steps[is_recent] - steps[is_recent][0], target[is_recent]
    level_steps = round(level_days / step_days)

    window_starts = steps.searchsorted(steps - level_steps, "right")
    cum_total, cum_weight = (
        np.append(0, np.cumsum(x)) for x in (weight * detrended, weight)
    )
    rolling_level = (cum_total[1:] - cum_total[window_starts]) / (
        cum_weight[1:] - cum_weight[window_starts]
    )

    def compute_level_errors(origins: np.ndarray, targets: np.ndarray) -> np.ndarray:
        return fit.optimism * (detrended[targets] - rolling_level[origins])

    def compute_naive_errors(origins: np.ndarray, targets: np.ndarray) -> np.ndarray:
        return fit.optimism * (adjusted[targets] - adjusted[origins])

    # Target units per unit of the asinh scale, as a geometric mean over the periods.
    scale_factor = np.exp(np.log(np.hypot(target, fit.parameters["unit"])).mean())
    walks = {
        walk.errors: walk
        for walk in SeasonalRandomWalk.candidates(steps, target, step_days)
    }

    def compute_mean_error(
        method: ErrorFunction, splits: list[tuple[np.ndarray, np.ndarray]]
    ) -> float:
        maes = [
            np.abs(method(*split)).mean() / (scale_factor if method in walks else 1)
            for split in splits
        ]
        return np.exp(np.log(np.maximum(maes, _MIN_VARIANCE**0.5)).mean())

    best_method = compute_level_errors
    first_origin = min(level_steps, steps[-1] // 4)
    candidates = [*walks, compute_naive_errors]
    one_step_splits = list(islice(iter_backtest_splits(steps, first_origin), 1))
    error_threshold = (
        _ERROR_RATIO_VS_LEVEL
        * compute_mean_error(compute_level_errors, one_step_splits)
        if one_step_splits
        else 0
    )
    if error_threshold and any(
        compute_mean_error(candidate, one_step_splits) < error_threshold
        for candidate in candidates
    ):
        longest_cycle = max(walk.cycle for walk in walks.values())
        splits = (
            list(iter_backtest_splits(steps, max(first_origin, longest_cycle)))
            or one_step_splits
        )
        for candidate in candidates:
            best_method = (
                candidate
                if compute_mean_error(candidate, splits)
                < _ERROR_RATIO_VS_RULE * compute_mean_error(best_method, splits)
                else best_method
            )

    overrides, sigma, unit = {}, fit.sigma, 1.0
    if best_method is compute_naive_errors:
        terms[-1].drop()
        overrides = {"level": adjusted[-1], "slope": 0.0}
    elif walk := walks.get(best_method):
        for term in terms:
            term.drop()
        unit = _LINEAR_SCALE_THRESHOLD * (np.abs(target).max() or 1.0)
        first_origin = max(first_origin, walk.cycle)
        sigma = np.sqrt(np.mean(best_method(*one_step_splits[0]) ** 2))
        overrides = {
            "unit": unit,
            "level": target[-1] / unit,
            "slope": 0.0,
            "train_rmse": sigma,
        }
        overrides["path"] = walk.path() / unit
    return overrides | {
        "margins": compute_interval_margins(
            best_method, steps, first_origin, sigma
        ).ravel()
        / unit
    }


def _redistribute_collinear_effects(
    terms: list[_TermEffects],
    is_exogenous: list[bool],
    trend: np.ndarray,
    times: np.ndarray,
) -> None:
    """Split the importance of collinear terms' joint effect evenly among the exogenous ones.

    The trend is attributed to columns that encode only the year, or the year and a business-day flag.
    """
    if not any(is_exogenous):
        return
    days = times.astype("datetime64[D]")
    years = days.astype("datetime64[Y]")
    year_groupings = (
        [(years,), (years, np.is_busday(days))] if years[0] != years[-1] else []
    )
    grouping_keys = _compute_grouping_keys(
        [term.inputs() for term in terms] + year_groupings
    )
    year_keys = grouping_keys[len(terms) :]
    key_counts = Counter(compress(grouping_keys, is_exogenous))
    for term, key in compress(zip(terms, grouping_keys), is_exogenous):
        joint_effect = sum(
            other.fitted
            for other, other_key in zip(terms, grouping_keys)
            if other_key == key
        )
        term.credit = (
            np.std(joint_effect + trend * (key in year_keys)) / key_counts[key]
        )


def _compute_grouping_keys(column_sets: list[tuple[np.ndarray, ...]]) -> list[bytes]:
    """Compute a key per column set, shared by sets that group the periods identically.

    The mask of periods equal to the first is a cheap key that separates most sets. The full key is
    computed only when masks collide.
    """
    mask_keys = [
        np.logical_and.reduce([c == c[0] for c in columns]).tobytes()
        for columns in column_sets
    ]
    return [
        _compute_grouping_key(*columns) if mask_keys.count(key) > 1 else key
        for columns, key in zip(column_sets, mask_keys)
    ]


def _compute_grouping_key(*columns: np.ndarray) -> bytes:
    codes = 0
    for column in columns:
        codes = pd.factorize(codes * len(column) + pd.factorize(column)[0])[0]
    return codes.tobytes()


def _estimate_linear_threshold(values: np.ndarray) -> float:
    """Estimate the magnitude below which the asinh transform is linear rather than logarithmic."""
    magnitudes = np.abs(values[values != 0])
    return _median(magnitudes) / 10 if len(magnitudes) else 1.0


def _median(values: np.ndarray) -> float:
    """Compute the median without ``np.median``, whose checks take longer than sorting a series."""
    sorted_values = np.sort(values)
    mid = len(values) // 2
    if np.isnan(sorted_values[-1]):
        return sorted_values[-1]
    return (
        sorted_values[mid]
        if len(values) % 2
        else (sorted_values[mid - 1] + sorted_values[mid]) / 2
    )


def _weighted_mean(values: np.ndarray, weight: np.ndarray) -> float:
    return (values * weight).sum() / weight.sum()


def _abs_correlation(x: np.ndarray, y: np.ndarray) -> float:
    return abs(np.mean((x - x.mean()) * (y - y.mean())) / (x.std() * y.std()))


def _estimate_noise_variance(residual: np.ndarray, kept: float = 0.9) -> float:
    """Estimate Gaussian noise variance from the ``kept`` quantile of the absolute residuals."""
    rank = int((len(residual) - 1) * kept)
    sigma = np.partition(np.abs(residual), rank)[rank] / NormalDist().inv_cdf(
        (1 + kept) / 2
    )
    return max(sigma**2, _MIN_VARIANCE)


def _rolling_yearly_median(levels: np.ndarray) -> np.ndarray:
    """Compute a one-year rolling median, which tracks level shifts but not seasonality."""
    return np.sort(levels[_yearly_windows(len(levels))])[:, _LEVELS_PER_YEAR // 2]


@lru_cache(maxsize=256)
def _yearly_windows(count: int) -> np.ndarray:
    padded = np.pad(np.arange(count), _LEVELS_PER_YEAR // 2, mode="reflect")
    return sliding_window_view(padded, _LEVELS_PER_YEAR)


def _estimate_robust_slope(
    time: np.ndarray, values: np.ndarray, weight: np.ndarray, period_index: np.ndarray
) -> float:
    """Return the median daily slope between recent periods, shrunk more as the slopes vary more."""
    total_weight = np.bincount(period_index, weight)
    mean_value = np.bincount(period_index, weight * values) / total_weight
    mean_time = np.bincount(period_index, weight * time) / total_weight
    slopes = (np.diff(mean_value) / np.diff(mean_time))[:_LEVELS_PER_YEAR]
    if len(slopes) < _MIN_TREND_STEPS:
        return 0.0
    median_slope = _median(slopes)
    return median_slope**3 / (median_slope**2 + slopes.var()) if median_slope else 0.0
