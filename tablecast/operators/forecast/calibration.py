"""Prediction intervals calibrated on each series' backtest errors at each horizon.

A forecast method is backtested from every past period, and its error quantiles at each horizon
become the margins for that horizon (rolling-origin conformal prediction; Xu and Xie, 2021). Margins
therefore stay flat for a mean-reverting series, and otherwise widen as errors accumulate. They are
stored on a grid of horizons and confidence levels, and interpolated between grid points at
prediction time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from statistics import NormalDist

import numpy as np

# Returns a forecast method's errors for the given origin and target indices.
ErrorFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]

HORIZONS = 2 ** np.arange(11)

# The stored confidence levels correspond to two-sided normal intervals with z-scores from 0 to 3.
_Z_SCORE_STEP = 0.5
_Z_SCORES = np.arange(7) * _Z_SCORE_STEP
_CONFIDENCE_LEVELS = np.array(
    [2 * NormalDist().cdf(z_score) - 1 for z_score in _Z_SCORES]
)

# Index of the highest confidence level (87%) that is robust to a few outliers.
_BULK = 3

_MIN_ERROR_SAMPLES = 8


def iter_backtest_splits(
    steps: np.ndarray, first_origin: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield origin and target indices for each of the :data:`HORIZONS` with enough data to test.

    ``steps`` holds the step numbers of the observed periods, and origins start at step
    ``first_origin``. If a target period is missing, the next observed period is used instead.
    """
    origins = np.arange(steps.searchsorted(first_origin), len(steps))
    for horizon in HORIZONS[3 * HORIZONS <= steps[-1] - first_origin]:
        targets = steps.searchsorted(steps[origins] + horizon)
        num_samples = targets.searchsorted(len(steps))
        if num_samples < _MIN_ERROR_SAMPLES:
            return
        yield origins[:num_samples], targets[:num_samples]


def compute_interval_margins(
    error_fn: ErrorFunction, steps: np.ndarray, first_origin: int, sigma: float
) -> np.ndarray:
    """Compute interval half-widths by horizon and confidence level.

    Falls back to ``sigma`` if the series is too short to backtest. Beyond the tested horizons, the
    variance is extrapolated linearly.
    """
    margins = [
        _compute_error_quantiles(error_fn(*split))
        for split in iter_backtest_splits(steps, first_origin)
    ] or [sigma * _Z_SCORES]
    margins = np.maximum.accumulate(margins)
    max_tested_horizon = HORIZONS[len(margins) - 1]
    variances = np.outer(margins[:, _BULK], _Z_SCORES / _Z_SCORES[_BULK]) ** 2
    variance_slope = (variances[-1] - variances[0]) / max(max_tested_horizon - 1, 1)
    extrapolated = np.sqrt(
        margins[-1] ** 2
        + np.outer(HORIZONS[len(margins) :] - max_tested_horizon, variance_slope)
    )
    return np.maximum.accumulate(np.vstack([margins, extrapolated]), axis=1)


def margin_sql(margins_col: str, steps_ahead: str, z_score: str) -> str:
    """Build SQL that interpolates the margin at any horizon and confidence level.

    ``margins_col`` holds the result of :func:`compute_interval_margins` in row-major order. The
    confidence level is given by its ``z_score``.
    """
    horizon = f"greatest(abs({steps_ahead}), 1)"
    z_position = f"{z_score} / {_Z_SCORE_STEP}D"
    row = f"least(int(log2({horizon})), {len(HORIZONS) - 2})"
    column = f"least(int({z_position}), {len(_Z_SCORES) - 2})"

    def interpolate(low: str, high: str, fraction: str) -> str:
        return f"({low} + ({high} - {low}) * ({fraction}))"

    def interpolate_horizon(level_index: str) -> str:
        low, high = (
            f"{margins_col}[({row} + {offset}) * {len(_Z_SCORES)} + {level_index}]"
            for offset in (0, 1)
        )
        return interpolate(
            low, high, f"(sqrt({horizon} / pow(2, {row})) - 1) / (sqrt(2) - 1)"
        )

    return interpolate(
        interpolate_horizon(column),
        interpolate_horizon(f"{column} + 1"),
        f"{z_position} - {column}",
    )


def _compute_error_quantiles(errors: np.ndarray) -> np.ndarray:
    """Compute absolute error quantiles at the stored levels, adjusted for effective sample size.

    Errors from neighbouring origins are autocorrelated, so even a large sample can miss rare large
    errors. The tail is therefore floored at that of a Student's t distribution fitted to the bulk.
    """
    abs_errors = np.sort(np.abs(errors))
    quantiles = np.interp(
        _CONFIDENCE_LEVELS * len(abs_errors),
        np.arange(len(abs_errors) + 1),
        np.append(0, abs_errors),
    )
    autocorr_squared = (
        (errors[1:] @ errors[:-1] / (errors @ errors)) ** 2 if errors @ errors else 0.0
    )
    effective_n = max(len(errors) * (1 - autocorr_squared) / (1 + autocorr_squared), 2)
    # The first two terms of the Cornish-Fisher expansion of Student's t.
    z_squared = _Z_SCORES**2
    t_correction = (z_squared + 1) / (4 * effective_n)
    t_correction += (5 * z_squared**2 + 16 * z_squared + 3) / (96 * effective_n**2)
    quantiles[_BULK:] = np.maximum(
        quantiles[_BULK:], quantiles[_BULK] / _Z_SCORES[_BULK] * _Z_SCORES[_BULK:]
    )
    return quantiles * (1 + t_correction)
