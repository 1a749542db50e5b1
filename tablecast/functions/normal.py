"""Z-scores for normal prediction intervals, in Python and SQL."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from statistics import NormalDist

# Acklam's rational approximations of the normal quantile function, accurate to nine digits.
# Each region (central, tail) has numerator and denominator coefficients, highest power first.
_CENTRAL_COEFFICIENTS = (
    (
        -39.69683028665376,
        220.9460984245205,
        -275.9285104469687,
        138.3577518672690,
        -30.66479806614716,
        2.506628277459239,
    ),
    (
        -54.47609879822406,
        161.5858368580409,
        -155.6989798598866,
        66.80131188771972,
        -13.28068155288572,
        1.0,
    ),
)
_TAIL_COEFFICIENTS = (
    (
        0.007784894002430293,
        0.3223964580411365,
        2.400758277161838,
        2.549732539343734,
        -4.374664141464968,
        -2.938163982698783,
    ),
    (
        0.007784695709041462,
        0.3224671290700398,
        2.445134137142996,
        3.754408661907416,
        1.0,
    ),
)
_MAX_CENTRAL_LEVEL = 0.9515

_INVALID_LEVEL_MESSAGE = "an interval level must lie between 0 and 1"


def validate_level(level: float) -> float:
    """Return ``level`` as a float, or raise ``ValueError`` unless it is in ``(0, 1)``."""
    if not 0 < level < 1:
        raise ValueError(f"{_INVALID_LEVEL_MESSAGE}, not {level}")
    return float(level)


def normal_width(level: float) -> float:
    """Return the two-sided z-score for an interval with coverage probability ``level``."""
    return NormalDist().inv_cdf((1 + validate_level(level)) / 2)


def normal_width_sql(level: str) -> str:
    """Build SQL for :func:`normal_width`. Spark constant-folds it if ``level`` is a constant."""
    central = f"{level} / 2 * {_rational_function_sql(*_CENTRAL_COEFFICIENTS, f'pow({level} / 2, 2)')}"
    tail = _rational_function_sql(
        *_TAIL_COEFFICIENTS, f"sqrt(-2 * ln((1 - {level}) / 2))"
    )
    return f"""CASE WHEN {level} <= 0 OR {level} >= 1 THEN raise_error('{_INVALID_LEVEL_MESSAGE}')
               WHEN {level} <= {_MAX_CENTRAL_LEVEL} THEN {central} ELSE {tail} END"""


def _rational_function_sql(
    numerator: Sequence[float], denominator: Sequence[float], x: str
) -> str:
    def polynomial_sql(coefficients: Sequence[float]) -> str:
        return reduce(
            lambda acc, c: f"({acc} * {x} + {c})", (f"{c!r}D" for c in coefficients)
        )

    return f"{polynomial_sql(numerator)} / {polynomial_sql(denominator)}"
