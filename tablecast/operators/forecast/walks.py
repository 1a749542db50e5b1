"""Random walk models for series such as balances, prices and running totals.

These series are not mean-reverting. The forecast is the last value plus the expected change over the
horizon: zero, a constant drift, or the change over the same interval in previous days, weeks or
years (the drift and seasonal methods of Hyndman and Athanasopoulos, 2021, ch. 5).
"""

from __future__ import annotations

import numpy as np

# Candidate seasonal cycle lengths in days. A year is 52 weeks so that weekdays stay aligned.
_CYCLE_DAYS = (1, 7, 364)

# The expected change is averaged over a year of cycles, or this many cycles if that is more.
_MIN_CYCLES = 3

# The history must span at least this many cycles for a cycle length to be a candidate.
_CYCLES_TO_TRY = 2.5


class SeasonalRandomWalk:
    """A random walk that repeats the mean changes of the last ``memory`` cycles of ``cycle`` steps."""

    def __init__(
        self, steps: np.ndarray, values: np.ndarray, cycle: int = 1, memory: int = 0
    ):
        self.steps = steps
        self.values = values
        self.cycle = cycle
        self.memory = memory
        interpolated = np.interp(
            np.arange((steps[-1] // cycle + 1) * cycle), steps, values - values[-1]
        )
        # Entry t is the sum of the values one or more whole cycles before step t.
        self._earlier = np.append(
            np.zeros(cycle), interpolated.reshape(-1, cycle).cumsum(axis=0)
        )

    @classmethod
    def candidates(
        cls, steps: np.ndarray, values: np.ndarray, step_days: float
    ) -> list[SeasonalRandomWalk]:
        """Return the candidate models that the series has enough history for, simplest first."""
        steps_per_year = round(_CYCLE_DAYS[-1] / step_days)
        cycles = sorted({1, *(round(days / step_days) for days in _CYCLE_DAYS)} - {0})
        return [cls(steps, values)] + [
            cls(steps, values, cycle, max(steps_per_year // cycle, _MIN_CYCLES))
            for cycle in cycles
            if _CYCLES_TO_TRY * cycle <= steps[-1]
        ]

    def errors(self, origins: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return backtest errors, using only the values up to each forecast origin."""
        start = self.steps[origins]
        expected_change = self._change(start, self.steps[targets] - start)
        return self.values[targets] - self.values[origins] - expected_change

    def path(self) -> np.ndarray:
        """Return the expected change from the last value, for horizons from 0 to one full cycle."""
        return self._change(self.steps[-1:], np.arange(self.cycle + 1))

    def _change(self, start: np.ndarray, horizon: np.ndarray) -> np.ndarray:
        count = np.minimum(start // self.cycle, self.memory)

        def seasonal_mean(offset: np.ndarray | int) -> np.ndarray:
            step = start + offset
            return (
                self._earlier[step] - self._earlier[step - count * self.cycle]
            ) / count.clip(1)

        full_cycles, remainder = np.divmod(horizon, self.cycle)
        return (
            full_cycles * (seasonal_mean(self.cycle) - seasonal_mean(0))
            + seasonal_mean(remainder)
            - seasonal_mean(0)
        )
