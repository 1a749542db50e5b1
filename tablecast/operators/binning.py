"""Discretize numeric features into ordered bins, preserving their structure for tree models.

Integer-valued features, such as category codes, get one bin per value, however rare, unless they are
declared continuous. Other features use quantile bins, after any value frequent enough to fill a bin
has been assigned a dedicated one. Null and NaN map to bin -1.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecast.functions.literals import quoted
from tablecast.functions.numbers import finite_or_null

# Integer features with a wider range are treated as continuous. The encoder's codes stay below this.
MAX_CATEGORY_CODES = 10_002

_QUANTILES_PER_BIN = 32


def fit_bins(
    df: DataFrame,
    input_cols: Sequence[str],
    max_bins: int,
    continuous_cols: Sequence[str] = (),
) -> list[str]:
    """Return a SQL expression for each input's bin index. Runs two full aggregations over ``df``."""
    values = [finite_or_null(F.col(name)) for name in input_cols]
    profiles = df.agg(
        *[
            _profile_column(name, max_bins, name in continuous_cols)
            for name in input_cols
        ]
    ).first()
    frequent_by_col = [_find_frequent_values(quantiles) for _, quantiles in profiles]
    edge_candidates = [
        (
            F.collect_set(value)
            if is_categorical
            else _approx_quantiles(
                F.when(~value.isin(frequent_values), value), max_bins
            )
        )
        for value, (is_categorical, _), frequent_values in zip(
            values, profiles, frequent_by_col
        )
    ]
    edge_candidates = df.agg(*edge_candidates).first()

    bin_exprs = []
    for name, (is_categorical, _), frequent_values, candidates in zip(
        input_cols, profiles, frequent_by_col, edge_candidates
    ):
        lower_edges = (
            candidates
            if is_categorical
            else _compute_bin_edges(candidates or [], frequent_values)
        )
        value_sql = f"double({quoted(name)})"
        search_sql = _binary_search_sql(
            value_sql, sorted(set(lower_edges))[1:], first_bin=0
        )
        bin_exprs.append(
            f"if({value_sql} IS NULL OR isnan({value_sql}), -1, {search_sql})"
        )
    return bin_exprs


def _profile_column(name: str, max_bins: int, is_continuous: bool) -> Column:
    value = finite_or_null(F.col(name))
    is_categorical = F.bool_and(value == F.rint(value)) & (
        F.max(value) - F.min(value) < MAX_CATEGORY_CODES
    )
    return F.struct(
        F.lit(False) if is_continuous else is_categorical,
        _approx_quantiles(value, max_bins),
    )


def _approx_quantiles(value: Column, max_bins: int) -> Column:
    num_quantiles = max_bins * _QUANTILES_PER_BIN
    probabilities = ", ".join(
        f"{index / num_quantiles}D" for index in range(num_quantiles + 1)
    )
    return F.percentile_approx(
        value, F.expr(f"array({probabilities})"), 2 * num_quantiles
    )


def _find_frequent_values(quantiles: Sequence[float] | None) -> list[float]:
    return [
        value
        for value, count in Counter(quantiles).items()
        if count > _QUANTILES_PER_BIN
    ]


def _compute_bin_edges(
    quantiles: Sequence[float], frequent_values: Sequence[float]
) -> list[float]:
    """Return a continuous feature's lower bin edges; ``quantiles`` exclude ``frequent_values``."""
    singleton_values = [*frequent_values, *_find_frequent_values(quantiles)]
    next_edges = [math.nextafter(value, math.inf) for value in singleton_values]
    return [
        *quantiles[:-1:_QUANTILES_PER_BIN],
        *singleton_values,
        *filter(math.isfinite, next_edges),
    ]


def _binary_search_sql(value_sql: str, edges: Sequence[float], first_bin: int) -> str:
    """Build a SQL binary search for ``first_bin`` plus the number of ``edges`` <= the value."""
    if not edges:
        return str(first_bin)
    middle = len(edges) // 2
    left_sql = _binary_search_sql(value_sql, edges[:middle], first_bin)
    right_sql = _binary_search_sql(
        value_sql, edges[middle + 1 :], first_bin + middle + 1
    )
    return f"if({value_sql} < {edges[middle]!r}D, {left_sql}, {right_sql})"
