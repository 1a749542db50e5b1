"""Pairwise column moments, computed over the rows where both columns are finite.

Each batch is reduced with a few matrix products against its mask of finite values. Batches are
merged with the update formulas of Chan, Golub and LeVeque (1979), so a single pass can handle
hundreds of columns.

Moments are four stacked matrices. At ``[i, j]`` they hold the row count, the mean of column ``i``
over those rows, its sum of squared deviations, and the sum of products of both columns' deviations.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecast.operators.summaries import lists_to_matrix, aggregate_batches

# Memory on each task and the driver is quadratic in the column count: 128 MB at this limit.
MAX_COLUMNS = 2_000

# Below this ratio of centred to raw sum of squares, cancellation has lost too much precision.
_MIN_VARIANCE_RATIO = 1e-5


def compute_pairwise_correlations(
    df: DataFrame, columns: Sequence[Column]
) -> tuple[np.ndarray, ...]:
    """Return each pair's row count and Pearson correlation (NaN if either column is constant)."""
    if not 0 < len(columns) <= MAX_COLUMNS:
        raise ValueError(f"correlate 1 to {MAX_COLUMNS} columns, not {len(columns)}")
    packed_df = df.select(
        F.array(*[column.cast("double") for column in columns]).alias("values")
    )
    moments = aggregate_batches(packed_df, batch_moments, merge_moments)
    count, _, sum_squares, sum_products = (
        np.zeros((4, *[len(columns)] * 2)) if moments is None else moments
    )
    with np.errstate(all="ignore"):
        norms = np.sqrt(
            np.where(np.isfinite(sum_squares) & (sum_squares > 0), sum_squares, np.nan)
        )
        corr = (sum_products / (norms * norms.T)).clip(-1, 1)
    np.fill_diagonal(corr, np.sign(corr.diagonal()))
    return count.astype(np.int64), np.tril(corr) + np.tril(corr, -1).T


def batch_moments(lists: pa.Array) -> np.ndarray:
    """Compute a batch's moments. A column constant over a pair's rows has exactly 0 deviation."""
    values = lists_to_matrix(lists)
    is_finite = np.isfinite(values)
    mask = is_finite.astype(float)
    with np.errstate(all="ignore"):
        shift = np.where(is_finite, values, 0)[
            is_finite.argmax(axis=0), np.arange(values.shape[1])
        ]
        shifted = np.where(is_finite, values - shift, 0)
        count = mask.T @ mask
        sums = shifted.T @ mask
        raw_sum_squares = (shifted**2).T @ mask
        shifted_mean = sums / count.clip(1)
        mean = (shift[:, None] + shifted_mean) * (count > 0)
        sum_squares = raw_sum_squares - sums * shifted_mean
        sum_products = shifted.T @ shifted - sums * shifted_mean.T

        # Recompute pairs that lost precision: values far from the shift relative to their spread.
        is_unstable = ~(sum_squares >= _MIN_VARIANCE_RATIO * raw_sum_squares)
        for i, j in np.argwhere(np.tril(is_unstable | is_unstable.T)):
            pair = values[:, [i, j]][is_finite[:, i] & is_finite[:, j]]
            pair_mean = pair[:1].sum(axis=0) + (pair - pair[:1]).sum(axis=0) / max(
                len(pair), 1
            )
            scatter_matrix = (pair - pair_mean).T @ (pair - pair_mean)
            indices = [i, j], [j, i]
            mean[indices], sum_squares[indices] = pair_mean, scatter_matrix.diagonal()
            sum_products[indices] = scatter_matrix[0, 1]
    return np.stack([count, mean, sum_squares, sum_products])


def merge_moments(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge the moments of two sets of rows."""
    with np.errstate(all="ignore"):
        count, _, sum_squares, sum_products = first + second
        weight = second[0] / count.clip(1)
        delta = second[1] - first[1]
        mean = first[1] + delta * weight
        weighted_delta = first[0] * weight * delta
        return np.stack(
            [
                count,
                mean,
                sum_squares + weighted_delta * delta,
                sum_products + weighted_delta * delta.T,
            ]
        )
