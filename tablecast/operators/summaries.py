"""Reduce a DataFrame to a single fixed-size array, such as a moment matrix or a histogram.

This is a tree aggregation for summaries that built-in Spark aggregates can only build cell by cell.
Each task reduces its batches to one array, and the merge fan-in is bounded on tasks and the driver.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablecast.session import is_local_mode, get_shuffle_partitions

MergeFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]

_MERGE_FAN_IN = 16


def aggregate_batches(
    df: DataFrame,
    batch_fn: Callable[..., np.ndarray],
    merge: MergeFunction = np.add,
    tasks: int | None = None,
) -> np.ndarray | None:
    """Apply ``batch_fn`` to the columns of each Arrow batch and reduce the results with ``merge``.

    Returns ``None`` for empty input. ``tasks`` caps the read parallelism and defaults to the
    session's shuffle parallelism.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    tasks = tasks or (
        cores if is_local_mode(spark) else max(cores, get_shuffle_partitions(spark))
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _merge_and_serialise(
            (batch_fn(*batch.columns) for batch in batches if len(batch)), merge
        )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_and_serialise(
            (
                _deserialise_summary(partial)
                for batch in batches
                for partial in batch[0]
            ),
            merge,
        )

    partials_df = df.coalesce(tasks).mapInArrow(aggregate_partition, "summary binary")
    while tasks > _MERGE_FAN_IN:
        tasks = math.ceil(tasks / _MERGE_FAN_IN)
        partials_df = partials_df.repartition(tasks).mapInArrow(
            merge_partials, partials_df.schema
        )
    partials = partials_df.toArrow()[0]
    return reduce(merge, map(_deserialise_summary, partials)) if len(partials) else None


def lists_to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert equal-length Arrow lists to matrix rows, replacing nulls with NaN."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _merge_and_serialise(
    summaries: Iterator[np.ndarray], merge: MergeFunction
) -> Iterator[pa.RecordBatch]:
    for first in summaries:
        buffer = io.BytesIO()
        np.save(buffer, reduce(merge, summaries, first))
        yield pa.record_batch({"summary": [buffer.getvalue()]})


def _deserialise_summary(summary: pa.Scalar) -> np.ndarray:
    return np.load(io.BytesIO(summary.as_py()))
