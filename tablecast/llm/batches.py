"""Arrow UDFs that process a partition in slices of bounded size.

Using one also lowers the session's Arrow batch byte limit, unless it has been set explicitly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, nullcontext

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecast.llm.arrays import lengths_to_offsets

ArrayFunction = Callable[..., pa.Array]
ColumnFunction = Callable[..., Column]

# Returns a context manager that handles a function's per-partition setup and teardown.
ArrayFunctionFactory = Callable[[], AbstractContextManager[ArrayFunction]]

# Intermediate arrays can be tens of times larger than the input text.
SLICE_SIZE = 2**20

# Fixed cost added to each row's length, so that slices of very short rows are also bounded.
_ROW_OVERHEAD = 256

# Both the JVM and the Python worker hold off-heap copies of each batch.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 2**23


def sliced_udf(
    function: ArrayFunction, return_type: str, size: int = SLICE_SIZE
) -> ColumnFunction:
    """Wrap a function over Arrow arrays as a UDF that processes its input in slices.

    Each call receives whole rows whose first argument totals about ``size`` bytes or list items.
    An oversized row gets its own slice, so memory use scales with the longest row rather than
    with the partition.
    """
    return partition_udf(lambda: nullcontext(function), return_type, size)


def partition_udf(
    factory: ArrayFunctionFactory, return_type: str, size: int = SLICE_SIZE
) -> ColumnFunction:
    """Create a UDF like :func:`sliced_udf`, with setup and teardown once per partition."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with factory() as function:
            for batch in batches:
                arguments = batch if isinstance(batch, tuple) else (batch,)
                for row_slice in _iter_slices(arguments[0], size):
                    yield function(*(argument[row_slice] for argument in arguments))

    _set_default_batch_bytes(SparkSession.active())
    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return F.arrow_udf(run, return_type).asNondeterministic()


def map_slices(
    df: DataFrame, function: Callable[..., dict], schema: str, size: int = SLICE_SIZE
) -> DataFrame:
    """Apply ``function`` to the columns of each slice of ``df``.

    It must return a dict of equal-length columns, whose row count may differ from the input's.
    """

    def run(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch(function(*batch.columns)) for batch in slices)

    return map_partitions(df, run, schema, size)


def map_partitions(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply ``function`` to each partition's iterator of slices, yielding any number of batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return function(
            batch[rows]
            for batch in batches
            for rows in _iter_slices(batch.column(0), size)
        )

    _set_default_batch_bytes(df.sparkSession)
    return df.mapInArrow(run, schema)


def sanitize_text(text: Column | str) -> Column:
    """Convert ``text`` to valid UTF-8, replacing nulls with empty strings."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def _set_default_batch_bytes(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _MAX_BATCH_BYTES)


def _iter_slices(values: pa.Array, size: int) -> Iterator[slice]:
    row_sizes = np.full(len(values), _ROW_OVERHEAD)
    if not pa.types.is_primitive(values.type):
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        row_sizes += length_fn(values).fill_null(0).to_numpy()
    offsets = lengths_to_offsets(row_sizes)
    start = 0
    while start < len(values):
        stop = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield slice(start, stop)
        start = stop
    # Python workers are reused across tasks, so release memory that an idle worker would retain.
    pa.default_memory_pool().release_unused()
