"""Global row numbering without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecast.functions.literals import typed_literal
from tablecast.session import materialize, get_shuffle_partitions

# Spark pads part file numbers to five digits; beyond that, file names would sort out of order.
_MAX_SORTED_PARTITIONS = 100_000

# monotonically_increasing_id stores the position within a partition in this many low bits.
_LOCAL_POSITION_BITS = 33

# Maximum number of file offsets (about 100 bytes each) to broadcast.
_MAX_BROADCAST_FILES = 1_000_000


def with_sorted_position(
    df: DataFrame, order_by: Sequence[Column], position_col: str
) -> DataFrame:
    """Sort ``df`` and add a zero-based row number. If written as is, file names follow that order.

    The sorted rows are checkpointed to keep the sampled range boundaries stable. Each partition's
    local row numbers are then offset by the total size of the preceding partitions.
    """
    num_partitions = min(
        get_shuffle_partitions(df.sparkSession), _MAX_SORTED_PARTITIONS
    )
    sorted_df = df.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(
        *order_by
    )
    sorted_df = materialize(
        sorted_df.withColumn(position_col, F.monotonically_increasing_id())
    )

    partition_id = F.shiftright(position_col, _LOCAL_POSITION_BITS).cast("int")
    local_position = F.col(position_col).bitwiseAND(2**_LOCAL_POSITION_BITS - 1)
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(index, 0) for index in range(num_partitions)), initial=0
        )
    )
    offset = typed_literal(offsets, "array<bigint>")[partition_id]
    return sorted_df.withColumn(position_col, offset + local_position)


def with_stored_position(df: DataFrame, position_col: str) -> DataFrame:
    """Add a zero-based row number to a plain Parquet scan, in file order.

    The rows are not sorted, and the numbering does not depend on how Spark splits the files.
    """
    indexed_df = df.withColumns(
        {
            "_file": F.col("_metadata.file_path"),
            position_col: F.col("_metadata.row_index"),
        }
    )
    row_counts = dict(sorted(indexed_df.groupBy("_file").count().collect()))
    offsets = list(accumulate(row_counts.values(), initial=0))[:-1]
    offsets_df = df.sparkSession.createDataFrame(
        pa.table(
            {
                "_file": pa.array(row_counts, pa.string()),
                "_start": pa.array(offsets, pa.int64()),
            }
        )
    )
    if len(row_counts) <= _MAX_BROADCAST_FILES:
        offsets_df = F.broadcast(offsets_df)
    return indexed_df.join(offsets_df, "_file").select(
        *df.columns, (F.col("_start") + F.col(position_col)).alias(position_col)
    )


def select_rows_at_positions(
    df: DataFrame,
    key_col: str,
    order_by: Sequence[str],
    positions: Sequence[int],
    position_col: str,
) -> DataFrame:
    """Return the rows at ``positions`` when sorted by ``order_by``, then the unique ``key_col``.

    Nulls sort last. Only the sort columns are shuffled; the remaining columns are joined back for
    the selected keys.
    """
    sort_cols = [*order_by, key_col]
    sort_order = [F.asc_nulls_last(column) for column in sort_cols]
    numbered_df = with_sorted_position(df.select(sort_cols), sort_order, position_col)
    selected_df = numbered_df.filter(F.col(position_col).isin(list(positions))).select(
        key_col, position_col
    )
    # At most one row per requested position is broadcast.
    return df.join(F.broadcast(selected_df), key_col)
