"""Deduplicate redelivered rows across micro-batches, with no limit on lateness.

Seen ids are stored in a table rather than in streaming state. Integer ids are stored as one bitmap
per block of 32,768, which takes about one bit per id when ids are dense. A batch reads only the
blocks its ids fall in, so a very old id adds one block to the scan, not all the history since then.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tablecast.sources.tables import Table

# Per-batch limits on block ids collected to the driver and range predicates used to read them.
_MAX_LISTED_BLOCKS = 100_000
_MAX_RANGES = 32


@dataclass(frozen=True)
class SeenIds:
    """Index of the ``row_id`` values in a stream's previous batches. Null ids are not recorded."""

    table: Table
    row_id: str

    def unseen(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the distinct rows whose id is not in any previous batch. Safe on batch replay."""
        distinct_df = batch_df.distinct()
        if not self.table.folders():
            return distinct_df
        seen_df = self.needed_for(batch_df).filter(F.col("batch_id") < batch_id)
        if not self._is_whole(batch_df):
            return distinct_df.join(seen_df, self.row_id, "anti")

        bitmaps_df = (
            seen_df.groupBy("block")
            .agg(F.bitmap_or_agg("bitmap"))
            .toDF("_block", "_bitmap")
        )
        bit_position = F.bitmap_bit_position(self.row_id).cast("int")
        byte = F.conv(
            F.hex(F.substring("_bitmap", F.shiftright(bit_position, 3) + 1, 1)), 16, 10
        )
        is_new = F.coalesce(
            F.getbit(byte.cast("int"), bit_position % 8) == 0, F.lit(True)
        )
        joined_df = distinct_df.join(bitmaps_df, self._block == F.col("_block"), "left")
        return joined_df.filter(is_new).drop("_block", "_bitmap")

    def needed_for(self, batch_df: DataFrame) -> DataFrame:
        """Read the index rows that could contain an id from ``batch_df``."""
        if not self._is_whole(batch_df):
            return filter_to_batch_range(self.table.read(), batch_df, self.row_id)
        blocks_df = batch_df.select(self._block.alias("block")).dropna().distinct()
        block_ids = sorted(block for (block,) in blocks_df.take(_MAX_LISTED_BLOCKS + 1))
        if len(block_ids) > _MAX_LISTED_BLOCKS:
            return self.table.read().join(blocks_df, "block", "semi")
        return self.table.read().filter(_build_range_filter(F.col("block"), block_ids))

    def record(self, df: DataFrame, batch_id: int) -> None:
        """Append the ids in ``df`` to the index, sorted to enable Parquet min/max data skipping."""
        ids_df = df.select(self.row_id).dropna()
        if self._is_whole(df):
            bitmap = F.bitmap_construct_agg(F.bitmap_bit_position(self.row_id))
            ids_df = ids_df.groupBy(self._block.alias("block")).agg(
                bitmap.alias("bitmap")
            )
        index_df = ids_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        self.table.append(index_df.sortWithinPartitions(ids_df.columns[0]), batch_id)

    @property
    def _block(self) -> Column:
        return F.bitmap_bucket_number(self.row_id)

    def _is_whole(self, df: DataFrame) -> bool:
        return isinstance(df.schema[self.row_id].dataType, IntegralType)


def filter_to_batch_range(
    stored_df: DataFrame, batch_df: DataFrame, col_name: str
) -> DataFrame:
    """Filter ``stored_df`` to rows where ``col_name`` is null or in the batch's min/max range."""
    column = F.col(col_name)
    bounds = batch_df.agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).first()
    lower, upper = (
        F.lit(bound).cast(batch_df.schema[col_name].dataType) for bound in bounds
    )
    return stored_df.filter(column.between(lower, upper) | column.isNull())


def _build_range_filter(column: Column, values: list[int]) -> Column:
    """Build a filter covering the ascending ``values`` with a few ranges split at the widest gaps.

    With a long IN list, Parquet predicate pushdown would use only the overall min and max.
    """
    gaps = sorted(pairwise(values), key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    bounds = sorted(
        [*values[:1], *(bound for gap in gaps for bound in gap), *values[-1:]]
    )
    return reduce(or_, map(column.between, bounds[::2], bounds[1::2]), F.lit(False))
