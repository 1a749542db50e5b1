"""Exactly-once streaming sinks for stored tables.

Each table commits its last batch id atomically with the data, so batches that Spark replays after
a restart are skipped if already committed. The checkpoint (offsets and state) is stored in the
target table's directory to keep the two in sync.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablecast.session import cached, default_settings, is_local_mode
from tablecast.sources.tables import Table
from tablecast.streaming.resent import SeenIds, filter_to_batch_range

# Late data is always accepted, so state is never evicted. Keep it on disk rather than on the heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_append_stream(
    stream_df: DataFrame,
    table: Table,
    quarantine: Table | None = None,
    per_batch: Callable[[DataFrame], DataFrame] = lambda df: df,
    once_by: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start appending ``stream_df`` to ``table``, transforming each batch with ``per_batch``.

    If ``quarantine`` is set, rows with a non-null ``reason`` are written there unchanged instead.
    ``once_by`` is the id column used to deduplicate redelivered rows, including against rows that
    were in either table before the first run. ``every`` is the trigger interval, such as
    ``"1 minute"``. If it is omitted, the query processes the available data and stops.
    """
    seen_ids = (
        None if once_by is None else SeenIds(Table(table.folder / "seen"), once_by)
    )

    def transform_valid_rows(batch_df: DataFrame) -> DataFrame:
        if quarantine is not None:
            batch_df = batch_df.filter(F.col("reason").isNull()).drop("reason")
        return per_batch(batch_df)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if seen_ids is None and quarantine is None:
            table.append(transform_valid_rows(batch_df), batch_id)
            return
        with cached(
            batch_df if seen_ids is None else seen_ids.unseen(batch_df, batch_id)
        ) as new_df:
            if seen_ids is not None and _is_batch_uncommitted(seen_ids.table, batch_id):
                seen_ids.record(new_df, batch_id)
            if quarantine is not None and _is_batch_uncommitted(quarantine, batch_id):
                quarantine.append(new_df.filter(F.col("reason").isNotNull()), batch_id)
            table.append(transform_valid_rows(new_df), batch_id)

    empty_df = stream_df.sparkSession.createDataFrame([], stream_df.schema)
    table.create(transform_valid_rows(empty_df).schema.toNullable())
    if quarantine is not None:
        quarantine.create(stream_df.schema.toNullable())
    populated_tables = [t for t in (table, quarantine) if t is not None and t.folders()]
    if seen_ids is not None and populated_tables and not seen_ids.table.folders():
        seen_ids.record(
            reduce(
                DataFrame.union, [t.read().select(once_by) for t in populated_tables]
            ),
            -1,
        )
    return _start(stream_df, "append", table, append_batch, every)


def start_upsert_stream(
    stream_df: DataFrame, table: Table, keys: Sequence[str], every: str | None = None
) -> StreamingQuery:
    """Start upserting each batch's updated rows from ``stream_df``, an aggregation by ``keys``."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, keys, batch_id)

    return _start(
        stream_df,
        "update",
        table.create(stream_df.schema.toNullable()),
        upsert_batch,
        every,
    )


def start_aggregation_stream(
    stream_df: DataFrame,
    table: Table,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    once_by: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start an incremental aggregation by ``keys``, deduplicating on the ``once_by`` id column.

    ``aggregate`` must return one row per key. It receives the new rows, without the id column,
    unioned with the stored aggregates for their keys, so it must be able to re-aggregate its own
    output. The first key is used for data skipping, so it should be the one with the narrowest
    range within a batch.
    """
    seen_ids = SeenIds(Table(table.folder / "seen"), once_by)
    columns = stream_df.drop(once_by).columns

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(seen_ids.unseen(batch_df, batch_id)) as new_df:
            if _is_batch_uncommitted(table, batch_id):
                input_df = new_df.select(columns)
                if table.folders():
                    batch_keys_df = new_df.select(
                        F.struct(*keys).alias("_key")
                    ).distinct()
                    stored_df = filter_to_batch_range(
                        table.read(), new_df, keys[0]
                    ).select(columns)
                    join_condition = F.struct(*keys) == F.col("_key")
                    input_df = input_df.union(
                        stored_df.join(batch_keys_df, join_condition, "semi")
                    )
                table.upsert(aggregate(input_df), keys, batch_id)
            seen_ids.record(new_df, batch_id)

    empty_df = stream_df.sparkSession.createDataFrame([], stream_df.schema).select(
        columns
    )
    table.create(aggregate(empty_df).schema.toNullable())
    return _start(stream_df, "append", seen_ids.table, merge_batch, every)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


def _is_batch_uncommitted(table: Table, batch_id: int) -> bool:
    last_batch_id = table.last_batch()
    if last_batch_id is not None and last_batch_id > batch_id:
        raise RuntimeError(
            f"{table.name} is ahead of its stream; was the checkpoint removed?"
        )
    return last_batch_id != batch_id


def _start(
    stream_df: DataFrame,
    output_mode: str,
    table: Table,
    write_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if _is_batch_uncommitted(table, batch_id):
            write_batch(batch_df, batch_id)
        else:
            # Spark commits the state of a replayed batch only if all of its rows are consumed.
            batch_df.write.format("noop").mode("overwrite").save()

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_if_uncommitted)
        .option("checkpointLocation", (table.folder / "stream").path)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    spark = stream_df.sparkSession
    settings = dict(_STATE_STORE_CONF)
    if is_local_mode(spark):
        # Each partition opens its own state store, and the default of 200 overloads one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with default_settings(spark, settings):
        return writer.start()
