"""Add the total price to line items using the DataFrame API and the pandas API on Spark."""

from __future__ import annotations

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecast.operators.ordering import with_stored_position
from tablecast.sources.inputs import read_input
from tablecast.sources.schemas import build_schema
from tablecast.sources.store import Store

RUN_LOG_TABLE = "run_log"

_RUN_LOG_SCHEMA = """
    method string not null, table_name string not null, records_written bigint not null,
    logged_at timestamp not null
"""

Frame = TypeVar("Frame")


def compute_total_price(items: Frame):
    """Return the price after discount and tax (both fractions) for a Spark or pandas-style frame."""
    return items["l_extendedprice"] * (1 - items["l_discount"]) * (1 + items["l_tax"])


def lineitem_total_price(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Copy the line items, save them with their total price, and log the row count."""
    store = Store(spark, store_dir)
    items = store.table("lineitems").replace(read_input(spark, data_dir, "lineitem"))
    with_total = items.withColumn("l_total_price", compute_total_price(items))
    return _save_and_log(store, "dataframe_api", "lineitems_with_total", with_total)


def lineitem_total_price_row_pos(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Add the total price using the pandas API, and save the line items with their row index."""
    # Use an explicit index, because the pandas API's default index would cache the whole table.
    indexed = with_stored_position(read_input(spark, data_dir, "lineitem"), "row_pos")
    items = indexed.pandas_api(index_col="row_pos")
    items["l_total_price"] = compute_total_price(items)
    with_total = items.to_spark(index_col="row_pos")
    return _save_and_log(
        Store(spark, store_dir), "pandas_api", "lineitems_with_position", with_total
    )


def _save_and_log(
    store: Store, method: str, table_name: str, df: DataFrame
) -> DataFrame:
    """Overwrite a table, then append its row count to the run log."""
    saved = store.table(table_name).replace(df)
    log_entry = saved.agg(
        F.lit(method).alias("method"),
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("records_written"),
    )
    schema = build_schema(
        _RUN_LOG_SCHEMA, defaults={"logged_at": "current_timestamp()"}
    )
    store.table(RUN_LOG_TABLE, schema).append(log_entry)
    return saved
