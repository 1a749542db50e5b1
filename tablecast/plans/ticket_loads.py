"""Jobs that create, load, update and export ticket tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType

from tablecast.functions.draws import uniform_int
from tablecast.functions.times import (
    timestamp_ntz_literal,
    explode_date_range,
    is_weekend,
)
from tablecast.operators.ordering import with_sorted_position
from tablecast.plans.cinema import (
    BUSINESS_DATE,
    CALENDAR,
    TICKET_RULES,
    TicketRule,
    deduplicate_postings,
    get_rule_value,
)
from tablecast.session import cached, get_shuffle_partitions
from tablecast.sources import delimited
from tablecast.sources.inputs import read_input
from tablecast.sources.schemas import build_schema
from tablecast.sources.store import Store

_POSTING_COLUMNS = ("cinema_id", "ticket_date", "ticket_type", "qty", "total_amount")

_UPLOAD_FIELDS = (
    delimited.Field("ticket_date", DateType(), "bad_date", required=True),
    delimited.Field("ticket_type", StringType(), "bad_type", required=True),
    delimited.Field("qty", LongType(), "bad_qty"),
    delimited.Field("total_amount", DecimalType(10, 2), "bad_amount"),
)

_PLANNED_TABLE_DDL = """
    cinema_id bigint not null, ticket_date date not null, ticket_type string not null,
    base int not null, factor decimal(3,2) not null, total_amount decimal(10,2) not null,
    qty bigint not null
"""
_UPLOADED_TABLE_DDL = """
    line_id bigint not null, cinema_id bigint not null, ticket_date date not null,
    ticket_type string not null, qty bigint, total_amount decimal(10,2)
"""
_RECORDED_TABLE_DDL = """
    posting_id bigint not null, cinema_id bigint, ticket_date date, ticket_type string, qty bigint,
    total_amount decimal(10,2), recorded_at timestamp_ntz
"""


def ticket_facts_from_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    rules: Sequence[TicketRule] = TICKET_RULES,
    seed: int = 0,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Generate daily revenue and quantity per cinema from a random base, day factors and prices.

    The result is a synthetic time series with known effects, for planning and testing forecasts.
    It is deterministic for a given seed and is written to ``planned_tickets``.
    """
    cinemas = (
        read_input(spark, data_dir, "ticket_sales")
        .select("cinema_id")
        .dropna()
        .distinct()
    )
    # Each cinema explodes into thousands of rows, so repartition to keep this small DataFrame from
    # being coalesced into a few tasks.
    date_grid = (
        cinemas.repartition(get_shuffle_partitions(spark))
        .withColumn(
            "ticket_date",
            explode_date_range(F.lit(CALENDAR.first_day), F.lit(today - timedelta(1))),
        )
        .withColumn(
            "ticket_type", F.explode(F.lit([rule.ticket_type for rule in rules]))
        )
    )
    rule_values = {field: get_rule_value(field, rules) for field in TicketRule._fields}
    on_holiday = CALENDAR.is_holiday(F.col("ticket_date"))
    on_weekend = is_weekend(F.col("ticket_date"))
    factor = (
        F.when(on_holiday & on_weekend, rule_values["holiday_weekend"])
        .when(on_holiday, rule_values["holiday_weekday"])
        .when(on_weekend, rule_values["term_weekend"])
        .otherwise(rule_values["term_weekday"])
    )
    base = uniform_int(
        rule_values["lowest_base"],
        rule_values["highest_base"],
        date_grid.columns,
        seed,
        "base",
    )
    facts = (
        date_grid.withColumns(
            {"base": base.cast("int"), "factor": factor.cast("decimal(3,2)")}
        )
        .withColumn("total_amount", F.col("base") * F.col("factor"))
        .withColumn("qty", F.round(F.col("total_amount") / rule_values["price"]))
    )
    return (
        Store(spark, store_dir)
        .table("planned_tickets", build_schema(_PLANNED_TABLE_DDL))
        .replace(facts)
    )


def ticket_upload_typed_load(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Parse raw sales lines into a typed table, quarantining rejects with their text and status."""
    store = Store(spark, store_dir)
    lines = read_input(spark, data_dir, "ticket_uploads").distinct()
    schema = build_schema(_UPLOADED_TABLE_DDL)
    is_valid = F.col("status") == delimited.STATUS_OK
    with cached(delimited.parse_lines(lines, "raw_line", _UPLOAD_FIELDS)) as parsed:
        quarantined = store.table("uploaded_tickets_quarantine").replace(
            parsed.filter(~is_valid).select(*lines.columns, "status")
        )
        loaded = store.table("uploaded_tickets", schema).replace(
            parsed.filter(is_valid).select(schema.names)
        )
    return (
        loaded.withColumn("status", F.lit(delimited.STATUS_OK))
        .unionByName(quarantined, allowMissingColumns=True)
        .select(
            "line_id", "cinema_id", "status", *[field.name for field in _UPLOAD_FIELDS]
        )
    )


def ticket_append_with_defaults(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    new_since: datetime = datetime(2024, 6, 1),
    run_time: datetime | None = datetime(2024, 9, 1),
) -> DataFrame:
    """Backfill older postings with their load time, then append newer ones with the run time.

    ``recorded_at`` has a column default: ``run_time``, or the current time if that is ``None``.
    """
    default_expr = f"TIMESTAMP_NTZ '{run_time}'" if run_time else "localtimestamp()"
    schema = build_schema(_RECORDED_TABLE_DDL, defaults={"recorded_at": default_expr})
    table = Store(spark, store_dir).table("recorded_tickets", schema).create()

    postings = read_input(spark, data_dir, "ticket_sales")
    is_new = F.col("loaded_at") >= timestamp_ntz_literal(new_since)
    table.replace(
        postings.filter(~is_new).withColumnRenamed("loaded_at", "recorded_at")
    )
    # Appends resolve columns by name, so column order does not matter.
    table.append(
        postings.filter(is_new).select(*reversed(_POSTING_COLUMNS), "posting_id")
    )
    return table.read()


def ticket_qty_update_where(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Impute null quantities in the stored postings from the amount and the list price.

    New postings are inserted first. Imputed rows are flagged as ``estimated``. Refunds and ticket
    types without a price are left unchanged.
    """
    postings = read_input(spark, data_dir, "ticket_sales").drop("loaded_at")
    table = Store(spark, store_dir).table("tickets")
    table.add_absent(postings.withColumn("estimated", F.lit(False)), "posting_id")
    amount = F.col("total_amount")
    price = get_rule_value("price")
    return table.update(
        F.col("qty").isNull() & (amount >= 0) & price.isNotNull(),
        {"qty": F.round(amount / price), "estimated": F.lit(True)},
    )


def ticket_sales_sorted_export(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Export deduplicated postings with row numbers, sorted by date, ticket type and id.

    ``ticket_export`` is a single directory; reading its files in name order preserves the sort.
    """
    postings = deduplicate_postings(
        read_input(spark, data_dir, "ticket_sales"), *_POSTING_COLUMNS
    )
    sort_keys = [
        F.asc_nulls_last(name) for name in ("ticket_date", "ticket_type", "posting_id")
    ]
    numbered = with_sorted_position(postings, sort_keys, "row_pos")
    return Store(spark, store_dir).table("ticket_export").replace(numbered)
