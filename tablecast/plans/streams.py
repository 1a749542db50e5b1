"""Structured Streaming jobs that incrementally update tables as input files arrive.

Each run processes the files added since the previous run and returns the table, so it can be
scheduled at any frequency with the same ``store_dir``. Redelivered rows are deduplicated and late
data is never dropped.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecast.operators.calendar import TimeSplit
from tablecast.operators.changes import get_latest_per_key
from tablecast.plans import claims, clients
from tablecast.plans.cinema import (
    BUSINESS_DATE,
    CALENDAR,
    CINEMA_SERIES,
    HOLIDAY_FEATURE,
    TICKET_TYPES,
    aggregate_daily_tickets,
    is_valid_sale,
)
from tablecast.plans.forecasts import HOLIDAY_SPEC, run_forecast_job
from tablecast.plans.offers import SAVE_ORDER_COLUMNS
from tablecast.plans.reviews import ENRICHED_COLUMNS, ReviewEnricher
from tablecast.sources.inputs import read_input, stream_input
from tablecast.sources.schemas import conform_to_schema
from tablecast.sources.store import Store
from tablecast.streaming.sinks import (
    start_aggregation_stream,
    start_append_stream,
    await_all,
    start_upsert_stream,
)

_SERIES_DATE_KEYS = [*CINEMA_SERIES, "ticket_date"]

# A nightly batch spans only a few dates, so leading with the date prunes the totals to update.
_DATE_FIRST_KEYS = ["ticket_date", *CINEMA_SERIES]

# A posting counts as late if it is loaded at least this many days after its ticket date.
_MAX_LATENESS_DAYS = 2


def stream_daily_ticket_totals(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate daily totals per cinema, updating past dates for late postings."""
    store = Store(spark, store_dir)
    ticket_date = F.col("ticket_date")
    rejection_reason = (
        F.when(F.col("cinema_id").isNull(), "no cinema")
        .when(CALENDAR.covers(ticket_date), None)
        .when(F.col("ticket_type").isin(*TICKET_TYPES), "date outside the calendar")
        .otherwise("unknown ticket type")
    )
    postings = stream_input(spark, data_dir, "ticket_sales").withColumn(
        "reason", rejection_reason
    )
    is_valid = F.col("reason").isNull()
    measures = {
        "posting_count": F.lit(1),
        "late_count": (F.datediff("loaded_at", ticket_date) >= _MAX_LATENESS_DAYS).cast(
            "int"
        ),
        "qty": F.col("qty"),
        "total_amount": F.col("total_amount"),
    }
    valid_postings = (
        postings.filter(is_valid).withColumns(measures).drop("reason", "loaded_at")
    )

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(_SERIES_DATE_KEYS).agg(
            *[F.sum(name).alias(name) for name in measures]
        )

    table = store.table("daily_ticket_totals")
    quarantine = store.table("daily_ticket_totals_quarantine")
    await_all(
        start_aggregation_stream(
            valid_postings,
            table,
            _DATE_FIRST_KEYS,
            aggregate_totals,
            once_by="posting_id",
        ),
        start_append_stream(
            postings.filter(~is_valid), quarantine, once_by="posting_id"
        ),
    )
    return table.read()


def stream_forecast_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Flag holdout dates whose streamed sales fall outside the prediction interval.

    Forecasts are persisted on the first run and reused unchanged by later runs.
    """
    store = Store(spark, store_dir)
    split = TimeSplit(today)
    forecast_table = store.table("monitored_tickets_forecast")
    if not forecast_table.exists():
        history = aggregate_daily_tickets(
            read_input(spark, data_dir, "ticket_sales"), today
        )
        run_forecast_job(
            store,
            "monitored_tickets",
            history,
            HOLIDAY_SPEC,
            split,
            features=HOLIDAY_FEATURE,
        )
    qty = F.col("qty")
    status = (
        F.when(qty < F.col("lower_bound"), "below")
        .when(qty > F.col("upper_bound"), "above")
        .otherwise("within")
    )
    sales = (
        stream_input(spark, data_dir, "ticket_sales")
        .filter(is_valid_sale(today) & split.is_predicting(F.col("ticket_date")))
        .select("posting_id", *_SERIES_DATE_KEYS, qty)
    )

    def compare_to_forecast(df: DataFrame) -> DataFrame:
        totals = df.groupBy(_SERIES_DATE_KEYS).agg(F.sum(qty).alias("qty"))
        return totals.join(forecast_table.read(), _SERIES_DATE_KEYS).withColumn(
            "status", status
        )

    table = store.table("forecast_monitor")
    await_all(
        start_aggregation_stream(
            sales, table, _DATE_FIRST_KEYS, compare_to_forecast, once_by="posting_id"
        )
    )
    return table.read()


def stream_review_enrichment(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Translate, score and summarise new reviews without reprocessing earlier ones."""
    enricher = ReviewEnricher.from_inputs(spark, data_dir)
    table = Store(spark, store_dir).table("enriched_reviews")
    reviews = stream_input(spark, data_dir, "customer_reviews", spread=True)
    await_all(start_append_stream(reviews, table, per_batch=enricher.enrich))
    return table.read().select("review_id", *ENRICHED_COLUMNS)


def stream_current_offers(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Maintain each author's latest offer from an update stream; a null offer means withdrawn."""
    updates = (
        stream_input(spark, data_dir, "offer_updates")
        .filter(F.col("name").isNotNull())
        .withColumns({"save": F.col("update_id"), "update_count": F.lit(1)})
    )

    def get_latest_offers(df: DataFrame) -> DataFrame:
        latest = F.max_by(
            F.struct("update_id", "saved_at", "offer"), F.struct(*SAVE_ORDER_COLUMNS)
        )
        update_count = F.sum("update_count").alias("update_count")
        latest_by_name = df.groupBy("name").agg(latest.alias("latest"), update_count)
        return latest_by_name.select("name", "latest.*", "update_count")

    table = Store(spark, store_dir).table("current_offers")
    await_all(
        start_aggregation_stream(
            updates, table, ["name"], get_latest_offers, once_by="save"
        )
    )
    return table.read()


def stream_policyholder_upsert(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Upsert changes into the client table, handling late, duplicate and out-of-order records."""
    store = Store(spark, store_dir)
    feed = stream_input(spark, data_dir, "policyholder_feed")
    has_id = F.col("id").isNotNull()
    changes = feed.filter(has_id).select(
        *clients.CLIENT_COLUMNS, "change_id", "changed_at"
    )
    table = store.table("current_clients")
    table.add_absent(
        conform_to_schema(read_input(spark, data_dir, "policyholders"), changes.schema),
        "id",
    )
    quarantine = store.table("current_clients_quarantine")
    await_all(
        start_upsert_stream(
            get_latest_per_key(changes, ["id"], clients.CHANGE_ORDER_COLUMNS),
            table,
            ["id"],
        ),
        start_append_stream(feed.filter(~has_id), quarantine, once_by="change_id"),
    )
    return table.read()


def stream_feature_refresh(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Encode streamed client records with an encoder fitted once, on the first run.

    Changes with a null id or an unseen category are quarantined with a rejection reason.
    """
    store = Store(spark, store_dir)
    if "stream_encoder" not in store.models.names():
        policyholders = read_input(spark, data_dir, "policyholders")
        encoder = clients.fit_encoder(policyholders, unseen_code=clients.UNSEEN_CODE)
        store.models.save("stream_encoder", encoder, clients.CATEGORY_COLUMNS)
    rejection_reason = F.when(F.col("id").isNull(), "no id")
    for category_col, encoded_col in zip(
        clients.CATEGORY_COLUMNS, clients.ENCODED_COLUMNS
    ):
        rejection_reason = rejection_reason.when(
            F.col(encoded_col) == clients.UNSEEN_CODE, f"unseen {category_col}"
        )

    changes = stream_input(spark, data_dir, "policyholder_feed")
    encoded = store.models.apply(changes, "stream_encoder").withColumn(
        "reason", rejection_reason
    )
    output_cols = [
        "change_id",
        "id",
        "changed_at",
        *clients.NUMERIC_COLUMNS,
        *clients.ENCODED_COLUMNS,
    ]
    table = store.table("feature_changes")
    quarantine = store.table("feature_changes_quarantine")
    await_all(
        start_append_stream(
            encoded, table, quarantine, lambda df: df.select(output_cols), "change_id"
        )
    )
    return table.read()


def stream_claims_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    model_name: str = claims.RECORD_MODEL_NAME,
) -> DataFrame:
    """Predict claims for streamed client records using the model's default version.

    If ``model_name`` is not registered yet, an initial version is trained on the client data.
    """
    store = Store(spark, store_dir)
    if model_name not in store.models.names():
        claims.register_claims_pipeline(store, data_dir, model_name)
    version_name = store.models.find(model_name).version_name
    feed = stream_input(spark, data_dir, "policyholder_feed")
    predictions = store.models.apply(feed, model_name, version_name).select(
        "change_id",
        "id",
        F.lit(version_name).alias("model_version"),
        claims.LABEL_COL,
        claims.PREDICTION_COL,
    )
    table = store.table("claims_predictions")
    await_all(start_append_stream(predictions, table, once_by="change_id"))
    return table.read()
