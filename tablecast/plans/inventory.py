"""Inventory of the datasets, models and forecasts that jobs have saved to a store."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, time, timedelta, timezone
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecast.functions.numbers import is_finite
from tablecast.operators.boosting import TrainingSet
from tablecast.operators.calendar import TimeSplit
from tablecast.plans import claims, clients, forecasts
from tablecast.plans.cinema import BUSINESS_DATE, CINEMA_SERIES, aggregate_daily_tickets
from tablecast.plans.versions import FEATURE_DATASET
from tablecast.session import run_concurrently
from tablecast.sources.inputs import read_input
from tablecast.sources.store import Store


def stored_version_listing(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    kind: str | None = None,
    name: str | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """List the stored datasets, models and forecasts with their labels, defaults and sizes.

    The listing reads only the store and can be filtered by ``kind`` or ``name``. An empty store is
    first seeded with each kind, timestamped at one-minute intervals from the start of ``today``.
    """
    start = datetime.combine(today, time(), timezone.utc)
    timestamps = (start + timedelta(minutes=offset) for offset in count(1))
    store = Store(spark, store_dir, clock=lambda: next(timestamps))
    if not any(
        registry.names() for registry in (store.datasets, store.models, store.forecasts)
    ):
        _save_claims_objects(store, read_input(spark, data_dir, "policyholders"))
        _save_forecasts(store, read_input(spark, data_dir, "ticket_sales"), today)
    return store.versions(kind, name).select(
        "kind", "name", "version_name", "version_label", "is_default", "item_count"
    )


def _save_claims_objects(store: Store, raw_clients: DataFrame) -> None:
    """Save the full and labelled feature datasets, and two model sizes trained on the latter."""
    encoded = store.table(
        clients.encode_table(store, raw_clients, clients.FEATURE_TABLE)
    ).read()
    features = encoded.drop(*clients.IDENTITY_COLUMNS)
    store.datasets.save(FEATURE_DATASET, features, "v1")
    store.datasets.save(
        FEATURE_DATASET, features.filter(is_finite(F.col(claims.LABEL_COL))), "v2"
    )

    labelled = store.datasets.read(FEATURE_DATASET, "v2")
    model_configs = [
        replace(claims.COMPACT_TREES, n_estimators=5),
        claims.COMPACT_TREES,
    ]
    fit = TrainingSet.prepare(claims.COMPACT_TREES, labelled).fit
    row_count = labelled.count()
    for model in run_concurrently(store.spark, fit, model_configs):
        saved = store.models.save(
            claims.MODEL_NAME, model, claims.MODEL_INPUTS, training_rows=row_count
        )
    store.models.set_default(claims.MODEL_NAME, saved.version_name)


def _save_forecasts(store: Store, postings: DataFrame, today: date) -> None:
    series_cols_by_model = {
        forecasts.CHAIN_MODELS: ("ticket_type",),
        forecasts.CINEMA_MODELS: CINEMA_SERIES,
    }
    for name, series_cols in series_cols_by_model.items():
        history = aggregate_daily_tickets(postings, today, by=series_cols)
        spec = replace(forecasts.HOLIDAY_SPEC, series=series_cols)
        forecasts.fit_and_store(store, name, history, spec, TimeSplit(today))
