"""Versioned client datasets and reports on the version log."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecast.operators.statistics import profile_columns
from tablecast.operators.version_log import validate_requests, resolve_default_versions
from tablecast.plans.clients import (
    FEATURE_TABLE,
    IDENTITY_COLUMNS,
    NUMERIC_COLUMNS,
    encode_table,
    read_merged_clients,
)
from tablecast.sources.inputs import read_input
from tablecast.sources.registry import Version
from tablecast.sources.store import Store

FEATURE_DATASET = "client_features"
CLIENT_DATASET = "clients"


def snapshot_features(store: Store, run_time: datetime | None = None) -> Version:
    """Snapshot the feature table, without ids and names, as a version named after ``run_time``."""
    run_time = run_time or datetime.now(timezone.utc)
    features = store.table(FEATURE_TABLE).read().drop(*IDENTITY_COLUMNS)
    return store.datasets.save(
        FEATURE_DATASET, features, f"v{run_time:%Y-%m-%d_%H-%M-%S}"
    )


def feature_dataset_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    run_time: datetime | None = datetime(2024, 7, 1),
) -> DataFrame:
    """Encode client records and save their features as an immutable dataset version."""
    store = Store(spark, store_dir)
    encode_table(store, read_input(spark, data_dir, "policyholders"), FEATURE_TABLE)
    version = snapshot_features(store, run_time)
    store.record_versions("dataset")
    return store.datasets.read(FEATURE_DATASET, version.version_name)


def dataset_read_version(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Version the client dataset before and after merging the change feed, and read each back."""
    return _union_versions(_load_client_versions(Store(spark, store_dir), data_dir))


def dataset_version_comparison(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Profile numeric columns across client dataset versions to help decide whether to retrain."""
    versions = _load_client_versions(Store(spark, store_dir), data_dir)
    profiles = {
        name: profile_columns(df, NUMERIC_COLUMNS) for name, df in versions.items()
    }
    return _union_versions(profiles)


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version registration request with its label or rejection reason."""
    return validate_requests(read_input(spark, data_dir, "version_log"))


def default_version_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default and latest versions of every model, dataset and forecast in the log."""
    return resolve_default_versions(read_input(spark, data_dir, "version_log"))


def _load_client_versions(store: Store, data_dir: str) -> dict[str, DataFrame]:
    """Load all client versions, saving ``v1`` (pre-merge) and ``v2`` (post-merge) if missing."""
    required_versions = {
        "v1": read_input(store.spark, data_dir, "policyholders"),
        "v2": read_merged_clients(store.spark, data_dir),
    }
    for name, clients in required_versions.items():
        if name not in store.datasets.version_names(CLIENT_DATASET):
            store.datasets.save(CLIENT_DATASET, clients.drop(*IDENTITY_COLUMNS), name)
    version_names = store.datasets.version_names(CLIENT_DATASET)
    return {name: store.datasets.read(CLIENT_DATASET, name) for name in version_names}


def _union_versions(dfs_by_version: dict[str, DataFrame]) -> DataFrame:
    tagged_dfs = [
        df.select(F.lit(name).alias("version_name"), "*")
        for name, df in dfs_by_version.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)
