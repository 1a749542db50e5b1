"""Change feed upserts, feature encoding and claims analysis for the insurer's client table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecast.functions.numbers import guarded_mape, is_finite, mape
from tablecast.operators import statistics
from tablecast.operators.changes import get_latest_per_key, upsert
from tablecast.operators.encoding import (
    OrdinalEncoder,
    compute_code_shifts,
    fit_pipeline_steps,
    build_one_hot_columns,
)
from tablecast.operators.joins import join_sized_lookup
from tablecast.operators.moments import MAX_COLUMNS
from tablecast.sources.inputs import read_input
from tablecast.sources.store import Store

IDENTITY_COLUMNS = ("id", "first_name", "last_name")
CATEGORY_COLUMNS = ("gender", "smoker", "county")
NUMERIC_COLUMNS = ("age", "children", "bmi", "total_claims")
CLIENT_COLUMNS = (*IDENTITY_COLUMNS, *CATEGORY_COLUMNS, *NUMERIC_COLUMNS)
ENCODED_COLUMNS = tuple(f"{name}_encoded" for name in CATEGORY_COLUMNS)

# Sentinel codes for nulls and for categories not seen when the encoder was fitted.
MISSING_CODE = 999
UNSEEN_CODE = -1

# Sort keys that determine the latest change when a client has more than one.
CHANGE_ORDER_COLUMNS = ("changed_at", "change_id")

CLIENT_TABLE = "clients"
FEATURE_TABLE = "client_features"


def fit_encoder(
    clients: DataFrame,
    columns: Sequence[str] = CATEGORY_COLUMNS,
    unseen_code: int | None = None,
) -> PipelineModel:
    """Fit an ordinal encoding pipeline that adds ``<column>_encoded`` for each of ``columns``."""
    encoder = OrdinalEncoder(
        inputCols=list(columns),
        outputCols=[f"{name}_encoded" for name in columns],
        missingCode=MISSING_CODE,
        unseenCode=unseen_code,
        dropInputCols=False,
    )
    return fit_pipeline_steps(clients, {"ordinal_encoding": encoder})


def read_encoded_clients(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Read the raw clients and add ordinal codes for ``columns``."""
    clients = read_input(spark, data_dir, "policyholders")
    return fit_encoder(clients, columns).transform(clients)


def read_merged_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw clients and upsert the latest change per id, replacing whole records."""
    changes = _get_latest_changes(read_input(spark, data_dir, "policyholder_feed"))
    return upsert(read_input(spark, data_dir, "policyholders"), changes, "id")


def load_clients(store: Store, clients: DataFrame) -> None:
    """Insert the raw ``clients`` whose ids are not yet in the stored client table."""
    metadata_defaults = {
        "origin": F.lit("kept"),
        "changed_at": F.lit(None).cast("timestamp_ntz"),
        "change_id": F.lit(None).cast("bigint"),
    }
    store.table(CLIENT_TABLE).add_absent(clients.withColumns(metadata_defaults), "id")


def upsert_change_feed(store: Store, feed: DataFrame) -> DataFrame:
    """Upsert ``feed`` into the stored client table and quarantine changes with a null id.

    Each record tracks its last applied change, so a stale change from any feed never overwrites
    it. Only changed records are written.
    """
    table = store.table(CLIENT_TABLE)
    change_order = F.struct(*CHANGE_ORDER_COLUMNS)
    null_id_changes = feed.filter(F.col("id").isNull()).distinct()
    store.table("client_feed_quarantine").add_absent(null_id_changes, "change_id")

    existing = table.read().select("id", "origin", change_order.alias("last_change"))
    origin = F.when(F.col("origin").isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )
    changes = _get_latest_changes(feed).join(existing, "id", "left")
    newer_changes = changes.filter(
        F.coalesce(change_order > F.col("last_change"), F.lit(True))
    )
    table.upsert(
        newer_changes.select(
            *CLIENT_COLUMNS, origin.alias("origin"), *CHANGE_ORDER_COLUMNS
        ),
        ["id"],
    )
    return table.read().drop(*CHANGE_ORDER_COLUMNS)


def encode_table(
    store: Store,
    source: str | DataFrame,
    target_table: str,
    input_cols: Sequence[str] = CATEGORY_COLUMNS,
    output_cols: Sequence[str] = ENCODED_COLUMNS,
    missing_code: int = MISSING_CODE,
) -> str:
    """Encode a DataFrame or table with a new encoder, overwrite the target and return its name."""
    source_df = store.table(source).read() if isinstance(source, str) else source
    encoder = OrdinalEncoder(
        inputCols=list(input_cols),
        outputCols=list(output_cols),
        missingCode=missing_code,
    )
    store.table(target_table).replace(
        fit_pipeline_steps(source_df, {"ordinal_encoding": encoder}).transform(
            source_df
        )
    )
    return target_table


def rebuild_features(store: Store) -> DataFrame:
    """Refit the encoder on the stored clients and overwrite the feature table. Safe to schedule."""
    clients = store.table(CLIENT_TABLE).read().select(*CLIENT_COLUMNS)
    return store.table(encode_table(store, clients, FEATURE_TABLE)).read()


def policyholder_preview(
    spark: SparkSession, data_dir: str, *, rows: int = 10
) -> DataFrame:
    """Return the raw clients with the lowest ids as a deterministic preview."""
    return read_input(spark, data_dir, "policyholders").orderBy("id").limit(rows)


def policyholder_merge(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Upsert new and changed records into the stored client table, tagging each with its origin.

    A client's latest change replaces the whole record, including nulls. No records are deleted.
    Changes without an id are written to the ``client_feed_quarantine`` table.
    """
    store = Store(spark, store_dir)
    load_clients(store, read_input(spark, data_dir, "policyholders"))
    return upsert_change_feed(store, read_input(spark, data_dir, "policyholder_feed"))


def encode_policyholders(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Replace gender, smoker and county with ordinal codes, and overwrite the feature table."""
    store = Store(spark, store_dir)
    target_table = encode_table(
        store, read_input(spark, data_dir, "policyholders"), FEATURE_TABLE
    )
    return store.table(target_table).read()


def scheduled_feature_rebuild(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the client table, refit the encoder and overwrite the feature table.

    In a new store, an initial feature table is built before the feed is applied.
    """
    store = Store(spark, store_dir)
    load_clients(store, read_input(spark, data_dir, "policyholders"))
    if not store.table(FEATURE_TABLE).exists():
        rebuild_features(store)
    upsert_change_feed(store, read_input(spark, data_dir, "policyholder_feed"))
    return rebuild_features(store)


def encode_with_frozen_codes(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    unseen_code: int | None = UNSEEN_CODE,
) -> DataFrame:
    """Encode the feed with a saved encoder, distinguishing unseen categories from nulls.

    Only the first run fits and saves ``client_encoder``. If it has no ``unseen_code``, an unseen
    category fails the job.
    """
    registry = Store(spark, store_dir).models
    if "client_encoder" not in registry.names():
        encoder = fit_encoder(
            read_input(spark, data_dir, "policyholders"), unseen_code=unseen_code
        )
        registry.save("client_encoder", encoder, CATEGORY_COLUMNS)
    encoded = registry.apply(
        read_input(spark, data_dir, "policyholder_feed"), "client_encoder"
    )
    unseen_count = sum(
        F.col(name).eqNullSafe(unseen_code).cast("int") for name in ENCODED_COLUMNS
    )
    changes = encoded.select("change_id", "id", *ENCODED_COLUMNS).distinct()
    return changes.withColumn("unseen_count", unseen_count)


def encoder_code_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how ordinal codes would change if the encoder were refitted after applying the feed.

    Stored models would misinterpret any changed codes.
    """
    clients = read_input(spark, data_dir, "policyholders")
    return compute_code_shifts(
        clients, read_merged_clients(spark, data_dir), CATEGORY_COLUMNS
    )


def claims_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation for every ordered pair of numeric and encoded client columns.

    Shows which features correlate with claims. Ordinal codes, including the missing-value code,
    are treated as numeric values.
    """
    columns = [*NUMERIC_COLUMNS, *ENCODED_COLUMNS]
    return statistics.correlation_matrix(read_encoded_clients(spark, data_dir), columns)


def claims_correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation for each unordered pair of distinct numeric and encoded columns."""
    columns = [*NUMERIC_COLUMNS, *ENCODED_COLUMNS]
    pairs = statistics.correlation_pairs(read_encoded_clients(spark, data_dir), columns)
    return pairs.drop("pair_count")


def claims_category_correlation(
    spark: SparkSession,
    data_dir: str,
    *,
    categories: Sequence[str] = (*CATEGORY_COLUMNS, "age", "children"),
) -> DataFrame:
    """Compute pairwise correlations of numeric columns and one-hot columns such as ``smoker=yes``.

    Shows which individual counties, ages and smoker statuses correlate with claims, which ordinal
    codes cannot.
    """
    clients = read_input(spark, data_dir, "policyholders", spread=True)
    feature_cols = {name: F.col(name) for name in NUMERIC_COLUMNS}
    feature_cols |= build_one_hot_columns(
        clients, categories, MAX_COLUMNS - len(feature_cols)
    )
    pairs = statistics.correlation_pairs(
        clients, {name: feature_cols[name] for name in sorted(feature_cols)}
    )
    return pairs.withColumn("corr", F.round("corr", 6))


def claims_grouped_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute min, max, mean and count of claims by smoker code, age and number of children."""
    clients = read_encoded_clients(spark, data_dir, ["smoker"])
    group_cols = ["smoker_encoded", "age", "children"]
    return statistics.grouped_summary(clients, group_cols, "total_claims")


def claims_quantiles_approx(
    spark: SparkSession, data_dir: str, *, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of total claims for each county."""
    clients = read_input(spark, data_dir, "policyholders").filter(
        F.col("county").isNotNull()
    )
    return statistics.approximate_percentiles(
        clients, ["county"], "total_claims", percents
    ).select(
        "county",
        "pct",
        F.col("row_count").alias("client_count"),
        F.col("value").alias("claims"),
    )


def claims_baseline_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAPE of a mean baseline by smoker status and age, with and without zero claims.

    A single zero claim dominates ``neg_mape``, which is why tuning scores non-zero claims only.
    """
    claims = F.col("total_claims")
    predicted = F.col("group_mean")
    labelled = read_encoded_clients(spark, data_dir, ["smoker"]).filter(
        is_finite(claims)
    )
    # Use a struct as the join key so that rows with a null age still match.
    labelled = labelled.withColumn("group", F.struct("smoker_encoded", "age"))
    group_means = labelled.groupBy("group").agg(F.avg(claims).alias("group_mean"))
    return (
        join_sized_lookup(labelled, group_means, ["group"], spread_by=["id"])
        .groupBy("smoker_encoded")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(claims == 0).alias("zero_count"),
            (0 - guarded_mape(claims, predicted)).alias("neg_mape"),
            mape(claims, predicted).alias("mape_nonzero"),
        )
    )


def _get_latest_changes(feed: DataFrame) -> DataFrame:
    return get_latest_per_key(
        feed.filter(F.col("id").isNotNull()), ["id"], CHANGE_ORDER_COLUMNS
    )
