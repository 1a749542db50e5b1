"""Recurring claims job that retrains when client data changes and promotes improved models."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecast.functions.numbers import finite_or_null, mape
from tablecast.operators.boosting import BoostedTrees
from tablecast.operators.tuning import random_split
from tablecast.plans.claims import (
    COMPACT_TREES,
    LABEL_COL,
    PREDICTION_COL,
    RAW_INPUTS,
    SPLIT_WEIGHTS,
)
from tablecast.plans.clients import (
    CATEGORY_COLUMNS,
    CLIENT_TABLE,
    IDENTITY_COLUMNS,
    UNSEEN_CODE,
    fit_encoder,
    load_clients,
    upsert_change_feed,
    rebuild_features,
)
from tablecast.session import default_settings
from tablecast.sources.files import ManifestLog
from tablecast.sources.inputs import read_input
from tablecast.sources.registry import Version
from tablecast.sources.scratch import written
from tablecast.sources.store import Store

log = logging.getLogger(__name__)

CURRENT_MODEL_NAME = "current_claims"
TRAINING_DATASET = "claims_training"

# Whole-stage codegen would fuse several models into one method too large for the JVM to JIT-compile.
_SCORING_CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def retrain_claims_model(
    store: Store,
    clients: DataFrame,
    change_feed: DataFrame | None = None,
    trees: BoostedTrees = COMPACT_TREES,
    seed: int = 0,
) -> Version | None:
    """Upsert client changes, then train and register a challenger model if the data changed.

    The challenger is trained on a new version of ``claims_training`` and includes its own category
    encoder. It becomes the default version of ``current_claims`` only if its MAPE on the current
    test set is lower than the champion's, and only after all other steps succeed. Splits depend
    only on client id, so test rows never leak into any version's training data.

    Returns the new version, or ``None`` if nothing changed, so it is safe to run on a schedule.
    """
    load_clients(store, clients)
    if change_feed is not None:
        upsert_change_feed(store, change_feed)
    table = store.table(CLIENT_TABLE)
    run_log = ManifestLog(store.folder / "claims_retraining")
    current_clients = table.read()
    fingerprint = list(
        current_clients.agg(
            F.count("*"), F.bit_xor(F.xxhash64(*current_clients.columns))
        ).first()
    )
    last_run = run_log.latest()
    if last_run.get("clients") == fingerprint:
        return None
    if len(table.folders()) > 1:
        # Compact first so that each scan below does not rejoin the changes to all clients.
        table.compact()
        current_clients = table.read()

    features = _split(rebuild_features(store), seed).drop(*IDENTITY_COLUMNS)
    dataset_version = store.datasets.save(TRAINING_DATASET, features).version_name
    train = store.datasets.read(TRAINING_DATASET, dataset_version).filter(
        F.col("split") == "train"
    )
    categorical_cols = [name for name in RAW_INPUTS if name in CATEGORY_COLUMNS]
    encoder = fit_encoder(current_clients, categorical_cols, UNSEEN_CODE)
    challenger = PipelineModel([*encoder.stages, *trees.fit(train).stages])

    registry = store.models
    test = _split(current_clients, seed).filter(F.col("split") == "test")
    champions = (
        [registry.load(CURRENT_MODEL_NAME)]
        if CURRENT_MODEL_NAME in registry.names()
        else []
    )
    with default_settings(store.spark, _SCORING_CODEGEN_CONF):
        challenger_mape, *champion_mapes = _compute_percentage_errors(
            [challenger, *champions], test
        )
    version = registry.save(
        CURRENT_MODEL_NAME,
        challenger,
        RAW_INPUTS,
        remark=f"trained on {TRAINING_DATASET} {dataset_version}",
        training_rows=trees.examples(train).count(),
        dataset_version=dataset_version,
        test_mape=challenger_mape,
    )
    log.info(
        "%s has a test error of %s, against %s",
        version.version_name,
        challenger_mape,
        champion_mapes,
    )
    if challenger_mape is not None and all(
        challenger_mape < champion_mape for champion_mape in champion_mapes
    ):
        registry.set_default(CURRENT_MODEL_NAME, version.version_name)
    run_log.publish(last_run, clients=fingerprint, version_name=version.version_name)
    return version


def claims_retrain_promotion(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    trees: BoostedTrees = COMPACT_TREES,
    seed: int = 0,
) -> DataFrame:
    """Run claims retraining and score every client with the resulting default model.

    A new store is bootstrapped with a run without the change feed. The output also includes the
    predictions of v1 and v2. If the data has not changed and v2 does not exist, v1 is used for both.
    """
    store = Store(spark, store_dir)
    clients = read_input(spark, data_dir, "policyholders")
    registry = store.models
    if CURRENT_MODEL_NAME not in registry.names():
        retrain_claims_model(store, clients, None, trees, seed)
    retrain_claims_model(
        store, clients, read_input(spark, data_dir, "policyholder_feed"), trees, seed
    )

    scored = _split(store.table(CLIENT_TABLE).read(), seed)
    for requested_version in ("v1", "v2"):
        version = (
            requested_version
            if requested_version in registry.version_names(CURRENT_MODEL_NAME)
            else "v1"
        )
        scored = registry.apply(scored, CURRENT_MODEL_NAME, version)
        scored = scored.withColumnRenamed(
            PREDICTION_COL, f"{requested_version}_prediction"
        )
    default_version = F.lit(registry.find(CURRENT_MODEL_NAME).version_name).alias(
        "default_version"
    )
    scored = registry.apply(scored, CURRENT_MODEL_NAME).select(
        "id",
        "split",
        LABEL_COL,
        "v1_prediction",
        "v2_prediction",
        default_version,
        PREDICTION_COL,
    )
    with default_settings(spark, _SCORING_CODEGEN_CONF):
        return written(scored)


def _split(clients: DataFrame, seed: int) -> DataFrame:
    return random_split(clients, ["id"], SPLIT_WEIGHTS, seed)


def _compute_percentage_errors(
    models: Sequence[PipelineModel], test: DataFrame
) -> tuple[float | None, ...]:
    """Compute each model's MAPE in a single pass. Values are ``None`` if no test row has a claim."""
    prediction_cols = [f"_prediction{i}" for i in range(len(models))]
    for model, name in zip(models, prediction_cols):
        test = model.transform(test).withColumnRenamed(PREDICTION_COL, name)
    return tuple(
        test.agg(
            *[
                mape(finite_or_null(F.col(LABEL_COL)), F.col(name))
                for name in prediction_cols
            ]
        ).first()
    )
