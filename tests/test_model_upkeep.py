"""Test wide correlation matrices, incremental boosting, successive halving and retraining."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablecast.operators.boosting import BoostedTrees
from tablecast.operators.growing import EnsembleTrainer
from tablecast.operators.statistics import correlation_matrix
from tablecast.operators.summaries import aggregate_batches
from tablecast.plans import claims
from tablecast.plans.retraining import (
    CURRENT_MODEL_NAME,
    claims_retrain_promotion,
    retrain_claims_model,
)
from tablecast.sources.inputs import read_input
from tablecast.sources.registry import ModelRegistry
from tests.helpers import run_duckdb, to_sorted_tuples


def test_partial_aggregates_merge_across_multiple_levels(spark):
    df = spark.range(1_000, numPartitions=18)
    actual = aggregate_batches(
        df, lambda ids: np.bincount(ids.to_numpy() % 4, minlength=4), tasks=18
    )
    assert actual.tolist() == [250] * 4


def test_wide_correlation_matrix_handles_per_column_nulls(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "70"})
    rng = np.random.default_rng(0)
    values = rng.normal(size=(400, 5)) @ rng.normal(size=(5, 200))
    values[rng.random(values.shape) < 0.2] = np.nan
    # Column 0 has extreme values, and column 1 varies, only in rows where column 2 is missing.
    values[0, 2] = np.nan
    values[np.isnan(values[:, 2]), 0], values[~np.isnan(values[:, 2]), 1] = 1e13, 0.1
    values[:, 3] = np.nan
    pdf = pd.DataFrame(values).add_prefix("c.")
    actual = correlation_matrix(
        spark.createDataFrame(pdf).coalesce(3), list(pdf)
    ).toPandas()
    non_null_mask = pdf.notna().to_numpy(int)
    assert (
        actual.pair_count.tolist() == (non_null_mask.T @ non_null_mask).ravel().tolist()
    )
    np.testing.assert_allclose(actual["corr"], pdf.corr().to_numpy().ravel(), atol=1e-9)


def brute_force_tree(features, residuals, depth):
    def score_leaf(mask):
        return residuals[mask].sum() ** 2 / (mask.sum() + 1)

    split_masks = [
        column <= threshold for column in features.T for threshold in np.unique(column)
    ]
    left_mask = max(split_masks, key=lambda mask: score_leaf(mask) + score_leaf(~mask))
    predictions = np.full(len(residuals), residuals.sum() / (len(residuals) + 1))
    if depth and not left_mask.all():
        for mask in (left_mask, ~left_mask):
            predictions[mask] = brute_force_tree(
                features[mask], residuals[mask], depth - 1
            )
    return predictions


@pytest.mark.parametrize("max_bins", [10**6, 0], ids=["in tasks", "on the cluster"])
def test_incremental_training_matches_brute_force(spark, max_bins):
    rng = np.random.default_rng(1)
    features = rng.integers(-1, 6, (500, 3))
    labels = (
        features[:, 0] * features[:, 1]
        + 5 * (features[:, 2] < 0)
        + rng.normal(size=500)
    )
    pdf = pd.DataFrame(features, columns=[*"abc"]).replace(-1, np.nan).assign(y=labels)
    df = spark.createDataFrame(pdf).coalesce(2)
    estimator = BoostedTrees((*"abc",), "y", learning_rate=0.5, max_depth=2)

    trainer = EnsembleTrainer(estimator, df, max_bins)
    (ensemble,) = trainer.grow(trainer.grow([trainer.start(estimator)], [1]), [3])
    expected = np.full(len(labels), labels.mean())
    for _ in range(3):
        expected += 0.5 * brute_force_tree(features, labels - expected, 2)
    predictions = trainer.pipeline(ensemble, 3).transform(df).toPandas()
    assert list(predictions) == [*pdf, "prediction"]
    np.testing.assert_allclose(predictions.prediction, expected)


def test_successive_halving_keeps_top_half_and_registers_best_model(
    spark, small_data, store, store_dir
):
    rows = claims.claims_adaptive_search(
        spark, small_data, store_dir=store_dir
    ).collect()
    rounds = [
        [row for row in rows if row.tree_budget == budget]
        for budget in (25, 50, 100, 200)
    ]
    assert list(map(len, rounds)) == [8, 4, 2, 1]
    for current_round, next_round in zip(rounds, [*rounds[1:], []]):
        current_round.sort(
            key=lambda row: (row.validation_mape, row.learning_rate, row.max_depth)
        )
        assert [row.score_rank for row in current_round] == list(
            range(1, len(current_round) + 1)
        )
        errors = {
            row[2:4]: row.validation_mape for row in current_round[: len(next_round)]
        }
        assert all(row.validation_mape <= errors[row[2:4]] for row in next_round)
    for row in rows:
        assert (
            row.best_trees
            <= row.trees_grown
            == min(row.tree_budget, row.best_trees + 10)
        )
        assert (row.test_mape is None) == (row.tree_budget < 200)

    (best_trial,), details = (
        rounds[-1],
        store.models.find("adaptive_total_claims").details,
    )
    assert (details["n_estimators"], details["max_depth"]) == (
        best_trial.best_trees,
        best_trial.max_depth,
    )
    baseline_mape_sql = """
        SELECT avg(abs(1 - mean / y)) FILTER (y <> 0)
        FROM (SELECT total_claims AS y, avg(y) OVER () AS mean FROM policyholders WHERE isfinite(y))
    """
    assert (
        best_trial.test_mape
        <= to_sorted_tuples(run_duckdb(small_data, baseline_mape_sql))[0][0] / 2
    )


def test_retraining_promotes_only_better_models(
    spark, small_data, store, store_dir, monkeypatch
):
    scored = claims_retrain_promotion(spark, small_data, store_dir=store_dir).toPandas()
    assert scored.id.is_unique and np.isfinite(scored.filter(like="prediction")).all(
        axis=None
    )
    labelled = scored[np.isfinite(scored.total_claims)]
    test = labelled.query("split == 'test' and total_claims != 0")
    mape_by_version = {
        v: abs(1 - test[f"{v}_prediction"] / test.total_claims).mean()
        for v in ("v1", "v2")
    }
    best_version = min(mape_by_version, key=mape_by_version.get)
    baseline_mape = abs(1 - labelled.total_claims.mean() / test.total_claims).mean()
    assert max(mape_by_version.values()) <= baseline_mape / 2
    assert set(scored.default_version) == {best_version}
    assert scored.total_claims_prediction.equals(scored[f"{best_version}_prediction"])
    details = store.models.find(CURRENT_MODEL_NAME, "v2").details
    assert details["test_mape"] == pytest.approx(mape_by_version["v2"])
    assert (
        "id"
        not in store.datasets.read(
            "claims_training", details["dataset_version"]
        ).columns
    )

    clients = read_input(spark, small_data, "policyholders")
    feed = read_input(spark, small_data, "policyholder_feed")
    assert retrain_claims_model(store, clients, feed) is None

    new_changes = feed.withColumn("change_id", F.col("change_id") + 10**6)
    stump = replace(claims.COMPACT_TREES, n_estimators=1, max_depth=1)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(ModelRegistry, "save")
        retrain_claims_model(store, clients, new_changes, stump)
    assert retrain_claims_model(store, clients, new_changes, stump).version_name == "v3"
    assert store.models.find(CURRENT_MODEL_NAME).version_name == best_version
