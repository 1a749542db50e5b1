"""Test that retraining merges the client change feed once rather than on every pass."""

from dataclasses import replace

from tablecast.plans import claims, clients, retraining
from tablecast.sources.inputs import read_input
from tests.helpers import assert_tables_equal, get_physical_plan


def test_training_reads_merged_clients_without_join(
    spark, awkward_data, store, monkeypatch
):
    plans = []

    def rebuild_features_spy(store):
        plans.append(get_physical_plan(store.table(clients.CLIENT_TABLE).read()))
        return clients.rebuild_features(store)

    monkeypatch.setattr(retraining, "rebuild_features", rebuild_features_spy)
    raw_clients, feed = (
        read_input(spark, awkward_data, n)
        for n in ("policyholders", "policyholder_feed")
    )
    estimator = replace(claims.COMPACT_TREES, n_estimators=1)
    assert (
        retraining.retrain_claims_model(store, raw_clients, feed, estimator) is not None
    )
    assert retraining.retrain_claims_model(store, raw_clients, feed, estimator) is None
    assert len(plans) == 1 and "Join" not in plans[0]
    stored_df = store.table(clients.CLIENT_TABLE).read().select(*clients.CLIENT_COLUMNS)
    assert_tables_equal(stored_df, clients.read_merged_clients(spark, awkward_data))
