"""Streams that stop, fail and resume must end with the same tables as one batch over all input."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tablecast.operators.boosting import fit_mean_baseline
from tablecast.plans import forecasts, offers_sql, streams, streams_sql
from tablecast.sources.inputs import read_input, stream_input
from tablecast.sources.tables import Table
from tablecast.streaming.resent import SeenIds
from tablecast.streaming.sinks import start_append_stream
from tests.awkward_tables import TABLES, write, write_input_tables
from tests.helpers import (
    assert_tables_equal,
    run_duckdb,
    make_df,
    get_physical_plan,
    to_sorted_tuples,
)

STREAM_CASES = [
    (
        streams.stream_daily_ticket_totals,
        "ticket_sales",
        streams_sql.DAILY_TICKET_TOTALS,
    ),
    (
        streams.stream_review_enrichment,
        "customer_reviews",
        streams_sql.ENRICHED_REVIEWS,
    ),
    (streams.stream_current_offers, "offer_updates", offers_sql.CURRENT_OFFERS),
    (
        streams.stream_policyholder_upsert,
        "policyholder_feed",
        streams_sql.CURRENT_CLIENTS,
    ),
    (streams.stream_feature_refresh, "policyholder_feed", streams_sql.FEATURE_CHANGES),
]

EXPECTED_QUARANTINE_COUNTS = {
    "daily_ticket_totals_quarantine": 9,
    "current_clients_quarantine": 1,
    "feature_changes_quarantine": 4,
}


def inject_failure_after_write(patch):
    """Make every batch fail between publishing its rows and recording its offsets."""
    for name in ("append", "upsert"):

        def crashing(*arguments, write=getattr(Table, name)):
            write(*arguments)
            raise RuntimeError("planned crash")

        patch.setattr(Table, name, crashing)


@pytest.mark.parametrize(
    "job, source, sql", STREAM_CASES, ids=[job.__name__ for job, *_ in STREAM_CASES]
)
def test_resuming_loses_and_repeats_nothing(
    spark, tmp_path, store, monkeypatch, job, source, sql
):
    rows = TABLES[source]
    data_dir = write_input_tables(tmp_path / "arriving", {**TABLES, source: rows[1::2]})

    def run():
        return job(spark, data_dir, store_dir=store.folder.path)

    assert_tables_equal(run(), run_duckdb(data_dir, sql))

    write(data_dir, source, rows[0::4])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="planned"
    ):
        inject_failure_after_write(patch)
        run()

    write(data_dir, source, rows[2::4])
    if source != "customer_reviews":
        write(data_dir, source, rows)
    assert_tables_equal(run(), run_duckdb(data_dir, sql))

    folders = {name: store.table(name).folders() for name in store.table_names()}
    assert_tables_equal(run(), run_duckdb(data_dir, sql))
    assert folders == {
        name: store.table(name).folders() for name in store.table_names()
    }
    for name in EXPECTED_QUARANTINE_COUNTS.keys() & folders:
        assert store.table(name).read().count() == EXPECTED_QUARANTINE_COUNTS[name]


def test_a_running_stream_picks_up_new_files(spark, tmp_path, store):
    data_dir = write_input_tables(tmp_path / "arriving", {})
    table = store.table("saves")
    saves = stream_input(spark, data_dir, "offer_updates")
    query = start_append_stream(
        saves, table, once_by="update_id", every="100 milliseconds"
    )
    try:
        for count in (1, 3):
            write(data_dir, "offer_updates", TABLES["offer_updates"][:count] * 500)
            query.processAllAvailable()
            assert table.read().count() == count
    finally:
        query.stop()


def test_codes_stay_frozen_and_rejections_say_why(spark, tmp_path, store, store_dir):
    data_dir = write_input_tables(
        tmp_path / "arriving", {**TABLES, "policyholder_feed": []}
    )
    streams.stream_feature_refresh(spark, data_dir, store_dir=store_dir)
    write(data_dir, "policyholder_feed", TABLES["policyholder_feed"])
    expected = run_duckdb(data_dir, streams_sql.FEATURE_CHANGES)

    write(
        data_dir, "policyholders", [(1, "A", "B", "Aa", "Aa", "Avon", 1, 1, 1.0, 1.0)]
    )
    assert_tables_equal(
        streams.stream_feature_refresh(spark, data_dir, store_dir=store_dir), expected
    )
    reasons = store.table("feature_changes_quarantine").read().select("reason")
    expected = ["no id", "unseen county", "unseen gender", "unseen smoker"]
    assert sorted(row.reason for row in reasons.collect()) == expected


def test_scoring_resumes_with_the_new_default_and_keeps_old_predictions(
    spark, tmp_path, store
):
    feed = TABLES["policyholder_feed"]
    data_dir = write_input_tables(
        tmp_path / "arriving", {"policyholder_feed": feed[:2]}
    )
    for version, claims in [("v1", 1.0), ("v2", 2.0)]:
        model = fit_mean_baseline(
            make_df(spark, "y double", (claims,)), "y", "total_claims_prediction"
        )
        store.models.save("flat", model, [], version)
        store.models.set_default("flat", version)
        scored = streams.stream_claims_scoring(
            spark, data_dir, store_dir=store.folder.path, model_name="flat"
        )
        write(data_dir, "policyholder_feed", feed)
    found = to_sorted_tuples(scored.select("model_version", "total_claims_prediction"))
    assert found == [("v1", 1)] * 2 + [("v2", 2)] * 4


def test_a_table_that_is_ahead_of_its_stream_is_refused(spark, awkward_data, store):
    table = store.table("saves")
    table.append(read_input(spark, awkward_data, "offer_updates"), batch_id=5)
    with pytest.raises(StreamingQueryException, match="ahead of its stream"):
        start_append_stream(
            stream_input(spark, awkward_data, "offer_updates"), table
        ).awaitTermination()


def test_without_forecasts_there_is_nothing_to_monitor(spark, tmp_path):
    recent = [
        row for row in TABLES["ticket_sales"] if row[2] and row[2] > date(2024, 6, 1)
    ]
    data_dir = write_input_tables(tmp_path / "arriving", {"ticket_sales": recent})
    assert streams.stream_forecast_monitor(spark, data_dir).isEmpty()


def test_a_late_posting_revises_the_status_but_not_the_forecast(
    spark, tmp_path, store_dir
):
    data_dir = write_input_tables(tmp_path / "arriving", TABLES)
    before = streams.stream_forecast_monitor(spark, data_dir, store_dir=store_dir)
    batch = forecasts.cinema_forecast_batch(spark, data_dir).filter("qty IS NOT NULL")
    assert_tables_equal(
        before.drop("status"), batch.withColumnRenamed("forecast_date", "ticket_date")
    )

    day = before.filter("status = 'within' AND qty > 0").first()
    key = day[:3]
    loaded_at = TABLES["ticket_sales"][0][-1]
    for posting_id, qty, status in [(1, 1_000, "above"), (2, -2_000, "below")]:
        late = (
            posting_id,
            day.cinema_id,
            day.ticket_date,
            day.ticket_type,
            qty,
            None,
            loaded_at,
        )
        write(data_dir, "ticket_sales", [late, late])
        after = streams.stream_forecast_monitor(spark, data_dir, store_dir=store_dir)
        total = day.qty + (1_000 if status == "above" else -1_000)
        assert set(to_sorted_tuples(after)) - set(to_sorted_tuples(before)) == {
            (*key, total, *day[4:7], status)
        }
        assert after.count() == before.count()


def test_ids_are_remembered_across_blocks_and_replays(spark, store):
    ids = [-(2**63), -32_769, -32_768, -1, 0, 1, 8, 9, 32_768, 32_769, 2**63 - 1]
    seen = SeenIds(store.table("seen"), "id")
    for batch_id in range(3):
        seen.record(
            make_df(spark, "id long", (None,), *zip(ids[batch_id::3])), batch_id
        )
    batch = make_df(spark, "id long", *zip([*ids, *ids, 2, None]))
    assert {row.id for row in seen.unseen(batch, 3).collect()} == {2, None}
    assert {row.id for row in seen.unseen(batch, 2).collect()} == {2, None, *ids[2::3]}

    named = SeenIds(store.table("named"), "id")
    named.record(make_df(spark, "id string", ("a",), ("c",)), 0)
    assert to_sorted_tuples(
        named.unseen(make_df(spark, "id string", ("a",), ("b",), ("b",)), 1)
    ) == [("b",)]


def test_a_very_old_id_costs_one_block(spark, store, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    seen = SeenIds(store.table("seen"), "id")
    seen.record(spark.range(1, 100 * 32_768, 16), 0)
    batch = make_df(spark, "id long", (17,), (100 * 32_768,))
    needed = seen.needed_for(batch)
    assert sorted(row.block for row in needed.collect()) == [1, 100]
    assert (
        "LessThanOrEqual(block,1)"
        in get_physical_plan(needed).partition("PushedFilters")[2]
    )
    assert to_sorted_tuples(seen.unseen(batch, 1)) == [(100 * 32_768,)]
