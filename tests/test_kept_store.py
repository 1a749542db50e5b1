"""Tests for incremental job runs against a persistent store after new raw rows arrive."""

from datetime import date, datetime

import pytest

from tablecast.plans import (
    assisted,
    clients,
    clients_sql,
    forecasts,
    offers,
    offers_sql,
    reviews,
    reviews_sql,
    ticket_loads,
    ticket_loads_sql,
)
from tablecast.plans.cinema import BUSINESS_DATE
from tablecast.sources.inputs import read_input
from tablecast.sources.store import Store
from tests.awkward_tables import BIG_ID, TABLES, write, write_input_tables
from tests.helpers import assert_tables_equal, run_duckdb, to_sorted_tuples

INCREMENTAL_INPUTS = ("customer_reviews", "ticket_sales", "policyholder_feed")


@pytest.fixture
def data_dir(tmp_path):
    initial_batches = {name: TABLES[name][::2] for name in INCREMENTAL_INPUTS}
    return write_input_tables(tmp_path / "raw", {**TABLES, **initial_batches})


@pytest.fixture
def run_twice(spark, data_dir, store_dir):
    def run(job):
        first_result = job(spark, data_dir, store_dir=store_dir).toArrow()
        for name in INCREMENTAL_INPUTS:
            write(data_dir, name, TABLES[name][1::2])
        write(
            data_dir,
            "policyholders",
            [(1, "A", "B", "male", "no", "Kent", 1, 1, 1.0, 1.0)],
        )
        return first_result, job(spark, data_dir, store_dir=store_dir).toArrow()

    return run


@pytest.mark.parametrize(
    "job, sql",
    [
        (reviews.enrich_reviews, reviews_sql.ENRICH_REVIEWS),
        (offers.offer_write_back, offers_sql.OFFER_WRITE_BACK),
        (
            ticket_loads.ticket_qty_update_where,
            ticket_loads_sql.TICKET_QTY_UPDATE_WHERE,
        ),
        (clients.policyholder_merge, clients_sql.POLICYHOLDER_MERGE),
        (clients.scheduled_feature_rebuild, clients_sql.SCHEDULED_FEATURE_REBUILD),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_second_run_ingests_new_rows(run_twice, data_dir, job, sql):
    _, second_result = run_twice(job)
    assert_tables_equal(second_result, run_duckdb(data_dir, sql))


@pytest.mark.parametrize(
    "job", [offers.generate_offers, assisted.language_model_offer_emails]
)
def test_generates_offers_for_new_reviews_and_preserves_existing_offers(
    run_twice, data_dir, store, job
):
    columns = ["review_id", "offer_code", "offer"]
    first_offers, second_offers = (
        set(to_sorted_tuples(result.select(columns).drop_null()))
        for result in run_twice(job)
    )
    expected_ids = run_duckdb(
        data_dir, f"SELECT review_id FROM ({offers_sql.OFFER_TERMS}) WHERE is_new"
    )
    assert (
        first_offers
        and second_offers
        and sorted(row[:1] for row in [*first_offers, *second_offers])
        == to_sorted_tuples(expected_ids)
    )

    stored_df = store.table("reviews").read()
    assert len(stored_df.columns) == 10
    assert {row[::2] for row in first_offers | second_offers} <= set(
        to_sorted_tuples(stored_df.select("review_id", "offer"))
    )
    if job is offers.generate_offers:
        assert (
            set(to_sorted_tuples(store.table("issued_offers").read().select(columns)))
            == first_offers | second_offers
        )


def test_llm_enrichment_stores_answers_for_new_reviews(run_twice, data_dir, store):
    first_result, second_result = run_twice(assisted.language_model_enrichment)
    expected_ids = run_duckdb(
        data_dir, "SELECT review_id FROM customer_reviews WHERE name || review NOTNULL"
    )
    enriched_ids_df = (
        store.table("reviews").read().filter("size(answers) = 3").select("review_id")
    )
    assert first_result.num_rows < second_result.num_rows and to_sorted_tuples(
        enriched_ids_df
    ) == to_sorted_tuples(expected_ids)


def test_refresh_applies_newer_offer_update_and_ignores_stale_update(
    spark, data_dir, store
):
    def refresh_and_list_folders():
        offers.review_table_refresh(spark, data_dir, store_dir=store.folder.path)
        return {
            table_name: store.table(table_name).folders()
            for table_name in store.table_names()
        }

    refresh_and_list_folders()
    customer_name = store.table("reviews").read().dropna(subset="name").first().name
    write(
        data_dir,
        "offer_updates",
        [(9_000, customer_name, "Free popcorn", datetime(2030, 1, 1))],
    )
    folders_after_update = refresh_and_list_folders()
    stored_df = store.table("reviews").read()
    assert {
        row.offer for row in stored_df.filter(stored_df.name == customer_name).collect()
    } == {"Free popcorn"}

    write(
        data_dir,
        "offer_updates",
        [(9_001, customer_name, "Older, but late", datetime(2029, 1, 1))],
    )
    assert refresh_and_list_folders() == folders_after_update


def test_upsert_ignores_late_arriving_stale_changes(spark, awkward_data, store):
    clients.load_clients(store, read_input(spark, awkward_data, "policyholders"))
    feed_df = read_input(spark, awkward_data, "policyholder_feed")
    for last_name in ("Two", "Old", "One"):
        merged_df = clients.upsert_change_feed(
            store, feed_df.filter(feed_df.last_name == last_name)
        )
    assert to_sorted_tuples(
        merged_df.filter("id = 5").select("last_name", "origin")
    ) == [("Two", "inserted")]


def test_posting_with_backdated_load_time_refits_only_affected_series(
    spark, data_dir, store
):
    def read_postings():
        return read_input(spark, data_dir, "ticket_sales")

    initial_model = forecasts.refresh_cinema_models(
        store, read_postings(), BUSINESS_DATE
    )
    earliest_loaded_at = min(row[-1] for row in TABLES["ticket_sales"])
    write(
        data_dir,
        "ticket_sales",
        [(1, BIG_ID, date(2024, 6, 3), "Adult", 900, None, earliest_loaded_at)],
    )
    outdated_df = initial_model.outdated(
        forecasts.aggregate_daily_tickets(read_postings(), BUSINESS_DATE)
    )
    assert to_sorted_tuples(outdated_df) == [(BIG_ID, "Adult")]

    incremental_model = forecasts.refresh_cinema_models(
        store, read_postings(), BUSINESS_DATE
    )
    full_refit_model = forecasts.refresh_cinema_models(
        Store(spark), read_postings(), BUSINESS_DATE
    )
    assert (
        to_sorted_tuples(incremental_model.table)
        == to_sorted_tuples(full_refit_model.table)
        != to_sorted_tuples(initial_model.table)
    )
