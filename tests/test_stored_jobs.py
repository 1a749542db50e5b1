"""Test the tables, views and logs that jobs create, and the effect of rerunning jobs."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablecast.plans import (
    clients,
    lineitems,
    offers,
    reviews,
    ticket_loads,
    tickets,
    versions,
)
from tablecast.sources.inputs import read_input
from tests.helpers import assert_tables_equal, get_physical_plan, to_sorted_tuples

IDEMPOTENT_JOBS = [
    ticket_loads.ticket_upload_typed_load,
    ticket_loads.ticket_append_with_defaults,
    ticket_loads.ticket_qty_update_where,
    reviews.review_table_load,
    reviews.enrich_reviews,
    offers.offer_write_back,
    clients.policyholder_merge,
    clients.scheduled_feature_rebuild,
    clients.encode_with_frozen_codes,
    versions.dataset_read_version,
]


@pytest.mark.parametrize("job", IDEMPOTENT_JOBS)
def test_job_is_idempotent(spark, awkward_data, store, store_dir, job):
    def run_and_snapshot():
        result_df = job(spark, awkward_data, store_dir=store_dir)
        stored_dfs = [store.table(name).read() for name in store.table_names()]
        return [df.toArrow() for df in (result_df, *stored_dfs)]

    for first, second in zip(run_and_snapshot(), run_and_snapshot(), strict=True):
        assert_tables_equal(second, first)


def test_review_jobs_share_table_and_preserve_other_columns(
    spark, awkward_data, store, store_dir
):
    loaded_df = reviews.review_table_load(spark, awkward_data, store_dir=store_dir)
    table = store.table("reviews")
    table.update(F.col("name").isNull(), {"review_en": F.lit("typed by hand")})
    enriched_df = reviews.enrich_reviews(spark, awkward_data, store_dir=store_dir)
    offers.offer_write_back(spark, awkward_data, store_dir=store_dir)
    offers.generate_offers(spark, awkward_data, store_dir=store_dir)

    stored_df = table.read()
    assert_tables_equal(
        stored_df.select(loaded_df.columns[:6]), loaded_df.select(loaded_df.columns[:6])
    )
    assert_tables_equal(stored_df.select(enriched_df.columns), enriched_df)
    assert {row.review_en for row in stored_df.where("name IS NULL").collect()} == {
        "typed by hand"
    }
    assert {row.offer for row in stored_df.where("name = 'Guest'").collect()} == {
        "tied, later id"
    }


def test_malformed_lines_are_quarantined_with_raw_text(
    spark, awkward_data, store, store_dir
):
    ticket_loads.ticket_upload_typed_load(spark, awkward_data, store_dir=store_dir)
    quarantine_df = (
        store.table("uploaded_tickets_quarantine").read().select("raw_line", "status")
    )
    statuses = dict(to_sorted_tuples(quarantine_df))
    assert (statuses["2023-02-29,Adult,2,21.90"], statuses["a,b,c"]) == (
        "bad_date",
        "bad_fields",
    )


def test_changes_without_id_are_quarantined(spark, awkward_data, store, store_dir):
    clients.policyholder_merge(spark, awkward_data, store_dir=store_dir)
    assert to_sorted_tuples(
        store.table("client_feed_quarantine").read().select("last_name")
    ) == [("Id",)]


def test_frozen_encoder_can_reject_unseen_categories(spark, awkward_data):
    with pytest.raises(Exception, match="unseen value"):
        clients.encode_with_frozen_codes(
            spark, awkward_data, unseen_code=None
        ).collect()


def test_export_file_names_follow_row_order(spark, small_data, store, store_dir):
    row_count = ticket_loads.ticket_sales_sorted_export(
        spark, small_data, store_dir=store_dir
    ).count()
    (export_dir,) = store.table("ticket_export").folders()
    files = sorted(Path(export_dir).glob("*.parquet"))
    positions = [
        position
        for file in files
        for position in pq.read_table(file)["row_pos"].to_pylist()
    ]
    assert len(files) > 1 and positions == list(range(row_count))


def test_snapshot_excludes_identifiers_and_survives_source_overwrite(
    spark, awkward_data, store, store_dir
):
    snapshot = versions.feature_dataset_snapshot(
        spark, awkward_data, store_dir=store_dir
    ).toArrow()
    store.table(clients.FEATURE_TABLE).replace(spark.range(1))
    version = store.datasets.find(versions.FEATURE_DATASET, "v2024-07-01_00-00-00")
    assert_tables_equal(spark.read.parquet(version.path), snapshot)
    with pytest.raises(FileExistsError):
        versions.feature_dataset_snapshot(spark, awkward_data, store_dir=store_dir)


def test_each_line_item_run_appends_log_row(spark, awkward_data, store, store_dir):
    for job in [lineitems.lineitem_total_price] * 2 + [
        lineitems.lineitem_total_price_row_pos
    ]:
        job(spark, awkward_data, store_dir=store_dir)
    log_df = store.table(lineitems.RUN_LOG_TABLE).read()
    assert to_sorted_tuples(
        log_df.select("method", "table_name", "records_written")
    ) == [
        *[("dataframe_api", "lineitems_with_total", 5)] * 2,
        ("pandas_api", "lineitems_with_position", 5),
    ]
    assert log_df.select("logged_at").dropna().distinct().count() == 3


def test_date_filter_on_enriched_view_is_pushed_down(spark, small_data, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    tickets.ticket_sales_enriched(spark, small_data)
    recent_df = spark.sql(
        "SELECT * FROM ticket_sales_enriched WHERE date_value >= '2024-02-01'"
    )
    assert (
        get_physical_plan(recent_df).count("GreaterThanOrEqual(ticket_date,2024-02-01)")
        == 2
    )


@pytest.mark.parametrize(
    "job, pushed, unread",
    [
        (
            tickets.series_gap_report,
            "In(ticket_type, [Adult,Child,Senior])",
            "total_amount",
        ),
        (
            tickets.february_average_comparison,
            "LessThanOrEqual(ticket_date,2023-02-28)",
            "qty",
        ),
        (reviews.sentiment_and_tickets_by_month, "IsNotNull(review_date)", "email"),
        (offers.offer_prompts, "IsNull(offer)", "email"),
        (clients.claims_quantiles_approx, "IsNotNull(county)", "last_name"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, small_data, settings, job, pushed, unread
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(job(spark, small_data))
    assert pushed in plan and f"{unread}#" not in plan


def test_baseline_broadcasts_means_without_shuffling_clients(
    spark, small_data, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(clients.claims_baseline_mape(spark, small_data))
    assert "BroadcastHashJoin" in plan and plan.count("Exchange hashpartitioning") == 1


def test_time_split_defaults_to_current_date(spark, small_data):
    today = datetime.combine(date.today(), datetime.min.time())
    tickets.publish_time_split(read_input(spark, small_data, "ticket_sales"))
    date_range_sql = (
        "SELECT min(ml_date_point), max(ml_date_point) FROM ticket_sales_{}"
    )
    training_range, prediction_range = (
        spark.sql(date_range_sql.format(name)) for name in ("training", "predicting")
    )
    assert training_range.first() == (datetime(2020, 1, 1), today - timedelta(30))
    assert prediction_range.first() == (today - timedelta(29), today + timedelta(60))
