"""Test language model calls. All prompts, chat turns, responses and tokens are synthetic."""

import io
import json
import re
import urllib.error

import pytest
from pyspark.sql import functions as F
from tablecast.plans import assisted, offers, offers_sql
from tests.helpers import assert_tables_equal, run_duckdb, make_df, to_sorted_tuples


class BatchRecorder:
    """Create stub models that log each batch to a file, since they run in other processes."""

    def __init__(self, path):
        self.path = path
        path.touch()

    def model(self, response_fn=lambda name, prompt: f"{name}:{prompt}"):
        path = self.path

        def record_and_respond(name, prompts):
            with path.open("a") as log:
                log.write(json.dumps(list(prompts)) + "\n")
            return [response_fn(name, prompt) for prompt in prompts]

        return record_and_respond

    def batches(self):
        return [json.loads(line) for line in self.path.read_text().splitlines()]

    def prompts(self):
        return sorted(prompt for batch in self.batches() for prompt in batch)


@pytest.fixture
def recorder(tmp_path):
    return BatchRecorder(tmp_path / "calls.jsonl")


def test_offer_generation_is_idempotent_and_includes_terms(
    spark, small_data, store_dir, recorder
):
    options = {
        "store_dir": store_dir,
        "model": recorder.model(lambda name, prompt: "Come again!"),
    }
    first_df = offers.generate_offers(spark, small_data, **options)
    new_offers = first_df.filter("is_new").collect()
    assert len(recorder.prompts()) == len(new_offers) > 0
    for row in new_offers:
        assert row.offer.startswith("Come again!") and row.offer_code in row.offer

    second_df = offers.generate_offers(spark, small_data, **options)
    assert second_df.filter("is_new").isEmpty() and len(recorder.prompts()) == len(
        new_offers
    )
    assert_tables_equal(
        second_df.select("review_id", "offer"), first_df.select("review_id", "offer")
    )


def test_offer_text_must_contain_code_and_only_expected_discount(spark):
    valid_texts = ["<c> 25% off", "25%, yes 25 %. <c>"]
    invalid_texts = [
        "<c> 125%",
        "<c> 2.25%",
        "<c> 2,25%",
        "<c> 25% or 10 percent",
        "<c> free",
        "25%",
    ]
    has_terms = offers.contains_offer_terms(F.col("text"), F.lit("<c>"), F.lit(25))
    valid_df = make_df(spark, "text string", *zip(valid_texts + invalid_texts)).filter(
        has_terms
    )
    assert [row.text for row in valid_df.collect()] == valid_texts


def test_review_table_refresh_matches_sql_and_is_idempotent(
    spark, any_data, store, store_dir, recorder
):
    options = {
        "store_dir": store_dir,
        "model": recorder.model(lambda name, prompt: "Come again!"),
    }
    result_df = offers.review_table_refresh(spark, any_data, **options)
    masked_df = result_df.withColumn(
        "offer", F.when(F.col("offer_run").isNull(), F.col("offer"))
    )
    assert_tables_equal(masked_df, run_duckdb(any_data, offers_sql.REFRESHED_REVIEWS))
    for row in result_df.dropna(subset="offer_run").collect():
        assert re.findall(r"\d+%", row.offer) == ["10%" if row.sentiment > 0 else "25%"]

    def snapshot_state():
        return recorder.prompts(), [
            store.table(name).folders() for name in store.table_names()
        ]

    state_before = snapshot_state()
    assert_tables_equal(
        offers.review_table_refresh(spark, any_data, **options), result_df
    )
    assert snapshot_state() == state_before


def test_fan_out_filters_by_author(spark, awkward_data):
    filtered_df = offers.offer_model_fan_out(spark, awkward_data, authors=["O'Neil"])
    all_authors_df = offers.offer_model_fan_out(spark, awkward_data)
    assert not filtered_df.isEmpty()
    assert_tables_equal(filtered_df, all_authors_df.filter(F.col("name") == "O'Neil"))


@pytest.mark.parametrize(
    "model, status, written_by",
    [
        (None, "ok", "stand-in"),
    ],
)
def test_only_valid_enrichments_are_saved(
    spark, awkward_data, store, model, status, written_by
):
    result_df = assisted.language_model_enrichment(
        spark, awkward_data, store_dir=store.folder.path, model=model
    )
    assert to_sorted_tuples(result_df.select("status", "written_by").distinct()) == [
        (status, written_by)
    ]
    columns = ["review_id", "review_en", "sentiment", "review_en_summary"]
    saved_df = store.table("reviews").read().filter("sentiment IS NOT NULL")
    assert_tables_equal(
        saved_df.select(columns), result_df.filter("status = 'ok'").select(columns)
    )


def test_offer_emails_require_listed_completion_model(spark, awkward_data):
    with pytest.raises(LookupError):
        assisted.language_model_offer_emails(spark, awkward_data, model_name="c")
