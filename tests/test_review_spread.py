"""Test that review enrichment runs in parallel regardless of the input file count."""

from tablecast.plans import reviews
from tablecast.sources import sizing
from tests.helpers import assert_tables_equal


def test_single_large_file_is_enriched_by_multiple_tasks(
    spark, awkward_data, store, monkeypatch
):
    raw_df = reviews.read_reviews(spark, awkward_data).coalesce(1)
    table = reviews.load_review_table(store, raw_df)
    enricher = reviews.ReviewEnricher.from_inputs(spark, awkward_data)
    original_df = table.read()
    monkeypatch.setattr(sizing, "FILE_BYTES_PER_TASK", 500)
    enriched_df = enricher.update(table)
    assert len(original_df.inputFiles()) == 1 and len(enriched_df.inputFiles()) > 2
    assert_tables_equal(enriched_df, enricher.enrich(original_df))
