"""Tests for corpus queries on sample tables: parity with reference SQL or held-out accuracy."""

import pytest

from tablecast.llm import queries, queries_sql
from tests.helpers import assert_tables_equal, run_duckdb

QUERY_SQL_PAIRS = [
    (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS),
    (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
    (queries.near_duplicate_documents, queries_sql.NEAR_DUPLICATE_DOCUMENTS),
    (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
    (queries.near_duplicate_embeddings, queries_sql.NEAR_DUPLICATE_EMBEDDINGS),
    (queries.filter_interactions, queries_sql.FILTER_INTERACTIONS),
    (queries.common_lines, queries_sql.COMMON_LINES),
]


@pytest.mark.parametrize(
    ("query", "sql"), QUERY_SQL_PAIRS, ids=lambda v: getattr(v, "__name__", "")
)
def test_query_matches_reference_sql(spark, medium_data, query, sql):
    assert_tables_equal(query(spark, medium_data), run_duckdb(medium_data, sql))


def test_identifies_languages_of_held_out_documents(spark, medium_data):
    predictions = queries.document_languages(spark, medium_data).toArrow()
    assert predictions.schema.names == ["doc_id", "held_out", "lang_pred", "score"]
    sql = """
        SELECT count(*) = count(lang_pred) AS whole, min(score) AS least, max(score) AS most,
            avg((lang = lang_pred)::INT) FILTER (held_out) AS accuracy
        FROM documents LEFT JOIN found USING (doc_id)
    """
    (summary,) = run_duckdb(medium_data, sql, found=predictions).to_pylist()
    assert summary["whole"] and 0 <= summary["least"] <= summary["most"] <= 1
    assert summary["accuracy"] >= 0.99


def test_detects_held_out_toxic_documents(spark, medium_data):
    predictions = queries.document_toxicity(spark, medium_data).toArrow()
    assert predictions.schema.names == ["doc_id", "held_out", "score", "predicted"]
    sql = """
        SELECT avg(predicted) FILTER (toxic = 1) AS caught,
            avg(predicted) FILTER (toxic = 0) AS wronged
        FROM labels JOIN found USING (doc_id) WHERE held_out
    """
    (summary,) = run_duckdb(medium_data, sql, found=predictions).to_pylist()
    assert summary["caught"] >= 0.8 and summary["wronged"] <= 0.02
