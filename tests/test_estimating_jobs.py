"""Test jobs with random, approximate or model-generated outputs against exact bounds."""

import re

import numpy as np
import pytest

from tablecast.plans import (
    clients,
    lineitems,
    lineitems_sql,
    offers,
    offers_sql,
    reviews,
    ticket_loads,
)
from tablecast.plans.cinema_sql import is_holiday
from tests.helpers import assert_tables_equal, run_duckdb, to_sorted_tuples


def test_ticket_facts_match_generation_rules(spark, any_data):
    facts = ticket_loads.ticket_facts_from_rules(spark, any_data).toArrow()
    summary_sql = f"""
        SELECT ticket_type, {is_holiday("ticket_date")}, isodow(ticket_date) > 5, factor::DOUBLE,
               bool_and(total_amount = base * factor AND qty = floor(0.5 + total_amount / CASE
                   ticket_type WHEN 'Adult' THEN 10.95 WHEN 'Child' THEN 6.95 ELSE 8 END))
        FROM facts GROUP BY ALL"""
    factors = {
        "Adult": (2, 2.5, 3, 4),
        "Child": (0.5, 2, 4, 4),
        "Senior": (2, 1.75, 1, 0.8),
    }
    assert to_sorted_tuples(run_duckdb(any_data, summary_sql, facts=facts)) == [
        (ticket_type, index >= 2, index % 2 == 1, factor, True)
        for ticket_type, values in factors.items()
        for index, factor in enumerate(values)
    ]
    bounds_sql = "SELECT ticket_type, min(base), max(base) FROM facts GROUP BY ALL"
    assert to_sorted_tuples(run_duckdb(any_data, bounds_sql, facts=facts)) == [
        ("Adult", 1250, 1500),
        ("Child", 800, 900),
        ("Senior", 700, 750),
    ]
    counts_sql = """SELECT cinema_id, count(*), count(DISTINCT (ticket_date, ticket_type))
              FROM facts GROUP BY ALL"""
    expected_sql = "SELECT DISTINCT cinema_id, 4929, 4929 FROM ticket_sales WHERE cinema_id IS NOT NULL"
    assert to_sorted_tuples(
        run_duckdb(any_data, counts_sql, facts=facts)
    ) == to_sorted_tuples(run_duckdb(any_data, expected_sql))


def test_ticket_facts_are_deterministic_per_seed(spark, awkward_data):
    first_run, same_seed_run, other_seed_run = (
        to_sorted_tuples(
            ticket_loads.ticket_facts_from_rules(spark, awkward_data, seed=seed)
        )
        for seed in (1, 1, 2)
    )
    assert first_run == same_seed_run != other_seed_run


def test_line_item_positions_are_unique_and_contiguous(spark, any_data):
    result = lineitems.lineitem_total_price_row_pos(spark, any_data).toArrow()
    assert sorted(result["row_pos"].to_pylist()) == list(range(result.num_rows))
    assert_tables_equal(
        result.drop("row_pos"), run_duckdb(any_data, lineitems_sql.LINEITEM_TOTAL_PRICE)
    )


def test_offers_include_discount_and_code(spark, any_data):
    result = offers.generate_offers(spark, any_data).toArrow()
    assert_tables_equal(
        result.select(range(4)), run_duckdb(any_data, offers_sql.OFFER_TERMS)
    )
    existing_offers = dict(
        to_sorted_tuples(
            run_duckdb(any_data, "SELECT review_id, offer FROM customer_reviews")
        )
    )
    for review_id, is_new, discount, epoch, code, offer in to_sorted_tuples(result):
        if is_new:
            assert re.fullmatch(f"<[A-Za-z0-9]{{1,4}}{epoch}>", code)
            assert code in offer and f"{discount}%" in offer
        else:
            assert (code, offer) == (None, existing_offers[review_id])


def test_approx_quantiles_are_within_rank_tolerance(spark, any_data):
    result_df = clients.claims_quantiles_approx(spark, any_data)
    sql = """SELECT county, list(total_claims ORDER BY total_claims) FROM policyholders
             WHERE county IS NOT NULL AND isfinite(total_claims) GROUP BY ALL"""
    claims_by_county = dict(to_sorted_tuples(run_duckdb(any_data, sql)))
    rows = to_sorted_tuples(result_df)
    assert {row[:2] for row in rows} == {
        (name, pct) for name in claims_by_county for pct in (50, 90, 99)
    }
    for county, pct, count, value in rows:
        ranks = np.flatnonzero(np.array(claims_by_county[county]) == value) + 1
        assert count == len(claims_by_county[county])
        assert np.abs(ranks - count * pct / 100).min() <= 0.002 * count + 1


def test_approx_distinct_email_counts_are_within_tolerance(spark, any_data):
    exact_counts_sql = """
        SELECT scope, count(*), count(DISTINCT nullif(lower(trim(email, ' ')), ''))
        FROM (SELECT email, unnest([cinema_id::VARCHAR, 'all']) AS scope FROM customer_reviews)
        WHERE scope IS NOT NULL GROUP BY ALL"""
    estimates = to_sorted_tuples(reviews.distinct_reviewers_approx(spark, any_data))
    for actual, expected in zip(
        estimates, to_sorted_tuples(run_duckdb(any_data, exact_counts_sql)), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert abs(actual[2] - expected[2]) <= 0.04 * expected[2]


def test_distinct_reviewers_returns_zero_total_for_empty_input(spark, empty_data):
    assert to_sorted_tuples(reviews.distinct_reviewers_approx(spark, empty_data)) == [
        ("all", 0, 0)
    ]


def test_embedding_similarity_reflects_word_overlap(spark, small_data):
    result = reviews.review_embeddings(spark, small_data).toArrow()
    sql = r"""SELECT regexp_extract_all(lower(review), '[\pL\pN]+') AS words, word_count, embedding
              FROM customer_reviews FULL JOIN result USING (review_id)"""
    embedding_by_words = {}
    for words, word_count, embedding in to_sorted_tuples(
        run_duckdb(small_data, sql, result=result)
    ):
        assert word_count == (None if words is None else len(words))
        assert (embedding is not None) == bool(words)
        if words:
            assert (
                embedding_by_words.setdefault(frozenset(words), embedding) == embedding
            )

    vectors = np.array(list(embedding_by_words.values()))
    assert vectors.shape[1] == 768 and len(np.unique(vectors, axis=0)) == len(vectors)
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1, abs=1e-4)
    jaccard = np.array(
        [
            [len(a & b) / len(a | b) for a in embedding_by_words]
            for b in embedding_by_words
        ]
    )
    cosines = vectors @ vectors.T
    assert (
        cosines[(jaccard >= 0.5) & (jaccard < 1)].mean()
        >= cosines[jaccard == 0].mean() + 0.5
    )


def test_learned_sentiment_ranks_held_out_reviews_by_rating(spark, medium_data):
    pdf = reviews.learned_review_sentiment(spark, medium_data).toPandas()
    holdout = pdf[~pdf.is_training].dropna()
    positive_scores = holdout.sentiment[holdout.stars >= 4]
    negative_scores = holdout.sentiment[holdout.stars <= 2]
    assert (
        np.greater.outer(positive_scores.to_numpy(), negative_scores.to_numpy()).mean()
        >= 0.8
    )


def test_learned_sentiment_depends_only_on_review_text(spark, awkward_data):
    result = reviews.learned_review_sentiment(spark, awkward_data).toArrow()
    training_flags_sql = """SELECT review_id, stars, coalesce(review IS NOT NULL AND stars BETWEEN 1 AND 5
                      AND review_date < '2024-01-01', false) AS is_training FROM customer_reviews"""
    assert_tables_equal(
        result.drop("sentiment"), run_duckdb(awkward_data, training_flags_sql)
    )
    scores_sql = """SELECT DISTINCT review IS NULL, count(DISTINCT sentiment), max(abs(sentiment)) <= 1
                FROM result JOIN customer_reviews USING (review_id) GROUP BY review"""
    assert to_sorted_tuples(run_duckdb(awkward_data, scores_sql, result=result)) == [
        (False, 1, True),
        (True, 0, None),
    ]
