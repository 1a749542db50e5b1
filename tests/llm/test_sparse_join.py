"""Tests that a Bloom-filtered join returns the same rows as a regular join."""

import pytest

from tablecast.llm.sparse_join import filter_possible_matches, sparse_join
from tests.helpers import assert_tables_equal


@pytest.fixture
def tables(spark):
    large_df = spark.range(5_000).selectExpr(
        "id % 7 AS word", "nullif(id % 2500, 3) AS key"
    )
    return large_df, spark.range(0, 9_000, 50).selectExpr("id AS key", "-id AS bits")


@pytest.mark.parametrize("how", ["inner", "semi", "left", "anti"])
def test_sparse_join_matches_regular_join(tables, how):
    large_df, small_df = tables
    expected = large_df.join(small_df, "key", how)
    assert_tables_equal(
        sparse_join(large_df, small_df, "key", how).select(expected.columns), expected
    )


def test_bloom_filter_has_few_false_positives(tables):
    assert 100 <= filter_possible_matches(*tables, "key").count() <= 101
