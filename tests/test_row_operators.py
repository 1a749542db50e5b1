"""Test row numbering, skewed joins, keyed updates and deterministic sampling."""

import pytest
from pyspark.sql import functions as F

from tablecast.functions.draws import uniform_int, weighted_choice
from tablecast.operators.changes import update_by_key
from tablecast.operators.joins import cross_join_choices, join_lookup
from tablecast.operators.ordering import (
    select_rows_at_positions,
    with_sorted_position,
    with_stored_position,
)
from tests.helpers import (
    assert_tables_equal,
    make_df,
    get_physical_plan,
    to_sorted_tuples,
)


def largest_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the keys are 0 and another third are null."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id") % 500)
    return spark.range(12_000).withColumn("key", key)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_balances_hot_key_and_matches_plain_join(
    spark, shuffled_joins, skewed, how
):
    lookup_df = spark.range(400).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    plain_df = skewed.join(lookup_df, "key", how)
    salted_df = join_lookup(
        skewed, lookup_df, ["key"], spread_by=["id"], how=how, slice_rows=50
    )
    assert_tables_equal(salted_df, plain_df)
    assert (
        largest_partition_fraction(salted_df)
        < 0.25
        < 0.33
        < largest_partition_fraction(plain_df)
    )


def test_sorted_positions_keep_partitions_balanced_with_skewed_sort_key(skewed):
    numbered_df = with_sorted_position(
        skewed, [F.asc_nulls_last("key"), F.desc("id")], "position"
    )
    expected = sorted(
        skewed.collect(), key=lambda row: (row.key is None, row.key or 0, -row.id)
    )
    assert numbered_df.collect() == [
        (*row, position) for position, row in enumerate(expected)
    ]
    assert largest_partition_fraction(numbered_df) < 0.25


def test_stored_positions_are_independent_of_file_splits(spark, tmp_path, settings):
    path = str(tmp_path / "numbers")
    spark.range(30_000, numPartitions=3).write.option(
        "parquet.block.size", 4_096
    ).parquet(path)
    for split_bytes in ("8k", "128m"):
        settings({"spark.sql.files.maxPartitionBytes": split_bytes})
        numbered_df = with_stored_position(spark.read.parquet(path), "position")
        assert numbered_df.filter("id = position").count() == 30_000


def test_out_of_range_positions_return_no_rows(spark):
    df = make_df(
        spark, "id int, day int, note string", (1, None, "c"), (2, 7, "a"), (3, 7, "b")
    )
    actual = select_rows_at_positions(df, "id", ["day"], [0, 2, 3], "position")
    assert to_sorted_tuples(actual.select("position", "note")) == [(0, "a"), (2, "c")]


def test_cross_join_choices_uses_join_only_above_inline_limit(spark):
    schema = "name string, words array<string>"
    choices = make_df(spark, schema, ("a", ["x"]), (None, []), ("a", None))
    inlined_df = cross_join_choices(spark.range(4), choices)
    joined_df = cross_join_choices(spark.range(4), choices, max_inline=2)
    assert inlined_df.count() == 12 and "Join" not in get_physical_plan(inlined_df)
    assert "Join" in get_physical_plan(joined_df)
    assert_tables_equal(joined_df, inlined_df)


def test_update_by_key_sets_nulls_and_ignores_null_and_unmatched_keys(spark):
    df = make_df(
        spark, "id int, name string, note string", (1, "a", "old"), (2, None, "old")
    )
    changes = make_df(
        spark, "name string, note string", ("a", None), (None, "x"), ("z", "x")
    )
    assert to_sorted_tuples(
        update_by_key(df, changes, "name", "id", updated="updated")
    ) == [
        (1, "a", None, True),
        (2, None, "old", False),
    ]


def test_uniform_int_depends_only_on_key_seed_and_purpose(spark):
    def sample_by_id(num_partitions, seed, purpose):
        df = spark.range(2_000).repartition(num_partitions)
        return dict(
            to_sorted_tuples(df.select("id", uniform_int(1, 3, ["id"], seed, purpose)))
        )

    baseline = sample_by_id(1, 0, "a")
    assert baseline == sample_by_id(7, 0, "a")
    assert set(baseline.values()) == {1, 2, 3}
    for other in (sample_by_id(1, 1, "a"), sample_by_id(1, 0, "b")):
        assert len(baseline.items() & other.items()) == pytest.approx(
            2_000 / 3, rel=0.15
        )


def test_weighted_choice_frequencies_match_weights(spark):
    choice = weighted_choice({"a": 6, "never": 0, "b": 3, "c": 1}, ["id"], 0, "test")
    counts = dict(to_sorted_tuples(spark.range(20_000).groupBy(choice).count()))
    assert counts == pytest.approx({"a": 12_000, "b": 6_000, "c": 2_000}, rel=0.1)
    with pytest.raises(ValueError):
        weighted_choice({"a": 2, "b": -1}, ["id"], 0, "test")
