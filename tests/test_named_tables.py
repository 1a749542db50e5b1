"""Test catalog tables: reads by name and by path, column defaults and partitioning."""

from pathlib import Path

import pytest

from tablecast.cli import main
from tablecast.plans import publishing
from tablecast.sources.inputs import read_input
from tablecast.sources.store import Store
from tests.helpers import (
    assert_tables_equal,
    make_df,
    get_physical_plan,
    to_sorted_tuples,
)


def list_parquet_files(table):
    return set(Path(table.location()).rglob("*.parquet"))


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(
    spark, awkward_data, store
):
    table = store.named_table("cinema.postings")
    postings = read_input(spark, awkward_data, "ticket_sales")
    late_postings = postings.filter(
        "ticket_date IS NULL OR ticket_date = DATE '2024-06-03'"
    )
    publishing.create_postings_table(
        table, postings.join(late_postings, "posting_id", "anti")
    )
    files_before = list_parquet_files(table)
    publishing.merge_postings_by_month(table, late_postings)
    snapshot = table.read().toArrow()
    assert snapshot.num_rows == postings.distinct().count()
    assert {path.parent.name for path in files_before ^ list_parquet_files(table)} == {
        "month_start=2024-06-01",
        "month_start=__HIVE_DEFAULT_PARTITION__",
    }

    publishing.merge_postings_by_month(table, late_postings)
    assert_tables_equal(spark.sql("SELECT * FROM cinema.postings"), snapshot)
    assert_tables_equal(spark.read.parquet(table.location()), snapshot)
    june_df = spark.sql(
        "SELECT * FROM cinema.postings WHERE month_start = DATE '2024-06-01'"
    )
    assert "InMemoryFileIndex(1 paths)" in get_physical_plan(june_df)


def test_column_defaults_apply_to_sql_inserts_and_reattached_tables(spark, tmp_path):
    store = Store(spark, str(tmp_path / "Bob's store"))
    df = make_df(spark, "id long, day string, note string", (1, "a", "given"))
    table = store.named_table("notes").publish(df, "day", {"note": "'default'"})
    spark.sql("INSERT INTO bob_s_store.notes (id, day) VALUES (2, 'b')")
    spark.sql("DROP TABLE bob_s_store.notes")
    store.attach_named_tables()
    table.append(make_df(spark, "day string, id long", (None, 3)))
    assert to_sorted_tuples(table.read()) == [
        (1, "given", "a"),
        (2, "default", "b"),
        (3, "default", None),
    ]
    table.reload(make_df(spark, "day string, id long", ("a", 4)), merge=lambda df: df)
    assert to_sorted_tuples(table.read().filter("day = 'a'")) == [
        (1, "given", "a"),
        (4, "default", "a"),
    ]


def test_publish_replaces_table_atomically(spark, store):
    table = store.named_table("results.counts").publish(spark.range(3))
    table.publish(table.read().selectExpr("id * 2 AS twice"))
    with pytest.raises(Exception, match="planned"):
        table.publish(spark.range(1).selectExpr("int(raise_error('planned')) AS n"))
    with pytest.raises(Exception, match="INVALID_DEFAULT_VALUE"):
        table.publish(spark.range(1), defaults={"id": "'not a number'"})
    assert to_sorted_tuples(spark.sql("SELECT twice FROM results.counts")) == [
        (0,),
        (2,),
        (4,),
    ]

    spark.sql("CREATE TABLE results.theirs (id INT) USING parquet")
    with pytest.raises(FileExistsError):
        store.named_table("results.theirs").publish(spark.range(1))
    with pytest.raises(ValueError, match="schema.table"):
        store.named_table("../outside")


def test_cli_publishes_query_with_variable(spark, store_dir):
    cli_args = [
        "sql",
        "SELECT upper(greeting) AS said",
        "--variable",
        "greeting=it's = ${me}",
    ]
    main([*cli_args, "--store", store_dir, "--publish", "results.said"])
    assert to_sorted_tuples(spark.table("results.said")) == [("IT'S = ${ME}",)]
