"""Tests for schema enforcement and atomic writes in stored tables."""

from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tablecast.sources.schemas import conform_to_schema, build_schema
from tablecast.sources.scratch import scratch_tables
from tablecast.sources.store import Store
from tests.helpers import make_df, to_sorted_tuples


def test_reopened_store_finds_existing_tables(spark, store, store_dir):
    store.table("numbers").replace(spark.range(3))
    reopened = Store(spark, store_dir)
    assert reopened.table_names() == ["numbers"]
    assert to_sorted_tuples(reopened.table("numbers").read()) == [(0,), (1,), (2,)]


def test_store_defaults_to_unique_path_under_checkpoint_dir(spark):
    first_path = Store(spark).folder.path
    second_path = Store(spark).folder.path
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_path != second_path and first_path.startswith(checkpoint_dir)


def test_rejects_unknown_tables_and_unsafe_names(store):
    with pytest.raises(LookupError):
        store.table("absent").read()
    with pytest.raises(ValueError, match="invalid name"):
        store.table("../elsewhere")


def test_reader_keeps_snapshot_when_table_is_replaced(spark, store):
    table = store.table("numbers")
    snapshot_df = table.replace(spark.range(2))
    (old_folder,) = table.folders()
    table.replace(spark.range(5, 6).withColumn("added", F.lit("x")))
    assert to_sorted_tuples(snapshot_df) == [(0,), (1,)]
    assert to_sorted_tuples(table.read()) == [(5, "x")]
    assert table.unused_folders() == [old_folder] and Path(old_folder).exists()


def test_failed_write_leaves_table_unchanged(spark, store):
    table = store.table("numbers").start_from(spark.range(100))
    failing_expr = F.when(
        F.col("id") == 99, F.raise_error("planned failure")
    ).otherwise(F.col("id") + 1)
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match="planned failure"):
            write(table.read().select(failing_expr.alias("id")))
        assert to_sorted_tuples(table.read()) == to_sorted_tuples(spark.range(100))


def test_rewrite_does_not_overwrite_concurrent_write(spark, store):
    table = store.table("numbers").start_from(spark.range(1))

    def append_during_rewrite(df):
        table.append(spark.range(1, 2))
        return df

    with pytest.raises(FileExistsError):
        table.rewrite(append_during_rewrite)
    assert to_sorted_tuples(table.read()) == [(0,), (1,)]


def test_update_uses_original_values_and_skips_null_conditions(spark, store):
    table = store.table("pairs").start_from(
        make_df(spark, "a int, b int", (1, 2), (None, 3), (5, 4))
    )
    table.update(F.col("a") < 5, {"a": F.col("b"), "b": F.col("a")})
    assert to_sorted_tuples(table.read()) == [(2, 1), (5, 4), (None, 3)]
    with pytest.raises(ValueError, match="cannot set"):
        table.update(F.lit(True), {"c": F.lit(1)})


def test_update_skips_write_when_no_rows_match(spark, store):
    table = store.table("numbers").start_from(spark.range(3))
    assert to_sorted_tuples(table.update(F.col("id") > 9, {"id": F.lit(0)})) == [
        (0,),
        (1,),
        (2,),
    ]
    assert table.unused_folders() == []


def test_append_resolves_columns_by_name_and_applies_stored_defaults(spark, store):
    schema = build_schema(
        "id int not null, note string, size int", defaults={"size": "6 * 7"}
    )
    store.table("items", schema).create()
    table = store.table("items")
    assert table.read().columns == ["id", "note", "size"] and table.read().isEmpty()
    table.append(make_df(spark, "note string, id int", ("omitted", 1)))
    table.append(make_df(spark, "size int, id int", (None, 2)))
    assert to_sorted_tuples(table.read()) == [(1, "omitted", 42), (2, None, None)]

    with pytest.raises(ValueError, match="does not declare"):
        table.append(make_df(spark, "id int, colour string", (3, "red")))
    with pytest.raises(Exception, match="id must not be null"):
        table.append(make_df(spark, "id int", (None,)))
    assert table.read().count() == 2


def test_update_preserves_declared_schema(spark, store):
    store.table(
        "items", build_schema("id int not null, size int", {"size": "42"})
    ).create()
    table = store.table("items")
    table.append(make_df(spark, "id int", (1,)))
    table.update(F.lit(True), {"size": F.lit(0)})
    table.append(make_df(spark, "id int", (2,)))
    assert to_sorted_tuples(table.read()) == [(1, 0), (2, 42)]
    with pytest.raises(Exception, match="id must not be null"):
        table.update(F.lit(True), {"id": F.lit(None)})


def test_columns_bind_by_position_and_round_to_target_type(spark):
    schema = build_schema("qty bigint, amount decimal(10,2)")
    df = make_df(spark, "amount double, qty double", (2.5, 1.125), (-2.5, 3.0))
    conformed_df = conform_to_schema(df.toDF(*schema.names), schema)
    assert to_sorted_tuples(conformed_df) == [(-3, Decimal(3)), (3, Decimal("1.13"))]


def test_upserts_write_only_changes_until_compaction(spark, store):
    schema = "key int, value int"
    table = store.table("keyed").start_from(
        make_df(spark, schema, (1, 0), (2, 0), (None, 0))
    )
    expected = {1: 0, 2: 0, None: 0}
    folder_counts = []
    for value, key in enumerate([1, None, 1, 3, 2], start=1):
        table.upsert(
            make_df(spark, schema, (key, value)), ["key"], batch_id=value, max_pending=2
        )
        expected[key] = value
        assert to_sorted_tuples(table.read()) == to_sorted_tuples(
            make_df(spark, schema, *expected.items())
        )
        folder_counts.append(len(table.folders()))
    assert folder_counts == [2, 3, 1, 2, 3] and table.last_batch() == 5
    with pytest.raises(ValueError, match="takes upserts"):
        table.append(make_df(spark, schema, (1, 1)))


def test_update_rewrites_only_changed_files(spark, store):
    df = spark.range(400, numPartitions=4).withColumn("value", F.lit(0))
    table = store.table("numbers").start_from(df)
    (original_folder,) = table.folders()
    table.update(F.col("id") == 7, {"value": F.lit(1)})
    table.update_from(
        make_df(spark, "id long, value int", (8, 2), (300, 0)), "id", "id"
    )

    base_folder, rewritten_folder = table.folders()
    assert (
        base_folder == original_folder
        and spark.read.parquet(rewritten_folder).count() == 100
    )
    expected = {**dict.fromkeys(range(400), 0), 7: 1, 8: 2}
    assert sorted(to_sorted_tuples(table.read())) == list(expected.items())
    table.compact()
    assert (
        sorted(to_sorted_tuples(table.read())) == list(expected.items())
        and len(table.folders()) == 1
    )


@pytest.mark.parametrize("keys", [None, ["id"]], ids=["appends", "upserts"])
def test_compacts_small_writes_without_rewriting_large_folder(spark, store, keys):
    table = store.table("numbers").start_from(spark.range(-100_000, 0, numPartitions=1))
    (large_folder,) = table.folders()
    for row_id in range(12):
        df = spark.range(row_id, row_id + 1, numPartitions=1)
        if keys:
            table.upsert(df, keys, max_pending=3)
        else:
            table.append(df, max_pending=3)
        assert len(table.folders()) <= 4 and table.folders()[0] == large_folder
    assert sorted(to_sorted_tuples(table.read().filter("id >= 0"))) == [
        (n,) for n in range(12)
    ]


def test_add_absent_skips_existing_keys_and_keeps_duplicates_within_batch(spark, store):
    table = store.table("numbers")
    for ids in ([1, 1, 2], [1, 1, 2, 2, 3, 3], [3]):
        table.add_absent(make_df(spark, "id int", *zip(ids)), "id")
    assert (
        to_sorted_tuples(table.read()) == list(zip([1, 1, 2, 2, 3, 3]))
        and len(table.folders()) == 2
    )


def test_scratch_tables_are_removed_on_context_exit(spark):
    with scratch_tables(spark) as materialize:
        (file_uri,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
        assert Path(urlparse(file_uri).path).exists()
    assert not Path(urlparse(file_uri).path).exists()
