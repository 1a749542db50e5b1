"""Test immutable versioning of datasets and models."""

import re

import pytest
from pyspark.sql import functions as F

from tablecast.operators.boosting import fit_mean_baseline
from tests.helpers import make_df, to_sorted_tuples


def test_versions_are_independent_and_immutable(spark, store):
    store.datasets.save("numbers", spark.range(1), "v1")
    store.datasets.save("numbers", spark.range(5, 7), "v2")
    with pytest.raises(FileExistsError):
        store.datasets.save("numbers", spark.range(9), "v1")
    assert to_sorted_tuples(store.datasets.read("numbers", "v1")) == [(0,)]
    assert to_sorted_tuples(store.datasets.read("numbers", "v2")) == [(5,), (6,)]


@pytest.mark.parametrize("name", ["", "_v", ".", "v 1", "v/1", "é", "v1\n", "a" * 129])
def test_invalid_version_names_are_rejected(spark, store, name):
    with pytest.raises(ValueError, match="invalid name"):
        store.datasets.save("numbers", spark.range(1), name)


def test_generated_version_names_avoid_collisions(spark, store):
    max_length_name = "0_.-" * 32
    for name in (max_length_name, "v3", None):
        store.datasets.save("numbers", spark.range(1), name)
    assert store.datasets.version_names("numbers") == [max_length_name, "v3", "v4"]


def test_failed_save_does_not_register_version(spark, store):
    with pytest.raises(Exception, match="planned failure"):
        failing_df = spark.range(1).select(
            F.raise_error("planned failure").cast("int").alias("id")
        )
        store.datasets.save("numbers", failing_df, "v1")
    assert store.datasets.names() == [] and store.datasets.listing().isEmpty()
    with pytest.raises(LookupError):
        store.datasets.read("numbers", "v1")
    store.datasets.save("numbers", spark.range(1), "v1")
    assert store.datasets.names() == ["numbers"]


def test_first_version_is_default_until_changed(spark, store):
    df = make_df(spark, "y double", (1.0,), (3.0,))
    store.models.save("level", fit_mean_baseline(df, "y"), ["y"], remark="all rows")
    store.models.save(
        "level", fit_mean_baseline(df.filter("y > 2"), "y"), ["y"], remark="large rows"
    )
    assert store.models.apply(df, "level").first().prediction == 2
    assert store.models.listing().filter("is_default").first().version_name == "v1"
    store.models.set_default("level", "v2")
    assert store.models.apply(df, "level").first().prediction == 3
    with pytest.raises(LookupError):
        store.models.set_default("level", "v3")

    listing = store.models.listing()
    assert to_sorted_tuples(
        listing.select("kind", "version_name", "remark", "is_default")
    ) == [
        ("model", "v1", "all rows", False),
        ("model", "v2", "large rows", True),
    ]
    assert re.fullmatch(
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d - v\d", listing.first().version_label
    )
