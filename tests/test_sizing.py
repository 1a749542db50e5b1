"""Test that ticket jobs keep partitions small as the number of postings grows."""

import pytest

from tablecast.plans import forecasts
from tablecast.plans.cinema import BUSINESS_DATE, aggregate_daily_tickets
from tablecast.sources import sizing
from tablecast.sources.inputs import read_input
from tests.helpers import assert_tables_equal, get_physical_plan


def write_postings(spark, data_dir, num_cinemas):
    """Write and read back two postings per cinema per day for 100 days, each duplicated."""
    df = spark.range(200 * num_cinemas, numPartitions=1).selectExpr(
        "xxhash64(id) AS posting_id",
        "id div 200 AS cinema_id",
        "date_add(DATE '2024-03-20', int(id % 100)) AS ticket_date",
        "'Adult' AS ticket_type",
        "id % 7 + 1 AS qty",
    )
    df.union(df).write.parquet(f"{data_dir}/ticket_sales.parquet")
    return read_input(spark, data_dir, "ticket_sales")


def test_partition_count_scales_with_input_without_changing_totals(
    spark, tmp_path, monkeypatch
):
    small_df, large_df = (
        write_postings(spark, tmp_path / f"{n} cinemas", n) for n in (2, 400)
    )
    expected = aggregate_daily_tickets(large_df, BUSINESS_DATE).toArrow()
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(sizing, "FILE_BYTES_PER_TASK", 2**19 // cores)

    daily_df = aggregate_daily_tickets(large_df, BUSINESS_DATE)
    assert get_physical_plan(daily_df).count("Exchange") == 1
    assert (
        aggregate_daily_tickets(small_df, BUSINESS_DATE).rdd.getNumPartitions() <= cores
    )
    for df in (daily_df, forecasts.DATE_ONLY_SPEC.gather(daily_df)):
        assert df.rdd.getNumPartitions() >= 3 * cores
    assert_tables_equal(daily_df, expected)
    assert sum(expected["qty"].to_pylist()) == sum(n % 7 + 1 for n in range(80_000))


@pytest.mark.parametrize("job", ["cinema_forecast_horizon", "seasonal_naive_backtest"])
def test_no_shuffle_uses_session_default_partition_count(spark, tmp_path, job):
    write_postings(spark, tmp_path, 2)
    assert "ENSURE_REQUIREMENTS" not in get_physical_plan(
        getattr(forecasts, job)(spark, tmp_path)
    )
