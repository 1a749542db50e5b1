"""Tests that forecast jobs minimize shuffles and Python calls."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from tablecast.operators.forecast import DAY, ForecastModel, SeriesSpec, sql_functions
from tablecast.operators.forecast.fitting import fit_each_series
from tablecast.plans import forecasts
from tests.helpers import make_df, get_physical_plan


def test_multi_cutoff_fit_matches_separate_fits(spark):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(120)]
    rows = [
        (shop, day, float(i * shop % 13))
        for shop in (1, 2)
        for i, day in enumerate(days)
    ]
    spec = SeriesSpec("day", "sold", ("shop",), step=DAY)
    totals_df = spec.totals(make_df(spark, "shop int, day date, sold double", *rows))
    cutoffs = [days[10], days[60], days[90]]
    multi_cutoff_df = fit_each_series(totals_df, spec, cutoffs)
    for cutoff in cutoffs:
        expected_df = fit_each_series(totals_df.filter(F.col("day") <= cutoff), spec)
        result_df = multi_cutoff_df.filter(F.col("cutoff") == cutoff).drop("cutoff")
        assert sorted(result_df.collect()) == sorted(expected_df.collect())


def test_calendar_fields_are_added_after_single_shuffle(
    spark, awkward_data, monkeypatch
):
    plans, original_save = [], ForecastModel.save

    def capture_plan_and_save(model, *args):
        plans.append(get_physical_plan(model.table))
        return original_save(model, *args)

    monkeypatch.setattr(ForecastModel, "save", capture_plan_and_save)
    forecasts.takings_forecast_given_tickets(spark, awkward_data)
    post_shuffle_plan, pre_shuffle_plan = plans[0].split("Exchange")
    assert "month_name" in post_shuffle_plan and "month_name" not in pre_shuffle_plan


def test_udtf_emits_all_rows_in_batches():
    udtf = sql_functions._build_table_function(
        "shops", SeriesSpec("day", "sold", step=DAY)
    ).func()
    batches = [list(udtf.eval((i, (2.0, 1.0, 3.0)))) for i in range(2_500)]
    batches = list(filter(None, [*batches, list(udtf.terminate())]))
    assert len(batches) == 3
    assert sum(batches, []) == [(i, 2.0, 1.0, 3.0) for i in range(2_500)]
