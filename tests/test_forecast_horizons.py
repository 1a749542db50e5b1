"""Tests for prediction intervals by horizon, time steps, feature aggregation and stored-model UDTFs."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablecast.operators.forecast import (
    DAY,
    ForecastModel,
    SeriesSpec,
    Step,
    interval_report,
)
from tablecast.plans import forecasts
from tablecast.plans.cinema_sql import ACTUALS_CTE
from tablecast.sql import register_forecast_model, register_stored_forecast
from tests.helpers import (
    assert_tables_equal,
    run_duckdb,
    make_df,
    get_physical_plan,
    to_sorted_tuples,
)

MULTI_SERIES_SPEC = SeriesSpec(
    time="day", target="y", series=("kind", "number"), step=DAY
)
SINGLE_SERIES_SPEC = SeriesSpec(time="day", target="y")


def test_intervals_maintain_coverage_across_horizons(spark, store):
    num_series = 300
    train_size = 400
    days = pd.date_range("2021-01-04", periods=460).date
    noise = np.random.default_rng(0).normal(size=(3, num_series, len(days)))
    values_by_kind = {
        "level": 100 + 10 * noise[0],
        "walk": noise[1].cumsum(axis=1),
        "growth": 100 * np.exp(0.03 * noise[2].cumsum(axis=1)),
    }
    index = pd.MultiIndex.from_product(
        [values_by_kind, range(num_series), days],
        names=[*MULTI_SERIES_SPEC.series, "day"],
    )
    series_df = spark.createDataFrame(
        index.to_frame(index=False).assign(y=np.ravel([*values_by_kind.values()]))
    )
    model = ForecastModel.fit(
        series_df.where(F.col("day") < days[train_size]), MULTI_SERIES_SPEC, "skip"
    )
    model = model.save(store.forecasts, "any")

    for level, min_coverage, max_coverage in ((0.95, 0.9, 0.99), (0.5, 0.4, 0.62)):
        forecast_df = (
            model.forecast(60, level)
            .where("step IN (1, 30, 60)")
            .join(series_df, [*index.names])
        )
        report_pdf = interval_report(forecast_df, "y", ["kind", "step"]).toPandas()
        assert (
            len(report_pdf) == 9
            and report_pdf.coverage.between(min_coverage, max_coverage).all()
        ), report_pdf
    widths = report_pdf.set_index(["kind", "step"]).median_width
    assert (
        widths["walk", 60] > 6 * widths["walk", 1]
        and widths["level", 60] < 1.2 * widths["level", 1]
    )


def test_running_total_forecast_preserves_weekly_seasonality(spark):
    days = pd.date_range("2021-01-04", periods=130)
    totals = np.where(days.weekday >= 5, 50.0, 10.0).cumsum()
    history_df = make_df(spark, "day date, y double", *zip(days.date[:100], totals))
    forecast_df = (
        ForecastModel.fit(history_df, replace(SINGLE_SERIES_SPEC, step=DAY))
        .forecast(30)
        .orderBy("step")
    )
    assert [row.forecast for row in forecast_df.collect()] == pytest.approx(
        totals[100:]
    )


@pytest.mark.parametrize(("late", "jitter"), [(30, 0), (0, 40), (0, 400)])
def test_infers_hourly_step_despite_offset_or_jitter(spark, late, jitter):
    hours = pd.date_range("2024-01-01", periods=203, freq="h")
    offset_seconds = late + np.random.default_rng(1).integers(-jitter, jitter + 1, 200)
    timestamps = hours[:200] + pd.to_timedelta(offset_seconds, "s")
    history_df = make_df(
        spark, "day timestamp_ntz, y double", *[(ts, 10.0) for ts in timestamps]
    )
    forecast_df = ForecastModel.fit(history_df, SINGLE_SERIES_SPEC, "skip").forecast(3)
    assert to_sorted_tuples(forecast_df.select("day", F.round("forecast", 6))) == [
        (ts, 10) for ts in hours[200:]
    ]


def test_step_inference_rejects_irregular_dates(spark):
    days = pd.Timestamp("2020-01-01") + pd.to_timedelta(np.arange(40).cumsum(), "D")
    history_df = make_df(spark, "day date", *zip(days.date))
    with pytest.raises(ValueError, match="keep no rhythm"):
        Step.infer(history_df, "day", [])
    assert Step.infer(history_df.limit(1), "day", []) == DAY


def test_fit_sums_split_postings_when_aggregation_is_configured(spark):
    days = pd.date_range("2021-01-04", periods=90).date
    tickets = np.random.default_rng(2).integers(5, 25, (len(days), 3))
    rows = [
        (day, int(qty), 10.0 * qty)
        for day, counts in zip(days, tickets)
        for qty in counts
    ]
    postings_df = make_df(spark, "day date, tickets int, y double", *rows)
    spec = replace(SINGLE_SERIES_SPEC, features=("tickets",), step=DAY)
    with pytest.raises(Exception, match="tickets differs within a period"):
        ForecastModel.fit(postings_df, spec)
    model = ForecastModel.fit(postings_df, replace(spec, combine={"tickets": "sum"}))
    future_df = make_df(spark, "day date, tickets int", (days[-1], 40))
    assert model.predict(future_df).first().forecast == pytest.approx(400, rel=0.02)


def test_stored_model_udtf_accepts_table_argument(spark, store):
    days = pd.date_range("2021-01-04", periods=70).date
    rows = [
        (shop, day, i % 3 == 0, 50.0 + i % 5)
        for shop in ("a", None)
        for i, day in enumerate(days)
    ]
    history_df = make_df(spark, "shop string, day date, promo boolean, y double", *rows)
    spec = replace(MULTI_SERIES_SPEC, series=("shop",), features=("promo",))
    ForecastModel.fit(history_df, spec, "skip").save(store.forecasts, "shops")
    model = register_stored_forecast(store.forecasts, "shops")

    future_df = history_df.union(history_df.withColumn("shop", F.lit("new")))
    future_df = future_df.withColumns(
        {"day": F.date_add("day", 70), "odd name": F.array("y")}
    )
    future_df.withColumnsRenamed(
        {"shop": "site", "day": "due"}
    ).createOrReplaceTempView("planned")
    query_template = "SELECT * FROM shops_predict(input_data => TABLE(planned), time_col => 'due', {})"
    result_df = spark.sql(
        query_template.format("series_cols => array('site'), level => 0.5")
    )
    expected_df = model.predict(future_df, 0.5)
    assert "Join" in get_physical_plan(result_df)
    assert_tables_equal(result_df.toDF(*expected_df.columns), expected_df)
    with pytest.raises(Exception, match="between 0 and 1"):
        spark.sql(query_template.format("series_cols => 'site', level => 95"))

    single_series_model = ForecastModel.fit(
        history_df, replace(SINGLE_SERIES_SPEC, step=DAY)
    )
    register_forecast_model(single_series_model, "chain")
    result_df = spark.sql(
        "SELECT * FROM chain_predict(TABLE(SELECT due AS day FROM planned))"
    )
    assert_tables_equal(result_df, single_series_model.predict(future_df.select("day")))


def test_stored_model_scores_every_row_of_view(spark, small_data):
    result = forecasts.sql_stored_forecast_rows(spark, small_data).toArrow()
    sql = f"""
        WITH {ACTUALS_CTE}, series AS (
            SELECT cinema_id, ticket_type, count(*) FILTER (is_learnt) >= 28 AS is_fitted,
                   avg(qty) FILTER (is_learnt) AS mean
            FROM (SELECT *, ticket_date <= '2024-06-01' AS is_learnt FROM actuals) GROUP BY ALL
        )
        SELECT count(forecast_date) = 90 * (SELECT count(*) FROM series),
            bool_and(is_fitted = coalesce(forecast BETWEEN lower_bound AND upper_bound, false)),
            bool_and(forecast IS NOT DISTINCT FROM direct_forecast),
            sum(abs(qty - forecast)) <= sum(abs(qty - mean)) FILTER (is_fitted) / 2,
            avg((qty BETWEEN lower_bound AND upper_bound)::INT) >= 0.8
        FROM series LEFT JOIN result USING (cinema_id, ticket_type)"""
    assert to_sorted_tuples(run_duckdb(small_data, sql, result=result)) == [(True,) * 5]


def test_running_total_intervals_maintain_coverage_for_sixty_days(
    spark, medium_data, store, store_dir
):
    result = forecasts.running_total_forecast(
        spark, medium_data, store_dir=store_dir
    ).toArrow()
    series_ctes = f"""
        WITH {ACTUALS_CTE}, running AS (
            SELECT cinema_id, ticket_type, ticket_date AS forecast_date,
                sum(qty) OVER (PARTITION BY cinema_id, ticket_type ORDER BY ticket_date) AS total
            FROM actuals
        ), series AS (
            SELECT cinema_id, ticket_type, count(*) AS days, max_by(total, forecast_date) AS last
            FROM running WHERE forecast_date <= '2024-05-01' GROUP BY ALL HAVING days >= 28
        )"""
    expected_sql = f"""{series_ctes}
        SELECT cinema_id, ticket_type, step, forecast_date, total::BIGINT AS running_qty
        FROM (SELECT *, n::INT AS step, DATE '2024-05-01' + step AS forecast_date
              FROM series, range(1, 61) AS steps (n))
        LEFT JOIN running USING (cinema_id, ticket_type, forecast_date)"""
    assert_tables_equal(result.select(range(5)), run_duckdb(medium_data, expected_sql))
    block_metrics = f"""{series_ctes}
        SELECT (step - 1) // 10 AS block, median(upper_bound - lower_bound) AS width,
            avg((running_qty BETWEEN lower_bound AND upper_bound)::INT) AS coverage,
            sum(abs(running_qty - forecast)) / sum(running_qty - last) AS error,
            median(running_qty - last)::DOUBLE AS rise
        FROM result JOIN series USING (cinema_id, ticket_type)
        WHERE days >= 365 AND running_qty IS NOT NULL GROUP BY ALL ORDER BY block"""
    block_metrics = run_duckdb(medium_data, block_metrics, result=result).to_pandas()
    assert block_metrics.coverage.min() >= 0.85 and block_metrics.error.max() <= 0.25
    assert 2 * block_metrics.width[0] <= block_metrics.width[5] < block_metrics.rise[5]
    assert store.table("running_tickets_coverage").read().count() == 60
