"""Tests for the forecast operators on synthetic series with known patterns."""

from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablecast.functions.normal import normal_width, normal_width_sql
from tablecast.operators.forecast import (
    ForecastModel,
    PooledModel,
    SeriesError,
    SeriesSpec,
    Step,
    evaluated,
)
from tablecast.sql import (
    predictions_sql,
    register_forecast_function,
    register_forecast_model,
)
from tests.helpers import (
    assert_tables_equal,
    make_df,
    get_physical_plan,
    to_sorted_tuples,
)

START_DATE = date(2021, 1, 4)
SINGLE_SERIES_SPEC = SeriesSpec(time="day", target="y")
MULTI_SERIES_SPEC = replace(SINGLE_SERIES_SPEC, series=("shop",))


def days(count, start=0):
    return [START_DATE + timedelta(offset) for offset in range(start, start + count)]


def series(spark, **values_by_shop):
    rows = [
        (shop, day, None if value is None else float(value))
        for shop, values in values_by_shop.items()
        for day, value in zip(days(len(values)), values)
    ]
    return make_df(spark, "shop string, day date, y double", *rows)


def add_noise(values, seed=0):
    return np.asarray(values) * np.exp(
        np.random.default_rng(seed).normal(0, 0.05, len(values))
    )


def forecasts(model, periods):
    return model.forecast(periods).orderBy("day").toPandas()


def test_learns_weekly_and_yearly_seasonality_from_dates(spark):
    def true_value(day):
        return (300 if day.weekday() >= 5 else 100) * (
            2 if day.isocalendar().week in (8, 9) else 1
        )

    history = add_noise([true_value(day) for day in days(1_092)])
    history[[100, 500, 1_090]] = 50_000, -20, 0
    forecast_pdf = forecasts(
        ForecastModel.fit(series(spark, a=history), SINGLE_SERIES_SPEC), 70
    )
    assert list(forecast_pdf.day) == days(70, start=1_092) and list(
        forecast_pdf.step
    ) == list(range(1, 71))
    assert list(forecast_pdf.forecast) == pytest.approx(
        [true_value(day) for day in forecast_pdf.day], rel=0.1
    )


def test_extrapolates_trend_but_not_level_shift(spark):
    trending = 100 * 1.002 ** np.arange(500)
    level_shifted = [100] * 420 + [400] * 80
    model = ForecastModel.fit(
        series(spark, grows=add_noise(trending), jumps=add_noise(level_shifted)),
        MULTI_SERIES_SPEC,
    )
    last_step_df = model.forecast(60).where("step = 60").select("shop", "forecast")
    assert dict(to_sorted_tuples(last_step_df)) == pytest.approx(
        {"grows": 100 * 1.002**559, "jumps": 400}, rel=0.06
    )


def test_degenerate_series_get_finite_forecasts_or_are_skipped(spark):
    history_df = series(
        spark,
        constant=[7] * 40,
        zero=[0] * 40,
        negative=[-5] * 30 + [None] * 10,
        short=[1] * 27 + [float("nan"), float("inf")],
        unknown=[None] * 40,
    )
    model = ForecastModel.fit(history_df, MULTI_SERIES_SPEC, on_error="skip")
    bounds = F.round("lower_bound", 3), F.round("upper_bound", 3)
    first_step_df = model.forecast(1).select("shop", "day", *bounds)
    assert to_sorted_tuples(first_step_df) == [
        ("constant", *days(1, 40), 7, 7),
        ("negative", *days(1, 30), -5, -5),
        ("zero", *days(1, 40), 0, 0),
    ]
    assert to_sorted_tuples(model.skipped().drop("reason")) == [
        ("short", 27),
        ("unknown", 0),
    ]
    assert model.importance().agg(F.max("score")).first()[0] == 0
    with pytest.raises(SeriesError, match="'shop': 'short'"):
        ForecastModel.fit(history_df, MULTI_SERIES_SPEC)


def test_sums_rows_within_same_day(spark):
    daily_df = series(spark, a=add_noise([50] * 60))
    timestamped_df = daily_df.withColumn("day", F.col("day").cast("timestamp_ntz"))
    twice_daily_df = timestamped_df.union(
        timestamped_df.withColumn("day", F.expr("day + INTERVAL 5 HOURS"))
    )
    doubled_model = ForecastModel.fit(
        daily_df.withColumn("y", F.col("y") * 2), SINGLE_SERIES_SPEC
    )
    assert_tables_equal(
        ForecastModel.fit(twice_daily_df.repartition(5), SINGLE_SERIES_SPEC).forecast(
            7
        ),
        doubled_model.forecast(7),
    )


@pytest.fixture
def with_features(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"shop": "a", "day": days(400), "dice": rng.normal(size=400)})
    pdf["promo"], pdf["weather"] = rng.random(400) < 0.3, rng.choice(
        ["sun", "rain"], 400
    )
    pdf["truth"] = (
        200.0 * np.where(pdf.promo, 2, 1) * np.where(pdf.weather == "rain", 1.3, 1)
    )
    pdf["y"] = add_noise(pdf.truth)
    spec = replace(
        MULTI_SERIES_SPEC, features=("promo", "dice"), categories=("weather",)
    )
    history_df = spark.createDataFrame(pdf[:300])
    future_df = spark.createDataFrame(pdf[300:])
    return ForecastModel.fit(history_df, spec), future_df


def test_recovers_feature_effects_and_ranks_importance(with_features):
    model, future_df = with_features
    predictions_pdf = model.predict(future_df).toPandas()
    assert list(predictions_pdf.forecast) == pytest.approx(
        list(predictions_pdf.truth), rel=0.06
    )
    assert (
        predictions_pdf.y.between(
            predictions_pdf.lower_bound, predictions_pdf.upper_bound
        ).mean()
        >= 0.88
    )
    importance_pdf = model.importance().orderBy("feature_rank").toPandas()
    assert list(importance_pdf.feature[:2]) == ["promo", "weather"]
    assert importance_pdf.set_index("feature").score["dice"] < 0.03


def test_predict_ignores_target_and_returns_null_for_missing_inputs(with_features):
    model, future_df = with_features

    def predict_with(**overrides):
        return model.predict(future_df.withColumns(overrides)).select("day", "forecast")

    assert_tables_equal(predict_with(y=F.lit(0)), predict_with())
    assert predict_with(weather=F.lit("hail")).dropna().count() == 100
    null_col = F.lit(None).cast("string")
    for override in ({"shop": F.lit("b")}, {"promo": null_col}, {"weather": null_col}):
        assert (
            to_sorted_tuples(predict_with(**override).select("forecast"))
            == [(None,)] * 100
        )
    with pytest.raises(ValueError, match="promo"):
        model.forecast(5)
    with pytest.raises(ValueError, match="between 0 and 1"):
        model.predict(future_df, level=95)


def test_loaded_model_matches_original_without_python_udfs(with_features, store):
    model, future_df = with_features
    model.save(store.forecasts, "shops")
    loaded_model = ForecastModel.load(store.forecasts, "shops")
    assert loaded_model.spec == model.spec and "Arrow" not in get_physical_plan(
        loaded_model.predict(future_df)
    )
    assert_tables_equal(loaded_model.predict(future_df), model.predict(future_df))


def test_single_series_predict_matches_forecast(spark):
    model = ForecastModel.fit(series(spark, a=add_noise([50] * 60)), SINGLE_SERIES_SPEC)
    future_df = make_df(spark, "day date", *[(day,) for day in days(3, start=60)])
    assert_tables_equal(model.predict(future_df), model.forecast(3).drop("step"))


def test_refit_updates_only_selected_series(spark):
    model = ForecastModel.fit(series(spark, a=[1] * 30, b=[1] * 30), MULTI_SERIES_SPEC)
    changed_keys_df = make_df(spark, "shop string", ("b",), ("c",), ("c",))
    refitted_model = model.refit(
        series(spark, a=[2] * 30, b=[2] * 30, c=[2] * 30), changed_keys_df
    )
    assert to_sorted_tuples(refitted_model.table.select("shop", "train_total")) == [
        ("a", 30),
        ("b", 60),
        ("c", 60),
    ]


def test_pooled_totals_match_even_when_series_barely_overlap(spark):
    # Two high-volume series with disjoint classes, a low-volume series that connects them, an all-zero series and an all-zero class.
    rows = [
        ("a", 0, 9e8),
        ("a", 1, 1e8),
        ("b", 2, 5e8),
        ("b", 3, 7e8),
        ("link", 1, 1.0),
    ]
    rows += [("link", 2, 40.0), ("link", 2, 0.0), ("none", 0, 0.0), ("a", 4, 0.0)]
    daily_df = make_df(spark, "shop string, kind int, y double", *rows)
    model = PooledModel.fit(
        daily_df, ["shop"], F.col("y"), F.col("kind"), class_count=6
    )
    fitted_df = daily_df.join(model.levels, "shop").withColumn(
        "fit", model.forecast(F.col("kind"))
    )
    for key in ("shop", "kind"):
        totals_pdf = fitted_df.groupBy(key).sum("y", "fit").toPandas()
        assert list(totals_pdf["sum(fit)"]) == pytest.approx(
            list(totals_pdf["sum(y)"]), rel=1e-7
        )
    assert model.factors[4:] == [0, None]


def test_stored_model_sql_forecast_matches_dataframe_api(spark, store, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    history_df = series(spark, a=add_noise([50] * 60), b=add_noise([9] * 40))
    model = ForecastModel.fit(history_df, MULTI_SERIES_SPEC).save(
        store.forecasts, "shops"
    )
    register_forecast_model(model, "shops")
    assert_tables_equal(
        spark.sql("SELECT * FROM shops(periods => 9)"), model.forecast(9)
    )
    single_shop_df = spark.sql(
        "SELECT * FROM shops(level => 0.25, periods => 3) WHERE shop = 'b'"
    )
    assert "EqualTo(shop,b)" in get_physical_plan(single_shop_df)
    assert_tables_equal(single_shop_df, model.forecast(3, 0.25).where("shop = 'b'"))
    long_horizon_df = spark.sql("SELECT * FROM shops(periods => 400, level => 0.9995)")
    assert_tables_equal(long_horizon_df, model.forecast(400, 0.9995))


def test_model_with_features_scores_view_in_sql(spark, with_features):
    model, future_df = with_features
    future_df = future_df.union(future_df.withColumn("shop", F.lit("unknown")))
    register_forecast_model(model, "promoted")
    future_df.withColumnsRenamed({"shop": "site", "day": "on"}).createOrReplaceTempView(
        "plans"
    )
    table_sql = predictions_sql(
        "promoted",
        model.spec,
        input_data="plans",
        series_cols=["site"],
        time_col="on",
        level=0.5,
    )
    expected_df = model.predict(future_df, 0.5)
    assert_tables_equal(
        spark.sql(f"SELECT * FROM {table_sql}").toDF(*expected_df.columns), expected_df
    )


def test_sql_interval_width_matches_python(spark):
    levels = [1e-6, 0.25, 0.9, 0.9515, 0.9516, 0.9995, 1 - 1e-6]
    widths_df = make_df(spark, "level double", *zip(levels)).selectExpr(
        normal_width_sql("level")
    )
    expected = list(map(normal_width, levels))
    assert [width for (width,) in widths_df.collect()] == pytest.approx(
        expected, rel=2e-9
    )


@pytest.mark.parametrize(
    "frequency, step",
    [
        ("W-SUN", Step(7, "day", 6)),
        ("h", Step.parse("hour")),
        ("MS", Step.parse("1 month")),
    ],
)
def test_infers_step_from_timestamps(spark, store, frequency, step):
    timestamps = pd.date_range("2000-01-01", periods=245, freq=frequency)
    true_values = np.where(timestamps.hour >= 2, 2_100.0, 700.0)
    rows = [
        row
        for i, row in enumerate(zip(timestamps[:240], add_noise(true_values)))
        if i % 9
    ]
    history_df = make_df(spark, "day timestamp_ntz, y double", *rows)
    model = evaluated(
        ForecastModel.fit(history_df, SINGLE_SERIES_SPEC), history_df, 24
    ).save(store.forecasts, "any")

    forecast_pdf = forecasts(model, 5)
    assert model.spec.step == step and list(pd.to_datetime(forecast_pdf.day)) == list(
        timestamps[240:]
    )
    assert list(forecast_pdf.forecast) == pytest.approx(
        list(true_values[240:]), rel=0.1
    )
    (metrics,) = ForecastModel.load(store.forecasts, "any").metrics().collect()
    assert metrics.points == 24 and metrics.mape < 0.1


@pytest.mark.parametrize("order", [1, -1])
def test_collinear_features_share_importance(spark, order):
    history_df = series(
        spark, a=add_noise([100 + 50 * day.weekday() for day in days(800)])
    )
    feature_exprs = [
        "month(day) AS month",
        "weekday(day) AS number",
        "dayname(day) AS name",
    ][::order]
    history_df = history_df.selectExpr(
        "day", "y", *feature_exprs, "year(day) AS year", "1 AS constant"
    )
    model = ForecastModel.fit(history_df, SeriesSpec.of_table(history_df, "day", "y"))
    scores = dict(
        to_sorted_tuples(model.importance(by_column=True).select("feature", "score"))
    )
    assert set(scores) == set(history_df.columns[2:]) and scores["constant"] == 0
    assert scores["name"] == scores["number"] > 0.45


def test_sql_forecast_extrapolates_linear_trend_across_arrow_batches(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    register_forecast_function(spark)
    series(spark, a=range(30), b=range(30)).createOrReplaceTempView("two_shops")
    query_template = """SELECT forecast_date, round(lower_bound, 6), round(upper_bound, 6)
              FROM trend_forecast(
                  input_data => TABLE(two_shops) WITH SINGLE PARTITION,
                  time_col => 'day', target_col => 'y', periods => 2, level => 0.5 {})"""
    assert to_sorted_tuples(spark.sql(query_template.format(""))) == [
        (*days(1, 30), 60, 60),
        (*days(1, 31), 62, 62),
    ]
    with pytest.raises(Exception, match="needs PARTITION BY"):
        spark.sql(query_template.format(", series_cols => array('shop')")).collect()
