"""Chain-wide and per-cinema ticket forecasts."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecast.functions.nulls import all_not_null
from tablecast.functions.times import timestamp_ntz_literal, explode_date_range
from tablecast.operators.calendar import TimeSplit
from tablecast.operators.forecast import (
    DAY,
    WEEK,
    ForecastModel,
    PooledModel,
    SeriesSpec,
    Step,
    actual_vs_forecast,
    backtest,
    evaluated,
    interval_report,
    seasonal_naive_errors,
)
from tablecast.operators.forecast.model import FeatureExpressions
from tablecast.plans.cinema import (
    BUSINESS_DATE,
    CALENDAR,
    CINEMA_SERIES,
    HOLIDAY_FEATURE,
    TICKET_TYPES,
    aggregate_daily_tickets,
    holiday_feature,
    is_valid_sale,
    deduplicate_postings,
)
from tablecast.session import materialize, get_shuffle_partitions
from tablecast.sources.inputs import read_input
from tablecast.sources.scratch import scratch_tables, written
from tablecast.sources.store import Store
from tablecast.sql import (
    register_forecast_function,
    register_forecast_model,
    register_stored_forecast,
)

DATE_ONLY_SPEC = SeriesSpec(
    time="ticket_date", target="qty", series=CINEMA_SERIES, step=DAY
)
HOLIDAY_SPEC = replace(DATE_ONLY_SPEC, features=("holiday",))

CHAIN_MODELS = "chain_tickets"
CINEMA_MODELS = "cinema_tickets"
CURRENT_MODELS = "cinema_tickets_current"
TIMELY_MODELS = "cinema_tickets_timely"

_FORECAST_COLUMNS = ("forecast", "lower_bound", "upper_bound")


def senior_forecast_report(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    today: date = BUSINESS_DATE,
    periods: int = 60,
    level: float = 0.25,
) -> DataFrame:
    """Return this year's chain-wide Senior ticket actuals, followed by their forecast.

    Saves the model as ``senior_tickets`` and its backtest metrics as ``senior_forecast_metrics``.
    """
    store = Store(spark, store_dir)
    history = materialize(_read_senior_history(spark, data_dir, today))
    spec = replace(DATE_ONLY_SPEC, series=())
    model = ForecastModel.fit(history, spec, "skip").save(
        store.forecasts, "senior_tickets"
    )
    store.table("senior_forecast_metrics").replace(
        backtest(history, spec, _get_recent_cutoffs(today))
    )
    store.record_versions("forecast")
    actuals = _build_current_year_actuals(history, today, ("Senior",))
    return _build_forecast_report(actuals, model.forecast(periods, level)).drop(
        "ticket_type"
    )


def senior_forecast_metrics(
    spark: SparkSession, data_dir: str, *, today: date = BUSINESS_DATE
) -> DataFrame:
    """Backtest the Senior forecast on the last three 30-day periods; return one row per metric."""
    history = materialize(_read_senior_history(spark, data_dir, today))
    period_metrics = backtest(
        history, replace(DATE_ONLY_SPEC, series=()), _get_recent_cutoffs(today)
    )
    return (
        period_metrics.unpivot(["cutoff", "points"], None, "metric", "value")
        .groupBy("metric")
        .agg(
            F.count("value").alias("periods"),
            F.avg("value").alias("mean_value"),
            F.stddev_pop("value").alias("std_value"),
        )
    )


def ticket_type_forecast_report(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    today: date = BUSINESS_DATE,
    level: float = 0.95,
    ticket_type: str | None = None,
) -> DataFrame:
    """Return this year's chain-wide actuals and prediction-period forecasts by ticket type.

    The models are stored as ``chain_tickets``. ``ticket_type`` limits the report to one type.
    """
    if ticket_type not in (None, *TICKET_TYPES):
        raise ValueError(
            f"ticket_type must be one of {TICKET_TYPES}, not {ticket_type!r}"
        )
    split = TimeSplit(today)
    date_col = F.col("ticket_date")
    postings = read_input(spark, data_dir, "ticket_sales")
    history = materialize(aggregate_daily_tickets(postings, today, by=["ticket_type"]))
    spec = replace(HOLIDAY_SPEC, series=("ticket_type",))
    model = ForecastModel.fit(history.filter(split.is_training(date_col)), spec, "skip")
    model = model.save(Store(spark, store_dir).forecasts, CHAIN_MODELS)

    types = TICKET_TYPES if ticket_type is None else (ticket_type,)
    future = _build_calendar_slots(
        spark, split.first_predicting_day, split.last_predicting_day, types
    )
    forecasts = model.predict(future.withColumns(holiday_feature()), level, how="inner")
    return _build_forecast_report(
        _build_current_year_actuals(history, today, types), forecasts
    )


def ticket_type_feature_importance(
    spark: SparkSession, data_dir: str, *, today: date = BUSINESS_DATE
) -> DataFrame:
    """Return the importance of the nine calendar features in each ticket type's chain-wide model.

    Redundant features, such as weekday number and weekday name, share their score.
    """
    date_col = F.col("ticket_date")
    history = aggregate_daily_tickets(
        read_input(spark, data_dir, "ticket_sales"), today, by=["ticket_type"]
    )
    history = history.filter(TimeSplit(today).is_training(date_col)).drop("holiday")
    history = history.withColumns(CALENDAR.fields(date_col))
    spec = SeriesSpec.of_table(history, "ticket_date", "qty", ["ticket_type"], step=DAY)
    return ForecastModel.fit(history, spec, "skip").importance(by_column=True)


def fit_and_store(
    store: Store, name: str, history: DataFrame, spec: SeriesSpec, split: TimeSplit
) -> ForecastModel:
    """Fit each series on the training period, save the models as ``name`` and return them."""
    train_df = history.filter(split.is_training(F.col(spec.time).cast("date")))
    return ForecastModel.fit(train_df, spec, "skip").save(store.forecasts, name)


def run_forecast_job(
    store: Store,
    name: str,
    history: DataFrame,
    spec: SeriesSpec,
    split: TimeSplit,
    level: float = 0.95,
    features: FeatureExpressions | None = None,
) -> DataFrame:
    """Fit each series in ``history`` on the training period and forecast the prediction period.

    The models are stored as ``name``. Overwrites the table ``<name>_forecast`` with the forecasts
    and ``<name>_skipped`` with the series that could not be fitted.
    """
    model = fit_and_store(store, name, history, spec, split)
    store.table(f"{name}_skipped").replace(model.skipped())
    date_range = split.first_predicting_day, split.last_predicting_day
    return store.table(f"{name}_forecast").replace(
        model.forecast_between(*date_range, level, features)
    )


def cinema_forecast_batch(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    today: date = BUSINESS_DATE,
    level: float = 0.95,
) -> DataFrame:
    """Forecast the prediction period per cinema and ticket type, and join any available actuals.

    The models are fitted on the training period only, with a school holiday feature. Series with
    fewer than 28 training days are skipped and listed in the table ``cinema_tickets_skipped``.
    """
    store = Store(spark, store_dir)
    split = TimeSplit(today)
    history = _read_cinema_history(spark, data_dir, today)
    forecasts = run_forecast_job(
        store, CINEMA_MODELS, history, HOLIDAY_SPEC, split, level, HOLIDAY_FEATURE
    )
    actuals = history.filter(split.is_predicting(F.col("ticket_date")))
    with_actuals = forecasts.join(actuals, [*CINEMA_SERIES, "ticket_date"], "left")
    return with_actuals.select(
        *CINEMA_SERIES, _forecast_date(), "qty", *_FORECAST_COLUMNS
    )


def cinema_forecast_horizon(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = BUSINESS_DATE,
    periods: int = 60,
    level: float = 0.25,
) -> DataFrame:
    """Forecast ``periods`` days past the end of each cinema series, without exogenous features."""
    model = ForecastModel.fit(
        _read_cinema_history(spark, data_dir, today), DATE_ONLY_SPEC, "skip"
    )
    forecasts = model.forecast(periods, level)
    return forecasts.select(
        *CINEMA_SERIES, "step", _forecast_date(), *_FORECAST_COLUMNS
    )


def weekly_ticket_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    today: date = BUSINESS_DATE,
    periods: int = 13,
    level: float = 0.95,
    step: str | None = None,
) -> DataFrame:
    """Forecast each cinema's weekly tickets, by default a quarter past its last training week.

    Weeks start on Monday, and only those ending within the training period are used for fitting.
    The models are stored as ``weekly_tickets`` with their holdout metrics and frequency (``step``),
    which is inferred from the data unless given. Overwrites the tables
    ``weekly_tickets_forecast``, ``weekly_tickets_metrics`` and ``weekly_tickets_skipped``.
    """
    store = Store(spark, store_dir)
    name = "weekly_tickets"
    week_start = F.col("week_start")
    weekly = DATE_ONLY_SPEC.gather(
        _read_cinema_history(spark, data_dir, today)
    ).groupBy(
        *CINEMA_SERIES, F.expr(WEEK.start("ticket_date")).alias("week_start"), "holiday"
    )
    weekly = written(
        weekly.agg(F.sum("qty").alias("qty")).filter(week_start >= CALENDAR.first_day)
    )
    train_df = weekly.filter(TimeSplit(today).is_training(F.date_add(week_start, 6)))
    train_df = DATE_ONLY_SPEC.gather(
        train_df.withColumnRenamed("week_start", "ticket_date")
    )

    frequency = (
        Step.parse(step)
        if step
        else Step.infer(train_df, "ticket_date", CINEMA_SERIES, WEEK)
    )
    spec = replace(
        HOLIDAY_SPEC, min_points=12, step=frequency, combine={"holiday": "mean"}
    )
    model = evaluated(
        ForecastModel.fit(train_df, spec, "skip"), train_df, periods, level
    )
    model = model.save(store.forecasts, name)
    store.table(f"{name}_skipped").replace(model.skipped())
    store.table(f"{name}_metrics").replace(model.metrics())
    forecasts = model.forecast(periods, level, HOLIDAY_FEATURE)
    forecasts = store.table(f"{name}_forecast").replace(
        forecasts.withColumnRenamed("ticket_date", "week_start")
    )
    with_actuals = forecasts.join(weekly, [*CINEMA_SERIES, "week_start"], "left")
    return with_actuals.select(
        *CINEMA_SERIES,
        "step",
        week_start.cast("timestamp_ntz"),
        "qty",
        *_FORECAST_COLUMNS,
    )


def takings_forecast_given_tickets(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    today: date = BUSINESS_DATE,
    level: float = 0.95,
) -> DataFrame:
    """Predict each cinema's revenue in the holdout period from ticket counts and calendar features.

    Only postings with both a count and an amount are summed. The models are stored as
    ``cinema_takings``. A day without a ticket count gets no forecast.
    """
    split = TimeSplit(today)
    date_col = F.col("ticket_date")
    measure_cols = ("qty", "total_amount")
    keys = [*CINEMA_SERIES, "ticket_date"]
    sales = read_input(spark, data_dir, "ticket_sales").filter(
        is_valid_sale(today) & all_not_null(measure_cols)
    )
    daily = deduplicate_postings(sales, *keys, *measure_cols, together=keys).groupBy(
        keys
    )
    daily = written(daily.agg(*[F.sum(name).alias(name) for name in measure_cols]))

    history = DATE_ONLY_SPEC.gather(daily).withColumns(CALENDAR.fields(date_col))
    spec = SeriesSpec.of_table(
        history, "ticket_date", "total_amount", CINEMA_SERIES, step=DAY
    )
    model = fit_and_store(
        Store(spark, store_dir), "cinema_takings", history, spec, split
    )

    holdout_dates = explode_date_range(
        F.lit(split.first_predicting_day), F.lit(today - timedelta(1))
    )
    future = model.fitted().select(*CINEMA_SERIES, holdout_dates.alias("ticket_date"))
    future = future.join(daily.filter(split.is_predicting(date_col)), keys, "left")
    predictions = model.predict(future.withColumns(CALENDAR.fields(date_col)), level)
    return predictions.select(
        *CINEMA_SERIES, _forecast_date(), *measure_cols, *_FORECAST_COLUMNS
    )


def running_total_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    today: date = BUSINESS_DATE,
    periods: int = 60,
    level: float = 0.95,
) -> DataFrame:
    """Forecast each cinema's running ticket total, with intervals that widen as errors accumulate.

    The last ``periods`` days before today are held out and predicted. The models are stored as
    ``running_tickets``, and can forecast any horizon at any level without refitting. Overwrites the
    tables ``running_tickets_skipped`` and ``running_tickets_coverage`` (interval coverage by step).
    """
    store = Store(spark, store_dir)
    name = "running_tickets"
    date_col = F.col("ticket_date")
    split = TimeSplit(today, holdout_days=periods + 1, horizon_days=-1)
    running_total = F.sum("qty").over(
        Window.partitionBy(*CINEMA_SERIES).orderBy(date_col)
    )
    history = DATE_ONLY_SPEC.gather(_read_cinema_history(spark, data_dir, today))
    history = written(
        history.select(*CINEMA_SERIES, date_col, running_total.alias("running_qty"))
    )

    spec = replace(DATE_ONLY_SPEC, target="running_qty")
    forecasts = run_forecast_job(store, name, spec.gather(history), spec, split, level)
    with_actuals = forecasts.join(
        history.filter(split.is_predicting(date_col)), [*spec.series, spec.time], "left"
    )
    step = F.datediff(date_col, F.lit(split.last_training_day)).alias("step")
    result = with_actuals.select(
        *CINEMA_SERIES, step, _forecast_date(), spec.target, *_FORECAST_COLUMNS
    )
    store.table(f"{name}_coverage").replace(interval_report(result, spec.target))
    return result


def forecast_series_status(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    today: date = BUSINESS_DATE,
    on_error: str = "skip",
) -> DataFrame:
    """Fit each series in the raw postings, including misspelt ticket types, and report its status.

    With ``on_error="abort"``, a series that cannot be fitted fails the job instead.
    """
    postings = read_input(spark, data_dir, "ticket_sales").filter(
        all_not_null(CINEMA_SERIES)
    )
    date_col = F.col("ticket_date")
    keys = [*CINEMA_SERIES, "ticket_date"]
    # Set non-training dates to null instead of filtering them, so their series are still reported.
    training_date = F.when(
        date_col.between(CALENDAR.first_day, TimeSplit(today).last_training_day),
        date_col,
    )
    history = (
        DATE_ONLY_SPEC.gather(
            DATE_ONLY_SPEC.totals(
                deduplicate_postings(postings, *keys, "qty", together=keys)
            )
        )
        .withColumn("ticket_date", training_date)
        .withColumns(holiday_feature())
    )
    model = ForecastModel.fit(history, HOLIDAY_SPEC, on_error)
    model = model.save(Store(spark, store_dir).forecasts, "posted_series")
    return model.table.select(
        *CINEMA_SERIES,
        "train_points",
        "first_date",
        "last_date",
        "status",
        "train_rmse",
        "reason",
    )


def forecast_interval_levels(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Return holdout actuals with 25% and 95% prediction intervals from the same stored models."""
    history = _read_cinema_history(spark, data_dir, today)
    split = TimeSplit(today)
    model = fit_and_store(
        Store(spark, store_dir), CINEMA_MODELS, history, HOLIDAY_SPEC, split
    )
    holdout_df = history.filter(split.is_predicting(F.col("ticket_date")))
    predictions = model.predict(holdout_df, {"25": 0.25, "95": 0.95}, how="inner")
    return predictions.drop("holiday").withColumnRenamed("ticket_date", "forecast_date")


def forecast_feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Return the importance of trend, weekday, holiday and season in each cinema's stored model."""
    history = _read_cinema_history(spark, data_dir, today)
    split = TimeSplit(today)
    model = fit_and_store(
        Store(spark, store_dir), CINEMA_MODELS, history, HOLIDAY_SPEC, split
    )
    return model.importance()


def forecast_backtest_metrics(
    spark: SparkSession, data_dir: str, *, today: date = BUSINESS_DATE
) -> DataFrame:
    """Backtest each cinema forecast on the last three 30-day periods, refitting at each cutoff."""
    history = _read_cinema_history(spark, data_dir, today)
    return backtest(history, HOLIDAY_SPEC, _get_recent_cutoffs(today)).drop("smape")


def seasonal_naive_backtest(
    spark: SparkSession, data_dir: str, *, today: date = BUSINESS_DATE
) -> DataFrame:
    """Backtest the seasonal naive baseline, which repeats each weekday's last training value."""
    history = _read_cinema_history(spark, data_dir, today)
    return seasonal_naive_errors(
        history, DATE_ONLY_SPEC, TimeSplit(today).last_training_day
    )


def forecast_against_naive(
    spark: SparkSession, data_dir: str, *, today: date = BUSINESS_DATE
) -> DataFrame:
    """Compare each cinema model's holdout MAE with the seasonal naive baseline to find weak models.

    ``skill`` is the relative reduction in MAE; below 0 the model is worse than the baseline.
    """
    history = materialize(_read_cinema_history(spark, data_dir, today))
    split = TimeSplit(today)
    model_metrics = backtest(
        history, HOLIDAY_SPEC, [split.last_training_day], split.holdout_days
    )
    naive_metrics = seasonal_naive_errors(
        history, DATE_ONLY_SPEC, split.last_training_day
    )
    return (
        model_metrics.select(*CINEMA_SERIES, "points", "mae")
        .join(
            naive_metrics.select(*CINEMA_SERIES, F.col("mae").alias("naive_mae")),
            list(CINEMA_SERIES),
        )
        .withColumn("skill", 1 - F.try_divide("mae", "naive_mae"))
    )


def refresh_cinema_models(
    store: Store, postings: DataFrame, today: date, name: str = CURRENT_MODELS
) -> ForecastModel:
    """Incrementally refresh the models stored as ``name``, with the same result as a full refit.

    Each model stores a fingerprint of its daily totals. Only series whose totals have changed are
    refitted, regardless of when their postings arrived. If none changed, nothing is saved.
    """
    history = aggregate_daily_tickets(postings, today)
    if name not in store.forecasts.names():
        return ForecastModel.fit(history, HOLIDAY_SPEC, "skip").save(
            store.forecasts, name
        )
    model = ForecastModel.load(store.forecasts, name)
    with scratch_tables(store.spark) as write_scratch:
        history = model.spec.gather(write_scratch(history))
        stale_series = write_scratch(model.outdated(history))
        if stale_series.isEmpty():
            return model
        return model.refit(history, stale_series).save(store.forecasts, name)


def forecast_refit_late_postings(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    today: date = BUSINESS_DATE,
    late_since: datetime = datetime(2024, 7, 15),
    periods: int = 60,
) -> DataFrame:
    """Compare forecast totals from models refreshed before and after late-arriving postings.

    Only series with late postings are ``refitted``. The earlier models remain stored as
    ``cinema_tickets_timely``, so the report can be rerun. For scheduled refreshes, use
    :func:`refresh_cinema_models`.
    """
    store = Store(spark, store_dir)
    postings = read_input(spark, data_dir, "ticket_sales")
    is_late = F.col("loaded_at") >= timestamp_ntz_literal(late_since)
    model_before = refresh_cinema_models(
        store, postings.filter(~is_late), today, TIMELY_MODELS
    )
    if CURRENT_MODELS not in store.forecasts.names():
        model_before.save(store.forecasts, CURRENT_MODELS)
    model_after = refresh_cinema_models(store, postings, today)

    def sum_forecasts(model: ForecastModel, name: str) -> DataFrame:
        end_date = today + timedelta(periods - 1)
        forecasts = model.forecast_between(today, end_date, features=HOLIDAY_FEATURE)
        return forecasts.groupBy(*CINEMA_SERIES).agg(F.sum("forecast").alias(name))

    late_counts = (
        postings.filter(is_late & is_valid_sale(today))
        .groupBy(*CINEMA_SERIES)
        .agg(F.count_distinct("posting_id").alias("late_postings"))
    )
    report = model_after.fitted()
    for agg_df in (
        late_counts,
        sum_forecasts(model_before, "forecast_before"),
        sum_forecasts(model_after, "forecast_after"),
    ):
        report = report.join(agg_df, list(CINEMA_SERIES), "left")
    return report.select(
        *CINEMA_SERIES,
        "train_points",
        F.col("train_total").cast("long").alias("train_qty"),
        F.coalesce("late_postings", F.lit(0)).alias("late_postings"),
        F.col("late_postings").isNotNull().alias("refitted"),
        "forecast_before",
        "forecast_after",
    )


def pooled_calendar_forecast(
    spark: SparkSession, data_dir: str, *, today: date = BUSINESS_DATE
) -> DataFrame:
    """Forecast each cinema, including new ones, as its base level times a chain-wide day factor.

    Factors are pooled by ticket type, weekday and holiday flag. Negative totals (net refunds) are
    clipped to 0.
    """
    split = TimeSplit(today)
    date_col = F.col("ticket_date")
    type_index = (
        F.array_position(F.lit(list(TICKET_TYPES)), F.col("ticket_type")).cast("int")
        - 1
    )
    day_class = (type_index * 7 + F.weekday(date_col)) * 2 + CALENDAR.is_holiday(
        date_col
    ).cast("int")
    model = PooledModel.fit(
        _read_cinema_history(spark, data_dir, today).filter(
            split.is_training(date_col)
        ),
        CINEMA_SERIES,
        F.greatest("qty", F.lit(0)),
        day_class,
        class_count=len(TICKET_TYPES) * 7 * 2,
    )
    forecast_dates = explode_date_range(
        F.lit(split.first_predicting_day), F.lit(split.last_predicting_day)
    )
    return model.levels.withColumn("ticket_date", forecast_dates).select(
        *CINEMA_SERIES, _forecast_date(), model.forecast(day_class).alias("forecast")
    )


def sql_forecast_function(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = BUSINESS_DATE,
    periods: int = 60,
    level: float = 0.95,
) -> DataFrame:
    """Forecast each cinema with a least-squares trend and weekday model via a SQL table function."""
    register_forecast_function(spark)
    history = _read_cinema_history(spark, data_dir, today).drop("holiday")
    history.createOrReplaceTempView("cinema_daily_tickets")
    return spark.sql(
        """
        SELECT CAST(series[0] AS BIGINT) AS cinema_id, series[1] AS ticket_type,
               forecast_date, forecast, lower_bound, upper_bound
        FROM trend_forecast(
            input_data => TABLE(cinema_daily_tickets) PARTITION BY (cinema_id, ticket_type),
            time_col => 'ticket_date',
            target_col => 'qty',
            series_cols => array('cinema_id', 'ticket_type'),
            periods => :periods,
            level => :level
        )
        """,
        args={"periods": periods, "level": level},
    )


def sql_weekly_outlook(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    today: date = BUSINESS_DATE,
    periods: int = 60,
) -> DataFrame:
    """Return each cinema's expected weekly tickets by calling its stored models from SQL.

    A series is forecast ``periods`` days past its last sale, so closed cinemas drop out.
    ``series_days`` counts the forecast rows in a week: 21 for three ticket types over seven days.
    """
    postings = read_input(spark, data_dir, "ticket_sales")
    model = refresh_cinema_models(Store(spark, store_dir), postings, today)
    register_forecast_model(model, CURRENT_MODELS, HOLIDAY_FEATURE)
    return spark.sql(
        f"""
        SELECT cinema_id, trunc(ticket_date, 'week') AS week_start,
               count(*) AS series_days, sum(forecast) AS expected_qty
        FROM {CURRENT_MODELS}(periods => :periods)
        WHERE ticket_date >= :today
        GROUP BY ALL
        """,
        args={"periods": periods, "today": today},
    )


def sql_stored_forecast_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    today: date = BUSINESS_DATE,
    level: float = 0.95,
) -> DataFrame:
    """Score the prediction period of every series by calling the stored cinema models from SQL.

    A series without a model gets null forecasts. ``direct_forecast`` is the same models' output
    through the DataFrame API, included as a cross-check.
    """
    split = TimeSplit(today)
    history = written(_read_cinema_history(spark, data_dir, today))
    store = Store(spark, store_dir)
    fit_and_store(
        store, CINEMA_MODELS, HOLIDAY_SPEC.gather(history), HOLIDAY_SPEC, split
    )
    model = register_stored_forecast(store.forecasts, CINEMA_MODELS)

    forecast_dates = explode_date_range(
        F.lit(split.first_predicting_day), F.lit(split.last_predicting_day)
    )
    actuals = history.filter(split.is_predicting(F.col("ticket_date"))).drop("holiday")
    # Repartition before exploding: with so few series keys, Spark would otherwise use one task.
    series_keys = (
        history.select(*CINEMA_SERIES)
        .distinct()
        .repartition(get_shuffle_partitions(spark))
    )
    future = series_keys.withColumn("ticket_date", forecast_dates)
    future = future.join(actuals, future.columns, "left").withColumns(holiday_feature())
    model.predict(future, level={}).withColumnsRenamed(
        {"ticket_date": "forecast_date", "forecast": "direct_forecast"}
    ).createOrReplaceTempView("cinema_predicting")

    return spark.sql(
        f"""
        SELECT cinema_id, ticket_type, forecast_date, qty,
               forecast, lower_bound, upper_bound, direct_forecast
        FROM {CINEMA_MODELS}_predict(
            input_data => TABLE(cinema_predicting),
            series_cols => array('cinema_id', 'ticket_type'),
            time_col => 'forecast_date',
            level => :level
        )
        """,
        args={"level": level},
    )


def _read_cinema_history(spark: SparkSession, data_dir: str, today: date) -> DataFrame:
    return aggregate_daily_tickets(read_input(spark, data_dir, "ticket_sales"), today)


def _read_senior_history(spark: SparkSession, data_dir: str, today: date) -> DataFrame:
    senior_sales = read_input(spark, data_dir, "ticket_sales").filter(
        F.col("ticket_type") == "Senior"
    )
    return aggregate_daily_tickets(senior_sales, today, by=["ticket_type"])


def _get_recent_cutoffs(today: date) -> list[date]:
    """Return the day before each of the last three 30-day periods preceding ``today``."""
    return [today - timedelta(1 + 30 * periods) for periods in (3, 2, 1)]


def _forecast_date() -> Column:
    return F.col("ticket_date").alias("forecast_date")


def _build_calendar_slots(
    spark: SparkSession, first: date, last: date, types: tuple[str, ...]
) -> DataFrame:
    calendar = replace(CALENDAR, first_day=first, last_day=last, categories=types)
    return calendar.slots(spark).withColumnRenamed(calendar.day, "ticket_date")


def _build_current_year_actuals(
    history: DataFrame, today: date, types: tuple[str, ...]
) -> DataFrame:
    """Left-join the ticket history onto a date spine starting on January 1 of the current year."""
    end_date = max(CALENDAR.last_day, today)
    date_spine = _build_calendar_slots(
        history.sparkSession, date(today.year, 1, 1), end_date, types
    )
    return date_spine.join(history, ["ticket_date", "ticket_type"], "left")


def _build_forecast_report(actuals: DataFrame, forecasts: DataFrame) -> DataFrame:
    combined = actual_vs_forecast(actuals, forecasts).withColumnRenamed(
        "ticket_date", "report_date"
    )
    keys = ["row_kind", "report_date", "ticket_type"]
    return combined.select(*keys, "qty", *_FORECAST_COLUMNS).orderBy(*keys)
