"""Tests for the forecast jobs: exact output rows and accuracy on holdout data."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tablecast.operators.forecast import ForecastModel, SeriesError
from tablecast.plans import forecasts
from tablecast.plans.cinema import BUSINESS_DATE, HOLIDAY_FEATURE
from tablecast.plans.cinema_sql import ACTUALS_CTE, is_holiday
from tablecast.sources.inputs import read_input
from tablecast.sources.store import Store
from tests.helpers import assert_tables_equal, run_duckdb, to_sorted_tuples

SERIES_CTES = f"""
WITH {ACTUALS_CTE},
trained AS (
    SELECT cinema_id, ticket_type, count(*) AS days, avg(qty) AS train_mean
    FROM actuals WHERE ticket_date <= DATE '2024-06-01' GROUP BY ALL HAVING days >= 28
),
held_out AS (
    SELECT * FROM actuals JOIN trained USING (cinema_id, ticket_type)
    WHERE ticket_date > DATE '2024-06-01'
),
chain AS (
    SELECT ticket_type, ticket_date AS report_date, sum(qty)::BIGINT AS qty FROM postings
    WHERE qty IS NOT NULL AND ticket_type IN ('Adult', 'Child', 'Senior')
      AND ticket_date BETWEEN DATE '2020-01-01' AND DATE '2024-06-30'
    GROUP BY ALL
)
"""
IS_VALID_INTERVAL = (
    "coalesce(isfinite(lower_bound + upper_bound) "
    "AND forecast BETWEEN lower_bound AND upper_bound, false)"
)


class ResultChecker:
    """Query a job's output as the view ``result``, alongside reference series computed in DuckDB."""

    def __init__(self, rows, data_dir):
        self.result = rows.toArrow()
        self.data_dir = data_dir

    def rows(self, sql):
        return to_sorted_tuples(
            run_duckdb(self.data_dir, SERIES_CTES + sql, result=self.result)
        )

    def row(self, sql):
        (single_row,) = self.rows(sql)
        return single_row


@pytest.fixture
def run(spark, sample_data):
    return lambda job, **options: ResultChecker(
        job(spark, sample_data, **options), sample_data
    )


def weekend_exceeds_weekday_sql(value_col, date_col):
    return f"avg({value_col}) FILTER (isodow({date_col}) > 5) > avg({value_col}) FILTER (isodow({date_col}) <= 5)"


def test_cinema_forecasts_halve_mean_baseline_error(run, store, store_dir):
    checker = run(forecasts.cinema_forecast_batch, store_dir=store_dir)
    assert (
        checker.rows(
            f"""SELECT cinema_id, ticket_type, count(*), count(DISTINCT forecast_date),
                   min(forecast_date), max(forecast_date), bool_and({IS_VALID_INTERVAL})
            FROM result GROUP BY ALL"""
        )
        == checker.rows(
            """SELECT cinema_id, ticket_type, 90, 90, DATE '2024-06-02', DATE '2024-08-30', true
           FROM trained"""
        )
    )
    assert checker.rows(
        "SELECT cinema_id, ticket_type, forecast_date, qty FROM result WHERE qty IS NOT NULL"
    ) == checker.rows("SELECT cinema_id, ticket_type, ticket_date, qty FROM held_out")
    relative_mae, coverage = checker.row(
        """SELECT sum(abs(qty - forecast)) / sum(abs(qty - train_mean)),
                  avg((qty BETWEEN lower_bound AND upper_bound)::INT)
           FROM result JOIN trained USING (cinema_id, ticket_type)"""
    )
    assert relative_mae <= 0.5 and coverage >= 0.8
    assert store.forecasts.names() == ["cinema_tickets"]
    skipped_rows = store.table("cinema_tickets_skipped").read().collect()
    assert skipped_rows and all(
        row.train_points < 28 and row.reason for row in skipped_rows
    )


def test_prediction_intervals_are_nested_and_calibrated(run):
    checker = run(forecasts.forecast_interval_levels)
    assert checker.rows(
        "SELECT cinema_id, ticket_type, forecast_date, qty FROM result"
    ) == checker.rows("SELECT cinema_id, ticket_type, ticket_date, qty FROM held_out")
    is_nested, coverage_25, coverage_95 = checker.row(
        """SELECT bool_and(lower_95 <= lower_25 AND upper_25 <= upper_95
                           AND forecast BETWEEN lower_25 AND upper_25),
                  avg((qty BETWEEN lower_25 AND upper_25)::INT),
                  avg((qty BETWEEN lower_95 AND upper_95)::INT)
           FROM result"""
    )
    assert is_nested and 0.18 <= coverage_25 <= 0.35 and 0.88 <= coverage_95 <= 0.99


def test_horizon_starts_after_series_end_and_preserves_level_and_seasonality(run):
    checker = run(forecasts.cinema_forecast_horizon)
    assert (
        checker.rows(
            f"""SELECT cinema_id, ticket_type, forecast_date - step, count(*), sum(DISTINCT step)::INT,
                   bool_and({IS_VALID_INTERVAL})
            FROM result GROUP BY ALL"""
        )
        == checker.rows(
            """SELECT cinema_id, ticket_type, max(ticket_date), 60, 1830, true
           FROM actuals GROUP BY 1, 2 HAVING count(*) >= 28"""
        )
    )
    level_match_rate, seasonality_match_rate = checker.row(
        f"""SELECT avg((ahead.level / past.level BETWEEN 0.5 AND 1.5)::INT),
                   avg((ahead.busier = past.busier)::INT)
            FROM (SELECT cinema_id, ticket_type, avg(forecast) AS level,
                         {weekend_exceeds_weekday_sql("forecast", "forecast_date")} AS busier
                  FROM result GROUP BY ALL) AS ahead
            JOIN (SELECT cinema_id, ticket_type, list_avg(arg_max(qty, ticket_date, 365)) AS level,
                         {weekend_exceeds_weekday_sql("qty", "ticket_date")} AS busier
                  FROM actuals GROUP BY ALL) AS past USING (cinema_id, ticket_type)"""
    )
    assert level_match_rate >= 0.8 and seasonality_match_rate >= 0.8


def test_backtest_matches_reference_and_model_beats_baseline(run):
    checker = run(forecasts.forecast_backtest_metrics)
    expected_sql = f"""{SERIES_CTES},
        cut AS (
            SELECT *, count(*) FILTER (ticket_date <= cutoff) OVER same AS days,
                   avg(qty) FILTER (ticket_date <= cutoff) OVER same AS train_mean
            FROM (SELECT *, unnest(['2024-04-01', '2024-05-01', '2024-05-31'])::DATE AS cutoff
                  FROM actuals)
            WINDOW same AS (PARTITION BY cinema_id, ticket_type, cutoff)
        )
        SELECT cinema_id, ticket_type, cutoff, count(*) AS points,
               avg(abs(qty - train_mean)) AS baseline_mae
        FROM cut WHERE days >= 28 AND ticket_date - cutoff BETWEEN 1 AND 30 GROUP BY ALL"""
    assert_tables_equal(
        checker.result.select(range(5)), run_duckdb(checker.data_dir, expected_sql)
    )
    mae_at_most_rmse, relative_mae, coverage = checker.row(
        """SELECT bool_and(mae <= rmse), sum(mae * points) / sum(baseline_mae * points),
                  sum(coverage * points) / sum(points)
           FROM result"""
    )
    assert mae_at_most_rmse and relative_mae <= 0.5 and coverage >= 0.8


def test_most_forecasts_beat_seasonal_naive_baseline(run):
    checker = run(forecasts.forecast_against_naive)
    assert checker.rows(
        "SELECT cinema_id, ticket_type, points FROM result"
    ) == checker.rows(
        "SELECT cinema_id, ticket_type, count(*) FROM held_out GROUP BY ALL"
    )
    (win_rate,) = checker.row(
        "SELECT avg((skill > 0 AND mae < naive_mae)::INT) FROM result"
    )
    assert win_rate >= 0.9


def test_importance_sums_to_one_and_ranks_calendar_features_first(run):
    checker = run(forecasts.forecast_feature_importance)
    assert (
        checker.rows(
            """SELECT cinema_id, ticket_type, list(feature ORDER BY feature), round(sum(score), 9),
                  list(feature_rank ORDER BY score DESC, feature), min(score) >= 0
           FROM result GROUP BY ALL"""
        )
        == checker.rows(
            """SELECT cinema_id, ticket_type, ['holiday', 'season', 'trend', 'weekday'], 1::DOUBLE,
                  [1, 2, 3, 4], true
           FROM trained"""
        )
    )
    (top_rank_rate,) = checker.row(
        """SELECT avg((feature IN ('weekday', 'holiday'))::INT)
           FROM result JOIN trained USING (cinema_id, ticket_type)
           WHERE feature_rank = 1 AND days >= 365"""
    )
    assert top_rank_rate is None or top_rank_rate >= 0.8


def test_holiday_and_weekday_rank_highest_for_child_tickets(spark, medium_data):
    importance_df = forecasts.ticket_type_feature_importance(spark, medium_data)
    child_rows = (
        importance_df.where("ticket_type = 'Child'").orderBy("feature_rank").collect()
    )
    assert len(child_rows) == 9
    assert child_rows[0].feature == "is_school_holiday_week"
    assert [row.feature for row in child_rows[1:3]] == ["day_name", "day_of_week"]
    assert child_rows[1].score == child_rows[2].score


def test_weekly_totals_are_forecast_in_weekly_steps(run, store, store_dir):
    checker = run(forecasts.weekly_ticket_forecast, store_dir=store_dir)
    weekly_ctes = """,
        weeks AS (
            SELECT cinema_id, ticket_type, date_trunc('week', ticket_date)::TIMESTAMP AS week_start,
                   sum(qty)::BIGINT AS qty
            FROM actuals WHERE ticket_date >= '2020-01-06' GROUP BY ALL
        ),
        learnt AS (
            SELECT cinema_id, ticket_type, max(week_start) AS last_week, avg(qty) AS train_mean
            FROM weeks WHERE week_start <= '2024-05-20' GROUP BY ALL HAVING count(*) >= 12
        )"""
    assert checker.rows(
        "SELECT cinema_id, ticket_type, step, week_start, qty FROM result"
    ) == checker.rows(
        f"""{weekly_ctes} SELECT cinema_id, ticket_type, step, week_start, qty
            FROM (SELECT *, last_week + to_weeks(step::INT) AS week_start
                  FROM learnt, range(1, 14) AS steps(step))
            LEFT JOIN weeks USING (cinema_id, ticket_type, week_start)"""
    )
    intervals_valid, relative_mae, coverage = checker.row(f"""{weekly_ctes}
            SELECT bool_and({IS_VALID_INTERVAL}), sum(abs(qty - forecast)) / sum(abs(qty - train_mean)),
                   avg((qty BETWEEN lower_bound AND upper_bound)::INT)
            FROM result JOIN learnt USING (cinema_id, ticket_type)""")
    assert intervals_valid and relative_mae <= 0.75 and coverage >= 0.8
    metrics_df = ForecastModel.load(store.forecasts, "weekly_tickets").metrics()
    assert metrics_df.where("mae >= 0").count() * 13 == checker.result.num_rows


def test_predicts_revenue_from_ticket_counts(run):
    checker = run(forecasts.takings_forecast_given_tickets)
    daily_ctes = """,
        days AS (
            SELECT cinema_id, ticket_type, ticket_date AS forecast_date, sum(qty)::BIGINT AS qty,
                   sum(total_amount) AS total_amount
            FROM postings SEMI JOIN actuals USING (cinema_id, ticket_type, ticket_date)
            WHERE qty IS NOT NULL AND total_amount IS NOT NULL GROUP BY ALL
        ),
        learnt AS (
            SELECT cinema_id, ticket_type, avg(total_amount) AS train_mean FROM days
            WHERE forecast_date <= '2024-06-01' GROUP BY ALL HAVING count(*) >= 28
        )"""
    input_cols = "cinema_id, ticket_type, forecast_date, qty, total_amount"
    assert checker.rows(
        f"SELECT {input_cols}, {IS_VALID_INTERVAL} FROM result"
    ) == checker.rows(
        f"""{daily_ctes} SELECT {input_cols}, qty IS NOT NULL
            FROM (SELECT *, DATE '2024-06-02' + range::INT AS forecast_date FROM learnt, range(29))
            LEFT JOIN days USING (cinema_id, ticket_type, forecast_date)"""
    )
    relative_mae, coverage = checker.row(
        f"""{daily_ctes} SELECT sum(abs(total_amount - forecast)) / sum(abs(total_amount - train_mean)),
                   avg((total_amount BETWEEN lower_bound AND upper_bound)::INT)
            FROM result JOIN learnt USING (cinema_id, ticket_type)"""
    )
    assert relative_mae <= 0.15 and coverage >= 0.7


def test_senior_report_unions_actuals_and_forecast(run, store, store_dir):
    checker = run(forecasts.senior_forecast_report, store_dir=store_dir)
    assert (
        checker.rows(
            f"""SELECT row_kind, min(report_date), max(report_date), count(*), sum({IS_VALID_INTERVAL})::INT
            FROM result GROUP BY ALL"""
        )
        == [
            ("Actual", date(2024, 1, 1), date(2024, 12, 29), 364, 0),
            ("Forecast", date(2024, 7, 1), date(2024, 8, 29), 60, 60),
        ]
    )
    senior_source_sql = "chain WHERE ticket_type = 'Senior'"
    assert checker.rows(
        "SELECT report_date, qty FROM result WHERE qty IS NOT NULL"
    ) == checker.rows(
        f"SELECT report_date, qty FROM {senior_source_sql} AND year(report_date) = 2024"
    )
    forecast_mean, forecast_peaks_on_weekends = checker.row(
        f"SELECT avg(forecast), {weekend_exceeds_weekday_sql('forecast', 'report_date')} FROM result"
    )
    recent_mean, history_peaks_on_weekends = checker.row(
        f"""SELECT list_avg(arg_max(qty, report_date, 56)),
                   {weekend_exceeds_weekday_sql("qty", "report_date")}
            FROM {senior_source_sql}"""
    )
    assert (
        0.6 <= forecast_mean / recent_mean <= 1.4
        and forecast_peaks_on_weekends == history_peaks_on_weekends
    )
    assert store.table("senior_forecast_metrics").read().count() == 3


def test_senior_metrics_have_one_row_per_metric(run):
    checker = run(forecasts.senior_forecast_metrics)
    metric_means = dict(checker.rows("SELECT metric, mean_value FROM result"))
    assert set(metric_means) == {
        "baseline_mae",
        "mae",
        "rmse",
        "mape",
        "smape",
        "coverage",
    }
    assert metric_means["mae"] < metric_means["baseline_mae"]


def test_ticket_type_report_beats_mean_baseline(run):
    checker = run(forecasts.ticket_type_forecast_report)
    counts = checker.rows(
        f"SELECT row_kind, count(*), sum({IS_VALID_INTERVAL})::INT FROM result GROUP BY 1"
    )
    assert counts == [
        ("Actual", 3 * 364, 0),
        ("Forecast", 3 * 90, 3 * 90),
    ]
    assert checker.rows(
        "SELECT ticket_type, report_date, qty FROM result WHERE qty IS NOT NULL"
    ) == (checker.rows("SELECT * FROM chain WHERE year(report_date) = 2024"))
    (relative_mae,) = checker.row(
        """SELECT sum(abs(chain.qty - forecast)) / sum(abs(chain.qty - train_mean))
           FROM result JOIN chain USING (ticket_type, report_date)
           JOIN (SELECT ticket_type, avg(qty) AS train_mean FROM chain
                 WHERE report_date <= DATE '2024-06-01' GROUP BY ALL) USING (ticket_type)
           WHERE row_kind = 'Forecast'"""
    )
    assert relative_mae <= 0.6


def test_single_ticket_type_report_replaces_stored_models(
    spark, small_data, store, store_dir
):
    full_report_df = forecasts.ticket_type_forecast_report(
        spark, small_data, store_dir=store_dir
    )
    senior_report_df = forecasts.ticket_type_forecast_report(
        spark, small_data, store_dir=store_dir, ticket_type="Senior"
    )
    assert_tables_equal(
        senior_report_df, full_report_df.where("ticket_type = 'Senior'")
    )
    assert store.forecasts.find("chain_tickets").version_name == "v2"


@pytest.mark.parametrize("inputs", ["small_data", "awkward_data"])
def test_reports_status_for_every_series_with_postings(spark, request, inputs):
    data_dir = request.getfixturevalue(inputs)
    checker = ResultChecker(forecasts.forecast_series_status(spark, data_dir), data_dir)
    assert (
        checker.rows("""SELECT * EXCLUDE (train_rmse, reason),
                  coalesce(isfinite(train_rmse) AND train_rmse >= 0, false), reason IS NULL
           FROM result""")
        == checker.rows(
            """SELECT cinema_id, ticket_type, count(DISTINCT day) AS n, min(day), max(day),
                  CASE WHEN n >= 28 THEN 'fitted' ELSE 'skipped' END, n >= 28, n >= 28
           FROM (SELECT *, CASE WHEN qty IS NOT NULL
                                 AND ticket_date BETWEEN DATE '2020-01-01' AND DATE '2024-06-01'
                                THEN ticket_date END AS day FROM postings)
           WHERE cinema_id IS NOT NULL AND ticket_type IS NOT NULL GROUP BY 1, 2"""
        )
    )


def test_short_series_fails_job_in_abort_mode(spark, awkward_data, store, store_dir):
    with pytest.raises(SeriesError, match="'cinema_id': 1, 'ticket_type': 'Adult'"):
        forecasts.forecast_series_status(
            spark, awkward_data, store_dir=store_dir, on_error="abort"
        )
    assert store.forecasts.names() == []


def test_late_postings_refit_only_affected_series(
    spark, run, sample_data, store, store_dir
):
    checker = run(forecasts.forecast_refit_late_postings, store_dir=store_dir)
    assert checker.rows(
        "SELECT * EXCLUDE (forecast_before, forecast_after) FROM result"
    ) == checker.rows(
        """SELECT cinema_id, ticket_type, count(DISTINCT ticket_date) AS n, sum(qty)::BIGINT,
                  count(*) FILTER (loaded_at >= TIMESTAMP '2024-07-15') AS late, late > 0
           FROM postings SEMI JOIN actuals USING (cinema_id, ticket_type, ticket_date)
           WHERE qty IS NOT NULL GROUP BY 1, 2 HAVING n >= 28"""
    )
    other_series_unchanged, in_range_rate = checker.row(
        """SELECT bool_and(refitted OR forecast_before = forecast_after),
                  avg((forecast_after / 60 / (train_qty / train_points) BETWEEN 0.5 AND 2)::INT)
           FROM result"""
    )
    assert other_series_unchanged and in_range_rate >= 0.8

    postings_df = read_input(spark, sample_data, "ticket_sales")
    versions = store.forecasts.version_names(forecasts.CURRENT_MODELS)
    rerun_checker = run(forecasts.forecast_refit_late_postings, store_dir=store_dir)
    assert_tables_equal(rerun_checker.result, checker.result)
    incremental_model = forecasts.refresh_cinema_models(
        store, postings_df, BUSINESS_DATE
    )
    full_refit_model = forecasts.refresh_cinema_models(
        Store(spark), postings_df, BUSINESS_DATE
    )
    assert store.forecasts.version_names(forecasts.CURRENT_MODELS) == versions
    assert to_sorted_tuples(incremental_model.table) == to_sorted_tuples(
        full_refit_model.table
    )


@pytest.mark.parametrize(
    "job, rows",
    [
        (forecasts.senior_forecast_report, 364),
        (forecasts.cinema_forecast_batch, 0),
        (forecasts.forecast_refit_late_postings, 0),
        (forecasts.pooled_calendar_forecast, 0),
    ],
)
def test_empty_input_produces_no_forecasts(spark, empty_data, job, rows):
    assert job(spark, empty_data).count() == rows


def test_weekly_outlook_sums_stored_forecasts(spark, small_data, store, store_dir):
    outlook_df = forecasts.sql_weekly_outlook(spark, small_data, store_dir=store_dir)
    model = ForecastModel.load(store.forecasts, forecasts.CURRENT_MODELS)
    daily_forecasts = model.forecast(60, features=HOLIDAY_FEATURE).toArrow()
    expected_sql = """SELECT cinema_id, date_trunc('week', ticket_date)::DATE AS week_start,
                       count(*) AS series_days, sum(forecast) AS expected_qty
                FROM days WHERE ticket_date >= DATE '2024-07-01' GROUP BY ALL"""
    assert not outlook_df.isEmpty()
    assert_tables_equal(
        outlook_df, run_duckdb(small_data, expected_sql, days=daily_forecasts)
    )


def test_advancing_business_date_refits_series_with_new_sales(spark, small_data, store):
    postings_df = read_input(spark, small_data, "ticket_sales")
    forecasts.refresh_cinema_models(store, postings_df, date(2024, 6, 30))
    model = forecasts.refresh_cinema_models(store, postings_df, date(2024, 7, 1))
    assert model.table.agg(F.max("last_date")).first()[0] == date(2024, 6, 30)


@pytest.mark.parametrize("inputs", ["small_data", "awkward_data"])
def test_pooled_forecast_matches_iterative_proportional_fitting(spark, request, inputs):
    data_dir = request.getfixturevalue(inputs)
    checker = ResultChecker(
        forecasts.pooled_calendar_forecast(spark, data_dir), data_dir
    )

    def query_with_day_class(date_col, columns, source):
        sql = f"""{SERIES_CTES} SELECT cinema_id || ticket_type AS series, {columns},
                  ticket_type || isodow({date_col}) || {is_holiday(date_col)} AS day_class FROM {source}"""
        return run_duckdb(data_dir, sql, result=checker.result).to_pandas()

    history_pdf = query_with_day_class(
        "ticket_date",
        "greatest(qty, 0) AS y",
        "actuals WHERE ticket_date < '2024-06-02'",
    )
    history_pdf["factor"] = 1.0
    for _ in range(200):
        levels = (
            history_pdf.groupby("series").y.sum()
            / history_pdf.groupby("series").factor.sum()
        ).fillna(0)
        history_pdf["level"] = history_pdf.series.map(levels)
        by_class = history_pdf.groupby("day_class")
        factors = (by_class.y.sum() / by_class["level"].sum()).fillna(0)
        history_pdf["factor"] = history_pdf.day_class.map(factors)

    forecast_pdf = query_with_day_class("forecast_date", "forecast", "result")
    expected = forecast_pdf.series.map(levels) * forecast_pdf.day_class.map(factors)
    assert len(forecast_pdf) == 90 * len(levels)
    assert list(forecast_pdf.forecast.isna()) == list(expected.isna())
    if inputs == "small_data":
        assert list(forecast_pdf.forecast) == pytest.approx(
            list(expected), rel=1e-6, nan_ok=True
        )
