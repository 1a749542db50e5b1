"""DuckDB reference queries for the closed-form results of :mod:`tablecast.plans.forecasts`."""

from tablecast.plans.cinema_sql import ACTUALS_CTE

SEASONAL_NAIVE_BACKTEST = f"""
WITH {ACTUALS_CTE},
latest AS (
    SELECT cinema_id, ticket_type, isodow(ticket_date) AS weekday, arg_max(qty, ticket_date) AS p
    FROM actuals
    WHERE ticket_date <= DATE '2024-06-01'
    GROUP BY ALL
),
tested AS (
    SELECT cinema_id, ticket_type, isodow(ticket_date) AS weekday, qty::DOUBLE AS y
    FROM actuals
    WHERE ticket_date > DATE '2024-06-01'
)
SELECT cinema_id, ticket_type, count(*) AS points,
       avg(abs(y - p)) AS mae,
       sqrt(avg((y - p) * (y - p))) AS rmse,
       avg(abs(y - p) / abs(y)) FILTER (y <> 0) AS mape,
       avg(CASE WHEN y = 0 AND p = 0 THEN 0 ELSE 2 * abs(y - p) / (abs(y) + abs(p)) END) AS smape
FROM tested JOIN latest USING (cinema_id, ticket_type, weekday)
GROUP BY ALL
"""

TREND_AND_WEEKDAY_FORECAST = f"""
WITH {ACTUALS_CTE},
days AS (
    SELECT *, ticket_date - DATE '2020-01-01' AS t, isodow(ticket_date) AS weekday FROM actuals
),
weekdays AS (
    SELECT cinema_id, ticket_type, weekday, count(*) AS m, avg(t) AS c, avg(qty) AS mean_qty
    FROM days
    GROUP BY ALL
),
centred AS (
    SELECT *, sum((t - c) * (qty - mean_qty)) OVER series / sum((t - c) ** 2) OVER series AS slope
    FROM days JOIN weekdays USING (cinema_id, ticket_type, weekday)
    WINDOW series AS (PARTITION BY cinema_id, ticket_type)
),
fits AS (
    SELECT cinema_id, ticket_type, max(ticket_date) AS last_date, any_value(slope) AS b,
           sum((t - c) ** 2) AS s,
           sqrt(sum((qty - mean_qty - slope * (t - c)) ** 2)
                / (count(*) - count(DISTINCT weekday) - 1)) AS sigma
    FROM centred
    GROUP BY ALL
    HAVING count(*) >= 28
),
future AS (
    SELECT *, forecast_date - DATE '2020-01-01' AS t, isodow(forecast_date) AS weekday
    FROM (SELECT *, last_date + unnest(range(1, 61))::INT AS forecast_date FROM fits)
),
predicted AS (
    SELECT *, mean_qty + b * (t - c) AS forecast,
           1.959963984540054 * sigma * sqrt(1 + 1 / m + (t - c) ** 2 / s) AS margin
    FROM future LEFT JOIN weekdays USING (cinema_id, ticket_type, weekday)
)
SELECT cinema_id, ticket_type, forecast_date, forecast,
       forecast - margin AS lower_bound, forecast + margin AS upper_bound
FROM predicted
"""
