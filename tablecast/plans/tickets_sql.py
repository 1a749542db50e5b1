"""DuckDB reference queries for :mod:`tablecast.plans.tickets`."""

from tablecast.plans.cinema_sql import (
    ACTUALS_CTE,
    CALENDAR_CTE,
    POSTINGS_CTE,
    is_holiday,
)

_ENRICHED_CTES = f"""
{CALENDAR_CTE},
enriched AS (
    SELECT posting_id, cinema_id, qty, total_amount, calendar.*
    FROM ticket_sales RIGHT JOIN calendar
      ON ticket_date = date_value AND ticket_sales.ticket_type = calendar.ticket_type
)"""

TICKET_SALES_ENRICHED = f"WITH {_ENRICHED_CTES} SELECT * FROM enriched"

TICKET_TIME_SPLIT = f"""
WITH {CALENDAR_CTE}, {POSTINGS_CTE}
SELECT calendar.ticket_type,
       date_value::TIMESTAMP AS ml_date_point,
       CASE WHEN date_value <= DATE '2024-06-01' THEN 'training' ELSE 'predicting' END AS split,
       sum(qty)::BIGINT AS qty,
       calendar.* EXCLUDE (date_value, ticket_type)
FROM calendar LEFT JOIN postings
  ON ticket_date = date_value AND postings.ticket_type = calendar.ticket_type
WHERE date_value <= DATE '2024-08-30'
GROUP BY ALL
"""

TICKET_SPLIT_AUDIT = f"""
WITH {_ENRICHED_CTES},
sets (set_name, first_day, last_day) AS (
    VALUES ('enriched', DATE '2020-01-01', DATE '2024-12-29'),
           ('training', DATE '2020-01-01', DATE '2024-06-01'),
           ('predicting', DATE '2024-06-02', DATE '2024-08-30')
)
SELECT set_name, ticket_type,
       count(*) AS row_count,
       count(DISTINCT posting_id) AS posting_count,
       count(DISTINCT date_value) AS day_count,
       count(DISTINCT date_value) FILTER (qty IS NOT NULL) AS days_with_qty,
       max(date_value)::TIMESTAMP AS last_point
FROM enriched JOIN sets ON date_value BETWEEN first_day AND last_day
GROUP BY ALL
"""

CINEMA_DAILY_SERIES = f"""
WITH {CALENDAR_CTE}, {POSTINGS_CTE},
grid AS (
    SELECT unnest((SELECT list(DISTINCT cinema_id) FROM postings WHERE cinema_id IS NOT NULL))
               AS cinema_id,
           ticket_type, date_value, date_value AS ticket_date, is_school_holiday_week
    FROM calendar
)
SELECT cinema_id, ticket_type, date_value, is_school_holiday_week,
       count(posting_id) AS posting_count,
       sum(qty)::BIGINT AS qty,
       sum(total_amount)::DECIMAL(20, 2) AS total_amount
FROM grid LEFT JOIN postings USING (cinema_id, ticket_type, ticket_date)
GROUP BY ALL
"""

SERIES_GAP_REPORT = f"""
WITH {ACTUALS_CTE},
steps AS (
    SELECT *, lead(ticket_date) OVER (PARTITION BY cinema_id, ticket_type ORDER BY ticket_date)
                  AS next_date
    FROM actuals
)
SELECT cinema_id, ticket_type, ticket_date + 1 AS gap_start, next_date - 1 AS gap_end,
       (next_date - ticket_date - 1)::INT AS gap_days
FROM steps
WHERE next_date > ticket_date + 1
"""

HOLIDAY_WEEKEND_PROFILE = f"""
WITH {ACTUALS_CTE},
profile AS (
    SELECT cinema_id, ticket_type,
           {is_holiday("ticket_date")} AS is_holiday,
           isodow(ticket_date) >= 6 AS is_weekend,
           count(*) AS day_count, avg(qty) AS mean_qty
    FROM actuals
    GROUP BY ALL
),
plain AS (SELECT * FROM profile WHERE NOT is_holiday AND NOT is_weekend)
SELECT profile.*, profile.mean_qty / nullif(plain.mean_qty, 0) AS lift
FROM profile LEFT JOIN plain USING (cinema_id, ticket_type)
"""

MONTHLY_YEAR_OVER_YEAR = f"""
WITH {POSTINGS_CTE},
months AS (
    SELECT cinema_id, date_trunc('month', ticket_date)::DATE AS month_start,
           sum(total_amount)::DECIMAL(20, 2) AS total_amount,
           count(DISTINCT ticket_date) AS trading_days,
           sum(total_amount)::DOUBLE / count(DISTINCT ticket_date) AS daily_average
    FROM postings
    WHERE cinema_id IS NOT NULL AND ticket_date IS NOT NULL AND total_amount IS NOT NULL
    GROUP BY 1, 2
)
SELECT months.*, earlier.daily_average AS prior_average,
       months.daily_average / nullif(earlier.daily_average, 0) AS ratio
FROM months LEFT JOIN months AS earlier
  ON earlier.cinema_id = months.cinema_id
 AND earlier.month_start + INTERVAL 12 MONTH = months.month_start
"""

FEBRUARY_AVERAGE_COMPARISON = f"""
WITH {POSTINGS_CTE}
SELECT count(total_amount) FILTER (year(ticket_date) = 2023) AS postings_2023,
       count(total_amount) FILTER (year(ticket_date) = 2024) AS postings_2024,
       avg(total_amount) FILTER (year(ticket_date) = 2023) AS average_2023,
       avg(total_amount) FILTER (year(ticket_date) = 2024) AS average_2024,
       average_2024 - average_2023 AS difference
FROM postings
WHERE month(ticket_date) = 2
"""
