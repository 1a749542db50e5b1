"""DuckDB reference query for the result of :mod:`tablecast.plans.publishing`."""

from tablecast.plans.cinema_sql import POSTINGS_CTE, is_holiday

PUBLISHED_POSTINGS = f"""
WITH {POSTINGS_CTE},
monthly AS (SELECT *, date_trunc('month', ticket_date)::DATE AS month_start FROM postings)
SELECT * EXCLUDE (loaded_at),
       CASE WHEN max(loaded_at) OVER (PARTITION BY month_start) >= '2024-07-01' THEN 'reload'
            WHEN loaded_at >= '2024-01-01' THEN 'append' ELSE 'create' END AS written_by,
       CASE WHEN ticket_date BETWEEN '2020-01-01' AND '2024-12-29'
            THEN {is_holiday("ticket_date")}::INT END AS is_school_holiday_week,
       ticket_date <= DATE '2024-06-01' AS is_training
FROM monthly
"""
