"""DuckDB CTEs for the calendar and daily series, shared by the ticket jobs' reference queries."""


def is_holiday(date_expr: str) -> str:
    """Return a SQL predicate that checks whether ``date_expr`` falls in a school holiday week."""
    week_ranges = [(8, 9), (14, 17), (22, 23), (31, 36), (44, 45), (51, 53)]
    conditions = [
        f"weekofyear({date_expr}) BETWEEN {start} AND {end}"
        for start, end in week_ranges
    ]
    return f"({' OR '.join(conditions)})"


POSTINGS_CTE = "postings AS (SELECT DISTINCT * FROM ticket_sales)"

CALENDAR_CTE = f"""
calendar AS (
    SELECT date_value,
           year(date_value)::INT AS year,
           month(date_value)::INT AS month,
           strftime(date_value, '%b') AS month_name,
           day(date_value)::INT AS day_of_month,
           isodow(date_value)::VARCHAR AS day_of_week,
           strftime(date_value, '%a') AS day_name,
           weekofyear(date_value)::INT AS week_of_year,
           dayofyear(date_value)::INT AS day_of_year,
           {is_holiday("date_value")}::INT AS is_school_holiday_week,
           unnest(['Adult', 'Child', 'Senior']) AS ticket_type
    FROM (SELECT DATE '2020-01-01' + range::INT AS date_value FROM range(1825))
)"""

ACTUALS_CTE = f"""
{POSTINGS_CTE},
actuals AS (
    SELECT cinema_id, ticket_type, ticket_date, sum(qty)::BIGINT AS qty
    FROM postings
    WHERE cinema_id IS NOT NULL AND qty IS NOT NULL
      AND ticket_type IN ('Adult', 'Child', 'Senior')
      AND ticket_date BETWEEN DATE '2020-01-01' AND DATE '2024-06-30'
    GROUP BY ALL
)"""
