"""DuckDB reference queries for :mod:`tablecast.plans.ticket_loads`."""

from tablecast.plans.cinema_sql import POSTINGS_CTE

# Rounding half away from zero depends only on the first digit that is dropped.
TICKET_UPLOAD_TYPED_LOAD = r"""
WITH lines AS (
    SELECT DISTINCT line_id, cinema_id, raw_line,
           [nullif(trim(part, ' '), '') FOR part IN string_split(raw_line, ',')] AS parts
    FROM ticket_uploads
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(parts[1], '\d{4}-\d\d-\d\d') AND parts[1] >= '0001'
                THEN try_cast(parts[1] AS DATE) END AS day,
           CASE WHEN regexp_full_match(parts[3], '-?\d+(\.\d+)?')
                THEN try_cast(round(try_cast(
                    regexp_extract(parts[3], '-?\d+(\.\d)?') AS DECIMAL(30, 1)
                )) AS BIGINT) END AS quantity,
           CASE WHEN regexp_full_match(parts[4], '-?\d+(\.\d+)?')
                THEN try_cast(round(try_cast(
                    regexp_extract(parts[4], '-?\d+(\.\d{1,3})?') AS DECIMAL(30, 3)
                ), 2) AS DECIMAL(10, 2)) END AS amount
    FROM lines
)
SELECT line_id, cinema_id,
       CASE WHEN coalesce(trim(raw_line, ' '), '') = '' OR parts[1] = 'ticket_date' THEN 'skipped'
            WHEN len(parts) <> 4 THEN 'bad_fields'
            WHEN day IS NULL THEN 'bad_date'
            WHEN parts[2] IS NULL THEN 'bad_type'
            WHEN parts[3] IS NOT NULL AND quantity IS NULL THEN 'bad_qty'
            WHEN parts[4] IS NOT NULL AND amount IS NULL THEN 'bad_amount'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN day END AS ticket_date,
       CASE WHEN status = 'ok' THEN parts[2] END AS ticket_type,
       CASE WHEN status = 'ok' THEN quantity END AS qty,
       CASE WHEN status = 'ok' THEN amount END AS total_amount
FROM typed
"""

TICKET_APPEND_WITH_DEFAULTS = """
SELECT * EXCLUDE (loaded_at),
       CASE WHEN loaded_at < TIMESTAMP '2024-06-01' THEN loaded_at
            ELSE TIMESTAMP '2024-09-01' END AS recorded_at
FROM ticket_sales
"""

TICKET_QTY_UPDATE_WHERE = """
WITH priced AS (
    SELECT *,
           CASE ticket_type WHEN 'Adult' THEN 1095 WHEN 'Child' THEN 695 WHEN 'Senior' THEN 800 END
               AS pence,
           coalesce(qty IS NULL AND total_amount >= 0 AND pence IS NOT NULL, false) AS estimated
    FROM ticket_sales
)
SELECT posting_id, cinema_id, ticket_date, ticket_type,
       CASE WHEN estimated THEN ((total_amount * 200)::BIGINT + pence) // (2 * pence)
            ELSE qty END AS qty,
       total_amount, estimated
FROM priced
"""

TICKET_SALES_SORTED_EXPORT = f"""
WITH {POSTINGS_CTE}
SELECT * EXCLUDE (loaded_at),
       row_number() OVER (ORDER BY ticket_date NULLS LAST, ticket_type NULLS LAST, posting_id) - 1
           AS row_pos
FROM postings
"""
