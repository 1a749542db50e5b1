"""DuckDB reference queries for :mod:`tablecast.plans.streams`, after all input is processed."""

from tablecast.plans.cinema_sql import POSTINGS_CTE
from tablecast.plans.clients_sql import MERGED_CTE, encode_categories_sql
from tablecast.plans.reviews_sql import ENRICH_REVIEWS

DAILY_TICKET_TOTALS = f"""
WITH {POSTINGS_CTE}
SELECT cinema_id, ticket_type, ticket_date, count(*) AS posting_count,
       count(*) FILTER (loaded_at::DATE - ticket_date >= 2) AS late_count,
       sum(qty)::BIGINT AS qty, sum(total_amount)::DECIMAL(20, 2) AS total_amount
FROM postings
WHERE cinema_id IS NOT NULL AND ticket_type IN ('Adult', 'Child', 'Senior')
  AND ticket_date BETWEEN DATE '2020-01-01' AND DATE '2024-12-29'
GROUP BY ALL
"""

ENRICHED_REVIEWS = f"SELECT * EXCLUDE (review) FROM ({ENRICH_REVIEWS})"

CURRENT_CLIENTS = f"""
WITH {MERGED_CTE} SELECT merged.*, change_id, changed_at FROM merged LEFT JOIN latest USING (id)
"""

FEATURE_CHANGES = f"""
SELECT DISTINCT change_id, id, changed_at, age, children, bmi, total_claims,
       gender_encoded, smoker_encoded, county_encoded
FROM {encode_categories_sql("policyholder_feed", "policyholders")}
WHERE id IS NOT NULL AND least(gender_encoded, smoker_encoded, county_encoded) >= 0
"""
