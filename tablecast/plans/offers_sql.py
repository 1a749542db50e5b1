"""DuckDB reference queries for the exact results of :mod:`tablecast.plans.offers`."""

from tablecast.plans.reviews_sql import SCORED_REVIEWS, TRANSLATED_REVIEWS

OFFER_PROMPTS = f"""
WITH {TRANSLATED_REVIEWS}
SELECT review_id,
       'The offer code should be ' || strftime(review_date, '%Y-%m-%d %H:%M:%S')
       || ' in unix epoch time format, prefixed with a random code no more than four '
       || 'characters long.'
       || chr(10) || '<review>' || chr(10) || replace(review_en, '''', '')
       || chr(10) || '</review>' || chr(10) || 'Answer:' AS prompt,
       length(prompt)::INT AS prompt_length
FROM translated_reviews
WHERE offer IS NULL
"""

CURRENT_OFFERS = """
SELECT name, update_id, saved_at, offer, count(*) OVER (PARTITION BY name) AS update_count
FROM (SELECT DISTINCT * FROM offer_updates WHERE name IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY name ORDER BY saved_at DESC, update_id DESC) = 1
"""

OFFER_WRITE_BACK = f"""
SELECT review_id, name,
       CASE WHEN update_id IS NULL THEN customer_reviews.offer ELSE latest.offer END AS offer,
       update_id IS NOT NULL AS updated
FROM customer_reviews LEFT JOIN ({CURRENT_OFFERS}) AS latest USING (name)
"""

# The columns of generate_offers that do not depend on a random code or model-generated text.
OFFER_TERMS = f"""
WITH {SCORED_REVIEWS}
SELECT review_id,
       offer IS NULL AND sentiment IS NOT NULL AND review_date IS NOT NULL AS is_new,
       CASE WHEN NOT is_new THEN NULL WHEN sentiment > 0 THEN 10 ELSE 25 END AS discount,
       CASE WHEN is_new THEN floor(epoch(review_date))::BIGINT END AS code_epoch
FROM scored_reviews
"""

# Expected output of review_table_refresh, with generated offer text replaced by null.
REFRESHED_REVIEWS = f"""
WITH {SCORED_REVIEWS},
runs AS (
    SELECT scored_reviews.*,
           coalesce(review_date < TIMESTAMP '2024-01-01', false) AS is_backlog,
           is_backlog AND update_id IS NOT NULL AS by_staff,
           if(by_staff, latest.offer, scored_reviews.offer) AS given_offer
    FROM scored_reviews LEFT JOIN ({CURRENT_OFFERS}) AS latest USING (name)
)
SELECT review_id, review_en, sentiment,
       CASE WHEN given_offer IS NOT NULL OR sentiment IS NULL OR review_date IS NULL THEN NULL
            WHEN is_backlog AND NOT by_staff THEN 1
            ELSE 2 END AS offer_run,
       given_offer AS offer
FROM runs
"""

OFFER_MODEL_FAN_OUT = f"""
WITH {SCORED_REVIEWS},
requests AS (
    SELECT *, unnest((
        SELECT list(DISTINCT model_name) FROM text_models WHERE model_function = 'COMPLETE'
    )) AS model_name
    FROM scored_reviews
)
SELECT review_id, model_name, name, email, sentiment,
       model_name || ':' || sha256(
           'Generate an email from the cinema to the customer explaining an offer for 10% '
           || 'discounted food if the sentiment of the review was happy and 25% if the sentiment '
           || 'was unhappy. Only generate one offer.:<review>' || review_en || '</review>'
       ) AS completion
FROM requests
"""
