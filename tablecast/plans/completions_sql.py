"""DuckDB reference queries for :mod:`tablecast.plans.completions` when run with stub models."""

_CRITIQUE_PROMPT_SQL = (
    "'Critique this review in bullet points: <review>' || review || '</review>'"
)

REVIEW_CRITIQUE_COMPLETION = f"""
SELECT review_id,
       CASE WHEN review IS NULL THEN 'skipped'
            WHEN length({_CRITIQUE_PROMPT_SQL}) > 1000 THEN 'failed'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN 'quillet-34b:' || sha256({_CRITIQUE_PROMPT_SQL}) END AS completion
FROM customer_reviews
"""

REVIEW_COMPLETION_RESUME = f"""
SELECT review_id,
       CASE WHEN min(review_date) OVER (PARTITION BY review) < TIMESTAMP '2024-01-01' THEN 1
            ELSE 2 END AS answered_in_run,
       'quillet-34b:' || sha256({_CRITIQUE_PROMPT_SQL}) AS completion
FROM customer_reviews
WHERE review IS NOT NULL
"""

CONVERSATION_COMPLETION = """
SELECT conv_id, count(text) AS turn_count,
       'inkrow-chat:' || sha256(string_agg(
           coalesce(role, '') || ': ' || text, chr(10)
           ORDER BY turn NULLS LAST, role NULLS LAST, text
       )) AS completion
FROM (SELECT DISTINCT * FROM conversations)
GROUP BY conv_id
"""

TEXT_TASK_REPLIES = """
WITH calls AS (
    SELECT review_id, 'translate' AS task, [task, review, lang, 'fr'] AS parts FROM customer_reviews
    UNION ALL
    SELECT review_id, task, [task, review]
    FROM (SELECT *, unnest(['sentiment', 'summarize']) AS task FROM customer_reviews)
    UNION ALL
    SELECT review_id, 'answer-' || question_id, ['answer', review, question]
    FROM customer_reviews, review_questions
),
numbered AS (SELECT *, (length(parts[2]) % 23 - 11) / 10 AS number FROM calls)
SELECT review_id, task,
       CASE WHEN list_count(parts) < len(parts) THEN 'skipped'
            WHEN length(parts[2]) > 1000 OR task = 'sentiment' AND abs(number) > 1 THEN 'failed'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' AND task <> 'sentiment'
            THEN sha256(array_to_string(parts, chr(10))) END AS reply,
       CASE WHEN status = 'ok' AND task = 'sentiment' THEN number END AS score
FROM numbered
"""
