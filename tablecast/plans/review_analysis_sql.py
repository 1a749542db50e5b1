"""DuckDB SQL that states the exact results of :mod:`tablecast.plans.review_analysis`.

It works on one row per word, unlike the jobs, so the two check each other.
"""

REVIEW_ANSWER_SPANS = r"""
WITH pieces AS (
    SELECT review_id, unnest(parts) AS part, generate_subscripts(parts, 1) AS place
    FROM (
        SELECT *, regexp_extract_all(review, '[^\pL\pN]*[\pL\pN]+') AS parts FROM customer_reviews
    )
),
words AS (
    SELECT review_id, place, regexp_extract(part, '[\pL\pN]+') AS written, lower(written) AS word,
           sum(length(part)) OVER so_far AS word_end, word_end - length(written) AS word_start,
           count(*) FILTER (regexp_matches(part, '\n|[.!?] ')) OVER so_far AS sentence
    FROM pieces WINDOW so_far AS (PARTITION BY review_id ORDER BY place)
),
sentences AS (
    SELECT review_id, sentence, count(*) AS size, min(place) AS head, max(place) AS tail
    FROM words GROUP BY ALL
),
corpus AS (SELECT count(*) AS n, avg(size) AS mean FROM sentences),
holders AS (SELECT word, count(DISTINCT (review_id, sentence)) AS d FROM words GROUP BY word),
asked AS (
    SELECT DISTINCT question_id, lower(unnest(regexp_extract_all(question, '[\pL\pN]+'))) AS word
    FROM review_questions
),
scored AS (
    SELECT review_id, question_id, sentence, head, tail, count(*) AS shared,
           sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * size / mean)) AS own
    FROM (
        SELECT review_id, question_id, sentence, word, count(*) AS f
        FROM words JOIN asked USING (word) GROUP BY ALL
    ) JOIN holders USING (word) JOIN sentences USING (review_id, sentence), corpus
    GROUP BY ALL
),
best AS (
    FROM (SELECT *, max(own) OVER (PARTITION BY review_id, question_id) AS score FROM scored)
    WHERE own >= score - 1e-9
    QUALIFY sentence = min(sentence) OVER (PARTITION BY review_id, question_id)
),
hits AS (FROM best JOIN words USING (review_id, sentence) JOIN asked USING (question_id, word)),
covers AS (
    SELECT review_id, question_id, score, greatest(place - 2, head) AS opening,
           least(max(next_use) + 2, tail) AS closing, max(next_use) - place AS width, place
    FROM (
        SELECT review_id, question_id, a.score, a.head, a.tail, a.shared, a.place, b.word,
               min(b.place) AS next_use
        FROM hits AS a JOIN hits AS b USING (review_id, question_id)
        WHERE b.place >= a.place GROUP BY ALL
    )
    GROUP BY review_id, question_id, score, head, tail, shared, place HAVING count(*) = shared
),
spans AS (
    SELECT c.review_id, question_id, score,
           a.word_start::INT AS answer_start, b.word_end::INT AS answer_end
    FROM covers AS c
    JOIN words AS a ON a.review_id = c.review_id AND a.place = opening
    JOIN words AS b ON b.review_id = c.review_id AND b.place = closing
    QUALIFY row_number() OVER (PARTITION BY c.review_id, question_id ORDER BY width, c.place) = 1
)
SELECT review_id, question_id,
       substr(review, answer_start + 1, answer_end - answer_start) AS answer,
       answer_start, answer_end, score
FROM (FROM customer_reviews, review_questions) LEFT JOIN spans USING (review_id, question_id)
"""


def _pass(requests: str) -> str:
    """From ``id``, ``from_lang``, ``to_lang`` and ``text`` to ``id``, ``text`` and ``phrases``."""
    return rf"""
    WITH tokens AS (
        SELECT id, from_lang, to_lang, unnest(parts) AS token,
               generate_subscripts(parts, 1) AS place
        FROM (SELECT *, regexp_extract_all(text, '[\pL\pN]+|[^\pL\pN]+') AS parts FROM {requests})
    ),
    keyed AS (
        SELECT *, CASE WHEN regexp_matches(token, '[\pL\pN]') THEN lower(token)
                       WHEN trim(token, ' ') = '' THEN ' ' END AS part
        FROM tokens
    ),
    longest AS (
        SELECT id, start AS place, max(size) AS size, max_by(replacement, size) AS replacement
        FROM (
            SELECT id, place - step + 1 AS start, source, size, replacement
            FROM keyed JOIN entry_parts USING (from_lang, to_lang, part)
            GROUP BY ALL HAVING count(*) = size
        )
        GROUP BY ALL
    ),
    chosen AS (
        SELECT id, list_reduce(
            list([place, place + size] ORDER BY place),
            lambda kept, one: if(one[1] >= kept[-1], list_concat(kept, one), kept)
        ) AS bounds
        FROM longest WHERE size > 1 GROUP BY id
    ),
    swallowed AS (
        SELECT id, unnest(flatten(
            [range(bounds[n] + 1, bounds[n + 1]) FOR n IN range(1, len(bounds), 2)]
        )) AS place
        FROM chosen
    )
    SELECT id, string_agg(coalesce(replacement, token), '' ORDER BY place) AS text,
           count(*) FILTER (size > 1) AS phrases
    FROM tokens ANTI JOIN swallowed USING (id, place) LEFT JOIN longest USING (id, place)
    GROUP BY id"""


REVIEW_PHRASE_TRANSLATION = f"""
WITH entries AS (
    SELECT from_lang, to_lang, term AS source,
           first(translated ORDER BY back, translated) AS replacement
    FROM (
        SELECT from_lang, to_lang, term, translated, 0 AS back FROM glossary_terms
        UNION ALL
        SELECT to_lang, from_lang, translated, term, 1 FROM glossary_terms
        WHERE contains(translated, ' ')
    )
    GROUP BY ALL
),
entry_parts AS (
    SELECT *, len(parts) AS size, unnest(parts) AS part, generate_subscripts(parts, 1) AS step
    FROM (SELECT *, regexp_extract_all(source, '[^ ]+| ') AS parts FROM entries)
    WHERE source = trim(source, ' ')
),
pairs AS (SELECT list(DISTINCT [from_lang, to_lang]) AS known FROM entries),
routed AS (
    SELECT review_id || ' ' || target AS id, review_id, lang, review, target,
           CASE WHEN review IS NULL THEN NULL
                WHEN lang IS NULL OR lang = target THEN 'none'
                WHEN list_contains(known, [lang, target]) THEN 'direct'
                WHEN list_has_all(known, [[lang, 'en'], ['en', target]]) THEN 'via_en'
                ELSE 'none' END AS route
    FROM customer_reviews, unnest(['en', 'fr', 'de', 'es']) AS targets (target), pairs
),
first_requests AS (
    SELECT id, lang AS from_lang, if(route = 'direct', target, 'en') AS to_lang, review AS text
    FROM routed WHERE route <> 'none'
),
first_pass AS ({_pass("first_requests")}),
second_requests AS (
    SELECT id, 'en' AS from_lang, target AS to_lang, text
    FROM routed JOIN first_pass USING (id) WHERE route = 'via_en'
),
second_pass AS ({_pass("second_requests")})
SELECT review_id, target AS to_lang, route, coalesce(b.text, a.text, review) AS translated_text,
       if(review IS NULL, NULL, coalesce(a.phrases, 0) + coalesce(b.phrases, 0)) AS phrase_count
FROM routed LEFT JOIN first_pass AS a USING (id) LEFT JOIN second_pass AS b USING (id)
"""
