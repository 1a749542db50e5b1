"""DuckDB SQL that states the results of :mod:`tablecast.plans.reviews`.

It works on one row per word, unlike the jobs, so the two check each other.
"""


def _words(text: str) -> str:
    return rf"[lower(word) FOR word IN regexp_extract_all({text}, '[\pL\pN]+')]"


def _split_sentences_sql(texts: str) -> str:
    """From ``review_id`` and ``text`` to ``review_id``, ``place``, ``sentence`` and ``words``."""
    return rf"""
    SELECT review_id, place, trim(piece, ' ') AS sentence, {_words("piece")} AS words
    FROM (
        SELECT review_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
        FROM (
            SELECT review_id,
                   string_split(regexp_replace(text, '([.!?]) ', '\1' || chr(10), 'g'), chr(10))
                       AS pieces
            FROM {texts}
        )
    )
    WHERE regexp_matches(piece, '[\pL\pN]')"""


def _translate_sql(requests: str) -> str:
    """From reviews with a ``to_lang`` to ``review_id``, ``to_lang``, ``text`` and ``replaced``."""
    return rf"""
    WITH tokens AS (
        SELECT review_id, lang, to_lang,
               unnest(parts) AS token, generate_subscripts(parts, 1) AS place
        FROM (SELECT *, regexp_extract_all(review, '[\pL\pN]+|[^\pL\pN]+') AS parts FROM {requests})
    ),
    rebuilt AS (
        SELECT review_id, tokens.to_lang, count(translated) AS replaced,
               string_agg(coalesce(translated, token), '' ORDER BY place) AS text
        FROM tokens LEFT JOIN glossary_terms
          ON term = CASE WHEN regexp_matches(token, '[\pL\pN]') THEN lower(token) END
         AND from_lang = lang AND glossary_terms.to_lang = tokens.to_lang
        GROUP BY ALL
    )
    SELECT review_id, to_lang, coalesce(text, review) AS text,
           CASE WHEN review IS NOT NULL THEN coalesce(replaced, 0) END AS replaced
    FROM {requests} LEFT JOIN rebuilt USING (review_id, to_lang)"""


def _score_sentiment_sql(texts: str) -> str:
    """From ``review_id`` and ``text`` to ``review_id``, ``matched_words`` and ``sentiment``."""
    return f"""
    WITH words AS (
        SELECT *, lag(term) OVER (PARTITION BY review_id ORDER BY place) AS previous
        FROM (
            SELECT review_id, unnest(parts) AS term, generate_subscripts(parts, 1) AS place
            FROM (SELECT review_id, {_words("text")} AS parts FROM {texts})
        )
    ),
    sums AS (
        SELECT review_id, count(*) AS matched,
               sum(if(previous IN ('not', 'no', 'never'), -weight, weight))::DOUBLE AS s
        FROM words JOIN sentiment_terms USING (term)
        GROUP BY ALL
    )
    SELECT review_id,
           CASE WHEN text IS NOT NULL THEN coalesce(matched, 0) END AS matched_words,
           CASE WHEN text IS NOT NULL THEN coalesce(s / sqrt(s * s + 15), 0) END AS sentiment
    FROM {texts} LEFT JOIN sums USING (review_id)"""


def _summarise_sql(texts: str) -> str:
    """From ``review_id`` and ``text`` to ``review_id``, ``sentence_count`` and ``summary``."""
    return f"""
    WITH sentences AS ({_split_sentences_sql(texts)}),
    uses AS (
        SELECT *, count(*) OVER (PARTITION BY review_id, word) AS frequency
        FROM (SELECT review_id, place, unnest(words) AS word FROM sentences)
    ),
    ranked AS (
        SELECT review_id, place,
               rank() OVER (PARTITION BY review_id ORDER BY avg(frequency) DESC, place) AS rank
        FROM uses
        GROUP BY review_id, place
    ),
    chosen AS (
        SELECT review_id, count(*) AS kept,
               string_agg(sentence, ' ' ORDER BY place) FILTER (rank <= 2) AS best
        FROM sentences JOIN ranked USING (review_id, place)
        GROUP BY ALL
    )
    SELECT review_id,
           CASE WHEN text IS NOT NULL THEN coalesce(kept, 0)::INT END AS sentence_count,
           CASE WHEN text IS NOT NULL THEN coalesce(best, '') END AS summary
    FROM {texts} LEFT JOIN chosen USING (review_id)"""


_ORIGINAL_TEXT_CTE = (
    "written AS (SELECT review_id, review AS text FROM customer_reviews)"
)

# The raw reviews with review_en and sentiment, which are null for a review without a name.
SCORED_REVIEWS = f"""
named AS (
    SELECT review_id, lang, 'en' AS to_lang, CASE WHEN name IS NOT NULL THEN review END AS review
    FROM customer_reviews
),
english AS ({_translate_sql("named")}),
scores AS ({_score_sentiment_sql("english")}),
scored_reviews AS (
    SELECT customer_reviews.*, text AS review_en, sentiment
    FROM customer_reviews JOIN english USING (review_id) JOIN scores USING (review_id)
)"""

# The raw reviews with review_en, whether or not they have a name.
TRANSLATED_REVIEWS = f"""
requests AS (SELECT *, 'en' AS to_lang FROM customer_reviews),
translated_reviews AS (
    SELECT customer_reviews.*, text AS review_en
    FROM customer_reviews JOIN ({_translate_sql("requests")}) USING (review_id)
)"""

REVIEW_TABLE_LOAD = """
SELECT review_id, review_date, name, email, lang, review, NULL::VARCHAR AS review_en,
       NULL::DOUBLE AS sentiment, NULL::VARCHAR AS review_en_summary, NULL::VARCHAR AS offer
FROM customer_reviews
"""

ENRICH_REVIEWS = f"""
WITH {SCORED_REVIEWS}, summaries AS ({_summarise_sql("english")})
SELECT review_id, review, review_en, sentiment, summary AS review_en_summary
FROM scored_reviews JOIN summaries USING (review_id)
"""

REVIEW_SENTIMENT = (
    f"WITH {_ORIGINAL_TEXT_CTE} SELECT * FROM ({_score_sentiment_sql('written')})"
)

REVIEW_TRANSLATE = f"""
WITH requests AS (SELECT *, unnest(['en', 'fr']) AS to_lang FROM customer_reviews)
SELECT review_id, to_lang, text AS translated_text, replaced AS replaced_words
FROM ({_translate_sql("requests")})
"""

REVIEW_SUMMARIZE = f"""
WITH {_ORIGINAL_TEXT_CTE}
SELECT *, length(summary)::INT AS summary_length FROM ({_summarise_sql("written")})
"""

REVIEW_EXTRACT_ANSWER = f"""
WITH {_ORIGINAL_TEXT_CTE},
sentences AS ({_split_sentences_sql("written")}),
asked AS (
    SELECT question_id, len(words) AS size, unnest(words) AS word
    FROM (SELECT question_id, list_distinct({_words("question")}) AS words FROM review_questions)
),
best AS (
    SELECT review_id, question_id, place, count(DISTINCT word) / size AS score
    FROM (SELECT review_id, place, unnest(words) AS word FROM sentences) JOIN asked USING (word)
    GROUP BY review_id, question_id, place, size
    QUALIFY row_number() OVER (PARTITION BY review_id, question_id ORDER BY score DESC, place) = 1
),
pairs AS (
    SELECT review_id, unnest((SELECT list(question_id) FROM review_questions)) AS question_id
    FROM customer_reviews
)
SELECT review_id, question_id, sentence AS answer, score
FROM pairs
LEFT JOIN best USING (review_id, question_id)
LEFT JOIN sentences USING (review_id, place)
"""

SENTIMENT_IN_ENGLISH_AND_AS_WRITTEN = f"""
WITH {_ORIGINAL_TEXT_CTE},
requests AS (SELECT review_id, lang, review, 'en' AS to_lang FROM customer_reviews),
english AS ({_translate_sql("requests")}),
in_english AS ({_score_sentiment_sql("english")}),
as_written AS ({_score_sentiment_sql("written")})
SELECT review_id, in_english.sentiment, as_written.sentiment AS sentiment_as_written,
       length(text)::INT AS english_length
FROM english JOIN in_english USING (review_id) JOIN as_written USING (review_id)
"""

REVIEW_PATTERN_SEARCH = """
SELECT pattern, review_id, lang
FROM (
    SELECT *, unnest(['refund', 'ÉCRAN', 'i''d call', 'row _,', 'wait%minutes']) AS pattern
    FROM customer_reviews
)
WHERE review ILIKE '%' || pattern || '%'
"""

REVIEW_TITLES = f"""
WITH {SCORED_REVIEWS}
SELECT review_id, sentiment,
       strftime(review_date, '%Y-%m-%d %H:%M:%S') || ' | ' || left(review, 40) || ' ... '
       || CASE WHEN sentiment > 0.5 THEN ' 😊 ' WHEN sentiment > 0 THEN ' 🤨 ' ELSE ' 🤬 ' END
       || CASE lang WHEN 'en' THEN ' 🇬🇧 ' WHEN 'fr' THEN ' 🇫🇷 ' ELSE ' 🏴 ' END AS review_title
FROM scored_reviews
"""

REVIEW_DETAIL_CARDS = f"""
WITH {SCORED_REVIEWS}
SELECT review_id, name || ' (' || email || ')' AS heading,
       printf('%.2f', sentiment) AS sentiment_text,
       replace(review, '''', '''''') AS safe_review,
       printf('%,d', length(review)) AS length_text,
       offer IS NOT NULL AS has_offer
FROM scored_reviews
"""

REVIEW_LOOKUP_BY_POSITION = """
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY review_date NULLS LAST, review_id) - 1 AS row_pos
    FROM customer_reviews
),
requests AS (
    SELECT unnest(['first', 'middle', 'last']) AS request, unnest([0, n // 2, n - 1]) AS row_pos
    FROM (SELECT count(*) AS n FROM customer_reviews)
)
SELECT request, row_pos, review_id, review_date, name, email, review
FROM requests JOIN numbered USING (row_pos)
"""

SENTIMENT_AND_TICKETS_BY_MONTH = f"""
WITH {SCORED_REVIEWS},
mood AS (
    SELECT cinema_id, date_trunc('month', review_date)::DATE AS month_start, count(*) AS reviews,
           count(*) FILTER (sentiment <= 0 AND offer IS NULL) AS waiting,
           round(avg(sentiment), 6) AS mean_sentiment
    FROM scored_reviews
    WHERE cinema_id IS NOT NULL AND review_date IS NOT NULL AND sentiment IS NOT NULL
    GROUP BY ALL
),
tickets AS (
    SELECT cinema_id, date_trunc('month', ticket_date)::DATE AS month_start, sum(qty)::BIGINT AS qty
    FROM (SELECT DISTINCT * FROM ticket_sales)
    WHERE cinema_id IS NOT NULL AND ticket_date IS NOT NULL AND qty IS NOT NULL
    GROUP BY ALL
)
SELECT cinema_id, month_start, coalesce(reviews, 0) AS review_count,
       coalesce(waiting, 0) AS unhappy_without_offer, mean_sentiment, qty
FROM mood FULL JOIN tickets USING (cinema_id, month_start)
"""
