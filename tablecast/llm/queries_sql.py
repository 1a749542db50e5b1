"""Brute-force DuckDB reference queries that compute exact results for the corpus queries."""

_WORD_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"

_FINITE_EMBEDDING_PREDICATE = """
embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
"""

# Connected components of nodes (id) and links (a, b). Each edge must be listed in both directions.
_COMPONENTS_CTE = """
reachable (id, other) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT reachable.id, links.b FROM reachable JOIN links ON reachable.other = links.a
), components AS (
    SELECT id, min(other) AS component_id FROM reachable GROUP BY id
)
"""

NEAREST_EMBEDDINGS = f"""
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS steps
    FROM embeddings WHERE {_FINITE_EMBEDDING_PREDICATE}
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.steps, c.steps)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 20
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), originals AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_id,
        payload_bytes >= 100 AND page_id > first_id AS is_revisit
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type,
    if(is_revisit, first_id, NULL) AS refers_to
FROM originals
"""

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE split AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        {_WORD_PATTERN_SQL}
    ) AS words
    FROM documents
), nodes AS (
    SELECT id, list_distinct(if(
        len(words) < 2,
        words,
        list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1])
    )) AS shingles
    FROM split
), members AS (
    SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM nodes
), links AS (
    SELECT x.id AS a, y.id AS b
    FROM members x JOIN members y USING (shingle)
    GROUP BY x.id, y.id, x.size, y.size
    HAVING 100 * count(*) >= 80 * (x.size + y.size - count(*))
), {_COMPONENTS_CTE}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, id = component_id AS kept
FROM nodes JOIN components USING (id)
"""

REPEATED_PASSAGES = f"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN_SQL}) AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM split
), windows AS (
    SELECT doc_id, position, string_agg(word, ' ') OVER fifty AS passage
    FROM placed
    WINDOW fifty AS (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
    )
    QUALIFY count(*) OVER fifty = 50
), repeated AS (
    SELECT doc_id, position FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), removed AS (
    SELECT doc_id, unnest(range(position, position + 50)) AS position FROM repeated
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY position) AS text
    FROM placed ANTI JOIN removed USING (doc_id, position)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v, sqrt(list_inner_product(v, v)) AS norm
    FROM embeddings WHERE {_FINITE_EMBEDDING_PREDICATE} AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT x.vec_id AS a, y.vec_id AS b
    FROM vectors x JOIN vectors y ON x.label = y.label AND x.vec_id <> y.vec_id
    WHERE list_inner_product(x.v, y.v) / (x.norm * y.norm) >= 0.98
), nodes AS (
    SELECT vec_id AS id FROM embeddings
), {_COMPONENTS_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id,
    id = component_id AS kept
FROM components
"""

FILTER_INTERACTIONS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, {_WORD_PATTERN_SQL}) AS words
    FROM documents
), judged AS (
    SELECT part, quality, toxic, concat(
        if(len(words) < 100, 'A', ''),
        if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
    ) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), orders (filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(string_split('ABCDE', '')) AS t (letter)
    WHERE NOT contains(filter_order, letter)
), steps AS (
    SELECT part, quality, toxic, failed, filter_order, step::INTEGER AS step,
        filter_order[step] AS letter, contains(failed, letter) AS fails,
        translate(failed, left(filter_order, step - 1), '') <> failed AS gone
    FROM judged, orders, range(1, 6) AS t (step)
    WHERE length(filter_order) = 5
), counted AS (
    SELECT part, filter_order, step, letter,
        count(*) FILTER (NOT gone AND NOT fails) AS kept,
        count(*) FILTER (NOT gone AND fails) AS removed,
        count(*) FILTER (gone AND fails) AS redundant,
        count(*) FILTER (failed = letter) AS unique_fails,
        count(*) FILTER (NOT gone AND fails AND quality = 1) AS good_lost,
        count(*) FILTER (NOT gone AND fails AND toxic = 1) AS toxic_lost
    FROM steps GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counted
"""

COMMON_LINES = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), placed AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM split
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM placed
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""
